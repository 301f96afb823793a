"""Mix sources to target weights using balanced sampling.

A source sampled at 1.4 times its size contributes each document once, plus a second copy with probability 0.4.
Independent Bernoulli sampling can miss the target badly when document sizes vary. The cube method (see ``cube``)
rounds the fractional copies so that each source's word and document counts both match their expected values.

Documents have ``doc_id``, ``source`` and ``text``. Null text has size 0, and a null source is treated as its own
source. Rows with the same id, source and size form one sampling unit. Results depend only on the rows and the seed,
not on partitioning. Empty input produces empty output. Unpartitioned windows are used only on tables with one row
per source.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tidebook.llm import cube
from tidebook.llm.joins import hash_key, lookup_join, temp_column_name
from tidebook.llm.words import WORD_PATTERN
from tidebook.session import materialize


def word_count(text: Column | str) -> Column:
    """Return the number of words in ``text``, or 0 if it is null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def assign_cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to sources sorted by code point, nulls last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    weight = get(lit([float(value) for value in cycle]), source_index % len(cycle))
    return documents.select("source").distinct().withColumn("weight", weight)


def add_source_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add a ``target`` word count to a table with one row per source and its ``source_size`` and ``weight``.

    ``budget`` times the total size is allocated by weight. Each source is capped at ``max_epochs`` times its size,
    and the excess is redistributed to the others. Sources without a positive weight get a target of 0.
    """
    weight = greatest(col("weight").cast("double"), lit(0.0))
    capacity = when(weight > 0, col("source_size") * float(max_epochs)).otherwise(0.0)
    # Water-filling: sources reach their caps in this order. Assuming any prefix is capped gives a lower bound on the
    # words per unit of weight for the rest. The correct prefix attains the true level, so take the maximum.
    fill_order = Window.orderBy(
        try_divide(capacity, weight).asc_nulls_first(), "source"
    )
    preceding = fill_order.rowsBetween(Window.unboundedPreceding, -1)
    overall = fill_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    words_left = budget * F.sum("source_size").over(overall) - coalesce(
        F.sum(capacity).over(preceding), lit(0.0)
    )
    weight_left = F.sum(weight).over(overall) - coalesce(
        F.sum(weight).over(preceding), lit(0.0)
    )
    levels = sources.withColumn(
        "target", coalesce(try_divide(words_left, weight_left), lit(0.0))
    )
    return levels.withColumn(
        "target", least(capacity, weight * F.max("target").over(overall))
    )


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    cell_units: int = 1_000,
) -> DataFrame:
    """Return ``doc_id``, ``size``, ``source_size``, ``target``, words ``taken``, ``source`` and ``copies`` per row.

    ``weights`` has ``source`` and ``weight`` columns; see ``add_source_targets``. Each source is hashed into cells of
    about ``cell_units`` units, which run the flight phase independently. The few undecided units are regrouped until
    each source's remainder fits in one cell, which also runs the landing phase.
    """
    if cell_units < 4 * cube.LANDING_UNITS:
        raise ValueError(f"A cell must take at least {4 * cube.LANDING_UNITS} units.")
    doc_sizes = documents.select("doc_id", "source", word_count("text").alias("size"))
    units = materialize(
        doc_sizes.groupBy(*doc_sizes.columns).agg(count("*").alias("repeats"))
    )
    sources = (
        units.select("source", (col("size") * col("repeats")).alias("words"))
        .unionByName(weights.select("source", "weight"), allowMissingColumns=True)
        .groupBy("source")
        .agg(
            F.sum("words").alias("source_size"),
            count("words").alias("rows"),
            F.max("weight").alias("weight"),
        )
        .filter("rows > 0")
    )
    targets = materialize(add_source_targets(sources, budget, max_epochs))
    target_lookup = targets.select(
        hash_key("source").alias("key"),
        struct("source_size", "target", "rows").alias("value"),
        "rows",
    )
    epochs = coalesce(try_divide("of.target", "of.source_size"), lit(0.0))
    pending = lookup_join(units, hash_key("source"), target_lookup, "of").select(
        *units.columns,
        "of.*",
        floor(epochs).alias("copies"),
        (epochs - floor(epochs)).alias("chance"),
        xxhash64(hash_key(*doc_sizes.columns), lit(seed)).alias("lot"),
    )

    shrink_factor = cell_units // cube.LANDING_UNITS
    max_rows = targets.agg(F.max("rows")).first()[0] or 0
    decided = []
    while max_rows > cell_units:
        sampled = materialize(
            _sample_cells(
                pending, pmod("lot", ceil(col("rows") / cell_units)), landing=False
            )
        )
        decided.append(sampled.filter("chance IN (0, 1)"))
        pending = sampled.filter("chance NOT IN (0, 1)").withColumn(
            "rows", ceil(col("rows") / shrink_factor)
        )
        max_rows /= shrink_factor
    plan = _sample_cells(pending, lit(0), landing=True)
    for part in decided:
        plan = plan.unionByName(part)

    copies = col("copies") + col("chance").cast("long")
    return (
        plan.withColumns({"copies": copies, "taken": copies * col("size")})
        .withColumn("repeat", explode(sequence(lit(1), "repeats")))
        .select("doc_id", "size", "source_size", "target", "taken", "source", "copies")
    )


def apply_mix(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row as specified by ``plan``, keeping all columns and adding a 1-based ``epoch``."""
    copies_col = temp_column_name()
    lookup = plan.groupBy(hash_key("doc_id", "source", "size").alias("key")).agg(
        F.max("copies").alias("value"), count("*").alias("rows")
    )
    sampled = lookup_join(
        documents, hash_key("doc_id", "source", word_count("text")), lookup, copies_col
    ).filter(col(copies_col) > 0)
    return sampled.withColumn("epoch", explode(sequence(lit(1), copies_col))).drop(
        copies_col
    )


def _sample_cells(units: DataFrame, cell: Column, landing: bool) -> DataFrame:
    def sample_cell(table: pa.Table) -> pa.Table:
        word_counts = table["size"].to_numpy() * table["repeats"].to_numpy()
        hashes = table["lot"].to_numpy()
        order = np.lexsort((hashes, -word_counts))
        table = table.take(order)
        rng = np.random.default_rng(xxhash.xxh3_64_intdigest(hashes[order].tobytes()))
        balancing_vars = np.array(
            [word_counts[order], table["repeats"].to_numpy()], float
        )
        probabilities = cube.run_flight_phase(
            table["chance"].to_numpy(), balancing_vars, rng
        )
        if landing:
            probabilities = cube.run_landing_phase(probabilities, balancing_vars)
        return table.drop_columns(["cell", "chance"]).append_column(
            "chance", [probabilities]
        )

    schema = units.schema.toNullable()
    return (
        units.withColumn("cell", cell)
        .groupBy("source", "cell")
        .applyInArrow(sample_cell, schema)
    )
