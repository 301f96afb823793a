"""Order-book snapshots. A snapshot is the set of silver rows with the same symbol and ``book_time``.

Retried writes and cached responses can duplicate a snapshot any number of times. These functions therefore collapse
duplicates before ranking or collecting a snapshot's levels, so that a task holds only its distinct prices.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    isnotnull,
    max_by,
    min_by,
    rank,
    row_number,
    spark_partition_id,
    unix_micros,
)

from tidebook.functions.amounts import price_priority_key, on_side
from tidebook.operators.series import with_next
from tidebook.operators.silver import with_notional
from tidebook.session import estimate_workload
from tidebook.settings import SNAPSHOT_GAP_SECONDS

SNAPSHOT = ("symbol", "book_time")
SNAPSHOT_SIDE = (*SNAPSHOT, "side")
LEVEL = (*SNAPSHOT_SIDE, "price")


def timed(silver: DataFrame) -> DataFrame:
    """Return the rows that belong to a snapshot, meaning those with a non-null ``book_time``."""
    return silver.where(col("book_time").isNotNull())


def best_price_first_window() -> WindowSpec:
    """Return a window partitioned by snapshot and side, ordered by best price first."""
    # Put the highest-cardinality key first to speed up the sort.
    return Window.partitionBy("book_time", "symbol", "side").orderBy(
        price_priority_key()
    )


def aggregate_levels(silver: DataFrame) -> DataFrame:
    """Sum ``size`` and ``notional`` per snapshot, side and price.

    Aggregating before the shuffle only helps when a heavily duplicated snapshot skews the row counts. Otherwise
    the raw rows are repartitioned by snapshot first, so later per-snapshot operations need no further shuffle.
    """
    # A join on side would infer this not-null filter for its own branch only, preventing shuffle reuse.
    df = timed(silver).where(isnotnull("side")).select(*LEVEL, "size")
    workload = estimate_workload(df.groupBy(*SNAPSHOT).count())
    if workload.lopsided:
        return _sum_by_level(with_notional(df)).repartition(workload.tasks, *SNAPSHOT)
    return _sum_by_level(with_notional(df.repartition(workload.tasks, *SNAPSHOT)))


def compute_price_ranges(silver: DataFrame, also: Sequence[Column] = ()) -> DataFrame:
    """Return one row per snapshot with each side's best and deepest price, or nulls for a missing side."""
    bid = on_side("buy", "price")
    ask = on_side("sell", "price")
    return (
        timed(silver)
        .groupBy(*SNAPSHOT)
        .agg(
            F.max(bid).alias("best_bid"),
            F.min(bid).alias("deepest_bid"),
            F.min(ask).alias("best_ask"),
            F.max(ask).alias("deepest_ask"),
            *also,
        )
    )


def get_best_quotes(silver: DataFrame) -> DataFrame:
    """Return one row per snapshot with the price and size of the best bid and ask."""
    bid = on_side("buy", "price")
    ask = on_side("sell", "price")
    # Doubles sort faster than decimals. Ties caused by lost precision are resolved by the exact comparison below.
    distance = price_priority_key(expr("double(price)"))
    batch_candidates = _filter_best_per_batch(timed(silver), distance)
    partition_candidates = _contenders(
        batch_candidates, ["book_time", "symbol", "side"], distance
    )
    return (
        _sum_by_level(partition_candidates)
        .groupBy(*SNAPSHOT)
        .agg(
            F.max(bid).alias("best_bid"),
            max_by("size", bid).alias("bid_size"),
            F.min(ask).alias("best_ask"),
            min_by("size", ask).alias("ask_size"),
        )
    )


def filter_two_sided(snapshots: DataFrame) -> DataFrame:
    """Return the snapshots that have both a best bid and a best ask."""
    return snapshots.dropna(subset=["best_bid", "best_ask"])


def with_next_snapshot(
    snapshots: DataFrame,
    columns: Sequence[str] = (),
    within: int = SNAPSHOT_GAP_SECONDS,
) -> DataFrame:
    """Add ``next``, the time and ``columns`` of the symbol's next snapshot.

    A gap longer than ``within`` seconds is treated as an outage and leaves ``next`` null.
    """
    return with_next(snapshots, ["symbol"], "book_time", columns, within=within)


def newest_snapshots(silver: DataFrame) -> DataFrame:
    """Return the ranked levels of each symbol's latest snapshot, keeping the largest size for duplicate prices."""
    latest_first = desc("book_time")
    return (
        _contenders(timed(silver), ["symbol"], latest_first)
        .groupBy(*LEVEL)
        .agg(F.max("size").alias("size"))
        .withColumn(
            "age", rank().over(Window.partitionBy("symbol").orderBy(latest_first))
        )
        .where("age = 1")
        .select(
            *LEVEL,
            "size",
            row_number().over(best_price_first_window()).alias("level_rank"),
        )
    )


def _sum_by_level(silver: DataFrame) -> DataFrame:
    return silver.groupBy(*LEVEL).agg(
        F.sum("size").alias("size"), F.sum("notional_value").alias("notional")
    )


def _filter_best_per_batch(silver: DataFrame, distance: Column) -> DataFrame:
    """Keep the rows with the minimum ``distance`` per snapshot and side within each Arrow batch.

    Rows from one poll are stored together, so this drops most of a book with only one batch in memory at a time.
    Every row at a side's best level is kept regardless of input order.
    """

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pdf = batch.select(["micros", "symbol", "side", "distance"]).to_pandas(
                strings_to_categorical=True
            )
            grouped = pdf.groupby(
                ["micros", "symbol", "side"], sort=False, observed=True, dropna=False
            )
            exceeds_min = pdf["distance"] > grouped["distance"].transform("min")
            yield batch.filter(pa.array(~exceeds_min))

    levels = silver.select(
        *LEVEL,
        "size",
        unix_micros("book_time").alias("micros"),
        distance.alias("distance"),
    )
    return levels.mapInArrow(filter_batches, levels.schema).drop("micros", "distance")


def _contenders(silver: DataFrame, keys: Sequence[str], order: Column) -> DataFrame:
    """Return the top-ranked rows per ``keys`` within each input partition, a superset of the global top rows.

    Spark discards the other rows before the shuffle. Including the partition ID in the window key keeps duplicates
    of a top row spread across tasks, which avoids skew.
    """
    local_rank = rank().over(Window.partitionBy(*keys, "task").orderBy(order))
    df = silver.select(*LEVEL, "size", spark_partition_id().alias("task"))
    return with_notional(
        df.withColumn("place", local_rank).where("place = 1").drop("task", "place")
    )
