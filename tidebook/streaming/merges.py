"""Strategies for merging a micro-batch into an existing table.

Most jobs must accept arbitrarily late data, so Spark's state store could never evict any state.
These jobs keep their state in the target table instead and access only the partitions affected by a batch.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, expr, lit

from tidebook.operators.kpis import Kpi, merge_totals
from tidebook.session import Workload
from tidebook.sources.journal import Load
from tidebook.sources.table import Table


def add_totals(
    table: Table,
    load: Load,
    totals: DataFrame,
    keys: Sequence[str],
    finish: Callable[[DataFrame], DataFrame] = lambda df: df,
    kpis: Sequence[Kpi] = (),
) -> None:
    """Add ``totals`` to the stored totals with the same ``keys``.

    ``finish`` derives the table's remaining columns from the merged totals.
    """

    def merge_batch(stored_df: DataFrame, new_df: DataFrame) -> DataFrame:
        return finish(
            merge_totals(
                stored_df.select(*new_df.columns).unionByName(new_df), keys, kpis
            )
        )

    table.merge(load, totals, merge_batch)


def replace_rows(
    table: Table, load: Load, rows: DataFrame, keys: Sequence[str]
) -> None:
    """Upsert ``rows`` into ``table`` by ``keys``. Null keys never match an existing row."""

    def upsert(stored_df: DataFrame, new_df: DataFrame) -> DataFrame:
        return stored_df.join(new_df, list(keys), "left_anti").unionByName(
            new_df.select(*table.schema)
        )

    table.merge(load, rows, upsert)


def unseen(
    rows: DataFrame, stored: DataFrame, work: Workload, order: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct ``rows`` that are not in ``stored``, range-partitioned by the ``order`` columns.

    A single aggregation deduplicates and excludes stored rows. It runs after the shuffle, so it holds only one
    range at a time. If ``order`` is empty, both inputs must have a ``task`` column with the target partition ID,
    which avoids sampling for range boundaries.
    """
    stored_df = stored.select(*rows.columns, lit(True).alias("seen"))
    new_df = (rows.distinct() if work.lopsided else rows).withColumn("seen", lit(False))
    combined_df = new_df.unionByName(stored_df)
    partitioned_df = (
        combined_df.repartitionByRange(work.tasks, *order)
        if order
        else combined_df.repartitionById(work.tasks, "task")
    )
    return (
        partitioned_df.groupBy(*rows.columns)
        .agg(bool_or("seen").alias("seen"))
        .filter("NOT seen")
        .drop("seen")
    )


def changelog_table(table: Table) -> Table:
    """Return the changelog of inserts and deletes per ``batch``, for consumers that have already processed a row."""
    schema = {
        **table.schema,
        "withdrawn": "boolean",
        "thousand": "bigint",
        "batch": "bigint",
    }
    return Table(
        table.spark, f"{table.path}/_state/changes", schema, ("thousand", "batch")
    )


def revise(
    table: Table, load: Load, stored: DataFrame, updated_df: DataFrame
) -> DataFrame:
    """Replace the ``stored`` subset of ``table`` with ``updated_df`` and return the changes.

    ``updated_df`` must not contain duplicates. Only partitions in which the inputs differ are rewritten.
    An update can move a row to another partition, so the changelog is written first: it remains valid even if
    the table is only partially updated.
    """
    changelog = changelog_table(table)
    columns = list(table.schema)
    old_df, new_df = (
        df.select(*columns, lit(df is stored).alias("withdrawn"))
        for df in (stored, updated_df)
    )
    diff_df = (
        old_df.union(new_df)
        .groupBy(*columns)
        .agg(expr("IF(count(*) = 1, any(withdrawn), NULL) AS withdrawn"))
    )
    partition_cols = lit(load.number // 1_000).alias("thousand"), lit(
        load.number
    ).alias("batch")
    changelog.append_once(
        load, diff_df.filter("withdrawn IS NOT NULL").select("*", *partition_cols)
    )

    def apply_changes(stored_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        deletes_df, inserts_df = (
            changes_df.filter(col("withdrawn") == flag).select(*columns)
            for flag in (True, False)
        )
        return stored_df.subtract(deletes_df).union(inserts_df)

    changelog_df = changelog.read_partitions(
        table.spark.range(1).select(*partition_cols)
    )
    table.merge(load, changelog_df, apply_changes, may_empty=True)
    return changelog_df
