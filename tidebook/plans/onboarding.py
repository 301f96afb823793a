"""Backfill historical data for newly enabled markets."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from tidebook.operators.silver import silver_book
from tidebook.plans.lake import Lake
from tidebook.plans.layers import daily_gold_step
from tidebook.schemas import DATE_AND_SYMBOL
from tidebook.session import broadcast_if_small


def backfill_markets(lake: Lake, bronze: DataFrame) -> None:
    """Backfill silver and daily gold with ``bronze`` rows that are valid under current settings but not in silver.

    The silver stream must already have processed all of ``bronze``, under any settings. Complete partitions are
    skipped, so a rerun adds only the rows that an interrupted backfill missed.
    The 30-second table picks up the new rows on its next update.
    """
    silver = lake.silver_book
    silver.recover()
    valid_rows = silver_book(lake.with_settings(bronze), lake.rules).select(
        *silver.schema
    )
    silver.append(_missing_rows(valid_rows, silver.read()))
    daily_gold_step(lake).awaitTermination()


def _missing_rows(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return missing rows from partitions whose row counts differ, comparing rows only if ``target`` has some there."""
    if target.isEmpty():
        return source

    # Use a struct as a null-safe join key: structs compare equal even when their fields are null.
    join_key = struct(*DATE_AND_SYMBOL)
    source_counts, target_counts = (
        df.groupBy(join_key.alias("partition")).count() for df in (source, target)
    )
    incomplete = broadcast_if_small(
        source_counts.join(target_counts, ["partition", "count"], "left_anti")
    )
    expected, existing = (
        df.join(incomplete, join_key == col("partition"), "left_semi")
        for df in (source, target)
    )
    return expected if existing.isEmpty() else expected.exceptAll(existing)
