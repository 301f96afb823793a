"""Sessionise whale orders into bursts per symbol and side, separated by an inactivity gap."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, greatest, least, when

from tidebook.functions.clock import DAY, period_start, overlapping_periods, add_seconds
from tidebook.operators.kpis import is_whale
from tidebook.operators.series import merge_intervals
from tidebook.operators.snapshots import timed
from tidebook.settings import WHALE_NOTIONAL

BURST_GAP_SECONDS = 60


def aggregate_burst_slots(
    silver: DataFrame,
    gap_seconds: int = BURST_GAP_SECONDS,
    threshold: int = WHALE_NOTIONAL,
) -> DataFrame:
    """Aggregate whale orders into time buckets of ``gap_seconds``, which are too short to span two bursts."""
    return (
        timed(silver)
        .filter(is_whale(threshold))
        .groupBy("symbol", "side", period_start("book_time", gap_seconds).alias("slot"))
        .agg(
            F.min("book_time").alias("first_seen"),
            F.max("book_time").alias("last_seen"),
            count("*").alias("whale_rows"),
            F.max("notional_value").alias("peak_notional"),
            F.min("price").alias("low_price"),
            F.max("price").alias("high_price"),
        )
        .drop("slot")
    )


def merge_bursts(bursts: DataFrame, gap_seconds: int = BURST_GAP_SECONDS) -> DataFrame:
    """Merge bursts of any length that overlap or are at most ``gap_seconds`` apart."""
    # Split bursts at midnight so that a multi-day burst merges with the shorter bursts in each day it spans.
    daily_segments = bursts.withColumn(
        "day", explode(overlapping_periods("first_seen", "last_seen", DAY))
    ).withColumns(
        {
            "whale_rows": when(
                col("day") <= col("first_seen"), col("whale_rows")
            ).otherwise(0),
            "first_seen": greatest("first_seen", "day"),
            "reach": add_seconds(
                least("last_seen", add_seconds("day", DAY)), gap_seconds
            ),
        }
    )
    aggregations = {
        "last_seen": F.max,
        "whale_rows": F.sum,
        "peak_notional": F.max,
        "low_price": F.min,
        "high_price": F.max,
    }
    merged = merge_intervals(
        daily_segments,
        ["symbol", "side"],
        "first_seen",
        "reach",
        aggregations,
        gap_seconds,
        DAY,
    )
    return merged.drop("reach")
