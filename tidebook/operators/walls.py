"""Whale order and order book wall analytics.

A whale is a single row whose notional exceeds the threshold. A wall is an aggregated price level that exceeds it.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lit,
    row_number,
    struct,
    when,
)

from tidebook.functions.amounts import (
    price_priority_key,
    by_side,
    truncate_to_significant_digits,
    safe_divide,
)
from tidebook.functions.clock import utc_date
from tidebook.operators.kpis import is_whale
from tidebook.operators.series import Aggregate, merge_intervals
from tidebook.operators.snapshots import (
    LEVEL,
    SNAPSHOT,
    SNAPSHOT_SIDE,
    aggregate_levels,
    compute_price_ranges,
    timed,
    with_next_snapshot,
)
from tidebook.settings import SNAPSHOT_GAP_SECONDS, WHALE_NOTIONAL

WALL_KEYS = ("symbol", "side", "price")


def whale_rows(silver: DataFrame, threshold: int = WHALE_NOTIONAL) -> DataFrame:
    """Return each whale with its share of its snapshot side's notional. Only whales and side totals are shuffled."""
    book_rows = timed(silver)
    side_totals = book_rows.groupBy(*SNAPSHOT_SIDE).agg(
        F.sum("notional_value").alias("side_notional")
    )
    share = safe_divide("notional_value", "side_notional").alias("side_share")
    whales = book_rows.filter(is_whale(threshold)).join(
        side_totals, list(SNAPSHOT_SIDE)
    )
    return whales.select(*LEVEL, "size", "total_orders", "notional_value", share)


def get_whale_levels(silver: DataFrame, whale_condition: Column) -> DataFrame:
    """Return the max ``notional_value`` and ``total_orders`` per level, over rows matching ``whale_condition``."""
    whales = timed(silver).filter(whale_condition)
    return whales.groupBy(*LEVEL).agg(
        *(F.max(name).alias(name) for name in ("notional_value", "total_orders"))
    )


def whale_leaderboard(
    silver: DataFrame, top_n: int = 10, threshold: int = WHALE_NOTIONAL
) -> DataFrame:
    """Return the ``top_n`` whale prices by peak notional per symbol and day, ranking each side and price once."""
    earliest_peak = F.min(struct(-col("notional_value"), "book_time"))["book_time"]
    rank_window = Window.partitionBy("book_date", "symbol").orderBy(
        desc("peak_notional"), "peak_time", "side", "price"
    )
    return (
        get_whale_levels(silver, is_whale(threshold))
        .groupBy(utc_date("book_time").alias("book_date"), *WALL_KEYS)
        .agg(
            F.max("notional_value").alias("peak_notional"),
            earliest_peak.alias("peak_time"),
            count("*").alias("sightings"),
        )
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select(
            "book_date",
            "symbol",
            "place",
            "side",
            "price",
            "peak_notional",
            "peak_time",
            "sightings",
        )
    )


def find_frequent_whale_zones(
    silver: DataFrame,
    min_percent: int = 2,
    digits: int = 3,
    threshold: int = WHALE_NOTIONAL,
) -> DataFrame:
    """Return the price zones that contain at least ``min_percent`` of a symbol's whales.

    Three significant digits allow only 900 zones per power of ten, so exact counts take no more space than a
    frequency sketch would and ``estimated_whales`` is exact.
    """
    return (
        silver.filter(is_whale(threshold))
        .groupBy(
            "symbol",
            truncate_to_significant_digits("price", digits).alias("zone_price"),
        )
        .agg(count("*").alias("estimated_whales"))
        .withColumn(
            "symbol_whales",
            F.sum("estimated_whales").over(Window.partitionBy("symbol")),
        )
        .filter(col("estimated_whales") * 100 >= col("symbol_whales") * min_percent)
    )


def classify_wall_outcomes(
    levels: DataFrame, price_ranges: DataFrame, threshold: int = WHALE_NOTIONAL
) -> DataFrame:
    """Label each wall in ``levels`` with its ``outcome`` in the symbol's snapshot at ``next_time``.

    The outcome is ``held`` if the level is still a wall, ``shrunk`` if it remains but is no longer a wall,
    ``broken`` if the side's best price has moved past it, ``out_of_view`` if it is beyond the visible depth, and
    ``pulled`` if it is missing from within the visible range. It is ``unknown`` if an outage follows or the next
    snapshot lacks that side. ``price_ranges`` is the output of ``compute_price_ranges`` for all snapshots.
    """
    price_ranges = with_next_snapshot(
        price_ranges, ["best_bid", "deepest_bid", "best_ask", "deepest_ask"]
    )
    next_levels = levels.selectExpr(
        *WALL_KEYS, "book_time AS next_time", "notional AS next_notional"
    )
    outcome = (
        when(col("next_best_price").isNull(), "unknown")
        .when(col("next_notional") > threshold, "held")
        .when(col("next_notional").isNotNull(), "shrunk")
        .when(price_priority_key() < price_priority_key("next_best_price"), "broken")
        .when(
            price_priority_key()
            > price_priority_key(by_side("next.deepest_bid", "next.deepest_ask")),
            "out_of_view",
        )
        .otherwise("pulled")
    )
    return (
        levels.filter(col("notional") > threshold)
        .join(price_ranges, list(SNAPSHOT))
        .withColumns(
            {
                "best_price": by_side("best_bid", "best_ask"),
                "next_time": col("next.book_time"),
                "next_best_price": by_side("next.best_bid", "next.best_ask"),
            }
        )
        .join(next_levels, ["next_time", *WALL_KEYS], "left")
        .withColumn("outcome", outcome)
        .drop("next")
    )


def count_wall_outcomes(
    silver: DataFrame, threshold: int = WHALE_NOTIONAL
) -> DataFrame:
    """Count walls and sum their notional by symbol, day, side and outcome."""
    return (
        classify_wall_outcomes(
            aggregate_levels(silver), compute_price_ranges(silver), threshold
        )
        .groupBy("symbol", utc_date("book_time").alias("book_date"), "side", "outcome")
        .agg(count("*").alias("walls"), F.sum("notional").alias("total_notional"))
    )


def merge_wall_observations(
    walls: DataFrame, extra_aggregates: Mapping[str, Aggregate] | None = None
) -> DataFrame:
    """Merge a wall's observations in consecutive snapshots into one interval. Requires a ``next_time`` column."""
    intervals = walls.withColumns(
        {
            "first_seen": col("book_time"),
            "reach": coalesce("next_time", "book_time"),
            "last_seen": col("book_time"),
            "snapshots": lit(1),
            "peak_notional": col("notional"),
        }
    )
    aggregates = {
        "last_seen": F.max,
        "snapshots": F.sum,
        "peak_notional": F.max,
        **(extra_aggregates or {}),
    }
    return merge_intervals(
        intervals, WALL_KEYS, "first_seen", "reach", aggregates, SNAPSHOT_GAP_SECONDS
    ).drop("reach")


def compute_wall_lifetimes(
    silver: DataFrame, threshold: int = WHALE_NOTIONAL
) -> DataFrame:
    """Return one row per wall lifetime: a run of consecutive snapshots with a wall at the same price."""
    snapshot_times = with_next_snapshot(timed(silver).select(*SNAPSHOT).distinct())
    walls = (
        aggregate_levels(silver)
        .filter(col("notional") > threshold)
        .join(snapshot_times, list(SNAPSHOT))
    )
    return merge_wall_observations(walls.withColumn("next_time", col("next.book_time")))
