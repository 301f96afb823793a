"""Order-book depth and liquidity metrics. Each function takes silver order-book rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    dense_rank,
    explode,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    when,
)

from tidebook.functions.amounts import (
    BASIS_POINTS,
    SIDES,
    truncate_to_significant_digits,
    on_side,
    safe_divide,
    unrounded_intent,
    unrounded_notional,
)
from tidebook.functions.clock import (
    MICROS_PER_SECOND,
    micros_between,
    period_start,
    utc_date,
)
from tidebook.operators.kpis import tumbling_window_start
from tidebook.operators.snapshots import (
    LEVEL,
    SNAPSHOT,
    SNAPSHOT_SIDE,
    get_best_quotes,
    best_price_first_window,
    aggregate_levels,
    timed,
    with_next_snapshot,
)
from tidebook.schemas import NOTIONAL, TOTAL_SIZE


def compute_depth_curves(silver: DataFrame) -> DataFrame:
    """Rank each level from the top of the book and compute its cumulative size and notional."""
    side_window = best_price_first_window()
    cumulative_window = side_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return aggregate_levels(silver).select(
        *LEVEL,
        col("size").cast(TOTAL_SIZE),
        "notional",
        row_number().over(side_window).alias("level_rank"),
        F.sum("size").over(cumulative_window).alias("cumulative_size"),
        F.sum("notional").over(cumulative_window).alias("cumulative_notional"),
    )


def compute_top_of_book(silver: DataFrame) -> DataFrame:
    """Compute each snapshot's best bid and ask, spread, mid price and microprice (size-weighted mid price)."""
    bid, ask, bid_size, ask_size = (
        col(name).cast("double")
        for name in ("best_bid", "best_ask", "bid_size", "ask_size")
    )
    spread = col("best_ask") - col("best_bid")
    mid = (col("best_bid") + col("best_ask")).cast("double") / 2
    return get_best_quotes(silver).withColumns(
        {
            "bid_size": col("bid_size").cast(TOTAL_SIZE),
            "ask_size": col("ask_size").cast(TOTAL_SIZE),
            "spread": spread,
            "mid_price": mid,
            "spread_bps": BASIS_POINTS * safe_divide(spread, mid),
            "microprice": safe_divide(
                bid * ask_size + ask * bid_size, bid_size + ask_size
            ),
        }
    )


def depth_imbalance(
    silver: DataFrame, depths: Sequence[int] = (1, 5, 10, 50)
) -> DataFrame:
    """Compute notional and buy intent per window over the top N levels, for each N in ``depths``."""
    ranked = aggregate_levels(silver).withColumn(
        "level_rank", row_number().over(best_price_first_window())
    )
    tier = coalesce(
        *(when(col("level_rank") <= depth, depth) for depth in sorted(depths))
    )
    return (
        ranked.filter(col("level_rank") <= max(depths))
        .groupBy(*SNAPSHOT_SIDE, tier.alias("tier"))
        .agg(F.sum("notional").alias("notional"))
        .withColumn("depth", explode(lit(list(depths))))
        .filter("tier <= depth")
        .groupBy("symbol", tumbling_window_start("book_time"), "depth")
        .agg(
            *(
                F.sum(on_side(side, "notional")).alias(f"{side}_notional")
                for side in SIDES
            )
        )
        .withColumn(
            "buy_intent_percent", unrounded_intent("buy_notional", "sell_notional")
        )
    )


def depth_bands(
    silver: DataFrame, bands_bps: Sequence[int] = (10, 25, 50, 100)
) -> DataFrame:
    """Compute level count and notional in each band around the mid price, for snapshots with a positive spread."""
    snapshot_window = Window.partitionBy(*SNAPSHOT)
    best_quotes = {
        "best_bid": F.max(on_side("buy", "price")).over(snapshot_window),
        "best_ask": F.min(on_side("sell", "price")).over(snapshot_window),
    }
    # Double and scale both sides of the comparison to avoid division and rounding.
    twice_mid = col("best_bid") + col("best_ask")
    scaled_distance = F.abs(col("price") * 2 - twice_mid) * BASIS_POINTS
    narrowest_band = coalesce(
        *(
            when(col("distance") <= col("twice_mid") * band, band)
            for band in sorted(bands_bps)
        )
    )

    def sum_within_band(side: str, col_name: str) -> Column:
        total = F.sum(
            when(col("narrowest") <= col("band_bps"), on_side(side, col_name))
        )
        return coalesce(total, lit(0)).alias(f"{side}_{col_name}")

    return (
        aggregate_levels(silver)
        .withColumns(best_quotes)
        .filter("best_bid < best_ask")
        .withColumns({"twice_mid": twice_mid, "distance": scaled_distance})
        .groupBy(*SNAPSHOT_SIDE, narrowest_band.alias("narrowest"))
        .agg(count("*").alias("levels"), F.sum("notional").alias("notional"))
        .withColumn("band_bps", explode(lit(list(bands_bps))))
        .groupBy(*SNAPSHOT, "band_bps")
        .agg(
            *(
                sum_within_band(side, col_name)
                for col_name in ("levels", "notional")
                for side in SIDES
            )
        )
    )


def compute_fill_costs(
    silver: DataFrame, order_notionals: Sequence[int] = (10_000, 100_000, 1_000_000)
) -> DataFrame:
    """Simulate filling a market order of each notional against each side of a snapshot, best price first."""
    preceding_window = best_price_first_window().rowsBetween(
        Window.unboundedPreceding, -1
    )
    remaining = col("order_notional") - col("taken_before").cast("decimal(32,13)")
    filled_size = when(col("notional") <= remaining, col("size")).otherwise(
        safe_divide(remaining, "price")
    )
    filled_notional = least(F.sum("notional"), col("order_notional").cast(NOTIONAL))
    return (
        aggregate_levels(silver)
        .withColumns(
            {
                "taken_before": coalesce(
                    F.sum("notional").over(preceding_window), lit(0)
                ),
                "level_rank": row_number().over(best_price_first_window()),
            }
        )
        .withColumn(
            "order_notional", explode(lit(list(order_notionals)).cast("array<bigint>"))
        )
        .filter("taken_before < order_notional")
        .groupBy(*SNAPSHOT_SIDE, "order_notional")
        .agg(
            filled_notional.alias("filled_notional"),
            (filled_notional == col("order_notional")).alias("fully_filled"),
            F.max("level_rank").alias("levels_used"),
            min_by("price", "level_rank").alias("best_price"),
            max_by("price", "level_rank").alias("worst_price"),
            safe_divide(filled_notional, F.sum(filled_size)).alias("average_price"),
        )
    )


def liquidity_heatmap(
    silver: DataFrame, period_seconds: int = 300, significant_digits: int = 4
) -> DataFrame:
    """Aggregate resting notional by period and price bucket. Snapshots without the bucket count as 0 in the mean."""
    period_window = Window.partitionBy("symbol", "period_start")
    return (
        timed(silver)
        .groupBy(
            *SNAPSHOT_SIDE,
            truncate_to_significant_digits("price", significant_digits).alias(
                "price_bucket"
            ),
        )
        .agg(F.sum("notional_value").alias("notional"))
        .withColumn("period_start", period_start("book_time", period_seconds))
        .withColumn(
            "snapshot_number", dense_rank().over(period_window.orderBy("book_time"))
        )
        .groupBy("symbol", "period_start", "side", "price_bucket")
        .agg(
            F.sum("notional").alias("total_notional"),
            count("*").alias("snapshots_present"),
            F.max("snapshot_number").alias("snapshot_number"),
        )
        .withColumn("snapshots", F.max("snapshot_number").over(period_window))
        .withColumn("mean_notional", safe_divide("total_notional", "snapshots"))
        .drop("snapshot_number", "snapshots")
    )


def time_weighted_liquidity(
    silver: DataFrame, max_weight_seconds: int = 60
) -> DataFrame:
    """Compute daily mean depth, weighting snapshots by duration so that polling frequency does not bias it."""
    depths = (
        timed(silver)
        .groupBy(*LEVEL)
        .agg(F.max(unrounded_notional()).alias("notional"))
        .groupBy(*SNAPSHOT)
        .agg(
            *(
                F.sum(on_side(side, "notional").otherwise(0)).alias(side)
                for side in SIDES
            )
        )
    )
    weight = coalesce(
        micros_between("book_time", "next.book_time"),
        lit(max_weight_seconds * MICROS_PER_SECOND),
    )
    means = (
        safe_divide(F.sum(col(side) * weight), F.sum(weight)).alias(
            f"mean_{side}_notional"
        )
        for side in SIDES
    )
    return (
        with_next_snapshot(depths, within=max_weight_seconds)
        .groupBy("symbol", utc_date("book_time").alias("book_date"))
        .agg(
            count("*").alias("snapshots"),
            (F.sum(weight) / MICROS_PER_SECOND).alias("covered_seconds"),
            *means,
        )
        .withColumn(
            "buy_intent_percent",
            unrounded_intent("mean_buy_notional", "mean_sell_notional"),
        )
    )
