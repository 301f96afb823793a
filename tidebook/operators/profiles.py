"""Distribution statistics over long histories, used to choose thresholds and estimate cost."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    sequence,
    when,
    xxhash64,
)

from tidebook.functions.clock import utc_date, utc_hour
from tidebook.operators.kpis import is_whale
from tidebook.operators.quantiles import exact_quantiles, approx_quantiles
from tidebook.operators.silver import is_valid_quote, with_spread
from tidebook.operators.snapshots import timed
from tidebook.session import materialize
from tidebook.settings import WHALE_NOTIONAL

LEVEL_SKETCHES_SCHEMA = {
    "symbol": "string",
    "book_date": "date",
    "row_count": "bigint",
    "sketch": "binary",
}

# 2^14 registers take 8 KB at most and give a standard error below one percent.
_SKETCH_BITS = 14


def estimate_notional_percentiles(
    silver: DataFrame, threshold: int = WHALE_NOTIONAL
) -> DataFrame:
    """Return approximate notional percentiles and exact row and whale counts per symbol and side."""
    return approx_quantiles(
        silver,
        ["symbol", "side"],
        "notional_value",
        {"p50_notional": 0.5, "p90_notional": 0.9, "p99_notional": 0.99},
        count("*").alias("row_count"),
        count_if(is_whale(threshold)).alias("whale_rows"),
    )


def compute_hourly_spread_percentiles(ticks: DataFrame) -> DataFrame:
    """Compute bid-ask spread percentiles per symbol and UTC hour of the day.

    Spreads are small multiples of the tick size, so their cardinality is low. Counting each distinct value
    takes less space than a sketch and gives exact percentiles.
    """
    keys = ["symbol", "hour_of_day"]
    spread_counts = materialize(
        with_spread(ticks.dropna(subset=["symbol", "time"]).filter(is_valid_quote()))
        .groupBy("symbol", utc_hour("time").alias("hour_of_day"), "bid_ask_spread")
        .agg(count("*").alias("occurrences"))
    )
    probabilities = {"p50_spread": 0.5, "p95_spread": 0.95, "p99_spread": 0.99}
    return (
        spread_counts.groupBy(*keys)
        .agg(
            F.sum("occurrences").alias("quotes"),
            F.max("bid_ask_spread").alias("max_spread"),
        )
        .join(
            exact_quantiles(spread_counts, keys, "bid_ask_spread", probabilities), keys
        )
    )


def level_sketches(silver: DataFrame) -> DataFrame:
    """Return the row count and a HyperLogLog sketch of distinct (side, price, size) tuples per symbol and day."""
    sketch = hll_sketch_agg(xxhash64("side", "price", "size"), _SKETCH_BITS)
    return (
        timed(silver)
        .groupBy("symbol", utc_date("book_time").alias("book_date"))
        .agg(count("*").alias("row_count"), sketch.alias("sketch"))
    )


def estimate_distinct_levels(sketches: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate distinct levels per day and over the trailing ``window_days``, using only the sketches."""
    is_same_day = col("age") == 0
    return (
        sketches.withColumn("age", explode(sequence(lit(0), lit(window_days - 1))))
        .groupBy("symbol", date_add("book_date", "age").alias("book_date"))
        .agg(
            F.max(when(is_same_day, col("row_count"))).alias("row_count"),
            F.max(when(is_same_day, hll_sketch_estimate("sketch"))).alias("day_levels"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("week_levels"),
        )
        .filter(isnotnull("row_count"))
    )
