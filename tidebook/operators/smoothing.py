"""Exponential moving averages (EMAs) over whole series, computed in parallel in daily blocks."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    expr,
    inline,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from tidebook.functions.amounts import safe_divide, unrounded_notional
from tidebook.functions.clock import DAY, period_start
from tidebook.operators.kpis import tumbling_window_start
from tidebook.operators.machines import propagate_block_states, scan_states
from tidebook.operators.series import with_prefix_aggregate
from tidebook.operators.snapshots import timed
from tidebook.session import materialize


def with_exponential_moving_averages(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    spans: Mapping[str, int],
) -> DataFrame:
    """Add an EMA column for each of ``spans``, seeded with the first value and using ``alpha = 2 / (span + 1)``.

    ``df`` must have one row per key and window. A day's final EMA is its starting EMA times a known decay factor,
    plus the EMA of that day seeded with 0. Those two numbers per day are enough to derive each day's starting state.
    """
    if min(spans.values()) < 1:
        raise ValueError(f"Spans must be at least 1: {dict(spans)}")
    alphas = {name: 2 / (span + 1) for name, span in spans.items()}

    def build_state(ema_fn: Callable[[str], Column]) -> Column:
        return struct(*(ema_fn(name).cast("double").alias(name) for name in alphas))

    def update_state(state: Column, point: Column) -> Column:
        return build_state(
            lambda name: coalesce(
                state[name] + (point[value_col] - state[name]) * alphas[name],
                point[value_col],
            )
        )

    def apply_block_summary(state: Column, summary: Column) -> Column:
        def compute_final_ema(name: str) -> Column:
            ema = (
                state[name] * F.pow(1 - alphas[name], summary["length"])
                + summary["from_zero"][name]
            )
            return coalesce(ema, summary["as_first"][name])

        return build_state(compute_final_ema)

    null_state = build_state(lambda _: lit(None))
    zero_state = build_state(lambda _: lit(0))
    point = struct(
        time_col, *(name for name in df.columns if name not in (*keys, time_col))
    )
    # Wrap the keys in a struct to make the join null-safe.
    daily_blocks = materialize(
        df.groupBy(
            struct(*keys).alias("series"), period_start(time_col, DAY).alias("block")
        ).agg(sort_array(collect_list(point)).alias("points"))
    )
    block_emas = {
        "from_zero": aggregate("points", zero_state, update_state),
        "as_first": aggregate("points", null_state, update_state),
    }
    summaries = daily_blocks.withColumns({"length": size("points"), **block_emas}).drop(
        "points"
    )
    entry_states = propagate_block_states(
        summaries, ["series"], null_state, apply_block_summary
    )
    state_point_pairs = arrays_zip(
        scan_states("points", col("entry"), update_state), "points"
    )
    return (
        daily_blocks.join(entry_states, ["series", "block"])
        .select("series", inline(state_point_pairs).alias("state", "point"))
        .select(
            "series.*",
            "point.*",
            update_state(col("state"), col("point")).alias("_averages"),
        )
        .select(*df.columns, "_averages.*")
    )


def detect_vwap_crossovers(
    silver: DataFrame, fast_span: int = 12, slow_span: int = 26, tolerance: float = 1e-6
) -> DataFrame:
    """Compute fast and slow EMAs of each side's VWAP, classify the trend and flag the windows where they cross."""
    keys = ("symbol", "side")
    vwaps = (
        timed(silver)
        .groupBy(*keys, tumbling_window_start("book_time"))
        .agg(safe_divide(F.sum(unrounded_notional()), F.sum("size")).alias("vwap"))
    )
    spans = {"ema_fast": fast_span, "ema_slow": slow_span}
    ema_diff = col("ema_fast") - col("ema_slow")
    threshold = col("ema_slow") * tolerance
    trends = with_exponential_moving_averages(
        vwaps, keys, "window_start", "vwap", spans
    ).withColumn(
        "trend",
        when(ema_diff > threshold, "up")
        .when(ema_diff < -threshold, "down")
        .otherwise("flat"),
    )
    is_trending = col("trend") != "flat"
    trend_point = when(is_trending, struct("window_start", "trend"))
    return (
        with_prefix_aggregate(
            trends, keys, "window_start", "last_move", F.max, trend_point
        )
        .withColumn("crossed", is_trending & expr("(trend <> last_move.trend) IS TRUE"))
        .drop("last_move")
    )
