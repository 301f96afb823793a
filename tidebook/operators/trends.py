"""Trends and signals in the 30-second series.

Unless documented otherwise, functions take window totals: the output of ``kpis.aggregate_by_window``, or the
stored 30-second gold table.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_repeat,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    sequence,
    size,
    stddev_samp,
    struct,
    when,
    zip_with,
)

from tidebook.functions.amounts import notional_difference, unrounded_intent, vwap
from tidebook.functions.clock import (
    HOUR,
    MICROS_PER_SECOND,
    micros_between,
    overlapping_periods,
    add_seconds,
    utc_date,
)
from tidebook.operators.kpis import WINDOW_KEYS, select_buy_intent, with_ratios
from tidebook.operators.machines import StateMachine, run_state_machine
from tidebook.operators.series import (
    merge_intervals,
    with_bounded_window_columns,
    with_row_index,
    with_previous,
)
from tidebook.schemas import RATIO
from tidebook.settings import WINDOW_SECONDS

_PERCENT_TYPE = "decimal(18,6)"
_TREND_DIRECTIONS = ("bullish", "bearish")


def forward_fill_gaps(windows: DataFrame, max_age_seconds: int = 300) -> DataFrame:
    """Return buy and sell VWAP per window, forward-filling missing windows for up to ``max_age_seconds``."""
    observed = with_ratios(windows).select(*WINDOW_KEYS, "vwap_buy", "vwap_sell")
    # Each window emits its own row and fills the preceding gap, so nothing is filled after a symbol's last window.
    gap_seconds = (
        micros_between("previous.window_start", "window_start") / MICROS_PER_SECOND
    )
    ages = sequence(lit(0), lit(max_age_seconds), lit(WINDOW_SECONDS))
    source = when(col("age_seconds") > 0, col("previous")).otherwise(
        struct("window_start", "vwap_buy", "vwap_sell")
    )
    return (
        with_previous(observed, ["symbol"], "window_start", ["vwap_buy", "vwap_sell"])
        .withColumn("age_seconds", explode(ages))
        .filter((col("age_seconds") == 0) | (col("age_seconds") < gap_seconds))
        .withColumn("source", source)
        .withColumn(
            "window_start", add_seconds("source.window_start", col("age_seconds"))
        )
        .select(*WINDOW_KEYS, "source.vwap_buy", "source.vwap_sell", "age_seconds")
    )


def compute_running_daily_vwap(windows: DataFrame) -> DataFrame:
    """Compute each side's per-window VWAP and running VWAP since midnight UTC. A day has at most 2,880 windows."""
    unpivot_sides = "stack(2, 'buy', total_buy_notional, buy_size, 'sell', total_sell_notional, sell_size)"
    daily_window = Window.partitionBy(
        "symbol", "side", utc_date("window_start")
    ).orderBy("window_start")
    return (
        windows.selectExpr(*WINDOW_KEYS, f"{unpivot_sides} AS (side, notional, size)")
        .filter(col("size").isNotNull())
        .select(
            "symbol",
            "side",
            "window_start",
            vwap("notional", "size").alias("window_vwap"),
            F.sum("notional").over(daily_window).alias("running_notional"),
            F.sum("size").over(daily_window).alias("running_size"),
        )
        .withColumn("running_vwap", vwap("running_notional", "running_size"))
    )


def compute_sliding_totals(windows: DataFrame, length_seconds: int) -> DataFrame:
    """Sum notional per side and whale counts over sliding windows of ``length_seconds`` with a 30-second slide."""
    earliest_start = add_seconds("window_start", WINDOW_SECONDS - length_seconds)
    return (
        windows.withColumn(
            "window_start",
            explode(
                overlapping_periods(earliest_start, "window_start", WINDOW_SECONDS)
            ),
        )
        .groupBy(*WINDOW_KEYS)
        .agg(
            F.sum("total_buy_notional").alias("total_buy_notional"),
            F.sum("total_sell_notional").alias("total_sell_notional"),
            F.sum(col("buy_whale_orders") + col("sell_whale_orders")).alias(
                "whale_orders"
            ),
        )
    )


def detect_trend_regimes(windows: DataFrame) -> DataFrame:
    """Merge consecutive bullish, bearish or neutral windows into regimes, split at missing or one-sided windows."""
    buy = col("total_buy_notional")
    sell = col("total_sell_notional")
    trend = (
        when(buy > sell, "bullish")
        .when(buy < sell, "bearish")
        .when(buy == sell, "neutral")
    )
    intervals = windows.filter(trend.isNotNull()).select(
        "symbol",
        col("window_start").alias("regime_start"),
        add_seconds("window_start", WINDOW_SECONDS).alias("regime_end"),
        trend.alias("trend"),
        lit(1).alias("windows"),
        buy.alias("buy_notional"),
        sell.alias("sell_notional"),
    )
    sums = dict.fromkeys(("windows", "buy_notional", "sell_notional"), F.sum)
    regimes = merge_intervals(
        intervals,
        ["symbol", "trend"],
        "regime_start",
        "regime_end",
        sums,
        overhang_seconds=0,
    )
    return regimes.select(*intervals.columns)


def compute_market_breadth(windows: DataFrame, markets: DataFrame) -> DataFrame:
    """Compute per-window sentiment across enabled, two-sided markets, with the top and bottom symbols by delta."""
    delta = col("delta")
    intent = unrounded_intent(F.sum("total_buy_notional"), F.sum("total_sell_notional"))
    return (
        windows.join(markets.filter("enabled"), "symbol", "left_semi")
        .dropna(subset=["total_buy_notional", "total_sell_notional"])
        .withColumn(
            "delta", notional_difference("total_buy_notional", "total_sell_notional")
        )
        .groupBy("window_start")
        .agg(
            count("*").alias("symbols"),
            count_if(delta > 0).alias("bullish_symbols"),
            count_if(delta < 0).alias("bearish_symbols"),
            intent.alias("market_intent_percent"),
            F.min(struct(-delta, "symbol"))["symbol"].alias("top_symbol"),
            F.min(struct(delta, "symbol"))["symbol"].alias("bottom_symbol"),
        )
    )


def detect_intent_anomalies(
    windows: DataFrame,
    baseline_seconds: int = HOUR,
    min_windows: int = 5,
    z_threshold: float = 3,
) -> DataFrame:
    """Flag windows whose buy intent is over ``z_threshold`` standard deviations from the symbol's trailing mean."""

    def compute_baseline(window_spec: WindowSpec) -> dict[str, Column]:
        trailing_frame = window_spec.rangeBetween(
            -baseline_seconds * MICROS_PER_SECOND, -1
        )
        return {
            "baseline_windows": count("*").over(trailing_frame),
            "baseline_mean": avg("intent").over(trailing_frame),
            "baseline_stddev": stddev_samp("intent").over(trailing_frame),
        }

    series = select_buy_intent(windows).withColumn(
        "intent", col("buy_intent_percent").cast("double")
    )
    has_baseline = col("baseline_windows") >= min_windows
    mean = col("baseline_mean")
    stddev = col("baseline_stddev")
    is_outlier = (stddev > 0) & (F.abs(col("intent") - mean) > z_threshold * stddev)
    return (
        with_bounded_window_columns(
            series, ["symbol"], "window_start", -baseline_seconds, compute_baseline
        )
        .withColumns(
            {
                "baseline_mean": when(has_baseline, mean),
                "baseline_stddev": when(has_baseline, stddev),
            }
        )
        .withColumn("is_anomaly", coalesce(is_outlier, lit(False)))
        .drop("intent")
    )


def detect_intent_change_points(
    windows: DataFrame, slack: int = 5, alarm_level: int = 30
) -> DataFrame:
    """Return the alarms of a two-sided CUSUM (Page, 1954) over buy intent deviations beyond 50 +/- ``slack``."""

    def compute_cusums(state: Column, point: Column) -> tuple[Column, Column]:
        deviation = point["intent"] - 50
        return (
            state["bullish"] + deviation - slack,
            state["bearish"] - deviation - slack,
        )

    def build_state(bullish: Column, bearish: Column) -> Column:
        clamped = (
            greatest(total, lit(0)).cast(_PERCENT_TYPE) for total in (bullish, bearish)
        )
        return struct(
            *(total.alias(name) for total, name in zip(clamped, _TREND_DIRECTIONS))
        )

    def is_alarm(state: Column, point: Column) -> Column:
        return greatest(*compute_cusums(state, point)) > alarm_level

    def update_state(state: Column, point: Column) -> Column:
        return when(is_alarm(state, point), initial_state).otherwise(
            build_state(*compute_cusums(state, point))
        )

    def summarize_points(points: Column) -> Column:
        def step(acc: Column, point: Column) -> Column:
            return zip_with(
                acc, array(*compute_cusums(initial_state, point)), _update_cusum_summary
            )

        is_constant = array_min(points["intent"]) == array_max(points["intent"])
        return struct(
            aggregate(
                points,
                array_repeat(_cusum_summary(*[lit(0)] * 4), len(_TREND_DIRECTIONS)),
                step,
            ).alias("drifts"),
            when(is_constant, array(*compute_cusums(initial_state, points[0]))).alias(
                "constant_steps"
            ),
            size(points).alias("length"),
        )

    def fast_forward_constant(state: Column, summary: Column) -> Column:
        """Return the end state for constant intent. Alarms are periodic, so only windows after the last one matter."""
        steps = {
            name: summary["constant_steps"][index]
            for index, name in enumerate(_TREND_DIRECTIONS)
        }

        def count_windows_to_alarm(start: Column) -> Column:
            counts = (
                when(step > 0, floor((alarm_level - start[name]) / step))
                for name, step in steps.items()
            )
            return least(*counts) + 1

        remaining_windows = (
            summary["length"] - count_windows_to_alarm(state)
        ) % count_windows_to_alarm(initial_state)
        return build_state(
            *(step * remaining_windows.cast("int") for step in steps.values())
        )

    def fast_forward(state: Column, summary: Column) -> Column:
        sides = [
            (state[name], summary["drifts"][index])
            for index, name in enumerate(_TREND_DIRECTIONS)
        ]
        peak = greatest(
            *(greatest(start + drift["rise"], drift["peak"]) for start, drift in sides)
        )
        final_sums = (
            greatest(start + drift["change"], drift["end"]) for start, drift in sides
        )
        no_alarm_state = when(peak <= alarm_level, build_state(*final_sums))
        return no_alarm_state.when(
            summary["constant_steps"].isNotNull(), fast_forward_constant(state, summary)
        )

    initial_state = build_state(lit(0), lit(0))
    series = select_buy_intent(windows).select(
        *WINDOW_KEYS, col("buy_intent_percent").cast(_PERCENT_TYPE).alias("intent")
    )
    series = with_row_index(series, ["symbol"], "window_start")
    bullish, bearish = compute_cusums(col("state"), col("point"))
    machine = StateMachine(
        initial_state,
        update_state,
        is_alarm,
        summarize_points,
        fast_forward,
        restarts=True,
    )
    alarms = run_state_machine(series, ["symbol"], "window_start", machine).select(
        "symbol",
        "point.window_start",
        when(bullish > bearish, "bullish").otherwise("bearish").alias("direction"),
        greatest(bullish, bearish).cast(RATIO).alias("score"),
        "point.position",
    )
    return (
        with_previous(alarms, ["symbol"], "window_start", ["position"])
        .withColumn(
            "windows_since_reset",
            col("position") - coalesce("previous.position", lit(-1)),
        )
        .drop("position", "previous")
    )


def filter_signal_windows(
    series: DataFrame, bullish_threshold: int = 60, bearish_threshold: int = 40
) -> DataFrame:
    """Keep windows with a bullish or bearish ``signal``. Takes the output of ``kpis.select_buy_intent``.

    Intent between the two thresholds produces no signal, which prevents flapping around the midpoint.
    """
    intent = col("buy_intent_percent")
    signal = when(intent >= bullish_threshold, "bullish").when(
        intent <= bearish_threshold, "bearish"
    )
    return series.select(*WINDOW_KEYS, signal.alias("signal"), intent).filter(
        isnotnull("signal")
    )


def detect_signal_reversals(signal_windows: DataFrame) -> DataFrame:
    """Return the rows of ``filter_signal_windows`` where the signal changes, with the time of the previous change."""
    reversals = (
        with_previous(signal_windows, ["symbol"], "window_start", ["signal"])
        .filter("signal IS DISTINCT FROM previous.signal")
        .drop("previous")
    )
    return (
        with_previous(reversals, ["symbol"], "window_start")
        .withColumn("previous_signal_start", col("previous.window_start"))
        .drop("previous")
    )


def _cusum_summary(
    change: Column, max_prefix_sum: Column, end: Column, peak: Column
) -> Column:
    """Build a struct summarizing the effect of a sequence of steps on a CUSUM clamped at 0, assuming no alarm resets.

    The ``change`` field is the sum of the steps and ``rise`` is their maximum prefix sum. ``end`` and ``peak`` are
    the final and maximum values of a CUSUM that starts at 0.
    """
    fields = {"change": change, "rise": max_prefix_sum, "end": end, "peak": peak}
    return struct(
        *(value.cast(_PERCENT_TYPE).alias(name) for name, value in fields.items())
    )


def _update_cusum_summary(drift: Column, step: Column) -> Column:
    change = drift["change"] + step
    end = greatest(drift["end"] + step, lit(0))
    return _cusum_summary(
        change, greatest(drift["rise"], change), end, greatest(drift["peak"], end)
    )
