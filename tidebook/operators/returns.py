"""Analytics on 30-second trade prices: closes, returns, volatility, swings and buy intent as a predictor."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_if,
    covar_pop,
    element_at,
    explode,
    floor,
    isnotnull,
    least,
    lit,
    log1p,
    map_from_arrays,
    signum,
    sort_array,
    sqrt,
    struct,
    var_pop,
    when,
)

from tidebook.functions.amounts import (
    BASIS_POINTS,
    SIDES,
    on_side,
    safe_divide,
    unrounded_intent,
    unrounded_notional,
)
from tidebook.functions.clock import HOUR, MICROS_PER_SECOND, period_start
from tidebook.operators.kpis import (
    WINDOW_KEYS,
    select_buy_intent,
    tumbling_window_start,
)
from tidebook.operators.machines import StateMachine, run_state_machine
from tidebook.operators.series import with_bounded_window_columns, with_previous
from tidebook.operators.snapshots import timed
from tidebook.operators.trades import filter_priced_ticks
from tidebook.schemas import AMOUNT
from tidebook.settings import WINDOW_SECONDS

# Tolerance for comparing percentages or basis points, since floating-point sums depend on summation order.
_EPSILON = 1e-10


def compute_window_closes(
    ticks: DataFrame, extra_aggs: Sequence[Column] = ()
) -> DataFrame:
    """Compute the ``close`` per symbol and window: the last traded price, ordered by time and then poll ID."""
    last_trade = F.max(struct("time", "poll_id", "price"))
    return (
        filter_priced_ticks(ticks)
        .groupBy("symbol", tumbling_window_start("time"))
        .agg(last_trade["price"].alias("close"), *extra_aggs)
    )


def log_return(start_col: str, end_col: str) -> Column:
    """Compute the log return from the price in ``start_col`` to the price in ``end_col``.

    Applying ``log1p`` to the exact difference divided by the smaller price preserves precision for both tiny
    moves and very large drops.
    """
    change = col(end_col) - col(start_col)
    return signum(change) * log1p(safe_divide(F.abs(change), least(start_col, end_col)))


def with_returns(closes: DataFrame) -> DataFrame:
    """Add ``log_return``, which is null unless the immediately preceding window also has a close."""
    lagged = with_previous(
        closes, ["symbol"], "window_start", ["close"], within=WINDOW_SECONDS
    )
    return lagged.withColumn("log_return", log_return("previous.close", "close")).drop(
        "previous"
    )


def pair_with_future_closes(closes: DataFrame, horizons: Sequence[int]) -> DataFrame:
    """Pair each close with the ``later_close`` exactly ``horizon_seconds`` ahead, dropping unmatched horizons."""

    def build_future_columns(window: WindowSpec) -> dict[str, Column]:
        frames = (
            window.rangeBetween(
                horizon * MICROS_PER_SECOND, horizon * MICROS_PER_SECOND
            )
            for horizon in horizons
        )
        return {"later": array(*(F.max("close").over(frame) for frame in frames))}

    close_by_horizon = map_from_arrays(lit(list(horizons)), "later")
    return (
        with_bounded_window_columns(
            closes, ["symbol"], "window_start", max(horizons), build_future_columns
        )
        .select(
            *closes.columns,
            explode(close_by_horizon).alias("horizon_seconds", "later_close"),
        )
        .filter(isnotnull("later_close"))
    )


def realized_volatility(closes: DataFrame) -> DataFrame:
    """Compute realized volatility (root sum of squared log returns) and maximum drawdown per symbol and hour."""
    running_peak = F.max("close").over(
        Window.partitionBy("symbol", "hour_start").orderBy("window_start")
    )
    return (
        with_returns(closes)
        .withColumn("hour_start", period_start("window_start", HOUR))
        .withColumn("peak", running_peak)
        .groupBy("symbol", "hour_start")
        .agg(
            count("*").alias("closes"),
            count("log_return").alias("return_count"),
            sqrt(F.sum(col("log_return") * col("log_return"))).alias("volatility"),
            F.max(safe_divide(col("peak") - col("close"), "peak")).alias(
                "max_drawdown"
            ),
        )
    )


def detect_price_swings(
    closes: DataFrame, min_reversal: Decimal = Decimal("0.002")
) -> DataFrame:
    """Detect peaks and troughs, each confirmed by the first close that reverses by at least ``min_reversal``."""

    def build_state(is_rising: Column, point: Column) -> Column:
        return struct(is_rising.alias("rising"), point.alias("extreme"))

    def is_reversal(state: Column, point: Column) -> Column:
        extreme = state["extreme"]["close"]
        reversed_down = point["close"] <= extreme * lit(1 - min_reversal)
        reversed_up = point["close"] >= extreme * lit(1 + min_reversal)
        return when(state["rising"], reversed_down).otherwise(reversed_up)

    def update_state(state: Column, point: Column) -> Column:
        extreme = state["extreme"]["close"]
        is_new_extreme = when(state["rising"], point["close"] > extreme).otherwise(
            point["close"] < extreme
        )
        return (
            when(extreme.isNull() | is_new_extreme, build_state(state["rising"], point))
            .when(is_reversal(state, point), build_state(~state["rising"], point))
            .otherwise(state)
        )

    def find_extrema(points: Column) -> Column:
        prices = points["close"]
        positions = (
            array_position(prices, agg(prices)).cast("int")
            for agg in (array_min, array_max)
        )
        return sort_array(
            array(*(element_at(points, position) for position in positions))
        )

    def apply_block_summary(state: Column, extrema: Column) -> Column:
        # If a block's range is too narrow to contain a swing, only its lowest and highest closes affect the end state.
        is_flat = array_max(extrema["close"]) < array_min(extrema["close"]) * lit(
            1 + min_reversal
        )
        return when(is_flat, aggregate(extrema, state, update_state))

    initial_state = build_state(
        lit(True), lit(None).cast(f"struct<window_start: timestamp, close: {AMOUNT}>")
    )
    machine = StateMachine(
        initial_state, update_state, is_reversal, find_extrema, apply_block_summary
    )
    return run_state_machine(
        closes.select(*WINDOW_KEYS, "close"), ["symbol"], "window_start", machine
    ).select(
        "symbol",
        "state.extreme.window_start",
        when(col("state.rising"), "peak").otherwise("trough").alias("kind"),
        col("state.extreme.close").alias("price"),
        col("point.window_start").alias("confirmed_at"),
    )


def compute_forward_returns(
    windows: DataFrame, closes: DataFrame, horizons: Sequence[int] = (30, 60, 300)
) -> DataFrame:
    """Summarize forward price moves per symbol, 10-percentage-point buy-intent bucket and horizon."""
    bucket = least(floor("buy_intent_percent", lit(-1)).cast("int"), lit(90))
    return (
        select_buy_intent(windows)
        .join(pair_with_future_closes(closes, horizons), list(WINDOW_KEYS))
        .groupBy("symbol", bucket.alias("intent_bucket"), "horizon_seconds")
        .agg(
            count("*").alias("observations"),
            count_if(col("later_close") > col("close")).alias("ups"),
            count_if(col("later_close") < col("close")).alias("downs"),
            avg(safe_divide("later_close", "close")).alias("mean_price_ratio"),
        )
    )


def regress_returns_on_intent(
    silver: DataFrame, closes: DataFrame, min_observations: int = 3
) -> DataFrame:
    """Fit a per-symbol least-squares regression of the next log return, in basis points, on buy intent minus 50."""

    def has_variance(col_name: str) -> Column:
        return F.max(col_name) - F.min(col_name) > _EPSILON

    excess_intent = (
        unrounded_intent(
            *(F.sum(on_side(side, unrounded_notional())) for side in SIDES)
        )
        - 50
    )
    features = (
        timed(silver)
        .groupBy("symbol", tumbling_window_start("book_time"))
        .agg(excess_intent.alias("x"))
        .dropna()
    )
    can_fit = (count("*") >= min_observations) & has_variance("x")
    slope = when(can_fit, safe_divide(covar_pop("x", "y"), var_pop("x")))
    return (
        features.join(
            pair_with_future_closes(closes, [WINDOW_SECONDS]), list(WINDOW_KEYS)
        )
        .withColumn("y", BASIS_POINTS * log_return("close", "later_close"))
        .groupBy("symbol")
        .agg(
            count("*").alias("observations"),
            slope.alias("slope"),
            (avg("y") - slope * avg("x")).alias("intercept"),
            when(
                has_variance("y"),
                safe_divide(slope * covar_pop("x", "y"), var_pop("y")),
            ).alias("r_squared"),
        )
    )
