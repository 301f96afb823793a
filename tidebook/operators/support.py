"""Support and resistance (each snapshot's largest buy and sell levels by notional) and breakout detection."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    isnotnull,
    row_number,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from tidebook.functions.amounts import (
    price_priority_key,
    by_side,
    truncate_to_significant_digits,
    on_side,
)
from tidebook.functions.clock import (
    HOUR,
    MICROS_PER_SECOND,
    period_start,
    overlapping_periods,
    add_seconds,
    utc_date,
)
from tidebook.operators.series import with_previous
from tidebook.operators.snapshots import SNAPSHOT, aggregate_levels
from tidebook.operators.trades import filter_priced_ticks
from tidebook.schemas import to_ddl
from tidebook.settings import BREAKOUT_SECONDS

_SIDE_BY_ROLE = {"support": "buy", "resistance": "sell"}
_BLOCK_LEVEL_COLUMNS = ("symbol", "micros", "side", "price")


def get_largest_levels(silver: DataFrame) -> DataFrame:
    """Return the ``price`` and ``notional`` of the largest level per snapshot and side, breaking ties by best price."""
    largest = F.max(struct("notional", -price_priority_key(), "price"))
    # This is a sort-based aggregate, so put the highest-cardinality key first to speed up the sort.
    return (
        aggregate_levels(silver)
        .groupBy("book_time", "symbol", "side")
        .agg(largest["price"].alias("price"), largest["notional"].alias("notional"))
    )


def support_resistance(silver: DataFrame) -> DataFrame:
    """Return each snapshot's support and resistance, with their price changes since the symbol's previous snapshot."""
    level_aggs = (
        F.max(on_side(side, col_name)).alias(f"{role}_{col_name}")
        for role, side in _SIDE_BY_ROLE.items()
        for col_name in ("price", "notional")
    )
    snapshots = get_largest_levels(silver).groupBy(*SNAPSHOT).agg(*level_aggs)
    price_cols = {role: f"{role}_price" for role in _SIDE_BY_ROLE}
    shifts = {
        f"{role}_shift": col(col_name) - col("previous")[col_name]
        for role, col_name in price_cols.items()
    }
    lagged = with_previous(
        snapshots, ["symbol"], "book_time", list(price_cols.values())
    )
    return lagged.withColumns(shifts).drop("previous")


def find_persistent_zones(
    silver: DataFrame, top_n: int = 3, digits: int = 3
) -> DataFrame:
    """Return the ``top_n`` price zones that most often contained the largest level, per symbol, day and side."""
    keys = ("symbol", "book_date", "side")
    rank_window = Window.partitionBy(*keys).orderBy(
        desc("votes"), desc("total_notional"), "zone_price"
    )
    return (
        get_largest_levels(silver)
        .withColumns(
            {
                "book_date": utc_date("book_time"),
                "zone_price": truncate_to_significant_digits("price", digits),
            }
        )
        .groupBy(*keys, "zone_price")
        .agg(
            count("*").alias("votes"),
            F.sum("notional").alias("total_notional"),
            F.min("book_time").alias("first_seen"),
            F.max("book_time").alias("last_seen"),
        )
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select(
            *keys,
            "place",
            "zone_price",
            "votes",
            "total_notional",
            "first_seen",
            "last_seen",
        )
    )


def breaks_level(low: Column | str, high: Column | str) -> Column:
    """Return whether trades broke the level: ``low`` is strictly below a buy ``price``, or ``high`` above a sell."""
    return price_priority_key(by_side(low, high)) > price_priority_key()


def detect_breakouts(
    silver: DataFrame, ticks: DataFrame, horizon_seconds: int = BREAKOUT_SECONDS
) -> DataFrame:
    """Detect whether each support and resistance level was ``broken`` within the horizon, and by which trade first.

    Levels are grouped by symbol and hour with the deduplicated trades in their horizon, and each group is searched
    locally. This avoids joining levels to trades, so the cost does not grow with the product of both polling rates.
    """
    levels = get_largest_levels(silver).select(
        period_start("book_time", HOUR).alias("block"),
        "symbol",
        unix_micros("book_time").alias("micros"),
        "side",
        "price",
    )
    trade_blocks = overlapping_periods(
        add_seconds("time", -horizon_seconds), "time", HOUR
    )
    trades = (
        filter_priced_ticks(ticks)
        .groupBy("symbol", "time", "price")
        .agg(F.min("poll_id").alias("poll_id"))
        .withColumns({"block": explode(trade_blocks), "micros": unix_micros("time")})
        .drop("time")
    )
    combined = levels.unionByName(trades, allowMissingColumns=True)
    schema_df = combined.selectExpr(
        *_BLOCK_LEVEL_COLUMNS,
        "true AS traded",
        "micros AS broken_at",
        "price AS broken_by",
    )
    outcome = (
        when(isnotnull("broken_at"), "broken")
        .when(col("traded"), "held")
        .otherwise("no_trades")
    )
    return (
        combined.groupBy("block", "symbol")
        .applyInArrow(
            lambda block: _find_first_breaks(block, horizon_seconds),
            to_ddl(dict(schema_df.dtypes)),
        )
        .select(
            "symbol",
            timestamp_micros("micros").alias("book_time"),
            "side",
            col("price").cast(levels.schema["price"].dataType).alias("level_price"),
            outcome.alias("outcome"),
            timestamp_micros("broken_at").alias("break_time"),
            col("broken_by").cast(trades.schema["price"].dataType).alias("break_price"),
        )
    )


def _find_first_breaks(block: pa.Table, horizon_seconds: int) -> pa.Table:
    """Return each level in a block, whether anything ``traded`` in its horizon, and its first breaking trade, if any.

    Input rows with a null ``side`` are trades.
    """
    # Dense integer ranks preserve the exact ordering of the decimal prices.
    ranked = block.append_column(
        "rank", pc.rank(block["price"], tiebreaker="dense").cast(pa.int64())
    )
    levels = ranked.filter(block["side"].is_valid())
    trades = ranked.filter(block["side"].is_null())
    trades = trades.sort_by(
        [(name, "ascending") for name in ("micros", "poll_id", "rank")],
        null_placement="at_start",
    )
    trade_times = trades["micros"].to_numpy()
    level_times = levels["micros"].to_numpy()
    start, end = (
        np.searchsorted(trade_times, level_times + seconds * MICROS_PER_SECOND, "right")
        for seconds in (0, horizon_seconds)
    )
    trade_ranks = trades["rank"].to_numpy()
    level_ranks = levels["rank"].to_numpy()
    below_idx, above_idx = (
        _find_first_index_below(sign * trade_ranks, sign * level_ranks, start, end)
        for sign in (1, -1)
    )
    break_idx = np.where(
        pc.equal(levels["side"], "buy").to_numpy(), below_idx, above_idx
    )
    break_trades = trades.select(["micros", "price"]).take(
        pa.array(break_idx, mask=break_idx >= end)
    )
    result_cols = {
        "traded": start < end,
        "broken_at": break_trades["micros"],
        "broken_by": break_trades["price"],
    }
    return pa.table({name: levels[name] for name in _BLOCK_LEVEL_COLUMNS} | result_cols)


def _find_first_index_below(
    values: np.ndarray, thresholds: np.ndarray, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    """For each threshold, return the first index in ``[start, end)`` with a lower value, or ``end`` if there is none.

    Uses a sparse table, where ``range_mins[k]`` holds the minimum of every range of 2**k values. Each search skips
    ranges with no value below its threshold, longest first (binary lifting).
    """
    range_mins = [values]
    for power in range(int((end - start).max(initial=0)).bit_length() - 1):
        range_mins.append(
            np.minimum(range_mins[-1][: -(2**power)], range_mins[-1][2**power :])
        )
    indices = start.copy()
    for power in reversed(range(len(range_mins))):
        in_bounds = np.flatnonzero(indices + 2**power <= end)
        indices[
            in_bounds[range_mins[power][indices[in_bounds]] >= thresholds[in_bounds]]
        ] += (2**power)
    return indices
