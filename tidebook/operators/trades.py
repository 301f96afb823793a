"""Trades and quotes derived from the ticker. Each tick reports the last trade, so a trade can repeat across ticks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    lag,
    last,
    lit,
    shiftright,
    struct,
    when,
)

from tidebook.functions.amounts import (
    BASIS_POINTS,
    price_priority_key,
    by_side,
    safe_divide,
)
from tidebook.functions.clock import (
    period_start,
    overlapping_periods,
    add_seconds,
    utc_date,
)
from tidebook.operators.kpis import explode_grains, tumbling_window_start
from tidebook.operators.series import (
    compute_forward_min_max,
    with_bounded_window_columns,
)
from tidebook.operators.silver import is_valid_quote, with_notional, with_spread
from tidebook.operators.snapshots import compute_price_ranges, filter_two_sided
from tidebook.schemas import DATE_AND_SYMBOL

_TRADE_ID_PATTERN = r"\A[0-9]{1,18}\z"
_TRADE_ID_BLOCK_BITS = 20


def filter_priced_ticks(ticks: DataFrame) -> DataFrame:
    """Keep ticks with a non-null symbol and time and a positive price."""
    return ticks.filter("symbol IS NOT NULL AND time IS NOT NULL AND price > 0")


def filter_ticks_with_trade_id(ticks: DataFrame) -> DataFrame:
    """Keep ticks with a non-null symbol and time and a numeric ``trade_id``, which is cast to bigint."""
    valid_ticks = ticks.filter("symbol IS NOT NULL AND time IS NOT NULL").filter(
        col("trade_id").rlike(_TRADE_ID_PATTERN)
    )
    return valid_ticks.withColumn("trade_id", col("trade_id").try_cast("bigint"))


def deduplicate_trades(trades: DataFrame) -> DataFrame:
    """Deduplicate by symbol and trade ID, keeping the row from the earliest poll, and add its notional."""
    earliest = F.min(struct("poll_id", "time", "price", "size")).alias("first")
    return with_notional(
        trades.groupBy("symbol", "trade_id")
        .agg(earliest)
        .select("symbol", "trade_id", "first.*")
    )


def extract_distinct_trades(ticks: DataFrame) -> DataFrame:
    """Return one row per trade, taken from the earliest poll with a positive price and size."""
    return deduplicate_trades(
        filter_ticks_with_trade_id(ticks).filter("price > 0 AND size > 0")
    )


def latest_quotes(ticks: DataFrame) -> DataFrame:
    """Return each symbol's latest quote, taking all fields from one priced tick. Ties go to the latest poll."""
    quote_cols = ("trade_id", "price", "size", "bid", "ask", "volume")
    latest = (
        filter_priced_ticks(ticks)
        .groupBy("symbol")
        .agg(F.max(struct("time", "poll_id", *quote_cols)).alias("tick"))
    )
    return with_spread(
        latest.select(
            "symbol", *(f"tick.{name}" for name in ("poll_id", "time", *quote_cols))
        )
    )


def compute_daily_ticker_metrics(ticks: DataFrame) -> DataFrame:
    """Compute spreads, price range and closing volume per symbol and day. Volume is rolling, so it is not summed."""
    spread = when(is_valid_quote(), col("bid_ask_spread"))
    price = when(col("price") > 0, col("price"))
    volume_reading = when(
        isnotnull("time") & isnotnull("volume"), struct("time", "poll_id", "volume")
    )
    return (
        with_spread(ticks.filter(isnotnull("symbol")))
        .groupBy(*DATE_AND_SYMBOL)
        .agg(
            count("*").alias("ticks"),
            count(spread).alias("quotes"),
            avg(2 * BASIS_POINTS * safe_divide(spread, col("ask") + col("bid"))).alias(
                "mean_spread_bps"
            ),
            F.max(spread).alias("max_spread"),
            F.min(price).alias("low_price"),
            F.max(price).alias("high_price"),
            F.max(volume_reading)["volume"].alias("last_volume"),
        )
    )


def build_candles(
    trades: DataFrame, grains: Sequence[int] = (30, 300, 3_600)
) -> DataFrame:
    """Build OHLCV candles from the output of ``extract_distinct_trades``.

    Coarser grains are rolled up from 30-second candles to avoid re-aggregating the trades.
    """
    aggregates = {
        "opening": F.min,
        "high_price": F.max,
        "low_price": F.min,
        "closing": F.max,
        "trades": F.sum,
        "traded_size": F.sum,
        "traded_notional": F.sum,
    }
    agg_exprs = [aggregate(name).alias(name) for name, aggregate in aggregates.items()]
    trade = struct("time", "trade_id", "price")
    per_trade_candles = trades.select(
        "symbol",
        tumbling_window_start("time"),
        trade.alias("opening"),
        col("price").alias("high_price"),
        col("price").alias("low_price"),
        trade.alias("closing"),
        lit(1).alias("trades"),
        col("size").alias("traded_size"),
        col("notional_value").alias("traded_notional"),
    )
    return (
        explode_grains(
            per_trade_candles.groupBy("symbol", "window_start").agg(*agg_exprs), grains
        )
        .groupBy("symbol", "grain_seconds", "period_start")
        .agg(*agg_exprs)
        .withColumns({"opening": col("opening.price"), "closing": col("closing.price")})
        .withColumnsRenamed({"opening": "open_price", "closing": "close_price"})
        .withColumn("vwap", safe_divide("traded_notional", "traded_size"))
    )


def count_missed_trades(ticks: DataFrame) -> DataFrame:
    """Count the trades missed by polling per symbol and day, based on gaps in the trade ID sequence.

    Gaps are detected in two stages: within blocks of about a million IDs, then between blocks.
    """
    daily_keys = ("symbol", "trade_date")

    def merge_id_ranges(id_ranges: DataFrame, keys: Sequence[str]) -> DataFrame:
        previous_id = lag("last_trade").over(
            Window.partitionBy(*keys).orderBy("first_trade")
        )
        return (
            id_ranges.withColumn(
                "hole", coalesce(col("first_trade") - previous_id - 1, lit(0))
            )
            .groupBy(*keys)
            .agg(
                F.sum("ticks").alias("ticks"),
                F.sum("trades_seen").alias("trades_seen"),
                F.min("first_trade").alias("first_trade"),
                F.max("last_trade").alias("last_trade"),
                F.sum(col("trades_missed") + col("hole")).alias("trades_missed"),
                (F.sum("gaps") + count_if(col("hole") > 0)).alias("gaps"),
                F.max(greatest("longest_gap", "hole")).alias("longest_gap"),
            )
        )

    per_trade_ranges = (
        filter_ticks_with_trade_id(ticks)
        .groupBy("symbol", utc_date("time").alias("trade_date"), "trade_id")
        .agg(count("*").alias("ticks"))
        .withColumns(
            {
                "block": shiftright("trade_id", _TRADE_ID_BLOCK_BITS),
                "trades_seen": lit(1),
                **dict.fromkeys(("first_trade", "last_trade"), col("trade_id")),
                **dict.fromkeys(("trades_missed", "gaps", "longest_gap"), lit(0)),
            }
        )
    )
    daily_counts = merge_id_ranges(
        merge_id_ranges(per_trade_ranges, [*daily_keys, "block"]), daily_keys
    )
    return daily_counts.withColumn(
        "capture_ratio",
        safe_divide("trades_seen", col("trades_seen") + col("trades_missed")),
    )


def with_prevailing_book(
    trades: DataFrame, silver: DataFrame, max_age_seconds: int = 60
) -> DataFrame:
    """As-of join each trade to the latest two-sided snapshot and classify the aggressor side.

    Trades and snapshots are unioned, then the last quote is forward-filled in time order.
    """
    quotes = filter_two_sided(compute_price_ranges(silver)).select(
        "symbol",
        col("book_time").alias("time"),
        struct("book_time", "best_bid", "best_ask").alias("book"),
    )

    def forward_fill_book(window_spec: WindowSpec) -> dict[str, Column]:
        running_frame = window_spec.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return {"book": last("book", ignorenulls=True).over(running_frame)}

    events = trades.unionByName(quotes, allowMissingColumns=True)
    is_fresh = col("book.book_time") >= add_seconds("time", -max_age_seconds)
    twice_mid = col("best_bid") + col("best_ask")
    signed_spread = col("price") * 2 - twice_mid
    aggressor = (
        when(signed_spread > 0, "buy")
        .when(signed_spread < 0, "sell")
        .when(signed_spread == 0, "mid")
    )
    return (
        with_bounded_window_columns(
            events,
            ["symbol"],
            "time",
            -max_age_seconds,
            forward_fill_book,
            [asc_nulls_first("trade_id")],
        )
        .filter(isnotnull("trade_id"))
        .withColumn("book", when(is_fresh, col("book")))
        .select("symbol", "trade_id", "time", "price", "size", "book.*")
        .withColumn("aggressor", aggressor)
        .withColumn(
            "effective_spread_bps",
            2 * BASIS_POINTS * safe_divide(F.abs(signed_spread), twice_mid),
        )
    )


def compute_forward_trade_range(
    snapshots: DataFrame, ticks: DataFrame, horizon_seconds: int
) -> DataFrame:
    """Compute ``traded_low`` and ``traded_high`` over the ``horizon_seconds`` after each snapshot.

    Snapshots with no trades in that interval are omitted.
    """
    probes = snapshots.select("symbol", col("book_time").alias("time")).distinct()
    trades = filter_priced_ticks(ticks).select("symbol", "time", "price").distinct()
    return (
        compute_forward_min_max(
            probes, trades, ["symbol"], "time", col("price"), horizon_seconds
        )
        .groupBy("symbol", col("time").alias("book_time"))
        .agg(F.min("lowest").alias("traded_low"), F.max("highest").alias("traded_high"))
    )


def match_trades_to_walls(
    walls: DataFrame, trades: DataFrame, within_seconds: int
) -> DataFrame:
    """Join each wall to the trades at or through its price up to ``within_seconds`` after its snapshot.

    Most walls are never hit, so they are pruned by each time bucket's low and high before the join to trades.
    """
    deadline = add_seconds("book_time", within_seconds)
    bucketed_trades = trades.withColumn(
        "slot", period_start("trade_time", within_seconds)
    )
    price_bounds = F.min("trade_price").alias("low"), F.max("trade_price").alias("high")
    return (
        walls.withColumn(
            "slot", explode(overlapping_periods("book_time", deadline, within_seconds))
        )
        .join(
            bucketed_trades.groupBy("symbol", "slot").agg(*price_bounds),
            ["symbol", "slot"],
        )
        .filter(
            price_priority_key(by_side("low", "high"))
            >= price_priority_key("wall_price")
        )
        .join(bucketed_trades, ["symbol", "slot"])
        .filter(col("trade_time").between(col("book_time"), deadline))
        .filter(price_priority_key("trade_price") >= price_priority_key("wall_price"))
        .select(
            "symbol",
            "book_time",
            "side",
            "wall_price",
            "poll_id",
            "trade_time",
            "trade_price",
        )
    )
