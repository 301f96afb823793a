"""Shared expressions and subqueries for the reference SQL. Timestamps are timezone-naive UTC."""


def utc(time: str) -> str:
    """Return SQL that converts ``time`` to a naive UTC timestamp, regardless of the session time zone."""
    return f"make_timestamp(epoch_us({time}))"


def period(time: str, seconds: int | str) -> str:
    """Return SQL for the start of the epoch-aligned time bucket containing ``time``."""
    return f"time_bucket(to_seconds({seconds}), {time}, TIMESTAMP '1970-01-01')"


def decimal_divide(numerator: str, denominator: str) -> str:
    """Return SQL for a quotient rounded half up to 6 decimal places.

    Uses integer arithmetic because DuckDB divides decimals as doubles.
    """
    scaled_numerator, scaled_denominator = (
        f"replace(({value})::DECIMAL(38,13)::VARCHAR, '.', '')::HUGEINT"
        for value in (numerator, denominator)
    )
    return f"(((2000000 * {scaled_numerator} + {scaled_denominator}) // nullif(2 * {scaled_denominator}, 0))::DECIMAL(31,0) * 0.000001)"


def intent(buy: str, sell: str) -> str:
    """Return SQL for buy intent: buy notional as a percentage of total notional."""
    return f"({decimal_divide(buy, f'{buy} + {sell}')} * 100)"


def truncate_significant_digits(price: str, digits: int) -> str:
    """Return SQL that truncates ``price`` to the given number of significant digits."""
    units = f"({price} * 100000000)::HUGEINT"
    step = f"('1' || repeat('0', length({units}::VARCHAR) - {digits}))::HUGEINT"
    return f"(({units} - {units} % {step})::DECIMAL(20,0) * 0.00000001)::DECIMAL(20,8)"


def side_sum(side: str, value: str = "notional_value") -> str:
    """Return SQL that sums ``value`` over one side of the order book."""
    return f"sum({value}) FILTER (side = '{side}')"


def kpis(whale_threshold: str = "100000") -> str:
    """Return a SELECT list that computes the seven KPIs from silver rows."""
    buy, sell = side_sum("buy"), side_sum("sell")
    return f"""
        {buy} AS total_buy_notional,
        {sell} AS total_sell_notional,
        {decimal_divide(buy, side_sum("buy", "size"))} AS vwap_buy,
        {decimal_divide(sell, side_sum("sell", "size"))} AS vwap_sell,
        count(*) FILTER (side = 'buy' AND notional_value > {whale_threshold}) AS buy_whale_orders,
        count(*) FILTER (side = 'sell' AND notional_value > {whale_threshold}) AS sell_whale_orders,
        {intent(buy, sell)} AS buy_intent_percent"""


def in_utc(table: str, *time_columns: str) -> str:
    """Return a subquery over ``table`` with ``time_columns`` converted to UTC."""
    return f"(SELECT * REPLACE ({', '.join(f'{utc(column)} AS {column}' for column in time_columns)}) FROM {table})"


BOOK = in_utc("book_levels", "book_time", "landed_at")
TICKS = in_utc("ticker_ticks", "time", "landed_at")

NOTIONAL = "round(price * size, 13)"
DEPTH_SORT_KEY = "CASE side WHEN 'buy' THEN -price ELSE price END"

# Plausible price range for each core market: (symbol, warn rule name, min price, max price).
BAND_ROWS = (
    ("BTC-USD", "btc_price_reasonable", 10000, 1000000),
    ("ETH-USD", "eth_price_reasonable", 500, 10000),
    ("ADA-USD", "ada_price_reasonable", 0.1, 5),
    ("SOL-USD", "sol_price_reasonable", 5, 1000),
    ("DOGE-USD", "doge_price_reasonable", 0.01, 1.5),
)
BANDS = f"(VALUES {', '.join(map(str, BAND_ROWS))}) bands(symbol, rule, low, high)"
IS_CORE = f"symbol IN {tuple(band[0] for band in BAND_ROWS)}"

SILVER = f"""(
    SELECT *, {NOTIONAL} AS notional_value, {period("book_time", 30)} AS window_start FROM {BOOK}
    WHERE symbol IS NOT NULL AND price > 0 AND size > 0 AND side IN ('buy', 'sell'))"""
CORE_SILVER = f"(SELECT * FROM {SILVER} WHERE {IS_CORE})"
TIMESTAMPED_SILVER = f"(SELECT * FROM {SILVER} WHERE book_time IS NOT NULL)"

LEVELS = f"""(
    SELECT symbol, book_time, side, price, sum(size) AS size, sum(notional_value) AS notional,
        row_number() OVER (PARTITION BY symbol, book_time, side ORDER BY {DEPTH_SORT_KEY})::INT AS level_rank
    FROM {TIMESTAMPED_SILVER} GROUP BY symbol, book_time, side, price)"""

SNAPSHOTS = f"""(
    SELECT symbol, book_time,
        max(price) FILTER (side = 'buy') AS best_bid, min(price) FILTER (side = 'sell') AS best_ask,
        lag(book_time) OVER series AS previous_time, lead(book_time) OVER series AS next_time
    FROM {TIMESTAMPED_SILVER} GROUP BY symbol, book_time
    WINDOW series AS (PARTITION BY symbol ORDER BY book_time))"""

WINDOWS = f"(SELECT symbol, window_start, {kpis()} FROM {TIMESTAMPED_SILVER} GROUP BY symbol, window_start)"
INTENTS = f"(SELECT symbol, window_start, buy_intent_percent FROM {WINDOWS} WHERE buy_intent_percent IS NOT NULL)"

PRICED_TICKS = f"(SELECT * FROM {TICKS} WHERE symbol IS NOT NULL AND time IS NOT NULL AND price > 0)"
TICKS_WITH_TRADE_ID = f"""(
    SELECT * REPLACE (try_cast(trade_id AS BIGINT) AS trade_id) FROM {TICKS}
    WHERE symbol IS NOT NULL AND time IS NOT NULL AND regexp_full_match(trade_id, '[0-9]{{1,18}}'))"""
TRADES = f"""(
    SELECT symbol, trade_id, poll_id, time, price, size, {NOTIONAL} AS notional_value
    FROM {TICKS_WITH_TRADE_ID} WHERE price > 0 AND size > 0
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_id ORDER BY poll_id) = 1)"""

CLOSES = f"""(
    SELECT symbol, {period("time", 30)} AS window_start, last(price ORDER BY time, poll_id) AS close
    FROM {PRICED_TICKS} GROUP BY ALL)"""
RETURNS = f"""(
    SELECT now.symbol, now.window_start, ln(now.close / earlier.close) AS log_return
    FROM {CLOSES} now JOIN {CLOSES} earlier
        ON earlier.symbol = now.symbol AND earlier.window_start = now.window_start - INTERVAL 30 SECOND)"""
