"""Reference SQL for ``live``: the expected contents of each table after a full replay."""

from tidebook.queries.gold_sql import GOLD_30S
from tidebook.queries.inputs_sql import (
    BANDS,
    BOOK,
    CORE_SILVER,
    INTENTS,
    PRICED_TICKS,
    TIMESTAMPED_SILVER,
    DEPTH_SORT_KEY,
    TRADES,
    intent,
    kpis,
    period,
    side_sum,
)

LATE_DATA_STREAM = GOLD_30S

STREAM_GOLD_BOUNDED_LATENESS = f"""
SELECT window_start, symbol, {kpis()} FROM {CORE_SILVER}
WHERE abs(epoch_us(landed_at) - epoch_us(book_time)) <= 600000000 GROUP BY window_start, symbol
"""

STREAM_SLIDING_INTENT = f"""
WITH spread AS (
    SELECT * REPLACE (window_start - to_seconds(unnest(range(0, 300, 30))) AS window_start) FROM {TIMESTAMPED_SILVER}
)
SELECT window_start, window_start + INTERVAL 300 SECOND AS window_end, symbol,
    {side_sum("buy")} AS total_buy_notional, {side_sum("sell")} AS total_sell_notional,
    {intent(side_sum("buy"), side_sum("sell"))} AS buy_intent_percent,
    count(*) FILTER (notional_value > 100000) AS whale_orders
FROM spread GROUP BY window_start, symbol
"""

STREAM_INTENT_SIGNALS = f"""
WITH turns AS (
    SELECT symbol, window_start, if(buy_intent_percent >= 60, 'bullish', 'bearish') AS signal, buy_intent_percent
    FROM {INTENTS} WHERE buy_intent_percent >= 60 OR buy_intent_percent <= 40
    QUALIFY signal IS DISTINCT FROM lag(signal) OVER (PARTITION BY symbol ORDER BY window_start)
)
SELECT *, lag(window_start) OVER (PARTITION BY symbol ORDER BY window_start) AS previous_signal_start FROM turns
"""

STREAM_CURRENT_BOOK = f"""
SELECT symbol, side, price, max(size) AS size,
    row_number() OVER (PARTITION BY symbol, side ORDER BY {DEPTH_SORT_KEY})::INT AS level_rank, book_time
FROM (SELECT * FROM {TIMESTAMPED_SILVER} QUALIFY book_time = max(book_time) OVER (PARTITION BY symbol))
GROUP BY symbol, book_time, side, price
"""

STREAM_LATEST_TICKER = f"""
SELECT symbol, poll_id, time, trade_id, price, size, bid, ask, volume, ask - bid AS bid_ask_spread
FROM {PRICED_TICKS} QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY time DESC, poll_id DESC) = 1
"""

STREAM_SNAPSHOT_DEDUP = f"SELECT DISTINCT symbol, book_time, side, price, size, notional_value FROM {TIMESTAMPED_SILVER}"

STREAM_TRADE_DEDUP = f"SELECT * FROM {TRADES}"

STREAM_WHALE_ALERTS = f"""
WITH marked AS (
    SELECT *, book_time > lag(book_time) OVER (PARTITION BY symbol, side ORDER BY book_time) + INTERVAL 60 SECOND
        AS after_pause
    FROM {TIMESTAMPED_SILVER} WHERE notional_value > 100000
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY symbol, side ORDER BY book_time) AS burst FROM marked
)
SELECT symbol, side, min(book_time) AS first_seen, max(book_time) AS last_seen, count(*) AS whale_rows,
    max(notional_value) AS peak_notional, min(price) AS low_price, max(price) AS high_price
FROM numbered GROUP BY symbol, side, burst
"""

STREAM_TRADES_AT_WALLS = f"""
SELECT DISTINCT wall.symbol, book_time, side, wall.price AS wall_price,
    tick.poll_id, time AS trade_time, tick.price AS trade_price
FROM {TIMESTAMPED_SILVER} wall JOIN {PRICED_TICKS} tick
    ON tick.symbol = wall.symbol AND time BETWEEN book_time AND book_time + INTERVAL 30 SECOND
WHERE notional_value > 100000 AND if(side = 'buy', tick.price <= wall.price, tick.price >= wall.price)
"""

STREAM_QUALITY_MONITOR = f"""
SELECT {period("landed_at", 300)} AS window_start, symbol, count(*) AS row_count,
    row_count - count(*) FILTER (price > 0) AS bad_price, row_count - count(*) FILTER (size > 0) AS bad_size,
    row_count - count(*) FILTER (side IN ('buy', 'sell')) AS bad_side,
    row_count - count(*) FILTER (kept) AS dropped,
    count(*) FILTER (kept AND (price < low OR price > high)) AS warned, dropped > 0.02 * row_count AS alert
FROM (SELECT *, price > 0 AND size > 0 AND side IN ('buy', 'sell') AS kept FROM {BOOK}) JOIN {BANDS} USING (symbol)
GROUP BY window_start, symbol
"""
