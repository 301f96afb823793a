"""Reference SQL for ``prices``."""

from tidebook.queries.inputs_sql import (
    CLOSES,
    TICKS_WITH_TRADE_ID,
    RETURNS,
    SNAPSHOTS,
    TRADES,
    period,
)

TICKER_DAILY_METRICS = """
SELECT transaction_date, symbol, count(*) AS ticks, count(*) FILTER (usable) AS quotes,
    avg(10000 * (ask - bid) / ((ask + bid) / 2)) FILTER (usable) AS mean_spread_bps,
    max(ask - bid) FILTER (usable) AS max_spread,
    min(price) FILTER (price > 0) AS low_price, max(price) FILTER (price > 0) AS high_price,
    last(volume ORDER BY time, poll_id) FILTER (time IS NOT NULL AND volume IS NOT NULL) AS last_volume
FROM (SELECT *, bid > 0 AND ask >= bid AS usable FROM ticker_ticks WHERE symbol IS NOT NULL)
GROUP BY transaction_date, symbol
"""

TRADE_CANDLES = f"""
SELECT symbol, grain_seconds, {period("time", "grain_seconds")} AS period_start,
    first(price ORDER BY time, trade_id) AS open_price, max(price) AS high_price, min(price) AS low_price,
    last(price ORDER BY time, trade_id) AS close_price, count(*) AS trades, sum(size) AS traded_size,
    sum(notional_value) AS traded_notional, traded_notional / traded_size AS vwap
FROM (SELECT *, unnest([30, 300, 3600]) AS grain_seconds FROM {TRADES})
GROUP BY symbol, grain_seconds, period_start
"""

TRADE_CAPTURE_GAPS = f"""
WITH holes AS (
    SELECT symbol, time::DATE AS trade_date, trade_id,
        greatest(trade_id - lag(trade_id) OVER (PARTITION BY symbol, trade_date ORDER BY trade_id) - 1, 0) AS hole
    FROM {TICKS_WITH_TRADE_ID}
)
SELECT symbol, trade_date, count(*) AS ticks, count(DISTINCT trade_id) AS trades_seen,
    min(trade_id) AS first_trade, max(trade_id) AS last_trade,
    last_trade - first_trade + 1 - trades_seen AS trades_missed, count(*) FILTER (hole > 0) AS gaps,
    max(hole) AS longest_gap, trades_seen / (trades_seen + trades_missed) AS capture_ratio
FROM holes GROUP BY symbol, trade_date
"""

TRADES_WITH_BOOK = f"""
WITH books AS (SELECT * FROM {SNAPSHOTS} WHERE best_bid IS NOT NULL AND best_ask IS NOT NULL)
SELECT trade.symbol, trade_id, time, price, size, book_time, best_bid, best_ask,
    CASE sign(price - (best_bid + best_ask) * 0.5) WHEN 1 THEN 'buy' WHEN -1 THEN 'sell' WHEN 0 THEN 'mid' END
        AS aggressor,
    20000 * abs(price - (best_bid + best_ask) * 0.5) / ((best_bid + best_ask) * 0.5) AS effective_spread_bps
FROM {TRADES} trade LEFT JOIN books
    ON books.symbol = trade.symbol AND book_time BETWEEN time - INTERVAL 60 SECOND AND time
QUALIFY row_number() OVER (PARTITION BY trade.symbol, trade_id ORDER BY book_time DESC) = 1
"""

REALIZED_VOLATILITY = f"""
WITH peaks AS (
    SELECT *, date_trunc('hour', window_start) AS hour_start,
        max(close) OVER (PARTITION BY symbol, hour_start ORDER BY window_start) AS peak
    FROM {CLOSES} LEFT JOIN {RETURNS} USING (symbol, window_start)
)
SELECT symbol, hour_start, count(*) AS closes, count(log_return) AS return_count,
    sqrt(sum(log_return * log_return)) AS volatility, max((peak - close) / peak) AS max_drawdown
FROM peaks GROUP BY symbol, hour_start
"""

PRICE_SWINGS = f"""
WITH RECURSIVE series AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY window_start) AS step FROM {CLOSES}
), walk AS (
    SELECT symbol, step, window_start AS seen_at, true AS rising, window_start AS extreme_at, close AS extreme
    FROM series WHERE step = 1
    UNION ALL
    SELECT symbol, step, window_start, rising <> turns,
        if(turns OR extends, window_start, extreme_at), if(turns OR extends, close, extreme)
    FROM (
        SELECT series.*, rising, extreme_at, extreme, if(rising, close > extreme, close < extreme) AS extends,
            if(rising, close <= extreme * 0.998, close >= extreme * 1.002) AS turns
        FROM walk JOIN series ON series.symbol = walk.symbol AND series.step = walk.step + 1)
)
SELECT symbol, extreme_at AS window_start, if(rising, 'peak', 'trough') AS kind, extreme AS price,
    lead(seen_at) OVER steps AS confirmed_at
FROM walk WINDOW steps AS (PARTITION BY symbol ORDER BY step) QUALIFY lead(rising) OVER steps <> rising
"""

RETURN_CORRELATION = f"""
WITH returns AS {RETURNS}
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, lag_seconds, count(*) AS observations,
    if(min(a.log_return) < max(a.log_return) AND min(b.log_return) < max(b.log_return),
        corr(a.log_return, b.log_return), NULL) AS correlation
FROM (SELECT *, unnest([0, 30, 60]) AS lag_seconds FROM returns) a
JOIN returns b ON b.window_start = a.window_start + to_seconds(lag_seconds) AND b.symbol <> a.symbol
GROUP BY ALL HAVING observations >= 3
"""
