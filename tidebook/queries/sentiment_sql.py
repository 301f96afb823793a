"""Reference SQL for ``sentiment``. Sequential calculations use recursive CTEs that advance one window at a time."""

from tidebook.queries.inputs_sql import (
    CLOSES,
    INTENTS,
    RETURNS,
    TICKS,
    TIMESTAMPED_SILVER,
    WINDOWS,
    decimal_divide,
    side_sum,
)
from tidebook.queries.live_sql import STREAM_INTENT_SIGNALS

RUNNING_DAILY_VWAP = f"""
WITH running AS (
    SELECT symbol, side, window_start, {decimal_divide("sum(notional_value)", "sum(size)")} AS window_vwap,
        sum(sum(notional_value)) OVER today AS running_notional, sum(sum(size)) OVER today AS running_size
    FROM {TIMESTAMPED_SILVER} GROUP BY symbol, side, window_start
    WINDOW today AS (PARTITION BY symbol, side, window_start::DATE ORDER BY window_start)
)
SELECT *, {decimal_divide("running_notional", "running_size")} AS running_vwap FROM running
"""

VWAP_EMA_CROSSOVERS = f"""
WITH RECURSIVE series AS MATERIALIZED (
    SELECT symbol, side, window_start, sum(price * size) / sum(size) AS vwap,
        row_number() OVER (PARTITION BY symbol, side ORDER BY window_start) AS step
    FROM {TIMESTAMPED_SILVER} GROUP BY symbol, side, window_start
), smoothed AS (
    SELECT *, vwap AS ema_fast, vwap AS ema_slow FROM series WHERE step = 1
    UNION ALL
    SELECT now.*, ema_fast + (now.vwap - ema_fast) * 2 / 13, ema_slow + (now.vwap - ema_slow) * 2 / 27
    FROM smoothed JOIN series now
        ON now.symbol = smoothed.symbol AND now.side = smoothed.side AND now.step = smoothed.step + 1
), trends AS (
    SELECT * EXCLUDE (step), CASE WHEN ema_fast - ema_slow > ema_slow / 1e6 THEN 'up'
        WHEN ema_slow - ema_fast > ema_slow / 1e6 THEN 'down' ELSE 'flat' END AS trend
    FROM smoothed
)
SELECT *, coalesce(nullif(trend, 'flat') <> lag(nullif(trend, 'flat') IGNORE NULLS) OVER series, false) AS crossed
FROM trends WINDOW series AS (PARTITION BY symbol, side ORDER BY window_start)
"""

TREND_REGIMES = f"""
WITH trends AS (
    SELECT *, CASE sign(total_buy_notional - total_sell_notional)
        WHEN 1 THEN 'bullish' WHEN -1 THEN 'bearish' WHEN 0 THEN 'neutral' END AS trend
    FROM {WINDOWS}
), spells AS (
    SELECT *, epoch(window_start) / 30 - row_number() OVER (PARTITION BY symbol, trend ORDER BY window_start) AS spell
    FROM trends WHERE trend IS NOT NULL
)
SELECT symbol, min(window_start) AS regime_start, max(window_start) + INTERVAL 30 SECOND AS regime_end, trend,
    count(*) AS windows, sum(total_buy_notional) AS buy_notional, sum(total_sell_notional) AS sell_notional
FROM spells GROUP BY symbol, trend, spell
"""

MARKET_BREADTH = f"""
SELECT window_start, count(*) AS symbols,
    count(*) FILTER (delta > 0) AS bullish_symbols, count(*) FILTER (delta < 0) AS bearish_symbols,
    100 * (sum(total_buy_notional) / nullif(sum(total_buy_notional + total_sell_notional), 0))
        AS market_intent_percent,
    first(symbol ORDER BY delta DESC, symbol) AS top_symbol, first(symbol ORDER BY delta, symbol) AS bottom_symbol
FROM (SELECT *, total_buy_notional - total_sell_notional AS delta FROM {WINDOWS}) JOIN markets USING (symbol)
WHERE enabled AND delta IS NOT NULL GROUP BY window_start
"""

INTENT_ANOMALIES = f"""
SELECT *, count(*) OVER baseline AS baseline_windows,
    if(baseline_windows >= 5, avg(buy_intent_percent::DOUBLE) OVER baseline, NULL) AS baseline_mean,
    if(baseline_windows >= 5, stddev_samp(buy_intent_percent::DOUBLE) OVER baseline, NULL) AS baseline_stddev,
    coalesce(baseline_stddev > 0 AND abs(buy_intent_percent - baseline_mean) > 3 * baseline_stddev, false)
        AS is_anomaly
FROM {INTENTS}
WINDOW baseline AS (PARTITION BY symbol ORDER BY window_start
    RANGE BETWEEN INTERVAL 3600 SECOND PRECEDING AND INTERVAL 1 SECOND PRECEDING)
"""

INTENT_CHANGE_POINTS = f"""
WITH RECURSIVE series AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY window_start) AS step FROM {INTENTS}
), sums AS (
    SELECT DISTINCT symbol, 0::BIGINT AS step, NULL::TIMESTAMP AS window_start,
        0::DECIMAL(38,6) AS bullish, 0::DECIMAL(38,6) AS bearish, 0::BIGINT AS windows
    FROM series
    UNION ALL
    SELECT series.symbol, series.step, series.window_start,
        greatest(if(alarmed, 0, bullish) + buy_intent_percent - 55, 0),
        greatest(if(alarmed, 0, bearish) + 45 - buy_intent_percent, 0), if(alarmed, 0, windows) + 1
    FROM (SELECT *, bullish > 30 OR bearish > 30 AS alarmed FROM sums) earlier
    JOIN series ON series.symbol = earlier.symbol AND series.step = earlier.step + 1
)
SELECT symbol, window_start, if(bullish > 30, 'bullish', 'bearish') AS direction,
    greatest(bullish, bearish) AS score, windows AS windows_since_reset
FROM sums WHERE bullish > 30 OR bearish > 30
"""

INTENT_FORWARD_RETURNS = f"""
WITH closes AS {CLOSES},
starts AS (
    SELECT *, unnest([30, 60, 300]) AS horizon_seconds FROM {INTENTS} JOIN closes USING (symbol, window_start)
)
SELECT starts.symbol, least(floor(buy_intent_percent)::INT // 10 * 10, 90) AS intent_bucket, horizon_seconds,
    count(*) AS observations, count(*) FILTER (later.close > starts.close) AS ups,
    count(*) FILTER (later.close < starts.close) AS downs, avg(later.close / starts.close) AS mean_price_ratio
FROM starts JOIN closes later
    ON later.symbol = starts.symbol AND later.window_start = starts.window_start + to_seconds(horizon_seconds)
GROUP BY ALL
"""

INTENT_IMPACT_REGRESSION = f"""
WITH leans AS (
    SELECT symbol, window_start + INTERVAL 30 SECOND AS window_start,
        100 * ({side_sum("buy", "price * size")} / sum(price * size)) - 50 AS x
    FROM {TIMESTAMPED_SILVER} timed GROUP BY symbol, timed.window_start HAVING count(DISTINCT side) = 2
), points AS (
    SELECT symbol, x, 10000 * log_return AS y FROM leans JOIN {RETURNS} USING (symbol, window_start)
)
SELECT symbol, count(*) AS observations,
    if(observations >= 3 AND min(x) < max(x), regr_slope(y, x), NULL) AS slope,
    if(slope IS NULL, NULL, regr_intercept(y, x)) AS intercept,
    if(slope IS NULL OR min(y) = max(y), NULL, regr_r2(y, x)) AS r_squared
FROM points GROUP BY symbol
"""

INTENT_SIGNAL_BACKTEST = f"""
WITH quotes AS (
    SELECT * FROM {TICKS} WHERE time IS NOT NULL AND bid > 0 AND ask >= bid
    QUALIFY row_number() OVER (PARTITION BY symbol, time ORDER BY poll_id) = 1
), entries AS (
    SELECT signals.symbol, window_start, signal, time AS entry_time, if(signal = 'bullish', ask, bid) AS entry_price
    FROM ({STREAM_INTENT_SIGNALS}) signals
    ASOF LEFT JOIN quotes ON quotes.symbol = signals.symbol AND window_start + INTERVAL 30 SECOND <= time
), positions AS (
    SELECT *, if(signal = 'bullish', exit_price - entry_price, entry_price - exit_price)::DECIMAL(21,8) AS profit
    FROM (SELECT *, lead(entry_price) OVER (PARTITION BY symbol ORDER BY window_start) AS exit_price FROM entries)
), totals AS (
    SELECT *, sum(coalesce(profit, 0)) OVER (PARTITION BY symbol ORDER BY window_start) AS cumulative_profit
    FROM positions
)
SELECT *, greatest(max(cumulative_profit) OVER so_far, 0) - cumulative_profit AS drawdown
FROM totals WINDOW so_far AS (PARTITION BY symbol ORDER BY window_start)
"""
