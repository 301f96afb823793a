"""Reference SQL for ``statistics``: exact results where possible, otherwise ground truth to validate against."""

from tidebook.queries.inputs_sql import (
    CLOSES,
    PRICED_TICKS,
    RETURNS,
    SILVER,
    SNAPSHOTS,
    TICKS,
    TIMESTAMPED_SILVER,
    truncate_significant_digits,
    side_sum,
)

APPROX_SPREAD_QUANTILES = f"""
WITH hours AS (
    SELECT symbol, hour(time)::INT AS hour_of_day, count(*) AS quotes, list(ask - bid ORDER BY ask - bid) AS spreads
    FROM {TICKS} WHERE symbol IS NOT NULL AND time IS NOT NULL AND bid > 0 AND ask >= bid GROUP BY ALL
)
SELECT symbol, hour_of_day, quotes, spreads[-1] AS max_spread, spreads[ceil(0.5 * quotes)::BIGINT] AS p50_spread,
    spreads[ceil(0.95 * quotes)::BIGINT] AS p95_spread, spreads[ceil(0.99 * quotes)::BIGINT] AS p99_spread
FROM hours
"""

APPROX_FREQUENT_WALL_PRICES = f"""
SELECT symbol, {truncate_significant_digits("price", 3)} AS zone_price, count(*) AS estimated_whales,
    (sum(count(*)) OVER (PARTITION BY symbol))::BIGINT AS symbol_whales
FROM {SILVER} WHERE notional_value > 100000 GROUP BY symbol, zone_price
QUALIFY estimated_whales >= 0.02 * symbol_whales
"""

LEARNED_PRICE_BANDS = f"""
WITH history AS (SELECT symbol, price, book_time < TIMESTAMP '2025-03-08' AS training FROM {TIMESTAMPED_SILVER}),
bands AS (
    SELECT symbol, list(price ORDER BY price) AS prices,
        (0.8 * prices[ceil(0.01 * count(*))::BIGINT])::DECIMAL(24,10) AS min_price,
        (1.25 * prices[ceil(0.99 * count(*))::BIGINT])::DECIMAL(24,10) AS max_price
    FROM history WHERE training GROUP BY symbol
)
SELECT symbol, count(*) FILTER (training) AS training_rows, count(*) FILTER (NOT training) AS checked_rows,
    min_price, max_price,
    if(training_rows > 0, count(*) FILTER (NOT training AND price < min_price), NULL) AS rows_below,
    if(training_rows > 0, count(*) FILTER (NOT training AND price > max_price), NULL) AS rows_above
FROM history LEFT JOIN bands USING (symbol) GROUP BY symbol, min_price, max_price
"""

SNAPSHOT_FEATURES = f"""
SELECT symbol, book_time, ln((best_ask - best_bid) / best_bid) AS log_spread,
    ln(sum(price * size)) AS log_notional, {side_sum("buy", "price * size")} / sum(price * size) AS buy_share
FROM {TIMESTAMPED_SILVER} JOIN {SNAPSHOTS} USING (symbol, book_time) WHERE best_ask > best_bid
GROUP BY symbol, book_time, best_bid, best_ask
"""

# The inverse of the 3x3 covariance matrix is expanded as its adjugate divided by its determinant.
SNAPSHOT_ANOMALY_SCORES = f"""
WITH shapes AS (
    SELECT symbol, book_time, if(book_time < TIMESTAMP '2025-03-09', 'train', 'test') AS split,
        log_spread AS x, log_notional AS y, buy_share AS z
    FROM ({SNAPSHOT_FEATURES})
), norms AS (
    SELECT symbol, avg(x) AS mx, avg(y) AS my, avg(z) AS mz,
        var_pop(x) + 0.0001 AS xx, var_pop(y) + 0.0001 AS yy, var_pop(z) + 0.0001 AS zz,
        covar_pop(x, y) AS xy, covar_pop(x, z) AS xz, covar_pop(y, z) AS yz
    FROM shapes WHERE split = 'train' GROUP BY symbol HAVING count(*) >= 3
)
SELECT symbol, book_time, split,
    (dx * dx * (yy * zz - yz * yz) + dy * dy * (xx * zz - xz * xz) + dz * dz * (xx * yy - xy * xy)
        + 2 * (dx * dy * (xz * yz - xy * zz) + dx * dz * (xy * yz - xz * yy) + dy * dz * (xy * xz - xx * yz)))
        / (xx * (yy * zz - yz * yz) + xy * (xz * yz - xy * zz) + xz * (xy * yz - xz * yy)) AS score,
    score > 16 AS is_anomaly
FROM (SELECT *, x - mx AS dx, y - my AS dy, z - mz AS dz FROM shapes LEFT JOIN norms USING (symbol))
"""

SORTED_NOTIONALS = f"""
SELECT symbol, side, count(*) AS row_count, count(*) FILTER (notional_value > 100000) AS whale_rows,
    list(notional_value ORDER BY notional_value) AS notionals
FROM {SILVER} GROUP BY symbol, side
"""

EXACT_DISTINCT_LEVELS = f"""
WITH levels AS (SELECT symbol, book_time::DATE AS book_date, (side, price, size) AS level FROM {TIMESTAMPED_SILVER}),
days AS (
    SELECT symbol, book_date, count(*) AS row_count, count(DISTINCT level) AS day_levels FROM levels GROUP BY ALL
)
SELECT days.*, count(DISTINCT level) AS week_levels
FROM days JOIN levels ON levels.symbol = days.symbol AND days.book_date - levels.book_date BETWEEN 0 AND 6
GROUP BY ALL
"""

DIRECTION_EXAMPLES = f"""
WITH closes AS {CLOSES},
shares AS (
    SELECT symbol, window_start, {side_sum("buy", "price * size")} / sum(price * size) AS baseline
    FROM {TIMESTAMPED_SILVER} GROUP BY symbol, window_start HAVING count(DISTINCT side) = 2
)
SELECT now.symbol, now.window_start, if(now.window_start < TIMESTAMP '2025-03-08', 'train', 'test') AS split,
    (later.close > now.close)::INT AS label, baseline
FROM shares JOIN closes now USING (symbol, window_start)
JOIN closes later ON later.symbol = now.symbol AND later.window_start = now.window_start + INTERVAL 30 SECOND
WHERE later.close <> now.close
"""

BREAKOUT_EXAMPLES = f"""
WITH walls AS (
    SELECT DISTINCT symbol, book_time, side, price, if(side = 'buy', best_bid, best_ask) AS best
    FROM {TIMESTAMPED_SILVER} JOIN {SNAPSHOTS} USING (symbol, book_time) WHERE notional_value > 100000
)
SELECT walls.symbol, book_time, side, walls.price, if(book_time < TIMESTAMP '2025-03-08', 'train', 'test') AS split,
    bool_or(if(side = 'buy', tick.price < walls.price, tick.price > walls.price))::INT AS label,
    -abs(walls.price - best) / best AS baseline
FROM walls JOIN {PRICED_TICKS} tick
    ON tick.symbol = walls.symbol AND time > book_time AND time <= book_time + INTERVAL 120 SECOND
GROUP BY ALL
"""

VOLATILITY_EXAMPLES = f"""
WITH returns AS {RETURNS}
SELECT now.symbol, now.window_start, if(now.window_start < TIMESTAMP '2025-03-08', 'train', 'test') AS split,
    abs(later.log_return) AS next_move, abs(now.log_return) AS baseline
FROM returns now
JOIN returns later ON later.symbol = now.symbol AND later.window_start = now.window_start + INTERVAL 30 SECOND
"""
