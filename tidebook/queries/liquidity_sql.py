"""Reference SQL for ``liquidity``."""

from tidebook.queries.inputs_sql import (
    LEVELS,
    SNAPSHOTS,
    TIMESTAMPED_SILVER,
    truncate_significant_digits,
    period,
    side_sum,
)

BOOK_DEPTH = f"""
SELECT *, sum(size) OVER curve AS cumulative_size, sum(notional) OVER curve AS cumulative_notional
FROM {LEVELS} WINDOW curve AS (PARTITION BY symbol, book_time, side ORDER BY level_rank)
"""

TOP_OF_BOOK = f"""
SELECT symbol, book_time,
    max(price) FILTER (side = 'buy') AS best_bid, {side_sum("buy", "size")} AS bid_size,
    max(price) FILTER (side = 'sell') AS best_ask, {side_sum("sell", "size")} AS ask_size,
    best_ask - best_bid AS spread, (best_ask + best_bid) / 2 AS mid_price, 10000 * spread / mid_price AS spread_bps,
    (best_bid::DOUBLE * ask_size + best_ask::DOUBLE * bid_size) / (bid_size + ask_size) AS microprice
FROM {LEVELS} WHERE level_rank = 1 GROUP BY symbol, book_time
"""

DEPTH_IMBALANCE = f"""
SELECT symbol, {period("book_time", 30)} AS window_start, depth,
    {side_sum("buy", "notional")} AS buy_notional, {side_sum("sell", "notional")} AS sell_notional,
    100 * (buy_notional / nullif(buy_notional + sell_notional, 0)) AS buy_intent_percent
FROM {LEVELS} JOIN (VALUES (1), (5), (10), (50)) depths(depth) ON level_rank <= depth
GROUP BY symbol, window_start, depth
"""

DEPTH_BANDS = f"""
WITH banded AS (
    SELECT *, unnest([10, 25, 50, 100]) AS band_bps, (best_bid + best_ask) * 0.5 AS mid
    FROM {LEVELS} JOIN {SNAPSHOTS} USING (symbol, book_time) WHERE best_bid < best_ask
)
SELECT symbol, book_time, band_bps,
    count(*) FILTER (inside AND side = 'buy') AS buy_levels,
    count(*) FILTER (inside AND side = 'sell') AS sell_levels,
    coalesce(sum(notional) FILTER (inside AND side = 'buy'), 0) AS buy_notional,
    coalesce(sum(notional) FILTER (inside AND side = 'sell'), 0) AS sell_notional
FROM (SELECT *, abs(price - mid) <= mid * band_bps * 0.0001 AS inside FROM banded)
GROUP BY symbol, book_time, band_bps
"""

ORDER_FILL_COST = f"""
SELECT symbol, book_time, side, order_notional::BIGINT AS order_notional,
    least(max(cumulative_notional), order_notional) AS filled_notional,
    filled_notional = order_notional AS fully_filled, count(*)::INT AS levels_used,
    first(price ORDER BY level_rank) AS best_price, last(price ORDER BY level_rank) AS worst_price,
    filled_notional / sum(CASE WHEN cumulative_notional <= order_notional THEN size
        ELSE (order_notional - cumulative_notional + notional) / price END) AS average_price
FROM ({BOOK_DEPTH})
JOIN (VALUES (10000), (100000), (1000000)) wanted(order_notional) ON cumulative_notional - notional < order_notional
GROUP BY symbol, book_time, side, wanted.order_notional
"""

LIQUIDITY_HEATMAP = f"""
WITH placed AS (
    SELECT *, {period("book_time", 300)} AS period_start, {truncate_significant_digits("price", 4)} AS price_bucket FROM {TIMESTAMPED_SILVER}
), periods AS (
    SELECT symbol, period_start, count(DISTINCT book_time) AS snapshots FROM placed GROUP BY ALL
)
SELECT symbol, period_start, side, price_bucket, sum(notional_value) AS total_notional,
    count(DISTINCT book_time) AS snapshots_present, total_notional / min(snapshots) AS mean_notional
FROM placed JOIN periods USING (symbol, period_start) GROUP BY symbol, period_start, side, price_bucket
"""

TIME_WEIGHTED_LIQUIDITY = f"""
WITH depths AS (
    SELECT symbol, book_time, coalesce({side_sum("buy", "price * size")}, 0)::DOUBLE AS buy,
        coalesce({side_sum("sell", "price * size")}, 0)::DOUBLE AS sell,
        least(epoch(lead(book_time) OVER (PARTITION BY symbol ORDER BY book_time) - book_time), 60) AS weight
    FROM (SELECT symbol, book_time, side, price, max(size) AS size FROM {TIMESTAMPED_SILVER} GROUP BY ALL)
    GROUP BY symbol, book_time
)
SELECT symbol, book_time::DATE AS book_date, count(*) AS snapshots, sum(weight) AS covered_seconds,
    sum(buy * weight) / covered_seconds AS mean_buy_notional,
    sum(sell * weight) / covered_seconds AS mean_sell_notional,
    100 * mean_buy_notional / (mean_buy_notional + mean_sell_notional) AS buy_intent_percent
FROM depths GROUP BY symbol, book_date
"""

BOOK_LEVEL_CHANGES = f"""
WITH levels AS {LEVELS},
pairs AS (SELECT * FROM {SNAPSHOTS} WHERE book_time <= previous_time + INTERVAL 120 SECOND),
older AS (
    SELECT pairs.symbol, pairs.book_time, previous_time, side, price, size AS old_size
    FROM pairs JOIN levels ON levels.symbol = pairs.symbol AND levels.book_time = previous_time
), newer AS (
    SELECT symbol, book_time, previous_time, side, price, size AS new_size
    FROM pairs JOIN levels USING (symbol, book_time)
)
SELECT symbol, book_time, side, price, previous_time,
    CASE WHEN old_size IS NULL THEN 'added' WHEN new_size IS NULL THEN 'removed' ELSE 'resized' END AS change_type,
    old_size, new_size
FROM older FULL JOIN newer USING (symbol, book_time, previous_time, side, price)
WHERE old_size IS DISTINCT FROM new_size
"""

ORDER_FLOW_IMBALANCE = f"""
WITH pairs AS (
    SELECT symbol, book_time,
        CASE sign(best_bid - lag(best_bid) OVER series) WHEN 1 THEN bid_size
            WHEN 0 THEN bid_size - lag(bid_size) OVER series ELSE -lag(bid_size) OVER series END AS at_bid,
        CASE sign(best_ask - lag(best_ask) OVER series) WHEN -1 THEN ask_size
            WHEN 0 THEN ask_size - lag(ask_size) OVER series ELSE -lag(ask_size) OVER series END AS at_ask
    FROM ({TOP_OF_BOOK}) WHERE spread IS NOT NULL
    WINDOW series AS (PARTITION BY symbol ORDER BY book_time)
    QUALIFY book_time <= lag(book_time) OVER series + INTERVAL 120 SECOND
)
SELECT symbol, {period("book_time", 30)} AS window_start, count(*) AS pairs,
    sum(at_bid) AS bid_flow, sum(at_ask) AS ask_flow, bid_flow - ask_flow AS imbalance
FROM pairs GROUP BY symbol, window_start
"""
