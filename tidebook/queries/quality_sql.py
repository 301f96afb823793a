"""Reference SQL for ``quality``."""

from tidebook.queries.inputs_sql import (
    BAND_ROWS,
    BANDS,
    BOOK,
    CORE_SILVER,
    IS_CORE,
    TICKS,
    TIMESTAMPED_SILVER,
    side_sum,
)

_DROP_RULES = {
    "valid_price": "price > 0",
    "valid_size": "size > 0",
    "valid_side": "side IN ('buy', 'sell')",
    "valid_symbol_list": IS_CORE,
}
_WARN_RULES = {
    rule: f"symbol <> '{symbol}' OR price >= {low} AND price <= {high}"
    for symbol, rule, low, high in BAND_ROWS
}

QUALITY_DROP = f"SELECT * FROM {BOOK} WHERE {' AND '.join(_DROP_RULES.values())}"

QUALITY_WARN = f"""
SELECT *, {", ".join(f"coalesce({condition}, false) AS {rule}" for rule, condition in _WARN_RULES.items())}
FROM {BOOK}
"""

QUALITY_REPORT = " UNION ALL ".join(
    f"""
    SELECT '{rule}' AS rule, '{action}' AS action, count(*) FILTER ({condition}) AS passed,
        count(*) - passed AS failed
    FROM book_levels"""
    for action, rules in (("drop", _DROP_RULES), ("warn", _WARN_RULES))
    for rule, condition in rules.items()
)

_FAILED_RULE_EXPRS = ", ".join(
    f"if({condition}, NULL, '{rule}')" for rule, condition in _DROP_RULES.items()
)

QUALITY_QUARANTINE = f"""
SELECT * EXCLUDE (landed_at), concat_ws(',', {_FAILED_RULE_EXPRS}) AS failed_rules FROM {BOOK} WHERE failed_rules <> ''
"""

PRICE_BAND_WARNINGS = f"""
SELECT symbol, side, price, size, book_time, transaction_date, rule, if(price < low, 'below', 'above') AS direction
FROM {CORE_SILVER} JOIN {BANDS} USING (symbol) WHERE price < low OR price > high
"""

SNAPSHOT_INTEGRITY = f"""
SELECT symbol, book_time, count(*) AS row_count, count(DISTINCT poll_id) AS polls,
    count(DISTINCT price) FILTER (side = 'buy') AS buy_levels,
    count(DISTINCT price) FILTER (side = 'sell') AS sell_levels,
    row_count - buy_levels - sell_levels AS surplus_rows,
    CASE WHEN sell_levels = 0 THEN 'no_asks' WHEN buy_levels = 0 THEN 'no_bids'
        ELSE CASE sign(max(price) FILTER (side = 'buy') - min(price) FILTER (side = 'sell'))
            WHEN 1 THEN 'crossed' WHEN 0 THEN 'locked' ELSE 'ok' END END AS status
FROM {TIMESTAMPED_SILVER} GROUP BY symbol, book_time
"""

TICKER_QUALITY_REPORT = """
SELECT transaction_date, symbol, count(*) AS ticks,
    count(*) FILTER (price IS NULL OR price <= 0) AS bad_price,
    count(*) FILTER (size IS NULL OR size <= 0) AS bad_size,
    count(*) FILTER (time IS NULL) AS missing_time,
    count(*) FILTER (bid IS NULL OR ask IS NULL) AS missing_quote,
    count(*) FILTER (bid > ask) AS crossed_quote,
    count(*) FILTER (price > 0 AND (price < min_price OR price > max_price)) AS out_of_band,
    count(*) - count(DISTINCT poll_id) AS repeated_rows
FROM ticker_ticks LEFT JOIN markets USING (symbol) GROUP BY transaction_date, symbol
"""

FEED_GAPS = f"""
WITH landings AS (
    SELECT 'book' AS feed, symbol, landed_at FROM {BOOK} UNION SELECT 'ticker', symbol, landed_at FROM {TICKS}
), series AS (
    SELECT feed, 'symbol' AS scope, symbol, landed_at FROM landings WHERE symbol IS NOT NULL
    UNION SELECT feed, 'feed', NULL, landed_at FROM landings
)
SELECT feed, scope, symbol, lag(landed_at) OVER (PARTITION BY feed, scope, symbol ORDER BY landed_at) AS gap_start,
    landed_at AS gap_end, epoch_us(landed_at) - epoch_us(gap_start) AS gap_micros
FROM series QUALIFY gap_micros > 90000000
"""

INGEST_LATENCY = f"""
WITH deliveries AS (
    SELECT symbol, landed_at, epoch_us(landed_at) - epoch_us(book_time) AS delay, count(*) AS row_count
    FROM {BOOK} WHERE symbol IS NOT NULL AND book_time IS NOT NULL GROUP BY poll_id, symbol, book_time, landed_at
), days AS (
    SELECT symbol, landed_at::DATE AS landing_date, sum(row_count)::BIGINT AS row_count, count(*) AS deliveries,
        list(delay ORDER BY delay) AS delays, count(*) FILTER (delay > 30000000) AS slow_deliveries
    FROM deliveries GROUP BY ALL
)
SELECT symbol, landing_date, row_count, deliveries,
    delays[ceil(0.5 * deliveries)::BIGINT] AS p50_micros,
    delays[ceil(0.95 * deliveries)::BIGINT] AS p95_micros,
    delays[ceil(0.99 * deliveries)::BIGINT] AS p99_micros,
    delays[-1] AS max_micros, slow_deliveries
FROM days
"""

LATE_WINDOW_REVISIONS = f"""
SELECT window_start, symbol, count(*) FILTER (NOT late) AS on_time_rows, count(*) FILTER (late) AS late_rows,
    sum(notional_value) FILTER (side = 'buy' AND NOT late) AS shown_buy_notional,
    sum(notional_value) FILTER (side = 'sell' AND NOT late) AS shown_sell_notional,
    {side_sum("buy")} AS final_buy_notional, {side_sum("sell")} AS final_sell_notional,
    max(landed_at) AS settled_at
FROM (SELECT *, landed_at > window_start + INTERVAL 60 SECOND AS late FROM {CORE_SILVER})
GROUP BY window_start, symbol HAVING late_rows > 0
"""

GOLD_RECONCILIATION = f"""
WITH dated AS (SELECT *, book_time::DATE AS event_date FROM {CORE_SILVER}),
booked AS (
    SELECT transaction_date AS report_date, symbol, sum(notional_value) AS daily,
        sum(notional_value) FILTER (event_date IS NULL) AS untimed,
        sum(notional_value) FILTER (event_date <> transaction_date) AS moved_out
    FROM dated WHERE transaction_date IS NOT NULL GROUP BY ALL
), happened AS (
    SELECT event_date AS report_date, symbol, sum(notional_value) AS windows,
        sum(notional_value) FILTER (event_date IS DISTINCT FROM transaction_date) AS moved_in
    FROM dated WHERE event_date IS NOT NULL GROUP BY ALL
)
SELECT report_date, symbol, coalesce(daily, 0) AS daily_notional, coalesce(windows, 0) AS window_notional,
    coalesce(untimed, 0) AS untimed_notional, coalesce(moved_out, 0) AS moved_out_notional,
    coalesce(moved_in, 0) AS moved_in_notional
FROM booked FULL JOIN happened USING (report_date, symbol)
"""
