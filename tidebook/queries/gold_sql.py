"""Reference SQL for ``gold``."""

from tidebook.queries.inputs_sql import (
    CORE_SILVER,
    SILVER,
    TIMESTAMPED_SILVER,
    WINDOWS,
    kpis,
    period,
    side_sum,
)


def window_gold(silver: str) -> str:
    """Return SQL that aggregates the given silver relation into 30-second gold windows."""
    return f"""
        SELECT window_start, window_start + INTERVAL 30 SECOND AS window_end, symbol, {kpis()}
        FROM {silver} WHERE window_start IS NOT NULL GROUP BY window_start, symbol"""


_LIFETIME_KPIS = f"(SELECT symbol, {kpis()} FROM {CORE_SILVER} GROUP BY symbol)"

SIDE_NOTIONAL = (
    f"SELECT symbol, total_buy_notional, total_sell_notional FROM {_LIFETIME_KPIS}"
)

SIDE_VWAP = f"SELECT symbol, vwap_buy, vwap_sell FROM {_LIFETIME_KPIS}"

WHALE_COUNTS = (
    f"SELECT symbol, buy_whale_orders, sell_whale_orders FROM {_LIFETIME_KPIS}"
)

BUY_INTENT = f"SELECT symbol, buy_intent_percent FROM {_LIFETIME_KPIS}"

GOLD_DAILY = f"SELECT transaction_date, symbol, {kpis()} FROM {CORE_SILVER} GROUP BY transaction_date, symbol"

GOLD_30S = window_gold(CORE_SILVER)

GOLD_ORDERBOOK_DAILY_METRICS = GOLD_DAILY

GOLD_ORDERBOOK_30S_METRICS = GOLD_30S

GOLD_FULL_REFRESH = f"""
SELECT 'daily' AS grain, transaction_date::TIMESTAMP AS period_start, * EXCLUDE (transaction_date)
FROM ({GOLD_DAILY})
UNION ALL
SELECT '30s', * EXCLUDE (window_end) FROM ({GOLD_30S})
"""

GOLD_DAILY_INCREMENTAL = f"""
SELECT transaction_date, symbol, {kpis()},
    CASE WHEN max(landed_at) < TIMESTAMP '2025-03-09' THEN 'unchanged'
        WHEN min(landed_at) >= TIMESTAMP '2025-03-09' THEN 'inserted' ELSE 'updated' END AS merge_action
FROM {CORE_SILVER} GROUP BY transaction_date, symbol
"""

GOLD_DAILY_HISTORY = f"""
SELECT transaction_date, symbol, valid_from,
    lead(valid_from) OVER loads AS valid_to, (row_number() OVER loads)::INT AS version,
    sum(total_buy_notional) OVER loads AS total_buy_notional,
    sum(total_sell_notional) OVER loads AS total_sell_notional,
    (sum(buy_whale_orders) OVER loads)::BIGINT AS buy_whale_orders,
    (sum(sell_whale_orders) OVER loads)::BIGINT AS sell_whale_orders
FROM (SELECT transaction_date, symbol, landed_at::DATE AS valid_from, {kpis()} FROM {CORE_SILVER} GROUP BY ALL)
WINDOW loads AS (PARTITION BY transaction_date, symbol ORDER BY valid_from)
"""

ONBOARD_SYMBOLS_BACKFILL = f"""
SELECT transaction_date, symbol, {kpis("coalesce(whale_threshold, 100000)")},
    count(*) FILTER (price < min_price OR price > max_price) AS out_of_band_rows
FROM {SILVER} JOIN markets USING (symbol) WHERE enabled GROUP BY transaction_date, symbol
"""

GOLD_ROLLUPS = f"""
SELECT grain_seconds, {period("book_time", "grain_seconds")} AS period_start, symbol, {kpis()}
FROM (SELECT *, unnest([300, 3600, 86400]) AS grain_seconds FROM {TIMESTAMPED_SILVER}) GROUP BY ALL
"""

GOLD_GAP_FILL = f"""
SELECT symbol, window_start + to_seconds(age_seconds) AS window_start, vwap_buy, vwap_sell, age_seconds
FROM (
    SELECT *, unnest(range(0, 301, 30))::INT AS age_seconds
    FROM (SELECT *, lead(window_start) OVER (PARTITION BY symbol ORDER BY window_start) AS next FROM {WINDOWS})
) observed
WHERE age_seconds = 0 OR observed.window_start + to_seconds(age_seconds) < next
"""

ONBOARD_KPIS_BACKFILL = f"""
SELECT window_start, window_start + INTERVAL 30 SECOND AS window_end, symbol, {kpis()},
    ({side_sum("buy", "total_orders")})::BIGINT AS buy_orders,
    ({side_sum("sell", "total_orders")})::BIGINT AS sell_orders,
    max(notional_value) AS peak_notional
FROM {CORE_SILVER} WHERE window_start IS NOT NULL GROUP BY window_start, symbol
"""
