"""Reference SQL for ``dashboards``."""

from tidebook.queries.gold_sql import GOLD_30S, window_gold
from tidebook.queries.inputs_sql import CORE_SILVER

_NOTIONAL_DELTA = (
    "round(total_buy_notional - total_sell_notional, 12) AS notional_delta"
)


def _trailing_day_query(columns: str) -> str:
    return f"""
        SELECT {columns} FROM ({GOLD_30S})
        WHERE window_start >= TIMESTAMP '2025-03-08 23:59:00' ORDER BY window_start, symbol"""


TRAILING_DAY = _trailing_day_query("*")

TIME_ORDERED = f"{GOLD_30S} ORDER BY window_start, symbol"

DASHBOARD_VWAP_TREND = _trailing_day_query("window_start, symbol, vwap_buy, vwap_sell")

DASHBOARD_INTENT_TREND = _trailing_day_query("window_start, symbol, buy_intent_percent")

DASHBOARD_NOTIONAL_TREND = _trailing_day_query(
    "window_start, symbol, total_buy_notional, total_sell_notional"
)

DASHBOARD_WHALE_TREND = _trailing_day_query(
    "window_start, symbol, buy_whale_orders, sell_whale_orders"
)

DASHBOARD_MARKET_TREND = _trailing_day_query(f"window_start, symbol, {_NOTIONAL_DELTA}")

DASHBOARD_SYMBOL_VIEW = f"SELECT * EXCLUDE (window_end), {_NOTIONAL_DELTA} FROM ({TRAILING_DAY}) WHERE symbol = 'BTC-USD'"

DASHBOARD_LIVE_REFRESH = " UNION ALL ".join(
    f"""
    SELECT TIMESTAMP '{as_of}' AS as_of, * EXCLUDE (window_end), {_NOTIONAL_DELTA}
    FROM ({window_gold(f"(SELECT * FROM {CORE_SILVER} WHERE landed_at < TIMESTAMP '{landing_cutoff}')")})
    WHERE window_start >= TIMESTAMP '{as_of}' - INTERVAL 24 HOUR"""
    for as_of, landing_cutoff in (
        ("2025-03-09 00:00:00", "2025-03-09 00:00:00"),
        ("2025-03-09 00:00:30", "2025-03-09 00:00:30"),
        ("2025-03-09 23:59:00", "infinity"),
    )
)
