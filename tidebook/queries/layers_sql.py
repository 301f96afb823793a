"""Reference SQL for ``layers``."""

from tidebook.queries.gold_sql import GOLD_30S, GOLD_DAILY, window_gold
from tidebook.queries.ingestion_sql import AUDITED_RESPONSES, BOOK_DECODE, TICKER_DECODE
from tidebook.queries.inputs_sql import (
    BOOK,
    CORE_SILVER,
    IS_CORE,
    NOTIONAL,
    TICKS,
    TIMESTAMPED_SILVER,
    in_utc,
    period,
)


def _silver_ticker_sql(ticks: str) -> str:
    return f"""
        SELECT symbol, price, bid, ask, size, volume, time, transaction_date,
            ask - bid AS bid_ask_spread, {NOTIONAL} AS notional_value
        FROM {ticks}"""


BRONZE_ORDERBOOK = f"SELECT * EXCLUDE (poll_id, landed_at) FROM {BOOK}"

BRONZE_TICKER = f"SELECT * EXCLUDE (poll_id, landed_at) FROM {TICKS}"

BOOK_NOTIONAL = f"SELECT *, {NOTIONAL} AS notional_value FROM {BOOK}"

TICKER_SPREAD = (
    f"SELECT poll_id, symbol, time, bid, ask, ask - bid AS bid_ask_spread FROM {TICKS}"
)

TICKER_NOTIONAL = f"SELECT poll_id, symbol, time, price, size, {NOTIONAL} AS notional_value FROM {TICKS}"

SILVER_ORDERBOOK = (
    f"SELECT * EXCLUDE (poll_id, landed_at, window_start) FROM {CORE_SILVER}"
)

SILVER_TICKER = _silver_ticker_sql(TICKS)

_AMOUNT_COLUMNS = ("price", "bid", "ask", "size", "volume")
_AMOUNT_CASTS = ", ".join(
    f"try_cast({name} AS DECIMAL(20,8)) AS {name}" for name in _AMOUNT_COLUMNS
)

TICKER_SCHEMA_EVOLUTION = " UNION ALL ".join(
    f"""
    SELECT '{version}' AS schema_version, symbol, {_AMOUNT_CASTS}, time, transaction_date,
        (ticks.ask - ticks.bid)::DECIMAL(31,15) AS bid_ask_spread,
        round(ticks.price * ticks.size, 7) AS notional_value
    FROM {in_utc(table, "time")} ticks"""
    for version, table in (("current", "ticker_ticks"), ("wide", "ticker_ticks_wide"))
)

ORDERBOOK_END_TO_END = window_gold(f"""(
    SELECT *, {NOTIONAL} AS notional_value, {period("book_time", 30)} AS window_start
    FROM ({BOOK_DECODE}) WHERE price > 0 AND size > 0 AND {IS_CORE})""")

TICKER_END_TO_END = _silver_ticker_sql(f"({TICKER_DECODE})")

UPDATE_ALL_LAYERS = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, symbol, count(*) AS row_count FROM ({query}) GROUP BY symbol"
    for name, query in {
        "bronze_orderbook": BRONZE_ORDERBOOK,
        "bronze_ticker": BRONZE_TICKER,
        "silver_orderbook": SILVER_ORDERBOOK,
        "silver_ticker": SILVER_TICKER,
        "gold_orderbook_daily_metrics": GOLD_DAILY,
        "gold_orderbook_30s_metrics": GOLD_30S,
    }.items()
)

CHECKPOINT_RESUME = GOLD_30S

REBUILD_FROM_LANDING = " UNION ALL ".join(
    f"""
    SELECT '{stage}' AS stage, '{name}' AS table_name, symbol, {count_expr} AS row_count,
        sum({amount_expr})::DECIMAL(38,13) AS control_total
    FROM {source} WHERE landed_at < TIMESTAMP '{landing_cutoff}' GROUP BY symbol"""
    for stage, landing_cutoff in (("rebuilt", "2025-03-09"), ("resumed", "infinity"))
    for name, source, count_expr, amount_expr in (
        ("bronze_orderbook", BOOK, "count(*)", "size"),
        ("bronze_ticker", TICKS, "count(*)", "size"),
        ("silver_orderbook", CORE_SILVER, "count(*)", NOTIONAL),
        ("silver_ticker", TICKS, "count(*)", NOTIONAL),
        (
            "gold_orderbook_daily_metrics",
            CORE_SILVER,
            "count(DISTINCT [transaction_date])",
            NOTIONAL,
        ),
        (
            "gold_orderbook_30s_metrics",
            f"(FROM {TIMESTAMPED_SILVER} WHERE {IS_CORE})",
            "count(DISTINCT window_start)",
            NOTIONAL,
        ),
    )
)

STREAM_DRIFT_CAPTURE = f"""
SELECT feed, symbol, {period("fetched_at", 300)} AS window_start, count(*) AS responses,
    count(*) FILTER (landed = 0) AS skipped, count(*) FILTER (rescued > 0) AS drifted,
    sum(landed)::BIGINT AS landed_rows, sum(rescued)::BIGINT AS rescued_values,
    count(*) FILTER (status_code = 200) > 0 AND sum(landed) = 0 AS alert
FROM ({AUDITED_RESPONSES}) GROUP BY ALL
"""
