"""Explicit schemas, as ordered mappings from column name to Spark type. Schema inference is never used."""

from collections.abc import Mapping

Schema = Mapping[str, str]

AMOUNT = "decimal(20,8)"
WIDE_AMOUNT = "decimal(30,15)"
SPREAD = "decimal(21,8)"
NOTIONAL = "decimal(38,13)"
TOTAL_SIZE = "decimal(38,8)"
RATIO = "decimal(38,6)"

RESPONSE = {
    "response_id": "bigint",
    "symbol": "string",
    "status_code": "int",
    "body": "string",
    "fetched_at": "timestamp",
}

WALL_REVIEW = {
    "review_id": "bigint",
    "symbol": "string",
    "book_time": "timestamp",
    "side": "string",
    "price": AMOUNT,
    "verdict": "string",
}

MARKET = {
    "symbol": "string",
    "enabled": "boolean",
    "min_price": AMOUNT,
    "max_price": AMOUNT,
    "whale_threshold": AMOUNT,
}

BOOK = {
    "symbol": "string",
    "side": "string",
    "price": AMOUNT,
    "size": AMOUNT,
    "total_orders": "int",
    "book_time": "timestamp",
    "transaction_date": "date",
}

TICKER = {
    "symbol": "string",
    "ask": AMOUNT,
    "bid": AMOUNT,
    "volume": AMOUNT,
    "trade_id": "string",
    "price": AMOUNT,
    "size": AMOUNT,
    "rfq_volume": AMOUNT,
    "time": "timestamp",
    "transaction_date": "date",
}

# Landed rows with ingestion metadata: the poll ID and the time the poll was written.
POLLED_BOOK = {"poll_id": "bigint", **BOOK, "landed_at": "timestamp"}
POLLED_TICKER = {"poll_id": "bigint", **TICKER, "landed_at": "timestamp"}
POLLED_WIDE_TICKER = {
    name: WIDE_AMOUNT if dtype == AMOUNT else dtype
    for name, dtype in POLLED_TICKER.items()
}

SILVER_BOOK = {**BOOK, "notional_value": NOTIONAL}

TICKER_QUOTE = {
    "symbol": "string",
    "price": AMOUNT,
    "bid": AMOUNT,
    "ask": AMOUNT,
    "size": AMOUNT,
    "volume": AMOUNT,
    "time": "timestamp",
    "transaction_date": "date",
}
SILVER_TICKER = {**TICKER_QUOTE, "bid_ask_spread": SPREAD, "notional_value": NOTIONAL}
VERSIONED_SILVER_TICKER = {
    "schema_version": "string",
    **TICKER_QUOTE,
    "bid_ask_spread": "decimal(31,15)",
    "notional_value": "decimal(38,7)",
}

RULE_COUNTS = {
    "rule": "string",
    "action": "string",
    "passed": "bigint",
    "failed": "bigint",
}

KPIS = {
    "total_buy_notional": NOTIONAL,
    "total_sell_notional": NOTIONAL,
    "vwap_buy": RATIO,
    "vwap_sell": RATIO,
    "buy_whale_orders": "bigint",
    "sell_whale_orders": "bigint",
    "buy_intent_percent": RATIO,
}
DAILY_GOLD = {"transaction_date": "date", "symbol": "string", **KPIS}
WINDOW_GOLD = {
    "window_start": "timestamp",
    "window_end": "timestamp",
    "symbol": "string",
    **KPIS,
}

# Stored with the KPIs so that a VWAP can be updated incrementally, without rereading its source rows.
SIDE_SIZES = {"buy_size": TOTAL_SIZE, "sell_size": TOTAL_SIZE}

DATE_AND_SYMBOL = ("transaction_date", "symbol")


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())
