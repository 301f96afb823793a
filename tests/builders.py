"""Test data builders. All prices, sizes and responses are synthetic."""

import json
from collections import Counter
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tidebook import schemas
from tidebook.operators.silver import ANY_MARKET_RULES, silver_book
from tidebook.sources.captures import CAPTURES

START = datetime(2025, 3, 6, tzinfo=UTC)
TODAY = START.date()

_ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    schemas.AMOUNT: pa.decimal128(20, 8),
    schemas.WIDE_AMOUNT: pa.decimal128(30, 15),
    schemas.NOTIONAL: pa.decimal128(38, 13),
}


def timestamp_at(seconds: float | None) -> datetime | None:
    """Return the timestamp ``seconds`` after ``START``, which is midnight at the start of an epoch-aligned week."""
    return None if seconds is None else START + timedelta(seconds=seconds)


def amount(value: float | str | Decimal | None) -> Decimal | None:
    return None if value is None else Decimal(str(value))


def book_level(second, side, price, size, symbol="BTC-USD", **other) -> dict:
    """Build a landed order-book row."""
    row = {
        "symbol": symbol,
        "side": side,
        "price": amount(price),
        "size": amount(size),
        "book_time": timestamp_at(second),
    }
    return (
        {
            "poll_id": 1,
            "total_orders": 1,
            "transaction_date": TODAY,
            "landed_at": timestamp_at(second or 0),
        }
        | row
        | other
    )


def tick(second, price, symbol="BTC-USD", **other) -> dict:
    """Build a landed ticker row. By default, each second gets a distinct poll ID and trade ID."""
    tick_id = 1_000_000 + int(second or 0)
    row = {
        "poll_id": tick_id,
        "symbol": symbol,
        "trade_id": str(tick_id),
        "time": timestamp_at(second),
    }
    amounts = {
        "price": price,
        "size": 1,
        "bid": price,
        "ask": price,
        "volume": 100,
        "rfq_volume": 0,
    }
    row |= (
        {"transaction_date": TODAY, "landed_at": timestamp_at(second or 0)}
        | amounts
        | other
    )
    return row | {name: amount(row[name]) for name in amounts}


def response(body, response_id=1, symbol="BTC-USD", status_code=200, second=0) -> dict:
    """Build a captured response row. A dict ``body`` is serialized to JSON."""
    text = json.dumps(body) if isinstance(body, dict) else body
    return dict(
        zip(
            schemas.RESPONSE,
            (response_id, symbol, status_code, text, timestamp_at(second)),
        )
    )


def book_body(**changes) -> dict:
    sides = {
        "bids": [["50000", "2", 1], ["49999", "3", 4]],
        "asks": [["50010", "0.5", 1]],
    }
    return sides | {"time": "2025-03-06T00:00:00Z"} | changes


def ticker_body(**changes) -> dict:
    quote = {"ask": "50010", "bid": "50000", "volume": "1234.5", "rfq_volume": "7.25"}
    trade = {
        "trade_id": 42,
        "price": "50005",
        "size": "0.02",
        "time": "2025-03-06T00:00:01.123456Z",
    }
    return quote | trade | changes


def arrow_table(schema: schemas.Schema, rows: Iterable[dict | tuple]) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(
        records,
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in schema.items()}),
    )


def frame(
    spark: SparkSession, schema: schemas.Schema, rows: Iterable[dict | tuple]
) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows))


def book(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return frame(spark, schemas.POLLED_BOOK, rows)


def silver(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return silver_book(book(spark, rows), ANY_MARKET_RULES)


def ticks(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return frame(spark, schemas.POLLED_TICKER, rows)


def responses(spark: SparkSession, bodies: Iterable) -> DataFrame:
    """Build a DataFrame of successful responses with the given bodies and IDs starting at 0."""
    return frame(
        spark,
        schemas.RESPONSE,
        (response(body, response_id) for response_id, body in enumerate(bodies)),
    )


def write_captures(output_dir: Path, **tables: Iterable[dict | tuple]) -> str:
    """Write the capture tables to ``output_dir`` as Parquet. Omitted tables are written empty."""
    for name, schema in CAPTURES.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, ())), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in the order Spark returns them, with timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def row_counts(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each distinct row tuple."""
    return Counter(collect_rows(df, *columns))


def list_data_files(table_dir: str) -> set[str]:
    """Return relative paths of the Parquet files visible to readers of ``table_dir``. Rewrites change the names."""
    paths = (path.relative_to(table_dir) for path in Path(table_dir).rglob("*.parquet"))
    return {
        str(path)
        for path in paths
        if not any(part.startswith(("_", ".")) for part in path.parts)
    }
