"""Decode captured exchange responses into typed order-book levels and ticks.

Parsing a body with duplicate keys requires a session configured with ``session.DECODING_SETTINGS``.
"""

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, struct

from tidebook import schemas
from tidebook.functions.clock import utc_date
from tidebook.functions.json_values import (
    extract_single_object,
    quote_inexact_numbers,
    read_amount,
    read_array,
    read_count,
    read_id,
    read_instant,
    parse_top_level_values,
)
from tidebook.settings import BOOK_DEPTH

BodySchema = Mapping[str, Callable[[Column], Column]]

HTTP_OK = 200

# The expected keys of each response type, mapped to their parsers.
BOOK_BODY: BodySchema = {"bids": read_array, "asks": read_array, "time": read_instant}
TICKER_BODY: BodySchema = {
    "ask": read_amount,
    "bid": read_amount,
    "volume": read_amount,
    "trade_id": read_id,
    "price": read_amount,
    "size": read_amount,
    "rfq_volume": read_amount,
    "time": read_instant,
}


def is_successful_response() -> Column:
    """Check whether a response has status 200 and a non-null body."""
    return (col("status_code") == HTTP_OK) & col("body").isNotNull()


def answered(responses: DataFrame) -> DataFrame:
    """Keep responses with status 200 and a non-null body."""
    return responses.filter(is_successful_response())


def with_fields(responses: DataFrame, body: Column | None = None) -> DataFrame:
    """Add ``fields``, a map of the body's top-level values, or null if the body is not one complete JSON object."""
    parsed = _with_columns_once(
        responses,
        {"fields": parse_top_level_values(col("body") if body is None else body)},
    )
    return parsed.withColumn("fields", extract_single_object(col("fields")))


def with_typed_fields(responses: DataFrame, schema: BodySchema) -> DataFrame:
    """Add ``fields`` and a typed column for each key in ``schema``. Missing or unparseable values become null."""
    typed_cols = {key: parser(col("fields")[key]) for key, parser in schema.items()}
    return _with_columns_once(
        with_fields(responses, quote_inexact_numbers(col("body"))), typed_cols
    )


def parse_book_entry(entry: Column) -> dict[str, Column]:
    """Parse price, size and order count from the first three elements of a ``bids`` or ``asks`` entry."""
    return {
        "price": read_amount(entry, "$[0]"),
        "size": read_amount(entry, "$[1]"),
        "total_orders": read_count(entry, "$[2]"),
    }


def decode_book_snapshots(responses: DataFrame) -> DataFrame:
    """Return one row per valid order-book response, leaving ``bids`` and ``asks`` as arrays."""
    return (
        _decode_responses(responses, BOOK_BODY)
        .withColumnRenamed("time", "book_time")
        .filter(col("book_time").isNotNull())
        .drop("status_code", "body", "fields", "fetched_at")
    )


def limit_book_depth(snapshots: DataFrame, depth: int = BOOK_DEPTH) -> DataFrame:
    """Keep the first ``depth`` entries of each side in source order, before the arrays are exploded."""
    return snapshots.withColumns(
        {side: F.slice(side, 1, depth) for side in ("bids", "asks")}
    )


def explode_levels(snapshots: DataFrame) -> DataFrame:
    """Explode to one row per entry, with ``side`` and a zero-based ``entry_index``. A missing side yields no rows."""
    return (
        snapshots.selectExpr(
            "* EXCEPT (bids, asks)",
            "stack(2, 'buy', bids, 'sell', asks) AS (side, entries)",
        )
        .selectExpr("* EXCEPT (entries)", "posexplode(entries) AS (entry_index, entry)")
        .withColumns(parse_book_entry(col("entry")))
        .drop("entry")
    )


def decode_books(responses: DataFrame, depth: int = BOOK_DEPTH) -> DataFrame:
    """Decode order-book responses into landing rows. Unparseable values become null, and their rows are kept."""
    return explode_levels(
        limit_book_depth(decode_book_snapshots(responses), depth)
    ).select(*schemas.BOOK)


def decode_ticks(responses: DataFrame) -> DataFrame:
    """Decode ticker responses into landing rows, dropping those where any of the eight fields is null."""
    return (
        _decode_responses(responses, TICKER_BODY)
        .dropna(subset=list(TICKER_BODY))
        .select(*schemas.TICKER)
    )


def union_books(*books: DataFrame) -> DataFrame:
    """Union the landing columns of several order-book DataFrames, keeping duplicates."""
    return reduce(DataFrame.unionByName, (book.select(*schemas.BOOK) for book in books))


def _decode_responses(responses: DataFrame, schema: BodySchema) -> DataFrame:
    return with_typed_fields(answered(responses), schema).withColumn(
        "transaction_date", utc_date("fetched_at")
    )


def _with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    # Use a generator to block predicate pushdown. A filter pushed below a projection would repeat the parsing.
    return df.select(
        "*",
        inline(array(struct(*(value.alias(name) for name, value in columns.items())))),
    )
