"""Audit schema drift and data dropped during decoding: failed responses, unknown keys and unparseable values."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_join,
    array_size,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    create_map,
    explode,
    format_string,
    inline,
    isnull,
    least,
    lit,
    map_entries,
    map_filter,
    map_keys,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from tidebook.functions.clock import utc_date
from tidebook.functions.json_values import (
    is_present,
    json_type,
    may_hold_inexact_number,
    extract_single_object,
    read_array,
    parse_top_level_values,
)
from tidebook.operators.decode import (
    BOOK_BODY,
    HTTP_OK,
    TICKER_BODY,
    BodySchema,
    answered,
    is_successful_response,
    parse_book_entry,
    with_fields,
    with_typed_fields,
)
from tidebook.settings import BOOK_DEPTH


def audit_books(responses: DataFrame, depth: int = BOOK_DEPTH) -> DataFrame:
    """Return the ``outcome``, ``landed_rows`` count and ``rescued`` records of each order-book response."""
    level_count = sum(
        least(coalesce(array_size(side), lit(0)), lit(depth))
        for side in ("bids", "asks")
    )
    return _audit_responses(
        "book", responses, BOOK_BODY, level_count, "empty_book", _rescued_book_records()
    )


def audit_ticks(responses: DataFrame) -> DataFrame:
    """Return the ``outcome``, ``landed_rows`` count and ``rescued`` records of each ticker response."""
    is_complete = ~_any_null(map(col, TICKER_BODY))
    return _audit_responses(
        "ticker",
        responses,
        TICKER_BODY,
        is_complete.cast("int"),
        "bad_field",
        _rescued_records(TICKER_BODY),
    )


def response_outcomes(
    book_responses: DataFrame, ticker_responses: DataFrame
) -> DataFrame:
    """Count responses by feed, fetch date, symbol and outcome (the first failure reason, or ``ok``)."""
    return (
        audit_books(book_responses)
        .unionByName(audit_ticks(ticker_responses))
        .groupBy(
            "feed", utc_date("fetched_at").alias("fetch_date"), "symbol", "outcome"
        )
        .agg(count("*").alias("responses"))
    )


def build_field_history(
    book_responses: DataFrame, ticker_responses: DataFrame
) -> DataFrame:
    """List every top-level key and JSON type observed in each feed, with first-seen and last-seen timestamps."""

    def explode_fields(
        feed: str, responses: DataFrame, schema: BodySchema
    ) -> DataFrame:
        return (
            with_fields(answered(responses))
            .select("fetched_at", explode("fields").alias("field_name", "value"))
            .select(
                lit(feed).alias("feed"),
                "field_name",
                json_type(col("value")).alias("json_type"),
                col("field_name").isin(*schema).alias("expected"),
                "fetched_at",
            )
        )

    return (
        explode_fields("book", book_responses, BOOK_BODY)
        .unionByName(explode_fields("ticker", ticker_responses, TICKER_BODY))
        .groupBy("feed", "field_name", "json_type")
        .agg(
            count("*").alias("responses"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
            bool_or("expected").alias("expected"),
        )
    )


def rescue_ticks(responses: DataFrame, schema: BodySchema = TICKER_BODY) -> DataFrame:
    """Decode ticker responses, storing unknown keys and unparseable values as JSON in ``_rescued_data``.

    A body that is not a JSON object is stored in full under the key ``_body``.
    """
    raw_body_map = create_map(lit("_body"), col("body").cast("variant"))
    has_mismatches = size("misfits") > 0
    return (
        _with_schema_mismatches(answered(responses), schema)
        .withColumn("misfits", coalesce("misfits", raw_body_map))
        .select(
            "response_id",
            "symbol",
            *schema,
            when(
                has_mismatches, array_join(sort_array(map_keys("misfits")), ",")
            ).alias("rescued_keys"),
            when(has_mismatches, to_json("misfits")).alias("_rescued_data"),
        )
    )


def rescue_books(responses: DataFrame) -> DataFrame:
    """Return one row per schema mismatch in the order-book responses, with its JSON path and value."""
    return _with_schema_mismatches(answered(responses), BOOK_BODY).select(
        "response_id", "symbol", inline(_rescued_book_records())
    )


def _audit_responses(
    feed: str,
    responses: DataFrame,
    schema: BodySchema,
    row_count: Column,
    empty_outcome: str,
    rescued: Column,
) -> DataFrame:
    outcome = (
        when(col("status_code").isNull(), "no_response")
        .when(col("status_code") != HTTP_OK, "http_error")
        .when(col("fields").isNull(), "bad_body")
        .when(col("time").isNull(), "bad_time")
        .when(row_count == 0, empty_outcome)
        .otherwise("ok")
    )
    return _with_schema_mismatches(responses, schema).select(
        lit(feed).alias("feed"),
        "response_id",
        "symbol",
        "status_code",
        "fetched_at",
        outcome.alias("outcome"),
        when(outcome == "ok", row_count).otherwise(0).alias("landed_rows"),
        when(is_successful_response(), rescued).otherwise(array()).alias("rescued"),
    )


def _rescued_record(path: Column, reason: Column, data: Column) -> Column:
    return struct(
        path.alias("path"), reason.alias("reason"), data.alias("_rescued_data")
    )


def _rescued_records(schema: BodySchema, *nested_records: Column) -> Column:
    """Build an array of rescued records from top-level schema mismatches and any ``nested_records``.

    A body that is not a JSON object is rescued in full as a single record.
    """

    def rescue_field(mismatch: Column) -> Column:
        reason = when(mismatch["key"].isin(*schema), "bad_value").otherwise(
            "unknown_key"
        )
        return _rescued_record(
            concat(lit("$."), mismatch["key"]), reason, to_json(mismatch["value"])
        )

    body_records = array(_rescued_record(lit("$"), lit("bad_body"), col("body")))
    field_records = concat(
        transform(map_entries("misfits"), rescue_field), *nested_records
    )
    return when(col("fields").isNull(), body_records).otherwise(field_records)


def _rescued_book_records() -> Column:
    def rescue_levels(side: str) -> Column:
        def rescue_if_malformed(entry: Column, index: Column) -> Column:
            is_malformed = _any_null(parse_book_entry(entry).values()) | (
                size(read_array(entry)) != 3
            )
            path = format_string(f"$.{side}[%d]", index)
            return when(
                is_malformed, _rescued_record(path, lit("bad_level"), to_json(entry))
            )

        return coalesce(array_compact(transform(side, rescue_if_malformed)), array())

    return _rescued_records(BOOK_BODY, rescue_levels("bids"), rescue_levels("asks"))


def _with_schema_mismatches(responses: DataFrame, schema: BodySchema) -> DataFrame:
    """Add the typed fields and ``misfits``, a map of unknown keys and expected keys with unparseable values."""

    def is_mismatch(key: Column, value: Column) -> Column:
        return ~key.isin(*schema) | (is_present(value) & array_contains("unread", key))

    # Decoding may have quoted some numbers, so reparse the original body to rescue them as numbers.
    raw_fields = when(
        may_hold_inexact_number(col("body")),
        extract_single_object(parse_top_level_values(col("body"))),
    )
    return (
        with_typed_fields(responses, schema)
        .withColumn(
            "unread", array_compact(array(*(when(isnull(key), key) for key in schema)))
        )
        .withColumn(
            "misfits", map_filter(raw_fields.otherwise(col("fields")), is_mismatch)
        )
    )


def _any_null(columns: Iterable[Column]) -> Column:
    return reduce(or_, (column.isNull() for column in columns))
