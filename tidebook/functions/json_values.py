"""Parse JSON values into typed columns. Malformed values become null instead of failing the job.

Values are stored as variants, which preserve high-precision unquoted decimals. ``from_json`` would lose
precision by parsing them as doubles before converting them to strings.
"""

import uuid

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    get,
    is_variant_null,
    lit,
    lower,
    map_contains_key,
    map_from_arrays,
    regexp_replace,
    schema_of_variant,
    size,
    substring_index,
    try_parse_json,
    try_variant_get,
    when,
)

from tidebook.schemas import AMOUNT

# Spark's built-in cast also accepts dates and timestamps without an offset, which are ambiguous.
_ISO_INSTANT = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)\z"
# ISO-8601 also allows omitting separators, minutes or seconds, and using a decimal comma.
_LOOSE_DATE = r"(\d{4})(-?)(\d\d)\2(\d\d)"
_LOOSE_TIME = r"(\d\d)(?:(:?)(\d\d)(?:\6(\d\d)(?:[.,](\d+))?)?)?"
_LOOSE_INSTANT = rf"\A{_LOOSE_DATE}T{_LOOSE_TIME}(Z|[+-]\d\d(?::?\d\d)?)\z"
# The marker is randomly generated at import time, so previously captured bodies cannot contain it.
_END_MARKER = uuid.uuid4().hex

# Variants store numbers with an exponent or more than 38 digits as doubles. Match the next such number
# by skipping complete strings, other numbers and punctuation.
_NUMBER_AS_VALUE = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?(?=\s*[,\]}])"
_UP_TO_INEXACT_NUMBER = rf'\G((?:"(?:[^"\\]|\\.)*+"|-?[\d.]{{1,38}}+(?![\d.eE])|[^"\d-])*+)({_NUMBER_AS_VALUE})'


def may_hold_inexact_number(body: Column) -> Column:
    """Cheaply check whether ``quote_inexact_numbers`` could change ``body``. False positives are possible."""
    return body.rlike(r"[eE](?<=\d.)|\.\d{19}")


def quote_inexact_numbers(body: Column) -> Column:
    """Quote numbers that would otherwise lose precision, without changing whether ``body`` is valid JSON."""
    quoted = regexp_replace(body, _UP_TO_INEXACT_NUMBER, '$1"$2"')
    return when(may_hold_inexact_number(body), quoted).otherwise(body)


def parse_top_level_values(body: Column) -> Column:
    """Parse ``body`` into an array of top-level values plus an end marker, for ``extract_single_object``.

    Spark stops parsing after the first JSON value. Wrapping the body in an array makes trailing text an error.
    """
    parsed = try_parse_json(concat(lit("["), body, lit(f',{{"{_END_MARKER}":null}}]')))
    return try_variant_get(parsed, "$", "array<map<string,variant>>")


def extract_single_object(values: Column) -> Column:
    """Return the parsed body as a map if it is exactly one JSON object, and null otherwise."""
    return when(
        (size(values) == 2) & map_contains_key(get(values, 1), _END_MARKER),
        get(values, 0),
    )


def read_amount(value: Column, path: str = "$") -> Column:
    """Parse a string or number, including scientific notation, as a decimal rounded to 8 places."""
    return _read_string(value, path).try_cast(AMOUNT)


def read_count(value: Column, path: str = "$") -> Column:
    """Parse a string or number as a 32-bit integer."""
    return _read_string(value, path).try_cast("int")


def read_id(value: Column) -> Column:
    """Parse a string or number as a 64-bit integer and return it as a string without leading zeros."""
    return _read_string(value).try_cast("bigint").cast("string")


def read_instant(value: Column) -> Column:
    """Parse an ISO-8601 string with ``Z`` or an offset as a timestamp, truncated to microseconds."""
    text = _read_string(value)
    with_separators = regexp_replace(text, _LOOSE_INSTANT, r"$1-$3-$4T$5:$7:$8.$9\0$10")
    normalized = regexp_replace(with_separators, ":(?=[:.])", ":00")
    return (
        when(text.rlike(_ISO_INSTANT), text)
        .when(text.rlike(_LOOSE_INSTANT), normalized)
        .try_cast("timestamp")
    )


def read_array(value: Column) -> Column:
    """Return the elements of a JSON array as variants."""
    return try_variant_get(value, "$", "array<variant>")


def is_present(value: Column) -> Column:
    """Check that a value is neither missing nor JSON null."""
    return value.isNotNull() & ~is_variant_null(value)


def json_type(value: Column) -> Column:
    """Return the JSON type name: string, number, boolean, array, object or null."""
    variant_type = lower(substring_index(schema_of_variant(value), "<", 1))
    type_names = {
        "void": "null",
        "string": "string",
        "boolean": "boolean",
        "array": "array",
        "object": "object",
    }
    lookup = map_from_arrays(lit(list(type_names)), lit(list(type_names.values())))
    return coalesce(lookup[variant_type], lit("number"))


def _read_string(value: Column, path: str = "$") -> Column:
    return try_variant_get(value, path, "string")
