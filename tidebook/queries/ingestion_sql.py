"""Reference SQL for ``ingestion``. Omits rescued JSON text and file counts, which are implementation-dependent."""

from tidebook.queries.inputs_sql import BOOK, utc

_AMOUNT_KEYS = ("ask", "bid", "volume", "price", "size", "rfq_volume")
_TICKER_KEYS = (
    "ask",
    "bid",
    "volume",
    "trade_id",
    "price",
    "size",
    "rfq_volume",
    "time",
)

_ISO_INSTANT_PATTERN = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)"
_TIME = f"""CASE WHEN regexp_full_match(doc ->> 'time', '{_ISO_INSTANT_PATTERN}')
    THEN {utc("try_cast(doc ->> 'time' AS TIMESTAMPTZ)")} END"""


def _cast_amount(expr: str) -> str:
    return f"try_cast({expr} AS DECIMAL(20,8))"


def _cast_integer(expr: str, sql_type: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN try_cast({expr} AS {sql_type}) END"


def _parse_responses(table: str) -> str:
    return f"""(
        SELECT *, {_TIME} AS time, fetched_at::DATE AS transaction_date FROM (
            SELECT * REPLACE ({utc("fetched_at")} AS fetched_at),
                CASE WHEN json_type(try_cast(body AS JSON)) = 'OBJECT' THEN try_cast(body AS JSON) END AS doc
            FROM {table}))"""


_BOOKS = _parse_responses("book_responses")
_TICKERS = f"""(
    SELECT *, {", ".join(_cast_amount(f"doc ->> '{key}'") + f" AS {key}" for key in _AMOUNT_KEYS)},
        ({_cast_integer("doc ->> 'trade_id'", "BIGINT")})::VARCHAR AS trade_id
    FROM {_parse_responses("ticker_responses")})"""
_TICK_IS_COMPLETE = " AND ".join(f"{key} IS NOT NULL" for key in _TICKER_KEYS)

_ENTRIES = f"""(
    SELECT response_id, symbol, time AS book_time, transaction_date, side, field,
        entries.key::INT AS entry_index, entries.value AS entry,
        {_cast_amount("entry ->> '$[0]'")} AS price,
        {_cast_amount("entry ->> '$[1]'")} AS size,
        {_cast_integer("entry ->> '$[2]'", "INT")} AS total_orders
    FROM {_BOOKS}, (VALUES ('buy', 'bids'), ('sell', 'asks')) sides(side, field), json_each(doc -> field) entries
    WHERE status_code = 200 AND json_type(doc -> field) = 'ARRAY')"""

PAYLOAD_FILTER = f"""
SELECT response_id, symbol, status_code, body, fetched_at FROM {_BOOKS}
WHERE status_code = 200 AND body IS NOT NULL
"""

BOOK_LEVELS = f"""
SELECT response_id, symbol, book_time, side, entry_index, price, size, total_orders
FROM {_ENTRIES} WHERE book_time IS NOT NULL
"""

BOOK_TOP_LEVELS = f"""
SELECT response_id, symbol, time AS book_time,
    coalesce(json_array_length(doc, 'bids'), 0)::INT AS bids_sent,
    coalesce(json_array_length(doc, 'asks'), 0)::INT AS asks_sent,
    least(bids_sent, 50) AS bids_kept, least(asks_sent, 50) AS asks_kept
FROM {_BOOKS} WHERE status_code = 200 AND time IS NOT NULL
"""

BOOK_DECODE = f"""
SELECT symbol, side, price, size, total_orders, book_time, transaction_date
FROM {_ENTRIES} WHERE book_time IS NOT NULL AND entry_index < 50
"""

TICKER_DECODE = f"""
SELECT symbol, {", ".join(_TICKER_KEYS)}, transaction_date FROM {_TICKERS}
WHERE status_code = 200 AND {_TICK_IS_COMPLETE}
"""

BOOK_UNION = (
    f"SELECT * EXCLUDE (poll_id, landed_at) FROM {BOOK} UNION ALL {BOOK_DECODE}"
)

BOOK_INGEST = BOOK_DECODE

TICKER_INGEST = TICKER_DECODE

RESPONSE_OUTCOMES = f"""
SELECT feed, transaction_date AS fetch_date, symbol,
    CASE WHEN status_code IS NULL THEN 'no_response' WHEN status_code <> 200 THEN 'http_error'
        WHEN doc IS NULL THEN 'bad_body' WHEN time IS NULL THEN 'bad_time' ELSE content END AS outcome,
    count(*) AS responses
FROM (
    SELECT 'book' AS feed, transaction_date, symbol, status_code, doc, time,
        CASE WHEN json_array_length(doc, 'bids') > 0 OR json_array_length(doc, 'asks') > 0
            THEN 'ok' ELSE 'empty_book' END AS content
    FROM {_BOOKS}
    UNION ALL
    SELECT 'ticker', transaction_date, symbol, status_code, doc, time,
        CASE WHEN {_TICK_IS_COMPLETE} THEN 'ok' ELSE 'bad_field' END
    FROM {_TICKERS})
GROUP BY ALL
"""

SCHEMA_DRIFT_REPORT = f"""
SELECT feed, fields.key AS field_name,
    CASE WHEN fields.type = 'VARCHAR' THEN 'string'
        WHEN fields.type IN ('BOOLEAN', 'ARRAY', 'OBJECT', 'NULL') THEN lower(fields.type)
        ELSE 'number' END AS json_type,
    count(*) AS responses, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
    bool_or(list_contains(declared, fields.key)) AS expected
FROM (
    SELECT 'book' AS feed, ['bids', 'asks', 'time'] AS declared, status_code, doc, fetched_at FROM {_BOOKS}
    UNION ALL
    SELECT 'ticker', {list(_TICKER_KEYS)}, status_code, doc, fetched_at FROM {_TICKERS}
), json_each(doc) fields
WHERE status_code = 200
GROUP BY ALL
"""

_UNPARSED_KEYS = ", ".join(
    f"CASE WHEN {key} IS NULL AND (doc ->> '{key}') IS NOT NULL THEN '{key}' END"
    for key in _TICKER_KEYS
)
_RESCUED_KEYS = f"[key FOR key IN json_keys(doc) IF key NOT IN {_TICKER_KEYS} OR list_contains([{_UNPARSED_KEYS}], key)]"

RESCUED_TICKER_KEYS = f"""
SELECT response_id, symbol, {", ".join(_TICKER_KEYS)},
    CASE WHEN doc IS NULL THEN '_body' WHEN len(rescued) > 0 THEN array_to_string(list_sort(rescued), ',') END
        AS rescued_keys
FROM (
    SELECT *, {_RESCUED_KEYS} AS rescued
    FROM {_TICKERS} WHERE status_code = 200 AND body IS NOT NULL)
"""

RESCUED_BOOK_PATHS = f"""
SELECT response_id, symbol, '$' AS path, 'bad_body' AS reason
FROM {_BOOKS} WHERE status_code = 200 AND body IS NOT NULL AND doc IS NULL
UNION ALL
SELECT response_id, symbol, '$.' || key,
    CASE WHEN key IN ('bids', 'asks', 'time') THEN 'bad_value' ELSE 'unknown_key' END
FROM {_BOOKS}, json_each(doc)
WHERE status_code = 200 AND CASE
    WHEN key = 'time' THEN type <> 'NULL' AND time IS NULL
    WHEN key IN ('bids', 'asks') THEN type NOT IN ('NULL', 'ARRAY')
    ELSE true END
UNION ALL
SELECT response_id, symbol, '$.' || field || '[' || entry_index || ']', 'bad_level'
FROM {_ENTRIES} WHERE price IS NULL OR size IS NULL OR total_orders IS NULL OR json_array_length(entry) <> 3
"""

AUDITED_RESPONSES = f"""
SELECT 'book' AS feed, symbol, fetched_at, status_code,
    if(status_code = 200 AND time IS NOT NULL,
        list_sum([least(coalesce(json_array_length(doc, side), 0), 50) FOR side IN ['bids', 'asks']]), 0) AS landed,
    (SELECT count(*) FROM ({RESCUED_BOOK_PATHS}) paths WHERE paths.response_id = books.response_id) AS rescued
FROM {_BOOKS} books
UNION ALL
SELECT 'ticker', symbol, fetched_at, status_code, if(status_code = 200 AND {_TICK_IS_COMPLETE}, 1, 0),
    if(status_code = 200 AND body IS NOT NULL, coalesce(len({_RESCUED_KEYS}), 1), 0)
FROM {_TICKERS}
"""

LANDED_PARTITION_CONTENTS = f"""
SELECT transaction_date, symbol, count(*) AS row_count, count(DISTINCT poll_id) AS polls,
    sum(price) AS price_sum, sum(size) AS size_sum,
    min(book_time) AS first_book_time, max(book_time) AS last_book_time
FROM {BOOK} GROUP BY ALL
"""
