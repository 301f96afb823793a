"""Tests for response decoding and schema drift rescue. All malformed response bodies are synthetic."""

import json
from datetime import timedelta
from decimal import Decimal

from tests.builders import (
    TODAY,
    timestamp_at,
    row_counts,
    book_body,
    frame,
    collect_rows,
    response,
    responses,
    ticker_body,
)
from tidebook.operators import decode, drift
from tidebook.schemas import BOOK, RESPONSE, TICKER


def test_book_response_decodes_to_one_typed_row_per_entry(spark):
    decoded_df = decode.decode_books(
        frame(spark, RESPONSE, [response(book_body(), symbol=None, second=-1)])
    )
    yesterday = TODAY - timedelta(days=1)
    assert decoded_df.dtypes == list(BOOK.items())
    assert collect_rows(decoded_df) == [
        (None, "buy", 50_000, 2, 1, timestamp_at(0), yesterday),
        (None, "buy", 49_999, 3, 4, timestamp_at(0), yesterday),
        (None, "sell", 50_010, Decimal("0.5"), 1, timestamp_at(0), yesterday),
    ]


def test_depth_limit_keeps_first_entries_without_sorting(spark):
    bids = [[str(price), "1", 1] for price in range(1, 61)]
    decoded_df = decode.decode_books(
        responses(spark, [book_body(bids=bids, asks=None)])
    )
    assert collect_rows(decoded_df, "side", "price") == [
        ("buy", price) for price in range(1, 51)
    ]


def test_unparseable_value_becomes_null_without_dropping_row(spark):
    bids = [
        ["x", "1e-3", "2"],
        ["1000000000000", 0.5, "many", "extra"],
        ["0.123456785"],
        None,
    ]
    decoded_df = decode.decode_books(
        responses(spark, [book_body(bids=bids, asks="none")])
    )
    assert collect_rows(decoded_df, "price", "size", "total_orders") == [
        (None, Decimal("0.001"), 2),
        (None, Decimal("0.5"), None),
        (Decimal("0.12345679"), None, None),
        (None, None, None),
    ]


def test_failed_and_malformed_responses_are_skipped(spark):
    valid = json.dumps(book_body())
    bodies = [
        None,
        "",
        "<html>",
        valid[:-1],
        valid + " and more",
        f"[{valid}]",
        f"{valid},{valid}]",
        book_body(time=None),
    ]
    response_rows = [
        *map(response, bodies),
        response(valid, status_code=429),
        response(valid, symbol="ETH-USD"),
    ]
    assert row_counts(
        decode.decode_books(frame(spark, RESPONSE, response_rows)), "symbol"
    ) == {("ETH-USD",): 3}


def test_timestamp_requires_time_zone_and_is_truncated_to_microseconds(spark):
    times = [
        "2025-03-06T00:00:29.999999999Z",
        "2025-03-06T05:30:01+05:30",
        "2025-03-06T00:00:00",
        "2025-03-06",
    ]
    decoded_df = decode.decode_ticks(
        responses(spark, [ticker_body(time=time) for time in times])
    )
    assert collect_rows(decoded_df, "time") == [
        (timestamp_at(29.999999),),
        (timestamp_at(1),),
    ]


def test_parses_short_iso_8601_timestamp_formats(spark):
    times = [
        "2025-03-06T10:00Z",
        "2025-03-06T10:00:00,5Z",
        "20250306T100000Z",
        "2025-03-06T11+01",
        "20250306T1001-0030",
    ]
    decoded_df = decode.decode_ticks(
        responses(spark, [ticker_body(time=time) for time in [*times, "2025-0306T10Z"]])
    )
    assert collect_rows(decoded_df, "time") == [
        (timestamp_at(second),) for second in (36_000, 36_000.5, 36_000, 36_000, 37_860)
    ]


def test_unquoted_numbers_preserve_precision(spark):
    def make_body(price: str) -> str:
        return json.dumps(
            book_body(note='1e5, \\" 2e5]', bids=[["PRICE", 2, 1]], asks=[])
        ).replace('"PRICE"', price)

    prices = [
        "1.2345678901212345678e11",
        "123456789012.12345678" + "4" * 30,
        "-25E-9 ",
        "01e2",
        "{1e2: 1}",
    ]
    expected = ["123456789012.12345678", "123456789012.12345678", "-0.00000003"]
    assert collect_rows(
        decode.decode_books(responses(spark, map(make_body, prices))), "price"
    ) == [(Decimal(p),) for p in expected]


def test_trailing_text_cannot_spoof_end_of_body_sentinel(spark):
    assert decode.decode_books(
        responses(spark, [json.dumps(book_body()) + ',{"end of body":1}] junk'])
    ).isEmpty()


def test_tick_requires_all_eight_fields_with_case_sensitive_keys(spark):
    valid_body = ticker_body(trade_id="007", venue="ignored")
    wrong_case_bodies = [
        {
            name.upper() if name == key else name: value
            for name, value in valid_body.items()
        }
        for key in ticker_body()
    ]
    decoded_df = decode.decode_ticks(
        responses(spark, [*wrong_case_bodies, ticker_body(trade_id=2**63), valid_body])
    )
    assert decoded_df.dtypes == list(TICKER.items())
    assert collect_rows(decoded_df, "trade_id", "price", "time") == [
        ("7", 50_005, timestamp_at(1.123456))
    ]


def test_duplicate_key_uses_last_value_and_preserves_precision(spark):
    body = json.dumps(ticker_body())[:-1] + ', "price": 123456789012.123456785}'
    assert collect_rows(decode.decode_ticks(responses(spark, [body])), "price") == [
        (Decimal("123456789012.12345679"),)
    ]


def test_responses_are_classified_by_first_matching_outcome(spark):
    book_rows = [
        response("<html>", status_code=None),
        response(book_body(), status_code=500),
        response("[]"),
        response(book_body(time="soon", bids=[], asks=[])),
        response(book_body(bids=[], asks=None)),
        response(book_body(bids=[])),
    ]
    tickers_df = responses(
        spark, [ticker_body(size="n/a"), ticker_body(), ticker_body()]
    )
    counts_df = drift.response_outcomes(frame(spark, RESPONSE, book_rows), tickers_df)
    book_outcomes = (
        "no_response",
        "http_error",
        "bad_body",
        "bad_time",
        "empty_book",
        "ok",
    )
    assert set(collect_rows(counts_df, "feed", "outcome", "responses")) == {
        *(("book", outcome, 1) for outcome in book_outcomes),
        ("ticker", "bad_field", 1),
        ("ticker", "ok", 2),
    }


def test_rescued_ticker_data_preserves_original_values(spark):
    drifted_fields = {
        "Price": "1",
        "ask": [1, "two"],
        "größe": None,
        "venue": {"tags": ['a"b'], "share": 0.125},
    }
    rescued_df = drift.rescue_ticks(
        responses(
            spark, [ticker_body(bid=None, **drifted_fields), ticker_body(), '{"cut']
        )
    )
    drifted, clean, malformed = collect_rows(
        rescued_df, "ask", "bid", "price", "rescued_keys", "_rescued_data"
    )

    assert drifted[:4] == (None, None, 50_005, "Price,ask,größe,venue")
    assert json.loads(drifted[4]) == drifted_fields
    assert clean == (50_010, 50_000, 50_005, None, None)
    assert malformed[:4] == (None, None, None, "_body")
    assert json.loads(malformed[4]) == {"_body": '{"cut'}


def test_rescued_book_data_includes_json_paths(spark):
    bids = [["1", "1", 1]] * 55 + [["1", "1"], None, ["-1e2", 3, "4"]]
    bodies = [
        book_body(bids=bids, asks={"a": 1}, time=5, halted=None),
        book_body(),
        '{"cut',
    ]
    rescued_rows = collect_rows(
        drift.rescue_books(responses(spark, bodies)),
        "response_id",
        "path",
        "reason",
        "_rescued_data",
    )

    assert rescued_rows[-1] == (2, "$", "bad_body", '{"cut')
    assert {
        (response_id, path, reason): json.loads(data)
        for response_id, path, reason, data in rescued_rows[:-1]
    } == {
        (0, "$.asks", "bad_value"): {"a": 1},
        (0, "$.time", "bad_value"): 5,
        (0, "$.halted", "unknown_key"): None,
        (0, "$.bids[55]", "bad_level"): ["1", "1"],
        (0, "$.bids[56]", "bad_level"): None,
    }
