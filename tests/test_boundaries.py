"""Boundary-value tests that check queries on small synthetic inputs against hand-computed results."""

import math
from datetime import timedelta
from decimal import Decimal as D

import pytest
from pytest import approx

from tests.builders import (
    TODAY,
    timestamp_at,
    book_body,
    collect_rows,
    book_level,
    response,
    tick,
    write_captures,
)
from tidebook.queries import get_query_catalog

YESTERDAY = TODAY - timedelta(days=1)
TOMORROW = TODAY + timedelta(days=1)
DAY = 86_400


@pytest.fixture
def ask(spark, tmp_path):
    """Return a function that runs a query on the given rows and collects ``columns``, sorted ascending, nulls first."""

    def run_query(
        query_name: str, columns: str, book=(), ticks=(), **tables
    ) -> list[tuple]:
        data_dir = write_captures(
            tmp_path, book_levels=book, ticker_ticks=ticks, **tables
        )
        return collect_rows(
            get_query_catalog()[query_name](spark, data_dir).orderBy(*columns.split()),
            *columns.split(),
        )

    return run_query


def snapshot_with_intent(
    second: float, percent: int, symbol: str = "BTC-USD"
) -> list[dict]:
    """Build an order book snapshot with the given buy intent percentage."""
    return [
        book_level(second, "buy", 1, percent, symbol),
        book_level(second, "sell", 1, 100 - percent, symbol),
    ]


def test_snapshot_integrity_flags_locked_books_and_counts_retries_as_surplus(ask):
    book = [
        book_level(0, "buy", 10, 1),
        book_level(0, "buy", 10, 1, poll_id=2),
        book_level(0, "sell", 10, 1),
        book_level(0, "bid", 11, 1),
    ]
    book += [
        book_level(1, "buy", 11, 1),
        book_level(1, "sell", 10, 1),
        book_level(2, "buy", 9, 1),
        book_level(3, "sell", 9, 1),
    ]
    book += [
        book_level(4, "buy", 8, 1),
        book_level(4, "buy", 9, 1),
        book_level(4, "sell", "9.00000001", 1),
    ]
    assert ask(
        "snapshot_integrity",
        "book_time row_count polls buy_levels sell_levels surplus_rows status",
        book,
    ) == [
        (timestamp_at(0), 3, 2, 1, 1, 1, "locked"),
        (timestamp_at(1), 2, 1, 1, 1, 0, "crossed"),
        (timestamp_at(2), 1, 1, 1, 0, 0, "no_asks"),
        (timestamp_at(3), 1, 1, 0, 1, 0, "no_bids"),
        (timestamp_at(4), 3, 1, 2, 1, 0, "ok"),
    ]


def test_ticker_price_band_bounds_are_inclusive(ask):
    ticks = [
        tick(0, 10),
        tick(1, 20),
        tick(2, "20.00000001"),
        tick(2, "20.00000001"),
        tick(3, 0, size=None),
    ]
    ticks += [tick(None, 15, poll_id=9, bid=None), tick(5, 15, bid=16)]
    columns = "ticks bad_price bad_size missing_time missing_quote crossed_quote out_of_band repeated_rows"
    markets = [("BTC-USD", False, D(10), D(20), None)]
    assert ask("ticker_quality_report", columns, ticks=ticks, markets=markets) == [
        (7, 1, 1, 1, 1, 1, 2, 1)
    ]


def test_interval_of_exactly_ninety_seconds_is_not_a_feed_gap(ask):
    book = [
        book_level(second, None, None, None) for second in (0, 90, 180.000001, 300)
    ] + [book_level(240, "buy", 1, 1, None)]
    assert ask(
        "feed_gaps", "feed scope symbol gap_start gap_micros", book, [tick(0, 1)]
    ) == [
        ("book", "feed", None, timestamp_at(90), 90_000_001),
        ("book", "symbol", "BTC-USD", timestamp_at(90), 90_000_001),
        ("book", "symbol", "BTC-USD", timestamp_at(180.000001), 119_999_999),
    ]


def test_ingest_latency_of_exactly_thirty_seconds_is_not_slow(ask):
    book = [
        book_level(0, "buy", 1, 1, landed_at=timestamp_at(delay))
        for delay in (-1, -1, -1, 2, 30, 31)
    ]
    columns = "landing_date row_count deliveries p50_micros p95_micros max_micros slow_deliveries"
    assert ask("ingest_latency", columns, book) == [
        (YESTERDAY, 3, 1, -1_000_000, -1_000_000, -1_000_000, 0),
        (TODAY, 3, 3, 30_000_000, 31_000_000, 31_000_000, 1),
    ]


def test_row_is_on_time_until_one_minute_after_window_start(ask):
    book = [
        book_level(29, "buy", 2, 1, landed_at=timestamp_at(60)),
        book_level(29, "sell", 3, 1, landed_at=timestamp_at(60.000001)),
        book_level(30, "buy", 1, 1),
    ]
    columns = "on_time_rows late_rows shown_buy_notional shown_sell_notional final_sell_notional settled_at"
    assert ask("late_window_revisions", columns, book) == [
        (1, 1, 2, None, 3, timestamp_at(60.000001))
    ]


def test_transaction_date_and_book_time_are_reconciled_across_midnight(ask):
    book = [
        book_level(0, "buy", 1, 1),
        book_level(-0.000001, "buy", 2, 1),
        book_level(None, "buy", 4, 1),
    ]
    book += [
        book_level(0, "sell", 8, 1, transaction_date=None),
        book_level(None, "sell", 16, 1, transaction_date=None),
    ]
    columns = "report_date daily_notional window_notional untimed_notional moved_out_notional moved_in_notional"
    assert ask("gold_reconciliation", columns, book) == [
        (YESTERDAY, 0, 2, 0, 0, 2),
        (TODAY, 7, 9, 4, 2, 8),
    ]


def test_schema_drift_infers_type_from_last_duplicate_key(ask):
    responses = [
        response('{"ask": 1, "ask": "1", "Ask": 1e3}'),
        response('{"ask": "2"}', second=5),
        response('{"ask": null}'),
    ]
    responses += [response('{"unseen": 1}', status_code=500), response('{"unseen": 1')]
    assert ask(
        "schema_drift_report",
        "field_name json_type responses last_seen expected",
        ticker_responses=responses,
    ) == [
        ("Ask", "number", 1, timestamp_at(0), False),
        ("ask", "null", 1, timestamp_at(0), True),
        ("ask", "string", 2, timestamp_at(5), True),
    ]


def test_price_band_rule_is_inclusive_and_ignores_other_markets(ask):
    book = [
        book_level(0, "buy", price, 1)
        for price in (None, "9999.99999999", 10_000, 1_000_000, "1000000.00000001")
    ]
    results = ask(
        "quality_warn",
        "price btc_price_reasonable",
        [*book, book_level(0, "buy", 1, 1, "ADA-USD")],
    )
    assert [passed for _, passed in results] == [False, True, False, True, True, False]


def test_book_union_does_not_deduplicate_landed_and_captured_rows(ask):
    responses = [response(book_body(bids=[["5", "2", 1]], asks=[]))]
    rows = ask(
        "book_union",
        "side price size book_time",
        [book_level(0, "buy", 5, 2)],
        book_responses=responses,
    )
    assert rows == [("buy", 5, 2, timestamp_at(0))] * 2


def test_depth_counts_merged_levels_from_top_of_book(ask):
    book = [book_level(0, "buy", price, 1) for price in (1, 2, 3, 4, 5, 6, 6)] + [
        book_level(0, "sell", 12, 1)
    ]
    assert ask(
        "depth_imbalance", "depth buy_notional sell_notional buy_intent_percent", book
    ) == [
        (1, 12, 12, 50),
        (5, 26, 12, approx(2_600 / 38)),
        (10, 27, 12, approx(2_700 / 39)),
        (50, 27, 12, approx(2_700 / 39)),
    ]


def test_depth_band_bounds_are_inclusive(ask):
    book = [book_level(0, "buy", price, 1) for price in (999, "997.49999999", 990)] + [
        book_level(0, "sell", 1_001, 1)
    ]
    locked_book = [book_level(1, side, 5, 1) for side in ("buy", "sell")]
    bands = ask(
        "depth_bands",
        "band_bps buy_levels sell_levels sell_notional",
        book + locked_book,
    )
    assert bands == [
        (10, 1, 1, 1_001),
        (25, 1, 1, 1_001),
        (50, 2, 1, 1_001),
        (100, 3, 1, 1_001),
    ]


def test_heatmap_mean_counts_missing_bucket_as_zero(ask):
    book = [
        book_level(0, "buy", 63_290, 1),
        book_level(0, "buy", 63_299, 1),
        book_level(299, "buy", 63_300, 1),
        book_level(300, "buy", 5, 1),
    ]
    columns = "period_start price_bucket total_notional snapshots_present mean_notional"
    assert ask("liquidity_heatmap", columns, book) == [
        (timestamp_at(0), 63_290, 126_589, 1, 63_294.5),
        (timestamp_at(0), 63_300, 63_300, 1, 31_650),
        (timestamp_at(300), 5, 5, 1, 5),
    ]


def test_snapshot_time_weight_is_capped_at_one_minute(ask):
    book = [
        book_level(0, "buy", 1, 3),
        book_level(0, "buy", 1, 10),
        book_level(30, "sell", 1, 5),
        book_level(500, "sell", 1, 10),
    ]
    columns = "snapshots covered_seconds mean_buy_notional mean_sell_notional buy_intent_percent"
    assert ask("time_weighted_liquidity", columns, book) == [
        (3, 150, approx(2), approx(6), approx(25))
    ]


def test_order_flow_pairs_snapshots_at_most_two_minutes_apart(ask):
    quotes = [
        (0, 10, 1, 12, 2),
        (120, 10, 4, 13, 5),
        (121, 11, 7, 12, 3),
        (241.000001, 9, 9, 14, 9),
    ]
    book = [
        row
        for s, bid, b, offer, o in quotes
        for row in (book_level(s, "buy", bid, b), book_level(s, "sell", offer, o))
    ]
    columns = "window_start pairs bid_flow ask_flow imbalance"
    flows = ask("order_flow_imbalance", columns, [*book, book_level(60, "buy", 99, 1)])
    assert flows == [(timestamp_at(120), 2, 3 + 7, -2 + 3, 9)]


def test_support_resistance_breaks_ties_by_price_nearest_top_of_book(ask):
    book = [
        book_level(0, "buy", 2, 3),
        book_level(0, "buy", 3, 2),
        book_level(0, "sell", 4, 5),
        book_level(0, "sell", 5, 4),
    ]
    book += [
        book_level(DAY, "buy", 2, 2),
        book_level(DAY, "buy", 2, 2),
        book_level(DAY, "buy", 3, 2),
        book_level(2 * DAY, "sell", 6, 1),
    ]
    columns = "book_time support_price resistance_price support_shift resistance_shift"
    assert ask("support_resistance", columns, book) == [
        (timestamp_at(0), 3, 4, None, None),
        (timestamp_at(DAY), 2, None, -1, None),
        (timestamp_at(2 * DAY), None, 6, None, None),
    ]


def test_zones_rank_by_votes_then_notional_then_price(ask):
    votes = [(1_000, 1), (1_009, 1), (1_010, 100), (400, 5), (500, 4)]
    book = [book_level(second, "buy", *vote) for second, vote in enumerate(votes)]
    zones = ask(
        "support_resistance_zones", "place zone_price votes total_notional", book
    )
    assert zones == [(1, 1_000, 2, 2_009), (2, 1_010, 1, 101_000), (3, 400, 1, 2_000)]


def test_whale_leaderboard_keeps_top_ten_strictly_above_threshold(ask):
    book = [
        book_level(5, "sell", 1, 200_000),
        book_level(5, "buy", 2, 100_000),
        book_level(9, "buy", 2, 100_000),
        book_level(4, "sell", 4, 50_000),
    ]
    book += [book_level(0, "buy", 100_001 + n, 1) for n in range(8)] + [
        book_level(DAY, "buy", 100_000, 1)
    ]
    leaderboard = ask("whale_leaderboard", "place price peak_time sightings", book * 2)
    assert leaderboard == [
        (1, 4, timestamp_at(4), 1),
        (2, 2, timestamp_at(5), 2),
        (3, 1, timestamp_at(5), 1),
        *((4 + n, 100_008 - n, timestamp_at(0), 1) for n in range(7)),
    ]


def test_zone_with_exactly_two_percent_of_whales_is_frequent(ask):
    book = (
        [book_level(None, "buy", 63_299, 2)] * 97
        + [book_level(0, "sell", 63_300, 2)] * 2
        + [book_level(0, "buy", 70_000, 2)]
    )
    zones = ask(
        "approx_frequent_wall_prices", "zone_price estimated_whales symbol_whales", book
    )
    assert zones == [(63_200, 97, 100), (63_300, 2, 100)]


def test_spread_quantiles_include_zero_spreads_and_exclude_crossed_quotes(ask):
    ticks = [
        tick(3_599 + n * DAY, 10, ask=10 + spread)
        for n, spread in enumerate((-1, 0, 1, 5))
    ] + [tick(3_600, 10)]
    columns = "hour_of_day quotes max_spread p50_spread p95_spread p99_spread"
    assert ask("approx_spread_quantiles", columns, ticks=ticks) == [
        (0, 3, 5, 1, 5, 5),
        (1, 1, 0, 0, 0, 0),
    ]


def test_last_volume_uses_latest_poll_with_non_null_volume(ask):
    ticks = [
        tick(0, 100, bid=99, ask=101, volume=1),
        tick(5, 90, poll_id=1, volume=2),
        tick(5, 0, poll_id=2, volume=3),
    ]
    columns = "ticks quotes mean_spread_bps max_spread low_price high_price last_volume"
    rows = ask(
        "ticker_daily_metrics",
        columns,
        ticks=[*ticks, tick(9, 110, bid=111, volume=None)],
    )
    assert rows == [(4, 2, approx(100), 2, 90, 110, 3)]


def test_candles_break_timestamp_ties_by_numeric_trade_id(ask):
    ticks = [
        tick(0, 4, trade_id="10", poll_id=1),
        tick(0, 2, trade_id="9", poll_id=2, size=3),
    ]
    ticks += [tick(1, 99, trade_id="010"), tick(30, 5)]
    columns = "grain_seconds period_start open_price high_price close_price trades vwap"
    assert ask("trade_candles", columns, ticks=ticks) == [
        (30, timestamp_at(0), 2, 4, 4, 2, 2.5),
        (30, timestamp_at(30), 5, 5, 5, 1, 5),
        (300, timestamp_at(0), 2, 5, 5, 3, 3),
        (3_600, timestamp_at(0), 2, 5, 5, 3, 3),
    ]


def test_missed_trades_are_counted_within_each_day(ask):
    trade_ids = ["1", "2", "02", "5", "5000000005", "n/a"]
    ticks = [
        tick(second, None, trade_id=trade_id)
        for second, trade_id in enumerate(trade_ids)
    ]
    ticks += [tick(DAY, 1, trade_id="3")]
    assert ask(
        "trade_capture_gaps",
        "trade_date ticks trades_seen trades_missed gaps longest_gap",
        ticks=ticks,
    ) == [
        (TODAY, 5, 4, 5_000_000_001, 2, 4_999_999_999),
        (TOMORROW, 1, 1, 0, 0, 0),
    ]


def test_returns_span_hour_boundaries_but_drawdown_resets(ask):
    ticks = [tick(3_599, 200), tick(3_600, 100), tick(3_630, 75), tick(3_690, 80)]
    assert ask(
        "realized_volatility",
        "hour_start closes return_count volatility max_drawdown",
        ticks=ticks,
    ) == [
        (timestamp_at(0), 1, 0, None, 0),
        (
            timestamp_at(3_600),
            3,
            2,
            approx(math.hypot(math.log(0.5), math.log(0.75))),
            0.25,
        ),
    ]


def test_forward_fill_is_limited_to_five_minutes_and_stops_at_last_window(ask):
    columns = "window_start vwap_buy vwap_sell age_seconds"
    filled = ask(
        "gold_gap_fill",
        columns,
        [book_level(0, "buy", 7, 1), book_level(360, "sell", 8, 1)],
    )
    assert filled == [
        *((timestamp_at(age), 7, None, age) for age in range(0, 301, 30)),
        (timestamp_at(360), None, 8, 0),
    ]
