"""Tests for quality rules, KPIs and dashboards, using a small order book with hand-calculated results."""

from datetime import timedelta
from decimal import Decimal

import pytest

from tests.builders import (
    TODAY,
    amount,
    timestamp_at,
    row_counts,
    book,
    frame,
    collect_rows,
    book_level,
    tick,
    ticks,
)
from tidebook import schemas
from tidebook.operators import dashboard, history, kpis, markets, quality
from tidebook.operators.silver import (
    silver_book,
    build_silver_ticks,
    merge_tick_schema_versions,
)

DAY = 86_400
TOMORROW = TODAY + timedelta(days=1)

VALID_ROWS = [
    book_level(0, "buy", 50_000, 2),
    book_level(0, "buy", 49_999, 3),
    book_level(0, "sell", 50_010, 0.5),
    book_level(29.999999, "buy", 49_990, 1),
    book_level(29.999999, "sell", 50_020, 4),
    book_level(30, "buy", 50_005, 1),
    book_level(0, "sell", 2, 100, "DOGE-USD"),
    book_level(0, "buy", 1.5, 100, "DOGE-USD"),
    book_level(None, "buy", 150, 1, "SOL-USD"),
    book_level(DAY - 1, "sell", 0.5, 10, "ADA-USD", transaction_date=TOMORROW),
]
INVALID_ROWS = [
    book_level(0, "buy", None, 1, "ETH-USD"),
    book_level(0, "sell", 2_500, 0, "ETH-USD"),
    book_level(0, "BUY", 2_500, 1, "ETH-USD"),
    book_level(0, None, 0.5, -1, "XRP-USD"),
]


@pytest.fixture
def bronze(spark):
    return book(spark, VALID_ROWS + INVALID_ROWS)


@pytest.fixture
def windows(bronze):
    return kpis.compute_window_metrics(silver_book(bronze))


def test_rule_counts_cover_all_rows_and_treat_null_as_failure(bronze):
    counts = collect_rows(quality.rule_counts(bronze))
    assert {passed + failed for _, _, passed, failed in counts} == {
        len(VALID_ROWS + INVALID_ROWS)
    }
    assert [(rule, action, failed) for rule, action, _, failed in counts] == [
        ("valid_price", "drop", 1),
        ("valid_size", "drop", 2),
        ("valid_side", "drop", 2),
        ("valid_symbol_list", "drop", 1),
        ("btc_price_reasonable", "warn", 0),
        ("eth_price_reasonable", "warn", 1),
        ("ada_price_reasonable", "warn", 0),
        ("sol_price_reasonable", "warn", 0),
        ("doge_price_reasonable", "warn", 1),
    ]


def test_splits_valid_and_invalid_rows_and_lists_failed_rules(bronze):
    assert quality.filter_valid_rows(bronze).count() == len(VALID_ROWS)
    assert collect_rows(quality.filter_invalid_rows(bronze), "failed_rules") == [
        ("valid_price",),
        ("valid_size",),
        ("valid_side",),
        ("valid_size,valid_side,valid_symbol_list",),
    ]


def test_band_violations_exclude_boundary_prices(bronze):
    violations_df = quality.find_band_violations(silver_book(bronze))
    assert collect_rows(violations_df, "price", "rule", "direction") == [
        (2, "doge_price_reasonable", "above")
    ]


def test_quality_rules_are_configurable(bronze):
    rules = [
        quality.Rule("timed", "book_time IS NOT NULL"),
        quality.Rule("small", "size < 50", quality.WARN),
    ]
    assert quality.filter_valid_rows(bronze, rules).count() == 13
    assert collect_rows(quality.rule_counts(bronze, rules)) == [
        ("timed", "drop", 13, 1),
        ("small", "warn", 12, 2),
    ]
    with pytest.raises(ValueError, match="drop or warn"):
        quality.Rule("timed", "true", "ignore")


def test_market_settings_control_enabled_symbols_price_band_and_whale_threshold(
    spark, bronze
):
    settings = [
        ("DOGE-USD", True, None, amount(1.5), amount(150)),
        ("SOL-USD", False, None, None, None),
    ]
    silver_df = silver_book(
        markets.with_settings(bronze, frame(spark, schemas.MARKET, settings)),
        markets.MARKET_RULES,
    )
    assert row_counts(silver_df, "price", "whale_threshold", "out_of_band") == {
        (2, 150, True): 1,
        (1.5, 150, False): 1,
    }


def test_silver_casts_strings_and_drops_unparseable_rows(spark):
    string_schema = dict.fromkeys(("symbol", "side", "price", "size"), "string")
    raw_df = frame(
        spark,
        string_schema,
        [("BTC-USD", "buy", "50000.000000005", "2"), ("BTC-USD", "buy", "n/a", "2")],
    )
    assert collect_rows(silver_book(raw_df), "notional_value") == [
        (Decimal("100000.00000002"),)
    ]


def test_silver_keeps_every_tick(spark):
    quotes = [
        tick(0, 100, bid=101, ask=100, size="0.02"),
        tick(1, 100, bid=None, size=0),
        tick(None, None, None),
    ]
    silver_df = build_silver_ticks(ticks(spark, quotes))
    assert silver_df.dtypes == list(schemas.SILVER_TICKER.items())
    assert collect_rows(silver_df, "bid_ask_spread", "notional_value") == [
        (-1, 2),
        (None, 0),
        (None, None),
    ]


def test_merges_ticker_schema_versions_without_double_rounding(spark):
    current_df = ticks(spark, [tick(0, "4.99999999", size="0.00000001")])
    wide_df = frame(
        spark,
        schemas.POLLED_WIDE_TICKER,
        [tick(0, "0.000000005", size=10, volume=10**12)],
    )
    merged_df = merge_tick_schema_versions({"current": current_df, "wide": wide_df})
    assert collect_rows(
        merged_df, "schema_version", "price", "volume", "notional_value"
    ) == [
        ("current", Decimal("4.99999999"), 100, 0),
        ("wide", Decimal("0.00000001"), None, Decimal("0.0000001")),
    ]


def test_window_kpis(windows):
    btc_vwaps = Decimal("49997.833333"), Decimal("50018.888889")
    assert windows.dtypes == list(schemas.WINDOW_GOLD.items())
    assert collect_rows(dashboard.sort_by_window(windows)) == [
        (
            timestamp_at(0),
            timestamp_at(30),
            "BTC-USD",
            299_987,
            225_085,
            *btc_vwaps,
            1,
            1,
            Decimal("57.1325"),
        ),
        (
            timestamp_at(0),
            timestamp_at(30),
            "DOGE-USD",
            150,
            200,
            Decimal("1.5"),
            2,
            0,
            0,
            Decimal("42.8571"),
        ),
        (
            timestamp_at(30),
            timestamp_at(60),
            "BTC-USD",
            50_005,
            None,
            50_005,
            None,
            0,
            0,
            None,
        ),
        (
            timestamp_at(DAY - 30),
            timestamp_at(DAY),
            "ADA-USD",
            None,
            5,
            None,
            Decimal("0.5"),
            0,
            0,
            None,
        ),
    ]


def test_daily_kpis_group_by_transaction_date_and_include_null_timestamps(bronze):
    daily_df = kpis.compute_daily_metrics(silver_book(bronze))
    assert daily_df.dtypes == list(schemas.DAILY_GOLD.items())
    assert collect_rows(daily_df.orderBy(*schemas.DATE_AND_SYMBOL)) == [
        (
            TODAY,
            "BTC-USD",
            349_992,
            225_085,
            Decimal("49998.857143"),
            Decimal("50018.888889"),
            1,
            1,
            Decimal("60.86"),
        ),
        (TODAY, "DOGE-USD", 150, 200, Decimal("1.5"), 2, 0, 0, Decimal("42.8571")),
        (TODAY, "SOL-USD", 150, None, 150, None, 0, 0, None),
        (TOMORROW, "ADA-USD", None, 5, None, Decimal("0.5"), 0, 0, None),
    ]


def test_history_returns_daily_versions_before_and_after_late_data(spark):
    rows = [
        book_level(0, "buy", 50_000, 1),
        book_level(1, "sell", 50_000, 3, landed_at=timestamp_at(2 * DAY)),
    ]
    versions_df = history.build_daily_versions(silver_book(book(spark, rows)))

    def collect_as_of(days_later: int) -> list[tuple]:
        snapshot_df = history.get_versions_as_of(
            versions_df, TODAY + timedelta(days_later)
        )
        return collect_rows(
            snapshot_df, "version", "total_buy_notional", "total_sell_notional"
        )

    assert [collect_as_of(days) for days in (-1, 1, 2)] == [
        [],
        [(1, 50_000, None)],
        [(2, 50_000, 150_000)],
    ]


def test_rollup_matches_direct_aggregation(bronze):
    silver_df = silver_book(bronze)
    rollup_df = kpis.compute_rollups(kpis.aggregate_by_window(silver_df), [300])
    expected_df = kpis.compute_window_metrics(silver_df, 300)
    assert row_counts(rollup_df.drop("grain_seconds")) == row_counts(
        expected_df.drop("window_end")
    )
    with pytest.raises(ValueError, match="multiples of 30"):
        kpis.compute_rollups(kpis.aggregate_by_window(silver_df), [45])


def test_dashboard_returns_last_24_hours_in_order_with_inclusive_start(windows):
    assert collect_rows(dashboard.market_trend(windows, timestamp_at(DAY))) == [
        (timestamp_at(0), "BTC-USD", 74_902),
        (timestamp_at(0), "DOGE-USD", -50),
        (timestamp_at(30), "BTC-USD", None),
        (timestamp_at(DAY - 30), "ADA-USD", None),
    ]
    assert collect_rows(
        dashboard.vwap_trend(windows, timestamp_at(DAY + 0.000001)), "window_start"
    ) == [(timestamp_at(30),), (timestamp_at(DAY - 30),)]


def test_dashboard_has_no_upper_bound_and_defaults_to_now(windows):
    assert dashboard.whale_trend(windows, timestamp_at(-DAY)).count() == 4
    assert (
        dashboard.intent_trend(windows, timestamp_at(DAY).replace(tzinfo=None)).count()
        == 4
    )
    assert dashboard.notional_trend(windows).isEmpty()
