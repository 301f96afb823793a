"""Test depth, wall and trade operators on order books small enough to verify by hand."""

import random
from decimal import Decimal
from itertools import permutations

import numpy as np
import pytest

from tests.builders import (
    timestamp_at,
    row_counts,
    collect_rows,
    book_level,
    silver,
    tick,
    ticks,
)
from tidebook.operators import (
    correlation,
    depth,
    flow,
    returns,
    snapshots,
    support,
    trades,
    walls,
)


def test_depth_curve_aggregates_duplicate_rows_into_one_level(spark):
    rows = [
        book_level(0, "buy", 99, 1),
        book_level(0, "buy", 100, 2),
        book_level(0, "buy", 100, 2),
        book_level(0, "sell", 101, 5),
    ]
    curves_df = depth.compute_depth_curves(silver(spark, rows)).orderBy(
        "side", "level_rank"
    )
    assert collect_rows(
        curves_df,
        "price",
        "size",
        "level_rank",
        "cumulative_size",
        "cumulative_notional",
    ) == [
        (100, 4, 1, 4, 400),
        (99, 1, 2, 5, 499),
        (101, 5, 1, 5, 505),
    ]


def test_top_of_book_is_exact_regardless_of_partitioning(spark):
    best_bid = Decimal("99999999999.99999999")
    second_best_bid = Decimal("99999999999.99999998")
    rows = [
        book_level(0, "buy", price, 1) for price in (best_bid, second_best_bid, 1, 2, 3)
    ] * 4
    quotes_df = depth.compute_top_of_book(silver(spark, rows).repartition(7))
    assert collect_rows(quotes_df, "best_bid", "bid_size", "best_ask", "mid_price") == [
        (best_bid, 4, None, None)
    ]


def test_order_consumes_levels_in_price_priority_until_filled(spark):
    asks_df = silver(
        spark, [book_level(0, "sell", 200, 10), book_level(0, "sell", 100, 10)]
    )
    fills_df = depth.compute_fill_costs(asks_df, [1_000, 2_000, 5_000]).orderBy(
        "order_notional"
    )
    assert collect_rows(
        fills_df,
        "filled_notional",
        "fully_filled",
        "levels_used",
        "worst_price",
        "average_price",
    ) == [
        (1_000, True, 1, 100, 100),
        (2_000, True, 2, 200, pytest.approx(2_000 / 15)),
        (3_000, False, 2, 200, 150),
    ]


def test_replaying_change_log_reproduces_every_snapshot(spark):
    rng = random.Random(9)
    level_keys = [(side, price) for side in ("buy", "sell") for price in range(95, 100)]
    books = {
        second: {
            key: rng.choice((1, 2)) for key in rng.sample(level_keys, rng.randint(1, 8))
        }
        for second in range(-3_000, 3_000, 120)
    }
    rows = [
        book_level(second, *key, size)
        for second, levels in books.items()
        for key, size in levels.items()
    ]
    changes = collect_rows(
        flow.compute_level_changes(silver(spark, rows)),
        "book_time",
        "side",
        "price",
        "old_size",
        "new_size",
    )

    replayed_book = dict(books[-3_000])
    for second, levels in books.items():
        for book_time, side, price, old_size, new_size in changes:
            if book_time == timestamp_at(second):
                assert replayed_book.pop((side, price), None) == old_size != new_size
                replayed_book |= {(side, price): new_size} if new_size else {}
        assert replayed_book == levels


def test_classifies_each_wall_outcome(spark):
    before = [book_level(0, "buy", price, 2_000) for price in (100, 99, 98, 97, 90)] + [
        book_level(0, "sell", 101, 2_000)
    ]
    after = [
        book_level(120, "buy", 99, 2_000),
        book_level(120, "buy", 98, 1),
        book_level(120, "buy", 96, 1),
    ]
    silver_df = silver(spark, before + after)
    outcomes_df = walls.classify_wall_outcomes(
        snapshots.aggregate_levels(silver_df), snapshots.compute_price_ranges(silver_df)
    )
    assert sorted(collect_rows(outcomes_df, "book_time", "price", "outcome")) == [
        (timestamp_at(0), 90, "out_of_view"),
        (timestamp_at(0), 97, "pulled"),
        (timestamp_at(0), 98, "shrunk"),
        (timestamp_at(0), 99, "held"),
        (timestamp_at(0), 100, "broken"),
        (timestamp_at(0), 101, "unknown"),
        (timestamp_at(120), 99, "unknown"),
    ]


def test_wall_lifetime_spans_hours_and_ends_when_missing_from_snapshot(spark):
    wall_rows = [
        book_level(second, "buy", 100, 2_000) for second in range(-120, 7_441, 120)
    ]
    lifetimes_df = walls.compute_wall_lifetimes(
        silver(spark, [*wall_rows, book_level(7_330, "sell", 101, 1)])
    )
    assert sorted(
        collect_rows(lifetimes_df, "first_seen", "last_seen", "snapshots")
    ) == [
        (timestamp_at(-120), timestamp_at(7_320), 63),
        (timestamp_at(7_440), timestamp_at(7_440), 1),
    ]


def test_breakout_requires_trade_strictly_beyond_level_within_horizon(spark):
    levels = [
        book_level(0.5, "buy", 100, 1),
        book_level(0.5, "sell", 102, 1),
        book_level(500, "buy", 100, 1),
    ]
    tick_rows = [tick(0.5, 90), tick(30, 100), tick(120.5, 99), tick(120.500001, 103)]
    outcomes_df = support.detect_breakouts(
        silver(spark, levels), ticks(spark, tick_rows)
    )
    assert row_counts(outcomes_df, "book_time", "side", "outcome", "break_time") == {
        (timestamp_at(0.5), "buy", "broken", timestamp_at(120.5)): 1,
        (timestamp_at(0.5), "sell", "held", None): 1,
        (timestamp_at(500), "buy", "no_trades", None): 1,
    }


def test_as_of_join_matches_trade_to_latest_two_sided_snapshot_within_one_minute(spark):
    levels = [
        book_level(-10, "buy", 99, 1),
        book_level(-10, "sell", 101, 1),
        book_level(20, "buy", 50, 1),
    ]
    ticks_df = ticks(
        spark,
        [tick(-11, 100), tick(-10, 100), tick(30, 101), tick(50, 99), tick(51, 99)],
    )
    joined_df = trades.with_prevailing_book(
        trades.extract_distinct_trades(ticks_df), silver(spark, levels)
    ).orderBy("time")
    assert collect_rows(
        joined_df, "book_time", "aggressor", "effective_spread_bps"
    ) == [
        (None, None, None),
        (timestamp_at(-10), "mid", 0),
        (timestamp_at(-10), "buy", 200),
        (timestamp_at(-10), "sell", 200),
        (None, None, None),
    ]


def test_swing_is_confirmed_at_exact_reversal_threshold(spark):
    prices = (990, 1_000, 1_000, "998.01", 998, 500, "500.99", 501, 600)
    closes_df = returns.compute_window_closes(
        ticks(spark, [tick(30 * i - 90, price) for i, price in enumerate(prices)])
    )
    assert sorted(
        collect_rows(returns.detect_price_swings(closes_df).drop("symbol"))
    ) == [
        (timestamp_at(-60), "peak", 1_000, timestamp_at(30)),
        (timestamp_at(60), "trough", 500, timestamp_at(120)),
    ]


def test_tiled_correlations_match_pairwise_correlations(spark):
    rng = random.Random(10)
    prices = {
        symbol: {
            second: 100 + scale * rng.randrange(9)
            for second in rng.sample(range(-900, 900, 30), 50)
        }
        for symbol, scale in zip("ABCDEFG", (1, 1, 2, 2, 3, 3, 0))
    }
    log_returns = {
        symbol: {
            second: np.log(price / series[second - 30])
            for second, price in series.items()
            if second - 30 in series
        }
        for symbol, series in prices.items()
    }
    expected = {}
    for a, b in permutations(log_returns, 2):
        for lag in (0, 60):
            pairs = [
                (log_return, log_returns[b][second + lag])
                for second, log_return in log_returns[a].items()
                if second + lag in log_returns[b]
            ]
            expected[a, b, lag, len(pairs)] = (
                None if "G" in (a, b) else np.corrcoef(*zip(*pairs))[0, 1]
            )

    rows = [
        tick(second, price, symbol)
        for symbol, series in prices.items()
        for second, price in series.items()
    ]
    result_df = correlation.compute_return_correlations(
        returns.compute_window_closes(ticks(spark, rows)), (0, 60), tile_symbols=2
    )
    assert {
        tuple(key): value for *key, value in collect_rows(result_df)
    } == pytest.approx(expected)
