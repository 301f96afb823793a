"""Tests of shuffle and memory behavior as the order book grows. All prices and sizes are synthetic."""

import random
import re
from collections import Counter
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from tests.builders import (
    timestamp_at,
    row_counts,
    book,
    list_data_files,
    frame,
    collect_rows,
    book_level,
    silver,
    tick,
    ticks,
)
from tests.test_plans import get_explain_output
from tidebook import schemas, session
from tidebook.operators import audits, depth, flow, snapshots, support, trades
from tidebook.operators.silver import silver_book
from tidebook.plans import layers
from tidebook.plans.lake import Lake
from tidebook.sources.table import Table
from tidebook.streaming import dedup


def make_book_snapshots(*seconds: float, levels: int = 10) -> list[dict]:
    """Build snapshots with bids from 99 down and asks from 101 up. Levels in the nth snapshot have size n."""
    return [
        book_level(second, side, 100 + sign * offset, size)
        for size, second in enumerate(seconds, 1)
        for side, sign in (("buy", -1), ("sell", 1))
        for offset in range(1, levels + 1)
    ]


def get_shuffles(df: DataFrame) -> list[str]:
    """Return the partition keys and partition count of each shuffle, in reverse execution order."""
    return re.findall(
        r"Exchange \w+partitioning\((.*?\d)\), [A-Z]",
        re.sub(r"#\d+L?", "", get_explain_output(df)),
    )


@pytest.fixture
def hundred_rows(spark, monkeypatch):
    """Return five 20-row snapshots, with ``ROWS_PER_TASK`` set to 25."""
    monkeypatch.setattr(session, "ROWS_PER_TASK", 25)
    return silver(spark, make_book_snapshots(0, 10, 20, 30, 40))


def test_level_changes_use_one_shuffle_sized_by_row_count(hundred_rows):
    assert get_shuffles(flow.compute_level_changes(hundred_rows)) == [
        "block, symbol, 4"
    ]


@pytest.mark.parametrize("rows_per_task", [1, 100])
def test_level_changes_span_block_boundaries(spark, monkeypatch, rows_per_task):
    monkeypatch.setattr(session, "ROWS_PER_TASK", rows_per_task)
    old = [
        book_level(1_080, "buy", "0.00000001", 1),
        book_level(1_080, "buy", 5, 2),
        book_level(1_080, "sell", 7, 1),
    ]
    new = [
        book_level(1_200, "buy", "0.00000001", 3),
        *[book_level(1_200, "buy", 5, 1)] * 2,
        book_level(1_200, "buy", 7, 1),
    ]
    changes = flow.compute_level_changes(
        silver(spark, [*old, *new, book_level(1_320.000001, "buy", 1, 1)])
    )
    assert row_counts(changes, "book_time", "previous_time") == {
        (timestamp_at(1_200), timestamp_at(1_080)): 3
    }
    assert sorted(
        collect_rows(changes, "side", "price", "change_type", "old_size", "new_size")
    ) == [
        ("buy", old[0]["price"], "resized", 1, 3),
        ("buy", 7, "added", None, 1),
        ("sell", 7, "removed", 1, None),
    ]


def test_level_dedup_writes_one_file_per_task(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 20)
    source = Table(spark, str(tmp_path / "inbox"), schemas.POLLED_BOOK)
    table = dedup.level_table(spark, str(tmp_path / "levels"))
    for rows in (make_book_snapshots(0, 10, 20), make_book_snapshots(0) * 5):
        source.append(book(spark, rows))
        dedup.stream_distinct_levels(
            silver_book(source.read_stream()), table
        ).awaitTermination()
        assert [
            pq.read_metadata(Path(table.path, file)).num_rows
            for file in list_data_files(table.path)
        ] == [20] * 3


@pytest.mark.parametrize("rows_per_task", [15, 50])
def test_level_dedup_scans_batch_once_to_count_and_once_to_write(
    spark, monkeypatch, tmp_path, rows_per_task
):
    monkeypatch.setattr(session, "ROWS_PER_TASK", rows_per_task)
    source = Table(spark, str(tmp_path / "inbox"), schemas.POLLED_BOOK)
    table = dedup.level_table(spark, str(tmp_path / "levels"))
    first_batch = [
        *make_book_snapshots(-1, 0, 3_600),
        book_level(0, "buy", 1, 1, None),
        book_level(0, "buy", 1, 1, ""),
        book_level(0, None, None, None),
    ]
    second_batch = [*make_book_snapshots(-1, 10), book_level(0, None, None, None)]
    null_time_row = book_level(None, "buy", 1, 1)
    for rows in (first_batch * 2, [*second_batch * 2, null_time_row]):
        source.append(book(spark, rows).coalesce(1))
        query = dedup.stream_distinct_levels(source.read_stream(), table)
        query.awaitTermination()
        assert [progress.numInputRows for progress in query.recentProgress] == [
            2 * len(rows)
        ]
    source.append(book(spark, [null_time_row]))
    dedup.stream_distinct_levels(source.read_stream(), table).awaitTermination()

    columns = (*snapshots.LEVEL, "size")
    assert row_counts(table.read(), *columns) == Counter(
        {tuple(row[name] for name in columns) for row in first_batch + second_batch}
    )


def test_level_dedup_prunes_unused_columns_and_partitions_without_duplicates(
    spark, monkeypatch, tmp_path
):
    partitions_read = []
    original_unseen = dedup.unseen

    def spy_unseen(batch_df, stored_df, *args):
        partitions_read.append(
            len({Path(file).parent for file in stored_df.inputFiles()})
        )
        return original_unseen(batch_df, stored_df, *args)

    monkeypatch.setattr(dedup, "unseen", spy_unseen)
    source = Table(spark, str(tmp_path / "inbox"), schemas.POLLED_BOOK)
    table = dedup.level_table(spark, str(tmp_path / "levels"))
    for rows in (
        make_book_snapshots(0, 3_600, 7_200),
        make_book_snapshots(0, 3_610, 7_210),
    ):
        source.append(book(spark, rows))
        query = dedup.stream_distinct_levels(silver_book(source.read_stream()), table)
        query.awaitTermination()
    assert partitions_read == [0, 1]
    assert table.read().count() == 100
    with redirect_stdout(StringIO()) as plan:
        query.explain()
    assert "book_time" in plan.getvalue() and not re.search(
        "landed_at|notional_value", plan.getvalue()
    )


def test_task_ranges_split_skewed_blocks_and_coalesce_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 1_000)
    counts = [
        (0, 0, 400),
        *((1, key, 4) for key in range(525)),
        (2, 0, 250),
        (3, 0, 250),
    ]
    groups = frame(spark, {"hour": "int", "second": "int", "count": "bigint"}, counts)
    ranges = session.compute_task_ranges(
        groups, session.estimate_workload(groups), groups["hour"], groups["second"]
    )
    assert sorted(collect_rows(ranges, "task", "block", "first", "last")) == [
        (0, 0, 0, 0),
        (0, 1, 0, 149),
        (1, 1, 150, 399),
        (2, 1, 400, 524),
        (2, 2, 0, 0),
        (2, 3, 0, 0),
    ]


def test_depth_curves_use_one_shuffle_sized_by_row_count(hundred_rows):
    assert get_shuffles(depth.compute_depth_curves(hundred_rows)) == [
        "symbol, book_time, 4"
    ]


def test_duplicates_in_oversized_snapshot_are_aggregated_before_shuffle(
    spark, monkeypatch
):
    book_df = silver(spark, make_book_snapshots(0) * 3 + make_book_snapshots(10))
    expected = row_counts(depth.compute_depth_curves(book_df))
    monkeypatch.setattr(session, "ROWS_PER_TASK", 25)
    curves = depth.compute_depth_curves(book_df)
    assert "partial_sum" in get_explain_output(curves).rpartition("Exchange")[2]
    assert row_counts(curves) == expected


def test_fill_costs_use_one_shuffle_sized_by_row_count(hundred_rows):
    assert get_shuffles(depth.compute_fill_costs(hundred_rows)) == [
        "symbol, book_time, 4"
    ]


def test_breakouts_shuffle_book_by_snapshot_not_by_level(spark, hundred_rows):
    shuffles = get_shuffles(
        support.detect_breakouts(hundred_rows, frame(spark, schemas.POLLED_TICKER, []))
    )
    assert "symbol, book_time, 4" in shuffles
    assert not any(
        re.fullmatch(r"book_time, symbol, side, \d+", shuffle) for shuffle in shuffles
    )


def test_breakouts_do_not_join_levels_to_trades(spark, hundred_rows):
    outcomes = support.detect_breakouts(
        hundred_rows, ticks(spark, [tick(5, 98), tick(15, 111)])
    )
    assert "Join" not in get_explain_output(outcomes)
    assert len(get_shuffles(outcomes)) == 3


def test_first_breakout_is_exact_for_dense_trades_across_hour_boundary(spark):
    rng = random.Random(7)

    def random_price(stddev: int) -> str:
        # These prices are all equal when cast to double.
        return f"99999999999.{500 + round(rng.gauss(0, stddev)):08d}"

    def expected_breakout(level: dict) -> tuple:
        window_trades = [
            trade
            for trade in trade_rows
            if 0 < (trade["time"] - level["book_time"]).total_seconds() <= 120
        ]
        sign = 1 if level["side"] == "buy" else -1
        breakout_trades = [
            trade
            for trade in window_trades
            if sign * trade["price"] < sign * level["price"]
        ]
        first_trade = min(
            breakout_trades,
            key=lambda trade: (trade["time"], trade["poll_id"]),
            default={},
        )
        outcome = (
            "broken" if breakout_trades else "held" if window_trades else "no_trades"
        )
        return (
            level["book_time"],
            level["side"],
            level["price"],
            outcome,
            first_trade.get("time"),
            first_trade.get("price"),
        )

    levels = [
        book_level(second, side, random_price(50), 1)
        for second in range(3_300, 3_800, 5)
        for side in ("buy", "sell")
    ]
    trade_rows = [
        tick(rng.randrange(3_450, 3_750), random_price(20), poll_id=-index)
        for index in range(900)
    ]
    other_symbol_trade = tick(3_310, 1, "ETH-USD")
    outcomes = support.detect_breakouts(
        silver(spark, levels), ticks(spark, [*trade_rows * 2, other_symbol_trade])
    )
    assert row_counts(outcomes.drop("symbol")) == Counter(
        map(expected_breakout, levels)
    )


def test_order_flow_sorts_only_best_levels_per_batch(spark, monkeypatch):
    sorted_row_counts = []
    original_contenders = snapshots._contenders

    def spy_contenders(df, *args):
        sorted_row_counts.append(df.count())
        return original_contenders(df, *args)

    monkeypatch.setattr(snapshots, "_contenders", spy_contenders)
    imbalance = flow.order_flow_imbalance(
        silver(spark, make_book_snapshots(0, 10, levels=50)).coalesce(1)
    )
    assert collect_rows(imbalance, "pairs", "bid_flow", "ask_flow") == [(1, 1, 1)]
    assert sorted_row_counts == [4]


def test_top_of_book_is_exact_regardless_of_partitioning(spark):
    # These two prices are equal when cast to double.
    best_bid = book_level(0, "buy", "99999999999.00000002", 1)
    second_bid = book_level(0, "buy", "99999999999.00000001", 7)
    book_df = silver(
        spark,
        [second_bid, best_bid, *make_book_snapshots(0), best_bid, second_bid, best_bid],
    )
    for num_partitions in (1, 7):
        top_of_book = depth.compute_top_of_book(book_df.repartition(num_partitions))
        assert (
            "MapInArrow"
            in get_explain_output(top_of_book).rpartition("Sort [book_time")[2]
        )
        assert collect_rows(
            top_of_book, "best_bid", "bid_size", "best_ask", "ask_size"
        ) == [(best_bid["price"], 3, 101, 1)]


def test_support_resistance_shuffles_book_once(hundred_rows):
    *later_shuffles, first_shuffle = get_shuffles(
        support.support_resistance(hundred_rows)
    )
    assert first_shuffle == "symbol, book_time, 4"
    assert all("_block" in shuffle for shuffle in later_shuffles)


def test_persistent_zones_shuffle_book_once(hundred_rows):
    *later_shuffles, first_shuffle = get_shuffles(
        support.find_persistent_zones(hundred_rows)
    )
    assert first_shuffle == "symbol, book_time, 4"
    assert all("book_date" in shuffle for shuffle in later_shuffles)


@pytest.mark.parametrize(("rows_per_task", "tasks"), [(45, 2), (25, 3)])
def test_integrity_audit_task_count_scales_with_row_count(
    spark, monkeypatch, rows_per_task, tasks
):
    monkeypatch.setattr(session, "ROWS_PER_TASK", rows_per_task)
    audit = audits.snapshot_integrity(
        silver(
            spark,
            [
                *make_book_snapshots(0, 10),
                *make_book_snapshots(0),
                book_level(0, "sell", 99, 1, poll_id=2),
            ],
        )
    )
    assert f"symbol, book_time, side, {tasks}" in get_shuffles(audit)
    expected = [
        (timestamp_at(0), 41, 2, 10, 11, 20, "locked"),
        (timestamp_at(10), 20, 1, 10, 10, 0, "ok"),
    ]
    assert sorted(collect_rows(audit.drop("symbol"))) == expected


def test_layer_row_counts_prune_amount_columns(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    lake.bronze_book.append(book(spark, make_book_snapshots(0)))
    counts = layers.compute_layer_volumes(lake).drop("control_total")
    assert "ReadSchema: struct<symbol:string>" in get_explain_output(counts)
    assert collect_rows(counts) == [("bronze_orderbook", "BTC-USD", 20)]


def test_append_caps_records_per_file_for_large_partition(spark, tmp_path):
    table = Table(
        spark, str(tmp_path), {"symbol": "string", "id": "bigint"}, ("symbol",)
    )
    table.append(
        spark.range(600_000, numPartitions=1).selectExpr("'busy' AS symbol", "id")
    )
    file_row_counts = Counter(
        pq.read_metadata(Path(table.path, file)).num_rows
        for file in list_data_files(table.path)
    )
    assert file_row_counts == {250_000: 2, 100_000: 1}


def test_walls_are_prefiltered_by_time_bucket_min_max_before_joining_trades(spark):
    walls_df = silver(spark, make_book_snapshots(20)).withColumnRenamed(
        "price", "wall_price"
    )
    trade_rows = [
        book_level(second, None, price, 1)
        for second, price in ((19, 90), (25, 99), (50, 102), (51, 110))
    ]
    trades_df = book(spark, trade_rows).withColumnsRenamed(
        {"book_time": "trade_time", "price": "trade_price"}
    )
    matches = trades.match_trades_to_walls(
        walls_df.drop("poll_id"), trades_df.drop("side"), 30
    )
    assert "partial_min(trade_price" in get_explain_output(matches)
    assert sorted(collect_rows(matches, "wall_price", "trade_time")) == [
        (99, timestamp_at(25)),
        (101, timestamp_at(50)),
        (102, timestamp_at(50)),
    ]


def test_silver_filters_are_pushed_down_to_each_new_bronze_file_scan(
    spark, monkeypatch, tmp_path
):
    plans = []
    original_store = layers.store_silver_book

    def spy_store(lake, load, bronze_df):
        plans.append(get_explain_output(silver_book(bronze_df)))
        original_store(lake, load, bronze_df)

    monkeypatch.setattr(layers, "store_silver_book", spy_store)
    lake = Lake(spark, str(tmp_path / "a lake + 100%"))
    for second in (0, 10):
        lake.bronze_book.append(
            book(
                spark,
                [
                    *make_book_snapshots(second),
                    book_level(second, "buy", 1, 1, "OTHER-USD"),
                ],
            )
        )
        layers.silver_book_step(lake).awaitTermination()
    assert [bool(re.search(r"PushedFilters: \[\w", plan)) for plan in plans] == [
        True,
        True,
    ]
    assert row_counts(lake.silver_book.read(), "symbol", "book_time") == {
        ("BTC-USD", timestamp_at(0)): 20,
        ("BTC-USD", timestamp_at(10)): 20,
    }


def test_raw_book_tables_omit_parquet_statistics_for_level_columns(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    for table in (lake.book_landing, lake.bronze_book):
        table.append(book(spark, make_book_snapshots(0)).coalesce(1))
        [file] = list_data_files(table.path)
        columns = (
            pq.read_metadata(Path(table.path, file)).row_group(0).to_dict()["columns"]
        )
        assert {
            column["path_in_schema"] for column in columns if not column["is_stats_set"]
        } == {"side", "price", "size"}
        assert table.read().filter("side = 'buy' AND price > 95").count() == 4


def test_silver_discovers_new_bronze_files_without_reading_rows(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    for rows in (
        [],
        [
            *make_book_snapshots(0) * 2,
            book_level(None, "buy", 1, 1),
            book_level(None, None, None, None, None),
        ],
    ):
        lake.bronze_book.append(book(spark, rows).coalesce(1))
        query = layers.silver_book_step(lake)
        query.awaitTermination()
        assert [progress.numInputRows for progress in query.recentProgress] == [1]
    assert row_counts(lake.silver_book.read(), "book_time") == {
        (timestamp_at(0),): 40,
        (None,): 1,
    }
    counts = lake.rule_counts.read().filter("rule = 'valid_price'")
    assert sorted(collect_rows(counts, "load_id", "passed", "failed")) == [
        ("stream-0", 0, 0),
        ("stream-1", 41, 1),
    ]
