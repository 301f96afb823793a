"""End-to-end tests from landing to gold: reruns, restarts, full refreshes and market backfills."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.functions import explode, lit

from tests.builders import (
    TODAY,
    amount,
    timestamp_at,
    row_counts,
    book,
    book_body,
    list_data_files,
    frame,
    collect_rows,
    book_level,
    responses,
    silver,
    tick,
    ticker_body,
    ticks,
)
from tests.failures import stopped_after, stopped_at
from tests.test_plans import get_explain_output
from tidebook import schemas
from tidebook.operators.dashboard import notional_trend
from tidebook.operators.kpis import Kpi
from tidebook.plans import layers
from tidebook.plans.compaction import compact
from tidebook.plans.lake import Gold, Lake
from tidebook.plans.onboarding import backfill_markets
from tidebook.plans.refreshing import latency_table, update_while_serving
from tidebook.sources.journal import LoadJournal, Load
from tidebook.sources.table import Table
from tidebook.streaming.gold import merge_windows

YEAR = 365 * 86_400
STEPS_TO_SILVER = [[layers.bronze_book_step], [layers.silver_book_step]]
STEPS_TO_GOLD = [*STEPS_TO_SILVER, layers.GOLD_STEPS]


@pytest.fixture
def lake(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    append_to_landing(
        lake,
        book_level(0, "buy", 50_000, 1),
        book_level(0, "sell", 50_000, 3),
        book_level(0, "buy", 2, 100, "XRP-USD"),
    )
    return lake


def append_to_landing(lake: Lake, *rows: dict) -> None:
    lake.book_landing.append(book(lake.spark, rows))


def read_buy_notionals(table: Table) -> list[tuple]:
    return sorted(collect_rows(table.read(), "symbol", "total_buy_notional"))


def test_update_layers_writes_expected_partition_layout_and_is_idempotent(spark, lake):
    lake.ticker_landing.append(ticks(spark, [tick(0, 50_000)]))
    layers.update_layers(lake)
    files_before = list_data_files(lake.root)
    layers.update_layers(lake)

    assert list_data_files(lake.root) == files_before
    daily_partitions = {"transaction_date=2025-03-06/symbol=BTC-USD"}
    layouts = [
        {str(Path(file).parent) for file in list_data_files(table.path)}
        for table in lake.layers()
    ]
    assert layouts == [
        {"."},
        {"."},
        daily_partitions,
        daily_partitions,
        daily_partitions,
        {"symbol=BTC-USD/window_date=2025-03-06"},
    ]
    assert collect_rows(lake.rule_counts.read().filter("failed > 0")) == [
        ("stream-0", "valid_symbol_list", "drop", 2, 1)
    ]


def test_restart_applies_failed_batch_exactly_once_and_merges_late_data(spark, lake):
    append_to_landing(lake, book_level(YEAR, "buy", 50_000, 7))
    layers.run_steps(lake, STEPS_TO_GOLD)
    append_to_landing(lake, book_level(1, "buy", 50_000, 1))
    for stage in STEPS_TO_SILVER:
        with stopped_after(Table, "append_once"):
            layers.run_steps(lake, [stage])
    with stopped_after(Table, "merge"):
        layers.run_steps(lake, [*STEPS_TO_SILVER, [layers.window_gold_step]])
    layers.run_steps(Lake(spark, lake.root), STEPS_TO_GOLD)

    assert lake.silver_book.read().count() == 4
    assert row_counts(lake.rule_counts.read(), "load_id") == {
        ("stream-0",): 9,
        ("stream-1",): 9,
    }
    assert read_buy_notionals(lake.gold().windows) == [
        ("BTC-USD", 100_000),
        ("BTC-USD", 350_000),
    ]
    assert read_buy_notionals(lake.gold().daily) == [("BTC-USD", 450_000)]


def test_file_with_old_modification_time_is_ingested(lake):
    layers.bronze_book_step(lake).awaitTermination()
    ingested_files = list_data_files(lake.book_landing.path)
    append_to_landing(lake, book_level(1, "buy", 50_000, 1))
    [new_file] = list_data_files(lake.book_landing.path) - ingested_files
    os.utime(Path(lake.book_landing.path, new_file), (time.time() - YEAR,) * 2)

    layers.bronze_book_step(lake).awaitTermination()
    assert lake.bronze_book.read().count() == 4


def test_backlog_is_processed_in_micro_batches_of_configured_size(spark, lake):
    query = layers.bronze_book_step(Lake(spark, lake.root, files_per_batch=1))
    query.awaitTermination()
    assert sorted(progress.numInputRows for progress in query.recentProgress) == [1, 2]


def test_running_streams_ingest_new_files_until_stopped(spark, lake):
    def wait_for_streams(num_streams: int) -> None:
        deadline = time.monotonic() + 60
        while len(spark.streams.active) < num_streams and time.monotonic() < deadline:
            time.sleep(0.1)
        for _ in STEPS_TO_GOLD:
            for query in spark.streams.active:
                query.processAllAvailable()

    with ThreadPoolExecutor(1) as pool:
        pipeline_future = pool.submit(
            layers.run_steps, lake, STEPS_TO_GOLD, every_seconds=0
        )
        try:
            wait_for_streams(4)
            append_to_landing(lake, book_level(5, "buy", 50_000, 2))
            wait_for_streams(4)
        finally:
            for query in spark.streams.active:
                query.stop()
        pipeline_future.result()
    assert (
        read_buy_notionals(lake.gold().windows)
        == read_buy_notionals(lake.gold().daily)
        == [("BTC-USD", 150_000)]
    )


def test_full_refresh_removes_stale_rows_and_later_updates_do_not_double_count(
    spark, lake
):
    layers.run_steps(lake, STEPS_TO_GOLD)
    stale_df = book(spark, [book_level(0, "buy", 1, 1, "GONE-USD")]).selectExpr(
        "*", "price AS notional_value"
    )
    merge_windows(lake.gold().windows, Load("stray"), stale_df)
    silver_files = list_data_files(lake.silver_book.path)

    with stopped_at(Gold, "publish"):
        layers.refresh_gold(lake)
    assert read_buy_notionals(lake.gold().windows) == [
        ("BTC-USD", 50_000),
        ("GONE-USD", 1),
    ]
    layers.refresh_gold(lake)
    assert read_buy_notionals(lake.gold().windows) == [("BTC-USD", 50_000)]
    assert list_data_files(lake.silver_book.path) == silver_files

    append_to_landing(lake, book_level(1, "buy", 50_000, 1))
    layers.run_steps(lake, STEPS_TO_GOLD)
    assert (
        read_buy_notionals(lake.gold().windows)
        == read_buy_notionals(lake.gold().daily)
        == [("BTC-USD", 100_000)]
    )


def test_new_market_backfill_is_idempotent_and_preserves_existing_partitions(
    spark, lake
):
    layers.run_steps(lake, STEPS_TO_GOLD)
    files_before = list_data_files(lake.root)
    market_settings = [
        ("BTC-USD", True, None, None, None),
        ("XRP-USD", True, None, amount(1), amount(150)),
    ]
    expanded_lake = Lake(
        spark, lake.root, frame(spark, schemas.MARKET, market_settings)
    )

    backfill_markets(expanded_lake, expanded_lake.bronze_book.read())
    files_after_backfill = list_data_files(lake.root)
    backfill_markets(expanded_lake, expanded_lake.bronze_book.read())
    assert files_before < files_after_backfill == list_data_files(lake.root)

    append_to_landing(
        lake,
        book_level(
            86_400, "buy", 1, 1, "XRP-USD", transaction_date=TODAY + timedelta(days=1)
        ),
    )
    layers.run_steps(expanded_lake, STEPS_TO_GOLD)
    daily_df = expanded_lake.gold().daily.read().orderBy(*schemas.DATE_AND_SYMBOL)
    assert collect_rows(
        daily_df, "symbol", "total_buy_notional", "buy_whale_orders", "out_of_band_rows"
    ) == [
        ("BTC-USD", 50_000, 0, 0),
        ("XRP-USD", 200, 1, 1),
        ("XRP-USD", 1, 0, 0),
    ]
    assert row_counts(
        expanded_lake.gold().windows.read().filter("symbol = 'XRP-USD'"),
        "window_start",
        "buy_whale_orders",
    ) == {
        (timestamp_at(0), 1): 1,
        (timestamp_at(86_400), 0): 1,
    }


def test_backfill_completes_partially_streamed_date_partition(spark, lake):
    layers.run_steps(lake, STEPS_TO_SILVER)
    expanded_lake = Lake(
        spark,
        lake.root,
        frame(spark, schemas.MARKET, [("XRP-USD", True, None, None, None)]),
    )
    append_to_landing(lake, book_level(0, "buy", 2, 100, "XRP-USD"))
    layers.run_steps(expanded_lake, STEPS_TO_SILVER)

    backfill_markets(expanded_lake, expanded_lake.bronze_book.read())
    assert read_buy_notionals(expanded_lake.gold().daily) == [
        ("BTC-USD", 50_000),
        ("XRP-USD", 400),
    ]


@pytest.mark.parametrize(
    ("process", "body"),
    [(layers.process_books, book_body), (layers.process_tickers, ticker_body)],
)
def test_unknown_key_and_truncated_body_are_recorded_once_after_restart(
    spark, tmp_path, process, body
):
    responses_path = str(tmp_path / "responses")
    lake = Lake(spark, str(tmp_path / "lake"))
    # The second body is intentionally truncated.
    responses(spark, [body(venue="dark"), '{"time": "20']).write.parquet(responses_path)
    with stopped_at(LoadJournal, "finish", after_calls=1):
        process(responses_path, lake)
    process(responses_path, lake)

    assert sorted(
        collect_rows(
            lake.sql(
                "SELECT response_id, outcome, inline(rescued) FROM response_outcomes"
            )
        )
    ) == [
        (0, "ok", "$.venue", "unknown_key", '"dark"'),
        (1, "bad_body", "$", "bad_body", '{"time": "20'),
    ]
    assert collect_rows(
        lake.sql("SELECT responses, skipped, drifted, alert FROM feed_health")
    ) == [(2, 1, 2, False)]


def test_add_kpis_covers_historical_and_new_rows_and_is_idempotent(spark, lake):
    layers.run_steps(lake, STEPS_TO_GOLD)
    max_size_kpi = Kpi("largest_size", schemas.AMOUNT, "max", "size")
    layers.add_kpis(lake, [max_size_kpi])
    append_to_landing(
        lake, book_level(1, "buy", 50_000, 2), book_level(30, "buy", 50_000, 7)
    )
    layers.run_steps(Lake(spark, lake.root), STEPS_TO_GOLD)
    files_before = list_data_files(lake.root)
    layers.add_kpis(lake, [max_size_kpi])
    assert list_data_files(lake.root) == files_before
    assert row_counts(
        lake.gold().windows.read(), "total_buy_notional", "largest_size"
    ) == {(150_000, 3): 1, (350_000, 7): 1}


def test_view_refreshes_during_update_return_consistent_snapshots(lake):
    view = partial(notional_trend, as_of=timestamp_at(0))
    served_dfs = []
    initial_df = update_while_serving(lake, view)
    append_to_landing(lake, book_level(1, "buy", 50_000, 1))
    updated_df = update_while_serving(lake, view, served_dfs.append, pause_seconds=0)
    before, after, *during = (
        collect_rows(df, "total_buy_notional")
        for df in (initial_df, updated_df, *served_dfs)
    )
    assert (before, after) == ([(50_000,)], [(100_000,)])
    assert during and all(rows in (before, after) for rows in during)
    assert latency_table(lake).read().filter("delay_seconds > 0").count() == 2


def test_incremental_volumes_read_only_files_added_since_snapshot(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "a lake + 100%"))
    # These synthetic symbols cover edge cases in partition directory names.
    symbols = [None, "", "007", "A/B {*}+%41:,"]
    silver_df = silver(spark, [book_level(0, "buy", 2, 3)]).withColumn(
        "symbol", explode(lit(symbols))
    )
    lake.bronze_book.append(book(spark, [book_level(None, None, None, None, None)] * 2))
    lake.bronze_ticker.append(ticks(spark, []))
    lake.silver_book.append(silver_df)
    volume_snapshot = layers.snapshot_volumes(lake)
    files_before = list_data_files(lake.root)
    lake.bronze_ticker.append(ticks(spark, [tick(0, 1)]))
    lake.silver_book.append(silver_df)

    volumes_df = layers.compute_layer_volumes(lake, volume_snapshot)
    assert len(volumes_df.inputFiles()) == len(
        list_data_files(lake.root) - files_before
    )
    assert row_counts(volumes_df) == row_counts(layers.compute_layer_volumes(lake))
    assert set(collect_rows(volumes_df)) == {
        ("bronze_orderbook", None, 2, None),
        ("bronze_ticker", "BTC-USD", 1, 1),
        *(("silver_orderbook", symbol, 2, 12) for symbol in symbols),
    }


def test_volumes_are_recomputed_in_one_scan_per_table_rewritten_since_snapshot(
    spark, tmp_path
):
    lake = Lake(spark, str(tmp_path))
    silver_df = silver(
        spark,
        [
            book_level(0, "buy", 2, 3),
            book_level(0, "sell", 1, 1),
            book_level(30, "sell", 1, 1),
        ],
    )
    lake.silver_book.append(silver_df)
    merge_windows(lake.gold().windows, Load("first"), silver_df)
    volume_snapshot = layers.snapshot_volumes(lake)
    lake.silver_book.append(silver_df)
    compact(lake.silver_book)
    merge_windows(lake.gold().windows, Load("second"), silver_df)

    volumes_df = layers.compute_layer_volumes(lake, volume_snapshot)
    assert get_explain_output(volumes_df).count("FileScan") == 2
    assert sorted(collect_rows(volumes_df)) == [
        ("gold_orderbook_30s_metrics", "BTC-USD", 2, 16),
        ("silver_orderbook", "BTC-USD", 6, 16),
    ]
