from collections import Counter
from pathlib import Path

import pytest

from tests.builders import (
    row_counts,
    book,
    list_data_files,
    collect_rows,
    book_level,
    silver,
)
from tests.failures import stopped_at
from tidebook.plans import layers
from tidebook.plans.compaction import compact, count_partition_files
from tidebook.plans.lake import Lake
from tidebook.sources.files import Location
from tidebook.sources.journal import LoadJournal


@pytest.fixture
def lake(spark, tmp_path):
    """Create a lake with three polls of two markets (plus rows missing symbol and date) and one poll of a third."""
    lake = Lake(spark, str(tmp_path / "the lake"))
    for second in range(3):
        rows = [
            book_level(second, "buy", 1, 1, symbol)
            for symbol in ("BTC-USD", "BTC-USD", "SOL/USD ")
        ]
        missing_key_rows = [
            book_level(second, None, None, 0, symbol, transaction_date=None)
            for symbol in (None, "")
        ]
        lake.book_landing.append(book(spark, rows + missing_key_rows))
    lake.book_landing.append(book(spark, [book_level(0, "sell", 2, 2, "ETH-USD")]))
    return lake


def files_per_folder(table) -> list[int]:
    return sorted(
        Counter(Path(file).parent for file in list_data_files(table.path)).values()
    )


def test_compaction_merges_fragmented_partitions_and_is_idempotent(lake):
    landing = lake.book_landing
    expected_counts = row_counts(landing.read())
    original_files = list_data_files(landing.path)
    compact(landing)
    compacted_files = list_data_files(landing.path)

    assert row_counts(landing.read()) == expected_counts
    assert row_counts(count_partition_files(landing), "files") == {(1,): 5}
    assert [Path(file).parent.name for file in original_files & compacted_files] == [
        "symbol=ETH-USD"
    ]
    compact(landing)
    assert list_data_files(landing.path) == compacted_files


def test_compaction_respects_target_file_size(lake):
    landing = lake.book_landing
    sizes = [
        Path(landing.path, file).stat().st_size
        for file in list_data_files(landing.path)
    ]
    compact(landing, target_bytes=min(sizes))
    assert files_per_folder(landing) == [1, 3, 3, 3, 3]
    compact(landing, target_bytes=max(sizes) + 1)
    assert files_per_folder(landing) == [1, 2, 2, 2, 2]
    assert landing.read().count() == 16


@pytest.mark.parametrize("moves", [0, 1, 2, 7, 14, 16, 17])
def test_interrupted_file_swap_does_not_lose_or_duplicate_rows(lake, moves):
    expected_counts = row_counts(lake.book_landing.read())
    with stopped_at(Location, "move_to", after_calls=moves):
        compact(lake.book_landing)
    assert row_counts(lake.book_landing.read()) == expected_counts


def test_bronze_ingests_exactly_once_regardless_of_compaction_timing(spark, lake):
    landing = lake.book_landing

    def append_to_landing(*seconds: int) -> None:
        for second in seconds:
            landing.append(book(spark, [book_level(second, "buy", 1, 1, "SOL/USD ")]))

    def load_and_verify_bronze(expected_count: int) -> None:
        layers.bronze_book_step(lake).awaitTermination()
        assert (
            row_counts(lake.bronze_book.read()) == row_counts(landing.read())
            and landing.read().count() == expected_count
        )

    compact(landing)
    load_and_verify_bronze(16)
    append_to_landing(7)
    load_and_verify_bronze(17)

    # After these appends, the partition has two files already ingested into bronze and two pending.
    append_to_landing(8, 9)
    with stopped_at(Location, "move_to", after_calls=3):
        compact(landing)
    load_and_verify_bronze(19)
    assert files_per_folder(landing) == [1, 1, 1, 1, 2]
    compact(landing)
    assert files_per_folder(landing) == [1] * 5
    load_and_verify_bronze(19)

    append_to_landing(10)
    compact(landing)
    stale_lake = Lake(spark, lake.root)
    layers.rebuild_layers(lake)
    load_and_verify_bronze(20)
    assert Lake(spark, lake.root).bronze_book == lake.bronze_book
    with pytest.raises(ValueError, match="rebuilt"):
        layers.bronze_book_step(stale_lake)


def test_compaction_skips_files_of_batch_pending_replay(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    for _ in range(2):
        lake.silver_book.append(silver(spark, [book_level(0, "buy", 1, 1)]))
    with stopped_at(LoadJournal, "begin"):
        layers.window_gold_step(lake).awaitTermination()
    compact(lake.silver_book)
    layers.window_gold_step(lake).awaitTermination()
    assert collect_rows(lake.gold().windows.read(), "total_buy_notional") == [(2,)]


def test_gold_counts_compacted_silver_exactly_once_before_and_after_refresh(
    spark, tmp_path
):
    lake = Lake(spark, str(tmp_path))

    def append_and_compact(num_appends: int) -> list[tuple]:
        for _ in range(num_appends):
            lake.silver_book.append(silver(spark, [book_level(0, "buy", 1, 1)]))
        layers.compact_lake(lake)
        assert files_per_folder(lake.silver_book) == [1]
        layers.window_gold_step(lake).awaitTermination()
        return collect_rows(lake.gold().windows.read(), "total_buy_notional")

    assert append_and_compact(2) == [(2,)]
    layers.refresh_gold(lake)
    assert append_and_compact(1) == [(3,)]


def test_streams_prune_compacted_files_from_progress_and_count_rows_exactly_once(
    spark, lake
):
    stages = [
        [layers.bronze_book_step],
        [layers.silver_book_step],
        [layers.window_gold_step],
    ]
    for _ in range(2):
        layers.run_steps(lake, stages)
        lake.book_landing.append(book(spark, [book_level(0, "buy", 1, 1)]))
        layers.compact_lake(lake)
        assert (
            files_per_folder(lake.bronze_book)
            == files_per_folder(lake.rule_counts)
            == [1]
        )
    layers.run_steps(lake, stages)

    assert (
        lake.bronze_book.progress.files(spark).count()
        == len(list_data_files(lake.book_landing.path))
        == 5
    )
    assert row_counts(lake.bronze_book.read()) == row_counts(lake.book_landing.read())
    assert row_counts(lake.gold().windows.read(), "symbol", "total_buy_notional") == {
        ("BTC-USD", 8): 1,
        ("ETH-USD", None): 1,
    }
