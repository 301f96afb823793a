"""Tests of streaming jobs with late data, duplicates and failures. Each job is restarted for every input batch."""

from collections.abc import Callable
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from tests.builders import (
    timestamp_at,
    row_counts,
    list_data_files,
    frame,
    collect_rows,
    book_level,
    tick,
)
from tests.failures import stopped_after, stopped_at
from tidebook import schemas
from tidebook.operators.silver import ANY_MARKET_RULES, silver_book, with_notional
from tidebook.sources.journal import LoadJournal
from tidebook.sources.table import Table
from tidebook.streaming import boards, dedup, gold, intent, monitor, runner, whales
from tidebook.streaming.merges import changelog_table
from tidebook.streaming.runner import wait_for_all

DAY = 86_400


class StreamSource:
    """A file-based streaming source that tests append rows to."""

    def __init__(
        self,
        table: Table,
        prepare: Callable[[DataFrame], DataFrame] = lambda stream: stream,
    ):
        self.table, self.prepare = table, prepare

    def after(self, *rows: dict) -> DataFrame:
        """Append ``rows`` to the source table and return its streaming DataFrame with ``prepare`` applied."""
        if rows:
            self.table.append(
                frame(self.table.spark, self.table.schema, rows).coalesce(1)
            )
        return self.prepare(self.table.read_stream())


@pytest.fixture
def books(spark, tmp_path):
    source = Table(spark, str(tmp_path / "books"), schemas.POLLED_BOOK)
    return StreamSource(source, lambda stream: silver_book(stream, ANY_MARKET_RULES))


@pytest.fixture
def prints(spark, tmp_path):
    return StreamSource(Table(spark, str(tmp_path / "ticks"), schemas.POLLED_TICKER))


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "result")


def whale_order(second: float, side: str = "buy") -> dict:
    return book_level(second, side, 100, 2_000)


def window_with_intent(second: int, buy_percent: int) -> list[dict]:
    return [
        book_level(second, "buy", 1, buy_percent),
        book_level(second, "sell", 1, 100 - buy_percent),
    ]


def test_bounded_windows_quarantine_late_rows_and_evict_old_state(
    spark, books, path, tmp_path
):
    windows = gold.window_table(spark, path)
    quarantine = gold.quarantine_table(spark, str(tmp_path / "late"))

    def run_batch(*times: tuple[float | None, float]) -> None:
        rows = [
            book_level(event_second, "buy", 1, 1, landed_at=timestamp_at(landed_second))
            for event_second, landed_second in times
        ]
        gold.stream_bounded_windows(
            books.after(*rows), windows, quarantine
        ).awaitTermination()

    run_batch((0, 0), (1_200, 600), (None, 600), (DAY, 600))
    run_batch((0, 600), (0, 600.000001), (2 * DAY, 2 * DAY))

    totals = sorted(collect_rows(windows.read(), "window_start", "total_buy_notional"))
    assert totals == [
        (timestamp_at(0), 2),
        (timestamp_at(1_200), 1),
        (timestamp_at(2 * DAY), 1),
    ]
    assert row_counts(quarantine.read(), "book_time") == {
        (None,): 1,
        (timestamp_at(DAY),): 1,
        (timestamp_at(0),): 1,
    }
    assert (
        spark.read.format("statestore").load(windows.progress.checkpoint.path).count()
        == 1
    )

    # This row landed on time, but its file is read after its window's state was evicted.
    run_batch((5, 5))
    assert (
        sorted(collect_rows(windows.read(), "window_start", "total_buy_notional"))
        == totals
    )
    assert row_counts(quarantine.read(), "book_time")[timestamp_at(5),] == 1


def test_bounded_windows_cache_only_totals_and_quarantine_candidates(
    spark, books, path, tmp_path, monkeypatch
):
    windows = gold.window_table(spark, path)
    quarantine = gold.quarantine_table(spark, str(tmp_path / "late"))
    cached_row_counts = []
    original_cached = runner.cached

    @contextmanager
    def spy_cached(df: DataFrame):
        with original_cached(df):
            cached_row_counts.append(df.count())
            yield df

    monkeypatch.setattr(runner, "cached", spy_cached)
    # Advance the watermark to 15 seconds, inside a window that is still open.
    first_batch = [
        *[book_level(1_245, "buy", 1, 1)] * 100,
        *[book_level(None, "buy", 1, 1)] * 2,
    ]
    gold.stream_bounded_windows(
        books.after(*first_batch), windows, quarantine
    ).awaitTermination()
    assert cached_row_counts[0] == 3

    rows_near_watermark = [
        book_level(second, "buy", 1, 1) for second in (-1, -1, 0, 15, 15.001)
    ]
    with stopped_after(LoadJournal, "finish"):
        gold.stream_bounded_windows(
            books.after(*rows_near_watermark), windows, quarantine
        ).awaitTermination()
    gold.stream_bounded_windows(books.after(), windows, quarantine).awaitTermination()
    assert sorted(
        collect_rows(windows.read(), "window_start", "total_buy_notional")
    ) == [(timestamp_at(0), 3), (timestamp_at(1_230), 100)]
    assert row_counts(quarantine.read(), "book_time") == {
        (None,): 2,
        (timestamp_at(-1),): 2,
    }


def test_bounded_windows_quarantine_on_time_row_with_null_symbol(
    spark, books, path, tmp_path
):
    windows = gold.window_table(spark, path)
    quarantine = gold.quarantine_table(spark, str(tmp_path / "late"))
    unvalidated_df = StreamSource(books.table, with_notional).after(
        book_level(0, "buy", 1, 1, None), book_level(0, "buy", 1, 1, "")
    )
    gold.stream_bounded_windows(unvalidated_df, windows, quarantine).awaitTermination()
    assert collect_rows(quarantine.read(), "symbol") == [(None,)]


def test_eviction_only_batch_is_committed_without_writing_data(
    spark, books, tmp_path, monkeypatch
):
    tables = gold.window_table(spark, str(tmp_path / "windows")), gold.quarantine_table(
        spark, str(tmp_path / "late")
    )
    merged_batch_ids = []
    original_replace_rows = gold.replace_rows

    def spy_replace_rows(table, load, *args):
        merged_batch_ids.append(load.number)
        original_replace_rows(table, load, *args)

    monkeypatch.setattr(gold, "replace_rows", spy_replace_rows)
    for second in (0, DAY):
        gold.stream_bounded_windows(
            books.after(whale_order(second)), *tables
        ).awaitTermination()
    assert merged_batch_ids == [0, 2]
    assert [table.read().count() for table in tables] == [2, 0]
    for table in tables:
        assert [
            commit_marker.name
            for commit_marker in (table.journal.folder / "from-stream").children()
        ] == ["0_3"]


def test_stateful_windows_are_idempotent_on_batch_replay(spark, books, path):
    table = gold.window_table(spark, path)
    gold.stream_window_state(
        books.after(whale_order(0), whale_order(30 * DAY)), table
    ).awaitTermination()
    with stopped_after(LoadJournal, "finish"):
        gold.stream_window_state(books.after(whale_order(1)), table).awaitTermination()
    gold.stream_window_state(books.after(whale_order(2)), table).awaitTermination()
    assert sorted(collect_rows(table.read(), "window_start", "buy_whale_orders")) == [
        (timestamp_at(0), 3),
        (timestamp_at(30 * DAY), 1),
    ]


def test_replayed_row_counts_once_in_each_of_ten_sliding_windows(spark, books, path):
    table = intent.sliding_table(spark, path)
    with stopped_after(LoadJournal, "finish"):
        intent.stream_sliding_intent(
            books.after(whale_order(30)), table
        ).awaitTermination()
    intent.stream_sliding_intent(
        books.after(whale_order(29, "sell")), table
    ).awaitTermination()

    expected = [
        (timestamp_at(-270), None, 1),
        *((timestamp_at(start), 50, 2) for start in range(-240, 1, 30)),
        (timestamp_at(30), None, 1),
    ]
    assert (
        sorted(
            collect_rows(
                table.read(), "window_start", "buy_intent_percent", "whale_orders"
            )
        )
        == expected
    )


def test_late_row_retracts_signal_and_dependent_signal(spark, books, path):
    table = intent.signal_table(spark, path)

    def run_batch(*rows: dict) -> list[tuple]:
        intent.stream_signals(books.after(*rows), table).awaitTermination()
        return sorted(
            collect_rows(
                table.read(), "window_start", "signal", "previous_signal_start"
            )
        )

    daily_rows = [
        row
        for day, percent in enumerate((60, 40, 59, 70, 10))
        for row in window_with_intent(day * DAY, percent)
    ]
    assert run_batch(*daily_rows) == [
        (timestamp_at(0), "bullish", None),
        (timestamp_at(DAY), "bearish", timestamp_at(0)),
        (timestamp_at(3 * DAY), "bullish", timestamp_at(DAY)),
        (timestamp_at(4 * DAY), "bearish", timestamp_at(3 * DAY)),
    ]
    with stopped_after(LoadJournal, "finish"):
        run_batch(book_level(DAY + 1, "buy", 1, 30))
    assert run_batch() == [
        (timestamp_at(0), "bullish", None),
        (timestamp_at(4 * DAY), "bearish", timestamp_at(0)),
    ]
    assert changelog_table(table).read().filter("withdrawn").count() == 3

    # Once the latest signal is retracted, reversals are detected relative to the previous one.
    with stopped_at(LoadJournal, "finish", after_calls=2):
        run_batch(book_level(4 * DAY + 1, "buy", 1, 80))
    assert run_batch(
        *window_with_intent(8 * DAY, 90), *window_with_intent(9 * DAY, 5)
    ) == [
        (timestamp_at(0), "bullish", None),
        (timestamp_at(9 * DAY), "bearish", timestamp_at(0)),
    ]


@pytest.mark.parametrize(
    ("stream", "table_at"),
    [
        (intent.stream_signals, intent.signal_table),
        (whales.stream_alerts, whales.alert_table),
    ],
)
def test_month_late_row_rewrites_only_affected_date_partition(
    spark, books, path, stream, table_at
):
    table = table_at(spark, path)
    sides = [("buy", "sell"), ("sell", "buy")] * 2
    rows_by_day = [
        (
            whale_order(10 * n * DAY, whale_side),
            book_level(10 * n * DAY, other_side, 1, 9),
        )
        for n, (whale_side, other_side) in enumerate(sides)
    ]
    stream(books.after(*sum(rows_by_day, ())), table).awaitTermination()
    files_before = list_data_files(path)
    stream(books.after(whale_order(1)), table).awaitTermination()
    assert len(files_before) == 4 and files_before - list_data_files(path) == {
        min(files_before)
    }


def test_current_book_keeps_latest_snapshot_and_merges_its_late_levels(
    spark, books, path
):
    table = boards.current_book_table(spark, path)

    def run_batch(*rows: dict) -> list[tuple]:
        boards.stream_current_book(books.after(*rows), table).awaitTermination()
        return sorted(
            collect_rows(
                table.read().filter("symbol = 'BTC-USD'"),
                "side",
                "level_rank",
                "price",
                "size",
            )
        )

    other_symbol_rows = [
        book_level(0, "buy", 1, 1, f"OTHER-{index}") for index in range(20)
    ]
    run_batch(
        book_level(0, "buy", 99, 1), book_level(0, "sell", 101, 1), *other_symbol_rows
    )
    assert run_batch(book_level(10, "buy", 98, 2)) == [("buy", 1, 98, 2)]
    merged_levels = run_batch(
        book_level(10, "buy", 100, 1),
        book_level(10, "buy", 98, 1),
        book_level(5, "sell", 102, 1),
    )
    assert merged_levels == [("buy", 1, 100, 1), ("buy", 2, 98, 2)]
    assert table.read().count() == len(merged_levels) + len(other_symbol_rows)


def test_quote_board_keeps_latest_tick_including_null_fields(spark, prints, path):
    table = boards.quote_board_table(spark, path)
    for batch in (
        [tick(9, 100, poll_id=5, bid=None)],
        [tick(9, 101, poll_id=4), tick(8, 102), tick(10, 0)],
    ):
        boards.stream_quote_board(prints.after(*batch), table).awaitTermination()
    assert collect_rows(table.read(), "poll_id", "price", "bid", "bid_ask_spread") == [
        (5, 100, None, None)
    ]


def test_duplicate_levels_are_dropped_after_restart_and_write_no_files(
    spark, books, path
):
    table = dedup.level_table(spark, path)
    rows = [
        book_level(0, "buy", 100, 1),
        book_level(0, "buy", 100, 2),
        book_level(30 * DAY, "buy", 100, 1),
    ]
    with stopped_at(LoadJournal, "finish"):
        dedup.stream_distinct_levels(
            books.after(*rows, *rows), table
        ).awaitTermination()
    dedup.stream_distinct_levels(
        books.after(book_level(0, "buy", 100, 3)), table
    ).awaitTermination()
    files_before = list_data_files(path)
    dedup.stream_distinct_levels(
        books.after(*(row | {"poll_id": 2} for row in rows)), table
    ).awaitTermination()

    assert list_data_files(path) == files_before
    levels = sorted(collect_rows(table.read(), "book_time", "size"))
    assert levels == [
        (timestamp_at(0), 1),
        (timestamp_at(0), 2),
        (timestamp_at(0), 3),
        (timestamp_at(30 * DAY), 1),
    ]


def test_late_arriving_earlier_poll_replaces_stored_trade(spark, prints, path):
    table = dedup.trade_table(spark, path)
    first_batch = [
        tick(0, 100, trade_id="7", poll_id=5),
        tick(0, 100, "ETH-USD", trade_id="7", poll_id=6),
    ]
    second_batch = [
        tick(DAY, 101, trade_id="007", poll_id=4),
        tick(0, None, trade_id="7", poll_id=3),
    ]
    for batch in (first_batch, second_batch):
        dedup.stream_trades(prints.after(*batch), table).awaitTermination()
    trades = sorted(collect_rows(table.read(), "symbol", "trade_id", "poll_id", "time"))
    assert trades == [
        ("BTC-USD", 7, 4, timestamp_at(DAY)),
        ("ETH-USD", 7, 6, timestamp_at(0)),
    ]


def test_new_and_duplicate_trades_do_not_rewrite_existing_files(spark, prints, path):
    table = dedup.trade_table(spark, path)
    dedup.stream_trades(prints.after(tick(0, 100)), table).awaitTermination()
    files_before = list_data_files(path)
    with stopped_at(LoadJournal, "finish", after_calls=1):
        dedup.stream_trades(
            prints.after(tick(0, 101, poll_id=2_000_000), tick(1, 102)), table
        ).awaitTermination()
    dedup.stream_trades(prints.after(), table).awaitTermination()
    assert files_before < list_data_files(path) and row_counts(
        table.read(), "price"
    ) == {(100,): 1, (102,): 1}


def test_late_whale_order_merges_two_alerts_across_midnight(spark, books, path):
    table = whales.alert_table(spark, path)

    def run_batch(*rows: dict) -> list[tuple]:
        whales.stream_alerts(books.after(*rows), table).awaitTermination()
        return sorted(
            collect_rows(table.read(), "first_seen", "last_seen", "whale_rows")
        )

    assert (
        len(run_batch(whale_order(-60), whale_order(60), whale_order(120.000001))) == 3
    )
    with stopped_after(LoadJournal, "finish"):
        run_batch(whale_order(0))
    assert run_batch() == [
        (timestamp_at(-60), timestamp_at(60), 3),
        (timestamp_at(120.000001), timestamp_at(120.000001), 1),
    ]


def test_wall_match_is_written_once_regardless_of_arrival_order(
    spark, books, prints, path
):
    table = whales.match_table(spark, path)

    def run_batch(walls: list[dict], trades: list[dict]) -> list[tuple]:
        whales.stream_wall_matches(
            books.after(*walls), prints.after(*trades), table
        ).awaitTermination()
        return sorted(collect_rows(table.read(), "book_time", "trade_time"))

    assert run_batch([whale_order(-10)], [tick(DAY + 5, 100)]) == []
    with stopped_after(LoadJournal, "finish"):
        run_batch(
            [whale_order(DAY - 5, "sell")], [tick(20, 99), tick(21, 99), tick(0, 101)]
        )
    expected = [
        (timestamp_at(-10), timestamp_at(20)),
        (timestamp_at(DAY - 5), timestamp_at(DAY + 5)),
    ]
    assert (
        run_batch(
            [whale_order(-10), whale_order(DAY - 5, "sell")],
            [tick(20, 99), tick(DAY + 5, 100)],
        )
        == expected
    )


def test_quality_monitor_alerts_only_above_drop_rate_threshold(spark, books, path):
    table = monitor.monitor_table(spark, path)
    raw_source = StreamSource(books.table)

    def run_batch(*rows: dict) -> list[tuple]:
        monitor.stream_quality(raw_source.after(*rows), table).awaitTermination()
        return collect_rows(
            table.read(),
            "row_count",
            "bad_price",
            "bad_side",
            "dropped",
            "warned",
            "alert",
        )

    assert run_batch(
        *[book_level(0, "buy", 50_000, 1)] * 48, book_level(0, "bid", 0, 1)
    ) == [(49, 1, 1, 1, 0, True)]
    assert run_batch(
        book_level(299, "buy", 5, 1), book_level(0, "bid", 0, 1, "XRP-USD")
    ) == [(50, 1, 1, 1, 1, False)]


def test_failing_stream_stops_other_streams(spark, books, path):
    def start_queries():
        yield dedup.stream_distinct_levels(
            books.after(), dedup.level_table(spark, path), every_seconds=30
        )
        yield gold.stream_window_state(
            books.after().drop("side"),
            gold.window_table(spark, str(Path(path, "other"))),
        )

    with pytest.raises(Exception, match="UNRESOLVED_COLUMN"):
        wait_for_all(start_queries())
    assert not spark.streams.active
