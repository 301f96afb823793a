from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from string import punctuation

import pytest
from pyspark.sql import DataFrameWriter

from tests.builders import row_counts, list_data_files, frame
from tests.failures import stopped_at
from tidebook.sources.files import Location
from tidebook.sources.journal import LoadJournal, Load
from tidebook.sources.serving import serve
from tidebook.sources.table import InterruptedLoadError, Table
from tidebook.streaming.merges import add_totals

SCHEMA = {"symbol": "string", "total": "bigint"}
NULL_LIKE_VALUES = (None, "", "__HIVE_DEFAULT_PARTITION__", "__TEXT__")
EDGE_CASE_SYMBOLS = (
    "BTC-USD",
    "btc-usd",
    "SOL/USD",
    "ETH-USD ",
    "007",
    "%2F\té",
    punctuation,
    "x},y",
    *NULL_LIKE_VALUES,
)
FIRST, SECOND, THIRD = (Load("_odd/source.name", number) for number in range(3))


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"), SCHEMA, ("symbol",))


def make_totals_df(table, **totals_by_symbol):
    return frame(table.spark, SCHEMA, totals_by_symbol.items())


def add(table, load, **totals_by_symbol):
    add_totals(table, load, make_totals_df(table, **totals_by_symbol), ["symbol"])


def test_edge_case_symbols_round_trip_as_partition_values(spark, table):
    df = frame(spark, SCHEMA, [(symbol, 1) for symbol in EDGE_CASE_SYMBOLS])
    table.append(df)
    assert row_counts(table.read()) == row_counts(df)
    add_totals(table, FIRST, df, ["symbol"])
    assert row_counts(table.read()) == {(symbol, 2): 1 for symbol in EDGE_CASE_SYMBOLS}


def test_append_writes_one_file_per_partition_and_none_for_empty_input(spark, table):
    table.append(make_totals_df(table))
    assert not list_data_files(table.path)
    table.append(
        spark.range(100, numPartitions=10).selectExpr(
            "string(id % 2) AS symbol", "id AS total"
        )
    )
    assert sorted(Path(file).parent.name for file in list_data_files(table.path)) == [
        "symbol=0",
        "symbol=1",
    ]


def test_create_fails_if_table_exists(table):
    table.create(make_totals_df(table, a=1))
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        table.create(make_totals_df(table, a=2))
    assert row_counts(table.read()) == {("a", 1): 1}


def test_merge_rewrites_only_affected_partitions(table):
    add(table, FIRST, a=1, b=1)
    files_before = list_data_files(table.path)
    add(table, SECOND, b=2, c=3)
    assert row_counts(table.read()) == {("a", 1): 1, ("b", 3): 1, ("c", 3): 1}
    assert [
        Path(file).parent.name for file in files_before & list_data_files(table.path)
    ] == ["symbol=a"]


def test_replayed_load_is_idempotent_and_commit_markers_are_compacted(table):
    for load in (FIRST, SECOND):
        add(table, load, a=1)
    files_before = list_data_files(table.path)
    add(table, SECOND, a=1)
    table.append_once(FIRST, make_totals_df(table, a=1))

    assert list_data_files(table.path) == files_before
    assert row_counts(table.read()) == {("a", 2): 1}
    assert [
        path.name
        for path in Path(table.path, "_loads").rglob("[!.]*")
        if path.is_file()
    ] == ["0_1"]


def test_out_of_order_loads_are_applied_exactly_once(table):
    for load in (THIRD, FIRST, THIRD, SECOND, FIRST, SECOND):
        add(table, load, a=10**load.number)
    assert row_counts(table.read()) == {("a", 111): 1}


def test_merge_performs_single_write(table, monkeypatch):
    add(table, FIRST, a=1)
    written_paths = []
    original_parquet = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: (
            written_paths.append(path),
            original_parquet(writer, path),
        ),
    )
    add(table, SECOND, a=1, b=1)
    assert written_paths == [table.path]


def test_merge_above_named_partition_limit_rewrites_only_affected_partitions(
    table, monkeypatch
):
    monkeypatch.setattr("tidebook.sources.table._NAMED_PARTITIONS", 1)
    add(table, FIRST, a=1, b=1, c=1)
    files_before = list_data_files(table.path)
    add(table, SECOND, b=2, c=3)
    assert row_counts(table.read()) == {("a", 1): 1, ("b", 3): 1, ("c", 4): 1}
    assert len(files_before & list_data_files(table.path)) == 1


def test_load_failing_during_computation_leaves_no_data_files(table):
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.append_once(
            FIRST,
            make_totals_df(table, a=1, b=0).selectExpr(
                "symbol", "1 DIV total AS total"
            ),
        )
    assert not list(Path(table.path).rglob("*.parquet"))
    table.append_once(FIRST, make_totals_df(table, a=1))
    assert row_counts(table.read()) == {("a", 1): 1}


def test_retry_of_partial_append_writes_only_missing_rows(spark, table):
    table.append(make_totals_df(table, a=1))
    with stopped_at(LoadJournal, "finish"):
        table.append_once(FIRST, make_totals_df(table, a=1))
    table.append_once(FIRST, frame(spark, SCHEMA, [("a", 1), ("a", 1), ("b", 2)]))
    assert row_counts(table.read()) == {("a", 1): 3, ("b", 2): 1}


def test_partial_merge_blocks_later_loads_until_retried(table):
    add(table, FIRST, a=1, b=1)
    with stopped_at(LoadJournal, "finish"):
        add(table, SECOND, a=10)
    with pytest.raises(InterruptedLoadError, match="Repeat that load"):
        add(table, THIRD, a=100)
    add(table, SECOND, a=10, b=10)
    assert row_counts(table.read()) == {("a", 11): 1, ("b", 11): 1}


def test_partition_lost_by_interrupted_merge_fails_retry_and_serving(table):
    add(table, FIRST, a=1)
    table.journal.begin(SECOND, ["symbol=a", "symbol=lost"])
    with pytest.raises(InterruptedLoadError, match="symbol=lost"):
        add(table, SECOND, a=1, lost=1)
    with pytest.raises(TimeoutError):
        serve([table], lambda df: df, patience_seconds=0)


def test_read_is_retried_when_files_are_replaced_concurrently(table):
    add(table, FIRST, a=1, b=1)

    def merge_during_read(df):
        add(table, SECOND, a=10)
        return df

    served_df = serve([table], merge_during_read)
    add(table, THIRD, b=100)
    assert row_counts(served_df) == {("a", 11): 1, ("b", 1): 1}


def test_reads_during_merges_see_every_partition_once(spark, table):
    df = frame(spark, SCHEMA, [(symbol, 1) for symbol in EDGE_CASE_SYMBOLS])
    add_totals(table, FIRST, df, ["symbol"])
    with ThreadPoolExecutor(1) as pool:
        merge_futures = [
            pool.submit(add_totals, table, Load("busy", number), df, ["symbol"])
            for number in range(6)
        ]
        while not merge_futures[-1].done():
            assert row_counts(
                serve([table], lambda stored_df: stored_df), "symbol"
            ) == row_counts(df, "symbol")
    assert row_counts(table.read(), "total") == {(7,): len(EDGE_CASE_SYMBOLS)}


@pytest.mark.parametrize(
    ("owner", "method"),
    [
        (LoadJournal, "begin"),
        (DataFrameWriter, "parquet"),
        (LoadJournal, "finish"),
        (Location, "remove"),
    ],
    ids=[
        "before it is noted",
        "before it is written",
        "before its receipt",
        "after its receipt",
    ],
)
def test_interrupted_merge_is_applied_exactly_once(table, owner, method):
    add(table, FIRST, a=1)
    with stopped_at(owner, method):
        add(table, SECOND, a=10, b=10)
    add(table, SECOND, a=10, b=10)
    add(table, THIRD, b=100)
    assert row_counts(table.read()) == {("a", 11): 1, ("b", 110): 1}


def test_merge_rejects_unpartitioned_table(spark, tmp_path):
    table = Table(spark, str(tmp_path), SCHEMA)
    with pytest.raises(ValueError, match="no partitions"):
        add(table, FIRST, a=1)
