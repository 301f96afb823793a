"""Test the physical plan properties that determine how well a job scales on a cluster."""

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest
from pyspark.sql import DataFrame

from tests.builders import timestamp_at, list_data_files
from tidebook.queries import dashboards, gold, ingestion, liquidity, quality, whales
from tidebook.session import broadcast_if_small
from tidebook.sources.table import Table


@pytest.fixture
def setting(spark):
    """Yield a function that overrides Spark config values for the duration of a test."""
    overridden_keys = []

    def set_conf(key: str, value: str) -> None:
        overridden_keys.append(key)
        spark.conf.set(key, value)

    set_conf("spark.sql.maxMetadataStringLength", "2000")
    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def plan_of(spark, datasets, setting):
    return lambda query, **options: get_explain_output(
        query(spark, datasets["recorded"], **options)
    )


def get_explain_output(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


@pytest.mark.parametrize("query", [gold.gold_30s, gold.gold_daily])
def test_kpis_use_one_pruned_scan_and_one_shuffle_with_partial_aggregation(
    plan_of, query
):
    plan = plan_of(query)
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)
    assert "partial_sum" in plan
    assert re.search(r"PushedFilters: .*GreaterThan\(price.*In\(symbol", plan)
    assert not re.search("poll_id|landed_at|total_orders", plan)


@pytest.mark.parametrize(
    "query", [quality.snapshot_integrity, liquidity.liquidity_heatmap]
)
def test_two_level_aggregation_uses_one_scan_and_two_shuffles(plan_of, query):
    plan = plan_of(query)
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 2)


def test_quality_report_evaluates_all_rules_in_one_scan(plan_of):
    assert plan_of(quality.quality_report).count("FileScan") == 1


@pytest.mark.parametrize("query", [ingestion.book_decode, ingestion.ticker_decode])
def test_decoding_parses_json_once_without_python_udfs_or_shuffle(plan_of, query):
    plan = plan_of(query)
    assert plan.count("parseJson") == 1
    assert not re.search("Exchange|Python", plan)


def test_symbol_view_prunes_partitions_by_symbol_and_date(plan_of):
    plan = plan_of(
        dashboards.dashboard_symbol_view, symbol="ETH-USD", as_of=timestamp_at(0)
    )
    [partition_filters] = re.findall(r"PartitionFilters: \[(.*?)\]", plan)
    assert "= ETH-USD" in partition_filters and ">= 2025-03-05" in partition_filters


def test_wall_outcomes_reuse_shuffle_exchange(spark, datasets):
    outcomes_df = whales.whale_wall_outcomes(spark, datasets["recorded"])
    outcomes_df.collect()
    assert "ReusedExchange" in get_explain_output(outcomes_df)


def test_top_of_book_applies_window_group_limit_before_shuffle(plan_of):
    before_first_shuffle = plan_of(liquidity.top_of_book).rpartition("Exchange")[2]
    assert "WindowGroupLimit" in before_first_shuffle


def test_broadcast_join_is_used_only_within_row_limit(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    for row_limit, join_strategy in ((10, "BroadcastHashJoin"), (9, "SortMergeJoin")):
        assert join_strategy in get_explain_output(
            spark.range(100).join(broadcast_if_small(spark.range(10), row_limit), "id")
        )


def test_skewed_partition_is_written_by_multiple_tasks(spark, setting, tmp_path):
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    skewed_df = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 100 > 0, 'busy', 'quiet') AS symbol", "id"
    )
    table = Table(
        spark,
        str(tmp_path / "table"),
        {"symbol": "string", "id": "bigint"},
        ("symbol",),
    )
    assert table.create(skewed_df).count() == 90_000
    assert (
        sum(file.startswith("symbol=busy") for file in list_data_files(table.path)) >= 4
    )
