"""Check that every query expressible in SQL matches DuckDB on the recorded, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparison import assert_same_rows, reference_sql, run_sql
from tidebook.queries import get_query_catalog, ingestion_sql, statistics_sql

# Queries with implementation-defined or model-generated columns. The SQL covers the other columns and model baselines.
PARTIAL_REFERENCE_SQL = {
    "ticker_drift_rescue": ingestion_sql.RESCUED_TICKER_KEYS,
    "book_drift_rescue": ingestion_sql.RESCUED_BOOK_PATHS,
    "landing_compaction": ingestion_sql.LANDED_PARTITION_CONTENTS,
    "liquidity_regime_clusters": statistics_sql.SNAPSHOT_FEATURES,
    "approx_whale_thresholds": statistics_sql.SORTED_NOTIONALS,
    "price_direction_model": statistics_sql.DIRECTION_EXAMPLES,
    "wall_breakout_model": statistics_sql.BREAKOUT_EXAMPLES,
    "volatility_forecast": statistics_sql.VOLATILITY_EXAMPLES,
}
REFERENCE_SQL_BY_QUERY = {
    name: sql for name in get_query_catalog() if (sql := reference_sql(name))
} | PARTIAL_REFERENCE_SQL


def compare(spark, name, data_dir):
    actual, expected = get_query_catalog()[name](spark, data_dir), run_sql(
        REFERENCE_SQL_BY_QUERY[name], data_dir
    )
    if name in PARTIAL_REFERENCE_SQL:
        common_columns = [
            column for column in actual.columns if column in expected.column_names
        ]
        actual, expected = actual.select(*common_columns), expected.select(
            common_columns
        )
    assert_same_rows(actual, expected)


@pytest.fixture(scope="module")
def comparisons(request, spark, datasets):
    """Run the selected comparisons in a thread pool, since a single small query leaves most cores idle."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_query_matches_its_sql
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (case["name"], case["dataset"]): pool.submit(
                compare, spark, case["name"], datasets[case["dataset"]]
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("dataset", ["recorded", "odd", "empty"])
@pytest.mark.parametrize("name", REFERENCE_SQL_BY_QUERY)
def test_query_matches_its_sql(comparisons, name, dataset):
    comparisons[name, dataset].result()


def test_only_approximate_and_scoring_queries_lack_reference_sql():
    assert get_query_catalog().keys() - REFERENCE_SQL_BY_QUERY.keys() == {
        "approx_distinct_levels",
        "fake_wall_detection",
    }
