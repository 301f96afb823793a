"""Test quantiles and distinct counts against exact reference values."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter
from decimal import Decimal

import pytest

from tests.builders import frame, collect_rows
from tests.comparison import run_sql
from tidebook.operators.quantiles import exact_quantiles, approx_quantiles
from tidebook.queries import statistics, statistics_sql
from tidebook.schemas import NOTIONAL

QUANTILES = {"p1": 0.01, "p7": 0.07, "p50": 0.5, "p100": 1.0}


def assert_close_in_rank(
    estimate: Decimal, probability: float, sorted_values: list[Decimal]
) -> None:
    lower_rank = bisect_left(sorted_values, estimate)
    upper_rank = bisect_right(sorted_values, estimate)
    assert lower_rank < upper_rank, "The estimate must be one of the values."
    assert lower_rank <= (probability + 0.001) * len(sorted_values)
    assert upper_rank >= (probability - 0.001) * len(sorted_values)


@pytest.mark.parametrize("sort_limit", [10, 1_000_000])
def test_exact_quantiles_with_and_without_range_narrowing(spark, sort_limit):
    rng = random.Random(5)
    groups = {
        "outliers": [rng.randrange(-500, 500) for _ in range(5_000)]
        + [10**15, -(10**12)],
        "hundred": list(range(100)),
        "constant": [7] * 50,
    }
    rows = [
        (key, *value_count)
        for key, values in groups.items()
        for value_count in Counter(values).items()
    ]
    counts_df = frame(
        spark, {"key": "string", "value": "bigint", "occurrences": "bigint"}, rows
    )
    result_df = exact_quantiles(counts_df, ["key"], "value", QUANTILES, sort_limit)
    assert {key: quantiles for key, *quantiles in collect_rows(result_df)} == {
        key: [
            sorted(values)[math.ceil(Decimal(str(probability)) * len(values)) - 1]
            for probability in QUANTILES.values()
        ]
        for key, values in groups.items()
    }


def test_approx_quantiles_distinguish_decimals_beyond_double_precision(spark):
    rng = random.Random(6)
    groups = {
        "spread": sorted(
            Decimal(rng.randrange(10**22)).scaleb(-13) for _ in range(60_000)
        ),
        "crowded": [10**10 + Decimal(i).scaleb(-13) for i in range(1_000)],
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    result_df = approx_quantiles(
        frame(spark, {"key": "string", "value": NOTIONAL}, rows),
        ["key"],
        "value",
        QUANTILES,
    )
    estimates = {key: quantiles for key, *quantiles in collect_rows(result_df)}
    for key, values in groups.items():
        for estimate, probability in zip(
            estimates[key], QUANTILES.values(), strict=True
        ):
            assert_close_in_rank(estimate, probability, values)


@pytest.mark.parametrize("dataset", ["recorded", "odd"])
def test_notional_percentiles_are_within_rank_tolerance(spark, datasets, dataset):
    thresholds_df = statistics.approx_whale_thresholds(spark, datasets[dataset])
    thresholds_by_key = {(row.symbol, row.side): row for row in thresholds_df.collect()}
    for expected in run_sql(
        statistics_sql.SORTED_NOTIONALS, datasets[dataset]
    ).to_pylist():
        for percentile in (50, 90, 99):
            estimate = thresholds_by_key[expected["symbol"], expected["side"]][
                f"p{percentile}_notional"
            ]
            assert_close_in_rank(estimate, percentile / 100, expected["notionals"])


@pytest.mark.parametrize("dataset", ["recorded", "odd", "empty"])
def test_approx_distinct_levels_are_within_tolerance(spark, datasets, dataset):
    actual_rows = sorted(
        collect_rows(statistics.approx_distinct_levels(spark, datasets[dataset]))
    )
    expected_rows = run_sql(
        statistics_sql.EXACT_DISTINCT_LEVELS, datasets[dataset]
    ).to_pylist()
    for estimated, exact in zip(
        actual_rows, sorted(tuple(row.values()) for row in expected_rows), strict=True
    ):
        assert estimated[:3] == exact[:3]
        assert estimated[3:] == pytest.approx(exact[3:], rel=0.04, abs=1)
