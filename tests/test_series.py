"""Tests that block-wise time series computations match sequential reference implementations."""

import random
from decimal import Decimal
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from tests.builders import timestamp_at, row_counts, frame, collect_rows
from tidebook.functions.clock import DAY, add_seconds
from tidebook.operators import machines, series
from tidebook.operators.machines import StateMachine, run_state_machine
from tidebook.operators.returns import detect_price_swings
from tidebook.operators.smoothing import with_exponential_moving_averages
from tidebook.operators.trends import detect_intent_change_points
from tidebook.schemas import AMOUNT, NOTIONAL


@pytest.fixture(scope="module")
def walks() -> dict[str | None, list[tuple[int, int]]]:
    """Return (second, value) points by key for a dense, a sparse, a null-key and a single-point series."""
    rng = random.Random(3)

    def generate_series(
        num_points: int, gaps: tuple[int, ...]
    ) -> list[tuple[int, int]]:
        seconds = accumulate(rng.choices(gaps, k=num_points - 1), initial=-3_600)
        return [(second, rng.randrange(1, 100)) for second in seconds]

    return {
        "dense": generate_series(3_000, (10, 20, 30, 60, 70)),
        "sparse": generate_series(60, (30, 60, 3_600, 100_000)),
        None: generate_series(200, (60, 61, 600)),
        "lone": generate_series(1, (1,)),
    }


@pytest.fixture
def points(spark, walks):
    rows = [
        (key, timestamp_at(second), value)
        for key, samples in walks.items()
        for second, value in samples
    ]
    random.Random(4).shuffle(rows)
    return frame(spark, {"key": "string", "time": "timestamp", "value": "bigint"}, rows)


def collect_by_point(df, *columns: str) -> dict:
    rows = collect_rows(df, "key", "time", *columns)
    values = {
        (key, time): rest[0] if len(rest) == 1 else tuple(rest)
        for key, time, *rest in rows
    }
    assert len(values) == len(rows)
    return values


@pytest.mark.parametrize("within", [60, None])
def test_with_previous_matches_reference(points, walks, within):
    expected = {
        (key, timestamp_at(samples[0][0])): None for key, samples in walks.items()
    }
    for key, samples in walks.items():
        for (previous_second, value), (second, _) in pairwise(samples):
            expected[key, timestamp_at(second)] = (
                value if within is None or second - previous_second <= within else None
            )
    lagged_df = series.with_previous(points, ["key"], "time", ["value"], within=within)
    assert collect_by_point(lagged_df, "previous.value") == expected


def test_with_next_matches_reference(points, walks):
    expected = {
        (key, timestamp_at(samples[-1][0])): None for key, samples in walks.items()
    }
    for key, samples in walks.items():
        for (second, _), (next_second, value) in pairwise(samples):
            expected[key, timestamp_at(second)] = (
                value if next_second - second <= 60 else None
            )
    assert (
        collect_by_point(
            series.with_next(points, ["key"], "time", ["value"], within=60),
            "next.value",
        )
        == expected
    )


def test_exclusive_prefix_sum_matches_reference(points, walks):
    expected = {
        (key, timestamp_at(second)): total or None
        for key, samples in walks.items()
        for (second, _), total in zip(
            samples, accumulate((value for _, value in samples), initial=0)
        )
    }
    assert (
        collect_by_point(
            series.with_prefix_aggregate(
                points, ["key"], "time", "total", F.sum, col("value")
            ),
            "total",
        )
        == expected
    )


def test_intervals_merge_across_blocks(points, walks):
    expected = []
    for key, samples in walks.items():
        for index, (second, value) in enumerate(samples):
            if index and second - samples[index - 1][0] <= 60:
                expected[-1] = (
                    key,
                    expected[-1][1],
                    timestamp_at(second + 60),
                    expected[-1][3] + value,
                )
            else:
                expected.append(
                    (key, timestamp_at(second), timestamp_at(second + 60), value)
                )
    intervals_df = points.withColumn("reach", add_seconds("time", 60))
    merged_df = series.merge_intervals(
        intervals_df, ["key"], "time", "reach", {"value": F.sum}, 60, block_seconds=300
    )
    assert row_counts(merged_df, "key", "time", "reach", "value") == dict.fromkeys(
        expected, 1
    )


@pytest.mark.parametrize("include_start", [False, True])
def test_forward_min_max_matches_reference(points, walks, include_start):
    expected = {}
    for key, samples in walks.items():
        for index, (start, _) in enumerate(samples):
            window_values = [
                value
                for second, value in samples[index + (not include_start) :]
                if second <= start + 120
            ]
            if window_values:
                expected[key, timestamp_at(start)] = (
                    min(window_values),
                    max(window_values),
                )
    partials_df = series.compute_forward_min_max(
        points.drop("value"), points, ["key"], "time", col("value"), 120, include_start
    )
    min_max_df = partials_df.groupBy("key", "time").agg(
        F.min("lowest").alias("low"), F.max("highest").alias("high")
    )
    assert collect_by_point(min_max_df, "low", "high") == expected


def test_ema_matches_reference(points, walks):
    spans = {f"over_{span}": span for span in (1, 2, 12, 20, 26, 200, 5_000)}
    ema_df = with_exponential_moving_averages(points, ["key"], "time", "value", spans)
    for name, span in spans.items():
        expected = {}
        for key, samples in walks.items():
            ema = samples[0][1]
            for second, value in samples:
                ema += (value - ema) * 2 / (span + 1)
                expected[key, timestamp_at(second)] = ema
        assert collect_by_point(ema_df, name) == pytest.approx(expected, rel=1e-11)


def test_ema_rejects_span_below_one(points):
    with pytest.raises(ValueError, match="Spans"):
        with_exponential_moving_averages(points, ["key"], "time", "value", {"none": 0})


@pytest.fixture
def corrections(monkeypatch) -> list:
    """Record one entry per correction pass, in which a state machine recomputes blocks."""
    calls = []
    original_materialize = machines.materialize_as_table
    monkeypatch.setattr(
        machines,
        "materialize_as_table",
        lambda df: calls.append(df) or original_materialize(df),
    )
    return calls


@pytest.mark.parametrize("weeks", [4, 200])
def test_flat_price_swings_need_one_correction_regardless_of_duration(
    spark, corrections, weeks
):
    rng = random.Random(5)
    drifting_closes = [
        Decimal(990_000 - step + rng.randrange(9)) for step in range(7 * weeks)
    ]
    closes = [
        Decimal(1_000_000),
        *drifting_closes,
        *reversed(drifting_closes),
        Decimal(1_100_000),
    ]
    expected, sign, extreme_step = [], 1, 0
    for step, close in enumerate(closes):
        if sign * (close - closes[extreme_step]) > 0:
            extreme_step = step
        elif abs(close - closes[extreme_step]) >= closes[extreme_step] * Decimal(
            "0.002"
        ):
            expected.append(
                (timestamp_at(extreme_step * DAY / 2), timestamp_at(step * DAY / 2))
            )
            sign, extreme_step = -sign, step
    rows = [
        ("flat", timestamp_at(step * DAY / 2), close)
        for step, close in enumerate(closes)
    ]
    swings = detect_price_swings(
        frame(
            spark,
            {"symbol": "string", "window_start": "timestamp", "close": AMOUNT},
            rows,
        )
    )
    assert sorted(collect_rows(swings, "window_start", "confirmed_at")) == expected
    assert (len(expected), len(corrections)) == (2, 1)


def intent_alarms(spark, buy_percents) -> list[tuple]:
    """Return each alarm's time, score and windows since reset, for buy intent percentages spaced 12 hours apart."""
    rows = [
        ("flat", timestamp_at(step * DAY / 2), Decimal(percent), Decimal(100 - percent))
        for step, percent in enumerate(buy_percents)
    ]
    schema = {
        "symbol": "string",
        "window_start": "timestamp",
        "total_buy_notional": NOTIONAL,
        "total_sell_notional": NOTIONAL,
    }
    alarms = detect_intent_change_points(frame(spark, schema, rows))
    return sorted(collect_rows(alarms, "window_start", "score", "windows_since_reset"))


@pytest.mark.parametrize("weeks", [4, 200])
def test_cusum_without_reset_needs_one_correction_regardless_of_duration(
    spark, corrections, weeks
):
    buy_percents = [80, *[56, 54] * (7 * weeks), 61, 61]
    assert intent_alarms(spark, buy_percents) == [
        (timestamp_at((len(buy_percents) - 2) * DAY / 2), 31, len(buy_percents) - 1)
    ]
    assert len(corrections) == 1


@pytest.mark.parametrize(
    "levels, most_corrections", [(["56"], 1), (["37.5"], 1), (["66", "67.25", "69"], 2)]
)
def test_periodic_alarms_need_bounded_corrections_over_200_weeks(
    spark, corrections, levels, most_corrections
):
    buy_percents = [
        Decimal(58),
        *map(Decimal, random.Random(3).choices(levels, k=14 * 200)),
    ]
    expected = []
    bullish = 0
    bearish = 0
    last_alarm = -1
    for step, percent in enumerate(buy_percents):
        bullish = max(bullish + percent - 55, 0)
        bearish = max(bearish + 45 - percent, 0)
        if max(bullish, bearish) > 30:
            expected.append(
                (timestamp_at(step * DAY / 2), max(bullish, bearish), step - last_alarm)
            )
            bullish, bearish, last_alarm = 0, 0, step
    assert intent_alarms(spark, buy_percents) == expected
    assert len(corrections) <= most_corrections


def test_history_dependent_state_is_corrected_across_all_blocks(points, walks):
    modulus = 1_000
    counter = StateMachine(
        initial=struct(lit(0).cast("bigint").alias("total")),
        advance=lambda state, point: struct(
            ((state["total"] + point["value"]) % modulus).alias("total")
        ),
        fires=lambda state, point: state["total"] + point["value"] >= modulus,
    )
    expected, total = [], 0
    for second, value in walks["dense"]:
        if total + value >= modulus:
            expected.append((timestamp_at(second), total))
        total = (total + value) % modulus
    events_df = run_state_machine(
        points.filter("key = 'dense'"), ["key"], "time", counter, block_seconds=30_000
    )
    assert sorted(collect_rows(events_df, "point.time", "state.total")) == expected
