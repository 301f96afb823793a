import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tidebook.llm import cube
from tidebook.llm.mixing import apply_mix, assign_cyclic_weights, plan_mix
from tidebook.llm.queries import read_table, source_mix

SCHEMA = "doc_id long, source string, text string"


def reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {source: 1 + n % 3 for n, source in enumerate(sorted_sources)}, {}
    while True:
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(
            weights[s] for s in sizes if s not in capped
        )
        next_capped = {
            source: 3 * size
            for source, size in sizes.items()
            if scale * weights[source] > 3 * size
        }
        if next_capped.keys() == capped.keys():
            return {
                source: capped.get(source, scale * weights[source]) for source in sizes
            }
        capped = next_capped


def assert_balanced(plan):
    rows_by_source = defaultdict(list)
    for row in plan:
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    for source, target in reference_targets(sizes).items():
        rows, epochs = rows_by_source[source], target / (sizes[source] or 1)
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in rows
        )
        assert all(
            abs(row.copies - epochs) < 1
            and row.taken == row.copies * row.size <= 3 * row.size
            for row in rows
        )
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2 + 1e-3
        )
        assert (
            abs(sum(row.copies for row in rows) - epochs * len(rows))
            < cube.LANDING_UNITS
        )


def test_mix_of_recorded_documents_is_balanced(spark, data_root):
    sf_dir = str(data_root / "sf0.01")
    plan = source_mix(spark, sf_dir).collect()
    doc_rows = read_table(spark, sf_dir, "documents").collect()
    assert sorted(row[:2] for row in plan) == sorted(
        (r.doc_id, len(re.findall(r"[^\x20\x09-\x0D]+", r.text))) for r in doc_rows
    )
    assert_balanced(plan)


def test_splits_skewed_source_and_samples_independently_of_partitioning(spark):
    rng = np.random.default_rng(0)
    sources = (
        ["hot"] * 1_500
        + ["Z"] * 300
        + ["é"] * 120
        + ["😀"] * 4
        + ["\uffff"] * 30
        + [None] * 200
    )
    docs = spark.createDataFrame(
        [(n, s, "w " * int(rng.lognormal(3, 1))) for n, s in enumerate(sources)], SCHEMA
    )
    weights = assign_cyclic_weights(docs, (1, 2, 3))
    plan, repartitioned_plan = (
        sorted(plan_mix(docs.repartition(n), weights, cell_units=64).collect())
        for n in (1, 5)
    )
    assert plan == repartitioned_plan and len(plan) == len(sources)
    assert_balanced(plan)


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = np.random.default_rng(0)
    probs = rng.random(30)
    balancing_vars = np.array(
        [np.sort(rng.integers(0, 12, 30))[::-1], np.ones(30)], float
    )
    samples = np.array(
        [cube.run_flight_phase(probs, balancing_vars, rng) for _ in range(1_500)]
    )
    assert np.allclose(samples @ balancing_vars.T, balancing_vars @ probs)
    assert (
        max(len(cube.fractional_indices(sample)) for sample in samples)
        <= cube.LANDING_UNITS
    )
    assert samples.mean(axis=0) == pytest.approx(probs, abs=0.05)


def test_mix_matches_plan_for_edge_case_rows(spark):
    rows = [
        (1, "a", "x " * 300_000),
        (2, "b", None),
        (3, "b", ""),
        (None, None, "p q"),
        (None, None, "p q"),
        (4, "", "r\x0bs"),
    ]
    docs = spark.createDataFrame(rows, SCHEMA).withColumns(
        {name: lit("mine") for name in ("size", "copies", "weight")}
    )
    plan = plan_mix(docs, assign_cyclic_weights(docs, (1, 2, 3)))
    assert_balanced(plan.collect())
    mixed = apply_mix(docs, plan)
    assert mixed.columns == [*docs.columns, "epoch"]
    assert Counter(row.doc_id for row in mixed.collect()) == {1: 1, None: 6, 4: 3}


def test_sources_without_weight_are_not_sampled(spark):
    docs = spark.createDataFrame([(n, "ab"[n % 2], "w w") for n in range(40)], SCHEMA)
    plan = plan_mix(
        docs,
        spark.createDataFrame(
            [("a", 0.5), ("absent", 9.0)], "source string, weight double"
        ),
        budget=0.25,
    )
    assert dict(plan.groupBy("source").sum("taken").collect()) == {"a": 20, "b": 0}


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert apply_mix(
        docs, plan_mix(docs, assign_cyclic_weights(docs, (1, 2, 3)))
    ).isEmpty()
