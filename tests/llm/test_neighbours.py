import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.texts import collect_by_id, sql_rows
from tidebook.llm import hnsw
from tidebook.llm.neighbours import (
    GraphSettings,
    build_index,
    nearest_neighbours,
    search_index,
)
from tidebook.llm.queries import nearest_embeddings
from tidebook.llm.queries_sql import EXACT_NEAREST_EMBEDDINGS

SCHEMA = "vec_id long, embedding array<double>"


def test_recall_on_recorded_vectors(spark, data_root):
    exact = {
        (row[0], row[2]): row[3]
        for row in sql_rows(EXACT_NEAREST_EMBEDDINGS, data_root / "sf0.1", "embeddings")
    }
    neighbours = sorted(nearest_embeddings(spark, str(data_root / "sf0.1")).collect())
    assert [row.rank for row in neighbours] == list(range(1, 21)) * (len(exact) // 20)
    assert neighbours == sorted(
        neighbours, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )
    hits = [row for row in neighbours if (row.query_id, row.vec_id) in exact]
    assert len(hits) / len(exact) >= 0.97
    assert [row.score for row in hits] == pytest.approx(
        [exact[row.query_id, row.vec_id] for row in hits], abs=1e-14
    )


@pytest.mark.parametrize("shape", ["even", "clustered", "unequal lengths"])
def test_recall_of_single_hnsw_graph(shape):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(3_000, 32))
    if shape == "clustered":
        vectors = 0.05 * vectors + rng.normal(size=(12, 32))[rng.integers(0, 12, 3_000)]
    if shape == "unequal lengths":
        vectors *= rng.lognormal(0, 0.7, (3_000, 1))
    neighbours = hnsw.search(
        hnsw.build_graph(vectors, 16, 64), vectors, vectors[:200], 96
    )[:, :20]
    exact = np.argsort(-vectors[:200] @ vectors.T, axis=1)[:, :20]
    assert (
        np.mean([len(set(a) & set(b)) for a, b in zip(neighbours, exact)]) >= 0.9 * 20
    )


def test_duplicate_vectors_across_shards_break_ties_by_lowest_id(spark):
    vectors = np.random.default_rng(1).integers(-3, 4, (600, 8)).astype(float)
    vectors[::3] = 5.0
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    neighbours = nearest_neighbours(
        df,
        df.filter("vec_id < 30"),
        5,
        GraphSettings(shard_vectors=100, block_queries=10),
    )
    scores = vectors[:30] @ vectors.T - 1e9 * np.eye(30, 600)
    top_ids = np.argsort(-scores, axis=1, kind="stable")[:, :5]
    assert sorted(neighbours.collect()) == [
        (q, n + 1, top_ids[q, n], scores[q, top_ids[q, n]])
        for q in range(30)
        for n in range(5)
    ]


def test_returns_neighbour_for_every_query_in_large_block(spark):
    vectors, queries = np.split(np.random.default_rng(2).normal(size=(2_550, 4)), [50])
    df, queries_df = (
        spark.createDataFrame(list(enumerate(rows.tolist())), SCHEMA)
        for rows in (vectors, queries)
    )
    neighbours = search_index(build_index(df), queries_df, 1)
    assert collect_by_id(neighbours, "vec_id", "query_id") == dict(
        enumerate((queries @ vectors.T).argmax(axis=1))
    )


def test_ignores_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [-2.0, 1.0]),
        (3, [1e200, 0.0]),
        (4, [1.0]),
        (None, [9.0, 9.0]),
    ]
    df = spark.createDataFrame(
        rows + list(enumerate(invalid_vectors, 10)), SCHEMA
    ).withColumn("shard", lit("clash"))
    neighbours = nearest_neighbours(df, df.filter("vec_id NOT IN (2, 3)"), 20)
    assert sorted(neighbours.collect()) == [(1, 1, 3, 1e200), (1, 2, 2, -2.0)]


def test_empty_table(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert nearest_neighbours(df, df, 20).isEmpty()
