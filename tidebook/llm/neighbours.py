"""Approximate nearest neighbour search by inner product, merging the results of one HNSW graph per shard.

The index is an ordinary table with one row of flat arrays per shard (see ``hnsw``) and can be persisted as such.
Queries are cogrouped with it in blocks, so neither side is broadcast and a task holds one shard and one block.

Rows without an id are ignored, as are vectors that are null, empty, all zero, or have a null or non-finite component.
A query is compared only with vectors of the same dimension. Duplicate ids are deduplicated by keeping the highest
score. Ties are broken by the smaller id. If either input is empty, the result is empty.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tidebook.llm import hnsw
from tidebook.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    run_offsets,
    to_single_row_list,
)
from tidebook.session import materialize_as_table

_SHARD_SCHEMA = (
    "dimensions int, shard long, width long,"
    "vectors array<double>, neighbours array<int>, vec_ids array<long>, copies array<long>"
)
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_QUERY_BATCH_SIZE = 1_024


@dataclass(frozen=True)
class GraphSettings:
    """HNSW and sharding parameters.

    Each node links to ``degree`` neighbours chosen from ``build_beam`` candidates, and a search keeps the top
    ``search_beam`` candidates. Wider beams increase both recall and cost. A shard holds about ``shard_vectors``
    vectors and a block about ``block_queries`` queries. Each shard is replicated per block and each block per shard,
    so shuffle volume is lowest when the two are similar in size.
    """

    degree: int = 16
    build_beam: int = 64
    search_beam: int = 192
    shard_vectors: int = 10_000
    block_queries: int = 10_000

    def __post_init__(self):
        if not 2 <= self.degree <= self.build_beam:
            raise ValueError("The degree must lie between 2 and the build beam.")


def build_index(
    embeddings: DataFrame, settings: GraphSettings = GraphSettings()
) -> DataFrame:
    """Index every ``vec_id`` and ``embedding``. Duplicate vectors in a shard share one node with ``copies`` ids."""
    vectors = _filter_valid_embeddings(embeddings)
    num_shards = max(1, math.ceil(embeddings.count() / settings.shard_vectors))

    def build_shard(key: tuple, table: pa.Table) -> pa.Table:
        unique_vectors, inverse = np.unique(
            _to_embedding_matrix(table), axis=0, return_inverse=True
        )
        permutation = np.random.default_rng(0).permutation(len(unique_vectors))
        id_pairs = np.unique(
            np.column_stack(
                [np.argsort(permutation)[inverse], table["vec_id"].to_numpy()]
            ),
            axis=0,
        )
        neighbours = hnsw.build_graph(
            _rescale(unique_vectors[permutation]), settings.degree, settings.build_beam
        )
        arrays = {
            "vectors": unique_vectors[permutation].ravel(),
            "neighbours": neighbours.ravel(),
            "vec_ids": id_pairs[:, 1],
            "copies": np.bincount(id_pairs[:, 0]),
        }
        list_columns = {
            name: to_single_row_list(values) for name, values in arrays.items()
        }
        return pa.table(
            {
                "dimensions": [key[0]],
                "shard": [key[1]],
                "width": [neighbours.shape[1]],
                **list_columns,
            }
        )

    sharded = vectors.withColumn("shard", pmod(xxhash64("vec_id"), lit(num_shards)))
    return _repartition_and_group(
        sharded, num_shards, "dimensions", "shard"
    ).applyInArrow(build_shard, _SHARD_SCHEMA)


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    settings: GraphSettings = GraphSettings(),
    exclude_self: bool = False,
) -> DataFrame:
    """Return the approximate top ``k`` neighbours of each query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``queries`` has ``vec_id`` and ``embedding`` columns. ``index`` is read twice, so materialize it first. Scores are
    exact inner products in double precision.
    """
    num_blocks = max(1, math.ceil(queries.count() / settings.block_queries))
    last_shard = index.agg(F.max("shard")).first()[0] or 0
    blocks = _filter_valid_embeddings(queries).withColumn(
        "block", pmod(xxhash64("vec_id"), lit(num_blocks))
    )
    blocks = blocks.withColumn(
        "shard", explode(sequence(lit(0), lit(last_shard).cast("long")))
    )
    shards = index.withColumn(
        "block", explode(sequence(lit(0), lit(num_blocks - 1).cast("long")))
    )

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not len(shard) or not len(block):
            return _RESULT_SCHEMA.empty_table()
        beam = max(settings.search_beam, 2 * k + 2)
        batches = (
            block.slice(start, _QUERY_BATCH_SIZE)
            for start in range(0, len(block), _QUERY_BATCH_SIZE)
        )
        return pa.concat_tables(
            _search_shard(shard, batch, k, beam, exclude_self) for batch in batches
        )

    num_partitions = (last_shard + 1) * num_blocks
    shards, blocks = (
        _repartition_and_group(df, num_partitions, "dimensions", "shard", "block")
        for df in (shards, blocks)
    )
    candidates = shards.cogroup(blocks).applyInArrow(
        search, from_arrow_schema(_RESULT_SCHEMA)
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int,
    settings: GraphSettings = GraphSettings(),
) -> DataFrame:
    """Index ``embeddings`` and find neighbours for ``queries``, a subset of its rows, excluding self-matches."""
    index = materialize_as_table(build_index(embeddings, settings))
    return search_index(index, queries, k, settings, exclude_self=True)


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    vectors = embeddings.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    is_finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    valid = vectors.where(
        col("vec_id").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    return valid.withColumn("dimensions", size("embedding"))


def _repartition_and_group(
    df: DataFrame, num_partitions: int, *keys: str
) -> GroupedData:
    """Group with a fixed partition count. Groups are small but CPU-heavy, so AQE must not coalesce them by size."""
    return df.repartition(num_partitions, *keys).groupBy(*keys)


def _to_embedding_matrix(table: pa.Table) -> np.ndarray:
    return (
        table["embedding"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    )


def _rescale(vectors: np.ndarray, axis: int | None = None) -> np.ndarray:
    """Apply max-abs scaling, which preserves rankings and avoids overflow and underflow in inner products."""
    return vectors / np.abs(vectors).max(axis=axis, keepdims=True)


def _search_shard(
    shard: pa.Table, block: pa.Table, k: int, beam: int, exclude_self: bool
) -> pa.Table:
    vectors, neighbours, ids, copies = (
        shard[name][0].values.to_numpy()
        for name in ("vectors", "neighbours", "vec_ids", "copies")
    )
    vectors = vectors.reshape(len(copies), -1)
    queries = _to_embedding_matrix(block)
    nodes = hnsw.search(
        neighbours.reshape(-1, shard["width"][0].as_py()),
        _rescale(vectors),
        _rescale(queries, 1),
        beam,
    )
    query_idx = np.nonzero(nodes >= 0)[0]
    node_idx = nodes[nodes >= 0]
    # Sum in component order so that identical vectors get identical scores in every shard.
    score = np.zeros(len(node_idx))
    for query_component, vector_component in zip(queries.T, vectors.T):
        score += query_component[query_idx] * vector_component[node_idx]

    # A node's ids are sorted ascending and ties go to the smaller id, so only the first k + 1 are needed.
    id_counts = np.minimum(copies[node_idx], k + 1)
    vec_id = ids[concat_ranges(lengths_to_offsets(copies)[node_idx], id_counts)]
    query_id = np.repeat(block["vec_id"].to_numpy()[query_idx], id_counts)
    score = np.repeat(score, id_counts)
    order = np.lexsort((-score, vec_id, query_id))
    order = order[run_offsets(query_id[order], vec_id[order])[:-1]]
    if exclude_self:
        order = order[query_id[order] != vec_id[order]]
    order = order[np.lexsort((-score[order], query_id[order]))]
    offsets = run_offsets(query_id[order])
    top_k = order[np.arange(len(order)) - offsets[offsets_to_row_indices(offsets)] < k]
    return pa.table(
        [query_id[top_k], vec_id[top_k], score[top_k]], schema=_RESULT_SCHEMA
    )
