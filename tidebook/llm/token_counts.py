"""Compute exact token counts with a two-tier map-side lookup.

A small number of distinct pre-tokens make up most of a corpus. Their token counts are broadcast in a compact hash
table. Table misses fall back to a cache that persists for the worker's lifetime, and only cache misses are encoded.
Neither texts nor their pre-tokens are shuffled: to find the frequent ones, each task emits one bounded summary.
"""

import json
import math
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from tokenizers import Tokenizer

from tidebook.llm.arrays import lengths_to_offsets, to_single_row_list, text_slices
from tidebook.llm.pretokens import LengthTable, split_pretokens
from tidebook.llm.words import hash_strings

_SUMMARY_SCHEMA = "pieces array<binary>, counts array<long>"
_SUMMARIES_PER_MERGE = 16
# Longer pieces rarely repeat and would break the memory bounds of the summaries and caches.
_MAX_CACHED_PIECE_BYTES = 64


def count_tokens(
    documents: DataFrame,
    tokenizer_file: str,
    table_size: int = 200_000,
    cache_size: int = 500_000,
) -> DataFrame:
    """Add or replace the ``n_tokens`` column with the token count of ``text``.

    Uses the byte-level BPE tokenizer in ``tokenizer_file``, which only needs to be readable on the driver, without
    BOS/EOS tokens, truncation or padding. A special token in a text counts as one token, and null text is treated as
    empty. Each row is counted independently, and empty input returns an empty result. ``table_size`` and
    ``cache_size`` limit the number of entries in the two lookup tiers and only affect performance.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    special_tokens = _get_special_tokens(json.loads(definition))
    top_pieces = _frequent_pieces(
        documents.select(col("text").cast("string")), special_tokens, table_size
    )
    tokenizer = _load(definition)
    table = LengthTable.of(
        hash_strings(top_pieces),
        np.array([_encoded_length(tokenizer, piece) for piece in top_pieces]),
    )
    # Workers reuse a broadcast value across tasks, so the cache and loaded tokenizer stored in it persist too.
    state_broadcast = documents.sparkSession.sparkContext.broadcast(
        {"definition": definition, "table": tuple(table)}
    )

    @arrow_udf("long")
    def n_tokens(texts: pa.Array) -> pa.Array:
        worker_state = state_broadcast.value
        if "counter" not in worker_state:
            worker_state["counter"] = _TokenCounter(
                worker_state["definition"],
                LengthTable(*worker_state["table"]),
                cache_size,
            )
        counts = [
            worker_state["counter"].count(*split_pretokens(texts[rows], special_tokens))
            for rows in text_slices(texts)
        ]
        return pa.array(np.concatenate(counts))

    return documents.withColumn("n_tokens", n_tokens(col("text").cast("string")))


class _TokenCounter:
    def __init__(self, definition: str, table: LengthTable, cache_size: int):
        self.tokenizer = _load(definition)
        self.table = table
        self.cache_size = cache_size
        self.cache: dict[bytes, int] = {}

    def count(self, pieces: pa.Array, offsets: np.ndarray) -> np.ndarray:
        encoded = pieces.dictionary_encode()
        distinct_pieces = encoded.dictionary.to_numpy(zero_copy_only=False)
        lengths = self.table.get(hash_strings(distinct_pieces))
        misses = np.flatnonzero(lengths == 0)
        lengths[misses] = [
            self.cache.get(piece) or self._encode(piece)
            for piece in distinct_pieces[misses]
        ]
        return np.diff(lengths_to_offsets(lengths[encoded.indices.to_numpy()])[offsets])

    def _encode(self, piece: bytes) -> int:
        length = _encoded_length(self.tokenizer, piece)
        if len(piece) <= _MAX_CACHED_PIECE_BYTES:
            if len(self.cache) >= self.cache_size:
                self.cache.clear()
            self.cache[piece] = length
        return length


def _get_special_tokens(definition: dict) -> list[str]:
    """Validate that the tokenizer splits text as ``split_pretokens`` expects, and return its added tokens."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    added_tokens = definition.get("added_tokens", [])
    is_standard = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    if (
        not is_standard
        or definition.get("normalizer")
        or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added_tokens)
    ):
        raise ValueError(
            "Only byte-level tokenizers with the standard split and without normalisation are supported."
        )
    return [token["content"] for token in added_tokens]


def _load(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encoded_length(tokenizer: Tokenizer, piece: bytes) -> int:
    return len(
        tokenizer.encode(piece.decode(errors="replace"), add_special_tokens=False)
    )


def _frequent_pieces(
    texts: DataFrame, special_tokens: list[str], k: int
) -> list[bytes]:
    """Return the approximate top ``k`` pieces by frequency, using a tree aggregation of per-partition summaries."""

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch["text"][rows]
            for batch in batches
            for rows in text_slices(batch["text"])
        )
        yield _top_k_pieces(
            (
                split_pretokens(chunk, special_tokens)[0].value_counts().flatten()
                for chunk in chunks
            ),
            k,
        )

    def merge_summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row for batch in batches for row in zip(batch["pieces"], batch["counts"])
        )
        yield _top_k_pieces(
            ((pieces.values, counts.values) for pieces, counts in rows), k
        )

    summaries = texts.mapInArrow(summarise_partition, _SUMMARY_SCHEMA)
    num_partitions = texts.rdd.getNumPartitions()
    while num_partitions > 1:
        num_partitions = math.ceil(num_partitions / _SUMMARIES_PER_MERGE)
        summaries = summaries.repartition(num_partitions).mapInArrow(
            merge_summaries, _SUMMARY_SCHEMA
        )
    return summaries.toArrow()["pieces"].combine_chunks().flatten().to_pylist()


def _top_k_pieces(
    partial_counts: Iterable[tuple[pa.Array, pa.Array]], k: int
) -> pa.RecordBatch:
    pieces = pa.array([], pa.binary())
    counts = np.zeros(0, np.int64)
    for new_pieces, new_counts in partial_counts:
        is_cacheable = pc.less_equal(
            pc.binary_length(new_pieces), _MAX_CACHED_PIECE_BYTES
        )
        merged = pa.concat_arrays(
            [pieces, new_pieces.filter(is_cacheable).cast(pa.binary())]
        ).dictionary_encode()
        totals = np.bincount(
            merged.indices.to_numpy(),
            np.append(counts, new_counts.filter(is_cacheable).to_numpy()),
        )
        top_indices = np.argsort(-totals)[:k]
        pieces = merged.dictionary.take(top_indices)
        counts = totals[top_indices].astype(np.int64)
    return pa.record_batch(
        [to_single_row_list(pieces), to_single_row_list(counts)], ["pieces", "counts"]
    )
