"""Build the Jaccard similarity join index: the distinct shingle sets that could match, with their signatures.

Texts are scanned twice and never shuffled. Shingles are shuffled as 64-bit hashes, packed by target partition: first
to count their frequency across the corpus, then to regroup the shared ones by set. Sets with too few shared shingles
to reach the threshold are pruned at that point, which eliminates most of them.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    inline,
    monotonically_increasing_id,
    xxhash64,
)

from tidebook.llm.arrays import (
    lengths_to_offsets,
    find_in_sorted,
    to_list_array,
    concat_ranges,
    run_offsets,
    to_single_row_list,
    text_slices,
)
from tidebook.llm.prefixes import signatures
from tidebook.llm.words import hash_strings, ngram_hashes, split_words, word_hashes
from tidebook.session import materialize, materialize_as_table

_SET_COLUMNS = ("size", "fingerprint")
_POSTING_TYPES = {
    "shingle": np.int64,
    "fingerprint": np.int64,
    "size": np.int32,
    "run": np.int32,
    "holders": np.int32,
}


@dataclass(frozen=True)
class JaccardSettings:
    """Two texts match if the Jaccard similarity of their ``shingle_words``-word shingle sets reaches ``threshold``.

    The other settings only affect performance. A shingle is indexed individually if it occurs in at most
    ``class_limits[0]`` sets, in pairs up to ``class_limits[1]``, and so on. To avoid skew, up to ``hot_shingles``
    shingles that each occur in more than ``hot_holders`` sets are pre-counted and broadcast. Each task processes about
    ``shingles_per_task`` shingles. If a group has at least ``crowd_sets`` sets of the same size, they are first
    compared as a whole.
    """

    shingle_words: int = 5
    threshold: Fraction = Fraction(3, 4)
    class_limits: tuple[int, ...] = (16, 1_000)
    hot_holders: int = 1_000
    hot_shingles: int = 1_000_000
    shingles_per_task: int = 2_000_000
    crowd_sets: int = 32

    def __post_init__(self):
        object.__setattr__(
            self, "threshold", Fraction(self.threshold).limit_denominator(1_000_000)
        )
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "The threshold must lie in (0, 1], and a shingle must have a word."
            )


def index_shingles(
    documents: DataFrame, settings: JaccardSettings
) -> tuple[DataFrame, DataFrame]:
    """Return the members and shingle sets of a corpus, with ``fingerprint`` and ``size`` as the join key.

    Members have one row per document, with its ``doc_id`` and ``text_hash``. Sets have a ``node`` ID, the ``shared``
    shingles that also occur in other sets, and ``signatures`` with their ``reaches``.
    """
    spark = documents.sparkSession
    texts = documents.select(col("doc_id").cast("long"), col("text").cast("string"))
    summaries = materialize(
        texts.withColumn("text_hash", xxhash64("text")).mapInArrow(
            lambda batches: _summarise_batches(batches, settings),
            "members array<struct<doc_id long, text_hash long, fingerprint long, size long>>,"
            "repeated array<struct<shingle long, holders long>>, shingles long",
        )
    )
    hot_broadcast = spark.sparkContext.broadcast(
        _collect_hot_shingles(summaries.select(inline("repeated")), settings)
    )
    total_shingles = summaries.agg(F.sum("shingles")).first()[0] or 0
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(total_shingles / settings.shingles_per_task),
    )

    packed_schema = (
        "task int, size binary, fingerprint binary, run binary, shingle binary"
    )
    shingle_sets = (
        texts.select("text")
        .mapInArrow(
            lambda batches: _partition_postings(
                batches, hot_broadcast, num_partitions, settings
            ),
            packed_schema,
        )
        .repartitionById(num_partitions, "task")
        .mapInArrow(
            lambda batches: _count_shared_shingles(
                batches, hot_broadcast, num_partitions
            ),
            f"{packed_schema}, holders binary",
        )
        .repartitionById(num_partitions, "task")
        .mapInArrow(
            lambda batches: _build_signatures(batches, settings),
            "fingerprint long, size long, shared array<long>, signatures array<long>, reaches array<long>",
        )
        .withColumn("node", monotonically_increasing_id())
    )
    return summaries.select(inline("members")), materialize_as_table(shingle_sets)


def _shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray, dict[str, np.ndarray]]:
    """Return the fingerprint and size of each text's shingle set, and the postings of the distinct sets."""
    words = split_words(pc.ascii_lower(texts))
    shingles, offsets = ngram_hashes(word_hashes(words), words.bounds, shingle_words)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = np.zeros(len(shingles) + 1, bool)
    is_first[run_offsets(shingles)] = is_first[offsets] = True
    shingles, offsets = shingles[is_first[:-1]], np.searchsorted(
        np.flatnonzero(is_first), offsets
    )

    fingerprints = hash_strings(
        shingles[start:end].tobytes() for start, end in pairwise(offsets.tolist())
    )
    sizes = np.diff(offsets)
    distinct_indices = np.unique(fingerprints, return_index=True)[1]
    postings = {
        "shingle": shingles[
            concat_ranges(offsets[distinct_indices], sizes[distinct_indices])
        ],
        "fingerprint": np.repeat(
            fingerprints[distinct_indices], sizes[distinct_indices]
        ),
        "size": np.repeat(sizes[distinct_indices], sizes[distinct_indices]),
    }
    return fingerprints, sizes, postings


def _summarise_batches(
    batches: Iterator[pa.RecordBatch], settings: JaccardSettings
) -> Iterator[pa.RecordBatch]:
    """Yield one row per chunk of texts, with its members, repeated shingles and total shingle count."""
    for batch in batches:
        for chunk in (batch[rows] for rows in text_slices(batch["text"])):
            fingerprints, sizes, postings = _shingle_sets(
                chunk["text"], settings.shingle_words
            )
            shingles, frequencies = np.unique(postings["shingle"], return_counts=True)
            members = pa.StructArray.from_arrays(
                [chunk["doc_id"], chunk["text_hash"], fingerprints, sizes],
                ["doc_id", "text_hash", "fingerprint", "size"],
            )
            repeated = pa.StructArray.from_arrays(
                [shingles, frequencies], ["shingle", "holders"]
            ).filter(frequencies > 2)
            summary = [
                to_single_row_list(members),
                to_single_row_list(repeated),
                [len(postings["shingle"])],
            ]
            yield pa.record_batch(summary, ["members", "repeated", "shingles"])


def _collect_hot_shingles(
    repeated_shingles: DataFrame, settings: JaccardSettings
) -> tuple[np.ndarray, np.ndarray]:
    counts = repeated_shingles.groupBy("shingle").agg(F.sum("holders").alias("holders"))
    hot_shingles = counts.filter(col("holders") > settings.hot_holders).orderBy(
        desc("holders"), "shingle"
    )
    table = hot_shingles.limit(settings.hot_shingles).toArrow().sort_by("shingle")
    return table["shingle"].to_numpy(), np.minimum(
        table["holders"].to_numpy(), np.iinfo(np.int32).max
    )


def _partition_postings(
    batches: Iterator[pa.RecordBatch],
    hot_broadcast: Broadcast,
    num_partitions: int,
    settings: JaccardSettings,
) -> Iterator[pa.RecordBatch]:
    """Hash-partition postings by shingle, salting hot shingles to spread them across all partitions."""
    for batch in batches:
        for rows in text_slices(batch["text"]):
            postings = _shingle_sets(batch["text"][rows], settings.shingle_words)[2]
            partition_keys = postings["shingle"].copy()
            hot_rows = find_in_sorted(hot_broadcast.value[0], partition_keys)[0]
            partition_keys[hot_rows] ^= postings["fingerprint"][hot_rows]
            yield from _pack_postings(postings, partition_keys % num_partitions)


def _count_shared_shingles(
    batches: Iterator[pa.RecordBatch], hot_broadcast: Broadcast, num_partitions: int
) -> Iterator[pa.RecordBatch]:
    """Count the sets containing each shingle, and yield the postings of shared shingles partitioned by set."""
    packed = _unpack_postings(batches, "shingle")
    hot_shingles, hot_frequencies = hot_broadcast.value
    repeated_shingles = np.union1d(_find_duplicates(packed["shingle"]), hot_shingles)
    postings = _expand_postings(
        packed, find_in_sorted(repeated_shingles, packed["shingle"])[0]
    )
    postings = _take_rows(
        postings,
        np.lexsort((postings["size"], postings["fingerprint"], postings["shingle"])),
    )
    postings = _take_rows(postings, run_offsets(*postings.values())[:-1])

    run_lengths = np.diff(run_offsets(postings["shingle"]))
    frequencies = np.repeat(run_lengths, run_lengths)
    hot_rows, hot_indices = find_in_sorted(hot_shingles, postings["shingle"])
    frequencies[hot_rows] = hot_frequencies[hot_indices]
    postings = _take_rows(postings | {"holders": frequencies}, frequencies > 1)
    postings = _take_rows(postings, np.argsort(postings["fingerprint"]))
    yield from _pack_postings(postings, postings["fingerprint"] % num_partitions)


def _build_signatures(
    batches: Iterator[pa.RecordBatch], settings: JaccardSettings
) -> Iterator[pa.RecordBatch]:
    """Build signatures for the sets with enough shared shingles to reach the similarity threshold."""
    packed = _unpack_postings(batches, "shingle", "holders")
    postings = _expand_postings(packed, np.arange(len(packed["shingle"])))
    postings = _take_rows(postings, np.lexsort(list(postings.values())))
    arities = np.searchsorted(settings.class_limits, postings["holders"]) + 1
    offsets = run_offsets(postings["fingerprint"], postings["size"])
    threshold = settings.threshold
    starts, lengths, sizes = (
        offsets[:-1],
        np.diff(offsets),
        postings["size"][offsets[:-1]].astype(np.int64),
    )
    is_candidate = lengths * threshold.denominator >= sizes * threshold.numerator
    if not is_candidate.any():
        return
    starts, lengths, sizes = (
        starts[is_candidate],
        lengths[is_candidate],
        sizes[is_candidate],
    )
    set_signatures = [
        signatures(
            postings["shingle"][start:end],
            arities[start:end],
            size,
            threshold,
            len(settings.class_limits) + 1,
        )
        for start, end, size in zip(starts, starts + lengths, sizes.tolist())
    ]
    keys, reaches = (
        to_list_array(
            np.concatenate(arrays), lengths_to_offsets(list(map(len, arrays)))
        )
        for arrays in zip(*set_signatures)
    )
    shared_shingles = to_list_array(
        postings["shingle"][concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
    )
    yield pa.record_batch(
        [postings["fingerprint"][starts], sizes, shared_shingles, keys, reaches],
        ["fingerprint", "size", "shared", "signatures", "reaches"],
    )


def _find_duplicates(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[1:][sorted_values[1:] == sorted_values[:-1]]


def _take_rows(
    columns: dict[str, np.ndarray], rows: np.ndarray
) -> dict[str, np.ndarray]:
    return {name: values[rows] for name, values in columns.items()}


def _pack_postings(
    postings: dict[str, np.ndarray], partition_ids: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Pack postings into one row per partition, run-length encoding the set columns. Expects input grouped by set."""
    if not len(partition_ids):
        return
    order = np.argsort(
        partition_ids.astype(np.min_scalar_type(partition_ids.max())), kind="stable"
    )
    postings, partition_ids = _take_rows(postings, order), partition_ids[order]
    set_offsets = run_offsets(partition_ids, postings["fingerprint"], postings["size"])
    partition_starts = run_offsets(partition_ids)[:-1]
    set_columns = {
        name: postings.pop(name)[set_offsets[:-1]] for name in _SET_COLUMNS
    } | {"run": np.diff(set_offsets)}
    packed = {
        name: [
            chunk.tobytes()
            for chunk in np.split(
                values.astype(_POSTING_TYPES[name], copy=False), starts[1:]
            )
        ]
        for columns, starts in (
            (set_columns, np.searchsorted(set_offsets, partition_starts)),
            (postings, partition_starts),
        )
        for name, values in columns.items()
    }
    yield pa.record_batch(
        {"task": partition_ids[partition_starts].astype(np.int32), **packed}
    )


def _unpack_postings(
    batches: Iterator[pa.RecordBatch], *column_names: str
) -> dict[str, np.ndarray]:
    buffers = {name: bytearray() for name in (*column_names, *_SET_COLUMNS, "run")}
    for batch in batches:
        for name, buffer in buffers.items():
            for value in batch[name]:
                buffer += value.as_buffer()
    return {
        name: np.frombuffer(buffer, _POSTING_TYPES[name])
        for name, buffer in buffers.items()
    }


def _expand_postings(
    packed: dict[str, np.ndarray], rows: np.ndarray
) -> dict[str, np.ndarray]:
    """Run-length decode the selected postings, with ``size`` and ``fingerprint`` as the last two columns."""
    set_indices = np.searchsorted(lengths_to_offsets(packed["run"]), rows, "right") - 1
    return {
        name: values[set_indices if name in _SET_COLUMNS else rows]
        for name, values in packed.items()
        if name != "run"
    }
