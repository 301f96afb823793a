"""Detect benchmark test items that have leaked into training documents.

Items are indexed with BM25, and each passage of each document is run as a query against the index. Hits above the
score threshold are verified by measuring the passage's overlap with the item's question and answer. Documents are
never shuffled or joined.

Text is tokenized into lowercase alphanumeric words, so matching is robust to reformatting. Null or blank text has no
leaks, and items without words never match. Rows are evaluated independently of their ids, and duplicate items count
once. If there are no items, no document is flagged.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    arrow_udf,
    coalesce,
    col,
    concat,
    floor,
    left,
    lit,
    nullif,
    octet_length,
    pmod,
    regexp_extract,
    regexp_replace,
    size,
    substr,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from tidebook.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    text_slices,
)
from tidebook.llm.bm25 import BM25Index, build_index, search
from tidebook.llm.words import ngram_hashes, split_alphanumeric_words, word_hashes

_LEAKS_TYPE = pa.list_(
    pa.struct(
        {
            "item_id": pa.int64(),
            "score": pa.float64(),
            "question_overlap": pa.float64(),
            "answer_overlap": pa.float64(),
        }
    )
)


@dataclass(frozen=True)
class LeakSettings:
    """Retrieval and verification settings for leak detection.

    An item is retrieved when a passage's BM25 score, normalized by the score of the item's own text, reaches
    ``min_score``. Index terms are n-grams of ``term_words`` words. The overlap of a question or answer is the fraction
    of its words covered by n-grams of ``run_words`` words that also occur in the passage. An item has leaked if both
    parts reach ``min_overlap``, or if one does with at least ``telling_words`` matched words.

    Passages start every ``stride`` words (more for longer items) and span two strides, so any item fits entirely
    within a passage. Each broadcast holds about ``shard_bytes`` of items; larger benchmarks use multiple shards.
    """

    min_score: float = 0.25
    term_words: int = 2
    run_words: int = 4
    min_overlap: float = 0.6
    telling_words: int = 10
    stride: int = 64
    shard_bytes: int = 16 << 20

    def __post_init__(self):
        if self.min_score <= 0:
            raise ValueError("The least score must be positive.")


def split_question_answer(items: DataFrame) -> DataFrame:
    """Split each item's ``text`` at its last "Answer:", or else after its last non-trailing question mark.

    Items with neither are treated as completion tasks, with the first half as the question.
    """
    text = coalesce("text", lit(""))
    before_marker = regexp_extract(text, r"(?is)^(.*)\banswer\s*:", 1)
    question_prefix = regexp_extract(text, r"(?s)^(.*\?)\s*\S", 1)
    first_half = regexp_extract(
        left(text, floor(F.length(text) / 2) + 1), r"(?s)^(.*)\s", 1
    )
    question = coalesce(
        *(
            nullif(part, lit(""))
            for part in (before_marker, question_prefix, first_half)
        ),
        text,
    )
    answer = regexp_replace(
        substr(text, F.length(question) + 1), r"(?i)^answer\s*:", ""
    )
    return items.select("item_id", question.alias("question"), answer.alias("answer"))


def detect_text_leaks(
    text: Column | str, items: DataFrame, settings: LeakSettings = LeakSettings()
) -> Column:
    """Return an array column of the ``items`` (``item_id``, ``question``, ``answer``) found in ``text``, sorted by id.

    Each element has the ``item_id``, ``score``, ``question_overlap`` and ``answer_overlap`` of the item's best
    matching passage. The overlap is null for a question or answer without words.
    """
    qa_columns = [
        coalesce(col(name).cast("string"), lit("")).alias(name)
        for name in ("question", "answer")
    ]
    items = items.select(col("item_id").cast("long"), *qa_columns).distinct()
    total_bytes = (
        items.agg(F.sum(octet_length(concat("question", "answer")) + 8)).first()[0] or 1
    )
    num_shards = math.ceil(total_bytes / settings.shard_bytes)
    shard_id = pmod(xxhash64(*items.columns), lit(num_shards))
    shard_udfs = [
        _build_leak_finder(items.where(shard_id == i), settings)
        for i in range(num_shards)
    ]
    return array_sort(concat(*(shard_udf(text) for shard_udf in shard_udfs)))


def find_leaks(
    documents: DataFrame, items: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Return the ``doc_id``, ``contaminated`` flag and ``leaks`` of each document."""
    doc_leaks = documents.select(
        "doc_id", detect_text_leaks("text", items, settings).alias("leaks")
    )
    return doc_leaks.select(
        "doc_id", (size("leaks") > 0).alias("contaminated"), "leaks"
    )


def drop_contaminated(
    documents: DataFrame, items: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Filter out documents that contain a leaked item, preserving all columns."""
    return documents.where(size(detect_text_leaks("text", items, settings)) == 0)


def _build_leak_finder(
    items: DataFrame, settings: LeakSettings
) -> Callable[[Column | str], Column]:
    """Index and broadcast one shard of items, and return a UDF that searches a text column for them."""
    table = items.toArrow().sort_by([(name, "ascending") for name in items.columns])
    interleaved_indices = np.arange(2 * len(table)).reshape(2, -1).T.ravel()
    qa_texts = pa.concat_arrays(
        [table["question"].combine_chunks(), table["answer"].combine_chunks()]
    )
    words = split_alphanumeric_words(qa_texts.take(interleaved_indices))
    hashes = word_hashes(words)
    index = build_index(*ngram_hashes(hashes, words.bounds[::2], settings.term_words))
    shard = items.sparkSession.sparkContext.broadcast(
        (tuple(index), table["item_id"].to_pylist(), hashes, words.bounds)
    )

    @arrow_udf(from_arrow_type(_LEAKS_TYPE))
    def find_leaks_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                leaks
                for rows in text_slices(texts)
                for leaks in _find_shard_leaks(texts[rows], shard, settings)
            ],
            _LEAKS_TYPE,
        )

    return find_leaks_udf


def _find_shard_leaks(
    texts: pa.Array, shard: Broadcast, settings: LeakSettings
) -> list[list[tuple]]:
    index, item_ids, item_hashes, qa_bounds = shard.value
    words = split_alphanumeric_words(texts)
    hashes = word_hashes(words)
    terms, term_bounds = ngram_hashes(hashes, words.bounds, settings.term_words)

    stride = np.diff(qa_bounds[::2]).max(initial=settings.stride)
    passage_bounds = lengths_to_offsets(
        np.maximum(-(-np.diff(words.bounds) // stride) - 1, 1)
    )
    doc_indices = offsets_to_row_indices(passage_bounds)
    offsets = (np.arange(len(doc_indices)) - passage_bounds[doc_indices]) * stride
    lengths = np.clip(np.diff(term_bounds)[doc_indices] - offsets, 0, 2 * stride)
    queries = terms[concat_ranges(term_bounds[doc_indices] + offsets, lengths)]

    best_matches: list[dict[int, tuple]] = [{} for _ in range(len(texts))]
    hits = search(
        BM25Index(*index), queries, lengths_to_offsets(lengths), settings.min_score
    )
    for passage, item, score in sorted(hits, key=lambda hit: (-hit[2], hit[0])):
        doc = doc_indices[passage]
        if item not in best_matches[doc]:
            window = hashes[words.bounds[doc] : words.bounds[doc + 1]][
                offsets[passage] :
            ][: 2 * stride].tolist()
            question, answer = (
                item_hashes[qa_bounds[n] : qa_bounds[n + 1]].tolist()
                for n in (2 * item, 2 * item + 1)
            )
            if overlaps := _verify_leak(window, question, answer, settings):
                best_matches[doc][item] = (item_ids[item], min(score, 1.0), *overlaps)
    return [list(matches.values()) for matches in best_matches]


def _verify_leak(
    passage: list[int], question: list[int], answer: list[int], settings: LeakSettings
) -> list | None:
    """Return the question and answer overlaps if they meet the leak criteria, otherwise None."""
    counts = [
        (_count_matched_words(part, passage, settings.run_words), len(part))
        for part in (question, answer)
    ]
    leaked_counts = [
        matched
        for matched, length in counts
        if matched >= settings.min_overlap * length
    ]
    if (
        len(leaked_counts) == len(counts)
        or max(leaked_counts, default=0) >= settings.telling_words
    ):
        return [matched / length if length else None for matched, length in counts]
    return None


def _count_matched_words(words: list[int], passage: list[int], ngram_size: int) -> int:
    width = min(ngram_size, len(words))
    passage_ngrams = set(zip(*(passage[n:] for n in range(width))))
    starts = (
        start
        for start, ngram in enumerate(zip(*(words[n:] for n in range(width))))
        if ngram in passage_ngrams
    )
    return len({start + n for start in starts for n in range(width)})
