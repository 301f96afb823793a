"""A BM25 inverted index with threshold search using block-max WAND.

The search follows Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes" (2011). It is vectorized
across all queries in a batch, so each iteration takes a few array operations instead of a loop over queries.
"""

from typing import NamedTuple

import numpy as np

from tidebook.llm.arrays import find_in_sorted, offsets_to_row_indices, run_offsets

# Standard BM25 parameters for term frequency saturation and length normalization.
K1, B = 1.2, 0.75
# Upper bounds and scores are summed in different orders. This keeps rounding error from pruning a valid match.
_ROUNDING_TOLERANCE = 1e-6


class BM25Index(NamedTuple):
    """Index of ``items`` documents. Sorted postings encode ``term_id * items + doc_id``; term IDs index ``terms``.

    Weights are normalized so a document scores 1 against its own terms. Each block is identified by its last posting.
    """

    items: int
    terms: np.ndarray
    term_max: np.ndarray
    postings: np.ndarray
    weights: np.ndarray
    block_ends: np.ndarray
    block_max: np.ndarray


def build_index(
    hashes: np.ndarray, offsets: np.ndarray, block_size: int = 32
) -> BM25Index:
    """Build an index in which document ``i`` has the terms ``hashes[offsets[i]:offsets[i + 1]]``."""
    num_docs = len(offsets) - 1
    doc_lengths = np.diff(offsets)
    terms, token_term_ids = np.unique(hashes, return_inverse=True)
    postings, tf = np.unique(
        token_term_ids * num_docs + offsets_to_row_indices(offsets), return_counts=True
    )
    term_ids, doc_ids = np.divmod(postings, num_docs)
    term_offsets = run_offsets(term_ids)
    doc_freq = np.diff(term_offsets)[term_ids]
    idf = np.log1p((num_docs - doc_freq + 0.5) / (doc_freq + 0.5))
    weights = (
        idf
        * tf
        * (K1 + 1)
        / (tf + K1 * (1 - B + B * doc_lengths[doc_ids] * num_docs / len(hashes)))
    )
    weights /= np.bincount(doc_ids, weights)[doc_ids]

    block_offsets = run_offsets(
        term_ids, (np.arange(len(postings)) - term_offsets[term_ids]) // block_size
    )
    term_max, block_max = (
        np.maximum.reduceat(weights, bounds[:-1])
        for bounds in (term_offsets, block_offsets)
    )
    # Append a sentinel posting and block so the search needs no bounds checks.
    sentinel = len(terms) * num_docs
    return BM25Index(
        num_docs,
        terms,
        term_max,
        np.append(postings, sentinel),
        np.append(weights, 0.0),
        np.append(postings[block_offsets[1:] - 1], sentinel),
        np.append(block_max, 0.0),
    )


def search(
    index: BM25Index, hashes: np.ndarray, offsets: np.ndarray, threshold: float
) -> list[tuple[int, int, float]]:
    """Return each ``(query_id, doc_id, score)`` at or above a positive ``threshold``. Query terms are deduplicated."""
    matched_positions, term_ids = find_in_sorted(index.terms, hashes)
    query_ids = np.searchsorted(offsets, matched_positions, "right") - 1
    query_ids, term_ids = np.divmod(
        np.unique(query_ids * len(index.terms) + term_ids), len(index.terms)
    )
    target_docs = np.zeros(len(term_ids), np.int64)
    results = []
    while True:
        # Advance each query term's cursor to the first document at or after its target, then sort by query and document.
        doc_ids = (
            index.postings[
                np.searchsorted(index.postings, term_ids * index.items + target_docs)
            ]
            - term_ids * index.items
        )
        order = np.lexsort((doc_ids, query_ids))
        order = order[doc_ids[order] < index.items]
        if not len(order):
            return results
        query_ids = query_ids[order]
        term_ids = term_ids[order]
        doc_ids = doc_ids[order]
        cursor_offsets = run_offsets(query_ids)
        starts = cursor_offsets[:-1]
        group_ids = offsets_to_row_indices(cursor_offsets)

        # Documents before the pivot are in too few posting lists to reach the threshold. A query with no pivot is done.
        upper_bound = np.cumsum(index.term_max[term_ids])
        upper_bound -= (upper_bound - index.term_max[term_ids])[starts][group_ids]
        pivot = np.minimum.reduceat(
            np.where(
                upper_bound >= threshold - _ROUNDING_TOLERANCE, doc_ids, index.items
            ),
            starts,
        )
        up_to_pivot = doc_ids <= pivot[group_ids]
        pivot_postings = term_ids * index.items + pivot[group_ids]

        block_ids = np.searchsorted(index.block_ends, pivot_postings)
        block_end = np.minimum(
            index.block_ends[block_ids] - term_ids * index.items, index.items
        )
        block_upper_bound = np.add.reduceat(
            index.block_max[block_ids] * (up_to_pivot & (block_end < index.items)),
            starts,
        )
        is_candidate = block_upper_bound >= threshold - _ROUNDING_TOLERANCE

        scored_cursors = np.flatnonzero(is_candidate[group_ids] & up_to_pivot)
        positions = np.searchsorted(index.postings, pivot_postings[scored_cursors])
        weights = index.weights[positions] * (
            index.postings[positions] == pivot_postings[scored_cursors]
        )
        scores = np.bincount(group_ids[scored_cursors], weights, len(starts))
        hits = scores >= threshold
        results += zip(
            query_ids[starts][hits].tolist(),
            pivot[hits].tolist(),
            scores[hits].tolist(),
        )

        # If the block upper bound is below the threshold, skip ahead until a block ends or the next cursor is reached.
        skip_to = np.minimum.reduceat(
            np.where(up_to_pivot, block_end + 1, doc_ids), starts
        )
        target_docs = np.maximum(
            doc_ids, np.where(is_candidate, pivot + 1, skip_to)[group_ids]
        )
        is_active = target_docs < index.items
        query_ids = query_ids[is_active]
        term_ids = term_ids[is_active]
        target_docs = target_docs[is_active]
