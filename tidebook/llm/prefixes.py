"""Prefix filtering with token combinations: generate the signatures that index a set for a Jaccard join.

Implements the partitioned k-wise scheme of Wang et al., "Local Similarity Search for Unstructured Text" (2016).
Tokens are sorted by ascending frequency and partitioned into groups. A rare token is a signature by itself; frequent
tokens form signatures only as pairs or triples within a group, which are far more selective. If a prefix has ``n``
tokens in a group of arity ``k``, another set must lack ``n - k + 1`` of them to share no signature. The prefix is
extended until the sum over groups exceeds the number of tokens a similar set can lack.
"""

import math
from fractions import Fraction

import numpy as np

from tidebook.llm.arrays import concat_ranges, offsets_to_row_indices, run_offsets


def signatures(
    tokens: np.ndarray,
    arities: np.ndarray,
    size: int,
    threshold: Fraction,
    num_classes: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the signatures of a set of ``size`` tokens and the overlap upper bound of each.

    ``tokens`` holds the tokens shared with other sets, rarest first, and ``arities`` their classes from 1 to
    ``num_classes``. Two sets that meet ``threshold`` share a signature whose overlap bound, in both sets, is at least
    the size of their intersection.
    """
    min_overlap = math.ceil(threshold * size)
    # Larger sets use more groups to keep each group small. A pair is matched using the smaller set's grouping.
    candidate_size_bits = range(min_overlap.bit_length(), size.bit_length() + 1)
    group_counts = {
        _group_count(bits, threshold, num_classes) for bits in candidate_size_bits
    }
    results = [
        _combinations(tokens, arities, num_groups, min_overlap)
        for num_groups in group_counts
    ]
    keys, overlap_bounds = (np.concatenate(part) for part in zip(*results))
    order = np.lexsort((-overlap_bounds, keys))
    unique_idx = order[run_offsets(keys[order])[:-1]]
    return keys[unique_idx], overlap_bounds[unique_idx]


def _group_count(size_bits: int, threshold: Fraction, num_classes: int) -> int:
    """Return the number of groups per class, capped so that enough tokens always remain to form a prefix."""
    slack = math.ceil(threshold * (1 << (size_bits - 1))) - 1
    return slack // (num_classes * (num_classes - 1) // 2 + 1)


def _combinations(
    tokens: np.ndarray, arities: np.ndarray, num_groups: int, min_overlap: int
) -> tuple[np.ndarray, np.ndarray]:
    if num_groups == 0:
        arities, num_groups = np.ones_like(arities), 1
    group_ids = arities * num_groups + tokens % num_groups
    group_order = np.argsort(group_ids, kind="stable")
    offsets = run_offsets(group_ids[group_order])
    group_starts = offsets[offsets_to_row_indices(offsets)]
    tokens = tokens[group_order]
    arities = arities[group_order]

    completes_signature = np.empty(len(tokens), bool)
    completes_signature[group_order] = (
        np.arange(len(tokens)) - group_starts + 1 >= arities
    )
    max_overlap = (len(tokens) - np.cumsum(completes_signature) + completes_signature)[
        group_order
    ]

    # Build each combination backwards from its last token, adding earlier tokens of the group up to its arity.
    last_idx = first_idx = np.flatnonzero(max_overlap >= min_overlap)
    sums = tokens[last_idx]
    keys = []
    overlap_bounds = []
    for arity in range(1, arities.max() + 1):
        is_complete = arities[last_idx] == arity
        keys.append(sums[is_complete])
        overlap_bounds.append(max_overlap[last_idx[is_complete]])
        num_choices = np.where(is_complete, 0, first_idx - group_starts[last_idx])
        first_idx = concat_ranges(group_starts[last_idx], num_choices)
        last_idx = np.repeat(last_idx, num_choices)
        sums = np.repeat(sums, num_choices) + tokens[first_idx]
    return np.concatenate(keys), np.concatenate(overlap_bounds)
