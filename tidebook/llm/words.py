"""Vectorized word tokenization and n-gram hashing for batches of texts, avoiding a Python object per occurrence."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tidebook.llm.arrays import lengths_to_offsets, concat_ranges

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# An odd multiplier with well-distributed bits: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts. ``codes[bounds[i]:bounds[i + 1]]`` holds the ``vocabulary`` indices of text ``i``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split each text into words matching ``WORD_PATTERN``. Null texts produce no words."""
    return _encode(pc.ascii_split_whitespace(texts.fill_null("")))


def split_into_subwords(
    words: TokenizedTexts, subwords: pa.ListArray
) -> TokenizedTexts:
    """Replace each word with its non-empty ``subwords``, given as one list per vocabulary entry."""
    encoded = _encode(subwords)
    lengths = np.diff(encoded.bounds)[words.codes]
    codes = encoded.codes[concat_ranges(encoded.bounds[words.codes], lengths)]
    return TokenizedTexts(
        encoded.vocabulary, codes, lengths_to_offsets(lengths)[words.bounds]
    )


def split_alphanumeric_words(texts: pa.Array) -> TokenizedTexts:
    """Split each text into lowercase alphanumeric words."""
    words = split_words(texts)
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(words.vocabulary), r"[^\pL\pN\pM]+", " "
    )
    return split_into_subwords(words, pc.ascii_split_whitespace(normalised))


def hash_strings(strings: Iterable[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, strings), np.uint64).view(np.int64)


def word_hashes(words: TokenizedTexts) -> np.ndarray:
    """Return the hash of each word, in text order."""
    return hash_strings(
        words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    )[words.codes]


def ngram_hashes(
    hashes: np.ndarray, offsets: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's word n-grams, and the per-text offsets into them.

    A text with fewer than ``ngram_size`` words produces one hash of all its words. A text with no words produces none.
    """
    lengths = np.diff(offsets)
    # Zero-pad each text so that n-grams do not cross text boundaries.
    starts = offsets[:-1] + ngram_size * np.arange(len(lengths))
    padded = np.zeros(len(hashes) + ngram_size * (len(lengths) + 1), np.uint64)
    padded[concat_ranges(starts, lengths)] = hashes.view(np.uint64)
    ngrams = np.zeros(len(padded) - ngram_size, np.uint64)
    for shift in range(ngram_size):
        ngrams += padded[shift : shift + len(ngrams)]
        ngrams *= _HASH_MULTIPLIER
        ngrams ^= ngrams >> np.uint64(32)
    counts = np.maximum(lengths - ngram_size + 1, lengths > 0)
    return ngrams.view(np.int64)[concat_ranges(starts, counts)], lengths_to_offsets(
        counts
    )


def _encode(word_lists: pa.ListArray) -> TokenizedTexts:
    flat_words = word_lists.flatten()
    offsets = lengths_to_offsets(pc.list_value_length(word_lists).to_numpy())
    is_non_empty = pc.binary_length(flat_words).to_numpy() > 0
    encoded = flat_words.dictionary_encode()
    num_empty_before = np.searchsorted(np.flatnonzero(~is_non_empty), offsets)
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy()[is_non_empty],
        offsets - num_empty_before,
    )
