"""Split texts at guaranteed byte-level BPE pre-token boundaries, and cache token counts in a compact hash table."""

import re
import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_LETTER, _SOLID, _SPACE, _BREAK, _UNSURE, _FOREIGN = (1 << bit for bit in range(6))


def _build_byte_classes() -> np.ndarray:
    classes = np.full(256, _FOREIGN, np.uint8)
    classes[:0x20], classes[0x20], classes[0x21:0x80] = _UNSURE, _SPACE, _SOLID
    classes[list(string.ascii_letters.encode())] = _LETTER
    classes[ord("\n")] = _BREAK
    # In UTF-8, all non-ASCII whitespace starts with one of these bytes.
    classes[[0xC2, 0xE1, 0xE2, 0xE3]] = _UNSURE
    return classes


_BYTE_CLASSES = _build_byte_classes()


def split_pretokens(
    texts: pa.Array, special_tokens: Sequence[str]
) -> tuple[pa.Array, np.ndarray]:
    """Split texts without copying, and return a flat array of segments with each text's offsets into it.

    Texts are split only where the byte-level pattern splits under every Unicode version, and where both sides
    pre-tokenize the same in isolation. Each segment is therefore one or a few pre-tokens, and segment token counts sum
    exactly to the text's count. ``special_tokens``, which the tokenizer extracts first, are never split.
    """
    texts = texts.fill_null("").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset :][
        : len(texts) + 1
    ]
    buffer = texts.buffers()[2].slice(offsets[0], offsets[-1] - offsets[0])
    classes = _BYTE_CLASSES[np.frombuffer(buffer, np.uint8)]
    non_whitespace = (classes & (_LETTER | _SOLID | _FOREIGN)) > 0

    is_boundary = np.zeros(len(classes) + 1, bool)
    # Split before a word's leading space, after a run of letters, and after a single newline.
    is_boundary[:-2] = (classes[:-1] == _SPACE) & non_whitespace[1:]
    is_boundary[1:-1] |= (classes[:-1] == _LETTER) & (
        (classes[1:] & (_SOLID | _SPACE | _BREAK)) > 0
    )
    is_boundary[2:-1] |= (
        (classes[:-2] <= _SOLID) & (classes[1:-1] == _BREAK) & non_whitespace[2:]
    )
    for token in special_tokens:
        for match in re.finditer(re.escape(token.encode()), buffer):
            is_boundary[max(0, match.start() - 1) : match.end() + 2] = False
    is_boundary[offsets - offsets[0]] = True

    starts = np.flatnonzero(is_boundary)
    segments = pa.Array.from_buffers(
        pa.large_binary(), len(starts) - 1, [None, pa.py_buffer(starts), buffer]
    )
    return segments, np.searchsorted(starts, offsets - offsets[0])


class LengthTable(NamedTuple):
    """Open-addressing map from 64-bit segment hash to token count. Slots take nine bytes; a count of 0 means empty."""

    hashes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, lengths: np.ndarray) -> "LengthTable":
        """Build a table with a load factor of at most 0.5, skipping counts that don't fit in a byte."""
        size = 2 << len(hashes).bit_length()
        table = cls(np.zeros(size, np.int64), np.zeros(size, np.uint8))
        for segment_hash, length in zip(hashes.tolist(), lengths.tolist()):
            if length < 256:
                slot = segment_hash % size
                while table.lengths[slot]:
                    slot = (slot + 1) % size
                table.hashes[slot], table.lengths[slot] = segment_hash, length
        return table

    def get(self, hashes: np.ndarray) -> np.ndarray:
        """Return the token count for each hash, or 0 if it is not in the table."""
        slots = hashes % len(self.hashes)
        probing = np.arange(len(hashes))
        while len(probing):
            probing = probing[
                (self.lengths[slots[probing]] > 0)
                & (self.hashes[slots[probing]] != hashes[probing])
            ]
            slots[probing] = (slots[probing] + 1) % len(self.hashes)
        return self.lengths[slots].astype(np.int64)
