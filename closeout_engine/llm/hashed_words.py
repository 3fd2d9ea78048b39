"""Words of a column of texts as 64-bit hashes, found with numpy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# An odd number, so that it has an inverse modulo 2**64, and that inverse.
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 2**64)
# A random but fixed number for every byte, with A-Z counting as a-z.
BYTE_CODES = np.random.Generator(np.random.PCG64(11)).integers(1, 2**63, 256, dtype=np.uint64)
BYTE_CODES[65:91] = BYTE_CODES[97:123]
# Which bytes belong to words: all but white space, or only letters, where every
# byte of a letter outside ASCII counts.
NOT_SPACE = np.array([b not in (32, *range(9, 14)) for b in range(256)])
LETTERS = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])


def scrambled(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over the whole number."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


KNOWN_POWERS: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers, from one list per base that grows as needed."""
    known = KNOWN_POWERS.get(base)
    if known is None or len(known) < n:
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        known = KNOWN_POWERS[base] = np.multiply.accumulate(steps)
    return known[:n]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts end to end, and where each text starts; null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column) or offsets[0] == offsets[-1]:
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_hashes(column: pa.Array, in_word: np.ndarray = NOT_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, text after text, and where each text's words start.

    Equal words (A-Z counting as a-z) have equal hashes.
    """
    data, texts = text_bytes(column)
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(texts), np.int64)
    inside = np.concatenate([[False], in_word[data], [False]])
    first = np.zeros(len(data) + 1, bool)
    first[texts] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | first[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | first[1:])) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_CODES[data] * powers(BASE, len(data)), out=sums[1:])
    return (scrambled((sums[ends] - sums[starts]) * powers(BASE_INVERSE, len(data))[starts]),
            np.searchsorted(starts, texts))
