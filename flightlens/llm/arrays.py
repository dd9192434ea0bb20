"""Words of many texts at once, as NumPy arrays over their UTF-8 bytes.

Arrow hands a task its texts as one byte buffer with offsets. These helpers find
and hash every word in that buffer with array operations, so tasks touch no
Python string per word. Long buffers are hashed in pieces of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE = 1 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.random.default_rng(20180101).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

_powers: tuple[np.ndarray, np.ndarray] = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers, modulo 2**64, of an odd number and of its inverse."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, PIECE + 1)
        inverse = np.uint64(pow(int(_ODD), -1, 2**64))
        _powers = tuple(np.cumprod(np.concatenate([[np.uint64(1)], np.full(size - 1, b, np.uint64)]), dtype=np.uint64)
                        for b in (_ODD, inverse))
    return _powers[0][:n], _powers[1][:n]


def scramble(values: np.ndarray) -> np.ndarray:
    """A fixed one-to-one mixing of 64-bit values, so that any of their bits can serve as a hash."""
    v = values.astype(np.uint64, copy=True)
    v ^= v >> np.uint64(31)
    v *= np.uint64(0xBF58476D1CE4E5B9)
    v ^= v >> np.uint64(29)
    v *= np.uint64(0x94D049BB133111EB)
    v ^= v >> np.uint64(32)
    return v


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of ``values[start:end]`` for each span, from one running sum."""
    up, down = powers(len(values) + 1)
    total = np.concatenate([[np.uint64(0)], np.cumsum(values * up[1:len(values) + 1], dtype=np.uint64)])
    return scramble((total[ends] - total[starts]) * down[starts])


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts of an Arrow column, and where each text starts (nulls are empty)."""
    column = column.cast(pa.large_string()).fill_null("")
    _, places, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(places, np.int64)[column.offset:column.offset + len(column) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[offsets[0]:offsets[-1]], offsets - offsets[0]


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of 256 flags, false for the bytes within ``ranges``."""
    table = np.ones(256, bool)
    for low, high in ranges:
        table[low:high + 1] = False
    return table


#: Words between white space.
SPACED = byte_class((0x20, 0x20), (0x09, 0x0D))
#: Words of ASCII letters and digits and of every other character beyond ASCII.
ALPHANUMERIC = byte_class((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table[data]


def word_spans(data: np.ndarray, offsets: np.ndarray, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions where the words of all texts start and end; a word never crosses texts."""
    inside = np.concatenate([[False], kind[data], [False]])
    first = inside[1:-1] & ~inside[:-2]
    last = inside[1:-1] & ~inside[2:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    first[edges] |= inside[edges + 1]
    last[edges - 1] |= inside[edges]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def words(data: np.ndarray, offsets: np.ndarray, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and hashes of the words of all texts, and where each text's words begin among them."""
    starts, ends = word_spans(data, offsets, kind)
    hashes = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + PIECE, side="right")))
        low = starts[i]
        hashes[i:j] = span_hashes(_MIX[data[low:ends[j - 1]]], starts[i:j] - low, ends[i:j] - low)
        i = j
    return starts, ends, hashes, np.searchsorted(starts, offsets)


def text_groups(offsets: np.ndarray, limit: int = 4 * PIECE) -> Iterator[tuple[int, int]]:
    """Ranges of texts with about ``limit`` bytes together, one text at least."""
    i, n = 0, len(offsets) - 1
    while i < n:
        j = min(n, max(i + 1, int(np.searchsorted(offsets, offsets[i] + limit, side="right")) - 1))
        yield i, j
        i = j
