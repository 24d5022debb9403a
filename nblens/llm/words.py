"""Words of whole texts as numpy arrays.

A word is a run of bytes other than the six ASCII spaces (space, tab, line feed, vertical tab,
form feed, carriage return).  None of them occurs inside a UTF-8 sequence, so texts can be cut
bytewise.  Texts are read in pieces that end at a space, so that the working arrays stay small
however long a text is; only arrays with one entry per word grow with it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\x0b\x0c\r"
PIECE_BYTES = 1 << 19

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[list(SPACES)] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (the finalizer of splitmix64)."""
    x = values ^ (values >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class Powers:
    """Powers of an odd base and of its inverse, modulo 2^64, for hashes of any stretch."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def grow(self, n: int) -> None:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up))
            self.up, self.down = (self._table(x, size) for x in (self.base, self.inverse))

    @staticmethod
    def _table(base: int, size: int) -> np.ndarray:
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)

    def prefix(self, values: np.ndarray) -> np.ndarray:
        """Running sums of values[i] * base^i, with a leading zero."""
        self.grow(len(values) + 1)
        sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * self.up[: len(values)], out=sums[1:])
        return sums

    def stretch(self, sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Rabin-Karp hash of the values from start to end, the same wherever they stand."""
        return (sums[end] - sums[start]) * self.down[start]


_BYTES = Powers(0x9E3779B97F4A7C15)
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column, and where each text begins in them (nulls are empty)."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    return raw, bounds


def word_bounds(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word in a stretch of bytes."""
    inside = np.zeros(len(raw) + 2, dtype=np.int8)
    inside[1:-1] = ~_IS_SPACE[raw]
    edges = np.flatnonzero(np.diff(inside))
    return edges[::2], edges[1::2]


def pieces(raw: np.ndarray) -> Iterator[np.ndarray]:
    """The bytes of a text in stretches of about ``PIECE_BYTES`` that end before a space."""
    at = 0
    while at < len(raw):
        end = min(at + PIECE_BYTES, len(raw))
        while end < len(raw) and not _IS_SPACE[raw[end]]:
            ahead = np.flatnonzero(_IS_SPACE[raw[end : end + PIECE_BYTES]])
            end = end + int(ahead[0]) if len(ahead) else min(end + PIECE_BYTES, len(raw))
        yield raw[at:end]
        at = end


def word_values(raw: np.ndarray) -> np.ndarray:
    """One 64-bit value per word of a text; equal words have equal values."""
    return word_values_and_ends(raw)[0]


def word_values_and_ends(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The values of a text's words, and the last two bytes of each as one number."""
    found, ends = [], []
    for piece in pieces(raw):
        start, end = word_bounds(piece)
        sums = _BYTES.prefix(_BYTE_VALUES[piece])
        found.append(mix(_BYTES.stretch(sums, start, end)))
        before = np.where(end - start > 1, piece[end - 2], 0).astype(np.int32)
        ends.append(before << 8 | piece[end - 1])
    if not found:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int32)
    return np.concatenate(found), np.concatenate(ends)
