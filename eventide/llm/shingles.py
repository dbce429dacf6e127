"""Hashed word shingles of whole batches of texts, straight from Arrow buffers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from eventide.llm.buffers import chunks, text_buffers

_STEP = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIER = 0xD6E8FEB86659FD93
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_LOWER = np.arange(256)
_LOWER[65:91] += 32


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers so that every input bit affects every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BYTE_VALUES = mix((_LOWER.astype(np.uint64) + np.uint64(1)) * _STEP)


def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, np.uint64(base))
    out[0] = 1
    return np.multiply.accumulate(out)


class _PowerTable:
    """Powers of the multiplier and of its inverse, grown to the longest text seen."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < size:
            self.up, self.down = _powers(_MULTIPLIER, size), _powers(_INVERSE, size)
        return self.up[:size], self.down[:size]


_TABLE = _PowerTable()


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One 64-bit hash per word, and the offsets of each row's words.

    Words are runs of bytes other than space and 0x09 to 0x0D; A to Z count as
    a to z.
    """
    base = offsets[0]
    data, offsets = data[base : offsets[-1]], offsets - base
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(_SPACE[data], out=inside[1:-1])
    starts, ends = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    edges = offsets[1:-1]
    both = inside[edges] & inside[edges + 1]  # a word ends where its text does
    starts[edges[both]] = ends[edges[both]] = True
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
    up, down = _TABLE.upto(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[:-1], out=sums[1:])
    words = mix((sums[ends] - sums[starts]) * down[starts])
    return words, np.searchsorted(starts, offsets)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Per text the sorted distinct hashes of its runs of ``width`` words.

    A text with fewer words has its whole word sequence as its only shingle; one
    without words has none.
    """
    data, offsets = text_buffers(texts)
    factors = mix(np.arange(1, width + 2, dtype=np.uint64) * _STEP) | np.uint64(1)
    for first, last in chunks(offsets):
        words, bounds = word_hashes(data, offsets[first : last + 1])
        padded = np.concatenate([words, np.zeros(width, np.uint64)])
        runs = np.zeros(len(words), np.uint64)
        for i in range(width):
            runs += padded[i : i + len(words)] * factors[i]
        runs = mix(runs)
        for a, b in zip(bounds[:-1], bounds[1:]):
            if b - a >= width:
                yield np.unique(runs[a : b - width + 1])
            elif b > a:
                short = (words[a:b] * factors[: b - a]).sum(keepdims=True)
                yield mix(short + factors[width : width + 1] * np.uint64(b - a))
            else:
                yield np.zeros(0, np.uint64)
