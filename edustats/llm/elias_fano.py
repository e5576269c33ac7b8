"""Elias-Fano coding of rising sequences, searched without decoding them.

The low bits of each value are kept as they are. The high bits are a bit
string with a one for every value and a zero after the values that share a
high part, about two bits a value. All operations take arrays of queries.
"""

from __future__ import annotations

import numpy as np


def _select(bits: np.ndarray, counts: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Position of the one with number ``rank``; ``counts``: ones before each 64-bit word."""
    word = np.searchsorted(counts, rank, "right") - 1
    left = (rank - counts[word]).astype(np.int64)
    rest, place = bits[word], word * 64
    for width in (32, 16, 8, 4, 2, 1):
        below = np.bitwise_count(rest & np.uint64((1 << width) - 1)).astype(np.int64)
        later = left >= below
        left -= np.where(later, below, 0)
        rest = np.where(later, rest >> np.uint64(width), rest)
        place = place + np.where(later, width, 0)
    return place


class EliasFano:
    """A rising sequence of whole numbers from 0 to 2**64 - 1."""

    def __init__(self, values: np.ndarray):
        values = values.astype(np.uint64)
        self.size = len(values)
        top = int(values[-1]) + 1 if self.size else 1
        self.shift = np.uint64(max(0, (top // max(1, self.size)).bit_length() - 1))
        kind = next(k for k in (np.uint8, np.uint16, np.uint32, np.uint64) if int(self.shift) <= np.iinfo(k).bits)
        self.low = (values & ((np.uint64(1) << self.shift) - np.uint64(1))).astype(kind)
        high = (values >> self.shift).astype(np.int64)
        buckets = int(high[-1]) + 1 if self.size else 1
        flags = np.zeros(-(-(self.size + buckets) // 64) * 64, np.uint8)
        flags[high + np.arange(self.size)] = 1
        self.bits = np.packbits(flags, bitorder="little").view(np.uint64)
        self.buckets = buckets
        self.ones = np.concatenate(([0], np.cumsum(np.bitwise_count(self.bits), dtype=np.int64)))[:-1]
        self.zeros = np.arange(len(self.bits)) * 64 - self.ones

    def get(self, index: np.ndarray) -> np.ndarray:
        """The values at some positions."""
        high = _select(self.bits, self.ones, index) - index
        return (high.astype(np.uint64) << self.shift) | self.low[index].astype(np.uint64)

    def successor(self, values: np.ndarray) -> np.ndarray:
        """Position of the first value that is not below each given one."""
        if not self.size:
            return np.zeros(len(values), np.int64)
        high = np.minimum(values >> self.shift, np.uint64(self.buckets)).astype(np.int64)
        rest = values & ((np.uint64(1) << self.shift) - np.uint64(1))
        start, end = self._before(high), self._before(np.minimum(high + 1, self.buckets))
        return search(self.low, rest, start, end)

    def _before(self, bucket: np.ndarray) -> np.ndarray:
        """How many values have a smaller high part."""
        end = _select(~self.bits, self.zeros, np.maximum(bucket - 1, 0)) + 1 - bucket
        return np.where(bucket > 0, end, 0)


def search(items: np.ndarray, values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Successor search inside ranges: the first position from ``start`` to
    ``end`` whose item is not below the value, or ``end``."""
    start, end = start.copy(), end.copy()
    open_ = np.flatnonzero(start < end)
    while len(open_):
        middle = (start[open_] + end[open_]) >> 1
        less = items[middle] < values[open_]
        start[open_[less]] = middle[less] + 1
        end[open_[~less]] = middle[~less]
        open_ = open_[start[open_] < end[open_]]
    return start
