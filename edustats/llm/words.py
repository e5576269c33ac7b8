"""Vectorised word splitting and hashing over Arrow text columns.

Words are maximal runs of bytes other than space and the control characters
09 to 0D, with A-Z lowered. A word is represented by a 64-bit hash, computed
for all words of a batch at once with numpy: a polynomial over random byte
values, taken as the difference of two prefix sums.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WINDOW = 1 << 18  # bytes hashed at a time; bounds the temporary arrays

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    values[65:91] = values[97:123]
    return values


_VALUES = _byte_values()
_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, for at least ``size`` bytes."""
    size = max(WINDOW, 1 << (size - 1).bit_length()) + 1
    if size not in _POWERS:
        both = []
        for base in (_BASE, _INVERSE):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            both.append(np.multiply.accumulate(steps))
        if size > WINDOW + 1:  # an unusually long word: not worth keeping
            return both[0], both[1]
        _POWERS[size] = (both[0], both[1])
    return _POWERS[size]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and the offset of each text; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[bounds[0]:bounds[-1]], bounds - bounds[0]


def word_bounds(raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every word; words never cross texts."""
    if not len(raw):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    inside = ~_SPACE[raw]
    first = np.zeros(len(raw) + 1, bool)
    first[bounds] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | first[1:-1]
    ends = inside
    ends[:-1] &= ~inside[1:] | first[1:-1]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and where each text's words begin (one more entry
    than texts). Null and blank texts have no words."""
    raw, bounds = text_bytes(texts)
    starts, ends = word_bounds(raw, bounds)
    hashes = np.empty(len(starts), np.uint64)
    done = 0
    while done < len(starts):
        low = starts[done]
        upto = max(done + 1, int(np.searchsorted(ends, low + WINDOW, "right")))
        size = int(ends[upto - 1] - low)
        powers, inverse = _powers(size)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(_VALUES[raw[low:low + size]] * powers[:size], out=sums[1:])
        begin, end = starts[done:upto] - low, ends[done:upto] - low
        hashes[done:upto] = mix((sums[end] - sums[begin]) * inverse[begin])
        done = upto
    return hashes, np.searchsorted(starts, bounds)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words, in order (none if there are fewer)."""
    count = len(words) - size + 1
    if count <= 0 or not size:
        return np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + words[k:k + count]
    return mix(total)


def pieces(texts: pa.Array, size: int = 1 << 23) -> Iterator[tuple[int, pa.Array]]:
    """Cut a text column into runs of about ``size`` bytes, whole texts each,
    with the position of each run's first text."""
    ends = text_bytes(texts)[1][1:]
    begin = 0
    while begin < len(texts):
        before = ends[begin - 1] if begin else 0
        upto = max(begin + 1, int(np.searchsorted(ends, before + size, "right")))
        yield begin, texts.slice(begin, upto - begin)
        begin = upto
