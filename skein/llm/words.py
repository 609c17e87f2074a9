"""Words and word windows of whole Arrow columns as 64-bit hashes.

A word is a maximal run of bytes other than space, tab, newline, vertical tab,
form feed and carriage return.  Everything here works on one bounded slice of
a column at a time with numpy, so that the many arrays per byte of text stay
small, unless a single document is longer than a slice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18

_WHITE = np.zeros(256, dtype=bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_WINDOW_BASE = np.uint64(0xC2B2AE3D27D4EB4F)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_LOWER_VALUES = _BYTE_VALUES[_LOWER]
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection, so distinct values stay distinct)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse, modulo 2**64."""
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, _BASE_INVERSE)):
            p = np.full(max(n, SLICE_BYTES), base, dtype=np.uint64)
            p[0] = 1
            _powers[k] = np.multiply.accumulate(p)
    return _powers[0][:n], _powers[1][:n]


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into slices of about ``limit`` bytes.

    Yields (first row, bytes, offsets of the rows in these bytes); a null text
    is empty.  A text longer than the limit forms a slice by itself."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def text_parts(column: pa.Array, breaks: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Like text_slices, but a text longer than the limit comes in several
    parts, each cut before a byte that ``breaks`` (256 flags) marks."""
    for row, data, offsets in text_slices(column, limit):
        start = 0
        while len(offsets) == 2 and len(data) - start > 2 * limit:
            end = start + limit
            while end < len(data) and not (ahead := breaks[data[end : end + limit]]).any():
                end += limit
            end = end + int(ahead.argmax()) if end < len(data) else len(data)
            yield row, data[start:end], np.array([0, end - start])
            start = end
        if start < len(data) or not start:
            yield row, data[start:], offsets - np.minimum(offsets, start)


def word_spans(
    data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray = _WHITE
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the index of each row's first word
    (one more entry than rows, so row r owns words first[r]:first[r+1]).
    Words end at the bytes that ``breaks`` marks, by default white space."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(offsets), np.int64)
    inside = ~breaks[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    before = np.concatenate(([False], inside))
    after = np.concatenate((inside, [False]))
    starts = np.flatnonzero(after & (edge | ~before))
    ends = np.flatnonzero(before & (edge | ~after))
    return starts, ends, np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """Hash of the bytes of every span; ``lower`` treats A-Z as a-z."""
    up, down = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_LOWER_VALUES if lower else _BYTE_VALUES)[data] * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words, by position; windows
    that cross a row's end are the caller's to leave out."""
    n = max(0, len(words) - size + 1)
    total, factor = np.zeros(n, np.uint64), np.uint64(1)
    for k in range(size):
        total += words[k : k + n] * factor
        factor = np.uint64(int(factor) * int(_WINDOW_BASE) % (1 << 64))
    return mix(total)


def shingle_sets(column: pa.Array, size: int = 5) -> Iterator[np.ndarray]:
    """For every row, the sorted distinct hashes of its lower-cased
    ``size``-word windows; with fewer words, the hash of the whole sequence;
    without words, an empty array."""
    for _, data, offsets in text_slices(column):
        starts, ends, first = word_spans(data, offsets)
        words = span_hashes(data, starts, ends, lower=True)
        windows = window_hashes(words, size)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            if b - a >= size:
                yield np.unique(windows[a : b - size + 1])
            elif b > a:
                yield window_hashes(words[a:b], b - a)
            else:
                yield np.zeros(0, np.uint64)
