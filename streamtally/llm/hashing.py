"""Words and word windows of Arrow text columns as 64-bit hashes, whole batches at a time.

A word is a run of characters other than ASCII white space. Words are hashed from their UTF-8
bytes with array operations, so no Python object exists per word. Equal words have equal
hashes in every task and every run; different words collide with probability near 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


class _Tables(dict):
    """Tables that each process builds when it needs them; they do not travel with code."""

    def __reduce__(self):
        return _Tables, ()


_powers = _Tables()


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_table(base: int, name: str, size: int) -> np.ndarray:
    if name not in _powers or len(_powers[name]) < size:
        steps = np.full(max(size, SLICE_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        _powers[name] = np.cumprod(steps)
    return _powers[name]


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets (one more than rows) of a text column; null counts as empty."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8), offsets


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word in ``data``, and the first word's index of each row."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    np.logical_not(_SPACE[data], out=inside[1:-1])
    starts = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    bounds = offsets[(offsets > 0) & (offsets < len(data))]
    starts[bounds] = inside[1:-1][bounds]
    ends[bounds - 1] = inside[1:-1][bounds - 1]
    first = np.flatnonzero(starts)
    return first, np.flatnonzero(ends) + 1, np.searchsorted(first, offsets)


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the bytes of each span of ``data``."""
    powers = _power_table(int(_BASE), "up", len(data) + 1)
    inverse = _power_table(pow(int(_BASE), -1, 1 << 64), "down", len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[: len(data)], out=sums[1:])
    return mix((sums[end] - sums[start]) * inverse[start])


def hashed_words(data: np.ndarray, offsets: np.ndarray, lower: bool) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word, and the first word's index of each row, for one slice of rows."""
    start, end, rows = word_spans(data, offsets)
    if not len(start):
        return np.zeros(0, np.uint64), rows
    return span_hashes(_LOWER[data] if lower else data, start, end), rows


def row_slices(offsets: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """First and last row (exclusive) of slices of at most ``size`` bytes; a longer text is one by itself."""
    row = 0
    while row < len(offsets) - 1:
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1)
        yield row, last
        row = last


def slices(column: pa.Array, lower: bool) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Go through a text column in slices of whole rows.

    Gives the slice's first row, the hashes of its words, and the first word's index of each
    row, with the number of words at the end.
    """
    data, offsets = text_buffers(column)
    for row, last in row_slices(offsets):
        cut = offsets[row : last + 1]
        yield row, *hashed_words(data[cut[0] : cut[-1]], cut - cut[0], lower)


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` neighbouring words; runs may cross rows of the slice."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(count, dtype=np.uint64)
    for k in range(size):
        out = out * _BASE + hashes[k : k + count]
    return mix(out)
