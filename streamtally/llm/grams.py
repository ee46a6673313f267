"""Hashed byte n-grams of texts, as frequency vectors or as sets of features."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from .hashing import SLICE_BYTES, text_buffers

_MIX = np.uint64(0x9E3779B97F4A7C15)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def grams(data: np.ndarray, size: int, bits: int) -> np.ndarray:
    """The feature, below ``2 ** bits``, of each run of ``size`` (at most 8) bytes."""
    count = len(data) - size + 1
    if count <= 0:
        return np.zeros(0, np.int64)
    value = np.zeros(count, dtype=np.uint64)
    for k in range(size):
        value = (value << np.uint64(8)) | data[k : k + count]
    return ((value + np.uint64(size)) * _MIX >> np.uint64(64 - bits)).astype(np.int64)


def texts(column: pa.Array, lower: bool = True) -> Iterator[np.ndarray]:
    """The UTF-8 bytes of each text, with A-Z in lower case if asked; null counts as empty."""
    data, offsets = text_buffers(column)
    for k in range(len(offsets) - 1):
        row = data[offsets[k] : offsets[k + 1]]
        yield _LOWER[row] if lower else row


def frequencies(row: np.ndarray, size: int, bits: int) -> np.ndarray:
    """How often each feature occurs in one text; long texts are counted piece by piece."""
    total = np.zeros(1 << bits, dtype=np.float32)
    for start in range(0, max(1, len(row) - size + 1), SLICE_BYTES):
        total += np.bincount(grams(row[start : start + SLICE_BYTES + size - 1], size, bits), minlength=1 << bits)
    return total
