"""MinHash signatures of documents' word shingles, and the bands that bring similar ones together."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, functions as F

from .hashing import mix, slices, windows


@dataclass(frozen=True)
class Settings:
    """Documents are similar from ``percent`` % of common shingles on.

    With 32 bands of 4 minima, a pair at 75 % shares no band with probability 0.000005. A pair
    is compared in full if its signatures agree in ``least_agree`` minima or more; a pair at
    75 % agrees in fewer with probability below 0.00001.
    """

    shingle: int = 5
    percent: int = 75
    bands: int = 32
    rows: int = 4
    least_agree: int = 74


def shingle_sets(hashes: np.ndarray, rows: np.ndarray, size: int):
    """The sorted distinct shingles of each row; a row with fewer words is one shingle, one without words none."""
    runs = windows(hashes, size)
    for start, end in zip(rows[:-1], rows[1:]):
        if end - start >= size:
            yield np.unique(runs[start : end - size + 1])
        else:
            yield windows(hashes[start:end], int(end - start)) + np.uint64(end - start) if end > start else runs[:0]


def set_name(shingles: np.ndarray) -> bytes:
    """16 bytes that are equal for equal sets, and for others only by a chance of about 2**-128."""
    return np.array([mix(shingles).sum(), mix(~shingles).sum()], dtype=np.uint64).tobytes()


def multipliers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """The factors and addends of ``count`` universal hash functions on 64-bit values."""
    draw = np.random.default_rng(5).integers(0, 1 << 64, (2, count), dtype=np.uint64)
    return draw[0] | np.uint64(1), draw[1]


def minima(shingles: np.ndarray, factor: np.ndarray, addend: np.ndarray) -> np.ndarray:
    """The least value of each hash function over a set, as its upper 32 bits."""
    least = np.full(len(factor), np.iinfo(np.uint64).max)
    for start in range(0, len(shingles), 1024):
        part = shingles[start : start + 1024, None] * factor
        part += addend
        np.minimum(least, part.min(axis=0), out=least)
    return (least >> np.uint64(32)).astype(np.uint32)


def signatures(text: Column, s: Settings) -> Column:
    """A struct for each text: ``n`` distinct shingles, ``set_id`` (equal for equal sets), ``minima``, ``bands``.

    A text without words has ``n`` 0 and no bands, so it meets no other.
    """
    @F.arrow_udf("n bigint, set_id binary, minima binary, bands array<bigint>")
    def sign(column: pa.Array) -> pa.Array:
        factor, addend = multipliers(s.bands * s.rows)
        n, ids, found, bands = [], [], [], []
        salt = mix(np.arange(1, s.bands + 1, dtype=np.uint64))
        for _, hashes, rows in slices(column, lower=True):
            for shingles in shingle_sets(hashes, rows, s.shingle):
                n.append(len(shingles))
                ids.append(set_name(shingles))
                if not len(shingles):
                    found.append(b"")
                    bands.append([])
                    continue
                least = minima(shingles, factor, addend)
                found.append(least.tobytes())
                key = salt
                for part in least.reshape(s.bands, s.rows).T:
                    key = mix(key + part)
                bands.append(key.view(np.int64))
        return pa.StructArray.from_arrays(
            [pa.array(n, pa.int64()), pa.array(ids, pa.binary()), pa.array(found, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
            ["n", "set_id", "minima", "bands"])

    return sign(text)
