"""One level of an n-gram trie in a memory-mapped file.

A level holds children sorted by parent and word. The parents are kept in Elias-Fano form: for
each parent one bit per child and a zero, so the zeros are monotone pointers to where its
children start. A child is found by searching only among its parent's children.
"""

from __future__ import annotations

import json
import shutil
import tempfile
import uuid
from collections.abc import Mapping

import numpy as np
from pyarrow import fs

_ONE = np.uint64(1)
#: Stands for a level without any n-gram.
EMPTY = ""


def encode(parent: np.ndarray, parents: int) -> dict[str, np.ndarray]:
    """Bits of a sorted list of parents, and how many zeros come before each 64 of them."""
    # Levels are large, so arrays are reused where they can be.
    place = np.arange(len(parent))
    place += parent
    words = np.zeros((parents + len(parent)) // 64 + 1, dtype=np.uint64)
    bit = (place & 63).view(np.uint64)
    place >>= 6
    np.bitwise_or.at(words, place, np.left_shift(_ONE, bit, out=bit))
    zeros = 64 - np.bitwise_count(words).astype(np.int64)
    return {"bits": words, "zeros": np.append(0, np.cumsum(zeros)[:-1])}


def _select(word: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Position of the set bit number ``rank``, from 0, in each 64-bit word."""
    place = np.zeros(len(word), dtype=np.uint64)
    for half in (32, 16, 8, 4, 2, 1):
        lower = np.bitwise_count((word >> place) & np.uint64((1 << half) - 1)).astype(np.int64)
        up = rank >= lower
        rank = rank - np.where(up, lower, 0)
        place += np.where(up, np.uint64(half), np.uint64(0))
    return place.astype(np.int64)


class Level:
    """A written level; ``parts`` are its arrays, mapped and not loaded."""

    def __init__(self, parts: Mapping[str, np.ndarray]):
        self.parts = parts

    def starts(self, parent: np.ndarray) -> np.ndarray:
        """Where the children of each parent start; for the number of parents, where all end."""
        zero = np.maximum(parent - 1, 0)
        at = np.searchsorted(self.parts["zeros"], zero, side="right") - 1
        inside = _select(~self.parts["bits"][at], zero - self.parts["zeros"][at])
        return np.where(parent > 0, at * 64 + inside - zero, 0)

    def children(self, parent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the children of each parent start and end."""
        start = self.starts(parent)
        place = start + parent
        inside = place & 63
        ones = self.parts["bits"][place >> 6] >> inside.astype(np.uint64)
        # A parent has as many children as there are ones before the next zero.
        count = np.bitwise_count(ones & (~ones - _ONE)).astype(np.int64)
        end = start + count
        if len(further := np.flatnonzero(inside + count == 64)):
            end[further] = self.starts(parent[further] + 1)
        return start, end

    def find(self, parent: np.ndarray, word: np.ndarray) -> np.ndarray:
        """The index of each ``word`` among the children of ``parent``; -1 if it is none."""
        words = self.parts["word"]
        if not len(words):
            return np.full(len(parent), -1)
        # Each child is looked up once, in the order in which they are stored, and each parent's range too.
        asked, place = np.unique(parent.astype(np.uint64) << np.uint64(32) | word, return_inverse=True)
        parent, word = (asked >> np.uint64(32)).view(np.int64), asked.astype(np.uint32)
        new = np.append(True, parent[1:] != parent[:-1])[: len(parent)]
        at, end = (x[np.cumsum(new) - 1] for x in self.children(parent[new]))
        size = end - at
        exists, left = size > 0, np.flatnonzero(size > 1)
        size = size[left]
        while len(left):
            half, low = size >> 1, at[left]
            at[left] = low + half * (words[low + half - 1] < word[left])
            size -= half
            if not (open_ := size > 1).all():
                left, size = left[open_], size[open_]
        exists &= words[np.minimum(at, len(words) - 1)] == word
        return np.where(exists, at, -1)[place]


def save(folder: str, parts: Mapping[str, np.ndarray]) -> str:
    """Write arrays to a new file in ``folder``; returns what ``load`` needs to map them."""
    store, path = fs.FileSystem.from_uri(folder) if ":" in folder else (fs.LocalFileSystem(), folder)
    store.create_dir(path, recursive=True)
    path, at, found = f"{path}/{uuid.uuid4().hex}", 0, []
    with store.open_output_stream(path) as out:
        for name, values in parts.items():
            found.append((name, values.dtype.str, at, len(values)))
            data = values.tobytes() + bytes(-values.nbytes % 8)
            out.write(data)
            at += len(data)
    return json.dumps({"folder": folder, "file": path.rsplit("/", 1)[1], "parts": found})


def load(saved: str) -> Level:
    """Map a written level. From a store that is no file system, it is first copied to a file without a name."""
    if saved == EMPTY:
        return Level({name: np.zeros(0, np.uint64) for name in ("bits", "zeros", "word", "n", "share", "left")})
    place = json.loads(saved)
    store, path = fs.FileSystem.from_uri(place["folder"]) if ":" in place["folder"] else (fs.LocalFileSystem(), place["folder"])
    path = f"{path}/{place['file']}"
    if isinstance(store, fs.LocalFileSystem):
        data = np.memmap(path, np.uint8, "r")
    else:
        with tempfile.TemporaryFile() as copy, store.open_input_stream(path) as source:
            shutil.copyfileobj(source, copy)
            copy.flush()
            data = np.memmap(copy, np.uint8, "r")
    data = data.view(np.ndarray)
    return Level({name: data[at : at + size * np.dtype(kind).itemsize].view(kind) for name, kind, at, size in place["parts"]})
