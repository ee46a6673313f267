"""An n-gram language model in an Elias-Fano trie, trained and applied as Spark jobs.

The probability of a word is its discounted share after the longest context, plus what the
discount leaves over times its probability after the context without its first word, and so on
down to single words. Each level of the trie is cut into segments: that of
single words by their hash, each further one by ranges of parents after which about equally many
tokens come, so that the n-grams of a very common word are spread over many. A segment is built in one
task, written to the shared folder and mapped into memory wherever texts are scored.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from . import trie
from .corpus import Workspace, freed_shuffles, small_batches
from .hashing import mix, slices

END = mix(np.array([1], dtype=np.uint64))[0]
TYPES_PER_SEGMENT = 250_000
TOKENS_PER_SEGMENT = 4_000_000
TOKENS_PER_PART = 1_000_000
TOKENS_HELD = 4_000_000
GRAMS_PER_ROW = 32_768
ROWS_PER_BATCH = 32
BLOCKS = "place bigint, grams binary, n binary"


@dataclass(frozen=True)
class Settings:
    """Highest ``order`` of n-grams, the ``discount`` on their counts, and the least count of those of two words or more.

    By default every n-gram is kept; a higher ``least_count`` makes the model smaller and scores rare wording lower.
    """

    order: int = 3
    discount: float = 0.75
    least_count: int = 1


@dataclass(frozen=True)
class Division:
    """Ranges of parents whose children share a segment.

    ``starts`` has the first parent of each range and, last, the number of all parents;
    ``tokens`` is how many tokens come after the parents of each range.
    """

    starts: np.ndarray
    tokens: np.ndarray

    def place(self, parent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The segment of each parent's children, and the parent's place in its range; negative if it is."""
        segment = np.searchsorted(self.starts, parent, side="right") - 1
        return segment, parent - self.starts[segment]


@dataclass(frozen=True)
class Order:
    """All n-grams of one length: their written segments, and the number of each segment's first n-gram.

    N-grams are numbered through all segments; these numbers are the parents of the next order.
    """

    saved: tuple[str, ...]
    first: np.ndarray
    division: Division


@dataclass(frozen=True)
class Model:
    """``division`` tells where the n-grams belong that are one word longer than those in ``levels``."""

    levels: tuple[Order, ...]
    division: Division
    segments: int
    buckets: int
    tokens: int
    types: int

    def open(self) -> list[list[trie.Level]]:
        return [[trie.load(saved) for saved in level.saved] for level in self.levels]

    def root(self, words: np.ndarray) -> np.ndarray:
        """The bucket of each word, which is its parent in the first level."""
        return (((words >> np.uint64(32)) * np.uint64(self.segments * self.buckets)) >> np.uint64(32)).astype(np.int64)

    def walk(self, levels: list[list[trie.Level]], tokens: np.ndarray,
             texts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """For each order, what is known of the n-gram that ends at each token.

        That is its segment, the places of its parent and of itself in there, and its number;
        places and numbers are negative where there is none. ``texts`` tells which text a token
        belongs to; no n-gram crosses texts.
        """
        number = self.root(tokens)
        for order, level in enumerate(self.levels):
            if order:
                # The n-gram without its last word ends one token earlier.
                number = np.append(-1, number[:-1])
                number[1:][texts[1:] != texts[:-1]] = -1
            segment, parent = level.division.place(number)
            index = np.full(len(tokens), -1)
            for k, own in _grouped(segment, np.flatnonzero(parent >= 0)):
                index[own] = levels[order][k].find(parent[own], tokens[own].astype(np.uint32))
            number = np.where(index >= 0, level.first[segment] + index, -1)
            yield segment, parent, index, number


def _grouped(place: np.ndarray, asked: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each value that ``place`` has at the ``asked`` positions, with its positions."""
    place = place[asked]
    size = np.bincount(place)
    # Small types are sorted in linear time.
    asked = asked[np.argsort(place.astype(np.min_scalar_type(len(size))), kind="stable")]
    ends = np.cumsum(size)
    for k in np.flatnonzero(size):
        yield int(k), asked[ends[k] - size[k] : ends[k]]


def _tokens(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, tokens and their texts for each slice of a column; every text ends with ``END``."""
    for first, hashes, rows in slices(column, lower=True):
        texts = np.repeat(np.arange(len(rows) - 1), np.diff(rows) + 1)
        tokens = np.insert(hashes, rows[1:], END)
        yield first, tokens, texts


def _gathered(parts: list[list[trie.Level]], name: str, segment: np.ndarray, index: np.ndarray) -> np.ndarray:
    """The value of ``name`` for each n-gram found; 0 for the others, and where nothing is stored."""
    out = np.zeros(len(index), dtype=np.float64)
    for k, own in _grouped(segment, np.flatnonzero(index >= 0)):
        if len(values := parts[k].parts[name]):
            out[own] = values[index[own]]
    return out


def _narrow(numbers: np.ndarray) -> np.ndarray:
    """Positive numbers in the smallest type that holds them all."""
    return numbers.astype(np.min_scalar_type(int(numbers.max(initial=0))), copy=False)


def _planes(numbers: np.ndarray) -> bytes:
    """All lowest bytes of some numbers, then all second ones, and so on.

    Bytes of sorted or small numbers repeat in this order, so that shuffles can compress them.
    """
    return numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()


def _numbers(planes: pa.Scalar, count: int) -> np.ndarray:
    """The ``count`` numbers in ``_planes``."""
    data = np.frombuffer(planes.as_buffer(), np.uint8).reshape(-1, count)
    return data.T.copy().view(f"u{len(data)}").ravel()


def _blocks(counted: Iterable[tuple[int, np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """Rows with the n-grams of each place and how often each occurs.

    A place has as many rows as it needs: Spark handles many small rows in far less memory than a few large ones.
    """
    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([x[0] for x in rows], pa.int64()), *[pa.array([x[k] for x in rows], pa.binary()) for k in (1, 2)]],
                                          ["place", "grams", "n"])

    rows = []
    for place, grams, n in counted:
        for at in range(0, len(grams), GRAMS_PER_ROW):
            rows.append((place, _planes(grams[at : at + GRAMS_PER_ROW]), _planes(_narrow(n[at : at + GRAMS_PER_ROW]))))
            if len(rows) == ROWS_PER_BATCH:
                yield batch()
                rows.clear()
    if rows:
        yield batch()


def _summed(grams: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each n-gram once, in order, with the sum of its counts."""
    order = np.argsort(grams)
    grams = grams[order]
    n = n[order]
    del order
    new = np.append(True, grams[1:] != grams[:-1])[: len(grams)]
    return (grams, n) if new.all() else (grams[new], np.add.reduceat(n, np.flatnonzero(new), dtype=np.int64))


def _whole(pieces: list[np.ndarray]) -> np.ndarray:
    """All pieces as one array; the list is emptied to save memory."""
    whole = np.concatenate(pieces)
    pieces.clear()
    return whole


def _joined(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams and counts in all rows of a place."""
    grams, n = [], []
    for batch in batches:
        for own, counts in zip(batch["grams"], batch["n"]):
            grams.append(_numbers(own, len(own.as_buffer()) // 8))
            n.append(_numbers(counts, len(grams[-1])))
    return _summed(_whole(grams), _whole(n))


def _eighths(x: np.ndarray) -> np.ndarray:
    """Numbers up to 1 in 8 bits, as eighths of an octave below 1; ``x`` is overwritten to save memory."""
    np.log2(np.maximum(x, 1e-12, out=x), out=x)
    x *= -8
    return np.clip(np.rint(x, out=x), 0, 255, out=x).astype(np.uint8)


def _words(documents: DataFrame) -> DataFrame:
    """``word, n``: how often each word occurs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = [tokens for _, tokens, _ in _tokens(batch["text"])]
            word, n = np.unique(np.concatenate(tokens) if tokens else np.zeros(0, np.uint64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)], ["word", "n"])

    return documents.select("text").mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _first_level(words: DataFrame, model: Model) -> DataFrame:
    """Blocks of single words by segment."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word = batch["word"].to_numpy().view(np.uint64)
            segment, parent = model.division.place(model.root(word))
            grams, n = _gram(parent, word), batch["n"].to_numpy()
            yield from _blocks((k, *_summed(grams[own], n[own])) for k, own in _grouped(segment, np.arange(len(segment))))

    return words.mapInArrow(pack, BLOCKS)


def _gram(parent: np.ndarray, word: np.ndarray) -> np.ndarray:
    """An n-gram within its segment: the place of its parent, and 32 bits of its last word."""
    return parent.astype(np.uint64) << np.uint64(32) | word & np.uint64(0xFFFFFFFF)


def _next_level(documents: DataFrame, model: Model, least_count: int) -> DataFrame:
    """Blocks by segment of the n-grams that are one word longer than those in ``model``.

    An n-gram can only occur as often as ``least_count`` if its two shorter parts do, so others
    are not counted. The n-grams of a segment with many tokens are counted in several tasks, by
    their last word, so that those of a very common parent do not meet in one.
    """
    parts = np.maximum(1, -(-model.division.tokens // TOKENS_PER_PART))
    first = np.append(0, np.cumsum(parts))

    def counted(held: dict[int, list[np.ndarray]]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        while held:
            place, grams = held.popitem()
            yield place, *np.unique(_whole(grams), return_counts=True)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels, held, size = model.open(), defaultdict(list), 0
        for batch in batches:
            for _, tokens, texts in _tokens(batch["text"]):
                *_, (*_, number) = model.walk(levels, tokens, texts)
                start = np.flatnonzero((texts[1:] == texts[:-1]) & (number[:-1] >= 0) & (number[1:] >= 0))
                word, (segment, parent) = tokens[start + 1], model.division.place(number[start])
                part = ((word & np.uint64(0xFFFFFFFF)) * parts[segment].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
                grams = _gram(parent, word)
                for place, own in _grouped(first[segment] + part, np.arange(len(grams))):
                    held[place].append(grams[own])
                size += len(grams)
                if size >= TOKENS_HELD:
                    yield from _blocks(counted(held))
                    size = 0
        yield from _blocks(counted(held))

    def frequent(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, n = _joined(batches)
        kept = n >= least_count
        segment = int(np.searchsorted(first, key[0].as_py(), side="right")) - 1
        yield from _blocks([(segment, grams[kept], n[kept])])

    return documents.select("text").mapInArrow(count, BLOCKS).groupBy("place").applyInArrow(frequent, BLOCKS)


def _ranges(n: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Cut n-grams that occur ``n`` times into ranges of about ``most`` tokens: where each starts, and its tokens."""
    total, before = int(n.sum()), np.cumsum(n, dtype=np.int64)
    before -= n
    ranges = max(1, round(total / most))
    # A range is left out where one n-gram occurs often enough for several.
    starts = np.unique(np.searchsorted(before, -(-total * np.arange(ranges) // ranges)))
    starts = starts[starts < len(n)]
    return starts, np.add.reduceat(n, starts, dtype=np.int64)


def _with_level(model: Model, blocks: DataFrame, folder: str, s: Settings) -> Model:
    """``model`` with its next level, written from the n-grams of each segment."""
    order, division, most = len(model.levels) + 1, model.division, TOKENS_PER_SEGMENT

    def build(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, (grams, n) = key[0].as_py(), _joined(batches)
        parent, word = (grams >> np.uint64(32)).view(np.int64), grams.astype(np.uint32)
        del grams
        start, end = division.starts[own : own + 2]
        parts = trie.encode(parent, end - start) | {"word": word, "n": _narrow(n)}
        if order > 1:
            # A range of parents lies within one segment of the level above.
            above = model.levels[-1]
            k = np.searchsorted(above.first, start, side="right") - 1
            occurs = trie.load(above.saved[k]).parts["n"][start - above.first[k] : end - above.first[k]]
            share = n - s.discount
            share /= occurs[parent]
            left = 1 - np.bincount(parent, weights=share, minlength=end - start)
            parts |= {"share": _eighths(share), "left": _eighths(left)}
        if order == s.order > 1:
            del parts["n"]
        starts, tokens = _ranges(n, most)
        yield pa.RecordBatch.from_pydict({"segment": [own], "saved": [trie.save(folder, parts)], "size": [len(n)], "starts": [starts], "tokens": [tokens]})

    built = blocks.groupBy("place").applyInArrow(build, "segment bigint, saved string, size bigint, starts array<bigint>, tokens array<bigint>")
    found = {r.segment: r for r in built.collect()}
    segments = range(len(division.starts) - 1)
    first = np.append(0, np.cumsum([found[k].size if k in found else 0 for k in segments], dtype=np.int64))
    level = Order(tuple(found[k].saved if k in found else trie.EMPTY for k in segments), first, division)
    following = Division(np.array([first[k] + x for k in sorted(found) for x in found[k].starts] + [first[-1]], dtype=np.int64),
                         np.array([n for k in sorted(found) for n in found[k].tokens], dtype=np.int64))
    return replace(model, levels=(*model.levels, level), division=following)


def train(documents: DataFrame, settings: Settings = Settings()) -> Model:
    """Count the n-grams of all texts and write the trie; null counts as an empty text."""
    space = Workspace(documents.sparkSession, "language-model")
    with freed_shuffles(documents.sparkSession), small_batches(documents.sparkSession):
        single = space.write(_words(documents), "words")
        types, tokens = single.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
        segments = max(1, -(-types // TYPES_PER_SEGMENT))
        buckets = max(1, types // segments)
        model = Model((), Division(np.arange(segments + 1) * buckets, np.zeros(segments, np.int64)), segments, buckets, tokens, types)
        for order in range(1, settings.order + 1):
            blocks = _first_level(single, model) if order == 1 else _next_level(documents, model, settings.least_count)
            model = _with_level(model, blocks, f"{space.path}/trie", settings)
            if order == 1:
                space.remove("words")
    return model


def scored(text: Column, model: Model) -> Column:
    """A struct for each text: ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    Both scores are log10 probabilities of the text with its end; ``base_score`` is that of its
    single words. Null counts as an empty text, whose only token is its end.
    """
    @F.arrow_udf("n_tokens bigint, n_known bigint, base_score double, score double")
    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        levels = model.open()
        for column in columns:
            found = [np.zeros((4, 0))]
            for _, tokens, texts in _tokens(column):
                for order, (segment, parent, index, _) in enumerate(model.walk(levels, tokens, texts)):
                    if not order:
                        n = _gathered(levels[0], "n", segment, index)
                        chance = base = (n + 0.5) / (model.tokens + 0.5 * (model.types + 1))
                    else:
                        share = np.where(index >= 0, np.exp2(-_gathered(levels[order], "share", segment, index) / 8), 0)
                        chance = share + np.exp2(-_gathered(levels[order], "left", segment, parent) / 8) * chance
                rows = int(texts[-1]) + 1
                found.append(np.stack([np.bincount(texts, w, rows) for w in (np.ones(len(texts)), n > 0, np.log10(base), np.log10(chance))]))
            total = np.concatenate(found, axis=1)
            yield pa.StructArray.from_arrays([pa.array(total[0].astype(np.int64)), pa.array(total[1].astype(np.int64)), pa.array(total[2]), pa.array(total[3])],
                                              ["n_tokens", "n_known", "base_score", "score"])

    return score(text)
