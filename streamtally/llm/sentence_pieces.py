"""Encoding and decoding with SentencePiece models, run by the Tokenizers library.

The model file is read as it is: its pieces, scores, normaliser and flags become a Tokenizers
pipeline that gives the same ids. Encoding a column takes whole batches on several threads. If
no piece of the model spans two words, each distinct word of a batch is encoded once.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, functions as F
from tokenizers import AddedToken, Regex, Tokenizer, decoders, models, normalizers

from .hashing import row_slices, span_hashes, text_buffers

SPACE = "▁"
# Kinds of pieces, and of models, in the model file.
NORMAL, UNKNOWN, CONTROL, OWN, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2
PROBES = ["", " ", "a", " two  spaces ", "Line one\nline two\r\n\ttab", "naïve café — œuvre", "数据 данные δεδομένα", "🙂👩‍👩‍👧",
          "<s> </s> <unk> <0x41>", "x" * 60, "3.14159, 1,000,000!", " no-break　wide", SPACE + "mark" + SPACE]


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Number and value of each field of a protobuf message; fixed-size values as bytes."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        key = varint()
        if key & 7 == 0:
            yield key >> 3, varint()
        else:
            size = {1: 8, 5: 4}.get(key & 7) or varint()
            yield key >> 3, data[at : at + size]
            at += size


def _merges(scores: dict[str, float]) -> list[tuple[str, str]]:
    """Pairs of pieces that form a piece, best piece first and longest left part first."""
    found = []
    for piece, score in scores.items():
        found += [(-score, -k, piece[:k], piece[k:]) for k in range(1, len(piece))
                  if piece[:k] in scores and piece[k:] in scores]
    return [(left, right) for _, _, left, right in sorted(found, key=lambda m: m[:2])]


def tokenizers(model: bytes) -> tuple[Tokenizer, Tokenizer, dict[int, int]]:
    """The pipelines that encode and decode as the given SentencePiece model does.

    Where the first cannot give bytes for unknown characters itself, the third has the id of
    each byte, and under -1 that of the unknown piece.
    """
    pieces, trainer, normalizer = [], {}, {}
    for number, value in _fields(model):
        if number == 1:
            piece = dict(_fields(value))
            pieces.append((piece[1].decode(), struct.unpack("<f", piece.get(2, bytes(4)))[0], piece.get(3, NORMAL)))
        elif number == 2:
            trainer = dict(_fields(value))
        elif number == 3:
            normalizer = dict(_fields(value))
    unknown = next(i for i, (_, _, kind) in enumerate(pieces) if kind == UNKNOWN)
    fallback, prefix = bool(trainer.get(35, 0)), bool(normalizer.get(3, 1))
    usable = {piece: score for piece, score, kind in pieces if kind in (NORMAL, OWN)}
    if trainer.get(3, UNIGRAM) == UNIGRAM:
        # Other pieces never come from a text. Normalised texts have no space, so a name with one matches nothing.
        core = models.Unigram([(p, s) if k in (NORMAL, OWN) else (f" {i}", 0.0) for i, (p, s, k) in enumerate(pieces)], unknown, False)
    elif trainer[3] == BPE:
        core = models.BPE({p: i for i, (p, _, _) in enumerate(pieces)}, _merges(usable), unk_token=pieces[unknown][0],
                          fuse_unk=True, byte_fallback=fallback)
    else:
        raise ValueError("only unigram and BPE models can be read")
    out = Tokenizer(core)
    steps = [normalizers.Precompiled(normalizer[2])] if normalizer.get(2) else []
    if normalizer.get(4, 1):
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    if prefix:
        steps.append(normalizers.Prepend(" "))
    out.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", SPACE)])
    out.add_tokens([AddedToken(p, normalized=False) for p, _, kind in pieces if kind == OWN])
    out.decoder = decoders.Sequence([decoders.Replace(SPACE, " "), decoders.ByteFallback(), decoders.Fuse(),
                                     *([decoders.Strip(" ", 1, 0)] if prefix else [])])
    if trainer.get(3, UNIGRAM) == BPE:
        return out, out, {}
    back = Tokenizer(models.BPE({p: i for i, (p, _, _) in enumerate(pieces)}, []))
    back.decoder = out.decoder
    return out, back, {int(p[3:5], 16): i for i, (p, _, kind) in enumerate(pieces) if kind == BYTE} | {-1: unknown} if fallback else {}


@dataclass(frozen=True)
class Pieces:
    """Pipelines in the Tokenizers library's own form, and how they treat words and unknown characters.

    ``by_word`` says that words can be encoded one by one; ``prefix`` is what goes before a text.
    """

    pipeline: str
    decoder: str
    bytes_: dict[int, int]
    by_word: bool
    prefix: str

    def _ids(self, own: Tokenizer, texts: list[str]) -> list[list[int]]:
        if not self.bytes_:
            return [e.ids for e in own.encode_batch_fast(texts, add_special_tokens=False)]
        unknown = self.bytes_[-1]
        # The token of an unknown piece is the text that it stands for.
        return [e.ids if unknown not in e.ids else
                [i for k, t in zip(e.ids, e.tokens) for i in ([self.bytes_[b] for b in t.encode()] if k == unknown else [k])]
                for e in own.encode_batch(texts, add_special_tokens=False)]

    def open(self) -> tuple[Tokenizer, Tokenizer]:
        """What ``encode`` works with; building it takes longer than encoding a small batch."""
        forth = Tokenizer.from_str(self.pipeline)
        back = forth if self.decoder == self.pipeline else Tokenizer.from_str(self.decoder)
        if self.by_word:
            forth.normalizer = normalizers.Replace(" ", SPACE)
        return forth, back

    def encode(self, column: pa.Array, opened: tuple[Tokenizer, Tokenizer]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of all texts; where each text's ids start, with their number at the end; which texts they decode to."""
        own, back_again = opened
        if not self.by_word:
            texts = [t or "" for t in column.to_pylist()]
            lists = self._ids(own, texts)
            back = back_again.decode_batch(lists, skip_special_tokens=False)
            return *_joined(lists), np.array([t == b for t, b in zip(texts, back)], dtype=bool)
        data, offsets = text_buffers(column)
        # The words met so far by their hashes, in order: where their ids lie in the pool, and whether decoding them fails.
        known, place, size, wrong = (np.zeros(0, t) for t in (np.uint64, np.int64, np.int64, np.int64))
        pool, ids, counts, failures = np.zeros(0, np.int32), [np.zeros(0, np.int32)], [np.zeros(1, np.int64)], [np.zeros(0, np.int64)]
        for row, last in row_slices(offsets):
            cut = offsets[row : last + 1] - offsets[row]
            part = data[offsets[row] : offsets[last]]
            start, first = _word_starts(part, cut)
            end = np.append(start[1:], len(part))[: len(start)]
            distinct, example, word = np.unique(span_hashes(part, start, end) ^ first.astype(np.uint64), return_index=True, return_inverse=True)
            new = ~np.isin(distinct, known, assume_unique=True)
            at, raw = example[new], part.tobytes()
            words = [(self.prefix if f else "") + raw[a:b].decode() for a, b, f in zip(start[at].tolist(), end[at].tolist(), first[at].tolist())]
            lists = self._ids(own, words)
            # The decoder drops the prefix of whatever it is given.
            bad = [w[len(self.prefix):] != b for w, b in zip(words, back_again.decode_batch(lists, skip_special_tokens=False))]
            more, starts = _joined(lists)
            order = np.argsort(known := np.append(known, distinct[new]))
            known, place = known[order], np.append(place, starts[:-1] + len(pool))[order]
            size, wrong = np.append(size, np.diff(starts))[order], np.append(wrong, np.array(bad, np.int64))[order]
            pool = np.append(pool, more)
            # Lay the words' ids out in text order.
            word = np.searchsorted(known, distinct)[word]
            ends = np.append(0, np.cumsum(size[word]))
            ids.append(pool[np.arange(ends[-1]) + np.repeat(place[word] - ends[:-1], size[word])])
            rows = np.searchsorted(start, cut)
            counts.append(np.diff(ends[rows]))
            failures.append(np.diff(np.append(0, np.cumsum(wrong[word]))[rows]))
        return np.concatenate(ids), np.cumsum(np.concatenate(counts)), np.concatenate(failures) == 0


def _joined(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    starts = np.cumsum([0, *map(len, lists)], dtype=np.int64)
    return np.fromiter(chain.from_iterable(lists), np.int32, starts[-1]), starts


def _word_starts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where words start, each with the spaces before it, and whether it is its text's first."""
    space = data == 32
    starts = space.copy()
    starts[1:] &= ~space[:-1]
    rows = offsets[:-1][np.diff(offsets) > 0]
    starts[rows] = True
    first = np.zeros(len(data), dtype=bool)
    first[rows] = True
    found = np.flatnonzero(starts)
    return found, first[found]


def load(path: str) -> Pieces:
    """Read a SentencePiece model file.

    Fails unless a set of awkward texts, and all pieces, get the ids that the SentencePiece
    library gives them.
    """
    import sentencepiece

    with open(path, "rb") as file:
        model = file.read()
    original = sentencepiece.SentencePieceProcessor(model_proto=model)
    names = [original.id_to_piece(i) for i in range(original.get_piece_size())]
    normalizer = next((dict(_fields(value)) for number, value in _fields(model) if number == 3), {})
    by_word = not normalizer.get(2) and not normalizer.get(4, 1) and not any(SPACE in p.lstrip(SPACE) for p in names)
    forth, back, bytes_ = tokenizers(model)
    pipeline = forth.to_str()
    pieces = Pieces(pipeline, pipeline if back is forth else back.to_str(), bytes_, by_word, " " if normalizer.get(3, 1) else "")
    probes = PROBES + [name.replace(SPACE, " ") for name in names]
    ids, starts, _ = pieces.encode(pa.array(probes), pieces.open())
    for k, wanted in enumerate(original.encode(probes, num_threads=1)):
        if (found := ids[starts[k] : starts[k + 1]].tolist()) != wanted:
            raise ValueError(f"{path}: {probes[k]!r} is encoded as {found}, not {wanted}")
    return pieces


def encoded(text: Column, pieces: Pieces, threads: int = 2) -> Column:
    """A struct of ``ids`` (array of int) and ``same``, whether they decode to the text itself.

    A null text has null ``same`` and no ids; an empty one has no ids and decodes to itself.
    Batches are encoded on ``threads`` threads per task.
    """
    @F.arrow_udf("ids array<int>, same boolean")
    def encode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        os.environ["RAYON_NUM_THREADS"] = str(threads)
        opened = pieces.open()
        for column in columns:
            ids, starts, same = pieces.encode(column, opened)
            lists = pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(ids))
            yield pa.StructArray.from_arrays([lists, pa.array(same, mask=column.is_null().to_numpy(zero_copy_only=False))], ["ids", "same"])

    return encode(text)


def decoded(ids: Column, pieces: Pieces) -> Column:
    """The text of each list of ids; null for null."""
    @F.arrow_udf("string")
    def decode(column: pa.Array) -> pa.Array:
        lists = column.to_pylist()
        back = Tokenizer.from_str(pieces.decoder).decode_batch([x or [] for x in lists], skip_special_tokens=False)
        return pa.array([None if x is None else t for x, t in zip(lists, back)], pa.string())

    return decode(ids)
