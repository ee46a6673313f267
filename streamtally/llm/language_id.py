"""Language identification with error-correcting output codes.

Each language has a codeword of -1 and +1. One linear classifier per bit, on byte n-gram
frequencies, predicts that bit; a text gets the language whose codeword has the least loss
against the predictions, where bits that were hard to learn weigh less. A mistaken bit is
outvoted by the others, and two codewords with nearly equal loss mark the text as ambiguous.
"""

from __future__ import annotations

import io
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from .corpus import examples, fitted
from .grams import frequencies, texts

UNKNOWN = "und"


@dataclass(frozen=True)
class Settings:
    """``per_language`` bounds the training texts; ``margin`` is the least gap of an unambiguous score."""

    per_language: int = 400
    size: int = 3
    bits: int = 12
    ridge: float = 0.1
    sharpness: float = 4.0
    margin: float = 0.1


def codewords(languages: int) -> np.ndarray:
    """One row of -1 and +1 per language.

    Up to six languages get every way to split them in two; more get seeded random splits,
    about ten for each doubling of the number of languages.
    """
    if languages <= 6:
        splits = np.arange(1, 1 << max(languages - 1, 0))
        return np.where(splits[None, :] >> np.arange(languages)[:, None] & 1, 1.0, -1.0)
    length = int(10 * np.ceil(np.log2(languages)))
    code = np.where(np.random.default_rng(7).random((languages, length)) < 0.5, 1.0, -1.0)
    return code[:, np.abs(code.sum(axis=0)) < languages]


def vector(row: np.ndarray, s: Settings) -> np.ndarray:
    found = np.sqrt(frequencies(row, s.size, s.bits))
    return found / max(float(np.linalg.norm(found)), 1e-9)


def _fit(rows: pa.Table, s: Settings) -> bytes:
    label = np.array(rows["label"].to_pylist())
    languages, own = np.unique(label, return_inverse=True)
    x = np.stack([vector(t, s) for t in texts(rows["text"].combine_chunks())])
    code = codewords(len(languages))
    y = code[own]
    # Ridge regression in its dual form: as many unknowns as there are training texts.
    inner = x @ x.T + 1.0
    share = 1.0 / np.bincount(own)[own]
    dual = np.linalg.solve(inner + np.diag(s.ridge * share.mean() / share), y)
    weights, bias = x.T @ dual, dual.sum(axis=0)
    right = (np.sign(x @ weights + bias) == y).mean(axis=0)
    trust = np.maximum(right - 0.5, 0.01)
    out = io.BytesIO()
    np.savez(out, languages=languages, weights=weights.astype(np.float32), bias=bias, trust=trust / max(trust.sum(), 1e-9), code=code)
    return out.getvalue()


def train(documents: DataFrame, labels: DataFrame, settings: Settings = Settings()) -> bytes:
    """Learn the languages in ``labels`` (``doc_id``, ``label``) from the texts of ``documents``."""
    return fitted(examples(documents, labels, settings.per_language), lambda rows: _fit(rows, settings))


def has_letter(text: Column) -> Column:
    """Whether a text has any letter; false for null."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def identify(text: Column, model: bytes, settings: Settings = Settings()) -> Column:
    """A struct of ``lang`` (string), ``score`` (0 to 1) and ``ambiguous`` (boolean) for each text.

    Null texts, texts without any letter, and all texts under a model that learned no
    language, are ``und`` with score 0 and ambiguous.
    """
    kind = "lang string, score double, ambiguous boolean"
    nothing = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.lit(True).alias("ambiguous"))
    if not model:
        return nothing

    @F.arrow_udf(kind)
    def decode(column: pa.Array) -> pa.Array:
        m = np.load(io.BytesIO(model))
        languages, weights, bias, trust, code = (m[k] for k in ("languages", "weights", "bias", "trust", "code"))
        margins = np.array([vector(t, settings) @ weights + bias for t in texts(column)]).reshape(len(column), -1)
        loss = np.stack([np.exp(-margins * word) @ trust for word in code], axis=1)
        chance = np.exp(-settings.sharpness * (loss - loss.min(axis=1, keepdims=True)))
        chance /= chance.sum(axis=1, keepdims=True)
        ranked = np.sort(chance, axis=1)
        gap = ranked[:, -1] - (ranked[:, -2] if len(languages) > 1 else 0)
        return pa.StructArray.from_arrays(
            [pa.array(languages[chance.argmax(axis=1)].tolist(), pa.string()), pa.array(ranked[:, -1].astype(float)),
             pa.array(gap < settings.margin)], ["lang", "score", "ambiguous"])

    return F.when(has_letter(text), decode(text)).otherwise(nothing)
