"""Toxicity by a linear classifier on character n-grams scaled by naive Bayes log-count ratios.

A text's features are the distinct n-grams of its bytes, in lower case and with ASCII
punctuation and white space as spaces. Short ones hold parts of words, long ones how words begin
and end. Each is scaled by the logarithm of how much likelier it
is in texts labelled 1 than in texts labelled 0, and a logistic regression is fitted on the
scaled features.
"""

from __future__ import annotations

import io
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from .corpus import examples, fitted
from .grams import grams, texts
from .hashing import SLICE_BYTES


@dataclass(frozen=True)
class Settings:
    """``per_class`` bounds the training texts of each class.

    ``smoothing`` imaginary texts, of either class in proportion, hold every n-gram, which keeps
    rare n-grams from looking decisive. Those with a log-count ratio nearer to 0 than
    ``least_ratio`` are left out.
    """

    per_class: int = 3000
    sizes: tuple[int, ...] = (5, 8)
    bits: int = 21
    smoothing: float = 10.0
    least_ratio: float = 2.0
    penalty: float = 1e-4
    steps: int = 200


_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
_PLAIN[[*range(48), *range(58, 65), *range(91, 97), *range(123, 128)]] = 32


def features(row: np.ndarray, s: Settings, marks: np.ndarray) -> np.ndarray:
    """The distinct features of one text. ``marks`` has a zero for each feature and is left so."""
    row, parts = np.concatenate([[32], _PLAIN[row], [32]]).astype(np.uint8), []
    for start in range(0, len(row), SLICE_BYTES):
        found = np.concatenate([grams(row[start : start + SLICE_BYTES + size - 1], size, s.bits) for size in s.sizes])
        # Of equal features, the position written last stays.
        place = np.arange(1, len(found) + 1, dtype=np.int32)
        marks[found] = place
        parts.append(found[marks[found] == place])
        marks[found] = 0
    return parts[0] if len(parts) == 1 else np.unique(np.concatenate(parts))


def _fit(rows: pa.Table, s: Settings) -> bytes:
    label, share = (np.array(rows[k].to_pylist(), dtype=np.float64) for k in ("label", "weight"))
    width, texts_in = 1 << s.bits, len(label)
    marks = np.zeros(width, dtype=np.int32)
    found = [features(t, s, marks).astype(np.int32) for t in texts(rows["text"].combine_chunks())]
    index, own = np.concatenate(found), np.repeat(np.arange(texts_in), [len(f) for f in found])
    share /= share.sum()
    toxic = float(share @ label)
    every = s.smoothing / texts_in
    positive = np.bincount(index, weights=(share * label)[own], minlength=width) + every * toxic
    negative = np.bincount(index, weights=(share * (1 - label))[own], minlength=width) + every * (1 - toxic)
    ratio = np.zeros(width)
    if 0 < toxic < 1:
        ratio = np.log(positive / toxic) - np.log(negative / (1 - toxic))
    ratio[np.abs(ratio) < s.least_ratio] = 0
    used, index = np.unique(index[keep := ratio[index] != 0], return_inverse=True)
    own, value = own[keep], ratio[used][index]
    # Logistic regression by accelerated gradient steps. Each weight has the longest step that
    # is safe for it, so that decisive n-grams are not held up by the many that long texts have.
    weights, last = np.zeros(len(used)), np.zeros(len(used))
    bias = last_bias = float(np.log((toxic + 1e-3) / (1 - toxic + 1e-3)))
    size = np.bincount(own, weights=np.abs(value), minlength=texts_in) + 1
    rate = 4.0 / np.bincount(index, weights=(share * size)[own] * np.abs(value), minlength=len(used))
    bias_rate = 4.0 / float(share @ size)
    for step in range(s.steps):
        pull = step / (step + 3)
        ahead, ahead_bias = weights + pull * (weights - last), bias + pull * (bias - last_bias)
        margin = np.bincount(own, weights=ahead[index] * value, minlength=texts_in) + ahead_bias
        error = share * (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - label)
        last, last_bias = weights, bias
        weights = ahead - rate * (np.bincount(index, weights=error[own] * value, minlength=len(used)) + s.penalty * ahead)
        bias = ahead_bias - bias_rate * error.sum()
    scaled = np.zeros(width, dtype=np.float32)
    scaled[used] = weights * ratio[used]
    out = io.BytesIO()
    np.savez_compressed(out, weights=scaled, bias=bias)
    return out.getvalue()


def train(documents: DataFrame, labels: DataFrame, settings: Settings = Settings()) -> bytes:
    """Fit the classifier on labelled texts (``labels``: ``doc_id``, ``label`` 0 or 1)."""
    return fitted(examples(documents, labels, settings.per_class), lambda rows: _fit(rows, settings))


def score(text: Column, model: bytes, settings: Settings = Settings()) -> Column:
    """Score each text from 0 to 1; higher means that label 1 is likelier.

    Null and empty texts have no features, so only the classifier's constant speaks for them.
    Without labelled texts, every score is 0.
    """
    if not model:
        return F.lit(0.0)

    @F.arrow_udf("double")
    def rate(column: pa.Array) -> pa.Array:
        m = np.load(io.BytesIO(model))
        weights, bias, marks = m["weights"], float(m["bias"]), np.zeros(1 << settings.bits, dtype=np.int32)
        margin = np.array([weights[features(t, settings, marks)].sum(dtype=np.float64) + bias for t in texts(column)])
        return pa.array(1 / (1 + np.exp(-np.clip(margin, -30, 30))))

    return rate(F.coalesce(text, F.lit("")))
