"""Text quality by votes of the nearest labelled texts in a latent-semantic space.

Byte n-grams and immediate word repetitions of the labelled texts are weighted by how few texts have them, and a
truncated singular value decomposition turns them into short vectors. These are few by
construction and go to every task. Each document is folded into the same space, compared with
all labelled vectors by blocked matrix products, and scored by its nearest neighbours' labels,
weighted by similarity.
"""

from __future__ import annotations

import io
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from .corpus import examples, fitted
from .grams import frequencies, texts
from .hashing import hashed_words


@dataclass(frozen=True)
class Settings:
    """``per_class`` bounds the labelled texts of each class, and with them what is broadcast."""

    per_class: int = 1500
    size: int = 3
    bits: int = 12
    dimensions: int = 48
    neighbours: int = 15
    block: int = 512


def terms(row: np.ndarray, s: Settings) -> np.ndarray:
    """Damped n-gram frequencies of a text, and as a last term the share of words that repeat the word before."""
    found = np.log1p(frequencies(row, s.size, s.bits))
    words, _ = hashed_words(row, np.array([0, len(row)]), lower=False)
    again = float((words[1:] == words[:-1]).mean()) if len(words) > 1 else 0.0
    norm = max(float(np.linalg.norm(found)), 1e-9)
    return np.append(found / norm, np.float32(2 * again))


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def _fit(rows: pa.Table, s: Settings) -> bytes:
    x = np.stack([terms(t, s) for t in texts(rows["text"].combine_chunks(), lower=False)])
    rarity = np.log((1 + len(x)) / (1 + (x > 0).sum(axis=0))).astype(np.float32) + 1
    x = x * rarity
    # Randomised decomposition: a few power iterations on a random subspace.
    basis = np.random.default_rng(11).standard_normal((x.shape[1], s.dimensions + 8)).astype(np.float32)
    for _ in range(4):
        basis, _ = np.linalg.qr(x.T @ (x @ basis))
    _, _, turn = np.linalg.svd(x @ basis, full_matrices=False)
    project = rarity[:, None] * (basis @ turn.T[:, : s.dimensions])
    label = np.array(rows["label"].to_pylist(), dtype=np.float32)
    out = io.BytesIO()
    np.savez(out, project=project.astype(np.float32), label=label, known=_unit((x / rarity) @ project).astype(np.float32))
    return out.getvalue()


def train(documents: DataFrame, labels: DataFrame, settings: Settings = Settings()) -> bytes:
    """Place the labelled texts (``labels``: ``doc_id``, ``label`` 0 or 1) in a latent-semantic space."""
    return fitted(examples(documents, labels, settings.per_class), lambda rows: _fit(rows, settings))


def score(text: Column, model: bytes, settings: Settings = Settings()) -> Column:
    """Score each text from 0 to 1; higher means that label 1 is likelier.

    Null and empty texts have no direction in the space, so they get the mean label of the
    labelled texts. Without labelled texts, every score is 0.5.
    """
    if not model:
        return F.lit(0.5)

    @F.arrow_udf("double")
    def vote(column: pa.Array) -> pa.Array:
        m = np.load(io.BytesIO(model))
        project, known, label = m["project"], m["known"], m["label"]
        near = min(settings.neighbours, len(label))
        placed = np.zeros((len(column), project.shape[1]), dtype=np.float32)
        for k, row in enumerate(texts(column, lower=False)):
            placed[k] = terms(row, settings) @ project
        placed, scores = _unit(placed), np.empty(len(column))
        for start in range(0, len(column), settings.block):
            cosine = placed[start : start + settings.block] @ known.T
            best = np.argpartition(-cosine, near - 1, axis=1)[:, :near]
            weight = np.maximum(np.take_along_axis(cosine, best, axis=1), 0) ** 4
            total = weight.sum(axis=1)
            scores[start : start + settings.block] = np.where(
                total > 1e-9, (weight * label[best]).sum(axis=1) / np.maximum(total, 1e-9), label.mean())
        return pa.array(np.clip(scores, 0, 1))

    return vote(F.coalesce(text, F.lit("")))
