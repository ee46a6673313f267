"""Small made-up documents for the corpus operators, with odd rows among them."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(rng: random.Random, words: int, names: str = "abcdefghij") -> str:
    return " ".join("".join(rng.choices(names, k=4)) for _ in range(words))


def documents(spark, rows=None):
    """The rows as a table, with extra columns whose names the operators use for their own."""
    rows = odd_rows() if rows is None else rows
    full = [(i, t, None, None, len(t or "")) if len(r) == 2 else r for r in rows for i, t in [r[:2]]]
    df = spark.createDataFrame(full, SCHEMA)
    for name in ("digest", "node", "label", "host", "doc", "found", "text_sha256", "tokens", "budget", "row", "kept"):
        df = df.withColumn(name, F.lit("extra"))
    return df


def odd_rows() -> list[tuple]:
    rng = random.Random(3)
    base, shared = sentence(rng, 60), sentence(rng, 20)
    words = base.split()
    near = " ".join([*words[:58], "other", "end"])
    return [
        (1, base), (2, base), (2, base), (3, near), (4, base.upper()), (5, None), (6, ""), (7, " \t\n "), (8, "one"), (9, "one"),
        (10, "a b c d"), (11, shared + " tail one"), (12, "head two " + shared + " x"), (13, sentence(rng, 30_000)),
        (14, "é ü 数据 🙂 no break"), (15, "w " * 500), (16, "line one here\nline one here\n\nother $$ ##"), (None, "one"),
        *[(20 + k, shared) for k in range(40)],
    ]
