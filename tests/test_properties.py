"""Properties: the tokenizer agrees with its definition on random text, totals
do not depend on batching, increments commute, and puts are idempotent."""

import random
from collections import Counter

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from streamtally.functions import split_tokens
from streamtally.operators import cells as cl, changes as ch, words

from . import brute
from .conftest import rows_of

CELLS = "row_key binary, family string, qualifier binary, version bigint, value binary"

# Characters that matter to the tokenizer, plus some that must stay inside tokens.
ALPHABET = [" ", " ", " ", "a", "b", "\t", "\n", "\r", " ", "　", "é", "😀", ",", "A"]


def test_tokenizer_matches_definition_on_random_text(spark):
    rng = random.Random(7)
    texts = [""] + ["".join(rng.choice(ALPHABET) for _ in range(rng.randrange(0, 12))) for _ in range(2000)]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    got = {r.i: list(r.toks) for r in df.select("i", split_tokens("t").alias("toks")).collect()}
    assert all(got[i] == brute.tokens(t) for i, t in enumerate(texts))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet="ab ", max_size=8), min_size=1, max_size=40), st.integers(1, 5))
def test_totals_do_not_depend_on_batching(spark, texts, parts):
    df = spark.createDataFrame([(i % parts, t) for i, t in enumerate(texts)], "batch_id int, value string")
    whole = {r.word: r.n for r in words.word_count(df).collect()}
    per_batch = words.batch_word_count(df).groupBy("word").agg(F.sum("n").alias("n"))
    assert {r.word: r.n for r in per_batch.collect()} == whole
    assert whole == dict(Counter(w for t in texts for w in brute.tokens(t)))


def test_increments_commute(spark):
    base = spark.createDataFrame([(b"a", "f1", b"c1", 1, (5).to_bytes(8, "big", signed=True)),
                                  (b"x", "f2", b"q", 1, b"text")], CELLS)
    c1 = spark.createDataFrame([("a", 2), ("b", 3)], "word string, n bigint")
    c2 = spark.createDataFrame([("b", 4), ("c", 1)], "word string, n bigint")
    both = c1.unionByName(c2).groupBy("word").agg(F.sum("n").alias("n"))

    def values(df):
        return sorted((bytes(r.row_key), r.family, bytes(r.value)) for r in df.collect())

    one_way = ch.increment_counts(ch.increment_counts(base, c1, 10), c2, 20)
    other_way = ch.increment_counts(ch.increment_counts(base, c2, 10), c1, 20)
    at_once = ch.increment_counts(base, both, 20)
    assert values(one_way) == values(other_way) == values(at_once)


def test_puts_are_idempotent(spark):
    base = spark.createDataFrame([(b"a", "f1", b"c1", v, bytes([v])) for v in (1, 2, 3)], CELLS)
    families = spark.createDataFrame([("f1", 2)], "family string, max_versions int")
    puts = spark.createDataFrame([(b"a", "f1", b"c1", 2, b"\xff"), (b"b", "f1", b"c1", 9, b"")], CELLS)
    once = ch.put_cells(base, puts, families)
    assert rows_of(ch.put_cells(once, puts, families)) == rows_of(once)
    assert rows_of(cl.scan_table(once)) == Counter({(b"a", "f1", b"c1", 3, b"\x03"): 1, (b"b", "f1", b"c1", 9, b""): 1})
