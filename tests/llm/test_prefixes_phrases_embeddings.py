"""Conversation prefixes, phrases and near-duplicate embeddings against plain versions, on small made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from streamtally.llm import embedding_dedup, phrases
from streamtally.llm.conversation_trie import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, depth string, a string, n string"


def plain_trie(conversations):
    """The expected rows for ``{conv_id: [(role, text), ...]}``."""
    members = defaultdict(list)
    for i, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(i)
    below = {p: [q for q in members if q[:len(p)] == p] for p in members}
    parents = Counter(p[:-1] for p in members if p)
    return Counter((
        min(own), len(p), min(members[p[:-1]]) if p else None, len(own), parents[p], sum(not parents[q] for q in below[p]),
        sum((len(members[q]) - 1) * len(q[-1][1]) for q in below[p] if q),
        hashlib.sha256(",".join(map(str, sorted(i for i in own if len(conversations[i]) == len(p)))).encode()).hexdigest()) for p, own in members.items())


def test_conversation_prefixes(spark):
    rng = random.Random(1)
    # Made-up chat turns; few different ones, so that many conversations begin or end alike.
    said = [("user", "hi"), ("user", "é🙂 long"), ("bot", "hi"), ("", ""), ("user", "h" * 9)]
    conversations = {i: [rng.choice(said) for _ in range(rng.randrange(6))] for i in [*range(-20, 300), 250_000, 1_000_000]}
    for i in range(400, 700):
        conversations[i] = said[:4]
    rows = [(i, k or None, r or None, t or None, "x", "x", "x") for i, turns in conversations.items() for k, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    table = spark.createDataFrame([*rows, (None, 1, "user", "nobody's", "x", "x", "x")], TURNS)
    known = spark.createDataFrame([(i,) for i in [*conversations, None]], "conv_id long")
    assert Counter(map(tuple, prefix_trie(table, known).collect())) == plain_trie(conversations)
    told = {i: t for i, t in conversations.items() if t}
    assert Counter(map(tuple, prefix_trie(table).collect())) == plain_trie(told)


def test_turns_with_the_same_number(spark):
    rows = [(1, None, "b", "x"), (1, 3, "a", "z"), (1, 3, "a", "z"), (1, 3, "a", "y")]
    found = prefix_trie(spark.createDataFrame([(*r, "x", "x", "x") for r in rows], TURNS)).collect()
    assert sorted(r.depth for r in found) == [0, 1, 2, 3, 4]


def plain_phrases(docs, s):
    counts, n = defaultdict(Counter), Counter()
    for lang, text in docs:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            w = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(w)
            counts[lang or "und"].update(tuple(w[k:k + m]) for m in range(1, s.longest + 1) for k in range(len(w) - m + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= s.least}
        kept = []
        for p, a in candidates.items():
            if any(100 * b >= s.covered * a for q, b in candidates.items() if len(q) > len(p) and any(q[k:k + len(p)] == p for k in range(len(q)))):
                continue
            score, _, l, r = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            kept.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, k + 1, p.decode(), -a, l, r, n[lang], -score) for k, (score, a, p, l, r) in enumerate(sorted(kept)[:s.top])]
    return Counter(out)


@pytest.mark.parametrize("longest", [2, 3, 4])
def test_phrases(spark, longest):
    rng = random.Random(2)
    words = ["New", "york", "city", "a", "of", "é", "no gap", "x\x1cy"]
    docs = [(rng.choice(["en", "de", None]), "".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ", ", ".\r\n"]) for _ in range(60))) for _ in range(150)]
    docs += [("en", None), ("en", ""), (None, " ., "), ("fr", "one"), ("en", "new york city " * 3000)]
    table = spark.createDataFrame(docs, "lang string, text string")
    for name in ("w0", "words", "f", "phrase", "n"):
        table = table.withColumn(name, F.lit("extra"))
    s = phrases.Settings(longest=longest, top=40, passes=2)
    assert Counter(map(tuple, phrases.phrases(table, s).collect())) == plain_phrases(docs, s)
    assert phrases.phrases(table.limit(0), s).count() == 0


def test_phrase_scores_are_exact(spark):
    a, l, r = 3_000_000_019, 9_000_000_001, 9_000_000_011
    found = spark.range(1).select(phrases._score(F.lit(a), F.lit(l), F.lit(r))).first()[0]
    assert found == 10**6 * a * a // (l * r)


def plain_links(vectors, least):
    good = [k for k, v in enumerate(vectors) if v is not None and len(v) == 16 and None not in v and np.isfinite(np.array(v, float)).all() and any(v)]
    x = np.array([vectors[k] for k in good], dtype=np.float64)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= least
    np.fill_diagonal(near, False)
    root = np.arange(len(vectors))
    for _ in vectors:
        for k, i in enumerate(good):
            root[i] = min([root[i], *root[np.array(good)[near[k]]]])
    links = np.zeros(len(vectors), int)
    links[good] = near.sum(axis=1)
    return links, root


def embeddings(spark, vectors):
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
    for name in ("label", "node", "n", "keys", "component"):
        df = df.withColumn(name, F.lit("extra"))
    return df


@pytest.mark.parametrize("block", [1024, 16])
def test_near_duplicate_embeddings(spark, block):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((400, 16))
    x = [*centres, *(centres[:60] + 0.25 * rng.standard_normal((60, 16))), *(centres[0] + 0.1 * rng.standard_normal((150, 16))), *[centres[1]] * 30]
    vectors = [v.astype(np.float32).tolist() for v in x]
    vectors += [None, [], [0.0] * 16, [1.0] * 15, [None] + [1.0] * 15, [float("nan")] + [1.0] * 15, [float("inf")] + [1.0] * 15]
    links, root = plain_links(vectors, 0.9)
    found = {r.vec_id: r for r in embedding_dedup.near_duplicates(embeddings(spark, vectors), embedding_dedup.Settings(block=block)).collect()}
    assert len(found) == len(vectors)
    got = np.array([found[k].n_links for k in range(len(vectors))])
    assert (got <= links).all() and got.sum() >= 0.97 * links.sum() > 10_000
    assert np.mean([found[k].component_id == root[k] for k in range(len(vectors))]) > 0.98
    assert all(r.kept == (r.vec_id == r.component_id) for r in found.values())


def test_few_embeddings(spark):
    near = embedding_dedup.near_duplicates
    assert near(embeddings(spark, [[1.0, 0.0]]).limit(0)).count() == 0
    assert [tuple(r) for r in near(embeddings(spark, [None])).collect()] == [(0, 0, 0, True)]
    found = near(embeddings(spark, [[1.0, 0.0], [0.0, 1.0], [2.0, 0.0], [1.0, 0.0]])).orderBy("vec_id").collect()
    assert [tuple(r) for r in found] == [(0, 2, 0, True), (1, 0, 1, True), (2, 2, 0, False), (3, 2, 0, False)]
