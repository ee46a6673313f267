"""Each corpus operator against a plain version of what it computes, on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import struct
from collections import Counter, defaultdict

import pytest

import corpus_pipeline
from streamtally.llm import (exact_dedup, language_id, language_model, mixing, near_dedup, quality, quality_rules, sentence_pieces,
                             substring_dedup, toxicity)
from streamtally.llm.components import components
from pyspark.sql import functions as F

from .samples import documents, odd_rows, sentence


def words(text, lower=False):
    data = (text or "").encode()
    return (data.lower() if lower else data).split()


def rows(df):
    return Counter(map(tuple, df.collect()))


def test_exact_duplicates(spark):
    groups = defaultdict(list)
    for i, t in odd_rows():
        groups[t or ""].append(i)
    found = exact_dedup.exact_duplicates(documents(spark)).collect()
    assert len(found) == len(odd_rows())
    for text, ids in groups.items():
        digest = hashlib.sha256(text.encode()).hexdigest()
        own = [r for r in found if r.text_sha256 == digest]
        largest = max((i for i in ids if i is not None), default=None)
        assert {(r.keep_id, r.group_size) for r in own} == {(largest, len(ids))}
        assert [r.doc_id for r in own if r.kept] == [largest]


def test_rows_without_duplicates_keep_their_columns(spark):
    df = documents(spark)
    kept = exact_dedup.without_duplicates(df)
    assert kept.columns == df.columns
    assert kept.count() == len({t or "" for _, t in odd_rows()})


def test_near_duplicates(spark):
    sets = {}
    for i, t in odd_rows():
        w = words(t, lower=True)
        sets.setdefault(i, frozenset(tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))) if w else frozenset())
    parent = {i: i for i in sets}

    def root(i):
        return i if parent[i] == i else root(parent[i])

    order = sorted(sets, key=lambda i: (i is None, i or 0))
    for a in order:
        for b in order:
            if sets[a] and a != b and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)), key=order.index)
                parent[high] = low
    found = rows(near_dedup.near_duplicates(documents(spark)))
    assert found == Counter((i, len(sets[i]), root(i), root(i) == i) for i, _ in odd_rows())


def test_large_near_duplicate_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK", 4)
    rng = random.Random(5)
    text = sentence(rng, 80).split()
    docs = []
    for k in range(30):
        text = [*text]
        text[rng.randrange(80)] = f"new{k}"
        docs.append((k, " ".join(text)))
    whole = rows(near_dedup.near_duplicates(documents(spark, docs)))
    monkeypatch.setattr(near_dedup, "BLOCK", 4096)
    assert rows(near_dedup.near_duplicates(documents(spark, docs))) == whole


def test_components(spark):
    edges = [(k, k + 1) for k in range(1, 40)] + [(100, 90), (90, 100), (95, 100), (7, 7)]
    found = dict(map(tuple, components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert {found.get(k, k) for k in range(1, 41)} == {1}
    assert {found.get(k, k) for k in (90, 95, 100)} == {90}


@pytest.mark.parametrize("window", [5, 13, 30])
def test_passages_of_earlier_documents_go(spark, window):
    first, texts = {}, sorted(((i is None, i or 0, i, words(t)) for i, t in odd_rows()), key=lambda r: r[:2])
    for *key, _, w in texts:
        for k in range(len(w) - window + 1):
            first.setdefault(tuple(w[k:k + window]), key)
    wanted = Counter()
    for *key, i, w in texts:
        stay = [True] * len(w)
        for k in range(len(w) - window + 1):
            if first[tuple(w[k:k + window])] < key:
                stay[k:k + window] = [False] * window
        kept = b" ".join(x for x, s in zip(w, stay) if s).decode()
        wanted[i, len(w), stay.count(False), kept] += 1
    assert rows(substring_dedup.without_repeats(documents(spark), window)) == wanted


def test_quality_rules(spark):
    found = {(r.doc_id, r.n_words): r for r in quality_rules.judged(documents(spark)).collect()}
    for i, t in odd_rows():
        text, w = t or "", [x.decode() for x in words(t)]
        count = Counter(tuple(w[k:k + 8]) for k in range(len(w) - 7))
        inside = {k + n for k in range(len(w) - 7) if count[tuple(w[k:k + 8])] > 1 for n in range(8)}
        lines = [x for x in text.split("\n") if x.encode().split()]
        r = found[i, len(w)]
        assert r[1:7] == (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside),
                          len(w) < 20 or 100 * len(inside) > 30 * len(w))


def test_small_hosts_are_drawn_towards_all(spark):
    failures = [("big", k % 10 == 0) for k in range(1000)] + [("bad", True)] * 400 + [("tiny", True)] + [(f"h{k}", False) for k in range(50)]
    found = {r.host: r for r in quality_rules.host_verdicts(spark.createDataFrame(failures, "host string, failed boolean")).collect()}
    assert found["big"].host_kept and not found["bad"].host_kept
    assert found["tiny"].host_failures < found["bad"].host_failures


def _mix(df, **more):
    levels = {"lang": F.col("lang"), "source": F.col("source")}
    return mixing.mixed(df, levels, {"lang": {"en": 0.5, "de": 0.5}}, **more)


def test_shortages_go_to_siblings_first(spark):
    rng = random.Random(1)
    docs = [(k, sentence(rng, 10), lang, source, 1) for k, (lang, source) in
            enumerate([("en", "a")] * 600 + [("en", "b")] * 20 + [("de", "c")] * 100 + [("de", "d")] * 280)]
    df = documents(spark, docs)
    budget = {(r.lang, r.source): r.budget for r in _mix(df, share=0.5).select("lang", "source", "budget").distinct().collect()}
    # 5,000 tokens, 2,500 a language. Source b has only 200, so a takes 2,300; c has 1,000, so d takes 1,500.
    assert {k: round(v) for k, v in budget.items()} == {("en", "a"): 2300, ("en", "b"): 200, ("de", "c"): 1000, ("de", "d"): 1500}
    taken = defaultdict(int)
    for r in _mix(df, share=0.5).collect():
        taken[r.lang, r.source] += r.repeats * r.n_tokens
    assert all(budget[k] <= v < budget[k] + 10 for k, v in taken.items())
    assert {r.repeats for r in _mix(df, share=2.0, epochs=2.0).collect()} == {2}


def plain_budgets(tree, weights, budget, epochs):
    """Budgets of the leaves of a tree of token counts, ``{name: tree or tokens}``."""
    def supply(node):
        return sum(supply(x) for k, x in node.items() if weights[k] > 0) if isinstance(node, dict) else node * epochs

    if not isinstance(tree, dict):
        return [min(budget, supply(tree))]
    open_, given = {k for k in tree if weights[k] > 0 and supply(tree[k]) > 0}, dict.fromkeys(tree, 0)
    while open_:
        price = (budget - sum(given.values())) / sum(weights[k] for k in open_)
        full = {k for k in open_ if supply(tree[k]) <= price * weights[k]}
        given |= {k: supply(tree[k]) for k in full} if full else {k: price * weights[k] for k in open_}
        open_ = open_ - full if full else set()
    return [b for k, x in tree.items() for b in plain_budgets(x, weights, given[k], epochs)]


def test_budgets_of_random_trees(spark):
    rng = random.Random(9)
    for share in (0.3, 0.9):
        weights = {f"{level}{k}": rng.choice([0, 1, 2, 5.5]) for level in "ab" for k in range(4)}
        tree = {f"a{k}": {f"b{n}": rng.choice([0, 10, 300, 4000]) for n in range(4)} for k in range(4)}
        leaves = [(a, b, n) for a, x in tree.items() for b, n in x.items()]
        found = mixing.budgets(spark.createDataFrame(leaves, "a string, b string, tokens long"), ["a", "b"],
                               {level: {k: w for k, w in weights.items() if k[0] == level} for level in "ab"}, share, 1.0)
        got = {(r.a, r.b): r.budget for r in found.collect()}
        for (a, b, _), wanted in zip(leaves, plain_budgets(tree, weights, share * sum(n for *_, n in leaves), 1.0)):
            assert got.get((a, b), 0) == pytest.approx(wanted)


def test_the_plan_of_a_mix_stays_short(spark):
    docs = spark.range(20).select(F.col("id").alias("doc_id"), F.lit("a b c").alias("text"), F.lit("x").alias("a"), F.lit("y").alias("b"), F.lit("z").alias("c"))
    found = mixing.mixed(docs, {n: F.col(n) for n in "abc"}, {})
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange") <= 8
    assert found.count() == 20


def test_odd_rows_are_mixed(spark):
    assert _mix(documents(spark)).count() == len(odd_rows())


def test_pieces_match_the_original_library(spark):
    import sentencepiece
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    pieces, original = sentence_pieces.load(path), sentencepiece.SentencePieceProcessor(model_file=path)
    df = documents(spark).select("doc_id", "text", sentence_pieces.encoded(F.col("text"), pieces).alias("e"))
    for r in df.withColumn("back", sentence_pieces.decoded(F.col("e.ids"), pieces)).collect():
        assert r.e.ids == original.encode(r.text or "")
        assert r.e.same is (None if r.text is None else True) and r.back == (r.text or "")


def _field(number, value):
    """One field of a protobuf message: a number, a score or bytes."""
    def varint(n):
        return bytes([n & 127 | 128]) + varint(n >> 7) if n > 127 else bytes([n])
    if isinstance(value, float):
        return varint(number << 3 | 5) + struct.pack("<f", value)
    return varint(number << 3) + varint(value) if isinstance(value, int) else varint(number << 3 | 2) + varint(len(value)) + value


@pytest.mark.parametrize("fallback", [0, 1])
@pytest.mark.parametrize("spanning", [False, True])
def test_unigram_models_match_the_original_library(spark, tmp_path, fallback, spanning):
    import sentencepiece
    # A made-up model: scores for single letters and for some words, one of them over two words.
    words_ = ["▁", "▁the", "the", "▁then", "en", "n", "t", "h", "e", "r", "a", "▁a", "er", "<", ">", "s", "u", "k", "0", "x", "4", "1", "é"] + ["▁a▁the"] * spanning
    pieces = [("<unk>", 0.0, 2), ("<s>", 0.0, 3), ("</s>", 0.0, 3)] + [(f"<0x{b:02X}>", 0.0, 6) for b in range(256)] * fallback
    pieces += [(w, -2.0 - 0.37 * k, 1) for k, w in enumerate(words_)]
    model = b"".join(_field(1, _field(1, p.encode()) + _field(2, s) + _field(3, k)) for p, s, k in pieces)
    model += _field(2, _field(3, 1) + _field(35, fallback)) + _field(3, _field(1, b"identity") + _field(3, 1) + _field(4, 0) + _field(5, 1))
    path = str(tmp_path / "unigram.model")
    with open(path, "wb") as file:
        file.write(model)
    found, original = sentence_pieces.load(path), sentencepiece.SentencePieceProcessor(model_file=path)
    rng = random.Random(3)
    texts = ["".join(rng.choices([*"then ra", "é", "数", "🙂", "<unk>", "<s>", "<0x41>", " the", "  "], k=30)) for _ in range(200)] + ["", " ", "<unk>", "<0x41>", "</s>"]
    df = documents(spark, list(enumerate(texts))).select("text", sentence_pieces.encoded(F.col("text"), found).alias("e"))
    for r in df.withColumn("back", sentence_pieces.decoded(F.col("e.ids"), found)).collect():
        assert r.e.ids == original.encode(r.text)
        assert r.e.same == (r.back == r.text) and (r.e.same or not fallback)


@pytest.mark.parametrize("order", [1, 2, 3])
@pytest.mark.parametrize("least", [1, 2])
def test_language_model(spark, order, least):
    rng = random.Random(2)
    docs = [(k, sentence(rng, 50, "ab")) for k in range(60)] + odd_rows()
    settings = language_model.Settings(order=order, least_count=least)
    model = language_model.train(documents(spark, docs), settings)
    texts = [[*words(t, lower=True), None] for _, t in docs]
    counts = Counter(tuple(w[k:k + n]) for w in texts for n in range(1, order + 1) for k in range(len(w) - n + 1))
    kept = {g: n for g, n in counts.items() if len(g) == 1 or n >= least}
    total, types = sum(n for g, n in counts.items() if len(g) == 1), sum(len(g) == 1 for g in counts)
    left = defaultdict(lambda: 1.0)
    for g, n in kept.items():
        if len(g) > 1:
            left[g[:-1]] -= (n - 0.75) / counts[g[:-1]]

    def chance(g):
        if len(g) == 1:
            return (counts[g] + 0.5) / (total + 0.5 * (types + 1))
        if g[:-1] not in kept:
            return chance(g[1:])
        return (kept[g] - 0.75 if g in kept else 0) / counts[g[:-1]] + left[g[:-1]] * chance(g[1:])

    found = documents(spark, docs).select("doc_id", "text", language_model.scored(F.col("text"), model).alias("s")).collect()
    for r in found:
        w = [*words(r.text, lower=True), None]
        assert r.s.n_tokens == r.s.n_known == len(w)
        assert r.s.base_score == pytest.approx(sum(math.log10(chance((x,))) for x in w))
        wanted = sum(math.log10(chance(tuple(w[max(0, k - order + 1):k + 1]))) for k in range(len(w)))
        assert r.s.score == pytest.approx(wanted, abs=0.02 * len(w))


def test_two_words_of_context_count(spark):
    docs = [(k, ["one two three", "four two five"][k % 2]) for k in range(40)]
    model = language_model.train(documents(spark, docs))
    asked = documents(spark, [(1, "one two three"), (2, "one two five")])
    found = {r.doc_id: r.score for r in asked.select("doc_id", language_model.scored(F.col("text"), model)["score"].alias("score")).collect()}
    assert found[1] > found[2] + 1


def test_language_model_does_not_depend_on_its_division(spark, monkeypatch):
    rng = random.Random(8)
    df = documents(spark, [(k, sentence(rng, 50, "abc")) for k in range(100)] + odd_rows())

    def scores():
        model = language_model.train(df)
        found = df.select("doc_id", "text", language_model.scored(F.col("text"), model)["score"].alias("score")).collect()
        return model.segments, sorted((str(r.doc_id), r.text or "", round(r.score, 6)) for r in found)

    whole = scores()
    monkeypatch.setattr(language_model, "TYPES_PER_SEGMENT", 3000)
    monkeypatch.setattr(language_model, "TOKENS_PER_PART", 500)
    divided = scores()
    assert whole[0] == 1 < divided[0] and whole[1] == divided[1]


def test_phrases_of_a_very_common_word_are_spread_over_segments(spark, monkeypatch):
    rng = random.Random(9)
    # Made-up texts in which every other word is the same.
    df = documents(spark, [(k, " ".join(f"the {w}" for w in sentence(rng, 50).split())) for k in range(100)])

    def sizes_and_scores():
        model = language_model.train(df)
        found = df.select("doc_id", language_model.scored(F.col("text"), model)["score"].alias("score")).collect()
        return [len(level.parts["word"]) for level in model.open()[-1]], {r.doc_id: round(r.score, 6) for r in found}

    whole = sizes_and_scores()
    monkeypatch.setattr(language_model, "TOKENS_PER_SEGMENT", 500)
    monkeypatch.setattr(language_model, "TOKENS_PER_PART", 300)
    divided = sizes_and_scores()
    assert sum(divided[0]) == sum(whole[0]) > 4000 and max(divided[0]) <= 1000
    assert whole[1] == divided[1]


def test_phrases_are_counted_in_small_rows(spark):
    rng = random.Random(10)
    # Made-up texts with so many different words that hardly any pair occurs twice.
    docs = [(k, " ".join(f"w{rng.randrange(10**6)}" for _ in range(300))) for k in range(200)]
    df = documents(spark, docs)
    model = language_model.train(df, language_model.Settings(order=1))
    sizes = [r[0] for r in language_model._next_level(df, model, 1).select(F.length("grams")).collect()]
    pairs = {pair for _, t in docs for pair in zip(words(t), [*words(t)[1:], None])}
    assert sum(sizes) == 8 * len(pairs) and max(sizes) < 300_000


def _labelled(rng, marks, count=300):
    """Made-up texts; label k has words of ``marks[k]`` among others."""
    return [(k, " ".join(rng.sample([*sentence(rng, 30).split(), *[rng.choice(marks[k % len(marks)]) for _ in range(4)]], 34))) for k in range(count)]


@pytest.mark.parametrize("classifier", [quality, toxicity])
def test_classifiers_on_unseen_texts(spark, classifier):
    marks = (["zzzuk", "zzyx"], ["mild", "kind"]) if classifier is quality else (["mild", "kind"], ["zzzuk", "zzyx"])
    docs = _labelled(random.Random(4), marks)
    df = documents(spark, docs + [(1000 + k, t) for k, (_, t) in enumerate(odd_rows())])
    labels = spark.createDataFrame([(k, k % 2) for k, _ in docs if k < 200], "doc_id long, label int")
    model = classifier.train(df, labels)
    scores = {r.doc_id: r.score for r in df.select("doc_id", classifier.score(F.col("text"), model).alias("score")).collect()}
    assert all(0 <= s <= 1 for s in scores.values()) and len(scores) == len(docs) + len(odd_rows())
    assert sum((scores[k] >= 0.5) == (k % 2 == 1) for k in range(200, 300)) >= 90


def test_language_codes_on_unseen_texts(spark):
    rng, letters = random.Random(6), {"aa": "abcde", "bb": "defgh", "cc": "ghijk", "dd": "klmno"}
    docs = [(k, sentence(rng, 20, list(letters.values())[k % 4])) for k in range(200)]
    df = documents(spark, docs + [(1000 + k, t) for k, (_, t) in enumerate(odd_rows())])
    labels = spark.createDataFrame([(k, list(letters)[k % 4]) for k, _ in docs if k < 120], "doc_id long, label string")
    found = {r.doc_id: r.l for r in df.select("doc_id", language_id.identify(F.col("text"), language_id.train(df, labels)).alias("l")).collect()}
    assert all(found[k].lang == list(letters)[k % 4] for k in range(120, 200))
    for k, (_, t) in enumerate(odd_rows()):
        assert (found[1000 + k].lang == "und") == (not re.search(r"[^\W\d_]", t or "")) and 0 <= found[1000 + k].score <= 1


def test_documents_without_any_label_stay(spark):
    kept = corpus_pipeline.known_language(spark, documents(spark), "").select("doc_id", "text")
    assert rows(kept) == Counter((i, t) for i, t in odd_rows() if re.search(r"[^\W\d_]", t or ""))


def test_many_languages_have_distinct_codewords():
    for count in (1, 2, 5, 6, 7, 40):
        assert len({tuple(w) for w in language_id.codewords(count)}) == count


def test_empty_tables(spark):
    df = documents(spark).limit(0)
    labels = df.select("doc_id", F.lit(1).alias("label"))
    assert exact_dedup.exact_duplicates(df).count() == 0
    assert near_dedup.near_duplicates(df).count() == 0
    assert substring_dedup.without_repeats(df).count() == 0
    assert quality_rules.judged(df).count() == 0
    assert _mix(df).count() == 0
    some, model = documents(spark), language_model.train(df)
    assert some.select(language_model.scored(F.col("text"), model).alias("s")).where("s.n_known = 0").count() == len(odd_rows())
    assert {r[0] for r in some.select(quality.score(F.col("text"), quality.train(df, labels))).collect()} == {0.5}
    assert {r[0] for r in some.select(toxicity.score(F.col("text"), toxicity.train(df, labels))).collect()} == {0.0}
    assert {r[0] for r in some.select(language_id.identify(F.col("text"), language_id.train(df, labels))["lang"]).collect()} == {"und"}
