"""Tokenizing, rendering, the seed table and topic, reports and sketches."""

import datetime as dt

import pytest

from streamtally.functions import decode_utf8, long_to_bytes, bytes_to_long, render_value, split_tokens
from streamtally.operators import records as rec, topics as top, words
from streamtally.plans import word_jobs, topic_jobs
from streamtally.sources import Tables

from . import brute
from .conftest import data_dir

TOKEN_CASES = [
    ("a b a", ["a", "b", "a"]), ("a  b", ["a", "", "b"]), (" a", ["", "a"]), ("a b  ", ["a", "b"]),
    ("", [""]), ("   ", []), ("a\tb\nc", ["a\tb\nc"]), ("A a,", ["A", "a,"]), ("é 😀", ["é", "😀"]),
    ("a \n", ["a", "\n"]), ("a ", ["a "]), ("x\r\n", ["x\r\n"]), (None, []),
]


def test_tokenizer_cases(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(TOKEN_CASES)], "i int, t string")
    got = {r.i: list(r.toks) for r in df.select("i", split_tokens("t").alias("toks")).collect()}
    assert [got[i] for i in range(len(TOKEN_CASES))] == [toks for _, toks in TOKEN_CASES]
    assert all(brute.tokens(t) == toks for t, toks in TOKEN_CASES)


RENDER_CASES = [
    ("0000000000000003", "3"), ("FFFFFFFFFFFFFFFF", "-1"), ("8000000000000000", "-9223372036854775808"),
    ("64617461315F6632", "7233190437322712626"), ("6461746131", "[100,\t97,\t116,\t97,\t49]"),
    ("007F80FF", "[0,\t127,\t-128,\t-1]"), ("", "[]"),
]


def test_render_cases(spark):
    df = spark.createDataFrame([(bytes.fromhex(h),) for h, _ in RENDER_CASES], "v binary")
    assert [r.t for r in df.select(render_value("v").alias("t")).collect()] == [t for _, t in RENDER_CASES]


def test_long_round_trip(spark):
    values = [0, 1, -1, 255, -256, (1 << 63) - 1, -(1 << 63), 1234567890123]
    df = spark.createDataFrame([(v,) for v in values], "n bigint")
    back = df.select("n", long_to_bytes("n").alias("b")).select("n", "b", bytes_to_long("b").alias("m")).collect()
    assert all(r.n == r.m and bytes(r.b) == r.n.to_bytes(8, "big", signed=True) for r in back)


def test_decode_replaces_maximal_subparts(spark):
    # Deliberately ill-formed byte strings, made up for the test.
    cases = [b"\xff", b"a\xc3", b"\xe2\x82x", b"\xed\xa0\x80", b"\xc0\xaf", b"\xf4\x90\x80\x80", b"\xf0\x9f\x98"]
    df = spark.createDataFrame([(c,) for c in cases], "b binary")
    got = [r.s for r in df.select(decode_utf8("b").alias("s")).collect()]
    assert got == [c.decode("utf-8", "replace") for c in cases]


@pytest.fixture
def seed_cells(spark):
    rows = [(b"row1", "f1", b"c1", 1, b"data1"), (b"row2", "f1", b"c1", 1, b"data2"),
            (b"row3", "f1", b"c1", 1, b"data3"), (b"row1", "f2", b"c1", 1, b"data1_f2")]
    return spark.createDataFrame(rows, "row_key binary, family string, qualifier binary, version bigint, value binary")


@pytest.fixture
def seed_topic(spark):
    """Ten messages key:<i> / NewValue:<i> on three partitions."""
    t0 = dt.datetime(2026, 3, 2)
    rows = [("myTopic", i % 3, i // 3, t0, f"key:{i}".encode(), f"NewValue:{i}".encode()) for i in range(10)]
    msgs = spark.createDataFrame(rows, "topic string, partition int, offset bigint, ts timestamp, key binary, value binary")
    topics = spark.createDataFrame([("myTopic", 3, "delete", t0)], "topic string, partitions int, cleanup string, created timestamp")
    return rec.declared_records(msgs, topics, "myTopic")


def _ids(df):
    return sorted(int(r.value.split(":")[1]) for r in rec.decoded(df, "partition", "offset").collect())


def test_batch_reports_match_literal(spark):
    path = data_dir("sf0.001")
    expected = brute.batch_reports(path)
    got = {r.batch_id: (r.key, r.message) for r in word_jobs.batch_reports(spark, path).collect()}
    assert set(got) == set(expected)
    for b, message in expected.items():
        assert got[b] == (f"timestamp:{2000 * (b + 1)}", message)
    last = word_jobs.report_at_batch(spark, path).collect()
    assert [(r.batch_id, r.message) for r in last] == [(max(expected), expected[max(expected)])]
    middle = sorted(expected)[len(expected) // 2]
    at = word_jobs.report_at_batch(spark, path, batch=middle + 1).first()
    nxt = min(b for b in expected if b > middle) if any(b > middle for b in expected) else None
    assert at.batch_id == (middle + 1 if nxt == middle + 1 else middle)


def test_approx_distinct_within_bounds(spark):
    path = data_dir("sf0.01")
    exact = {r.batch_id: r.n_words for r in word_jobs.batch_distinct_words(spark, path).collect()}
    est = {r.batch_id: r.n_est for r in word_jobs.approx_distinct_words_per_batch(spark, path).collect()}
    assert set(exact) == set(est)
    errors = [abs(est[b] - n) / n if n else float(est[b] != 0) for b, n in exact.items()]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_approx_top_words_bounds(spark):
    path = data_dir("sf0.01")
    counts = {r.word: r.n for r in word_jobs.word_count(spark, path).collect() if r.word != ""}
    total = sum(counts.values())
    got = {r.word: r.n_est for r in word_jobs.approx_top_words(spark, path).collect()}
    assert all(w in got for w, n in counts.items() if n >= 0.001 * total)
    assert all(counts[w] >= 0.0005 * total and abs(n - counts[w]) <= 0.0001 * total for w, n in got.items())


def test_length_quantiles_bounds(spark):
    path = data_dir("sf0.01")
    lengths = {}
    tables = Tables(spark, path)
    for r in rec.declared_records(tables.messages, tables.topics).collect():
        lengths.setdefault(r.topic, []).append(len(brute.tokens(brute.decode(r.value))))
    for r in topic_jobs.approx_message_length_quantiles(spark, path).collect():
        xs = lengths[r.topic]
        assert sum(x < r.tokens for x in xs) / len(xs) <= r.q + 0.01
        assert sum(x <= r.tokens for x in xs) / len(xs) >= r.q - 0.01


def test_bursts_follow_their_definition(spark):
    path = data_dir("sf0.01")
    got = {(r.window_start, r.word): (r.n, r.level) for r in word_jobs.word_burst_detection(spark, path).collect()}
    per = {}
    for r in word_jobs.topic_text(spark, path, keep=("ts",)).collect():
        w = brute.epoch_ms(r.ts.replace(tzinfo=dt.timezone.utc)) // 60_000
        for t in brute.tokens(r.value):
            if t:
                per[(w, t)] = per.get((w, t), 0) + 1
    start = min(w for w, _ in per)
    seen, expected = {}, {}
    for (w, t), n in sorted(per.items()):
        before = seen.get(t, 0)
        elapsed = w - start
        level = before / elapsed if elapsed > 0 else 0.0
        score = (n - level) / (level + 1) ** 0.5
        if elapsed > 0 and n >= 5 and n >= 4 * level and score >= 3:
            expected[(dt.datetime.fromtimestamp(w * 60, dt.timezone.utc).replace(tzinfo=None), t)] = (n, level)
        seen[t] = before + n
    assert set(got) == set(expected)
    assert all(abs(got[k][1] - expected[k][1]) < 1e-9 for k in got)


def test_offsets_across_chunks(spark):
    chunk = top.OFFSET_CHUNK
    offsets = [0, 1, chunk + 5, chunk + 6, 3 * chunk, 3 * chunk + 2]
    t0 = dt.datetime(2026, 3, 2)
    df = spark.createDataFrame([("t", 0, o, t0, None, b"v") for o in offsets] + [("t", 1, 7, t0, None, b"v")],
                               "topic string, partition int, offset bigint, ts timestamp, key binary, value binary")
    got = sorted((r.partition, r.offset) for r in top.read_bounded(df, 3).collect())
    assert got == [(0, 0), (0, 1), (0, chunk + 5), (1, 7)]
    assert sorted(r.offset for r in top.read_bounded(df, 5).collect()) == [0, 1, 7, chunk + 5, chunk + 6, 3 * chunk]
    gaps = sorted((r.gap_start, r.gap_end, r.missing) for r in top.offset_gaps(df).collect())
    assert gaps == [(2, chunk + 4, chunk + 3), (chunk + 7, 3 * chunk - 1, 2 * chunk - 7), (3 * chunk + 1, 3 * chunk + 1, 1)]
