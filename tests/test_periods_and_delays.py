"""Periods answered from hourly summaries, read delays and table history against plain versions."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from streamtally.operators import cells as cl, common, read_delay
from streamtally.plans import table_jobs, word_jobs

from . import brute
from .conftest import assert_same_rows, data_dir, duck, rows_of

UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def hours():
    """The non-empty words of each hour of the topic."""
    found = defaultdict(Counter)
    rows = duck(data_dir("sf0.01")).execute("""SELECT DISTINCT "partition", "offset", epoch_us(ts) // 3600000000, value FROM messages
        WHERE topic = 'wordfeed' AND "partition" >= 0 AND "partition" < (SELECT partitions FROM topics WHERE topic = 'wordfeed')""").fetchall()
    for *_, hour, value in rows:
        found[hour].update(w for w in brute.tokens(brute.decode(value)) if w)
    return found


def periods(hours):
    for last in hours:
        for n in (1, 6, 24, 72):
            yield last, n, *[sum((hours.get(h, Counter()) for h in range(last - (k + 1) * n + 1, last - k * n + 1)), Counter()) for k in (0, 1)]


def _key(row):
    return int(row.until.replace(tzinfo=UTC).timestamp()) // 3600 - 1, row.hours


def test_top_words_by_period(spark, hours):
    found = defaultdict(dict)
    for r in word_jobs.top_words_by_period(spark, data_dir("sf0.01")).collect():
        found[_key(r)][r.word] = r.n_est
    for last, n, words, _ in periods(hours):
        total, got = sum(words.values()), found.pop((last, n), {})
        assert {w for w, c in words.items() if c >= 0.001 * total} <= set(got)
        assert all(words[w] >= 0.0005 * total and abs(c - words[w]) <= 0.0001 * total for w, c in got.items())
    assert not found


def test_vocabulary_by_period(spark, hours):
    rows = {_key(r): r for r in word_jobs.vocabulary_by_period(spark, data_dir("sf0.01")).collect()}
    off = []
    for last, n, words, before in periods(hours):
        r, both = rows.pop((last, n)), max(1, len(words | before))
        off.append((abs(r.words_est - len(words)) / max(1, len(words)), abs(r.new_est - len(words.keys() - before.keys())) / both))
    assert not rows
    for errors in zip(*off):
        assert max(errors) < 0.15 and sorted(errors)[int(0.95 * len(errors))] <= 0.05


def test_read_delays_with_rewinds(spark):
    rng, t0 = random.Random(3), dt.datetime(2026, 3, 2)
    moment = [t0 + dt.timedelta(microseconds=rng.choice([10**3, 10**6, 10**9, 10**11]) * rng.randrange(9) + rng.randrange(9)) for _ in range(400)]
    records = [("t", p, o, rng.choice(moment)) for p in (0, 1) for o in range(0, 300, 2)]
    commits = [(g, "t", p, rng.randrange(-1, 320), rng.choice(moment)) for g in "ab" for p in (0, 1) for _ in range(80)] + [("a", "u", 0, 1, t0)]
    table = spark.createDataFrame(commits, "group_id string, topic string, partition int, committed_offset long, committed_at timestamp")
    found = read_delay.first_reads(spark.createDataFrame(records, "topic string, partition int, offset long, ts timestamp"), table)
    wanted = Counter((g, t, p, o, ts, min((at for h, u, q, c, at in commits if (h, u, q) == (g, t, p) and at >= ts and o < c <= 299), default=None))
                     for g in "ab" for t, p, o, ts in records)
    assert rows_of(found) == wanted


def test_nearest_ranks(spark):
    rng = random.Random(5)
    values = {k: [rng.choice([rng.randrange(100), rng.randrange(-10**9, 10**9)]) for _ in range(n)] for k, n in enumerate([1, 2, 99, 100, 1000])}
    df = spark.createDataFrame([(k, v) for k, vs in values.items() for v in [*vs, None]], "k long, v long")
    wanted = Counter((k, *[sorted(vs)[-(-len(vs) * p // 100) - 1] for p in (50, 99)]) for k, vs in values.items())
    assert rows_of(common.nearest_ranks(df, ["k"], "v", {"a": 50, "b": 99})) == wanted


def test_any_past_state_is_a_filter_on_the_history(spark, monkeypatch):
    monkeypatch.setattr(cl, "VERSION_CHUNK", 1 << 24)
    history = table_jobs.table_history(spark, data_dir("sf0.01"))
    cells = history.select(*cl.CELL_COLUMNS)
    for at in (1771410561252, 1772409600000, 1 << 60):
        assert_same_rows(rows_of(cl.history_as_of(history, at)), rows_of(cl.scan_as_of(cells, at)))
