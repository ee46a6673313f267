"""Sessions of devices and words over their spellings, against plain computations."""

import datetime as dt
import random
from collections import defaultdict

from pyspark.sql import functions as F

from streamtally.operators import sessions, spellings

from .conftest import rows_of

T0 = dt.datetime(2026, 3, 2)
RECORDS = "topic string, partition int, offset bigint, ts timestamp, key binary, value binary"


def test_sessions_do_not_depend_on_landing_order(spark):
    rng, rows = random.Random(4), []
    for offset in range(400):
        key = rng.choice([b"a", b"b", b"\xff", b"", None, b"timestamp:12", b"timestamp:x"])
        at = T0 + dt.timedelta(seconds=rng.choice([0, 60, 61, 3600]) + 20 * rng.randrange(400))
        rows.append((rng.choice(["t", "u"]), 0, offset, at, key, rng.choice([None, b"", b"  ", b"one two", b" x"])))
    by_device = defaultdict(list)
    for topic, _, _, at, key, value in rows:
        if key is not None and key != b"timestamp:12":
            by_device[key].append((at, topic, len((value or b"").split())))
    expected = []
    for device, sent in by_device.items():
        groups = []
        for record in sorted(sent):
            if not groups or record[0] - groups[-1][-1][0] > dt.timedelta(seconds=60):
                groups.append([])
            groups[-1].append(record)
        expected += [(device, g[0][0], g[-1][0], len(g), len({t for _, t, _ in g}), sum(n for *_, n in g)) for g in groups]
    rng.shuffle(rows)
    parts = [sessions.device_slots(spark.createDataFrame(rows[k::3], RECORDS), 60) for k in range(3)]
    found = sessions.device_sessions(parts[0].union(parts[1]).union(parts[2]), 60)
    assert sorted(rows_of(found).elements()) == sorted(expected)
    assert len(expected) > 20


def test_sessions_end_after_more_than_the_pause(spark):
    rows = [("t", 0, k, T0 + dt.timedelta(microseconds=at), b"a", b"w") for k, at in enumerate([0, 60_000_000, 120_000_001])]
    found = sessions.device_sessions(sessions.device_slots(spark.createDataFrame(rows, RECORDS), 60), 60)
    assert sorted(r.records for r in found.collect()) == [1, 2]


def test_plain_word():
    cases = {"Word,": "word", "WORD": "word", "(word)": "word", "a-b": "a-b", "--": "--", "é": "é", "É!": "é", "Straße": "strasse",
             "ﬁn": "fin", "«x̣⃝»": "x̣⃝", "a\nb.": "a\nb", "²": "2", "": "", "́": "́", "_1_": "1"}
    assert {k: spellings.plain_word(k) for k in cases} == cases


def test_merged_spellings(spark):
    most = (1 << 63) - 1
    totals = spark.createDataFrame([("Word,", 5), ("word", 5), ("WORD", -2), ("--", 1), ("e", 2), ("é", 3), ("big", most), ("Big", most), ("BIG", -most)],
                                   "word string, total bigint")
    assert rows_of(spellings.merge_spellings(totals)) == {
        ("word", 8, 3, "Word,"): 1, ("--", 1, 1, "--"): 1, ("e", 2, 1, "e"): 1, ("é", 3, 1, "é"): 1, ("big", most, 3, "Big"): 1}
    assert spellings.merge_spellings(totals.where(F.lit(False))).count() == 0
