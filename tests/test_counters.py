"""Counter upkeep, reports in parts and as changes, and word and delay figures on small rows."""

import datetime as dt
import glob
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from streamtally.operators import cells as cl, topics, words
from streamtally.plans import table_jobs, word_jobs
from streamtally.schemas import BATCH_COUNTS, CELLS, MESSAGES

from .conftest import data_dir, rows_of

HEADER = "statistics message:\n"


def long(n: int) -> bytes:
    return n.to_bytes(8, "big", signed=True)


def cells_of(spark, *rows):
    return spark.createDataFrame([(bytearray(r), f, bytearray(q), v, bytearray(x)) for r, f, q, v, x in rows], CELLS)


def counted(spark, *rows):
    return spark.createDataFrame(list(rows), BATCH_COUNTS)


START = [(b"a", "f1", b"c1", 1, long(5)), (b"a", "f1", b"c1", 2, long(7)), (b"a", "f1", b"c2", 1, b"x"),
         (b"", "f2", b"", 1, b""), (b"b", "f2", b"c1", 1, b"text")]


def test_parts_and_changes_rebuild_the_full_reports(spark):
    path = data_dir("sf0.001")
    full = {r.batch_id: (r.key, r.message) for r in word_jobs.batch_reports(spark, path).collect()}
    assert full

    parts = defaultdict(dict)
    for r in word_jobs.report_parts_by_interval(spark, path, parts=5).collect():
        assert r.key == full[r.batch_id][0] and r.message.startswith(HEADER)
        parts[r.batch_id][r.part] = r.message[len(HEADER):]
    assert {b: sorted(p) for b, p in parts.items()} == {b: list(range(5)) for b in full}
    for b, p in parts.items():
        assert sum(map(len, p.values())) == len(full[b][1]) - len(HEADER)
        assert sorted("".join(p.values()).split("\n")) == sorted(full[b][1][len(HEADER):].split("\n"))

    changes = defaultdict(list)
    for r in word_jobs.report_changes(spark, path).collect():
        changes[r.batch_id].append(((bytes(r.row_key), bytes(r.qualifier)), r.line))
    assert set(changes) == set(full)
    lines, order = {}, []
    for b in sorted(full):
        assert all(lines.get(column) != line for column, line in changes[b])
        order = sorted(order + [column for column, _ in changes[b] if column not in lines])
        lines.update(changes[b])
        assert HEADER + "".join(map(lines.get, order)) == full[b][1]


def test_collocations(spark):
    texts = spark.createDataFrame([("a a a",), ("a  b",), (" b",), ("",), ("   ",), (None,), ("B b",)], "value string")
    assert rows_of(words.collocations(texts)) == Counter([
        ("a", "a", 2, round(2 * 4 / (3 * 2), 9)), ("a", "b", 1, round(4 / (3 * 2), 9)), ("B", "b", 1, 2.0)])
    assert words.collocations(texts.limit(0)).count() == 0


def test_stream_lag(spark):
    def record(offset, ms, key):
        at = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(milliseconds=ms)
        return "t", 0, offset, at, key and bytearray(key), None

    rows = [record(0, 3999, b"timestamp:2000"), record(1, 4000, b"timestamp:3999"), record(2, 9500, b"timestamp:2500"),
            record(3, 10, b"timestamp:9223372036854775807"), record(4, 10, b"timestamp:9223372036854775808"),
            record(5, 10, b"timestamp:-5"), record(6, 10, b"timestamp:-0"), record(7, 10, b"timestamp:1 "), record(8, 10, None)]
    assert rows_of(topics.stream_lag(spark.createDataFrame(rows, MESSAGES))) == Counter([
        ("t", 1, 3, 2, 5500), ("t", (2**63 - 1) // 2000, 1, 0, 0)])


def test_copies_that_differ(spark):
    at = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rows = [("t", 0, 1, at, None, bytearray(b"x"))] * 2 + [("t", 0, 2, at, None, bytearray(b"x")), ("t", 0, 2, at, None, None)] \
        + [("t", 0, 3, at, bytearray(b""), None), ("t", 0, 3, at, None, None), ("t", 0, 3, at, None, None), ("t", 1, 1, at, None, None)]
    assert rows_of(topics.duplicate_deliveries(spark.createDataFrame(rows, MESSAGES))) == Counter([
        ("t", 0, 1, 2, False), ("t", 0, 2, 2, True), ("t", 0, 3, 3, True)])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_snapshot_holds_the_loaded_cells(spark, folder):
    saved = table_jobs.snapshot_table(spark, data_dir(folder))
    assert rows_of(cl.flatten_cells(saved)) == rows_of(table_jobs.load_cells(spark, data_dir(folder)))
    for row in saved.collect():
        assert [f.family for f in row.families] == sorted({f.family for f in row.families})
        for family in row.families:
            names = [bytes(c.qualifier) for c in family.columns]
            assert names and names == sorted(set(names))
            for column in family.columns:
                times = [v.version for v in column.versions]
                assert times and times == sorted(set(times), reverse=True)
