"""The change-log merge against a literal re-implementation, and table changes
on small hand-made tables."""

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from streamtally.operators import cells as cl, changes as ch
from streamtally.plans import table_jobs

from . import brute
from .conftest import assert_same_rows, data_dir, rows_of

CELLS = "row_key binary, family string, qualifier binary, version bigint, value binary"
CHANGES = ("change_id bigint, op string, row_key binary, family string, qualifier binary, version bigint, "
           "value binary, delta bigint, changed_at timestamp")


def long8(n: int) -> bytes:
    return n.to_bytes(8, "big", signed=True)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_merge_matches_literal_order(spark, folder):
    path = data_dir(folder)
    rows, rejected = brute.merge_changes(path)
    assert_same_rows(rows_of(table_jobs.apply_cell_changes(spark, path)), Counter(rows))
    assert_same_rows(rows_of(table_jobs.change_quarantine(spark, path)), Counter(rejected.items()))


def _literal(cells, log, limit):
    """What a column holds after its changes, one by one, and the increments that it rejects."""
    state, rejected = dict(cells), set()
    for change_id, op, version, value, delta, at in sorted(log, key=lambda c: (c[5], c[0])):
        if op == "delete":
            state = {}
        elif op == "put":
            state[at if version is None else version] = value
        elif state and len(state[max(state)]) != 8:
            rejected.add(change_id)
        else:
            state[at] = long8((int.from_bytes(state[max(state)], "big", signed=True) if state else 0) + delta)
    return dict(sorted(state.items(), reverse=True)[:limit]), rejected


def test_a_busy_column_is_merged_from_shortened_slices(spark, families, monkeypatch):
    monkeypatch.setattr(ch, "LOG_SLICE_MICROS", 40_000)
    rng, cells, changes, wanted, dropped = random.Random(7), [], [], {}, set()
    for column in range(60):
        key, family, limit = f"r{column}".encode(), *(("f1", 3), ("f2", 1))[column % 2]
        # Mostly increments, or a mix with old and future versions, text and deletions.
        share, last = rng.choice([0.98, 0.7]), rng.choice([60, 400])
        start = {rng.randrange(-50, 200): rng.choice([long8(5), b"text"]) for _ in range(rng.randrange(limit + 1))}
        log = []
        for _ in range(300):
            at = rng.randrange(last)
            op = "increment" if rng.random() < share else rng.choice(["put", "put", "put", "delete"])
            version = rng.choice([None, at - 20, at + 30, at]) if op == "put" else None
            log.append((len(changes) + len(log), op, version, rng.choice([long8(9), long8(-3), b"x"]) if op == "put" else None, rng.randrange(-9, 9), at))
        state, rejected = _literal(start, log, limit)
        wanted |= {(key, family, v): x for v, x in state.items()}
        dropped |= rejected
        cells += [(key, family, b"c1", v, x) for v, x in start.items()]
        changes += [(i, op, key, family, b"c1", v, x, d, dt.datetime.fromtimestamp(at / 1000, dt.timezone.utc)) for i, op, v, x, d, at in log]
    log = spark.createDataFrame(changes, CHANGES)
    merged, rejected = ch.merge_changes(spark.createDataFrame(cells, CELLS), log, families)
    assert {(bytes(r.row_key), r.family, r.version): bytes(r.value) for r in merged.collect()} == wanted
    assert sorted(r.change_id for r in rejected.collect()) == sorted(dropped)
    counts = ch.shorter_log(ch._steps(ch.change_reasons(log.where("row_key = 'r0'"), families)), 3).count()
    assert counts < 300


def test_a_sum_that_overflows_on_the_way_fails(spark, families):
    top = (1 << 63) - 1
    changes = [(k, "increment", b"w", "f1", b"c1", None, None, d, dt.datetime(2026, 1, 1)) for k, d in enumerate([top, 1, -1])]
    nothing = spark.createDataFrame([], CELLS)
    with pytest.raises(Exception, match="overflow"):
        ch.merge_changes(nothing, spark.createDataFrame(changes, CHANGES), families)[0].collect()
    kept = ch.merge_changes(nothing, spark.createDataFrame([changes[0], changes[2]], CHANGES), families)[0].collect()
    assert [bytes(r.value) for r in kept] == [long8(top - 1)]


@pytest.fixture
def f6(spark):
    """The versions-and-changes table: numbers are 8-byte longs."""
    rows = [(b"a", "f1", b"c1", 10, long8(1)), (b"a", "f1", b"c1", 20, long8(5)),
            (b"a", "f1", b"c1", 30, long8(2)), (b"a", "f2", b"c1", 10, b"x"),
            (b"b", "f1", b"c1", 10, b"data1")]
    return spark.createDataFrame(rows, CELLS)


@pytest.fixture
def families(spark):
    return spark.createDataFrame([("f1", 3), ("f2", 1)], "family string, max_versions int")


def newest_value(df, row_key, family, qualifier):
    r = cl.scan_table(df).where((F.col("row_key") == F.lit(row_key)) & (F.col("family") == family)
                                & (F.col("qualifier") == F.lit(qualifier))).collect()
    return bytes(r[0]["value"]) if r else None


def test_get_rows_two_versions(spark, f6):
    keys = spark.createDataFrame([(b"a",)], "row_key binary")
    got = {(bytes(r.qualifier), r.family, r.version) for r in cl.get_rows(f6, keys, 2).collect()}
    assert got == {(b"c1", "f1", 30), (b"c1", "f1", 20), (b"c1", "f2", 10)}


def test_put_cells_older_version_does_not_win(spark, f6, families):
    put = spark.createDataFrame([(b"a", "f1", b"c1", 25, long8(9))], CELLS)
    assert newest_value(ch.put_cells(f6, put, families), b"a", "f1", b"c1") == long8(2)
    put = spark.createDataFrame([(b"a", "f1", b"c1", 30, long8(9))], CELLS)
    assert newest_value(ch.put_cells(f6, put, families), b"a", "f1", b"c1") == long8(9)


def test_put_counts_then_diff(spark, f6):
    counts = spark.createDataFrame([("a", 4)], "word string, n bigint")
    after = ch.put_counts(f6, counts, 40)
    assert newest_value(after, b"a", "f1", b"c1") == long8(4)
    diff = cl.diff_cells(f6, after).collect()
    assert [(bytes(r.row_key), r.left_value, r.right_value) for r in diff] == [(b"a", "2", "4")]


def test_increment_counts(spark, f6):
    counts = spark.createDataFrame([("a", 4), ("z", 1), ("", 7)], "word string, n bigint")
    after = ch.increment_counts(f6, counts, 40)
    assert newest_value(after, b"a", "f1", b"c1") == long8(6)
    assert newest_value(after, b"z", "f1", b"c1") == long8(1)
    assert newest_value(after, b"b", "f1", b"c1") == b"data1"
    assert newest_value(after, b"", "f1", b"c1") is None


def test_increment_of_text_fails(spark, f6):
    counts = spark.createDataFrame([("b", 1)], "word string, n bigint")
    with pytest.raises(Exception, match="8 bytes"):
        ch.increment_counts(f6, counts, 40).collect()


def test_increment_overflow_fails(spark):
    table = spark.createDataFrame([(b"w", "f1", b"c1", 1, long8((1 << 63) - 1))], CELLS)
    counts = spark.createDataFrame([("w", 1)], "word string, n bigint")
    with pytest.raises(Exception):
        ch.increment_counts(table, counts, 2).collect()


def test_delete_removes_every_version_and_is_idempotent(spark, f6):
    target = spark.createDataFrame([(b"a", "f1", b"c1", 10, b"")], CELLS)
    once = ch.delete_columns(f6, target)
    assert once.count() == 2
    assert rows_of(ch.delete_columns(once, target)) == rows_of(once)


def test_clean_families(spark, f6):
    left = ch.clean_families(f6, ["f1"]).collect()
    assert [(bytes(r.row_key), r.family) for r in left] == [(b"a", "f2")]
    assert ch.clean_families(f6, ["f1", "f2"]).count() == 0
    assert ch.clean_table(f6).count() == 0
    assert ch.clean_table(f6, ["f1"]).count() == 1


def test_ensure_table_rules(spark, families, tmp_path):
    with pytest.raises(ValueError):
        ch.ensure_table(spark, "", families)
    with pytest.raises(ValueError):
        ch.ensure_table(spark, str(tmp_path / "new"), spark.createDataFrame([], "family string, max_versions int"))
    created = ch.ensure_table(spark, str(tmp_path / "t"), families)
    assert sorted(r.family for r in created.collect()) == ["f1", "f2"]
    reopened = ch.ensure_table(spark, str(tmp_path / "t"), None)
    assert sorted(r.family for r in reopened.collect()) == ["f1", "f2"]


def test_write_to_undeclared_family_fails(spark, families, tmp_path):
    bad = spark.createDataFrame([(b"r", "f9", b"q", 1, b"v")], CELLS)
    with pytest.raises(Exception, match="undeclared family"):
        ch.write_cells(bad, str(tmp_path / "t"), families)


def test_merge_orders_by_time_then_id(spark, families):
    t0 = dt.datetime(2026, 3, 2, 0, 0, 0)
    base = spark.createDataFrame([(b"w", "f1", b"c1", 5, long8(10))], CELLS)
    changes = spark.createDataFrame([
        (2, "increment", b"w", "f1", b"c1", None, None, 5, t0),            # 10 + 5 at t0
        (1, "increment", b"w", "f1", b"c1", None, None, 1, t0),            # same time, lower id: first
        (3, "put", b"w", "f1", b"c1", None, b"text", None, t0 + dt.timedelta(seconds=1)),
        (4, "increment", b"w", "f1", b"c1", None, None, 1, t0 + dt.timedelta(seconds=2)),  # on text: rejected
        (5, "delete", b"v", "f1", b"c1", None, b"ignored", None, t0),
        (6, "Increment", b"w", "f1", b"c1", None, None, 1, t0),             # bad op
        (7, "put", b"", "f1", b"c1", 1, b"x", None, t0),                    # empty row key
        (8, "increment", b"w", "f9", b"c1", None, None, 1, t0),             # undeclared family
        (9, "put", b"w", "f1", b"c2", None, None, None, t0),                # missing value
        (10, "increment", b"w", "f1", b"c2", None, None, None, t0),         # missing delta
    ], CHANGES)
    merged, rejected = ch.merge_changes(base, changes, families)
    got = sorted((r.version, bytes(r.value)) for r in merged.collect())
    ms = int(t0.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    # Both increments write at the same version; the later one (id 2) replaces it.
    assert got == [(5, long8(10)), (ms, long8(16)), (ms + 1000, b"text")]
    assert dict((r.change_id, r.reason) for r in rejected.collect()) == {
        4: "not_a_counter", 6: "bad_op", 7: "empty_row_key", 8: "undeclared_family",
        9: "missing_value", 10: "missing_delta"}


def test_overflow_fails_without_ansi(spark):
    table = spark.createDataFrame([(b"w", "f1", b"c1", 1, long8((1 << 63) - 1))], CELLS)
    counts = spark.createDataFrame([("w", 1)], "word string, n bigint")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        with pytest.raises(Exception, match="overflow"):
            ch.increment_counts(table, counts, 2).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")


def test_merge_is_exact_for_all_64_bit_numbers(spark):
    big = (1 << 60) + 1
    cells = spark.createDataFrame([(b"a", "f1", b"c1", big, big.to_bytes(8, "big")), (b"t", "f1", b"c1", big, b"text")], CELLS)
    at = dt.datetime(2026, 3, 3, tzinfo=dt.timezone.utc)
    changes = spark.createDataFrame(
        [(big, "increment", b"a", "f1", b"c1", None, None, big, at), (big + 2, "increment", b"t", "f1", b"c1", None, None, 1, at),
         (big + 4, "put", b"p", "f1", b"c1", big + 6, b"x", None, at)],
        CHANGES)
    families = spark.createDataFrame([("f1", 3)], "family string, max_versions int")
    merged, rejected = ch.merge_changes(cells, changes, families)
    stamp = int(at.timestamp() * 1000)
    assert {(bytes(r.row_key), r.version, bytes(r.value)) for r in merged.collect()} == {
        (b"a", big, big.to_bytes(8, "big")), (b"a", stamp, (2 * big).to_bytes(8, "big")), (b"t", big, b"text"), (b"p", big + 6, b"x")}
    assert [tuple(r) for r in rejected.collect()] == [(big + 2, "not_a_counter")]


def test_cleaned_families_keep_an_empty_family_name(spark, tmp_path):
    spark.createDataFrame([(b"a", "", b"c", 1, b"x"), (b"a", "f1", b"c", 1, b"x")], CELLS).write.parquet(str(tmp_path / "cells.parquet"))
    assert [r.family for r in table_jobs.clean_families(spark, str(tmp_path)).collect()] == [""]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_restored_table(spark, folder, tmp_path):
    path, work = data_dir(folder), str(tmp_path)
    for moment in (0, table_jobs.RESTORE_MILLIS, table_jobs.RESTORE_MILLIS):
        expected, _ = brute.merge_changes(path, brute.snapshot_cells(path), moment)
        found = rows_of(table_jobs.restore_table(spark, path, moment, work))
        assert_same_rows(found, Counter(map(tuple, expected)))
    assert len(expected) > 10


def test_stored_table_is_cleaned_in_place(spark, tmp_path):
    path = str(tmp_path / "table")
    families = ch.ensure_table(spark, path, spark.createDataFrame([("f1", 1), ("f2", 1)], "family string, max_versions int"))
    cells = spark.createDataFrame([(b"a", "f1", b"c", 1, b"x"), (b"a", "f2", b"c", 1, b"y")], CELLS)
    ch.write_cells(cells, path, families)
    with pytest.raises(Exception):
        ch.write_cells(cells.withColumn("family", F.lit("other")), path, families)
    assert ch.read_cells(spark, path).count() == 2
    ch.clean_stored_table(spark, path, ["f1"])
    assert [r.family for r in ch.read_cells(spark, path).collect()] == ["f2"]
    ch.clean_stored_table(spark, path)
    assert ch.read_cells(spark, path).count() == 0 and ch.ensure_table(spark, path, None).count() == 2
