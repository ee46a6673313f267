"""Topic audits on small hand-made records with odd rows."""

import datetime as dt

import pytest

from pyspark.sql import functions as F

from streamtally.operators import records as rec, topics as top

MESSAGES = "topic string, partition int, offset bigint, ts timestamp, key binary, value binary"
T0 = dt.datetime(2026, 3, 2)


@pytest.fixture
def catalog(spark):
    return spark.createDataFrame([("t", 3, "delete", T0), ("quiet", 2, "compact", T0)],
                                 "topic string, partitions int, cleanup string, created timestamp")


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


@pytest.fixture
def records(spark, catalog):
    rows = [
        ("t", 0, 0, at(0), b"k1", b"a"), ("t", 0, 1, at(1), b"k1", None),       # k1 ends in a tombstone
        ("t", 0, 2, at(2), b"k2", b"b"), ("t", 0, 2, at(2), b"k2", b"b"),       # a replayed copy
        ("t", 1, 5, at(3), None, b"c"), ("t", 1, 9, at(4), None, b"d"),         # null keys, a gap
        ("t", 3, 0, at(5), b"k9", b"x"),                                          # undeclared partition
        ("T", 0, 0, at(6), b"k9", b"x"),                                          # unknown topic (case)
    ]
    return rec.declared_records(spark.createDataFrame(rows, MESSAGES), catalog)


def test_hot_keys_null_last_on_ties(records):
    got = [(r.rank, r.key, r.records) for r in top.hot_keys(records).orderBy("rank").collect()]
    assert got == [(1, b"k1", 2), (2, None, 2), (3, b"k2", 1)]


def test_latest_value_drops_tombstones(records):
    got = [(r.partition, bytes(r.key), r.offset) for r in top.latest_value_per_key(records).collect()]
    assert got == [(0, b"k2", 2)]


def test_partition_skew_keeps_empty_partitions(records, catalog):
    got = {(r.topic, r.partition): (r.records, r.bytes, r.share)
           for r in top.partition_skew(records.withColumn("bytes", F.length("value")), catalog).collect()}
    assert got == {("t", 0): (3, 2, 0.6), ("t", 1): (2, 2, 0.4), ("t", 2): (0, 0, 0.0),
                   ("quiet", 0): (0, 0, 0.0), ("quiet", 1): (0, 0, 0.0)}


def test_partition_skew_has_no_rows_for_a_topic_without_partitions(spark, records):
    none = spark.createDataFrame([("t", 0)], "topic string, partitions int")
    assert top.partition_skew(records.withColumn("bytes", F.length("value")), none).count() == 0


def test_gaps_and_bounds(records):
    gaps = [(r.partition, r.gap_start, r.gap_end, r.missing) for r in top.offset_gaps(records).collect()]
    assert gaps == [(1, 6, 8, 3)]
    bounds = sorted((r.partition, r.earliest, r.latest, r.records) for r in top.offset_bounds(records).collect())
    assert bounds == [(0, 0, 3, 3), (1, 5, 10, 2)]


def test_consumer_lag_statuses(spark, records):
    commits = spark.createDataFrame([
        ("g", "t", 0, 1, at(1), None), ("g", "t", 0, 2, at(5), None),      # latest commit wins
        ("g", "t", 1, -1, at(5), None),                                      # unset
        ("h", "t", 1, 50, at(5), None),                                      # beyond the end
        ("h", "t", 2, 0, at(5), None),                                       # no records there
    ], "group_id string, topic string, partition int, committed_offset bigint, committed_at timestamp, metadata string")
    got = {(r.group_id, r.partition): (r.committed, r.latest, r.lag, r.status)
           for r in top.consumer_lag(commits, records).collect()}
    assert got == {("g", 0): (2, 3, 1, "ok"), ("g", 1): (-1, 10, None, "unset"),
                   ("h", 1): (50, 10, None, "ahead"), ("h", 2): (0, None, None, "no_data")}


def test_commit_regressions(spark):
    commits = spark.createDataFrame([
        ("g", "t", 0, 5, at(1), None), ("g", "t", 0, 5, at(1), None),      # an exact repeat
        ("g", "t", 0, 3, at(2), None), ("g", "t", 0, -1, at(3), None), ("g", "t", 0, 7, at(4), None),
    ], "group_id string, topic string, partition int, committed_offset bigint, committed_at timestamp, metadata string")
    got = [(r.committed_offset, r.previous_offset) for r in top.commit_regressions(commits).orderBy("committed_at").collect()]
    assert got == [(3, 5), (-1, 3)]


def test_stamped_keys(spark, catalog):
    # Made-up producer stamps, some malformed on purpose.
    keys = [b"timestamp:1772409600000", b"timestamp:-5", b"timestamp:12a", b"timestamp:99999999999999999999",
            b"timestamp: 1", "timestamp:１".encode(), b"timestamp:1772409540000\n", b"timestamp:1772409500000"]
    rows = [("t", 0, i, T0, k, b"v") for i, k in enumerate(keys)]
    recs = rec.declared_records(spark.createDataFrame(rows, MESSAGES), catalog)
    got = sorted((r.offset, r.stamp_ms) for r in top.stamped_delays(recs).collect())
    assert got == [(0, 1772409600000), (1, -5), (7, 1772409500000)]
    late = sorted(r.offset for r in top.late_messages(recs).collect())
    assert late == [1, 7]


def test_first_ill_formed_byte(spark, catalog):
    # Ill-formed byte strings made up for the test: truncated, surrogate, overlong, too large.
    values = [b"ab\xff", b"\xe2\x82x", b"a\xed\xa0\x80", b"ok \xc0\xaf", b"\xf4\x90\x80\x80", b"fine", None, b"tail\xf0\x9f\x98"]
    rows = [("t", 0, i, T0, b"\xfe" if i == 5 else None, v) for i, v in enumerate(values)]
    recs = rec.declared_records(spark.createDataFrame(rows, MESSAGES), catalog)
    got = sorted((r.offset, r.field, r.bytes, r.bad_at) for r in top.invalid_utf8_fields(recs).collect())
    assert got == [(0, "value", 3, 2), (1, "value", 3, 0), (2, "value", 4, 1), (3, "value", 5, 3),
                   (4, "value", 4, 0), (5, "key", 1, 0), (7, "value", 7, 4)]
