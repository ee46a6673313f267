"""Operators over topic records: offsets, positions, skew, keys and delays.

Inputs are declared records (see ``records.declared_records``) unless noted.
Grouped work uses partial aggregation, so a partition made heavy by one hot key
is combined inside every task before its rows are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql import types as T

from ..functions import batch_of, decode_utf8, epoch_millis, floor_div, parse_stamp
from ..functions.time import BATCH_MILLIS
from .common import catalog, nearest_ranks

PARTITION_KEY = ["topic", "partition"]

# Offsets are grouped in chunks of this many when ordering a partition, so one
# heavy partition is ordered by many tasks instead of one.
OFFSET_CHUNK = 1 << 20


def offset_bounds(records: DataFrame) -> DataFrame:
    """Per partition: first offset held, next offset to write, and records held."""
    return records.groupBy(*PARTITION_KEY).agg(
        F.min("offset").alias("earliest"), (F.max("offset") + 1).alias("latest"),
        F.count(F.lit(1)).alias("records"))


def read_bounded(records: DataFrame, max_read: int, partitions: list[int] | None = None) -> DataFrame:
    """From each chosen partition, the ``max_read`` records with the smallest offsets.

    Records are counted per chunk of ``OFFSET_CHUNK`` offsets (a partial
    aggregate); a running count over the small table of chunks finds how many
    records precede each chunk. Chunks wholly before the cap are kept, and only
    the chunk where the cap falls is ranked, so no task orders a whole heavy
    partition.
    """
    if partitions is not None:
        records = records.where(F.col("partition").isin(list(partitions)))
    chunked = records.withColumn("_chunk", F.floor(F.col("offset") / F.lit(OFFSET_CHUNK)).cast("long"))
    key = PARTITION_KEY + ["_chunk"]
    sizes = chunked.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
    before = F.coalesce(F.sum("_n").over(
        Window.partitionBy(*PARTITION_KEY).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # One row per chunk that holds part of the result: bounded by partitions x chunks.
    needed = (
        sizes.withColumn("_before", before).where(F.col("_before") < F.lit(max_read))
        .select(*key, "_before", (F.col("_before") + F.col("_n") <= F.lit(max_read)).alias("_whole")))
    kept = chunked.join(needed, key)
    whole = kept.where(F.col("_whole"))
    w = Window.partitionBy(*key).orderBy("offset")
    edge = (kept.where(~F.col("_whole")).withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") <= F.lit(max_read) - F.col("_before")).drop("_rn"))
    return whole.unionByName(edge).drop("_chunk", "_before", "_whole")


def up_to(records: DataFrame, last: DataFrame) -> DataFrame:
    """Records at or before the greatest offset that ``last`` has of their partition."""
    ends = last.groupBy(*PARTITION_KEY).agg(F.max("offset").alias("_last"))
    # One row per declared partition.
    return records.join(catalog(ends), PARTITION_KEY).where(F.col("offset") <= F.col("_last")).drop("_last")


def latest_commits(commits: DataFrame) -> DataFrame:
    """Per (group, topic, partition): offset of the latest commit (ties: greatest)."""
    return (commits.groupBy("group_id", *PARTITION_KEY)
            .agg(F.max(F.struct("committed_at", "committed_offset")).alias("_c"))
            .select("group_id", *PARTITION_KEY, F.col("_c.committed_offset").alias("committed")))


def from_offsets(records: DataFrame, starts: DataFrame) -> DataFrame:
    """Records at or after each partition's start; an out-of-range start skips the
    partition, and a partition without a start is read whole.

    ``starts`` holds ``topic, partition, start``, one row per partition.
    """
    bounds = offset_bounds(records).select(*PARTITION_KEY, "earliest", "latest")
    checked = (bounds.join(starts, PARTITION_KEY, "left")
               .select(*PARTITION_KEY,
                       F.when(F.col("start").isNull(), F.col("earliest"))
                       .when((F.col("start") < F.col("earliest")) | (F.col("start") > F.col("latest")), F.lit(None))
                       .otherwise(F.col("start")).alias("_from")))
    return (records.join(checked, PARTITION_KEY)
            .where(F.col("offset") >= F.col("_from")).drop("_from"))


def consumer_lag(commits: DataFrame, records: DataFrame) -> DataFrame:
    """How far each group's latest committed position trails each partition's end."""
    ends = records.groupBy(*PARTITION_KEY).agg((F.max("offset") + 1).alias("latest"))
    lc = latest_commits(commits).join(ends, PARTITION_KEY, "left")
    status = (F.when(F.col("latest").isNull(), F.lit("no_data"))
              .when(F.col("committed") < 0, F.lit("unset"))
              .when(F.col("committed") > F.col("latest"), F.lit("ahead"))
              .otherwise(F.lit("ok")))
    return lc.select("group_id", *PARTITION_KEY, "committed", "latest",
                     F.when(status == "ok", F.col("latest") - F.col("committed")).alias("lag"),
                     status.alias("status"))


def partition_skew(records: DataFrame, topics: DataFrame) -> DataFrame:
    """Records, payload bytes and share of its topic for every declared partition.

    ``records`` has the size of each payload in ``bytes``, null for a null payload.
    """
    declared = topics.where("partitions > 0").select("topic", F.explode(F.sequence(F.lit(0), F.col("partitions") - 1)).alias("partition"))
    declared = declared.where(F.col("partition").isNotNull()).select("topic", F.col("partition").cast("int"))
    stats = records.groupBy(*PARTITION_KEY).agg(
        F.count(F.lit(1)).alias("records"), F.sum(F.coalesce("bytes", F.lit(0))).alias("bytes"))
    # One row per declared partition of the catalog.
    joined = catalog(declared).join(stats, PARTITION_KEY, "left").fillna(0, ["records", "bytes"])
    total = F.sum("records").over(Window.partitionBy("topic"))
    return joined.select("topic", "partition", F.col("records").cast("long"), F.col("bytes").cast("long"),
                         F.when(total > 0, F.col("records") / total).otherwise(F.lit(0.0)).alias("share"))


def hot_keys(records: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent keys of each topic with their share of its records."""
    per_key = records.groupBy("topic", "key").agg(F.count(F.lit(1)).alias("records"))
    totals = records.groupBy("topic").agg(F.count(F.lit(1)).alias("_total"))
    w = Window.partitionBy("topic").orderBy(F.col("records").desc(), F.col("key").asc_nulls_last())
    ranked = per_key.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= F.lit(k))
    return (ranked.join(totals, "topic")
            .select("topic", F.col("rank").cast("int"), "key", "records",
                    (F.col("records") / F.col("_total")).alias("share")))


def offset_gaps(records: DataFrame) -> DataFrame:
    """Missing offset ranges between consecutive present offsets of each partition.

    Offsets are ordered within chunks of ``OFFSET_CHUNK``; the last offset of a
    chunk is paired with the first offset of the next non-empty chunk through a
    small table of one row per chunk.
    """
    offs = records.select(*PARTITION_KEY, "offset").distinct().withColumn(
        "_chunk", F.floor(F.col("offset") / F.lit(OFFSET_CHUNK)).cast("long"))
    in_chunk = offs.withColumn(
        "_next", F.lead("offset").over(Window.partitionBy(*PARTITION_KEY, "_chunk").orderBy("offset")))
    chunks = offs.groupBy(*PARTITION_KEY, "_chunk").agg(F.min("offset").alias("_first"))
    chunk_next = chunks.select(
        *PARTITION_KEY, "_chunk",
        F.lead("_first").over(Window.partitionBy(*PARTITION_KEY).orderBy("_chunk")).alias("_next_chunk_first"))
    paired = (in_chunk.join(chunk_next, PARTITION_KEY + ["_chunk"], "left")
              .select(*PARTITION_KEY, "offset", F.coalesce("_next", "_next_chunk_first").alias("_b")))
    gaps = paired.where(F.col("_b") > F.col("offset") + 1)
    return gaps.select(*PARTITION_KEY, (F.col("offset") + 1).alias("gap_start"),
                       (F.col("_b") - 1).alias("gap_end"), (F.col("_b") - F.col("offset") - 1).alias("missing"))


def duplicate_deliveries(messages: DataFrame) -> DataFrame:
    """Records landed more than once, with copies and whether the copies differ.

    Copies are compared by their least and greatest SHA-256 digests, so payloads are not shuffled.
    """
    content = F.struct("ts", F.sha2("key", 256).alias("key"), F.sha2("value", 256).alias("value"))
    per_record = messages.groupBy(*PARTITION_KEY, "offset").agg(
        F.count(F.lit(1)).alias("copies"), F.min(content).alias("_least"), F.max(content).alias("_greatest"))
    return (per_record.where(F.col("copies") >= 2)
            .select(*PARTITION_KEY, "offset", "copies", (~F.col("_least").eqNullSafe(F.col("_greatest"))).alias("differs")))


def latest_value_per_key(records: DataFrame) -> DataFrame:
    """Compacted view: each key's latest record per partition, tombstones dropped."""
    latest = (records.where(F.col("key").isNotNull())
              .groupBy("partition", "key")
              .agg(F.max(F.struct("offset", "ts", "value")).alias("_r")))
    return (latest.where(F.col("_r.value").isNotNull())
            .select("partition", "key", F.col("_r.offset").alias("offset"), F.col("_r.ts").alias("ts"),
                    F.col("_r.value").alias("value")))


def commit_regressions(commits: DataFrame) -> DataFrame:
    """Commits whose offset is lower than that of the group's commit just before."""
    key = ["group_id", "topic", "partition", "committed_at", "committed_offset"]
    w = Window.partitionBy("group_id", "topic", "partition").orderBy("committed_at", "committed_offset")
    ordered = commits.select(*key).distinct().withColumn("previous_offset", F.lag("committed_offset").over(w))
    return ordered.where(F.col("committed_offset") < F.col("previous_offset"))


def stamped_delays(records: DataFrame) -> DataFrame:
    """Records keyed ``timestamp:<ms>``, with the stamp and ``ts`` minus stamp."""
    stamp = parse_stamp(decode_utf8("key"))
    out = records.select(*PARTITION_KEY, "offset", epoch_millis("ts").alias("_ms"), stamp.alias("stamp_ms"))
    return (out.where(F.col("stamp_ms").isNotNull())
            .withColumn("delay_ms", F.try_subtract(F.col("_ms"), F.col("stamp_ms"))).drop("_ms"))


def late_messages(records: DataFrame, min_delay_ms: int = 60_000) -> DataFrame:
    """Stamped records whose stamp trails the record time by more than ``min_delay_ms``."""
    return stamped_delays(records).where(F.col("delay_ms") > F.lit(min_delay_ms))


def stream_lag(records: DataFrame) -> DataFrame:
    """Per topic and 2-second interval of the producer stamp, how late its records arrived.

    ``late_records`` arrived at or after the interval's end, the last of them
    ``max_lag_ms`` after it (0 when none did). Keys with a negative stamp or none
    are left out.
    """
    stamp = parse_stamp(decode_utf8("key"))
    stamped = records.select("topic", floor_div(stamp, BATCH_MILLIS).alias("interval_id"), batch_of("ts").alias("_arrived_in"),
                             epoch_millis("ts").alias("_ms"), F.startswith(decode_utf8("key"), F.lit("timestamp:-")).alias("_negative"))
    late = F.col("_arrived_in") > F.col("interval_id")
    # The end is computed for late records only: that of a stamp near the 64-bit limit does not exist.
    lag = F.when(late, F.col("_ms") - (F.col("interval_id") + 1) * BATCH_MILLIS)
    return (stamped.where(F.col("interval_id").isNotNull() & ~F.col("_negative")).groupBy("topic", "interval_id")
            .agg(F.count(F.lit(1)).alias("records"), F.count_if(late).alias("late_records"),
                 F.coalesce(F.max(lag), F.lit(0)).cast("long").alias("max_lag_ms")))


def producer_delay_stats(records: DataFrame) -> DataFrame:
    """Per topic: stamped records and the min, nearest-rank p50 and p99, max and
    mean of their delay.

    Percentiles are exact, see ``nearest_ranks``.
    """
    d = stamped_delays(records)
    totals = d.groupBy("topic").agg(
        F.count(F.lit(1)).alias("stamped"), F.min("delay_ms").alias("min_ms"),
        F.max("delay_ms").alias("max_ms"), F.avg("delay_ms").alias("mean_ms"))
    ranked = nearest_ranks(d, ["topic"], "delay_ms", {"p50_ms": 50, "p99_ms": 99})
    return totals.join(ranked, "topic", "left").select(
        "topic", "stamped", "min_ms", "p50_ms", "p99_ms", "max_ms", "mean_ms")


def _first_bad_utf8(data):
    """Byte position of the first ill-formed UTF-8 sequence of each value."""
    import pandas as pd

    def pos(b):
        try:
            bytes(b).decode("utf-8")
            return None
        except UnicodeDecodeError as e:
            return e.start
    return pd.Series([pos(b) for b in data], dtype="Int32")


first_bad_utf8 = F.pandas_udf(_first_bad_utf8, T.IntegerType())


def invalid_utf8_fields(records: DataFrame) -> DataFrame:
    """Records whose key or value bytes are not well-formed UTF-8.

    Spark's validity check filters each field first; only the ill-formed
    values (a small share) go to the vectorized helper that finds the first
    bad byte.
    """
    def bad(field: str) -> DataFrame:
        data = F.col(field)
        return (records.where(data.isNotNull() & ~F.is_valid_utf8(data.cast("string")))
                .select(*PARTITION_KEY, "offset", F.lit(field).alias("field"), data.alias("data")))

    both = bad("key").unionByName(bad("value"))
    return both.select(*PARTITION_KEY, "offset", "field", F.length("data").cast("int").alias("bytes"),
                       first_bad_utf8("data").alias("bad_at"))


def batch_throughput(records: DataFrame) -> DataFrame:
    """Records, payload bytes, tokens and null payloads per topic and 2-second batch.

    ``records`` has ``bytes`` and ``tokens`` of each payload; both are null for a null payload.
    """
    return (records.select("topic", batch_of("ts").alias("batch_id"), "bytes", "tokens")
            .groupBy("topic", "batch_id").agg(
                F.count(F.lit(1)).alias("records"),
                F.sum(F.coalesce("bytes", F.lit(0))).cast("long").alias("bytes"),
                F.sum(F.coalesce("tokens", F.lit(0))).cast("long").alias("tokens"),
                F.sum(F.col("bytes").isNull().cast("long")).alias("null_values")))


def renumbered(records: DataFrame) -> DataFrame:
    """Records with ``new_offset``: 0, 1, 2 and so on in each partition, in the order of their offsets.

    Records are counted by chunks of offsets, so that a partition is numbered in several tasks.
    """
    chunked = records.withColumn("_chunk", floor_div("offset", OFFSET_CHUNK))
    before = Window.partitionBy(*PARTITION_KEY).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = (chunked.groupBy(*PARTITION_KEY, "_chunk").agg(F.count(F.lit(1)).alias("_n"))
              .select(*PARTITION_KEY, "_chunk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")))
    place = F.row_number().over(Window.partitionBy(*PARTITION_KEY, "_chunk").orderBy("offset"))
    return (chunked.withColumn("_place", place).join(starts, [*PARTITION_KEY, "_chunk"])
            .withColumn("new_offset", (F.col("_start") + F.col("_place") - 1).cast("long")).drop("_chunk", "_place", "_start"))


def moved_positions(commits: DataFrame, moved: DataFrame, topics: DataFrame) -> DataFrame:
    """Each group's position after its records got new offsets: it reads what it would have read before.

    ``moved`` has ``offset`` and ``new_offset`` of every record. A position outside the
    partition's old offsets resumes at the end.
    """
    declared = commits.join(catalog(topics.select("topic", "partitions")), "topic").where((F.col("partition") >= 0) & (F.col("partition") < F.col("partitions")))
    positions = latest_commits(declared).join(catalog(offset_bounds(moved)), PARTITION_KEY, "left")
    in_range = F.coalesce(F.col("committed").between(F.col("earliest"), F.col("latest")), F.lit(False))
    # The first record at or after a position has its new offset. It lies in the position's own chunk or opens a later one.
    chunks = moved.groupBy(*PARTITION_KEY, floor_div("offset", OFFSET_CHUNK).alias("_chunk")).agg(F.min("new_offset").alias("_first"))
    asked = positions.where(in_range).select("group_id", *PARTITION_KEY, "committed", floor_div("committed", OFFSET_CHUNK).alias("_at"))
    later = asked.join(chunks, PARTITION_KEY).where(F.col("_chunk") > F.col("_at")).select("group_id", *PARTITION_KEY, F.col("_first").alias("_new"))
    own = (moved.withColumn("_at", floor_div("offset", OFFSET_CHUNK)).join(asked, [*PARTITION_KEY, "_at"]).where(F.col("offset") >= F.col("committed"))
           .select("group_id", *PARTITION_KEY, F.col("new_offset").alias("_new")))
    found = later.union(own).groupBy("group_id", *PARTITION_KEY).agg(F.min("_new").alias("_new"))
    records = F.coalesce("records", F.lit(0)).cast("long")
    return (positions.withColumn("in_range", in_range).join(found, ["group_id", *PARTITION_KEY], "left")
            .withColumn("new_position", F.coalesce("_new", records))
            .select("group_id", *PARTITION_KEY, F.col("committed").alias("old_position"), "in_range", "new_position", (records - F.col("new_position")).alias("unread")))
