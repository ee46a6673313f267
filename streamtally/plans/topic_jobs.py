"""Jobs over topic records: ingestion, positions, reads, publishing and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions import decode_utf8, token_count
from ..operators import records as rec
from ..operators import read_delay, sketches, topics as top
from ..schemas import MOVED_RECORDS, RECORDS
from ..session import new_work_dir
from ..sources import Tables
from ..sources.sinks import stamped_key, topic_publish


def _declared(spark: SparkSession, folder: str, topic: str | None = None,
              columns: tuple | None = None) -> DataFrame:
    """Declared records carrying only the record key and ``columns``."""
    t = Tables(spark, folder)
    return rec.declared_records(t.messages, t.topics, topic, columns)


def ingest_messages(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Land raw topic rows into a clean records table partitioned by topic.

    Rows of unknown topics, undeclared partitions or negative offsets go to a
    quarantine; replayed copies are removed, and running the job again with the
    same ``work`` folder adds only what is new. Returns the records table.
    """
    t = Tables(spark, folder)
    work = work or new_work_dir(spark, "ingest_messages")
    records_path, quarantine_path = f"{work}/records", f"{work}/quarantine"
    rec.ingest_messages(t.messages, t.topics, records_path, quarantine_path)
    return spark.read.schema(RECORDS).parquet(records_path).select(*RECORDS.fieldNames())


def message_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows that ingestion rejects, one per record key with reason and copies."""
    t = Tables(spark, folder)
    return rec.message_quarantine(t.messages, t.topics)


def topic_offset_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Per declared partition: earliest offset, next offset to write, records held."""
    return top.offset_bounds(_declared(spark, folder, columns=()))


def topic_read_bounded(spark: SparkSession, folder: str, topic: str = "wordfeed", max_read: int = 10_000,
                       partitions: list[int] | None = None) -> DataFrame:
    """At most ``max_read`` records from the start of each chosen partition.

    A chosen partition outside the topic's declared partitions fails the job.
    """
    t = Tables(spark, folder)
    if partitions is not None:
        declared = t.topics.where(F.col("topic") == topic).select("partitions").first()
        if declared is None or any(p < 0 or p >= declared[0] for p in partitions):
            raise ValueError(f"partitions {partitions} cannot be read from topic {topic!r}")
    # The record keys tell where to stop; only payloads up to there are deduplicated.
    keys = top.read_bounded(rec.declared_records(t.messages, t.topics, topic, columns=()), max_read, partitions)
    within = top.up_to(t.messages, keys)
    return rec.decoded(rec.declared_records(within, t.topics, topic, columns=("key", "value")), "partition", "offset")


def topic_values(spark: SparkSession, folder: str, topic: str = "chatter") -> DataFrame:
    """Every record payload of a topic as text, without its key."""
    return rec.decoded(_declared(spark, folder, topic, ("value",)), "partition", "offset", key=False)


def mirror_topic(spark: SparkSession, folder: str, source: str = "chatter", target: str = "chatter-mirror",
                 fmt: str = "parquet", **options) -> DataFrame:
    """Copy every record of one topic to another as string key/value messages.

    With ``fmt="kafka"`` the messages go to the broker with acknowledgement
    from all replicas (``options`` pass through); otherwise they are appended
    to a folder sink below the shared folder. Returns the messages with the
    source partition and offset of each.
    """
    records = _declared(spark, folder, source, ("key", "value"))
    out = records.select(F.lit(target).alias("topic"), decode_utf8("key").alias("key"),
                         decode_utf8("value").alias("value"), F.col("partition").alias("src_partition"),
                         F.col("offset").alias("src_offset"))
    if fmt == "kafka":
        topic_publish(out, target, fmt="kafka", **options)
        return out
    sink = f"{new_work_dir(spark, 'mirror_topic')}/{target}"
    out.write.mode("append").parquet(sink)
    return spark.read.parquet(sink).select("topic", "key", "value", "src_partition", "src_offset")


def publish_lines_stamped(spark: SparkSession, folder: str, topic: str = "lines", fmt: str = "parquet",
                          **options) -> DataFrame:
    """Forward socket lines to a topic keyed ``timestamp:<arrival epoch ms>``.

    Every line is one message, repeats included. With ``fmt="kafka"`` they go
    to the broker with acknowledgement from all replicas; otherwise to a folder
    sink. Returns the messages with their arrival time.
    """
    lines = Tables(spark, folder).socket_lines
    out = lines.select(F.lit(topic).alias("topic"), stamped_key("arrived").alias("key"),
                       F.col("value"), F.col("arrived"))
    if fmt == "kafka":
        topic_publish(out, topic, fmt="kafka", **options)
        return out
    sink = f"{new_work_dir(spark, 'publish_lines_stamped')}/{topic}"
    out.write.mode("append").parquet(sink)
    return spark.read.parquet(sink).select("topic", "key", "value", "arrived")


def topic_from_offsets(spark: SparkSession, folder: str, topic: str = "wordfeed",
                       group: str = "tally-main") -> DataFrame:
    """Resume a consumer group from each partition's last committed position."""
    t = Tables(spark, folder)
    commits = t.consumer_commits.where((F.col("group_id") == group) & (F.col("topic") == topic))
    starts = top.latest_commits(commits).select("topic", "partition", F.col("committed").alias("start"))
    # Copies of a record do not move a partition's bounds, so the rest is cut off before deduplication.
    ahead = top.from_offsets(t.messages.where(F.col("topic") == topic), starts)
    return rec.decoded(rec.declared_records(ahead, t.topics, topic, columns=("key", "value")), "partition", "offset")


def consumer_lag(spark: SparkSession, folder: str) -> DataFrame:
    """How far each group's latest commit trails each partition's end."""
    t = Tables(spark, folder)
    return top.consumer_lag(t.consumer_commits, rec.declared_records(t.messages, t.topics, columns=()))


def consumer_read_delay(spark: SparkSession, folder: str) -> DataFrame:
    """How long records wait until each consumer group has read them."""
    t = Tables(spark, folder)
    return read_delay.consumer_read_delay(_declared(spark, folder, columns=("ts",)), t.consumer_commits)


def migrate_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Move all topics to a cluster where offsets start at 0, and translate the groups' positions.

    The records are written first, each once with its new offset, then the new positions.
    """
    t, work = Tables(spark, folder), new_work_dir(spark, "migrate_topics")
    top.renumbered(rec.declared_records(t.messages, t.topics)).write.partitionBy("topic").parquet(f"{work}/records")
    moved = spark.read.schema(MOVED_RECORDS).parquet(f"{work}/records")
    top.moved_positions(t.consumer_commits, moved, t.topics).write.parquet(f"{work}/positions")
    return spark.read.parquet(f"{work}/positions")


def partition_skew(spark: SparkSession, folder: str) -> DataFrame:
    """Records, bytes and share of its topic for every declared partition."""
    t = Tables(spark, folder)
    return top.partition_skew(rec.declared_records(t.messages, t.topics, columns=(F.length("value").alias("bytes"),)), t.topics)


def hot_keys(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The 20 most frequent keys of each topic with their share of records."""
    return top.hot_keys(_declared(spark, folder, columns=("key",)), k)


def offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Missing offset ranges inside each partition."""
    return top.offset_gaps(_declared(spark, folder, columns=()))


def duplicate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Records landed more than once, with copies and whether copies differ."""
    return top.duplicate_deliveries(Tables(spark, folder).messages)


def latest_value_per_key(spark: SparkSession, folder: str, topic: str = "notes") -> DataFrame:
    """Compacted view of a keyed topic: latest value per partition and key."""
    return top.latest_value_per_key(_declared(spark, folder, topic))


def commit_regressions(spark: SparkSession, folder: str) -> DataFrame:
    """Commits that moved a group's position backward."""
    return top.commit_regressions(Tables(spark, folder).consumer_commits)


def late_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose producer stamp trails the record time by more than a minute."""
    return top.late_messages(_declared(spark, folder, columns=("ts", "key")))


def stream_lag_per_interval(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic and 2-second interval of the producer stamp, how late its records arrived.

    Shows how long the watermark of a job in event time has to wait.
    """
    return top.stream_lag(_declared(spark, folder, columns=("ts", "key")))


def producer_delay_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic distribution of producer-stamp delay."""
    return top.producer_delay_stats(_declared(spark, folder, columns=("ts", "key")))


def invalid_utf8_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose key or value bytes are not well-formed UTF-8."""
    return top.invalid_utf8_fields(_declared(spark, folder, columns=("key", "value")))


def batch_throughput(spark: SparkSession, folder: str) -> DataFrame:
    """Records, bytes, tokens and null payloads per topic and 2-second batch."""
    sizes = F.length("value").alias("bytes"), token_count(decode_utf8("value")).alias("tokens")
    return top.batch_throughput(_declared(spark, folder, columns=("ts", *sizes)))


def approx_message_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, p90 and p99 of tokens per record for each topic."""
    return sketches.length_quantiles(_declared(spark, folder, columns=(sketches.text_length(decode_utf8("value")).alias("tokens"),)))
