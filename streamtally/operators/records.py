"""Topic records: catalog checks, replay deduplication, decoding, quarantine.

A record is identified by (topic, partition, offset). Landed copies of one
record are exact copies, so removing them is a hash aggregate over all columns,
with no sort and no per-key state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..functions import decode_utf8, is_well_formed_utf8
from ..schemas import RECORDS
from .common import catalog, read_if_present

RECORD_KEY = ["topic", "partition", "offset"]


def _catalog(topics: DataFrame, topic: str | None) -> DataFrame:
    cat = topics.select("topic", "partitions")
    if topic is not None:
        cat = cat.where(F.col("topic") == F.lit(topic))
    return catalog(cat)


def declared_records(messages: DataFrame, topics: DataFrame, topic: str | None = None,
                     columns: tuple | None = None) -> DataFrame:
    """Rows of a declared topic and partition, one per (topic, partition, offset).

    Topic names match exactly (case and spaces matter). With ``topic`` given the
    filter reaches the Parquet scan. Landed copies of a record are exact
    copies, so deduplicating the record key together with only the ``columns``
    a job reads (default: all) gives the same records while the shuffle
    carries nothing else. ``columns`` may hold expressions, such as the length
    of a payload whose content is not needed.
    """
    if topic is not None:
        messages = messages.where(F.col("topic") == F.lit(topic))
    valid = (messages.join(_catalog(topics, topic), "topic")
             .where((F.col("partition") >= 0) & (F.col("partition") < F.col("partitions")))
             .drop("partitions"))
    if columns is not None:
        valid = valid.select(*RECORD_KEY, *[c for c in columns if not isinstance(c, str) or c not in RECORD_KEY])
    return valid.distinct()


def decoded(records: DataFrame, *keep: str, key: bool = True) -> DataFrame:
    """Records with key and value decoded as UTF-8 text (nulls stay null)."""
    cols = [F.col(c) for c in keep]
    if key:
        cols.append(decode_utf8("key").alias("key"))
    cols.append(decode_utf8("value").alias("value"))
    return records.select(*cols)


def rejection_reason(messages: DataFrame, topics: DataFrame) -> DataFrame:
    """Each raw row with the first reason ingestion rejects it, or null."""
    cat = catalog(topics.select("topic", "partitions"))
    joined = messages.join(cat, "topic", "left")
    reason = (F.when(F.col("partitions").isNull(), F.lit("unknown_topic"))
              .when((F.col("partition") < 0) | (F.col("partition") >= F.col("partitions")),
                    F.lit("bad_partition"))
              .when(F.col("offset") < 0, F.lit("bad_offset")))
    return joined.withColumn("reason", reason).drop("partitions")


def ingestable_records(messages: DataFrame, topics: DataFrame) -> DataFrame:
    """Clean records: declared topic and partition, offset >= 0, one per key,
    key and value decoded, and whether the value bytes were well-formed."""
    valid = rejection_reason(messages, topics).where(F.col("reason").isNull()).drop("reason").distinct()
    return valid.select(
        "topic", "partition", "offset", "ts",
        decode_utf8("key").alias("key"), decode_utf8("value").alias("value"),
        is_well_formed_utf8("value").alias("value_valid"))


def message_quarantine(messages: DataFrame, topics: DataFrame) -> DataFrame:
    """Rejected raw rows: one per (topic, partition, offset) with reason and copies."""
    return (rejection_reason(messages.select(*RECORD_KEY), topics)
            .where(F.col("reason").isNotNull())
            .groupBy(*RECORD_KEY, "reason").agg(F.count(F.lit(1)).alias("copies")))


def ingest_messages(messages: DataFrame, topics: DataFrame, records_path: str,
                    quarantine_path: str) -> None:
    """Land raw rows into the records table, partitioned by topic.

    New records are anti-joined with those already landed, so a rerun on the
    same input appends nothing. Rejected rows go whole to the quarantine folder,
    with their reason, so that they can be repaired and landed again.
    """
    spark = messages.sparkSession
    fresh = ingestable_records(messages, topics)
    landed = read_if_present(spark, records_path, RECORDS)
    if landed is not None:
        fresh = fresh.join(landed.select(*RECORD_KEY), RECORD_KEY, "left_anti")
    fresh.write.mode("append").partitionBy("topic").parquet(records_path)
    (rejection_reason(messages, topics).where(F.col("reason").isNotNull()).distinct()
     .write.mode("overwrite").parquet(quarantine_path))
