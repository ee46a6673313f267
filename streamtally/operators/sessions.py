"""Sessions of the devices that send records.

Records of a device that are less than a pause apart belong together, so all records in one slot
of time as long as the pause do. Counting by slots first leaves a busy device with few rows, and
slots that were counted at different times simply add up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql import types as T

from ..functions import decode_utf8, epoch_micros, floor_div, parse_stamp, split_tokens

SLOTS = T.StructType([
    T.StructField("device", T.BinaryType()), T.StructField("slot", T.LongType()), T.StructField("topics", T.ArrayType(T.StringType())),
    T.StructField("first", T.LongType()), T.StructField("last", T.LongType()),
    T.StructField("records", T.LongType()), T.StructField("words", T.LongType()),
])


def device_slots(records: DataFrame, pause_seconds: int) -> DataFrame:
    """What each device sent in each slot of ``pause_seconds``; times are epoch microseconds.

    A device is a record key that is no producer stamp.
    """
    tokens = F.filter(split_tokens(decode_utf8("value")), lambda token: token != "")
    sent = (records.where(F.col("key").isNotNull() & parse_stamp(decode_utf8("key")).isNull())
            .select(F.col("key").alias("device"), "topic", epoch_micros("ts").alias("_at"), F.size(tokens).alias("_words")))
    return sent.groupBy("device", floor_div("_at", pause_seconds * 1_000_000).alias("slot")).agg(
        F.collect_set("topic").alias("topics"), F.min("_at").alias("first"), F.max("_at").alias("last"),
        F.count(F.lit(1)).alias("records"), F.sum("_words").alias("words"))


def device_sessions(slots: DataFrame, pause_seconds: int) -> DataFrame:
    """One row per device and session: a record belongs to the session before it if it follows within the pause.

    ``slots`` may have several rows for a device and slot, from records that came at different times.
    """
    def all_topics():
        return F.array_distinct(F.flatten(F.collect_set("topics")))

    whole = slots.groupBy("device", "slot").agg(
        all_topics().alias("topics"), F.min("first").alias("first"), F.max("last").alias("last"),
        F.sum("records").alias("records"), F.sum("words").alias("words"))
    in_time = Window.partitionBy("device").orderBy("slot")
    starts = F.coalesce(F.col("first") - F.lag("last").over(in_time) > pause_seconds * 1_000_000, F.lit(True))
    numbered = (whole.withColumn("_starts", starts.cast("int"))
                .withColumn("_session", F.sum("_starts").over(in_time.rowsBetween(Window.unboundedPreceding, 0))))
    return numbered.groupBy("device", "_session").agg(
        F.timestamp_micros(F.min("first")).alias("started"), F.timestamp_micros(F.max("last")).alias("ended"),
        F.sum("records").alias("records"), F.size(all_topics()).cast("long").alias("topics"),
        F.sum("words").alias("words")).drop("_session")
