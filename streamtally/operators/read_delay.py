"""How long records wait for the consumer groups that read them.

A record is read by the first commit at or after it whose position lies past it. Groups rewind,
so positions do not simply rise with time. The commits of a group are therefore kept in a tree
of time blocks, each with the greatest position committed in it. A record climbs from its own
moment to the first later block that holds a position past it, and from there down to the
commit. Every step is an equi-join on the block, so no record meets all later commits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ..functions import epoch_micros
from .common import catalog, nearest_ranks
from .topics import PARTITION_KEY, offset_bounds

GROUP_KEY = ["group_id", *PARTITION_KEY]
# A block has up to 2 ** 12 parts, and five levels reach from a microsecond over all of time.
BITS, LEVELS = 12, 5


def _block(micros: str | Column, level: int) -> Column:
    return F.shiftright(micros, BITS * level)


def _blocks(commits: DataFrame) -> list[DataFrame]:
    """For each level from 1: ``block`` and its ``parts`` in order, each with its greatest position."""
    found, below = [], commits.groupBy(*GROUP_KEY, F.col("at").alias("part")).agg(F.max("committed_offset").alias("top"))
    for _ in range(LEVELS):
        found.append(below.groupBy(*GROUP_KEY, _block("part", 1).alias("block")).agg(
            F.sort_array(F.collect_list(F.struct("part", "top"))).alias("parts"), F.max("top").alias("top")))
        below = found[-1].select(*GROUP_KEY, F.col("block").alias("part"), "top")
    return [level.drop("top") for level in found]


def _step(rows: DataFrame, level: DataFrame, block: Column, open_: Column, least: Column, to: str) -> DataFrame:
    """Set ``to`` to the first part, from ``least`` on, of each open row's ``block`` with a position past the record."""
    # Rows that need no step get blocks that do not exist, many different ones, to keep them spread over tasks.
    asked = rows.withColumn("block", F.when(open_, block).otherwise(-1 - F.pmod("offset", F.lit(4096)))).withColumn("_least", least)
    past = F.filter("parts", lambda p: (p["part"] >= F.col("_least")) & (p["top"] > F.col("offset")))
    return (asked.join(level, [*GROUP_KEY, "block"], "left")
            .withColumn(to, F.when(open_, F.get(past, F.lit(0))["part"]).otherwise(F.col(to))).drop("block", "parts", "_least"))


def first_reads(records: DataFrame, commits: DataFrame) -> DataFrame:
    """``group_id, topic, partition, offset, ts, read_at`` for every record and every group that commits to its partition.

    ``read_at`` is the time of the first commit that reads the record, null if none does. Commits
    past the partition's end read nothing; a rewind does not make a record unread.
    """
    ends = catalog(offset_bounds(records).select(*PARTITION_KEY, "latest"))
    valid = (commits.join(ends, PARTITION_KEY).where(F.col("committed_offset").between(0, F.col("latest")))
             .select(*GROUP_KEY, "committed_offset", epoch_micros("committed_at").alias("at")))
    levels = _blocks(valid)
    none = F.lit(None).cast("long")
    rows = (records.select(*PARTITION_KEY, "offset", "ts").join(commits.select(*GROUP_KEY).distinct(), PARTITION_KEY)
            .withColumns({"_ts": epoch_micros("ts"), "_at": none, "_level": F.lit(0)}))
    for k, level in enumerate(levels, 1):
        least = F.col("_ts") if k == 1 else _block("_ts", k - 1) + 1
        rows = _step(rows, level, _block("_ts", k), F.col("_at").isNull(), least, "_at")
        rows = rows.withColumn("_level", F.when(F.col("_at").isNotNull() & (F.col("_level") == 0), k).otherwise(F.col("_level")))
    for k in range(LEVELS - 1, 0, -1):
        rows = _step(rows, levels[k - 1], F.col("_at"), F.col("_level") > k, F.lit(-1 << 62), "_at")
    return rows.select(*GROUP_KEY, "offset", "ts", F.timestamp_micros("_at").alias("read_at"))


def consumer_read_delay(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Per group and partition: records, unread ones, and the median, 99th percentile and greatest delay in milliseconds."""
    delay = F.unix_millis("read_at") - F.unix_millis("ts")
    waited = first_reads(records, commits).select(*GROUP_KEY, delay.alias("delay_ms"))
    totals = waited.groupBy(*GROUP_KEY).agg(
        F.count(F.lit(1)).alias("records"), F.count_if(F.col("delay_ms").isNull()).alias("unread"), F.max("delay_ms").alias("max_ms"))
    ranks = nearest_ranks(waited, GROUP_KEY, "delay_ms", {"p50_ms": 50, "p99_ms": 99})
    return totals.join(ranks, GROUP_KEY, "left").select(*GROUP_KEY, "records", "unread", "p50_ms", "p99_ms", "max_ms")
