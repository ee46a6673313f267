"""Words of any recent period, answered from one small summary per hour.

The summaries of hours can be merged, so a period of any length costs as much as it has hours,
however many words were sent in it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ..functions import floor_div
from .common import catalog
from .words import word_count

LENGTHS = (1, 6, 24, 72)
# An hour's summary leaves out words with less than one in this many of its words.
PRECISION = 10_000
SKETCH_LG = 13


def with_hour(records: DataFrame) -> DataFrame:
    """Add ``hour``: whole UTC hours since 1970 at ``ts``."""
    return records.withColumn("hour", floor_div(F.unix_seconds("ts"), 3600))


def hour_totals(records: DataFrame) -> DataFrame:
    """``hour, word, n`` of the words that matter in each hour, and a row with a null word and all words' number."""
    counts = word_count(records, by=("hour",), non_empty=True)
    totals = records.select("hour").distinct().join(counts.groupBy("hour").agg(F.sum("n").alias("_all")), "hour", "left").fillna(0, ["_all"])
    # One row per hour.
    frequent = counts.join(catalog(totals), "hour").where(F.col("n") * PRECISION >= F.col("_all")).select("hour", "word", "n")
    return frequent.union(totals.select("hour", F.lit(None).cast("string"), "_all"))


def hour_sketches(records: DataFrame) -> DataFrame:
    """``hour, words``: a sketch of the distinct words of each hour that has a record, null if it has no word."""
    counts = word_count(records, by=("hour",), non_empty=True)
    sketches = counts.groupBy("hour").agg(F.theta_sketch_agg("word", SKETCH_LG).alias("words"))
    return records.select("hour").distinct().join(sketches, "hour", "left")


def _periods(summaries: DataFrame, spans: int) -> DataFrame:
    """Each row once for every period that it belongs to: ``last`` hour, ``hours``, and how many periods of that length ago."""
    known = catalog(summaries.select(F.col("hour").alias("last")).distinct())
    steps = F.array(*[F.struct(F.lit(n).alias("hours"), F.lit(k).alias("ago"), F.lit(n * k + later).alias("later"))
                      for n in LENGTHS for k in range(spans) for later in range(n)])
    return (summaries.withColumn("_s", F.explode(steps)).withColumn("last", F.col("hour") + F.col("_s.later")).join(known, "last")
            .withColumns({"hours": F.col("_s.hours"), "ago": F.col("_s.ago")}).drop("_s"))


def _until():
    return F.timestamp_seconds((F.col("last") + 1) * 3600).alias("until")


def top_words_by_period(totals: DataFrame, least_share: float = 0.001) -> DataFrame:
    """``until, hours, word, n_est``: the words that make up ``least_share`` of a period, for each period that ends with an hour in ``totals``.

    Counts are too low by less than one in ``PRECISION`` of the period's words. A word is
    reported if it may reach the share.
    """
    sums = _periods(totals, 1).groupBy("last", "hours", "word").agg(F.sum("n").alias("n_est"))
    every = F.max(F.when(F.col("word").isNull(), F.col("n_est"))).over(Window.partitionBy("last", "hours"))
    return (sums.withColumn("_all", every).where(F.col("word").isNotNull() & (F.col("n_est") >= F.col("_all") * (least_share - 1 / PRECISION)))
            .select(_until(), "hours", "word", "n_est"))


def vocabulary_by_period(sketches: DataFrame) -> DataFrame:
    """``until, hours, words_est, new_est``: distinct words of each period, and those that the equally long period before did not have."""
    united = _periods(sketches, 2).groupBy("last", "hours").agg(
        *[F.theta_union_agg(F.when(F.col("ago") == k, F.col("words")), SKETCH_LG).alias(name) for k, name in enumerate(("now", "before"))])
    some = F.max(F.when(F.col("words").isNotNull() & (F.col("ago") == 0), 1)).alias("some")
    filled = _periods(sketches, 1).groupBy("last", "hours").agg(some)
    count = F.theta_sketch_estimate("now")
    new = F.theta_sketch_estimate(F.theta_difference("now", "before"))
    return united.join(filled, ["last", "hours"]).select(
        _until(), "hours", *[F.when(F.col("some") == 1, F.coalesce(x, count)).otherwise(0).cast("long").alias(n) for x, n in ((count, "words_est"), (new, "new_est"))])
