"""Burst detection: words whose recent frequency jumps above their usual level.

Counts are taken per window of record time (default one minute, i.e. thirty
2-second batches). A word's usual level at a window is its mean count over all
earlier windows of the topic, zero windows included: its cumulative count
before the window divided by the number of windows elapsed since the topic's
first window. Under a Poisson model with that mean, a window is a burst when
its count is at least ``min_count``, at least ``ratio`` times the usual level,
and ``score = (n - level) / sqrt(level + 1)`` is at least ``min_score``.

Each word's running sum is ordered over its own windows (at most one row per
window), so the work per word is bounded by elapsed time, not by its volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ..functions import floor_div, epoch_millis


def word_bursts(tokens: DataFrame, window_ms: int = 60_000, min_count: int = 5,
                ratio: float = 4.0, min_score: float = 3.0) -> DataFrame:
    """``window_start, word, n, level, score`` for every burst.

    ``tokens`` holds ``ts`` and ``word`` (one row per non-empty token).
    """
    windowed = tokens.select(floor_div(epoch_millis("ts"), window_ms).alias("_w"), "word")
    counts = windowed.groupBy("_w", "word").agg(F.count(F.lit(1)).alias("n"))
    start = counts.agg(F.min("_w")).scalar()
    w = Window.partitionBy("word").orderBy("_w").rowsBetween(Window.unboundedPreceding, -1)
    elapsed = F.col("_w") - start
    level = F.when(elapsed > 0, F.coalesce(F.sum("n").over(w), F.lit(0)) / elapsed).otherwise(F.lit(0.0))
    scored = counts.withColumn("level", level).withColumn(
        "score", (F.col("n") - F.col("level")) / F.sqrt(F.col("level") + F.lit(1.0)))
    bursts = scored.where((F.col("n") >= F.lit(min_count))
                          & (F.col("n") >= F.lit(ratio) * F.col("level"))
                          & (F.col("score") >= F.lit(min_score))
                          & (elapsed > 0))
    return bursts.select(F.timestamp_millis(F.col("_w") * F.lit(window_ms)).alias("window_start"),
                         "word", "n", "level", "score")
