"""Estimates for streams too large to count exactly.

Distinct words per batch use Spark's DataSketches HLL (``hll_sketch_agg``):
partial sketches merge across tasks, so a batch's state never holds its
words, and a small set is kept as an exact list of coupons, so small batches
are counted exactly. Words enter the sketch as 64-bit hashes, because the
sketch skips empty strings and the empty token is a word.

Length quantiles use Spark's mergeable quantile summaries
(``percentile_approx``). Heavy hitters are counted exactly with partial
aggregation and filtered against the token total, which meets any error bound.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ..functions import split_tokens

# log2 of the sketch's registers: relative standard error about 1.04 / 2^7 (0.8%).
DISTINCT_LG_K = 14

# Rank accuracy of the quantile summaries: 1 / 10,000 of the records.
QUANTILE_ACCURACY = 10_000


def approx_distinct_words_per_batch(batched: DataFrame, text: str = "value") -> DataFrame:
    """``batch_id, n_est`` for every batch holding a record; 0 when it has no tokens."""
    exploded = batched.select("batch_id", F.explode_outer(split_tokens(text)).alias("word"))
    hashed = exploded.select("batch_id", F.when(F.col("word").isNotNull(), F.xxhash64("word")).alias("_h"))
    return hashed.groupBy("batch_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("_h", DISTINCT_LG_K)).cast("long").alias("n_est"))


def heavy_hitters(counts: DataFrame, share: float = 0.001) -> DataFrame:
    """Words making up at least ``share`` of all (non-empty) tokens: ``word, n_est``.

    The token total is a scalar subquery over the per-word counts.
    """
    total = counts.agg(F.sum("n")).scalar()
    return (counts.where(F.col("n") >= F.lit(share) * total)
            .select("word", F.col("n").alias("n_est")))


def text_length(text) -> Column:
    """Tokens of a text, as ``length_quantiles`` takes them."""
    return F.size(split_tokens(text))


def length_quantiles(records: DataFrame, length: str = "tokens", qs=(0.5, 0.9, 0.99)) -> DataFrame:
    """``topic, q, tokens``: approximate quantiles of ``length`` per topic."""
    agg = records.groupBy("topic").agg(
        F.percentile_approx(length, list(qs), QUANTILE_ACCURACY).alias("_qs"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("_qs").alias("tokens"))
    return agg.select("topic", F.inline(pairs)).select(
        "topic", F.col("q").cast("double"), F.col("tokens").cast("long"))
