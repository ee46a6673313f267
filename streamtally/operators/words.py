"""Tokens and word counts.

Counting is ``explode`` then ``groupBy(...).count()``: Spark aggregates
partially on the map side, so a word that makes up a third of all tokens is
combined within each task before the shuffle and never lands as raw rows on
one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ..functions import batch_of, decode_utf8, floor_div, epoch_micros, split_tokens
from .cells import scan_column


def tokenize(df: DataFrame, text: str = "value", keep: tuple = ("partition", "offset")) -> DataFrame:
    """One row per token: the kept columns, ``pos`` (0-based) and ``word``."""
    return df.select(*keep, F.posexplode(split_tokens(text)).alias("pos", "word"))


def words(df: DataFrame, text: str = "value", keep: tuple = (), non_empty: bool = False) -> DataFrame:
    """One row per token with the kept columns; optionally without empty tokens."""
    out = df.select(*keep, F.explode(split_tokens(text)).alias("word"))
    return out.where(F.col("word") != F.lit("")) if non_empty else out


def word_count(df: DataFrame, text: str = "value", by: tuple = (), non_empty: bool = False) -> DataFrame:
    """Occurrences of each token, per ``by`` columns: ``*by, word, n``."""
    return (words(df, text, keep=by, non_empty=non_empty)
            .groupBy(*by, "word").agg(F.count(F.lit(1)).alias("n")))


def with_batch(df: DataFrame, ts: str = "ts") -> DataFrame:
    """Add ``batch_id``: the 2-second interval of ``ts``."""
    return df.withColumn("batch_id", batch_of(ts))


def with_arrival_batch(df: DataFrame, arrived: str = "arrived") -> DataFrame:
    """Add ``batch_id``: floor(epoch microseconds / 2,000,000) of arrival."""
    return df.withColumn("batch_id", floor_div(epoch_micros(arrived), 2_000_000))


def batch_word_count(df: DataFrame, text: str = "value", non_empty: bool = False) -> DataFrame:
    """Counts within each batch; nothing carries over: ``batch_id, word, n``."""
    return word_count(df, text, by=("batch_id",), non_empty=non_empty)


def batch_distinct_words(df: DataFrame, text: str = "value") -> DataFrame:
    """Distinct tokens of each batch holding a record, 0 for a batch without tokens.

    ``explode_outer`` keeps a null word for token-less records, so their batch
    stays present and counts 0; distinct counting is two hash aggregates.
    """
    exploded = df.select("batch_id", F.explode_outer(split_tokens(text)).alias("word"))
    per_word = exploded.groupBy("batch_id", "word").agg(F.lit(1).alias("_one"))
    return per_word.groupBy("batch_id").agg(F.count("word").alias("n_words"))


def collocations(df: DataFrame, text: str = "value") -> DataFrame:
    """``first, second, n, lift``: neighbouring words of a text, empty tokens left out.

    ``lift`` is how many times more often the pair occurs than if its two words
    met by chance. Pairs are counted first; a word's own totals are sums over
    the distinct pairs.
    """
    tokens = df.select(F.filter(split_tokens(text), lambda t: t != F.lit("")).alias("_t")).where(F.size("_t") > 1)
    pairs = tokens.select(F.inline(F.arrays_zip(
        F.slice("_t", 1, F.size("_t") - 1).alias("first"), F.slice("_t", 2, F.size("_t") - 1).alias("second"))))
    counted = pairs.groupBy("first", "second").agg(F.count(F.lit(1)).alias("n"))
    firsts = counted.groupBy("first").agg(F.sum("n").alias("_f"))
    seconds = counted.groupBy("second").agg(F.sum("n").alias("_s"))
    every = counted.agg(F.sum("n")).scalar()
    lift = F.col("n").cast("double") * every / (F.col("_f").cast("double") * F.col("_s"))
    return counted.join(firsts, "first").join(seconds, "second").select("first", "second", "n", lift.alias("lift"))


def top_words(counts: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words (ties by code point order): ``rank, word, n``.

    ``orderBy`` plus ``limit`` plans as a per-task top-k merged once; the rank is
    then numbered over at most ``k`` rows.
    """
    top = counts.orderBy(F.col("n").desc(), F.col("word").asc()).limit(k)
    w = Window.orderBy(F.col("n").desc(), F.col("word").asc())
    return top.select(F.row_number().over(w).alias("rank"), "word", "n")


def table_word_count(cells: DataFrame, spec: str) -> DataFrame:
    """Words of one table column ``family:qualifier``, each row's newest value
    there read as UTF-8 text: ``word, n``. Only that column is read."""
    newest = scan_column(cells, spec)
    return word_count(newest.select(decode_utf8("value").alias("value")))
