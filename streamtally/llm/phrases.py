"""Phrases of a language: words that stand together far more often than their parts allow.

Only the longest windows are counted: every word with the words that follow it in its piece of
text, padded at the piece's end. Sums over ever shorter prefixes of these windows are the counts
of all shorter phrases, so no text is cut into phrases of each length.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from .corpus import Workspace, freed_shuffles

BREAKS = r"[.,;:!?\x0A-\x0D]"
GAPS = r"[\x20\x09]+"
NO_LANGUAGE = "und"
# Large enough for the square of any count times the score's unit.
WHOLE = "decimal(38,0)"


@dataclass(frozen=True)
class Settings:
    """Phrases have 2 to ``longest`` words and occur ``least`` times or more.

    One is dropped for a longer one that has ``covered`` % of its occurrences. Each language
    gives its ``top`` phrases. Windows are counted in ``passes`` over the texts, each for its
    share of first words, which bounds what is on disk at once.
    """

    longest: int = 3
    least: int = 10
    covered: int = 50
    top: int = 2000
    passes: int = 2


def windows(documents: DataFrame, longest: int) -> DataFrame:
    """``lang, w0, w1, ...``: each word with its followers in its piece; empty beyond the end."""
    text = F.col("text")
    # Both do the same where every character is one byte; the first is faster.
    lower = F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    pieces = documents.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), F.explode(F.split(lower, BREAKS)).alias("piece"))
    words = pieces.select("lang", F.array_remove(F.split("piece", GAPS), "").alias("w")).where(F.size("w") > 0)
    padded = F.concat("w", F.array_repeat(F.lit(""), longest - 1))
    led = [F.slice(padded, k + 1, F.size("w")).alias(f"w{k}") for k in range(longest)]
    return words.select("lang", F.inline(F.arrays_zip(*led)))


def phrase_counts(documents: DataFrame, settings: Settings = Settings()) -> tuple[DataFrame, DataFrame]:
    """``lang, words, f`` of the phrases of 1 to ``longest`` words that occur often enough, and ``lang, n`` with all words."""
    s, space = settings, Workspace(documents.sparkSession, "phrases")
    names = [f"w{k}" for k in range(s.longest)]
    parts = []
    with freed_shuffles(documents.sparkSession):
        for k in range(s.passes):
            share = windows(documents, s.longest).where(F.pmod(F.xxhash64("w0"), F.lit(s.passes)) == k)
            # The language travels with the first word, from which a line end sets it apart: no word has one.
            counted = share.withColumn("w0", F.concat("lang", F.lit("\n"), "w0")).groupBy(*names).agg(F.count(F.lit(1)).alias("f"))
            # The longest windows have their counts already; both branches read the same shuffle.
            shorter = counted.rollup(*names[:-1]).agg(F.sum("f").alias("f"))
            sums = counted.unionByName(shorter, allowMissingColumns=True).where(F.col("w1").isNull() | (F.col("f") >= s.least))
            parts.append(space.write(sums, f"sums{k}"))
    # Null stands for the words that a sum leaves out, an empty word for the end of a piece. Windows over such
    # an end go only now: before the shuffle, a filter would reach one of the branches and part them.
    word = F.substring_index("w0", "\n", -1)
    found = reduce(DataFrame.union, parts).where("w0 IS NOT NULL").select(
        F.substring("w0", F.lit(1), F.length("w0") - F.length(word) - 1).alias("lang"),
        F.filter(F.array(word, *names[1:]), lambda w: w.isNotNull()).alias("words"), "f").where(~F.array_contains("words", ""))
    return found.where(F.col("f") >= s.least), found.where(F.size("words") == 1).groupBy("lang").agg(F.sum("f").alias("n"))


def _score(a: Column, l: Column, r: Column) -> Column:
    """Millionths of the phrase's count squared in the product of its parts' counts, rounded down without any error."""
    a, l, r = (c.cast("decimal(19,0)") for c in (a, l, r))
    return F.call_function("div", (a * a).cast(WHOLE) * F.lit(1_000_000).cast("decimal(7,0)"), (l * r).cast(WHOLE)).cast("long")


def phrases(documents: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the best phrases of each language.

    Texts are lower-cased (A-Z), cut into pieces at punctuation marks and line ends, and these
    into words at spaces and tabs. Null texts have no words; a null ``lang`` is ``und``. ``a`` is
    the phrase's count, ``l`` and ``r`` are those of its two parts at the cut that scores lowest,
    the earliest of equals. ``n`` counts all words of the language. Ties in score go to the more
    frequent phrase, then to the one that comes first in byte order.
    """
    s = settings
    counted, totals = phrase_counts(documents, s)
    known = counted.select("lang", F.array_join("words", " ").alias("phrase"), "f")
    candidates = counted.where(F.size("words") > 1)
    size = F.size("words")
    cuts = candidates.select("lang", "words", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k")).select(
        "lang", F.array_join("words", " ").alias("phrase"), "a", "k", F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("left"),
        F.array_join(F.slice("words", F.col("k") + 1, size - F.col("k")), " ").alias("right"))
    # A part occurs at least as often as its phrase, so its count is always known.
    scored = (cuts.join(known.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l")), ["lang", "left"])
              .join(known.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r")), ["lang", "right"])
              .withColumn("score", _score(F.col("a"), F.col("l"), F.col("r")))
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    # The shorter phrases inside each longer one, with the count of the most frequent longer one.
    inside = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda m: F.transform(
        F.sequence(F.lit(1), size - m + 1), lambda at: F.array_join(F.slice("words", at, m), " "))))
    covers = (candidates.where(size > 2).select("lang", F.explode(inside).alias("phrase"), "f")
              .groupBy("lang", "phrase").agg(F.max("f").alias("longer")))
    kept = scored.join(covers, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < s.covered * F.col("a"), F.lit(True)))
    best = Window.partitionBy("lang").orderBy(F.col("cut.score").desc(), F.col("a").desc(), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= s.top)
    return ranked.join(F.broadcast(totals), "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
