"""Quality rules for documents and for the hosts that they come from.

A document fails by itself if it is very short or mostly repeats itself. Hosts are judged by
the share of their documents that fail any rule. A host with few documents says little about
itself, so its share is drawn towards that of all hosts by a beta prior fitted to them; then
each host's verdict goes back to its documents.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from .corpus import WORD_GAP, written

WINDOW = 8


@dataclass(frozen=True)
class Limits:
    """A document breaks a rule beyond these; a host goes when its drawn share exceeds ``host_failures``."""

    least_words: int = 20
    repeat_percent: int = 30
    symbol_percent: int = 10
    line_percent: int = 30
    host_failures: float = 0.5


def _bind(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _window_hashes(words: Column) -> Column:
    """A hash for each run of ``WINDOW`` words."""
    def runs(hashes: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(hashes) - WINDOW),
                           lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)]))

    return _bind(F.transform(words, lambda w: F.xxhash64(w)), runs)


def _covered(hashes: Column) -> Column:
    """Words inside windows whose hash occurs twice or more."""
    def positions(places: Column) -> Column:
        def repeated(i: Column) -> Column:
            own = F.get(places, i)["hash"]
            return (own == F.get(places, i - 1)["hash"]) | (own == F.get(places, i + 1)["hash"])
        kept = F.filter(F.sequence(F.lit(0), F.size(places) - 1), lambda i: F.coalesce(repeated(i), F.lit(False)))
        return F.sort_array(F.transform(kept, lambda i: F.get(places, i)["at"]))

    def words(starts: Column) -> Column:
        new = F.transform(starts, lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - at, F.lit(WINDOW))))
        return F.aggregate(new, F.lit(0), lambda total, n: total + n)

    placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    return _bind(_bind(placed, positions), words)


def text_statistics(documents: DataFrame, host: str) -> DataFrame:
    """Counts over each whole text; null counts as empty.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_lines`` (with a word),
    ``n_dup_lines`` (equal to an earlier line) and ``n_repeat_words`` (in windows of eight words
    that occur twice or more in the text).
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.filter(F.split(text, WORD_GAP), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def repeated(hashes: Column) -> Column:
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(_covered(hashes))

    def counts(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            F.when(F.size(w) > WINDOW, _bind(_window_hashes(w), repeated)).otherwise(0).cast("long").alias("n_repeat_words"))

    def line_counts(found: Column) -> Column:
        return F.struct(F.size(found).cast("long").alias("n_lines"),
                        (F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("n_dup_lines"))

    return (documents.select("doc_id", F.col(host).alias("host"), _bind(words, counts).alias("w"), _bind(lines, line_counts).alias("l"),
                             F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"))
            .select("doc_id", "host", "w.*", "n_symbols", "l.*"))


def host_verdicts(failures: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """``host, host_failures, host_kept`` from rows of ``host`` and ``failed``.

    The prior is the beta distribution with the mean and variance of the hosts' own shares,
    less the variance that counting alone would cause. Where hosts do not differ by more than
    that, the prior is as heavy as the mean host's documents.
    """
    hosts = failures.groupBy("host").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("failed").cast("long")).alias("bad"))
    mean = F.sum("bad") / F.sum("n")
    spread = F.sum(F.col("n") * F.pow(F.col("bad") / F.col("n"), 2)) / F.sum("n") - F.pow(mean, 2)
    prior = (hosts.agg(mean.alias("mean"), (spread - mean * (1 - mean) * F.count(F.lit(1)) / F.sum("n")).alias("variance"), F.avg("n").alias("size"))
             .select("mean", F.when(F.col("variance") > 0, F.greatest(F.lit(1.0), F.col("mean") * (1 - F.col("mean")) / F.col("variance") - 1))
                     .otherwise(F.col("size")).alias("weight")))
    # The prior is a single row.
    share = (F.col("bad") + F.col("mean") * F.col("weight")) / (F.col("n") + F.col("weight"))
    return (hosts.join(F.broadcast(prior)).select("host", share.alias("host_failures"))
            .withColumn("host_kept", F.col("host_failures") <= limits.host_failures))


def judged(documents: DataFrame, host: str = "source", limits: Limits = Limits()) -> DataFrame:
    """Each document's statistics, whether it fails by itself, its host's share and the verdict.

    Documents without a host form one group of their own. A document is ``kept`` if neither it
    nor its host fails.
    """
    n = F.col("n_words")
    base = (n < limits.least_words) | (100 * F.col("n_repeat_words") > limits.repeat_percent * n)
    failed = base | (100 * F.col("n_symbols") > limits.symbol_percent * F.col("word_chars")) | (
        100 * F.col("n_dup_lines") > limits.line_percent * F.col("n_lines"))
    counted = written(text_statistics(documents, host).withColumn("base_failed", base).withColumn("failed", failed), "quality-rules")
    verdicts = host_verdicts(counted, limits).withColumnRenamed("host", "its_host")
    return (counted.join(verdicts, F.col("host").eqNullSafe(F.col("its_host")), "left")
            .withColumn("kept", ~F.col("base_failed") & F.col("host_kept"))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
                    F.col("failed").alias("any_rule_failed"), "host_failures"))
