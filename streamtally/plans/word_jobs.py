"""Word jobs over topic records and table columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions import batch_of, decode_utf8
from ..operators import bursts, counters, periods, records as rec, reports, sketches, spellings, words
from ..schemas import BATCH_COUNTS
from ..session import new_work_dir
from ..sources import Tables
from ..sources.sinks import topic_publish, write_reports

DEFAULT_TOPIC = "wordfeed"


def topic_text(spark: SparkSession, folder: str, topic: str | None = DEFAULT_TOPIC,
               keep: tuple = (), reads: tuple = ()) -> DataFrame:
    """Declared records of a topic with the value decoded as text.

    ``keep`` are the columns (names or expressions) kept beside ``value``;
    ``reads`` names the record columns those expressions use. Only these reach
    the deduplicating shuffle.
    """
    t = Tables(spark, folder)
    named = tuple(k for k in keep if isinstance(k, str))
    records = rec.declared_records(t.messages, t.topics, topic, columns=("value", *named, *reads))
    return records.select(*keep, decode_utf8("value").alias("value"))


def batched_text(spark: SparkSession, folder: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """``batch_id, value`` of a topic's records, batch = 2-second interval of ``ts``."""
    return topic_text(spark, folder, topic, keep=(batch_of("ts").alias("batch_id"),), reads=("ts",))


def batch_counts(spark: SparkSession, folder: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Non-empty word counts per 2-second interval: the counters' deltas."""
    return words.batch_word_count(batched_text(spark, folder, topic), non_empty=True)


def tokenize(spark: SparkSession, folder: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """One row per token: partition, offset, position and word."""
    return words.tokenize(topic_text(spark, folder, topic, keep=("partition", "offset")))


def word_count(spark: SparkSession, folder: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Occurrences of each token over all records of a topic, the empty word included."""
    return words.word_count(topic_text(spark, folder, topic))


def print_counts(spark: SparkSession, folder: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """A topic's word counts as console lines in three styles.

    The lines are also written as a text export, one folder per style.
    """
    work = new_work_dir(spark, "print_counts")
    reports.count_lines(word_count(spark, folder, topic)).write.mode("overwrite").parquet(f"{work}/lines")
    lines = spark.read.parquet(f"{work}/lines")
    lines.select("style", "line").write.mode("overwrite").partitionBy("style").text(f"{work}/text")
    return lines


def top_words(spark: SparkSession, folder: str, topic: str = DEFAULT_TOPIC, k: int = 100) -> DataFrame:
    """The 100 most frequent non-empty words of a topic."""
    counts = words.word_count(topic_text(spark, folder, topic), non_empty=True)
    return words.top_words(counts, k)


def word_count_by_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each word per topic, over every topic of the catalog."""
    return words.word_count(topic_text(spark, folder, None, keep=("topic",)), by=("topic",))


def batch_word_count(spark: SparkSession, folder: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Counts within each 2-second interval, the empty word included."""
    return words.batch_word_count(batched_text(spark, folder, topic))


def batch_distinct_words(spark: SparkSession, folder: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Distinct tokens per 2-second interval holding a record; 0 without tokens."""
    return words.batch_distinct_words(batched_text(spark, folder, topic))


def approx_distinct_words_per_batch(spark: SparkSession, folder: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Estimated distinct tokens per 2-second interval (an HLL sketch per interval)."""
    return sketches.approx_distinct_words_per_batch(batched_text(spark, folder, topic))


def approx_top_words(spark: SparkSession, folder: str, topic: str = DEFAULT_TOPIC,
                     share: float = 0.001) -> DataFrame:
    """Words making up at least a thousandth of the topic's non-empty tokens."""
    counts = words.word_count(topic_text(spark, folder, topic), non_empty=True)
    return sketches.heavy_hitters(counts, share)


def counter_history(spark: SparkSession, folder: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Each word's counter after every interval in which it occurred."""
    cells = Tables(spark, folder).cells
    return counters.counter_history(cells, batch_counts(spark, folder, topic))


def _published(found: DataFrame, work: str, text: str = "message", fmt: str = "parquet", level: int = 9, **options) -> DataFrame:
    """Publish reports to topic ``statistics`` and return them.

    With ``fmt="kafka"`` they go to the broker; otherwise to a folder sink below ``work``, compressed at ``level``.
    """
    if fmt == "kafka":
        topic_publish(found, "statistics", fmt="kafka", value=text, **options)
        return found
    # The reports are read again here, so each task should hold little text at once.
    write_reports(found.withColumn("topic", F.lit("statistics")).withColumnRenamed(text, "value"), f"{work}/statistics", 32 << 20, level)
    return found.sparkSession.read.parquet(f"{work}/statistics").withColumnRenamed("value", text).select(*found.columns)


def _written_counts(spark: SparkSession, folder: str, topic: str, work: str) -> DataFrame:
    """The word counts per interval, written once for the several passes that reports need."""
    batch_counts(spark, folder, topic).write.parquet(f"{work}/counts")
    return spark.read.schema(BATCH_COUNTS).parquet(f"{work}/counts")


def batch_reports(spark: SparkSession, folder: str, topic: str = DEFAULT_TOPIC, fmt: str = "parquet", **options) -> DataFrame:
    """The report after each interval with a word, rebuilt for all intervals and published."""
    work = new_work_dir(spark, "batch_reports")
    counts = _written_counts(spark, folder, topic, work)
    return _published(counters.batch_reports(Tables(spark, folder).cells, counts, work), work, fmt=fmt, **options)


def report_parts_by_interval(spark: SparkSession, folder: str, topic: str = DEFAULT_TOPIC, parts: int = 16,
                             fmt: str = "parquet", **options) -> DataFrame:
    """The report after each interval with a word, published in parts.

    A row key is always in the same part, and no message has to hold the whole family.
    """
    work = new_work_dir(spark, "report_parts_by_interval")
    counts = _written_counts(spark, folder, topic, work)
    found = counters.report_parts(Tables(spark, folder).cells, counts, work, parts)
    # Parts are short, so the faster level still finds the one before.
    return _published(found, work, fmt=fmt, level=3 if parts > 1 else 9, **options)


def report_changes(spark: SparkSession, folder: str, topic: str = DEFAULT_TOPIC, fmt: str = "parquet", **options) -> DataFrame:
    """Per interval with a word, the report lines that changed since the report before.

    Each line is published under the key of its interval's full report. A reader rebuilds that
    report from the latest line of every column.
    """
    work = new_work_dir(spark, "report_changes")
    changed = counters.report_changes(Tables(spark, folder).cells, _written_counts(spark, folder, topic, work))
    keyed = changed.withColumn("key", counters.report_key("batch_id"))
    return _published(keyed, work, "line", fmt, **options).select(*changed.columns)


def counter_drift(spark: SparkSession, folder: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Counters that are not their exported earlier value plus the topic's recounted words.

    Finds increments that were lost or applied twice.
    """
    t = Tables(spark, folder)
    recount = words.word_count(topic_text(spark, folder, topic), non_empty=True)
    return counters.counter_drift(t.cells, t.counter_exports, recount)


def word_collocations(spark: SparkSession, folder: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Neighbouring words of a topic's messages and how much more often than by chance they meet."""
    return words.collocations(topic_text(spark, folder, topic))


def report_at_batch(spark: SparkSession, folder: str, batch: int | None = None,
                    topic: str = DEFAULT_TOPIC) -> DataFrame:
    """The report published after a given interval (default: the last one)."""
    cells = Tables(spark, folder).cells
    return counters.report_at_batch(cells, batch_counts(spark, folder, topic), batch)


def word_totals(spark: SparkSession, folder: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """``word, total``: each counted word's counter after all records of a topic.

    The batch form of the main job's counters, for audits and backfills: the
    newest ``f1:c1`` cell of each word (0 when absent; the job fails when it is
    not 8 bytes) plus the word's non-empty occurrences, with no stream, store
    or report.
    """
    cells = Tables(spark, folder).cells
    return counters.word_totals(cells, batch_counts(spark, folder, topic))


def merge_spellings(spark: SparkSession, folder: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """The counters of each word's spellings added up, with the most used spelling."""
    return spellings.merge_spellings(word_totals(spark, folder, topic))


def word_burst_detection(spark: SparkSession, folder: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Words whose count in a minute jumps far above their own usual level."""
    text = topic_text(spark, folder, topic, keep=("ts",))
    return bursts.word_bursts(words.words(text, keep=("ts",), non_empty=True))


def table_word_count(spark: SparkSession, folder: str, column: str = "f2:c1") -> DataFrame:
    """Words of one table column, each row's newest value there read as text.

    Only the named column is read: both filters reach the Parquet scan.
    """
    return words.table_word_count(Tables(spark, folder).cells, column)


def _hourly_text(spark: SparkSession, folder: str, topic: str) -> DataFrame:
    return periods.with_hour(topic_text(spark, folder, topic, keep=("ts",))).select("hour", "value")


def top_words_by_period(spark: SparkSession, folder: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """The words that dominate a topic in any period of 1, 6, 24 or 72 hours.

    Writes a summary per hour, from which every period is answered.
    """
    path = f"{new_work_dir(spark, 'top_words_by_period')}/hours"
    periods.hour_totals(_hourly_text(spark, folder, topic)).write.parquet(path)
    return periods.top_words_by_period(spark.read.parquet(path))


def vocabulary_by_period(spark: SparkSession, folder: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """How many different words a topic used in any period, and how many of them the period before did not have.

    Writes a sketch per hour, from which every period is answered.
    """
    path = f"{new_work_dir(spark, 'vocabulary_by_period')}/hours"
    periods.hour_sketches(_hourly_text(spark, folder, topic)).write.parquet(path)
    return periods.vocabulary_by_period(spark.read.parquet(path))
