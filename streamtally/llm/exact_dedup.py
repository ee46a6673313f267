"""Exact duplicates by content sort.

Rows are range-partitioned on their text by sampled splitters and sorted there, so equal texts
lie next to each other, and neighbours are compared in full. The sort key starts with a short
head of the text and its digest, which keeps the splitters small however long the texts are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

HEAD_CHARS = 32
SAMPLE_ROWS = 100_000
OFTEN = 20


def frequent_digests(digests: DataFrame, rows: int) -> DataFrame:
    """Digests that a sample of about ``SAMPLE_ROWS`` rows holds more than ``OFTEN`` times.

    At most ``SAMPLE_ROWS / OFTEN`` can be, give or take the sampling error. They only decide
    how rows are dealt to tasks, never which rows are equal.
    """
    share = min(1.0, SAMPLE_ROWS / max(rows, 1))
    chosen = digests.where(F.rand(17) < share) if share < 1 else digests
    return chosen.groupBy("digest").count().where(F.col("count") > OFTEN).select("digest")


def _marked(documents: DataFrame, text: Column | None) -> DataFrame:
    """Each row's verdict, with the row itself in ``row`` (its text apart, in ``text``)."""
    spark = documents.sparkSession
    content = F.coalesce(F.col("text") if text is None else text, F.lit(""))
    row = F.struct(*[F.col(f"`{c}`") for c in documents.columns if c != "text"], F.col("text").isNull().alias("_none"))
    rows = documents.select("doc_id", content.alias("text"), row.alias("row")).withColumn("digest", F.sha2("text", 256))
    frequent = frequent_digests(rows.select("digest"), documents.count()).withColumn("spread", F.lit(True))
    parts = 8 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = (rows.join(F.broadcast(frequent), "digest", "left")
             .withColumn("part", F.when(F.col("spread"), F.pmod(F.xxhash64("doc_id"), F.lit(parts))).otherwise(F.lit(-1)))
             .withColumn("head", F.substring("text", 1, HEAD_CHARS)))
    ordered = Window.partitionBy("head", "digest", "part", "text").orderBy(F.col("doc_id").desc_nulls_last())
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    runs = (dealt.repartitionByRange("head", "digest", "part")
            .select("doc_id", "digest", "part", "text", "row", F.row_number().over(ordered).alias("place"),
                    F.first("doc_id").over(whole).alias("run_keep"), F.count(F.lit(1)).over(whole).alias("run_size")))
    # At most one row for each frequent digest.
    merged = (runs.where("part >= 0 AND place = 1").groupBy("digest")
              .agg(F.max("run_keep").alias("all_keep"), F.sum("run_size").alias("all_size")))
    return (runs.join(F.broadcast(merged), "digest", "left")
            .withColumn("keep_id", F.coalesce("all_keep", "run_keep"))
            .withColumn("kept", (F.col("place") == 1) & F.col("run_keep").eqNullSafe(F.col("keep_id"))))


def exact_duplicates(documents: DataFrame, text: Column | None = None) -> DataFrame:
    """Mark the copies of each text: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when all their bytes are; ``text`` may normalise them first. Null counts as
    empty. The row with the largest ``doc_id`` stays; a null ``doc_id`` comes after all others,
    and of rows that repeat the same ``doc_id`` and text exactly one is ``kept``. The result has
    one row per input row.

    A text that holds many of the rows is split over tasks by document. Each part is sorted and
    compared as usual, and the parts' first rows are then merged.
    """
    return _marked(documents, text).select(
        "doc_id", "keep_id", F.coalesce("all_size", "run_size").alias("group_size"), "kept", F.col("digest").alias("text_sha256"))


def without_duplicates(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` that ``exact_duplicates`` keeps, with all their columns."""
    text = F.when(~F.col("row._none"), F.col("text")).alias("text")
    return _marked(documents, None).where("kept").select(*[text if c == "text" else F.col(f"row.`{c}`") for c in documents.columns])
