"""From raw documents to encoded training text, in five stages.

Each stage takes the session, the documents that the stage before kept, and the folder of the
landed tables, and returns the documents that it keeps. ``run`` writes every stage's result to
the shared folder and reads it again, so that a lost executor never costs more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from streamtally.llm import exact_dedup, language_id, mixing, near_dedup, queries, sentence_pieces
from streamtally.llm.corpus import Workspace, read


def _text_batches(spark: SparkSession, rows: int) -> None:
    """How many texts the stage's Python functions get at once. Fewer need less memory; more let
    the encoder meet more words again."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows)


def _those(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is in ``kept``; null is an identifier like others."""
    kept = kept.select(F.col("doc_id").alias("_kept")).distinct()
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("_kept")), "left_semi")


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a language: no text, or no letter in it. Others without a label get the language found."""
    _text_batches(spark, 1000)
    model = language_id.train(docs, docs.select("doc_id", F.col("lang").alias("label")))
    if not model:
        # No document is labelled, so no language can be told; that is no fault of the texts.
        return docs.where(language_id.has_letter(F.col("text")))
    # Only texts without a letter stay unknown under a model; asking for the letter spares a second prediction.
    found = F.coalesce("lang", language_id.identify(F.col("text"), model)["lang"])
    return docs.where(language_id.has_letter(F.col("text"))).withColumn("lang", found)


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.without_duplicates(docs)


def dissimilar_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    _text_batches(spark, 1000)
    return _those(docs, near_dedup.near_duplicates(docs).where("kept"))


def weighted_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep four fifths of the tokens, divided over kinds of text, languages and sources by weight."""
    return _those(docs, mixing.mixed(docs, queries.mix_levels(), queries.MIX_WEIGHTS, share=0.8).where("repeats > 0"))


def encoded_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the piece ids of each text, and whether they decode to it."""
    _text_batches(spark, 2000)
    pieces = sentence_pieces.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    found = docs.withColumn("_found", sentence_pieces.encoded(F.col("text"), pieces))
    return found.select(*docs.columns, F.col("_found.ids").alias("piece_ids"), F.col("_found.same").alias("round_trip"))


STAGES = [
    ("language identification", known_language),
    ("exact deduplication", distinct_texts),
    ("near deduplication", dissimilar_texts),
    ("mixing to target weights", weighted_mix),
    ("piece encoding", encoded_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    space, docs = Workspace(spark, "corpus-pipeline"), read(spark, sf_dir, "documents")
    batches = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    try:
        for number, (_, stage) in enumerate(STAGES):
            docs = space.write(stage(spark, docs, sf_dir), f"stage{number}")
            if number:
                space.remove(f"stage{number - 1}")
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batches)
    return docs
