"""The corpus operators applied to whole landed tables, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from . import (embedding_dedup, exact_dedup, language_id, language_model, mixing, near_dedup, phrases, quality, quality_rules, sentence_pieces,
               substring_dedup, toxicity)
from .corpus import fold, read


def documents_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labelled documents of three folds in four."""
    documents = read(spark, folder, "documents")
    held_out = fold(F.col("doc_id"), 4) == 2
    model = language_id.train(documents, documents.where(~held_out).select("doc_id", F.col("lang").alias("label")))
    found = documents.select("doc_id", held_out.alias("held_out"), language_id.identify(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.ambiguous")


def _scored(spark: SparkSession, folder: str, classifier, label: str, held_out, threshold: float) -> DataFrame:
    documents = read(spark, folder, "documents")
    labels = read(spark, folder, "labels").where(~held_out).select("doc_id", F.col(label).alias("label"))
    model = classifier.train(documents, labels)
    return (documents.select("doc_id", held_out.alias("held_out"), classifier.score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def documents_by_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic every document is, learned from the labelled documents of three folds in four."""
    return _scored(spark, folder, toxicity, "toxic", fold(F.col("doc_id"), 4) == 2, 0.3)


def documents_by_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How good every document is, learned from the labelled documents of two folds in three."""
    return _scored(spark, folder, quality, "quality", fold(F.col("doc_id"), 3) == 1, 0.5)


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy of its text that stays, the one with the largest ``doc_id``."""
    return exact_dedup.exact_duplicates(read(spark, folder, "documents"))


def documents_by_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Every document judged by the quality rules for itself and for its source."""
    return quality_rules.judged(read(spark, folder, "documents"))


def mix_levels() -> dict[str, Column]:
    """Where the levels of the mix come from; the domain is the kind of text, by its length."""
    size = F.col("n_chars")
    return {"domain": F.when(size < 1000, "note").when(size < 10000, "article").otherwise("book"),
            "lang": F.col("lang"), "source": F.col("source")}


MIX_WEIGHTS = {"domain": {"note": 0.1, "article": 0.6, "book": 0.3}, "lang": {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}}


def documents_by_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document is taken into a mix of half of all tokens, at most twice.

    The sources of a language weigh the same.
    """
    return mixing.mixed(read(spark, folder, "documents"), mix_levels(), MIX_WEIGHTS, share=0.5, epochs=2.0)


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The piece ids of every document's text, and whether they decode to the same text.

    The model is ``piece_bpe_32k.model`` in the folder that ``TOKENIZER_DIR`` names.
    """
    pieces = sentence_pieces.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return (read(spark, folder, "documents").select("doc_id", sentence_pieces.encoded(F.col("text"), pieces).alias("found"))
            .select("doc_id", F.size("found.ids").cast("long").alias("n_tokens"), "found.ids", F.col("found.same").alias("round_trip")))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the component of near duplicates that it belongs to."""
    return near_dedup.near_duplicates(read(spark, folder, "documents"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document an earlier one holds already, and the digest of what is left."""
    left = substring_dedup.without_repeats(read(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def documents_by_language_model(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document's text is under a model learned from four folds in five."""
    documents = read(spark, folder, "documents")
    held_out = fold(F.col("doc_id"), 5) == 1
    model = language_model.train(documents.where(~held_out))
    return (documents.select("doc_id", held_out.alias("held_out"), language_model.scored(F.col("text"), model).alias("s"))
            .select("doc_id", "held_out", "s.n_tokens", "s.n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "s.base_score", "s.score"))


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding with its number of near duplicates and the component that it belongs to."""
    return embedding_dedup.near_duplicates(read(spark, folder, "embeddings"))


def phrases_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words stand together most."""
    return phrases.phrases(read(spark, folder, "documents"))
