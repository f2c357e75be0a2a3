"""The operators applied to a folder of tables, one function for each.

Every function takes ``(spark, folder)``.  Tokenizer files are read from ``tokenizers``, by
default the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatpulse.llm import (archives, class_model, curve_packing, fill_in_middle, grace_dedup, importance_resampling,
                           odd_sketches, piece_codec, quality_classifier, rule_votes, token_transducer, two_fit_packing,
                           url_filter)
from chatpulse.sources.tables import read_table

#: Verdicts by host and path; the longest rule that fits decides.
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow",
             "com/de/": "block"}


def tokenizer_file(name: str, tokenizers: str | None = None) -> bytes:
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document each document is a copy of."""
    return grace_dedup.exact_copies(spark, read_table(spark, folder, "documents"))


def token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens of each document, and whether they exceed a context of 4096."""
    model = tokenizer_file("piece_bpe_32k.model", tokenizers)
    return token_transducer.token_counts(spark, read_table(spark, folder, "documents"), model)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written to web archives and read back, with equal payloads stored once."""
    return archives.archived_pages(spark, read_table(spark, folder, "pages"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed."""
    return url_filter.judged_urls(spark, read_table(spark, folder, "pages"), URL_RULES)


def rule_votes_on_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of each document and the verdict of the weighed rules."""
    judged = rule_votes.judged(spark, read_table(spark, folder, "documents"), carry=["doc_id"])
    return judged.select("row.doc_id", *rule_votes.MEASURES, "base_failed", "kept", "good_chance")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's chance of good quality, learned from labelled documents."""
    return quality_classifier.scored_documents(
        spark, read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def packed_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Documents cut and packed into sequences of 2048 tokens, alike ones together."""
    definition = tokenizer_file("word_bpe_49k.json", tokenizers).decode()
    return curve_packing.packed(spark, read_table(spark, folder, "documents"), definition)


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of each document under a class-based language model."""
    return class_model.scored_texts(spark, read_table(spark, folder, "documents"))


def encoded_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token ids of each document, by number and checksum, and whether they decode to it."""
    model = tokenizer_file("piece_bpe_32k.model", tokenizers)
    return piece_codec.encoded_texts(spark, read_table(spark, folder, "documents"), model).drop("ids")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    found = odd_sketches.near_copies(spark, read_table(spark, folder, "documents"), words=2)
    return found.select("row.doc_id", "n_shingles", "component_id").withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def fewest_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Documents packed into as few sequences of 2048 tokens as possible."""
    definition = tokenizer_file("byte_bpe_50k.json", tokenizers).decode()
    return two_fit_packing.packed(spark, read_table(spark, folder, "documents"), definition)


def filled_middles(spark: SparkSession, folder: str) -> DataFrame:
    """Documents rearranged for learning to fill in the middle, by size and checksum."""
    return fill_in_middle.fill_in_middle(spark, read_table(spark, folder, "documents"), with_output=False)


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn for their likeness to the benchmark texts."""
    return importance_resampling.resampled(
        spark, read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
