"""From raw documents to packed training sequences, in stages.

Each stage takes ``(spark, docs, folder)`` and works on all that the stage before it kept.
Its result is written as Parquet in the checkpoint folder and read again, so a lost
executor costs no more than the stage it was working on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatpulse.llm import curve_packing, grace_dedup, odd_sketches, quality_classifier, rule_votes
from chatpulse.llm.queries import tokenizer_file
from chatpulse.llm.shared import hashed_remainder, written
from chatpulse.sources.tables import read_table

#: Documents whose chance of good quality is lower are dropped.
LEAST_QUALITY = 0.3


def drop_rejected_by_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return rule_votes.good_documents(spark, docs)


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The classifier learns from labelled documents of the whole corpus, since few bad
    ones are left among ``docs``."""
    model = quality_classifier.fit_quality_model(
        spark, read_table(spark, folder, "documents"), read_table(spark, folder, "labels"),
        held_out=hashed_remainder("doc_id", 5) == 0)
    return docs.filter(quality_classifier.quality_score(spark, model, F.col("text")) >= LEAST_QUALITY)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return grace_dedup.without_exact_copies(spark, docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return odd_sketches.without_near_copies(spark, docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return curve_packing.packed(spark, docs, tokenizer_file("word_bpe_49k.json").decode(), with_ids=True)


STAGES = [
    ("quality rules", drop_rejected_by_rules),
    ("quality classifier", drop_low_quality),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(spark, stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
