"""Jobs that run the bundle model over reviews: scores, labels and hold-out metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatpulse.functions.labels import binary_label
from chatpulse.functions.text import clean_text
from chatpulse.operators.bundle import ModelBundle, bundle_from_tables
from chatpulse.operators.metrics import binary_metrics
from chatpulse.operators.scoring import Scorer
from chatpulse.operators.splits import split_train_validation
from chatpulse.session import scratch_path
from chatpulse.sources.tables import read_table


def landed_bundle(spark: SparkSession, folder: str, weights: str = "model_tensors") -> ModelBundle:
    """The bundle whose weights and vocabulary were landed as tables in ``folder``.

    ``weights`` names the table of weights: ``retrained_tensors`` is the next release."""
    return bundle_from_tables(read_table(spark, folder, weights),
                              read_table(spark, folder, "model_vocab"))


def scored_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """(review_id, text, score, sentiment) for every review; NA when nothing survives cleaning."""
    scorer = Scorer(spark, landed_bundle(spark, folder))
    reviews = read_table(spark, folder, "reviews").select("review_id", "text")
    return scorer.score_texts(reviews, "text").select("review_id", "text", "score", "sentiment")


def review_sentiment_bands(spark: SparkSession, folder: str) -> DataFrame:
    """(review_id, score, sentiment): the network's probability and its sentiment band."""
    return scored_reviews(spark, folder).select("review_id", "score", "sentiment")


def review_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """(review_id, score) for every review with a serving sequence (cleaned text not empty)."""
    return scored_reviews(spark, folder).where(F.col("score").isNotNull()).select("review_id", "score")


def bundle_validation_metrics(spark: SparkSession, folder: str, seed: int = 42,
                              share: float = 0.2) -> DataFrame:
    """(n, loss, accuracy) of the bundle on the review validation split.

    Reviews whose cleaned text is empty are scored on an empty sequence, which gives
    the output unit's bias through the sigmoid.
    """
    scorer = Scorer(spark, landed_bundle(spark, folder))
    reviews = read_table(spark, folder, "reviews").select("review_id", "label", "text")
    held_out = split_train_validation(reviews, "review_id", seed, share).where(F.col("split") == "validation")
    staged = held_out.withColumn("cleaned", clean_text(F.coalesce(F.col("text"), F.lit(""))))
    seq = F.coalesce(scorer.sequence(F.col("cleaned")), F.array().cast("array<int>"))
    scored = staged.withColumn("p", scorer.score(seq)).withColumn("y", binary_label("label"))
    return binary_metrics(scored, "y", "p")


def saved_bundle_tensors(spark: SparkSession, folder: str, bundle_path: str | None = None) -> DataFrame:
    """Save the landed bundle (weights, vocabulary, padding rule, thresholds) and read its
    weights back: (tensor, row, values)."""
    path = bundle_path or scratch_path(spark, "bundle")
    landed_bundle(spark, folder).save(path)
    return ModelBundle.load(spark, path).tensors.select("tensor", "row", "values")


def loaded_bundle_vocabulary(spark: SparkSession, folder: str, bundle_path: str | None = None) -> DataFrame:
    """Save the landed bundle, load it back, and expose its vocabulary with its settings:
    (token, token_id, freq, padding, low, high, n_tensors)."""
    path = bundle_path or scratch_path(spark, "bundle")
    landed_bundle(spark, folder).save(path)
    loaded = ModelBundle.load(spark, path)
    n_tensors = loaded.tensors.select("tensor").distinct().count()
    return loaded.vocabulary.select(
        "token", "token_id", "freq", F.lit(loaded.padding).alias("padding"),
        F.lit(float(loaded.low)).alias("low"), F.lit(float(loaded.high)).alias("high"),
        F.lit(int(n_tensors)).alias("n_tensors"))
