"""Label mappings and the sentiment bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POSITIVE_REVIEW = "fresh"
NEGATIVE_REVIEW = "rotten"

# Default sentiment bands: below LOW is Negative, LOW..HIGH inclusive is Neutral.
LOW_THRESHOLD = 0.4
HIGH_THRESHOLD = 0.7
SENTIMENT_LABELS = ("Negative", "Neutral", "Positive", "NA")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def binary_label(label: Column | str, positive: str = POSITIVE_REVIEW) -> Column:
    """1 for exactly the positive label (case and spaces matter), else 0; null gives 0."""
    return F.when(_col(label) == F.lit(positive), F.lit(1)).otherwise(F.lit(0)).cast("int")


def signed_review_label(label: Column | str) -> Column:
    """'1' for 'fresh', '-1' for 'rotten', anything else unchanged (a string column)."""
    c = _col(label).cast("string")
    return (F.when(c == F.lit(POSITIVE_REVIEW), F.lit("1"))
            .when(c == F.lit(NEGATIVE_REVIEW), F.lit("-1"))
            .otherwise(c))


def signed_tweet_label(label: Column | str) -> Column:
    """Post labels: 4 becomes 1, 0 becomes -1, anything else unchanged."""
    c = _col(label).cast("int")
    return F.when(c == 4, F.lit(1)).when(c == 0, F.lit(-1)).otherwise(c)


def bucket_sentiment(score: Column | str, low: float = LOW_THRESHOLD,
                     high: float = HIGH_THRESHOLD) -> Column:
    """Negative below ``low``, Neutral from ``low`` to ``high`` inclusive, Positive above;
    null and NaN scores are NA."""
    s = _col(score)
    return (F.when(s.isNull() | F.isnan(s), F.lit("NA"))
            .when(s < F.lit(low), F.lit("Negative"))
            .when(s <= F.lit(high), F.lit("Neutral"))
            .otherwise(F.lit("Positive")))
