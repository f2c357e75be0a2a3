"""A text-quality classifier built from subword embeddings.

Every word has a learned vector, and so has every run of 3 to 5 characters in it; both
are looked up by hash.  A document is the average of all its vectors, and a softmax over
two classes turns that into the chance of good quality.  Training is stochastic gradient
descent in numpy on a bounded sample of labelled documents; the scores of all documents
come from an Arrow-batched function that knows the trained weights.

A word adds the same amount wherever it occurs, so each is worked out once and kept by the
worker, up to ``KNOWN_WORDS`` of them.

Defined cases: null and empty texts get the score that the bias alone gives.  Labels that
are null are ignored; of several labels for a document the lowest counts, and of several
texts under one id one is learned from.  Without labels of both kinds every score is the
share of good labels, or 0.5 without any.  Repeated rows are scored alike, and an empty table
gives an empty result.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatpulse.llm.shared import WORD, hashed_remainder
from chatpulse.session import ship_package

BUCKETS, WIDTH = 1 << 16, 8
KNOWN_WORDS = 400_000
LONG_WORD, SLICE = 64, 1 << 16  # longer words are hashed by numpy, so many characters at once

CRC_TABLE = np.arange(256, dtype=np.uint32)
for _ in range(8):
    CRC_TABLE = np.where(CRC_TABLE & 1, CRC_TABLE >> 1 ^ np.uint32(0xEDB88320), CRC_TABLE >> 1)


def run_buckets(part: str, n: int) -> np.ndarray:
    """Buckets of all runs of ``n`` characters in ``part``: their CRC-32, as for short words."""
    spelt = np.frombuffer(part.encode(), np.uint8)
    starts = np.append(np.flatnonzero(spelt & 0xC0 != 0x80), len(spelt))
    at, sizes = starts[:-n], starts[n:] - starts[:-n]
    crc = np.full(len(at), 0xFFFFFFFF, np.uint32)
    for i in range(sizes.max()):
        longer = sizes > i
        old = crc[longer]
        crc[longer] = CRC_TABLE[(old ^ spelt[at[longer] + i]) & 0xFF] ^ old >> 8
    return ~crc % BUCKETS


def subword_buckets(word: str) -> Iterator[list[int] | np.ndarray]:
    """Buckets of ``word`` and of every run of characters in it, in parts of bounded size."""
    framed = f"<{word}>"
    spelt = framed.encode()
    out = [zlib.crc32(spelt) % BUCKETS]
    if len(framed) <= LONG_WORD:
        plain = len(spelt) == len(framed)  # a byte for each character
        for n in (3, 4, 5):
            places = range(len(framed) - n + 1)
            runs = [spelt[i:i + n] for i in places] if plain else [framed[i:i + n].encode() for i in places]
            out += [zlib.crc32(r) % BUCKETS for r in runs]
    yield out
    if len(framed) > LONG_WORD:
        for n in (3, 4, 5):
            for first in range(0, len(framed) - n + 1, SLICE):
                yield run_buckets(framed[first:first + SLICE + n - 1], n)


def bag_of(text: str | None) -> np.ndarray:
    """Distinct buckets of a text, then how often each occurs."""
    counts = np.zeros(BUCKETS, np.int64)
    for word, n in Counter(WORD.findall(text or "")).items():
        for buckets in subword_buckets(word):
            np.add.at(counts, buckets, n)
    seen = np.flatnonzero(counts)
    return np.concatenate([seen, counts[seen]])


@dataclass
class QualityModel:
    """Bucket weights already multiplied by the softmax layer, and its bias."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: dict[str, complex] = {}
        for batch in texts:
            out = []
            for text in batch:
                words = WORD.findall(text or "")
                for word in set(words).difference(known):
                    if len(known) >= KNOWN_WORDS:
                        known = {w: known[w] for w in set(words) & known.keys()}
                    # the real part adds up weights, the imaginary part counts vectors
                    known[word] = sum((complex(self.weights[b].sum(), len(b)) for b in subword_buckets(word)), 0j)
                total = sum(map(known.__getitem__, words), 0j)
                out.append(total.real / max(total.imag, 1) + self.bias)
            yield pd.Series(1 / (1 + np.exp(-np.clip(np.array(out, float), -30, 30))))


def train(bags: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, epochs: int = 12, rate: float = 2.0,
          batch: int = 16, seed: int = 7) -> QualityModel:
    """Fits embeddings and softmax on ``bags`` (buckets, counts) of documents."""
    if len(labels) == 0 or labels.min() == labels.max():
        share = np.clip((labels.sum() + 1) / (len(labels) + 2), 0, 1) if len(labels) else 0.5
        return QualityModel(np.zeros(BUCKETS, np.float32), float(np.log(share / (1 - share))))
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1, 1, (BUCKETS, WIDTH)).astype(np.float32) / WIDTH
    layer, bias = np.zeros((WIDTH, 2), np.float32), np.zeros(2, np.float32)
    steps, done = epochs * -(-len(labels) // batch), 0
    for _ in range(epochs):
        order = random.permutation(len(labels))
        for first in range(0, len(order), batch):
            chosen = order[first:first + batch]
            at = np.concatenate([bags[i][0] for i in chosen])
            share = np.concatenate([bags[i][1] / bags[i][1].sum() for i in chosen]).astype(np.float32)
            starts = np.cumsum([0, *[len(bags[i][0]) for i in chosen[:-1]]])
            average = np.add.reduceat(vectors[at] * share[:, None], starts)
            logits = average @ layer + bias
            chance = np.exp(logits - logits.max(axis=1, keepdims=True))
            chance /= chance.sum(axis=1, keepdims=True)
            error = chance - np.eye(2, dtype=np.float32)[labels[chosen]]
            now = rate * (1 - done / steps)
            done += 1
            back = np.repeat(error @ layer.T, np.diff([*starts, len(at)]), axis=0) * share[:, None]
            layer -= now * average.T @ error / len(chosen)
            bias -= now * error.mean(axis=0)
            for d in range(WIDTH):
                vectors[:, d] -= now * np.bincount(at, back[:, d], BUCKETS)
    return QualityModel(vectors @ (layer[:, 1] - layer[:, 0]), float(bias[1] - bias[0]))


def fit_quality_model(spark: SparkSession, docs: DataFrame, labels: DataFrame, text: str = "text",
                      key: str = "doc_id", label: str = "quality", held_out: Column | None = None,
                      most: int = 2000) -> QualityModel:
    """Trains on at most ``most`` labelled documents, chosen by a hash of their ids,
    leaving out those for which ``held_out`` (over the id column) is true."""
    ship_package(spark)
    usable = labels.select(key, F.col(label).cast("int").alias("good")).filter(f"{key} is not null and good in (0, 1)")
    if held_out is not None:
        usable = usable.filter(~held_out)
    chosen = (usable.groupBy(key).agg(F.min("good").alias("good"))
              .orderBy(F.xxhash64(F.lit("sample"), key), key).limit(most))  # bounded, so it may be broadcast

    @F.pandas_udf("binary")
    def bag(texts: pd.Series) -> pd.Series:
        """Result of ``bag_of`` as 32-bit numbers."""
        return texts.map(lambda t: bag_of(t).astype("<i4").tobytes(), na_action=None)

    rows = (docs.select(key, text).join(F.broadcast(chosen), key).select(key, "good", bag(text).alias("bag"))
            .groupBy(key, "good").agg(F.min("bag").alias("bag")).toPandas().sort_values(key))
    filled = [(np.frombuffer(b, "<i4").reshape(2, -1), g) for b, g in zip(rows.bag, rows.good, strict=True) if b]
    return train([tuple(b) for b, _ in filled], np.array([g for _, g in filled], np.int64))


def quality_score(spark: SparkSession, model: QualityModel, text: Column) -> Column:
    """Chance of good quality, from 0 to 1."""
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        yield from shared.value.scores(texts)

    return score(text)


def scored_documents(spark: SparkSession, docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id",
                     threshold: float = 0.3, folds: int = 5) -> DataFrame:
    """For each row of ``docs`` its key, ``held_out`` (in the fold that training never sees),
    ``score`` and ``predicted``: 1 from ``threshold`` on."""
    held_out = hashed_remainder(key, folds) == 0
    model = fit_quality_model(spark, docs, labels, text, key, held_out=held_out)
    return (docs.select(key, held_out.alias("held_out"), quality_score(spark, model, F.col(text)).alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
