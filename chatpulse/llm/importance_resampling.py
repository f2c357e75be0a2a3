"""Drawing documents that resemble a target text collection, by importance resampling (Xie and
others, "Data selection for language models via importance resampling", 2023).

Runs of words are hashed into buckets.  A bucket that is more common in the target than in
the documents gains weight, one that is rarer loses some, and a document weighs as much as
all its runs of words together.  Random noise from a Gumbel distribution turns the highest
sums into a sample without replacement.

The hash is the CRC-32 of a run's text.  Documents are scanned once, with one space between
words, and only the running checksum at each word's end is kept.  Appending n bytes changes a
checksum by a linear map over GF(2), so any run's own checksum follows from those before and
behind it, by numpy for all runs at once and whatever their length.

Texts become lists of buckets once.  Bucket counts, whose number is fixed, are all that is
gathered.

Defined cases: null and empty texts have no words and weigh nothing.  Repeated rows count and
are drawn each for itself.  A null id counts as the empty text and comes last in ties.  Without
target texts, all buckets gain alike.  An empty table gives no rows.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatpulse.llm.shared import placed, written
from chatpulse.session import ship_package

SLICE = 200                    # texts handled at once
#: A to Z in lower case; other ASCII characters, but for digits and letters, as spaces.
SEPARATED = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def _behind_zero_bytes(count_bits: int) -> np.ndarray:
    """For each bit of a length, what that many zero bytes turn each byte of a checksum into."""
    crc = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        crc = np.where(crc & 1, crc >> 1 ^ np.uint32(0xEDB88320), crc >> 1)
    # one zero byte moves the checksum down a byte, and its lowest byte goes through the table
    byte = np.arange(256, dtype=np.uint32)
    tables = [np.stack([crc, byte, byte << 8, byte << 16])]
    for _ in range(count_bits - 1):
        tables.append(_through(tables[-1], tables[-1]))
    return np.stack(tables)


def _through(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return table[0][crc & 0xFF] ^ table[1][crc >> 8 & 0xFF] ^ table[2][crc >> 16 & 0xFF] ^ table[3][crc >> 24]


SHIFTS = _behind_zero_bytes(31)


def shifted(crc: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """What ``lengths`` further bytes turn the checksums ``crc`` into, apart from their own part."""
    crc = crc.copy()
    for bit in range(int(lengths.max(initial=0)).bit_length()):
        at = np.flatnonzero(lengths >> bit & 1)
        crc[at] = _through(SHIFTS[bit], crc[at])
    return crc


def run_checksums(words: list[bytes], size: int) -> np.ndarray:
    """CRC-32 of every run of ``size`` words, joined by one space, from the checksums of prefixes."""
    if len(words) < size:
        return np.empty(0, np.uint32)
    spaced = [words[0], *map(b" ".__add__, words[1:])]
    ends = np.fromiter(accumulate(spaced, lambda crc, word: zlib.crc32(word, crc), initial=0), np.uint32, len(words) + 1)
    places = np.cumsum(np.fromiter(map(len, spaced), np.int64, len(words)))
    # a run starts behind the space that follows the word before it
    before = np.concatenate([[0], _through(SHIFTS[0], ends[1:-1] ^ np.uint32(0xFFFFFFFF) ^ np.uint32(32)) ^ np.uint32(0xFFFFFFFF)])
    starts = np.concatenate([[0], places[:-1] + 1])
    last = len(words) - size + 1
    return ends[size:] ^ shifted(before[:last].astype(np.uint32), places[size - 1:] - starts[:last])


def document_buckets(docs: DataFrame, text: str, key: str, longest: int, buckets: int) -> DataFrame:
    """``key``, the number of ``words``, and the ``buckets`` of all runs of up to ``longest`` words, as
    little-endian 16-bit numbers."""

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, SLICE):
                batch = whole.slice(first, SLICE)
                split = [(t or "").encode().translate(SEPARATED).split() for t in batch.column(1).to_pylist()]
                words = [w for own in split for w in own]
                sizes = np.array(list(map(len, split)))
                starts = np.cumsum(sizes) - sizes
                runs = [(run_checksums(words, n) % buckets).astype("<u2") for n in range(1, longest + 1)]
                # runs that begin in one text and end in another are left out
                found = [b"".join(own[a:max(a, a + size - n)].tobytes() for n, own in enumerate(runs))
                         for a, size in zip(starts.tolist(), sizes.tolist())]
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes), pa.array(found, pa.binary())],
                                                 ["key", "words", "buckets"])

    return docs.select(F.col(key).cast("long"), F.col(text).cast("string")).mapInArrow(
        scan, "key long, words long, buckets binary")


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All buckets in a column, and where each row's begin; the last number is where they end."""
    lists = column.to_pylist()
    return np.frombuffer(b"".join(lists), "<u2"), np.cumsum([0, *(len(b) // 2 for b in lists)])


def bucket_counts(found: DataFrame, buckets: int) -> np.ndarray:
    """How often each bucket occurs; counted within each task first."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            total += np.bincount(_flat(batch.column(0))[0], minlength=buckets)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for bucket, n in found.select("buckets").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths by which each bucket's share in the target exceeds that in the documents, as
    logarithms, rounded down."""
    buckets = len(documents)
    among, total = float(documents.sum() + buckets), float(target.sum() + buckets)
    return np.array([math.floor(1000 * math.log((t + 1.0) * among / ((s + 1.0) * total)))
                     for s, t in zip(documents.tolist(), target.tolist())], np.int64)


def _weighed(found: DataFrame, gains: np.ndarray) -> DataFrame:
    shared = found.sparkSession.sparkContext.broadcast(gains)

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, starts = _flat(batch.column("buckets"))
            sums = np.concatenate([[0], np.cumsum(shared.value[own])])
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("words"), pa.array(np.diff(starts)), pa.array(np.diff(sums[starts]))],
                ["key", "words", "n_features", "weight"])

    return found.mapInArrow(weigh, "key long, words long, n_features long, weight long")


def gumbel_noise(key: Column, seed: int) -> Column:
    """Thousandths of a Gumbel-distributed number that depends on ``seed`` and ``key`` alone."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit("")))
    chance = F.conv(F.substring(F.sha2(text.cast("binary"), 256), 1, 8), 16, 10).cast("double")
    return F.floor(F.log(-F.log((chance + 0.5) / 4294967296.0)) * -1000.0)


def resampled(spark: SparkSession, docs: DataFrame, target: DataFrame, text: str = "text", key: str = "doc_id",
              target_text: str = "text", longest: int = 1, buckets: int = 10_000, least_words: int = 20,
              percent: int = 10, seed: int = 2024) -> DataFrame:
    """Draws ``percent`` of the documents with ``least_words`` or more, those like ``target`` most likely.

    One row for each document: key, ``n_features`` (runs of up to ``longest`` words),
    ``weight``, ``score`` (the weight with noise) and ``rank`` from 1 by score, ties by key; null
    for those not drawn."""
    if buckets > 1 << 16:
        raise ValueError("buckets are kept as 16-bit numbers")
    ship_package(spark)
    found = written(spark, document_buckets(docs, text, key, longest, buckets), "buckets")
    aimed = document_buckets(target.withColumn("_none", F.lit(None).cast("long")), target_text, "_none", longest, buckets)
    gains = bucket_gains(bucket_counts(found, buckets), bucket_counts(aimed, buckets))
    weighed = _weighed(found, gains).withColumn("score", F.col("weight") + gumbel_noise(F.col("key"), seed))
    ranked = placed(spark, written(spark, weighed, "weighed"),
                    [F.col("words") < least_words, F.desc("score"), F.asc_nulls_last("key")], "ranked")
    drawn = ranked.filter(F.col("words") >= least_words).count() * percent // 100
    return ranked.select(F.col("key").alias(key), "n_features", "weight", "score",
                         F.when(F.col("position") < drawn, F.col("position") + 1).alias("rank"))
