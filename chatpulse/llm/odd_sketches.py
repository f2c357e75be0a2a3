"""Near-duplicate texts by MinHash bands, odd sketches and exact confirmation.

A text is the set of its word shingles.  200 MinHash samples of the set serve twice.  In
bands of five they name the buckets in which alike texts meet: two texts with four fifths
of their shingles in common share no bucket once in seven million times.  Folded into a
bitmap of parities, an odd sketch, they tell how alike two sets are from the bits that
differ (Mitzenmacher, Pagh and Pham, "Efficient estimation for high similarities using odd
sketches", 2014), which rules out chance meetings.  Links are confirmed on whole sets.

Equal sets are merged first.  The texts of a bucket are held against its first one, and the
links found are closed into components.  Texts whose sketches are alike form a family.  Where
a bucket has texts of several families, those outside its largest one are held against the
rest by their sketches, which joins families whose texts are alike.  Where a family then has
several components, the texts outside its largest one are compared with the rest in whole.
Both work in blocks of bounded size that give back only the pairs that join something.  So
no link that matters is missed, whichever text leads a bucket, and no pairs are stored.

Defined cases: texts with fewer words than a shingle have their whole word sequence as
their only shingle; null texts and texts without words have none and are linked with
nothing.  Repeated rows are copies of each other.  Rows without a key take part; a
component's id is the smallest key in it, null if it has none.  Columns with any names
pass through untouched.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chatpulse.llm.components import components
from chatpulse.llm.shared import WORD, lower_ascii, written
from chatpulse.session import ship_package

BANDS, ROWS = 40, 5
SAMPLES, SKETCH_WORDS = BANDS * ROWS, 8        # a sketch has 64 bits a word
SLACK = 0.2                                    # how far below the threshold an estimate may lie
BLOCK = 512                                    # texts of a family that meet as many others at once
KNOWN_WORDS = 300_000


class ShingleHasher:
    """Sorted distinct 64-bit hashes of a text's shingles."""

    def __init__(self, words: int) -> None:
        self.words, self.known = words, {}

    def hashes(self, text: str | None) -> np.ndarray:
        words = WORD.findall(lower_ascii(text))
        if not words:
            return np.empty(0, np.uint64)
        if len(self.known) > KNOWN_WORDS:
            self.known = {}
        for word in set(words).difference(self.known):
            self.known[word] = xxhash.xxh3_64_intdigest(word)
        codes = np.fromiter(map(self.known.__getitem__, words), np.uint64, len(words))
        n = max(1, len(codes) - self.words + 1)
        out = np.full(n, min(len(codes), self.words), np.uint64)
        for i in range(min(self.words, len(codes))):
            out = (out ^ codes[i:i + n]) * np.uint64(0x9E3779B97F4A7C15)
            out ^= out >> np.uint64(29)
        return np.unique(out)


_random = np.random.default_rng(5)
FACTORS = _random.integers(1, 1 << 63, SAMPLES, np.uint64) | np.uint64(1)
SHIFTS = _random.integers(0, 1 << 63, SAMPLES, np.uint64)


def min_hashes(hashes: np.ndarray) -> np.ndarray:
    """200 samples: the least 32-bit value of the set under each of as many hash functions."""
    least = np.full(SAMPLES, 0xFFFFFFFF, np.uint32)
    for first in range(0, len(hashes), 512):
        part = hashes[first:first + 512]
        values = (part[None, :] * FACTORS[:, None] + SHIFTS[:, None]) >> np.uint64(32)
        np.minimum(least, values.min(axis=1).astype(np.uint32), out=least)
    return least


def buckets(samples: np.ndarray) -> list[int]:
    """One bucket for each band of five samples."""
    out = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in samples.reshape(BANDS, ROWS).T:
        out = (out ^ column) * np.uint64(0xD6E8FEB86659FD93)
        out ^= out >> np.uint64(32)
    return out.view(np.int64).tolist()


def odd_sketch(samples: np.ndarray) -> list[int]:
    """Bits that an odd number of samples fall on."""
    spots = (samples.astype(np.uint64) + np.arange(SAMPLES, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    spots = (spots ^ spots >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(55)
    odd = np.bincount(spots.astype(np.int64), minlength=64 * SKETCH_WORDS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64).tolist()


def estimated_similarity(a: Column, b: Column) -> Column:
    """Jaccard similarity of two sets from their odd sketches; low when they have little in common."""
    bits = 64 * SKETCH_WORDS
    differ = F.aggregate(F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda s, x: s + x)
    return F.when(2 * differ >= bits, -1.0).otherwise(
        1 + bits / (4 * SAMPLES) * F.log(1 - 2 * F.least(differ, F.lit(bits // 2 - 1)) / bits))


def most_different(similarity: float) -> int:
    """How many bits two odd sketches differ in when ``estimated_similarity`` is this low."""
    bits = 64 * SKETCH_WORDS
    return int(bits / 2 * (1 - np.exp((similarity - 1) * 4 * SAMPLES / bits)))


def signatures(spark: SparkSession, docs: DataFrame, text: str, words: int) -> DataFrame:
    """``row_id``, ``row`` (all columns of ``docs``), ``n_shingles``, ``set_id``, ``buckets``
    and ``sketch``, written once."""
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, hasher = TaskContext.get().partitionId() << 33, ShingleHasher(words)
        for whole in batches:
            for first in range(0, whole.num_rows, 1000):
                part = whole.column(0).slice(first, 1000)
                sets = [hasher.hashes(t) for t in part.field(text).to_pylist()]
                samples = [min_hashes(s) for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(number, number + len(sets)), pa.int64()), part,
                     pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([hashlib.blake2b(s, digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                     pa.array([buckets(s) for s in samples], pa.list_(pa.int64())),
                     pa.array([odd_sketch(s) for s in samples], pa.list_(pa.int64()))],
                    ["row_id", "row", "n_shingles", "set_id", "buckets", "sketch"])
                number += len(sets)

    longs = T.ArrayType(T.LongType())
    return written(spark, rows.mapInArrow(sign, T.StructType([
        T.StructField("row_id", T.LongType()), rows.schema["row"], T.StructField("n_shingles", T.LongType()),
        T.StructField("set_id", T.BinaryType()), T.StructField("buckets", longs), T.StructField("sketch", longs),
    ])), "signatures")


def confirmed(pairs: DataFrame, signed: DataFrame, text: str, words: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (``u``, ``v``) whose whole shingle sets are alike enough."""
    texts = signed.select("row_id", F.col("row")[text].alias("text"))

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, last, last_set = ShingleHasher(words), None, None
        for batch in batches:
            alike = []
            for u, a, b in zip(*(batch.column(i) for i in (0, 2, 3)), strict=True):
                if u.as_py() != last:  # pairs of a text mostly follow each other
                    last, last_set = u.as_py(), hasher.hashes(a.as_py())
                other = hasher.hashes(b.as_py())
                common = len(np.intersect1d(last_set, other, assume_unique=True))
                alike.append(100 * common >= percent * (len(last_set) + len(other) - common))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["u", "v"]).filter(pa.array(alike, pa.bool_()))

    return (pairs.join(texts.select(F.col("row_id").alias("v"), F.col("text").alias("b")), "v")
            .join(texts.select(F.col("row_id").alias("u"), F.col("text").alias("a")), "u")
            .select("u", "v", "a", "b").mapInArrow(compare, "u long, v long"))


def find(leader: dict[int, int], x: int) -> int:
    """The last of ``x``, its leader, the leader's leader and so on."""
    while (y := leader.get(x, x)) != x:
        leader[x] = x = leader.get(y, y)
    return x


def facing(placed: DataFrame) -> DataFrame:
    """Blocks (``family``, ``i``, ``j``) in which each ``node`` outside its family's largest
    ``root`` (``outer``) meets every node of the family once."""
    parts = placed.groupBy("family", "root").agg(F.count("*").alias("n"))
    mixed = (parts.groupBy("family").agg(F.sum("n").alias("all"), F.max(F.struct("n", "root")).alias("main"))
             .filter("all > main.n")
             .select("family", F.col("main.root").alias("main"), F.ceil(F.col("all") / BLOCK).alias("blocks"),
                     F.ceil((F.col("all") - F.col("main.n")) / BLOCK).alias("outer_blocks")))
    members = (placed.join(mixed, "family").withColumn("code", F.xxhash64("node"))
               .withColumn("i", F.pmod("code", "outer_blocks")).withColumn("j", F.pmod("code", "blocks")))
    spread = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    outer = members.filter("root <> main").select("family", "i", spread("blocks").alias("j"), "node", "root", F.lit(True).alias("outer"))
    inner = members.select("family", spread("outer_blocks").alias("i"), "j", "node", "root", F.lit(False).alias("outer"))
    return outer.union(inner)


def differing_bits(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """In how many bits each sketch of ``left`` differs from each of ``right``."""
    differ = np.zeros((len(left), len(right)), np.int64)
    for k in range(SKETCH_WORDS):
        differ += np.bitwise_count(left[:, k][:, None] ^ right[:, k][None, :])
    return differ


def bridges(meetings: DataFrame, families: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Pairs of families (``u``, ``v``) with alike sketches in one bucket, as many as it takes
    to join them.  ``meetings`` has each ``node`` of each ``bucket``."""
    placed = meetings.join(families, "node", "left").select(
        F.col("bucket").alias("family"), "node", F.coalesce("root", "node").alias("root"))
    block = ["family", "i", "j"]

    def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
        """Roots, sketches and ``outer`` of each block; its rows follow each other."""
        begun = None
        for batch in batches:
            if not batch.num_rows:
                continue
            now = [np.stack([batch.column(c).to_numpy() for c in block], axis=1), batch.column("root").to_numpy(),
                   batch.column("sketch").flatten().to_numpy().view(np.uint64).reshape(-1, SKETCH_WORDS),
                   batch.column("outer").to_numpy(zero_copy_only=False)]
            now = [np.concatenate(c) for c in zip(begun, now, strict=True)] if begun else now
            starts = [0, *(np.flatnonzero((now[0][1:] != now[0][:-1]).any(axis=1)) + 1).tolist()]
            for first, end in pairwise(starts):
                yield tuple(c[first:end] for c in now[1:])
            begun = [c[starts[-1]:] for c in now]
        if begun:
            yield tuple(begun[1:])

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for roots, sketches, outside in blocks(batches):
            left, right = np.flatnonzero(outside), np.flatnonzero(~outside)
            a, b = np.nonzero((differing_bits(sketches[left], sketches[right]) <= most_different(percent / 100 - SLACK))
                              & (roots[left][:, None] != roots[right][None, :]))
            if len(a):
                leader, joined = {}, []
                for u, v in np.unique(np.stack([roots[left[a]], roots[right[b]]], axis=1), axis=0).tolist():
                    if (x := find(leader, u)) != (y := find(leader, v)):
                        leader[x] = y
                        joined.append((u, v))
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*joined, strict=True)], ["u", "v"])

    return (facing(placed).join(sketches, "node").select(*block, "root", "sketch", "outer")
            .repartition(*block).sortWithinPartitions(*block).mapInArrow(compare, "u long, v long"))


def missed_links(signed: DataFrame, families: DataFrame, roots: DataFrame, text: str, words: int, percent: int
                 ) -> DataFrame:
    """Links between components of one family, as many as it takes to join them.

    ``families`` and ``roots`` place a ``node`` in its family and, within it, its component."""
    nodes = families.select("node", F.col("root").alias("family")).union(
        families.select(F.col("root").alias("node"), F.col("root").alias("family")).distinct())
    placed = nodes.join(roots, "node", "left").select("family", "node", F.coalesce("root", "node").alias("root"))
    texts = signed.select(F.col("row_id").alias("node"), "sketch", F.col("row")[text].alias("text"))

    def compare(table: pa.Table) -> pa.Table:
        hasher, links, leader = ShingleHasher(words), [], {}
        ids, own_roots, texts = (table.column(c).to_pylist() for c in ("node", "root", "text"))
        sketches = np.array(table.column("sketch").to_pylist(), np.int64).view(np.uint64)
        outside = table.column("outer").to_numpy()
        left, right = np.flatnonzero(outside), np.flatnonzero(~outside)
        sets: dict[int, set[int]] = {}

        def shingles(i: int) -> set[int]:
            if ids[i] not in sets:
                sets[ids[i]] = set(hasher.hashes(texts[i]).tolist())
            return sets[ids[i]]

        differ = differing_bits(sketches[left], sketches[right])
        a, b = np.nonzero(differ <= most_different(percent / 100 - SLACK))
        order = np.argsort(differ[a, b], kind="stable")  # the most alike first
        for i, j in zip(left[a[order]].tolist(), right[b[order]].tolist(), strict=True):
            if (x := find(leader, own_roots[i])) != (y := find(leader, own_roots[j])):
                one, other = shingles(i), shingles(j)
                common = len(one & other)
                if 100 * common >= percent * (len(one) + len(other) - common):
                    leader[x] = y
                    links.append((ids[i], ids[j]))
        return pa.table({"u": pa.array([u for u, _ in links], pa.int64()), "v": pa.array([v for _, v in links], pa.int64())})

    return (facing(placed).join(texts, "node").groupBy("family", "i", "j")
            .applyInArrow(compare, "u long, v long"))


def near_copies(spark: SparkSession, docs: DataFrame, text: str = "text", key: str = "doc_id", words: int = 5,
                percent: int = 80) -> DataFrame:
    """For each row of ``docs`` its ``row``, ``n_shingles``, ``component_id`` (the smallest
    key among all texts reachable over links) and ``stays``: true for one row of each
    component.  Texts are linked when their shingles of ``words`` words have ``percent``
    hundredths of their union in common."""
    ship_package(spark)
    signed = signatures(spark, docs, text, words)
    sets = written(spark, signed.filter("n_shingles > 0").groupBy("set_id").agg(
        F.min("row_id").alias("node"), F.first("buckets").alias("buckets"), F.first("sketch").alias("sketch")), "sets")
    in_bucket = sets.select("node", F.explode("buckets").alias("bucket"))
    first = in_bucket.groupBy("bucket").agg(F.min("node").alias("u"), F.count("*").alias("n")).filter("n > 1")
    meetings = written(spark, in_bucket.join(first, "bucket"), "meetings")
    met = meetings.filter("node <> u").select("u", F.col("node").alias("v")).distinct()
    sketches = sets.select("node", "sketch")
    candidates = written(spark, met.join(sketches.toDF("u", "a"), "u").join(sketches.toDF("v", "b"), "v").filter(
        estimated_similarity(F.col("a"), F.col("b")) >= percent / 100 - SLACK).select("u", "v"), "candidates")
    links = written(spark, confirmed(candidates, signed, text, words, percent), "links")
    roots = components(spark, links)
    known = roots.toDF("u", "v")  # stars already, so that what is added soon settles
    families = components(spark, known.union(candidates.join(links, ["u", "v"], "left_anti")))
    joined = written(spark, bridges(meetings.filter("n > 2"), families, sketches, percent), "bridges")
    if not joined.isEmpty():
        families = components(spark, families.toDF("u", "v").union(joined))
    more = written(spark, missed_links(signed, families, roots, text, words, percent), "more-links")
    if not more.isEmpty():
        roots = components(spark, known.union(more))
    whole = (signed.join(sets.select("set_id", "node"), "set_id", "left").join(roots, "node", "left")
             .select("row", "row_id", "n_shingles", F.coalesce("root", "node", "row_id").alias("root")))
    first = whole.groupBy("root").agg(F.min(F.struct(
        F.col("row")[key].isNull().alias("none"), F.col("row")[key].alias("key"), F.col("row_id").alias("row_id"))).alias("first"))
    return whole.join(first, "root").select(
        "row", "n_shingles", F.col("first.key").alias("component_id"), (F.col("row_id") == F.col("first.row_id")).alias("stays"))


def without_near_copies(spark: SparkSession, docs: DataFrame, text: str = "text", key: str = "doc_id",
                        words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row for each component of near copies, all its columns as they were."""
    return near_copies(spark, docs, text, key, words, percent).filter("stays").select("row.*")
