"""Exact deduplication of texts by Grace hashing.

Two texts are equal when they are identical after every run of white space
(``[\\x20\\x09-\\x0D]+``) is replaced by one space.  The work has two phases:

1. Every input partition merges its own copies first, in a table of bounded size, so a
   text that fills a third of the corpus leaves each partition as a few rows.
2. The merged rows are shuffled by digest.  A partition that does not fit the memory
   budget is dealt into spill files by further digits of the digest, again and again,
   until each bucket fits an open-addressing table that compares complete contents.

Spill files live in the task's own temporary folder and go with the task; a lost task is
simply run again.

Defined cases: null text counts as empty, and all empty texts are copies of each other.
Null ids sort after all others.  Among rows with the same smallest id one row stays.  An
empty table gives an empty result.  Columns with any names pass through untouched.
"""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chatpulse.llm.shared import written
from chatpulse.session import ship_package

FAN_OUT = 16
#: Only runs that are not already one space need replacing.
LOOSE_SPACE = re.compile(rb"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+")


def normalised(text: bytes | None) -> bytes:
    return LOOSE_SPACE.sub(b" ", text or b"")


class ContentTable:
    """Open-addressing hash table from complete contents to group numbers."""

    def __init__(self) -> None:
        self.slots = [-1] * 256
        self.contents: list[bytes] = []
        self.hashes: list[int] = []
        self.size = 0

    def group(self, digest: bytes, content: bytes) -> int:
        """The group of ``content``; a new one if no equal content is in the table."""
        code = int.from_bytes(digest[:8], "little")
        at = code & (len(self.slots) - 1)
        while (g := self.slots[at]) >= 0:
            if self.hashes[g] == code and self.contents[g] == content:
                return g
            at = (at + 1) & (len(self.slots) - 1)
        self.slots[at] = g = len(self.contents)
        self.contents.append(content)
        self.hashes.append(code)
        self.size += len(content) + 200
        if 2 * len(self.contents) > len(self.slots):
            self._grow()
        return g

    def _grow(self) -> None:
        self.slots = [-1] * (4 * len(self.slots))
        for g, code in enumerate(self.hashes):
            at = code & (len(self.slots) - 1)
            while self.slots[at] >= 0:
                at = (at + 1) & (len(self.slots) - 1)
            self.slots[at] = g


def _order(key: int | None) -> tuple[bool, int]:
    return key is None, key or 0


class _Groups:
    """Groups of equal contents with, for each, the row that stays."""

    def __init__(self) -> None:
        self.table = ContentTable()
        self.keep: list[int | None] = []
        self.winner: list[int] = []     # number of the row that stays, as the caller counts
        self.copies: list[int] = []
        self.digests: list[bytes] = []
        self.rows: list[pa.Array] = []  # that row itself

    def add(self, digest: bytes, content: bytes, key: int | None, copies: int, number: int,
            rows: pa.Array, i: int) -> int:
        g = self.table.group(digest, content)
        if g == len(self.keep):
            self.keep.append(key)
            self.winner.append(number)
            self.copies.append(copies)
            self.digests.append(digest)
            self.rows.append(rows.take(pa.array([i])))
        else:
            self.copies[g] += copies
            if (_order(key), number) < (_order(self.keep[g]), self.winner[g]):
                self.keep[g], self.winner[g] = key, number
                self.rows[g] = rows.take(pa.array([i]))
        return g


def _contents(rows: pa.Array, text: str) -> list[bytes]:
    return [normalised(t) for t in rows.field(text).cast(pa.binary()).to_pylist()]


def _merge_partition(text: str, key: str, budget: int, members: bool):
    """First phase: (row, class) pairs of a partition and one row for each class."""

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base = TaskContext.get().partitionId() << 33
        found, keys, of, number = _Groups(), [], [], 0
        row_type = None

        def flush() -> Iterator[pa.RecordBatch]:
            first = number - len(of) if members else 0
            n = len(found.keep)
            ids = [base + w for w in found.winner]
            yield _batch(ids, found.keep, found.copies, found.digests, pa.concat_arrays(found.rows),
                         [None] * n, [None] * n)
            if members:
                yield _batch([ids[g] for g in of], keys, [None] * len(of), [None] * len(of),
                             pa.nulls(len(of), row_type), [True] * len(of),
                             [found.winner[g] == first + i for i, g in enumerate(of)])

        for batch in batches:
            rows = batch.column(0)
            row_type = rows.type
            row_keys = rows.field(key).cast(pa.int64()).to_pylist()
            for i, content in enumerate(_contents(rows, text)):
                g = found.add(hashlib.sha256(content).digest(), content, row_keys[i], 1, number, rows, i)
                number += 1
                if members:
                    keys.append(row_keys[i])
                    of.append(g)
                if found.table.size > budget:
                    yield from flush()
                    found, keys, of = _Groups(), [], []
        if found.keep:
            yield from flush()

    return merge


def _batch(ids, keys, copies, digests, rows, member, first) -> pa.RecordBatch:
    columns = [pa.array(ids, pa.int64()), pa.array(keys, pa.int64()), pa.array(copies, pa.int64()),
               pa.array(digests, pa.binary()), rows, pa.array(member, pa.bool_()), pa.array(first, pa.bool_())]
    return pa.RecordBatch.from_arrays(columns, ["class_id", "keep_id", "copies", "digest", "row", "member", "first"])


def _buckets(batches: Iterable[pa.RecordBatch], budget: int, folder: str, level: int = 0
             ) -> Iterator[Iterable[pa.RecordBatch]]:
    """The batches dealt into buckets that fit ``budget`` or hold a single digest."""
    held, size, stream = [], 0, iter(batches)
    for batch in stream:
        held.append(batch)
        size += batch.nbytes
        if size > budget:
            break
    else:
        if held:
            yield held
        return
    writers, digests, paths = {}, {}, {}

    def deal(batch: pa.RecordBatch) -> None:
        places: dict[int, list[int]] = {}
        for i, digest in enumerate(batch.column("digest").to_pylist()):
            b = digest[8 + level] % FAN_OUT
            places.setdefault(b, []).append(i)
            if len(seen := digests.setdefault(b, set())) < 2:
                seen.add(digest)
        for b, rows in places.items():
            if b not in writers:
                paths[b] = os.path.join(folder, f"bucket-{level}-{b}.arrow")
                writers[b] = pa.ipc.new_stream(paths[b], batch.schema)
            writers[b].write_batch(batch.take(pa.array(rows)))

    while held:
        deal(held.pop(0))
    for batch in stream:
        deal(batch)
    for writer in writers.values():
        writer.close()
    for b, path in paths.items():
        with pa.OSFile(path) as file, pa.ipc.open_stream(file) as spilled:
            if len(digests[b]) == 1 or level == 20:
                yield spilled
            else:
                yield from _buckets(spilled, budget, folder, level + 1)
        os.remove(path)


def _resolve_partition(text: str, budget: int, survivors: bool):
    """Second phase: the final group of each class, or only the rows that stay."""

    def resolve(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with tempfile.TemporaryDirectory() as folder:
            for bucket in _buckets(batches, budget, folder):
                found, ids, of = _Groups(), [], []
                for batch in bucket:
                    rows, numbers = batch.column("row"), batch.column("class_id").to_pylist()
                    for i, (content, key, copies, digest) in enumerate(zip(
                            _contents(rows, text), *(batch.column(c).to_pylist()
                                                     for c in ("keep_id", "copies", "digest")), strict=True)):
                        g = found.add(digest, content, key, copies, numbers[i], rows, i)
                        if not survivors:
                            ids.append(numbers[i])
                            of.append(g)
                if survivors:
                    yield pa.RecordBatch.from_arrays([pa.concat_arrays(found.rows)], ["row"])
                else:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids, pa.int64()), pa.array([found.keep[g] for g in of], pa.int64()),
                         pa.array([found.copies[g] for g in of], pa.int64()),
                         pa.array([found.winner[g] == n for n, g in zip(ids, of, strict=True)], pa.bool_()),
                         pa.array([found.digests[g].hex() for g in of], pa.string())],
                        ["class_id", "keep_id", "group_size", "stays", "text_sha256"])

    return resolve


def _merged(docs: DataFrame, text: str, key: str, budget: int, members: bool) -> DataFrame:
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    kept = T.StructType([T.StructField("class_id", T.LongType()), T.StructField("keep_id", T.LongType()),
                         T.StructField("copies", T.LongType()), T.StructField("digest", T.BinaryType()),
                         T.StructField("row", rows.schema["row"].dataType),
                         T.StructField("member", T.BooleanType()), T.StructField("first", T.BooleanType())])
    return rows.mapInArrow(_merge_partition(text, key, budget, members), kept)


def exact_copies(spark: SparkSession, docs: DataFrame, text: str = "text", key: str = "doc_id",
                 table_bytes: int = 48 << 20) -> DataFrame:
    """One row for each row of ``docs``: its key, ``keep_id`` (key of the copy that stays),
    ``group_size``, ``kept`` and ``text_sha256`` of the normalised text.

    ``table_bytes`` bounds the contents a task holds at once.
    """
    ship_package(spark)
    merged = written(spark, _merged(docs.select(key, text), text, key, table_bytes, True), "exact-classes")
    classes = (merged.filter(F.col("member").isNull())
               .select("class_id", "keep_id", "copies", "digest", "row").repartition("digest"))
    result = classes.mapInArrow(
        _resolve_partition(text, table_bytes, False),
        "class_id long, keep_id long, group_size long, stays boolean, text_sha256 string")
    members = merged.filter("member").select("class_id", F.col("keep_id").alias(key), "first")
    return members.join(result, "class_id").select(
        key, result.keep_id, "group_size", (F.col("first") & F.col("stays")).alias("kept"), "text_sha256")


def without_exact_copies(spark: SparkSession, docs: DataFrame, text: str = "text", key: str = "doc_id",
                         table_bytes: int = 48 << 20) -> DataFrame:
    """``docs`` with one row for each text, all its columns as they were."""
    ship_package(spark)
    merged = (_merged(docs, text, key, table_bytes, False)
              .select("class_id", "keep_id", "copies", "digest", "row").repartition("digest"))
    row = merged.schema["row"]
    return merged.mapInArrow(_resolve_partition(text, table_bytes, True), T.StructType([row])).select("row.*")
