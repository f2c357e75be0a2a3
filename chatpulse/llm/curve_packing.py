"""Packing documents into fixed-length token sequences along a space-filling curve.

Every token id owns a random point in a few dimensions, which amounts to projecting the
document's hashed bag of tokens.  A document lies at the average of its tokens' points;
its place on a Hilbert curve through that space puts alike documents near each other.
Documents are sorted by that place over all partitions and laid end to end, and the
stream is cut every ``length`` tokens.  Only the very last sequence needs padding.

Token ids are made once and stay where they are; only places, lengths and positions are
sorted.  They meet again by row number when the pieces are cut.

Defined cases: null and empty texts consist of the end token alone.  Repeated rows are
packed each for itself.  An empty table gives no pieces.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterable, Iterator
from functools import cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatpulse.llm.shared import lower_ascii, written
from chatpulse.session import ship_package

DIMENSIONS, BITS = 4, 12
KNOWN_WORDS = 400_000
MARKS = ".,!?;:|*#$%&"      # punctuation that often follows a word
#: The characters by which byte-level vocabularies spell bytes that aren't printable.
BYTE_CHARS = {b: 256 + i for i, b in enumerate([*range(33), *range(127, 161), 173])}


def hilbert_key(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Places on a Hilbert curve of ``points`` (rows of integers below ``2**bits``), after
    J. Skilling, "Programming the Hilbert curve" (2004)."""
    x = points.astype(np.int64).T.copy()
    n, top = len(x), 1 << (bits - 1)
    q = top
    while q > 1:
        for i in range(n):
            low, swap = q - 1, (x[0] ^ x[i]) & (q - 1)
            inside = (x[i] & q) == 0
            x[0] = np.where(inside, x[0] ^ swap, x[0] ^ low)
            x[i] = np.where(inside, x[i] ^ swap, x[i])
        q >>= 1
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turn, q = np.zeros_like(x[0]), top
    while q > 1:
        turn = np.where(x[n - 1] & q, turn ^ (q - 1), turn)
        q >>= 1
    x ^= turn
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(n):
            key = key << 1 | (x[i] >> bit & 1)
    return key


class WordEncoder(dict):
    """Ids of whole texts from a tokenizer that never joins words over white space.

    Each word is encoded once, by the tokenizer, and then looked up here, as little-endian
    32-bit numbers.  Words of letters go straight to its vocabulary model, without the
    punctuation behind them, if it is seen to treat them that way."""

    def __init__(self, definition: str) -> None:
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.any_case = self._encode("Plain wörd") == self._encode("plain wörd")
        self.plain = self._encode("wörd.,") == self._letters("wörd") + self._encode(".,")

    def _encode(self, word: str) -> bytes:
        return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def _letters(self, word: str) -> bytes:
        spelt = word if word.isascii() else word.encode().decode("latin-1").translate(BYTE_CHARS)
        return array("I", [t.id for t in self.tokenizer.model.tokenize(spelt)]).tobytes()

    def __missing__(self, word: str) -> bytes:
        stem = word.rstrip(MARKS)
        # some capitals, like the dotted I, have a lower-case form that ends in a mark of its own
        if stem != word and self.plain and stem.isalpha() and stem.lower().isalpha():
            ids = self[stem] + self[word[len(stem):]]
        elif self.plain and word.isalpha() and word == word.lower() and is_normalized("NFC", word):
            ids = self._letters(word)
        else:
            ids = self._encode(word)
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if len(self) > KNOWN_WORDS:
            self.clear()
        text = lower_ascii(text) if self.any_case else text
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@cache
def _encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


@cache
def _token_points(tokens: int) -> np.ndarray:
    return np.random.default_rng(11).normal(size=(tokens, DIMENSIONS)).astype(np.float32)


def curve_place(ids: np.ndarray) -> np.ndarray:
    """The grid point of a document: its average token point, spread over the grid."""
    points = _token_points(1 << 16)[ids & 0xFFFF].mean(axis=0)
    return ((1 / (1 + np.exp(-6 * points))) * ((1 << BITS) - 1)).astype(np.int64)


def encoded(spark: SparkSession, docs: DataFrame, definition: str, end_id: int, text: str, key: str,
            narrow: bool) -> DataFrame:
    """``row_id``, key, token ``ids`` (with ``end_id`` behind them), their number and the
    place on the curve, written once."""
    shared = spark.sparkContext.broadcast(definition)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, encoder = TaskContext.get().partitionId() << 33, _encoder(shared.value)
        end = np.array([end_id], "<u4").tobytes()
        for whole in batches:
            for first in range(0, whole.num_rows, 500):
                batch = whole.slice(first, 500)
                ids = [encoder.encode(t or "") + end for t in batch.column(1).to_pylist()]
                places = hilbert_key(np.array([curve_place(np.frombuffer(b, "<u4")) for b in ids]))
                if narrow and max(np.frombuffer(b, "<u4").max() for b in ids) >= 1 << 16:
                    raise ValueError("token ids exceed 16 bits; pass narrow=False")
                small = [np.frombuffer(b, "<u4").astype("<u2").tobytes() for b in ids] if narrow else ids
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(number, number + len(ids)), pa.int64()), batch.column(0).cast(pa.int64()),
                     pa.array(small, pa.binary()), pa.array([len(b) // 4 for b in ids], pa.int64()), pa.array(places)],
                    ["row_id", "key", "ids", "tokens", "place"])
                number += len(ids)

    return written(spark, docs.select(key, text).mapInArrow(
        encode, "row_id long, key long, ids binary, tokens long, place long"), "token-ids")


def stream_starts(spark: SparkSession, tokens: DataFrame) -> DataFrame:
    """``row_id`` and ``start``: where the row begins in the stream of all tokens."""

    def run_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, total = TaskContext.get().partitionId(), 0
        for batch in batches:
            ends = total + np.cumsum(batch.column(1).to_numpy())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(ends - batch.column(1).to_numpy()), pa.array(ends),
                 pa.array(np.full(len(ends), part))], ["row_id", "start", "end", "part"])
            total = int(ends[-1]) if len(ends) else total

    ordered = (tokens.select("row_id", "tokens", "place").repartitionByRange("place", "row_id")
               .sortWithinPartitions("place", "row_id").select("row_id", "tokens"))
    runs = written(spark, ordered.mapInArrow(run_up, "row_id long, start long, end long, part long"), "token-runs")
    before, total = {}, 0
    for part, length in sorted(runs.groupBy("part").agg(F.max("end")).collect()):  # one row a partition
        before[part], total = total, total + length
    offsets = spark.createDataFrame(list(before.items()), "part long, before long")
    return runs.join(F.broadcast(offsets), "part").select("row_id", (F.col("start") + F.col("before")).alias("start"))


def packed(spark: SparkSession, docs: DataFrame, definition: str, end_id: int = 1, length: int = 2048,
           text: str = "text", key: str = "doc_id", with_ids: bool = False, narrow: bool = True) -> DataFrame:
    """Pieces of the documents in sequences of ``length`` tokens.

    ``definition`` is the JSON of a word-based tokenizer; ``end_id`` ends each document.
    One row for each piece: key, ``start`` in its document, ``length``, ``ids_crc32`` over
    its ids as little-endian 32-bit numbers, ``doc_tokens``, ``sequence_id`` and ``offset``
    there; with ``with_ids`` also ``ids`` themselves, as such bytes.  ``narrow`` stores ids in
    16 bits until then; larger vocabularies need it off.
    """
    ship_package(spark)
    tokens = encoded(spark, docs, definition, end_id, text, key, narrow)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, ids, count, first in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                ids = np.frombuffer(ids, "<u2").astype("<u4") if narrow else np.frombuffer(ids, "<u4")
                at = 0
                while at < count:
                    sequence, offset = divmod(first + at, length)
                    piece = ids[at:at + length - offset].tobytes()
                    rows.append((doc, at, len(piece) // 4, zlib.crc32(piece), count, sequence, offset,
                                 piece if with_ids else None))
                    at += len(piece) // 4
            if rows:
                columns = [pa.array(c, pa.int64()) for c in list(zip(*rows, strict=True))[:7]]
                yield pa.RecordBatch.from_arrays([*columns, pa.array([r[7] for r in rows], pa.binary())], names)

    names = [key, "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"]
    pieces = (tokens.join(stream_starts(spark, tokens), "row_id").select("key", "ids", "tokens", "start")
              .mapInArrow(cut, ", ".join(f"`{n}` {'binary' if n == 'ids' else 'long'}" for n in names)))
    return pieces if with_ids else pieces.drop("ids")
