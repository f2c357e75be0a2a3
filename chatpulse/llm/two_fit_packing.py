"""Packing documents into as few fixed-length token sequences as possible, by best-two-fit.

A sequence is filled greedily with the longest document that still fits.  Then its shortest
document gives way to two others if these fill the gap it leaves more tightly (Friesen and
Langston, "Analysis of a compound bin packing algorithm", 1991).

How documents are packed depends on their lengths alone, and there are no more lengths than
a sequence has places.  So the driver packs a table of lengths: it finds one filling, repeats
it as often as documents of these lengths are left, and goes on with the next, which gives
the same sequences as packing one document at a time.  Executors sort the documents by length
and read each one's sequence off the plan by its position in that order.  Documents of a very
common length are spread over tasks like any others.

Documents longer than a sequence are cut; see ``packed``.

Defined cases: null and empty texts consist of the end token alone.  Repeated rows are packed
each for itself.  Null ids are packed like others.  An empty table gives no pieces.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatpulse.llm.shared import placed, written
from chatpulse.session import ship_package

KNOWN_WORDS = 800_000
MARKS = ".,!?;:"               # punctuation that often follows a word
SPACES = re.compile(r" (?:\s|\Z)")  # white space that doesn't belong to the word behind it
SLICE = 500                    # texts handled at once
#: The characters by which byte-level vocabularies spell bytes that aren't printable.
BYTE_CHARS = {b: 256 + i for i, b in enumerate([*range(33), *range(127, 161), 173])}


class SpacedEncoder(dict):
    """Ids of whole texts from a byte-level tokenizer whose tokens take the space before a word
    along and never go beyond a word.

    Each word is encoded once, with the space before it, and then looked up here, as
    little-endian 32-bit numbers.  Texts with added tokens, or with white space behind a
    space, are encoded as a whole."""

    def __init__(self, definition: str) -> None:
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.by_word = self._encode("ab cd, é.") == b"".join(map(self._encode, ("ab", " cd", ",", " é", ".")))
        self.first: dict[str, bytes] = {}

    def _encode(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, word: str) -> bytes:
        stem = word.rstrip(MARKS)
        if stem and stem != word and stem.isalpha():
            ids = self[stem] + self._opening(word[len(stem):])
        elif word.isalpha():
            spelt = f" {word}".encode().decode("latin-1").translate(BYTE_CHARS)
            ids = array("I", [t.id for t in self.tokenizer.model.tokenize(spelt)]).tobytes()
        else:
            ids = self._encode(f" {word}")
        self[word] = ids
        return ids

    def _opening(self, word: str) -> bytes:
        """Ids of a word without a space before it."""
        if word not in self.first:
            if len(self.first) > KNOWN_WORDS:
                self.first.clear()
            self.first[word] = self._encode(word)
        return self.first[word]

    def encode(self, text: str) -> bytes:
        if not self.by_word or SPACES.search(text) or any(t in text for t in self.added):
            return self._encode(text)
        words = text.split(" ")
        if len(self) > KNOWN_WORDS:
            self.clear()
        return self._opening(words[0]) + b"".join(map(self.__getitem__, words[1:]))


@cache
def _encoder(definition: str) -> SpacedEncoder:
    return SpacedEncoder(definition)


def encoded_pieces(spark: SparkSession, docs: DataFrame, definition: str, end_id: int, length: int, text: str,
                   key: str, with_ids: bool) -> DataFrame:
    """Every document as pieces of at most ``length`` tokens, of which only the first may be
    shorter: ``key``, ``piece``, ``start``, ``length``, ``ids_crc32`` and ``ids``."""
    shared = spark.sparkContext.broadcast(definition)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = _encoder(shared.value), np.array([end_id], "<u4").tobytes()
        for whole in batches:
            for first in range(0, whole.num_rows, SLICE):
                batch, rows = whole.slice(first, SLICE), []
                for doc, t in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                    ids = encoder.encode(t or "") + end
                    cuts = [0, *range((len(ids) // 4 - 1) % length + 1, len(ids) // 4 + 1, length)]
                    for number, (a, b) in enumerate(zip(cuts, cuts[1:])):
                        piece = ids[4 * a:4 * b]
                        rows.append((doc, number, a, b - a, zlib.crc32(piece), piece if with_ids else None))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, kind) for c, kind in zip(zip(*rows, strict=True), kinds, strict=True)],
                    ["key", "piece", "start", "length", "ids_crc32", "ids"])

    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    return docs.select(F.col(key).cast("long"), F.col(text).cast("string")).mapInArrow(
        encode, "key long, piece int, start long, length long, ids_crc32 long, ids binary")


def _longest(lengths: np.ndarray, room: int) -> int:
    """The longest of ``lengths`` (ascending) that fits into ``room``, or 0."""
    at = int(np.searchsorted(lengths, room, "right"))
    return int(lengths[at - 1]) if at else 0


def _best_two(left: np.ndarray, room: int) -> tuple[int, int]:
    """The two lengths, of those that ``left`` counts, that fill ``room`` best.  The longer
    one comes first; (0, 0) if no two fit."""
    lengths = np.flatnonzero(left)
    if not len(lengths):
        return 0, 0
    longer = lengths[np.searchsorted(lengths, room - lengths, "right") - 1]  # for each one, the best partner
    fits = (lengths + longer <= room) & ((longer > lengths) | (longer == lengths) & (left[lengths] > 1))
    best = int(np.where(fits, lengths + longer, 0).argmax())
    return (int(longer[best]), int(lengths[best])) if fits[best] else (0, 0)


def fillings(counts: np.ndarray, room: int) -> Iterator[tuple[Counter[int], int]]:
    """Packs documents, of which ``counts`` says how many have each length, into sequences of
    ``room`` tokens.  Yields each filling as lengths with their numbers, and how often it is used."""
    left = counts.astype(np.int64).copy()
    while left.any():
        chosen: Counter[int] = Counter()
        gap = room
        while longest := _longest(np.flatnonzero(left), gap):
            fit = min(gap // longest, int(left[longest]))
            chosen[longest] += fit
            left[longest] -= fit
            gap -= fit * longest
        if gap and chosen.total() > 1:
            shortest = min(chosen)
            two = _best_two(left, gap + shortest)
            if sum(two) > shortest:
                left[shortest] += 1
                chosen = chosen - Counter([shortest]) + Counter(two)
                for n in two:
                    left[n] -= 1
        again = min(int(left[n]) // used for n, used in chosen.items())
        for n, used in chosen.items():
            left[n] -= again * used
        yield chosen, again + 1


def packing_plan(counts: np.ndarray, room: int) -> np.ndarray:
    """Where documents go, by their position among all, sorted by length.  One row for each
    length in each filling: the first position, the documents of that length in a sequence, the
    first sequence, the place in it, and the length."""
    at = np.cumsum(counts) - counts
    rows, sequence = [], 0
    for chosen, times in fillings(counts, room):
        offset = 0
        for length in sorted(chosen, reverse=True):
            rows.append((at[length], chosen[length], sequence, offset, length))
            at[length] += times * chosen[length]
            offset += chosen[length] * length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def packed(spark: SparkSession, docs: DataFrame, definition: str, end_id: int = 0, length: int = 2048,
           text: str = "text", key: str = "doc_id", with_ids: bool = False) -> DataFrame:
    """Pieces of the documents in sequences of at most ``length`` tokens.

    ``definition`` is the JSON of a byte-level tokenizer; ``end_id`` ends each document.  One
    row for each piece: key, ``piece`` from 0, ``start`` in its document, ``length``,
    ``ids_crc32`` over its ids as little-endian 32-bit numbers, ``sequence_id`` and ``offset``
    there; with ``with_ids`` also ``ids`` themselves, as such bytes.  A document that is too long
    for a sequence becomes pieces of ``length`` tokens, with the rest in the first one.
    """
    ship_package(spark)
    pieces = written(spark, encoded_pieces(spark, docs, definition, end_id, length, text, key, with_ids), "pieces")
    counts = np.zeros(length + 1, np.int64)
    for size, n in pieces.groupBy("length").count().collect():  # at most one row for each length
        counts[size] = n
    plan = spark.sparkContext.broadcast(packing_plan(counts, length))

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            position = batch.column("position").to_numpy()
            first, each, sequence, offset, size = plan.value[np.searchsorted(plan.value[:, 0], position, "right") - 1].T
            turn, among = np.divmod(position - first, each)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sequence + turn), pa.array(offset + among * size)],
                                             [*batch.schema.names[:-1], "sequence_id", "offset"])

    order = ["length", "key", "piece"]
    sorted_pieces = placed(spark, pieces, [F.col(c) for c in order], "sorted-pieces")
    columns = ["key", "piece", "start", "length", "ids_crc32", *(["ids"] if with_ids else []), "position"]
    kinds = {"piece": "int", "ids": "binary"}
    schema = ", ".join(f"{c} {kinds.get(c, 'long')}" for c in [*columns[:-1], "sequence_id", "offset"])
    return sorted_pieces.select(*columns).mapInArrow(place, schema).withColumnRenamed("key", key)
