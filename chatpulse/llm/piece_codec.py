"""SentencePiece encoding and decoding on the ``tokenizers`` library.

The model file is parsed and rebuilt: its normaliser, the mark that stands for spaces, its
pieces with their scores (a unigram model, or the merges of a byte-pair model) and the
bytes that spell unknown characters.  Whole batches are encoded by several threads.  A text
is encoded run by run: a run is a word with the spaces before it, and no piece reaches over
its end.  Every new run is checked against the ``sentencepiece`` library, and the task stops
if ids differ.

Defined cases: null counts as empty, and empty texts have no ids.  Strings of special
tokens inside a text are ordinary text.  Repeated rows are encoded alike, and an empty table
gives an empty result.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatpulse.session import ship_package

MARK = "▁"
UNIGRAM, MERGES = 1, 2
NORMAL, UNKNOWN, USER_DEFINED = 1, 2, 4
SLICE, KNOWN_RUNS = 500, 200_000
#: A run of marks with the characters up to the next one; no piece reaches further.
RUN = re.compile(f"{MARK}+[^{MARK}]*|[^{MARK}]+")
BYTE_PIECE = re.compile("<0x[0-9A-F]{2}>")


def rebuilt_tokenizer(model: bytes):
    """The ``tokenizers`` form of a SentencePiece model for text whose spaces are marks."""
    from sentencepiece import sentencepiece_model_pb2 as pb
    from tokenizers import Tokenizer, decoders, models, normalizers

    proto = pb.ModelProto()
    proto.ParseFromString(model)
    pieces, spec = [(p.piece, p.score) for p in proto.pieces], proto.trainer_spec
    unknown = next(i for i, p in enumerate(proto.pieces) if p.type == UNKNOWN)
    if spec.model_type == UNIGRAM:
        tokenizer = Tokenizer(models.Unigram(pieces, unk_id=unknown, byte_fallback=spec.byte_fallback))
    elif spec.model_type == MERGES:
        ids = {p: i for i, (p, _) in enumerate(pieces)}
        plain = {p.piece: p.score for p in proto.pieces if p.type in (NORMAL, USER_DEFINED)}
        merges = sorted(((-score, ids[p[:i]], ids[p[i:]], p[:i], p[i:]) for p, score in plain.items()
                         for i in range(1, len(p)) if p[:i] in plain and p[i:] in plain))
        tokenizer = Tokenizer(models.BPE(ids, [m[3:] for m in merges], unk_token=pieces[unknown][0], fuse_unk=True,
                                         byte_fallback=spec.byte_fallback))
    else:
        raise ValueError("only unigram and merge models are supported")
    if proto.normalizer_spec.precompiled_charsmap:
        tokenizer.normalizer = normalizers.Precompiled(proto.normalizer_spec.precompiled_charsmap)
    tokenizer.decoder = decoders.Sequence([decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse()])
    return tokenizer, proto.normalizer_spec, dict(pieces)


class PieceCodec:
    """Encodes and decodes batches of whole texts."""

    def __init__(self, model: bytes) -> None:
        from sentencepiece import SentencePieceProcessor

        self.tokenizer, self.spec, self.scores = rebuilt_tokenizer(model)
        if any(MARK in p.lstrip(MARK) for p in self.scores):
            raise ValueError("pieces must not reach over a word start")
        self.library, self.known = SentencePieceProcessor(model_proto=model), {}
        marks = {len(p): (self.tokenizer.token_to_id(p), score) for p, score in self.scores.items() if not p.strip(MARK)}
        self.mark = marks[1][0] if 1 in marks else None
        self.alike = {n: i for n, (i, _) in marks.items()} if len(marks) > 2 and len({s for _, s in marks.values()}) == 1 else {}
        pieces = map(self.tokenizer.id_to_token, range(self.tokenizer.get_vocab_size()))
        self.spelt = [bytes([int(p[3:5], 16)]) if BYTE_PIECE.fullmatch(p) else p.replace(MARK, " ").encode() for p in pieces]

    def spaces(self, n: int) -> list[int]:
        """Ids of ``n`` marks in a row."""
        ids = []
        while n:
            size = max(k for k in self.alike if k <= n)
            ids.append(self.alike[size])
            n -= size
        return ids

    def marked(self, text: str) -> str:
        if self.spec.remove_extra_whitespaces:
            text = re.sub(" +", " ", text.strip(" "))
        return (MARK * self.spec.add_dummy_prefix + text).replace(" ", MARK) if text else ""

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text.  Runs that were seen before are looked up."""
        runs = [RUN.findall(self.marked(t)) for t in texts]
        new = list({r for one in runs for r in one}.difference(self.known))
        if len(self.known) + len(new) > KNOWN_RUNS:
            self.known = {}
            new = list({r for one in runs for r in one})
        # Merges of marks all rank alike and last: what a word leaves of a run is cut from the left.
        words = [MARK * min(len(r) - len(r.lstrip(MARK)), 1) + r.lstrip(MARK) if self.alike else r for r in new]
        for run, word, e in zip(new, words, self.tokenizer.encode_batch_fast(words, add_special_tokens=False), strict=True):
            ids, spare = e.ids, len(run) - len(word)
            if spare and ids[0] == self.mark:
                ids, spare = ids[1:], spare + 1
            self.known[run] = np.array(self.spaces(spare) + ids, "<u4").tobytes()
        self.verify(new)
        return [np.frombuffer(b"".join(map(self.known.__getitem__, one)), "<u4") for one in runs]

    def decode(self, ids: list[np.ndarray]) -> list[str]:
        """Texts of ``ids``: every id spells a piece or, where a character has none, a byte."""
        texts = [b"".join(map(self.spelt.__getitem__, i.tolist())).decode("utf-8", "replace") for i in ids]
        return [t[1:] if self.spec.add_dummy_prefix else t for t in texts]

    def verify(self, runs: list[str]) -> None:
        """Raises if the ``sentencepiece`` library gives other ids for one of ``runs``."""
        prefix = MARK * self.spec.add_dummy_prefix  # the library adds it itself
        runs = [r for r in runs if r != prefix]     # and has no text that gives it alone
        theirs = self.library.encode([r.removeprefix(prefix).replace(MARK, " ") for r in runs], num_threads=1)
        for run, ids in zip(runs, theirs, strict=True):
            if self.known[run] != np.array(ids, "<u4").tobytes():
                raise ValueError(f"ids differ from the model's own for {run[:80]!r}")


@cache
def _codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def encoded_texts(spark: SparkSession, docs: DataFrame, model: bytes, text: str = "text",
                  key: str = "doc_id") -> DataFrame:
    """For each row of ``docs`` its key, the ``ids`` of its whole text, their number, their
    CRC-32 as little-endian 32-bit numbers, and ``round_trip``: whether decoding them gives
    the text again."""
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for whole in batches:
            for first in range(0, whole.num_rows, SLICE):
                batch = whole.slice(first, SLICE)
                texts = [t or "" for t in batch.column(1).to_pylist()]
                ids = codec.encode(texts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).cast(pa.int64()), pa.array(ids, pa.list_(pa.int32())),
                     pa.array([len(i) for i in ids], pa.int64()), pa.array([zlib.crc32(i.tobytes()) for i in ids], pa.int64()),
                     pa.array([a == b for a, b in zip(codec.decode(ids), texts, strict=True)], pa.bool_())],
                    [key, "ids", "n_tokens", "ids_crc32", "round_trip"])

    return docs.select(F.col(key), F.col(text)).mapInArrow(
        encode, f"`{key}` long, ids array<int>, n_tokens long, ids_crc32 long, round_trip boolean")
