"""Fill-in-the-middle rearrangement of texts for training (Bavarian and others, "Efficient
training of language models to fill in the middle", 2022).

A text is cut at two random places into prefix, middle and suffix, and the middle moves to
the end, behind marks that name the parts.  Some texts start with the suffix, and some stay
plain.  What is cut are units: runs of ASCII letters, and single other characters.

Texts are kept as short zstandard frames, each compressed on its own, with the number of
units and characters in each.  A cut reads the one frame that it falls into.  All other
frames move as they are, and checksums read one frame after the other, so however long a
text is, little of it is decompressed at a time.  Frames in a row are themselves a
zstandard stream of the text.

Defined cases: null and empty texts stay plain, and so do texts that hold one of the marks.
Repeated rows get the same result.  A null id counts as the empty text.  An empty table
gives no rows.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, islice

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatpulse.session import ship_package

LETTERS = re.compile("[A-Za-z]+")
UNIT = re.compile("[A-Za-z]+|[^A-Za-z]")
FRAME = 1 << 15                # characters in a frame; runs of letters aren't cut
SLICE = 500                    # texts handled at once
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

_pack = zstandard.ZstdCompressor(level=1).compress
_unpack = zstandard.ZstdDecompressor().decompress


@dataclass
class FramedText:
    """A text as compressed frames, with the units and characters of each."""

    frames: list[bytes]
    units: list[int]
    chars: list[int]

    @classmethod
    def of(cls, text: str) -> FramedText:
        parts, at = [], 0
        while at < len(text):
            end = at + FRAME
            run = LETTERS.match(text, end - 1)
            end = run.end() if run else end
            parts.append(text[at:end])
            at = end
        return cls([_pack(p.encode()) for p in parts], [len(LETTERS.sub("x", p)) for p in parts], list(map(len, parts)))

    def split(self, unit: int) -> tuple[FramedText, FramedText]:
        """The text before and after its first ``unit`` units."""
        ends = list(accumulate(self.units))
        at = bisect_left(ends, unit)
        if unit == 0 or ends[at] == unit:
            at += unit > 0
            return (FramedText(self.frames[:at], self.units[:at], self.chars[:at]),
                    FramedText(self.frames[at:], self.units[at:], self.chars[at:]))
        part, before = _unpack(self.frames[at]).decode(), ends[at] - self.units[at]
        cut = next(islice(UNIT.finditer(part), unit - before, None)).start()
        head, tail = part[:cut], part[cut:]
        return (FramedText([*self.frames[:at], _pack(head.encode())], [*self.units[:at], unit - before], [*self.chars[:at], cut]),
                FramedText([_pack(tail.encode()), *self.frames[at + 1:]], [ends[at] - unit, *self.units[at + 1:]],
                           [len(tail), *self.chars[at + 1:]]))


MARKS = {_pack(mark.encode()): mark for mark in (PREFIX, SUFFIX, MIDDLE)}
FRAME_OF = {mark: frame for frame, mark in MARKS.items()}


def rearranged(prefix: FramedText, middle: FramedText, suffix: FramedText, suffix_first: bool) -> list[bytes]:
    """Frames of the text with its middle last; marks have frames of their own."""
    start, end = [FRAME_OF[PREFIX], *prefix.frames], [FRAME_OF[SUFFIX], *suffix.frames]
    return [*(end + start if suffix_first else start + end), FRAME_OF[MIDDLE], *middle.frames]


def restored(frames: list[bytes], form: str) -> list[bytes]:
    """Frames of the text that was rearranged into ``frames``."""
    if form == "plain":
        return frames
    parts: dict[str, list[bytes]] = {}
    for frame in frames:
        if frame in MARKS:
            own = parts[MARKS[frame]] = []
        else:
            own.append(frame)
    return parts[PREFIX] + parts[MIDDLE] + parts[SUFFIX]


def digest(frames: Iterable[bytes]) -> str:
    """SHA-256 of the text in ``frames``."""
    found = hashlib.sha256()
    for frame in frames:
        found.update(_unpack(frame))
    return found.hexdigest()


def fill_in_middle(spark: SparkSession, docs: DataFrame, text: str = "text", key: str = "doc_id", seed: int = 1,
                   percent: int = 90, suffix_first_percent: int = 20, with_output: bool = True) -> DataFrame:
    """Rearranges ``percent`` of the texts, ``suffix_first_percent`` of them with the suffix first.

    One row for each document: key, ``n`` units, ``form`` (plain; psm: prefix, suffix, middle;
    spm: suffix, prefix, middle), ``prefix_chars`` and ``middle_chars`` (null if plain),
    ``output_sha256``, ``restored_sha256`` of the text rebuilt from the output, and with
    ``with_output`` also ``output``, a zstandard stream of the rearranged text.  Choices
    depend on ``seed`` and the key alone."""
    ship_package(spark)

    def rearrange(doc: int | None, content: str) -> tuple:
        whole = FramedText.of(content)
        n = sum(whole.units)
        chance = hashlib.sha256(f"{seed}:{'' if doc is None else doc}".encode()).hexdigest()
        h1, h2, h3, h4 = (int(chance[i:i + 8], 16) for i in (0, 8, 16, 24))
        if not content or h3 % 100 >= percent or any(mark in content for mark in FRAME_OF):
            form, frames, sizes = "plain", whole.frames, (None, None)
        else:
            form = "spm" if h4 % 100 < suffix_first_percent else "psm"
            first, second = sorted((h1 % (n + 1), h2 % (n + 1)))
            prefix, rest = whole.split(first)
            middle, suffix = rest.split(second - first)
            frames, sizes = rearranged(prefix, middle, suffix, form == "spm"), (sum(prefix.chars), sum(middle.chars))
        return (doc, n, form, *sizes, digest(frames), digest(restored(frames, form)), b"".join(frames) if with_output else None)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, SLICE):
                batch = whole.slice(first, SLICE)
                rows = [rearrange(doc, t or "") for doc, t in zip(*(c.to_pylist() for c in batch.columns), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, kind) for c, kind in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.binary()]
    names = ["key", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256", "output"]
    result = docs.select(F.col(key).cast("long"), F.col(text).cast("string")).mapInArrow(
        run, "key long, n long, form string, prefix_chars long, middle_chars long, output_sha256 string, "
             "restored_sha256 string, output binary").withColumnRenamed("key", key)
    return result if with_output else result.drop("output")
