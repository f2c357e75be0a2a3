"""Packing into few sequences, fill-in-the-middle and resampling against plain versions."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import zstandard
from tokenizers import Tokenizer

from chatpulse.llm import fill_in_middle, importance_resampling, two_fit_packing
from chatpulse.llm.queries import tokenizer_file

ODD_TEXTS = ["a <P> b", "<S>", "x<M", " a", "a  b", "a   b ", "a\n b", "a\n \nb", "a \n", "x  y", "a\x1c b", "it's , ok ,", "end <|endoftext|>  next", "é. Ünï, 12, x1.",
              "İSTANBUL, I.", "दुनिया, a"]


def text_of(n):
    return "" if n is None else str(n)


@pytest.fixture(scope="module")
def spaced(spark, docs):
    """More texts, made up for their white space and marks."""
    more = spark.createDataFrame([(1000 + i, t) for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string")
    return docs.unionByName(more, allowMissingColumns=True).cache()


def test_every_token_is_packed_once(spark, spaced, tokenizers):
    definition = tokenizer_file("byte_bpe_50k.json", tokenizers).decode()
    tokenizer = Tokenizer.from_str(definition)
    expected = Counter()
    for r in spaced.collect():
        ids, at = [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 0], 0
        for piece, size in enumerate([(len(ids) - 1) % 128 + 1, *[128] * ((len(ids) - 1) // 128)]):
            expected[text_of(r.doc_id), piece, at, np.array(ids[at:at + size], "<u4").tobytes()] += 1
            at += size
    pieces = two_fit_packing.packed(spark, spaced, definition, length=128, with_ids=True).toPandas()
    keys = ["" if np.isnan(i) else str(int(i)) for i in pieces.doc_id]
    assert Counter(zip(keys, pieces.piece, pieces.start, map(bytes, pieces.ids))) == expected
    assert all(len(p.ids) == 4 * p.length and zlib.crc32(p.ids) == p.ids_crc32 for p in pieces.itertuples())
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum()[:-1]] and own.length.sum() <= 128
    short = pieces[pieces.length < 128]
    assert short.sequence_id.nunique() == len(one_at_a_time(short.length.tolist(), 128))


def one_at_a_time(lengths, room):
    """Best-two-fit as described, one sequence after the other."""
    left, out = sorted(lengths, reverse=True), []
    while left:
        own = []
        for n in left[:]:
            if sum(own) + n <= room:
                own.append(n)
                left.remove(n)
        gap = room - sum(own) + min(own)
        pairs = [(a + b, a, b) for i, a in enumerate(left) for b in left[i + 1:] if min(own) < a + b <= gap]
        if len(own) > 1 and sum(own) < room and pairs:
            _, *two = max(pairs)
            left = sorted([*left, min(own)], reverse=True)
            own.remove(min(own))
            for n in two:
                left.remove(n)
                own.append(n)
        out.append(tuple(sorted(own)))
    return out


def test_packing_by_lengths_equals_packing_one_at_a_time():
    chance = np.random.default_rng(5)
    for _ in range(60):
        lengths = chance.integers(1, 41, chance.integers(1, 120)).tolist()
        found = two_fit_packing.fillings(np.bincount(lengths, minlength=41), 40)
        packed = [tuple(sorted(f.elements())) for f, times in found for _ in range(times)]
        plain = one_at_a_time(lengths, 40)
        assert Counter(n for own in packed for n in own) == Counter(lengths)
        assert [sum(p) for p in packed] == [sum(p) for p in plain]


def rearranged(doc_id, text, seed=1):
    """The whole text cut as a list of units."""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    chance = hashlib.sha256(f"{seed}:{text_of(doc_id)}".encode()).hexdigest()
    h = [int(chance[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    a, b = sorted([h[0] % (len(units) + 1), h[1] % (len(units) + 1)])
    prefix, middle, suffix = ("".join(p) for p in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_fill_in_middle(spark, spaced):
    rows = spaced.collect()
    found = fill_in_middle.fill_in_middle(spark, spaced).collect()
    expected = Counter()
    for r in rows:
        *sizes, output = rearranged(r.doc_id, r.text or "")
        expected[text_of(r.doc_id), *sizes, output, hashlib.sha256((r.text or "").encode()).hexdigest()] += 1

    def read(stream):
        return zstandard.ZstdDecompressor().stream_reader(stream, read_across_frames=True).read().decode()

    assert Counter((text_of(r.doc_id), r.n, r.form, r.prefix_chars, r.middle_chars, read(r.output), r.restored_sha256)
                   for r in found) == expected
    assert all(r.output_sha256 == hashlib.sha256(read(r.output).encode()).hexdigest() for r in found)
    assert {r.form for r in found} == {"plain", "psm", "spm"}


def test_frames_of_any_size(monkeypatch):
    text = "ab, cd1 éé  xyz" * 3 + "q" * 50
    for size in (1, 2, 5, 1 << 15):
        monkeypatch.setattr(fill_in_middle, "FRAME", size)
        whole = fill_in_middle.FramedText.of(text)
        units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
        assert sum(whole.units) == len(units) and sum(whole.chars) == len(text)
        for unit in range(len(units) + 1):
            head, tail = whole.split(unit)
            for part, own in ((head, units[:unit]), (tail, units[unit:])):
                assert fill_in_middle.digest(part.frames) == hashlib.sha256("".join(own).encode()).hexdigest()
                assert (sum(part.units), sum(part.chars)) == (len(own), len("".join(own)))


def lower_words(text):
    return [w for w in re.split("[\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")) if w]


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling(spark, spaced, longest):
    rows = spaced.collect()
    target = spark.createDataFrame([(1, "Rivers, river; gardens"), (2, None), (3, "winter winter paperly 日本語")], "item_id long, text string")

    def features(text):
        words = lower_words(text)
        return [zlib.crc32(" ".join(words[i:i + n]).encode()) % 500 for n in range(1, longest + 1) for i in range(len(words) - n + 1)]

    own, aimed = Counter(), Counter()
    for r in rows:
        own.update(features(r.text))
    for r in target.collect():
        aimed.update(features(r.text))
    gain = {b: math.floor(1000 * math.log((aimed[b] + 1) * (own.total() + 500) / ((own[b] + 1) * (aimed.total() + 500)))) for b in own}
    expected = []
    for r in rows:
        h = int(hashlib.sha256(f"2024:{text_of(r.doc_id)}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in features(r.text))
        expected.append((text_of(r.doc_id), len(features(r.text)), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))),
                         len(lower_words(r.text)) >= 20))
    found = importance_resampling.resampled(spark, spaced, target, longest=longest, buckets=500, percent=30).collect()
    assert Counter((text_of(r.doc_id), r.n_features, r.weight, r.score) for r in found) == Counter(e[:4] for e in expected)
    best = sorted((e for e in expected if e[4]), key=lambda e: (-e[3], e[0] == "", int(e[0] or 0)))
    drawn = sorted((r for r in found if r.rank), key=lambda r: r["rank"])
    assert [text_of(r.doc_id) for r in drawn] == [e[0] for e in best[:len(best) * 30 // 100]]
    assert [r["rank"] for r in drawn] == list(range(1, len(drawn) + 1)) and drawn


def test_empty_tables(spark, no_docs, tokenizers):
    definition = tokenizer_file("byte_bpe_50k.json", tokenizers).decode()
    assert two_fit_packing.packed(spark, no_docs, definition).isEmpty()
    assert fill_in_middle.fill_in_middle(spark, no_docs).isEmpty()
    assert importance_resampling.resampled(spark, no_docs, no_docs).isEmpty()
