"""Token counts, encodings and packing against the tokenizers' own results."""

import zlib

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from chatpulse.llm import curve_packing, piece_codec, token_transducer
from chatpulse.llm.queries import tokenizer_file


def test_counts_and_ids_equal_the_library(spark, docs, tokenizers):
    model = tokenizer_file("piece_bpe_32k.model", tokenizers)
    rows = docs.select("doc_id", "text").collect()
    ids = SentencePieceProcessor(model_proto=model).encode([r.text or "" for r in rows])
    counts = token_transducer.token_counts(spark, docs, model, limit=50)
    assert sorted(map(str, counts.collect())) == sorted(
        f"Row(doc_id={r.doc_id}, n_bytes={len((r.text or '').encode())}, n_tokens={len(i)}, over_limit={len(i) > 50})"
        for r, i in zip(rows, ids))
    coded = piece_codec.encoded_texts(spark, docs, model).collect()
    assert sorted((str(r.doc_id), r.ids) for r in coded) == sorted((str(r.doc_id), i) for r, i in zip(rows, ids))
    marked = {r.doc_id for r in rows if "▁" in (r.text or "")}  # the mark itself decodes to a space
    assert all(r.round_trip != (r.doc_id in marked) for r in coded)


def test_texts_without_spaces(tokenizers):
    """Chunks of such texts are entered in the middle of a word, over and over in other states."""
    model = tokenizer_file("piece_bpe_32k.model", tokenizers)
    draw = np.random.default_rng(5).integers
    texts = ["x" * 20_001, "=" * 3_001, "aaab" * 3_000, "日本語" * 2_000, "", "1234567890" * 700, " " * 3_000,
             "".join(map(chr, draw(97, 107, 30_000))), "".join(map(chr, draw(33, 900, 10_000)))]
    counter = token_transducer.TokenTransducer(token_transducer.merge_ranks(model))
    expected = [len(i) for i in SentencePieceProcessor(model_proto=model).encode(texts)]
    assert counter.counts(texts) == expected
    assert counter.counts(texts[::-1]) == expected[::-1]


def test_ids_unlike_the_library_are_refused(tokenizers):
    codec = piece_codec.PieceCodec(tokenizer_file("piece_bpe_32k.model", tokenizers))
    codec.encode(["one two"])
    codec.spaces = lambda n: [7] * n  # a fault made up for the test
    with pytest.raises(ValueError, match="ids differ"):
        codec.encode(["one two", "one     two"])


def test_packing_covers_every_token_once(spark, docs, tokenizers):
    definition = tokenizer_file("word_bpe_49k.json", tokenizers).decode()
    distinct = docs.filter("doc_id is not null").dropDuplicates(["doc_id"]).cache()
    rows, tokenizer = distinct.collect(), Tokenizer.from_str(definition)
    ids = {r.doc_id: [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1] for r in rows}
    pieces = curve_packing.packed(spark, distinct, definition, length=256, with_ids=True).toPandas()
    for doc, own in pieces.sort_values("start").groupby("doc_id"):
        assert np.frombuffer(b"".join(own.ids), "<u4").tolist() == ids.pop(doc)
        assert own.start.tolist() == [0, *own.length.cumsum()[:-1]]
    assert not ids and all(zlib.crc32(p.ids) == p.ids_crc32 for p in pieces.itertuples())
    sequences = [own for _, own in pieces.sort_values("offset").groupby("sequence_id")]
    assert all(own.offset.tolist() == [0, *own.length.cumsum()[:-1]] for own in sequences)
    assert [own.length.sum() for own in sequences[:-1]] == [256] * (len(sequences) - 1)
    assert len(curve_packing.packed(spark, docs, definition).select("doc_id").toPandas()) >= docs.count()


def test_hilbert_neighbours_touch():
    grid = np.array([(i, j, k) for i in range(8) for j in range(8) for k in range(8)])
    path = grid[np.argsort(curve_packing.hilbert_key(grid, 3))]
    assert (abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_empty_tables(spark, no_docs, tokenizers):
    model = tokenizer_file("piece_bpe_32k.model", tokenizers)
    assert token_transducer.token_counts(spark, no_docs, model).isEmpty()
    assert piece_codec.encoded_texts(spark, no_docs, model).isEmpty()
    assert curve_packing.packed(spark, no_docs, tokenizer_file("word_bpe_49k.json", tokenizers).decode()).isEmpty()
