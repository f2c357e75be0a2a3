"""Edge cases on small rows built here, with the expected values worked out by hand."""

import math

from pyspark.sql import functions as F

from chatpulse.functions.labels import binary_label, bucket_sentiment, signed_review_label, signed_tweet_label
from chatpulse.functions.records import compat_part, decode_payload, encode_result, result_label, result_text, split_compat
from chatpulse.functions.sequences import pad_fixed, pad_to_word_count
from chatpulse.functions.text import clean_text, tokenize, word_count
from chatpulse.operators.vocabulary import dictionary_encoder, fit_capped_vocabulary, fit_full_vocabulary

CLEANING = [
    ("good<br>movie", "goodmovie"),
    ("it&#39;s &quot;ok&quot; &amp; fun", "its quotokquot amp fun"),
    ('<a href="http://x/?v=1">2:15</a> wow', "wow"),
    ("I <3 it > you", "i you"),
    ("a<b\nc>d", "ab cd"),
    ("a<b\rc>d", "ad"),
    ("a\u00a0b", "a b"),
    ("x\u3000y\u200bz", "x yz"),
    ("a\u000bb\u001fc", "a b c"),
    ("Café très bien", "caf trs bien"),
    ("İK", "ik"),
    ("well-made, 10/10!", "wellmade"),
    ("  a \t\n b  ", "a b"),
    ("\U0001F600 123 !!!", ""),
    ("", ""),
    (None, None),
]


def test_cleaning_pairs(spark):
    df = spark.createDataFrame(CLEANING, "t string, want string")
    for r in df.select("want", clean_text(F.col("t")).alias("got")).collect():
        assert r.got == r.want


def test_vocabularies_on_the_tiny_corpus(spark):
    df = spark.createDataFrame([(1, "z b b"), (2, "a y b")], "id long, c string")
    capped = {r.token: r.token_id for r in fit_capped_vocabulary(df, "id", "c", cap=4).collect()}
    assert capped == {"b": 1, "z": 2, "a": 3}
    full = {r.token: r.token_id for r in fit_full_vocabulary(
        df.select(F.split("c", " ").alias("tokens")), "tokens").collect()}
    assert full == {"b": 0, "a": 1, "y": 2, "z": 3}


def test_encoding_and_padding(spark):
    vocab = spark.createDataFrame([("b", 1, 3), ("z", 2, 1), ("a", 3, 1)], "token string, token_id int, freq bigint")
    encode = dictionary_encoder(spark, vocab)
    df = spark.createDataFrame([("a y b q",), ("q q",)], "c string")
    rows = df.select("c", encode(F.col("c")).alias("ids")) \
             .select("c", "ids", pad_to_word_count(F.col("ids"), word_count(F.col("c"))).alias("seq")).collect()
    got = {r.c: (r.ids, r.seq) for r in rows}
    assert got == {"a y b q": ([3, 1], [3, 1, 0, 0]), "q q": ([], [0, 0])}
    seqs = spark.createDataFrame([([1, 2],), ([1, 2, 3, 4],), ([],)], "ids array<int>")
    assert [r.p for r in seqs.select(pad_fixed(F.col("ids"), 3).alias("p")).collect()] == [[0, 1, 2], [2, 3, 4], [0, 0, 0]]


def test_tokenizer_and_stop_words(spark):
    df = spark.createDataFrame([(" The  Film, is it. ",), ("this is not",), (None,)], "t string")
    got = [r.tokens for r in df.select(tokenize(F.col("t")).alias("tokens")).collect()]
    assert got == [["film,", "it."], [], []]


def test_labels_and_bands(spark):
    df = spark.createDataFrame([("fresh",), ("rotten",), ("Fresh",), (" fresh",), ("other",), (None,)], "l string")
    rows = df.select(binary_label("l").alias("y"), signed_review_label("l").alias("s")).collect()
    assert [r.y for r in rows] == [1, 0, 0, 0, 0, 0]
    assert [r.s for r in rows] == ["1", "-1", "Fresh", " fresh", "other", None]
    tw = spark.createDataFrame([(4,), (0,), (2,), (None,)], "l int")
    assert [r.s for r in tw.select(signed_tweet_label("l").alias("s")).collect()] == [1, -1, 2, None]
    sc = spark.createDataFrame([(0.3999,), (0.4,), (0.7,), (0.7001,), (None,), (float("nan"),)], "p double")
    assert [r.b for r in sc.select(bucket_sentiment("p").alias("b")).collect()] == \
        ["Negative", "Neutral", "Neutral", "Positive", "NA", "NA"]


def test_result_records(spark):
    rows = [("nice", "Positive"), ("a=b", "Positive"), ("", "NA"), (None, "NA"), ("line\nbreak", "Neutral")]
    df = spark.createDataFrame(rows, "t string, s string").select("t", "s", encode_result(F.col("t"), F.col("s")).alias("v"))
    got = [(r.v, r.a, r.b, r.p0, r.p1) for r in df.select(
        "v", result_text("v").alias("a"), result_label("v").alias("b"),
        compat_part(split_compat(F.col("v")), 0).alias("p0"), compat_part(split_compat(F.col("v")), 1).alias("p1")).collect()]
    assert got == [("nice=Positive", "nice", "Positive", "nice", "Positive"),
                   ("a=b=Positive", "a=b", "Positive", "a", "b"),
                   ("=NA", "", "NA", "", "NA"),
                   ("=NA", "", "NA", "", "NA"),
                   ("line\nbreak=Neutral", "line\nbreak", "Neutral", "line\nbreak", "Neutral")]
    raw = spark.createDataFrame([(bytearray(b"a\xff"),)], "v binary")
    assert raw.select(decode_payload("v").alias("t")).first().t == "a�"


def test_empty_sequence_scores_the_output_bias():
    import numpy as np
    from chatpulse.operators.network import network_from_tensors, predict
    w = {"embedding": np.zeros((2, 1)), "rnn_kernel": np.ones((1, 1)), "rnn_recurrent": np.ones((1, 1)),
         "rnn_bias": np.zeros((1, 1)), "dense_kernel": np.ones((1, 1)), "dense_bias": np.array([[0.3]])}
    assert math.isclose(predict(network_from_tensors(w), [[]])[0], 1 / (1 + math.exp(-0.3)), rel_tol=1e-12)
