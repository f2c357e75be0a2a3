import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chatpulse.functions.records import encode_result, result_label, result_text
from chatpulse.functions.sequences import pad_fixed
from chatpulse.functions.text import clean_text
from chatpulse.plans import chat, model, reviews
from landed_tables import data_dir

# made-up text mixing markup, entities, separators, accents and Unicode spaces
ALPHABET = st.sampled_from(list("aZk <>/=&;#\n\r\t 　​İKé😀1!") + ["<br>", "&amp;"])
TEXTS = st.lists(st.lists(ALPHABET, max_size=30).map("".join), min_size=1, max_size=40)


@settings(max_examples=4, deadline=None)
@given(TEXTS)
def test_cleaning_is_idempotent(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(clean_text(F.col("t")).alias("c"))
    rows = df.select("c", clean_text(F.col("c")).alias("cc")).collect()
    assert all(r.c == r.cc for r in rows)
    assert all(set(r.c) <= set("abcdefghijklmnopqrstuvwxyz ") for r in rows)


@settings(max_examples=4, deadline=None)
@given(st.lists(st.lists(st.integers(0, 4999), max_size=12), min_size=1, max_size=30), st.integers(1, 8))
def test_padding_has_the_stated_width(spark, seqs, n):
    df = spark.createDataFrame([(s,) for s in seqs], "ids array<int>")
    for r in df.select("ids", pad_fixed(F.col("ids"), n).alias("p")).collect():
        assert len(r.p) == n
        kept = r.ids[-n:]
        assert r.p[n - len(kept):] == kept and all(v == 0 for v in r.p[:n - len(kept)])


@settings(max_examples=4, deadline=None)
@given(TEXTS, st.sampled_from(["Negative", "Neutral", "Positive", "NA"]))
def test_result_encoding_round_trips(spark, texts, label):
    df = spark.createDataFrame([(t, label) for t in texts], "t string, s string")
    enc = df.select("t", "s", encode_result(F.col("t"), F.col("s")).alias("v"))
    for r in enc.select("t", "s", result_text("v").alias("t2"), result_label("v").alias("s2")).collect():
        assert (r.t2, r.s2) == (r.t, r.s)


def _unpartitioned(window_line):
    # a window spec lists partition columns first; a sort key or frame first means none
    first = window_line.split("windowspecdefinition(", 1)[1].split(", ")[0]
    return first.startswith("specifiedwindowframe") or " ASC" in first or " DESC" in first


def test_plans_have_no_row_at_a_time_python_and_no_global_windows(spark):
    folder = data_dir("sf0.01")
    for job in (model.scored_reviews, chat.sentiment_breakdown, chat.video_sentiment_summary,
                chat.trending_words, reviews.encoded_reviews, reviews.review_vocabulary):
        plan = job(spark, folder)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan
        global_windows = [ln for ln in plan.split("\n") if "Window [" in ln and _unpartitioned(ln)]
        if job is reviews.review_vocabulary:
            # numbering the capped vocabulary runs after a bounded top-(cap - 1) cut
            assert len(global_windows) == 1 and "TakeOrderedAndProject" in plan
        else:
            assert not global_windows, (job.__name__, global_windows)
