"""Values of jobs over the landed tables, worked out again row by row."""

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from landed_tables import data_dir

import brute
from chatpulse.plans import chat, streams

FOLDER = data_dir("sf0.001")


def landed(table):
    return pq.read_table(f"{FOLDER}/{table}.parquet").to_pylist()


def decoded(value):
    return None if value is None else bytes(value).decode("utf-8", "replace")


def test_score_quantiles(spark):
    scores = defaultdict(list)
    for r in chat.scored_chat(spark, FOLDER).where("score is not null").select("video_id", "score").collect():
        scores[r.video_id].append(r.score)
    found = chat.score_quantiles(spark, FOLDER).collect()
    assert {r.video_id for r in found} == set(scores)
    for r in found:
        own = scores[r.video_id]
        for share, value in zip((0.25, 0.5, 0.75, 0.9), (r.q25, r.q50, r.q75, r.q90)):
            assert value in own and sum(s < value for s in own) <= share * len(own) <= sum(s <= value for s in own) + 1e-9


def test_vocabulary_coverage(spark):
    lookup, _ = brute.load_bundle(FOLDER)
    texts = {"reviews": [r["text"] for r in landed("reviews")], "feed": [decoded(r["value"]) for r in landed("feed_records")],
             "chat": list({r["id"]: r["message"] for r in landed("chat_records")}.values())}
    found = {r.source: r for r in chat.vocabulary_coverage(spark, FOLDER).collect()}
    assert found.keys() == texts.keys()
    for source, own in texts.items():
        words = [(brute.clean(t) or "").split() for t in own]
        n, known = sum(map(len, words)), sum(w in lookup for ws in words for w in ws)
        r = found[source]
        assert (r.n_texts, r.n_empty, r.n_words, r.n_known) == (len(own), sum(not w for w in words), n, known)
        assert r.coverage == pytest.approx(known / n)


def test_published_and_subscribed_texts(spark):
    sent = Counter(r["message"] for r in landed("chat_records") if r["message"] is not None)
    found = chat.publish_chat_texts(spark, FOLDER).collect()
    assert Counter(decoded(r.value) for r in found) == sent
    assert {(r.key, r.topic) for r in found} == {(None, "comments-in")}
    texts = {(r.partition, r.offset): r.text for r in streams.input_topic_texts(spark, FOLDER).collect()}
    assert texts == {(r["partition"], r["offset"]): decoded(r["value"]) for r in landed("feed_records") if r["topic"] == "comments-in"}


def test_console_stream_prints_what_it_scores(spark, capsys):
    found = streams.console_scoring_stream(spark, FOLDER).collect()
    assert f"batch 0: {len(found)} results" in capsys.readouterr().out
    assert sorted(map(str, found)) == sorted(map(str, streams.score_comment_stream(spark, FOLDER).collect()))
