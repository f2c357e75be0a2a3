from collections import Counter

import pyarrow.parquet as pq
import pytest

import brute
from chatpulse.plans import streams as ST
from landed_tables import data_dir


def _records(folder, table):
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def _text(value):
    return None if value is None else bytes(value).decode("utf-8", errors="replace")


def test_decoders_match_python(spark):
    folder = data_dir("odd")
    recs = _records(folder, "result_records")
    want = {}
    compat = {}
    for r in recs:
        m = _text(r["value"])
        key = (r["partition"], r["offset"])
        if m is not None and "=" in m:
            t, _, label = m.rpartition("=")
            want[key] = (t, label)
        parts = None if m is None else m.split("=")
        if parts is not None:
            while parts and parts[-1] == "":
                parts.pop()
        p0 = parts[0] if parts and len(parts) > 0 else "%{[message][0]}"
        p1 = parts[1] if parts and len(parts) > 1 else "%{[message][1]}"
        compat[key] = (parts, p0, p1)
    got = {(r.partition, r.offset): (r.input_text, r.sentiment) for r in ST.decoded_results(spark, folder).collect()}
    assert got == want
    got_c = {(r.partition, r.offset): (r.message, r.input_text, r.sentiment)
             for r in ST.compat_decoded_results(spark, folder).collect()}
    assert got_c == compat


def test_rejects(spark):
    folder = data_dir("odd")
    want = {}
    for table, needs_sep in (("feed_records", False), ("result_records", True)):
        for r in _records(folder, table):
            v = r["value"]
            reason = None
            if v is None:
                reason = "null_value"
            else:
                try:
                    t = bytes(v).decode("utf-8")
                    if needs_sep and "=" not in t:
                        reason = "no_separator"
                except UnicodeDecodeError:
                    reason = "invalid_utf8"
            if reason:
                want[(r["topic"], r["partition"], r["offset"])] = reason
    got = {(r.topic, r.partition, r.offset): r.reason for r in ST.quarantined_records(spark, folder).collect()}
    assert got == want


def test_scoring_stream_equals_batch(spark):
    folder = data_dir("sf0.001")
    lookup, w = brute.load_bundle(folder)
    recs = _records(folder, "feed_records")
    got = {(r.partition, r.offset): r for r in ST.score_comment_stream(spark, folder).collect()}
    assert len(got) == len(recs)
    for r in recs:
        text = _text(r["value"])
        seq = brute.serving_sequence(text, lookup)
        p = None if seq is None else brute.forward(seq, w)
        g = got[(r["partition"], r["offset"])]
        assert g.text == text
        if p is None:
            assert g.score is None and g.sentiment == "NA"
        else:
            assert abs(g.score - p) < 1e-9
        assert g.value == (text or "") + "=" + g.sentiment


def test_triggered_stream_and_counts(spark):
    folder = data_dir("sf0.001")
    a = sorted(tuple(r) for r in ST.score_comment_stream(spark, folder).collect())
    b = sorted(tuple(r) for r in ST.triggered_scoring_stream(spark, folder, "1 second").collect())
    assert a == b
    counts = {r.sentiment: r.n for r in ST.running_sentiment_counts(spark, folder).collect()}
    assert counts == dict(Counter(r[4] for r in a))
    published = ST.published_results(spark, folder).collect()
    assert sorted(bytes(p.value).decode() for p in published) == sorted(r[5] for r in a)
    assert all(p.key is None and p.topic == "results" for p in published)


def test_chat_streams(spark):
    folder = data_dir("odd")
    recs = _records(folder, "chat_records")
    streamed = ST.streamed_chat_messages(spark, folder).collect()
    assert len(streamed) == len(recs)
    dedup = ST.deduplicated_chat_stream(spark, folder).collect()
    assert len(dedup) == len({r["id"] for r in recs})
    live = ST.collect_live_chat(spark, folder).collect()
    assert len(live) == len({r["id"] for r in recs if r["message"] is not None})
    assert all(bytes(r.value).decode() == r.text for r in live)


def test_index_and_search_index(spark):
    folder = data_dir("sf0.001")
    a = sorted(tuple(r) for r in ST.index_result_stream(spark, folder).collect())
    b = sorted(tuple(r) for r in ST.search_index_written(spark, folder).collect())
    assert a == b and len(a) > 0
    assert len({r[0] for r in a}) == len(a)


def test_video_minute_counts_follow_on_time_rule(spark):
    import datetime as dt
    folder = data_dir("sf0.001")
    lookup, w = brute.load_bundle(folder)
    seen = {}
    for r in _records(folder, "chat_records"):
        seen.setdefault(r["id"], r)
    want = Counter()
    for r in seen.values():
        d = r["datetime"]
        ts = None
        if d and len(d) == 19 and d[10] == " ":
            ts = dt.datetime.strptime(d, "%Y-%m-%d %H:%M:%S").replace(tzinfo=dt.timezone.utc)
        elif d and "T" in d:
            try:
                ts = dt.datetime.fromisoformat(d)
            except ValueError:
                ts = None
        if ts is None:
            continue
        start = ts.replace(second=0, microsecond=0)
        if r["received_at"] > start + dt.timedelta(minutes=3):
            continue
        seq = brute.serving_sequence(r["message"], lookup)
        p = None if seq is None else brute.forward(seq, w)
        want[(r["video_id"], start.replace(tzinfo=None), brute.band(p))] += 1
    got = {(r.video_id, r.window_start.replace(tzinfo=None), r.sentiment): r.n
           for r in ST.video_minute_counts(spark, folder).collect()}
    assert got == dict(want)


def test_streamed_timeline_equals_batch(spark):
    from chatpulse.plans import chat as CH
    folder = data_dir("sf0.001")
    batch = sorted((r.window_start, r.sentiment, r.n) for r in CH.sentiment_timeline(spark, folder).collect())
    stream = sorted((r.window_start, r.sentiment, r.n) for r in ST.streamed_sentiment_timeline(spark, folder).collect())
    assert batch == stream
