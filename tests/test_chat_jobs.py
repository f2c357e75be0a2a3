import math
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

import brute
from chatpulse.plans import chat as CH
from landed_tables import data_dir
from oracle import assert_same, rows_of_sql


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [(CH.late_chat, CH.LATE_CHAT_SQL), (CH.chat_lines, CH.CHAT_LINES_SQL),
                                     (CH.chat_transcripts, CH.TRANSCRIPTS_SQL)],
                         ids=["late", "lines", "transcripts"])
def test_chat_jobs_match_sql(spark, scale, job, sql):
    folder = data_dir(scale)
    assert_same(job(spark, folder), folder, sql)


def _distinct_chat(folder):
    t = pq.read_table(f"{folder}/chat_records.parquet").to_pylist()
    seen = {}
    for r in t:
        seen.setdefault(r["id"], r)
    return list(seen.values())


def test_breakdown_and_summary_match_row_by_row(spark):
    folder = data_dir("odd")
    lookup, w = brute.load_bundle(folder)
    msgs = _distinct_chat(folder)
    labels, scores = {}, {}
    for m in msgs:
        seq = brute.serving_sequence(m["message"], lookup)
        p = None if seq is None else brute.forward(seq, w)
        scores[m["id"]] = p
        labels[m["id"]] = brute.band(p)
    per_video = defaultdict(Counter)
    for m in msgs:
        per_video[m["video_id"]][labels[m["id"]]] += 1
    got = {(r.video_id, r.sentiment): (r.n, r.share) for r in CH.sentiment_breakdown(spark, folder).collect()}
    want = {(v, s): (n, n / sum(c.values())) for v, c in per_video.items() for s, n in c.items()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][0] == want[k][0] and abs(got[k][1] - want[k][1]) < 1e-12
    summary = {r.video_id: r for r in CH.video_sentiment_summary(spark, folder).collect()}
    for v in per_video:
        vm = [m for m in msgs if m["video_id"] == v]
        sc = [scores[m["id"]] for m in vm if scores[m["id"]] is not None]
        authors = {m["author"]["name"] for m in vm if m["author"] and m["author"]["name"] is not None}
        r = summary[v]
        assert r.n_messages == len(vm) and r.n_authors == len(authors) and r.n_scored == len(sc)
        if sc:
            assert abs(r.mean_score - sum(sc) / len(sc)) < 1e-9


def test_distinct_chatters_close_to_exact(spark):
    folder = data_dir("sf0.01")
    exact = {(r[0], r[1]): r[2] for r in rows_of_sql(folder, CH.DISTINCT_CHATTERS_EXACT_SQL)}
    got = {(r.video_id, r.window_start.replace(tzinfo=None)): r.approx_authors
           for r in CH.distinct_chatters(spark, folder).collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        if n < 100:
            assert got[k] == n
        else:
            assert abs(got[k] - n) <= 0.05 * n


def test_trending_words_exact_counts(spark):
    folder = data_dir("odd")
    msgs = _distinct_chat(folder)
    counts = defaultdict(Counter)
    for m in msgs:
        c = brute.clean(m["message"])
        if c:
            counts[m["video_id"]].update(c.split(" "))
    got = defaultdict(dict)
    for r in CH.trending_words(spark, folder, k=5).collect():
        got[r.video_id][r.rank] = (r.token, r.approx_freq)
    for v, c in counts.items():
        ranked = sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[:5]
        assert [got[v][i + 1] for i in range(len(ranked))] == ranked


def test_spike_alerts_and_author_profiles_match_pandas(spark):
    import pandas as pd
    folder = data_dir("sf0.01")
    scored = CH.scored_chat(spark, folder).select(
        "video_id", "datetime", "received_at", "score", "sentiment", "author.name").toPandas()
    # author profiles
    named = scored[scored["name"].notna()]
    got = {r.author: r for r in CH.author_sentiment_profile(spark, folder).collect()}
    assert set(got) == set(named["name"])
    for name, g in named.groupby("name"):
        r = got[name]
        sc = g[g["score"].notna()]
        assert r.n_messages == len(g) and r.n_videos == g["video_id"].nunique() and r.n_scored == len(sc)
        if len(sc):
            assert abs(r.negative_share - (sc["sentiment"] == "Negative").mean()) < 1e-12
    # alerts, with a low threshold so that some fire
    got_alerts = {(r.video_id, r.window_start.replace(tzinfo=None)) for r in
                  CH.negative_spike_alerts(spark, folder, min_messages=3, jump=0.1).collect()}
    s = scored[scored["score"].notna()].copy()
    s["ts"] = pd.to_datetime(s["datetime"], errors="coerce", utc=True, format="mixed")
    s = s[s["ts"].notna()]
    s["hour"] = s["ts"].dt.floor("h").dt.tz_localize(None)
    hourly = s.groupby(["video_id", "hour"]).agg(n=("score", "size"), neg=("sentiment", lambda x: (x == "Negative").sum()))
    want = set()
    for (vid, hour), row in hourly.iterrows():
        prev = hourly.loc[vid]
        prev = prev[(prev.index < hour) & (prev.index >= hour - pd.Timedelta(hours=24))]
        if row.n >= 3 and prev["n"].sum() > 0 and row.neg / row.n >= prev["neg"].sum() / prev["n"].sum() + 0.1:
            want.add((vid, hour.to_pydatetime()))
    assert got_alerts == want


def test_sketch_counts_are_exact_for_small_groups(spark):
    from pyspark.sql import functions as F
    from chatpulse.operators.chat import approx_distinct
    # group g holds g distinct made-up author names, each repeated twice
    df = (spark.range(1, 301).withColumnRenamed("id", "g")
          .select("g", F.explode(F.sequence(F.lit(1), (F.col("g") * 2).cast("int"))).alias("k"))
          .select("g", F.concat(F.lit("author-"), F.col("g").cast("string"), F.lit("-"),
                                (F.col("k") % F.col("g")).cast("string")).alias("a")))
    for r in df.groupBy("g").agg(approx_distinct(F.col("a")).alias("n")).collect():
        if r.g < 100:
            assert r.n == r.g
        else:
            assert abs(r.n - r.g) <= 0.05 * r.g


def test_scoring_drift_monitor_matches_pandas(spark):
    import pandas as pd
    folder = data_dir("sf0.001")
    lookup, w = brute.load_bundle(folder)
    rows = []
    for m in _distinct_chat(folder):
        rows.append(("chat", m["received_at"].date(), m["message"]))
    for r in pq.read_table(f"{folder}/feed_records.parquet").to_pylist():
        v = r["value"]
        rows.append(("feed", r["timestamp"].date(), None if v is None else bytes(v).decode("utf-8", errors="replace")))
    recs = []
    for source, day, text in rows:
        seq = brute.serving_sequence(text, lookup)
        p = None if seq is None else brute.forward(seq, w)
        c = brute.clean(text) or ""
        words = c.split(" ") if c else []
        recs.append((source, day, p, len(words), sum(x in lookup for x in words)))
    df = pd.DataFrame(recs, columns=["source", "day", "p", "nw", "nk"])
    got = {(r.day, r.source): r for r in CH.scoring_drift_monitor(spark, folder).collect()}
    assert len(got) == df.groupby(["day", "source"]).ngroups
    for (day, source), g in df.groupby(["day", "source"]):
        r = got[(day, source)]
        assert r.n_texts == len(g)
        assert abs(r.na_share - g["p"].isna().mean()) < 1e-12
        if g["p"].notna().any():
            assert abs(r.mean_score - g["p"].mean()) < 1e-9
        if g["nw"].sum():
            assert abs(r.coverage - g["nk"].sum() / g["nw"].sum()) < 1e-12


def test_chat_bursts_match_pandas(spark):
    import pandas as pd
    folder = data_dir("sf0.01")
    msgs = pd.DataFrame(_distinct_chat(folder))
    msgs["ts"] = pd.to_datetime(msgs["datetime"], errors="coerce", utc=True, format="mixed")
    msgs = msgs[msgs["ts"].notna()]
    msgs["minute"] = msgs["ts"].dt.floor("min").dt.tz_localize(None)
    per = msgs.groupby(["video_id", "minute"]).size()
    want = set()
    for (vid, minute), n in per.items():
        prev = per.loc[vid]
        observed = min(30, (minute - prev.index.min()) // pd.Timedelta(minutes=1))
        prev = prev[(prev.index < minute) & (prev.index >= minute - pd.Timedelta(minutes=30))]
        if n >= 3 and observed >= 5 and n >= 2.0 * prev.sum() / observed:
            want.add((vid, minute.to_pydatetime()))
    got = {(r.video_id, r.window_start.replace(tzinfo=None)) for r in
           CH.chat_burst_detection(spark, folder, factor=2.0, min_messages=3).collect()}
    assert got == want and got


def test_moderation_queue_matches_pandas(spark):
    import pandas as pd
    folder = data_dir("sf0.01")
    scored = CH.scored_chat(spark, folder).select(
        "id", "video_id", "datetime", "score", "sentiment", F_author()).toPandas()
    scored = scored[scored["score"].notna()].copy()
    shares = (scored[scored["author"].notna()].assign(neg=lambda d: (d["sentiment"] == "Negative").astype(float))
              .groupby("author")["neg"].mean())
    scored["ts"] = pd.to_datetime(scored["datetime"], errors="coerce", utc=True, format="mixed")
    scored = scored[scored["ts"].notna()]
    scored["hour"] = scored["ts"].dt.floor("h").dt.tz_localize(None)
    want = {}
    for (vid, hour), g in scored.groupby(["video_id", "hour"]):
        g = g.sort_values(["score", "id"]).head(3)
        for rank, (_, r) in enumerate(g.iterrows(), start=1):
            want[(vid, hour.to_pydatetime(), rank)] = (r["id"], None if pd.isna(r["author"]) else shares.get(r["author"]))
    got = {(r.video_id, r.window_start.replace(tzinfo=None), r.rank): (r.message_id, r.author_negative_share)
           for r in CH.moderation_queue(spark, folder, k=3).collect()}
    assert got.keys() == want.keys()
    for key, (mid, share) in want.items():
        assert got[key][0] == mid
        assert (share is None and got[key][1] is None) or abs(got[key][1] - share) < 1e-12


def F_author():
    from pyspark.sql import functions as F
    return F.col("author.name").alias("author")
