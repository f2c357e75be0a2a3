import pytest

from chatpulse.plans import comments as CP
from landed_tables import data_dir
from oracle import assert_same

CASES = [
    (CP.flattened_comment_pages, CP.FLATTENED_COMMENT_PAGES_SQL),
    (CP.threads_with_replies, CP.THREADS_WITH_REPLIES_SQL),
    (CP.reply_rows, CP.REPLY_ROWS_SQL),
    (CP.video_comments, CP.VIDEO_COMMENTS_SQL),
    (CP.merged_feeds, CP.MERGED_FEEDS_SQL),
    (CP.page_chains, CP.PAGE_CHAINS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_comment_jobs_match_sql(spark, scale, job, sql):
    folder = data_dir(scale)
    assert_same(job(spark, folder), folder, sql)


def test_thread_sentiment_counts_replies(spark):
    folder = data_dir("sf0.01")
    rows = CP.thread_sentiment(spark, folder).collect()
    threads = {(r.video_id, r.comment_id): len(r.replies) for r in CP.threads_with_replies(spark, folder).collect()}
    assert len(rows) == len(threads)
    for r in rows:
        assert r.n_replies == threads[(r.video_id, r.comment_id)]
        assert r.n_negative + r.n_neutral + r.n_positive + r.n_na == r.n_replies


def test_thread_escalation_follows_thread_sentiment(spark):
    folder = data_dir("sf0.01")
    threads = CP.thread_sentiment(spark, folder).collect()
    want = set()
    for r in threads:
        scored = r.n_negative + r.n_neutral + r.n_positive
        if scored >= 1 and r.comment_sentiment != "Negative" and r.n_negative >= 0.5 * scored:
            want.add((r.video_id, r.comment_id))
    got = {(r.video_id, r.comment_id) for r in CP.thread_escalation(spark, folder, min_replies=1).collect()}
    assert got == want


def test_chains_with_cycle_gap_and_orphan(spark):
    import datetime as dt
    from chatpulse.operators.comments import order_chains
    t0 = dt.datetime(2026, 3, 4, tzinfo=dt.timezone.utc)
    # made-up pages: video v has head 1 -> 2 -> 3 -> back to 2 (a cycle), an orphan 4 that
    # points into the chain, and a page 5 after a missing page; video w has only a refetched head
    rows = [(1, "v", None, "a", t0), (2, "v", "a", "b", t0), (3, "v", "b", "a", t0),
            (4, "v", "x", "b", t0), (5, "v", "gone", None, t0),
            (6, "w", None, None, t0), (7, "w", None, "z", t0 + dt.timedelta(hours=1))]
    pages = spark.createDataFrame(rows, "page_id long, video_id string, page_token string, "
                                        "next_page_token string, fetched_at timestamp")
    got = {r.page_id: (r.step, r.reachable, r.last) for r in order_chains(pages).collect()}
    assert got == {1: (0, True, False), 2: (1, True, False), 3: (2, True, False),
                   4: (None, False, False), 5: (None, False, True), 7: (0, True, False)}


def test_reply_latency_matches_python(spark):
    import math
    from collections import defaultdict
    folder = data_dir("sf0.01")
    con_rows = CP.threads_with_replies(spark, folder)  # the same thread selection
    threads = {(r.video_id, r.comment_id) for r in con_rows.collect()}
    from chatpulse.operators.comments import keep_latest_fetch, thread_rows
    from chatpulse.sources.tables import read_table
    rows = thread_rows(keep_latest_fetch(read_table(spark, folder, "comment_pages"))).collect()
    per_video = defaultdict(list)
    for r in rows:
        times = [t for t in r.reply_times if t is not None]
        if times and r.published_at is not None:
            per_video[r.video_id].append((min(times) - r.published_at).total_seconds())
    assert {(r.video_id, r.comment_id) for r in rows} == threads
    got = {r.video_id: r for r in CP.reply_latency(spark, folder).collect()}
    assert got.keys() == per_video.keys()
    for v, xs in per_video.items():
        xs = sorted(xs)
        r = got[v]
        assert r.n_threads == len(xs)
        assert abs(r.mean_first_reply_s - sum(xs) / len(xs)) < 1e-6
        assert r.median_first_reply_s == xs[math.ceil(0.5 * len(xs)) - 1]
