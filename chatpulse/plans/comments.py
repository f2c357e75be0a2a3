"""Jobs over landed comment pages: flattening, chains, collection, threads and replies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatpulse.functions.records import encode_payload
from chatpulse.operators import comments as CM
from chatpulse.operators.chat import canonical_chat
from chatpulse.operators.scoring import Scorer
from chatpulse.plans.model import landed_bundle
from chatpulse.session import scratch_path
from chatpulse.sources.batches import append_once, partition_values
from chatpulse.sources.tables import read_table
from chatpulse.sources.topics import TopicStore, as_records, publish

_TOP = "item.snippet.topLevelComment.snippet"


def flattened_comment_pages(spark: SparkSession, folder: str) -> DataFrame:
    """(page_id, position, video_id, comment_id, text, reply_count) over every page row."""
    items = CM.flatten_pages(read_table(spark, folder, "comment_pages"))
    return items.select("page_id", F.col("position").cast("int"), "video_id",
                        F.col("item.id").alias("comment_id"), F.col(f"{_TOP}.textDisplay").alias("text"),
                        F.col("item.snippet.totalReplyCount").alias("reply_count"))


FLATTENED_COMMENT_PAGES_SQL = """
SELECT page_id, CAST(pos - 1 AS INTEGER) AS position, video_id, items[pos].id AS comment_id,
       items[pos].snippet.topLevelComment.snippet.textDisplay AS text,
       items[pos].snippet.totalReplyCount AS reply_count
FROM (SELECT *, unnest(generate_series(1, len(items))) AS pos FROM comment_pages WHERE len(items) > 0)
"""


def page_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Each kept page's place in its video's token chain, and whether it can be reached."""
    return CM.order_chains(read_table(spark, folder, "comment_pages"))


def _kept_pages(spark: SparkSession, folder: str) -> DataFrame:
    return CM.keep_latest_fetch(read_table(spark, folder, "comment_pages"))


def video_comments(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct (video_id, comment_id) over the kept pages, with its payload."""
    threads = CM.thread_rows(_kept_pages(spark, folder))
    return threads.select("video_id", "comment_id", "text", "author", "published_at",
                          encode_payload("text").alias("value"))


def collect_video_comments(spark: SparkSession, folder: str, topic: str = "comments-in",
                           store: TopicStore | None = None, audit_path: str | None = None) -> DataFrame:
    """Publish one keyless record per top-level comment to the input topic.

    Each video's pages are followed along their next-page tokens and the chain table
    (step from the head, reachable, last) is written to ``audit_path``, so gaps from
    missing pages are visible; every kept page counts, including pages after a gap.
    """
    base = scratch_path(spark, "collect-comments")
    store = store or TopicStore("parquet", f"{base}/topics")
    pages = read_table(spark, folder, "comment_pages")
    CM.order_chains(pages).write.mode("errorifexists").parquet(audit_path or f"{base}/chains")
    comments = video_comments(spark, folder)
    publish(as_records(comments, topic, "value"), store, topic)
    return comments


def publish_new_comments(spark: SparkSession, folder: str, store: TopicStore, topic: str, published_path: str) -> None:
    """Publish the landed comments that no earlier call with the same ``published_path`` has.

    New comments join the table there first, as a batch, and each batch of that table is then
    published under its own name.  So a call that was broken off is made good by the next one."""
    comments = video_comments(spark, folder)
    batches = partition_values(spark, published_path, "batch")
    if batches:
        known = spark.read.parquet(published_path).alias("known")
        same = (F.col("known.video_id") == F.col("new.video_id")) & F.col("known.comment_id").eqNullSafe(F.col("new.comment_id"))
        comments = comments.alias("new").join(known, same, "left_anti")
    if not comments.isEmpty():
        append_once(comments, published_path, f"comments-{len(batches):06}")
    for batch in partition_values(spark, published_path, "batch"):
        publish(as_records(spark.read.parquet(f"{published_path}/batch={batch}"), topic, "value"), store, topic, batch)


def threads_with_replies(spark: SparkSession, folder: str) -> DataFrame:
    """(video_id, comment_id, text, reply_count, replies) per distinct thread."""
    return CM.thread_rows(_kept_pages(spark, folder)).select(
        "video_id", "comment_id", "text", "reply_count", "replies")


def reply_rows(spark: SparkSession, folder: str) -> DataFrame:
    """(video_id, comment_id, position, reply_text), one row per reply."""
    return threads_with_replies(spark, folder).select(
        "video_id", "comment_id", F.posexplode("replies").alias("position", "reply_text")) \
        .withColumn("position", F.col("position").cast("int"))


def merged_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical messages from comments (origin 'comment') and every chat record ('chat')."""
    comments = video_comments(spark, folder).select(
        F.col("comment_id").alias("message_id"), "video_id", F.lit("comment").alias("origin"),
        "author", F.col("published_at").alias("ts"), "text")
    chat = canonical_chat(read_table(spark, folder, "chat_records")).drop("received_at")
    return comments.unionByName(chat)


def thread_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Per thread: the comment's label and counts of its replies' labels."""
    scorer = Scorer(spark, landed_bundle(spark, folder))
    threads = threads_with_replies(spark, folder)
    heads = scorer.score_texts(threads.select("video_id", "comment_id", "text",
                                              F.size("replies").alias("n_replies")), "text")
    replies = scorer.score_texts(threads.select("video_id", "comment_id",
                                                F.explode("replies").alias("reply_text")), "reply_text")

    def n(label):
        return F.sum(F.when(F.col("sentiment") == label, 1).otherwise(0)).cast("int")
    counts = replies.groupBy("video_id", "comment_id").agg(
        n("Negative").alias("n_negative"), n("Neutral").alias("n_neutral"),
        n("Positive").alias("n_positive"), n("NA").alias("n_na"))
    return (heads.select("video_id", "comment_id", F.col("sentiment").alias("comment_sentiment"),
                         F.col("n_replies").cast("int"))
                 .join(counts, ["video_id", "comment_id"], "left")
                 .select("video_id", "comment_id", "comment_sentiment", "n_replies",
                         *[F.coalesce(c, F.lit(0)).alias(c) for c in
                           ("n_negative", "n_neutral", "n_positive", "n_na")]))


def reply_latency(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Per video: threads with a timed first reply, and the median and mean seconds from a
    top-level comment to its first reply (threads as in threads_with_replies)."""
    threads = CM.thread_rows(_kept_pages(spark, folder))
    first = F.array_min(F.filter("reply_times", lambda t: t.isNotNull()))
    timed = threads.select("video_id", (F.unix_micros(first) - F.unix_micros("published_at")).alias("us")) \
                   .where(F.col("us").isNotNull()).withColumn("s", F.col("us") / F.lit(1e6))
    return timed.groupBy("video_id").agg(
        F.count(F.lit(1)).alias("n_threads"),
        F.percentile_approx("s", 0.5, accuracy).alias("median_first_reply_s"),
        F.avg("s").alias("mean_first_reply_s"))


_KEPT = """(SELECT * FROM comment_pages QUALIFY row_number() OVER (PARTITION BY video_id, page_token
             ORDER BY fetched_at DESC, page_id DESC) = 1)"""

_THREADS = f"""
WITH items AS (SELECT video_id, page_id, unnest(items) AS item FROM {_KEPT} WHERE len(items) > 0),
r AS (SELECT video_id, page_id, item.id AS comment_id, item.snippet.topLevelComment.snippet.textDisplay AS text,
             item.snippet.topLevelComment.snippet.authorDisplayName AS author,
             item.snippet.topLevelComment.snippet.publishedAt AS published_at,
             item.snippet.totalReplyCount AS reply_count,
             CASE WHEN item.snippet.totalReplyCount > 0 AND item.replies IS NOT NULL
                  THEN coalesce(list_transform(item.replies.comments, lambda c: c.snippet.textDisplay), [])
                  ELSE [] END AS replies FROM items)
SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY video_id, comment_id ORDER BY len(replies) DESC, page_id DESC) = 1
"""

THREADS_WITH_REPLIES_SQL = f"SELECT video_id, comment_id, text, reply_count, replies FROM ({_THREADS})"

REPLY_ROWS_SQL = f"""
SELECT video_id, comment_id, CAST(pos - 1 AS INTEGER) AS position, replies[pos] AS reply_text
FROM (SELECT *, unnest(generate_series(1, len(replies))) AS pos FROM ({_THREADS}) WHERE len(replies) > 0)
"""

VIDEO_COMMENTS_SQL = f"""SELECT video_id, comment_id, text, author, published_at, encode(text) AS value
FROM ({_THREADS})"""

MERGED_FEEDS_SQL = f"""
SELECT comment_id AS message_id, video_id, 'comment' AS origin, author, published_at::TIMESTAMP AS ts, text FROM ({_THREADS})
UNION ALL
SELECT id, video_id, 'chat', author.name,
  CASE WHEN regexp_matches(datetime, '^\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}$') THEN CAST(datetime AS TIMESTAMP)
       WHEN regexp_matches(datetime, '^\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,9}})?(Z|[+-]\\d{{2}}:?\\d{{2}})$')
       THEN CAST(CAST(datetime AS TIMESTAMPTZ) AS TIMESTAMP) END, message
FROM chat_records
"""

PAGE_CHAINS_SQL = f"""
WITH RECURSIVE k AS {_KEPT},
walk(page_id, video_id, next_page_token, step) AS (
  SELECT page_id, video_id, next_page_token, 0 FROM k WHERE page_token IS NULL
  UNION
  SELECT b.page_id, b.video_id, b.next_page_token, w.step + 1 FROM walk w
  JOIN k b ON b.video_id = w.video_id AND b.page_token = w.next_page_token WHERE w.step < 100000
),
s AS (SELECT page_id, min(step) AS step FROM walk GROUP BY page_id)
SELECT k.video_id, k.page_id, k.page_token, CAST(s.step AS INTEGER) AS step, s.step IS NOT NULL AS reachable,
       k.next_page_token IS NULL AS last
FROM k LEFT JOIN s ON k.page_id = s.page_id
"""


def thread_escalation(spark: SparkSession, folder: str, min_replies: int = 2, share: float = 0.5) -> DataFrame:
    """Threads whose replies turn negative although the top-level comment is not.

    From the per-thread sentiment: threads with at least ``min_replies`` scored replies,
    a comment not labelled Negative, and at least ``share`` of scored replies Negative.
    """
    scored_replies = F.col("n_negative") + F.col("n_neutral") + F.col("n_positive")
    threads = thread_sentiment(spark, folder).withColumn("n_scored_replies", scored_replies)
    return (threads.where((F.col("n_scored_replies") >= min_replies) &
                          (F.col("comment_sentiment") != "Negative") &
                          (F.col("n_negative") >= F.lit(share) * F.col("n_scored_replies")))
                   .select("video_id", "comment_id", "comment_sentiment", "n_replies", "n_scored_replies",
                           (F.col("n_negative") / F.col("n_scored_replies")).alias("negative_reply_share")))
