"""Landed comment-thread pages: flattening, refetch de-duplication, token chains, threads.

A video's pages form chains linked by tokens: page B follows page A when
``B.page_token = A.next_page_token``; a chain's first page has no page token.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatpulse.session import checkpoint_root

_TOP = "item.snippet.topLevelComment.snippet"


def flatten_pages(pages: DataFrame) -> DataFrame:
    """One row per item of every page row: (page_id, position, video_id, item)."""
    return pages.select("page_id", "video_id", "fetched_at",
                        F.posexplode("items").alias("position", "item"))


def keep_latest_fetch(pages: DataFrame) -> DataFrame:
    """One page per (video_id, page_token): the latest fetch, ties by larger page_id.

    A missing page token (a chain head) is a key like any other.
    """
    latest = Window.partitionBy("video_id", "page_token").orderBy(
        F.col("fetched_at").desc(), F.col("page_id").desc())
    return pages.withColumn("_n", F.row_number().over(latest)).where(F.col("_n") == 1).drop("_n")


def _cut(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def chain_steps(kept: DataFrame) -> DataFrame:
    """(page_id, step): links from the video's head page to each reachable page.

    Pointer doubling: ``jump`` maps a page to the page 2^k links ahead; each round
    extends the reached set by one jump from every reached page and squares the jump
    table, so chains of length L need about log2(L) rounds of joins, and no video's
    pages are ever gathered into one task.  The rounds end with the first one that reaches
    no further page: links lead from step to step, so nothing can lie behind a gap.
    """
    links = kept.select("video_id", "page_id", "page_token", "next_page_token")
    succ = (links.alias("a").join(links.alias("b"),
                                  (F.col("a.video_id") == F.col("b.video_id")) &
                                  (F.col("a.next_page_token") == F.col("b.page_token")))
            .select(F.col("a.page_id").alias("src"), F.col("b.page_id").alias("dst")))
    jump = _cut(succ)
    reached = _cut(links.where(F.col("page_token").isNull())
                   .select("page_id", F.lit(0).alias("step")))
    n_reached, span = reached.count(), 1
    while not jump.isEmpty():
        ahead = (reached.join(jump, reached.page_id == jump.src)
                 .select(F.col("dst").alias("page_id"), (F.col("step") + span).alias("step")))
        reached = _cut(reached.unionByName(ahead).groupBy("page_id").agg(F.min("step").alias("step")))
        before, n_reached = n_reached, reached.count()
        if n_reached == before:
            break
        jump = _cut(jump.alias("j1").join(jump.alias("j2"), F.col("j1.dst") == F.col("j2.src"))
                    .select(F.col("j1.src").alias("src"), F.col("j2.dst").alias("dst")))
        span *= 2
    return reached.select("page_id", F.col("step").cast("int"))


def order_chains(pages: DataFrame) -> DataFrame:
    """(video_id, page_id, page_token, step, reachable, last) for every kept page."""
    kept = keep_latest_fetch(pages.select("video_id", "page_id", "page_token", "next_page_token", "fetched_at"))
    kept = _cut(kept)
    steps = chain_steps(kept)
    return (kept.join(steps, "page_id", "left")
                .select("video_id", "page_id", "page_token", "step",
                        F.col("step").isNotNull().alias("reachable"),
                        F.col("next_page_token").isNull().alias("last")))


def thread_rows(kept_pages: DataFrame) -> DataFrame:
    """Threads of kept pages: one row per distinct (video_id, comment_id).

    Replies are the reply texts in order when the declared count is positive and the
    replies field is present, else [] (``reply_times`` likewise holds their publish
    times).  A thread on several pages takes the page with more replies, then the larger
    page_id.
    """
    items = flatten_pages(kept_pages)
    count = F.col("item.snippet.totalReplyCount")
    texts = F.transform(F.col("item.replies.comments"), lambda c: c["snippet"]["textDisplay"])
    times = F.transform(F.col("item.replies.comments"), lambda c: c["snippet"]["publishedAt"])
    present = (count > 0) & F.col("item.replies").isNotNull()
    replies = F.when(present, F.coalesce(texts, F.array().cast("array<string>"))) \
               .otherwise(F.array().cast("array<string>"))
    reply_times = F.when(present, F.coalesce(times, F.array().cast("array<timestamp>"))) \
                   .otherwise(F.array().cast("array<timestamp>"))
    rows = items.select("video_id", "page_id", F.col("item.id").alias("comment_id"),
                        F.col(f"{_TOP}.textDisplay").alias("text"),
                        F.col(f"{_TOP}.authorDisplayName").alias("author"),
                        F.col(f"{_TOP}.publishedAt").alias("published_at"),
                        count.alias("reply_count"), replies.alias("replies"), reply_times.alias("reply_times"))
    best = F.max_by(F.struct("text", "author", "published_at", "reply_count", "replies", "reply_times"),
                    F.struct(F.size("replies"), F.col("page_id")))
    return (rows.groupBy("video_id", "comment_id").agg(best.alias("t"))
                .select("video_id", "comment_id", "t.*"))
