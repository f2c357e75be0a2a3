"""Dashboard jobs over live-chat records: sentiment per video and per hour, lateness,
trending words, distinct chatters, transcripts and vocabulary drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatpulse.functions.records import decode_payload
from chatpulse.functions.text import clean_text, word_count
from chatpulse.functions.timefmt import utc_date
from chatpulse.operators import chat as C
from chatpulse.operators.scoring import Scorer
from chatpulse.plans.model import landed_bundle
from chatpulse.session import checkpoint_root, scratch_path
from chatpulse.sources.tables import read_table
from chatpulse.sources.topics import TopicStore, as_records, publish, read_topic

HOUR = 3600
LATENESS_S = 600


def scored_chat(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct chat messages with the bundle's score and sentiment (null message is NA)."""
    scorer = Scorer(spark, landed_bundle(spark, folder))
    messages = C.distinct_messages(read_table(spark, folder, "chat_records"))
    return scorer.score_texts(messages, "message")


def labelled_chat(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct chat messages with the sentiment that their scores give, but without scores."""
    scorer = Scorer(spark, landed_bundle(spark, folder))
    return scorer.label_texts(C.distinct_messages(read_table(spark, folder, "chat_records")), "message")


def sentiment_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """(video_id, sentiment, n, share) over distinct, scored chat messages."""
    return C.breakdown(labelled_chat(spark, folder), ["video_id"]).select("video_id", "sentiment", "n", "share")


def sentiment_timeline(spark: SparkSession, folder: str, width_s: int = HOUR,
                       lateness_s: int = LATENESS_S) -> DataFrame:
    """(window_start, sentiment, n) per hour of send time, leaving out messages that
    arrived after their hour closed plus the lateness allowance."""
    # re-deliveries are exact copies, so filtering before the de-duplication shuffle
    # (and before scoring) keeps the same messages and moves less data
    timed = C.with_windows(read_table(spark, folder, "chat_records"), width_s)
    kept = timed.where(F.col("ts").isNotNull() &
                       C.on_time(F.col("window_start"), F.col("received_at"), width_s, lateness_s))
    scorer = Scorer(spark, landed_bundle(spark, folder))
    scored = scorer.score_texts(C.distinct_messages(kept), "message")
    return scored.groupBy("window_start", "sentiment").agg(F.count(F.lit(1)).alias("n"))


def video_sentiment_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per video: messages, distinct authors, scored messages, mean score, negative share."""
    scored = scored_chat(spark, folder)
    return (scored.groupBy("video_id").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count_distinct(F.col("author.name")).alias("n_authors"),
        F.count("score").alias("n_scored"),
        F.avg("score").alias("mean_score"),
        (F.sum(F.when(F.col("sentiment") == "Negative", 1).otherwise(0)) /
         F.nullif(F.count("score"), F.lit(0))).alias("negative_share")))


def score_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles and 90th percentile of scores per video (rank error 1/accuracy)."""
    scored = scored_chat(spark, folder).where(F.col("score").isNotNull())
    q = F.percentile_approx("score", [0.25, 0.5, 0.75, 0.9], accuracy)
    return (scored.groupBy("video_id").agg(q.alias("q"))
                  .select("video_id", *[F.col("q")[i].alias(n) for i, n in enumerate(["q25", "q50", "q75", "q90"])]))


def distinct_chatters(spark: SparkSession, folder: str, lg_k: int = 12) -> DataFrame:
    """Approximate distinct authors per video and hour of send time.

    A mergeable HyperLogLog sketch (at most 2^lg_k bytes per group, merged map-side):
    it keeps exact hash coupons for small groups, so counts below a few hundred come
    out exact, and larger ones carry about 1.04 / sqrt(2^lg_k) relative error.
    """
    msgs = C.with_windows(read_table(spark, folder, "chat_records"), HOUR)
    msgs = C.distinct_messages(msgs.where(F.col("ts").isNotNull() & F.col("author").isNotNull()))
    return (msgs.groupBy("video_id", "window_start")
                .agg(C.approx_distinct(F.col("author.name"), lg_k).alias("approx_authors")))


def trending_words(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """(video_id, rank, token, approx_freq): the k most frequent cleaned chat words per video."""
    msgs = C.distinct_messages(read_table(spark, folder, "chat_records"))
    return C.top_words(msgs, "video_id", k)


def late_chat(spark: SparkSession, folder: str, width_s: int = HOUR, lateness_s: int = LATENESS_S) -> DataFrame:
    """Messages that arrived after their hour's window closed plus the allowance."""
    msgs = C.with_windows(read_table(spark, folder, "chat_records"), width_s)
    window_end_us = F.unix_micros("window_start") + F.lit(width_s * 1_000_000)
    late = C.distinct_messages(msgs.where(F.col("ts").isNotNull() &
                                          ~C.on_time(F.col("window_start"), F.col("received_at"),
                                                     width_s, lateness_s)))
    return late.select("id", "video_id", "ts", "received_at",
                       F.floor((F.unix_micros("received_at") - window_end_us) / F.lit(1_000_000))
                        .cast("bigint").alias("delay_seconds"))


def quarantine_late_chat(spark: SparkSession, folder: str, quarantine_path: str | None = None,
                         mode: str = "errorifexists") -> DataFrame:
    """Write late messages to a quarantine table and return the table."""
    path = quarantine_path or scratch_path(spark, "late-chat")
    late_chat(spark, folder).write.mode(mode).parquet(path)
    return spark.read.parquet(path)


def chat_lines(spark: SparkSession, folder: str) -> DataFrame:
    """(id, line) for every chat record, re-deliveries kept."""
    records = read_table(spark, folder, "chat_records")
    return records.select("id", C.chat_line(records).alias("line"))


def chat_transcripts(spark: SparkSession, folder: str) -> DataFrame:
    """(video_id, n_lines, transcript) over distinct messages in send order."""
    return C.transcripts(C.distinct_messages(read_table(spark, folder, "chat_records")))


def vocabulary_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Share of cleaned words the bundle vocabulary knows, per text source."""
    scorer = Scorer(spark, landed_bundle(spark, folder))
    reviews = read_table(spark, folder, "reviews").select(F.lit("reviews").alias("source"), F.col("text"))
    chat = C.distinct_messages(read_table(spark, folder, "chat_records")) \
            .select(F.lit("chat").alias("source"), F.col("message").alias("text"))
    feed = read_table(spark, folder, "feed_records") \
            .select(F.lit("feed").alias("source"), decode_payload("value").alias("text"))
    texts = reviews.unionByName(chat).unionByName(feed).withColumn("c", clean_text(F.col("text")))
    measured = texts.select("source", "c", word_count(F.col("c")).alias("nw"),
                            F.size(scorer.encode(F.col("c"))).alias("nk"))
    return (measured.groupBy("source").agg(
        F.count(F.lit(1)).alias("n_texts"),
        F.sum(F.when(F.col("c").isNull() | (F.col("c") == ""), 1).otherwise(0)).cast("bigint").alias("n_empty"),
        F.sum("nw").cast("bigint").alias("n_words"),
        F.sum("nk").cast("bigint").alias("n_known"))
        .withColumn("coverage", F.col("n_known") / F.nullif(F.col("n_words"), F.lit(0))))


def publish_chat_texts(spark: SparkSession, folder: str, topic: str = "comments-in",
                       store: TopicStore | None = None) -> DataFrame:
    """Publish every non-null chat message as a keyless UTF-8 record and return the topic."""
    store = store or TopicStore("parquet", scratch_path(spark, "topics"))
    messages = read_table(spark, folder, "chat_records").where(F.col("message").isNotNull())
    publish(as_records(messages, topic, "message"), store, topic)
    return read_topic(spark, store, topic).select("key", "value", "topic")


# Oracles over the same tables (DuckDB).
CHAT_LINES_SQL = """SELECT id, coalesce(datetime, '') || ' [' || coalesce(author.name, '') || ']- ' ||
coalesce(message, '') AS line FROM chat_records"""

_DISTINCT_CHAT = "(SELECT * FROM chat_records QUALIFY row_number() OVER (PARTITION BY id) = 1)"
_TS = """CASE WHEN regexp_matches(datetime, '^\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}$')
  THEN CAST(datetime AS TIMESTAMP)
  WHEN regexp_matches(datetime, '^\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,9})?(Z|[+-]\\d{2}:?\\d{2})$')
  THEN CAST(CAST(datetime AS TIMESTAMPTZ) AS TIMESTAMP) END"""

LATE_CHAT_SQL = f"""
WITH m AS (SELECT id, video_id, received_at::TIMESTAMP AS received_at, {_TS} AS ts FROM {_DISTINCT_CHAT}),
w AS (SELECT *, date_trunc('hour', ts) AS ws FROM m WHERE ts IS NOT NULL)
SELECT id, video_id, ts, received_at,
       CAST(floor((epoch_us(received_at) - epoch_us(ws + INTERVAL 1 HOUR)) / 1000000) AS BIGINT) AS delay_seconds
FROM w WHERE received_at > ws + INTERVAL 70 MINUTE
"""

DISTINCT_CHATTERS_EXACT_SQL = f"""
WITH m AS (SELECT video_id, author.name AS author_name, author, {_TS} AS ts FROM {_DISTINCT_CHAT})
SELECT video_id, date_trunc('hour', ts) AS window_start, count(DISTINCT author_name) AS approx_authors
FROM m WHERE ts IS NOT NULL AND author IS NOT NULL GROUP BY ALL
"""

TRANSCRIPTS_SQL = f"""
WITH m AS (SELECT video_id, id, {_TS} AS ts,
  coalesce(datetime, '') || ' [' || coalesce(author.name, '') || ']- ' || coalesce(message, '') AS line
  FROM {_DISTINCT_CHAT})
SELECT video_id, count(*) AS n_lines, string_agg(line, chr(10) ORDER BY ts NULLS LAST, id) AS transcript
FROM m GROUP BY video_id
"""


def negative_spike_alerts(spark: SparkSession, folder: str, min_messages: int = 20, jump: float = 0.2,
                          baseline_hours: int = 24) -> DataFrame:
    """Hours where a video's negative share jumps above its own trailing baseline.

    Per (video, hour of send time) over distinct scored messages: n scored messages and
    the negative share; baseline = negative messages / scored messages over the video's
    preceding ``baseline_hours`` hours (the hour itself excluded).  One row per hour with
    at least ``min_messages`` scored messages, a baseline, and a share at least ``jump``
    above it.  The trailing window runs over the hourly table, which holds one row per
    video-hour, so even the busiest video's window is bounded by its hours.
    """
    scored = C.with_windows(labelled_chat(spark, folder), HOUR).where(
        F.col("ts").isNotNull() & (F.col("sentiment") != "NA"))
    hourly = scored.groupBy("video_id", "window_start").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(F.col("sentiment") == "Negative", 1).otherwise(0)).alias("neg"))
    hour_no = (F.unix_seconds("window_start") / F.lit(HOUR)).cast("bigint")
    trailing = (Window.partitionBy("video_id").orderBy(hour_no)
                .rangeBetween(-baseline_hours, -1))
    with_base = (hourly.withColumn("base_n", F.sum("n").over(trailing))
                       .withColumn("base_neg", F.sum("neg").over(trailing)))
    out = with_base.select("video_id", "window_start", F.col("n").cast("bigint").alias("n"),
                           (F.col("neg") / F.col("n")).alias("negative_share"),
                           (F.col("base_neg") / F.col("base_n")).alias("baseline_share"))
    return out.where((F.col("n") >= min_messages) & F.col("baseline_share").isNotNull() &
                     (F.col("negative_share") >= F.col("baseline_share") + F.lit(jump)))


def author_sentiment_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per chat author: messages, videos, scored messages and negative / positive shares,
    to find persistent negative posters.  Authors with a null name are left out."""
    scored = scored_chat(spark, folder).where(F.col("author.name").isNotNull())
    n_scored = F.count("score")

    def share(label):
        return F.sum(F.when(F.col("sentiment") == label, 1).otherwise(0)) / F.nullif(n_scored, F.lit(0))
    return (scored.groupBy(F.col("author.name").alias("author")).agg(
        F.count(F.lit(1)).alias("n_messages"), F.count_distinct("video_id").alias("n_videos"),
        n_scored.alias("n_scored"), share("Negative").alias("negative_share"),
        share("Positive").alias("positive_share")))


def scoring_drift_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day and text source: texts, NA share, mean score and vocabulary coverage, to
    catch drift between the text the bundle was trained on and the text it serves.

    Sources: 'chat' (distinct messages, by arrival day) and 'feed' (every input-topic
    record, by broker day).  One map-only scoring pass feeds an aggregate per (day, source).
    """
    scorer = Scorer(spark, landed_bundle(spark, folder))
    chat = C.distinct_messages(read_table(spark, folder, "chat_records")).select(
        F.lit("chat").alias("source"), utc_date(F.col("received_at")).alias("day"), F.col("message").alias("text"))
    feed = read_table(spark, folder, "feed_records").select(
        F.lit("feed").alias("source"), utc_date(F.col("timestamp")).alias("day"), decode_payload("value").alias("text"))
    scored = scorer.score_texts(chat.unionByName(feed), "text")
    measured = scored.select("source", "day", "score", "sentiment", word_count(F.col("cleaned")).alias("nw"),
                             F.size(scorer.encode(F.col("cleaned"))).alias("nk"))
    return (measured.groupBy("day", "source").agg(
        F.count(F.lit(1)).alias("n_texts"),
        F.avg(F.when(F.col("sentiment") == "NA", 1.0).otherwise(0.0)).alias("na_share"),
        F.avg("score").alias("mean_score"),
        (F.sum("nk") / F.nullif(F.sum("nw"), F.lit(0))).alias("coverage")))


def chat_burst_detection(spark: SparkSession, folder: str, trailing_minutes: int = 30,
                         factor: float = 5.0, min_messages: int = 10, min_history: int = 5) -> DataFrame:
    """Minutes where a video's message rate jumps far above its trailing rate, to catch
    raids and spam waves.

    Per (video, minute of send time) over distinct messages: n messages; baseline = the
    video's messages in the preceding ``trailing_minutes`` minutes divided by those of these
    minutes that lie after the video's first message.  One row per minute with at least
    ``min_messages`` messages, at least ``min_history`` minutes behind it, and n at least
    ``factor`` times the baseline.  The trailing window runs over the per-minute table,
    so even the busiest video's window is bounded by its minutes.
    """
    msgs = C.with_windows(read_table(spark, folder, "chat_records"), 60)
    per_minute = (C.distinct_messages(msgs.where(F.col("ts").isNotNull()))
                  .groupBy("video_id", "window_start").agg(F.count(F.lit(1)).alias("n")))
    minute_no = (F.unix_seconds("window_start") / F.lit(60)).cast("bigint")
    trailing = Window.partitionBy("video_id").orderBy(minute_no).rangeBetween(-trailing_minutes, -1)
    so_far = Window.partitionBy("video_id").orderBy(minute_no).rangeBetween(Window.unboundedPreceding, 0)
    observed = F.least(minute_no - F.min(minute_no).over(so_far), F.lit(trailing_minutes))
    rated = per_minute.withColumn("observed", observed).withColumn(
        "baseline_per_minute", F.coalesce(F.sum("n").over(trailing), F.lit(0)) / F.nullif("observed", F.lit(0)))
    return (rated.where((F.col("n") >= min_messages) & (F.col("observed") >= max(min_history, 1)) &
                        (F.col("n") >= F.lit(factor) * F.col("baseline_per_minute")))
                 .select("video_id", "window_start", "n", "baseline_per_minute"))


def moderation_queue(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The k most negative (lowest-score) distinct messages of each video-hour, with their
    author's negative share over all the author's scored messages, for human review.

    Messages are scored once and a slim table is checkpointed; author shares come from a
    partial aggregation (no per-author window, so a prolific author is never one task);
    the per-hour top-k is limited before its shuffle, and only those rows meet the author
    table.  Ties in score are broken by message id.
    """
    scored = C.with_windows(scored_chat(spark, folder), HOUR).where(F.col("score").isNotNull())
    slim = scored.select(F.col("id").alias("message_id"), "video_id", "window_start",
                         F.col("author.name").alias("author"), "score",
                         F.when(F.col("sentiment") == "Negative", 1.0).otherwise(0.0).alias("neg"))
    checkpoint_root(spark)
    slim = slim.checkpoint(eager=True)
    authors = (slim.where(F.col("author").isNotNull()).groupBy("author")
                   .agg(F.avg("neg").alias("author_negative_share")))
    order = Window.partitionBy("video_id", "window_start").orderBy("score", "message_id")
    top = (slim.where(F.col("window_start").isNotNull())
               .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))
    return (top.join(authors, "author", "left")
               .select("video_id", "window_start", F.col("rank").cast("int"), "message_id", "author",
                       "score", "author_negative_share"))
