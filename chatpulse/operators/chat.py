"""Chat records: canonical messages, de-duplication, lines, time buckets and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatpulse.functions.text import clean_text, words
from chatpulse.functions.timefmt import floor_time, parse_utc

HOUR = 3600


def canonical_chat(records: DataFrame) -> DataFrame:
    """Chat records in the canonical message shape (every record kept)."""
    return records.select(
        F.col("id").alias("message_id"), "video_id", F.lit("chat").alias("origin"),
        F.col("author.name").alias("author"), parse_utc(F.col("datetime")).alias("ts"),
        F.col("message").alias("text"), "received_at")


def distinct_messages(records: DataFrame) -> DataFrame:
    """One row per message id; re-deliveries are exact copies, so any copy will do."""
    return records.dropDuplicates(["id"])


def chat_line(records: DataFrame) -> F.Column:
    """'time [author]- message' with null parts printed as ''."""
    return F.concat(F.coalesce(F.col("datetime"), F.lit("")), F.lit(" ["),
                    F.coalesce(F.col("author.name"), F.lit("")), F.lit("]- "),
                    F.coalesce(F.col("message"), F.lit("")))


def with_windows(messages: DataFrame, seconds: int) -> DataFrame:
    """Add ``ts`` (send time as UTC) and ``window_start`` (ts floored to ``seconds``)."""
    return (messages.withColumn("ts", parse_utc(F.col("datetime")))
                    .withColumn("window_start", floor_time(F.col("ts"), seconds)))


def on_time(window_start: F.Column, received_at: F.Column, width_s: int, lateness_s: int) -> F.Column:
    """A message counts when it arrived before its window closed plus the lateness allowance."""
    return received_at <= window_start + F.make_dt_interval(secs=F.lit(width_s + lateness_s))


def approx_distinct(col: F.Column, lg_k: int = 12) -> F.Column:
    """Distinct count from a mergeable HyperLogLog sketch of at most 2^lg_k bytes; exact
    hash coupons are kept for small groups, so small counts come out exact."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)).cast("bigint")


def breakdown(scored: DataFrame, keys: list[str]) -> DataFrame:
    """Count and share of each label per key; shares per key sum to 1.

    The share window runs over the aggregated table (at most four rows per key).
    """
    counts = scored.groupBy(*keys, "sentiment").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy(*keys)) if keys else F.sum("n").over(Window.partitionBy(F.lit(1)))
    return counts.withColumn("share", F.col("n") / total)


def top_words(messages: DataFrame, key: str, k: int, text_col: str = "message") -> DataFrame:
    """The k most frequent cleaned words per key, ties by word; counts are exact.

    Words are counted with partial aggregation, and the per-key top-k is a window
    whose rank limit Spark applies before the shuffle (``WindowGroupLimit``).
    """
    occ = messages.select(key, F.explode(words(clean_text(F.col(text_col)))).alias("token"))
    counts = occ.groupBy(key, "token").agg(F.count(F.lit(1)).alias("approx_freq"))
    rank = F.row_number().over(Window.partitionBy(key).orderBy(F.col("approx_freq").desc(), F.col("token")))
    return (counts.withColumn("rank", rank).where(F.col("rank") <= k)
                  .select(key, F.col("rank").cast("int"), "token", F.col("approx_freq").cast("bigint")))


def transcripts(messages: DataFrame) -> DataFrame:
    """One transcript per video: lines joined by newlines in (ts nulls last, id) order.

    Lines are first ordered inside (video, hour) segments, so sorting work is spread
    over many tasks; only the final concatenation of a video's segments meets in one
    task, which the one-string-per-video result requires.
    """
    m = messages.withColumn("ts", parse_utc(F.col("datetime"))) \
                .withColumn("line", chat_line(messages)) \
                .withColumn("segment", floor_time(F.col("ts"), HOUR))
    seg = (m.groupBy("video_id", "segment")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.array_sort(F.collect_list(F.struct(F.col("ts").isNull().alias("late"), "ts",
                                                      F.col("id"), "line"))).alias("lines"))
            .select("video_id", "segment", "n",
                    F.array_join(F.transform("lines", lambda x: x["line"]), "\n").alias("text")))
    return (seg.groupBy("video_id")
               .agg(F.sum("n").cast("bigint").alias("n_lines"),
                    F.array_sort(F.collect_list(F.struct(F.col("segment").isNull().alias("late"),
                                                         "segment", "text"))).alias("parts"))
               .select("video_id", "n_lines",
                       F.array_join(F.transform("parts", lambda x: x["text"]), "\n").alias("transcript")))
