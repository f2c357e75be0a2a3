"""Streaming jobs over landed live-chat records.

Messages are delivered more than once, as exact copies.  The ids seen so far are kept in a
table by day of arrival, so a micro-batch is compared with the days it holds and their
neighbours alone.  Nothing is forgotten and nothing comes too
late: files may land in any order.  Windowed counts use an explicit on-time rule: arrival
before the window closes plus the lateness allowance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chatpulse.functions.records import encode_payload
from chatpulse.functions.timefmt import floor_time, parse_utc
from chatpulse.operators.chat import canonical_chat, distinct_messages
from chatpulse.operators.scoring import Scorer
from chatpulse.sources.batches import batch_name, partition_values
from chatpulse.sources.topics import TopicStore, as_records, publish
from chatpulse.streaming.runner import overwrite_batch, read_batches, run_batches


def first_copies(batch: DataFrame, batch_id: int, seen_path: str, reach_days: int = 1) -> DataFrame:
    """The messages of a micro-batch that none before it held, each once.

    Their ids are added to the table in ``seen_path``.  A replayed batch doesn't count what it
    added itself, so it keeps the same messages.  Copies may arrive up to ``reach_days`` apart.
    Each batch adds a file for each day it holds, so many messages call for long triggers.
    """
    spark, name = batch.sparkSession, batch_name(batch, batch_id)
    day = F.coalesce(F.floor(F.unix_seconds("received_at") / 86_400), F.lit(0))
    fresh = distinct_messages(batch).withColumn("day", day)
    days = {r.day + near for r in batch.select(day.alias("day")).distinct().collect()  # one row for each day
            for near in range(-reach_days, reach_days + 1)}
    known = days & {int(d) for d in partition_values(spark, seen_path, "day")}
    if known:
        seen = (spark.read.schema("id string, day long, batch string").option("basePath", seen_path)
                .parquet(*[f"{seen_path}/day={d}" for d in sorted(known)]).where(F.col("batch") != name))
        fresh = fresh.join(seen, "id", "left_anti")
    (fresh.select("id", "day", F.lit(name).alias("batch")).repartitionByRange("day", "id")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch").parquet(seen_path))
    return fresh.drop("day")


def write_first_copies(stream: DataFrame, out_path: str, seen_path: str, checkpoint: str,
                       trigger: str | None = None) -> DataFrame:
    """Write the stream's messages once each to a table, and read it."""

    def write(batch: DataFrame, batch_id: int) -> None:
        overwrite_batch(first_copies(batch, batch_id, seen_path), out_path, batch_id)

    run_batches(stream, write, checkpoint, trigger)
    return read_batches(stream.sparkSession, out_path).drop("batch_id")


def publish_chat(spark: SparkSession, stream: DataFrame, messages_path: str, store: TopicStore,
                 topic: str, checkpoint: str, trigger: str | None = None, keep_running: bool = False) -> StreamingQuery:
    """Publish each distinct non-null chat message once, as a canonical message and a
    keyless input-topic record.  The ids seen are kept in ``messages_path`` + '-seen'."""

    def write(batch: DataFrame, batch_id: int) -> None:
        fresh = first_copies(batch, batch_id, f"{messages_path.rstrip('/')}-seen")
        messages = canonical_chat(fresh).withColumn("value", encode_payload("text")).persist()
        overwrite_batch(messages, messages_path, batch_id)
        publish(as_records(messages, topic, "value"), store, topic, batch_name(batch, batch_id))
        messages.unpersist()

    return run_batches(stream.where(F.col("message").isNotNull()), write, checkpoint, trigger, keep_running=keep_running)


def windowed_counts(spark: SparkSession, stream: DataFrame, scorer: Scorer, out_path: str, checkpoint: str,
                    trigger: str | None = None, keys: tuple[str, ...] = ("video_id",), width_s: int = 60,
                    lateness_s: int = 120) -> DataFrame:
    """Sentiment counts per (keys, window of send time) over the chat stream.

    A message counts when it arrived before its window closed plus ``lateness_s``.
    Progress follows arrival times, never the send times that senders claim.  Each
    micro-batch writes its own counts, which a replay overwrites; the current table adds
    them up, so no state is kept for windows.  The ids seen are kept in ``out_path`` + '-seen'.
    """
    close = F.make_dt_interval(secs=F.lit(width_s + lateness_s))
    timed = (stream.withColumn("ts", parse_utc(F.col("datetime")))
             .withColumn("window_start", floor_time(F.col("ts"), width_s))
             .where(F.col("ts").isNotNull() & (F.col("received_at") <= F.col("window_start") + close)))

    def write(batch: DataFrame, batch_id: int) -> None:
        fresh = first_copies(batch, batch_id, f"{out_path.rstrip('/')}-seen")
        labelled = scorer.label_texts(fresh, "message", keep=[*keys, "window_start", "message"])
        counts = labelled.groupBy(*keys, "window_start", "sentiment").agg(F.count(F.lit(1)).alias("n"))
        overwrite_batch(counts, out_path, batch_id)

    run_batches(timed, write, checkpoint, trigger)
    return (read_batches(spark, out_path).groupBy(*keys, "window_start", "sentiment")
            .agg(F.sum("n").cast("bigint").alias("n")))


def minute_counts(spark: SparkSession, stream: DataFrame, scorer: Scorer, out_path: str, checkpoint: str,
                  trigger: str | None = None) -> DataFrame:
    """Per (video_id, minute, sentiment) counts with a two-minute lateness allowance."""
    return windowed_counts(spark, stream, scorer, out_path, checkpoint, trigger, ("video_id",), 60, 120)
