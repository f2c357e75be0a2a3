"""Streaming jobs over landed topic and chat records, plus the batch decoders of results.

Each streaming job reads a landed table as a stream (new files landing in the folder
are picked up), runs with a checkpoint in the shared working folder, drains what is
available, and returns the table it wrote.  A service that must go on until it is stopped
starts the stream itself: ``streaming.scoring.start_scoring`` and ``streaming.indexing
.start_indexing`` take any stream of records, such as a topic's, and with ``keep_running``
return the running query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatpulse.functions.records import (compat_part, decode_payload, has_separator, result_label,
                                         result_text, split_compat)
from chatpulse.operators.chat import canonical_chat
from chatpulse.operators.scoring import Scorer
from chatpulse.plans.comments import publish_new_comments
from chatpulse.plans.model import landed_bundle
from chatpulse.session import scratch_path
from chatpulse.sources.tables import read_table, read_table_stream
from chatpulse.sources.topics import TopicStore, read_topic, read_topic_stream
from chatpulse.streaming import chat as SC
from chatpulse.streaming import indexing as IX
from chatpulse.streaming import scoring as SS
from chatpulse.streaming.runner import drain_to_files, read_batches

INPUT_TOPIC = "comments-in"
RESULT_TOPIC = "results"
NEXT_RELEASE = "retrained_tensors"

# --------------------------------------------------------------------------- batch decoders


def decoded_results(spark: SparkSession, folder: str) -> DataFrame:
    """(partition, offset, input_text, sentiment) split at the last '='; records without '=' left out."""
    records = read_table(spark, folder, "result_records")
    msg = decode_payload("value")
    return (records.select("partition", "offset", msg.alias("m")).where(has_separator(F.col("m")))
                   .select("partition", "offset", result_text(F.col("m")).alias("input_text"),
                           result_label(F.col("m")).alias("sentiment")))




def compat_decoded_results(spark: SparkSession, folder: str) -> DataFrame:
    """(partition, offset, message, input_text, sentiment) split on every '=' like the
    original indexer: trailing empty parts dropped, missing parts as placeholders."""
    records = read_table(spark, folder, "result_records")
    parts = split_compat(decode_payload("value"))
    return records.select("partition", "offset", parts.alias("message")).select(
        "partition", "offset", "message", compat_part(F.col("message"), 0).alias("input_text"),
        compat_part(F.col("message"), 1).alias("sentiment"))


def quarantined_records(spark: SparkSession, folder: str, rejects_path: str | None = None) -> DataFrame:
    """Stream both topics' landed records and write unusable ones, with a reason, to a
    rejects table; the stream carries on past them."""
    base = scratch_path(spark, "rejects")
    out = rejects_path or f"{base}/table"
    feed = IX.rejects(read_table_stream(spark, folder, "feed_records"), needs_separator=False)
    results = IX.rejects(read_table_stream(spark, folder, "result_records"), needs_separator=True)
    return drain_to_files(feed.unionByName(results), out, f"{base}/checkpoint")

# --------------------------------------------------------------------------- input and chat streams


def input_topic_texts(spark: SparkSession, folder: str, trigger: str | None = None) -> DataFrame:
    """(partition, offset, ts, text) of the input topic read as a stream."""
    base = scratch_path(spark, "input-topic")
    stream = read_table_stream(spark, folder, "feed_records").where(F.col("topic") == INPUT_TOPIC)
    texts = stream.select("partition", "offset", F.col("timestamp").alias("ts"), decode_payload("value").alias("text"))
    return drain_to_files(texts, f"{base}/table", f"{base}/checkpoint", trigger)


def streamed_chat_messages(spark: SparkSession, folder: str, trigger: str | None = None) -> DataFrame:
    """Every landed chat record, streamed into the canonical message shape."""
    base = scratch_path(spark, "chat-stream")
    msgs = canonical_chat(read_table_stream(spark, folder, "chat_records"))
    return drain_to_files(msgs, f"{base}/table", f"{base}/checkpoint", trigger)


def deduplicated_chat_stream(spark: SparkSession, folder: str, trigger: str | None = None) -> DataFrame:
    """Chat records streamed with re-deliveries dropped, written for downstream scoring."""
    base = scratch_path(spark, "chat-dedupe")
    flat = read_table_stream(spark, folder, "chat_records").select(
        "id", "video_id", "datetime", F.col("author.name").alias("author_name"), "message", "received_at")
    return SC.write_first_copies(flat, f"{base}/table", f"{base}/seen", f"{base}/checkpoint", trigger)


def collect_live_chat(spark: SparkSession, folder: str, store: TopicStore | None = None,
                      trigger: str | None = None) -> DataFrame:
    """Publish each distinct chat message once to the input topic; returns the messages."""
    base = scratch_path(spark, "live-chat")
    store = store or TopicStore("parquet", f"{base}/topics")
    stream = read_table_stream(spark, folder, "chat_records")
    SC.publish_chat(spark, stream, f"{base}/messages", store, INPUT_TOPIC, f"{base}/checkpoint", trigger)
    return read_batches(spark, f"{base}/messages").drop("batch_id", "received_at")


def video_minute_counts(spark: SparkSession, folder: str, trigger: str | None = None) -> DataFrame:
    """Per-video, per-minute sentiment counts over the chat stream, closing minutes after
    a two-minute lateness allowance."""
    base = scratch_path(spark, "minute-counts")
    scorer = Scorer(spark, landed_bundle(spark, folder))
    stream = read_table_stream(spark, folder, "chat_records")
    return SC.minute_counts(spark, stream, scorer, f"{base}/counts", f"{base}/checkpoint", trigger)

def streamed_sentiment_timeline(spark: SparkSession, folder: str, trigger: str | None = None) -> DataFrame:
    """The hourly sentiment timeline (10-minute lateness allowance) computed as a stream."""
    base = scratch_path(spark, "timeline-stream")
    scorer = Scorer(spark, landed_bundle(spark, folder))
    stream = read_table_stream(spark, folder, "chat_records")
    return SC.windowed_counts(spark, stream, scorer, f"{base}/counts", f"{base}/checkpoint", trigger,
                              keys=(), width_s=3600, lateness_s=600)

# --------------------------------------------------------------------------- scoring streams


def _run_scoring(spark: SparkSession, folder: str, trigger: str | None, echo: bool = False):
    base = scratch_path(spark, "scoring")
    scorer = Scorer(spark, landed_bundle(spark, folder))
    outputs = SS.ScoringOutputs(f"{base}/scored", TopicStore("parquet", f"{base}/topics"), RESULT_TOPIC)
    source = read_table_stream(spark, folder, "feed_records")
    SS.start_scoring(spark, source, scorer, outputs, f"{base}/checkpoint", trigger, echo)
    return outputs


def score_comment_stream(spark: SparkSession, folder: str) -> DataFrame:
    """(partition, offset, text, score, sentiment, value) per input record, published as text=label."""
    return SS.read_scored(spark, _run_scoring(spark, folder, None))


def triggered_scoring_stream(spark: SparkSession, folder: str, interval: str = "2 seconds") -> DataFrame:
    """The scoring stream on a fixed micro-batch interval, drained and stopped."""
    return SS.read_scored(spark, _run_scoring(spark, folder, interval))


def console_scoring_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The scoring stream with every micro-batch's results printed to standard output."""
    return SS.read_scored(spark, _run_scoring(spark, folder, None, echo=True))


def published_results(spark: SparkSession, folder: str) -> DataFrame:
    """(key, value, topic) records appended to the result topic by the scoring stream."""
    outputs = _run_scoring(spark, folder, None)
    return read_topic(spark, outputs.results, RESULT_TOPIC).select("key", "value", "topic")


def running_sentiment_counts(spark: SparkSession, folder: str, trigger: str | None = None) -> DataFrame:
    """(sentiment, n): complete-mode running totals over the scoring stream."""
    base = scratch_path(spark, "running-counts")
    scorer = Scorer(spark, landed_bundle(spark, folder))
    source = read_table_stream(spark, folder, "feed_records")
    return SS.running_counts(spark, source, scorer, f"{base}/counts", f"{base}/checkpoint", trigger)

# --------------------------------------------------------------------------- indexing


def index_result_stream(spark: SparkSession, folder: str, trigger: str | None = None) -> DataFrame:
    """Index documents from the result topic, by day, with rejects kept aside."""
    base = scratch_path(spark, "index")
    source = read_table_stream(spark, folder, "result_records")
    IX.start_indexing(spark, source, f"{base}/index", f"{base}/rejects", f"{base}/checkpoint", trigger)
    return IX.read_index(spark, f"{base}/index")


def search_index_written(spark: SparkSession, folder: str) -> DataFrame:
    """Write the result documents as a day-partitioned table and as NDJSON; return the table."""
    base = scratch_path(spark, "search-index")
    docs = IX.documents(read_table(spark, folder, "result_records"))
    IX.write_index(docs, f"{base}/table")
    IX.write_bulk_json(docs, f"{base}/ndjson")
    return IX.read_index(spark, f"{base}/table")


def relabelled_index(spark: SparkSession, folder: str) -> DataFrame:
    """Index the result topic, label every document again with the next model release, and
    return each document's labels before and after."""
    index = f"{scratch_path(spark, 'relabel')}/index"
    IX.write_index(IX.documents(read_table(spark, folder, "result_records")), index)
    return IX.relabel_index(spark, index, Scorer(spark, landed_bundle(spark, folder, NEXT_RELEASE)))

# --------------------------------------------------------------------------- the whole chain


def analysed_live_feeds(spark: SparkSession, folder: str, base: str | None = None, files_per_batch: int | None = None,
                        trigger: str | None = None) -> DataFrame:
    """Landed comments and chat, published to the input topic, labelled from there to the
    result topic, and indexed from that one: (message_id, ts, day, input_text, sentiment).

    All topics, tables and progress lie in ``base``.  Calling the job again with the same
    ``base`` resumes wherever it stopped and takes in what has landed since, and no message is
    lost or doubled.  ``files_per_batch`` bounds a micro-batch.
    """
    base = base or scratch_path(spark, "live-feeds")
    topics = TopicStore("parquet", f"{base}/topics")
    publish_new_comments(spark, folder, topics, INPUT_TOPIC, f"{base}/comments")
    SC.publish_chat(spark, read_table_stream(spark, folder, "chat_records", files_per_batch), f"{base}/messages", topics,
                    INPUT_TOPIC, f"{base}/chat-progress", trigger)
    scorer = Scorer(spark, landed_bundle(spark, folder, NEXT_RELEASE))
    SS.start_scoring(spark, read_topic_stream(spark, topics, INPUT_TOPIC, files_per_batch), scorer,
                     SS.ScoringOutputs(None, topics, RESULT_TOPIC), f"{base}/scoring-progress", trigger)
    IX.start_indexing(spark, read_topic_stream(spark, topics, RESULT_TOPIC, files_per_batch), f"{base}/index",
                      f"{base}/rejects", f"{base}/index-progress", trigger, echo=False)
    return IX.read_index(spark, f"{base}/index")
