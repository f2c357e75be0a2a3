"""Topics: where messages are published and read back.

A topic is either a broker topic (``format="kafka"``, needs the Kafka connector and
``kafka.bootstrap.servers``) or a folder of landed records with the broker's record
shape (``format="parquet"``), which is how records are replayed and checked offline.
Both are written and read through the same calls.

In a folder, each published batch has a sub-folder of its own, which appears as a whole and
never changes.  A record's partition is the task that wrote it, and offsets rise from batch to
batch, so that topic, partition and offset name one record, as they do with a broker.  Any
number of streams and jobs may publish to one topic.  Batches that a stream replays after a
failure reach readers once from a folder; a broker takes them again.
"""

from __future__ import annotations

import time
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from chatpulse.sources.batches import append_once
from chatpulse.sources.tables import TOPIC_RECORD_SCHEMA


@dataclass
class TopicStore:
    """Where topics live: a broker, or a folder with one sub-folder per topic."""
    format: str = "parquet"
    path: str | None = None
    options: dict = field(default_factory=dict)

    def topic_path(self, topic: str) -> str:
        if not self.path:
            raise ValueError("a file-based topic store needs a path")
        return f"{self.path.rstrip('/')}/{topic}"


def as_records(df: DataFrame, topic: str, value_col: str = "value", key_col: str | None = None) -> DataFrame:
    """(key, value, topic) records; the value becomes UTF-8 bytes when it is text."""
    value = F.col(value_col)
    if dict(df.dtypes)[value_col] == "string":
        value = F.encode(value, "UTF-8")
    key = F.lit(None).cast("binary") if key_col is None else F.col(key_col).cast("binary")
    return df.select(key.alias("key"), value.alias("value"), F.lit(topic).alias("topic"))


def _placed(records: DataFrame, first_offset: int) -> DataFrame:
    """Adds what a broker knows of each record: its place and the time it came in."""
    row = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    return records.select("key", "value", "topic", F.spark_partition_id().alias("partition"),
                          (row + F.lit(first_offset)).alias("offset"), F.current_timestamp().alias("timestamp"),
                          F.lit(0).alias("timestampType"))


def publish(records: DataFrame, store: TopicStore, topic: str, batch: str | None = None) -> None:
    """Publish (key, value, topic) records.  A caller that may repeat itself names its batch:
    in a folder, a batch that is there already stays as it is."""
    if store.format == "kafka":
        records.write.format("kafka").options(**store.options).option("topic", topic).save()
    else:
        # tasks write less than a record a nanosecond, so offsets by the clock never meet
        now = time.time_ns()
        append_once(_placed(records, now), store.topic_path(topic), batch or str(now), fmt=store.format)


def read_topic(spark: SparkSession, store: TopicStore, topic: str) -> DataFrame:
    """Batch read of a topic's records."""
    if store.format == "kafka":
        return (spark.read.format("kafka").options(**store.options)
                .option("subscribe", topic).option("startingOffsets", "earliest").load())
    return spark.read.format(store.format).load(store.topic_path(topic)).select(*TOPIC_RECORD_SCHEMA.names)


def read_topic_stream(spark: SparkSession, store: TopicStore, topic: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a topic's records (key, value, topic, partition, offset, timestamp, ...).

    ``max_files_per_trigger`` bounds a micro-batch read from a folder; with a broker, put
    ``maxOffsetsPerTrigger`` into the store's options."""
    if store.format == "kafka":
        return (spark.readStream.format("kafka").options(**store.options)
                .option("subscribe", topic).option("startingOffsets", "earliest").load())
    # the name of a batch's sub-folder is a column to Spark
    reader = spark.readStream.schema(StructType([*TOPIC_RECORD_SCHEMA, StructField("batch", StringType())])).format(store.format)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(store.topic_path(topic)).select(*TOPIC_RECORD_SCHEMA.names)
