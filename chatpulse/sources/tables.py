"""Landed tables: one Parquet dataset per table below a folder, with declared schemas.

Batch jobs read ``{folder}/{name}.parquet``.  Streaming jobs read the same files with a
declared schema through the file source, so a folder of landed tables can be replayed as
a stream without copying.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CHAT_RECORD_SCHEMA = T.StructType([
    T.StructField("id", T.StringType(), False),
    T.StructField("video_id", T.StringType(), False),
    T.StructField("datetime", T.StringType(), True),
    T.StructField("author", T.StructType([
        T.StructField("name", T.StringType(), True),
        T.StructField("channel_id", T.StringType(), True),
    ]), True),
    T.StructField("message", T.StringType(), True),
    T.StructField("received_at", T.TimestampType(), False),
])

# The record shape of a broker topic (what a Kafka source yields, minus headers).
TOPIC_RECORD_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("topic", T.StringType(), False),
    T.StructField("partition", T.IntegerType(), False),
    T.StructField("offset", T.LongType(), False),
    T.StructField("timestamp", T.TimestampType(), False),
    T.StructField("timestampType", T.IntegerType(), False),
])

STREAM_SCHEMAS = {
    "chat_records": CHAT_RECORD_SCHEMA,
    "feed_records": TOPIC_RECORD_SCHEMA,
    "result_records": TOPIC_RECORD_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of one landed table."""
    return spark.read.parquet(table_path(folder, name))


def read_table_stream(spark: SparkSession, folder: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of one landed table, ``{folder}/{name}*.parquet``, with its declared
    schema.  The table may be one file or a folder of part files; further files that land
    there are picked up."""
    reader = spark.readStream.schema(STREAM_SCHEMAS[name]).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(f"{folder.rstrip('/')}/{name}*.parquet")


def read_dataset_stream(spark: SparkSession, path: str, name: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a dataset directory holding records of table ``name``."""
    reader = spark.readStream.schema(STREAM_SCHEMAS[name]).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)
