"""Landed JSON records (comment pages, chat messages) and distributed page collection.

JSON lines are read with declared schemas in permissive mode: a line that does not
parse lands in ``_corrupt_record`` and is routed to a rejects table instead of failing
the job or the stream.

``fetch_comment_pages`` collects pages for a table of video ids: each task follows the
next-page tokens of its videos through a caller-supplied ``fetch(video_id, token)``
(a client for whatever service serves the pages), so collection is spread over the
cluster by video and never passes through the driver.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chatpulse.session import checkpoint_root
from chatpulse.sources.tables import CHAT_RECORD_SCHEMA

CORRUPT = "_corrupt_record"

_REPLY = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("snippet", T.StructType([
        T.StructField("textDisplay", T.StringType()),
        T.StructField("authorDisplayName", T.StringType()),
        T.StructField("publishedAt", T.TimestampType())]))])

COMMENT_ITEM_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("snippet", T.StructType([
        T.StructField("videoId", T.StringType()),
        T.StructField("totalReplyCount", T.LongType()),
        T.StructField("topLevelComment", T.StructType([
            T.StructField("id", T.StringType()),
            T.StructField("snippet", T.StructType([
                T.StructField("textDisplay", T.StringType()),
                T.StructField("authorDisplayName", T.StringType()),
                T.StructField("publishedAt", T.TimestampType()),
                T.StructField("likeCount", T.LongType())]))]))])),
    T.StructField("replies", T.StructType([T.StructField("comments", T.ArrayType(_REPLY))]))])

COMMENT_PAGE_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("video_id", T.StringType()),
    T.StructField("page_token", T.StringType()),
    T.StructField("next_page_token", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("items", T.ArrayType(COMMENT_ITEM_SCHEMA)),
])


def _with_corrupt(schema: T.StructType) -> T.StructType:
    return T.StructType(schema.fields + [T.StructField(CORRUPT, T.StringType())])


def read_json_records(spark: SparkSession, path: str, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """(records, rejects) of JSON lines read with a declared schema.

    Rejects are (raw, reason='malformed_json') for lines that do not parse.
    """
    df = (spark.read.schema(_with_corrupt(schema)).option("mode", "PERMISSIVE")
          .option("columnNameOfCorruptRecord", CORRUPT).json(path))
    # the parsed frame is read twice (records and rejects); checkpoint it once
    checkpoint_root(spark)
    df = df.checkpoint(eager=True)
    good = df.where(F.col(CORRUPT).isNull()).drop(CORRUPT)
    bad = df.where(F.col(CORRUPT).isNotNull()).select(F.col(CORRUPT).alias("raw"),
                                                     F.lit("malformed_json").alias("reason"))
    return good, bad


def read_comment_pages_json(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Landed comment pages as JSON lines: (pages, rejects)."""
    return read_json_records(spark, path, COMMENT_PAGE_SCHEMA)


def read_chat_json(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Landed chat messages as JSON lines: (records, rejects)."""
    return read_json_records(spark, path, CHAT_RECORD_SCHEMA)


def read_chat_json_stream(spark: SparkSession, path: str) -> DataFrame:
    """Chat JSON lines as a stream; unparseable lines keep their text in ``_corrupt_record``."""
    return (spark.readStream.schema(_with_corrupt(CHAT_RECORD_SCHEMA)).option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", CORRUPT).json(path))


def fetch_comment_pages(video_ids: DataFrame, fetch: Callable[[str, str | None], dict],
                        id_col: str = "video_id") -> DataFrame:
    """Follow each video's next-page tokens through ``fetch`` and return one row per page:
    (video_id, page_index, page_token, next_page_token, fetched_at, items).

    ``fetch(video_id, token)`` returns a response dict with ``items`` and an optional
    ``nextPageToken``; a chain ends when the token is absent (or repeats).
    """
    def pages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for vid in (v for batch in batches for v in batch[id_col]):
            token, seen, index = None, set(), 0
            while True:  # a page is passed on before the next one is asked for
                response = fetch(vid, token) or {}
                nxt = response.get("nextPageToken")
                yield pd.DataFrame([(vid, index, token, nxt, pd.Timestamp.now(tz="UTC"), json.dumps(response.get("items") or []))],
                                   columns=["video_id", "page_index", "page_token", "next_page_token", "fetched_at", "items_json"])
                if not nxt or nxt in seen:
                    break
                seen.add(nxt)
                token, index = nxt, index + 1

    schema = ("video_id string, page_index int, page_token string, next_page_token string, "
              "fetched_at timestamp, items_json string")
    raw = video_ids.select(id_col).distinct().mapInPandas(pages, schema)
    return raw.select("video_id", "page_index", "page_token", "next_page_token", "fetched_at",
                      F.from_json("items_json", T.ArrayType(COMMENT_ITEM_SCHEMA)).alias("items"))
