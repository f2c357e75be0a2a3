"""Indexing result records: parse ``text=label`` values into documents kept by day.

A document's id is ``topic:partition:offset``, so a replayed record maps to the same
document.  The index grows by batches, each partitioned by UTC day, which appear once and as
a whole: those of streams, merged documents, and now and then a full version that takes the
place of all batches before it.  Batches of one stream never share a document, so reading them
is a plain scan; only merged documents, and those of a second stream, have to be matched by id
until the next full version.  Batches that a full version has replaced are no longer read, and
may be deleted.  Merges and full versions are made one at a time, while streams may go on.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chatpulse.functions.records import decode_payload, has_separator, is_valid_utf8, result_label, result_text
from chatpulse.functions.timefmt import utc_date
from chatpulse.operators.scoring import Scorer
from chatpulse.sources.batches import append_once, batch_name, partition_values
from chatpulse.streaming.runner import overwrite_batch, run_batches

DOCUMENT_COLUMNS = ["message_id", "ts", "day", "input_text", "sentiment"]
INDEX_SCHEMA = ("message_id string, ts timestamp, input_text string, sentiment string, indexed_at timestamp, "
                "old_sentiment string, score double, day date, batch string")
MERGE, FULL = "merge", "full"   # writers of batches, beside the streams


def documents(records: DataFrame) -> DataFrame:
    """Accepted result records as index documents (records without '=' are left out)."""
    msg = decode_payload("value")
    staged = records.select("topic", "partition", "offset", "timestamp", msg.alias("message"))
    return (staged.where(has_separator(F.col("message")))
                  .select(F.concat_ws(":", "topic", F.col("partition").cast("string"),
                                      F.col("offset").cast("string")).alias("message_id"),
                          F.col("timestamp").alias("ts"), utc_date(F.col("timestamp")).alias("day"),
                          result_text(F.col("message")).alias("input_text"),
                          result_label(F.col("message")).alias("sentiment")))


def rejects(records: DataFrame, needs_separator: bool) -> DataFrame:
    """(topic, partition, offset, reason, raw) for records that cannot be used.

    Reasons, checked in order: null_value, invalid_utf8, and (for result records)
    no_separator when the decoded text has no '='.
    """
    text = decode_payload("value")
    reason = (F.when(F.col("value").isNull(), F.lit("null_value"))
              .when(~is_valid_utf8("value"), F.lit("invalid_utf8")))
    if needs_separator:
        reason = reason.when(~has_separator(text), F.lit("no_separator"))
    return (records.select("topic", "partition", "offset", reason.alias("reason"), F.col("value").alias("raw"))
                   .where(F.col("reason").isNotNull()))


def write_index(docs: DataFrame, index_path: str, batch: str | None = None) -> None:
    """Add documents to the index as a batch named ``writer.number``, unless it is there.

    Without a name the documents are merged: they replace indexed ones with the same id."""
    rows = docs.select(*DOCUMENT_COLUMNS).withColumn("indexed_at", F.current_timestamp())
    append_once(rows, index_path, batch or f"{MERGE}.{time.time_ns()}", ("day",))


@dataclass
class IndexState:
    """The batches that make up an index at one moment."""

    full: str | None              # the latest full version
    replaced: dict[str, int]      # by writer, the last batch that it has replaced
    recent: list[str]             # batches since then

    def with_recent(self) -> dict[str, int]:
        """The last batch of each writer."""
        last = dict(self.replaced)
        for writer, number in map(_writer_and_number, self.recent):
            last[writer] = max(number, last.get(writer, -1))
        return last


def _writer_and_number(batch: str) -> tuple[str, int]:
    writer, _, number = batch.rpartition(".")
    return writer, int(number)


def index_state(spark: SparkSession, index_path: str) -> IndexState:
    batches = partition_values(spark, index_path, "batch")
    full = max((b for b in batches if b.startswith(f"{FULL}.")), key=_writer_and_number, default=None)
    replaced = {}
    if full:
        rows = spark.read.schema("writer string, number long").json(f"{index_path}/_replaced/{full}").collect()
        replaced = {r.writer: r.number for r in rows}  # one row for each stream
    recent = [b for b in batches if not b.startswith(f"{FULL}.") and
              _writer_and_number(b)[1] > replaced.get(_writer_and_number(b)[0], -1)]
    return IndexState(full, replaced, recent)


def _read_batches(spark: SparkSession, index_path: str, batches: list[str]) -> DataFrame:
    paths = [f"{index_path.rstrip('/')}/batch={b}" for b in batches]
    if not paths:
        return spark.createDataFrame([], INDEX_SCHEMA)
    return spark.read.schema(INDEX_SCHEMA).option("basePath", index_path).parquet(*paths)


def read_index(spark: SparkSession, index_path: str, state: IndexState | None = None) -> DataFrame:
    """The index as it stands, or as it stood at ``state``: of each id, the document indexed last."""
    state = state or index_state(spark, index_path)
    if not state.recent or len(state.with_recent()) == 1 and MERGE not in state.with_recent() or (
            not state.full and len(state.recent) == 1):
        return _read_batches(spark, index_path, [*filter(None, [state.full]), *state.recent]).select(*DOCUMENT_COLUMNS)
    latest = F.max_by(F.struct(*DOCUMENT_COLUMNS[1:]), F.struct("indexed_at", "batch"))
    recent = (_read_batches(spark, index_path, state.recent).groupBy("message_id").agg(latest.alias("d"))
              .select("message_id", "d.*").select(*DOCUMENT_COLUMNS))
    if not state.full:
        return recent
    before = _read_batches(spark, index_path, [state.full]).select(*DOCUMENT_COLUMNS)
    return before.join(recent.select("message_id"), "message_id", "left_anti").select(*DOCUMENT_COLUMNS).unionByName(recent)


def _write_full(docs: DataFrame, index_path: str, state: IndexState) -> str:
    """Make ``docs`` the full version that replaces all batches of ``state``."""
    name = f"{FULL}.{time.time_ns()}"
    spark = docs.sparkSession
    replaced = spark.createDataFrame([*state.with_recent().items()], "writer string, number long")
    replaced.coalesce(1).write.json(f"{index_path}/_replaced/{name}")  # read only once the version is in place
    append_once(docs.withColumn("indexed_at", F.current_timestamp()), index_path, name, ("day",))
    return name


def compact_index(spark: SparkSession, index_path: str) -> DataFrame:
    """Write the index as one full version, so that reads need not match documents by id."""
    state = index_state(spark, index_path)
    if state.recent:
        _write_full(read_index(spark, index_path, state), index_path, state)
    return read_index(spark, index_path)


def relabel_index(spark: SparkSession, index_path: str, scorer: Scorer) -> DataFrame:
    """Label every indexed document again and make the result the index's next full version.

    Returns message_id, day, input_text, old_sentiment, score, sentiment and whether the label
    ``changed``.  Documents that a stream adds meanwhile keep the label they came with."""
    state = index_state(spark, index_path)
    docs = read_index(spark, index_path, state).withColumnRenamed("sentiment", "old_sentiment")
    labelled = scorer.score_texts(docs, "input_text").drop("cleaned")
    version = _write_full(labelled, index_path, state)
    return _read_batches(spark, index_path, [version]).select(
        "message_id", "day", "input_text", "old_sentiment", "score", "sentiment",
        (~F.col("old_sentiment").eqNullSafe(F.col("sentiment"))).alias("changed"))


def write_bulk_json(docs: DataFrame, path: str) -> None:
    """Newline-delimited JSON (message_id, ts, input_text, sentiment) for bulk loading."""
    docs.select(F.to_json(F.struct("message_id", "ts", "input_text", "sentiment")).alias("value")) \
        .write.mode("overwrite").text(path)


def upsert_documents(spark: SparkSession, index_path: str, docs: DataFrame) -> DataFrame:
    """Merge documents into the index by message_id: a document replaces any indexed one
    with the same id, else it is added.

    Nothing that is indexed is read or rewritten; ``read_index`` picks the latest document, and
    ``compact_index`` settles it."""
    write_index(docs.dropDuplicates(["message_id"]), index_path)
    return read_index(spark, index_path)


def start_indexing(spark: SparkSession, source: DataFrame, index_path: str, rejects_path: str,
                   checkpoint: str, trigger: str | None = None, echo: bool = True, echo_rows: int = 20,
                   keep_running: bool = False) -> StreamingQuery:
    """Stream result records into the index; records without a separator or
    a value go to a table of rejects.  With ``echo``, the size and the first ``echo_rows``
    documents of each batch are printed."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        docs = documents(batch)
        write_index(docs, index_path, batch_name(batch, batch_id))
        unused = batch.where(F.col("value").isNull() | ~has_separator(decode_payload("value")))
        overwrite_batch(rejects(unused, needs_separator=True), rejects_path, batch_id)
        if echo:
            print(f"batch {batch_id}: {docs.count()} documents")
            docs.show(echo_rows, truncate=False)
        batch.unpersist()

    return run_batches(source, write, checkpoint, trigger, keep_running=keep_running)
