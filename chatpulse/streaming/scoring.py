"""The scoring stream: input-topic records in, ``text=label`` result records out.

Every input record yields one result: the payload is decoded (invalid bytes become
U+FFFD), scored with the bundle exactly as in batch, and published as ``text=label``.
Each micro-batch is written through ``foreachBatch``: a batch replayed after a failure
overwrites its scored table and leaves the results it has published alone.  The checkpoint
stores progress, so a restart resumes after the last committed batch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chatpulse.functions.records import decode_payload, encode_result
from chatpulse.operators.scoring import Scorer
from chatpulse.sources.batches import append_once, batch_name, partition_values
from chatpulse.sources.topics import TopicStore, as_records, publish
from chatpulse.streaming.runner import overwrite_batch, run_batches

RESULT_COLUMNS = ["partition", "offset", "text", "score", "sentiment", "value"]


def scored_records(records: DataFrame, scorer: Scorer) -> DataFrame:
    """Topic records -> (partition, offset, text, score, sentiment, value)."""
    decoded = records.select("partition", "offset", decode_payload("value").alias("text"))
    scored = scorer.score_texts(decoded, "text", keep=["partition", "offset", "text"])
    return scored.select("partition", "offset", "text", "score", "sentiment",
                         encode_result(F.col("text"), F.col("sentiment")).alias("value"))


def labelled_records(records: DataFrame, scorer: Scorer) -> DataFrame:
    """Topic records -> (partition, offset, text, sentiment, value), labelled as by ``scored_records``."""
    decoded = records.select("partition", "offset", decode_payload("value").alias("text"))
    return scorer.label_texts(decoded, "text").drop("cleaned").withColumn("value", encode_result(F.col("text"), F.col("sentiment")))


@dataclass
class ScoringOutputs:
    """Where a scoring stream writes: the scored table and the result topic.  Without a path for the
    table, records are labelled and published only, which takes less time than scoring them."""
    scored_path: str | None
    results: TopicStore
    result_topic: str = "results"


def start_scoring(spark: SparkSession, source: DataFrame, scorer: Scorer, outputs: ScoringOutputs,
                  checkpoint: str, trigger: str | None = None, echo: bool = False, echo_rows: int = 20,
                  keep_running: bool = False) -> StreamingQuery:
    """Run the scoring stream over ``source`` (a streaming DataFrame of topic records).
    With ``echo``, the size and the first ``echo_rows`` results of each batch are printed."""
    scored = (scored_records if outputs.scored_path else labelled_records)(source, scorer)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        if outputs.scored_path:
            overwrite_batch(batch, outputs.scored_path, batch_id)
        publish(as_records(batch, outputs.result_topic, "value"), outputs.results, outputs.result_topic,
                batch_name(batch, batch_id))
        if echo:
            print(f"batch {batch_id}: {batch.count()} results")
            batch.select("value").show(echo_rows, truncate=False)
        batch.unpersist()

    return run_batches(scored, write, checkpoint, trigger, keep_running=keep_running)


def read_scored(spark: SparkSession, outputs: ScoringOutputs) -> DataFrame:
    return spark.read.parquet(outputs.scored_path).select(*RESULT_COLUMNS)


def running_counts(spark: SparkSession, source: DataFrame, scorer: Scorer, counts_path: str,
                   checkpoint: str, trigger: str | None = None) -> DataFrame:
    """Complete-mode totals per sentiment label.  Every micro-batch adds a table of its own to
    ``counts_path``, so that readers always find the latest one whole; see ``latest_counts``."""
    totals = labelled_records(source, scorer).groupBy("sentiment").agg(F.count(F.lit(1)).alias("n"))

    def write(batch: DataFrame, batch_id: int) -> None:
        append_once(batch.coalesce(1), counts_path, f"{batch_id:012}")

    run_batches(totals, write, checkpoint, trigger, output_mode="complete")
    return latest_counts(spark, counts_path)


def latest_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    """(sentiment, n) as of the last micro-batch of ``running_counts``."""
    batches = partition_values(spark, counts_path, "batch")
    schema = "sentiment string, n long"
    return spark.read.schema(schema).parquet(f"{counts_path}/batch={batches[-1]}") if batches else spark.createDataFrame([], schema)
