"""Running streaming queries, to completion or for good, and materialising their results.

Jobs here use checkpointed file sinks or ``foreachBatch`` writers that overwrite a
batch's own output folder, so a micro-batch replayed after a failure replaces what it
wrote before instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def apply_trigger(writer, trigger: str | None):
    """``None`` or 'available-now' drains what is there and stops; otherwise a
    processing-time interval such as '2 seconds'."""
    if trigger in (None, "available-now"):
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def finish(query: StreamingQuery, trigger: str | None) -> None:
    """Wait for an available-now query, or drain an interval query and stop it."""
    if trigger in (None, "available-now"):
        query.awaitTermination()
    else:
        query.processAllAvailable()
        query.stop()
    if query.exception() is not None:
        raise query.exception()


def drain_to_files(stream: DataFrame, out_path: str, checkpoint: str, trigger: str | None = None,
                   fmt: str = "parquet", partition_by: list[str] | None = None) -> DataFrame:
    """Append a stream to a checkpointed file sink, run it, and read the sink back."""
    writer = (stream.writeStream.format(fmt).outputMode("append")
              .option("path", out_path).option("checkpointLocation", checkpoint))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    finish(apply_trigger(writer, trigger).start(), trigger)
    return stream.sparkSession.read.format(fmt).load(out_path)


def run_batches(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                trigger: str | None = None, output_mode: str = "append", keep_running: bool = False) -> StreamingQuery:
    """Run a stream through ``handler(batch_df, batch_id)`` with a checkpoint.

    What is there is processed before the call returns; with ``keep_running`` the call
    returns at once and the query goes on until its caller stops it."""
    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(handler)
              .option("checkpointLocation", checkpoint))
    query = apply_trigger(writer, trigger).start()
    if not keep_running:
        finish(query, trigger)
    return query


def overwrite_batch(df: DataFrame, root: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one micro-batch to its own folder; a replay of the batch overwrites it."""
    df.write.mode("overwrite").format(fmt).save(f"{root.rstrip('/')}/batch_id={batch_id}")


def read_batches(spark: SparkSession, root: str, schema=None, fmt: str = "parquet") -> DataFrame:
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(root)
