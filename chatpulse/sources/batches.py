"""Tables made of batches that readers see as a whole, and once.

A batch is written aside, under a name that readers pass over, and moved into place by
renaming its folder.  A batch that is already in place is left alone, so work that is done
again after a failure adds nothing, and a stream that reads the table never meets the same
rows under new file names.  Like stream checkpoints, this needs a file system that renames
folders in one step.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _files(spark: SparkSession, path: str):
    """The file system of ``path`` and the path in its terms."""
    sc = spark.sparkContext
    place = sc._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(sc._jsc.hadoopConfiguration()), place


def partition_values(spark: SparkSession, root: str, column: str) -> list[str]:
    """Values of the partition ``column`` that have a folder in ``root``, which need not exist."""
    files, place = _files(spark, root)
    names = [s.getPath().getName() for s in files.listStatus(place)] if files.exists(place) else []
    return sorted(n.partition("=")[2] for n in names if n.startswith(f"{column}="))


def append_once(df: DataFrame, root: str, batch: str, partition_by: tuple[str, ...] = (), fmt: str = "parquet") -> None:
    """Adds ``df`` to the table in ``root`` as its batch ``batch``, unless it has one of that name."""
    spark, root = df.sparkSession, root.rstrip("/")
    files, target = _files(spark, f"{root}/batch={batch}")
    if files.exists(target):
        return
    aside = f"{root}/_{uuid.uuid4().hex}"
    df.write.partitionBy(*partition_by).format(fmt).save(aside)
    if not files.rename(_files(spark, aside)[1], target) and not files.exists(target):
        raise OSError(f"{aside} can't be renamed to {target}")


def batch_name(batch: DataFrame, batch_id: int) -> str:
    """Names a micro-batch of the running stream: the same if it is replayed, but no other
    stream's, nor that of the same job with a new checkpoint."""
    return f"{batch.sparkSession.sparkContext.getLocalProperty('sql.streaming.queryId')}.{batch_id}"
