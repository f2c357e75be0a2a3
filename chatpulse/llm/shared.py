"""Helpers the operators share."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatpulse.session import scratch_path, ship_package

# What separates words: space, tab, line feed, vertical tab, form feed, carriage return.
BREAKS = "[\\x20\\x09-\\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ASCII_LOWER = bytes.maketrans(UPPER.encode(), LOWER.encode())
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def written(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back, so that later
    steps neither repeat its work nor depend on the executors that did it."""
    ship_package(spark)
    path = scratch_path(spark, label)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def placed(spark: SparkSession, df: DataFrame, order: list[Column], label: str) -> DataFrame:
    """``df`` with ``position``, from 0, in ``order`` over all partitions, written once.

    Rows are dealt by ranges of ``order`` and numbered within each partition.  Rows that are
    equal there may be dealt apart, in the order they have in ``df``, a table read from files.
    Only the partitions' sizes, one row each, are summed up in one task."""
    order = [*order, F.col("_row")]
    numbered = (df.withColumn("_row", F.monotonically_increasing_id())
                .repartitionByRange(*order).sortWithinPartitions(*order).drop("_row")
                .withColumn("_part", F.spark_partition_id())
                .withColumn("_place", F.monotonically_increasing_id() - F.shiftleft(F.col("_part").cast("long"), 33)))
    rows = written(spark, numbered, label)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy("_part").agg(F.count("*").alias("_rows"))
    starts = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    return (rows.join(F.broadcast(starts), "_part").withColumn("position", F.col("_start") + F.col("_place"))
            .drop("_part", "_place", "_start"))


def lower_ascii(text: str | None) -> str:
    """``text`` with A to Z in lower case and nothing else changed; null becomes empty."""
    return (text or "").encode().translate(ASCII_LOWER).decode()


def hashed_remainder(key: str, modulus: int):
    """CRC-32 of the decimal text of column ``key``, modulo ``modulus``: a stable fold.
    A null key counts as the empty text."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % modulus
