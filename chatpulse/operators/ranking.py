"""Exact global ranks without funnelling the table through one partition."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatpulse.session import checkpoint_root


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank",
                num_partitions: int | None = None, start: int = 0, kind: str = "int") -> DataFrame:
    """Add a dense 0-based (or ``start``-based) position in ``order``, which must be a total order.

    Plan: range-partition on the sort key (sampled bounds, even partitions), sort
    within each partition, take each row's index inside its partition, checkpoint
    that, count rows per partition (a table with one row per partition), turn the
    counts into running offsets and add them back through a broadcast join.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    local = (df.repartitionByRange(n, *order)
               .sortWithinPartitions(*order)
               .withColumn("_part", F.spark_partition_id())
               .withColumn("_mono", F.monotonically_increasing_id()))
    # the id packs the partition index into the upper bits and the row index into the lower 33
    local = (local.withColumn("_local", F.col("_mono") - F.shiftleft(F.col("_part").cast("bigint"), 33))
                  .drop("_mono"))
    checkpoint_root(spark)
    local = local.checkpoint(eager=True)
    # one row per partition: bounded by the partition count
    sizes = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
    return (local.join(F.broadcast(offsets.select("_part", "_offset")), "_part")
                 .withColumn(rank_col, (F.col("_offset") + F.col("_local") + F.lit(start)).cast(kind))
                 .drop("_part", "_offset", "_local"))


def rank_within(df: DataFrame, group: str, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Add each row's position from 1 within its ``group`` (never null).  The rows of a large
    group are ranked by many tasks."""
    ranked = global_rank(df, [F.col(group), *order], "_rank", kind="bigint")
    firsts = ranked.groupBy(group).agg(F.min("_rank").alias("_first"))
    return (ranked.join(firsts, group).withColumn(rank_col, F.col("_rank") - F.col("_first") + 1)
            .drop("_rank", "_first"))
