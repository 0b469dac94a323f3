"""Numbering rows within groups that may be very large.

``Window.partitionBy(group).orderBy(...)`` puts each group in one task, which
fails when a single group holds a large share of the data.  ``rank_within``
instead sorts globally (range partitioning splits big groups across tasks),
counts rows per sorted partition, and turns each row's position into a rank
with two small lookup tables (partition offsets and group starts).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Bits of ``monotonically_increasing_id`` that hold the row index inside a partition.
_INDEX_BITS = 33


def rank_within(df: DataFrame, group: list[str], order: list[Column], name: str = "rank") -> DataFrame:
    """Add ``name``: 1-based position of each row inside its group, in ``order``.

    The sorted rows are checkpointed so the positions stay fixed between the
    counting pass and the final pass.
    """
    sorted_rows = (df.orderBy(*[F.col(g) for g in group], *order)
                     .withColumn("_pid", F.spark_partition_id())
                     .withColumn("_idx", F.monotonically_increasing_id().bitwiseAND((1 << _INDEX_BITS) - 1)))
    sorted_rows = sorted_rows.checkpoint(eager=True)
    sizes = sorted_rows.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_off"))
    placed = (sorted_rows.join(offsets, "_pid")
                         .withColumn("_pos", F.col("_off") + F.col("_idx")))
    starts = placed.groupBy(*group).agg(F.min("_pos").alias("_start"))
    return (placed.join(starts, group, "left")
                  .withColumn(name, (F.col("_pos") - F.col("_start") + 1).cast("int"))
                  .drop("_pid", "_idx", "_off", "_pos", "_start"))
