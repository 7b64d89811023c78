"""A total rank over a whole table without moving it into one partition.

``row_number()`` over an empty partition spec sends every row to one task.
Here the rows are range-partitioned on the sort key (Spark samples the key to
balance the ranges, so heavy ties split across tasks), sorted within each
range, and numbered from each range's offset: the offsets come from a
per-partition count, one row per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatterlens.session import checkpoint_root

# monotonically_increasing_id puts the partition id in the upper 31 bits.
_ROW_BITS = 33


def global_rank(df: DataFrame, order: list[Column], name: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based row number of each row in ``order``.

    The sort key should be unique per row (add a tie breaker), so that the
    numbering is deterministic. The sorted rows are checkpointed to the
    session's checkpoint folder, so the count and the numbering see the same
    partitions even if an executor is lost in between.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    ordered = ordered.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_mid", F.monotonically_increasing_id())
    ordered = ordered.checkpoint(eager=True)
    sizes = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), _ROW_BITS)
    return (ordered.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.col("_off") + local + 1).cast("int"))
            .drop("_pid", "_mid", "_off"))
