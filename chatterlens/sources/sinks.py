"""Writers for result tables: idempotent per micro-batch, partitioned by day.

Nothing here deletes data. A micro-batch goes to its own folder and a batch
that was already committed is skipped when replayed; whole tables are only
written to new locations.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Written into a batch folder once all of it is there.
COMMITTED = "_COMMITTED"


def with_day(df: DataFrame, ts_col: str = "date") -> DataFrame:
    """Add the UTC calendar day of ``ts_col`` as the ``day`` partition column."""
    return df.withColumn("day", F.to_date(F.col(ts_col)))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system it names."""
    try:
        jvm = spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        return bool(fs.exists(hpath))
    except Exception:
        # No JVM gateway (Spark Connect): only local paths can be checked.
        return os.path.exists(path.removeprefix("file:"))


def batch_committed(spark: SparkSession, table: str, batch_id: int) -> bool:
    """Whether micro-batch ``batch_id`` of ``table`` was already written."""
    return path_exists(spark, f"{table}/batch_id={batch_id}/{COMMITTED}")


def _publish(spark: SparkSession, staged: str, target: str, aside: str) -> None:
    """Give a finished folder its final name.

    What an interrupted write left under that name is kept aside under a
    hidden name, which readers skip.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(target).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for source, new in ((target, aside), (staged, target)):
        if fs.exists(path(source)) and not fs.rename(path(source), path(new)):
            raise OSError(f"cannot rename {source} to {new}")
    fs.create(path(f"{target}/{COMMITTED}"), False).close()


def write_batch(df: DataFrame, table: str, batch_id: int, *, day_of: str | None = "date",
                stamp: bool = True, fmt: str = "parquet") -> bool:
    """Write one micro-batch as folder ``batch_id=N`` of ``table``.

    The batch is written under a hidden name, renamed when complete and then
    marked, so an interrupted write adds or loses no row once it is tried again. (Where
    a folder is renamed file by file, readers may see a part of it until then; see
    ``commits`` for tables that must not.) A batch that is marked is skipped; returns whether it wrote. With ``stamp`` rows without a ``written_at`` get their write time there,
    for expiry; with ``day_of`` the batch is partitioned by the UTC day of that
    column. Readers see ``batch_id`` as a partition column.
    """
    spark, run = df.sparkSession, uuid.uuid4().hex
    if batch_committed(spark, table, batch_id):
        return False
    out = df.withColumn("written_at", F.current_timestamp()) if stamp and "written_at" not in df.columns else df
    writer = with_day(out, day_of).write.partitionBy("day") if day_of else out.write
    staged = f"{table}/_staged-{batch_id}-{run}"
    writer.format(fmt).save(staged)
    _publish(spark, staged, f"{table}/batch_id={batch_id}", f"{table}/_incomplete-{batch_id}-{run}")
    return True


def write_table(df: DataFrame, path: str, *, partition_by: str | None = "day",
                fmt: str = "parquet") -> None:
    """Write a whole table to a new location; an existing location is an error."""
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.save(path)


def written_table(df: DataFrame, path: str, *, partition_by: str | None = "day") -> DataFrame:
    """Write a whole table to a new location and read it back.

    The schema is declared, not inferred, so a table without rows reads back
    as an empty one.
    """
    write_table(df, path, partition_by=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)
