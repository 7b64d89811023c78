"""Several tables written batch by batch, each batch in all of them or in none.

The rows of a batch go to a folder of their own in every table. Then one small file
names the run that wrote them; only with it is the batch there. Nothing is renamed
or replaced, so this is safe on object stores too: a run that stops half-way leaves
folders that no record names, and its retry writes new ones.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chatterlens.sources.sinks import path_exists

RECORDS = "commits"
# Partition columns of tables by day, in the order of their folders.
PARTITIONS = "batch_id BIGINT, run STRING, day DATE"


def records(spark: SparkSession, root: str) -> DataFrame:
    """``batch_id, run`` of every committed batch under ``root``.

    A record that was cut off counts as none. Should two runs have committed one batch, the first by name counts.
    """
    if not path_exists(spark, f"{root}/{RECORDS}"):
        return spark.range(0).select(F.col("id").alias("batch_id"), F.lit("").alias("run"))
    found = spark.read.schema("batch_id bigint, run string").json(f"{root}/{RECORDS}").where("run is not null")
    return found.groupBy("batch_id").agg(F.min("run").alias("run"))


def write_together(spark: SparkSession, tables: dict[str, DataFrame | Callable[[dict[str, DataFrame]], DataFrame]], root: str, batch_id: int, *,
                   partition_by: str | dict[str, str] = "day") -> bool:
    """Write batch ``batch_id`` of all ``tables`` under ``root`` and commit it once.

    Each table is partitioned by its column ``partition_by``, which may be named per table. A table may be
    given as a function of those written before it, which it gets read back. A committed batch is skipped; returns whether it wrote.
    """
    if not records(spark, root).where(F.col("batch_id") == batch_id).isEmpty():
        return False
    run = uuid.uuid4().hex
    done: dict[str, DataFrame] = {}
    for name, rows in tables.items():
        rows = rows if isinstance(rows, DataFrame) else rows(done)
        column = partition_by if isinstance(partition_by, str) else partition_by[name]
        folder = f"{root}/{name}/batch_id={batch_id}/run={run}"
        rows.write.partitionBy(column).parquet(folder)
        done[name] = spark.read.schema(rows.schema).parquet(folder)
    put(spark, f"{root}/{RECORDS}/{batch_id}-{run}.json", json.dumps({"batch_id": batch_id, "run": run}))
    return True


def put(spark: SparkSession, path: str, text: str) -> None:
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    out = at.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).create(at, False)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()


def read_committed(spark: SparkSession, root: str, name: str, schema: T.StructType | str) -> DataFrame:
    """Table ``name`` under ``root`` without what was never committed.

    The join is on partition columns, so folders of other runs are not read.
    """
    if not path_exists(spark, f"{root}/{name}"):
        return spark.createDataFrame([], schema)
    written = spark.read.schema(schema).parquet(f"{root}/{name}")
    return written.join(records(spark, root), ["batch_id", "run"], "left_semi").select(written.columns)
