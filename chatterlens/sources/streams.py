"""Streaming reads of a topic, from files or from Kafka, with a fixed schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatterlens.schemas import FEED
from chatterlens.session import configure


def as_stream_path(spark: SparkSession, path: str) -> str:
    """The file source needs a folder or a glob; a single file, on any file system, becomes a glob."""
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = at.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    if fs.exists(at) and fs.getFileStatus(at).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_feed_stream(spark: SparkSession, source: str, *, fmt: str = "parquet",
                     starting: str = "earliest", max_per_trigger: int | None = None,
                     min_partitions: int | None = None, options: dict | None = None) -> DataFrame:
    """Read a topic as a stream of ``feed_partition, feed_offset, arrival_ts, value``.

    ``fmt="kafka"`` reads topic ``source`` (``kafka.bootstrap.servers`` goes in
    ``options``) from the ``starting`` offsets; any other format reads files
    under the folder ``source`` in the order they appear. The schema is fixed,
    never inferred, and progress is tracked by the query's checkpoint.
    ``min_partitions`` lets Kafka split each micro-batch's offset ranges over at
    least that many tasks; files are split as in a batch read.
    """
    configure(spark)
    options = dict(options or {})
    if fmt == "kafka":
        reader = spark.readStream.format("kafka").option("subscribe", source)
        reader = reader.option("startingOffsets", starting)
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", max_per_trigger)
        if min_partitions:
            reader = reader.option("minPartitions", min_partitions)
        for key, value in options.items():
            reader = reader.option(key, value)
        raw = reader.load()
        return raw.select(
            F.col("partition").cast("bigint").alias("feed_partition"),
            F.col("offset").cast("bigint").alias("feed_offset"),
            F.col("timestamp").alias("arrival_ts"),
            F.col("value").cast("string").alias("value"),
        )
    reader = spark.readStream.format(fmt).schema(FEED)
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_per_trigger)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load(as_stream_path(spark, source))
