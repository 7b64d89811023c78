"""Helpers of the training-data operators: table reads, work tables, text batches."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatterlens.session import new_work_dir
from chatterlens.sources.tables import table_path

# Functions of this package travel with the job, so executors that lack the
# package can run them.
cloudpickle.register_pickle_by_value(sys.modules[__package__])

# Texts are worked on in slices of about this many bytes, so that the arrays
# made from a slice stay small beside an executor's memory.
SLICE_BYTES = 4 << 20


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` under ``folder``, as its files declare it."""
    return spark.read.parquet(table_path(folder, name))


def written(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new table in the shared work folder and read it back.

    This cuts the lineage: a later stage that loses an executor rereads the
    files instead of repeating the work behind them.
    """
    path = new_work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_batches(spark: SparkSession) -> None:
    """Let Spark send rows to Python in batches of about a slice, as 10,000 long texts at once fill a task's memory."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(SLICE_BYTES))


def table_bytes(df: DataFrame, column: str) -> int:
    """Total bytes of a string column, to size the work that follows."""
    return df.agg(F.coalesce(F.sum(F.octet_length(column)), F.lit(0))).first()[0]


def slices(batches: Iterable[pa.RecordBatch], column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds about ``limit`` bytes of ``column``.

    A single longer value makes a slice of its own; no value is ever cut.
    """
    for batch in batches:
        sizes = pa.compute.binary_length(batch.column(column)).fill_null(0).to_pylist()
        start, held = 0, 0
        for i, size in enumerate(sizes):
            if held and held + size > limit:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += size
        if start < len(sizes):
            yield batch.slice(start)


def texts(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """The values of a string column as UTF-8 bytes; null reads as empty."""
    kind = pa.large_binary() if pa.types.is_large_string(batch.schema.field(column).type) else pa.binary()
    return [v or b"" for v in batch.column(column).cast(kind).to_pylist()]
