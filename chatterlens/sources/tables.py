"""Batch reads of the stored tables and topics, always with their fixed schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from chatterlens.schemas import TABLE_SCHEMAS
from chatterlens.session import configure


def table_path(folder: str, name: str) -> str:
    """Where table ``name`` lives under ``folder`` (a Parquet file or folder)."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table with its declared schema.

    Column pruning and filters pushed by later steps reach the Parquet scan.
    """
    configure(spark)
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))
