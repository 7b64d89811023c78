"""Comparing every row of a table with a stated set of rows, block by block."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

# Rows of one tile, and asked rows of one block: some ten megabytes of vectors each.
TILE = 16_384
BLOCK = 8_192


def sound_vectors(df: DataFrame, id_col: str, vector_col: str, *others: str) -> DataFrame:
    """``id, v`` (doubles) and ``others`` of rows with an id and a vector of finite components.

    Of rows that repeat an id the greatest counts, by vector and then by the other columns.
    """
    rows = df.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<double>").alias("v"), *others)
    finite = "size(v) > 0 and forall(v, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    best = rows.where("id is not null").where(finite).groupBy("id").agg(F.max(F.struct("v", *others)).alias("r"))
    return best.select("id", "r.*")


def matrix(table: pa.Table, column: str = "v") -> np.ndarray:
    """The vectors of a group, which all have one length."""
    return table[column].combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)


def meet(rows: DataFrame, asked: DataFrame, compare: Callable[[pa.Table, pa.Table], Iterable[np.ndarray]],
         columns: dict[str, str], tile: int = TILE, block: int = BLOCK) -> DataFrame:
    """``compare(tile, block)`` for all tiles of ``rows`` and blocks of ``asked`` with vectors of one length.

    Both tables have ``id`` and ``v``, and are dealt by a hash of ``id``, so no
    tile or block outgrows a task, whatever values repeat. A row is sent once
    for every block, an asked row once for every tile. ``compare`` returns an
    array for each of ``columns``, which are named with their type, ``bigint`` or ``double``.
    """
    tiles, blocks = (max(1, -(-df.count() // size)) for df, size in ((rows, tile), (asked, block)))
    schema = pa.schema([(name, pa.int64() if kind == "bigint" else pa.float64()) for name, kind in columns.items()])

    def dealt(df: DataFrame, own: str, parts: int, other: str, copies: int) -> GroupedData:
        every = F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))
        return (df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")).withColumn(other, every)
                .withColumn("size", F.size("v")).groupBy("size", "tile", "block"))

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        found = compare(left, right) if left.num_rows and right.num_rows else [[] for _ in columns]
        return pa.Table.from_arrays([pa.array(values, f.type) for values, f in zip(found, schema, strict=True)], schema=schema)

    return (dealt(rows, "tile", tiles, "block", blocks).cogroup(dealt(asked, "block", blocks, "tile", tiles))
            .applyInArrow(run, ", ".join(f"{name} {kind}" for name, kind in columns.items())))


def best_ranked(found: DataFrame, by: list[str], score: str, id_col: str, count: int) -> DataFrame:
    """Add ``rank`` (from 1) and keep the ``count`` highest scores of each group, ties to the smaller id."""
    order = Window.partitionBy(*by).orderBy(F.desc(score), id_col)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
