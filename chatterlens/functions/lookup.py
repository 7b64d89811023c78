"""Bringing a dimension table to every row without a join.

A lookup table (tracked keywords, the sentiment lexicon) is folded into a
scalar subquery: Spark runs it once and passes the result to every task as a
constant, so the large side is neither shuffled nor joined, in streams as in
batch. Word tables are spread over buckets by hash, because Spark searches a map
from front to back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 256


def as_constant(one_row: DataFrame) -> Column:
    """The single value of a one-row, one-column DataFrame, as a Column."""
    return one_row.scalar()


def _bucket(key: Column) -> Column:
    return F.pmod(F.hash(key), F.lit(BUCKETS))


def keyed_constant(table: DataFrame, key: str, value: str) -> Column:
    """The table (one row per ``key``) as a constant for ``find``: a map per bucket."""
    held = (table.where(F.col(key).isNotNull()).groupBy(_bucket(F.col(key)).alias("b"))
            .agg(F.collect_list(F.struct(key, value)).alias("entries")))
    every = table.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("b"))
    rows = every.join(held, "b", "left").agg(F.array_sort(F.collect_list(F.struct("b", "entries"))).alias("rows"))
    return as_constant(rows.select(F.transform("rows", lambda r: F.map_from_entries(r["entries"]))))


def find(constant: Column, key: Column) -> Column:
    """The value of ``key`` in a ``keyed_constant``, or NULL."""
    return F.try_element_at(F.get(constant, _bucket(key)), key)
