"""Hourly snapshots of a write log, kept as the changes between them.

Each step covers the hours since the one before. It starts from the rows that were live
then and reads only the writes that came after. All of its hours are worked out at once: a
key's writes are reduced to the last of every hour, and each of these ends
when the next one begins or when it expires.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chatterlens.functions.dates import UTC, instant
from chatterlens.operators.store import VERSION, latest_write
from chatterlens.sources.commits import read_committed, records, write_together
from chatterlens.sources.sinks import with_day

ADDED, CHANGED, REMOVED = "added", "changed", "removed"


def next_hour(ts: Column) -> Column:
    """The first clock hour that is not before ``ts``."""
    hour = F.date_trunc("hour", ts)
    return F.when(hour == ts, hour).otherwise(hour + F.expr("INTERVAL 1 HOUR"))


def _schema(log: DataFrame, *more: str) -> T.StructType:
    """Columns of a written table. A log's own ``batch_id`` is kept as ``write_batch``, apart from the folder's."""
    fields = [T.StructField("write_batch" if f.name == "batch_id" else f.name, f.dataType) for f in log.schema.fields]
    fields += [T.StructField("snapshot", T.TimestampType()), *(T.StructField(name, T.StringType()) for name in more)]
    return T.StructType([*fields, T.StructField("batch_id", T.LongType()), T.StructField("run", T.StringType()), T.StructField("day", T.DateType())])


def extend(log: DataFrame, keys: list[str], root: str, until, ttl_seconds: int | None = None) -> bool:
    """Add the snapshots of every clock hour up to ``until`` to those under ``root``.

    ``log`` is a write log with ``written_at``; its latest write of a key counts (see ``store.latest_write``)
    and, with ``ttl_seconds``, expires that long after it was written. Writes the ``added``, ``changed`` and ``removed`` rows of
    every hour and the rows live at the end. A write that changes no value is no change. Hours already covered
    are left as they are; returns whether there were new ones. ``log`` itself stays as it is.
    """
    spark = log.sparkSession
    end = instant(until).replace(minute=0, second=0, microsecond=0)
    covered = records(spark, root).agg(F.max("batch_id")).first()[0]
    if covered is not None and covered >= end.timestamp():
        return False
    renamed = log.withColumnRenamed("batch_id", "write_batch")
    version = [{"batch_id": "write_batch"}.get(c, c) for c in VERSION if c in log.columns]
    values = [c for c in renamed.columns if c not in (*keys, *version)]
    writes = renamed.where(F.col("written_at") <= F.lit(end)).withColumn("snapshot", next_hour(F.col("written_at")))
    start = None
    if covered is not None:
        start = dt.datetime.fromtimestamp(covered, UTC)
        held = read_committed(spark, root, "state", _schema(log)).where(F.col("batch_id") == covered)
        writes = writes.where(F.col("written_at") > F.lit(start)).unionByName(held.select(*renamed.columns, "snapshot"))
    hourly = latest_write(writes, [*keys, "snapshot"], version)

    in_order = Window.partitionBy(*keys).orderBy("snapshot")
    before, after = F.lag(F.struct("written_at", *values)).over(in_order), F.lead("snapshot").over(in_order)
    steps = hourly.withColumn("_before", before).withColumn("_after", after)
    hour = F.expr("INTERVAL 1 HOUR")
    if ttl_seconds is None:
        ends, was_live = F.lit(None).cast("timestamp"), F.col("_before").isNotNull()
    else:
        ttl = F.expr(f"INTERVAL {ttl_seconds} SECONDS")
        ends = next_hour(F.col("written_at") + ttl)
        was_live = F.coalesce(F.col("_before.written_at") + ttl > F.col("snapshot") - hour, F.lit(False))
    same = F.struct(*values).eqNullSafe(F.struct(*[F.col(f"_before.{c}").alias(c) for c in values]))
    steps = steps.withColumn("_ends", ends).withColumn("_op", F.when(~was_live, ADDED).when(~same, CHANGED))
    columns = renamed.columns
    is_new = F.lit(True) if start is None else F.col("snapshot") > F.lit(start)
    begun = steps.where(is_new & F.col("_op").isNotNull()).select(*columns, "snapshot", F.col("_op").alias("change"))
    gone = steps.where((F.col("_ends") <= F.lit(end)) & (F.col("_after").isNull() | (F.col("_after") > F.col("_ends"))))
    gone = gone.select(*columns, F.col("_ends").alias("snapshot"), F.lit(REMOVED).alias("change"))
    live = steps.where(F.col("_after").isNull() & (F.col("_ends").isNull() | (F.col("_ends") > F.lit(end))))
    live = live.select(*columns, F.lit(end).alias("snapshot"))
    return write_together(spark, {"changes": with_day(begun.unionByName(gone), "snapshot"), "state": with_day(live, "snapshot")},
                          root, int(end.timestamp()))


def read_changes(spark: SparkSession, root: str, log: DataFrame) -> DataFrame:
    """Every ``change`` (added, changed or removed) with the ``snapshot`` that first shows it and the row's values."""
    return read_committed(spark, root, "changes", _schema(log, "change"))


def read_snapshot(log: DataFrame, keys: list[str], root: str, at) -> DataFrame:
    """The table as it was at the clock hour ``at``: keys and values, without write times.

    Reads the last step's rows before that hour and the changes since then, not the log.
    """
    spark, hour = log.sparkSession, instant(at)
    columns = [c for c in log.columns if c not in VERSION]
    base = records(spark, root).where(F.col("batch_id") <= int(hour.timestamp())).agg(F.max("batch_id")).first()[0]
    changes = read_changes(spark, root, log).where(F.col("snapshot") <= F.lit(hour)).select(*columns, "snapshot", "change")
    if base is not None:
        held = read_committed(spark, root, "state", _schema(log)).where(F.col("batch_id") == base)
        changes = changes.where(F.col("snapshot") > F.lit(dt.datetime.fromtimestamp(base, UTC))).unionByName(
            held.select(*columns, "snapshot", F.lit(ADDED).alias("change")))
    return latest_write(changes, keys, ["snapshot"]).where(F.col("change") != REMOVED).select(*columns)


def change_counts(changes: DataFrame) -> DataFrame:
    """``snapshot, live, added, changed, removed``: rows per snapshot with any change."""
    counts = changes.groupBy("snapshot").agg(*(F.count_if(F.col("change") == c).alias(c) for c in (ADDED, CHANGED, REMOVED)))
    # One row per hour, so one task can add them up.
    live = F.sum(F.col(ADDED) - F.col(REMOVED)).over(Window.orderBy("snapshot").rowsBetween(Window.unboundedPreceding, 0))
    return counts.select("snapshot", live.alias("live"), ADDED, CHANGED, REMOVED)
