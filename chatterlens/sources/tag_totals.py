"""Hashtag uses summed by hour, to rank the tags of any time range.

A range is put together from its whole hours and the single minutes at its ends. New writes
change only the hours they fall in: those are summed again and replace their older sums.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatterlens.functions.dates import UTC, instant
from chatterlens.operators.store import latest_write
from chatterlens.sources.commits import read_committed, records, write_together
from chatterlens.sources.sinks import with_day

TOTAL = "hashtag STRING, hour TIMESTAMP, uses BIGINT, batch_id BIGINT, run STRING, day DATE"
HOUR = dt.timedelta(hours=1)


def hour_of(date: Column) -> Column:
    """The start of the hour that a minute belongs to; ``date`` is the minute's end."""
    return F.date_trunc("hour", date - F.expr("INTERVAL 1 MICROSECOND"))


def add_totals(log: DataFrame, root: str, until) -> bool:
    """Sum the hours that were written to since the last call, up to the write time ``until``.

    ``log`` is the stored hashtag table. Returns whether there was anything new to cover.
    """
    spark, end = log.sparkSession, instant(until)
    batch = int(end.timestamp() * 1_000_000)
    covered = records(spark, root).agg(F.max("batch_id")).first()[0]
    if covered is not None and covered >= batch:
        return False
    written = log.where(F.col("written_at") <= F.lit(end)).withColumn("hour", hour_of(F.col("date")))
    if covered is not None:
        since = F.lit(dt.datetime.fromtimestamp(0, UTC) + dt.timedelta(microseconds=covered))
        touched = written.where(F.col("written_at") > since)
        first, last = touched.agg(F.min("date"), F.max("date")).first()
        if first is not None:  # a filter that the scan can use
            written = written.where(F.col("date").between(first - HOUR, last + HOUR))
        written = written.join(touched.select("hour").distinct(), "hour", "left_semi")
    rows = latest_write(written, ["hashtag", "date"]).groupBy("hashtag", "hour").agg(F.sum("counts").alias("uses"))
    return write_together(spark, {"hours": with_day(rows, "hour")}, root, batch)


def leading(log: DataFrame, root: str, ranges: list[tuple], k: int = 10) -> DataFrame:
    """The ``k`` most used tags of each range: ``range_start, range_end, rank, hashtag, uses``.

    A range holds the minutes that end after its start and not after its end. Ties go to the tag that sorts first.
    """
    spark, parts = log.sparkSession, []
    hours = read_committed(spark, root, "hours", TOTAL)
    newest = hours.groupBy("hour").agg(F.max("batch_id").alias("batch_id"))
    for start, end in ((instant(a), instant(b)) for a, b in ranges):
        first = start.replace(minute=0, second=0, microsecond=0)
        first, last = first if first == start else first + HOUR, end.replace(minute=0, second=0, microsecond=0)
        day = F.col("day").between(first.date(), last.date())
        whole = hours.where(day & (F.col("hour") >= F.lit(first)) & (F.col("hour") < F.lit(last))).join(newest, ["hour", "batch_id"], "left_semi")
        date = F.col("date")
        ends = (date > F.lit(start)) & (date <= F.lit(end))
        if first < last:
            ends &= (date <= F.lit(first)) | (date > F.lit(last))
        minutes = latest_write(log.where(ends), ["hashtag", "date"])
        uses = whole.select("hashtag", "uses").unionByName(minutes.select("hashtag", F.col("counts").alias("uses")))
        parts.append(uses.select(F.lit(start).alias("range_start"), F.lit(end).alias("range_end"), "hashtag", "uses"))
    keys = ["range_start", "range_end"]
    uses = reduce(DataFrame.unionByName, parts).groupBy(*keys, "hashtag").agg(F.sum("uses").alias("uses"))
    order = Window.partitionBy(*keys).orderBy(F.desc("uses"), "hashtag")
    return uses.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(*keys, "rank", "hashtag", "uses")
