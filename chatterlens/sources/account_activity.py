"""Which accounts were active in every hour, as bitmaps that add up without counting anyone twice.

Every account gets a number when it is first seen, so that an hour's accounts are a few bitmaps of 4 KB
for each 32,768 accounts. The accounts of any range of hours are the union of their bitmaps: no post is
read again. The bitmaps grow with the feed's stream, and late posts simply add to their hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chatterlens.functions.dates import instant
from chatterlens.functions.rows import keep
from chatterlens.operators.ingest import typed_fields, with_reason
from chatterlens.sources.commits import read_committed, write_together
from chatterlens.streaming.runner import BATCH_INTERVAL, with_trigger

# Accounts are numbered within groups by hash, so that numbering runs in as many tasks.
GROUPS = 16
ACCOUNT = "user_id BIGINT, number BIGINT, batch_id BIGINT, run STRING, accounts INT"
HOUR = "hour TIMESTAMP, accounts INT, part BIGINT, active BINARY, batch_id BIGINT, run STRING, day DATE"
# A bitmap stands for the accounts of one group and one part of its numbers.
BITMAP = ["accounts", "part"]


def activity(feed: DataFrame) -> DataFrame:
    """``user_id, hour`` of the accepted records of a raw feed, each once; ids that are no 64-bit integers are left out."""
    ok = F.col("reason").isNull() & F.col("user_id").isNotNull()
    hour = F.date_trunc("hour", "date").alias("hour")
    return keep(with_reason(typed_fields(feed)), ok, [F.col("user_id"), hour]).distinct()


def numbered(seen: DataFrame, known: DataFrame) -> DataFrame:
    """``user_id, number, accounts`` of the accounts in ``seen`` that ``known`` lacks, numbered on from those of their group."""
    group = F.pmod(F.xxhash64("user_id"), F.lit(GROUPS)).cast("int")
    new = seen.select("user_id").distinct().join(known, "user_id", "left_anti").withColumn("accounts", group)
    last = known.groupBy("accounts").agg(F.max("number").alias("last"))
    place = F.row_number().over(Window.partitionBy("accounts").orderBy("user_id"))
    return new.withColumn("place", place).join(last, "accounts", "left").select(
        "user_id", (F.coalesce("last", F.lit(0)) + F.col("place")).cast("bigint").alias("number"), "accounts")


def index_accounts(feed: DataFrame, root: str, *, interval: str | None = BATCH_INTERVAL) -> StreamingQuery:
    """Start adding the accounts of a raw feed; with ``interval=None`` add what is there and stop."""
    def write(batch: DataFrame, batch_id: int) -> None:
        seen = activity(batch).persist()
        try:
            known = read_committed(batch.sparkSession, root, "numbers", ACCOUNT).select("user_id", "number", "accounts")
            new = numbered(seen, known)
            bits = seen.join(known.unionByName(new), "user_id").groupBy(
                "hour", "accounts", F.bitmap_bucket_number("number").alias("part")).agg(
                F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("active"))
            by_day = bits.withColumn("day", F.to_date("hour")).hint("rebalance", "day")
            write_together(batch.sparkSession, {"numbers": new, "hours": by_day}, root, batch_id,
                           partition_by={"numbers": "accounts", "hours": "day"})
        finally:
            seen.unpersist()

    writer = feed.writeStream.foreachBatch(write).option("checkpointLocation", f"{root}/_checkpoint")
    return with_trigger(writer, interval).start()


def _hours(spark: SparkSession, root: str) -> DataFrame:
    """One bitmap per hour, group and part: late batches are merged into their hour."""
    return read_committed(spark, root, "hours", HOUR).groupBy("hour", *BITMAP).agg(F.bitmap_or_agg("active").alias("active"))


def _size(bitmap: str | Column) -> Column:
    return F.coalesce(F.sum(F.bitmap_count(bitmap)), F.lit(0)).cast("bigint")


def count_accounts(spark: SparkSession, root: str, start, end) -> int:
    """How many accounts were active in the clock hours that begin at ``start`` or later and before ``end``."""
    first, last = instant(start), instant(end)
    within = F.col("day").between(first.date(), last.date()) & (F.col("hour") >= F.lit(first)) & (F.col("hour") < F.lit(last))
    hours = read_committed(spark, root, "hours", HOUR).where(within)
    return hours.groupBy(*BITMAP).agg(F.bitmap_or_agg("active").alias("active")).agg(_size("active")).first()[0]


def hourly_accounts(spark: SparkSession, root: str, span: int = 24) -> DataFrame:
    """``hour, hour_accounts, day_accounts, new_accounts`` of every hour with an active account in the ``span`` hours up to its end.

    ``new_accounts`` are those never active in an earlier hour.
    """
    hours = _hours(spark, root)
    # The union of all hours so far grows by the accounts that are new.
    so_far = Window.partitionBy(*BITMAP).orderBy("hour")
    total = hours.select("hour", *BITMAP, F.bitmap_count("active").alias("active"),
                         F.bitmap_count(F.bitmap_or_agg("active").over(so_far)).alias("total"))
    grown = total.withColumn("new", F.col("total") - F.coalesce(F.lag("total").over(so_far), F.lit(0)))
    single = grown.groupBy("hour").agg(F.sum("active").alias("hour_accounts"), F.sum("new").alias("new_accounts"))
    later = F.explode(F.sequence(F.lit(0), F.lit(span - 1))).alias("later")
    reach = hours.select("hour", *BITMAP, "active", later).withColumn("hour", F.col("hour") + F.make_dt_interval(hours=F.col("later")))
    days = (reach.groupBy("hour", *BITMAP).agg(F.bitmap_or_agg("active").alias("active"))
            .groupBy("hour").agg(_size("active").alias("day_accounts")))
    none = F.lit(0).cast("bigint")
    return days.join(single, "hour", "left").select(
        "hour", F.coalesce("hour_accounts", none).alias("hour_accounts"), "day_accounts", F.coalesce("new_accounts", none).alias("new_accounts"))
