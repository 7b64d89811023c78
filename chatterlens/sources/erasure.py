"""The raw archive in versions, so that accounts can be erased from it on request.

Records lie in a folder per run and day. A version is one small file, written last,
that names the days its run wrote; of every day the newest version counts. Readers so
see the archive before an erasure or after it, never between.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatterlens.operators.archive import archive_rows
from chatterlens.sources.commits import put

RECORDS = "versions"
ARCHIVE = ("feed_partition bigint, feed_offset bigint, raw string, ingest_ts timestamp, text string, user_description string, "
           "lon double, lat double, hashtags array<string>, retweeted_text string, run string, day date")


def _folders(spark: SparkSession, root: str) -> DataFrame:
    """``day, run, version``: the newest version of every day, and the run that wrote it."""
    found = spark.read.schema("version bigint, run string, days array<date>").json(f"{root}/{RECORDS}")
    newest = found.select(F.explode("days").alias("day"), F.struct("version", "run").alias("v")).groupBy("day").agg(F.max("v").alias("v"))
    return newest.select("day", "v.run", "v.version")


def _write(rows: DataFrame, root: str, days: list, version: int) -> None:
    run = uuid.uuid4().hex
    rows.write.partitionBy("day").parquet(f"{root}/records/run={run}")
    # The name is taken once only: of two jobs that change the archive at a time, one fails.
    put(rows.sparkSession, f"{root}/{RECORDS}/{version}.json",
        json.dumps({"version": version, "run": run, "days": [str(day) for day in days]}))


def store(feed: DataFrame, root: str) -> None:
    """Archive every record of ``feed``, malformed ones included, as the first version under ``root``."""
    days = feed.select(F.to_date("arrival_ts").alias("day")).distinct().collect()
    _write(archive_rows(feed), root, [r["day"] for r in days], 0)


def read(spark: SparkSession, root: str) -> DataFrame:
    """The archived records as they stand now. Folders that a later version replaced are not read."""
    rows = spark.read.schema(ARCHIVE).parquet(f"{root}/records")
    return rows.join(_folders(spark, root), ["run", "day"], "left_semi").drop("run")


def names_account(raw: Column, accounts: list[int]) -> Column:
    """Whether ``raw`` holds one of the account ids as a whole run of digits, JSON or not."""
    ids = F.array(*[F.lit(str(a)) for a in accounts]).cast("array<string>")
    return F.coalesce(F.arrays_overlap(F.regexp_extract_all(raw, F.lit("[0-9]+"), F.lit(0)), ids), F.lit(False))


def forget_accounts(spark: SparkSession, root: str, accounts: list[int]) -> list[str]:
    """Erase every record that names one of ``accounts``: own posts, reposts, mentions and cut-off records.

    Days without such records stay as they are. Returns the folders that are no
    longer part of the archive. They still hold the erased records, so delete
    them once no reader that began earlier is left. An erasure that finds
    nothing changes nothing.
    """
    now = read(spark, root)
    days = [r["day"] for r in now.where(names_account(F.col("raw"), accounts)).select("day").distinct().collect()]
    if not days:
        return []
    folders = _folders(spark, root)
    replaced = [f"{root}/records/run={r['run']}/day={r['day']}" for r in folders.where(F.col("day").isin(days)).collect()]
    version = folders.agg(F.max("version")).first()[0] + 1
    _write(now.where(F.col("day").isin(days) & ~names_account(F.col("raw"), accounts)), root, days, version)
    return replaced
