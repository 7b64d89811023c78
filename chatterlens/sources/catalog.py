"""Catalog tables over the result folders the digest writes.

``create_tables`` registers the tweets, statistics (who posted when), hashtag and
sentiment tables (and the quarantine) if they are absent, as Parquet tables over the
folders of a digest root, partitioned the way the stream writers lay them
out (``batch_id=N/run=R/day=D``). SQL users can then query them by name; call
``refresh`` after new batches to pick up their partitions. Creating a table
never touches existing data.

These tables are write logs. ``create_views`` adds a view ``current_<table>``
over each with one live row per key, and ``compact`` writes the same rows to
a new location as day partitions in place of a folder per batch.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chatterlens.functions.dates import instant, ts_literal
from chatterlens.operators.store import TTL_SECONDS
from chatterlens.schemas import SENTIMENT_CLASSES
from chatterlens.session import configure
from chatterlens.sources.commits import PARTITIONS, read_committed
from chatterlens.sources.sinks import with_day, written_table

_POSITION = "arrival_ts TIMESTAMP, feed_partition BIGINT, feed_offset BIGINT"

# Data columns of each table as the writers store them (partition columns
# batch_id, run and day come last).
RESULT_TABLES = {
    "tweets": f"id STRING, date TIMESTAMP, `user` STRING, content STRING, {_POSITION}, written_at TIMESTAMP",
    "statistics": f"id STRING, date TIMESTAMP, `user` STRING, {_POSITION}, written_at TIMESTAMP",
    "hashtags": "hashtag STRING, date TIMESTAMP, counts BIGINT, written_at TIMESTAMP",
    "sentiments": "date TIMESTAMP, " + ", ".join(f"{c} BIGINT" for c in SENTIMENT_CLASSES)
                  + ", written_at TIMESTAMP",
    "quarantine": f"feed_partition BIGINT, feed_offset BIGINT, arrival_ts TIMESTAMP, reason STRING, "
                  f"raw STRING, written_at TIMESTAMP",
}
# What a row of each keyed table stands for.
KEYS = {"tweets": ["id", "date"], "statistics": ["id", "date"], "hashtags": ["hashtag", "date"], "sentiments": ["date"]}

_WRITTEN = "FROM {log} WHERE written_at <= timestamp({now})"
_LIVE = f"written_at > timestamp({{now}}) - INTERVAL {TTL_SECONDS} SECONDS"
_ARRIVAL = "struct(arrival_ts, feed_partition, feed_offset)"

# One row per key of each table at the time {now}: the latest arrival of a
# tweet, and the sum of what all batches added to a count. All but tweets expire.
CURRENT_ROWS = {
    "tweets": f"""
        SELECT id, date, w.* FROM (
            SELECT id, date, max_by(struct(`user`, content, written_at), {_ARRIVAL}) AS w
            {_WRITTEN} GROUP BY id, date)""",
    "statistics": f"""
        SELECT id, date, w.* FROM (
            SELECT id, date, max_by(struct(`user`, written_at), {_ARRIVAL}) AS w
            {_WRITTEN} GROUP BY id, date)
        WHERE w.{_LIVE}""",
    "hashtags": f"""
        SELECT * FROM (
            SELECT hashtag, date, sum(counts) AS counts, max(written_at) AS written_at
            {_WRITTEN} GROUP BY hashtag, date)
        WHERE {_LIVE}""",
    "sentiments": f"""
        SELECT * FROM (
            SELECT date, {", ".join(f"sum({c}) AS {c}" for c in SENTIMENT_CLASSES)}, max(written_at) AS written_at
            {_WRITTEN} GROUP BY date)
        WHERE {_LIVE}""",
}


def _qualified(name: str, database: str | None) -> str:
    return f"{database}.{name}" if database else name


def create_tables(spark: SparkSession, root: str, database: str | None = None) -> list[str]:
    """Create each result table over ``root/<name>`` unless it exists; returns
    the qualified names."""
    names = []
    for name, columns in RESULT_TABLES.items():
        qualified = _qualified(name, database)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {qualified} ({columns}, {PARTITIONS}) "
                  f"USING parquet PARTITIONED BY (batch_id, run, day) LOCATION '{root}/{name}'")
        names.append(qualified)
    return names


def create_views(spark: SparkSession, database: str | None = None, as_of=None) -> list[str]:
    """Define ``current_<table>`` over the tables of ``create_tables``: one row
    per key, without those that have expired at ``as_of``, or when the view is
    read if no time is given."""
    names = []
    now = "current_timestamp()" if as_of is None else f"'{instant(as_of).isoformat(' ')}'"
    for name, rows in CURRENT_ROWS.items():
        view = _qualified(f"current_{name}", database)
        select = rows.format(log=_qualified(name, database), now=now)
        spark.sql(f"CREATE OR REPLACE VIEW {view} AS {select}")
        names.append(view)
    return names


def compact(spark: SparkSession, root: str, target: str, as_of) -> dict[str, DataFrame]:
    """Write the rows current at ``as_of`` to ``target/<table>`` by day.

    ``root`` is the folder of a digest and stays as it is; ``target`` must be
    new. A large day is spread over several files, a small one gets one.
    """
    configure(spark)
    now = instant(as_of).isoformat(" ")
    out = {}
    for name, rows in CURRENT_ROWS.items():
        log = read_committed(spark, root, name, table_schema(name))
        current = with_day(spark.sql(rows, log=log, now=now))
        balanced = spark.sql("SELECT /*+ REBALANCE(day) */ * FROM {current}", current=current)
        out[name] = written_table(balanced, f"{target}/{name}")
    return out


def compaction_report(spark: SparkSession, root: str, compacted: dict[str, DataFrame], as_of) -> DataFrame:
    """Per table and day, how many keys ``compact`` kept and how many had expired.

    The rows kept are counted in the tables it wrote, all keys in the digest's own.
    """
    counted = []
    for name, rows in compacted.items():
        log = read_committed(spark, root, name, table_schema(name))
        keys = log.where(F.col("written_at") <= ts_literal(as_of)).select("day", *KEYS[name]).distinct()
        for found, kept in ((keys, 0), (rows, 1)):
            counted.append(found.select(F.lit(name).alias("table_name"), "day", F.lit(kept).alias("kept")))
    kept, all_keys = F.sum("kept"), F.count_if(F.col("kept") == 0)
    return reduce(DataFrame.unionByName, counted).groupBy("table_name", "day").agg(
        kept.alias("kept"), (all_keys - kept).alias("expired"))


def refresh(spark: SparkSession, table: str) -> None:
    """Register the partitions that were committed since the last refresh."""
    location = spark.sql(f"DESCRIBE FORMATTED {table}").where("col_name = 'Location'").first()["data_type"]
    root, name = location.rsplit("/", 1)
    parts = read_committed(spark, root, name, table_schema(name)).select("batch_id", "run", "day").distinct().collect()
    known = {r[0] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()}
    new = [p for p in parts if f"batch_id={p.batch_id}/run={p.run}/day={p.day}" not in known]
    if new:
        added = " ".join(f"PARTITION (batch_id={p.batch_id}, run='{p.run}', day=DATE'{p.day}')" for p in new)
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {added}")


def table_schema(name: str) -> T.StructType:
    """The declared data and partition columns of a result table."""
    return T._parse_datatype_string(f"{RESULT_TABLES[name]}, {PARTITIONS}")
