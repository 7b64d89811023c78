"""Keyed-store semantics over append-only write logs.

Result tables are written as logs: every micro-batch appends its rows with a
write time and batch id, and replays or rewrites add more rows for a key.
Readers resolve a log the way a keyed store would:

* ``latest_write``: one row per key, the write with the greatest
  ``written_at``, then ``batch_id`` (NULL lowest), then the other columns in
  table order (text by code point);
* ``live``: rows expire ``ttl`` seconds after they were written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterlens.functions.dates import instant, ts_literal

TTL_SECONDS = 86_400
VERSION = ["written_at", "batch_id"]


def latest_write(log: DataFrame, keys: list[str], version: list[str] | None = None) -> DataFrame:
    """One row per key: the greatest write by ``version``, then the remaining
    columns in table order.

    A single aggregation of ``max(struct(version..., rest...))`` per key:
    one shuffle on the key, with partial maxima combined map-side, so exact
    duplicates and rewrites collapse before the exchange.
    """
    version = [c for c in (VERSION if version is None else version) if c in log.columns]
    rest = [c for c in log.columns if c not in keys and c not in version]
    best = log.groupBy(*keys).agg(F.max(F.struct(*version, *rest)).alias("_w"))
    return best.select(*[F.col(c) if c in keys else F.col(f"_w.{c}").alias(c) for c in log.columns])


def live(log: DataFrame, as_of, ttl_seconds: int = TTL_SECONDS, col: str = "written_at") -> DataFrame:
    """Rows with ``as_of - ttl < written_at <= as_of``.

    Writes after ``as_of`` are not there yet; a row aged exactly ``ttl`` has
    expired. Both bounds are literals, so they reach the Parquet scan.
    """
    hi = instant(as_of)
    lo = hi.timestamp() - ttl_seconds
    return log.filter((F.col(col) > F.lit(_from_epoch(lo))) & (F.col(col) <= ts_literal(hi)))


def _from_epoch(seconds: float) -> dt.datetime:
    return dt.datetime.fromtimestamp(seconds, tz=dt.timezone.utc)


def latest_live(log: DataFrame, keys: list[str], as_of, ttl_seconds: int = TTL_SECONDS) -> DataFrame:
    """The latest write per key among writes up to ``as_of``, kept when live.

    Filtering live rows before resolving keys gives the same rows: if a key's
    latest write up to ``as_of`` has expired, so have all its earlier writes.
    Filtering first lets the time bounds prune the scan.
    """
    return latest_write(live(log, as_of, ttl_seconds), keys)


def merge_writes(store: DataFrame, writes: DataFrame, keys: list[str]) -> DataFrame:
    """Upsert: the union of a store log and new writes, latest write per key.

    Merging the same writes again gives the same table, since the union only
    adds writes that tie with ones already there.
    """
    return latest_write(store.unionByName(writes, allowMissingColumns=True), keys)


def expirable_days(log: DataFrame, as_of, ttl_seconds: int = TTL_SECONDS,
                   ts_col: str = "date") -> DataFrame:
    """Day partitions (UTC day of ``ts_col``) whose every row has expired.

    Partitions go by the row's date but expiry by ``written_at``, so a day
    is droppable only when its newest write is older than the TTL.
    """
    cutoff = _from_epoch(instant(as_of).timestamp() - ttl_seconds)
    days = log.groupBy(F.to_date(F.col(ts_col)).alias("day")).agg(
        F.count(F.lit(1)).alias("rows"), F.max("written_at").alias("newest_written_at"))
    return days.withColumn("droppable", F.col("newest_written_at") <= F.lit(cutoff))
