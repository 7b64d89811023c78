"""Read queries over the stored tables and the report tables of the charts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatterlens.functions.dates import chart_label, instant, response_date
from chatterlens.schemas import SENTIMENT_CLASSES
from chatterlens.operators.sentiment import STACK_CLASSES, minute_spine

SAMPLE_SIZE = 100
TIMELINE_LENGTH = 10

# Every minute of the views tweets, statistics, hashtags and sentiments. Minutes
# are labelled by their end; each view is counted by minute before the joins.
MINUTE_OVERVIEW = """
WITH posted AS (
  SELECT date_trunc('MINUTE', date) + INTERVAL 1 MINUTE AS date, count(*) AS tweets FROM tweets GROUP BY 1
), active AS (
  SELECT date_trunc('MINUTE', date) + INTERVAL 1 MINUTE AS date, count(DISTINCT `user`) AS active_names
  FROM statistics GROUP BY 1
), tagged AS (
  SELECT date, sum(counts) AS tag_uses FROM hashtags GROUP BY date
)
SELECT date, coalesce(tweets, 0) AS tweets, coalesce(active_names, 0) AS active_names,
       coalesce(tag_uses, 0) AS tag_uses, hostile, negative, neutral, positive
FROM posted FULL JOIN active USING (date) FULL JOIN tagged USING (date) FULL JOIN sentiments USING (date)
"""


def newest(df: DataFrame, n: int, order: list[Column]) -> DataFrame:
    """The first ``n`` rows in ``order`` with a 1-based ``rank``.

    ``orderBy().limit()`` plans as a per-task top-n and a final merge of at
    most n rows per task; the rank is numbered over those n rows only.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def sample_tweets(tweets: DataFrame, n: int = SAMPLE_SIZE) -> DataFrame:
    """``rank, date, content`` of the ``n`` newest tweets (ties by id)."""
    order = [F.desc("date"), F.asc("id")]
    return newest(tweets.select("id", "date", "content"), n, order).select("rank", "date", "content")


def charted_counts(sentiments: DataFrame) -> DataFrame:
    """The four charted class counts as doubles; very positive is not charted."""
    return sentiments.select("date", *[F.col(c).cast("double").alias(c) for c in STACK_CLASSES])


def sentiment_timeline(series: DataFrame, n: int = TIMELINE_LENGTH) -> DataFrame:
    """The ``n`` newest rows of a sentiment series."""
    return series.orderBy(F.desc("date")).limit(n)


def pack(rows: DataFrame, sort_key: list[Column], fields: dict[str, Column],
         with_length: bool = False) -> DataFrame:
    """Pack rows into one record of aligned arrays, plus its JSON text.

    Rows are collected as structs led by ``sort_key`` and sorted in the
    final task; the record holds every row, so it is meant for bounded
    results (a sample, a day of minutes) as a response would carry them.
    """
    keyed = rows.select(F.struct(*[k.alias(f"_k{i}") for i, k in enumerate(sort_key)],
                                 *[v.alias(name) for name, v in fields.items()]).alias("_r"))
    packed = keyed.agg(F.array_sort(F.collect_list("_r")).alias("_rs"))
    cols = [F.transform("_rs", _field_of(name)).alias(name) for name in fields]
    if with_length:
        cols = [F.size("_rs").cast("int").alias("length")] + cols
    out = packed.select(*cols)
    return out.withColumn("json", F.to_json(F.struct(*[F.col(c) for c in out.columns])))


def _field_of(name: str):
    """A one-argument lambda taking field ``name`` of a struct."""
    return lambda r: r.getField(name)


def to_payload(sample: DataFrame) -> DataFrame:
    """The tweet sample as ``length, date[], content[]`` in rank order, and JSON."""
    return pack(sample, [F.col("rank")],
                {"date": response_date(F.col("date")), "content": F.col("content")}, with_length=True)


def sentiments_payload(series: DataFrame) -> DataFrame:
    """The sentiment series, newest first, as aligned arrays and JSON."""
    fields = {"date": response_date(F.col("date"))}
    fields.update({c: F.col(c).cast("double") for c in STACK_CLASSES})
    return pack(series, [-F.unix_micros("date")], fields, with_length=True)


def format_dates(tweets: DataFrame) -> DataFrame:
    """``id, date, date_text, label``: response text and ``HH:mm`` chart label."""
    return tweets.select("id", "date", response_date(F.col("date")).alias("date_text"),
                         chart_label(F.col("date")).alias("label"))


def hour_bins(as_of, hours: int = 24) -> tuple[dt.datetime, list[tuple[dt.datetime, dt.datetime]]]:
    """Bins of the day before ``as_of``: edges are ``as_of - 24 h``, every clock
    hour after it up to ``as_of``, and ``as_of``; 25 or 26 bins."""
    hi = instant(as_of)
    lo = hi - dt.timedelta(hours=hours)
    first = lo.replace(minute=0, second=0, microsecond=0) + dt.timedelta(hours=1)
    edges = [lo]
    t = first
    while t <= hi:
        edges.append(t)
        t += dt.timedelta(hours=1)
    edges.append(hi)
    return lo, list(zip(edges[:-1], edges[1:]))


def hourly_histogram(rows: DataFrame, as_of, hours: int = 24, col: str = "date") -> DataFrame:
    """Rows per clock-hour bin over ``[as_of - 24 h, as_of]``, empty bins kept.

    Each row's bin start is ``max(lo, hour of date)``; a row at ``as_of`` falls
    in the last bin (``[as_of, as_of]`` when ``as_of`` is on the hour). The
    counts are one partial aggregation over at most 26 keys; the bin list is
    a literal of at most 26 rows that the counts are joined onto.
    """
    spark = rows.sparkSession
    lo, bins = hour_bins(as_of, hours)
    hi = instant(as_of)
    ts = F.col(col)
    in_range = rows.filter((ts >= F.lit(lo)) & (ts <= F.lit(hi)))
    counts = in_range.groupBy(F.greatest(F.date_trunc("hour", ts), F.lit(lo)).alias("x0")).agg(
        F.count(F.lit(1)).alias("length"))
    spine = spark.createDataFrame(bins, "x0 timestamp, x1 timestamp")
    return (spine.join(F.broadcast(counts), "x0", "left")
            .select("x0", "x1", F.coalesce(F.col("length"), F.lit(0)).cast("bigint").alias("length")))


def minutes_filled(sentiments: DataFrame) -> DataFrame:
    """Stored minutes with every minute from the first to the last present;
    a missing minute has zero counts and ``filled`` true."""
    spine = minute_spine(sentiments)
    joined = spine.join(sentiments.withColumn("_stored", F.lit(True)), "date", "left")
    filled = F.col("_stored").isNull()
    return joined.select(
        "date",
        *[F.when(filled, F.lit(0)).otherwise(F.col(c)).cast("bigint").alias(c) for c in SENTIMENT_CLASSES],
        filled.alias("filled"))


def top_authors(posts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most active display names of each UTC day among ``posts``
    (posts descending, then name), with their share of the day's posts.

    One pass counts posts per (day, user) and per day. Counts combine
    map-side, so one prolific account costs one partial row per task. A day's
    total sorts before its users, and each task keeps at most k + 1 rows per
    day before the shuffle.
    """
    counts = (posts.select(F.to_date("date").alias("day"), "user")
              .groupingSets([["day", "user"], ["day"]], "day", "user")
              .agg(F.count(F.lit(1)).alias("posts"), F.grouping("user").alias("_total")))
    day = Window.partitionBy("day")
    place = F.row_number().over(day.orderBy(F.desc("_total"), F.desc("posts"), F.asc("user")))
    top = counts.withColumn("_place", place).filter(F.col("_place") <= k + 1)
    day_posts = F.max(F.when(F.col("_total") == 1, F.col("posts"))).over(day)
    return (top.withColumn("share", F.col("posts") / day_posts).filter(F.col("_total") == 0)
            .select("day", (F.col("_place") - 1).alias("rank"), "user", "posts", "share"))
