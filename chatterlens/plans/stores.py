"""Queries over the stored write logs: key resolution, retention, compaction
and the report tables of the charts and responses."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatterlens.functions.dates import UTC, ts_literal
from chatterlens.operators import hashtags, reports, sentiment, store
from chatterlens.operators.reduced import decode_tweets, encode_tweets as encode
from chatterlens.plans.common import AS_OF, HASHTAG_KEY, SENTIMENT_KEY, TOP_K, TWEET_KEY, table
from chatterlens.schemas import SENTIMENT_CLASSES
from chatterlens.session import new_work_dir
from chatterlens.sources import snapshots, tag_totals
from chatterlens.sources.sinks import with_day, written_table


# ---- resolved tables ------------------------------------------------------

def stored_tweets(spark: SparkSession, folder: str) -> DataFrame:
    """The tweets table, one row per (id, date); tweets never expire."""
    return store.latest_write(table(spark, folder, "tweet_store"), TWEET_KEY)


def live_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Live activity rows: latest write per (id, date), kept 24 h after writing."""
    return store.latest_live(table(spark, folder, "tweet_store"), TWEET_KEY, AS_OF)


def live_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    return store.latest_live(table(spark, folder, "hashtag_store"), HASHTAG_KEY, AS_OF)


def live_sentiments(spark: SparkSession, folder: str) -> DataFrame:
    return store.latest_live(table(spark, folder, "sentiment_store"), SENTIMENT_KEY, AS_OF)


def stored_sentiments(spark: SparkSession, folder: str) -> DataFrame:
    return store.latest_write(table(spark, folder, "sentiment_store"), SENTIMENT_KEY)


# ---- key resolution, retention, compaction --------------------------------

def upsert_latest(spark: SparkSession, folder: str) -> DataFrame:
    return store.latest_write(table(spark, folder, "hashtag_store"), HASHTAG_KEY)


def apply_retention(spark: SparkSession, folder: str) -> DataFrame:
    return store.live(table(spark, folder, "hashtag_store"), AS_OF)


def _compact(spark: SparkSession, resolved: DataFrame, job: str) -> DataFrame:
    out = new_work_dir(spark, job)
    return written_table(with_day(resolved), out).select(*resolved.columns, "day")


def compact_tweet_store(spark: SparkSession, folder: str) -> DataFrame:
    """The tweets log compacted to one row per key, written by day."""
    return _compact(spark, stored_tweets(spark, folder), "tweets-compacted")


def compact_hashtag_store(spark: SparkSession, folder: str) -> DataFrame:
    return _compact(spark, live_hashtags(spark, folder), "hashtags-compacted")


def compact_sentiment_store(spark: SparkSession, folder: str) -> DataFrame:
    return _compact(spark, live_sentiments(spark, folder), "sentiments-compacted")


def expire_partitions(spark: SparkSession, folder: str) -> DataFrame:
    return store.expirable_days(table(spark, folder, "hashtag_store"), AS_OF)


def merge_tweets_into_store(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded reduced-feed tweets upserted into the tweets log, written out."""
    writes = decode_tweets(table(spark, folder, "reduced_feed")).select(
        "id", "date", "user", "content", F.col("arrival_ts").alias("written_at"),
        F.lit(None).cast("bigint").alias("batch_id"))
    merged = store.merge_writes(table(spark, folder, "tweet_store"), writes, TWEET_KEY)
    out = new_work_dir(spark, "tweets-merged")
    return written_table(with_day(merged), out).select("id", "date", "user", "content", "written_at")


def snapshot_changes(spark: SparkSession, folder: str) -> DataFrame:
    """How the stored tables change from hour to hour, kept as snapshots that are extended once a day.

    The last step goes on until every row that expires has done so.
    """
    ttl = store.TTL_SECONDS
    counted = []
    for name, source, keys, expires in (("tweets", "tweet_store", TWEET_KEY, None), ("hashtags", "hashtag_store", HASHTAG_KEY, ttl),
                                        ("sentiments", "sentiment_store", SENTIMENT_KEY, ttl)):
        log, root = table(spark, folder, source), new_work_dir(spark, f"{name}-snapshots")
        first, last = log.agg(F.min("written_at").cast("bigint"), F.max("written_at").cast("bigint")).first()
        if first is not None:
            day, end = 86_400, last + (expires or 0) + 3_600
            for until in [*range((first // day + 1) * day, end, day), end]:
                snapshots.extend(log, keys, root, dt.datetime.fromtimestamp(until, UTC), expires)
        counts = snapshots.change_counts(snapshots.read_changes(spark, root, log))
        counted.append(counts.select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, counted)


# ---- read queries ----------------------------------------------------------

def encode_tweets(spark: SparkSession, folder: str) -> DataFrame:
    return encode(stored_tweets(spark, folder))


def sample_tweets(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sample_tweets(stored_tweets(spark, folder))


def to_payload(spark: SparkSession, folder: str) -> DataFrame:
    return reports.to_payload(sample_tweets(spark, folder))


def format_dates(spark: SparkSession, folder: str) -> DataFrame:
    return reports.format_dates(stored_tweets(spark, folder))


def hourly_volume(spark: SparkSession, folder: str) -> DataFrame:
    return reports.hourly_histogram(stored_tweets(spark, folder), AS_OF)


def activity_series(spark: SparkSession, folder: str) -> DataFrame:
    return live_activity(spark, folder).select("id", "date", "user")


def activity_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return reports.hourly_histogram(activity_series(spark, folder), AS_OF)


def sentiment_series(spark: SparkSession, folder: str) -> DataFrame:
    return reports.charted_counts(live_sentiments(spark, folder))


def sentiments_payload(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sentiments_payload(sentiment_series(spark, folder))


def sentiment_timeline(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sentiment_timeline(sentiment_series(spark, folder))


def sentiment_stack(spark: SparkSession, folder: str) -> DataFrame:
    return sentiment.sentiment_stack(stored_sentiments(spark, folder))


def stack_extent(spark: SparkSession, folder: str) -> DataFrame:
    return sentiment.stack_extent(sentiment_stack(spark, folder))


def sentiment_chart(spark: SparkSession, folder: str) -> DataFrame:
    """The ten newest live minutes stacked, with the chart's extent."""
    return sentiment.with_extent(sentiment.sentiment_stack(sentiment_timeline(spark, folder)))


def sentiment_minutes_filled(spark: SparkSession, folder: str) -> DataFrame:
    rows = stored_sentiments(spark, folder).select("date", *SENTIMENT_CLASSES)
    return reports.minutes_filled(rows)


def hashtag_streamgraph(spark: SparkSession, folder: str) -> DataFrame:
    """Each live hashtag's share of its minute's tag uses."""
    return hashtags.streamgraph(live_hashtags(spark, folder).select("hashtag", "date", "counts"))


def rising_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    """The ten tags of each clock hour that gained most over the hour before."""
    since = table(spark, folder, "hashtag_store").agg(F.min("date")).scalar()
    return hashtags.rising(upsert_latest(spark, folder), since, TOP_K)


def hashtag_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """How the stored tweets of each hashtag spread over the sentiment classes."""
    return hashtags.mood(sentiment.with_sentiment(stored_tweets(spark, folder), table(spark, folder, "sentiment_lexicon")))


def minute_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored minute across the four tables.

    The tables stay in the session as views named ``tweets``, ``statistics``,
    ``hashtags`` and ``sentiments``, one live row per key.
    """
    written = table(spark, folder, "tweet_store").where(F.col("written_at") <= ts_literal(AS_OF))
    views = {
        "tweets": store.latest_write(written, TWEET_KEY),
        "statistics": activity_series(spark, folder),
        "hashtags": live_hashtags(spark, folder),
        "sentiments": live_sentiments(spark, folder),
    }
    for name, rows in views.items():
        rows.createOrReplaceTempView(name)
    return spark.sql(reports.MINUTE_OVERVIEW)


def trending_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    return hashtags.trending(live_hashtags(spark, folder).select("hashtag", "date", "counts"), TOP_K)


# Time ranges that the trending view compares: the whole span, a day and a half of odd minutes, and the last hour.
RANGES = [("2026-05-04 00:00:00", "2026-05-05 12:00:00"), ("2026-05-04 07:17:00", "2026-05-05 03:42:00"),
          ("2026-05-05 10:30:00", "2026-05-05 11:30:00")]


def leading_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most used hashtags of several time ranges, from sums by hour."""
    log, root = table(spark, folder, "hashtag_store"), new_work_dir(spark, "hashtag-totals")
    last = log.agg(F.max("written_at").cast("bigint")).first()[0]
    tag_totals.add_totals(log, root, dt.datetime.fromtimestamp((last or 0) + 1, UTC))
    return tag_totals.leading(log, root, RANGES, TOP_K)


def cloud_terms(spark: SparkSession, folder: str) -> DataFrame:
    return hashtags.cloud_terms(table(spark, folder, "hashtag_store"), table(spark, folder, "stop_words"))


def word_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    return hashtags.word_frequencies(cloud_terms(spark, folder))


def word_weights(spark: SparkSession, folder: str) -> DataFrame:
    return hashtags.word_weights(word_frequencies(spark, folder))


def word_cloud(spark: SparkSession, folder: str) -> DataFrame:
    """Font sizes of the terms of the live hashtag rows."""
    terms = hashtags.cloud_terms(live_hashtags(spark, folder), table(spark, folder, "stop_words"))
    return hashtags.font_sizes(hashtags.word_frequencies(terms)).select("word", "n", "size", "font_px")
