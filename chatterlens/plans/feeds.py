"""Queries over the raw tweet feed: validation, users, keywords, audit, ends to ends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatterlens.functions import jsonfields as J
from chatterlens.functions.dates import parse_created_at as parse_created_at_col
from chatterlens.functions.rows import keep
from chatterlens.functions.text import hashtags as tags_of
from chatterlens.functions.text import trim_outer_space
from chatterlens.operators import hashtags, ingest, phrases, reports, sentiment
from chatterlens.operators.store import latest_write
from chatterlens.plans.common import SENTIMENT_KEY, TOP_K, table
from chatterlens.schemas import SENTIMENT_CLASSES
from chatterlens.session import new_work_dir
from chatterlens.sources import account_activity
from chatterlens.sources.sinks import with_day, written_table
from chatterlens.sources.streams import read_feed_stream
from chatterlens.sources.tables import table_path
from chatterlens.streaming.runner import finish

POSITION = ["feed_partition", "feed_offset"]


def parse_created_at(spark: SparkSession, folder: str) -> DataFrame:
    """Creation-time text of each object record with a string created_at, parsed."""
    feed = table(spark, folder, "tweet_feed")
    v = F.col("_v")
    parsed = feed.withColumn("_v", J.parse(F.col("value")))
    fields = parsed.select(*POSITION, J.is_object_record(F.col("value"), v).alias("is_object"),
                           J.string_or_null(J.field(v, "$.created_at")).alias("created_at"))
    texts = keep(fields, F.col("is_object") & F.col("created_at").isNotNull(),
                 [F.col(c) for c in (*POSITION, "created_at")])
    return texts.select(*POSITION, "created_at", parse_created_at_col(F.col("created_at")).alias("date"))


def parse_users(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.parse_users(table(spark, folder, "tweet_feed"))


def parse_tweets(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.parse_tweets(table(spark, folder, "tweet_feed")).drop("arrival_ts")


def classify_malformed(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected records written to a quarantine table (by arrival day), read back."""
    rejects = ingest.classify_malformed(table(spark, folder, "tweet_feed"))
    out = new_work_dir(spark, "quarantine")
    return written_table(rejects.withColumn("day", F.to_date("arrival_ts")), out).select(*POSITION, "reason", "raw")


def keyword_filter(spark: SparkSession, folder: str) -> DataFrame:
    matched = ingest.keyword_filter(table(spark, folder, "tweet_feed"),
                                    table(spark, folder, "tracked_keywords"))
    return matched.select(*POSITION)


def ingest_audit(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.ingest_audit(table(spark, folder, "tweet_feed"), table(spark, folder, "tracked_keywords"))


def published(spark: SparkSession, folder: str) -> DataFrame:
    """Records as the ingest job publishes them: valid and keyword-matching."""
    return ingest.publishable(table(spark, folder, "tweet_feed"), table(spark, folder, "tracked_keywords"))


def trending_from_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten hashtags per event-time minute of the published records."""
    return hashtags.trending(hashtags.hashtag_counts(published(spark, folder)), TOP_K)


def sentiment_from_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Zero-filled per-minute sentiment class counts of the published records."""
    return sentiment.sentiment_counts(published(spark, folder), table(spark, folder, "sentiment_lexicon"))


def backfill_sentiments(spark: SparkSession, folder: str) -> DataFrame:
    """The stored sentiment table with the minutes that the digest missed counted
    again from the raw records, written to a new location.

    A second run over the written table finds no missed minute.
    """
    stored = latest_write(table(spark, folder, "sentiment_store"), SENTIMENT_KEY)
    repaired = sentiment.backfill(stored, published(spark, folder), table(spark, folder, "sentiment_lexicon"))
    out = new_work_dir(spark, "sentiments-repaired")
    return written_table(with_day(repaired), out).select("date", *SENTIMENT_CLASSES, "recounted")


def account_directory(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.account_directory(table(spark, folder, "tweet_feed"))


def keyword_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    """Hashtags beside each tracked keyword; of a tweet delivered twice the last record counts."""
    found = ingest.with_keywords(ingest.parse_tweets(table(spark, folder, "tweet_feed")), F.col("content"),
                                 table(spark, folder, "tracked_keywords"))
    arrival = ["arrival_ts", *POSITION]
    tweets = found.select("id", *arrival, F.col("_found").alias("keywords"),
                          F.array_distinct(tags_of(F.col("content"))).alias("tags"))
    return hashtags.keyword_tags(latest_write(tweets, ["id"], arrival))


def keyword_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Every hashtag in use as a further keyword: the tweets that contain it, and those of them that no tracked keyword finds.

    Tweets of one text, whatever its case, are looked through once.
    """
    tweets = latest_write(ingest.parse_tweets(table(spark, folder, "tweet_feed")).select(
        "id", "arrival_ts", *POSITION, F.lower("content").alias("text")), ["id"], ["arrival_ts", *POSITION])
    texts = ingest.keyword_match(tweets.groupBy("text").agg(F.count(F.lit(1)).alias("tweets")), table(spark, folder, "tracked_keywords"))
    texts = texts.select(F.monotonically_increasing_id().alias("text_id"), "text", "tweets",
                         F.when(F.col("matched"), F.lit(0)).otherwise(F.col("tweets")).alias("added"))
    texts = written_table(texts, new_work_dir(spark, "tweet-texts"), partition_by=None)
    tags = texts.select(F.explode(tags_of(F.col("text"))).alias("tag"))
    candidates = tags.select(trim_outer_space(F.ltrim("tag", F.lit("#"))).alias("phrase")).where("phrase <> ''").distinct()
    candidates = written_table(candidates, new_work_dir(spark, "keyword-candidates"), partition_by=None)
    return phrases.count_containing(texts, candidates, ["tweets", "added"]).withColumnRenamed("phrase", "keyword")


def active_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct accounts of every clock hour and of the day up to it, and new ones, from bitmaps by hour."""
    root = new_work_dir(spark, "account-activity")
    finish(account_activity.index_accounts(read_feed_stream(spark, table_path(folder, "tweet_feed")), root, interval=None))
    return account_activity.hourly_accounts(spark, root)


def keyword_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted raw posts per tracked keyword per clock hour of creation; a
    post with several keywords counts for each."""
    accepted = ingest.accepted(ingest.validate(table(spark, folder, "tweet_feed")))
    hits = ingest.keyword_hits(accepted.withColumn("text", F.col("content")),
                               table(spark, folder, "tracked_keywords"))
    return (hits.groupBy("keyword", F.date_trunc("hour", "date").alias("hour"))
            .agg(F.count(F.lit(1)).alias("posts")))


def top_authors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most active display names per day among published posts."""
    return reports.top_authors(published(spark, folder), TOP_K)
