"""Streaming queries run to completion over a folder of tables.

Each query starts its job with an available-now trigger, reading the topic
table as a stream, into a fresh folder under the session's checkpoint root,
waits for it, and returns the written table read back. In production the
same jobs run with a processing-time trigger (60 s) over a live topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatterlens.functions.dates import ts_literal
from chatterlens.plans.common import AS_OF, table
from chatterlens.schemas import SENTIMENT_CLASSES
from chatterlens.session import new_work_dir
from chatterlens.sources import catalog
from chatterlens.sources.streams import read_feed_stream
from chatterlens.sources.tables import table_path
from chatterlens.streaming import digest, ingest
from chatterlens.streaming.runner import finish

POSITION = ["feed_partition", "feed_offset"]


def _feed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_feed_stream(spark, table_path(folder, name))


def read_raw_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw record, copied once and unchanged by a checkpointed stream."""
    root = new_work_dir(spark, "raw-capture")
    finish(ingest.capture_raw(_feed(spark, folder, "tweet_feed"), f"{root}/records", f"{root}/_checkpoint"))
    return spark.read.parquet(f"{root}/records")


def archive_raw(spark: SparkSession, folder: str) -> DataFrame:
    root = new_work_dir(spark, "archive")
    finish(ingest.archive_raw(_feed(spark, folder, "tweet_feed"), f"{root}/archive", f"{root}/_checkpoint"))
    return spark.read.parquet(f"{root}/archive").select(*POSITION, "day", "raw")


def _ingest(spark: SparkSession, folder: str, with_keywords: bool) -> DataFrame:
    root = new_work_dir(spark, "ingest")
    keywords = table(spark, folder, "tracked_keywords") if with_keywords else None
    finish(ingest.run_ingest(_feed(spark, folder, "tweet_feed"), keywords, f"{root}/published",
                             f"{root}/quarantine", f"{root}/_checkpoint"))
    return spark.read.parquet(f"{root}/published").select(*POSITION, "value")


def run_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Published wire JSON of valid, keyword-matching raw records."""
    return _ingest(spark, folder, with_keywords=True)


def publish_tweets(spark: SparkSession, folder: str) -> DataFrame:
    """Published wire JSON of every valid raw record (no keyword filter)."""
    return _ingest(spark, folder, with_keywords=False)


def console_tap(spark: SparkSession, folder: str) -> DataFrame:
    root = new_work_dir(spark, "tap")
    finish(ingest.console_tap(_feed(spark, folder, "tweet_feed"), f"{root}/_checkpoint",
                              sink="parquet", out=f"{root}/tapped"))
    return spark.read.parquet(f"{root}/tapped").select(*POSITION, "id", "date", "user", "content")


def read_tweet_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded reduced tweets written by the stateless digest query."""
    root = new_work_dir(spark, "tweet-stream")
    finish(digest.write_tweets_and_activity(
        _feed(spark, folder, "reduced_feed"), f"{root}/tweets", f"{root}/statistics",
        f"{root}/quarantine", f"{root}/_checkpoint"))
    log = spark.read.parquet(f"{root}/tweets")
    return log.select(*POSITION, "id", "date", "user", "content")


def write_tweets(spark: SparkSession, folder: str) -> DataFrame:
    root = new_work_dir(spark, "tweets")
    finish(digest.write_tweets_and_activity(
        _feed(spark, folder, "reduced_feed"), f"{root}/tweets", f"{root}/statistics",
        f"{root}/quarantine", f"{root}/_checkpoint"))
    return digest.read_tweets(spark, f"{root}/tweets")


def write_activity(spark: SparkSession, folder: str) -> DataFrame:
    root = new_work_dir(spark, "activity")
    finish(digest.write_tweets_and_activity(
        _feed(spark, folder, "reduced_feed"), f"{root}/tweets", f"{root}/statistics",
        f"{root}/quarantine", f"{root}/_checkpoint"))
    return digest.read_activity(spark, f"{root}/statistics")


def _hashtag_table(spark: SparkSession, folder: str) -> DataFrame:
    root = new_work_dir(spark, "hashtags")
    finish(digest.count_hashtags(_feed(spark, folder, "reduced_feed"), f"{root}/hashtags",
                                 f"{root}/_checkpoint"))
    return digest.read_counts(spark, f"{root}/hashtags", ["hashtag", "date"], ["counts"])


def write_hashtag_counts(spark: SparkSession, folder: str) -> DataFrame:
    return _hashtag_table(spark, folder)


def stream_hashtag_counts(spark: SparkSession, folder: str) -> DataFrame:
    return _hashtag_table(spark, folder)


def _sentiment_table(spark: SparkSession, folder: str) -> DataFrame:
    root = new_work_dir(spark, "sentiments")
    finish(digest.count_sentiments(_feed(spark, folder, "reduced_feed"),
                                   table(spark, folder, "sentiment_lexicon"),
                                   f"{root}/sentiments", f"{root}/_checkpoint"))
    return digest.read_counts(spark, f"{root}/sentiments", ["date"], SENTIMENT_CLASSES)


def write_sentiment_counts(spark: SparkSession, folder: str) -> DataFrame:
    return _sentiment_table(spark, folder)


def stream_sentiment_counts(spark: SparkSession, folder: str) -> DataFrame:
    return _sentiment_table(spark, folder)


def _digested(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    root = new_work_dir(spark, "digest")
    finish(digest.run_digest(_feed(spark, folder, "reduced_feed"), table(spark, folder, "sentiment_lexicon"), root, interval=None))
    return digest.read_digest(spark, root)


def run_digest(spark: SparkSession, folder: str) -> DataFrame:
    """All four digest tables written; the hashtag table is read back."""
    return _digested(spark, folder)["hashtags"]


def resilient_digest(spark: SparkSession, folder: str) -> DataFrame:
    """The four digest tables side by side, minute by minute."""
    return digest.digest_overview(_digested(spark, folder))


def maintain_digest_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The digest's tables compacted into day partitions at a new location, with
    the rows kept and expired per table and day. The digest's own files stay."""
    root = new_work_dir(spark, "digest")
    feed = _feed(spark, folder, "reduced_feed").where(F.col("arrival_ts") <= ts_literal(AS_OF))
    finish(digest.run_digest(feed, table(spark, folder, "sentiment_lexicon"), root, interval=None))
    compacted = catalog.compact(spark, root, new_work_dir(spark, "digest-compacted"), AS_OF)
    return catalog.compaction_report(spark, root, compacted, AS_OF)
