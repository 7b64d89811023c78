"""Queries over the raw archive: typed fields, search and entity hashtags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatterlens.operators import archive, fields
from chatterlens.plans.common import SEARCH_LANG, SEARCH_TERM, TOP_K, table
from chatterlens.session import new_work_dir
from chatterlens.sources import erasure, place_index, text_index
from chatterlens.sources.sinks import written_table
from chatterlens.sources.streams import read_feed_stream
from chatterlens.sources.tables import table_path
from chatterlens.streaming.runner import finish


# Places to look around: name, longitude, latitude and distance in km.
PLACES = [("city", 13.0, 52.0, 500.0), ("pole", 25.0, 89.0, 3_500.0)]
# Accounts that asked to be erased from the archive.
FORGOTTEN = [911000777]


def archive_fields(spark: SparkSession, folder: str) -> DataFrame:
    return archive.archive_fields(table(spark, folder, "tweet_feed"))


def archive_search(spark: SparkSession, folder: str) -> DataFrame:
    return archive.search_archive(table(spark, folder, "tweet_feed"), SEARCH_TERM, SEARCH_LANG)


def entity_hashtag_counts(spark: SparkSession, folder: str) -> DataFrame:
    return archive.entity_hashtag_counts(table(spark, folder, "tweet_feed"))


def relevant_tweets(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most relevant archived tweets of every tracked keyword, from a full-text index."""
    root = new_work_dir(spark, "text-index")
    finish(text_index.index_archive(read_feed_stream(spark, table_path(folder, "tweet_feed")), root, interval=None))
    return text_index.most_relevant(spark, root, table(spark, folder, "tracked_keywords"), TOP_K)


def nearby_tweets(spark: SparkSession, folder: str) -> DataFrame:
    """Archived tweets around a city and around the north pole, from an index of places."""
    root = new_work_dir(spark, "place-index")
    finish(place_index.index_places(read_feed_stream(spark, table_path(folder, "tweet_feed")), root, interval=None))
    return place_index.near(spark, root, PLACES)


def archive_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Every field of the archived records with its types and the records that have it, however rare or deep."""
    records, levels = archive.objects(table(spark, folder, "tweet_feed")), fields.LEVELS
    while True:
        found = written_table(fields.count_fields(records, levels), new_work_dir(spark, "archive-fields"), partition_by=None)
        if found.where(F.col("type") == fields.NESTED).isEmpty():
            return found
        levels *= 2


def forget_account(spark: SparkSession, folder: str) -> DataFrame:
    """Records kept and erased per archive day after an account was erased from the archive."""
    root = new_work_dir(spark, "erasable-archive")
    erasure.store(table(spark, folder, "tweet_feed"), root)
    before = written_table(erasure.read(spark, root).groupBy("day").agg(F.count(F.lit(1)).alias("records")),
                           new_work_dir(spark, "archive-days"), partition_by=None)
    erasure.forget_accounts(spark, root, FORGOTTEN)
    after = erasure.read(spark, root).groupBy("day").agg(F.count(F.lit(1)).alias("left"))
    kept = F.coalesce("left", F.lit(0))
    return before.join(after, "day", "left").select("day", kept.alias("kept"), (F.col("records") - kept).alias("erased"))
