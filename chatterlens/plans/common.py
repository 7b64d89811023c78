"""Table loaders and report parameters shared by the named queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatterlens.operators import reduced
from chatterlens.sources.tables import read_table

# The reporting instant of the stored tables, and the top-k and search
# parameters of the reports.
AS_OF = "2026-05-05 11:30:00"
TOP_K = 10
SEARCH_TERM = "deal"
SEARCH_LANG = "en"

TWEET_KEY = ["id", "date"]
HASHTAG_KEY = ["hashtag", "date"]
SENTIMENT_KEY = ["date"]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def decoded_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Valid reduced tweets of the reduced feed, keyed by feed position."""
    return reduced.decode_tweets(table(spark, folder, "reduced_feed"))
