"""Queries over the reduced-tweet feed: decoding, hashtags, windows, sentiment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatterlens.operators import hashtags, model, reduced, sentiment
from chatterlens.plans.common import decoded_feed, table
from chatterlens.session import new_work_dir
from chatterlens.sources.sinks import write_table

POSITION = ["feed_partition", "feed_offset"]
TWEET = ["id", "date", "user", "content"]


def decode_tweets(spark: SparkSession, folder: str) -> DataFrame:
    """Valid tweets; invalid records are written to a quarantine table."""
    decoded = reduced.decode(table(spark, folder, "reduced_feed"))
    quarantine = new_work_dir(spark, "reduced-quarantine")
    write_table(reduced.rejected(decoded).withColumn("day", F.to_date("arrival_ts")), quarantine)
    return reduced.valid(decoded).select(*POSITION, *TWEET)


def user_activity(spark: SparkSession, folder: str) -> DataFrame:
    return decoded_feed(spark, folder).select(*POSITION, "id", "date", "user")


def extract_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    return hashtags.extract_hashtags(decoded_feed(spark, folder))


def hashtag_counts(spark: SparkSession, folder: str) -> DataFrame:
    return hashtags.hashtag_counts(decoded_feed(spark, folder), "date")


def hashtag_counts_by_arrival(spark: SparkSession, folder: str) -> DataFrame:
    return hashtags.hashtag_counts(decoded_feed(spark, folder), "arrival_ts")


def batch_volume(spark: SparkSession, folder: str) -> DataFrame:
    return sentiment.tweet_volume(decoded_feed(spark, folder), "date")


def batch_volume_by_arrival(spark: SparkSession, folder: str) -> DataFrame:
    return sentiment.tweet_volume(decoded_feed(spark, folder), "arrival_ts")


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return sentiment.late_arrivals(decoded_feed(spark, folder))


def assign_windows(spark: SparkSession, folder: str) -> DataFrame:
    return sentiment.assign_windows(decoded_feed(spark, folder))


def split_sentences(spark: SparkSession, folder: str) -> DataFrame:
    return sentiment.split_sentences(decoded_feed(spark, folder))


def score_sentences(spark: SparkSession, folder: str) -> DataFrame:
    return sentiment.score_sentences(decoded_feed(spark, folder), table(spark, folder, "sentiment_lexicon"))


def tweet_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    return sentiment.tweet_sentiment(decoded_feed(spark, folder), table(spark, folder, "sentiment_lexicon"))


def sentiment_counts(spark: SparkSession, folder: str) -> DataFrame:
    return sentiment.sentiment_counts(decoded_feed(spark, folder), table(spark, folder, "sentiment_lexicon"))


def sentiment_counts_by_arrival(spark: SparkSession, folder: str) -> DataFrame:
    return sentiment.sentiment_counts(decoded_feed(spark, folder), table(spark, folder, "sentiment_lexicon"),
                                      time_col="arrival_ts")


def model_tweet_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Tweets scored by a sentence model trained on the feed's own sentences.

    The model learns from the lexicon classes of every sentence and scores
    every tweet; ``lexicon_score`` is the rule's class for comparison.
    (Held-out agreement is measured in the tests, on a split by record.)
    """
    tweets = decoded_feed(spark, folder)
    lexicon = table(spark, folder, "sentiment_lexicon")
    fitted = model.train(model.lexicon_labelled_sentences(tweets, lexicon))
    by_rule = sentiment.with_sentiment(tweets, lexicon).withColumnRenamed("score", "lexicon_score")
    return model.model_tweet_sentiment(by_rule, fitted).select(*POSITION, "id", "date", "score", "lexicon_score")
