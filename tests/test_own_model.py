"""A sentence model of the user's own in place of the lexicon, in batch and as a stream."""

from __future__ import annotations

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from chatterlens.operators import sentiment
from chatterlens.plans.common import decoded_feed, table
from chatterlens.sources.streams import read_feed_stream
from chatterlens.sources.tables import table_path
from chatterlens.streaming import digest
from chatterlens.streaming.runner import finish
from tests.conftest import data_dir


def by_length():
    """A stand-in for a loaded model: the class follows from the sentence's length."""
    return lambda sentences: sentences.str.len() % 5


def test_own_model_scores_the_longest_sentence(spark):
    tweets = decoded_feed(spark, data_dir("odd"))
    scored = sentiment.with_sentiment(tweets, by_length)
    assert scored.columns == [*tweets.columns, "score"]
    sentences = sentiment.score_sentences(tweets, by_length)
    assert sentences.where(F.col("class") != F.length("sentence") % 5).isEmpty()
    longest = sentences.groupBy("feed_partition", "feed_offset").agg((F.max(F.length("sentence")) % 5).alias("want"))
    both = scored.join(longest, ["feed_partition", "feed_offset"], "left")
    assert both.where(F.col("score") != F.coalesce("want", F.lit(sentiment.NEUTRAL))).isEmpty()


def test_streamed_counts_by_an_own_model_equal_batch_counts(spark, scratch):
    folder = data_dir("odd")
    feed = read_feed_stream(spark, table_path(folder, "reduced_feed"))
    finish(digest.run_digest(feed, by_length, f"{scratch}/digest", interval=None))
    got = digest.read_digest(spark, f"{scratch}/digest")["sentiments"]
    want = sentiment.sentiment_counts(decoded_feed(spark, folder), by_length, fill=False)
    assert sorted(map(tuple, got.select(want.columns).collect())) == sorted(map(tuple, want.collect()))


def test_classes_out_of_range_are_refused(spark):
    tweets = decoded_feed(spark, data_dir("odd"))
    with pytest.raises(PythonException, match="class from 0 to 4"):
        sentiment.with_sentiment(tweets, lambda: lambda s: s.str.len() + 5).collect()


def test_lexicon_scores_without_python(spark):
    folder = data_dir("odd")
    scored = sentiment.with_sentiment(decoded_feed(spark, folder), table(spark, folder, "sentiment_lexicon"))
    assert "Python" not in scored._jdf.queryExecution().executedPlan().toString()
