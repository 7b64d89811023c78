"""Properties that tie the operators together, on the real tables and on
generated text."""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chatterlens.operators import hashtags, ingest, reduced, sentiment, store
from chatterlens.plans.common import decoded_feed, table
from chatterlens.schemas import SENTIMENT_CLASSES
from tests.conftest import data_dir

POSITION = ["feed_partition", "feed_offset"]


def test_accepted_and_rejected_partition_the_feed(spark):
    feed = table(spark, data_dir("odd"), "tweet_feed")
    checked = ingest.validate(feed)
    accepted = ingest.accepted(checked).select(*POSITION)
    rejected = ingest.rejected(checked).select(*POSITION)
    assert accepted.count() + rejected.count() == feed.count()
    assert accepted.join(rejected, POSITION).count() == 0


def test_hashtag_counts_sum_to_occurrences(spark):
    tweets = decoded_feed(spark, data_dir("sf0.01"))
    total = hashtags.hashtag_counts(tweets).agg(F.sum("counts")).first()[0]
    assert total == hashtags.extract_hashtags(tweets).count()


def test_class_columns_sum_to_volume(spark):
    folder = data_dir("sf0.01")
    tweets = decoded_feed(spark, folder)
    counts = sentiment.sentiment_counts(tweets, table(spark, folder, "sentiment_lexicon"), fill=False)
    volume = sentiment.tweet_volume(tweets)
    summed = counts.select("date", sum(F.col(c) for c in SENTIMENT_CLASSES).alias("tweets"))
    assert summed.exceptAll(volume).count() == 0 and volume.exceptAll(summed).count() == 0


def test_latest_write_is_idempotent_on_the_stores(spark):
    folder = data_dir("odd")
    for name, keys in [("tweet_store", ["id", "date"]), ("hashtag_store", ["hashtag", "date"]),
                       ("sentiment_store", ["date"])]:
        once = store.latest_write(table(spark, folder, name), keys)
        twice = store.latest_write(once, keys)
        assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
        assert once.count() == table(spark, folder, name).select(*keys).distinct().count()


EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.text(min_size=1, max_size=20), st.text(max_size=30), st.text(max_size=200),
                          st.integers(min_value=-10**12, max_value=4 * 10**12)), min_size=1, max_size=5))
def test_decode_inverts_encode(spark, rows):
    # Arbitrary generated texts, including control characters and astral code points.
    data = [(i, EPOCH + dt.timedelta(milliseconds=ms), u, c) for i, (_, u, c, ms) in enumerate(rows)]
    tweets = spark.createDataFrame([(str(i), d, u, c) for i, d, u, c in data],
                                   "id string, date timestamp, user string, content string")
    wire = reduced.encode_tweets(tweets).select(
        F.lit(0).cast("long").alias("feed_partition"), F.col("id").cast("long").alias("feed_offset"),
        F.lit(EPOCH).alias("arrival_ts"), "value")
    for r in wire.collect():
        assert set(json.loads(r.value)) == {"id", "date", "user", "content"}
    back = {r.id: (r.date, r.user, r.content) for r in reduced.decode_tweets(wire).collect()}
    assert len(back) == len(data)
    for i, d, u, c in data:
        got = back[str(i)]
        assert (got[0].replace(tzinfo=dt.timezone.utc), got[1], got[2]) == (d, u, c)


def test_large_lexicon_gives_the_same_classes(spark):
    """Thousands of made-up words of weight 3 beside the lexicon change no class."""
    folder = data_dir("sf0.01")
    tweets, lex = decoded_feed(spark, folder), table(spark, folder, "sentiment_lexicon")
    more = spark.range(5_000).selectExpr("concat('zz', translate(id, '0123456789', 'abcdefghij')) word", "3 weight")
    a = sentiment.tweet_sentiment(tweets, lex)
    b = sentiment.tweet_sentiment(tweets, lex.unionByName(more))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
