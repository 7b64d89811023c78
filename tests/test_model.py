"""The trained sentence model: held-out agreement with its training labels."""

from __future__ import annotations

from chatterlens.operators import model
from chatterlens.plans.common import decoded_feed, table
from tests.conftest import data_dir


def test_model_learns_the_labels_on_held_out_tweets(spark):
    folder = data_dir("sf0.01")
    tweets = decoded_feed(spark, folder)
    labelled = model.lexicon_labelled_sentences(tweets, table(spark, folder, "sentiment_lexicon")).cache()
    train_set, held_out = model.split_by_record(labelled)
    fitted = model.train(train_set)
    majority = (held_out.groupBy("label").count().orderBy("count", ascending=False).first()["count"]
                / held_out.count())
    acc = model.accuracy(fitted, held_out)
    assert acc > 0.9 and acc > majority + 0.2
    scored = model.model_tweet_sentiment(tweets, fitted)
    assert scored.count() == tweets.count()
    assert {r.score for r in scored.select("score").distinct().collect()} <= {0, 1, 2, 3, 4}
