"""Rules of the hourly, keyword and repair reports on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from chatterlens.operators import hashtags, sentiment
from chatterlens.schemas import SENTIMENT_CLASSES


def at(hour: int, minute: int = 0) -> dt.datetime:
    return dt.datetime(2026, 5, 4, hour, minute)


def test_rising_counts_a_full_hour_with_the_hour_that_it_ends(spark):
    rows = [("#a", at(9, 30), 5), ("#a", at(10), 1), ("#a", at(10, 1), 9), ("#b", at(11), 3), ("#c", at(11), 3),
            ("#a", at(13), 2)]
    counts = spark.createDataFrame(rows, "hashtag string, date timestamp, counts long")
    got = hashtags.rising(counts, counts.agg(F.min("date")).scalar(), k=2).orderBy("hour", "rank")
    assert [tuple(r) for r in got.collect()] == [
        (at(10), 1, "#a", 9, 6, 3), (at(10), 2, "#b", 3, 0, 3), (at(12), 1, "#a", 2, 0, 2)]
    none = counts.limit(0)
    assert hashtags.rising(none, none.agg(F.min("date")).scalar()).isEmpty()


def test_keyword_tags_compare_with_all_tweets(spark):
    rows = [(["sale"], ["#a", "#b"]), (["sale"], []), ([], ["#a"]), ([], []), (["sale", "deal"], ["#a"])]
    found = spark.createDataFrame(rows, "keywords array<string>, tags array<string>")
    got = {(r.keyword, r.hashtag): (r.tweets, round(r.share, 6), round(r.lift, 6))
           for r in hashtags.keyword_tags(found).collect()}
    assert got == {("sale", "#a"): (2, 0.666667, 1.111111), ("sale", "#b"): (1, 0.333333, 1.666667),
                   ("deal", "#a"): (1, 1.0, 1.666667)}
    assert hashtags.keyword_tags(found.limit(0)).isEmpty()


def test_repairing_a_repaired_table_changes_nothing(spark):
    columns = "date timestamp, " + ", ".join(f"{c} long" for c in SENTIMENT_CLASSES)
    stored = spark.createDataFrame([(at(9), 1, 0, 0, 0, None), (at(9, 3), 0, 0, 4, 0, 0)], columns)
    tweets = spark.createDataFrame([(at(9), "so good"), (at(9, 1), "bad"), (at(9, 2), "good")],
                                   "date timestamp, content string")
    lexicon = spark.createDataFrame([("good", 1), ("bad", -1)], "word string, weight int")
    repaired = sentiment.backfill(stored, tweets, lexicon)
    want = [(at(9), 1, 0, 0, 0, None, False), (at(9, 1), 0, 0, 0, 1, 0, True), (at(9, 2), 0, 1, 0, 0, 0, True),
            (at(9, 3), 0, 0, 4, 0, 0, False)]
    assert [tuple(r) for r in repaired.orderBy("date").collect()] == want
    again = sentiment.backfill(repaired, tweets, lexicon)
    assert [tuple(r) for r in again.orderBy("date").collect()] == want
