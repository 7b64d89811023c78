"""Catalog tables and views over the digest folders, and their compaction."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from chatterlens.plans.common import table
from chatterlens.schemas import SENTIMENT_CLASSES
from chatterlens.sources import catalog
from chatterlens.sources.commits import write_together
from chatterlens.sources.sinks import with_day
from chatterlens.sources.streams import read_feed_stream
from chatterlens.sources.tables import table_path
from chatterlens.streaming import digest
from chatterlens.streaming.runner import finish
from tests.conftest import data_dir


def test_tables_created_once_and_read_the_digest(spark, scratch):
    root = os.path.join(scratch, "digest")
    db = "digest_catalog_test"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    names = catalog.create_tables(spark, root, db)
    assert catalog.create_tables(spark, root, db) == names
    folder = data_dir("sf0.001")
    feed = read_feed_stream(spark, table_path(folder, "reduced_feed"))
    finish(digest.run_digest(feed, table(spark, folder, "sentiment_lexicon"), root, interval=None))
    for name in names:
        catalog.refresh(spark, name)
    stored = spark.table(f"{db}.hashtags")
    assert [f.name for f in stored.schema.fields] == [f.name for f in catalog.table_schema("hashtags").fields]
    kept = digest.read_digest(spark, root)
    by_path = kept["hashtags"]
    assert stored.count() == by_path.count() > 0
    assert spark.table(f"{db}.tweets").count() >= kept["tweets"].count()
    assert len(catalog.create_views(spark, db)) == len(catalog.create_views(spark, db, "2026-05-06 00:00:00")) == 4
    # Rows live on May 6 were renewed by a record that arrived on May 5 or later.
    renewed = stored.groupBy("hashtag", "date").agg(F.max("written_at").alias("w")).where("w > '2026-05-05 00:00:00'")
    alive = by_path.join(renewed, ["hashtag", "date"], "left_semi")
    assert 0 < alive.count() < by_path.count()
    assert_same(spark.table(f"{db}.current_hashtags").select(by_path.columns), alive)
    assert_same(spark.table(f"{db}.current_tweets").drop("written_at"), kept["tweets"])


def assert_same(left, right):
    assert left.exceptAll(right).isEmpty() and right.exceptAll(left).isEmpty()


def test_compaction_leaves_one_live_row_per_key(spark, scratch):
    """Two batches add to the same minute and rewrite the same post (made up for the test)."""
    root, minute = os.path.join(scratch, "digest"), dt.datetime(2026, 5, 4, 12, 0)
    position = "arrival_ts timestamp, feed_partition long, feed_offset long"
    classes = ", ".join(f"{c} long" for c in SENTIMENT_CLASSES)
    for batch, (uses, content) in enumerate([(2, "first"), (3, "second")]):
        tweet = spark.createDataFrame([("1", minute, "ann", content, minute, 0, batch)],
                                      f"id string, date timestamp, user string, content string, {position}")
        counts = {
            "tweets": tweet,
            "statistics": tweet.drop("content"),
            "hashtags": spark.createDataFrame([("#a", minute, uses)], "hashtag string, date timestamp, counts long"),
            "sentiments": spark.createDataFrame([(minute, 0, 0, uses, 0, 1)], f"date timestamp, {classes}"),
        }
        write_together(spark, {name: with_day(rows.withColumn("written_at", F.current_timestamp())) for name, rows in counts.items()}, root, batch)
    now = dt.datetime.now(dt.timezone.utc)
    today = catalog.compact(spark, root, f"{scratch}/today", now)
    assert [r.content for r in today["tweets"].collect()] == ["second"]
    assert [r.counts for r in today["hashtags"].collect()] == [5]
    assert [(r.neutral, r.very_positive) for r in today["sentiments"].collect()] == [(5, 2)]
    assert today["statistics"].count() == 1
    assert os.path.isdir(f"{scratch}/today/hashtags/day=2026-05-04")
    later = catalog.compact(spark, root, f"{scratch}/later", now + dt.timedelta(hours=25))
    assert {name: rows.count() for name, rows in later.items()} == {
        "tweets": 1, "statistics": 0, "hashtags": 0, "sentiments": 0}
