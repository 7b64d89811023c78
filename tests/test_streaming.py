"""Streams equal batch: restart from the checkpoint, replay a batch, late rows."""

from __future__ import annotations

import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F

from chatterlens.operators import hashtags, ingest, reduced, sentiment
from chatterlens.schemas import SENTIMENT_CLASSES
from chatterlens.sources.streams import read_feed_stream
from chatterlens.sources.tables import read_table
from chatterlens.streaming import digest
from chatterlens.streaming import ingest as ingest_job
from chatterlens.streaming.runner import finish
from tests.conftest import data_dir
from tests.oracle import rows

PARTS = 6


def landing(spark, scratch, name):
    """The topic table written as PARTS files in arrival order, staged by part."""
    src = read_table(spark, data_dir("sf0.01"), name)
    staged = os.path.join(scratch, f"{name}-parts")
    src.repartitionByRange(PARTS, "arrival_ts").write.parquet(staged)
    files = sorted(glob.glob(os.path.join(staged, "part-*.parquet")))
    topic = os.path.join(scratch, f"{name}-topic")
    os.makedirs(topic)
    return src, files, topic


def deliver(files, topic, upto):
    for f in files[:upto]:
        target = os.path.join(topic, os.path.basename(f))
        if not os.path.exists(target):
            shutil.copy(f, target)


def drop_last_commit(checkpoint):
    """Forget that the last micro-batch was committed, so a restart replays it."""
    commits = sorted(glob.glob(os.path.join(checkpoint, "commits", "[0-9]*")), key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def stream(spark, topic):
    return read_feed_stream(spark, topic, max_per_trigger=1)


def test_hashtag_counts_survive_restart_and_replay(spark, scratch):
    src, files, topic = landing(spark, scratch, "reduced_feed")
    table, ck = os.path.join(scratch, "hashtags"), os.path.join(scratch, "ck")
    deliver(files, topic, 3)
    finish(digest.count_hashtags(stream(spark, topic), table, ck))
    deliver(files, topic, PARTS)
    finish(digest.count_hashtags(stream(spark, topic), table, ck))
    first = rows([tuple(r) for r in digest.read_counts(spark, table, ["hashtag", "date"], ["counts"]).collect()],
                 ["hashtag", "date", "counts"])
    drop_last_commit(ck)
    finish(digest.count_hashtags(stream(spark, topic), table, ck))
    got = rows([tuple(r) for r in digest.read_counts(spark, table, ["hashtag", "date"], ["counts"]).collect()],
               ["hashtag", "date", "counts"])
    want = rows([tuple(r) for r in hashtags.hashtag_counts(reduced.decode_tweets(src)).collect()],
                ["hashtag", "date", "counts"])
    assert got == first == want


def test_sentiment_counts_survive_restart(spark, scratch):
    src, files, topic = landing(spark, scratch, "reduced_feed")
    lex = read_table(spark, data_dir("sf0.01"), "sentiment_lexicon")
    table, ck = os.path.join(scratch, "sentiments"), os.path.join(scratch, "ck")
    deliver(files, topic, 2)
    finish(digest.count_sentiments(stream(spark, topic), lex, table, ck))
    deliver(files, topic, PARTS)
    finish(digest.count_sentiments(stream(spark, topic), lex, table, ck))
    cols = ["date", *SENTIMENT_CLASSES]
    got = rows([tuple(r) for r in digest.read_counts(spark, table, ["date"], SENTIMENT_CLASSES).collect()], cols)
    want_df = sentiment.sentiment_counts(reduced.decode_tweets(src), lex, fill=False)
    want = rows([tuple(r) for r in want_df.select(*cols).collect()], cols)
    assert got == want


def test_tweets_table_is_idempotent(spark, scratch):
    src, files, topic = landing(spark, scratch, "reduced_feed")
    root = os.path.join(scratch, "digest")
    ck = os.path.join(root, "_ck")

    def run():
        finish(digest.write_tweets_and_activity(stream(spark, topic), f"{root}/tweets", f"{root}/activity",
                                                f"{root}/quarantine", ck))

    deliver(files, topic, 4)
    run()
    deliver(files, topic, PARTS)
    run()
    drop_last_commit(ck)
    run()
    got = digest.read_tweets(spark, f"{root}/tweets")
    decoded = reduced.decode(src)
    want = reduced.valid(decoded).select("id", "date", "user", "content", "arrival_ts", "feed_partition", "feed_offset")
    from chatterlens.operators.store import latest_write
    want = latest_write(want, ["id", "date"], ["arrival_ts", "feed_partition", "feed_offset"]).select(
        "id", "date", "user", "content")
    cols = ["id", "date", "user", "content"]
    assert rows([tuple(r) for r in got.collect()], cols) == rows([tuple(r) for r in want.collect()], cols)
    quarantined = spark.read.parquet(f"{root}/quarantine").count()
    assert quarantined == decoded.filter(F.col("reason").isNotNull()).count()
    activity = digest.read_activity(spark, f"{root}/activity")
    assert activity.count() == got.count()


def test_ingest_publishes_each_record_once(spark, scratch):
    src, files, topic = landing(spark, scratch, "tweet_feed")
    kws = read_table(spark, data_dir("sf0.01"), "tracked_keywords")
    out, quarantine, ck = (os.path.join(scratch, p) for p in ("published", "quarantine", "ck"))

    def run():
        finish(ingest_job.run_ingest(stream(spark, topic), kws, out, quarantine, ck))

    deliver(files, topic, 3)
    run()
    deliver(files, topic, PARTS)
    run()
    drop_last_commit(ck)
    run()
    got = spark.read.parquet(out)
    want = ingest.publishable(src, kws)
    assert got.count() == want.count() == got.select("feed_partition", "feed_offset").distinct().count()
    parsed = got.select(F.from_json("value", "id string, date long, user string, content string").alias("j"))
    assert parsed.filter(F.col("j.id").isNull() | F.col("j.date").isNull()).count() == 0
    assert spark.read.parquet(quarantine).count() == ingest.classify_malformed(src).count()


def test_raw_capture_and_archive_keep_every_record_once(spark, scratch):
    src, files, topic = landing(spark, scratch, "tweet_feed")
    cap, ck1 = os.path.join(scratch, "raw"), os.path.join(scratch, "ck1")
    arc, ck2 = os.path.join(scratch, "archive"), os.path.join(scratch, "ck2")
    deliver(files, topic, 2)
    finish(ingest_job.capture_raw(stream(spark, topic), cap, ck1), ingest_job.archive_raw(stream(spark, topic), arc, ck2))
    deliver(files, topic, PARTS)
    finish(ingest_job.capture_raw(stream(spark, topic), cap, ck1), ingest_job.archive_raw(stream(spark, topic), arc, ck2))
    raw = spark.read.parquet(cap)
    assert raw.count() == src.count() == raw.select("feed_partition", "feed_offset").distinct().count()
    assert raw.exceptAll(src).count() == 0
    archived = spark.read.parquet(arc)
    assert archived.count() == src.count()
    assert archived.filter(F.col("day") != F.to_date("day")).count() == 0


def test_archive_keeps_typed_fields(spark, scratch):
    from chatterlens.operators.archive import archive_fields
    src, files, topic = landing(spark, scratch, "tweet_feed")
    arc, ck = os.path.join(scratch, "archive"), os.path.join(scratch, "ck")
    deliver(files, topic, PARTS)
    finish(ingest_job.archive_raw(stream(spark, topic), arc, ck))
    archived = spark.read.parquet(arc)
    fields = ["feed_partition", "feed_offset", "ingest_ts", "text", "user_description", "lon", "lat",
              "hashtags", "retweeted_text"]
    want = archive_fields(src).select(*fields)
    position = ["feed_partition", "feed_offset"]
    typed = archived.join(want.select(*position), position, "left_semi").select(*fields)
    assert typed.exceptAll(want).count() == 0 and want.exceptAll(typed).count() == 0
    others = archived.join(want.select(*position), position, "left_anti")
    assert others.count() == src.count() - want.count()
    assert others.filter(F.coalesce(*[F.col(c).cast("string") for c in fields[2:]]).isNotNull()).count() == 0


def test_checked_records_are_stored_while_a_batch_is_written(spark, scratch, monkeypatch):
    """Cached ones would be read back whole by one task, however large a file's split is."""
    src, files, topic = landing(spark, scratch, "tweet_feed")
    deliver(files, topic, PARTS)
    out, write, seen = os.path.join(scratch, "published"), ingest_job.write_batch, []

    def watched(batch, *args, **kwargs):
        result = write(batch, *args, **kwargs)
        seen.append((len(batch.inputFiles()) > 0, len(glob.glob(f"{out}/_checked-*"))))
        return result

    monkeypatch.setattr(ingest_job, "write_batch", watched)
    finish(ingest_job.run_ingest(stream(spark, topic), None, out, os.path.join(scratch, "quarantine"), os.path.join(scratch, "ck")))
    assert seen == [(True, 1)] * len(seen) and len(seen) >= 2
    assert not glob.glob(f"{out}/_checked-*") and spark.read.parquet(out).count() == ingest.parse_tweets(src).count()


def test_published_folder_feeds_the_digest(spark, scratch):
    """Raw feed -> ingest -> published folder read as the reduced topic -> digest."""
    src, files, topic = landing(spark, scratch, "tweet_feed")
    kws = read_table(spark, data_dir("sf0.01"), "tracked_keywords")
    lex = read_table(spark, data_dir("sf0.01"), "sentiment_lexicon")
    out, quarantine = os.path.join(scratch, "published"), os.path.join(scratch, "quarantine")
    deliver(files, topic, PARTS)
    finish(ingest_job.run_ingest(stream(spark, topic), kws, out, quarantine, os.path.join(scratch, "ck1")))
    root = os.path.join(scratch, "digest")
    finish(digest.run_digest(read_feed_stream(spark, out), lex, root, interval=None))
    got = digest.read_digest(spark, root)["hashtags"]
    want = hashtags.hashtag_counts(ingest.publishable(src, kws))
    cols = ["hashtag", "date", "counts"]
    assert rows([tuple(r) for r in got.collect()], cols) == rows([tuple(r) for r in want.select(*cols).collect()], cols)


@pytest.mark.parametrize("tables_done", [1, 4, 5])
def test_digest_stopped_between_tables_loses_and_repeats_nothing(spark, scratch, monkeypatch, tables_done):
    """The second batch stops after some tables, or after all of them but before its record."""
    src, files, topic = landing(spark, scratch, "reduced_feed")
    lex = read_table(spark, data_dir("sf0.01"), "sentiment_lexicon")
    root = os.path.join(scratch, "digest")
    deliver(files, topic, PARTS)
    whole = digest.digest_batch

    def stopping(batch, lexicon):
        tables = whole(batch, lexicon)
        second = len(glob.glob(os.path.join(root, "commits", "*.json"))) == 1
        return dict(list(tables.items())[:tables_done]) | {"stop": None} if second else tables

    monkeypatch.setattr(digest, "digest_batch", stopping)
    with pytest.raises(Exception, match="NoneType"):
        finish(digest.run_digest(stream(spark, topic), lex, root, interval=None))
    seen = digest.digest_overview(digest.read_digest(spark, root))
    assert 0 < seen.where("tweets = activity").count() == seen.count()
    assert spark.read.parquet(f"{root}/quarantine").select("run").distinct().count() == 2  # one of them never committed
    monkeypatch.setattr(digest, "digest_batch", whole)
    finish(digest.run_digest(stream(spark, topic), lex, root, interval=None))
    drop_last_commit(os.path.join(root, "_checkpoint"))
    finish(digest.run_digest(stream(spark, topic), lex, root, interval=None))

    good = reduced.decode_tweets(src)
    end = F.window("date", "60 seconds")["end"]
    tags = hashtags.hashtag_counts(good).groupBy("date").agg(F.sum("counts").alias("tag_uses"))
    want = good.groupBy(end.alias("date")).agg(F.countDistinct("id", "date").alias("tweets"), F.count("*").alias("scored")).join(tags, "date", "left")
    cols = ["date", "tweets", "activity", "tag_uses", "scored"]
    want = want.select("date", "tweets", F.col("tweets").alias("activity"), F.coalesce("tag_uses", F.lit(0)), "scored")
    got = digest.digest_overview(digest.read_digest(spark, root)).select(cols)
    assert rows([tuple(r) for r in got.collect()], cols) == rows([tuple(r) for r in want.collect()], cols)


def test_accepted_records_are_held_without_their_raw_text(spark):
    checked = ingest.validate(read_table(spark, data_dir("sf0.01"), "tweet_feed"))
    held = ingest.compact_records(checked)
    assert "text" not in held.columns and held.where("reason is null and value is not null").isEmpty()
    assert not held.where("reason is null").isEmpty()
    for part in (ingest.accepted, ingest.rejected):
        assert sorted(map(tuple, part(held).collect()), key=repr) == sorted(map(tuple, part(checked).collect()), key=repr)
