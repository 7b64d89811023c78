"""Hand-written cases for the text, date, validation and store rules.

All tweets, users and texts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from chatterlens.functions.dates import parse_created_at
from chatterlens.functions.text import hashtags, sentences
from chatterlens.operators import hashtags as tags_op
from chatterlens.operators import archive, ingest, reduced, reports, sentiment, store
from chatterlens.schemas import FEED
from chatterlens.sources.sinks import write_batch, written_table

T0 = dt.datetime(2026, 5, 4, 0, 0, 0, tzinfo=dt.timezone.utc)

GOOD = {"id_str": "1", "created_at": "Wed Aug 27 13:08:45 +0000 2008", "text": "hi",
        "user": {"id": 7, "name": "Ann", "screen_name": "ann7", "lang": "en", "followers_count": 3}}


def feed(spark, values):
    rows = [(0, i, T0, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, FEED)


def variant(**changes):
    rec = json.loads(json.dumps(GOOD))
    for path, value in changes.items():
        target = rec
        keys = path.split("__")
        for k in keys[:-1]:
            target = target[k]
        if value is KeyError:
            target.pop(keys[-1])
        else:
            target[keys[-1]] = value
    return json.dumps(rec)


VALIDATION_CASES = [
    (json.dumps(GOOD), None),
    (json.dumps({**GOOD, "extra": [1, 2]}), None),
    (variant(user__id=4294967297), None),
    (json.dumps(GOOD)[:-5], "malformed json"),
    ("[1]", "malformed json"),
    ("null", "malformed json"),
    ("", "malformed json"),
    ("   ", "malformed json"),
    (variant(text=KeyError), "malformed tweet"),
    (variant(id_str=1), "malformed tweet"),
    (variant(created_at="junk"), "malformed date"),
    (variant(created_at="Wed Feb 30 13:08:45 +0000 2008"), "malformed date"),
    (variant(created_at=" Wed Aug 27 13:08:45 +0000 2008"), "malformed date"),
    (variant(user=KeyError), "malformed user field"),
    (variant(user=None), "malformed tweet"),
    (variant(user="x"), "malformed tweet"),
    (variant(user__lang=None), "malformed user"),
    (variant(user__followers_count="3"), "malformed user"),
]


def test_validation_reasons(spark):
    values = [v for v, _ in VALIDATION_CASES]
    got = {r.feed_offset: r.reason for r in ingest.validate(feed(spark, values)).collect()}
    assert [got[i] for i in range(len(values))] == [r for _, r in VALIDATION_CASES]


def test_wide_user_id_kept(spark):
    row = ingest.parse_users(feed(spark, [variant(user__id=4294967297)])).collect()[0]
    assert row.user_id == 4294967297


@pytest.mark.parametrize("text,expected", [
    ("Wed Aug 27 13:08:45 +0200 2008", dt.datetime(2008, 8, 27, 11, 8, 45)),
    ("Wed Aug 27 13:08:45 +0000 2008", dt.datetime(2008, 8, 27, 13, 8, 45)),
    ("Wed Feb 30 13:08:45 +0000 2008", None),
    ("Wed Aug 27 13:08:45 +0000 2008 ", None),
    ("Wed Aug 7 13:08:45 +0000 2008", None),
    ("2008-08-27 13:08:45", None),
])
def test_parse_created_at(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(
        F.date_format(parse_created_at(F.col("t")), "yyyy-MM-dd HH:mm:ss").alias("d")).collect()[0].d
    assert got == (expected.strftime("%Y-%m-%d %H:%M:%S") if expected else None)


@pytest.mark.parametrize("content,expected", [
    ("#Brexit, now!", ["#brexit"]),
    ("#a,#b", ["#a#b"]),
    ("#a #A", ["#a", "#a"]),
    ("x\n#b", ["#b"]),
    ("x\t#b", []),
    ("#a\r\n#b", ["#a\r", "#b"]),
    ("(#a) b#c", []),
    ("# ###", ["#", "###"]),
    ("#U.K. #Été", ["#uk", "#été"]),
    ("#EU-vote #it's", ["#eu-vote", "#it's"]),
    ("", []),
    ("#İstanbul", ["#i̇stanbul"]),
])
def test_hashtags(spark, content, expected):
    got = spark.createDataFrame([(content,)], "c string").select(hashtags(F.col("c")).alias("t")).collect()[0].t
    assert got == expected


LEXICON = [("awful", -2), ("terrible", -2), ("disaster", -2), ("bad", -1), ("good", 1),
           ("love", 2), ("great", 2), ("wonderful", 2)]


@pytest.mark.parametrize("content,expected", [
    ("Bad. What a good day.", 3),
    ("So bad!! So good!", 1),
    ("", 2),
    ("...", 2),
    ("This is an awful and terrible disaster.", 0),
    ("I love this great and wonderful news!", 4),
    ("This plan is not good for anyone.", 1),
    ("Not bad at all", 3),
])
def test_tweet_sentiment(spark, content, expected):
    lex = spark.createDataFrame(LEXICON, "word string, weight int")
    tweets = spark.createDataFrame([(0, 0, "1", T0, "u", content)],
                                   "feed_partition long, feed_offset long, id string, date timestamp, user string, content string")
    assert sentiment.tweet_sentiment(tweets, lex).collect()[0].score == expected


def test_sentences_trim_and_drop_empty(spark):
    got = spark.createDataFrame([(" a b. \t\n!? c",)], "c string").select(sentences(F.col("c")).alias("s")).collect()[0].s
    assert got == ["a b.", "!?", "c"]


def test_empty_minute_between_busy_ones_is_zero(spark):
    lex = spark.createDataFrame(LEXICON, "word string, weight int")
    rows = [(0, 0, "1", T0, "u", "good"), (0, 1, "2", T0 + dt.timedelta(minutes=2), "u", "bad")]
    tweets = spark.createDataFrame(rows, "feed_partition long, feed_offset long, id string, date timestamp, user string, content string")
    got = sentiment.sentiment_counts(tweets, lex).orderBy("date").collect()
    assert [r.date.minute for r in got] == [1, 2, 3]
    assert [(r.positive, r.negative, r.neutral) for r in got] == [(1, 0, 0), (0, 0, 0), (0, 1, 0)]


def test_window_labels(spark):
    rows = [(0, 0, "1", T0 + dt.timedelta(seconds=59), "u", "x"), (0, 1, "2", T0 + dt.timedelta(seconds=60), "u", "x")]
    tweets = spark.createDataFrame(rows, "feed_partition long, feed_offset long, id string, date timestamp, user string, content string")
    got = sentiment.assign_windows(tweets).orderBy("feed_offset").collect()
    assert [r.window_end.strftime("%H:%M:%S") for r in got] == ["00:01:00", "00:02:00"]


def test_cloud_terms_substring_stop_words(spark):
    store_rows = spark.createDataFrame([(t,) for t in ["#eu-vote", "#stand-by", "#re-use", "#"]], "hashtag string")
    stops = spark.createDataFrame([("by",), ("because",), ("by",)], "word string")
    got = sorted(r.term for r in tags_op.cloud_terms(store_rows, stops).collect())
    assert got == sorted(["#eu", "vote", "#stand", "#re"])


def test_word_frequencies_count_rows_not_uses(spark):
    store_rows = spark.createDataFrame([("#a", 5), ("#a", 7)], "hashtag string, counts long")
    stops = spark.createDataFrame([("x",)], "word string")
    got = tags_op.word_frequencies(tags_op.cloud_terms(store_rows, stops)).collect()
    assert [(r.word, r.n) for r in got] == [("#a", 2)]


def test_word_weights_sizes_and_rank(spark):
    freq = spark.createDataFrame([("a", 1), ("b", 2), ("c", 4), ("d", 2)], "word string, n long")
    got = {r.word: (r.size, r.font_px, r.rank) for r in tags_op.word_weights(freq).collect()}
    assert got == {"c": (100.0, 100, 1), "b": (55.0, 55, 2), "d": (55.0, 55, 3), "a": (32.5, 32, 4)}


def test_stack_and_extent(spark):
    rows = spark.createDataFrame([(T0, 2, 3, 4, 1)], "date timestamp, hostile long, negative long, neutral long, positive long")
    stack = sentiment.sentiment_stack(rows)
    got = {r["class"]: (r.y0, r.y1) for r in stack.collect()}
    assert got == {"hostile": (-2.0, 0.0), "negative": (-5.0, -2.0), "neutral": (0.0, 4.0), "positive": (4.0, 5.0)}
    ext = sentiment.stack_extent(stack).collect()[0]
    assert (ext.low, ext.high) == (-5.0, 5.0)


def test_stack_zero_counts_sit_on_the_positive_side(spark):
    rows = spark.createDataFrame([(T0, 2, 0, 3, 0)], "date timestamp, hostile long, negative long, neutral long, positive long")
    got = {r["class"]: (r.y0, r.y1) for r in sentiment.sentiment_stack(rows).collect()}
    assert got == {"hostile": (-2.0, 0.0), "negative": (0.0, 0.0), "neutral": (0.0, 3.0), "positive": (3.0, 3.0)}


def test_retention_boundaries(spark):
    as_of = dt.datetime(2026, 5, 5, 11, 30, tzinfo=dt.timezone.utc)
    ages = [86_399, 86_400, -1]
    rows = [("#a", T0, 1, as_of - dt.timedelta(seconds=a), i) for i, a in enumerate(ages)]
    log = spark.createDataFrame(rows, "hashtag string, date timestamp, counts long, written_at timestamp, batch_id long")
    assert [r.batch_id for r in store.live(log, as_of).collect()] == [0]


def test_latest_write_rules(spark):
    w = T0 + dt.timedelta(hours=1)
    rows = [("#a", T0, 1, w, 1), ("#a", T0, 9, w, None), ("#a", T0, 2, w, 1), ("#a", T0, 2, w, 1),
            ("#A", T0, 5, T0, 0)]
    log = spark.createDataFrame(rows, "hashtag string, date timestamp, counts long, written_at timestamp, batch_id long")
    got = sorted((r.hashtag, r.counts) for r in store.latest_write(log, ["hashtag", "date"]).collect())
    assert got == [("#A", 5), ("#a", 2)]
    again = store.latest_write(store.latest_write(log, ["hashtag", "date"]), ["hashtag", "date"])
    assert sorted((r.hashtag, r.counts) for r in again.collect()) == got


def test_hourly_bins_on_the_hour(spark):
    as_of = dt.datetime(2026, 5, 5, 12, 0, tzinfo=dt.timezone.utc)
    dates = [as_of, as_of - dt.timedelta(hours=24), as_of - dt.timedelta(minutes=1), as_of + dt.timedelta(seconds=1)]
    rows = spark.createDataFrame([(d,) for d in dates], "date timestamp")
    got = reports.hourly_histogram(rows, as_of).orderBy("x0", "x1").collect()
    assert len(got) == 25
    assert got[0].length == 1 and got[-1].x0 == got[-1].x1 and got[-1].length == 1
    assert got[-2].length == 1 and sum(r.length for r in got) == 3


def test_keyword_match(spark):
    values = [variant(text=t) for t in ["The BREXIT deal", "nothing here", "İmport rules now", "a customs  union"]]
    kws = spark.createDataFrame([("  Brexit ", T0), ("brexit", T0), ("İmport rules", T0),
                                 ("customs union", T0), ("   ", T0)], "keyword string, added_at timestamp")
    found = sorted(r.feed_offset for r in ingest.keyword_filter(feed(spark, values), kws).collect())
    assert found == [0, 2]


def test_wire_round_trip(spark):
    content = 'quote " backslash \\ emoji \U0001F600 tab\t'
    tweets = spark.createDataFrame([("42", T0, "Zoë", content)], "id string, date timestamp, user string, content string")
    encoded = reduced.encode_tweets(tweets)
    value = encoded.collect()[0].value
    assert json.loads(value) == {"id": "42", "date": int(T0.timestamp() * 1000), "user": "Zoë", "content": content}
    back = reduced.decode_tweets(encoded.select(F.lit(0).cast("long").alias("feed_partition"),
                                                F.lit(0).cast("long").alias("feed_offset"),
                                                F.lit(T0).alias("arrival_ts"), "value")).collect()[0]
    assert (back.id, back.date.replace(tzinfo=None), back.user, back.content) == ("42", T0.replace(tzinfo=None), "Zoë", content)


@pytest.mark.parametrize("value,ok", [
    ('{"id": "1", "date": 1000, "user": "a", "content": "b"}', True),
    ('{"id": "1", "date": "1000", "user": "a", "content": "b"}', False),
    ('{"id": "1", "date": 1000, "user": "a", "content": null}', False),
    ('{"id": "1", "date": 1000, "content": "b"}', False),
    ('{"id": "1", "date": 1000, "user": "a", "content": "b", "lang": "en"}', False),
    ('{"id": "1", "date": 1000, "user": "a"', False),
    ('{"id": 1, "date": 1000, "user": "a", "content": "b"}', False),
])
def test_reduced_decoding(spark, value, ok):
    assert (reduced.decode_tweets(feed(spark, [value])).count() == 1) == ok


def test_keyword_hits(spark):
    values = [variant(text=t) for t in ["brexit and the customs union", "nothing", "BREXIT brexit"]]
    kws = spark.createDataFrame([("Brexit", T0), ("customs union", T0), ("union", T0)],
                                "keyword string, added_at timestamp")
    checked = ingest.accepted(ingest.validate(feed(spark, values))).withColumn("text", F.col("content"))
    found = sorted((r.feed_offset, r.keyword) for r in ingest.keyword_hits(checked, kws).collect())
    assert found == [(0, "brexit"), (0, "customs union"), (0, "union"), (2, "brexit")]


@pytest.mark.parametrize("tail", [" x", "{}", "] x", ", 7] x", "}"])
def test_text_after_the_record_is_rejected(spark, tail):
    good = variant(text="brexit")
    rejected = ingest.classify_malformed(feed(spark, [good, good + tail, good + " \n"])).collect()
    assert [(r.feed_offset, r.reason) for r in rejected] == [(1, "malformed json")]


def test_minutes_are_listed_day_by_day(spark):
    days = spark.sql("SELECT timestamp'0001-01-01 00:00:30' date UNION ALL SELECT timestamp'0001-03-02 00:01:00'")
    minutes = sentiment.minute_spine(days)
    assert minutes.count() == minutes.distinct().count() == 60 * 1440 + 2


def test_time_without_a_day_is_no_ingest_time(spark):
    times = ["12:30:00", "2026-05-04T12:30:00Z"]
    rows = archive.archive_fields(feed(spark, [json.dumps({"@timestamp": t}) for t in times])).orderBy("feed_offset").collect()
    assert [r.ingest_ts is None for r in rows] == [True, False]


def test_streamgraph_shares(spark):
    rows = spark.createDataFrame([("#a", T0, 3), ("#b", T0, 1)], "hashtag string, date timestamp, counts long")
    assert {r.hashtag: r.share for r in tags_op.streamgraph(rows).collect()} == {"#a": 0.75, "#b": 0.25}


def test_table_without_rows_reads_back(spark, scratch):
    rows = spark.createDataFrame([], "a long, day date")
    assert written_table(rows, f"{scratch}/empty").count() == 0


def test_interrupted_batch_is_written_once(spark, scratch):
    rows, path = spark.createDataFrame([(1,), (2,)], "a long"), f"{scratch}/t"
    rows.write.parquet(f"{path}/batch_id=0")  # an earlier attempt that stopped before its commit
    os.remove(f"{path}/batch_id=0/_SUCCESS")
    assert write_batch(rows, path, 0, day_of=None, stamp=False)
    assert not write_batch(rows, path, 0, day_of=None, stamp=False)
    assert sorted(r.a for r in spark.read.parquet(path).collect()) == [1, 2]
