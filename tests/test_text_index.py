"""The full-text index: same rows as a scan, built in steps, one bucket read."""

from __future__ import annotations

import os

import pytest

from chatterlens.operators.archive import search_archive
from chatterlens.sources import text_index
from chatterlens.sources.streams import read_feed_stream
from chatterlens.sources.tables import read_table
from chatterlens.streaming.runner import finish
from tests.conftest import data_dir
from tests.test_streaming import PARTS, deliver, landing


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory):
    """An index of all records, extended once by those that arrived later."""
    scratch = str(tmp_path_factory.mktemp("index"))
    src, files, topic = landing(spark, scratch, "tweet_feed")
    root = os.path.join(scratch, "index")
    for upto in (3, PARTS):
        deliver(files, topic, upto)
        finish(text_index.index_archive(read_feed_stream(spark, topic), root, interval=None))
    return root, src


@pytest.mark.parametrize(("term", "lang"), [("deal", "en"), ("Deal", None), ("the", "en"), ("nowhere to be found", None)])
def test_search_gives_the_rows_of_a_scan(spark, index, term, lang):
    root, src = index
    got, want = text_index.search_index(spark, root, term, lang), search_archive(src, term, lang)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_search_reads_one_bucket(spark, index):
    root, _ = index
    plan = text_index.search_index(spark, root, "deal")._jdf.queryExecution().executedPlan().toString()
    filters = plan[plan.index("PartitionFilters"):].split("PushedFilters")[0]
    assert "bucket" in filters and "EqualTo(term,deal)" in plan


def test_extended_index_ranks_like_one_built_at_once(spark, index, scratch):
    root, src = index
    src.write.parquet(f"{scratch}/feed")
    finish(text_index.index_archive(read_feed_stream(spark, f"{scratch}/feed"), f"{scratch}/index", interval=None))
    keywords = read_table(spark, data_dir("sf0.01"), "tracked_keywords")
    both = [sorted(map(tuple, text_index.most_relevant(spark, r, keywords).collect())) for r in (root, f"{scratch}/index")]
    assert both[0] == both[1] and both[0]


def test_postings_are_made_record_by_record(spark):
    """The text is made up for the test."""
    value = '{"id_str": "7", "text": "Tea, tea and ²", "lang": "en", "user": {"description": "TEA house"}}'
    feed = spark.createDataFrame([(1, 2, value), (1, 3, '{"text": "..."}'), (1, 4, "[]")], "feed_partition long, feed_offset long, value string")
    found = text_index.postings(feed)
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
    got = {(r.term, r.uses, r.anywhere, r.feed_offset, r.tokens, r.id_str, r.lang) for r in found.collect()}
    assert got == {(t, uses, anywhere, 2, 3, "7", "en") for t, uses, anywhere in (
        ("tea", 2, True), ("and", 1, True), ("²", 0, True), ("house", 0, True), (None, 0, False))}
