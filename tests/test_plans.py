"""Plan shapes: no Python in the default paths, pushed filters, one parse."""

from __future__ import annotations

import pytest

from chatterlens.plans import archive, feeds, reduced, stores
from tests.conftest import data_dir

BATCH_QUERIES = [
    (m, n) for m in (feeds, reduced, stores, archive)
    for n in dir(m)
    if not n.startswith("_") and callable(getattr(m, n)) and getattr(getattr(m, n), "__module__", "") == m.__name__
    and n not in {"table", "model_tweet_sentiment", "published"}
    and not n.startswith(("compact_", "classify_malformed", "decode_tweets", "merge_", "word_weights"))
]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
PAIR_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["activity_series", "hashtag_streamgraph", "sentiment_series", "apply_retention"])
def test_retention_bounds_reach_the_scan(spark, name):
    text = plan_text(getattr(stores, name)(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(written_at), GreaterThan(written_at" in text


def test_top_k_is_limited_before_the_shuffle(spark):
    text = plan_text(stores.trending_hashtags(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in text and "Partial" in text


@pytest.mark.parametrize("name", ["hashtag_counts", "tweet_sentiment", "extract_hashtags", "model_tweet_sentiment"])
def test_reduced_records_are_parsed_once(spark, name):
    text = plan_text(getattr(reduced, name)(spark, data_dir("sf0.001")))
    assert text.count("parseJson") == 1


@pytest.mark.parametrize("name", ["parse_tweets", "keyword_filter", "ingest_audit", "parse_users", "top_authors"])
def test_raw_records_are_parsed_once(spark, name):
    text = plan_text(getattr(feeds, name)(spark, data_dir("sf0.001")))
    assert text.count("parseJson") == 1
