"""Account bitmaps that grow batch by batch, against the distinct accounts of the feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from chatterlens.plans.common import table
from chatterlens.sources import account_activity
from chatterlens.sources.streams import read_feed_stream
from chatterlens.streaming.runner import finish
from tests.conftest import data_dir


def test_any_range_counts_each_account_once(spark, scratch):
    feed = table(spark, data_dir("odd"), "tweet_feed")
    for part in range(3):  # every part holds posts of all hours and accounts of the parts before
        feed.where(F.col("feed_offset") % 3 == part).write.mode("append").parquet(f"{scratch}/feed")
        finish(account_activity.index_accounts(read_feed_stream(spark, f"{scratch}/feed"), f"{scratch}/index", interval=None))
    seen = {(r.user_id, r.hour) for r in account_activity.activity(feed).collect()}
    numbers = account_activity.read_committed(spark, f"{scratch}/index", "numbers", account_activity.ACCOUNT)
    assert numbers.count() == numbers.select("accounts", "number").distinct().count() == len({u for u, _ in seen})

    first = min(h for _, h in seen)
    for start, hours in ((0, 1), (3, 7), (0, 400), (20, 24), (5, 0)):
        a = first + dt.timedelta(hours=start)
        b = a + dt.timedelta(hours=hours)
        assert account_activity.count_accounts(spark, f"{scratch}/index", str(a), str(b)) == len({u for u, h in seen if a <= h < b})

    earliest = {}
    for user, hour in seen:
        earliest[user] = min(hour, earliest.get(user, hour))
    rows = account_activity.hourly_accounts(spark, f"{scratch}/index", span=5).collect()
    for r in rows:
        assert r.hour_accounts == len({u for u, h in seen if h == r.hour})
        assert r.day_accounts == len({u for u, h in seen if r.hour - dt.timedelta(hours=5) < h <= r.hour})
        assert r.new_accounts == sum(h == r.hour for h in earliest.values())
    assert sum(r.new_accounts for r in rows) == len(earliest)


def test_no_posts_no_accounts(spark, scratch):
    assert account_activity.count_accounts(spark, f"{scratch}/none", "2026-05-04 00:00:00", "2026-05-05 00:00:00") == 0
    assert account_activity.hourly_accounts(spark, f"{scratch}/none").count() == 0
