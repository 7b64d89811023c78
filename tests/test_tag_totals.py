"""Hourly hashtag sums that are extended give the same ranking as sums made at once."""

from __future__ import annotations

from chatterlens.plans.common import table
from chatterlens.plans.stores import RANGES
from chatterlens.sources import tag_totals
from tests.conftest import data_dir


def test_extended_totals_rank_like_those_made_at_once(spark, scratch):
    log = table(spark, data_dir("odd"), "hashtag_store")
    for until in ("2026-05-04 09:30:00", "2026-05-05 02:00:00", "2026-05-07 00:00:00"):
        assert tag_totals.add_totals(log, f"{scratch}/steps", until)
    assert not tag_totals.add_totals(log, f"{scratch}/steps", "2026-05-07 00:00:00")
    tag_totals.add_totals(log, f"{scratch}/once", "2026-05-07 00:00:00")
    ranges = [*RANGES, ("2026-05-04 10:10:00", "2026-05-04 10:50:00"), ("2026-05-04 10:10:00", "2026-05-04 11:05:00")]
    steps, once = (sorted(map(tuple, tag_totals.leading(log, f"{scratch}/{p}", ranges).collect())) for p in ("steps", "once"))
    assert steps == once and len({r[:2] for r in once}) == 5
