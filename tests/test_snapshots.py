"""Snapshots that are extended step by step. The rows are made up for the test."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from chatterlens.operators.store import latest_live
from chatterlens.plans.common import table
from chatterlens.sources import snapshots
from tests.conftest import data_dir

KEYS = ["hashtag", "date"]
DAY = 86_400


def test_steps_give_the_changes_of_one_run(spark, scratch):
    log = table(spark, data_dir("sf0.01"), "hashtag_store")
    end = dt.datetime(2026, 5, 6, 18)
    assert snapshots.extend(log, KEYS, f"{scratch}/once", end, DAY)
    for hour in (5, 6, 29, 40, 41):
        assert snapshots.extend(log, KEYS, f"{scratch}/steps", dt.datetime(2026, 5, 4) + dt.timedelta(hours=hour, minutes=59), DAY)
    assert snapshots.extend(log, KEYS, f"{scratch}/steps", end, DAY)
    assert not snapshots.extend(log, KEYS, f"{scratch}/steps", end, DAY)
    once, steps = (snapshots.read_changes(spark, f"{scratch}/{p}", log).select(*KEYS, "counts", "snapshot", "change") for p in ("once", "steps"))
    assert once.exceptAll(steps).isEmpty() and steps.exceptAll(once).isEmpty() and not once.isEmpty()
    for hour in (3, 6, 30, 41, 60):
        at = dt.datetime(2026, 5, 4) + dt.timedelta(hours=hour)
        want = latest_live(log, KEYS, at).select(*KEYS, "counts")
        for root in ("once", "steps"):
            got = snapshots.read_snapshot(log, KEYS, f"{scratch}/{root}", at)
            assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty(), (hour, root)


def test_a_step_reads_no_write_behind_older_snapshots(spark, scratch):
    """Writes that the first step covered are gone from the log before the second."""
    rows = [("a", 1, "00:10"), ("b", 1, "00:20"), ("a", 2, "01:00"), ("a", 2, "01:30"), ("b", None, "02:30"), ("c", 1, "02:30")]
    log = spark.createDataFrame(rows, "k string, n int, at string").select(
        "k", "n", F.to_timestamp(F.concat(F.lit("2026-05-04 "), "at")).alias("written_at"))
    snapshots.extend(log, ["k"], scratch, "2026-05-04 01:00:00", 7_200)
    snapshots.extend(log.where("written_at > '2026-05-04 01:00:00'"), ["k"], scratch, "2026-05-04 06:00:00", 7_200)
    got = [(r.snapshot.hour, *tuple(r)[1:]) for r in snapshots.change_counts(snapshots.read_changes(spark, scratch, log)).orderBy("snapshot").collect()]
    assert got == [(1, 2, 2, 0, 0), (3, 3, 1, 1, 0), (4, 2, 0, 0, 1), (5, 0, 0, 0, 2)]
