"""The archive's field catalog and the erasure of accounts. All records here are made up for the tests."""

from __future__ import annotations

import json
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from chatterlens.operators import archive, fields
from chatterlens.plans import archive as plans
from chatterlens.sources import erasure
from chatterlens.sources.tables import table_path
from tests.conftest import data_dir

FEED = "feed_partition bigint, feed_offset bigint, arrival_ts timestamp, value string"


def leaves(value, path=()):
    """``(field, type)`` of every string, number and boolean in a JSON value."""
    if isinstance(value, dict):
        return {leaf for key, v in value.items() for leaf in leaves(v, (*path, key))}
    if isinstance(value, list):
        return {leaf for v in value for leaf in leaves(v, path)}
    kind = {bool: "boolean", str: "string", int: "number", float: "number"}.get(type(value))
    return {(".".join(path), kind)} if kind else set()


def catalog_by_hand(values):
    found = Counter()
    for value in values:
        try:
            record = json.loads(value)
        except ValueError:
            continue
        if isinstance(record, dict):
            found.update(leaves(record))
    return dict(found)


def feed(spark, values):
    rows = spark.createDataFrame([(0, i, f"2026-05-0{4 + i % 3} 10:00:00", v) for i, v in enumerate(values)],
                                 "feed_partition bigint, feed_offset bigint, arrival_ts string, value string")
    return rows.withColumn("arrival_ts", F.to_timestamp("arrival_ts"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_catalog_of_the_whole_feed(spark, folder):
    path = data_dir(folder)
    values = [r.value for r in spark.read.parquet(table_path(path, "tweet_feed")).select("value").collect()]
    got = {(r.field, r.type): r.records for r in plans.archive_catalog(spark, path).collect()}
    assert got == catalog_by_hand(v for v in values if v)


def test_catalog_of_odd_records(spark):
    values = ['{"a": [1, "x", [true, {"b": null, "c": 2.5}]], "e": {}, "l": [], "": ""}', '{"a": 1, "a": "last"}', '{"A": {"a": 1e3}}',
              '[{"a": 1}]', '"text"', '{"cut', "", '{"a.b": 1, "a": {"b": 2}}', '{"deep": ' + '{"d": ' * 12 + "1" + "}" * 13]
    records = archive.objects(feed(spark, values))
    got = {(r.field, r.type): r.records for r in fields.count_fields(records, 16).collect()}
    assert got == catalog_by_hand(values)
    assert {r.field for r in fields.count_fields(records, 3).where("type = 'nested'").collect()} == {"a", "deep.d.d"}
    assert fields.count_fields(records.limit(0), 3).count() == 0


def test_erasure(spark, scratch):
    values = ['{"user": {"id": 42}}', '{"user": {"id": 421}, "text": "hello @42"}', '{"user": {"id": 7}, "cut', '{"id": 142}', "", '{"t": "x42y"', '{"id": 142}']
    erasure.store(feed(spark, values), scratch)

    def archived():
        return sorted((r.day.day, r.raw) for r in erasure.read(spark, scratch).collect())

    everything = sorted((4 + i % 3, v) for i, v in enumerate(values))
    assert archived() == everything
    running = erasure.read(spark, scratch).select("raw")
    replaced = erasure.forget_accounts(spark, scratch, [42, 99])
    assert archived() == [(d, v) for d, v in everything if not re.search(r"(?<!\d)42(?!\d)", v)]
    assert sorted(re.findall(r"day=\S+", " ".join(replaced))) == ["day=2026-05-04", "day=2026-05-05", "day=2026-05-06"]
    assert running.count() == len(values)  # A reader that began earlier is not disturbed.
    assert erasure.forget_accounts(spark, scratch, [42]) == [] and erasure.forget_accounts(spark, scratch, []) == []
    assert len(erasure.forget_accounts(spark, scratch, [7])) == 1
    assert len(archived()) == 3


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_erased_days_of_the_whole_feed(spark, folder):
    path = data_dir(folder)
    rows = spark.read.parquet(table_path(path, "tweet_feed")).select(F.to_date("arrival_ts").alias("day"), "value").collect()
    named = Counter((r.day, bool(re.search(r"(?<![0-9])911000777(?![0-9])", r.value or ""))) for r in rows)
    got = {r.day: (r.kept, r.erased) for r in plans.forget_account(spark, path).collect()}
    assert got == {day: (named[day, False], named[day, True]) for day, _ in named}
    assert sum(erased for _, erased in got.values()) > 0
