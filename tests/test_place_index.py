"""Searches around places against the distance to every point. The points are made up for the test."""

from __future__ import annotations

import json
import math
import random

import pytest
from pyspark.sql import functions as F

from chatterlens.sources import place_index
from chatterlens.sources.streams import read_feed_stream
from chatterlens.streaming.runner import finish

PLACES = [("city", 13, 52, 500), ("pole", 25, 89, 3_500), ("date line", 179.9, -17, 800), ("west", -180, 60, 40), ("south", 0, -90, 1_000),
          ("all", 10, 10, 30_000), ("corner", 180, 90, 1), ("village", 7.5, 46.9, 2)]


def away(a, b):
    """The angle between two points as unit vectors, in km."""
    (x, y, z), (u, v, w) = ((math.cos(math.radians(lat)) * math.cos(math.radians(lon)), math.cos(math.radians(lat)) * math.sin(math.radians(lon)),
                             math.sin(math.radians(lat))) for lon, lat in (a, b))
    cross = math.hypot(y * w - z * v, z * u - x * w, x * v - y * u)
    return place_index.EARTH_KM * math.atan2(cross, x * u + y * v + z * w)


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory):
    rng = random.Random(5)
    points = [(rng.uniform(-180, 180), rng.uniform(-90, 90)) for _ in range(3000)] + [(lon + rng.gauss(0, 3), lat) for _, lon, lat, _ in PLACES for _ in range(40)]
    points = [(max(-180.0, min(180.0, lon)), lat) for lon, lat in points] + [(180.0, 60.0), (-180.0, 60.0), (7.51, 46.91), (77.0, 90.0), (200.0, 10.0)]
    rows = [(0, i, json.dumps({"coordinates": {"coordinates": p}})) for i, p in enumerate(points)]
    scratch = str(tmp_path_factory.mktemp("places"))
    feed = spark.createDataFrame(rows, "feed_partition long, feed_offset long, value string").withColumn("arrival_ts", F.current_timestamp())
    for half in (0, 1):  # the second half is added to the index of the first
        feed.where(F.col("feed_offset") % 2 == half).write.mode("append").parquet(f"{scratch}/feed")
        finish(place_index.index_places(read_feed_stream(spark, f"{scratch}/feed"), f"{scratch}/index", interval=None))
    return f"{scratch}/index", points


def test_search_finds_every_point_within_reach(spark, index):
    root, points = index
    got = {(r.place, r.feed_offset): r.distance_km for r in place_index.near(spark, root, PLACES).collect()}
    want = {(name, i): km for name, lon, lat, limit in PLACES for i, p in enumerate(points)
            if abs(p[0]) <= 180 and (km := away((lon, lat), p)) <= limit}
    assert set(got) == set(want) and {name for name, _ in got} == {p[0] for p in PLACES}
    assert all(abs(got[k] - want[k]) < 1e-3 for k in want)


def test_search_skips_files_by_cell(spark, index):
    spark.conf.set("spark.sql.maxMetadataStringLength", 100_000)
    plan = place_index.near(spark, index[0], PLACES[:1])._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "GreaterThanOrEqual(cell," in plan and "region" in plan.split("PartitionFilters")[1].split("PushedFilters")[0]
    assert sum(b - a + 1 for a, b in place_index.circle_cells(7.5, 46.9, 2)) <= 4
