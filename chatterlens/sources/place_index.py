"""The archived posts with a place, kept so that a search reads only what lies near it.

The globe is cut into cells of about a third of a degree, numbered along a Z-curve, on which near
cells mostly have near numbers. Points are stored by region and sorted by cell, so the cells that a circle
touches become a few ranges that the file scan skips by. The index grows with the archive's stream.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chatterlens.operators.archive import POSITION, archive_fields
from chatterlens.sources.commits import read_committed, write_together
from chatterlens.streaming.runner import BATCH_INTERVAL, with_trigger

EARTH_KM = 6_371.0088
LEVEL = 10  # the globe is 2^LEVEL cells wide and high
REGION_LEVEL = 3
MOST_CELLS = 256  # a larger circle is covered by coarser cells
POINT = "feed_partition BIGINT, feed_offset BIGINT, lon DOUBLE, lat DOUBLE, cell INT, batch_id BIGINT, run STRING, region INT"


def cell_of(lon: Column, lat: Column) -> Column:
    """The number of the cell that holds a point: the bits of its column and row in turn."""
    side = 1 << LEVEL
    x = F.least(F.floor((lon + 180) / 360 * side), F.lit(side - 1)).cast("int")
    y = F.least(F.floor((lat + 90) / 180 * side), F.lit(side - 1)).cast("int")
    bits = [F.shiftleft(F.shiftright(v, i).bitwiseAND(1), 2 * i + odd) for i in range(LEVEL) for odd, v in enumerate((x, y))]
    return reduce(Column.bitwiseOR, bits)


def circle_cells(lon: float, lat: float, km: float) -> list[tuple[int, int]]:
    """Ranges of cell numbers that hold every point within ``km`` of a place, and some more."""
    reach = min(km / EARTH_KM + 1e-6, math.pi)
    south, north = lat - math.degrees(reach), lat + math.degrees(reach)
    boxes = [(-180.0, 180.0)]  # a circle that holds a pole touches every meridian
    if -90 < south and north < 90:
        half = math.degrees(math.asin(min(1.0, math.sin(reach) / math.cos(math.radians(lat))))) + 1e-6
        west, east = lon - half, lon + half
        boxes = [(max(west, -180.0), min(east, 180.0))]
        boxes += [(west + 360, 180.0)] if west < -180 else []
        boxes += [(-180.0, east - 360)] if east > 180 else []
    for level in range(LEVEL, -1, -1):
        side = 1 << level

        def index(share: float) -> int:
            return min(side - 1, max(0, int(share * side)))

        rows = range(index((south + 90) / 180), index((north + 90) / 180) + 1)
        columns = {x for w, e in boxes for x in range(index((w + 180) / 360), index((e + 180) / 360) + 1)}
        if len(rows) * len(columns) <= MOST_CELLS:
            break
    width = 1 << 2 * (LEVEL - level)
    numbers = sorted(sum((v >> i & 1) << 2 * i + odd for i in range(level) for odd, v in enumerate((x, y))) for x in columns for y in rows)
    ranges: list[tuple[int, int]] = []
    for n in numbers:
        start = ranges.pop()[0] if ranges and ranges[-1][1] == n * width - 1 else n * width
        ranges.append((start, (n + 1) * width - 1))
    return ranges


def distance_km(lon: Column, lat: Column, to_lon: float, to_lat: float) -> Column:
    """Great-circle distance (haversine)."""
    across = F.sin(F.radians(lon - to_lon) / 2) ** 2 * F.cos(F.radians(lat)) * math.cos(math.radians(to_lat))
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(F.lit(1.0), F.sin(F.radians(lat - to_lat) / 2) ** 2 + across)))


def index_places(feed: DataFrame, root: str, *, interval: str | None = BATCH_INTERVAL) -> StreamingQuery:
    """Start adding the posts of a raw feed that have a place; with ``interval=None`` add what is there and stop."""
    def write(batch: DataFrame, batch_id: int) -> None:
        points = archive_fields(batch).select(*POSITION, "lon", "lat").where("lon between -180 and 180 and lat between -90 and 90")
        cells = points.withColumn("cell", cell_of(F.col("lon"), F.col("lat")))
        cells = cells.withColumn("region", F.shiftright("cell", 2 * (LEVEL - REGION_LEVEL)))
        write_together(batch.sparkSession, {"points": cells.hint("rebalance", "region").sortWithinPartitions("region", "cell")},
                       root, batch_id, partition_by="region")

    writer = feed.writeStream.foreachBatch(write).option("checkpointLocation", f"{root}/_checkpoint")
    return with_trigger(writer, interval).start()


def near(spark: SparkSession, root: str, places: list[tuple[str, float, float, float]]) -> DataFrame:
    """``place``, position and ``distance_km`` of the posts around each of ``places`` (name, lon, lat, km)."""
    found = []
    for name, lon, lat, km in places:
        ranges = circle_cells(lon, lat, km)
        regions = sorted({r for a, b in ranges for r in range(a >> 2 * (LEVEL - REGION_LEVEL), (b >> 2 * (LEVEL - REGION_LEVEL)) + 1)})
        in_cells = reduce(Column.__or__, (F.col("cell").between(a, b) for a, b in ranges))
        points = read_committed(spark, root, "points", POINT).where(F.col("region").isin(regions) & in_cells)
        away = distance_km(F.col("lon"), F.col("lat"), lon, lat)
        found.append(points.select(F.lit(name).alias("place"), *POSITION, away.alias("distance_km")).where(F.col("distance_km") <= km))
    return reduce(DataFrame.unionByName, found)
