"""Near-duplicate vectors by cosine, with int8 tiles and exact rechecks.

Vectors are dealt to cells around a few pivots, and neighbouring cells share a
tile. A vector is sent only to tiles with a cell that may hold a vector close
to it. The number of tiles stays the same while they fit in memory, so a vector
is not copied more often in a larger table. A tile product runs on int8 values;
each vector's own rounding error bounds how far off a product can be, and only
pairs that the bound leaves open are computed again in double precision.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chatterlens.llm.components import connected_components, joined
from chatterlens.llm.shared import written

THRESHOLD = 0.95
PIVOTS = 64
# A table is cut into about this many tiles, unless they would be smaller or larger than these bounds.
TILES = 24
TILE_ROWS = 2048
TILE_BYTES = 16 << 20
# Pairs that are held at a time.
PAIRS = 1 << 20


def quantised(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Int8 values, their scales and the length of what rounding took from each vector."""
    scale = np.abs(unit).max(axis=1, keepdims=True) / 127
    whole = np.rint(unit / scale).astype(np.int8)
    return whole, scale[:, 0], np.linalg.norm(unit - whole * scale, axis=1)


def close_pairs(a: np.ndarray, b: np.ndarray, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All ``(i, j)`` with cosine of ``a[i]`` and ``b[j]`` at or above ``threshold``, in parts."""
    length_a, length_b = np.linalg.norm(a, axis=1), np.linalg.norm(b, axis=1)
    whole_a, scale_a, lost_a = quantised(a / length_a[:, None])
    whole_b, scale_b, lost_b = quantised(b / length_b[:, None])
    # Products of int8 values stay exact as 32-bit floats for up to 1024 dimensions.
    kind = np.float32 if a.shape[1] <= 1024 else np.float64
    whole_b = whole_b.T.astype(kind)
    step = max(1, PAIRS // len(b))
    for at in range(0, len(a), step):
        part = slice(at, at + step)
        product = (whole_a[part].astype(kind) @ whole_b) * scale_a[part, None] * scale_b
        # |u.v - u'.v'| <= |u - u'| |v| + |u'| |v - v'|, and |u'| <= 1 + |u - u'|.
        slack = lost_a[part, None] + (1 + lost_a[part, None]) * lost_b + 1e-6
        i, j = np.nonzero(product + slack >= threshold)
        close = (product - slack)[i, j] >= threshold
        unsure = np.flatnonzero(~close)
        for first in range(0, len(unsure), PAIRS // 16):
            k = unsure[first:first + PAIRS // 16]
            x, y = at + i[k], j[k]
            close[k] = np.einsum("ij,ij->i", a[x], b[y]) / (length_a[x] * length_b[y]) >= threshold
        yield at + i[close], j[close]


def by_size(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch, np.ndarray]]:
    """Arrow batches cut into vectors of one length, each with its matrix of unit vectors."""
    for batch in batches:
        sizes = pa.compute.list_value_length(batch.column("v")).to_numpy(zero_copy_only=False)
        for size in np.unique(sizes):
            part = batch.take(pa.array(np.flatnonzero(sizes == size)))
            v = part.column("v").flatten().to_numpy().reshape(-1, size)
            yield int(size), part, v / np.linalg.norm(v, axis=1, keepdims=True)


def angles_to(pivots: np.ndarray | None, unit: np.ndarray) -> np.ndarray:
    """Angles of unit vectors to the pivots; without pivots all lie at one place."""
    return np.zeros((len(unit), 1)) if pivots is None else np.arccos(np.clip(unit @ pivots.T, -1, 1))


def tile_plan(cells: list, pivots: np.ndarray | None, size: int, tile: int) -> dict[str, np.ndarray]:
    """How the cells of vectors of one ``size`` share tiles.

    By cell: ``radius`` (negative without vectors), the ``first`` tile and the
    number of ``tiles``; ``covers`` marks the tiles of each cell. Cells follow each other by nearness; small ones share
    a tile, and the vectors of a large one are spread over several.
    """
    total = sum(c["n"] for c in cells)
    limit = min(max(tile, -(-total // TILES)), max(1, TILE_BYTES // (8 * size)))
    count = 1 if pivots is None else len(pivots)
    plan = {"radius": np.full(count, -1.0), "first": np.zeros(count, int), "tiles": np.ones(count, int)}
    left = {c["cell"]: c for c in cells}
    at, held, last = 0, 0, min(left)
    while left:
        cell = last if pivots is None else max(left, key=lambda c: pivots[c] @ pivots[last])
        n = left[cell]["n"]
        if held and held + n > limit:
            at, held = at + 1, 0
        plan["radius"][cell], plan["first"][cell], plan["tiles"][cell] = left.pop(cell)["radius"], at, -(-n // limit)
        at, held, last = at + plan["tiles"][cell] - 1, held + n if n <= limit else limit, cell
    number = np.arange(at + 1)
    plan["covers"] = ((number >= plan["first"][:, None]) & (number < (plan["first"] + plan["tiles"])[:, None])
                      & (plan["radius"][:, None] >= 0))
    return plan


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           threshold: float = THRESHOLD, tile: int = TILE_ROWS) -> DataFrame:
    """``(vec_id, n_links, component_id)`` of every vector.

    Vectors are linked if their cosine is at least ``threshold``; ``n_links``
    counts the others linked directly, and ``component_id`` is the smallest id
    reachable over links. Null and zero vectors and those with null or
    non-finite components are linked with nothing, as are vectors of different
    lengths with each other. Equal vectors are compared once for all of them.
    An empty table gives no rows; other columns are left out.
    """
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<double>").alias("v"))
    sound = F.expr("size(v) > 0 and forall(v, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
                   " and exists(v, x -> x <> 0)")
    rows = rows.withColumn("sound", F.coalesce(sound, F.lit(False)))
    kinds = written(rows.where("sound").groupBy("v").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("n"))
                    .where("id is not null"), "vectors")
    drawn = kinds.orderBy(F.xxhash64("v"), "id").limit(PIVOTS).select("v").collect()
    pivots = {}
    for size in {len(r["v"]) for r in drawn}:
        found = np.array([r["v"] for r in drawn if len(r["v"]) == size])
        pivots[size] = found / np.linalg.norm(found, axis=1, keepdims=True)

    def place(batches):
        for size, part, unit in by_size(batches):
            angles = angles_to(pivots.get(size), unit)
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(angles.argmin(axis=1), pa.int32()), pa.array(angles.min(axis=1))],
                                             [*part.schema.names, "cell", "angle"])

    placed = written(kinds.mapInArrow(place, "v array<double>, id bigint, n bigint, cell int, angle double")
                     .withColumn("size", F.size("v")), "vector-cells")
    cells = placed.groupBy("size", "cell").agg(F.max("angle").alias("radius"), F.count(F.lit(1)).alias("n")).collect()
    plans = {size: tile_plan([c for c in cells if c["size"] == size], pivots.get(size), size, tile) for size in {c["size"] for c in cells}}
    reach = np.arccos(threshold) + 1e-6

    def deal(batches):
        for size, part, unit in by_size(batches):
            plan, cell = plans[size], part.column("cell").to_numpy()
            own = plan["first"][cell] + part.column("mixed").to_numpy() % plan["tiles"][cell]
            # A close vector lies within the other cell's radius, and not much farther from this cell's pivot than from its own.
            apart, angle = angles_to(pivots.get(size), unit), part.column("angle").to_numpy()
            meets = (apart <= plan["radius"] + reach) & (apart <= angle[:, None] + 2 * reach)
            others = [np.flatnonzero(row) for row in meets.astype(np.float32) @ plan["covers"].astype(np.float32)]
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c) for c in ("size", "id", "n", "v")), pa.array(own, pa.int32()), pa.array(others, pa.list_(pa.int32()))],
                ["size", "id", "n", "v", "own", "others"])

    # Vectors travel in the precision that they came in.
    kind = "array<float>" if vectors.schema[vector_col].dataType == T.ArrayType(T.FloatType()) else "array<double>"
    mixed = placed.withColumn("mixed", F.pmod(F.xxhash64("id"), F.lit(1 << 30)))
    dealt = (mixed.mapInArrow(deal, "size int, id bigint, n bigint, v array<double>, own int, others array<int>")
             .select("size", "id", "n", F.col("v").cast(kind).alias("v"), "own", F.explode("others").alias("other"))
             .select("size", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                     (F.col("own") <= F.col("other")).alias("is_low"), "id", "n", "v"))

    def compare(table: pa.Table) -> pa.Table:
        ids, n = table["id"].to_numpy(), table["n"].to_numpy()
        low = table["is_low"].to_numpy(zero_copy_only=False)
        v = table["v"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1).astype(np.float64)
        same = table["low"][0] == table["high"][0]
        a, b = np.flatnonzero(low), np.flatnonzero(low if same else ~low)
        links, label = np.zeros(len(ids)), np.arange(len(ids))
        for i, j in close_pairs(v[a], v[b], threshold) if len(a) and len(b) else ():
            i, j = a[i], b[j]
            i, j = i[ids[i] != ids[j]], j[ids[i] != ids[j]]
            links += np.bincount(i, n[j], len(ids)) + (0 if same else np.bincount(j, n[i], len(ids)))
            label = joined(label, i, j)
        linked, far = np.flatnonzero(links), np.flatnonzero(label != np.arange(len(ids)))
        return pa.table({"a": np.concatenate([ids[linked], ids[label[far]]]),
                         "b": np.concatenate([ids[linked], ids[far]]),
                         "links": np.concatenate([links[linked].astype(np.int64), np.zeros(len(far), np.int64)])})

    found = written(dealt.groupBy("size", "low", "high").applyInArrow(compare, "a bigint, b bigint, links bigint"),
                    "vector-links")
    counts = found.where("a = b").groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    parts = connected_components(found.where("a <> b"))
    per_kind = (kinds.join(counts, "id", "left").join(parts, "id", "left")
                .select("v", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("links"),
                        F.coalesce("component", "id").alias("component")))
    return (rows.where("sound").join(per_kind, "v", "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
            .unionByName(rows.where("not sound").select(
                "vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))))
