"""Approximate nearest neighbours by the order in which vectors see a few pivots.

Two vectors that lie close together see the same pivots near them, in about the
same order. The index keeps that order for every vector. A search posts the
vectors of a tile under their pivots, adds up how far the places of the query's
pivots differ (Spearman's footrule), and computes the inner products of the best.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterlens.llm.meetings import best_ranked, matrix, meet, sound_vectors
from chatterlens.llm.shared import written

PIVOTS = 256
# The pivots are drawn from so many vectors.
PIVOT_SAMPLE = 4096
# How many of its nearest pivots a vector is posted under.
POSTED = 128
# Inner products are computed for this part of a tile at a time, and for so many vectors at least.
RERANKED = 0.02
FEWEST = 256


@dataclass
class PermutationIndex:
    """Every vector with its nearest pivots in order (``seen``, a byte each).

    ``pivots`` and ``longest``, the greatest length of a vector, are held by number of components.
    """

    rows: DataFrame
    pivots: dict[int, np.ndarray]
    longest: dict[int, float]

    def orders(self, v: np.ndarray, lifted: bool = True) -> np.ndarray:
        """The nearest pivots of each vector, nearest first.

        Vectors are lifted to equal length by one more component, which queries
        lack. So the smallest angle belongs to the greatest inner product.
        """
        size = v.shape[1]
        rest = np.sqrt(np.maximum(self.longest[size] ** 2 - (v * v).sum(axis=1), 0)) if lifted else np.zeros(len(v))
        near = np.column_stack([v, rest]) @ self.pivots[size].T
        return np.argsort(-near, axis=1, kind="stable")[:, :POSTED].astype(np.uint8)


def spread(v: np.ndarray, count: int) -> np.ndarray:
    """``count`` of the unit vectors, each the farthest from those before it.

    A group of near copies, however large, thus gives one pivot and not many alike.
    """
    chosen, near = [], np.full(len(v), -2.0)
    for _ in range(min(count, len(v))):
        chosen.append(int(near.argmin()))
        near = np.maximum(near, v @ v[chosen[-1]])
    return v[chosen]


def build_index(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> PermutationIndex:
    """Index every vector of the table.

    Vectors that are null, empty, zero or hold null or non-finite components, and rows
    without an id, are left out. Of rows that repeat an id the greatest vector
    counts. An empty table gives an empty index. Other columns are ignored.
    """
    rows = written(sound_vectors(vectors, id_col, vector_col).where("exists(v, x -> x <> 0)"), "neighbours-vectors")
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x))
    longest = dict(rows.groupBy(F.size("v")).agg(F.max(length)).collect())
    drawn: dict[int, dict] = {size: {} for size in longest}
    for row in rows.orderBy(F.xxhash64("id"), "id").select("v").limit(PIVOT_SAMPLE).collect():
        drawn[len(row["v"])][tuple(row["v"])] = None
    pivots = {}
    for size, found in drawn.items():
        v = np.array(list(found)).reshape(-1, size)
        lifted = np.column_stack([v, np.sqrt(np.maximum(longest[size] ** 2 - (v * v).sum(axis=1), 0))])
        pivots[size] = spread(lifted / longest[size], PIVOTS)
    index = PermutationIndex(rows, pivots, longest)
    index.rows = written(_with_orders(rows, index, lifted=True), "neighbours-index")
    return index


def _with_orders(rows: DataFrame, index: PermutationIndex, lifted: bool) -> DataFrame:
    known = PermutationIndex(None, index.pivots, index.longest)

    def place(batches):
        for batch in batches:
            seen = [None] * batch.num_rows
            sizes = pa.compute.list_value_length(batch["v"]).to_numpy()
            for size in set(sizes.tolist()) & set(known.pivots):
                at = np.flatnonzero(sizes == size)
                orders = known.orders(matrix(pa.table([batch["v"].take(pa.array(at))], ["v"])), lifted)
                for i, order in zip(at, orders, strict=True):
                    seen[i] = order.tobytes()
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(seen, pa.binary())], [*batch.schema.names, "seen"])

    return rows.mapInArrow(place, "id bigint, v array<double>, seen binary")


def nearest(index: PermutationIndex, queries: DataFrame, count: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
            reranked: float = RERANKED, fewest: int = FEWEST) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``count`` indexed vectors found with the greatest inner product.

    The vector with the query's own id is left out; ties go to the smaller id.
    Queries with unusable vectors (see ``build_index``) get no rows, and vectors
    of other lengths than the query's are not compared. Every tile of the index computes inner products in the
    order of footrule distance, its share ``reranked`` at a time (``fewest`` vectors at least), until
    such a step finds nothing better. So a large group of near copies is searched to its end.
    """
    asked = sound_vectors(queries, id_col, vector_col).where("exists(v, x -> x <> 0)")
    asked = written(_with_orders(asked, index, lifted=False), "neighbours-queries").where("seen is not null")

    def seek(held: pa.Table, asked: pa.Table) -> list[np.ndarray]:
        held = held.sort_by("id")
        ids, v = held["id"].to_numpy(), matrix(held)
        places = np.stack([np.frombuffer(s, np.uint8) for s in held["seen"].to_pylist()])
        posted = places.shape[1]
        # One file per pivot: for each vector how near the front of its order the pivot stands, 0 if it is not posted.
        files = np.zeros((256, len(ids)), np.uint8)
        files[places, np.arange(len(ids))[:, None]] = posted - np.arange(posted)
        step = max(fewest, int(reranked * len(ids))) if posted else len(ids)
        smaller, out = np.empty(len(ids), np.uint8), []
        for query, q, seen in zip(asked["id"].to_numpy(), matrix(asked), asked["seen"].to_pylist(), strict=True):
            # The footrule is a constant less twice the sum of the smaller weights on shared pivots.
            shared = np.zeros(len(ids), np.uint16)
            for place, pivot in enumerate(np.frombuffer(seen, np.uint8)):
                np.minimum(files[pivot], np.uint8(posted - place), out=smaller)
                shared += smaller
            order = np.argsort(np.uint16(65_535) - shared, kind="stable")
            order = order[ids[order] != query]
            top, scores = order[:0], np.empty(0)
            for start in range(0, len(order), step):
                part = order[start: start + step]
                rows, products = np.concatenate([top, part]), np.concatenate([scores, (v[part] * q).sum(axis=1)])
                best = np.lexsort((ids[rows], -products))[:count]
                if start and best.max() < len(top):
                    break
                top, scores = rows[best], products[best]
            out.append((np.full(len(top), query), ids[top], scores))
        return [np.concatenate(column) for column in zip(*out, strict=True)]

    found = meet(index.rows, asked, seek, {"query_id": "bigint", "vec_id": "bigint", "score": "double"})
    return best_ranked(found, ["query_id"], "score", "vec_id", count).select("query_id", "rank", "vec_id", "score")
