"""Hard negatives: rows of other labels that score nearly as high as a positive.

Anchors are clustered. By the triangle inequality a row's angle to the centre,
less the widest angle of a member, bounds its product with every member. The
rows are sorted by that bound once per cluster; each member walks down the list and
stops as soon as no later row can change what it has found.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatterlens.llm.meetings import best_ranked, matrix, meet, sound_vectors
from chatterlens.llm.shared import written

# Cluster centres are fitted to so many anchors, one centre for about MEMBERS of them.
CENTRE_SAMPLE = 4096
MEMBERS = 32
# Rows of the sorted list that the members look at together.
STEP = 2048


def fit_centres(v: np.ndarray, count: int) -> np.ndarray:
    """Centres of unit vectors by a few rounds of spherical k-means."""
    centres = v[:count]
    for _ in range(8):
        own = (v @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, v)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 0, sums / np.where(length > 0, length, 1), centres)
    return centres


def unit(v: np.ndarray) -> np.ndarray:
    length = np.linalg.norm(v, axis=1, keepdims=True)
    return v / np.where(length > 0, length, 1)


def walk(ids: np.ndarray, labels: np.ndarray, v: np.ndarray, bound: np.ndarray, members: np.ndarray, own: np.ndarray,
         own_ids: np.ndarray, member: np.ndarray, low: np.ndarray, high: np.ndarray, same: bool, count: int) -> tuple:
    """The ``count`` best rows for each range of scores, walking down rows sorted by ``bound``.

    Range ``w`` belongs to the vector ``members[member[w]]`` and takes scores from ``low[w]`` to
    ``high[w]``, of rows with that member's label (``own``) if ``same``, else of all others.
    Returns the ranges, rows and scores found.
    """
    length = np.linalg.norm(members, axis=1)[member]
    floor = low.astype(float)  # what a later row must reach to matter
    at_range, at_row, at_score = (np.empty(0, t) for t in (np.int64, np.int64, np.float64))
    for start in range(0, len(v), STEP):
        open_ranges = np.flatnonzero(length * bound[start] >= floor)
        if not len(open_ranges):
            break
        part = slice(start, start + STEP)
        needed, row_of = np.unique(member[open_ranges], return_inverse=True)
        scores = members[needed] @ v[part].T
        allowed = (own[needed, None] == labels[part]) == same
        allowed &= own_ids[needed, None] != ids[part]
        scores = np.where(allowed, scores, np.nan)[row_of]
        i, j = np.nonzero((scores >= floor[open_ranges, None]) & (scores <= high[open_ranges, None]))
        at_range = np.concatenate([at_range, open_ranges[i]])
        at_row = np.concatenate([at_row, start + j])
        at_score = np.concatenate([at_score, scores[i, j]])
        order = np.lexsort((ids[at_row], -at_score, at_range))
        at_range, at_row, at_score = at_range[order], at_row[order], at_score[order]
        first = np.searchsorted(at_range, at_range)
        keep = np.arange(len(at_range)) - first < count
        at_range, at_row, at_score, first = (x[keep] for x in (at_range, at_row, at_score, first))
        full = np.flatnonzero(np.bincount(at_range, minlength=len(low)) == count)
        last = np.searchsorted(at_range, full, side="right") - 1
        floor[full] = at_score[last]
    return at_range, at_row, at_score


def best_in_ranges(rows: DataFrame, anchors: DataFrame, centres: dict[int, np.ndarray], same: bool, count: int) -> DataFrame:
    """``(anchor_id, range_id, id, score)``: the best rows in every range of an anchor, over all rows.

    ``anchors`` have ``ranges``, an array of ``range_id, low, high``.
    """
    def compare(held: pa.Table, asked: pa.Table) -> list[np.ndarray]:
        ids, labels, v = held["id"].to_numpy(), held["label"].to_numpy(), matrix(held)
        anchor_ids, own, a = asked["id"].to_numpy(), asked["label"].to_numpy(), matrix(asked)
        ranges = asked["ranges"].combine_chunks()
        per_anchor = pa.compute.list_value_length(ranges).to_numpy()
        member = np.repeat(np.arange(len(a)), per_anchor)
        range_id, low, high = (f.to_numpy(zero_copy_only=False) for f in ranges.flatten().flatten())
        length, direction, towards = np.linalg.norm(v, axis=1), unit(v), unit(a)
        centre = centres.get(a.shape[1], towards[:1])
        cluster = (towards @ centre.T).argmax(axis=1)
        out = []
        for c in np.unique(cluster):
            mine = np.flatnonzero(cluster == c)
            widest = np.arccos(np.clip(towards[mine] @ centre[c], -1, 1)).max()
            angle = np.arccos(np.clip(direction @ centre[c], -1, 1))
            bound = length * (np.cos(np.maximum(angle - widest, 0)) + 1e-7)  # the margin covers rounding
            order = np.argsort(-bound, kind="stable")
            wanted = np.flatnonzero(cluster[member] == c)
            w, row, score = walk(ids[order], labels[order], v[order], bound[order], a[mine], own[mine], anchor_ids[mine],
                                 np.searchsorted(mine, member[wanted]), low[wanted], high[wanted], same, count)
            out.append((anchor_ids[member[wanted[w]]], range_id[wanted[w]], ids[order][row], score))
        return [np.concatenate(column) for column in zip(*out, strict=True)]

    found = meet(rows, anchors, compare, {"anchor_id": "bigint", "range_id": "bigint", "id": "bigint", "score": "double"})
    return best_ranked(found, ["anchor_id", "range_id"], "score", "id", count)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                        label_col: str = "label", positives: int = 5, negatives: int = 5, percent: int = 80) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    The positives of an anchor are the ``positives`` other rows of its label with the highest
    inner product. For each of them, the negatives are the ``negatives`` highest rows of
    other labels that score at most as high, and at least ``percent`` of a hundred as high.
    Ties go to the smaller id. Products are exact for whole-number vectors (up to 2^53).

    Rows without id or label and those with null, empty or non-finite vectors take no part; zero
    vectors do. Of rows that repeat an id the greatest counts, by vector and then label.
    Vectors of different lengths are not compared. An empty table, or one without anchors, gives no
    rows. Other columns are ignored.
    """
    labelled = vectors.where(F.col(label_col).isNotNull()).withColumn("is_anchor", is_anchor)
    labelled = labelled.select(F.col(id_col).alias("id"), F.col(vector_col).alias("v"), F.col(label_col).cast("bigint").alias("label"), "is_anchor")
    rows = written(sound_vectors(labelled, "id", "v", "label", "is_anchor"), "negatives-rows")
    anchors = written(rows.where("is_anchor").drop("is_anchor"), "negatives-anchors")
    rows = rows.drop("is_anchor")
    drawn: dict[int, list] = {}
    for row in anchors.orderBy(F.xxhash64("id"), "id").select("v").limit(CENTRE_SAMPLE).collect():
        drawn.setdefault(len(row["v"]), []).append(row["v"])
    centres = {size: fit_centres(unit(np.array(found)), max(1, len(found) // MEMBERS)) for size, found in drawn.items()}

    everything = F.array(F.struct(F.lit(0).cast("bigint").alias("range_id"), F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high")))
    best = best_in_ranges(rows, anchors.withColumn("ranges", everything), centres, True, positives)
    best = written(best.select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "negatives-positives")
    ranges = best.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct(
        F.col("positive_id").alias("range_id"), (F.col("positive_score") * percent / 100).alias("low"),
        F.col("positive_score").alias("high"))).alias("ranges"))
    asked = written(anchors.join(ranges, "id"), "negatives-ranges")
    found = best_in_ranges(rows, asked, centres, False, negatives)
    return (found.select("anchor_id", F.col("range_id").alias("positive_id"), "rank", F.col("id").alias("negative_id"),
                         F.col("score").alias("negative_score"))
            .join(best, ["anchor_id", "positive_id"])
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
