"""Neighbour search and hard negatives against brute force. All vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from chatterlens.llm import hard_negatives, meetings, neighbours

SCHEMA = "vec_id long, embedding array<double>, label int, id long, v string, rank int, score string"
UNUSABLE = [(900, None, 1), (901, [None] * 12, 1), (902, [float("nan")] * 12, 1), (903, [float("inf")] * 12, 1), (904, [], 1)]


def table(spark, rows):
    """Vectors with extra columns whose names the operators also use."""
    return spark.createDataFrame([(*r, 0, "-", 0, "-") for r in rows], SCHEMA)


def whole_vectors(seed=1, count=300):
    """Whole-number vectors, a third of them equal, so that many products tie."""
    rng = np.random.default_rng(seed)
    v = rng.integers(-9, 10, (count, 12))
    v[::3] = v[0]
    return v.astype(float)


def test_nearest_neighbours(spark, monkeypatch):
    v = whole_vectors() * np.linspace(0.5, 2, 300)[:, None]
    rows = [(i, x.tolist(), 1) for i, x in enumerate(v)] + UNUSABLE + [(905, [0.0] * 12, 1), (20, v[20].tolist(), 1), (906, [1.0, 2.0], 1)]
    vectors = table(spark, rows)
    index = neighbours.build_index(vectors)
    queries = vectors.where("vec_id % 20 = 0 or vec_id > 899")
    for fewest, recall in ((1000, 1.0), (16, 0.9)):  # in one step, and in several
        got = {}
        for r in neighbours.nearest(index, queries, 7, fewest=fewest).collect():
            got.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
        assert set(got) == set(range(0, 300, 20))
        hits = 0
        for i, found in got.items():
            products = (v * v[i]).sum(axis=1)
            order = [j for j in np.lexsort((np.arange(300), -products)) if j != i][:7]
            assert sorted(found) == list(range(1, 8)) and all(s == products[j] for j, s in found.values())
            hits += len({j for j, _ in found.values()} & set(order))
            assert fewest < 1000 or [found[k][0] for k in range(1, 8)] == order
        assert hits >= recall * 7 * len(got)


def test_hard_negatives(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "STEP", 16)
    monkeypatch.setattr(hard_negatives, "MEMBERS", 4)
    monkeypatch.setattr(meetings.meet, "__defaults__", (100, 7))
    v = whole_vectors(2)
    v[100:200] = np.abs(v[100:200]) + 20  # a cluster, so that walks end early
    labels = np.arange(300) // 2 % 4
    rows = [(i, x.tolist(), int(k)) for i, (x, k) in enumerate(zip(v, labels, strict=True))] + UNUSABLE + [(700, v[0].tolist(), None)]
    found = hard_negatives.mine_hard_negatives(table(spark, [*rows, rows[5]]), F.col("vec_id") % 10 == 0)
    want = []
    for i in range(0, 300, 10):
        products = v @ v[i]
        order = np.lexsort((np.arange(300), -products))
        for p in [j for j in order if labels[j] == labels[i] and j != i][:5]:
            fits = [j for j in order if labels[j] != labels[i] and 80 * products[p] <= 100 * products[j] <= 100 * products[p]][:5]
            want += [(i, p, k + 1, j, products[p], products[j]) for k, j in enumerate(fits)]
    assert want and sorted(map(tuple, found.collect())) == sorted(want)


def test_walk_ends_where_no_later_row_can_matter():
    """Rows beyond the certified end are never looked at: here they would raise the result."""
    n = 3 * hard_negatives.STEP
    v, bound = np.ones((n, 1)), np.linspace(2, 1, n)
    v[-1] = 100  # contradicts its bound
    one = np.ones((1, 1))
    _, row, _ = hard_negatives.walk(np.arange(n), np.zeros(n), v * 2, bound, one, np.zeros(1), np.array([-1]), np.zeros(1, int),
                                    np.array([-np.inf]), np.array([np.inf]), True, 3)
    assert row.tolist() == [0, 1, 2]


def test_empty_tables(spark):
    none = table(spark, UNUSABLE)
    assert neighbours.nearest(neighbours.build_index(none), none).count() == 0
    assert hard_negatives.mine_hard_negatives(none, F.lit(True)).count() == 0
    assert hard_negatives.mine_hard_negatives(none.where("false"), F.lit(True)).count() == 0
