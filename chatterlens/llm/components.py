"""Connected components of a link table, without gathering the graph anywhere."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterlens.llm.shared import written


def with_lowest(links: DataFrame) -> DataFrame:
    """Every row of ``links`` (u, v) with ``m``, the smallest ``v`` of its ``u``.

    The minimums are a table of their own, not an aggregation within the join's
    stage. Only so does adaptive execution split the rows of a hub over tasks.
    """
    low = written(links.groupBy("u").agg(F.min("v").alias("m")), "component-minimums")
    return links.join(low, "u")


def connected_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """``(id, component)`` for every id that has a smaller one in its component.

    ``component`` is the smallest id reachable over the links; ids that are
    their own component, linked or not, are left out. Alternates the large-star
    and small-star steps until the links stay as they are. Every step is
    written, so a lost executor repeats one step at most.
    """
    pairs = written(links.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v"))
                    .where("u <> v").distinct(), "component-links")
    seen = None
    while True:
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = written(with_lowest(both).where("v > u")
                        .select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct(), "component-links")
        # A node's smallest neighbour is linked with the others and with the node.
        low = with_lowest(large).select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("m").alias("v"))
        pairs = written(low.distinct(), "component-links")
        state = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            return pairs.select(F.col("u").alias("id"), F.col("v").alias("component"))
        seen = state


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same nodes as ``a[i]``-``b[i]`` do, one per node at most.

    Each node is linked with the smallest node of its group, so that a task
    which found all pairs of a dense group sends on as many rows as nodes.
    """
    nodes, inverse = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = inverse[: len(a)], inverse[len(a):]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[x], label[y])
        if (low == label[x]).all() and (low == label[y]).all():
            break
        np.minimum.at(label, label[x], low)
        np.minimum.at(label, label[y], low)
        while (label[label] != label).any():
            label = label[label]
    far = np.flatnonzero(label != np.arange(len(nodes)))
    return nodes[label[far]], nodes[far]


def joined(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``label`` once node ``a[i]`` is joined with node ``b[i]``, for every ``i``.

    A node's label is the smallest node of its group; start with each node as
    its own. A task that finds the pairs of a dense group in parts so keeps one
    number a node.
    """
    label = label.copy()
    while True:
        x, y = label[a], label[b]
        apart = x != y
        if not apart.any():
            return label
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (label[label] != label).any():
            label = label[label]
