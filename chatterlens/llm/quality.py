"""Document quality by a generalised additive model with pairwise interactions.

Each text is measured by a few plain statistics. Shallow trees, boosted in
turns over the statistics and then over the strongest pairs of them, are added
up in lookup tables, so a score is a sum of table entries: one per statistic
and one per pair.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterlens.llm.shared import slices, texts, written

# Labelled documents that the tables are fitted on, at most.
TRAINING_DOCUMENTS = 30_000
THRESHOLD = 0.7

UPPER = bytes(range(65, 91))
DIGITS = b"0123456789"
STOPS = b".,;:?"
SYMBOLS = b"#$%&*+<=>@[\\]^_`{|}~/"
MARKS = b"!"
FEATURES = ("log_bytes", "word_bytes", "upper", "digits", "stops", "symbols", "marks", "non_ascii", "distinct_words",
            "repeated_neighbours", "bytes_per_line", "distinct_lines", "lone_symbols", "longest_word")


def measure(value: bytes) -> tuple[float, ...]:
    """The statistics named in ``FEATURES``; an empty text has zeros."""
    n = len(value)
    words = value.split()
    if not words:
        return (0.0,) * len(FEATURES)
    lines = value.split(b"\n")
    distinct = set(words)

    def share(kinds: bytes) -> float:
        return (n - len(value.translate(None, kinds))) / n

    return (np.log(n), n / len(words), share(UPPER), share(DIGITS), share(STOPS), share(SYMBOLS), share(MARKS),
            share(bytes(range(128, 256))), len(distinct) / len(words) ** 0.8,
            sum(map(operator.eq, words, words[1:])) / len(words), n / len(lines), len(set(lines)) / len(lines),
            sum(map(words.count, (b"|", b"-", b"*"))) / len(words), float(max(map(len, distinct))))


def with_features(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, features)`` of every whole text; null texts read as empty."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = np.array([measure(v) for v in texts(batch)], np.float32).reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * len(FEATURES),
                                                           pa.array(rows.ravel()))], ["doc_id", "features"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        run, f"doc_id {kind}, features array<float>")


class AdditiveModel:
    """Lookup tables per feature and per pair of features; scores are log odds."""

    BINS, COARSE, ROUNDS, RATE, PAIRS = 48, 8, 60, 0.25, 6

    def fit(self, x: np.ndarray, y: np.ndarray) -> AdditiveModel:
        """Fit on rows ``x`` and 0/1 labels ``y``; without rows every score is 0.5."""
        self.edges, self.coarse = (
            [np.unique(np.quantile(c, np.arange(1, bins) / bins)) if len(x) else np.empty(0) for c in x.T]
            for bins in (self.BINS, self.COARSE))
        self.tables = [np.zeros(len(e) + 1) for e in self.edges]
        self.pairs: dict[tuple[int, int], np.ndarray] = {}
        self.base = float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
        if not len(x):
            return self
        fine, rough = self._bins(x, self.edges), self._bins(x, self.coarse)
        odds = np.full(len(y), self.base)
        for _ in range(self.ROUNDS):
            for j, table in enumerate(self.tables):
                step = self.RATE * _tree(*self._sums(fine[j], len(table), odds, y))
                table += step
                odds += step[fine[j]]
        size = self.COARSE
        cells = {(a, b): rough[a] * size + rough[b] for a, b in combinations(range(x.shape[1]), 2)}
        gains = {pair: _gain(*self._sums(cell, size * size, odds, y)) for pair, cell in cells.items()}
        self.pairs = {pair: np.zeros(size * size) for pair in sorted(gains, key=gains.get)[-self.PAIRS:]}
        for _ in range(self.ROUNDS // 2):
            for pair, table in self.pairs.items():
                g, h = (s.reshape(size, size) for s in self._sums(cells[pair], size * size, odds, y))
                step = self.RATE * _square_tree(g, h).ravel()
                table += step
                odds += step[cells[pair]]
        return self

    @staticmethod
    def _bins(x: np.ndarray, edges: list[np.ndarray]) -> list[np.ndarray]:
        return [np.searchsorted(e, c, side="right") for e, c in zip(edges, x.T, strict=True)]

    @staticmethod
    def _sums(cell: np.ndarray, size: int, odds: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-odds))
        return np.bincount(cell, y - p, size), np.bincount(cell, p * (1 - p), size)

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row: the tables' entries added up."""
        odds = np.full(len(x), self.base)
        for table, cell in zip(self.tables, self._bins(x, self.edges), strict=True):
            odds += table[cell]
        rough = self._bins(x, self.coarse)
        for (a, b), table in self.pairs.items():
            odds += table[rough[a] * self.COARSE + rough[b]]
        return 1 / (1 + np.exp(-odds))


def _gain(g: np.ndarray, h: np.ndarray) -> float:
    return float((g * g / (h + 5)).sum())


def _cut(g: np.ndarray, h: np.ndarray) -> int:
    """Where to cut a row of bins in two so that the halves gain most."""
    left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    gains = left_g ** 2 / (left_h + 5) + (g.sum() - left_g) ** 2 / (h.sum() - left_h + 5)
    return int(gains.argmax()) + 1 if len(gains) else len(g)


def _tree(g: np.ndarray, h: np.ndarray, depth: int = 2) -> np.ndarray:
    """A shallow tree over one feature's bins, as the value of each bin."""
    if depth == 0 or len(g) < 2:
        return np.full(len(g), g.sum() / (h.sum() + 5))
    at = _cut(g, h)
    return np.concatenate([_tree(g[:at], h[:at], depth - 1), _tree(g[at:], h[at:], depth - 1)])


def _square_tree(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    """A tree that cuts one feature and then, in each half, the other."""
    at = _cut(g.sum(axis=1), h.sum(axis=1))
    halves = [np.tile(_tree(g[s].sum(axis=0), h[s].sum(axis=0), 1), (len(g[s]), 1)) for s in (slice(at), slice(at, None))]
    return np.concatenate(halves)


def fit_quality(features: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS) -> AdditiveModel:
    """Fit on ``features`` of the documents that ``labels`` (doc_id, quality) covers.

    About ``documents`` labelled rows at most are used, drawn evenly by a hash
    of their ids, so what reaches the driver has a fixed size whatever copies there are.
    """
    known = labels.where("quality in (0, 1)").select("doc_id", "quality")
    rows = features.join(known, "doc_id").select("doc_id", "features", "quality")
    share = min(1.0, documents / max(rows.count(), 1))
    drawn = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.lit(int(share * 1_000_000))).drop("doc_id").toArrow()
    x = np.array(drawn.column("features").to_pylist(), np.float32).reshape(-1, len(FEATURES))
    order = np.lexsort(x.T)
    return AdditiveModel().fit(x[order], drawn.column("quality").to_numpy()[order].astype(float))


def score_quality(features: DataFrame, model: AdditiveModel) -> DataFrame:
    """``(doc_id, score)``: how likely each document is a good one, from 0 to 1."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("features").flatten().to_numpy().reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.score(x))], ["doc_id", "score"])

    kind = features.schema["doc_id"].dataType.simpleString()
    return features.select("doc_id", "features").mapInArrow(run, f"doc_id {kind}, score double")


def measured(docs: DataFrame) -> DataFrame:
    """The features of all documents, written once for fitting and scoring."""
    return written(with_features(docs), "quality-features")
