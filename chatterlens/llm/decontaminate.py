"""Find and remove documents that hold passages of benchmark items.

Every task sorts the suffixes of its documents, by words, into suffix arrays
and looks up each benchmark suffix by binary search. Only suffixes whose first
words all occur in the benchmark are sorted; no other can match.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterlens.llm.shared import slices, table_bytes, texts
from chatterlens.llm.wording import numbered, phrase_keys, phrase_starts, words_of

WINDOW_WORDS = 10
# The benchmark goes to every task; a larger one has to be searched in parts.
MAX_BENCHMARK_BYTES = 256 << 20


class Benchmark:
    """The suffixes of benchmark items, sorted for lookups."""

    def __init__(self, items: list[tuple[int, bytes]], window: int = WINDOW_WORDS):
        split = [(item, words) for item, value in items if (words := words_of(value))]
        self.known = {w: i for i, w in enumerate(sorted({w for _, words in split for w in words}), 1)}
        self.suffixes: list[tuple[int, np.ndarray, np.ndarray, np.ndarray]] = []
        at = 0
        by_size: dict[int, list] = {}
        for item, words in split:
            size = min(window, len(words))
            numbers = np.array([self.known[w] for w in words], np.int32)
            starts = np.arange(len(words) - size + 1)
            by_size.setdefault(size, []).append((phrase_keys(numbers, starts, size), np.full(len(starts), item), at + starts))
            at += len(words) + 1
        for size, parts in by_size.items():
            keys, owner, place = (np.concatenate(p) for p in zip(*parts, strict=True))
            order = np.argsort(keys, kind="stable")
            self.suffixes.append((size, keys[order], owner[order], place[order]))

    def search(self, values: list[bytes]) -> tuple[np.ndarray, list[tuple[np.ndarray, ...]]]:
        """Word counts, and per text its longest matches as (item, first word, words)."""
        words, counts = numbered(values, self.known)
        none = np.empty(0, np.int64)
        items, docs_at, tests_at, sizes = [none], [none], [none], [none]
        for size, tests, owner, place in self.suffixes:
            starts = phrase_starts(words, size)
            keys = phrase_keys(words, starts, size)
            order = np.argsort(keys, kind="stable")
            array, keys = starts[order], keys[order]
            left, right = np.searchsorted(keys, tests), np.searchsorted(keys, tests, side="right")
            found = right - left
            test = np.repeat(np.arange(len(tests)), found)
            within = np.arange(len(test)) - np.repeat(np.cumsum(found) - found, found)
            items.append(owner[test])
            docs_at.append(array[left[test] + within])
            tests_at.append(place[test])
            sizes.append(np.full(len(test), size))
        item, here, there, size = map(np.concatenate, (items, docs_at, tests_at, sizes))
        # Hits that follow each other in the text and in the item are one match.
        order = np.lexsort([here, here - there])
        item, here, there, size = item[order], here[order], there[order], size[order]
        new = np.ones(len(here) + 1, bool)
        new[1:-1] = (np.diff(here) != 1) | (np.diff(here - there) != 0)
        heads = np.flatnonzero(new)
        first, last = heads[:-1], heads[1:] - 1
        begins = np.concatenate([[0], np.cumsum(counts + 1)])
        doc = np.searchsorted(begins, here[first], side="right") - 1
        by_doc = np.argsort(doc, kind="stable")
        bounds = np.searchsorted(doc[by_doc], np.arange(len(values) + 1))
        start, length = here[first] - begins[doc], here[last] - here[first] + size[first]
        return counts, [tuple(x[by_doc[a:b]] for x in (item[first], start, length))
                        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]


def load_benchmark(items: DataFrame, window: int = WINDOW_WORDS, id_col: str = "item_id",
                   text_col: str = "text") -> Benchmark:
    """Read the benchmark items; those without id or words match nothing."""
    size = table_bytes(items, text_col)
    if size > MAX_BENCHMARK_BYTES:
        raise ValueError(f"the benchmark has {size} bytes of text; search it in parts of {MAX_BENCHMARK_BYTES}")
    rows = items.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()).select(id_col, text_col).collect()
    return Benchmark([(r[0], r[1].encode()) for r in rows], window)


def hit_words(matches: tuple[np.ndarray, ...]) -> int:
    """Words of a text that lie inside any of its matches."""
    _, start, length = matches
    order = np.argsort(start, kind="stable")
    end = np.maximum.accumulate((start + length)[order])
    before = np.concatenate([[0], end[:-1]])
    return int(np.maximum(end - np.maximum(start[order], before), 0).sum())


def find_contamination(docs: DataFrame, benchmark: Benchmark, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """``(doc_id, n_words, n_hit, matches)`` of every document.

    ``matches`` lists the longest verbatim matches: the item, the document's
    first matching word and the number of words. Null and empty texts have no
    words, repeated rows get equal results, an empty table gives no rows, and
    other columns are left out.
    """
    match = pa.struct([("item_id", pa.int64()), ("start", pa.int64()), ("words", pa.int64())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            counts, matches = benchmark.search(texts(batch))
            listed = [[dict(zip(("item_id", "start", "words"), row, strict=True))
                       for row in zip(*(x.tolist() for x in m), strict=True)] for m in matches]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts), pa.array([hit_words(m) if len(m[0]) else 0 for m in matches], pa.int64()),
                 pa.array(listed, pa.list_(match))], ["doc_id", "n_words", "n_hit", "matches"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        run, f"doc_id {kind}, n_words bigint, n_hit bigint, matches array<struct<item_id:bigint,start:bigint,words:bigint>>")


def remove_contaminated(docs: DataFrame, benchmark: Benchmark) -> DataFrame:
    """The documents that share no window with the benchmark, all columns kept."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            _, matches = benchmark.search(texts(batch))
            yield batch.filter(pa.array([not len(m[0]) for m in matches], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
