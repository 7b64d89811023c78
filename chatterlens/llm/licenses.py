"""Find license notices in texts, also slightly altered ones, and say where they are.

Winnowed word triples of the notices form an inverted index. Where a text has
triples of a notice, the words around them are aligned with the notice inside a
narrow band, which gives the share of the notice found and its span.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterlens.llm.shared import slices, texts
from chatterlens.llm.wording import numbered, phrase_starts, words_of

# Notices by name: whole licenses ("text"), the headers of source files, opening sentences and short forms.
TEXTS = Path(__file__).parent / "license_texts"
NOTICES = json.loads((TEXTS / "short.json").read_text(encoding="utf-8")) | {
    p.stem: p.read_text(encoding="utf-8") for p in sorted(TEXTS.glob("*.txt"))}
TRIPLE = 3
WINDOW = 2  # of neighbouring triples one is indexed, so any four shared words are noticed
COVERAGE = 0.8
WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
# The license that an SPDX line names, such as "MIT OR Apache-2.0".
SPDX = re.compile(rb"[ \t]*:[ \t]*(\(*[\w.+:-]+\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*[\w.+:-]+\)*)*)")
# A notice of up to SHORT words counts only with all of its words but these, as the others say which license it is.
SHORT = 16
PLAIN = set(words_of(b"a an and general in international is license licensed of public released terms the this to under "
                     b"unported v version work"))
PLACE_BITS = 20


class NoticeIndex:
    """The notices' words and winnowed triples."""

    def __init__(self, notices: dict[str, str] = NOTICES):
        split = {name: words_of(text.encode()) for name, text in notices.items()}
        self.known = {w: i for i, w in enumerate(sorted({w for words in split.values() for w in words}), 1)}
        self.notices = [(name, np.array([self.known[w] for w in words], np.int32))
                        for name, words in split.items() if len(words) >= TRIPLE]
        self.lengths = np.array([len(words) for _, words in self.notices])
        self.counts = [np.unique(words, return_counts=True) for _, words in self.notices]
        plain = {self.known.get(w) for w in PLAIN}
        self.telling = [set(words.tolist()) - plain if len(words) <= SHORT else set() for _, words in self.notices]
        entries = []
        for number, (_, words) in enumerate(self.notices):
            keys = self.triples(words, np.arange(len(words) - TRIPLE + 1))
            ranks = [zlib.crc32(int(k).to_bytes(8, "little")) for k in keys]
            picked = {min(range(i, min(i + WINDOW, len(keys))), key=lambda j: (ranks[j], j))
                      for i in range(max(len(keys) - WINDOW + 1, 1))}
            entries += [(int(keys[i]), number, i) for i in picked]
        self.keys, self.notice, self.place = (np.array(c, np.int64) for c in zip(*sorted(entries), strict=True))

    def triples(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        base, words = len(self.known) + 1, words.astype(np.int64)
        return (words[starts] * base + words[starts + 1]) * base + words[starts + 2]

    def hits(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places of ``words`` with a triple of the index, the first entry that has it and the one after the last."""
        starts = phrase_starts(words, TRIPLE)
        keys = self.triples(words, starts)
        left = np.searchsorted(self.keys, keys)
        hit = np.flatnonzero(np.append(self.keys, -1)[left] == keys)
        return starts[hit], left[hit], np.searchsorted(self.keys, keys[hit], side="right")

    def candidates(self, words: np.ndarray, coverage: float) -> Iterator[tuple[int, int]]:
        """``(notice, likely first word)`` of every place that shares a triple and enough words with a notice."""
        starts, left, right = self.hits(words)
        found = right - left
        hit = np.repeat(np.arange(len(starts)), found)
        entry = left[hit] + np.arange(len(hit)) - np.repeat(np.cumsum(found) - found, found)
        notice, start = self.notice[entry], starts[hit] - self.place[entry]
        room = np.minimum(start + self.lengths[notice] + 2 * band(self.lengths[notice]), len(words))
        enough = room - np.maximum(start - 2 * band(self.lengths[notice]), 0) >= coverage * self.lengths[notice]
        notice, start = notice[enough], start[enough]
        order = np.lexsort([start, notice])
        notice, start = notice[order], start[order]
        at = 0
        while at < len(start):  # places a few words apart are one: the middle of their triples
            number, width = int(notice[at]), int(band(self.lengths[notice[at]]))
            end = at + int(np.searchsorted(start[at: np.searchsorted(notice, number, side="right")], start[at] + width, side="right"))
            likely, at = int(start[(at + end - 1) // 2]), end
            near = words[max(likely - width, 0): likely + int(self.lengths[number]) + width]
            kinds, counts = self.counts[number]
            if np.minimum(np.bincount(near, minlength=len(self.known) + 1)[kinds], counts).sum() >= coverage * self.lengths[number]:
                yield number, likely


def band(words):
    """How far an alignment may leave the diagonal."""
    return 2 + words // 10


def align(notice: np.ndarray, words: np.ndarray, start: int) -> tuple[int, int, int]:
    """Most words of ``notice`` found in order near ``start``, with their first and last place.

    Each cell is one number: the words matched, then the first place, then the
    last one counted down, so that the largest is the best and shortest match.
    """
    width = band(len(notice))
    origin, size = start - width, len(notice) + 2 * width
    near = np.zeros(size, np.int32)
    a, b = max(origin, 0), min(origin + size, len(words))
    near[a - origin: b - origin] = words[a:b]
    one, low = 1 << 2 * PLACE_BITS, (1 << PLACE_BITS) - 1
    places = np.arange(size, dtype=np.int64)
    alone, last = one | places << PLACE_BITS | low - places, low - places
    best = np.zeros(2 * width + 2, np.int64)  # by offset from the diagonal; the last stays zero
    for i, word in enumerate(notice.tolist()):
        row = best[1:].copy()
        same = np.flatnonzero(near[i: i + 2 * width + 1] == word)
        if len(same):
            before = best[same]
            row[same] = np.maximum(row[same], np.where(before > 0, (before & ~low) + one | last[i + same], alone[i + same]))
            np.maximum.accumulate(row, out=row)
        best[:-1] = row
    top = int(best.max())
    return top >> 2 * PLACE_BITS, origin + (top >> PLACE_BITS & low), origin + low - (top & low)


def find_notices(docs: DataFrame, index: NoticeIndex | None = None, coverage: float = COVERAGE,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, license, coverage, start, end)`` for every notice in a text.

    ``coverage`` is the share of the notice's words found in order, at least
    the given one; ``start`` and ``end`` are byte positions in the UTF-8 text. Where
    notices overlap, the one with most words found beyond those missing is
    reported. An SPDX line is reported with the license it names. Null and
    empty texts have none, repeated rows are reported once each, an empty
    table gives no rows, and other columns are left out.
    """
    index = index or NoticeIndex()

    def scan(value: bytes, words: np.ndarray) -> Iterator[tuple]:
        found = []
        for notice, start in index.candidates(words, coverage):
            name, wording = index.notices[notice]
            matched, first, last = align(wording, words, start)
            if matched >= coverage * len(wording) and index.telling[notice] <= set(words[first: last + 1].tolist()):
                found.append((2 * matched - len(wording), matched / len(wording), name, first, last))
        if found:
            spans = [m.span() for m in WORD.finditer(value)]
            taken: list[tuple[int, int]] = []
            for _, share, name, first, last in sorted(found, reverse=True):
                if all(last < a or first > b for a, b in taken):
                    taken.append((first, last))
                    end = spans[last][1]
                    if name == "SPDX" and (named := SPDX.match(value, end)):
                        name, end = f"SPDX {named[1].decode()}", named.end()
                    yield name, share, spans[first][0], end

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            values = texts(batch)
            words, counts = numbered(values, index.known)
            ends = np.cumsum(counts + 1)
            near = np.unique(np.searchsorted(ends, index.hits(words)[0], side="right"))
            rows = [(i, *hit) for i in near.tolist()
                    for hit in scan(values[i], words[ends[i] - counts[i] - 1: ends[i] - 1])]
            kinds = (pa.string(), pa.float64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array([r[0] for r in rows], pa.int64())),
                 *(pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds, 1))],
                ["doc_id", "license", "coverage", "start", "end"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        run, f"doc_id {kind}, license string, coverage double, start bigint, end bigint")
