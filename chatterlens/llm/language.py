"""Language identification by words, backing off to character n-grams.

A known word is scored by its log frequency in each language. An unseen word is
scored by its n-grams, of the greatest length of which any is known, from five letters down to
one. The tables hold every word and n-gram of the documents they are learned from, which have a language label.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from chatterlens.llm.shared import slices, small_batches, table_bytes, texts, written

WORD = re.compile(r"[^\W\d_]+")
LONGEST_GRAM = 5
# Documents that the tables are learned from; more hardly change them.
TRAINING_DOCUMENTS = 10_000
# Words and n-grams are added up in parts of so many.
PART = 50_000
UNKNOWN = "und"
COUNTS = "lang string, size int, key string, n bigint"
# Where a model may be too large for a task, so many words are scored together by their own part of it,
WORDS_TOGETHER = 50_000
# and so many bytes of text are judged together by the scores of their own words.
TEXTS_TOGETHER = 16 << 20
# So many known words are added to every text, as a word or two of its own say little.
GIVEN_WORDS = 4
# Of the labelled documents kept aside one in HELD_OUT, all but this share hold enough known words, with a margin.
HELD_OUT = 5
LOWEST = 0.005
MARGIN = 0.8


def grams_of(word: str, n: int) -> Iterator[str]:
    """The n-grams of a word, its beginning and end marked by spaces; letters alone for ``n`` of 1."""
    marked = word if n == 1 else f" {word} "
    return (marked[i: i + n] for i in range(len(marked) - n + 1))


class LanguageModel(dict):
    """Log frequencies per language: ``rows[model[word]]``, and ``rows[grams[gram]]``.

    ``seen`` tells for each word in which languages it was learned.
    """

    def __init__(self, languages: list[str], words: dict[str, int], grams: dict[str, int], rows: np.ndarray, seen: np.ndarray):
        super().__init__(words)
        self.languages, self.grams, self.rows, self.seen = languages, grams, rows, seen

    def known_grams(self, word: str) -> list[int]:
        """The rows of a word's known n-grams, of the greatest length that has any."""
        for n in range(LONGEST_GRAM, 0, -1):
            if found := [row for row in map(self.grams.get, grams_of(word, n)) if row is not None]:
                return found
        return []

    def guess(self, word: str) -> np.ndarray:
        """The mean row of an unseen word's known n-grams."""
        return self.guesses([word])

    def guesses(self, words: Iterable[str]) -> np.ndarray:
        """The sum over unseen words of the mean row of each one's known n-grams."""
        total, found, sizes = np.zeros(len(self.languages)), [], []

        def add() -> None:
            share = np.repeat(1 / np.array(sizes, float), sizes)
            for at in range(0, len(found), PART):
                total[:] += (share[at: at + PART, None] * self.rows[found[at: at + PART]]).sum(axis=0)
            found.clear()
            sizes.clear()

        for word in words:
            if known := self.known_grams(word):
                found += known
                sizes.append(len(known))
            if len(found) > PART:
                add()
        if found:
            add()
        return total

    def predict(self, values: list[str]) -> tuple[list[str], list[float], list[float]]:
        """The likeliest language of each text, its share of the probability and the share of words known in it."""
        names, scores, known = [], [], []
        for value in values:
            words = WORD.findall(value.lower()) if self.languages else []
            if not any(c.isalpha() for word in words for c in word):
                names.append(UNKNOWN)
                scores.append(0.0)
                known.append(0.0)
                continue
            total, seen = np.zeros(len(self.languages)), np.zeros(len(self.languages))
            for at in range(0, len(words), PART):
                part = words[at: at + PART]
                rows = np.fromiter(map(self.get, part, repeat(-1)), np.int64, len(part))
                unseen = np.flatnonzero(rows < 0)
                if len(unseen):
                    total += self.guesses(part[i] for i in unseen.tolist())
                    rows = rows[rows >= 0]
                total += self.rows[rows].sum(axis=0)
                seen += self.seen[rows].sum(axis=0)
            share = np.exp(total - total.max())
            best = int(total.argmax())
            names.append(self.languages[best])
            scores.append(float(1 / share.sum()))
            known.append(float((seen[best] + GIVEN_WORDS) / (len(words) + GIVEN_WORDS)))
        return names, scores, known


def _counted(counts: dict[tuple[str, int], Counter]) -> Iterator[pa.RecordBatch]:
    for (lang, size), found in counts.items():
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(found), pa.string()), pa.array([size] * len(found), pa.int32()),
             pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())], ["lang", "size", "key", "n"])
    counts.clear()


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words per language, counted within the task."""
    counts: dict[tuple[str, int], Counter] = {}
    for batch in slices(batches):
        for value, lang in zip(texts(batch), batch.column("lang").to_pylist(), strict=True):
            counts.setdefault((lang, 0), Counter()).update(WORD.findall(value.decode().lower()))
        if sum(map(len, counts.values())) > 300_000:
            yield from _counted(counts)
    yield from _counted(counts)


def _count_grams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-grams per language of counted words, added up within the task."""
    counts: dict[tuple[str, int], Counter] = {}
    for batch in batches:
        for word, lang, times in zip(*(batch.column(c).to_pylist() for c in ("key", "lang", "n")), strict=True):
            for n in range(1, LONGEST_GRAM + 1):
                found = counts.setdefault((lang, n), Counter())
                for gram in grams_of(word, n):
                    found[gram] += times
        if sum(map(len, counts.values())) > 300_000:
            yield from _counted(counts)
    yield from _counted(counts)


def count_words(labelled: DataFrame) -> DataFrame:
    """How often each word (``size`` 0) and n-gram stands in the texts of each ``lang``: ``size, key, lang, n``."""
    def added_up(found: DataFrame) -> DataFrame:
        return found.groupBy("size", "key", "lang").agg(F.sum("n").alias("n"))

    # N-grams are taken once from each word, not from each text.
    words = written(added_up(labelled.mapInArrow(_count_words, COUNTS)), "word-counts")
    return words.unionByName(added_up(words.mapInArrow(_count_grams, COUNTS)))


def model_of(found: pa.Table, languages: list[str], totals: np.ndarray) -> LanguageModel:
    """The model of counted words and n-grams, or of some of them; ``totals`` has the sum of all counts by size and language."""
    place = pa.compute.index_in(found["lang"], pa.array(languages, pa.string())).to_numpy()
    sizes, n = found["size"].to_numpy(), found["n"].to_numpy()
    words, grams, rows, seen = {}, {}, [np.empty((0, len(languages)), np.float32)], np.empty((0, len(languages)), bool)
    for size in range(LONGEST_GRAM + 1):
        mine = np.flatnonzero(sizes == size)
        coded = pa.chunked_array([found["key"].take(pa.array(mine)).combine_chunks()]).dictionary_encode().combine_chunks()
        keys = coded.dictionary.to_pylist()
        counts = np.zeros((len(keys), len(languages)), np.float32)
        counts[coded.indices.to_numpy(), place[mine]] = n[mine]
        table, start = grams if size else words, sum(map(len, rows))
        table.update(zip(keys, range(start, start + len(keys)), strict=True))
        if not size:
            seen = counts > 0
        # A key that a language never has still counts as half a sighting; what all languages share says nothing.
        logs = np.log((counts + 0.5) / (totals[size].astype(np.float32) + 1))
        rows.append((logs - logs.mean(axis=1, keepdims=True)).astype(np.float32) if len(languages) else counts)
    return LanguageModel(languages, words, grams, np.concatenate(rows), seen)


def learn_languages(labelled: DataFrame, documents: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Learn the tables from ``text`` and ``lang`` of rows that have both.

    At most about ``documents`` rows, drawn evenly by a hash of their text, are
    used, which bounds the model that every task receives. Without any labelled
    row the model knows no language and answers ``und``.
    """
    labelled = labelled.where("lang is not null and text is not null").select("text", "lang")
    share = min(1.0, documents / max(labelled.select("lang").count(), 1))
    drawn = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < F.lit(int(share * 1_000_000)))
    found = count_words(drawn).toArrow()
    languages = sorted(found["lang"].unique().to_pylist())
    totals = np.zeros((LONGEST_GRAM + 1, len(languages)))
    place = pa.compute.index_in(found["lang"], pa.array(languages, pa.string())).to_numpy()
    np.add.at(totals, (found["size"].to_numpy(), place), found["n"].to_numpy())
    return model_of(found, languages, totals)


def in_known_languages(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text is in one of the languages that its labelled rows teach.

    The likeliest language is wrong for a text in none of them, however sure
    the choice. Such a text has few words known in that language, so it must
    hold about as many as labelled documents that the model did not learn from.
    Every labelled document is either learned from or kept aside for these limits.
    Texts without letters are dropped as well. If no row has a language there is nothing
    to judge by, and all rows stay.
    """
    small_batches(docs.sparkSession)
    has_label = F.col("lang").isNotNull() & F.col("text").isNotNull()
    labelled = docs.where(has_label).select("text", "lang")
    if labelled.isEmpty():
        return docs
    aside = F.pmod(F.xxhash64("text"), F.lit(HELD_OUT)) == 0
    counts = written(count_words(labelled.where(~aside)), "language-counts")
    if counts.isEmpty():  # so few documents that all were kept aside
        aside, counts = F.lit(True), written(count_words(labelled), "language-counts")
    # Words of the documents learned from are all counted, so only the others can hold more.
    scores, languages = score_words(docs.where(~has_label | aside), counts)
    tested = predict_by_scores(labelled.where(aside), scores, languages, "known")
    lowest = dict(tested.where("lang = lang_pred").groupBy("lang")
                  .agg(F.percentile_approx("known", LOWEST, 10_000)).collect())
    # A language without such documents is held to the mildest of the others' limits.
    mildest = min(lowest.values(), default=0.0)
    enough = F.lit(False)
    for lang in languages:
        enough |= (F.col("lang_pred") == lang) & (F.col("known") >= MARGIN * lowest.get(lang, mildest))
    others = [c for c in docs.columns if c != "text"]
    judged = predict_by_scores(docs.select("text", F.struct(*others).alias("others")), scores, languages, "known")
    return judged.where(enough).select("text", "others.*").select(docs.columns)


def _words_of_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct words of each part's texts, found within the task."""
    found: dict[int, set] = {}

    def out() -> Iterator[pa.RecordBatch]:
        for part, words in found.items():
            yield pa.RecordBatch.from_arrays([pa.array([part] * len(words), pa.int64()), pa.array(list(words), pa.string())], ["part", "key"])
        found.clear()

    for batch in slices(batches):
        for value, part in zip(texts(batch), batch.column("part").to_pylist(), strict=True):
            found.setdefault(part, set()).update(WORD.findall(value.decode().lower()))
        if sum(map(len, found.values())) > 500_000:
            yield from out()
    yield from out()


def _grams_of_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The n-grams of each part's words, of every length."""
    for batch in batches:
        found = {(part, n, gram) for part, word in zip(*(c.to_pylist() for c in batch.columns), strict=True)
                 for n in range(1, LONGEST_GRAM + 1) for gram in grams_of(word, n)}
        parts, sizes, keys = zip(*found, strict=True) if found else ((), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(parts, pa.int64()), pa.array(sizes, pa.int32()), pa.array(keys, pa.string())], ["part", "size", "key"])


def score_words(docs: DataFrame, counts: DataFrame, together: int = WORDS_TOGETHER) -> tuple[DataFrame, list[str]]:
    """What each word says for each language: ``key, scores, seen``, and the languages in the order of these arrays.

    Holds every word of ``counts``, a stored table of ``count_words`` of any size, and every other word of ``docs``. Words
    are dealt into parts of about ``together``, each with the counts of its own words and of the n-grams of its unseen
    words, so no task holds the whole model and no unseen word is judged twice.
    """
    sums = counts.groupBy("size", "lang").agg(F.sum("n").alias("n")).collect()
    languages = sorted({r["lang"] for r in sums})
    totals = np.zeros((LONGEST_GRAM + 1, len(languages)))
    for r in sums:
        totals[r["size"], languages.index(r["lang"])] = r["n"]
    counted = counts.where("size = 0")
    words = docs.select(F.lit(0).cast("bigint").alias("part"), "text").mapInArrow(_words_of_parts, "part bigint, key string")
    unseen = written(words.select("key").distinct().join(counted, "key", "left_anti"), "unseen-words")
    part = F.pmod(F.xxhash64("key"), F.lit((counted.count() + unseen.count()) // together + 1)).alias("part")
    unseen = unseen.select(part, "key")
    grams = unseen.mapInArrow(_grams_of_parts, "part bigint, size int, key string").distinct().join(counts, ["size", "key"])
    held = counted.select(part, "size", "key", "lang", "n").unionByName(grams)

    def run(unseen: pa.Table, found: pa.Table) -> pa.Table:
        model, words = model_of(found, languages, totals), unseen["key"].to_pylist()
        guessed = np.array([model.guess(word) for word in words], np.float32).reshape(len(words), len(languages))
        scores, seen = np.concatenate([model.rows[: len(model)], guessed]), np.concatenate([model.seen, np.zeros(guessed.shape, bool)])
        starts = pa.array(np.arange(len(scores) + 1) * len(languages), pa.int32())
        return pa.table([pa.array([*model, *words], pa.string()), *(pa.ListArray.from_arrays(starts, pa.array(v.ravel())) for v in (scores, seen))],
                        ["key", "scores", "seen"])

    scored = unseen.groupBy("part").cogroup(held.groupBy("part")).applyInArrow(run, "key string, scores array<float>, seen array<boolean>")
    return written(scored, "word-scores"), languages


def predict_by_scores(docs: DataFrame, scores: DataFrame, languages: list[str], known_col: str | None = None,
                      together: int = TEXTS_TOGETHER) -> DataFrame:
    """``predict_languages`` by the table of ``score_words``, which must hold every word of ``docs``.

    Texts are dealt into parts of about ``together`` bytes, and each part gets the scores of its own words.
    """
    added = {"lang_pred": StringType(), "score": DoubleType()} | ({known_col: DoubleType()} if known_col else {})
    docs = docs.drop(*added)
    dealt = docs.withColumn("part", F.pmod(F.xxhash64(*docs.columns), F.lit(table_bytes(docs, "text") // together + 1)))
    # Dealt by word at once, as the join needs them, so that they are shuffled once for both.
    words = dealt.select("part", "text").mapInArrow(_words_of_parts, "part bigint, key string").repartition("key").distinct()

    def run(mine: pa.Table, found: pa.Table) -> pa.Table:
        rows, seen = (found[c].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(found), len(languages))
                      for c in ("scores", "seen"))
        model = LanguageModel(languages, dict(zip(found["key"].to_pylist(), range(len(found)), strict=True)), {}, rows, seen)
        mine = mine.drop_columns("part")
        judged = [model.predict([v.decode() for v in texts(batch)]) for batch in slices(mine.to_batches())]
        for i, (name, kind) in enumerate(added.items()):
            values = [v for part in judged for v in part[i]]
            mine = mine.append_column(name, pa.array(values, pa.string() if kind == StringType() else pa.float64()))
        return mine

    schema = StructType([*docs.schema.fields, *(StructField(name, kind) for name, kind in added.items())])
    return dealt.groupBy("part").cogroup(words.join(scores, "key").groupBy("part")).applyInArrow(run, schema)


def predict_by_counts(docs: DataFrame, counts: DataFrame, known_col: str | None = None, together: int = TEXTS_TOGETHER) -> DataFrame:
    """``predict_languages`` by the model of a stored table of ``count_words``, which may be of any size."""
    return predict_by_scores(docs, *score_words(docs, counts), known_col, together)


def predict_languages(docs: DataFrame, model: LanguageModel, known_col: str | None = None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every row, from the whole text.

    ``und`` with score 0 where the text is null or has no letter. With
    ``known_col`` a column of that name gives the share of words known in the
    language, which unlike the score does not grow with the text. Columns of
    ``docs`` with these names are replaced; all others are kept.
    """
    added = {"lang_pred": StringType(), "score": DoubleType()} | ({known_col: DoubleType()} if known_col else {})
    docs = docs.drop(*added)
    shared = docs.sparkSession.sparkContext.broadcast((model.languages, dict(model), model.grams, model.rows, model.seen))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = LanguageModel(*shared.value)
        for batch in slices(batches):
            found = tables.predict([v.decode() for v in texts(batch)])[: len(added)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *(pa.array(v, pa.float64() if i else pa.string()) for i, v in enumerate(found))],
                [*batch.schema.names, *added])

    schema = StructType([*docs.schema.fields, *(StructField(name, kind) for name, kind in added.items())])
    return docs.mapInArrow(run, schema)
