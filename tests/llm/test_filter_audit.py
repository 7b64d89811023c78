"""The filter audit against a plain count. All documents are made up for the tests."""

from __future__ import annotations

import random
import re
from itertools import permutations

from chatterlens.llm import filter_audit

SCHEMA = "doc_id long, text string, source string, part string, mask string, n long, state string"


def documents():
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(400)]
    texts = [" ".join(rng.sample(words, 60)), " ".join(words[:10] * 9), "SHOUT " * 70, "a $ b", " ".join(rng.sample(words, 80)) + " #",
             "", None, "x y", " \t\n", "é" * 30_000, " ".join(words * 20)]
    rows = [(i, texts[i % len(texts)], ["web", "news", None][i % 3]) for i in range(120)]
    rng.shuffle(rows)  # smaller ids also come late
    return [*rows, rows[0], (None, texts[0], "web"), (None, "alone", "late")]


def failed(text, doc_id, smallest):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {x for x, fails in zip("ABCDE", (
        len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        re.search("[#$%&*|]", text), doc_id > smallest[text]), strict=True) if fails}


def test_audit_of_documents_that_arrive_in_any_order(spark, scratch):
    rows = documents()
    for i in range(6):  # one file for each micro-batch
        spark.createDataFrame([(*r, "-", "-", 0, "-") for r in rows[i::6]], SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/docs")
    labels = spark.createDataFrame([(i, i % 2, int(i % 5 == 0)) for i in range(100)] + [(4, None, 1)], "doc_id long, quality int, toxic int")
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in filter_audit.audit_filters(spark, f"{scratch}/docs", labels, 6).collect()}
    last, smallest = float("inf"), {}
    for doc_id, text, _ in rows:
        smallest[text or ""] = min(smallest.get(text or "", last), last if doc_id is None else doc_id)
    docs = [(source or "", failed(text, last if i is None else i, smallest), i is not None and i < 100 and i % 2 == 1,
             i is not None and i < 100 and i % 5 == 0 or i == 4) for i, text, source in rows]
    want, removals = {}, {}
    for part in {d[0] for d in docs}:
        mine = [d[1:] for d in docs if d[0] == part]
        for order in map("".join, permutations("ABCDE")):
            for i, x in enumerate(order):
                left = [d for d in mine if not d[0] & set(order[:i])]
                gone = [d for d in left if x in d[0]]
                fails = sum(x in d[0] for d in mine)
                want[part, order, i + 1] = (len(left) - len(gone), len(gone), fails - len(gone), sum(d[0] == {x} for d in mine),
                                            sum(d[1] for d in gone), sum(d[2] for d in gone))
                removals[part, x] = removals.get((part, x), 0) + len(gone)
    assert got == {k: (*v, removals[k[0], k[1][k[2] - 1]]) for k, v in want.items()}


def test_empty_table(spark, scratch):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/docs")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_filters(spark, f"{scratch}/docs", labels).count() == 0
