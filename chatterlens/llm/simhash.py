"""Near-duplicate documents by 64-bit SimHash and Golay-code keys.

Fingerprints that differ in at most three bits are found without comparing all
pairs. Split into four quarters, two such fingerprints agree on one quarter in
full; the other 48 bits form two halves, one of which differs in at most one
bit. Twenty-three bits of a half are decoded with the perfect binary Golay code
of length 23: every word lies within three bits of exactly one codeword, and a
word that lies at the edge also gets the codewords just across it. Words one
bit apart then share a codeword, so equal (quarter, codeword) keys bring every
close pair together, and the pairs are verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterlens.llm.components import connected_components, spanning_links
from chatterlens.llm.shared import slices, texts, written

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
# A key shared by more fingerprints than this is compared tile by tile.
TILE = 4096

GOLAY_GENERATOR = 0b110001110101  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1

# The five primes of the XXH64 hash.
P1, P2, P3, P4, P5 = (np.uint64(p) for p in (
    0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))


def _rotate(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


def hash_slices(data: bytes, starts: np.ndarray, ends: np.ndarray, seed: int = SEED) -> np.ndarray:
    """XXH64 of ``data[start:end]`` for every pair, computed side by side.

    Slices of 32 bytes or more take the hash's striped form and go to the
    ``xxhash`` library one by one; shingles are mostly shorter.
    """
    sizes = ends - starts
    out = np.empty(len(starts), np.uint64)
    long = np.flatnonzero(sizes >= 32)
    out[long] = [xxhash.xxh64_intdigest(data[a:b], seed)
                 for a, b in zip(starts[long].tolist(), ends[long].tolist(), strict=True)]
    # Short slices by length, so that equal lengths take the same steps.
    short = np.flatnonzero(sizes < 32)
    order = short[np.argsort(sizes[short].astype(np.uint8), kind="stable")]
    padded = np.frombuffer(data + bytes(8), np.uint8)
    words = np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))
    counts = np.bincount(sizes[order], minlength=32)
    at = 0
    for size, n in enumerate(counts.tolist()):
        if not n:
            continue
        rows = order[at: at + n]
        at += n
        pos = starts[rows]
        h = np.full(n, np.uint64(seed) + P5 + np.uint64(size), np.uint64)
        left = size
        while left >= 8:
            h ^= _rotate(words[pos] * P2, 31) * P1
            h = _rotate(h, 27) * P1 + P4
            pos = pos + 8
            left -= 8
        if left:
            rest = words[pos]
            if left >= 4:
                h ^= (rest & np.uint64(0xFFFFFFFF)) * P1
                h = _rotate(h, 23) * P2 + P3
                rest = rest >> np.uint64(32)
                left -= 4
            for _ in range(left):
                h ^= (rest & np.uint64(0xFF)) * P5
                h = _rotate(h, 11) * P1
                rest = rest >> np.uint64(8)
        h ^= h >> np.uint64(33)
        h *= P2
        h ^= h >> np.uint64(29)
        h *= P3
        h ^= h >> np.uint64(32)
        out[rows] = h
    return out


def _majority(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Per document (``counts`` hashes each, none zero) the bits set in over half.

    Eight byte-wide counters sit in one 64-bit word, so hashes are first added
    up in runs of at most 255.
    """
    firsts = np.concatenate([[0], np.cumsum(counts)[:-1]])
    runs = (counts + 254) // 255
    run_doc = np.repeat(np.arange(len(counts)), runs)
    run_first = np.concatenate([[0], np.cumsum(runs)[:-1]])
    run_start = firsts[run_doc] + 255 * (np.arange(len(run_doc)) - run_first[run_doc])
    lanes = np.uint64(0x0101010101010101)
    out = np.zeros(len(counts), np.uint64)
    for shift in range(8):
        sums = np.add.reduceat((hashes >> np.uint64(shift)) & lanes, run_start)
        per_byte = np.add.reduceat(sums.view(np.uint8).reshape(-1, 8).astype(np.int64), run_first, axis=0)
        bits = (2 * per_byte > counts[:, None]).astype(np.uint64)
        for byte in range(8):
            out |= bits[:, byte] << np.uint64(8 * byte + shift)
    return out


def fingerprints_of(values: list[bytes], shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """SimHash of each text: words are runs without white space, A-Z in lower case.

    A text with fewer words than a shingle is one shingle; one with none has
    fingerprint zero.
    """
    lines = [b" ".join(v.lower().split()) for v in values]
    data = b"\n".join(lines) + b"\n"
    raw = np.frombuffer(data, np.uint8)
    ends = np.flatnonzero((raw == 32) | (raw == 10))
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = np.flatnonzero(raw[ends] == 10)
    first = np.concatenate([[0], last[:-1] + 1])
    empty = np.fromiter((not v for v in lines), bool, len(lines))
    words = last - first + 1
    shingles = np.where(empty, 0, np.maximum(words - shingle_words + 1, 1))
    doc = np.repeat(np.arange(len(lines)), shingles)
    before = np.concatenate([[0], np.cumsum(shingles)[:-1]])
    word = first[doc] + np.arange(len(doc)) - before[doc]
    hashes = hash_slices(data, starts[word], ends[np.minimum(word + shingle_words - 1, last[doc])])
    out = np.zeros(len(lines), np.uint64)
    if len(hashes):
        out[~empty] = _majority(hashes, shingles[~empty])
    return out


def with_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, fingerprint)``, the fingerprint as a signed 64-bit number."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = fingerprints_of(texts(batch), shingle_words).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found)], ["doc_id", "fingerprint"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        run, f"doc_id {kind}, fingerprint bigint")


def _syndromes() -> np.ndarray:
    """Remainder of every 23-bit word's low and high part by the generator."""
    out = np.arange(1 << 23, dtype=np.int32)
    for bit in range(22, 10, -1):
        out ^= np.where(out >> bit & 1, GOLAY_GENERATOR << (bit - 11), 0).astype(np.int32)
    return out.astype(np.int16)


def _codewords() -> np.ndarray:
    """The index (upper 12 bits) of the codeword within three bits, per 23-bit word."""
    syndrome = _syndromes()
    errors = np.zeros(1 << 11, np.int32)
    bits = [1 << i for i in range(23)]
    for i in range(23):
        errors[syndrome[bits[i]]] = bits[i]
        for j in range(i):
            errors[syndrome[bits[i] | bits[j]]] = bits[i] | bits[j]
            for k in range(j):
                errors[syndrome[bits[i] | bits[j] | bits[k]]] = bits[i] | bits[j] | bits[k]
    return ((np.arange(1 << 23, dtype=np.int32) ^ errors[syndrome]) >> 11).astype(np.int16)


def golay_keys(words: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(row, codeword index)``: words at most one bit apart share an index.

    A word gets its own codeword and those of its neighbours that have a
    smaller index: of two adjacent words the one with the larger index then
    also carries the other's.
    """
    own = table[words]
    near = np.stack([own, *(np.minimum(table[words ^ (1 << bit)], own) for bit in range(23))], axis=1)
    near.sort(axis=1)
    new = np.ones(near.shape, bool)
    new[:, 1:] = near[:, 1:] != near[:, :-1]
    row, col = np.nonzero(new)
    return row, near[row, col]


def _candidate_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = _codewords()
    for whole in batches:
        for at in range(0, whole.num_rows, 20_000):
            prints = whole.column(0).slice(at, 20_000).to_numpy(zero_copy_only=False).view(np.uint64)
            for quarter in range(4):
                exact = (prints >> np.uint64(16 * quarter)) & np.uint64(0xFFFF)
                low = prints & np.uint64((1 << (16 * quarter)) - 1)
                high = prints >> np.uint64(16 * quarter) >> np.uint64(16)
                rest = low | (high << np.uint64(16 * quarter))
                for half in range(2):
                    segment = ((rest >> np.uint64(24 * half)) & np.uint64((1 << 23) - 1)).astype(np.int64)
                    row, code = golay_keys(segment, table)
                    key = (code.astype(np.int64) << 19) | (exact[row].astype(np.int64) << 3) | (2 * quarter + half)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(key), pa.array(prints[row].view(np.int64))], ["key", "fingerprint"])


def close_pairs(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between close fingerprints of equal key (``keys`` sorted), as a spanning set."""
    if not len(keys):
        return prints, prints
    cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
    starts, ends = np.concatenate([[0], cuts]), np.concatenate([cuts, [len(keys)]])
    sizes = ends - starts
    a, b = [prints[:0]], [prints[:0]]
    stop = np.repeat(np.where(sizes <= 64, ends, 0), sizes)
    rows, lag = np.arange(len(keys)), 1
    while len(rows := rows[rows + lag < stop[rows]]):  # the row ``lag`` further on in the same run
        near = rows[np.bitwise_count(prints[rows] ^ prints[rows + lag]) <= max_bits]
        a.append(prints[near])
        b.append(prints[near + lag])
        lag += 1
    for start, end in zip(starts[sizes > 64].tolist(), ends[sizes > 64].tolist(), strict=True):
        run = prints[start:end]
        for at in range(0, len(run), 256):
            x, y = np.nonzero(np.bitwise_count(run[at: at + 256, None] ^ run[None, at:]) <= max_bits)
            x, y = spanning_links(run[at + x], run[at + y])
            a.append(x)
            b.append(y)
    return spanning_links(np.concatenate(a), np.concatenate(b))


def _link_runs(max_bits: int, tile: int):
    """Read rows sorted by key; link runs of equal keys, hand on the too long ones.

    A run of more than ``tile`` rows comes out again as rows of ``tile``
    number and key, to be compared tile by tile in other tasks.
    """

    def out(a, b, key=None, tiles=None) -> pa.RecordBatch:
        n = len(a)
        return pa.RecordBatch.from_arrays(
            [pa.array(a.view(np.int64)), pa.array(b.view(np.int64)),
             pa.nulls(n, pa.int64()) if key is None else pa.array(np.full(n, key)),
             pa.nulls(n, pa.int32()) if tiles is None else pa.array(tiles.astype(np.int32))],
            ["a", "b", "key", "tile"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, prints = np.empty(0, np.int64), np.empty(0, np.uint64)
        crowded, passed = None, 0
        for batch in batches:
            keys = np.concatenate([keys, batch.column(0).to_numpy(zero_copy_only=False)])
            prints = np.concatenate([prints, batch.column(1).to_numpy(zero_copy_only=False).view(np.uint64)])
            if crowded is not None and len(keys):
                n = np.searchsorted(keys, crowded, side="right")
                yield out(prints[:n], prints[:n], crowded, (passed + np.arange(n)) // tile)
                keys, prints, passed = keys[n:], prints[n:], passed + n
            if not len(keys):
                continue
            last = np.searchsorted(keys, keys[-1])  # the run that may go on in the next batch
            yield out(*close_pairs(keys[:last], prints[:last], max_bits))
            keys, prints, crowded = keys[last:], prints[last:], None
            if len(keys) > tile:
                crowded, passed = keys[0], len(keys)
                yield out(prints, prints, crowded, np.arange(passed) // tile)
                keys, prints = keys[:0], prints[:0]
        yield out(*close_pairs(keys, prints, max_bits))

    return run


def link_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS, tile: int = TILE) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints within ``max_bits`` (at most 3).

    The links span the same groups as all close pairs do. Keys shared by more
    than ``tile`` fingerprints are split into tiles, and every two tiles meet
    in a task of their own, so no task holds more than two tiles of one key.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be from 0 to {MAX_BITS}")
    schema = "a bigint, b bigint, key bigint, tile int"
    keyed = prints.select("fingerprint").mapInArrow(_candidate_keys, "key bigint, fingerprint bigint")
    found = written(keyed.repartition("key").sortWithinPartitions("key")
                    .mapInArrow(_link_runs(max_bits, tile), schema), "fingerprint-links")
    links, crowded = found.where("key is null").select("a", "b"), found.where("key is not null")
    tiles = crowded.groupBy("key").agg(F.max("tile").alias("last"))
    # Tile t meets every other tile o in the group (smaller, larger).
    met = (crowded.join(tiles, "key")
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("last"))))
           .where("other <> tile or last = 0")
           .select(F.xxhash64("key", F.least("tile", "other"), F.greatest("tile", "other")).alias("pair"),
                   F.col("a").alias("fingerprint")))
    more = (met.repartition("pair").sortWithinPartitions("pair")
            .mapInArrow(_link_runs(max_bits, 1 << 62), schema).select("a", "b"))
    return links.unionByName(more)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` of every document.

    Documents whose fingerprints differ in at most ``max_bits`` bits are
    linked; ``component_id`` is the smallest id reachable over links. Null and
    empty texts have fingerprint zero and are linked like any other; an empty
    table gives no rows, and other columns of ``docs`` are not read. Copies
    share a fingerprint, so only distinct fingerprints are compared. Rows with
    a null id keep a null id and do not name a component unless no other row can.
    """
    marked = written(with_fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    groups = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    parts = connected_components(link_fingerprints(groups, max_bits))
    labelled = groups.join(parts.withColumnRenamed("id", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    lowest = labelled.groupBy("component").agg(F.min("first").alias("component_id"))
    found = labelled.join(lowest, "component").select("fingerprint", "component_id")
    return marked.join(found, "fingerprint").select("doc_id", "fingerprint", "component_id")
