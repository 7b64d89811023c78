"""Remove passages that an earlier document already holds, byte for byte.

Every string of ``length`` bytes is sent to one shard chosen by its content:
the smallest hash of the short grams inside it. Neighbouring strings mostly
share that gram and travel as one segment. First only the hashes are compared,
so that segments whose gram one document alone has never travel. A shard sorts
the suffixes of the others by induced sorting; suffixes that share ``length``
bytes with their neighbour form a class, and every document but the first of a
class loses the string. Covered ranges return to their documents, where they
are merged and cut out.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chatterlens.llm.shared import slices, table_bytes, texts, written
from chatterlens.llm.suffix_array import common_prefixes, suffix_array

LENGTH = 50
GRAM = 16
# Bytes of text per shard and per group of documents that are cut together.
SHARD_BYTES = 4 << 20
GROUP_BYTES = 8 << 20
# Bytes of text dealt at a time; the hashes take many times as much.
DEALT_BYTES = 2 << 20
# Documents looked at to find grams that very many documents share. This only
# steers how strings are dealt to shards; no result depends on it.
SAMPLED_DOCUMENTS = 500
COMMON_SHARE = 0.02
# Strings with the same gram travel in segments of at most this many.
SEGMENT_STRINGS = 64
END = b"\xff"  # never part of UTF-8 text

RANGES = np.dtype([("doc", "<i8"), ("start", "<i4"), ("strings", "<i4")])
SEGMENTS = np.dtype([("doc", "<i8"), ("start", "<i4"), ("strings", "u1")])


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A 63-bit hash of the ``GRAM`` bytes at every position (shorter at the end by as many)."""
    out, factor, width = data.astype(np.uint64) + np.uint64(1), 0x9E3779B97F4A7C15, 1
    while width < GRAM:
        out = out[:-width] * np.uint64(factor) + out[width:]
        factor, width = factor * factor % (1 << 64), 2 * width
    out ^= out >> np.uint64(29)
    out *= np.uint64(0xBF58476D1CE4E5B9)
    out ^= out >> np.uint64(32)
    return out >> np.uint64(1)


def smallest_of(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours."""
    out, done = values, 1
    while done < width:
        step = min(done, width - done)
        out, done = np.minimum(out[:-step], out[step:]), done + step
    return out


def ranges_of(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions ``start .. start + size - 1`` of all ranges, one after another."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


class Segmenter:
    """Cuts documents into segments of strings that share their smallest gram."""

    def __init__(self, length: int, common: np.ndarray):
        self.length, self.common = length, common
        self.maybe = np.zeros(1 << 16, bool)
        self.maybe[common >> np.uint64(47)] = True

    def cut(self, values: list[bytes]) -> tuple[np.ndarray, ...]:
        """The joined text and, per segment, its document's number, start, strings, gram and content hash."""
        data = np.frombuffer(END.join(values) + END + bytes(self.length), np.uint8)
        grams = gram_hashes(data)
        if len(self.common):  # grams that many documents share are chosen last
            rows = np.flatnonzero(self.maybe[grams >> np.uint64(47)])
            rows = rows[np.isin(grams[rows], self.common)]
            grams[rows] |= np.uint64(1 << 63)
        lowest = smallest_of(grams, self.length - GRAM + 1)
        sizes = np.fromiter(map(len, values), np.int64, len(values))
        first = np.concatenate([[0], np.cumsum(sizes + 1)[:-1]])
        ends = first + np.maximum(sizes - self.length + 1, 0)  # of the strings' starts
        new = np.zeros(len(lowest) + 1, bool)
        new[1:-1] = lowest[1:] != lowest[:-1]
        new[first] = True
        starts = np.flatnonzero(new)
        doc = np.searchsorted(first, starts, side="right") - 1
        strings = np.minimum(np.append(starts[1:], len(lowest)), ends[doc]) - starts
        doc, starts, strings = (x[strings > 0] for x in (doc, starts, strings))
        parts = -(-strings // SEGMENT_STRINGS)
        row = np.repeat(np.arange(len(parts)), parts)
        offset = SEGMENT_STRINGS * ranges_of(np.zeros(len(parts), np.int64), parts)
        doc, starts, strings = doc[row], starts[row] + offset, np.minimum(strings[row] - offset, SEGMENT_STRINGS)
        content = strings.astype(np.uint64)
        for at in range(0, self.length + SEGMENT_STRINGS, GRAM):
            last = starts + strings + self.length - 1 - GRAM
            content = content * np.uint64(0x9E3779B97F4A7C15) + grams[np.minimum(starts + at, last)]
        return data, doc, starts - first[doc], strings, lowest[starts], content, starts


def hash_of_ids(ids: np.ndarray) -> np.ndarray:
    """What Spark's ``xxhash64`` gives for whole numbers."""
    p1, p2, p3, p4, p5 = (np.uint64(p) for p in (  # the primes of XXH64
        0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))

    def turned(x: np.ndarray, bits: int) -> np.ndarray:
        return x << np.uint64(bits) | x >> np.uint64(64 - bits)

    h = turned(ids.astype(np.int64).view(np.uint64) * p2, 31) * p1 ^ (p5 + np.uint64(42 + 8))
    h = turned(h, 27) * p1 + p4
    h = (h ^ h >> np.uint64(33)) * p2
    h = (h ^ h >> np.uint64(29)) * p3
    return (h ^ h >> np.uint64(32)).view(np.int64)


def _by_group(ranges: np.ndarray, groups: int) -> Iterator[tuple[int, bytes]]:
    """Covered ranges packed by the group that their document belongs to."""
    group = hash_of_ids(ranges["doc"]) % groups
    ranges = ranges[np.argsort(group, kind="stable")]
    counts = np.bincount(group, minlength=0)
    ends = np.cumsum(counts)
    pack = zstandard.ZstdCompressor(level=1).compress
    for g in np.flatnonzero(counts).tolist():
        yield g, pack(ranges[ends[g] - counts[g]: ends[g]].tobytes())


def _by_shard(grams: np.ndarray, part: int) -> pa.Table:
    """Sorted ``shard << 32 | gram`` numbers as one row per shard."""
    shard = grams >> 32
    bounds = np.flatnonzero(np.diff(shard, prepend=-1, append=-1)).tolist() if len(grams) else [0]
    short = grams.astype("<u4")
    return pa.table({"shard": pa.array([int(shard[a]) for a in bounds[:-1]], pa.int32()),
                     "part": pa.array([part] * (len(bounds) - 1), pa.int32()),
                     "grams": pa.array([short[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary())})


def _covered_in_shard(text: bytes, segments: np.ndarray, grams: np.ndarray, length: int) -> np.ndarray:
    """The covered ranges of a shard's segments."""
    order = np.argsort(grams)
    new = np.concatenate([[True], grams[order][1:] != grams[order][:-1]])
    heads, group = np.flatnonzero(new), np.cumsum(new) - 1
    docs = segments["doc"][order]
    shared = np.minimum.reduceat(docs, heads) != np.maximum.reduceat(docs, heads)
    rows, group = order[shared[group]], group[shared[group]]
    if not len(rows):
        return np.empty(0, RANGES)
    sizes = segments["strings"].astype(np.int64) + length - 1
    ends = np.cumsum(sizes)
    known: dict[bytes, int] = {}
    pieces = (text[a:b] for a, b in zip((ends - sizes)[rows].tolist(), ends[rows].tolist(), strict=True))
    unique = np.fromiter((known.setdefault(p, len(known)) for p in pieces), np.int64, len(rows))
    found = segments[rows]
    earliest = np.full(len(known), np.iinfo(np.int64).max)
    np.minimum.at(earliest, unique, found["doc"])
    later = found["doc"] > earliest[unique]  # an earlier document has the whole segment
    out = [_as_ranges(found["doc"][later], found["start"][later], found["strings"][later])]

    # Different segments with the same gram may still share strings.
    kinds = np.unique(np.stack([group, unique]), axis=1)
    crowd = np.bincount(kinds[0])
    compared = np.zeros(len(known), bool)
    compared[kinds[1][crowd[kinds[0]] > 1]] = True
    if compared.any():
        chosen = np.flatnonzero(compared)
        pieces = [p for p, use in zip(known, compared.tolist(), strict=True) if use]
        strings = np.fromiter(map(len, pieces), np.int64, len(pieces)) - length + 1
        first = np.concatenate([[0], np.cumsum(strings + length)[:-1]])
        joined = np.frombuffer(b"\xfe".join(pieces), np.uint8)
        suffixes = suffix_array(joined)
        starts, owner = ranges_of(first, strings), np.repeat(np.arange(len(pieces)), strings)
        holder = np.full(len(joined), np.iinfo(np.int64).max)
        holder[starts] = earliest[chosen[owner]]
        fresh = common_prefixes(joined, suffixes)[suffixes] < length
        fresh[0] = True
        lowest = np.minimum.reduceat(holder[suffixes], np.flatnonzero(fresh))
        covered = np.zeros(len(joined) + 2, bool)
        covered[suffixes + 1] = lowest[np.cumsum(fresh) - 1] < holder[suffixes]
        inside = np.zeros(len(joined), bool)
        inside[starts] = True
        covered[1:-1] &= inside
        up, down = np.flatnonzero(covered[1:] & ~covered[:-1]), np.flatnonzero(covered[:-1] & ~covered[1:])
        piece = np.searchsorted(first, up, side="right") - 1
        # Back to every place where the earliest document has the segment.
        mine = np.flatnonzero(~later & compared[unique])
        mine = mine[np.argsort(unique[mine], kind="stable")]
        kind = unique[mine]
        left, right = (np.searchsorted(kind, chosen[piece], side=s) for s in ("left", "right"))
        place = found[mine[ranges_of(left, right - left)]]
        run = np.repeat(np.arange(len(up)), right - left)
        out.append(_as_ranges(place["doc"], place["start"] + (up - first[piece])[run], (down - up)[run]))
    return np.concatenate(out)


def _as_ranges(doc: np.ndarray, start: np.ndarray, strings: np.ndarray) -> np.ndarray:
    out = np.empty(len(doc), RANGES)
    out["doc"], out["start"], out["strings"] = doc, start, strings
    return out


def common_grams(docs: DataFrame, documents: int = SAMPLED_DOCUMENTS) -> np.ndarray:
    """Hashes of grams found in a fiftieth of a small sample of documents."""
    share = min(1.0, documents / max(docs.count(), 1))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            for value in texts(batch):
                if len(value) > GRAM:
                    found = np.unique(gram_hashes(np.frombuffer(value, np.uint8))).view(np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(found)], ["gram"])

    seen = docs.select("text").sample(share, seed=7).mapInArrow(run, "gram bigint").groupBy("gram").count()
    found = seen.where(F.col("count") >= max(3, documents * COMMON_SHARE)).toArrow().column("gram").to_numpy()
    return np.sort(found).view(np.uint64)


def with_text_key(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, bool]:
    """Add ``text_key``, a whole number that rises with the id and belongs to one text; and whether ids repeat.

    It is the id itself unless ids repeat. Then every text of an id has its own, in the order of
    a hash, and equal rows share theirs. Rows without an id have none.
    """
    doc_id = F.col(id_col).cast("bigint")
    ids = docs.select(doc_id.alias("id")).where("id is not null")
    if ids.count() == ids.distinct().count():
        return docs.withColumn("text_key", doc_id), False
    hashed = docs.withColumn("text_key", F.struct(doc_id.alias("id"), F.xxhash64(text_col).alias("hash")))
    kinds = hashed.select("text_key.*").where("id is not null").distinct()
    in_order = kinds.repartitionByRange("id", "hash").sortWithinPartitions("id", "hash")
    keys = written(in_order.select(F.struct("id", "hash").alias("text_key"), F.monotonically_increasing_id().alias("number")), "passage-keys")
    return hashed.join(keys, "text_key", "left").drop("text_key").withColumnRenamed("number", "text_key"), True


def without_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """``docs`` with the passages cut that earlier documents hold; documents with nothing left go.

    See ``remove_repeated_passages``. A character of which only some bytes were cut
    is dropped. Every row keeps its other columns, and rows that repeat an id stay as many as they are.
    """
    # The other columns travel with the texts, as a join would shuffle every text again.
    others = F.struct(*(c for c in docs.columns if c != text_col)).alias("others")
    keyed, _ = with_text_key(docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"), others))
    found = _cut_passages(keyed.select("text_key", "text", "others"), length)
    kept = F.col("kept").cast("string")
    rest = F.replace(F.make_valid_utf8(kept), F.lit("\ufffd"), F.lit(""))
    found = found.select("others", "n_removed", F.when(F.col("n_removed") > 0, rest).otherwise(kept).alias("rest"))
    return found.where("n_removed = 0 or trim(rest) <> ''").select("others.*", F.col("rest").alias(text_col)).select(docs.columns)


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             length: int = LENGTH) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept)`` of every document.

    A byte is removed if it lies in a string of ``length`` bytes that also
    starts in a document with a smaller id; ``n_spans`` counts the removed
    runs, and ``kept`` holds the other bytes. Strings are judged on the texts
    as they came. Ids are whole numbers. Equal rows of one id are one document and lose the same
    places; other texts of that id count as documents before or after it. Null and empty texts have
    no bytes, rows with a null id are kept whole, an empty table gives no
    rows, and other columns are left out.
    """
    keyed, repeats = with_text_key(docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text")))
    found = _cut_passages(keyed.select("text_key", "text"), length).withColumn("kept", F.coalesce("kept", F.lit(b"")))
    if not repeats:
        return found
    owners = keyed.where("text_key is not null").select("text_key", F.col("doc_id").alias("id")).distinct()
    return (found.withColumnRenamed("doc_id", "text_key").join(owners, "text_key", "left")
            .select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", "kept"))


def _cut_passages(docs: DataFrame, length: int) -> DataFrame:
    """``remove_repeated_passages`` of rows ``text_key, text`` with one text for each key.

    Every row keeps its further columns, and ``kept`` is null where the text is.
    """
    if length < 2 * GRAM:
        raise ValueError(f"length must be at least {2 * GRAM}")
    docs = docs.withColumnRenamed("text_key", "doc_id")
    total = table_bytes(docs, "text")
    shards, groups = max(1, total // SHARD_BYTES), max(1, total // GROUP_BYTES)
    common = common_grams(docs)

    def segments_of(table: pa.Table) -> Iterator[tuple[np.ndarray, ...]]:
        """Segments of a group of documents, slice by slice, each with its shard and short gram."""
        segmenter = Segmenter(length, common)
        table = table.select(["doc_id", "text"])
        for batch in slices(table.filter(table["doc_id"].is_valid()).to_batches(), limit=DEALT_BYTES):
            data, doc, start, strings, gram, content, at = segmenter.cut(texts(batch))
            owner = batch.column("doc_id").to_numpy()[doc]
            shard = (gram % np.uint64(shards)).astype(np.int64)
            short = (gram >> np.uint64(20)).astype(np.uint32) & np.uint32(0xFFFFFFFE)
            yield data, owner, start, strings, content, at, shard, short

    def list_grams(table: pa.Table) -> pa.Table:
        """The grams of a group of documents by shard; an odd number marks those of several documents."""
        found = [np.unique(np.stack([shard << 32 | short, owner]), axis=1)
                 for _, owner, *_, shard, short in segments_of(table)]
        grams = np.concatenate([f[0] for f in found]) if found else np.empty(0, np.int64)
        grams, counts = np.unique(grams, return_counts=True)
        grams |= counts > 1
        return _by_shard(grams, table["part"][0].as_py() if table.num_rows else 0)

    def share_grams(table: pa.Table) -> pa.Table:
        """Of a shard's grams those that several documents have, for each group that has them."""
        lists = [np.frombuffer(v, "<u4") for v in table["grams"].to_pylist()]
        grams = np.concatenate(lists)
        kinds, kind, counts = np.unique(grams >> 1, return_inverse=True, return_counts=True)
        several = counts > 1
        several[kind[grams & 1 == 1]] = True
        kept = np.split(several[kind], np.cumsum([len(x) for x in lists])[:-1])
        return table.set_column(table.schema.get_field_index("grams"), "grams", pa.array(
            [(x[k] & np.uint32(0xFFFFFFFE)).tobytes() for x, k in zip(lists, kept, strict=True)], pa.binary()))

    def deal(table: pa.Table, shared: pa.Table) -> pa.Table:
        """Send on the segments whose gram several documents have."""
        pack, rows = zstandard.ZstdCompressor(level=3).compress, []
        known = np.sort(np.concatenate([np.empty(0, np.int64), *(
            np.frombuffer(v, "<u4").astype(np.int64) | shard << 32
            for shard, v in zip(shared["shard"].to_pylist(), shared["grams"].to_pylist(), strict=True))]))
        for number, (data, owner, start, strings, content, at, shard, short) in enumerate(segments_of(table)):
            key = shard << 32 | short
            use = np.flatnonzero(np.append(known, -1)[np.searchsorted(known, key)] == key)
            if not len(use):
                continue
            owner, start, strings, content, at, shard, short = (
                x[use] for x in (owner, start, strings, content, at, shard, short))
            # Of equal segments only the earliest document's is compared further.
            order = np.lexsort([owner, content])
            new = np.concatenate([[True], content[order][1:] != content[order][:-1]])
            later = np.zeros(len(order), bool)
            later[order] = owner[order] > owner[order][np.flatnonzero(new)][np.cumsum(new) - 1]
            rows += [(number % shards, part, packed, None, None) for part, packed in
                     _by_group(_as_ranges(owner[later], start[later], strings[later]), groups)]
            stay = np.flatnonzero(~later)
            stay = stay[np.argsort(shard[stay], kind="stable")]
            segments = np.empty(len(stay), SEGMENTS)
            segments["doc"], segments["start"], segments["strings"] = owner[stay], start[stay], strings[stay]
            bounds = np.flatnonzero(np.diff(shard[stay], prepend=-1, append=-1)).tolist()
            for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                text = data[ranges_of(at[stay[a:b]], strings[stay[a:b]] + length - 1)]
                rows.append((int(shard[stay[a]]), None, pack(segments[a:b].tobytes()), pack(text.tobytes()),
                             short[stay[a:b]].tobytes()))
        kinds = (pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary())
        return pa.Table.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)],
                                    ["shard", "part", "places", "text", "grams"])

    def compare(table: pa.Table) -> pa.Table:
        unpack = zstandard.ZstdDecompressor().decompress
        done = table.filter(pa.compute.is_valid(table["part"]))
        held = table.filter(pa.compute.is_null(table["part"]))
        out = list(zip(done["part"].to_pylist(), done["places"].to_pylist(), strict=True))
        if held.num_rows:
            text, places = (b"".join(map(unpack, held[name].to_pylist())) for name in ("text", "places"))
            grams = b"".join(held["grams"].to_pylist())
            covered = _covered_in_shard(text, np.frombuffer(places, SEGMENTS), np.frombuffer(grams, "<u4"), length)
            out += _by_group(covered, groups)
        return pa.table({"part": pa.array([r[0] for r in out], pa.int32()),
                         "places": pa.array([r[1] for r in out], pa.binary())})

    def cut(texts_of: pa.Table, ranges: pa.Table) -> pa.Table:
        unpack = zstandard.ZstdDecompressor().decompress
        found = np.frombuffer(b"".join(map(unpack, ranges["places"].to_pylist())), RANGES)
        found = found[np.argsort(found["doc"], kind="stable")]
        rows = []
        for key, value in zip(texts_of["doc_id"].to_pylist(), texts_of["text"].cast(pa.large_binary()).to_pylist(), strict=True):
            left, right = np.searchsorted(found["doc"], [key, key + 1]) if key is not None else (0, 0)
            if left == right:
                rows.append((key, len(value or b""), 0, 0, value))
                continue
            mine = found[left:right]
            depth = np.zeros(len(value) + 1, np.int32)
            np.add.at(depth, mine["start"], 1)
            np.add.at(depth, mine["start"] + mine["strings"] + length - 1, -1)
            gone = np.cumsum(depth)[:-1] > 0
            rows.append((key, len(value), int(gone.sum()), int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()),
                         np.frombuffer(value, np.uint8)[~gone].tobytes()))
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
        return pa.Table.from_arrays([*(pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)), *(texts_of[f.name] for f in further)],
                                    schema_of_cut.names)

    further = [f for f in docs.schema.fields if f.name not in ("doc_id", "text")]
    schema_of_cut = StructType([*StructType.fromDDL("doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary").fields, *further])
    # The texts are shuffled once, by group, for all three steps that read them.
    part = F.pmod(F.coalesce(F.xxhash64("doc_id"), F.xxhash64("text")), F.lit(groups)).cast("int")
    grouped = docs.withColumn("part", part).groupBy("part")
    shared = (grouped.applyInArrow(list_grams, "shard int, part int, grams binary")
              .groupBy("shard").applyInArrow(share_grams, "shard int, part int, grams binary"))
    dealt = grouped.cogroup(shared.groupBy("part")).applyInArrow(
        deal, "shard int, part int, places binary, text binary, grams binary")
    covered = dealt.groupBy("shard").applyInArrow(compare, "part int, places binary")
    return grouped.cogroup(covered.groupBy("part")).applyInArrow(cut, schema_of_cut)
