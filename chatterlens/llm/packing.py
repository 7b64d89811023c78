"""Pack tokenized documents into fixed-length training sequences.

Bounded-space online packing: each partition keeps a fixed number of open
windows. A document goes into the fullest window that still holds it; when none
does, the fullest window is filled up with the document's first tokens and
leaves. What stays open at the end of the partitions is merged by groups of
partitions in the same way, and the last windows of a group are cut into
power-of-two lengths, which need no padding.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chatterlens.llm.shared import slices, texts, written

SEQUENCE_TOKENS = 2048
OPEN_WINDOWS = 16
END_TOKEN = 1
# Partitions whose leftover windows are merged by one task.
MERGED_PARTITIONS = 64
# Split pattern of the byte-level vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_letters() -> dict[str, int]:
    """The printable letter that byte-level vocabularies write for each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def byte_level_encoder(vocabulary: str) -> tiktoken.Encoding:
    """An encoder with the ids of a byte-level BPE ``tokenizer.json`` text.

    The vocabulary must be numbered in merge order, as byte-level ones are.
    It gives the ids the ``tokenizers`` library gives, several times as fast.
    """
    spec = json.loads(vocabulary)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    letters = _byte_letters()
    ranks = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("documents", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


def token_encoder(vocabulary: str) -> Callable[[str], np.ndarray]:
    """A function from a text to its token ids.

    Texts that the fast encoder's pattern matcher gives up on, such as ones
    with a million blanks in a row, go to the ``tokenizers`` library.
    """
    fast, exact = byte_level_encoder(vocabulary), Tokenizer.from_str(vocabulary)

    def encode(text: str) -> np.ndarray:
        try:
            return fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            return np.array(exact.encode(text, add_special_tokens=False).ids, np.uint32)

    return encode


class Packer:
    """Open windows of one partition; gives finished pieces as rows."""

    def __init__(self, size: int, windows: int):
        self.size, self.windows = size, windows
        self.open: list[list] = []  # [tokens held, pieces]
        self.closed: list[tuple[int, list]] = []

    def add(self, piece: tuple, ids: np.ndarray) -> None:
        """Place ``ids``, the tokens of ``piece`` = (document, start, its tokens)."""
        key, start, total = piece
        while len(ids) >= self.size:
            self.closed.append((self.size, [(key, start, total, ids[: self.size])]))
            start, ids = start + self.size, ids[self.size:]
        while len(ids):
            fits = [w for w in self.open if w[0] + len(ids) <= self.size]
            if fits:
                window = max(fits, key=lambda w: w[0])
            elif len(self.open) < self.windows:
                self.open.append(window := [0, []])
            else:
                window = max(self.open, key=lambda w: w[0])
            head = ids[: self.size - window[0]]
            window[0] += len(head)
            window[1].append((key, start, total, head))
            start, ids = start + len(head), ids[len(head):]
            if window[0] == self.size:
                self.open.remove(window)
                self.closed.append((self.size, window[1]))

    def finish(self) -> None:
        """Close the open windows: fill whole sequences, then power-of-two lengths."""
        left = [piece for _, pieces in self.open for piece in pieces]
        self.open = []
        tokens = sum(len(ids) for *_, ids in left)
        rest = tokens % self.size
        lengths = [1 << bit for bit in range(rest.bit_length() - 1, -1, -1) if rest >> bit & 1]
        for length in [self.size] * (tokens // self.size) + lengths:
            room, inside = length, []
            while room:
                key, start, total, ids = left.pop(0)
                inside.append((key, start, total, ids[:room]))
                if len(ids) > room:
                    left.insert(0, (key, start + room, total, ids[room:]))
                room -= len(inside[-1][3])
            self.closed.append((length, inside))


def _rows(closed: list[tuple[int, list]], first: int, keep_ids: bool, id_type: pa.DataType) -> pa.RecordBatch:
    """Finished pieces as rows; ``sequence_id`` counts on from ``first``."""
    rows = []
    for number, (length, pieces) in enumerate(closed, first):
        offset = 0
        for key, start, total, ids in pieces:
            data = ids.astype("<u4").tobytes()
            rows.append((key, start, len(ids), zlib.crc32(data), total, number, offset, length, data if keep_ids else None))
            offset += len(ids)
    kinds = (id_type, *[pa.int64()] * 7, pa.binary())
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], list(COLUMNS))


COLUMNS = ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "sequence_tokens", "ids")


def pack_documents(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text",
                   size: int = SEQUENCE_TOKENS, windows: int = OPEN_WINDOWS, end_token: int = END_TOKEN,
                   keep_ids: bool = True) -> DataFrame:
    """One row per piece of a document: where its tokens lie and in which sequence.

    ``vocabulary`` is the text of a byte-level ``tokenizer.json``. A document is
    its tokens followed by ``end_token``; null and empty texts are that token
    alone. ``start`` counts the document's tokens before the piece, ``offset``
    those of the sequence before it. ``sequence_tokens`` is ``size`` or, for the
    last sequences of a merged group, a smaller power of two, so nothing is
    padded. ``ids`` holds the tokens as little-endian 32-bit numbers unless
    ``keep_ids`` is off; ``ids_crc32`` is their checksum. Repeated rows are
    packed once each, an empty table gives no rows, and other columns are left out.
    """
    if size & (size - 1):
        raise ValueError("size must be a power of two")
    id_kind = docs.schema[id_col].dataType.simpleString()
    schema = (f"doc_id {id_kind}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
              "sequence_id bigint, offset bigint, sequence_tokens bigint, ids binary")
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer = token_encoder(shared.value), Packer(size, windows)
        partition = TaskContext.get().partitionId()
        made, id_type = partition << 32, None
        for batch in slices(batches):
            id_type = batch.schema.field(0).type
            for key, value in zip(batch.column(0).to_pylist(), texts(batch), strict=True):
                ids = np.append(encode(value.decode()), np.uint32(end_token))
                packer.add((key, 0, len(ids)), ids)
            yield _rows(packer.closed, made, keep_ids, id_type)
            made += len(packer.closed)
            packer.closed = []
        if packer.open:  # a negative offset marks what another task merges
            left = _rows([(size, pieces) for _, pieces in packer.open], partition, True, id_type)
            columns = [*left.columns]
            columns[5], columns[6] = pa.array(np.full(left.num_rows, partition)), pa.array(np.full(left.num_rows, -1))
            yield pa.RecordBatch.from_arrays(columns, list(COLUMNS))

    def merge(table: pa.Table) -> pa.Table:
        packer = Packer(size, windows)
        group = table.column("sequence_id")[0].as_py() // MERGED_PARTITIONS
        for row in table.sort_by([("sequence_id", "ascending")]).to_pylist():
            packer.add((row["doc_id"], row["start"], row["doc_tokens"]), np.frombuffer(row["ids"], "<u4"))
        packer.finish()
        return pa.Table.from_batches([_rows(packer.closed, 1 << 62 | group << 32, keep_ids, table.schema.field(0).type)])

    packed = written(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
                     .mapInArrow(pack, schema), "packing")
    merged = (packed.where("offset < 0").groupBy(F.expr(f"sequence_id div {MERGED_PARTITIONS}"))
              .applyInArrow(merge, schema))
    return packed.where("offset >= 0").unionByName(merged)
