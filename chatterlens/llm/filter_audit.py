"""How document filters overlap: what each removes in every order they may run in.

The documents are read as a stream, a part of the files in every micro-batch.
The last filter drops repeated texts and keeps the smallest id of each. Which
one that is can change while the stream runs, so the smallest id of every text is kept
as keyed state. When a smaller one arrives, the count of the document that held the
place is taken back and added again with the filter failed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import permutations

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from chatterlens.session import new_work_dir
from chatterlens.sources.streams import as_stream_path
from chatterlens.streaming.runner import finish

# Failure conditions by letter; a document's mask has bit i set if it fails filter i.
FILTERS = "ABCDE"
REPEATED = 1 << FILTERS.index("E")
# Texts that share one entry of keyed state.
TEXTS_PER_STATE = 8_192
BATCHES = 4

KIND = ["part", "mask", "good", "toxic"]
COUNTED = "part string, mask int, good boolean, toxic boolean, n bigint"
KEYED = "state bigint, text_hash binary, id bigint, extra bigint, " + COUNTED


def text_mask(text: Column) -> Column:
    """Which of the filters A to D a text fails, as a sum of bits."""
    words = F.filter(F.split(F.translate(text, "\t\n\x0b\x0c\r", "     "), " "), lambda w: w != "")
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))

    def mask(w: Column) -> Column:
        failed = [F.size(w) < 50, 100 * F.size(F.array_distinct(w)) < 65 * F.size(w),
                  100 * capitals > 5 * F.length(text), text.rlike("[#$%&*|]")]
        return sum((F.when(f, 1 << i).otherwise(0) for i, f in enumerate(failed)), F.lit(0))

    # The outer array binds the words, so that they are split once.
    return F.get(F.transform(F.array(words), mask), F.lit(0))


def _one_row_per_text(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge a task's copies of a text: ``n`` rows hold its smallest id, ``extra`` rows a greater one."""
    by = ["state", "text_hash", *KIND]
    held, size = [], 0

    def merged() -> Iterator[pa.RecordBatch]:
        if held:
            rows = pd.concat(held, ignore_index=True)
            rows["n"] = rows["id"].eq(rows.groupby(by)["id"].transform("min")).astype("int64")
            rows["extra"] = 1 - rows["n"]
            found = rows.groupby(by, as_index=False).agg({"id": "min", "extra": "sum", "n": "sum"})
            yield pa.RecordBatch.from_pandas(found[["state", "text_hash", "id", "extra", *KIND, "n"]], preserve_index=False)

    for batch in batches:
        held.append(batch.to_pandas())
        size += batch.num_rows
        if size > 500_000:
            yield from merged()
            held, size = [], 0
    yield from merged()


def _changes(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """What new rows change in the counts: their own, and those of documents that lost the smallest id."""
    new = pd.concat(list(frames), ignore_index=True)
    rows = new
    if state.exists:
        old = pa.ipc.open_stream(state.get[0]).read_pandas()
        rows = pd.concat([old.assign(extra=0, old=True), new.assign(old=False)], ignore_index=True)
    else:
        rows["old"] = False
    first = rows["id"].eq(rows.groupby("text_hash")["id"].transform("min"))
    kept = rows[first].groupby(["text_hash", "id", *KIND], as_index=False)["n"].sum()
    sink = pa.BufferOutputStream()
    table = pa.Table.from_pandas(kept, preserve_index=False)
    with pa.ipc.new_stream(sink, table.schema) as out:
        out.write_table(table)
    state.update((sink.getvalue().to_pybytes(),))
    fails = rows["mask"] | REPEATED
    changes = pd.concat([
        rows[first & ~rows["old"]][[*KIND, "n"]],
        rows[~first].assign(mask=fails)[[*KIND, "n"]],
        rows[~first & rows["old"]].assign(n=-rows["n"])[[*KIND, "n"]],
        rows.assign(mask=fails, n=rows["extra"])[[*KIND, "n"]]])
    changes = changes.groupby(KIND, as_index=False)["n"].sum()
    yield changes[changes["n"] != 0].astype({"mask": "int32"})


def count_masks(spark: SparkSession, path: str, labels: DataFrame, batches: int = BATCHES) -> DataFrame:
    """``(part, mask, good, toxic, n)``: documents by source, failed filters and labels.

    ``path`` holds Parquet files with ``doc_id, text, source``, which are read in about
    ``batches`` micro-batches. The counts change with every batch and are right after the last.
    The state holds about 60 bytes for every text, in the session's state store: in memory by
    default, on the executors' disks if the session names the RocksDB provider.
    """
    docs = spark.read.parquet(path)
    files = len(docs.inputFiles())
    states = max(1, -(-docs.count() // TEXTS_PER_STATE))
    root = new_work_dir(spark, "filter-audit")
    marked = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    text = F.coalesce("text", F.lit(""))
    stream = spark.readStream.schema(docs.schema).option("maxFilesPerTrigger", max(1, -(-files // batches))).parquet(as_stream_path(spark, path))
    no = F.lit(False)
    rows = (stream.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), text_mask(text).alias("mask"),
                          F.unhex(F.sha2(text, 256)).alias("text_hash"))
            .join(marked, "doc_id", "left")
            .select(F.pmod(F.xxhash64("text_hash"), F.lit(states)).alias("state"), "text_hash",
                    F.coalesce(F.col("doc_id").cast("bigint"), F.lit((1 << 63) - 1)).alias("id"), "part", "mask",
                    F.coalesce("good", no).alias("good"), F.coalesce("toxic", no).alias("toxic")))
    changes = (rows.mapInArrow(_one_row_per_text, KEYED).groupBy("state")
               .applyInPandasWithState(_changes, COUNTED, "texts binary", "append", GroupStateTimeout.NoTimeout))
    finish(changes.writeStream.format("parquet").option("path", f"{root}/changes")
           .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    return (spark.read.schema(changes.schema).parquet(f"{root}/changes").groupBy(*KIND).agg(F.sum("n").alias("n")).where("n > 0"))


def audit_orders(counts: DataFrame) -> DataFrame:
    """What every filter does at its step, for each part and all orders of the filters.

    ``counts`` are those of ``count_masks``. Returns per part, ``filter_order`` and ``step`` the documents
    ``kept`` after the step and ``removed`` by it; ``redundant`` ones fail its filter but were removed before, ``unique_fails`` fail no other filter;
    ``good_lost`` and ``toxic_lost`` are the labelled ones removed; ``shapley`` is what its filter removes, summed over all orders.
    """
    steps = [(order, i + 1, 1 << FILTERS.index(letter), sum(1 << FILTERS.index(x) for x in order[:i]))
             for order in map("".join, permutations(FILTERS)) for i, letter in enumerate(order)]
    spark = counts.sparkSession
    table = spark.createDataFrame(steps, "filter_order string, step int, own int, earlier int")
    every = table.agg(F.collect_list(F.struct("*"))).scalar()
    mask, own, earlier = F.col("mask"), F.col("s.own"), F.col("s.earlier")
    fails, gone = mask.bitwiseAND(own) != 0, mask.bitwiseAND(earlier) != 0
    removed = fails & ~gone

    def total(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    # Of all orders, the filter comes first among the failed ones in an equal share.
    orders = F.lit(len(steps) // len(FILTERS))
    share = F.when(fails, F.col("n") * (orders / F.bit_count(mask)).cast("bigint")).otherwise(0)
    by_mask = counts.groupBy("part", "mask").agg(F.sum("n").alias("n"), total(F.col("good")).alias("g"), total(F.col("toxic")).alias("t"))
    return (by_mask.select("*", F.explode(every).alias("s")).groupBy("part", "s.filter_order", "s.step").agg(
        total(~fails & ~gone).alias("kept"), total(removed).alias("removed"), total(fails & gone).alias("redundant"),
        total(mask == own).alias("unique_fails"), F.sum(F.when(removed, F.col("g")).otherwise(0)).alias("good_lost"),
        F.sum(F.when(removed, F.col("t")).otherwise(0)).alias("toxic_lost"), F.sum(share).alias("shapley")))


def audit_filters(spark: SparkSession, path: str, labels: DataFrame, batches: int = BATCHES) -> DataFrame:
    """``audit_orders`` of the Parquet documents at ``path``.

    Filter A fails texts under 50 words, B those with fewer than 65 distinct words in a hundred, C those with
    over 5 capitals A-Z in a hundred characters, D those with any of ``# $ % & * |``, and E texts that a document with a
    smaller id has, removed or not. A null text is empty, a null source the part ``''``. Rows that
    repeat an id are counted each, and none repeats another of the same id; rows without an id come after all others.
    Documents without labels count as neither good nor toxic. An empty table gives no rows. Other columns are ignored.
    """
    return audit_orders(count_masks(spark, path, labels, batches))
