"""Training dialogues from every participant's point of view.

Each participant in turn becomes the assistant; the others speak as named
users. Only the assistant's words are to be learned, which the masks mark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatterlens.llm.shared import written

# Turns of one rendered row; longer dialogues go on in further rows.
CHUNK_TURNS = 1000
SYSTEM = "system"
OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"


def harmless(text: Column) -> Column:
    """The text with ``<|`` spaced out, so that nothing in it reads as a mark of the template."""
    return F.replace(text, F.lit("<|"), F.lit("< |"))


def numbered(turns: DataFrame) -> DataFrame:
    """Add ``place``, the running position of each turn in its dialogue from 0.

    All turns are sorted over the tasks by ranges. A turn's place is its place
    within its range and the number of its dialogue's turns in the ranges before,
    so neither a long dialogue nor many equal turn numbers meet in one task.
    """
    order = ["turn", "role", "mark", "row"]
    rows = written(turns.withColumns({"mark": F.xxhash64("text"), "row": F.monotonically_increasing_id()}), "chat-turns")
    ranged = written(rows.repartitionByRange("conv_id", *order).withColumn("part", F.spark_partition_id()), "chat-ranges")
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranged.groupBy("conv_id", "part").agg(F.count(F.lit(1)).alias("n"))
    before = sizes.select(F.col("conv_id").alias("conv"), F.col("part").alias("p"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy("conv_id", "part").orderBy(*order)) - 1
    return (ranged.withColumn("place", place).join(before, F.col("conv_id").eqNullSafe(F.col("conv")) & (F.col("part") == F.col("p")))
            .select("conv_id", (F.col("before") + F.col("place")).alias("place"), "role", "text"))


def rotate_perspectives(turns: DataFrame, chunk_turns: int = CHUNK_TURNS) -> DataFrame:
    """One row per dialogue, participant and chunk: ``text`` and its ``masks``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Every role but
    ``system`` is a participant; system turns stay as they are. ``masks`` lists
    the (start, end) characters of ``text`` that the assistant says, with the
    mark that ends a turn. A dialogue of more than ``chunk_turns`` turns
    continues in chunks 1, 2, ..., each opened by the first system turn of chunk 0.
    A chunk in which the participant says nothing has no masks.

    Turns go by number; equal numbers by role, then in an order fixed by their texts, and
    repeated rows stay. Template marks within texts and names are spaced out (``< |``), line ends in names too.
    A null text is empty, a null role is ``unknown``, a null turn comes first.
    A dialogue with system turns only has no rows, nor has an empty table; other
    columns are left out.
    """
    turns = numbered(turns.select("conv_id", F.coalesce(F.col("turn"), F.lit(-1)).alias("turn"),
                                  F.coalesce("role", F.lit("unknown")).alias("role"), harmless(F.coalesce("text", F.lit(""))).alias("text")))
    turns = turns.withColumn("chunk", F.floor(F.col("place") / chunk_turns))
    opening = (turns.where((F.col("role") == SYSTEM) & (F.col("chunk") == 0)).groupBy(F.col("conv_id").alias("conv"))
               .agg(F.min_by("text", "place").alias("text")))
    repeated = (turns.where("chunk > 0").select("conv_id", "chunk").distinct().join(opening, F.col("conv_id").eqNullSafe(F.col("conv")))
                .select("conv_id", F.lit(-1).cast("bigint").alias("place"), F.lit(SYSTEM).alias("role"), "text", "chunk"))
    speakers = turns.where(F.col("role") != SYSTEM).select(F.col("conv_id").alias("conv"), F.col("role").alias("perspective")).distinct()
    own = F.col("role") == F.col("perspective")
    name = F.regexp_replace(harmless(F.col("role")), r"[\r\n]+", " ")
    head = F.when(own, F.lit("assistant")).when(F.col("role") == SYSTEM, F.lit(SYSTEM)).otherwise(F.concat(F.lit("user name="), name))
    said = turns.unionByName(repeated).join(speakers, F.col("conv_id").eqNullSafe(F.col("conv"))).select(
        "conv_id", "perspective", "chunk",
        F.struct("place", "text", F.concat(F.lit(OPEN), head, F.lit("\n")).alias("head"), own.alias("own")).alias("said"))
    chunks = said.groupBy("conv_id", "perspective", "chunk").agg(F.array_sort(F.collect_list("said")).alias("said"))
    # Walk the turns once: where each starts, and the spans to learn.
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("masks"))

    def step(state, turn):
        begin = state["at"] + F.length(turn["head"])
        end = begin + F.length(turn["text"]) + len(CLOSE)
        span = F.array(F.struct(begin.alias("start"), (end - 1).alias("end")))
        return F.struct(end.alias("at"), F.when(turn["own"], F.concat(state["masks"], span)).otherwise(state["masks"]).alias("masks"))

    return chunks.select(
        "conv_id", "perspective", "chunk",
        F.array_join(F.transform("said", lambda t: F.concat(t["head"], t["text"], F.lit(CLOSE))), "").alias("text"),
        F.aggregate("said", start, step)["masks"].alias("masks"))
