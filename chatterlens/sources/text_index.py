"""A full-text index of the raw archive: which records hold a term, and how often.

Postings lie in buckets by a hash of their term, sorted by term, so a search
reads the few buckets of its own terms and never the archive. The index grows as a
stream: every micro-batch of new records adds its postings under one commit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chatterlens.functions import jsonfields as J
from chatterlens.functions.rows import keep
from chatterlens.functions.text import ranking_tokens, search_tokens
from chatterlens.operators.archive import POSITION, entity_tag_texts, objects
from chatterlens.operators.ingest import tracked_keywords
from chatterlens.sources.commits import read_committed, write_together
from chatterlens.streaming.runner import BATCH_INTERVAL, with_trigger

BUCKETS = 64
# Beside the buckets of terms, the lengths of all texts.
LENGTHS = -1
POSTING = (
    "term STRING, uses INT, anywhere BOOLEAN, feed_partition BIGINT, feed_offset BIGINT, tokens INT, id_str STRING, lang STRING, "
    "batch_id BIGINT, run STRING, bucket INT")
TOTAL = "records BIGINT, tokens BIGINT, batch_id BIGINT, run STRING, bucket INT"
# Weights of the ranking (BM25): how soon further uses of a term count less, and how much long texts do.
SATURATION = 1.2
BY_LENGTH = 0.75


def bucket_of(term: Column) -> Column:
    return F.when(term.isNotNull(), F.pmod(F.xxhash64(term), F.lit(BUCKETS)).cast("int"))


def term_uses(words: Column) -> Column:
    """Each distinct one of some sorted words with how often it stands there: ``term, uses``."""
    starts = F.array_compact(F.transform(words, lambda w, i: F.when((i == 0) | (w != F.get(words, i - 1)), i)))
    # The outer lambda binds the starts, so that they are found once.
    uses = F.transform(F.array(starts), lambda at: F.transform(at, lambda i, k: F.struct(
        F.get(words, i).alias("term"), (F.coalesce(F.get(at, k + 1), F.size(words)) - i).alias("uses"))))
    return F.get(uses, F.lit(0))


def postings(feed: DataFrame) -> DataFrame:
    """One row per record and term: its ``uses`` in the text, the number of ``tokens`` of the text, and whether exact search finds it ``anywhere``.

    A row without a term gives the length of each text that has tokens. All rows of a record come from the record alone, so nothing is grouped.
    """
    v = F.col("_v")
    text = J.string_or_null(J.field(v, "$.text"))
    others = [J.string_or_null(J.field(v, p)) for p in ("$.user.description", "$.retweeted_status.text")]
    fields = objects(feed).select(
        *POSITION, J.string_or_null(J.field(v, "$.id_str")).alias("id_str"), J.string_or_null(J.field(v, "$.lang")).alias("lang"),
        text.alias("text"), F.concat_ws("\n", text, *others, entity_tag_texts(v)).alias("texts"))
    none = F.array().cast("array<string>")
    ranked = F.sort_array(F.coalesce(ranking_tokens(F.col("text")), none)).alias("ranked")
    anywhere = F.array_distinct(search_tokens(F.col("texts"))).alias("anywhere")
    record = [F.col(c) for c in (*POSITION, "id_str", "lang")]
    words = keep(fields, F.col("texts") != "", [*record, ranked, anywhere])
    words = keep(words, F.size("ranked") + F.size("anywhere") > 0, [
        *record, F.col("ranked"), F.array_except("ranked", "anywhere").alias("only_ranked"), F.array_except("anywhere", "ranked").alias("others")])

    def posting(term: Column, uses: Column, found: Column) -> Column:
        return F.struct(term.alias("term"), uses.cast("int").alias("uses"), found.alias("anywhere"))

    length = F.when(F.size("ranked") > 0, F.array(posting(F.lit(None).cast("string"), F.lit(0), F.lit(False))))
    return words.select(F.inline(F.concat(
        F.transform(term_uses(F.col("ranked")), lambda t: posting(t["term"], t["uses"], ~F.array_contains("only_ranked", t["term"]))),
        F.transform("others", lambda t: posting(t, F.lit(0), F.lit(True))),
        F.coalesce(length, F.array().cast("array<struct<term:string,uses:int,anywhere:boolean>>")))),
        *record, F.size("ranked").alias("tokens"))


def index_archive(feed: DataFrame, root: str, *, interval: str | None = BATCH_INTERVAL) -> StreamingQuery:
    """Start adding the records of a feed to the index under ``root``; with ``interval=None`` add what is there and stop."""
    def totals(done: dict[str, DataFrame]) -> DataFrame:
        return done["postings"].where(F.col("bucket") == LENGTHS).agg(
            F.count(F.lit(1)).alias("records"), F.coalesce(F.sum("tokens"), F.lit(0)).alias("tokens")).withColumn("bucket", F.lit(0))

    def write(batch: DataFrame, batch_id: int) -> None:
        # A very common term is spread over several files.
        found = postings(batch).withColumn("bucket", F.coalesce(bucket_of(F.col("term")), F.lit(LENGTHS)))
        found = found.hint("rebalance", "bucket").sortWithinPartitions("bucket", "term")
        write_together(batch.sparkSession, {"postings": found, "totals": totals}, root, batch_id, partition_by="bucket")

    writer = feed.writeStream.foreachBatch(write).option("checkpointLocation", f"{root}/_checkpoint")
    return with_trigger(writer, interval).start()


def search_index(spark: SparkSession, root: str, term: str, lang: str | None = None) -> DataFrame:
    """``archive.search_archive`` from the index: records with ``term`` in a text field and, if given, of that ``lang``."""
    term = term.lower()
    found = read_committed(spark, root, "postings", POSTING).where(
        (F.col("bucket") == bucket_of(F.lit(term))) & F.col("anywhere") & (F.col("term") == term))
    if lang is not None:
        found = found.where(F.col("lang") == lang)
    return found.select(*POSITION, "id_str")


def most_relevant(spark: SparkSession, root: str, keywords: DataFrame, count: int = 10) -> DataFrame:
    """The ``count`` most relevant records of each tracked keyword: ``keyword, rank``, position and ``score``.

    A record is found by any of the keyword's words. Rare words, repeated ones and short texts score
    higher. Ties go to the earlier position.
    """
    asked = tracked_keywords(keywords).select("keyword", F.explode(F.array_distinct(ranking_tokens(F.col("keyword")))).alias("term"))
    buckets = [r[0] for r in asked.select(bucket_of(F.col("term"))).distinct().collect()]
    held = (read_committed(spark, root, "postings", POSTING).where(F.col("bucket").isin(buckets) & (F.col("uses") > 0))
            .join(asked.select("term").distinct(), "term", "left_semi"))
    totals = read_committed(spark, root, "totals", TOTAL).agg(F.sum("records").alias("n"), F.sum("tokens").alias("tokens"))
    records, tokens = totals.select("n").scalar(), totals.select("tokens").scalar()
    n = F.col("holding")
    rarity = held.groupBy("term").agg(F.count(F.lit(1)).alias("holding")).select(
        "term", F.log(1 + (records - n + 0.5) / (n + 0.5)).alias("rarity"))
    length = F.col("tokens") * records / tokens
    weight = F.col("rarity") * (SATURATION + 1) * F.col("uses") / (F.col("uses") + SATURATION * (1 - BY_LENGTH + BY_LENGTH * length))
    scored = (held.join(asked.join(rarity, "term"), "term").groupBy("keyword", *POSITION).agg(F.round(F.sum(weight), 6).alias("score")))
    order = Window.partitionBy("keyword").orderBy(F.desc("score"), *POSITION)
    return (scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
            .select("keyword", "rank", *POSITION, "score"))
