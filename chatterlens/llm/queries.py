"""Named training-data queries: each takes ``(spark, folder)`` and covers its whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatterlens.llm import (
    chat,
    decontaminate,
    filter_audit,
    language,
    licenses,
    neighbours,
    packing,
    passages,
    quality,
    simhash,
    url_filter,
    vectors,
)
from chatterlens.llm.shared import load
from chatterlens.sources.tables import table_path

# Listed addresses of the page filter: host, path and verdict.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"),
             ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def _remainder(divisor: int) -> Column:
    """A fixed split of documents into ``divisor`` parts."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the labelled ones outside a held-out quarter."""
    features = quality.measured(load(spark, folder, "documents"))
    labels = load(spark, folder, "labels").where(_remainder(4) != 2)
    scored = quality.score_quality(features, quality.fit_quality(features, labels))
    return scored.select("doc_id", (_remainder(4) == 2).alias("held_out"), "score",
                         (F.col("score") >= quality.THRESHOLD).cast("int").alias("predicted"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents by SimHash."""
    found = simhash.near_duplicates(load(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the address lists allow each page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    judged = url_filter.judge_urls(load(spark, folder, "pages").select("page_id", "url"), rules)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned outside a held-out third."""
    docs = load(spark, folder, "documents")
    model = language.learn_languages(docs.where(_remainder(3) != 1))
    found = language.predict_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", (_remainder(3) == 1).alias("held_out"), "lang_pred", "score")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where the tokens of every document lie in training sequences of 2048 tokens."""
    pieces = packing.pack_documents(load(spark, folder, "documents"), vocabulary(), keep_ids=False)
    return pieces.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def vocabulary() -> str:
    """The byte-level vocabulary file in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What each document loses when passages of 50 bytes that earlier documents hold are cut."""
    found = passages.remove_repeated_passages(load(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands word for word in benchmark items, and in which."""
    benchmark = decontaminate.load_benchmark(load(spark, folder, "benchmark"))
    found = decontaminate.find_contamination(load(spark, folder, "documents"), benchmark)
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item_id"].cast("string"))))
    return found.select("doc_id", "n_words", "n_hit", F.size(items).cast("bigint").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in all documents, with their coverage and place."""
    return licenses.find_notices(load(spark, folder, "documents"))


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation rendered once for each participant as the assistant."""
    return chat.rotate_perspectives(load(spark, folder, "conversations"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.95 or more."""
    found = vectors.near_duplicate_vectors(load(spark, folder, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth embedding, among all."""
    embeddings = load(spark, folder, "embeddings")
    return neighbours.nearest(neighbours.build_index(embeddings), embeddings.where("vec_id % 20 = 0"), 20)


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five document filters remove in every order, by source."""
    return filter_audit.audit_filters(spark, table_path(folder, "documents"), load(spark, folder, "labels"))
