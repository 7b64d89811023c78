"""The raw-tweet archive: every record kept as it came, and its typed fields.

The archive stores the raw text of every record (malformed ones included)
with its feed position, partitioned by arrival day. Exploration reads the
declared fields on demand: ingest time, text, user description, geo point,
entity hashtags and retweeted text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatterlens.functions import jsonfields as J
from chatterlens.functions.rows import keep
from chatterlens.functions.text import search_tokens

POSITION = ["feed_partition", "feed_offset"]


def archive_rows(feed: DataFrame) -> DataFrame:
    """Every record as archived: ``feed_partition, feed_offset, day, raw`` (the
    text unchanged, malformed records included) plus the typed archive
    fields, NULL where the record is not a JSON object."""
    parsed = feed.withColumn("_v", J.parse(F.col("value")))
    is_obj = J.is_object_record(F.col("value"), F.col("_v"))
    return parsed.select(
        *POSITION, F.to_date("arrival_ts").alias("day"), F.col("value").alias("raw"),
        *[F.when(is_obj, c).alias(name) for name, c in _typed_fields(F.col("_v"))])


def objects(feed: DataFrame, raw_col: str = "value") -> DataFrame:
    """Records whose text is a JSON object, with the parsed ``_v``."""
    parsed = feed.withColumn("_v", J.parse(F.col(raw_col)))
    return keep(parsed, J.is_object_record(F.col(raw_col), F.col("_v")),
                [F.col(c) for c in (*feed.columns, "_v")])


def entity_tag_texts(v: Column) -> Column:
    """The string ``text`` of each ``entities.hashtags`` element, in order;
    elements without a string text are skipped."""
    elems = F.try_variant_get(v, "$.entities.hashtags", "array<variant>")
    texts = F.transform(elems, lambda e: J.string_or_null(F.variant_get(e, "$.text", "variant")))
    return F.filter(texts, lambda t: t.isNotNull())


def _typed_fields(v: Column) -> list[tuple[str, Column]]:
    """The declared archive fields of a parsed record, by name."""
    coords = J.field(v, "$.coordinates.coordinates")
    ts_text = J.string_or_null(J.field(v, "$['@timestamp']"))
    return [
        # A time alone would be read as today's.
        ("ingest_ts", F.when(ts_text.rlike(r"^\s*[+-]?\d{4,}-\d{1,2}-\d{1,2}"), F.try_to_timestamp(ts_text))),
        ("text", J.string_or_null(J.field(v, "$.text"))),
        ("user_description", J.string_or_null(J.field(v, "$.user.description"))),
        ("lon", J.double_or_null(F.variant_get(coords, "$[0]", "variant"))),
        ("lat", J.double_or_null(F.variant_get(coords, "$[1]", "variant"))),
        ("hashtags", entity_tag_texts(v)),
        ("retweeted_text", J.string_or_null(J.field(v, "$.retweeted_status.text"))),
    ]


def archive_fields(feed: DataFrame, raw_col: str = "value") -> DataFrame:
    """Typed archive fields of each JSON-object record; a field that is
    absent, null, of another type or unparseable is NULL."""
    return objects(feed, raw_col).select(
        *POSITION, *[c.alias(name) for name, c in _typed_fields(F.col("_v"))])


def archive_search(fields: DataFrame, term: str, *, lang_col: Column | None = None,
                   lang: str | None = None) -> DataFrame:
    """Records where ``term`` is a token of some text field (text, user
    description, retweeted text, entity hashtags) and, when given, the
    keyword field equals ``lang`` exactly.

    A cheap ``contains`` on the lower-cased field guards the tokenizer, so
    only candidate texts are split.
    """
    term = term.lower()

    def has_term(text: Column) -> Column:
        lowered = F.lower(text)
        return F.coalesce(lowered.contains(term)
                          & F.array_contains(search_tokens(text), term), F.lit(False))

    in_tags = F.coalesce(F.exists("hashtags", has_term), F.lit(False))
    hit = has_term(F.col("text")) | has_term(F.col("user_description")) \
        | has_term(F.col("retweeted_text")) | in_tags
    if lang is not None:
        hit = hit & F.coalesce(lang_col == F.lit(lang), F.lit(False))
    return fields.filter(hit)


def search_archive(feed: DataFrame, term: str, lang: str | None = None,
                   raw_col: str = "value") -> DataFrame:
    """``feed_partition, feed_offset, id_str`` of archived records matching
    ``term`` in a text field and ``lang`` in the top-level ``lang`` field."""
    v = F.col("_v")
    base = objects(feed, raw_col).select(
        *POSITION, "_v",
        J.string_or_null(J.field(v, "$.id_str")).alias("id_str"),
        J.string_or_null(J.field(v, "$.lang")).alias("lang"),
        J.string_or_null(J.field(v, "$.text")).alias("text"),
        J.string_or_null(J.field(v, "$.user.description")).alias("user_description"),
        J.string_or_null(J.field(v, "$.retweeted_status.text")).alias("retweeted_text"),
        entity_tag_texts(v).alias("hashtags"),
    )
    return archive_search(base, term, lang_col=F.col("lang"), lang=lang).select(*POSITION, "id_str")


def entity_hashtag_counts(feed: DataFrame, raw_col: str = "value") -> DataFrame:
    """Records per entity hashtag, lower-cased, each tag once per record.

    Partial counts are combined per task before the shuffle on the tag, so a
    dominant tag does not overload one reducer.
    """
    tags = objects(feed, raw_col).select(
        F.explode(F.array_distinct(F.transform(entity_tag_texts(F.col("_v")), lambda t: F.lower(t))))
        .alias("tag"))
    return tags.groupBy("tag").agg(F.count(F.lit(1)).alias("records"))
