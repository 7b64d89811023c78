"""Validation, reduction and keyword filtering of raw tweet records.

A raw record is accepted when it is a JSON object whose ``id_str``,
``created_at`` and ``text`` are strings, ``created_at`` parses strictly, and
``user`` is an object with numeric ``id`` and ``followers_count`` and string
``name``, ``screen_name`` and ``lang``. Rejected records get the reason of
their first failed check and go to a quarantine rather than failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatterlens.functions import jsonfields as J
from chatterlens.functions import lookup
from chatterlens.functions.dates import parse_created_at
from chatterlens.functions.rows import keep
from chatterlens.functions.text import trim_outer_space

# Rejection reasons, in the order the checks run.
NOT_JSON = "malformed json"
BAD_TWEET = "malformed tweet"
BAD_DATE = "malformed date"
NO_USER = "malformed user field"
BAD_USER = "malformed user"
REASONS = [NOT_JSON, BAD_TWEET, BAD_DATE, NO_USER, BAD_USER]

# Ingest outcomes of a valid record.
ACCEPTED = "accepted"
NO_KEYWORD = "no keyword"
OUTCOMES = [ACCEPTED, NO_KEYWORD, NOT_JSON, BAD_TWEET, BAD_DATE, NO_USER, BAD_USER]

POSITION = ["feed_partition", "feed_offset"]


def typed_fields(feed: DataFrame) -> DataFrame:
    """Parse each record once and type the fields the checks need.

    Adds ``is_object, id_str, created_at, text, date, user_type, user_id,
    name, screen_name, lang, followers, user_ok``; string and number fields
    are NULL when absent or of another JSON type.
    """
    v = F.col("_v")
    step = feed.withColumn("_v", J.parse(F.col("value")))
    step = step.select(
        *feed.columns, "_v",
        J.is_object_record(F.col("value"), v).alias("is_object"),
        J.string_or_null(J.field(v, "$.id_str")).alias("id_str"),
        J.string_or_null(J.field(v, "$.created_at")).alias("created_at"),
        J.string_or_null(J.field(v, "$.text")).alias("text"),
        J.field(v, "$.user").alias("_u"),
    )
    u = F.col("_u")
    step = step.select(
        *feed.columns, "_v", "is_object", "id_str", "created_at", "text",
        parse_created_at(F.col("created_at")).alias("date"),
        J.type_of(u).alias("user_type"),
        J.is_number(J.field(u, "$.id")).alias("_id_num"),
        J.is_number(J.field(u, "$.followers_count")).alias("_fc_num"),
        J.long_or_null(J.field(u, "$.id")).alias("user_id"),
        J.string_or_null(J.field(u, "$.name")).alias("name"),
        J.string_or_null(J.field(u, "$.screen_name")).alias("screen_name"),
        J.string_or_null(J.field(u, "$.lang")).alias("lang"),
        J.long_or_null(J.field(u, "$.followers_count")).alias("followers"),
    )
    user_ok = (F.col("_id_num") & F.col("_fc_num") & F.col("name").isNotNull()
               & F.col("screen_name").isNotNull() & F.col("lang").isNotNull())
    return step.withColumn("user_ok", user_ok).drop("_id_num", "_fc_num")


def with_reason(typed: DataFrame) -> DataFrame:
    """Add ``reason``: NULL when accepted, else the first failed check."""
    user_type = F.col("user_type")
    reason = (
        F.when(~F.col("is_object"), F.lit(NOT_JSON))
        .when(F.col("id_str").isNull() | F.col("created_at").isNull()
              | F.col("text").isNull(), F.lit(BAD_TWEET))
        .when(F.col("date").isNull(), F.lit(BAD_DATE))
        .when(user_type.isNull(), F.lit(NO_USER))
        .when(~user_type.startswith(J.OBJECT_PREFIX), F.lit(BAD_TWEET))
        .when(~F.col("user_ok"), F.lit(BAD_USER))
    )
    return typed.withColumn("reason", reason)


def validate(feed: DataFrame) -> DataFrame:
    """Every record with its ``reason`` and the reduced fields
    ``id, date, user, content`` (NULL for rejected records)."""
    checked = with_reason(typed_fields(feed))
    ok = F.col("reason").isNull()
    return checked.select(
        *feed.columns, "reason", "text",
        F.when(ok, F.col("id_str")).alias("id"),
        F.when(ok, F.col("date")).alias("date"),
        F.when(ok, F.col("name")).alias("user"),
        F.when(ok, F.col("text")).alias("content"),
    )


def compact_records(checked: DataFrame) -> DataFrame:
    """Rows of ``validate`` to hold in memory: only rejected ones keep their raw text, many times the size of the reduced fields."""
    return checked.drop("text").withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value")))


def parse_tweets(feed: DataFrame) -> DataFrame:
    """Accepted records reduced to ``id, date, user, content``, keyed by position."""
    return accepted(validate(feed))


def accepted(checked: DataFrame) -> DataFrame:
    """Accepted rows of ``validate`` with their reduced fields."""
    return keep(checked, F.col("reason").isNull(),
                [F.col(c) for c in (*POSITION, "arrival_ts", "id", "date", "user", "content")])


def classify_malformed(feed: DataFrame) -> DataFrame:
    """Rejected records with their reason and unchanged raw text."""
    return rejected(validate(feed))


def rejected(checked: DataFrame) -> DataFrame:
    """Rejected rows of ``validate``: position, arrival, reason and raw text."""
    return keep(checked, F.col("reason").isNotNull(),
                [*(F.col(c) for c in (*POSITION, "arrival_ts", "reason")), F.col("value").alias("raw")])


def parse_users(feed: DataFrame) -> DataFrame:
    """The five typed user fields of records that carry a valid user object."""
    typed = typed_fields(feed)
    ok = (F.col("is_object") & F.coalesce(F.col("user_type").startswith(J.OBJECT_PREFIX), F.lit(False))
          & F.col("user_ok"))
    return keep(typed, ok, [F.col(c) for c in (*POSITION, "user_id", "name", "screen_name", "lang", "followers")])


def account_directory(feed: DataFrame) -> DataFrame:
    """One row per account id with its newest profile, its tweets and their first and last date.

    The profile comes from the account's newest record by creation time, then
    arrival, so a late record brings no old profile back. Tweets are first
    reduced to one row each, spread by account and tweet, so that an account
    with a large part of all records is not gathered in one task. Ids that
    are no 64-bit integers are left out.
    """
    newest = ["date", "arrival_ts", *POSITION]
    profile = ["name", "screen_name", "lang", "followers"]
    records = keep(with_reason(typed_fields(feed)), F.col("reason").isNull() & F.col("user_id").isNotNull(),
                   [F.col(c) for c in ("user_id", "id_str", *newest, *profile)])
    tweets = records.groupBy("user_id", "id_str").agg(
        F.max(F.struct(*newest, *profile)).alias("_p"), F.min("date").alias("_first"))
    accounts = tweets.groupBy("user_id").agg(
        F.max("_p").alias("_p"), F.count(F.lit(1)).alias("tweets"), F.min("_first").alias("first_tweet"))
    return accounts.select("user_id", *[F.col(f"_p.{c}").alias(c) for c in profile], "tweets", "first_tweet",
                           F.col("_p.date").alias("last_tweet"))


def tracked_keywords(keywords: DataFrame) -> DataFrame:
    """Distinct tracked keywords: outer white space trimmed, lower-cased,
    empty ones dropped. Inner white space is kept as it is."""
    k = F.lower(trim_outer_space(F.col("keyword")))
    return keywords.select(k.alias("keyword")).filter(F.col("keyword") != "").distinct()


def with_keywords(df: DataFrame, text: Column, keywords: DataFrame) -> DataFrame:
    """Add ``_found``, the tracked keywords that ``text`` contains, ignoring case.

    The keyword list is one constant array, a column here because lambdas take
    no subqueries, and dropped again before any shuffle. The text is lower-cased once: it is
    bound by the outer lambda, not repeated for every keyword.
    """
    tracked = lookup.as_constant(tracked_keywords(keywords).agg(F.collect_set("keyword")))
    found = F.transform(F.array(F.lower(text)), lambda t: F.filter("_kws", lambda k: t.contains(k)))
    return df.withColumn("_kws", tracked).withColumn("_found", F.get(found, F.lit(0))).drop("_kws")


def keyword_match(df: DataFrame, keywords: DataFrame, *, text_col: str = "text") -> DataFrame:
    """Add ``matched``: the lower-cased text contains a tracked keyword."""
    found = with_keywords(df, F.col(text_col), keywords)
    return found.withColumn("matched", F.coalesce(F.size("_found") > 0, F.lit(False))).drop("_found")


def keyword_hits(df: DataFrame, keywords: DataFrame, *, text_col: str = "text") -> DataFrame:
    """One row per (record, tracked keyword it contains): the record's columns
    plus ``keyword``. Same matching rule as ``keyword_match``."""
    return with_keywords(df, F.col(text_col), keywords).withColumn("keyword", F.explode("_found")).drop("_found")


def keyword_filter(feed: DataFrame, keywords: DataFrame) -> DataFrame:
    """Records whose string ``text`` contains a tracked keyword."""
    typed = typed_fields(feed)
    texts = keep(typed, F.col("text").isNotNull(), [F.col(c) for c in (*feed.columns, "text")])
    return keyword_match(texts, keywords).filter("matched")


def ingest_outcomes(feed: DataFrame, keywords: DataFrame) -> DataFrame:
    """Every record with ``outcome``: accepted, no keyword, or its reason."""
    checked = keyword_match(validate(feed), keywords)
    outcome = (F.when(F.col("reason").isNotNull(), F.col("reason"))
               .when(F.col("matched"), F.lit(ACCEPTED)).otherwise(F.lit(NO_KEYWORD)))
    return checked.withColumn("outcome", outcome)


def ingest_audit(feed: DataFrame, keywords: DataFrame) -> DataFrame:
    """Record counts per ingest outcome, all seven outcomes present.

    The seven labels are added as zero-weight rows to one aggregation, not
    joined on: a join on ``outcome`` would make the optimizer infer a
    not-null filter and push the whole validation into the scan a second
    time.
    """
    spark = feed.sparkSession
    seen = ingest_outcomes(feed, keywords).select("outcome", F.lit(1).alias("n"))
    labels = spark.range(1).select(
        F.explode(F.array(*[F.lit(o) for o in OUTCOMES])).alias("outcome"), F.lit(0).alias("n"))
    return (seen.unionByName(labels).groupBy("outcome")
            .agg(F.sum("n").cast("bigint").alias("records")))


def publishable(feed: DataFrame, keywords: DataFrame | None = None) -> DataFrame:
    """Accepted records (and, with ``keywords``, only matching ones) as
    ``feed_partition, feed_offset, arrival_ts, id, date, user, content``."""
    checked = accepted(validate(feed))
    if keywords is not None:
        checked = keyword_match(checked.withColumn("text", F.col("content")), keywords)
        checked = checked.filter("matched")
    return checked.select(*POSITION, "arrival_ts", "id", "date", "user", "content")
