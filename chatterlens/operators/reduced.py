"""The reduced-tweet wire format: ``{"id", "date" (epoch ms), "user", "content"}``.

Decoding is strict: the record must be a JSON object with exactly those four
keys, three strings and an integral date. Anything else is set aside with a
reason instead of stopping the stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatterlens.functions import jsonfields as J
from chatterlens.functions.rows import keep

# schema_of_variant of a valid wire record (keys are listed sorted).
WIRE_SCHEMA = "OBJECT<content: STRING, date: BIGINT, id: STRING, user: STRING>"
# Epoch milliseconds of 0001-01-01 and 9999-12-31 23:59:59.999, the
# timestamp range.
MIN_MILLIS = -62135596800000
MAX_MILLIS = 253402300799999

NOT_JSON = "malformed json"
BAD_FIELDS = "malformed tweet"

POSITION = ["feed_partition", "feed_offset"]
TWEET_COLUMNS = ["id", "date", "user", "content"]


def decode(feed: DataFrame) -> DataFrame:
    """Decode every record; ``reason`` is NULL for valid ones.

    Returns the feed columns plus ``reason, id, date, user, content``.
    """
    parsed = feed.withColumn("_v", J.parse(F.col("value")))
    v = F.col("_v")
    millis = F.try_variant_get(v, "$.date", "bigint")
    shape = F.schema_of_variant(v)
    ok = F.coalesce(shape == F.lit(WIRE_SCHEMA), F.lit(False)) & millis.between(MIN_MILLIS, MAX_MILLIS)
    return parsed.select(
        *feed.columns,
        F.when(ok, F.lit(None).cast("string"))
        .when(F.coalesce(shape.startswith(J.OBJECT_PREFIX), F.lit(False)), F.lit(BAD_FIELDS))
        .otherwise(F.lit(NOT_JSON)).alias("reason"),
        F.when(ok, F.variant_get(v, "$.id", "string")).alias("id"),
        F.when(ok, F.timestamp_millis(millis)).alias("date"),
        F.when(ok, F.variant_get(v, "$.user", "string")).alias("user"),
        F.when(ok, F.variant_get(v, "$.content", "string")).alias("content"),
    )


def valid(decoded: DataFrame) -> DataFrame:
    """Valid records: feed position, arrival time and the typed tweet."""
    return keep(decoded, F.col("reason").isNull(),
                [F.col(c) for c in (*POSITION, "arrival_ts", *TWEET_COLUMNS)])


def rejected(decoded: DataFrame) -> DataFrame:
    """Invalid records for the quarantine: position, reason and raw text."""
    return keep(decoded, F.col("reason").isNotNull(),
                [*(F.col(c) for c in (*POSITION, "arrival_ts", "reason")), F.col("value").alias("raw")])


def decode_tweets(feed: DataFrame) -> DataFrame:
    """Valid reduced tweets keyed by feed position."""
    return valid(decode(feed))


def wire_json(id_: Column, date: Column, user: Column, content: Column) -> Column:
    """Wire JSON of a tweet, the date in epoch milliseconds."""
    return F.to_json(F.struct(id_.alias("id"), F.unix_millis(date).alias("date"),
                              user.alias("user"), content.alias("content")))


def encode_tweets(tweets: DataFrame) -> DataFrame:
    """``id, date, value`` with ``value`` the wire JSON of each tweet."""
    return tweets.select("id", "date", wire_json(F.col("id"), F.col("date"),
                                                 F.col("user"), F.col("content")).alias("value"))
