"""Fixed schemas of the topics, stores and results. Schemas are never inferred."""

from pyspark.sql import types as T

# A record on a topic: where it was read from, when it arrived, its text.
FEED = T.StructType([
    T.StructField("feed_partition", T.LongType()),
    T.StructField("feed_offset", T.LongType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

# A reduced tweet: id, creation time, author display name, text.
TWEET = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("date", T.TimestampType()),
    T.StructField("user", T.StringType()),
    T.StructField("content", T.StringType()),
])

# The required user fields of a raw tweet.
USER = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("screen_name", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("followers", T.LongType()),
])

# Stored write logs; every write carries its write time and batch.
TWEET_STORE = T.StructType(TWEET.fields + [
    T.StructField("written_at", T.TimestampType()),
    T.StructField("batch_id", T.LongType()),
])

HASHTAG_STORE = T.StructType([
    T.StructField("hashtag", T.StringType()),
    T.StructField("date", T.TimestampType()),
    T.StructField("counts", T.LongType()),
    T.StructField("written_at", T.TimestampType()),
    T.StructField("batch_id", T.LongType()),
])

SENTIMENT_CLASSES = ["hostile", "negative", "neutral", "positive", "very_positive"]

SENTIMENT_STORE = T.StructType(
    [T.StructField("date", T.TimestampType())]
    + [T.StructField(c, T.LongType()) for c in SENTIMENT_CLASSES]
    + [T.StructField("written_at", T.TimestampType()),
       T.StructField("batch_id", T.LongType())])

TRACKED_KEYWORDS = T.StructType([
    T.StructField("keyword", T.StringType()),
    T.StructField("added_at", T.TimestampType()),
])

STOP_WORDS = T.StructType([T.StructField("word", T.StringType())])

SENTIMENT_LEXICON = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("weight", T.IntegerType()),
])

TABLE_SCHEMAS = {
    "tweet_feed": FEED,
    "reduced_feed": FEED,
    "tweet_store": TWEET_STORE,
    "hashtag_store": HASHTAG_STORE,
    "sentiment_store": SENTIMENT_STORE,
    "tracked_keywords": TRACKED_KEYWORDS,
    "stop_words": STOP_WORDS,
    "sentiment_lexicon": SENTIMENT_LEXICON,
}
