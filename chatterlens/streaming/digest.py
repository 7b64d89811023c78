"""The digest job: reduced tweets -> tweets, activity, hashtag and sentiment tables.

``run_digest`` decodes every micro-batch once and writes it to all tables under
one commit, so readers see a batch in all of them or in none. The other
writers keep a single table, or the tweets with their activity.

The counts tables hold what each micro-batch adds to a minute; readers add the
batches up. ``written_at``, from which rows expire, is the newest arrival behind a
row, so a table read again from the topic expires like the first one. So no query keeps state: a tweet counts in its own minute however
late it comes, and a date far ahead affects no other tweet.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chatterlens.functions.text import minute_window
from chatterlens.operators import reduced
from chatterlens.operators.hashtags import hashtag_counts
from chatterlens.operators.sentiment import ModelLoader, class_counts, with_sentiment
from chatterlens.operators.store import latest_write
from chatterlens.schemas import SENTIMENT_CLASSES
from chatterlens.sources.catalog import RESULT_TABLES, table_schema
from chatterlens.sources.commits import read_committed, write_together
from chatterlens.sources.sinks import with_day, write_batch
from chatterlens.streaming.runner import BATCH_INTERVAL, with_trigger

POSITION = ["feed_partition", "feed_offset"]
# Version of a tweet write: the latest arrival wins, then the feed position.
ARRIVAL_VERSION = ["arrival_ts", "feed_partition", "feed_offset"]


def newest_arrival() -> Column:
    """The write time of a counted row."""
    return F.max("arrival_ts").alias("written_at")


def write_tweets_and_activity(feed: DataFrame, tweets_table: str, activity_table: str,
                              quarantine: str, checkpoint: str, *,
                              interval: str | None = None) -> StreamingQuery:
    """Store every decoded tweet (no expiry) and its activity row (24 h).

    Both tables keep the feed position and arrival time of each write, so a
    reader resolves one row per (id, date) by the latest arrival. Replays
    rewrite the same batch folder.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        decoded = reduced.decode(batch).persist()
        try:
            write_batch(reduced.rejected(decoded), quarantine, batch_id, day_of="arrival_ts")
            good = reduced.valid(decoded).withColumn("written_at", F.col("arrival_ts"))
            write_batch(good.select("id", "date", "user", "content", *ARRIVAL_VERSION, "written_at"),
                        tweets_table, batch_id)
            write_batch(good.select("id", "date", "user", *ARRIVAL_VERSION, "written_at"), activity_table, batch_id)
        finally:
            decoded.unpersist()

    writer = feed.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return with_trigger(writer, interval).start()


def count_hashtags(feed: DataFrame, table: str, checkpoint: str, *,
                   interval: str | None = None) -> StreamingQuery:
    """Write each micro-batch's hashtag uses per minute."""
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(hashtag_counts(reduced.decode_tweets(batch), "date", newest_arrival()), table, batch_id)

    writer = feed.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return with_trigger(writer, interval).start()


def count_sentiments(feed: DataFrame, lexicon: DataFrame | ModelLoader, table: str, checkpoint: str, *,
                     interval: str | None = None) -> StreamingQuery:
    """Write each micro-batch's tweets per sentiment class and minute."""
    def write(batch: DataFrame, batch_id: int) -> None:
        scored = with_sentiment(reduced.decode_tweets(batch), lexicon)
        write_batch(class_counts(scored, "date", newest_arrival()), table, batch_id)

    writer = feed.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return with_trigger(writer, interval).start()


def digest_batch(batch: DataFrame, lexicon: DataFrame | ModelLoader) -> dict[str, DataFrame]:
    """What a batch of decoded records (see ``reduced.decode``) adds to each table."""
    good = reduced.valid(batch).withColumn("written_at", F.col("arrival_ts"))
    rejected = reduced.rejected(batch).withColumn("written_at", F.col("arrival_ts"))
    tables = {
        "tweets": good.select("id", "date", "user", "content", *ARRIVAL_VERSION, "written_at"),
        "statistics": good.select("id", "date", "user", *ARRIVAL_VERSION, "written_at"),
        "hashtags": hashtag_counts(good, "date", newest_arrival()),
        "sentiments": class_counts(with_sentiment(good, lexicon), "date", newest_arrival()),
    }
    return {"quarantine": with_day(rejected, "arrival_ts")} | {name: with_day(rows) for name, rows in tables.items()}


def run_digest(feed: DataFrame, lexicon: DataFrame | ModelLoader, root: str, *, interval: str | None = BATCH_INTERVAL) -> StreamingQuery:
    """Start the digest; its tables, commit records and checkpoint go under ``root``.

    It runs a micro-batch a minute; with ``interval=None`` it takes what is
    there and stops. Stopped at any point, it goes on from there when started again.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        decoded = reduced.decode(batch).persist()
        try:
            write_together(batch.sparkSession, digest_batch(decoded, lexicon), root, batch_id)
        finally:
            decoded.unpersist()

    writer = feed.writeStream.foreachBatch(write).option("checkpointLocation", f"{root}/_checkpoint")
    return with_trigger(writer, interval).start()


def read_digest(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The tables of ``run_digest`` before expiry, one row per key."""
    log = {name: read_committed(spark, root, name, table_schema(name)) for name in RESULT_TABLES}
    return {
        "tweets": newest(log["tweets"], ["id", "date", "user", "content"]),
        "statistics": newest(log["statistics"], ["id", "date", "user"]),
        "hashtags": summed(log["hashtags"], ["hashtag", "date"], ["counts"]),
        "sentiments": summed(log["sentiments"], ["date"], SENTIMENT_CLASSES),
    }


def digest_overview(tables: dict[str, DataFrame]) -> DataFrame:
    """What each table of ``read_digest`` holds for every minute (``date`` is its end).

    ``tweets`` and ``activity`` count rows, ``tag_uses`` and ``scored`` add up
    counts. The first two agree for every minute if no batch reached only some tables.
    """
    minute = minute_window(F.col("date"))["end"]
    parts = {
        "tweets": tables["tweets"].select(minute.alias("date"), F.lit(1).alias("n")),
        "activity": tables["statistics"].select(minute.alias("date"), F.lit(1).alias("n")),
        "tag_uses": tables["hashtags"].select("date", F.col("counts").alias("n")),
        "scored": tables["sentiments"].select("date", sum(F.col(c) for c in SENTIMENT_CLASSES).alias("n")),
    }
    rows = reduce(DataFrame.unionByName, (df.select("date", *(F.when(F.lit(name == c), F.col("n")).otherwise(0).cast("bigint").alias(c)
                                                            for c in parts)) for name, df in parts.items()))
    return rows.groupBy("date").agg(*(F.sum(c).alias(c) for c in parts))


def newest(log: DataFrame, cols: list[str]) -> DataFrame:
    """One row per (id, date), the latest arrival winning."""
    return latest_write(log.select(*cols, *ARRIVAL_VERSION), ["id", "date"], ARRIVAL_VERSION).select(*cols)


def summed(log: DataFrame, keys: list[str], value_cols: list[str]) -> DataFrame:
    """One row per key: what all micro-batches added."""
    return log.groupBy(*keys).agg(*(F.sum(c).alias(c) for c in value_cols))


def read_tweets(spark: SparkSession, table: str) -> DataFrame:
    """The tweets table of ``write_tweets_and_activity``."""
    return newest(spark.read.parquet(table), ["id", "date", "user", "content"])


def read_activity(spark: SparkSession, table: str) -> DataFrame:
    """Its activity table, before expiry."""
    return newest(spark.read.parquet(table), ["id", "date", "user"])


def read_counts(spark: SparkSession, table: str, keys: list[str], value_cols: list[str]) -> DataFrame:
    """The table of ``count_hashtags`` or ``count_sentiments``."""
    return summed(spark.read.parquet(table), keys, value_cols)
