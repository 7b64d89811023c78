"""The ingest job: raw tweet records -> validated, reduced, published wire JSON.

Each job is its own streaming query with its own checkpoint, so a tap or an
archive sees every record whatever else reads the feed. Writes are exactly
once: the built-in file sink commits through its log, and ``foreachBatch``
writers replace a whole per-batch folder, so replays change nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chatterlens.operators import ingest
from chatterlens.operators.archive import archive_rows
from chatterlens.operators.reduced import wire_json
from chatterlens.sources.sinks import batch_committed, write_batch, written_table
from chatterlens.streaming.runner import with_trigger

POSITION = ["feed_partition", "feed_offset"]


def published_records(accepted: DataFrame) -> DataFrame:
    """``feed_partition, feed_offset, value``: the wire JSON of each record."""
    return accepted.select(*POSITION, wire_json(F.col("id"), F.col("date"), F.col("user"),
                                                F.col("content")).alias("value"))


def capture_raw(feed: DataFrame, out: str, checkpoint: str, *, interval: str | None = None) -> StreamingQuery:
    """Copy every raw record unchanged to a Parquet folder (exactly once)."""
    writer = feed.select(*POSITION, "arrival_ts", "value").writeStream.format("parquet")
    writer = writer.option("checkpointLocation", checkpoint).option("path", out)
    return with_trigger(writer, interval).start()


def archive_raw(feed: DataFrame, out: str, checkpoint: str, *, interval: str | None = None) -> StreamingQuery:
    """Keep every raw record, malformed ones included, partitioned by arrival day."""
    writer = archive_rows(feed).writeStream.format("parquet").partitionBy("day")
    writer = writer.option("checkpointLocation", checkpoint).option("path", out)
    return with_trigger(writer, interval).start()


@contextmanager
def held(df: DataFrame, path: str) -> Iterator[DataFrame]:
    """The rows of ``df``, stored in the new folder ``path`` as long as they are used.

    Tasks read stored rows in splits of bounded size; a cached partition would be read whole, however large.
    """
    stored = written_table(df, path, partition_by=None)
    try:
        yield stored
    finally:
        at = df.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        at.getFileSystem(df.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(at, True)


def run_ingest(feed: DataFrame, keywords: DataFrame | None, out: str, quarantine: str,
               checkpoint: str, *, interval: str | None = None,
               kafka_options: dict | None = None) -> StreamingQuery:
    """Validate each micro-batch, quarantine rejects, publish accepted records.

    With ``keywords``, accepted records without a tracked keyword are
    dropped. Published rows go to ``out`` as ``feed_partition, feed_offset,
    value`` (one folder per batch), or, with ``kafka_options`` holding
    ``kafka.bootstrap.servers`` and ``topic``, to Kafka as unkeyed values;
    then ``out`` keeps the published positions of each batch as its commit
    marker, and a replayed batch whose marker exists is not sent again.
    Rejected records keep their position, raw text and reason.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        with held(ingest.compact_records(ingest.validate(batch)), f"{out}/_checked-{batch_id}-{uuid.uuid4().hex}") as checked:
            write_batch(ingest.rejected(checked), quarantine, batch_id, day_of="arrival_ts")
            accepted = ingest.accepted(checked)
            if keywords is not None:
                accepted = ingest.keyword_match(accepted.withColumn("text", F.col("content")),
                                                keywords).filter("matched")
            records = published_records(accepted)
            if kafka_options:
                if not batch_committed(batch.sparkSession, out, batch_id):
                    records.select("value").write.format("kafka").options(**kafka_options).save()
                write_batch(records.select(*POSITION), out, batch_id, day_of=None, stamp=False)
            else:
                # The folder is itself a topic: each record arrives when it is
                # published.
                topic_rows = records.withColumn("arrival_ts", F.current_timestamp())
                write_batch(topic_rows.select(*POSITION, "arrival_ts", "value"), out, batch_id,
                            day_of=None, stamp=False)

    writer = feed.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return with_trigger(writer, interval).start()


def console_tap(feed: DataFrame, checkpoint: str, *, sink: str = "console", out: str | None = None,
                rows: int = 20, interval: str | None = None) -> StreamingQuery:
    """Show parsed, accepted tweets for inspection, as a query of its own.

    ``sink="console"`` prints up to ``rows`` rows per micro-batch;
    ``sink="parquet"`` also keeps every tapped row in ``out`` (one folder per
    batch) so that it can be read back.
    """
    tapped = ingest.parse_tweets(feed).select(*POSITION, "id", "date", "user", "content")
    if sink == "console":
        writer = tapped.writeStream.format("console").option("numRows", rows).option("truncate", "true")
    else:
        def write(batch: DataFrame, batch_id: int) -> None:
            batch.show(rows, truncate=True)
            write_batch(batch, out, batch_id, day_of=None, stamp=False)
        writer = tapped.writeStream.foreachBatch(write)
    writer = writer.option("checkpointLocation", checkpoint)
    return with_trigger(writer, interval).start()
