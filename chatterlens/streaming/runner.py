"""Triggers and the run-to-completion helper shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# Production cadence of the digest: one micro-batch a minute.
BATCH_INTERVAL = "60 seconds"


def with_trigger(writer: DataStreamWriter, interval: str | None) -> DataStreamWriter:
    """``interval`` (e.g. "60 seconds") runs continuously; ``None`` processes
    what is available now and stops."""
    if interval is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval)


def finish(*queries: StreamingQuery) -> None:
    """Wait for run-to-completion queries and surface their failures."""
    for q in queries:
        q.awaitTermination()
        err = q.exception()
        if err is not None:
            raise err
