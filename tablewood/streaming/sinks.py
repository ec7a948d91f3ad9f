"""Streaming sinks that support restarting from a checkpoint."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tablewood.sources.quarantine import with_status
from tablewood.sources.versioned import Batch


@dataclass(frozen=True)
class RunningJob:
    """A started ``query`` and a ``read`` function for its output table as of the last batch."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return its output table."""
        self.query.awaitTermination()
        return self.read()


def append_with_quarantine(
    validated_df: DataFrame, output: str, every: str | None
) -> RunningJob:
    """Append accepted and quarantined rows to ``<output>/table`` with exactly-once semantics.

    Both are partitions of one file sink, so each batch is parsed once and committed atomically.
    """
    df = with_status(validated_df)
    path = f"{output}/table"
    query = _build_stream_writer(df, output, every).start(
        path, format="parquet", partitionBy="status"
    )
    return RunningJob(
        query, lambda: df.sparkSession.read.schema(df.schema).parquet(path)
    )


def for_each_batch(
    df: DataFrame,
    process_batch: Callable[[DataFrame, Batch], None],
    output: str,
    every: str | None,
    mode: str = "append",
) -> StreamingQuery:
    """Call ``process_batch`` on each micro-batch; interrupted batches replay with the same ID."""
    writer = _build_stream_writer(df, output, every).outputMode(mode)
    return writer.foreachBatch(
        lambda batch_df, batch_id: process_batch(batch_df, Batch("stream", batch_id))
    ).start()


def _build_stream_writer(
    df: DataFrame, output: str, every: str | None
) -> DataStreamWriter:
    """Build a checkpointed writer with the trigger interval ``every``, such as ``1 minute``.

    Without an interval, the query processes all available data and stops.
    """
    writer = df.writeStream.option("checkpointLocation", f"{output}/progress")
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
