"""Start checkpointed streaming queries that apply micro-batches to tables exactly once."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


@dataclass(frozen=True)
class MicroBatch:
    """A streaming micro-batch. When replayed after a restart, it has the same rows and IDs."""

    rows: DataFrame
    stream_id: str
    batch_id: int

    @property
    def progress(self) -> dict[str, int]:
        """The progress marker that a table uses to detect an already applied batch.

        It includes the stream ID because batch IDs restart from 0 with a new checkpoint.
        """
        return {f"stream:{self.stream_id}": self.batch_id}


def start_stream(
    writer: DataStreamWriter, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Start a streaming query, resuming from its checkpoint.

    With a trigger ``interval`` such as ``"10 seconds"``, the query runs until stopped. Otherwise
    it processes the data available at startup and terminates.
    """
    if not checkpoint:
        raise ValueError("A checkpoint location is required")
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def start_foreach_batch(
    stream_df: DataFrame,
    handler: Callable[[MicroBatch], object],
    checkpoint: str,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that calls ``handler`` for each micro-batch."""
    stream_id: Future[str] = Future()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        handler(MicroBatch(batch_df, stream_id.result(), batch_id))

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    query = start_stream(writer, checkpoint, interval)
    stream_id.set_result(str(query.id))
    return query


@contextmanager
def running(query: StreamingQuery) -> Iterator[StreamingQuery]:
    """Stop the query when the context exits, even on an exception."""
    try:
        yield query
    finally:
        query.stop()
