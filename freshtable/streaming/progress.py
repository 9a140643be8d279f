"""Monitor a streaming ingest: the size, duration and lag of each micro-batch."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from queue import SimpleQueue
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, octet_length, unix_micros
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.streaming.listener import StreamingQueryProgress

PROGRESS_SCHEMA = (
    "batch_id BIGINT, message_count BIGINT, value_bytes BIGINT, duration_ms BIGINT,"
    " newest_msg_ts TIMESTAMP, lag_ms BIGINT"
)

_INPUT_METRICS_NAME = "arrivals"
_EPOCH = datetime.fromtimestamp(0, UTC)


class BatchProgress(NamedTuple):
    """Metrics for a completed micro-batch.

    ``lag_ms`` is the age of the latest message at batch completion. Message and byte counts
    include every read, so they are inflated if the batch was read more than once.
    """

    batch_id: int
    message_count: int
    value_bytes: int
    duration_ms: int
    newest_msg_ts: datetime
    lag_ms: int


def observe_input_metrics(messages: DataFrame) -> DataFrame:
    """Attach the observed metrics used by ``ProgressLog``, without an extra pass over the data."""
    return messages.observe(
        _INPUT_METRICS_NAME,
        count("*").alias("messages"),
        coalesce(F.sum(octet_length("msg_value")), lit(0)).alias("value_bytes"),
        F.max(unix_micros("msg_ts")).alias("newest_micros"),
    )


class ProgressLog(StreamingQueryListener):
    """Listener that queues each completed micro-batch's metrics until ``follow`` consumes them.

    A query's own ``recentProgress`` retains only the latest updates, including idle ones.
    """

    def __init__(self):
        self._runs: dict[str, SimpleQueue[BatchProgress | None]] = {}

    def follow(self, query: StreamingQuery) -> Iterator[BatchProgress]:
        """Yield metrics for each non-empty micro-batch until the query ends; raise if it fails.

        The query must have been started while this listener was registered.
        """
        yield from iter(self._batches_of(query.runId).get, None)
        query.awaitTermination()

    def onQueryStarted(self, event) -> None:
        self._batches_of(event.runId)

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        if progress.numInputRows and _INPUT_METRICS_NAME in progress.observedMetrics:
            self._batches_of(progress.runId).put(_to_batch_progress(progress))

    def onQueryTerminated(self, event) -> None:
        self._batches_of(event.runId).put(None)

    def _batches_of(self, run_id) -> SimpleQueue[BatchProgress | None]:
        return self._runs.setdefault(str(run_id), SimpleQueue())


@contextmanager
def recording(spark: SparkSession) -> Iterator[ProgressLog]:
    """Record the progress of ingest queries that the session starts within this context."""
    listener = ProgressLog()
    spark.streams.addListener(listener)
    try:
        yield listener
    finally:
        spark.streams.removeListener(listener)


def _to_batch_progress(progress: StreamingQueryProgress) -> BatchProgress:
    metrics = progress.observedMetrics[_INPUT_METRICS_NAME]
    newest_msg_ts = _EPOCH + timedelta(microseconds=metrics.newest_micros)
    lag_at_start = datetime.fromisoformat(progress.timestamp) - newest_msg_ts
    return BatchProgress(
        batch_id=progress.batchId,
        message_count=metrics.messages,
        value_bytes=metrics.value_bytes,
        duration_ms=progress.batchDuration,
        newest_msg_ts=newest_msg_ts,
        lag_ms=lag_at_start // timedelta(milliseconds=1) + progress.batchDuration,
    )
