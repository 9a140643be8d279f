"""Streaming ingestion that upserts micro-batches into a table."""

import logging
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from freshtable import profiles
from freshtable.operators.merge import MergeRule
from freshtable.operators.messages import decode_messages
from freshtable.operators.validation import validate_messages
from freshtable.session import cached
from freshtable.sources.topics import MESSAGE_SCHEMA, Topic, repartition_if_needed
from freshtable.streaming.progress import observe_input_metrics
from freshtable.streaming.sinks import MicroBatch, start_foreach_batch
from freshtable.tables.commits import CommitConflict, run_transaction
from freshtable.tables.compaction import compact
from freshtable.tables.layout import Layout
from freshtable.tables.log import Snapshot
from freshtable.tables.retention import (
    DEFAULT_RETENTION,
    expire_history,
    expire_snapshots,
)
from freshtable.tables.table import Table
from freshtable.tables.writes import MergeResult, append, merge_into_snapshot

logger = logging.getLogger(__name__)

QUARANTINE_SCHEMA = f"{MESSAGE_SCHEMA}, reason STRING"
QUARANTINE_LAYOUT = Layout(time_column="msg_ts")

AfterBatchCallback = Callable[[Table, int, MergeResult], None]


def start_ingest(
    topic: Topic,
    table: Table,
    checkpoint: str,
    rule: MergeRule = profiles.ORDER_INDEPENDENT_RULE,
    *,
    admit: str = "true",
    quarantine: Table | None = None,
    after_batch: AfterBatchCallback | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Decode a topic's JSON messages and merge each micro-batch into a table, exactly once.

    Payloads are decoded with the table's current schema, so a newly added column is
    populated from the next micro-batch on, without a restart.

    Args:
        admit: A SQL predicate that a decoded record must satisfy to be merged.
        quarantine: A table with ``QUARANTINE_SCHEMA`` that receives invalid profile messages,
            which are then excluded from ``table``.
        after_batch: Called after each micro-batch with the table, batch ID and merge result.
        interval: The trigger interval. If omitted, the query stops once it has processed all
            available data.
    """

    def merge_batch(
        target: Table, base_snapshot: Snapshot, batch: MicroBatch
    ) -> MergeResult:
        records = decode_messages(
            repartition_if_needed(batch.rows), base_snapshot.schema
        )
        return merge_into_snapshot(
            target, base_snapshot, records.filter(admit), rule, batch.progress
        )

    def merge_with_quarantine(
        target: Table, base_snapshot: Snapshot, batch: MicroBatch
    ) -> MergeResult:
        is_valid = col("reason").isNull()
        with cached(
            validate_messages(repartition_if_needed(batch.rows), base_snapshot.schema)
        ) as validated_df:
            append(
                quarantine.in_session(target.spark),
                validated_df.filter(~is_valid),
                batch.progress,
            )
            valid_df = validated_df.filter(is_valid)
            return merge_into_snapshot(
                target, base_snapshot, valid_df.filter(admit), rule, batch.progress
            )

    merge_fn = merge_with_quarantine if quarantine else merge_batch
    return _start_merge_stream(
        observe_input_metrics(topic.stream()),
        merge_fn,
        table,
        checkpoint,
        after_batch,
        interval,
    )


def start_merge(
    records: DataFrame,
    table: Table,
    checkpoint: str,
    rule: MergeRule,
    *,
    after_batch: AfterBatchCallback | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Merge a stream of records that already match the table's schema. See ``start_ingest``."""

    def merge_batch(
        target: Table, base_snapshot: Snapshot, batch: MicroBatch
    ) -> MergeResult:
        return merge_into_snapshot(
            target, base_snapshot, batch.rows, rule, batch.progress
        )

    return _start_merge_stream(
        records, merge_batch, table, checkpoint, after_batch, interval
    )


def maintain_every(
    batches: int, retention: timedelta | None = DEFAULT_RETENTION
) -> AfterBatchCallback:
    """Return an ``after_batch`` callback that periodically compacts files and expires snapshots.

    If ``retention`` is None, only the latest snapshot is kept.
    """
    if batches < 1:
        raise ValueError("Maintenance runs after one micro-batch or more")

    def run_maintenance(table: Table, batch_id: int, _: MergeResult) -> None:
        if (batch_id + 1) % batches:
            return
        try:
            compact(table)
            if retention is None:
                expire_history(table)
            else:
                expire_snapshots(table, retention)
        except CommitConflict:
            logger.warning(
                "Other writers kept %s busy; maintenance is put off", table.location
            )

    return run_maintenance


def _start_merge_stream(
    stream_df: DataFrame,
    merge_fn: Callable[[Table, Snapshot, MicroBatch], MergeResult],
    table: Table,
    checkpoint: str,
    after_batch: AfterBatchCallback | None,
    interval: str | None,
) -> StreamingQuery:
    logger.info(
        "Merging into %s from snapshot %d on",
        table.location,
        table.current().snapshot_id,
    )

    def process_batch(batch: MicroBatch) -> None:
        target = table.in_session(batch.rows.sparkSession)
        result = run_transaction(
            target, lambda base_snapshot: merge_fn(target, base_snapshot, batch)
        )
        logger.info(
            "Batch %d: %d records, %d after deduplication, %d stored rows replaced in %d files",
            batch.batch_id,
            result.received,
            result.staged,
            result.rows_replaced,
            result.files_rewritten,
        )
        if after_batch:
            after_batch(target, batch.batch_id, result)

    return start_foreach_batch(stream_df, process_batch, checkpoint, interval)
