"""Batch jobs that recover from a consumer outage or the loss of a table."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from freshtable.operators.joins import join_offset_ranges, lookup_join
from freshtable.operators.merge import MergeRule
from freshtable.operators.merge_series import replay_batches
from freshtable.operators.messages import decode_messages
from freshtable.operators.offsets import (
    committed_ranges,
    pending_messages,
    get_resume_offsets,
)
from freshtable.operators.versions import VersionSpec
from freshtable.sources.topics import POSITION
from freshtable.tables.commits import Change, commit, run_transaction
from freshtable.tables.log import Snapshot
from freshtable.tables.table import Table
from freshtable.tables.writes import MergeResult, merge_into_snapshot

_PARTITION_PROGRESS_PREFIX = "partition:"


def merge_pending_messages(
    table: Table, messages: DataFrame, batch_offsets: DataFrame, rule: MergeRule
) -> MergeResult:
    """Merge a stopped consumer's backlog in a single batch.

    An initial scan of the offsets fixes the batch boundaries, so later messages are left for the
    next run and already processed payloads are not read. The new resume offsets are committed
    atomically with the rows. A rerun starts from them and is a no-op unless new messages arrived.
    """

    def merge_pending(base: Snapshot) -> MergeResult:
        resume_offsets = get_resume_offsets(batch_offsets).unionByName(
            _get_snapshot_resume_offsets(table, base)
        )
        offset_ranges = _get_pending_offset_ranges(messages, resume_offsets)
        if not offset_ranges:
            return MergeResult()
        progress = {
            f"{_PARTITION_PROGRESS_PREFIX}{row['msg_partition']}": row["last_offset"]
            + 1
            for row in offset_ranges.to_pylist()
        }
        records = decode_messages(
            _filter_by_offset_ranges(messages, offset_ranges), base.schema
        )
        return merge_into_snapshot(table, base, records, rule, progress)

    return run_transaction(table, merge_pending)


def get_recorded_resume_offsets(table: Table) -> DataFrame:
    """Return each partition's ``resume_offset`` as committed by ``merge_pending_messages``."""
    return _get_snapshot_resume_offsets(table, table.current())


def rebuild_table(
    table: Table, messages: DataFrame, batch_offsets: DataFrame, versioning: VersionSpec
) -> Snapshot:
    """Replay a consumer's committed batches into an empty table to reproduce their exact result."""

    def rebuild(base: Snapshot) -> Snapshot:
        if not table.files(base).isEmpty():
            raise ValueError(f"{table.location} is not empty")
        records = decode_messages(messages, base.schema).select(
            *POSITION, *base.schema.names
        )
        batched_df = join_offset_ranges(records, committed_ranges(batch_offsets))
        replayed_df = replay_batches(
            batched_df.select("batch_id", *records.columns), versioning, "batch_id"
        )
        return commit(table, base, Change("append", replayed_df, unaffected_by=()))

    return run_transaction(table, rebuild)


def _get_pending_offset_ranges(
    messages: DataFrame, resume_offsets: DataFrame
) -> pa.Table:
    """Return one range per topic partition with messages at or past its highest resume offset."""
    max_offsets = resume_offsets.groupBy("msg_partition").agg(
        F.max("resume_offset").alias("resume_offset")
    )
    return (
        pending_messages(messages, max_offsets)
        .groupBy("msg_partition")
        .agg(
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            F.min(unix_micros("msg_ts")).alias("earliest_micros"),
        )
        .toArrow()
    )


def _filter_by_offset_ranges(messages: DataFrame, offset_ranges: pa.Table) -> DataFrame:
    earliest_ts = timestamp_micros(
        lit(pc.min(offset_ranges["earliest_micros"]).as_py())
    )
    recent_df = messages.filter(col("msg_ts") >= earliest_ts)
    return (
        lookup_join(
            recent_df,
            messages.sparkSession.createDataFrame(offset_ranges),
            "msg_partition",
        )
        .filter(col("msg_offset").between(col("first_offset"), col("last_offset")))
        .select(*messages.columns)
    )


def _get_snapshot_resume_offsets(table: Table, snapshot: Snapshot) -> DataFrame:
    resume_offsets = {
        int(name.removeprefix(_PARTITION_PROGRESS_PREFIX)): offset
        for name, offset in snapshot.progress.items()
        if name.startswith(_PARTITION_PROGRESS_PREFIX)
    }
    columns = {
        "msg_partition": resume_offsets.keys(),
        "resume_offset": resume_offsets.values(),
    }
    return table.spark.createDataFrame(
        pa.table(
            {name: pa.array(values, pa.int64()) for name, values in columns.items()}
        )
    )
