"""Consumer progress and backlog reports, derived from recorded offset ranges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    octet_length,
    when,
    zeroifnull,
)

from freshtable.functions.timestamps import millis_between, utc_hour
from freshtable.operators.joins import (
    broadcast_if_small,
    join_offset_ranges,
    lookup_join,
)
from freshtable.operators.offsets import (
    committed_ranges,
    mark_pending,
    get_resume_offsets,
)
from freshtable.operators.rows import is_true
from freshtable.sources.scratch import materialize
from freshtable.sources.topics import POSITION


def compute_batch_sizes(
    records: DataFrame, batch_offsets: DataFrame, key: str
) -> DataFrame:
    """Count decoded messages and distinct keys per batch, including empty batches.

    Null counts as one distinct key.
    """
    counts = (
        join_offset_ranges(records.select(*POSITION, key).distinct(), batch_offsets)
        .groupBy("batch_id", key)
        .count()
        .groupBy("batch_id")
        .agg(F.sum("count").alias("message_count"), count("*").alias("staged_count"))
    )
    return (
        batch_offsets.select("batch_id")
        .distinct()
        .join(counts, "batch_id", "left")
        .fillna(0, ["message_count", "staged_count"])
        .withColumn("is_empty", col("message_count") == 0)
    )


def compute_backlog(messages: DataFrame, batch_offsets: DataFrame) -> DataFrame:
    """Count pending messages per partition, and how many of them are in an uncommitted batch.

    Scans the topic twice: once for positions and timestamps, then for recent payloads.
    """
    resume_offsets = materialize(get_resume_offsets(batch_offsets), "resume-points")
    message_sizes = messages.select(
        *POSITION, "msg_ts", octet_length("msg_value").alias("bytes")
    )
    flagged_df = mark_pending(message_sizes, resume_offsets)
    oldest_ts = F.min(when(col("is_pending"), col("msg_ts"))).alias("oldest_pending_ts")
    partitions = materialize(
        flagged_df.groupBy("msg_partition").agg(oldest_ts), "partitions"
    )

    # This filter keeps every pending message and lets the scan skip older payloads.
    is_recent = col("msg_ts") >= partitions.agg(F.min("oldest_pending_ts")).scalar()
    recent_df = flagged_df.filter(is_recent | isnull("msg_ts"))
    pending_df = materialize(recent_df.filter("is_pending").distinct(), "pending")
    pending_totals = pending_df.groupBy("msg_partition").agg(
        count("*").alias("pending_count"), F.sum("bytes").alias("pending_bytes")
    )
    in_flight_counts = (
        join_offset_ranges(
            pending_df, batch_offsets.filter(col("committed_at").isNull())
        )
        .groupBy("msg_partition")
        .agg(count_distinct("msg_offset").alias("in_flight_count"))
    )
    return (
        partitions.join(pending_totals, "msg_partition", "left")
        .join(in_flight_counts, "msg_partition", "left")
        .join(resume_offsets, "msg_partition", "full")
        .select(
            "msg_partition",
            "resume_offset",
            *(
                zeroifnull(name).alias(name)
                for name in ("pending_count", "pending_bytes", "in_flight_count")
            ),
            "oldest_pending_ts",
        )
    )


def audit_read_counts(messages: DataFrame, batch_offsets: DataFrame) -> DataFrame:
    """Check per partition whether committed batches read each message exactly once.

    An unread message is ``skipped`` if it precedes the resume offset, otherwise ``pending``.
    All other messages are counted as ``read_once`` or ``read_again``.
    """
    positions = messages.select(*POSITION).distinct()
    reads = join_offset_ranges(positions, committed_ranges(batch_offsets)).select(
        *POSITION
    )
    read_counts = (
        positions.union(reads)
        .groupBy(*POSITION)
        .agg((count("*") - 1).alias("times_read"))
    )
    resume_offsets = broadcast_if_small(get_resume_offsets(batch_offsets))
    times_read = col("times_read")
    is_before_resume = is_true("msg_offset < resume_offset")
    return (
        lookup_join(read_counts, resume_offsets, "msg_partition", "left")
        .groupBy("msg_partition")
        .agg(
            count_if(times_read == 1).alias("read_once"),
            count_if(times_read > 1).alias("read_again"),
            count_if((times_read == 0) & is_before_resume).alias("skipped"),
            count_if(~is_before_resume).alias("pending"),
        )
    )


def compute_freshness(messages: DataFrame, batch_offsets: DataFrame) -> DataFrame:
    """Compute latency from message timestamp to first commit, by the message's UTC hour."""
    message_times = messages.select(*POSITION, "msg_ts")
    latency_ms = millis_between("msg_ts", "committed_at")
    return (
        join_offset_ranges(message_times, committed_ranges(batch_offsets))
        .groupBy(*message_times.columns)
        .agg(F.min("committed_at").alias("committed_at"))
        .groupBy(utc_hour("msg_ts").alias("hour_start"))
        .agg(
            count("*").alias("message_count"),
            avg(latency_ms).alias("mean_wait_ms"),
            F.max(latency_ms).alias("max_wait_ms"),
        )
    )
