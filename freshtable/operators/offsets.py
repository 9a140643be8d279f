"""Match a topic's messages against the offset ranges recorded by a consumer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from freshtable.operators.joins import broadcast_if_small, lookup_join


def committed_ranges(batch_offsets: DataFrame) -> DataFrame:
    """Return the offset ranges of committed batches."""
    return batch_offsets.filter(col("committed_at").isNotNull())


def get_resume_offsets(batch_offsets: DataFrame) -> DataFrame:
    """Return each partition's highest committed end offset as ``resume_offset``, or null."""
    committed_end = when(col("committed_at").isNotNull(), col("end_offset"))
    return batch_offsets.groupBy("msg_partition").agg(
        F.max(committed_end).alias("resume_offset")
    )


def mark_pending(messages: DataFrame, resume_offsets: DataFrame) -> DataFrame:
    """Add ``is_pending``: true at or after the partition's resume offset, or if it has none."""
    resume_offset = col("resume_offset")
    is_pending = resume_offset.isNull() | (col("msg_offset") >= resume_offset)
    joined = lookup_join(
        messages, broadcast_if_small(resume_offsets), "msg_partition", "left"
    )
    return joined.select(*messages.columns, is_pending.alias("is_pending"))


def pending_messages(messages: DataFrame, resume_offsets: DataFrame) -> DataFrame:
    """Return the messages left to consume when resuming from ``resume_offsets``."""
    return (
        mark_pending(messages, resume_offsets).filter("is_pending").drop("is_pending")
    )
