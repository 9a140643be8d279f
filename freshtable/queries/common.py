"""Shared setup and data loading helpers for queries."""

from collections.abc import Sequence
from datetime import UTC, datetime, time
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from freshtable import profiles
from freshtable.functions.timestamps import utc_day
from freshtable.operators.messages import decode_messages
from freshtable.sources.datasets import dataset_location, load
from freshtable.sources.scratch import scratch_location
from freshtable.sources.topics import FolderTopic, repartition_if_needed
from freshtable.tables.definition import create_table
from freshtable.tables.layout import Layout
from freshtable.tables.table import Clock, Table, utc_now
from freshtable.tables.writes import append

# Trigger interval for streams that run while a query publishes their input.
TRIGGER_INTERVAL = "50 milliseconds"


def create_temp_table(
    spark: SparkSession,
    schema: StructType | str = profiles.SCHEMA,
    layout: Layout = profiles.LAYOUT,
    name: str = profiles.TABLE_NAME,
    clock: Clock = utc_now,
) -> Table:
    """Create an empty table (a profile table by default) in its own temporary warehouse."""
    warehouse = scratch_location(spark, "warehouse")
    return create_table(spark, warehouse, name, schema, layout, clock=clock)


def create_profiles_table(spark: SparkSession, data_dir: str) -> Table:
    """Create a profile table populated from ``user_profiles``."""
    table = create_temp_table(spark)
    append(table, load(spark, data_dir, "user_profiles"))
    return table


def create_legacy_profiles_table(spark: SparkSession, data_dir: str) -> Table:
    """Create a three-column table populated from ``legacy_profiles``."""
    table = create_temp_table(spark, profiles.LEGACY_SCHEMA, profiles.LEGACY_LAYOUT)
    append(table, load(spark, data_dir, "legacy_profiles"))
    return table


def open_user_topic(spark: SparkSession, data_dir: str) -> FolderTopic:
    """Open ``user_messages`` as a source topic."""
    return FolderTopic(spark, dataset_location(data_dir, "user_messages"))


def create_temp_topic(spark: SparkSession) -> FolderTopic:
    """Create an empty topic where each write is read as one micro-batch, regardless of size."""
    return FolderTopic(
        spark, scratch_location(spark, "topic"), batch_bytes=None
    ).create()


def load_messages_for_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``user_messages``, repartitioning if needed for payload parsing."""
    return repartition_if_needed(load(spark, data_dir, "user_messages"))


def load_decoded_messages(
    spark: SparkSession, data_dir: str, fields: Sequence[str] = profiles.FIELDS
) -> DataFrame:
    """Load ``user_messages`` and decode the given profile fields from the payloads."""
    return decode_messages(
        load_messages_for_parsing(spark, data_dir), profiles.select_schema(*fields)
    )


def load_record_batches(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Load ``user_records`` as one DataFrame per batch, ordered by ``batch_no``."""
    records = load(spark, data_dir, "user_records")
    batch_numbers = sorted(
        row.batch_no for row in records.select("batch_no").distinct().collect()
    )
    return [records.filter(col("batch_no") == batch_no) for batch_no in batch_numbers]


def split_messages_by_day(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Split ``user_messages`` into one DataFrame per UTC date present in ``msg_ts``."""
    dates = (
        load(spark, data_dir, "user_messages")
        .select(utc_day("msg_ts"))
        .distinct()
        .collect()
    )
    day_starts = sorted(datetime.combine(date, time(), UTC) for (date,) in dates)
    return split_messages_by_time(spark, data_dir, day_starts[1:])


def split_messages_by_time(
    spark: SparkSession, data_dir: str, boundaries: Sequence[datetime]
) -> list[DataFrame]:
    """Split all of ``user_messages`` into ``msg_ts`` ranges at the given boundaries."""
    messages = load(spark, data_dir, "user_messages")
    sent_at = col("msg_ts")
    sent_before = [
        lit(False),
        *(sent_at < lit(boundary) for boundary in boundaries),
        lit(True),
    ]
    return [
        messages.filter(~before_start & before_end)
        for before_start, before_end in pairwise(sent_before)
    ]
