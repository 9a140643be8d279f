"""Table compaction and snapshot expiration, run individually and as part of the full lifecycle."""

from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    unix_seconds,
)

from freshtable import profiles
from freshtable.operators.messages import encode_records
from freshtable.plans.compaction import TARGET_FILE_BYTES
from freshtable.queries.common import (
    TRIGGER_INTERVAL,
    create_temp_table,
    load_record_batches,
)
from freshtable.sources.scratch import scratch_location
from freshtable.sources.topics import FolderTopic
from freshtable.streaming.ingest import start_ingest
from freshtable.streaming.sinks import running
from freshtable.tables import inventory, retention
from freshtable.tables.compaction import compact
from freshtable.tables.definition import checkpoint_location, create_table
from freshtable.tables.deletes import refine
from freshtable.tables.reads import read_with_partitions
from freshtable.tables.writes import append, merge

SECONDS_BETWEEN_MERGES = 20
SECONDS_UNTIL_EXPIRY = 10


def compact_small_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each batch separately, compact, and report row and file statistics per day."""
    table = create_temp_table(spark)
    for batch in load_record_batches(spark, data_dir):
        append(table, batch)
    files_before = table.files(table.current())
    compact(table)

    # Wrap the join key in a struct to make the joins null-safe.
    day_key = struct("ts_day").alias("day")
    row_stats = (
        read_with_partitions(table)
        .groupBy(day_key)
        .agg(
            count("*").alias("row_count"),
            count_distinct("id").alias("user_count"),
            F.sum("age").alias("age_sum"),
        )
    )
    file_stats_before = files_before.groupBy(day_key).agg(
        count("*").alias("files_before")
    )
    file_stats_after = (
        table.files(table.current())
        .groupBy(day_key, "key_bucket")
        .agg(
            count("*").alias("files"),
            count_if(col("file_size") < TARGET_FILE_BYTES // 2).alias("small_files"),
        )
        .groupBy("day")
        .agg(
            F.sum("files").alias("files_after"),
            count_if(col("small_files") >= 2).alias("fragmented_buckets"),
        )
    )
    return (
        row_stats.join(file_stats_before, "day")
        .join(file_stats_after, "day")
        .select("day.ts_day", "*")
        .drop("day")
    )


def expire_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a batch every 20 seconds, expire old snapshots, and read every retained snapshot.

    The table uses a simulated clock that starts at second 0 and is advanced manually.
    """
    clock_seconds = 0
    table = create_temp_table(
        spark, clock=lambda: datetime.fromtimestamp(clock_seconds, UTC)
    )
    for batch in load_record_batches(spark, data_dir):
        clock_seconds += SECONDS_BETWEEN_MERGES
        merge(table, batch, profiles.RECORD_RULE)
    clock_seconds += SECONDS_UNTIL_EXPIRY
    retention.expire_snapshots(table)

    retained_snapshots = inventory.list_snapshots(table).select(
        "snapshot_id", unix_seconds("committed_at")
    )
    snapshot_dfs = [
        table.read(snapshot_id).select(
            lit(commit_second).cast("bigint").alias("commit_second"), "*"
        )
        for snapshot_id, commit_second in retained_snapshots.collect()
    ]
    return reduce(DataFrame.union, snapshot_dfs)


def table_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all jobs in one warehouse: create, publish, ingest, clean, compact, expire and read."""
    warehouse = scratch_location(spark, "warehouse")
    table = create_table(
        spark, warehouse, profiles.TABLE_NAME, profiles.SCHEMA, profiles.LAYOUT
    )
    topic = FolderTopic(spark, f"{warehouse}/topics/users", batch_bytes=None).create()
    checkpoint = checkpoint_location(warehouse, profiles.TABLE_NAME)
    query = start_ingest(
        topic, table, checkpoint, profiles.MESSAGE_RULE, interval=TRIGGER_INTERVAL
    )
    with running(query):
        for batch in load_record_batches(spark, data_dir):
            topic.publish(
                encode_records(batch, profiles.FIELDS, profiles.KEY, "record_id")
            )
            query.processAllAvailable()
    refine(table, profiles.INVALID_CONDITION)
    compact(table)
    retention.expire_history(table)
    return table.read()
