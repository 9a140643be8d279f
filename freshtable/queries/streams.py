"""Streaming ingestion and auxiliary streams, covering restarts, schema changes and maintenance."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import UTC, datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from freshtable import profiles
from freshtable.operators.validation import recover_quarantined_records
from freshtable.queries.common import (
    TRIGGER_INTERVAL,
    split_messages_by_day,
    split_messages_by_time,
    create_temp_table,
    create_temp_topic,
    create_profiles_table,
    open_user_topic,
)
from freshtable.sources.datasets import load
from freshtable.sources.parquet import empty_dataframe
from freshtable.sources.scratch import scratch_location
from freshtable.sources.topics import MESSAGE_SCHEMA, POSITION
from freshtable.streaming import feeds, ingest, progress, recovery
from freshtable.streaming.ingest import start_ingest
from freshtable.streaming.sinks import MicroBatch, running, start_foreach_batch
from freshtable.tables.compaction import compact
from freshtable.tables.definition import add_columns
from freshtable.tables.deletes import delete_where, refine
from freshtable.tables.layout import Layout
from freshtable.tables.retention import expire_history
from freshtable.tables.table import Table
from freshtable.tables.writes import MergeResult, append, merge

MARCH_10, MARCH_11, MARCH_12, MARCH_13 = (
    datetime(2025, 3, day, tzinfo=UTC) for day in (10, 11, 12, 13)
)


def stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job: upsert the stream into an empty table, one micro-batch per UTC day.

    A user's latest record in a batch replaces the existing row only if it is strictly newer.
    Records with a null id are deduplicated to one inserted row per batch.
    """
    table = create_temp_table(spark)
    topic = create_temp_topic(spark)
    checkpoint = _new_checkpoint_location(spark)
    query = start_ingest(
        topic, table, checkpoint, profiles.MESSAGE_RULE, interval=TRIGGER_INTERVAL
    )
    with running(query):
        for message_batch in split_messages_by_day(spark, data_dir):
            topic.deliver(message_batch)
            query.processAllAvailable()
    return table.read()


def stream_upsert_order_free(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each user's latest profile from the stream, regardless of micro-batch boundaries."""
    table = create_temp_table(spark)
    start_ingest(
        open_user_topic(spark, data_dir), table, _new_checkpoint_location(spark)
    ).awaitTermination()
    return table.read()


def stream_late_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream into a populated table, accepting arbitrarily late data but updating only if newer."""
    table = create_profiles_table(spark, data_dir)
    start_ingest(
        open_user_topic(spark, data_dir),
        table,
        _new_checkpoint_location(spark),
        replace(profiles.ORDER_INDEPENDENT_RULE, undated_is_oldest=False),
        admit="id IS NOT NULL AND signup_ts IS NOT NULL",
    ).awaitTermination()
    return table.read()


def stream_validated_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid messages during ingestion and keep each user's latest valid profile."""
    table, _ = _ingest_with_quarantine(spark, data_dir)
    return table.read()


def quarantine_salvage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest with validation, then merge quarantined messages whose timestamp can be recovered."""
    table, quarantine_table = _ingest_with_quarantine(spark, data_dir)
    merge(
        table,
        recover_quarantined_records(quarantine_table.read()),
        profiles.ORDER_INDEPENDENT_RULE,
    )
    return table.read()


def stream_checkpoint_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, delete invalid rows, and resume twice from the checkpoint without reprocessing."""
    table = create_temp_table(spark)
    topic = create_temp_topic(spark)
    checkpoint = _new_checkpoint_location(spark)
    earlier_messages, later_messages = split_messages_by_time(
        spark, data_dir, [MARCH_12]
    )
    topic.deliver(earlier_messages)
    start_ingest(topic, table, checkpoint).awaitTermination()
    delete_where(table, profiles.INVALID_CONDITION)
    topic.deliver(later_messages)
    start_ingest(topic, table, checkpoint).awaitTermination()
    start_ingest(topic, table, checkpoint).awaitTermination()
    return table.read()


def stream_checkpoint_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover from a lost checkpoint by replaying the whole topic into the same table."""
    table = create_temp_table(spark)
    topic = create_temp_topic(spark)
    earlier_messages, later_messages = split_messages_by_time(
        spark, data_dir, [MARCH_12]
    )
    topic.deliver(earlier_messages)
    start_ingest(topic, table, _new_checkpoint_location(spark)).awaitTermination()
    delete_where(table, profiles.INVALID_CONDITION)
    topic.deliver(later_messages)
    start_ingest(topic, table, _new_checkpoint_location(spark)).awaitTermination()
    return table.read()


def stream_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evolve the schema from three fields to five mid-stream, reusing the table and checkpoint."""
    table = create_temp_table(spark, profiles.LEGACY_SCHEMA, profiles.LEGACY_LAYOUT)
    topic = create_temp_topic(spark)
    checkpoint = _new_checkpoint_location(spark)
    earlier_messages, later_messages = split_messages_by_time(
        spark, data_dir, [MARCH_10]
    )
    topic.deliver(earlier_messages)
    unversioned_rule = replace(profiles.ORDER_INDEPENDENT_RULE, version=None)
    start_ingest(topic, table, checkpoint, unversioned_rule).awaitTermination()
    add_columns(table, profiles.ADDED_SCHEMA, time_column=profiles.VERSION)
    topic.deliver(later_messages)
    start_ingest(topic, table, checkpoint).awaitTermination()
    return table.read()


def stream_with_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest with compaction, snapshot expiration and file cleanup between micro-batches."""
    table = create_temp_table(spark)
    topic = create_temp_topic(spark)
    checkpoint = _new_checkpoint_location(spark)
    maintenance_hook = ingest.maintain_every(batches=1, retention=None)
    query = start_ingest(
        topic,
        table,
        checkpoint,
        after_batch=maintenance_hook,
        interval=TRIGGER_INTERVAL,
    )
    with running(query):
        for message_batch in split_messages_by_time(spark, data_dir, [MARCH_11]):
            topic.deliver(message_batch)
            query.processAllAvailable()
    return table.read()


def stream_concurrent_refine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete invalid rows, compact and expire snapshots concurrently with ingestion.

    No commit is lost: a user whose latest record is valid ends up with exactly that record. If
    the latest is invalid, an older record merged after the delete may reinsert the user.
    """
    table = create_temp_table(spark)
    topic = create_temp_topic(spark)
    checkpoint = _new_checkpoint_location(spark)
    earlier_messages, later_messages = split_messages_by_time(
        spark, data_dir, [MARCH_12]
    )
    jobs = (
        partial(refine, invalid=profiles.INVALID_CONDITION),
        compact,
        expire_history,
    )
    query = start_ingest(topic, table, checkpoint, interval=TRIGGER_INTERVAL)
    with running(query), ThreadPoolExecutor(len(jobs)) as pool:
        topic.deliver(earlier_messages)
        query.processAllAvailable()
        topic.deliver(later_messages)
        futures = [
            pool.submit(job, table.in_session(spark.newSession())) for job in jobs
        ]
        query.processAllAvailable()
        for future in futures:
            future.result()
    refine(table, profiles.INVALID_CONDITION)
    return table.read()


def stream_live_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each micro-batch's size, duration and lag as a running stream receives messages."""
    table = create_temp_table(spark)
    topic = create_temp_topic(spark)
    checkpoint = _new_checkpoint_location(spark)
    with progress.recording(spark) as progress_log:
        with running(
            start_ingest(topic, table, checkpoint, interval=TRIGGER_INTERVAL)
        ) as query:
            for message_batch in split_messages_by_time(
                spark, data_dir, [MARCH_10, MARCH_13]
            ):
                topic.deliver(message_batch)
                query.processAllAvailable()
        return spark.createDataFrame(
            list(progress_log.follow(query)), progress.PROGRESS_SCHEMA
        )


def foreach_batch_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write three micro-batches with ``foreachBatch``, restarting in between, and count rows."""
    topic = create_temp_topic(spark)
    checkpoint = _new_checkpoint_location(spark)
    schema = f"{MESSAGE_SCHEMA}, batch_id BIGINT"
    table = create_temp_table(
        spark, schema, Layout(time_column="msg_ts"), "db.messages"
    )

    def write_batch(batch: MicroBatch) -> None:
        batch_df = batch.rows.withColumn("batch_id", lit(batch.batch_id))
        append(table.in_session(batch_df.sparkSession), batch_df, batch.progress)

    for message_batch in split_messages_by_time(spark, data_dir, [MARCH_10, MARCH_12]):
        topic.deliver(message_batch)
        start_foreach_batch(topic.stream(), write_batch, checkpoint).awaitTermination()
    return (
        table.read()
        .groupBy("batch_id", "msg_partition")
        .agg(count("*").alias("row_count"))
    )


def message_stream_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the raw topic by day so that it can be replayed after broker retention expires."""
    topic = open_user_topic(spark, data_dir)
    archive_path = scratch_location(spark, "archive")
    feeds.start_archive(
        topic, archive_path, _new_checkpoint_location(spark)
    ).awaitTermination()
    return feeds.read_archive(spark, archive_path).select(
        *POSITION, "msg_ts", "msg_day", *_key_value_hex_columns()
    )


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream, dropping producer retries and redeliveries."""
    topic = open_user_topic(spark, data_dir)
    output_path = scratch_location(spark, "distinct-messages")
    feeds.start_deduplication(
        topic, output_path, _new_checkpoint_location(spark)
    ).awaitTermination()
    return (
        replace(topic, location=output_path)
        .read()
        .select(*_key_value_hex_columns(), *POSITION)
    )


def stream_hourly_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly stream volume and counts of null ids, null timestamps and invalid records."""
    topic = open_user_topic(spark, data_dir)
    table = create_temp_table(
        spark, feeds.HEALTH_SCHEMA, feeds.HEALTH_LAYOUT, "db.health"
    )
    feeds.start_health_monitor(
        topic, table, _new_checkpoint_location(spark)
    ).awaitTermination()
    return table.read()


def topic_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """After an outage, merge the consumer's backlog of uncommitted messages as one batch."""
    table = create_profiles_table(spark, data_dir)
    recovery.merge_pending_messages(
        table, *_load_messages_and_offsets(spark, data_dir), profiles.MESSAGE_RULE
    )
    return table.read()


def skip_empty_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the whole topic and then an empty micro-batch, which commits nothing."""
    table = create_temp_table(spark)
    topic = create_temp_topic(spark)
    checkpoint = _new_checkpoint_location(spark)
    messages = load(spark, data_dir, "user_messages")
    batch_metrics = []

    def record_metrics(_: Table, batch_id: int, result: MergeResult) -> None:
        batch_metrics.append(
            table.read().agg(
                lit(batch_id).cast("bigint").alias("batch_id"),
                lit(result.received).cast("bigint").alias("received"),
                lit(result.snapshot is not None).alias("committed"),
                count("*").alias("table_rows"),
            )
        )

    for message_batch in (messages, empty_dataframe(spark, messages.schema)):
        topic.deliver(message_batch)
        start_ingest(
            topic, table, checkpoint, after_batch=record_metrics
        ).awaitTermination()
    return reduce(DataFrame.union, batch_metrics)


def replay_recorded_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild a lost table's exact state by replaying the recorded micro-batches in one pass."""
    table = create_temp_table(spark)
    recovery.rebuild_table(
        table, *_load_messages_and_offsets(spark, data_dir), profiles.MESSAGE_RULE
    )
    return table.read()


def _ingest_with_quarantine(spark: SparkSession, data_dir: str) -> tuple[Table, Table]:
    table = create_temp_table(spark)
    topic = open_user_topic(spark, data_dir)
    quarantine_table = create_temp_table(
        spark, ingest.QUARANTINE_SCHEMA, ingest.QUARANTINE_LAYOUT, "db.quarantine"
    )
    start_ingest(
        topic, table, _new_checkpoint_location(spark), quarantine=quarantine_table
    ).awaitTermination()
    return table, quarantine_table


def _new_checkpoint_location(spark: SparkSession) -> str:
    return scratch_location(spark, "checkpoint")


def _load_messages_and_offsets(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "user_messages"), load(
        spark, data_dir, "batch_offsets"
    )


def _key_value_hex_columns() -> list[Column]:
    return [F.hex("msg_key").alias("key_hex"), F.hex("msg_value").alias("value_hex")]
