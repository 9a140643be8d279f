"""Deduplicating ``user_records`` and merging them into the profiles table."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from freshtable import profiles
from freshtable.operators import merge_series, versions
from freshtable.operators.merge import MergeRule, preview_actions, preview_day_changes
from freshtable.profiles import RECORD_RULE
from freshtable.queries.common import (
    load_record_batches,
    create_legacy_profiles_table,
    create_profiles_table,
)
from freshtable.sources.datasets import load
from freshtable.sources.parquet import write_and_reread
from freshtable.sources.scratch import scratch_location
from freshtable.tables.definition import add_columns
from freshtable.tables.deletes import delete_where
from freshtable.tables.table import Table
from freshtable.tables.writes import merge


def rank_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each user's records from newest to oldest, to inspect superseded versions."""
    records = load(spark, data_dir, "user_records").select(
        "record_id", "id", "signup_ts"
    )
    return versions.rank_versions(records, RECORD_RULE)


def dedup_latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record per id in each batch, as staged for a merge."""
    records = load(spark, data_dir, "user_records")
    latest_records = versions.latest_per_key(records, RECORD_RULE, within=["batch_no"])
    return latest_records.select("batch_no", "record_id", *profiles.FIELDS)


def merge_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a merge and return the action for each source id: insert, update or ignore."""
    return preview_actions(*_load_profiles_and_records(spark, data_dir), RECORD_RULE)


def merge_partition_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a merge and count the rows that would move between each pair of day partitions."""
    partition_moves = preview_day_changes(
        *_load_profiles_and_records(spark, data_dir), RECORD_RULE
    )
    return partition_moves.withColumnRenamed("key_count", "user_count")


def merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all records as one batch (update if newer, insert if absent) and return the table."""
    return _merge_and_read(
        create_profiles_table(spark, data_dir), data_dir, RECORD_RULE
    )


def merge_update_if_newer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table after an update-only merge, which inserts no new users."""
    rule = replace(RECORD_RULE, insert=False)
    return _merge_and_read(create_profiles_table(spark, data_dir), data_dir, rule)


def merge_insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table after an insert-only merge, which leaves existing rows unchanged."""
    rule = replace(RECORD_RULE, update=False)
    return _merge_and_read(create_profiles_table(spark, data_dir), data_dir, rule)


def legacy_backfill_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evolve the three-column schema and backfill null-timestamp rows with an update-only merge."""
    table = create_legacy_profiles_table(spark, data_dir)
    add_columns(table, profiles.ADDED_SCHEMA, time_column=profiles.VERSION)
    return _merge_and_read(
        table, data_dir, replace(RECORD_RULE, insert=False, undated_is_oldest=True)
    )


def refine_between_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete invalid rows after merging each batch. Later batches can reinsert deleted users."""
    table = create_profiles_table(spark, data_dir)
    for batch in load_record_batches(spark, data_dir):
        merge(table, batch, RECORD_RULE)
        delete_where(table, profiles.INVALID_CONDITION)
    return table.read()


def merge_batch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records received, inserted, updated and ignored as each batch is merged in order."""
    target, source = _load_profiles_and_records(spark, data_dir)
    return merge_series.batch_metrics(target, source, RECORD_RULE, "batch_no")


def merge_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a change feed of inserts and updates with their old values, partitioned by batch."""
    target, source = _load_profiles_and_records(spark, data_dir)
    change_feed = merge_series.change_feed(target, source, RECORD_RULE, "batch_no")
    return write_and_reread(
        change_feed, scratch_location(spark, "change-feed"), ["batch_no"]
    )


def _load_profiles_and_records(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "user_profiles"), load(spark, data_dir, "user_records")


def _merge_and_read(table: Table, data_dir: str, rule: MergeRule) -> DataFrame:
    merge(table, load(table.spark, data_dir, "user_records"), rule)
    return table.read()
