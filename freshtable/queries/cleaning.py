"""Data quality and cleanup queries for stored profiles."""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from freshtable import profiles
from freshtable.operators.rows import count_matching, preview
from freshtable.queries.common import create_profiles_table
from freshtable.queries.tables import SELECTED_IDS
from freshtable.reports import quality
from freshtable.sources.datasets import load
from freshtable.tables import deletes, inventory, retention, selections

logger = logging.getLogger(__name__)

RETENTION_DELETE_CONDITION = "signup_ts < TIMESTAMP '2025-03-03 12:00:00Z' OR age > 120"
DELETE_CUTOFF = datetime(2025, 3, 4, 6, tzinfo=UTC)


def filter_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all invalid profiles. A null age is considered valid."""
    return load(spark, data_dir, "user_profiles").filter(profiles.INVALID_CONDITION)


def count_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all profiles and the invalid ones that ``refine_table`` would delete."""
    counts = count_matching(
        load(spark, data_dir, "user_profiles"), profiles.INVALID_CONDITION
    )
    return counts.withColumnRenamed("match_count", "invalid_count")


def invalid_profiles_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 invalid profiles and the total invalid count as a pre-delete audit."""
    invalid = filter_rows(spark, data_dir)
    top_rows = preview(invalid, ["id", "signup_ts", "age", "name", "email"])
    return top_rows.withColumn("invalid_count", invalid.agg(count("*")).scalar())


def refine_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete invalid profiles, log their count with examples, and return the remaining rows."""
    result = deletes.refine(
        create_profiles_table(spark, data_dir), profiles.INVALID_CONDITION
    )
    for example in result.examples:
        logger.info("One of %d invalid profiles: %s", result.invalid_count, example)
    return result.after


def delete_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete by a custom predicate (``RETENTION_DELETE_CONDITION``) and return the table."""
    table = create_profiles_table(spark, data_dir)
    deletes.delete_where(table, RETENTION_DELETE_CONDITION)
    return table.read()


def delete_prune_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete by ``DELETE_CUTOFF`` and by id using partition pruning, and return the table."""
    table = create_profiles_table(spark, data_dir)
    deletes.delete_selection(table, selections.before(DELETE_CUTOFF))
    deletes.delete_selection(table, selections.with_keys(SELECTED_IDS))
    return table.read()


def erase_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Permanently erase the users in ``legacy_profiles`` and return rows left in any data file."""
    table = create_profiles_table(spark, data_dir)
    retention.erase_keys(table, load(spark, data_dir, "legacy_profiles"), profiles.KEY)
    return inventory.read_all_data_files(table)


def duplicate_key_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the table by id and return each row with the number of duplicates removed."""
    table = create_profiles_table(spark, data_dir)
    removed_counts = deletes.repair_duplicate_keys(
        table, profiles.KEY, profiles.VERSION
    )
    return (
        table.read()
        .join(removed_counts, profiles.KEY, "left")
        .fillna({"removed_rows": 0})
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute completeness and cardinality statistics for each profile column."""
    return quality.profile_columns(load(spark, data_dir, "user_profiles"))


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link accounts by current or past emails to find duplicates that a merge on id misses."""
    existing, updates = (
        load(spark, data_dir, name).select("id", "email")
        for name in ("user_profiles", "user_records")
    )
    return quality.find_linked_accounts(existing.union(updates))
