"""Maintenance plans and audits across all tables in a warehouse. Nothing is deleted."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from freshtable.plans import compaction, retention, snapshots, storage
from freshtable.sources.datasets import load
from freshtable.sources.parquet import write_and_reread
from freshtable.sources.scratch import scratch_location
from freshtable.tables.retention import DEFAULT_GRACE, DEFAULT_RETENTION

# The point in time at which the commit log and storage listing were captured.
AS_OF = datetime(2025, 3, 15, tzinfo=UTC)


def compaction_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the partitions that need compaction."""
    return compaction.find_fragmented_partitions(_load_live_files(spark, data_dir))


def compaction_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin-pack small files in fragmented partitions into rewrite groups up to the target size."""
    return compaction.plan_rewrite_groups(_load_live_files(spark, data_dir))


def snapshot_expiry_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each snapshot expires under the default retention period."""
    return retention.plan_snapshot_expiry(
        *_load_snapshots_and_files(spark, data_dir), AS_OF - DEFAULT_RETENTION
    )


def expired_files_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the list of data files and manifests that snapshot expiry would delete."""
    plan = retention.find_expired_files(
        *_load_inventory(spark, data_dir), AS_OF - DEFAULT_RETENTION
    )
    return write_and_reread(plan, scratch_location(spark, "expired-files"))


def orphan_files_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the list of data files past the grace period that no snapshot references."""
    plan = retention.find_orphan_files(
        *_load_inventory(spark, data_dir), AS_OF - DEFAULT_GRACE
    )
    return write_and_reread(plan, scratch_location(spark, "orphan-files"))


def missing_files_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find referenced data files that are missing from storage or have a size mismatch."""
    return storage.find_missing_or_mismatched_files(*_load_inventory(spark, data_dir))


def storage_usage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report storage usage by table: live data, history, metadata and unreferenced files."""
    return storage.compute_storage_usage(*_load_inventory(spark, data_dir))


def snapshot_file_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the files and bytes added and removed by each commit."""
    return snapshots.compute_file_churn(*_load_snapshots_and_files(spark, data_dir))


def snapshot_ancestry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinguish ancestors of the current snapshots (rollback targets) from abandoned branches."""
    return snapshots.compute_ancestry(load(spark, data_dir, "table_snapshots"))


def bucket_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure data skew across each table's 16 buckets."""
    return storage.compute_bucket_skew(_load_live_files(spark, data_dir), buckets=16)


def file_size_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each table's bytes per row and the rows per file at the compaction target size."""
    return storage.fit_file_size_model(*_load_snapshots_and_files(spark, data_dir))


def _load_snapshots_and_files(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "table_snapshots"), load(
        spark, data_dir, "snapshot_files"
    )


def _load_inventory(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    return *_load_snapshots_and_files(spark, data_dir), load(
        spark, data_dir, "storage_objects"
    )


def _load_live_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshots.get_current_files(*_load_snapshots_and_files(spark, data_dir))
