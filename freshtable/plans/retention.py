"""Plan snapshot expiration and find the files that can be deleted."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, get, lit, size, split, when

from freshtable.operators.joins import lookup_join
from freshtable.plans.snapshots import mark_current, compute_snapshot_sizes


def with_expiry_decision(snapshots: DataFrame, cutoff: datetime) -> DataFrame:
    """Add ``decision``: ``current``, else ``expire`` if older than the cutoff, else ``keep``."""
    decision = (
        when(col("is_current"), "current")
        .when(col("committed_at") < lit(cutoff), "expire")
        .otherwise("keep")
    )
    return mark_current(snapshots).withColumn("decision", decision).drop("is_current")


def plan_snapshot_expiry(
    snapshots: DataFrame, files: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return each snapshot's expiry decision, file count and total size."""
    return (
        with_expiry_decision(snapshots, cutoff)
        .select("snapshot_id", "table_name", "committed_at", "decision")
        .join(compute_snapshot_sizes(files), "snapshot_id", "left")
        .fillna(0, ["file_count", "total_bytes"])
    )


def freed_files(snapshots: DataFrame, files: DataFrame) -> DataFrame:
    """Return data files and file lists referenced only by snapshots where ``expires`` is true."""
    expiry_flags = snapshots.select("snapshot_id", "committed_at", "expires")
    data_refs = lookup_join(files, expiry_flags, "snapshot_id").select(
        "file_path", "committed_at", "expires", lit(False).alias("is_list")
    )
    list_refs = snapshots.dropna(subset="list_path").select(
        col("list_path").alias("file_path"),
        "committed_at",
        "expires",
        lit(True).alias("is_list"),
    )
    return (
        data_refs.unionByName(list_refs)
        .groupBy("file_path")
        .agg(
            when(bool_or("is_list"), "list").otherwise("data").alias("kind"),
            F.max("committed_at").alias("last_used_at"),
            bool_and("expires").alias("is_free"),
        )
        .filter("is_free")
        .drop("is_free")
    )


def find_expired_files(
    snapshots: DataFrame, files: DataFrame, objects: DataFrame, cutoff: datetime
) -> DataFrame:
    """Find files deletable after expiry, with ``stored_bytes`` (null if missing from storage)."""
    decisions = with_expiry_decision(snapshots, cutoff)
    deletable = freed_files(
        decisions.withColumn("expires", col("decision") == "expire"), files
    )
    stored_sizes = objects.select("file_path", col("file_size").alias("stored_bytes"))
    return deletable.join(stored_sizes, "file_path", "left")


def find_unreferenced_objects(
    objects: DataFrame,
    snapshots: DataFrame,
    files: DataFrame,
    modified_before: datetime,
) -> DataFrame:
    """Find objects older than the cutoff that no snapshot uses as a data file or file list."""
    referenced = (
        files.select("file_path").union(snapshots.select("list_path")).distinct()
    )
    candidates = objects.filter(col("modified_at") < lit(modified_before))
    return candidates.join(referenced, "file_path", "left_anti")


def find_orphan_files(
    snapshots: DataFrame,
    files: DataFrame,
    objects: DataFrame,
    modified_before: datetime,
    database: str = "db",
) -> DataFrame:
    """Find unreferenced objects under ``<database>/<table>/data/`` for known tables."""
    segments = split("file_path", "/", 4)
    data_objects = objects.filter(
        (size(segments) == 4)
        & (get(segments, 0) == database)
        & (get(segments, 2) == "data")
    )
    unreferenced = find_unreferenced_objects(
        data_objects, snapshots, files, modified_before
    )
    candidates = unreferenced.withColumn("table_name", get(segments, 1))
    orphans = lookup_join(
        candidates, snapshots.select("table_name").distinct(), "table_name", "left_semi"
    )
    return orphans.select("file_path", "table_name", "file_size", "modified_at")
