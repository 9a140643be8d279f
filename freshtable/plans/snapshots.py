"""Snapshot lineage: current snapshots, ancestry and per-commit file changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when, zeroifnull

from freshtable.operators.joins import lookup_join
from freshtable.sources.scratch import materialize


def get_current_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return each table's latest snapshot, breaking commit time ties by the highest id."""
    latest = F.max(struct("committed_at", "snapshot_id"))
    return snapshots.groupBy("table_name").agg(
        latest["snapshot_id"].alias("snapshot_id")
    )


def mark_current(snapshots: DataFrame) -> DataFrame:
    """Add ``is_current``, which is true for each table's latest snapshot."""
    current = get_current_snapshots(snapshots).select(
        "snapshot_id", lit(True).alias("is_current")
    )
    return snapshots.join(current, "snapshot_id", "left").fillna({"is_current": False})


def get_current_files(snapshots: DataFrame, files: DataFrame) -> DataFrame:
    """Return the files in each table's current snapshot, with their ``table_name``."""
    return lookup_join(files, get_current_snapshots(snapshots), "snapshot_id")


def compute_snapshot_sizes(files: DataFrame) -> DataFrame:
    """Compute ``file_count`` and ``total_bytes`` for each snapshot that has files."""
    return files.groupBy("snapshot_id").agg(
        count("*").alias("file_count"), F.sum("file_size").alias("total_bytes")
    )


def compute_file_churn(snapshots: DataFrame, files: DataFrame) -> DataFrame:
    """Compute the files and bytes each commit added and removed, and the files it retained.

    Metrics are null if the parent is unknown. Only retained files are joined; the other metrics
    are derived from snapshot totals, which avoids duplicating a parent's files for every child.
    """
    parent_files = files.select(
        col("snapshot_id").alias("parent_id"),
        "file_path",
        col("file_size").alias("size_before"),
    )
    retained = (
        lookup_join(files, snapshots.select("snapshot_id", "parent_id"), "snapshot_id")
        .join(parent_files, ["parent_id", "file_path"])
        .groupBy("snapshot_id")
        .agg(
            count("*").alias("kept_files"),
            F.sum("file_size").alias("kept_bytes"),
            F.sum("size_before").alias("kept_bytes_before"),
        )
    )
    sizes = snapshots.join(compute_snapshot_sizes(files), "snapshot_id", "left")
    parents = sizes.select(
        col("snapshot_id").alias("parent_id"),
        col("file_count").alias("parent_files"),
        col("total_bytes").alias("parent_bytes"),
        lit(True).alias("parent_is_known"),
    )
    totals = lookup_join(
        sizes.join(retained, "snapshot_id", "left"), parents, "parent_id", "left"
    )

    churn = {
        "files_added": zeroifnull("file_count") - zeroifnull("kept_files"),
        "bytes_added": zeroifnull("total_bytes") - zeroifnull("kept_bytes"),
        "files_removed": zeroifnull("parent_files") - zeroifnull("kept_files"),
        "bytes_removed": zeroifnull("parent_bytes") - zeroifnull("kept_bytes_before"),
        "files_kept": zeroifnull("kept_files"),
    }
    is_comparable = col("parent_id").isNull() | col("parent_is_known")
    return totals.select(
        "snapshot_id",
        "table_name",
        "operation",
        *(when(is_comparable, metric).alias(name) for name, metric in churn.items()),
    )


def compute_ancestry(snapshots: DataFrame) -> DataFrame:
    """Compute ``steps_back``, the distance from the current snapshot (null for non-ancestors).

    Traversal stops at a parent that is missing, belongs to another table or was already visited.
    Each iteration doubles the jump distance, so a history of n commits takes log2(n) iterations.
    """
    known_parents = snapshots.select(
        col("snapshot_id").alias("parent_id"), col("table_name").alias("parent_table")
    )
    lineage = lookup_join(
        mark_current(snapshots), known_parents, "parent_id", "left"
    ).select(
        "snapshot_id",
        when(col("parent_table") == col("table_name"), col("parent_id")).alias("link"),
        when(col("is_current"), lit(0).cast("bigint")).alias("steps_back"),
    )
    lineage = materialize(lineage, "ancestry")
    jump_distance = 1
    # All ancestors closer than jump_distance are known. Stop once no lineage reaches that limit.
    while not lineage.filter(col("steps_back") == jump_distance - 1).isEmpty():
        lineage = materialize(_pointer_jumping_step(lineage, jump_distance), "ancestry")
        jump_distance *= 2
    return snapshots.join(
        lineage.dropna(subset="steps_back"), "snapshot_id", "left"
    ).select(
        "snapshot_id",
        "table_name",
        "steps_back",
        col("steps_back").isNotNull().alias("is_ancestor"),
    )


def _pointer_jumping_step(lineage: DataFrame, jump_distance: int) -> DataFrame:
    """Propagate distances from known ancestors and replace each pointer with its target's pointer.

    Snapshots with neither a pointer nor a distance are dropped, so short histories add little
    cost to later iterations.
    """
    next_hops = lineage.select(
        col("snapshot_id").alias("link"), col("link").alias("next_link")
    )
    advanced = lookup_join(lineage, next_hops.dropna(), "link", "left").select(
        "snapshot_id", col("next_link").alias("link"), "steps_back"
    )
    new_ancestors = lineage.dropna().select(
        "link", lit(None), col("steps_back") + jump_distance
    )
    return (
        advanced.dropna("all", subset=["link", "steps_back"])
        .union(new_ancestors)
        .groupBy("snapshot_id")
        .agg(F.max("link").alias("link"), F.min("steps_back").alias("steps_back"))
    )
