"""Read tables with file pruning, and query them with SQL."""

from collections.abc import Collection, Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from freshtable.operators.rows import diff_row_counts
from freshtable.tables import inventory
from freshtable.tables.layout import BUCKET_COLUMN
from freshtable.tables.log import Snapshot
from freshtable.tables.selections import SELECT_ALL, Selection, before, since, with_keys
from freshtable.tables.table import FILE_COLUMN, Table


def read_selection(table: Table, selection: Selection) -> DataFrame:
    """Read the selected rows, skipping files that cannot contain a match."""
    snapshot = table.current()
    row_filter, file_filter = selection.conditions(snapshot)
    pruned_df = table.rows(snapshot, table.paths(snapshot, file_filter))
    return pruned_df.select(*snapshot.schema.names).filter(row_filter)


def read_between(table: Table, start: datetime, end: datetime) -> DataFrame:
    """Read rows whose time column is between ``start`` (inclusive) and ``end`` (exclusive)."""
    return read_selection(table, since(start) & before(end))


def read_by_keys(table: Table, keys: Collection) -> DataFrame:
    """Look up a small set of keys across all time partitions."""
    return read_selection(table, with_keys(keys))


def read_as_of(table: Table, timestamp: datetime) -> DataFrame:
    """Read the table as of ``timestamp``; raise ``LookupError`` if that snapshot isn't retained."""
    snapshots = inventory.list_snapshots(table).filter(
        col("committed_at") <= lit(timestamp)
    )
    (snapshot_id,) = snapshots.agg(F.max("snapshot_id")).first()
    if snapshot_id is None:
        raise LookupError(f"{table.location} retains no snapshot as old as {timestamp}")
    return table.read(snapshot_id)


def read_with_partitions(table: Table) -> DataFrame:
    """Read the current snapshot with partition columns parsed from each row's file path."""
    snapshot = table.current()
    partition_cols = snapshot.layout.partition_of_file(col(FILE_COLUMN))
    return (
        table.scan(snapshot)
        .withColumns(partition_cols)
        .select(*snapshot.schema.names, *partition_cols)
    )


def compare_snapshots(table: Table, old_id: int, new_id: int) -> DataFrame:
    """Return the distinct rows whose ``old_copies`` and ``new_copies`` differ between snapshots.

    Identical rows share a partition, so partitions with the same files in both are skipped.
    """
    old = table.snapshot(old_id)
    new = table.snapshot(new_id)
    partition = struct("ts_day", BUCKET_COLUMN).alias("partition")
    changed_partitions = (
        diff_row_counts(table.files(old), table.files(new)).select(partition).distinct()
    )

    def read_changed_partitions(snapshot: Snapshot) -> DataFrame:
        files = table.files(snapshot).select("file_path", partition)
        paths = [
            file.file_path
            for file in files.join(
                changed_partitions, "partition", "left_semi"
            ).collect()
        ]
        return table.rows(snapshot, paths).select(*snapshot.schema.names)

    return diff_row_counts(read_changed_partitions(old), read_changed_partitions(new))


def run_sql(
    spark: SparkSession,
    sql: str,
    tables: Mapping[str, Table],
    within: Selection = SELECT_ALL,
) -> DataFrame:
    """Register each table's current snapshot as a temp view under its given name and run a query.

    ``within`` filters the rows in every view and prunes the files to scan.
    """
    for name, table in tables.items():
        read_selection(table.in_session(spark), within).createOrReplaceTempView(name)
    return spark.sql(sql)
