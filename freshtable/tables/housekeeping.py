"""Discover a warehouse's tables from storage, expire snapshots and purge unreferenced files."""

from collections.abc import Iterator
from datetime import timedelta

from pyspark.sql import SparkSession

from freshtable.sources.storage import Storage
from freshtable.tables.log import entry_path
from freshtable.tables.retention import (
    DEFAULT_GRACE,
    DEFAULT_RETENTION,
    Cleanup,
    expire_snapshots,
    purge_unreferenced_files,
)
from freshtable.tables.table import Clock, Table, utc_now

# Skipped during discovery because they contain many files and no tables.
_EXCLUDED_DIRS = ("checkpoints", "topics")


def find_tables(
    spark: SparkSession, warehouse: str, clock: Clock = utc_now
) -> dict[str, Table]:
    """Return the warehouse's tables keyed by qualified name, such as ``db.users``."""
    storage = Storage(spark, warehouse)
    if not storage.exists():
        raise FileNotFoundError(f"There is no warehouse at {warehouse}")

    def find_table_paths(prefix: str) -> Iterator[str]:
        for directory in (
            prefix + name for name in storage.children(prefix, only_folders=True)
        ):
            if storage.exists(f"{directory}/{entry_path(0)}"):
                yield directory
            elif directory not in _EXCLUDED_DIRS:
                yield from find_table_paths(f"{directory}/")

    table_paths = sorted(find_table_paths(""))
    return {
        path.replace("/", "."): Table(spark, storage.url(path), clock)
        for path in table_paths
    }


def run_maintenance(
    spark: SparkSession,
    warehouse: str,
    retention: timedelta = DEFAULT_RETENTION,
    grace: timedelta = DEFAULT_GRACE,
    clock: Clock = utc_now,
) -> dict[str, Cleanup]:
    """Expire snapshots and then purge unreferenced files for every table.

    Returns what was freed and what is still pending, keyed by table name. As in any cleanup,
    unreferenced files written by other runs are reported rather than deleted.
    """
    return {
        name: expire_snapshots(table, retention).then(
            purge_unreferenced_files(table, grace)
        )
        for name, table in find_tables(spark, warehouse, clock).items()
    }
