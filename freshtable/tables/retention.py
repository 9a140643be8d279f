"""Expire old snapshots and clean up unreferenced files.

Spark identifies unreferenced files and writes them to a deletion list in the table directory.
Files written by the current process are then deleted, so they do not accumulate during a
long-running ingest. Files from other runs are never deleted here: their list is kept for review
and bulk deletion by the storage system. Every cleanup reports them as pending until then.
"""

import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    concat,
    count_if,
    explode,
    lit,
    substring_index,
    when,
)

from freshtable.operators.joins import lookup_join
from freshtable.plans.retention import find_unreferenced_objects
from freshtable.session import cached
from freshtable.sources.parquet import fill_folder, read_files
from freshtable.sources.storage import Storage
from freshtable.tables import inventory
from freshtable.tables.commits import commit_entry, run_transaction
from freshtable.tables.deletes import delete_keys
from freshtable.tables.log import Snapshot
from freshtable.tables.table import DATA_DIR, Table

logger = logging.getLogger(__name__)

DEFAULT_RETENTION = timedelta(seconds=30)
DEFAULT_GRACE = timedelta(days=3)
DELETIONS_DIR = "deletions"

_REMOVAL_THREADS = 8
_REMOVAL_BATCH_SIZE = 1000
_MAX_REPORTED_PATHS = 20
_DELETION_LIST_SCHEMA = "file_path STRING, data_files BIGINT, data_bytes BIGINT"


class IncompleteCleanup(OSError):
    """Raised when files that should have been deleted remain in storage."""


@dataclass(frozen=True)
class Cleanup:
    """Summary of a cleanup's completed and pending work.

    Attributes:
        expired: Number of snapshots expired.
        removed: Number of files and whole directories deleted.
        freed_files, freed_bytes: Count and total size of the data files in the deleted paths.
        waiting: Number of paths from other runs that this or an earlier cleanup found
            unreferenced and that are still pending deletion.
        first_waiting: URLs of the first twenty pending paths.
        deletion_list: Directory of Parquet datasets with the ``url`` of each pending path.
        unused_files: After an erasure, the number of unreferenced data files that may contain
            erased rows: files pending deletion and uncommitted files within the grace period.
    """

    expired: int = 0
    removed: int = 0
    freed_files: int = 0
    freed_bytes: int = 0
    waiting: int = 0
    first_waiting: tuple[str, ...] = ()
    deletion_list: str | None = None
    unused_files: int = 0

    def then(self, later: "Cleanup") -> "Cleanup":
        """Sum the completed work of two cleanups of a table, taking pending work from ``later``."""
        totals = ("expired", "removed", "freed_files", "freed_bytes")
        return replace(
            later,
            **{name: getattr(self, name) + getattr(later, name) for name in totals},
        )

    def outstanding(self) -> list[str]:
        """Return report lines describing pending work, or an empty list if there is none."""
        lines = []
        if self.waiting:
            location_hint = f"all are listed below {self.deletion_list}"
            lines += [
                f"{self.waiting} unused paths of other runs await deletion; {location_hint}"
            ]
            lines += self.first_waiting
        if self.unused_files:
            lines += [
                f"{self.unused_files} unused or uncommitted files may still hold erased rows"
            ]
        return lines


def expire_snapshots(table: Table, retention: timedelta = DEFAULT_RETENTION) -> Cleanup:
    """Expire snapshots older than ``retention``, except the latest, and clean up their files."""
    return _expire_snapshots_before(table, cutoff=table.clock() - retention)


def expire_history(table: Table) -> Cleanup:
    """Expire all snapshots except the latest and clean up their files."""
    return _expire_snapshots_before(table, cutoff=None)


def purge_unreferenced_files(
    table: Table, grace_period: timedelta = DEFAULT_GRACE
) -> Cleanup:
    """Clean up files older than ``grace_period`` that no retained snapshot references.

    These are mostly orphan files from failed jobs. They are indistinguishable from a running
    job's files, so ``grace_period`` must exceed the longest job duration.
    """
    # List storage first, so a concurrent commit can only add to the set of referenced files.
    cutoff = table.clock() - grace_period
    listing = inventory.storage_objects(table)
    snapshots = inventory.list_snapshots(table)
    files = inventory.snapshot_files(table, snapshots)
    candidates = _roll_up_to_unused_dirs(
        listing, files, F.max("modified_at").alias("modified_at")
    )
    cleanup = _record_and_remove_paths(
        table, find_unreferenced_objects(candidates, snapshots, files, cutoff)
    )
    return cleanup.then(_find_pending_deletions(table))


def erase_keys(
    table: Table,
    keys: DataFrame,
    key_column: str,
    grace_period: timedelta = DEFAULT_GRACE,
) -> Cleanup:
    """Delete rows with the given keys, expire all history, and purge orphan files.

    The erasure is complete only if the result's ``outstanding()`` is empty.
    """
    delete_keys(table, keys, key_column)
    cleanup = expire_history(table).then(purge_unreferenced_files(table, grace_period))
    data_files = inventory.storage_objects(table).filter(_is_data_file())
    unreferenced = data_files.join(
        table.files(table.current()), "file_path", "left_anti"
    )
    return replace(cleanup, unused_files=unreferenced.count())


def _expire_snapshots_before(table: Table, cutoff: datetime | None) -> Cleanup:
    def commit_expiry(base: Snapshot) -> tuple[DataFrame, int]:
        snapshots = inventory.list_snapshots(table, base)
        is_retained = col("snapshot_id") == base.snapshot_id
        if cutoff is not None:
            is_retained |= col("committed_at") >= lit(cutoff)
        min_retained_id = F.min(when(is_retained, col("snapshot_id")))
        oldest_id, expired_count = snapshots.agg(
            min_retained_id, count_if(~is_retained)
        ).first()
        if expired_count:
            commit_entry(
                table, replace(base, entry=base.entry + 1, oldest_retained=oldest_id)
            )
        return (
            snapshots.withColumn("expires", col("snapshot_id") < oldest_id),
            expired_count,
        )

    # Commit the expiry first to prevent a rollback to files that are about to be deleted.
    snapshots, expired_count = run_transaction(table, commit_expiry)
    if not expired_count:
        return _find_pending_deletions(table)
    data_refs = lookup_join(
        inventory.snapshot_files(table, snapshots), snapshots, "snapshot_id"
    )
    list_refs = snapshots.dropna(subset="list_path").withColumn(
        "file_path", col("list_path")
    )
    by_path = data_refs.unionByName(list_refs, allowMissingColumns=True).groupBy(
        "file_path"
    )
    size = F.max("file_size").alias("file_size")
    is_unreferenced = bool_and("expires").alias("is_free")
    with cached(by_path.agg(size, is_unreferenced)) as file_status:
        to_delete = _roll_up_to_unused_dirs(
            file_status.filter("is_free"), file_status.filter("NOT is_free")
        )
        return (
            Cleanup(expired_count)
            .then(_record_and_remove_paths(table, to_delete))
            .then(_find_pending_deletions(table))
        )


def _roll_up_to_unused_dirs(
    files: DataFrame, referenced_files: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Aggregate file counts and sizes by path, or by write directory if it has no referenced data.

    Deleting one directory is much faster than deleting its files individually.
    """
    write_dir = _extract_write_dir().alias("folder")
    referenced_dirs = referenced_files.select(
        write_dir, lit(True).alias("is_used")
    ).distinct()
    path = when(col("is_used"), col("file_path")).otherwise(col("folder"))
    file_sizes = files.select(
        "*", write_dir, when(_is_data_file(), col("file_size")).alias("size")
    )
    return (
        lookup_join(file_sizes, referenced_dirs, "folder", "left")
        .groupBy(path.alias("file_path"))
        .agg(
            F.count("size").alias("data_files"),
            F.sum("size").alias("data_bytes"),
            *extra_aggs,
        )
        .fillna({"data_bytes": 0})
    )


def _extract_write_dir() -> Column:
    return substring_index("file_path", "/", 2)


def _is_data_file() -> Column:
    return col("file_path").startswith(f"{DATA_DIR}/")


def _record_and_remove_paths(table: Table, to_delete: DataFrame) -> Cleanup:
    """Write paths not yet listed to a new deletion list and delete those this process created."""
    storage = table.storage
    if (
        already_listed := _read_deletion_lists(table, f"{DELETIONS_DIR}/*")
    ) is not None:
        to_delete = to_delete.join(already_listed, "file_path", "left_anti")
    list_dir = storage.new_folder(f"{DELETIONS_DIR}/")
    url = concat(lit(storage.url("")), "file_path").alias("url")
    fill_folder(
        to_delete.select("file_path", url, "data_files", "data_bytes"),
        storage.url(list_dir),
    )
    cleanup, skipped_count = _remove_owned_paths(
        storage, _read_deletion_lists(table, list_dir)
    )
    logger.info("Removed %d unused paths from %s", cleanup.removed, table.location)
    if not skipped_count:
        storage.remove(list_dir)
    return cleanup


def _read_deletion_lists(table: Table, dir_glob: str) -> DataFrame | None:
    file_glob = f"{dir_glob}/*.parquet"
    if not table.storage.has_match(file_glob):
        return None
    pattern = table.storage.pattern(file_glob)
    return read_files(
        table.spark, [pattern], _DELETION_LIST_SCHEMA, ignoreMissingFiles=True
    )


def _find_pending_deletions(table: Table) -> Cleanup:
    """Report the paths on the table's deletion lists that still exist in storage."""
    if (listed_paths := _read_deletion_lists(table, f"{DELETIONS_DIR}/*")) is None:
        return Cleanup()
    file_and_dir = explode(array("file_path", _extract_write_dir())).alias("file_path")
    existing_paths = inventory.storage_objects(table).select(file_and_dir).distinct()
    with cached(existing_paths.join(listed_paths, "file_path", "left_semi")) as pending:
        count = pending.count()
        first_rows = pending.orderBy("file_path").take(_MAX_REPORTED_PATHS)
    if not count:
        return Cleanup()
    url = table.storage.url
    logger.warning(
        "%d unused paths of other runs are listed below %s", count, url(DELETIONS_DIR)
    )
    pending_urls = tuple(url(path) for (path,) in first_rows)
    return Cleanup(
        waiting=count, first_waiting=pending_urls, deletion_list=url(DELETIONS_DIR)
    )


def _remove_owned_paths(
    storage: Storage, listed_paths: DataFrame
) -> tuple[Cleanup, int]:
    """Delete the listed paths created by this process and count the paths skipped."""
    cleanup, skipped_count = Cleanup(), 0
    with ThreadPoolExecutor(_REMOVAL_THREADS) as pool:
        for rows in batched(listed_paths.toLocalIterator(), _REMOVAL_BATCH_SIZE):
            owned = [row for row in rows if storage.is_own(row.file_path)]
            list(pool.map(storage.remove, (row.file_path for row in owned)))
            file_count, size = sum(row.data_files for row in owned), sum(
                row.data_bytes for row in owned
            )
            cleanup = cleanup.then(
                Cleanup(removed=len(owned), freed_files=file_count, freed_bytes=size)
            )
            skipped_count += len(rows) - len(owned)
    return cleanup, skipped_count
