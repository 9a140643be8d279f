"""Write a job's output to a table and commit it atomically.

Writers use optimistic concurrency control instead of locks. Each works from a base snapshot, and
only one can claim the next log entry. A writer that loses the race reuses its data files if the
concurrent commits don't conflict with its change, and reruns the job otherwise.
"""

import logging
import random
import time
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from functools import reduce
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct, xxhash64
from pyspark.sql.types import StructType

from freshtable.operators.rows import conform_to_schema
from freshtable.session import scoped_settings
from freshtable.sources.parquet import fill_folder, estimate_input_bytes, read_files
from freshtable.tables.layout import Layout
from freshtable.tables.log import Snapshot
from freshtable.tables.table import (
    DATA_DIR,
    FILE_LIST_SCHEMA,
    FILE_LISTS_DIR,
    Table,
    relative_path,
)

logger = logging.getLogger(__name__)

_MAX_ATTEMPTS = 12
JOB_SETTINGS = {
    # Skew handling requires adaptive query execution (AQE), which streaming sessions may disable.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # The 4 MiB default packs small files into tasks by count, so one task gets all the largest.
    "spark.sql.files.openCostInBytes": "256k",
}
WRITE_SETTINGS = {
    **JOB_SETTINGS,
    # Small writes are dominated by file-open overhead, so parallelize them across all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}
_ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_INITIAL_PARTITION_NUM_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

Result = TypeVar("Result")


class CommitConflict(RuntimeError):
    """Raised when a change conflicts with a concurrent commit."""


@dataclass(frozen=True)
class Change:
    """A pending change to a table.

    Attributes:
        operation: The operation name recorded in the table's history.
        rows: Rows to repartition according to the layout and then write.
        placed_rows: Pre-partitioned rows to write without a shuffle.
        replaces: Rows with the ``file_path`` of each file to remove from the table.
        progress: Progress markers that prevent this change from being applied twice.
        stored_schema, layout: The new schema or layout, if the change updates them.
        unaffected_by: Concurrent operations that don't conflict with this change, provided
            the files it replaces are still in the table.
        partition_bytes: Estimated size of the largest partition of ``rows``, if known.
    """

    operation: str
    rows: DataFrame | None = None
    placed_rows: DataFrame | None = None
    replaces: DataFrame | None = None
    progress: Mapping[str, int] | None = None
    stored_schema: StructType | None = None
    layout: Layout | None = None
    unaffected_by: Collection[str] = ("append", "merge", "delete", "compact")
    partition_bytes: int | None = None


def run_transaction(table: Table, job: Callable[[Snapshot], Result]) -> Result:
    """Run a job on the current snapshot, retrying on a commit conflict or snapshot expiry."""
    for attempt in range(_MAX_ATTEMPTS):
        base = table.current()
        try:
            with scoped_settings(table.spark, JOB_SETTINGS):
                return job(base)
        except CommitConflict:
            logger.info("Snapshot %d was overtaken; trying again", base.snapshot_id)
        except (PySparkException, Py4JJavaError):
            if base.snapshot_id >= table.current().oldest_retained:
                raise
            logger.info(
                "Snapshot %d expired while in use; trying again", base.snapshot_id
            )
        time.sleep(random.uniform(0, 0.1 * attempt))
    raise CommitConflict(
        f"Other writers overtook {_MAX_ATTEMPTS} attempts on {table.location}"
    )


def commit(table: Table, base: Snapshot, change: Change) -> Snapshot:
    """Write and commit a change computed from ``base``. Call within ``run_transaction``."""
    schema = change.stored_schema or base.stored_schema
    layout = change.layout or base.layout
    output_dir = write_data_files(table, base, change)
    while _can_rebase(table, change, base, head := table.current()):
        list_path = _write_file_list(
            table, head, change.replaces, output_dir, schema, layout
        )
        snapshot = head.followed_by(
            change.operation,
            table.clock(),
            stored_schema=schema,
            layout=layout,
            list_path=list_path,
            progress={**head.progress, **(change.progress or {})},
        )
        if table.log.append(snapshot):
            return snapshot
        if list_path != head.list_path:
            table.storage.remove(list_path)
    if output_dir:
        table.storage.remove(output_dir)
    raise CommitConflict(
        f"{table.location} has changed since snapshot {base.snapshot_id}"
    )


def commit_entry(table: Table, snapshot: Snapshot) -> Snapshot:
    """Commit a metadata-only entry, which must directly follow the latest log entry."""
    if not table.log.append(snapshot):
        raise CommitConflict(
            f"Another writer took entry {snapshot.entry} of {table.location}"
        )
    return snapshot


def write_data_files(table: Table, base: Snapshot, change: Change) -> str | None:
    """Write a change's rows to a new data directory without committing.

    Rows are sorted by key so that lookups can skip most of a file. Returns the directory, or
    None if there were no rows.
    """
    schema = change.stored_schema or base.stored_schema
    layout = change.layout or base.layout
    partition_cols = layout.partition_of_row()
    # Parquet output is roughly half the size of the shuffle data.
    settings = {
        **WRITE_SETTINGS,
        _ADVISORY_PARTITION_SIZE_KEY: str(2 * layout.file_bytes),
    }
    dfs = []
    if change.rows is not None:
        df = conform_to_schema(change.rows, schema).withColumns(partition_cols)
        input_bytes = estimate_input_bytes(change.rows)
        size_bounds = [
            bound
            for bound in (input_bytes, change.partition_bytes)
            if bound is not None
        ]
        dfs.append(_repartition_for_write(df, min(size_bounds, default=None), layout))
        # AQE coalesces small range partitions but never splits large ones, so over-partition first.
        shuffle_partitions = int(
            df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        settings[_INITIAL_PARTITION_NUM_KEY] = str(
            max(shuffle_partitions, 2 * (input_bytes or 0) // layout.file_bytes)
        )
    if change.placed_rows is not None:
        dfs.append(
            conform_to_schema(change.placed_rows, schema).withColumns(partition_cols)
        )
    sort_cols = [*partition_cols, layout.key] if layout.key else list(partition_cols)
    sorted_df = reduce(DataFrame.union, dfs).sortWithinPartitions(*sort_cols)

    output_dir = table.storage.new_folder(f"{DATA_DIR}/")
    with scoped_settings(sorted_df.sparkSession, settings):
        fill_folder(sorted_df, table.storage.url(output_dir), list(partition_cols))
    if table.storage.holds_files(output_dir):
        return output_dir
    table.storage.remove(output_dir)
    return None


def _repartition_for_write(
    df: DataFrame, partition_bytes: int | None, layout: Layout
) -> DataFrame:
    """Repartition to one file per table partition if it fits, or else by key hash range.

    Sampling the range boundaries evaluates the input an extra time. A hash of the full row is
    the tiebreaker, so a hot key is still split across as many tasks as its size requires.
    """
    partition_cols = list(layout.partition_of_row())
    if not layout.key or (
        partition_bytes is not None and partition_bytes <= layout.file_bytes
    ):
        return df.hint("rebalance", *partition_cols)
    tiebreaker = xxhash64(struct(*df.columns).cast("string"))
    return df.repartitionByRange(*partition_cols, layout.key_hash_of_row(), tiebreaker)


def _write_file_list(
    table: Table,
    head: Snapshot,
    replaced_files: DataFrame | None,
    new_data_dir: str | None,
    schema: StructType,
    layout: Layout,
) -> str | None:
    """Write the updated file list and return its path.

    A single aggregation by path drops the replaced files and computes statistics for new ones.
    """
    if replaced_files is None and not new_data_dir:
        return head.list_path
    file_entries = table.files(head).withColumn("leaves", lit(False))
    if replaced_files is not None:
        tombstones = replaced_files.select("file_path", lit(True).alias("leaves"))
        file_entries = file_entries.unionByName(tombstones, allowMissingColumns=True)
    if new_data_dir:
        row_stats = read_files(
            table.spark, [table.storage.pattern(new_data_dir)], schema
        ).select(
            relative_path("_metadata.file_path").alias("file_path"),
            "_metadata.file_size",
            lit(1).alias("record_count"),
            layout.key_hash_of_row().alias("min_key_hash"),
            layout.key_hash_of_row().alias("max_key_hash"),
        )
        file_entries = file_entries.unionByName(row_stats, allowMissingColumns=True)

    period, bucket = layout.partition_of_file(col("file_path")).values()
    files = (
        file_entries.groupBy("file_path")
        .agg(
            F.max("file_size").alias("file_size"),
            F.sum("record_count").alias("record_count"),
            F.min("min_key_hash").alias("min_key_hash"),
            F.max("max_key_hash").alias("max_key_hash"),
            count_if("leaves").alias("leaves"),
        )
        .filter("leaves = 0")
        .withColumns({"ts_day": period, "key_bucket": bucket})
    )
    list_path = table.storage.new_folder(f"{FILE_LISTS_DIR}/")
    fill_folder(files.select(*FILE_LIST_SCHEMA.names), table.storage.url(list_path))
    return list_path


def _can_rebase(table: Table, change: Change, base: Snapshot, head: Snapshot) -> bool:
    """Return whether a change computed from ``base`` can be safely applied on top of ``head``."""
    if head.snapshot_id == base.snapshot_id:
        return True
    new_entries = map(table.log.read, range(base.entry + 1, head.entry + 1))
    operations = {
        entry.operation
        for entry in new_entries
        if entry.snapshot_id != base.snapshot_id
    }
    return (
        operations <= set(change.unaffected_by)
        and head.stored_schema == base.stored_schema
        and not head.has_applied(change.progress)
        and (
            change.replaces is None
            or change.replaces.join(
                table.files(head), "file_path", "left_anti"
            ).isEmpty()
        )
    )
