"""Compact a table's small files into larger ones."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from freshtable.plans.compaction import select_files_to_compact
from freshtable.session import cached
from freshtable.tables.commits import Change, commit, run_transaction
from freshtable.tables.layout import Layout
from freshtable.tables.log import Snapshot
from freshtable.tables.selections import SELECT_ALL, Selection
from freshtable.tables.table import Table

logger = logging.getLogger(__name__)


def compact(
    table: Table, target_bytes: int | None = None, within: Selection = SELECT_ALL
) -> int:
    """Rewrite files smaller than half the target size in partitions that have several of them.

    The target defaults to the layout's ``file_bytes``. The data, layout and other files are
    unchanged, and a rerun is a no-op. Returns the number of files replaced.

    A concurrent merge into any of these files invalidates the whole rewrite, so compact a busy
    table one time range at a time using ``within``.
    """
    if target_bytes is None:
        target_bytes = table.current().layout.file_bytes
    if target_bytes < 1:
        raise ValueError("The target file size must be positive")
    replaced_count = 0
    # Compaction improves compression, so the output files may be small enough for another pass.
    while count := run_transaction(
        table, lambda base: _compact_once(table, base, target_bytes, within)
    ):
        replaced_count += count
    logger.info("Compacted %d files of %s", replaced_count, table.location)
    return replaced_count


def _compact_once(
    table: Table, base: Snapshot, target_bytes: int, within: Selection
) -> int:
    candidates = table.files(base).filter(within.conditions(base).files)
    with cached(
        select_files_to_compact(candidates, target_bytes // 2, target_bytes)
    ) as plan:
        files = plan.select("file_path", "file_size", "target_files").collect()
        if not files:
            return 0
        single_target_files = {
            path: size for path, size, target_count in files if target_count == 1
        }
        parallelism = table.spark.sparkContext.defaultParallelism
        num_tasks = max(
            sum(single_target_files.values()) // target_bytes + 1,
            min(parallelism, len(single_target_files)),
        )
        df = table.rows(base, single_target_files).repartition(
            num_tasks, *base.layout.partition_of_row().values()
        )
        if multi_target_files := [
            path for path, _, target_count in files if target_count > 1
        ]:
            df = df.union(
                _repartition_by_key_range(
                    table.rows(base, multi_target_files), plan, base.layout
                )
            )
        commit(table, base, Change("compact", placed_rows=df, replaces=plan))
    return len(files)


def _repartition_by_key_range(
    df: DataFrame, plan: DataFrame, layout: Layout
) -> DataFrame:
    """Split partitions that need multiple files by key hash range, with one task per output file.

    A hash of the source file and row index is the tiebreaker. It distributes duplicate rows too
    and is deterministic across task retries.
    """
    target_counts = (
        plan.filter("target_files > 1").select("partition", "target_files").distinct()
    )
    (num_tasks,) = target_counts.agg(F.sum("target_files")).first()
    tiebreaker = xxhash64("_metadata.file_path", "_metadata.row_index")
    range_cols = (*layout.partition_of_row().values(), layout.key_hash_of_row(), "_tie")
    return (
        df.withColumn("_tie", tiebreaker)
        .repartitionByRange(num_tasks, *range_cols)
        .drop("_tie")
    )
