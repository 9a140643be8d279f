"""Delete rows from a table. Each job commits atomically and rewrites only the affected files."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import broadcast, col, collect_set, count, isnotnull
from pyspark.sql.types import StructType

from freshtable.operators.joins import fits_broadcast, lookup_join, total_bytes
from freshtable.operators.rows import (
    PREVIEW_ROWS,
    Condition,
    as_column,
    conform_to_schema,
    is_true,
    deduplicate_by_key,
)
from freshtable.session import cached
from freshtable.sources.scratch import materialize
from freshtable.tables.commits import Change, commit, run_transaction
from freshtable.tables.log import Snapshot
from freshtable.tables.selections import SELECT_ALL, Selection
from freshtable.tables.table import FILE_COLUMN, Table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class CleaningResult:
    """The table before and after cleaning, with a count and sample of the invalid rows."""

    before: DataFrame
    invalid_count: int
    examples: list[Row]
    after: DataFrame


class _AffectedFiles(NamedTuple):
    """Files that contain matching rows, as a DataFrame and as paths, plus the match count."""

    files: DataFrame
    paths: list[str]
    row_count: int


def delete_where(
    table: Table, condition: Condition, within: Selection = SELECT_ALL
) -> int:
    """Delete rows where ``condition`` is true (not false or null) and return the deleted count.

    ``within`` limits the delete to a selection and prunes the files to scan. The remaining rows
    stay in the same partition, so they are rewritten without a shuffle.
    """

    def delete(base: Snapshot) -> int:
        row_filter, file_filter = within.conditions(base)
        delete_condition = row_filter & as_column(condition)
        with _find_affected_files(
            table.scan(base, table.paths(base, file_filter)).filter(delete_condition)
        ) as affected:
            _rewrite_without_deleted_rows(table, base, affected, delete_condition)
        return affected.row_count

    return run_transaction(table, delete)


def delete_selection(table: Table, selection: Selection) -> int:
    """Delete a time range or a small set of keys and return the deleted row count."""
    return delete_where(table, "true", selection)


def delete_keys(table: Table, keys: DataFrame, key: str) -> int:
    """Delete rows whose ``key`` is in a key set of any size and return the deleted count.

    Only the buckets for those keys are read. If the keys are small enough to broadcast, files
    are also pruned by key range and the table's rows are not shuffled.
    """

    def delete(base: Snapshot) -> int:
        with cached(
            conform_to_schema(keys, StructType([base.schema[key]])).distinct()
        ) as distinct_keys:
            bucket = base.layout.bucket_of(col(key))
            size_bytes, buckets = distinct_keys.agg(
                total_bytes(distinct_keys.schema), collect_set(bucket)
            ).first()
            can_broadcast = fits_broadcast(size_bytes)
            lookup_df = broadcast(distinct_keys) if can_broadcast else distinct_keys

            bucket_filter = base.layout.may_hold(key, buckets)
            paths = table.file_sizes(
                base, bucket_filter, distinct_keys if can_broadcast else None
            )
            matched_df = lookup_join(
                table.scan(base, paths), lookup_df, key, "left_semi"
            )
            with _find_affected_files(matched_df) as affected:
                if affected.paths:
                    remaining_df = lookup_join(
                        table.rows(base, affected.paths), lookup_df, key, "left_anti"
                    )
                    rows, placed_rows = (
                        (None, remaining_df) if can_broadcast else (remaining_df, None)
                    )
                    commit(
                        table, base, Change("delete", rows, placed_rows, affected.files)
                    )
            return affected.row_count

    return run_transaction(table, delete)


def refine(table: Table, invalid: Condition) -> CleaningResult:
    """Count, sample and delete any rows that match the ``invalid`` condition."""

    def sample_and_delete(base: Snapshot) -> tuple[DataFrame, int, list[Row]]:
        table_df = table.scan(base)
        with _find_affected_files(table_df.filter(invalid)) as affected:
            invalid_df = (
                table.rows(base, affected.paths)
                .select(*base.schema.names)
                .filter(invalid)
            )
            examples = invalid_df.take(PREVIEW_ROWS)
            _rewrite_without_deleted_rows(table, base, affected, as_column(invalid))
        return table_df.select(*base.schema.names), affected.row_count, examples

    before_df, invalid_count, examples = run_transaction(table, sample_and_delete)
    logger.info("Deleted %d invalid rows from %s", invalid_count, table.location)
    return CleaningResult(
        before_df,
        invalid_count,
        examples,
        run_transaction(table, lambda _: table.read()),
    )


def repair_duplicate_keys(table: Table, key: str, version: str) -> DataFrame:
    """Deduplicate the table using ``deduplicate_by_key`` and delete rows with a null key.

    Returns each affected key, including null, with its deleted row count in ``removed_rows``.
    """
    has_key = col(key).isNotNull()

    def repair(base: Snapshot) -> DataFrame:
        table_df = table.scan(base)
        excess_count = count("*") - has_key.cast("int")
        counts = table_df.groupBy(key).agg(excess_count.alias("removed_rows"))
        removed_counts = materialize(
            counts.filter(col("removed_rows") > 0), "duplicates"
        )

        joined_df = lookup_join(
            table_df.select(key, FILE_COLUMN), removed_counts, key, "left"
        )
        with _find_affected_files(
            joined_df.filter(~has_key | isnotnull("removed_rows"))
        ) as affected:
            if affected.paths:
                keyed_df = table.rows(base, affected.paths).filter(has_key)
                deduplicated_df = deduplicate_by_key(keyed_df, key, version)
                commit(
                    table,
                    base,
                    Change("delete", deduplicated_df, replaces=affected.files),
                )
        return removed_counts

    return run_transaction(table, repair)


@contextmanager
def _find_affected_files(matched_df: DataFrame) -> Iterator[_AffectedFiles]:
    with cached(
        matched_df.groupBy(col(FILE_COLUMN).alias("file_path")).count()
    ) as files:
        counts = dict(files.collect())
        yield _AffectedFiles(files, list(counts), sum(counts.values()))


def _rewrite_without_deleted_rows(
    table: Table, base: Snapshot, affected: _AffectedFiles, delete_condition: Column
) -> None:
    if affected.paths:
        remaining_df = table.rows(base, affected.paths).filter(
            ~is_true(delete_condition)
        )
        commit(
            table,
            base,
            Change("delete", placed_rows=remaining_df, replaces=affected.files),
        )
