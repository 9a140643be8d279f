"""Append rows to a table, or merge a batch of versioned records into it."""

import logging
from collections import Counter
from collections.abc import Mapping
from contextlib import nullcontext
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, collect_set, count, isnotnull, when
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from freshtable.operators.joins import fits_broadcast, total_bytes
from freshtable.operators.merge import (
    ARRIVAL,
    RECEIVED,
    REPLACEMENT,
    MergeRule,
    find_matches,
    rows_to_write,
    stage_batch,
    unchanged_rows,
)
from freshtable.operators.rows import conform_to_schema
from freshtable.plans.compaction import TARGET_FILE_BYTES
from freshtable.session import cached, scoped_settings
from freshtable.tables.commits import Change, commit, run_transaction
from freshtable.tables.layout import Layout
from freshtable.tables.log import Snapshot
from freshtable.tables.table import FILE_COLUMN, Table

logger = logging.getLogger(__name__)

# Below this size, a merge writes a file's unchanged rows together with its partition's new rows.
LARGE_FILE_BYTES = TARGET_FILE_BYTES // 2

Progress = Mapping[str, int] | None


@dataclass(frozen=True)
class MergeResult:
    """Merge metrics: batch size before and after deduplication, and rows and files replaced.

    ``snapshot`` is None if nothing was committed because the batch was empty or already applied.
    """

    received: int = 0
    staged: int = 0
    rows_replaced: int = 0
    files_rewritten: int = 0
    snapshot: Snapshot | None = None


def append(table: Table, df: DataFrame, progress: Progress = None) -> Snapshot:
    """Append rows as is, unless the table has already reached the ``progress`` markers."""

    def append_to_snapshot(base: Snapshot) -> Snapshot:
        if base.has_applied(progress):
            return base
        return commit(table, base, Change("append", df, progress=progress))

    return run_transaction(table, append_to_snapshot)


def merge(
    table: Table, batch: DataFrame, rule: MergeRule, progress: Progress = None
) -> MergeResult:
    """Upsert a batch atomically, rewriting only the files that contain a replaced row.

    An empty batch writes nothing. For exactly-once semantics, ``progress`` markers are committed
    with the rows, and a batch is skipped if the table has already reached its markers.
    """
    return run_transaction(
        table, lambda base: merge_into_snapshot(table, base, batch, rule, progress)
    )


def merge_into_snapshot(
    table: Table,
    base: Snapshot,
    batch: DataFrame,
    rule: MergeRule,
    progress: Progress = None,
) -> MergeResult:
    """Run a single ``merge`` attempt, for callers whose batch depends on the table's state.

    A matching row may be in any time partition. If the deduplicated batch is small enough to
    broadcast, files are pruned by bucket and key range, and neither matching nor rewriting a large
    file shuffles existing rows. A larger batch is matched against its buckets with shuffle joins.
    In both cases, matching reads only the key and version.
    """
    if base.has_applied(progress):
        logger.info(
            "Skipping a batch that is already in %s: %s", table.location, progress
        )
        return MergeResult()
    target = _with_arrival_column(base) if rule.remember_arrival else base

    with cached(stage_batch(_cast_to_table_schema(base, batch, rule), rule)) as staged:
        summary = _summarize_staged(staged, base.layout, rule)
        if not summary.staged:
            return MergeResult()
        updates = conform_to_schema(staged, target.stored_schema)
        can_broadcast = fits_broadcast(summary.bytes)
        lookup = broadcast(updates) if can_broadcast else updates

        def read_unchanged_rows(paths: set[str]) -> DataFrame:
            return unchanged_rows(table.rows(target, paths), lookup, rule)

        bucket_filter = base.layout.may_hold(rule.key, summary.buckets)
        sizes = table.file_sizes(
            base, bucket_filter, updates.select(rule.key) if can_broadcast else None
        )
        existing = table.scan(target, sizes).select(*rule.deciding_columns, FILE_COLUMN)
        matches = find_matches(existing, lookup, rule)
        # Skip caching for an empty table so the optimizer sees no matches and eliminates the joins.
        with cached(matches) if sizes else nullcontext():
            match_stats = _summarize_matches(matches, rule)
            stale_paths = set(match_stats.stale_paths)
            large_paths = {
                path
                for path in stale_paths
                if can_broadcast and sizes[path] >= LARGE_FILE_BYTES
            }
            shuffled_sizes = {path: sizes[path] for path in stale_paths - large_paths}
            upserts = rows_to_write(
                matches, updates, rule, fits_broadcast(match_stats.key_bytes)
            )
            replaced_files = matches.dropna(subset=REPLACEMENT).select(
                col(FILE_COLUMN).alias("file_path")
            )
            change = Change(
                "merge",
                rows=upserts.unionByName(
                    read_unchanged_rows(stale_paths - large_paths)
                ),
                placed_rows=read_unchanged_rows(large_paths) if large_paths else None,
                replaces=replaced_files if stale_paths else None,
                progress=progress,
                stored_schema=target.stored_schema,
                unaffected_by=["compact"],
                partition_bytes=_estimate_max_partition_bytes(
                    summary, shuffled_sizes, base.layout, rule
                ),
            )
            snapshot = commit(table, base, change)
    return MergeResult(
        summary.received,
        summary.staged,
        match_stats.replaced,
        len(stale_paths),
        snapshot,
    )


def _summarize_staged(staged: DataFrame, layout: Layout, rule: MergeRule) -> Row:
    return _collect_aggregates(
        staged,
        received=F.sum(RECEIVED),
        staged=count("*"),
        bytes=total_bytes(staged.schema),
        buckets=collect_set(layout.bucket_of(col(rule.key))),
    )


def _summarize_matches(matches: DataFrame, rule: MergeRule) -> Row:
    return _collect_aggregates(
        matches,
        replaced=count(REPLACEMENT),
        stale_paths=collect_set(when(isnotnull(REPLACEMENT), col(FILE_COLUMN))),
        key_bytes=total_bytes(StructType([matches.schema[rule.key]])),
    )


def _estimate_max_partition_bytes(
    summary: Row, rewritten_sizes: Mapping[str, int], layout: Layout, rule: MergeRule
) -> int:
    """Return the maximum bytes rewritten in any partition plus one bucket's share of the batch."""
    partition_bytes = Counter()
    for path, size in rewritten_sizes.items():
        *_, period, bucket, _ = path.split("/")
        partition_bytes[period, bucket] += size
    bucket_count = len(summary.buckets) if rule.key == layout.key else 1
    return max(partition_bytes.values(), default=0) + summary.bytes // max(
        bucket_count, 1
    )


def _collect_aggregates(df: DataFrame, **aggregates: Column) -> Row:
    """Aggregate a cached DataFrame. AQE adds nothing here; without it, one job also fills the cache."""
    with scoped_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        return df.agg(*(expr.alias(name) for name, expr in aggregates.items())).first()


def _cast_to_table_schema(
    snapshot: Snapshot, batch: DataFrame, rule: MergeRule
) -> DataFrame:
    """Select the batch columns needed for the merge and cast them to the table's types."""
    for name in filter(None, (rule.key, rule.version)):
        if name not in snapshot.schema.names:
            raise ValueError(
                f"The merge needs {name!r}, which is no column of the table"
            )
    arrival_fields = [
        batch.schema[name] for name in rule.arrival if name not in snapshot.schema.names
    ]
    return conform_to_schema(batch, StructType([*snapshot.schema, *arrival_fields]))


def _with_arrival_column(snapshot: Snapshot) -> Snapshot:
    if ARRIVAL in snapshot.stored_schema.names:
        return snapshot
    arrival_field = StructField(ARRIVAL, ArrayType(LongType()))
    return replace(
        snapshot, stored_schema=StructType([*snapshot.stored_schema, arrival_field])
    )
