"""Subcommand handlers. Each function's name and docstring are its command name and help text."""

from argparse import Namespace
from collections.abc import Callable, Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from freshtable import profiles
from freshtable.operators.merge import MergeRule
from freshtable.operators.messages import encode_records
from freshtable.queries.catalog import QUERIES
from freshtable.reports.quality import profile_columns
from freshtable.reports.signups import REPORT_LAYOUT, REPORT_SCHEMA, refresh_report
from freshtable.sources.parquet import write_and_reread
from freshtable.sources.topics import FolderTopic, KafkaTopic, Topic
from freshtable.streaming import feeds, recovery
from freshtable.streaming.ingest import (
    QUARANTINE_LAYOUT,
    QUARANTINE_SCHEMA,
    maintain_every,
    start_ingest,
)
from freshtable.streaming.progress import recording
from freshtable.streaming.sinks import running
from freshtable.tables import (
    compaction,
    definition,
    deletes,
    inventory,
    reads,
    retention,
    writes,
)
from freshtable.tables.housekeeping import run_maintenance
from freshtable.tables.layout import Layout
from freshtable.tables.selections import SELECT_ALL, Selection, before, since, with_keys
from freshtable.tables.table import Table

INSPECT_VIEWS: dict[str, Callable[[Table], DataFrame]] = {
    "history": inventory.history,
    "files": lambda table: table.files(table.current()),
    "damage": inventory.damaged_files,
    "columns": lambda table: profile_columns(table.read()),
}


def create(spark: SparkSession, args: Namespace) -> None:
    """Create an empty table, partitioned by the time of its version and by its key."""
    layout = Layout(args.version, args.key, args.buckets, args.period)
    table = definition.create_table(
        spark, args.warehouse, args.table, args.schema, layout, recreate=args.recreate
    )
    print(f"Created {table.location}")


def add_columns(spark: SparkSession, args: Namespace) -> None:
    """Add nullable columns without rewriting any data."""
    snapshot = definition.add_columns(
        _open_table(spark, args), args.columns, args.time_column
    )
    print(f"The columns are now {', '.join(snapshot.schema.names)}")


def relayout(spark: SparkSession, args: Namespace) -> None:
    """Rewrite the table with another period or number of buckets."""
    table = _open_table(spark, args)
    layout = replace(table.current().layout, period=args.period, buckets=args.buckets)
    print(f"Committed snapshot {definition.change_layout(table, layout).snapshot_id}")


def rollback(spark: SparkSession, args: Namespace) -> None:
    """Make an earlier snapshot the current one again."""
    snapshot = definition.roll_back(_open_table(spark, args), args.snapshot)
    print(f"Committed snapshot {snapshot.snapshot_id}")


def publish(spark: SparkSession, args: Namespace) -> None:
    """Send the rows of a Parquet dataset to a topic as keyed JSON messages."""
    records = spark.read.parquet(args.source)
    _open_topic(spark, args).publish(
        encode_records(records, args.fields, args.key, args.order)
    )
    print(f"Published {args.source} to {args.topic}")


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Merge a topic into the table, reporting each micro-batch's size, duration and lag."""
    rule = (
        profiles.MESSAGE_RULE
        if args.strictly_newer
        else profiles.ORDER_INDEPENDENT_RULE
    )
    quarantine = None
    if args.quarantine:
        quarantine = definition.ensure_table(
            spark, args.warehouse, args.quarantine, QUARANTINE_SCHEMA, QUARANTINE_LAYOUT
        )
    with recording(spark) as progress_log:
        stream = start_ingest(
            _open_topic(spark, args),
            _open_table(spark, args),
            _resolve_checkpoint(args),
            _configure_merge_rule(rule, args),
            quarantine=quarantine,
            after_batch=(
                maintain_every(args.maintain_every) if args.maintain_every else None
            ),
            interval=args.interval,
        )
        with running(stream):
            for batch in progress_log.follow(stream):
                metrics = f"{batch.message_count} messages, {batch.duration_ms} ms"
                print(
                    f"Batch {batch.batch_id}: {metrics}, {batch.lag_ms} ms behind",
                    flush=True,
                )


def archive(spark: SparkSession, args: Namespace) -> None:
    """Copy a topic's raw messages into daily folders, which can serve as a topic later."""
    topic = _open_topic(spark, args)
    feeds.start_archive(
        topic, args.output, args.checkpoint, args.interval
    ).awaitTermination()


def drop_resends(spark: SparkSession, args: Namespace) -> None:
    """Copy a topic to a folder without sender retries and redeliveries."""
    topic = _open_topic(spark, args)
    feeds.start_deduplication(
        topic, args.output, args.checkpoint, args.interval
    ).awaitTermination()


def monitor(spark: SparkSession, args: Namespace) -> None:
    """Keep a table of a topic's hourly volume and faults."""
    table = definition.ensure_table(
        spark, args.warehouse, args.table, feeds.HEALTH_SCHEMA, feeds.HEALTH_LAYOUT
    )
    topic = _open_topic(spark, args)
    feeds.start_health_monitor(
        topic, table, _resolve_checkpoint(args), args.interval
    ).awaitTermination()


def append(spark: SparkSession, args: Namespace) -> None:
    """Add the rows of a Parquet dataset as they are."""
    snapshot = writes.append(_open_table(spark, args), spark.read.parquet(args.source))
    print(f"Committed snapshot {snapshot.snapshot_id}")


def merge(spark: SparkSession, args: Namespace) -> None:
    """Merge a Parquet dataset: update if strictly newer, insert if absent."""
    rule = MergeRule(
        args.key,
        args.version,
        tuple(args.order),
        update=args.only != "insert",
        insert=args.only != "update",
        undated_is_oldest=args.backfill,
    )
    _report_merge(
        writes.merge(_open_table(spark, args), spark.read.parquet(args.source), rule)
    )


def catch_up(spark: SparkSession, args: Namespace) -> None:
    """Merge, as one batch, all messages that a stopped consumer had not finished."""
    messages = _open_topic(spark, args).read()
    offsets = spark.read.parquet(args.offsets)
    table = _open_table(spark, args)
    rule = _configure_merge_rule(profiles.MESSAGE_RULE, args)
    _report_merge(recovery.merge_pending_messages(table, messages, offsets, rule))
    for partition, offset in sorted(
        recovery.get_recorded_resume_offsets(table).collect()
    ):
        print(f"Partition {partition} resumes at offset {offset}")


def rebuild(spark: SparkSession, args: Namespace) -> None:
    """Fill an empty table exactly as a consumer's recorded batches had left it."""
    messages = _open_topic(spark, args).read()
    offsets = spark.read.parquet(args.offsets)
    rule = _configure_merge_rule(profiles.MESSAGE_RULE, args)
    snapshot = recovery.rebuild_table(_open_table(spark, args), messages, offsets, rule)
    print(f"Committed snapshot {snapshot.snapshot_id}")


def refine(spark: SparkSession, args: Namespace) -> None:
    """Show the table, list and delete its invalid rows, and show it again."""
    result = deletes.refine(_open_table(spark, args), args.invalid)
    result.before.show(truncate=False)
    print(f"Deleted {result.invalid_count} invalid rows")
    spark.createDataFrame(result.examples, result.before.schema).show(truncate=False)
    result.after.show(truncate=False)


def delete(spark: SparkSession, args: Namespace) -> None:
    """Delete the rows that meet all of the given condition, times and keys."""
    selection = _build_selection(args)
    if selection is SELECT_ALL and not args.where:
        raise ValueError(
            "Say what to delete, with --where, --since, --before or --keys"
        )
    deleted_count = deletes.delete_where(
        _open_table(spark, args), args.where or "true", selection
    )
    print(f"Deleted {deleted_count} rows")


def erase(spark: SparkSession, args: Namespace) -> None:
    """Delete the keys in a Parquet dataset, expire and purge; fail while files may hold them."""
    table = _open_table(spark, args)
    keys = spark.read.parquet(args.source)
    _report_cleanups(
        {args.table: retention.erase_keys(table, keys, args.key, args.grace)}
    )


def repair(spark: SparkSession, args: Namespace) -> None:
    """Leave one row per key, and list the keys that lost rows."""
    _write_or_show(
        deletes.repair_duplicate_keys(_open_table(spark, args), args.key, args.version),
        args,
    )


def read(spark: SparkSession, args: Namespace) -> None:
    """Read the table, a part of it, or an earlier state."""
    table = _open_table(spark, args)
    if args.keys:
        df = reads.read_by_keys(table, args.keys)
    elif args.between:
        df = reads.read_between(table, *args.between)
    elif args.as_of:
        df = reads.read_as_of(table, args.as_of)
    else:
        df = table.read(args.snapshot)
    _write_or_show(df, args)


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL query over the table's current state, or over some times and keys of it."""
    view_name = args.table.rpartition(".")[2]
    _write_or_show(
        reads.run_sql(
            spark,
            args.text,
            {view_name: _open_table(spark, args)},
            _build_selection(args),
        ),
        args,
    )


def signups(spark: SparkSession, args: Namespace) -> None:
    """Bring the stored daily signup report up to date, and show it."""
    report = definition.ensure_table(
        spark, args.warehouse, args.report, REPORT_SCHEMA, REPORT_LAYOUT
    )
    refresh_report(_open_table(spark, args), report)
    _write_or_show(report.read().orderBy("signup_day"), args)


def diff(spark: SparkSession, args: Namespace) -> None:
    """List the rows that differ between two snapshots."""
    _write_or_show(
        reads.compare_snapshots(_open_table(spark, args), args.old, args.new), args
    )


def inspect(spark: SparkSession, args: Namespace) -> None:
    """Report on the table's history, its files, damage to them, or its columns."""
    report = INSPECT_VIEWS[args.aspect](_open_table(spark, args))
    _write_or_show(report.orderBy(report.columns[0]), args)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query over a folder of input datasets."""
    _write_or_show(QUERIES[args.name](spark, args.data), args)


def compact(spark: SparkSession, args: Namespace) -> None:
    """Merge the table's small files into larger ones."""
    replaced_count = compaction.compact(
        _open_table(spark, args), args.target_bytes, _build_selection(args)
    )
    print(f"Replaced {replaced_count} small files")


def expire(spark: SparkSession, args: Namespace) -> None:
    """Drop old snapshots and list the files that only they used; fail until those are gone."""
    _report_cleanups(
        {
            args.table: retention.expire_snapshots(
                _open_table(spark, args), args.retention
            )
        }
    )


def purge(spark: SparkSession, args: Namespace) -> None:
    """List the old files that no retained snapshot uses; fail until those are gone."""
    table = _open_table(spark, args)
    _report_cleanups(
        {args.table: retention.purge_unreferenced_files(table, args.grace)}
    )


def housekeep(spark: SparkSession, args: Namespace) -> None:
    """Expire and purge every table of the warehouse."""
    _report_cleanups(run_maintenance(spark, args.warehouse, args.retention, args.grace))


def _open_table(spark: SparkSession, args: Namespace) -> Table:
    return Table(spark, definition.table_location(args.warehouse, args.table))


def _open_topic(spark: SparkSession, args: Namespace) -> Topic:
    options = dict(args.topic_option)
    if args.servers:
        return KafkaTopic(spark, args.servers, args.topic, options)
    return FolderTopic(spark, args.topic, options=options)


def _build_selection(args: Namespace) -> Selection:
    selection = SELECT_ALL
    for selector, value in (
        (since, args.since),
        (before, args.before),
        (with_keys, args.keys),
    ):
        if value:
            selection &= selector(value)
    return selection


def _resolve_checkpoint(args: Namespace) -> str:
    return args.checkpoint or definition.checkpoint_location(args.warehouse, args.table)


def _configure_merge_rule(rule: MergeRule, args: Namespace) -> MergeRule:
    return replace(rule, key=args.key, version=args.version)


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        print(
            f"Wrote {write_and_reread(df, args.output).count()} rows to {args.output}"
        )
    else:
        df.show(args.rows, truncate=False)


def _report_merge(result: writes.MergeResult) -> None:
    print(
        f"Merged {result.received} records of {result.staged} keys,"
        f" replacing {result.rows_replaced} rows in {result.files_rewritten} files"
    )


def _report_cleanups(cleanups: Mapping[str, retention.Cleanup]) -> None:
    for table_name, cleanup in cleanups.items():
        print(
            f"{table_name}: Expired {cleanup.expired} snapshots. Removed {cleanup.removed} unused paths,"
            f" with {cleanup.freed_files} data files of {cleanup.freed_bytes} bytes."
        )
    if outstanding := [
        line for cleanup in cleanups.values() for line in cleanup.outstanding()
    ]:
        raise retention.IncompleteCleanup("\n".join(outstanding))
