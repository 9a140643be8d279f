"""Queries that create, load and read the profile table, including time travel."""

from dataclasses import replace
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from freshtable import profiles
from freshtable.operators.rows import conform_to_schema, preview
from freshtable.profiles import RECORD_RULE
from freshtable.queries.common import (
    create_temp_table,
    load_record_batches,
    create_legacy_profiles_table,
    create_profiles_table,
)
from freshtable.reports.signups import REPORT_LAYOUT, REPORT_SCHEMA, refresh_report
from freshtable.sources.datasets import load
from freshtable.sources.scratch import scratch_location
from freshtable.tables import definition, inventory, reads
from freshtable.tables.deletes import delete_where
from freshtable.tables.layout import BUCKET_COLUMN
from freshtable.tables.selections import before, since, with_keys
from freshtable.tables.table import Table
from freshtable.tables.writes import append, merge

SIGNUP_RANGE = (datetime(2025, 3, 4, 18, tzinfo=UTC), datetime(2025, 3, 7, tzinfo=UTC))
LOOKUP_IDS = ("700001", "700003", "1000021", "1000103", "nobody")
SELECTED_RANGE = (datetime(2025, 3, 3, 6, tzinfo=UTC), datetime(2025, 3, 8, tzinfo=UTC))
SELECTED_IDS = (*LOOKUP_IDS, "700002", "700004", "700005")

DAILY_SIGNUPS = """
SELECT date_from_unix_date(CAST(floor(unix_seconds(signup_ts) / 86400) AS INT)) AS signup_day,
       count(*) AS row_count,
       count(DISTINCT id) AS user_count,
       count_if(age < 0) AS invalid_count,
       avg(age) FILTER (WHERE age >= 0) AS mean_age
FROM users
GROUP BY signup_day
"""


def table_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create, load, recreate and reload the table, reporting row count and columns per stage."""
    warehouse = scratch_location(spark, "warehouse")
    name = profiles.TABLE_NAME
    stage_summaries = []

    def record_stage(stage: str) -> None:
        df = Table(spark, definition.table_location(warehouse, name)).read()
        stage_summaries.append(
            df.agg(
                lit(stage).alias("stage"),
                count("*").alias("row_count"),
                lit(",".join(df.columns)).alias("column_names"),
            )
        )

    table = definition.create_table(
        spark, warehouse, name, profiles.SCHEMA, profiles.LAYOUT
    )
    record_stage("created")
    append(table, load(spark, data_dir, "user_profiles"))
    record_stage("loaded")
    definition.create_table(
        spark, warehouse, name, profiles.SCHEMA, profiles.LAYOUT, recreate=True
    )
    record_stage("recreated")
    append(table, load(spark, data_dir, "user_records"))
    record_stage("reloaded")
    return reduce(DataFrame.union, stage_summaries)


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the source records onto the table schema, as every write does."""
    return conform_to_schema(load(spark, data_dir, "user_records"), profiles.SCHEMA)


def partition_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the profiles in each UTC day partition."""
    return _count_rows_per_partition(load(spark, data_dir, "user_profiles"), "ts_day")


def partition_by_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the profiles in each hash bucket."""
    return _count_rows_per_partition(
        load(spark, data_dir, "user_profiles"), BUCKET_COLUMN
    )


def partitioned_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-load the profiles and return each row with its day and bucket partition values."""
    return reads.read_with_partitions(create_profiles_table(spark, data_dir))


def table_relayout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repartition the table by month and 64 buckets, and return rows with partition values."""
    table = create_profiles_table(spark, data_dir)
    definition.change_layout(
        table, replace(profiles.LAYOUT, period="month", buckets=64)
    )
    return reads.read_with_partitions(table)


def schema_add_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add two columns to the populated legacy table, append new-schema rows, and read all rows."""
    table = create_legacy_profiles_table(spark, data_dir)
    definition.add_columns(table, profiles.ADDED_SCHEMA, time_column=profiles.VERSION)
    append(table, load(spark, data_dir, "user_profiles"))
    return table.read()


def scan_prune_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the profiles that signed up within ``SIGNUP_RANGE``, pruning day partitions."""
    return reads.read_between(create_profiles_table(spark, data_dir), *SIGNUP_RANGE)


def scan_prune_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the profiles for ``LOOKUP_IDS`` using bucket pruning."""
    return reads.read_by_keys(create_profiles_table(spark, data_dir), LOOKUP_IDS)


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic preview of the first 20 profiles, ordered by their columns."""
    return preview(load(spark, data_dir, "user_profiles"), profiles.FIELDS)


def sql_over_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily signup SQL query against the table, exposed as the view ``users``."""
    return reads.run_sql(
        spark, DAILY_SIGNUPS, {"users": create_profiles_table(spark, data_dir)}
    )


def sql_prune_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run SQL with partition pruning for a time range, a list of ids, and their AND and OR."""
    tables, (start, end) = {
        "users": create_profiles_table(spark, data_dir)
    }, SELECTED_RANGE
    by_time = since(start) & before(end)
    by_id = with_keys(SELECTED_IDS)
    selections = {
        "range": by_time,
        "ids": by_id,
        "both": by_time & by_id,
        "either": by_time | by_id,
    }
    results = [
        reads.run_sql(
            spark,
            f"SELECT '{name}' AS selection, * FROM users",
            tables,
            within=selection,
        )
        for name, selection in selections.items()
    ]
    return reduce(DataFrame.union, results)


def report_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the signup report after the initial load, each merge, and deleting invalid rows."""
    table = create_profiles_table(spark, data_dir)
    report_states = []
    report = create_temp_table(spark, REPORT_SCHEMA, REPORT_LAYOUT, "db.signups")

    def refresh_and_record() -> None:
        refresh_report(table, report)
        report_states.append(
            report.read().select(lit(len(report_states)).alias("step_no"), "*")
        )

    refresh_and_record()
    for batch in load_record_batches(spark, data_dir):
        merge(table, batch, RECORD_RULE)
        refresh_and_record()
    delete_where(table, profiles.INVALID_CONDITION)
    refresh_and_record()
    return reduce(DataFrame.union, report_states)


def table_time_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the table as of the first batch's merge, after later merges and deletes."""
    table = create_profiles_table(spark, data_dir)
    records = load(spark, data_dir, "user_records")
    is_first_batch = col("batch_no") == records.agg(F.min("batch_no")).scalar()
    merge(table, records.filter(is_first_batch), RECORD_RULE)
    first_batch_snapshot_id = table.current().snapshot_id
    merge(table, records.filter(~is_first_batch), RECORD_RULE)
    delete_where(table, profiles.INVALID_CONDITION)
    return table.read(first_batch_snapshot_id)


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the snapshots from before and after merging records and deleting invalid rows."""
    table = create_profiles_table(spark, data_dir)
    base_snapshot_id = table.current().snapshot_id
    merge(table, load(spark, data_dir, "user_records"), RECORD_RULE)
    delete_where(table, profiles.INVALID_CONDITION)
    return reads.compare_snapshots(table, base_snapshot_id, table.current().snapshot_id)


def table_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back the first batch's merge and a delete of invalid rows, then merge the last batch."""
    table = create_profiles_table(spark, data_dir)
    records = load(spark, data_dir, "user_records")
    first_batch_no, last_batch_no = records.agg(
        F.min("batch_no"), F.max("batch_no")
    ).first()
    base_snapshot_id = table.current().snapshot_id
    merge(table, records.filter(col("batch_no") == first_batch_no), RECORD_RULE)
    delete_where(table, profiles.INVALID_CONDITION)
    definition.roll_back(table, base_snapshot_id)
    merge(table, records.filter(col("batch_no") == last_batch_no), RECORD_RULE)
    return table.read()


def table_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the snapshots and their row counts after a load, a delete and its rollback.

    Each row count is computed by reading the table at that snapshot.
    """
    table = create_profiles_table(spark, data_dir)
    base_snapshot_id = table.current().snapshot_id
    delete_where(table, profiles.INVALID_CONDITION)
    definition.roll_back(table, base_snapshot_id)
    snapshots = inventory.list_snapshots(table).select(
        "snapshot_id", "parent_id", "operation"
    )
    snapshot_dfs = [
        table.read(snapshot_id).select(
            lit(snapshot_id).cast("bigint").alias("snapshot_id")
        )
        for (snapshot_id,) in snapshots.select("snapshot_id").collect()
    ]
    rows = reduce(DataFrame.union, snapshot_dfs)
    row_counts = rows.groupBy("snapshot_id").agg(count("*").alias("row_count"))
    return snapshots.join(row_counts, "snapshot_id", "left").fillna({"row_count": 0})


def _count_rows_per_partition(rows: DataFrame, column: str) -> DataFrame:
    partition_expr = profiles.LAYOUT.partition_of_row()[column]
    return rows.groupBy(partition_expr.alias(column)).agg(count("*").alias("row_count"))
