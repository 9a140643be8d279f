"""A materialized daily signup report, refreshed incrementally from the profile table."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, count_distinct, count_if, when

from freshtable import profiles
from freshtable.functions.timestamps import utc_day
from freshtable.operators.rows import diff_row_counts
from freshtable.tables.commits import Change, commit, run_transaction
from freshtable.tables.layout import Layout
from freshtable.tables.log import Snapshot
from freshtable.tables.table import Table

REPORT_SCHEMA = "signup_day DATE, row_count BIGINT, user_count BIGINT, invalid_count BIGINT, mean_age DOUBLE"
REPORT_LAYOUT = Layout()


def aggregate_daily_signups(df: DataFrame) -> DataFrame:
    """Aggregate profiles by the UTC day of their version timestamp. Nulls form their own group."""
    age = col("age")
    return df.groupBy(utc_day(profiles.VERSION).alias("signup_day")).agg(
        count("*").alias("row_count"),
        count_distinct(profiles.KEY).alias("user_count"),
        count_if(age < 0).alias("invalid_count"),
        avg(when(age >= 0, age)).alias("mean_age"),
    )


def refresh_report(table: Table, report: Table) -> bool:
    """Refresh a ``REPORT_SCHEMA`` table in one commit. Return False if it is already up to date.

    The report records the last source snapshot it processed. If that snapshot is still retained,
    only days whose files have changed since are read. Otherwise the report is fully recomputed.
    """
    progress_key = f"reflects:{table.location}"

    def refresh(base: Snapshot, source: Snapshot) -> bool:
        progress = {progress_key: source.snapshot_id}
        if base.has_applied(progress):
            return False
        periods = _find_changed_periods(table, base.progress.get(progress_key), source)
        if periods is None:
            report_df = aggregate_daily_signups(table.rows(source))
        else:
            changed_df = table.rows(
                source, table.paths(source, _null_safe_isin(col("ts_day"), periods))
            )
            is_stale = _null_safe_isin(
                source.layout.period_of_day(col("signup_day")), periods
            )
            report_df = (
                report.rows(base)
                .filter(~is_stale)
                .unionByName(aggregate_daily_signups(changed_df))
            )
        replaced_files = report.files(base)
        change = Change(
            "refresh",
            report_df,
            replaces=replaced_files,
            progress=progress,
            unaffected_by=(),
        )
        commit(report, base, change)
        return True

    return run_transaction(
        table,
        lambda source: run_transaction(report, lambda base: refresh(base, source)),
    )


def _find_changed_periods(
    table: Table, old_snapshot_id: int | None, new_snapshot: Snapshot
) -> set[date | None] | None:
    """Return the start dates of periods with changed files, or None if they can't be determined."""
    if old_snapshot_id is None or old_snapshot_id < new_snapshot.oldest_retained:
        return None
    old_snapshot = table.log.read(old_snapshot_id)
    if (
        old_snapshot.layout != new_snapshot.layout
        or new_snapshot.layout.time_column != profiles.VERSION
    ):
        return None
    changed_files = diff_row_counts(
        table.files(old_snapshot), table.files(new_snapshot)
    )
    return {day for (day,) in changed_files.select("ts_day").distinct().collect()}


def _null_safe_isin(day: Column, days: set[date | None]) -> Column:
    return when(day.isNull(), None in days).otherwise(day.isin(days - {None}))
