"""Compute the result of a sequence of merges for all batches at once.

Merging batch by batch requires a table scan per batch. Under the default ``MergeRule``, however,
a target row tracks the running maximum of its key's versions, and a row with a null version never
changes. Any number of batches can therefore be evaluated with a fixed number of shuffles. Batches
are identified by an integer column and applied in ascending order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    count_if,
    first,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from freshtable.operators.joins import lookup_join
from freshtable.operators.versions import VersionSpec, latest_per_key
from freshtable.sources.scratch import materialize


def replay_batches(records: DataFrame, spec: VersionSpec, batch_col: str) -> DataFrame:
    """Return the records that result from merging all batches into an empty table."""
    key, version = col(spec.key), spec.version
    record = struct(*records.columns)
    batch_priority = bitwise_not(batch_col)
    # Null keys never match, so they form a separate group in each batch.
    candidates = records.groupBy(key, when(key.isNull(), col(batch_col))).agg(
        max_by(record, struct(batch_priority, spec.recency())).alias("first"),
        max_by(record, struct(version, batch_priority, spec.recency())).alias("newest"),
    )
    final_row = when(col("first")[version].isNull(), col("first")).otherwise(
        col("newest")
    )
    return candidates.select(final_row.alias("survivor")).select("survivor.*")


def batch_metrics(
    target: DataFrame, records: DataFrame, spec: VersionSpec, batch_col: str
) -> DataFrame:
    """Return merge metrics for each batch.

    Reports the number of records received, remaining after deduplication (``winners``), inserted,
    updated and ignored, along with the table's row count after the batch.
    """
    key, version = spec.key, spec.version
    projected = records.select(batch_col, *spec.columns)
    target_keys = target.groupBy(key).agg(
        F.min(version).alias("_oldest"), count("*").alias("_stored_rows")
    )
    key_exists = col("_stored_rows").isNotNull()
    initial_version = when(key_exists, col("_oldest")).otherwise(col("_first_version"))
    is_update = col("_is_peak") & (col("_new")[version] > initial_version)
    counts = (
        _rank_winners_across_batches(projected, spec, batch_col, [version])
        .join(target_keys, key, "left")
        .groupBy(batch_col)
        .agg(
            F.sum("_received").alias("received"),
            count("*").alias("winners"),
            count_if(col("_is_first") & ~key_exists).alias("inserted"),
            count_if(is_update).alias("updated"),
        )
    )
    cumulative_inserts = F.sum("inserted").over(Window.orderBy(batch_col))
    return counts.select(
        "*",
        (col("winners") - col("inserted") - col("updated")).alias("ignored"),
        (target.agg(count("*")).scalar() + cumulative_inserts).alias("table_rows"),
    )


def change_feed(
    target: DataFrame, records: DataFrame, spec: VersionSpec, batch_col: str
) -> DataFrame:
    """Return each batch's row-level inserts and updates, with prior values in ``old_`` columns."""
    key, version = spec.key, spec.version
    value_cols = [name for name in target.columns if name != key]
    ranked = _rank_winners_across_batches(records, spec, batch_col, value_cols)
    candidates = materialize(ranked.filter("_is_first OR _is_peak"), "winners")
    is_first = col("_is_first")
    prev_max = col("_peak")

    def to_changes(df: DataFrame, change_type: Column, old_row: Column) -> DataFrame:
        old_values = (old_row[name].alias(f"old_{name}") for name in value_cols)
        return df.select(
            batch_col, change_type.alias("change_type"), key, "_new.*", *old_values
        )

    # A new key is inserted once, then updated by each new maximum unless its first version is null.
    new_key_rows = candidates.join(
        target.select(key).distinct(), key, "left_anti"
    ).filter(is_first | col("_first_version").isNotNull())
    # An existing row is updated by each new maximum version that exceeds its initial version.
    target_updates = lookup_join(target, candidates.filter("_is_peak"), key).filter(
        col("_new")[version] > col(version)
    )
    preimage = when(prev_max[version] > col(version), prev_max).otherwise(
        struct(*value_cols)
    )
    return to_changes(
        new_key_rows, when(is_first, "insert").otherwise("update"), prev_max
    ).union(to_changes(target_updates, lit("update"), preimage))


def _rank_winners_across_batches(
    records: DataFrame, spec: VersionSpec, batch_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Compare each batch's latest record per key with that key's records from earlier batches.

    ``_new`` holds the record's ``value_cols``. ``_peak`` holds those of the earlier record with the
    highest version, with ties going to the earliest batch. ``_is_peak`` is true if the current
    record is newer than ``_peak``. Each window has one row per batch, even for hot keys.
    """
    key = col(spec.key)
    version = col(spec.version)
    key_window = Window.partitionBy(key).orderBy(batch_col)
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    max_record = max_by(struct(*value_cols), struct(version, bitwise_not(batch_col)))
    latest = latest_per_key(
        records, spec, within=[batch_col], count_as="_received"
    ).select(
        key,
        batch_col,
        "_received",
        struct(*value_cols).alias("_new"),
        (key.isNull() | (row_number().over(key_window) == 1)).alias("_is_first"),
        first(version).over(key_window).alias("_first_version"),
        when(key.isNotNull(), max_record.over(preceding_window)).alias("_peak"),
    )
    new_version, prev_max_version = (
        col(name)[spec.version] for name in ("_new", "_peak")
    )
    is_newer = coalesce(new_version > prev_max_version, new_version.isNotNull())
    return latest.withColumn("_is_peak", key.isNotNull() & is_newer)
