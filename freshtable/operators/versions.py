"""Deduplicate, rank and build the history of versioned records."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bitwise_not, col, count, lit, max_by, struct

from freshtable.operators import running
from freshtable.sources.scratch import materialize


@dataclass(frozen=True)
class VersionSpec:
    """The ordering that determines the latest record for a key.

    The highest ``version`` wins, with null treated as oldest. Ties go to the earliest record by
    the ``arrival`` columns, which must be non-null integers. Without a version column, records
    are ordered by arrival alone.
    """

    key: str
    version: str | None
    arrival: tuple[str, ...] = ()

    def __post_init__(self):
        if not (self.version or self.arrival):
            raise ValueError(
                "Records need a version column or arrival columns to be ordered"
            )

    @property
    def columns(self) -> list[str]:
        """The columns used to group and order records."""
        return [name for name in (self.key, self.version, *self.arrival) if name]

    def recency(self) -> Column:
        """Return a sort key that is highest for the latest record."""
        version = [col(self.version)] if self.version else []
        return struct(
            *version, *(bitwise_not(name).alias(name) for name in self.arrival)
        )


def latest_per_key(
    records: DataFrame,
    spec: VersionSpec,
    within: Sequence[str] = (),
    count_as: str | None = None,
) -> DataFrame:
    """Return the latest full record for each combination of key and ``within`` columns.

    Null keys form one group. ``count_as`` names an optional column for the group size. Partial
    aggregation means a hot key shuffles only one row per task.
    """
    group_cols = [*within, spec.key]
    value_cols = [name for name in records.columns if name not in group_cols]
    latest = records.groupBy(*group_cols).agg(
        max_by(struct(*value_cols), spec.recency()).alias("_newest"),
        count("*").alias("_count"),
    )
    columns = [
        name if name in group_cols else f"_newest.{name}" for name in records.columns
    ]
    return latest.select(
        *columns, *([col("_count").alias(count_as)] if count_as else [])
    )


def rank_versions(records: DataFrame, spec: VersionSpec) -> DataFrame:
    """Add ``version_rank`` within each key, starting at 1 for the latest record."""
    ranked = running.with_running_aggregate(
        records,
        "version_rank",
        running.SUM,
        lit(1),
        key=col(spec.key),
        order=spec.recency(),
        descending=True,
    )
    return ranked.withColumn("version_rank", col("version_rank") + 1)


def build_version_history(records: DataFrame, spec: VersionSpec) -> DataFrame:
    """Build an SCD Type 2 history: one row per key and version, valid until the next version.

    Records with a null key or version are dropped.
    """
    key, version = spec.key, spec.version
    versions = latest_per_key(
        records.dropna(subset=[key, version]), spec, within=[version]
    )
    versions = materialize(versions.drop(*spec.arrival), "versions")
    history = running.with_running_aggregate(
        versions,
        "valid_to",
        running.MIN,
        col(version),
        key=col(key),
        order=col(version),
        descending=True,
    )
    return history.select(
        key,
        col(version).alias("valid_from"),
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
        *(name for name in versions.columns if name not in (key, version)),
    )
