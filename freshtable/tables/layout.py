"""A table's partitioning and bucketing scheme."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, regexp_extract, trunc
from pyspark.sql.types import StructType, TimestampType

from freshtable.functions.buckets import hash_bucket, key_hash
from freshtable.functions.timestamps import utc_day
from freshtable.plans.compaction import TARGET_FILE_BYTES

BUCKET_COLUMN = "key_bucket"
PERIODS = ("day", "week", "month", "year")


@dataclass(frozen=True)
class Layout:
    """Partition by the UTC ``period`` of a timestamp column and by hash buckets of a key.

    Both columns are optional. An omitted column or a null value gives a null partition value.
    Large partitions are split into files of about ``file_bytes``, each covering its own range of
    key hashes.
    """

    time_column: str | None = None
    key: str | None = None
    buckets: int = 16
    period: str = "day"
    file_bytes: int = TARGET_FILE_BYTES

    def __post_init__(self):
        if self.period not in PERIODS:
            raise ValueError(
                f"The period must be one of {PERIODS}, not {self.period!r}"
            )
        if self.buckets < 1:
            raise ValueError("A layout needs at least one bucket")
        if self.file_bytes < 1:
            raise ValueError("The size of a file must be positive")

    @property
    def period_column(self) -> str:
        return f"ts_{self.period}"

    def check(self, schema: StructType) -> None:
        """Raise ``ValueError`` if the schema is not valid for this layout."""
        names = [name.lower() for name in schema.names]
        for name in names:
            if not name.isidentifier():
                raise ValueError(f"The column name {name!r} is not a plain word")
            if name.startswith("_") or name in (self.period_column, BUCKET_COLUMN):
                raise ValueError(f"The column name {name!r} is reserved")
            if names.count(name) > 1:
                raise ValueError(f"The column {name!r} is declared twice")
        for name in (self.time_column, self.key):
            if name and name not in schema.names:
                raise ValueError(f"The layout uses {name!r}, which is not a column")
        if self.time_column and schema[self.time_column].dataType != TimestampType():
            raise ValueError(f"The layout needs {self.time_column!r} to be a TIMESTAMP")

    def period_of(self, timestamp: Column) -> Column:
        """Return the start date of the period that contains ``timestamp``."""
        return self.period_of_day(utc_day(timestamp))

    def period_of_day(self, day: Column) -> Column:
        return day if self.period == "day" else trunc(day, self.period)

    def bucket_of(self, key: Column) -> Column:
        return hash_bucket(key, self.buckets)

    def may_hold(self, column: str, buckets: Collection[int | Column]) -> Column:
        """Build a file filter for ``buckets``; it matches all files if ``column`` isn't the key."""
        return (
            col(BUCKET_COLUMN).isin(list(buckets)) if column == self.key else lit(True)
        )

    def may_hold_key(self, key: Column) -> Column:
        """Build a file filter for ``key`` using each file's bucket and hash range, if present."""
        in_range = key_hash(key).between(col("min_key_hash"), col("max_key_hash"))
        return (col(BUCKET_COLUMN) == self.bucket_of(key)) & coalesce(
            in_range, lit(True)
        )

    def key_hash_of_row(self) -> Column:
        return key_hash(col(self.key) if self.key else lit(None))

    def partition_of_row(self) -> dict[str, Column]:
        """Return the partition columns, computed from a row's values."""
        timestamp = (
            col(self.time_column) if self.time_column else lit(None).cast("timestamp")
        )
        key = col(self.key) if self.key else lit(None)
        return {
            self.period_column: self.period_of(timestamp),
            BUCKET_COLUMN: self.bucket_of(key),
        }

    def partition_of_file(self, path: Column) -> dict[str, Column]:
        """Return the partition columns, parsed from a Hive-style file path."""
        return {
            name: regexp_extract(path, f"/{name}=([^/]+)/", 1).try_cast(data_type)
            for name, data_type in (
                (self.period_column, "date"),
                (BUCKET_COLUMN, "int"),
            )
        }
