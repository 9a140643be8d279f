"""A partitioned Parquet table with atomic commits.

    <location>/data/<write>/ts_day=<day>/key_bucket=<n>/*.parquet   immutable data files
    <location>/lists/<list>/*.parquet                               one row per live data file
    <location>/log/<entry>/entry.json                               points to the current file list

A job writes new data files and the next file list with Spark, and then appends a log entry (see
``freshtable.tables.commits``). Readers use the latest entry, so they never see uncommitted files
from a failed job.
"""

from collections.abc import Callable, Collection
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, substring_index
from pyspark.sql.types import DateType, IntegerType, LongType, StringType, StructType

from freshtable.sources.parquet import empty_dataframe, read_files
from freshtable.sources.storage import Storage
from freshtable.tables.log import CommitLog, Snapshot

DATA_DIR = "data"
FILE_LISTS_DIR = "lists"

# Column added by ``Table.scan`` with each row's source file path.
FILE_COLUMN = "_file"

# ts_day is the first day of a file's time partition, regardless of partition granularity.
FILE_LIST_SCHEMA = (
    StructType()
    .add("file_path", StringType())
    .add("file_size", LongType())
    .add("record_count", LongType())
    .add("ts_day", DateType())
    .add("key_bucket", IntegerType())
    .add("min_key_hash", LongType())
    .add("max_key_hash", LongType())
)

Clock = Callable[[], datetime]


def utc_now() -> datetime:
    return datetime.now(UTC)


class Table:
    """A handle to the table at a location. Each read sees all commits made before it."""

    def __init__(self, spark: SparkSession, location: str, clock: Clock = utc_now):
        if not location:
            raise ValueError("A table location is required")
        self.spark = spark
        self.clock = clock
        self.storage = Storage(spark, location)
        self.location = self.storage.root
        self.log = CommitLog(self.storage)

    def in_session(self, spark: SparkSession) -> "Table":
        """Return a handle to the same table for use with another session's DataFrames."""
        return Table(spark, self.location, self.clock)

    def current(self) -> Snapshot:
        """Return the latest snapshot, or raise ``FileNotFoundError`` if there is no table."""
        snapshot = self.log.latest()
        if snapshot is None:
            raise FileNotFoundError(f"There is no table at {self.location}")
        return snapshot

    def snapshot(self, snapshot_id: int) -> Snapshot:
        """Return a retained snapshot, or raise ``LookupError`` if it is unknown or expired."""
        current = self.current()
        if current.oldest_retained <= snapshot_id <= current.snapshot_id:
            snapshot = self.log.read(snapshot_id)
            if snapshot.snapshot_id == snapshot_id:
                return snapshot
        raise LookupError(
            f"{self.location} has no snapshot {snapshot_id}, or it has expired"
        )

    def read(self, snapshot_id: int | None = None) -> DataFrame:
        """Read the table as of a retained snapshot, defaulting to the latest."""
        snapshot = self.current() if snapshot_id is None else self.snapshot(snapshot_id)
        return self.rows(snapshot).select(*snapshot.schema.names)

    def files(self, snapshot: Snapshot) -> DataFrame:
        """Return a snapshot's file list as a DataFrame with ``FILE_LIST_SCHEMA``."""
        if snapshot.list_path is None:
            return empty_dataframe(self.spark, FILE_LIST_SCHEMA)
        return read_files(
            self.spark, [self.storage.pattern(snapshot.list_path)], FILE_LIST_SCHEMA
        )

    def paths(self, snapshot: Snapshot, file_filter: Column | None = None) -> list[str]:
        """Return a snapshot's data file paths, optionally filtered by a file list predicate."""
        return list(self.file_sizes(snapshot, file_filter))

    def file_sizes(
        self,
        snapshot: Snapshot,
        file_filter: Column | None = None,
        keys: DataFrame | None = None,
    ) -> dict[str, int]:
        """Like ``paths``, but include file sizes and prune files that cannot match ``keys``.

        ``keys`` holds one column of the table and must be small enough to broadcast. Spark plans
        each file scan from a single list of paths, so the paths are collected to the driver here.
        """
        if snapshot.list_path is None:
            return {}
        files = self.files(snapshot)
        layout = snapshot.layout
        if file_filter is not None:
            files = files.filter(file_filter)
        if keys is not None and keys.columns == [layout.key]:
            lookup_keys = broadcast(keys.toDF("_wanted"))
            files = files.join(
                lookup_keys, layout.may_hold_key(col("_wanted")), "left_semi"
            )
        return dict(files.select("file_path", "file_size").collect())

    def rows(
        self, snapshot: Snapshot, paths: Collection[str] | None = None
    ) -> DataFrame:
        """Read all of a snapshot's data files, or only ``paths``, including hidden columns."""
        if paths is None:
            paths = self.paths(snapshot)
        if not paths:
            return empty_dataframe(self.spark, snapshot.stored_schema)
        return read_files(
            self.spark, map(self.storage.pattern, paths), snapshot.stored_schema
        )

    def scan(
        self, snapshot: Snapshot, paths: Collection[str] | None = None
    ) -> DataFrame:
        """Like ``rows``, but add each row's source file path as ``FILE_COLUMN``."""
        if paths is None:
            paths = self.paths(snapshot)
        path = relative_path("_metadata.file_path") if paths else lit("")
        return self.rows(snapshot, paths).withColumn(FILE_COLUMN, path)


def relative_path(url_column: str) -> Column:
    """Convert a column of data file URLs to paths relative to the table location.

    Spark URL-encodes file paths, but the last five segments never contain characters to encode.
    """
    return substring_index(url_column, "/", -5)
