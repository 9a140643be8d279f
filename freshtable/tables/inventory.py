"""Table metadata as DataFrames, with the schemas that ``freshtable.plans`` expects."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, regexp_extract
from pyspark.sql.types import LongType, StructField, StructType

from freshtable.operators.joins import lookup_join
from freshtable.plans.snapshots import compute_file_churn
from freshtable.plans.storage import find_missing_or_mismatched_files
from freshtable.sources.parquet import empty_dataframe, read_files
from freshtable.tables.log import Snapshot, entry_path
from freshtable.tables.table import DATA_DIR, FILE_LIST_SCHEMA, FILE_LISTS_DIR, Table

_ENTRY_SCHEMA = (
    "entry BIGINT, snapshot_id BIGINT, parent_id BIGINT, committed_at TIMESTAMP,"
    " operation STRING, list_path STRING"
)

# A killed job leaves files in hidden directories, which Spark skips unless given explicitly.
_TEMPORARY_DIR_GLOB = f"{{{DATA_DIR},{FILE_LISTS_DIR}}}/*/_temporary/*"
_OUTPUT_DIR_PATTERNS = (
    DATA_DIR,
    FILE_LISTS_DIR,
    _TEMPORARY_DIR_GLOB,
    f"{_TEMPORARY_DIR_GLOB}/_temporary/*",
)


def list_snapshots(table: Table, as_of: Snapshot | None = None) -> DataFrame:
    """Return the snapshots retained at log entry ``as_of``, which defaults to the latest."""
    as_of = as_of or table.current()
    entry_paths = map(entry_path, range(as_of.oldest_retained, as_of.snapshot_id + 1))
    return (
        read_files(
            table.spark, map(table.storage.pattern, entry_paths), _ENTRY_SCHEMA, "json"
        )
        .filter(col("snapshot_id") == col("entry"))
        .select(
            "snapshot_id",
            lit(table.location.rpartition("/")[2]).alias("table_name"),
            "parent_id",
            "committed_at",
            "operation",
            "list_path",
        )
    )


def snapshot_files(table: Table, snapshots: DataFrame) -> DataFrame:
    """Return one row per live data file in each of the given snapshots."""
    list_paths = {
        row.list_path for row in snapshots.select("list_path").dropna().collect()
    }
    if not list_paths:
        schema = StructType([StructField("snapshot_id", LongType()), *FILE_LIST_SCHEMA])
        return empty_dataframe(table.spark, schema)
    file_entries = read_files(
        table.spark, map(table.storage.pattern, list_paths), FILE_LIST_SCHEMA
    )
    list_path = regexp_extract(
        "_metadata.file_path", f"({FILE_LISTS_DIR}/[^/]+)/[^/]+$", 1
    )
    files = lookup_join(
        file_entries.withColumn("list_path", list_path), snapshots, "list_path"
    )
    return files.select("snapshot_id", *FILE_LIST_SCHEMA.names)


def history(table: Table) -> DataFrame:
    """Return each retained snapshot with its row count and the files it added and removed."""
    snapshots = list_snapshots(table)
    files = snapshot_files(table, snapshots)
    row_counts = files.groupBy("snapshot_id").agg(
        F.sum("record_count").alias("row_count")
    )
    return (
        snapshots.select("snapshot_id", "parent_id", "committed_at")
        .join(compute_file_churn(snapshots, files).drop("table_name"), "snapshot_id")
        .join(row_counts, "snapshot_id", "left")
        .fillna({"row_count": 0})
    )


def storage_objects(table: Table) -> DataFrame:
    """Return all data files and file lists in the table directory, including uncommitted ones."""
    dir_patterns = map(
        table.storage.pattern, filter(table.storage.has_match, _OUTPUT_DIR_PATTERNS)
    )
    path = regexp_extract("path", f"^.*/(({DATA_DIR}|{FILE_LISTS_DIR})/.+)$", 1)
    return read_files(
        table.spark, dir_patterns, None, "binaryFile", ignoreMissingFiles=True
    ).select(
        path.alias("file_path"),
        col("length").alias("file_size"),
        col("modificationTime").alias("modified_at"),
    )


def damaged_files(table: Table) -> DataFrame:
    """Return data files in retained snapshots that are missing from storage or differ in size."""
    snapshots = list_snapshots(table)
    files = snapshot_files(table, snapshots)
    return find_missing_or_mismatched_files(
        snapshots, files, storage_objects(table)
    ).drop("table_name")


def read_all_data_files(table: Table) -> DataFrame:
    """Read every data file in the table directory, to verify that rows were physically deleted."""
    schema = table.current().schema
    if not table.storage.exists(DATA_DIR):
        return empty_dataframe(table.spark, schema)
    return read_files(table.spark, [table.storage.pattern(DATA_DIR)], schema)
