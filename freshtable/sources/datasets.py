"""Input datasets for the built-in queries, each stored at ``<folder>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from freshtable.sources.storage import escape_glob
from freshtable.sources.topics import MESSAGE_SCHEMA

_PROFILE_SCHEMA = "id STRING, name STRING, email STRING, signup_ts TIMESTAMP, age INT"

SCHEMAS = {
    # Raw topic messages as consumed, including redeliveries.
    "user_messages": MESSAGE_SCHEMA,
    # Consumer progress: the offset range read per micro-batch and topic partition.
    "batch_offsets": (
        "batch_id BIGINT, msg_partition BIGINT, start_offset BIGINT, end_offset BIGINT,"
        " planned_at TIMESTAMP, committed_at TIMESTAMP"
    ),
    # Typed change records from a source system, in numbered batches.
    "user_records": f"record_id BIGINT, batch_no INT, {_PROFILE_SCHEMA}",
    # The stored profiles before those changes are applied.
    "user_profiles": _PROFILE_SCHEMA,
    # Profiles from before signup_ts and age were added.
    "legacy_profiles": "id STRING, name STRING, email STRING",
    # A warehouse's commit log, the data files of each snapshot, and a listing of its storage.
    "table_snapshots": (
        "snapshot_id BIGINT, table_name STRING, parent_id BIGINT, committed_at TIMESTAMP,"
        " operation STRING, list_path STRING"
    ),
    "snapshot_files": (
        "snapshot_id BIGINT, file_path STRING, file_size BIGINT, record_count BIGINT,"
        " ts_day DATE, key_bucket INT"
    ),
    "storage_objects": "file_path STRING, file_size BIGINT, modified_at TIMESTAMP",
}


def dataset_location(folder: str, name: str) -> str:
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a dataset with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        escape_glob(dataset_location(folder, name))
    )
