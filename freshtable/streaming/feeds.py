"""Streams derived from a topic: a raw archive, a deduplicated feed, and hourly health metrics."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    expr,
    format_string,
    lit,
    nvl,
    octet_length,
    sha2,
    unhex,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from freshtable import profiles
from freshtable.functions.timestamps import utc_day, utc_hour
from freshtable.operators.merge import MergeRule
from freshtable.operators.messages import decode_messages
from freshtable.session import scoped_settings
from freshtable.sources.parquet import TIMESTAMP_SETTINGS
from freshtable.sources.storage import escape_glob
from freshtable.sources.topics import MESSAGE_SCHEMA, Topic
from freshtable.streaming.sinks import MicroBatch, start_foreach_batch, start_stream
from freshtable.tables.layout import Layout
from freshtable.tables.table import Table
from freshtable.tables.writes import merge

HEALTH_SCHEMA = (
    "hour_start TIMESTAMP, row_count BIGINT, value_bytes BIGINT, no_id_count BIGINT,"
    " undated_count BIGINT, invalid_count BIGINT"
)
HEALTH_LAYOUT = Layout(time_column="hour_start", period="month")

_DIGEST_COLUMN = "_digest"
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start_archive(
    topic: Topic, location: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Append every delivered row, undecoded and exactly once, partitioned by ``msg_day``."""
    messages = topic.stream().withColumn("msg_day", utc_day("msg_ts"))
    writer = (
        messages.writeStream.format("parquet")
        .partitionBy("msg_day")
        .option("path", location)
    )
    with scoped_settings(topic.spark, TIMESTAMP_SETTINGS):
        return start_stream(writer, checkpoint, interval)


def read_archive(spark: SparkSession, location: str) -> DataFrame:
    """Read the archived messages. Filtering on ``msg_day`` enables partition pruning."""
    return spark.read.schema(f"{MESSAGE_SCHEMA}, msg_day DATE").parquet(
        escape_glob(location)
    )


def start_deduplication(
    topic: Topic, location: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Write messages deduplicated by key and value, no matter how late a duplicate arrives.

    The state store holds one digest per key-value pair instead of the raw bytes. It lives on the
    executors' disks and is backed by the checkpoint. The output can be read as a ``FolderTopic``.
    """
    hashed_df = topic.stream().withColumn(_DIGEST_COLUMN, _key_value_digest())
    deduplicated_df = (
        _deduplicate_within_arrow_batches(hashed_df)
        .dropDuplicates([_DIGEST_COLUMN])
        .drop(_DIGEST_COLUMN)
    )
    writer = deduplicated_df.writeStream.format("parquet").option("path", location)
    with scoped_settings(
        topic.spark, {**TIMESTAMP_SETTINGS, **_ROCKSDB_STATE_SETTINGS}
    ):
        return start_stream(writer, checkpoint, interval)


def compute_hourly_health(messages: DataFrame) -> DataFrame:
    """Count rows, payload bytes, and null-key, null-version and invalid records per UTC hour."""
    return (
        decode_messages(messages, profiles.SCHEMA)
        .groupBy(utc_hour("msg_ts").alias("hour_start"))
        .agg(
            count("*").alias("row_count"),
            F.sum(zeroifnull(octet_length("msg_value"))).alias("value_bytes"),
            count_if(col(profiles.KEY).isNull()).alias("no_id_count"),
            count_if(col(profiles.VERSION).isNull()).alias("undated_count"),
            count_if(expr(profiles.INVALID_CONDITION)).alias("invalid_count"),
        )
    )


def start_health_monitor(
    topic: Topic, table: Table, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert streaming ``compute_hourly_health`` results into a table with ``HEALTH_SCHEMA``."""
    # An hour's row count only increases, so it serves as the version and makes replays idempotent.
    rule = MergeRule(key="hour_start", version="row_count")

    def upsert_batch(batch: MicroBatch) -> None:
        merge(table.in_session(batch.rows.sparkSession), batch.rows, rule)

    # Few state store partitions are needed: tasks pre-aggregate, and state is one row per hour.
    with scoped_settings(topic.spark, {"spark.sql.shuffle.partitions": "4"}):
        return start_foreach_batch(
            compute_hourly_health(topic.stream()),
            upsert_batch,
            checkpoint,
            interval,
            "update",
        )


def _deduplicate_within_arrow_batches(hashed_df: DataFrame) -> DataFrame:
    """Keep one row per digest from each Arrow batch.

    On a stream, ``dropDuplicates`` shuffles every row. Deduplicating locally first prevents a
    heavily duplicated message from overloading a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = batch[_DIGEST_COLUMN].dictionary_encode().indices.to_numpy()
            yield batch.take(np.unique(codes, return_index=True)[1])

    return hashed_df.mapInArrow(deduplicate_batches, hashed_df.schema)


def _key_value_digest() -> Column:
    """Return the SHA-256 digest of the message key and value.

    A length prefix distinguishes null from empty and makes the key-value boundary unambiguous.
    """
    parts = [col("msg_key"), col("msg_value")]
    length_prefix = format_string(
        "%d,%d,", *(nvl(octet_length(part), lit(-1)) for part in parts)
    )
    content = concat(
        length_prefix.cast("binary"), *(nvl(part, lit(b"")) for part in parts)
    )
    return unhex(sha2(content, 256))
