"""Tests for how ingestion work is distributed across tasks."""

from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, sha2, spark_partition_id
from freshtable.session import scoped_settings
from freshtable.sources.topics import repartition_if_needed
from freshtable.streaming.sinks import start_foreach_batch
from freshtable.tables.writes import append, merge
from tests.builders import march_day
from tests.comparison import collect_rows

SMALL_SPLIT_SETTINGS = {"spark.sql.files.maxPartitionBytes": "16k"}


def count_rows_per_partition(df: DataFrame) -> list[int]:
    return [
        count for _, count in collect_rows(df.groupBy(spark_partition_id()).count())
    ]


def make_incompressible_messages(spark, count: int) -> DataFrame:
    """Generate a single partition of messages whose values compress poorly."""
    return spark.range(count, numPartitions=1).select(
        col("id").alias("msg_offset"),
        lit(0).cast("bigint").alias("msg_partition"),
        lit(march_day(1)).alias("msg_ts"),
        lit(None).cast("binary").alias("msg_key"),
        sha2(col("id").cast("string"), 512).cast("binary").alias("msg_value"),
    )


def make_incompressible_records(
    spark, start: int, end: int, version_day: float
) -> DataFrame:
    """Generate user records for a single day, with names that compress poorly."""
    key = col("id").cast("string")
    return spark.range(start, end).select(
        col("id").alias("record_id"),
        key.alias("id"),
        sha2(key, 512).alias("name"),
        lit("user@example.com").alias("email"),
        lit(march_day(version_day)).alias("signup_ts"),
        lit(30).alias("age"),
    )


def test_single_row_group_file_is_repartitioned_across_all_cores(
    spark, topic, checkpoint
):
    pq.write_table(
        make_incompressible_messages(spark, 4000).toArrow(),
        f"{topic.location}/backlog.parquet",
    )
    partition_sizes = []

    def record_partition_sizes(messages_df: DataFrame) -> None:
        partition_sizes.append(
            count_rows_per_partition(repartition_if_needed(messages_df))
        )

    with scoped_settings(spark, SMALL_SPLIT_SETTINGS):
        record_partition_sizes(topic.read())
        start_foreach_batch(
            topic.stream(), lambda batch: record_partition_sizes(batch.rows), checkpoint
        ).awaitTermination()
    assert partition_sizes == [[500] * 8] * 2


def test_skips_repartition_with_one_file_per_core(spark, topic):
    topic.deliver(make_incompressible_messages(spark, 80).repartition(8))
    messages_df = topic.read()
    assert repartition_if_needed(messages_df) is messages_df


def test_large_delivery_is_read_by_multiple_tasks(spark, topic):
    topic.deliver(make_incompressible_messages(spark, 120_000))
    partition_sizes = count_rows_per_partition(topic.read())
    assert sum(partition_sizes) == 120_000 and max(partition_sizes) < 60_000
