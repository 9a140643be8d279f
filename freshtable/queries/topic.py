"""Reports on the topic's message ordering, payloads, consumer progress and traffic."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from freshtable import profiles
from freshtable.operators.versions import build_version_history
from freshtable.profiles import KEY, MESSAGE_RULE, VERSION
from freshtable.queries.common import load_decoded_messages, load_messages_for_parsing
from freshtable.reports import consumer, quality, topic, traffic
from freshtable.sources.datasets import load
from freshtable.sources.parquet import write_and_reread
from freshtable.sources.scratch import scratch_location
from freshtable.sources.topics import POSITION

FORECAST_DAY = datetime(2025, 3, 14, tzinfo=UTC)


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each partition for lost, redelivered and out-of-order messages."""
    return topic.audit_offsets(load(spark, data_dir, "user_messages"))


def out_of_order_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per day how many updates arrived after a newer or equal version, and their lag."""
    return topic.summarize_arrival_order(
        load_decoded_messages(spark, data_dir, [KEY, VERSION]), KEY, VERSION
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types observed in payloads, to guide schema changes."""
    return topic.detect_schema_drift(
        load_messages_for_parsing(spark, data_dir), profiles.FIELDS
    )


def batch_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each recorded micro-batch before and after deduplication."""
    batch_offsets = load(spark, data_dir, "batch_offsets")
    return consumer.compute_batch_sizes(
        load_decoded_messages(spark, data_dir, [KEY]), batch_offsets, KEY
    )


def consumer_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the per-partition backlog that the stopped consumer must read on restart."""
    batch_offsets = load(spark, data_dir, "batch_offsets")
    return consumer.compute_backlog(
        load(spark, data_dir, "user_messages"), batch_offsets
    )


def consumer_read_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the consumer read every message exactly once."""
    batch_offsets = load(spark, data_dir, "batch_offsets")
    return consumer.audit_read_counts(
        load(spark, data_dir, "user_messages"), batch_offsets
    )


def consumer_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly latency from message timestamp to table commit."""
    batch_offsets = load(spark, data_dir, "batch_offsets")
    return consumer.compute_freshness(
        load(spark, data_dir, "user_messages"), batch_offsets
    )


def topic_table_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile table and topic by user to find missing, stale and conflicting profiles."""
    table_df = load(spark, data_dir, "user_profiles")
    return quality.reconcile(
        table_df, load_decoded_messages(spark, data_dir), MESSAGE_RULE
    )


def profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the version history that upserts discard, with validity periods (SCD Type 2)."""
    history = build_version_history(
        _load_profile_records(spark, data_dir), MESSAGE_RULE
    )
    return write_and_reread(history, scratch_location(spark, "history"))


def restore_last_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users whose latest record is invalid, with the last valid record to restore."""
    records = _load_profile_records(spark, data_dir)
    return quality.find_last_valid_records(
        records, MESSAGE_RULE, profiles.INVALID_CONDITION
    ).select(
        KEY,
        col("newest.signup_ts").alias("invalid_ts"),
        col("newest.age").alias("invalid_age"),
        col("last_valid").isNotNull().alias("restorable"),
        *(f"last_valid.{name}" for name in profiles.FIELDS if name != KEY),
    )


def approx_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct users, to predict merge sizes and table growth."""
    estimates = traffic.estimate_distinct_keys_by_day(
        load_decoded_messages(spark, data_dir, [KEY]), KEY
    )
    return estimates.withColumnsRenamed(
        {"day_keys": "day_users", "keys_so_far": "users_so_far"}
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys: users who each account for at least 1% of messages."""
    return traffic.find_hot_keys(
        load_decoded_messages(spark, data_dir, [KEY]), KEY, share=0.01
    )


def approx_lateness_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily quantiles of the delay from version timestamp to arrival in the topic."""
    return traffic.estimate_lateness_quantiles(
        load_decoded_messages(spark, data_dir, [VERSION]), VERSION
    )


def traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast hourly volume for ``FORECAST_DAY``, to size ingestion and find off-peak hours."""
    return traffic.forecast_hourly_traffic(
        load(spark, data_dir, "user_messages"), FORECAST_DAY
    )


def _load_profile_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_decoded_messages(spark, data_dir).select(*POSITION, *profiles.FIELDS)
