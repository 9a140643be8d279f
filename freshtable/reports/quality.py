"""Data quality reports for profiles: column stats, topic reconciliation and linked accounts."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    coalesce,
    col,
    count,
    get,
    length,
    lit,
    max_by,
    posexplode,
    struct,
    translate,
    trim,
    unix_micros,
    when,
)
from pyspark.sql.types import StringType, StructField, TimestampType

from freshtable.operators.components import connected_components
from freshtable.operators.joins import lookup_join
from freshtable.operators.rows import Condition, is_true
from freshtable.operators.versions import VersionSpec, latest_per_key
from freshtable.sources.scratch import materialize


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its null count, exact distinct count and top value frequency.

    String columns also get a blank count and maximum length. All stats come from a single scan.
    """
    column_index = col("column")
    value = col("value")
    frequency = col("copies")
    cells = posexplode(array(*map(_to_lossless_string, df.schema))).alias(
        "column", "value"
    )
    value_counts = (
        df.select(cells).groupBy(column_index, value).agg(count("*").alias("copies"))
    )
    # A zero-count placeholder keeps each column in the report when the input is empty.
    placeholders = df.sparkSession.range(len(df.columns), numPartitions=1).select(
        col("id").cast("int"), lit(None), lit(0)
    )
    is_string = get(
        lit([isinstance(f.dataType, StringType) for f in df.schema]), column_index
    )

    def frequency_if(condition: Column) -> Column:
        return when(condition, frequency).otherwise(0)

    return (
        value_counts.union(placeholders)
        .groupBy(column_index)
        .agg(
            get(lit(df.columns), column_index).alias("column_name"),
            F.sum(frequency).alias("row_count"),
            F.sum(frequency_if(value.isNull())).alias("null_count"),
            count(value).alias("distinct_count"),
            F.max(frequency_if(value.isNotNull())).alias("top_count"),
            when(is_string, F.sum(frequency_if(trim(value) == ""))).alias(
                "blank_count"
            ),
            when(is_string, F.max(length(value))).alias("max_length"),
        )
        .drop("column")
    )


def reconcile(
    table_df: DataFrame, records: DataFrame, version_spec: VersionSpec
) -> DataFrame:
    """Compare each key's table rows with its latest record in the topic.

    ``status`` is the first match of: ``repeated`` (duplicate key in the table), ``only_topic``,
    ``only_table``, ``behind`` or ``ahead`` (table version relative to the topic), ``same``, or
    ``conflict`` (equal versions with different values).
    """
    key = version_spec.key
    version = version_spec.version
    values = struct(*(name for name in table_df.columns if name not in (key, version)))
    projected_df = records.dropna(subset=key).select(
        *table_df.columns, *version_spec.arrival
    )
    topic_state = latest_per_key(projected_df, version_spec).select(
        key, col(version).alias("topic_ts"), values.alias("topic_values")
    )
    table_state = (
        table_df.dropna(subset=key)
        .groupBy(key)
        .agg(
            F.max(version).alias("stored_ts"),
            any_value(values).alias("stored_values"),
            count("*").alias("stored_rows"),
        )
    )
    # Wrap in structs so that null compares as less than any value.
    stored_ts = struct("stored_ts")
    topic_ts = struct("topic_ts")
    status = (
        when(col("stored_rows") > 1, "repeated")
        .when(col("stored_values").isNull(), "only_topic")
        .when(col("topic_values").isNull(), "only_table")
        .when(stored_ts < topic_ts, "behind")
        .when(stored_ts > topic_ts, "ahead")
        .when(col("stored_values") == col("topic_values"), "same")
        .otherwise("conflict")
    )
    joined_df = topic_state.join(table_state, key, "full")
    return joined_df.select(key, "topic_ts", "stored_ts", status.alias("status"))


def find_last_valid_records(
    records: DataFrame, version_spec: VersionSpec, invalid: Condition
) -> DataFrame:
    """Return keys whose ``newest`` record is invalid, with their ``last_valid`` record or null."""
    record = struct(*records.columns)
    recency = version_spec.recency()
    is_invalid = is_true(invalid)
    return (
        records.dropna(subset=version_spec.key)
        .groupBy(version_spec.key)
        .agg(
            max_by(when(is_invalid, record), recency).alias("newest"),
            max_by(record, when(~is_invalid, recency)).alias("last_valid"),
        )
        .filter(col("newest").isNotNull())
    )


def find_linked_accounts(accounts: DataFrame) -> DataFrame:
    """Group ids that are linked by shared emails, directly or transitively.

    Each id is connected only to the minimum id for each of its emails, so an address shared by n
    accounts produces n edges rather than n squared. ``group_id`` is the group's minimum id.
    """
    accounts = accounts.dropna(subset="id")
    normalized_email = translate(trim("email"), ascii_uppercase, ascii_lowercase)
    account_emails = accounts.filter(col("email").contains("@")).select(
        "id", normalized_email.alias("email")
    )
    shared_emails = (
        account_emails.groupBy("email")
        .agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
        .filter(col("first_id") != col("last_id"))
    )
    edges = (
        lookup_join(account_emails, shared_emails, "email")
        .select("first_id", "id")
        .toDF("a", "b")
    )

    members = materialize(
        connected_components(edges).withColumnRenamed("node", "id"), "members"
    )
    groups = members.groupBy("component").agg(
        F.min("id").alias("group_id"), count("*").alias("group_size")
    )
    return (
        accounts.select("id")
        .distinct()
        .join(lookup_join(members, groups, "component"), "id", "left")
        .select(
            "id",
            coalesce("group_id", "id").alias("group_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )
    )


def _to_lossless_string(field: StructField) -> Column:
    """Cast a column to string without losing information.

    Timestamps use epoch microseconds because local times repeat when daylight saving time ends.
    """
    is_timestamp = isinstance(field.dataType, TimestampType)
    return (unix_micros(field.name) if is_timestamp else col(field.name)).cast("string")
