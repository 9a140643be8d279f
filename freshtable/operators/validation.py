"""Validate profile messages and report why invalid ones are rejected."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, octet_length, when, zeroifnull
from pyspark.sql.types import StructType

from freshtable import profiles
from freshtable.functions import payloads
from freshtable.functions.timestamps import parse_lenient_timestamp
from freshtable.operators.messages import (
    PAYLOAD,
    decode_messages,
    parse_messages,
    with_typed_fields,
)
from freshtable.operators.rows import is_true
from freshtable.sources.parquet import write_and_reread
from freshtable.sources.topics import POSITION


def validate_messages(
    messages: DataFrame, schema: StructType = profiles.SCHEMA
) -> DataFrame:
    """Decode messages and add ``reason``: the first failed check, or null if the message is valid.

    ``schema`` must include all profile fields. Raw bytes are kept only for invalid messages.
    """
    reason = (
        when(zeroifnull(octet_length("msg_value")) == 0, "no_value")
        .when(col(PAYLOAD).isNull(), "not_object")
        .when(col("id").isNull(), "no_id")
        .when(~_is_present("signup_ts"), "no_timestamp")
        .when(_is_unparseable("signup_ts"), "bad_timestamp")
        .when(_is_unparseable("age"), "bad_age")
        .when(expr(profiles.INVALID_CONDITION), "negative_age")
    )
    validated = (
        _decode_with_payload(messages, schema)
        .withColumn("reason", reason)
        .drop(PAYLOAD)
    )
    is_invalid = col("reason").isNotNull()
    return validated.withColumns(
        {c: when(is_invalid, col(c)) for c in ("msg_key", "msg_value")}
    )


def quarantine_messages(
    messages: DataFrame, location: str
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate messages and write them to a new location, partitioned by validation result.

    A single write produces both partitions, so each message lands in exactly one. Returns the
    valid records, and the quarantined messages with their rejection reason and raw bytes.
    """
    status = when(col("reason").isNull(), "sound").otherwise("quarantined")
    validated = validate_messages(messages.distinct()).withColumn("verdict", status)
    written = write_and_reread(validated, location, partition_by=["verdict"])
    valid = written.filter(col("verdict") == "sound").select(
        *POSITION, *profiles.FIELDS
    )
    return valid, written.filter(col("verdict") == "quarantined").drop("verdict")


def recover_timestamps(messages: DataFrame) -> DataFrame:
    """Return messages whose ``signup_text`` fails decoding, with a leniently parsed timestamp."""
    recovered = _with_recovered_timestamp(
        messages, profiles.select_schema("id", "signup_ts")
    )
    return recovered.select(*POSITION, "id", "signup_text", "recovered_ts").distinct()


def recover_quarantined_records(quarantined: DataFrame) -> DataFrame:
    """Recover records whose only error is a malformed timestamp that lenient parsing accepts."""
    has_other_error = (
        col("id").isNull()
        | _is_unparseable("age")
        | is_true(profiles.INVALID_CONDITION)
    )
    return (
        _with_recovered_timestamp(
            quarantined.select(*POSITION, "msg_value"), profiles.SCHEMA
        )
        .filter(col("recovered_ts").isNotNull() & ~has_other_error)
        .withColumn("signup_ts", col("recovered_ts"))
        .select(*POSITION, *profiles.FIELDS)
    )


def find_key_mismatches(messages: DataFrame) -> DataFrame:
    """Find messages whose key differs from the payload id, which breaks per-user ordering."""
    key = col("msg_key")
    expected_key = payloads.encode_key(col("id"))
    mismatch_type = (
        when(key.isNull(), "key_missing")
        .when(expected_key.isNull(), "id_missing")
        .otherwise("different")
    )
    return (
        decode_messages(messages, profiles.select_schema("id"))
        .filter(~key.eqNullSafe(expected_key))
        .select(
            *POSITION, "id", F.hex(key).alias("key_hex"), mismatch_type.alias("problem")
        )
        .distinct()
    )


def _with_recovered_timestamp(messages: DataFrame, schema: StructType) -> DataFrame:
    return (
        _decode_with_payload(messages, schema)
        .filter(_is_unparseable("signup_ts"))
        .withColumn("signup_text", col(PAYLOAD)["signup_ts"])
        .withColumn("recovered_ts", parse_lenient_timestamp(col("signup_text")))
    )


def _decode_with_payload(messages: DataFrame, schema: StructType) -> DataFrame:
    return with_typed_fields(parse_messages(messages, schema), schema)


def _is_present(field_name: str) -> Column:
    return payloads.has_non_null_field(col(PAYLOAD), profiles.SCHEMA[field_name])


def _is_unparseable(field_name: str) -> Column:
    return _is_present(field_name) & col(field_name).isNull()
