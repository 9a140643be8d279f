"""Encoding, publishing, decoding and validating profile messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, is_valid_utf8, when
from pyspark.sql.types import StringType, StructField, StructType

from freshtable import profiles
from freshtable.functions import payloads
from freshtable.functions.timestamps import parse_wire_timestamp
from freshtable.operators import validation
from freshtable.operators.messages import (
    PAYLOAD,
    decode_messages,
    encode_records,
    parse_messages,
)
from freshtable.queries.common import (
    load_decoded_messages,
    load_messages_for_parsing,
    create_temp_topic,
)
from freshtable.sources.datasets import load
from freshtable.sources.scratch import scratch_location
from freshtable.sources.topics import POSITION


def key_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's hex-encoded message key. A null or empty id produces a null key."""
    return _load_encoded_records(spark, data_dir).select(
        col("send_order").alias("record_id"), F.hex("msg_key").alias("key_hex")
    )


def json_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each record as a JSON payload."""
    return _load_encoded_records(spark, data_dir).select(
        col("send_order").alias("record_id"),
        col("msg_value").cast("string").alias("payload"),
    )


def message_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every record to a new topic, then read back and parse the messages."""
    topic = create_temp_topic(spark)
    topic.publish(_load_encoded_records(spark, data_dir))
    payload = col(PAYLOAD)
    return parse_messages(topic.read(), profiles.SCHEMA).select(
        payloads.decode_utf8(col("msg_key")).alias("key_text"),
        payloads.decode_utf8(col("msg_value")).alias("payload"),
        *(payload[name].alias(name) for name in ("id", "name", "email")),
        payload["signup_ts"].alias("signup_text"),
        payloads.extract_typed_field(payload, profiles.SCHEMA["age"]).alias("age"),
    )


def bytes_to_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message value to a string and flag whether it was valid UTF-8."""
    value = col("msg_value")
    return load(spark, data_dir, "user_messages").select(
        *POSITION,
        payloads.decode_utf8(value).alias("value_text"),
        is_valid_utf8(value.cast("string")).alias("is_utf8"),
    )


def json_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each message is a JSON object and which schema fields are non-null."""
    payload = col(PAYLOAD)
    present_fields = [
        when(payloads.has_non_null_field(payload, field), field.name)
        for field in profiles.SCHEMA
    ]
    return _load_parsed_messages(spark, data_dir).select(
        *POSITION,
        payload.isNotNull().alias("is_object"),
        concat_ws(",", *present_fields).alias("given_fields"),
    )


def struct_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each payload's schema fields into string columns without enforcing their types."""
    string_schema = StructType(
        [StructField(name, StringType()) for name in profiles.FIELDS]
    )
    flattened = decode_messages(
        load_messages_for_parsing(spark, data_dir), string_schema
    )
    return flattened.select(*POSITION, *profiles.FIELDS).withColumnsRenamed(
        {"signup_ts": "signup_text", "age": "age_text"}
    )


def timestamp_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's raw ``signup_ts`` string and its strictly parsed timestamp."""
    signup_text = col(PAYLOAD)["signup_ts"]
    return _load_parsed_messages(spark, data_dir).select(
        *POSITION,
        signup_text.alias("signup_text"),
        parse_wire_timestamp(signup_text).alias("signup_ts"),
    )


def message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message into a typed profile record. Unparseable fields are null."""
    return load_decoded_messages(spark, data_dir).select(*POSITION, *profiles.FIELDS)


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid records, quarantine invalid messages, and return the rejection reasons."""
    messages = load(spark, data_dir, "user_messages")
    _, quarantined = validation.quarantine_messages(
        messages, scratch_location(spark, "validated")
    )
    return quarantined.select(*POSITION, "id", "reason")


def timestamp_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leniently parse timestamps that fail strict parsing so their records can still be merged."""
    return validation.recover_timestamps(load_messages_for_parsing(spark, data_dir))


def message_key_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages whose key does not match the payload id."""
    return validation.find_key_mismatches(load_messages_for_parsing(spark, data_dir))


def _load_encoded_records(spark: SparkSession, data_dir: str) -> DataFrame:
    records = load(spark, data_dir, "user_records")
    return encode_records(records, profiles.FIELDS, profiles.KEY, "record_id")


def _load_parsed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_messages(load_messages_for_parsing(spark, data_dir), profiles.SCHEMA)
