"""Encode records as keyed JSON messages and decode messages into records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode_outer
from pyspark.sql.types import StructType

from freshtable.functions import payloads
from freshtable.workers import ship_library

PAYLOAD = "_payload"


def encode_records(
    records: DataFrame, columns: Sequence[str], key: str, order: str
) -> DataFrame:
    """Encode each record as a message for publishing. ``order`` names a unique integer column."""
    return records.select(
        payloads.encode_key(col(key)).alias("msg_key"),
        payloads.encode_payload(columns).alias("msg_value"),
        col(order).cast("bigint").alias("send_order"),
    )


def parse_messages(messages: DataFrame, schema: StructType) -> DataFrame:
    """Add ``PAYLOAD`` with the schema's raw field values, or null if not a JSON object.

    Most payloads are parsed entirely in the JVM. A payload is reparsed in Python only if the JVM
    parser rejects it or may have altered one of the schema's string fields.
    """
    ship_library(messages.sparkSession)
    text = payloads.decode_utf8(col("msg_value"))
    payload = col(PAYLOAD)
    document = payloads.parse_document(text, payloads.raw_schema(schema))
    return (
        messages.withColumn(PAYLOAD, _prevent_pushdown(document))
        .withColumn(PAYLOAD, payloads.extract_single_object(payload))
        .withColumn(
            "_reread",
            _prevent_pushdown(payloads.reparse_if_lossy(text, payload, schema)),
        )
        .withColumn(
            PAYLOAD, payloads.apply_reparsed_fields(payload, col("_reread"), schema)
        )
        .drop("_reread")
    )


def with_typed_fields(parsed: DataFrame, schema: StructType) -> DataFrame:
    """Extract the fields of ``PAYLOAD`` into top-level columns with the types in ``schema``."""
    fields = [
        payloads.extract_typed_field(col(PAYLOAD), field).alias(field.name)
        for field in schema
    ]
    return parsed.select("*", *fields)


def decode_messages(messages: DataFrame, schema: StructType) -> DataFrame:
    """Add the payload fields in ``schema`` as columns. Malformed messages never cause a failure.

    Missing or mistyped fields are null, and all fields are null if the value is not a JSON object.
    For duplicate fields, the last value is used. Fields outside the schema are cheap to skip, so
    declare only those you need. The message key is never read.
    """
    return with_typed_fields(parse_messages(messages, schema), schema).drop(PAYLOAD)


def _prevent_pushdown(value: Column) -> Column:
    """Wrap an expression in a generator to block predicate pushdown.

    Catalyst pushes filters through projections by inlining expressions, which would reparse the
    payload for each field the filter references. It cannot do this through a generator.
    """
    return explode_outer(array(value))
