"""Column expressions to serialize and deserialize message keys and JSON payloads."""

from collections.abc import Sequence
from secrets import token_hex

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    from_json,
    get,
    is_variant_null,
    lit,
    make_valid_utf8,
    nullif,
    parse_json,
    regexp_replace,
    schema_of_variant,
    struct,
    to_json,
    try_parse_json,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    IntegralType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

from freshtable.functions.exact_json import STRING_BODY, parse_exact_fields
from freshtable.functions.timestamps import WIRE_FORMAT, parse_wire_timestamp

# Wrapper field names for ``parse_document``, randomized so that payloads cannot spoof them.
_VALUES, _END, _CORRUPT = (
    f"_{prefix}_{token_hex(8)}" for prefix in ("values", "end", "corrupt")
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT,
}
_WIRE_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": WIRE_FORMAT,
}

# Matches the start of a value that Spark's parser may have normalized: a decimal, a zero that may
# have lost its sign, infinity (which Spark quotes), or a nested value that may contain any of these.
_LOSSY_PARSE_PATTERN = r'(?:\A|\n)(?:-?\d++\.\d|0$|0\n|["\[{])'


def encode_key(key: Column) -> Column:
    """Encode a key as UTF-8 bytes. An empty key becomes null."""
    return nullif(key.cast("string"), lit("")).cast("binary")


def encode_payload(columns: Sequence[str]) -> Column:
    """Serialize columns as a UTF-8 JSON object, keeping nulls and truncating timestamps to millis."""
    return to_json(struct(*columns), _WIRE_JSON_OPTIONS).cast("binary")


def decode_utf8(data: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return make_valid_utf8(data.cast("string"))


def raw_schema(schema: StructType) -> StructType:
    """Return the permissive schema used for the initial parse of the declared fields.

    Strings and variants accept any JSON value, so a type mismatch never affects other fields
    and ``extract_typed_field`` still has access to the original value.
    """
    return StructType(
        [
            StructField(
                field.name,
                StringType() if _is_serialized_as_string(field) else VariantType(),
            )
            for field in schema
        ]
    )


def parse_document(text: Column, schema: StructType | MapType) -> Column:
    """Parse text as strict JSON; pass the result to ``extract_single_object``.

    ``from_json`` stops after the first value and ignores trailing content. To detect it, the text
    is wrapped in an array and followed by a sentinel, which is the second element only if the
    text contains exactly one value.
    """
    wrapped_json = concat(lit(f'{{"{_VALUES}":['), text, lit(f',{{"{_END}":""}}]}}'))
    if isinstance(schema, StructType):
        schema = StructType([*schema, StructField(_END, StringType())])
    wrapper_schema = (
        StructType().add(_VALUES, ArrayType(schema)).add(_CORRUPT, StringType())
    )
    return from_json(wrapped_json, wrapper_schema, _STRICT_JSON_OPTIONS)


def extract_single_object(document: Column) -> Column:
    """Return the parsed object, or null if the input was not exactly one JSON object."""
    values = document[_VALUES]
    is_single_object = document[_CORRUPT].isNull() & get(values, 1)[_END].isNotNull()
    return when(is_single_object, get(values, 0))


def reparse_if_lossy(text: Column, payload: Column, schema: StructType) -> Column:
    """Reparse with ``parse_exact_fields`` if Spark may have misparsed ``payload``, else return null."""
    string_values = [
        payload[field.name] for field in schema if _is_serialized_as_string(field)
    ]
    may_be_lossy = concat_ws("\n", *string_values).rlike(_LOSSY_PARSE_PATTERN)
    needs_reparse = when(payload.isNull(), _is_in_braces(text)).otherwise(may_be_lossy)
    variant_fields = {
        field.name for field in schema if not _is_serialized_as_string(field)
    }
    return parse_exact_fields(when(needs_reparse, text), keep_json=variant_fields)


def apply_reparsed_fields(
    payload: Column, reparsed: Column, schema: StructType
) -> Column:
    """Return a ``raw_schema`` payload, preferring the ``reparse_if_lossy`` result when non-null."""

    def get_raw_value(field: StructField) -> Column:
        value = reparsed[field.name]
        if _is_serialized_as_string(field):
            return value
        unparseable_sentinel = parse_json(lit('"unreadable"'))
        return when(
            value.isNotNull(), coalesce(try_parse_json(value), unparseable_sentinel)
        )

    fields = struct(*(get_raw_value(field).alias(field.name) for field in schema))
    return when(reparsed.isNotNull(), fields).otherwise(payload.dropFields(_END))


def extract_typed_field(payload: Column, field: StructField) -> Column:
    """Cast a ``raw_schema`` payload field to its declared type, or return null on a type mismatch."""
    raw_value = payload[field.name]
    if isinstance(field.dataType, StringType):
        return raw_value
    if isinstance(field.dataType, TimestampType):
        return parse_wire_timestamp(raw_value)
    if isinstance(field.dataType, IntegralType):
        return when(
            schema_of_variant(raw_value) == "BIGINT", raw_value.try_cast(field.dataType)
        )
    return raw_value.try_cast(field.dataType)


def has_non_null_field(payload: Column, field: StructField) -> Column:
    """Check that the field is present in a ``raw_schema`` payload and is not JSON null."""
    raw_value = payload[field.name]
    if _is_serialized_as_string(field):
        return raw_value.isNotNull()
    return raw_value.isNotNull() & ~is_variant_null(raw_value)


def to_json_skeleton(text: Column) -> Column:
    """Reduce JSON text to a skeleton by emptying string values and truncating numbers.

    Field names, types and syntax errors are preserved, so most payloads in a topic map to a few
    distinct skeletons.
    """
    field_name = rf'("{STRING_BODY}"\s*:)'
    string_value = f'("){STRING_BODY}(")'
    digits = r"([1-9])\d*"
    malformed_string_tail = '(".*)'
    pattern = "|".join([field_name, string_value, digits, malformed_string_tail])
    return regexp_replace(text, f"(?s){pattern}", "$1$2$3$4$5")


def parse_json_skeleton(text: Column) -> Column:
    """Parse a skeleton's top-level fields into a map, or null if it is not a JSON object.

    The map may contain duplicate keys.
    """
    fields = extract_single_object(
        parse_document(text, MapType(StringType(), StringType()))
    )
    return coalesce(
        fields, parse_exact_fields(when(fields.isNull() & _is_in_braces(text), text))
    )


def json_type(value: Column) -> Column:
    """Return the JSON type of a ``parse_json_skeleton`` value; numbers are integer or decimal."""
    return (
        when(value.isNull(), "null")
        .when(value == "", "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .when(value.rlike(r"\A-?\d+\z"), "integer")
        .otherwise("decimal")
    )


def _is_in_braces(text: Column) -> Column:
    return text.rlike(r"(?s)\A\s*+\{.*\}\s*+\z")


def _is_serialized_as_string(field: StructField) -> bool:
    return isinstance(field.dataType, (StringType, TimestampType))
