"""Tests for message encoding and decoding. All payloads, including corrupted ones, are synthetic."""

import json
from collections import Counter
from datetime import UTC, datetime
from decimal import Decimal
from random import Random

from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from freshtable import profiles
from freshtable.functions.exact_json import split_object
from freshtable.functions.timestamps import (
    millis_between,
    parse_lenient_timestamp,
    utc_day,
    utc_hour,
)
from freshtable.operators.messages import decode_messages, encode_records
from freshtable.operators.validation import recover_timestamps, validate_messages
from freshtable.reports.topic import detect_schema_drift
from tests import models
from tests.builders import (
    Profile,
    march_day,
    make_df,
    make_messages_df,
    make_payload,
    make_records_df,
    make_user,
)
from tests.comparison import assert_rows_equal, collect_rows

ANN = make_user("ann", 9.1)

NON_OBJECT_PAYLOADS = [
    None,
    b"",
    b"  ",
    b"null",
    b"17",
    b'"text"',
    b"plain words",
    b'[{"id": "a"}]',
    b'{"id": "a", "age": 3',
    b'{"id": "a",}',
    b"{'id': 'a'}",
    b'{id: "a"}',
    b'{"id": "a"} trailing',
    b'{"id": "a"}{"id": "b"}',
    b'{"id": "a"}, {"id": "b"}',
    b'{"id": "a"}, null]} trailing',
    b'{"id": "a"},{"_end_of_text":""}]} garbage',
    b'{"id": "a"}],"_wrapped_values":[{"id": "b"}',
    b'{"id": "a", "deep": ' + b"[" * 2000 + b"]" * 1999 + b"}}",
    b'{"id": "a", "age": NaN}',
    b'{"id": "a", "age": 007}',
    b'{"id": "a", "name": "bad \\q escape"}',
    b'{"id": "a", "unknown": "raw\nline break"}',
    b'\xef\xbb\xbf{"id": "a"}',
]
EDGE_CASE_PAYLOADS = [
    b"{}",
    b' \n{ "age" : 5 , "id" : "spaced" }\t',
    b'{"ID": "upper", "Age": 5}',
    b'{"id": "first", "id": "last", "age": 1, "age": "2"}',
    b'{"id": "first", "id": null, "age": "1", "age": 2}',
    b'{"\\u0069d": "escaped name", "name": "\\ud83d\\ude00 \\"q\\" \\\\ \\/"}',
    b'{"id": "bytes", "name": "\xff\xfe \xe2\x82"}',
    b'{"id": 7, "name": true, "email": {"work": ["a", 1]}}',
    b'{"extra": {"id": "nested", "age": 4}, "": [], "ratio": 1.5e3}',
    *(
        make_payload(ANN, age=age)
        for age in ("31", 31.0, True, [31], 2**31, -(2**31), 10**40, 0)
    ),
    *(
        make_payload(ANN, signup_ts=text)
        for text in (
            "2025-03-09T02:30:00.1Z",
            "2025-03-09T02:30:00Z",
            "2025-03-09T02:30:00.1234Z",
            "2025-03-09T02:30:00.123+01:00",
            "2025-03-09T02:30:00.123Z\n",
            "2025-3-9T02:30:00.123Z",
            "2025-02-30T02:30:00.123Z",
            "2025-03-09T24:00:00.000Z",
            "2025-03-09T23:59:60.000Z",
            "0001-01-01T00:00:00.000Z",
            "1969-12-31T23:59:59.999Z",
            1741487400120,
        )
    ),
]

# Valid JSON values that exceed Spark's parser limits, each paired with its JSON type.
EXTREME_VALUES = [
    ("9" * 5000, "integer"),
    ("[" * 100_000 + "]" * 100_000, "array"),
    ('{"x":1,"x":2}', "object"),
    (f'{{"{"n" * 50_001}":1.50}}', "object"),
]


def make_payload_with_field(name: str, json_text: str) -> bytes:
    """Append a field to a valid payload, overriding any earlier field with the same name."""
    return make_payload(ANN)[:-1] + f', "{name}": {json_text}}}'.encode()


def make_corrupted_payloads(count: int) -> list[bytes]:
    """Generate copies of a valid payload, each with up to two bytes inserted, deleted or replaced."""
    rng, payloads = Random(1), []
    for _ in range(count):
        payload = bytearray(make_payload(ANN, tags=[10, {"a": "b"}], score=2.5))
        for _ in range(rng.randint(1, 2)):
            start = rng.randrange(len(payload))
            noise = rng.choices(b'"\\{}[],: 019.-x\xff', k=rng.randint(0, 1))
            payload[start : start + rng.randint(0, 1)] = noise
        payloads.append(bytes(payload))
    return payloads


def decode_payloads(spark, payloads):
    decoded_df = decode_messages(make_messages_df(spark, payloads), profiles.SCHEMA)
    return collect_rows(decoded_df.orderBy("msg_offset").select(*profiles.FIELDS))


def test_non_object_payload_decodes_to_all_nulls(spark):
    assert decode_payloads(spark, NON_OBJECT_PAYLOADS) == [models.NULL_PROFILE] * len(
        NON_OBJECT_PAYLOADS
    )


def test_invalid_field_does_not_affect_other_fields(spark):
    payloads = [
        make_payload(ANN),
        make_payload(ANN, age="31"),
        make_payload(ANN, signup_ts="yesterday"),
    ]
    assert decode_payloads(spark, payloads) == [
        ANN,
        ANN._replace(age=None),
        ANN._replace(signup_ts=None),
    ]


def test_extreme_value_does_not_affect_other_fields(spark):
    cases = [(make_payload_with_field("n" * 50_001, "1"), ANN, None)]
    for text, _ in EXTREME_VALUES:
        cases += [
            (make_payload_with_field("unknown", text), ANN, None),
            (make_payload_with_field("name", text), ANN._replace(name=text), None),
            (make_payload_with_field("age", text), ANN._replace(age=None), "bad_age"),
        ]
    validated_df = validate_messages(
        make_messages_df(spark, [payload for payload, _, _ in cases])
    )
    assert_rows_equal(
        validated_df.select("msg_offset", *profiles.FIELDS, "reason"),
        [
            (offset, *profile, reason)
            for offset, (_, profile, reason) in enumerate(cases)
        ],
    )


def test_numbers_in_string_fields_are_preserved_verbatim(spark):
    numbers = [
        "1e3",
        "1e400",
        "-1E400",
        "-0",
        "0.10",
        "12345678901234567890.5",
        '[1e3,{"a":-0}]',
    ]
    payloads = [
        make_payload_with_field("id", number.replace(",", " , ")) for number in numbers
    ]
    assert decode_payloads(spark, payloads) == [
        ANN._replace(id=number) for number in numbers
    ]

    recovered_df = recover_timestamps(
        make_messages_df(
            spark, [make_payload_with_field("signup_ts", "1741487400.120")]
        )
    )
    assert_rows_equal(recovered_df.select("signup_text"), [("1741487400.120",)])


def test_schema_drift_detects_types_of_extreme_values(spark):
    payloads = [f'{{"field": {text}}}'.encode() for text, _ in EXTREME_VALUES]
    drift_df = detect_schema_drift(make_messages_df(spark, payloads), declared=["id"])
    expected = Counter(json_type for _, json_type in EXTREME_VALUES).items()
    assert_rows_equal(drift_df.select("json_type", "message_count"), expected)


def test_split_object_matches_python_json_parser():
    for payload in filter(
        None, NON_OBJECT_PAYLOADS + EDGE_CASE_PAYLOADS + make_corrupted_payloads(3000)
    ):
        fields = split_object(payload.decode(errors="replace"))
        parsed = fields and {name: json.loads(text) for name, text in fields.items()}
        assert parsed == models.parse_json_object(payload)


def test_decoding_matches_python_json_parser(spark):
    payloads = EDGE_CASE_PAYLOADS + make_corrupted_payloads(3000)
    assert dict(zip(payloads, decode_payloads(spark, payloads))) == {
        p: models.decode(p) for p in payloads
    }


def test_schema_drift_matches_python_json_parser(spark):
    json_types = {
        str: "string",
        int: "integer",
        float: "decimal",
        bool: "boolean",
        list: "array",
    }
    json_types |= {dict: "object", type(None): "null"}
    payloads = NON_OBJECT_PAYLOADS + EDGE_CASE_PAYLOADS + make_corrupted_payloads(3000)
    counts = Counter(
        (name, json_types[type(field_value)])
        for payload in payloads
        for name, field_value in (models.parse_json_object(payload) or {}).items()
    )
    messages_df = make_messages_df(spark, payloads)
    assert_rows_equal(
        detect_schema_drift(messages_df.union(messages_df), declared=["id"]),
        [
            (*field, count, march_day(10), march_day(10), field[0] == "id")
            for field, count in counts.items()
        ],
    )


def test_filters_do_not_duplicate_json_parsing(spark, topic):
    decoded_df = decode_messages(topic.read(), profiles.SCHEMA)
    filtered_df = decoded_df.filter(
        "id IS NOT NULL AND signup_ts IS NOT NULL AND age > 0"
    )
    assert (
        filtered_df._jdf.queryExecution().optimizedPlan().toString().count("from_json(")
        == 1
    )


def test_encoding_writes_nulls_truncates_to_millis_and_preserves_text(spark):
    precise_ts = datetime(2025, 3, 9, 2, 30, 0, 120_999, UTC)
    edge_case_profile = Profile(
        "é 1", 'Zoe\u0308 "Z" \\ \n 😀' + "x" * 50_000, None, precise_ts, -(2**31)
    )
    records_df = make_records_df(
        spark, [edge_case_profile, make_user("", 1), models.NULL_PROFILE]
    )
    messages_df = encode_records(
        records_df, profiles.FIELDS, "id", "record_id"
    ).orderBy("send_order")
    keys, payloads, _ = zip(*collect_rows(messages_df))

    assert keys == ("é 1".encode(), None, None)
    assert [list(json.loads(payload)) for payload in payloads] == [
        list(profiles.FIELDS)
    ] * 3
    assert json.loads(payloads[0])["signup_ts"] == "2025-03-09T02:30:00.120Z"
    truncated_profile = edge_case_profile._replace(
        signup_ts=precise_ts.replace(microsecond=120_000)
    )
    assert decode_payloads(spark, payloads) == [
        truncated_profile,
        make_user("", 1),
        models.NULL_PROFILE,
    ]


def test_other_column_types_round_trip(spark):
    schema = (
        "sku BIGINT, price DECIMAL(8,2), weight DOUBLE, active BOOLEAN, since DATE,"
        " tags ARRAY<STRING>, size STRUCT<width: INT, unit: STRING>"
    )
    populated_row = (
        2**60,
        Decimal("19.90"),
        0.1,
        True,
        march_day(1).date(),
        ["a"],
        {"width": 2, "unit": "cm"},
    )
    rows = [(1, *[None] * 6), populated_row]
    products_df = make_df(spark, schema, rows)
    messages_df = encode_records(products_df, products_df.columns, "sku", "sku")
    decoded_df = decode_messages(messages_df, StructType.fromDDL(schema)).select(
        *products_df.columns
    )
    assert collect_rows(decoded_df.orderBy("sku")) == rows


def test_lenient_timestamp_parsing(spark):
    base_ts = datetime(2025, 3, 9, 2, 30, tzinfo=UTC)
    expected = {
        "2025-03-09T02:30:00": base_ts,
        "2025-03-09 02:30:00.123456": base_ts.replace(microsecond=123_456),
        "2025-03-09T08:00:00+05:30": base_ts,
        "2025-03-08 18:30:00.5-08:00": base_ts.replace(microsecond=500_000),
        "1741487400120": base_ts.replace(microsecond=120_000),
        "174148740012": None,
        " 2025-03-09T02:30:00Z": None,
        "2025-03-09T02:30:00.1234567Z": None,
        "2025-03-09T2:30:00Z": None,
        "2025-02-29T02:30:00Z": None,
        "2025-03-09": None,
    }
    input_df = make_df(spark, "text STRING", [(text,) for text in expected])
    assert (
        dict(
            collect_rows(input_df.select("text", parse_lenient_timestamp(col("text"))))
        )
        == expected
    )


def test_timestamp_functions_floor_pre_epoch_values(spark):
    epoch = datetime.fromtimestamp(0, UTC)
    pre_epoch_ts = datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC)
    timestamps_df = make_df(
        spark, "epoch TIMESTAMP, ts TIMESTAMP", [(epoch, pre_epoch_ts)]
    )
    assert collect_rows(
        timestamps_df.select(
            utc_day("ts"), utc_hour("ts"), millis_between("epoch", "ts")
        )
    ) == [(pre_epoch_ts.date(), datetime(1969, 12, 31, 23, tzinfo=UTC), -1)]
