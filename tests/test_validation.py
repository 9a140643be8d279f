"""Tests for message validation. The invalid payloads are synthetic."""

from freshtable.operators import validation
from freshtable.sources.topics import MESSAGE_SCHEMA
from tests.builders import march_day, make_df, make_messages_df, make_payload, make_user
from tests.comparison import assert_rows_equal

ANN = make_user("ann", 1)

REJECTION_REASONS = {
    None: "no_value",
    b"": "no_value",
    b"[1]": "not_object",
    b"\xff": "not_object",
    make_payload(ANN, id=None, age=-1): "no_id",
    make_payload(ANN, signup_ts=None, age="x"): "no_timestamp",
    make_payload(ANN, signup_ts="", age="x"): "bad_timestamp",
    make_payload(ANN, age="null"): "bad_age",
    make_payload(ANN, age=-1): "negative_age",
    make_payload(ANN, age=None): None,
    make_payload(ANN, id="", age=0, extra=1): None,
}


def test_messages_are_deduplicated_and_split_into_valid_and_quarantined(
    spark, tmp_path
):
    messages = make_messages_df(spark, REJECTION_REASONS)
    redelivered_df = messages.union(messages)
    valid_df, quarantined_df = validation.quarantine_messages(
        redelivered_df, str(tmp_path / "validated")
    )

    expected_rejections = [
        (value, reason) for value, reason in REJECTION_REASONS.items() if reason
    ]
    assert_rows_equal(quarantined_df.select("msg_value", "reason"), expected_rejections)
    assert_rows_equal(
        valid_df,
        [(0, 9, *ANN._replace(age=None)), (0, 10, *ANN._replace(id="", age=0))],
    )


def test_recovers_only_records_without_other_validation_errors(spark):
    nonstandard_ts = "2025-03-01 00:00:00"
    payloads = [
        make_payload(ANN, signup_ts=nonstandard_ts),
        make_payload(ANN, signup_ts=nonstandard_ts, age=-1),
        make_payload(ANN, signup_ts=nonstandard_ts, age="30"),
        make_payload(ANN, signup_ts=nonstandard_ts, id=None),
        make_payload(ANN, signup_ts="soon"),
    ]
    assert_rows_equal(
        validation.recover_quarantined_records(make_messages_df(spark, payloads)),
        [(0, 0, *ANN)],
    )


def test_keys_are_compared_with_ids_byte_for_byte(spark):
    pairs = [
        (b"ann", make_payload(ANN)),
        (None, make_payload(ANN, id="")),
        (None, make_payload(ANN)),
        (b"Ann", make_payload(ANN)),
        (b"", make_payload(ANN, id="")),
        (b"\xff", b"{"),
    ]
    rows = [(offset, 0, march_day(1), *pair) for offset, pair in enumerate(pairs)]
    assert_rows_equal(
        validation.find_key_mismatches(make_df(spark, MESSAGE_SCHEMA, rows * 2)),
        [
            (0, 2, "ann", None, "key_missing"),
            (0, 3, "ann", "416E6E", "different"),
            (0, 4, "", "", "id_missing"),
            (0, 5, None, "FF", "id_missing"),
        ],
    )
