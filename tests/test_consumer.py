"""Tests for reports and recovery jobs for a stopped consumer."""

import pytest

from freshtable import profiles
from freshtable.operators.messages import decode_messages
from freshtable.profiles import MESSAGE_RULE
from freshtable.reports import consumer
from freshtable.sources.datasets import SCHEMAS
from freshtable.tables.writes import MergeResult
from tests.builders import march_day, make_df, make_payload, make_user
from tests.comparison import assert_rows_equal

DAY_MS = 24 * 3600 * 1000

# Keyed by (partition, offset).
RECORDS = {
    (0, 0): make_user("a", None),
    (0, 1): make_user(None, 1),
    (0, 2): make_user("a", 2),
    (0, 5): make_user("skipped", 1),
    (0, 8): make_user("in flight", 1),
    (0, 9): make_user(None, 3),
    (1, 4): make_user("unread", 1),
}
# Offset 1 is read twice, offset 5 is skipped, batch 2 is empty and batch 3 is uncommitted.
OFFSET_RANGES = [
    (0, 0, 0, 2, march_day(1), march_day(2)),
    (1, 0, 1, 4, march_day(2), march_day(3)),
    (2, 0, 6, 8, march_day(3), march_day(4)),
    (2, 2, 7, 7, march_day(3), march_day(4)),
    (3, 0, 8, 9, march_day(4), None),
]


@pytest.fixture
def messages(spark):
    rows = [
        (offset, partition, march_day(1), None, make_payload(record))
        for (partition, offset), record in RECORDS.items()
    ]
    return make_df(spark, SCHEMAS["user_messages"], rows * 2)


@pytest.fixture
def ranges(spark):
    return make_df(spark, SCHEMAS["batch_offsets"], OFFSET_RANGES)


def test_batch_sizes_include_empty_and_uncommitted_batches(messages, ranges):
    sizes_df = consumer.compute_batch_sizes(
        decode_messages(messages, profiles.SCHEMA), ranges, "id"
    )
    assert_rows_equal(
        sizes_df,
        [(0, 2, 2, False), (1, 2, 2, False), (2, 0, 0, True), (3, 1, 1, False)],
    )


def test_backlog_includes_partitions_from_either_input(messages, ranges):
    payload_sizes = {
        position: len(make_payload(record)) for position, record in RECORDS.items()
    }
    assert_rows_equal(
        consumer.compute_backlog(messages, ranges),
        [
            (0, 8, 2, payload_sizes[0, 8] + payload_sizes[0, 9], 1, march_day(1)),
            (1, None, 1, payload_sizes[1, 4], 0, march_day(1)),
            (2, 7, 0, 0, 0, None),
        ],
    )


def test_audit_detects_skipped_and_duplicate_reads(messages, ranges):
    assert_rows_equal(
        consumer.audit_read_counts(messages, ranges), [(0, 2, 1, 1, 2), (1, 0, 0, 0, 1)]
    )


def test_freshness_measures_latency_to_first_commit_of_each_message(messages, ranges):
    assert_rows_equal(
        consumer.compute_freshness(messages, ranges),
        [(march_day(1), 3, 4 * DAY_MS / 3, 2 * DAY_MS)],
    )
