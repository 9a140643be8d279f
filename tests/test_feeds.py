"""Tests for the auxiliary streams across a restart. The malformed payloads are synthetic."""

from freshtable.sources.topics import MESSAGE_SCHEMA, FolderTopic
from freshtable.streaming import feeds
from tests.builders import march_day, make_df
from tests.comparison import assert_rows_equal, collect_rows


def test_deduplicates_messages_by_exact_key_and_value_bytes(
    spark, topic, checkpoint, tmp_path
):
    output_path = str(tmp_path / "distinct")
    sent_rows = []
    initial_pairs = [
        (b"ab", b"c"),
        (b"a", b"bc"),
        (None, None),
        (b"", None),
        (None, b""),
        (b"k", b"{}"),
    ]
    new_pairs = [(b"k", b"{ }"), (b"k", b"\xfe"), (b"k", b"\xff")]
    for partition, pairs in enumerate([initial_pairs * 50, initial_pairs + new_pairs]):
        rows = [
            (offset, partition, march_day(1), *pair)
            for offset, pair in enumerate(pairs)
        ]
        sent_rows += rows
        topic.deliver(make_df(spark, MESSAGE_SCHEMA, rows))
        feeds.start_deduplication(topic, output_path, checkpoint).awaitTermination()

    deduplicated_df = FolderTopic(spark, output_path).read()
    assert_rows_equal(
        deduplicated_df.select("msg_key", "msg_value"), initial_pairs + new_pairs
    )
    assert set(collect_rows(deduplicated_df)) < set(sent_rows)
