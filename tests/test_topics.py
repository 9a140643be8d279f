from random import Random

import pytest
from pyspark.sql.functions import spark_partition_id

from freshtable import profiles
from freshtable.operators.messages import decode_messages, encode_records
from freshtable.session import scoped_settings
from freshtable.sources.topics import FolderTopic, KafkaTopic, from_kafka, to_kafka
from tests.builders import (
    march_day,
    make_df,
    make_messages_df,
    make_random_users,
    make_records_df,
)
from tests.comparison import assert_rows_equal, collect_rows


def encode_users(spark, users):
    return encode_records(
        make_records_df(spark, users), profiles.FIELDS, "id", "record_id"
    )


def test_key_partition_and_order_are_preserved_across_publishes(spark, topic):
    first_batch = make_random_users(Random(1), 50)
    second_batch = make_random_users(Random(2), 50)
    for users in (first_batch, [], second_batch):
        topic.publish(encode_users(spark, users))

    records = decode_messages(topic.read(), profiles.SCHEMA).orderBy("msg_offset")
    assert collect_rows(records.select(*profiles.FIELDS)) == first_batch + second_batch
    key_partitions = collect_rows(records.select("msg_key", "msg_partition").distinct())
    assert len(key_partitions) == len(dict(key_partitions))


def test_publish_continues_offsets_and_handles_extreme_send_order_values(spark, topic):
    topic.deliver(make_messages_df(spark, [b"old"], first_offset=41))
    rows = [
        (None, b"last", 2**63 - 1),
        (None, b"first", -(2**63)),
        (None, b"middle", 0),
    ]
    for _ in range(2):
        topic.publish(
            make_df(spark, "msg_key BINARY, msg_value BINARY, send_order BIGINT", rows)
        )
    expected_values = [b"old", *[b"first", b"middle", b"last"] * 2]
    assert_rows_equal(
        topic.read().select("msg_offset", "msg_value"), enumerate(expected_values, 41)
    )


def test_missing_or_misconfigured_topic_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no topic"):
        FolderTopic(spark, str(tmp_path / "absent")).stream()
    with pytest.raises(ValueError):
        FolderTopic(spark, "")
    with pytest.raises(ValueError):
        KafkaTopic(spark, "", "users")


def test_kafka_topic_starts_from_earliest_offsets_unless_overridden(spark):
    server = "broker.example:9092"
    assert KafkaTopic(spark, server, "users").consumer_options() == {
        "kafka.bootstrap.servers": server,
        "subscribe": "users",
        "startingOffsets": "earliest",
        "minPartitions": str(spark.sparkContext.defaultParallelism),
        "maxOffsetsPerTrigger": "100000000",
    }
    topic_from_latest = KafkaTopic(
        spark, server, "users", {"startingOffsets": "latest"}
    )
    assert topic_from_latest.consumer_options()["startingOffsets"] == "latest"
    assert topic_from_latest.producer_options()["topic"] == "users"


def test_from_kafka_converts_records_to_message_schema(spark, topic):
    schema = (
        "key BINARY, value BINARY, partition INT, offset BIGINT, timestamp TIMESTAMP"
    )
    messages = from_kafka(make_df(spark, schema, [(b"k", b"v", 3, 17, march_day(1))]))
    assert messages.dtypes == topic.read().dtypes
    assert_rows_equal(messages, [(17, 3, march_day(1), b"k", b"v")])


def test_to_kafka_partitions_by_key_and_preserves_send_order(spark):
    rows = [
        (b"%d" % (n % 5), b"%03d" % n, n) for n in Random(1).sample(range(200), 200)
    ]
    messages = make_df(
        spark, "msg_key BINARY, msg_value BINARY, send_order BIGINT", rows
    )
    with scoped_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        kafka_rows = collect_rows(
            to_kafka(messages).select("key", spark_partition_id(), "value")
        )
    for key in {key for key, _, _ in rows}:
        _, partition_ids, values = zip(
            *(message for message in kafka_rows if message[0] == key)
        )
        assert len(set(partition_ids)) == 1 and list(values) == sorted(values)
