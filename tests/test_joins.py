from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when, xxhash64

from freshtable.operators import joins
from freshtable.reports.quality import find_linked_accounts
from freshtable.session import scoped_settings
from tests.builders import make_df
from tests.comparison import assert_rows_equal, collect_rows

# Lower the thresholds so Spark plans joins on a few megabytes as it would on terabytes.
LARGE_JOIN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.shuffle.partitions": "64",
}


@pytest.mark.parametrize("hot_key", [0, None])
def test_lookup_join_to_aggregate_splits_hot_key_across_tasks(spark, hot_key):
    row_count = 240_000
    join_key = when(col("id") % 3 == 0, lit(hot_key)).otherwise(col("id"))
    skewed_df = spark.range(row_count, numPartitions=16).select(
        join_key.alias("key"), xxhash64("id").alias("n")
    )
    with scoped_settings(spark, LARGE_JOIN_SETTINGS):
        joined_df = joins.lookup_join(
            skewed_df, skewed_df.groupBy("key").count(), "key", "left"
        )
        partition_sizes = Counter(
            partition_id
            for partition_id, *_ in collect_rows(
                joined_df.select(spark_partition_id(), "*")
            )
        )
    assert partition_sizes.total() == row_count
    assert max(partition_sizes.values()) < row_count / 10


def test_lookup_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="one type"):
        joins.lookup_join(spark.range(3), make_df(spark, "id INT", [(1,)]), "id")


@pytest.mark.parametrize(("length", "is_broadcast"), [(10, True), (2000, False)])
def test_broadcast_depends_on_byte_size_not_row_count(
    spark, monkeypatch, capsys, length, is_broadcast
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    lookup_df = make_df(
        spark, "id BIGINT, notes ARRAY<STRING>", [(1, ["x" * length]), (2, None)]
    )
    with scoped_settings(spark, LARGE_JOIN_SETTINGS):
        spark.range(5).join(joins.broadcast_if_small(lookup_df), "id").explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == is_broadcast


def test_offset_range_join_matches_nested_loop_for_any_range_length(spark):
    rng = Random(3)
    min_offset = -(2**63)
    max_offset = 2**63 - 1
    offsets = [
        min_offset,
        max_offset - 1,
        max_offset,
        *(rng.randint(-50, 5000) for _ in range(400)),
    ]
    messages = [(partition, offset) for partition in (0, 1) for offset in offsets]
    ranges = [(0, min_offset, max_offset), (1, 7, 7), (1, 90, 10), (2, 0, 100)]
    for start in rng.sample(range(-50, 5000), 150):
        length = rng.choice([1, 15, 16, 17, 1023, 1024, 1025, 10**7])
        ranges.append((rng.randint(0, 1), start, start + length))

    joined_df = joins.join_offset_ranges(
        make_df(spark, "msg_partition BIGINT, msg_offset BIGINT", messages),
        make_df(
            spark,
            "msg_partition BIGINT, start_offset BIGINT, end_offset BIGINT",
            ranges,
        ),
    )
    expected = [
        (partition, offset, start, end)
        for partition, offset in messages
        for range_partition, start, end in ranges
        if partition == range_partition and start <= offset < end
    ]
    assert_rows_equal(joined_df, expected)


def test_links_accounts_transitively_by_shared_email(spark):
    # Synthetic accounts: a chain of randomly ordered IDs, and many sharing a placeholder email.
    chain = [f"c{number}" for number in Random(4).sample(range(300), 300)]
    accounts = [
        (key, f"{i + step}@example.com")
        for i, key in enumerate(chain)
        for step in (0, 1)
    ]
    accounts += [(f"p{number}", "none@example.com") for number in range(200)] * 2
    accounts += [
        ("", " Case@Example.com "),
        ("é", "case@example.com"),
        (None, "0@example.com"),
    ]
    unlinked_accounts = {
        "t": "\tcase@example.com",
        "u": "É@x",
        "v": "é@x",
        "w": "-",
        "x": "-",
        "y": None,
    }
    accounts += unlinked_accounts.items()

    # Small Arrow batches limit how many edges a task sees at once, forcing multiple passes.
    with scoped_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        groups_df = find_linked_accounts(
            make_df(spark, "id STRING, email STRING", accounts)
        )
    assert_rows_equal(
        groups_df,
        [
            *((key, "c0", 300) for key in chain),
            *((f"p{number}", "p0", 200) for number in range(200)),
            *((key, "", 2) for key in ("", "é")),
            *((key, key, 1) for key in unlinked_accounts),
        ],
    )
