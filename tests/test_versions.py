from collections import Counter
from itertools import zip_longest
from random import Random

import pytest
from pyspark.sql.functions import spark_partition_id

from freshtable import profiles
from freshtable.operators import merge_series, versions
from freshtable.profiles import RECORD_RULE
from freshtable.session import scoped_settings
from tests import models
from tests.builders import make_profiles_df, make_random_users, make_records_df
from tests.comparison import assert_rows_equal, collect_rows


@pytest.fixture(params=[1, 2])
def random(request):
    return Random(request.param)


def test_latest_per_key_keeps_whole_records(spark, random):
    users = make_random_users(random, 200)
    latest_df = versions.latest_per_key(make_records_df(spark, users), RECORD_RULE)
    assert_rows_equal(
        latest_df.select(*profiles.FIELDS), models.get_latest_records(users).values()
    )


def test_ranks_have_no_gaps_or_ties(spark, random):
    users = make_random_users(random, 2000)
    counts_by_key = Counter()
    expected = []
    newest_first = sorted(
        enumerate(users), key=lambda r: models.version_of(r[1]), reverse=True
    )
    for record_id, record in newest_first:
        counts_by_key[record.id] += 1
        expected.append((record_id, counts_by_key[record.id]))
    ranked_df = versions.rank_versions(make_records_df(spark, users), RECORD_RULE)
    assert_rows_equal(ranked_df.select("record_id", "version_rank"), expected)


def test_hot_key_is_ranked_across_multiple_partitions(spark):
    row_count = 40_000
    records = spark.range(row_count).selectExpr(
        "id AS record_id", "'hot' AS id", "timestamp_seconds(0) AS signup_ts"
    )
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        ranked_df = versions.rank_versions(records, RECORD_RULE)
        rows = collect_rows(
            ranked_df.select("record_id", "version_rank", spark_partition_id())
        )
    assert all(rank == record_id + 1 for record_id, rank, _ in rows)
    assert (
        max(Counter(partition_id for *_, partition_id in rows).values()) < row_count / 3
    )


def test_history_intervals_have_no_overlaps_or_gaps(spark, random):
    users = make_random_users(random, 300)
    expected = []
    valid_users = [
        record for record in users if record.id is not None and record.signup_ts
    ]
    for key in {record.id for record in valid_users}:
        first_by_ts = {
            record.signup_ts: record
            for record in reversed(valid_users)
            if record.id == key
        }
        starts = sorted(first_by_ts)
        for start, end in zip_longest(starts, starts[1:]):
            _, name, email, _, age = first_by_ts[start]
            expected.append((key, start, end, end is None, name, email, age))
    records = make_records_df(spark, users).drop("batch_no")
    assert_rows_equal(versions.build_version_history(records, RECORD_RULE), expected)


def test_version_spec_requires_version_or_arrival_column():
    with pytest.raises(ValueError, match="version column or arrival"):
        versions.VersionSpec("id", version=None)


def test_replay_batches_matches_sequential_merges(spark, random):
    batches = [make_random_users(random, 10) for _ in range(30)]
    replayed_df = merge_series.replay_batches(
        make_records_df(spark, *batches), RECORD_RULE, "batch_no"
    )
    assert_rows_equal(replayed_df.select(*profiles.FIELDS), models.merge([], *batches))


def test_change_feed_and_batch_metrics_match_sequential_merges(spark, random):
    initial_rows = make_random_users(random, 40, keys=20)
    batches = [make_random_users(random, 30, keys=40) for _ in range(12)]
    target_rows = initial_rows
    expected_feed = []
    expected_metrics = []
    for batch_no, batch in enumerate(batches):
        upserts = models.get_upserts(target_rows, batch)
        for new, old in upserts:
            expected_feed.append(
                (
                    batch_no,
                    "update" if old else "insert",
                    *new,
                    *(old or models.NULL_PROFILE)[1:],
                )
            )
        target_rows = models.merge(target_rows, batch)
        deduplicated_count = len(models.get_latest_records(batch))
        inserted = sum(old is None for _, old in upserts)
        updated = len({new.id for new, old in upserts if old})
        ignored = deduplicated_count - inserted - updated
        expected_metrics.append(
            (
                batch_no,
                len(batch),
                deduplicated_count,
                inserted,
                updated,
                ignored,
                len(target_rows),
            )
        )

    merge_args = (
        make_profiles_df(spark, initial_rows),
        make_records_df(spark, *batches),
        RECORD_RULE,
        "batch_no",
    )
    assert_rows_equal(merge_series.change_feed(*merge_args), expected_feed)
    assert_rows_equal(merge_series.batch_metrics(*merge_args), expected_metrics)
