"""Invariant checks for the built-in queries that have more than one valid result."""

import json
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from freshtable.queries import maintenance, messages, streams, tables, topic, warehouse
from freshtable.queries.common_sql import DECODED, FIELDS, POSITION, utc_day, utc_hour
from freshtable.queries.streams_sql import ARCHIVED_MESSAGES, LATEST_PROFILES
from freshtable.queries.warehouse_sql import FILES_TO_COMPACT
from tests import models
from tests.builders import Profile, make_payload
from tests.comparison import assert_rows_equal, collect_rows, run_sql


@pytest.fixture(params=["larger_data_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def select(sql: str, folder: str) -> list[tuple]:
    return collect_rows(run_sql(sql, folder))


def group_by_key(pairs) -> dict:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def test_every_record_is_encoded_and_published(spark, folder):
    records = select(f"SELECT record_id, {FIELDS} FROM user_records", folder)
    payloads = {
        record_id: json.loads(make_payload(Profile(*fields)))
        for record_id, *fields in records
    }
    encoded_rows = collect_rows(messages.json_encode(spark, folder))
    assert {record_id: json.loads(text) for record_id, text in encoded_rows} == payloads

    expected = [
        (payloads[record_id]["id"] or None, text, *payloads[record_id].values())
        for record_id, text in encoded_rows
    ]
    assert_rows_equal(messages.message_publish(spark, folder), expected)


@pytest.mark.parametrize(
    ("query", "buckets", "first_of_period"),
    [(tables.partitioned_write, 16, {}), (tables.table_relayout, 64, {"day": 1})],
)
def test_rows_are_partitioned_by_period_and_balanced_across_buckets(
    spark, larger_data_dir, query, buckets, first_of_period
):
    result_rows = collect_rows(query(spark, larger_data_dir))
    source_rows = select("FROM user_profiles", larger_data_dir)
    assert Counter(row[:5] for row in result_rows) == Counter(source_rows)
    for _, _, _, version, _, period, _ in result_rows:
        assert period == (version and version.date().replace(**first_of_period))

    key_bucket_pairs = {(row[0], row[-1]) for row in result_rows}
    assert (
        len(key_bucket_pairs) == len(dict(key_bucket_pairs))
        and (None, None) in key_bucket_pairs
    )
    bucket_sizes = Counter(
        bucket for key, bucket in key_bucket_pairs if key is not None
    )
    assert set(bucket_sizes) == set(range(buckets))
    assert all(
        0.5 <= size * buckets / bucket_sizes.total() <= 2
        for size in bucket_sizes.values()
    )


def test_bucket_counts_match_written_table(spark, odd_dir):
    written_counts = Counter(
        row[-1] for row in collect_rows(tables.partitioned_write(spark, odd_dir))
    )
    assert_rows_equal(
        tables.partition_by_bucket(spark, odd_dir), written_counts.items()
    )


def test_compaction_preserves_daily_totals_and_reduces_file_count(spark, odd_dir):
    report = collect_rows(maintenance.compact_small_files(spark, odd_dir))
    totals_sql = (
        f"{utc_day('signup_ts')}, count(*), count(DISTINCT id), sum(age)::BIGINT"
    )
    expected = select(f"SELECT {totals_sql} FROM user_records GROUP BY ALL", odd_dir)
    assert Counter(row[:4] for row in report) == Counter(expected)
    assert all(
        before > after >= 1 and not fragmented
        for *_, before, after, fragmented in report
    )


def test_rewrite_groups_include_all_small_files(spark, folder):
    groups = warehouse.compaction_groups(spark, folder).toArrow()
    assert_rows_equal(groups.drop_columns("group_no"), select(FILES_TO_COMPACT, folder))
    for files in group_by_key(
        (row[:3], row[4:]) for row in collect_rows(groups)
    ).values():
        assert models.is_tightly_packed(files, limit=128 * 1024 * 1024)


def test_deduplication_emits_each_distinct_message_once(spark, folder):
    deduplicated_rows = collect_rows(streams.stream_drop_resends(spark, folder))
    sent_rows = select(
        f"SELECT key_hex, value_hex, {POSITION} FROM ({ARCHIVED_MESSAGES})", folder
    )
    assert Counter(row[:2] for row in deduplicated_rows) == Counter(
        {row[:2] for row in sent_rows}
    )
    assert set(deduplicated_rows) <= set(sent_rows)


def test_concurrent_jobs_do_not_lose_ingest_commits(spark, data_dir):
    table_rows = [
        Profile(*row)
        for row in collect_rows(streams.stream_concurrent_refine(spark, data_dir))
    ]
    valid_rows = select(
        f"FROM ({LATEST_PROFILES}) WHERE (age < 0) IS NOT TRUE", data_dir
    )
    assert (
        set(valid_rows)
        <= set(table_rows)
        <= set(select(f"SELECT {FIELDS} FROM ({DECODED})", data_dir))
    )
    assert len({row.id for row in table_rows}) == len(table_rows)
    assert all(row.age is None or row.age >= 0 for row in table_rows)


def test_live_progress_accounts_for_every_message(spark, data_dir):
    batches = collect_rows(streams.stream_live_progress(spark, data_dir))
    batch_ids, counts, sizes, durations, max_timestamps, lags = zip(*batches)
    totals_sql = "SELECT count(*), sum(octet_length(msg_value))::BIGINT, max(msg_ts) FROM user_messages"
    assert [(sum(counts), sum(sizes), max(max_timestamps))] == select(
        totals_sql, data_dir
    )
    assert batch_ids == (0, 1, 2) and min(durations) > 0 and min(lags) > 0


def test_approx_distinct_users_are_within_five_percent(spark, folder):
    keys_by_day = group_by_key(
        select(f"SELECT {utc_day('msg_ts')}, id FROM ({DECODED})", folder)
    )
    estimates = sorted(collect_rows(topic.approx_distinct_users(spark, folder)))
    seen_users = set()
    assert [row[0] for row in estimates] == sorted(keys_by_day)
    for day, row_count, daily_users, cumulative_users in estimates:
        users = set(keys_by_day[day]) - {None}
        seen_users |= users
        assert row_count == len(keys_by_day[day])
        assert (daily_users, cumulative_users) == pytest.approx(
            (len(users), len(seen_users)), rel=0.05
        )


def test_reports_all_hot_keys_and_no_infrequent_keys(spark, folder):
    counts = dict(select(f"SELECT id, count(*) FROM ({DECODED}) GROUP BY id", folder))
    del counts[None]
    total = sum(counts.values())
    report = collect_rows(topic.approx_hot_keys(spark, folder))
    assert {key for key in counts if counts[key] >= total / 100} <= {
        row[0] for row in report
    }
    for key, estimate, total_rows in report:
        assert total_rows == total and counts[key] >= total / 200
        assert abs(estimate - counts[key]) <= total / 200


def test_lateness_quantiles_are_observed_delays_within_rank_tolerance(spark, folder):
    delay_expr = "floor((epoch_us(msg_ts) - epoch_us(signup_ts)) / 1000)::BIGINT"
    delays_sql = f"SELECT {utc_day('msg_ts')}, {delay_expr} FROM ({DECODED}) WHERE signup_ts IS NOT NULL"
    delays_by_day = group_by_key(sorted(select(delays_sql, folder)))
    report = collect_rows(topic.approx_lateness_quantiles(spark, folder))
    assert {row[:2] for row in report} == {
        (day, len(delays_by_day[day])) for day in delays_by_day
    }
    for day, row_count, *estimates in report:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            assert estimate in delays_by_day[day]
            assert (
                bisect_left(delays_by_day[day], estimate) / row_count
                <= quantile + 0.005
            )
            assert (
                bisect_right(delays_by_day[day], estimate) / row_count
                >= quantile - 0.005
            )


def test_forecast_outperforms_mean_baseline_on_holdout_day(spark, larger_data_dir):
    hourly_counts_sql = (
        f"SELECT {utc_hour('msg_ts')}, count(DISTINCT ({POSITION})) FROM user_messages"
    )
    counts = dict(select(f"{hourly_counts_sql} GROUP BY ALL", larger_data_dir))
    report = collect_rows(topic.traffic_forecast(spark, larger_data_dir))
    assert sorted(row[0].hour for row in report) == list(range(24))
    for hour, actual, baseline, _ in report:
        assert actual == counts.get(hour, 0)
        training_counts = [counts.get(hour.replace(day=day), 0) for day in range(8, 14)]
        assert baseline == pytest.approx(sum(training_counts) / 6)
    baseline_error, forecast_error = (
        sum(abs(row[1] - row[i]) for row in report) for i in (2, 3)
    )
    assert forecast_error < baseline_error
