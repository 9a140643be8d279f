from datetime import timedelta

import pytest
from pyspark.sql.functions import col, lit, when

from freshtable.reports import traffic
from freshtable.reports.quality import profile_columns
from freshtable.reports.topic import audit_offsets
from tests.builders import march_day, make_df
from tests.comparison import assert_rows_equal, collect_rows

MESSAGE_METADATA_SCHEMA = "msg_partition BIGINT, msg_offset BIGINT, msg_ts TIMESTAMP"


@pytest.mark.parametrize("shift", [0, 2**16 - 4, 2**32 - 8, 2**48 - 2])
def test_offset_audit_is_independent_of_block_boundaries(spark, shift):
    day_by_offset = {-1: 1, 0: 2, 3: 3, 4: 2, 5: 2, 8: 1, 100: 4}
    rows = [
        (0, offset + shift, march_day(day)) for offset, day in day_by_offset.items()
    ]
    rows += [(1, 7, march_day(1))] * 3
    assert_rows_equal(
        audit_offsets(make_df(spark, MESSAGE_METADATA_SCHEMA, rows)),
        [(0, 7, 0, shift - 1, shift + 100, 3, 95, 2), (1, 1, 2, 7, 7, 0, 0, 0)],
    )


def test_sketches_stay_accurate_at_high_cardinality(spark):
    row_count, row_id = 400_000, col("id")
    key = (
        when(row_id % 3 == 0, "hot")
        .when(row_id % 99 == 1, "")
        .otherwise(row_id.cast("string"))
    )
    records = spark.range(row_count, numPartitions=70).select(
        key.alias("id"), lit(march_day(1)).alias("msg_ts")
    )
    hot_count = len(range(0, row_count, 3))
    blank_count = len(range(1, row_count, 99))

    estimates = {
        key: count
        for key, count, _ in collect_rows(traffic.find_hot_keys(records, "id"))
    }
    assert estimates == pytest.approx(
        {"hot": hot_count, "": blank_count}, abs=row_count / 200
    )
    ((_, _, distinct_keys, _),) = collect_rows(
        traffic.estimate_distinct_keys_by_day(records, "id")
    )
    assert distinct_keys == pytest.approx(
        row_count - hot_count - blank_count + 2, rel=0.05
    )


def test_estimates_handle_day_with_only_null_keys_and_versions(spark):
    schema = "id STRING, signup_ts TIMESTAMP, msg_ts TIMESTAMP"
    records = make_df(spark, schema, [(None, None, march_day(1))])
    assert_rows_equal(traffic.find_hot_keys(records, "id"), [])
    assert_rows_equal(traffic.estimate_lateness_quantiles(records, "signup_ts"), [])
    assert_rows_equal(
        traffic.estimate_distinct_keys_by_day(records, "id"),
        [(march_day(1).date(), 1, 0, 0)],
    )


def test_forecast_ignores_target_day_and_past_outliers(spark):
    def run_forecast(target_day_count: int) -> list[float]:
        overrides = {50: 0, 51: 10, 140: 900, 6 * 24: target_day_count}
        counts = dict.fromkeys(range(6 * 24), 5) | overrides
        timestamps = [
            march_day(1) + timedelta(hours=hour)
            for hour in counts
            for _ in range(counts[hour])
        ]
        messages = make_df(
            spark,
            MESSAGE_METADATA_SCHEMA,
            [(0, *message) for message in enumerate(timestamps)],
        )
        return [
            row[-1]
            for row in collect_rows(
                traffic.forecast_hourly_traffic(messages, march_day(7))
            )
        ]

    assert run_forecast(0) == run_forecast(500) == [5.0] * 24


@pytest.mark.parametrize(
    ("levels", "lowest", "highest"),
    [([10, 10, 10, 10, 20, 20], 13, 14), (list(range(10, 40, 2)), 39, 41), ([], 0, 0)],
    ids=["a step", "a long trend", "no messages"],
)
def test_forecast_follows_only_sustained_trends(spark, levels, lowest, highest):
    hour_starts = [
        march_day(n) + timedelta(hours=hour)
        for n in range(len(levels))
        for hour in range(24)
    ]
    timestamps = [
        ts for index, ts in enumerate(hour_starts) for _ in range(levels[index // 24])
    ]
    messages = make_df(
        spark,
        MESSAGE_METADATA_SCHEMA,
        [(0, *message) for message in enumerate(timestamps)],
    )
    forecast = [
        row[-1]
        for row in collect_rows(
            traffic.forecast_hourly_traffic(messages, march_day(len(levels)))
        )
    ]
    assert len(forecast) == 24 and all(lowest <= value <= highest for value in forecast)


def test_profile_of_empty_table_includes_every_column(spark):
    assert_rows_equal(
        profile_columns(make_df(spark, "name STRING, age INT", [])),
        [("name", 0, 0, 0, 0, 0, None), ("age", 0, 0, 0, 0, None, None)],
    )
