"""Traffic estimates for sizing the ingest. Only sketches or counts are shuffled, never payloads."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count_distinct,
    element_at,
    expr,
    floor,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    pmod,
    posexplode,
    regr_intercept,
    regr_slope,
    sort_array,
    spark_partition_id,
    timestamp_seconds,
    try_divide,
    unix_seconds,
    when,
    xxhash64,
    zeroifnull,
)

from freshtable.functions.timestamps import SECONDS_PER_HOUR, millis_between, utc_day
from freshtable.sources.topics import POSITION

# 2 ** 14 registers give a standard error of 0.8%.
_HLL_BITS = 14
# The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
_QUANTILES = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}
# Per-task frequent-items sketches are merged into this many, so no single task merges them all.
_NUM_SKETCHES = 64
_MIN_TREND_DAYS = 3


def estimate_distinct_keys_by_day(records: DataFrame, key_col: str) -> DataFrame:
    """Estimate the daily and cumulative distinct key counts for each UTC day."""
    # Hash the keys because sketches ignore the empty string, which is a valid key.
    key_hash = when(col(key_col).isNotNull(), xxhash64(key_col))
    daily_df = records.groupBy(utc_day("msg_ts").alias("msg_day")).agg(
        F.count("*").alias("row_count"),
        hll_sketch_agg(key_hash, _HLL_BITS).alias("sketch"),
    )
    cumulative_sketch = hll_union_agg("sketch").over(Window.orderBy("msg_day"))
    return daily_df.select(
        "msg_day",
        "row_count",
        hll_sketch_estimate("sketch").alias("day_keys"),
        hll_sketch_estimate(cumulative_sketch).alias("keys_so_far"),
    )


def find_hot_keys(records: DataFrame, key_col: str, share: float = 0.01) -> DataFrame:
    """Return every key with at least ``share`` of the keyed rows, and none below ``share / 2``.

    A single pass builds a fixed number of frequent-items sketches, whose counts are then summed.
    The estimation error is below ``share / 5``.
    """
    max_items = int(20 / share)
    sketches_df = (
        records.dropna(subset=key_col)
        .select(
            col(key_col).alias("key"),
            (spark_partition_id() % _NUM_SKETCHES).alias("lane"),
        )
        .groupBy("lane")
        .agg(
            expr(f"approx_top_k(key, {max_items}, {max_items})").alias("frequent"),
            F.count("*").alias("rows"),
        )
        .withColumn("total_rows", F.sum("rows").over(Window.partitionBy()))
    )
    return (
        sketches_df.select(inline("frequent"), "total_rows")
        .groupBy(col("item").alias(key_col))
        .agg(
            F.sum("count").alias("estimated_rows"),
            F.max("total_rows").alias("total_rows"),
        )
        .filter(col("estimated_rows") >= 0.75 * share * col("total_rows"))
    )


def estimate_lateness_quantiles(records: DataFrame, version_col: str) -> DataFrame:
    """Estimate quantiles of the delay from version to send time, in milliseconds, per UTC day."""
    delay_ms = millis_between(version_col, "msg_ts")
    quantiles = percentile_approx(
        delay_ms, list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        records.dropna(subset=version_col)
        .groupBy(utc_day("msg_ts").alias("msg_day"))
        .agg(
            F.count("*").alias("row_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )


def forecast_hourly_traffic(
    messages: DataFrame, day_start: datetime, baseline_days: int = 6
) -> DataFrame:
    """Forecast hourly message counts for the 24 hours from ``day_start``, using all prior history.

    Counts are first winsorized: for each hour of day, the highest and lowest are clipped to the
    next most extreme, so a single outage or spike isn't projected forward. The forecast starts
    from each hour's recent mean and moves towards the long-term trend only as far as a backtest
    supports. For evaluation, ``baseline`` is the hour's unadjusted mean over ``baseline_days``
    and ``actual`` is its observed count.
    """
    if baseline_days < _MIN_TREND_DAYS:
        raise ValueError("A forecast needs at least three days of history")
    hourly_df = _with_predictions(
        _count_messages_by_hour(messages, day_start, baseline_days), baseline_days
    )
    trend_delta = col("on_trend") - col("level")
    actual_delta = col("count") - col("level")

    # Regress actual on predicted change for each prior day; the median slope weights the trend.
    day_window = Window.partitionBy("day")
    slope = F.sum(trend_delta * actual_delta).over(day_window) / (
        F.sum(trend_delta * trend_delta).over(day_window) + 1
    )
    is_backtest_day = (col("day") < 0) & (col("days_seen") >= _MIN_TREND_DAYS)
    median_slope = percentile_approx(when(is_backtest_day, col("came_true")), 0.5)
    trend_weight = least(
        greatest(median_slope.over(Window.partitionBy("hour")), lit(0.0)), lit(1.0)
    )
    backtested_df = hourly_df.withColumn("came_true", slope).withColumn(
        "trust", trend_weight
    )

    hour_start_seconds = unix_seconds(lit(day_start)) + col("hour") * SECONDS_PER_HOUR
    return backtested_df.filter("day = 0").select(
        timestamp_seconds(hour_start_seconds).alias("hour_start"),
        col("count").alias("actual"),
        "baseline",
        F.round(col("level") + col("trust") * trend_delta, 3).alias("forecast"),
    )


def _with_predictions(counts_df: DataFrame, baseline_days: int) -> DataFrame:
    """Add each hour's recent mean (``level``) and trend prediction (``on_trend``) from prior days.

    The daily total follows the linear trend and is allocated in proportion to the hourly means.
    """
    hour_window = Window.partitionBy("hour")
    count = col("count")
    history_window = hour_window.orderBy("day").rangeBetween(
        Window.unboundedPreceding, -1
    )
    baseline_window = hour_window.orderBy("day").rangeBetween(-baseline_days, -1)
    sorted_counts = sort_array(
        collect_list(when(col("day") < 0, count)).over(hour_window)
    )
    winsorized = least(
        greatest(count, element_at(sorted_counts, 2)), element_at(sorted_counts, -2)
    )
    intercept, slope = (
        fit("usual", "day").over(history_window) for fit in (regr_intercept, regr_slope)
    )
    fitted_df = counts_df.withColumn("usual", winsorized).withColumns(
        {
            "baseline": avg(count).over(baseline_window),
            "level": avg("usual").over(baseline_window),
            "days_seen": F.count("*").over(history_window),
            "weight": F.sum("usual").over(history_window),
            "on_line": intercept + slope * col("day"),
        }
    )
    day_window = Window.partitionBy("day")
    daily_total = greatest(F.sum("on_line").over(day_window), lit(0.0))
    hourly_share = try_divide("weight", F.sum("weight").over(day_window))
    return fitted_df.withColumn(
        "on_trend", coalesce(daily_total * hourly_share, "level")
    )


def _count_messages_by_hour(
    messages: DataFrame, day_start: datetime, baseline_days: int
) -> DataFrame:
    """Count distinct messages per ``day`` (relative to ``day_start``) and ``hour`` of day.

    Missing hours are zero-filled for day 0, the baseline days, and any earlier day with messages.
    """
    hour_offset = floor(
        (unix_seconds("msg_ts") - unix_seconds(lit(day_start))) / SECONDS_PER_HOUR
    )
    counts_df = (
        messages.filter(col("msg_ts") < lit(day_start + timedelta(days=1)))
        .groupBy(
            floor(hour_offset / 24).alias("day"),
            pmod(hour_offset, lit(24)).alias("hour"),
        )
        .agg(count_distinct(*POSITION).alias("count"))
    )
    required_days_df = messages.sparkSession.range(
        -baseline_days, 1, numPartitions=1
    ).toDF("day")
    hourly_counts = [
        zeroifnull(F.sum(when(col("hour") == hour, col("count")))) for hour in range(24)
    ]
    grouped_by_day = counts_df.unionByName(
        required_days_df, allowMissingColumns=True
    ).groupBy("day")
    return grouped_by_day.agg(posexplode(array(*hourly_counts)).alias("hour", "count"))
