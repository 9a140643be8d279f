"""Skew-resistant running aggregates per key.

A standard window sorts all rows of a key in one task. Here, large keys are split into range
buckets. Each bucket is its own window partition, offset by the combined totals of the preceding
buckets. The result is exact; only the bucket boundaries are sampled.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    greatest,
    least,
    lit,
    sort_array,
    struct,
    xxhash64,
)

_BOUNDARIES_PER_TASK = 8


class Aggregator(NamedTuple):
    """An aggregate function and a combiner for two partial results, where null means no rows."""

    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


SUM = Aggregator(
    F.sum, lambda left, right: coalesce(left, lit(0)) + coalesce(right, lit(0))
)
MAX = Aggregator(F.max, greatest)
MIN = Aggregator(F.min, least)


def with_running_aggregate(
    df: DataFrame,
    output_col: str,
    aggregator: Aggregator,
    value: Column,
    *,
    key: Column,
    order: Column,
    descending: bool = False,
) -> DataFrame:
    """Add ``output_col``, the aggregate of ``value`` over the preceding rows with the same key.

    ``order`` must be non-null and unique within a key; use a struct for multiple columns.
    Null keys form one group. ``df`` is scanned several times, so materialize it if it is
    expensive to compute.
    """
    keyed = df.withColumns({"_key": struct(key.alias("key")), "_place": order})
    bucketed = _with_range_buckets(keyed, descending)

    # Only keys with a boundary span multiple buckets, so there are at most two totals per boundary.
    split_key_rows = bucketed.filter("_is_cut")
    totals = split_key_rows.groupBy("_key", "_slice").agg(
        aggregator.aggregate(value).alias(output_col)
    )
    preceding_buckets = _preceding_rows_window(
        Window.partitionBy("_key").orderBy("_slice")
    )
    offsets = totals.select(
        "_key",
        "_slice",
        aggregator.aggregate(output_col).over(preceding_buckets).alias("_carried"),
    )

    direction = desc if descending else asc
    preceding_rows = _preceding_rows_window(
        Window.partitionBy("_key_hash", "_key", "_slice").orderBy(direction("_place"))
    )
    return (
        bucketed.withColumn(
            output_col, aggregator.aggregate(value).over(preceding_rows)
        )
        .join(broadcast(offsets), ["_key", "_slice"], "left")
        .select(
            *df.columns,
            aggregator.combine(col("_carried"), col(output_col)).alias(output_col),
        )
    )


def _with_range_buckets(df: DataFrame, descending: bool) -> DataFrame:
    """Add the bucket index ``_slice``: the number of the key's boundaries at or before the row.

    Boundaries are sampled by row hash, so each key gets them in proportion to its size and task
    retries are deterministic. The sample size depends only on the number of shuffle partitions.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    depth = (num_partitions * _BOUNDARIES_PER_TASK).bit_length()
    max_boundaries = 2**depth - 1
    rows_per_boundary = 2 * df.count() // max_boundaries + 1

    hashed = df.withColumn("_key_hash", xxhash64("_key"))
    sample_hash = xxhash64("_key_hash", "_place")
    boundaries = (
        hashed.select("_key_hash", "_place")
        .filter(sample_hash % rows_per_boundary == 0)
        .orderBy(sample_hash, "_key_hash", "_place")
        .limit(max_boundaries)
        .groupBy("_key_hash")
        .agg(sort_array(collect_list("_place"), asc=not descending).alias("_cuts"))
    )

    # Unroll the binary search so it runs in generated code without copying the array.
    bucketed = hashed.join(broadcast(boundaries), "_key_hash", "left").withColumn(
        "_slice", lit(0)
    )
    comparison = ">=" if descending else "<="
    for step in (2**power for power in reversed(range(depth))):
        increment = (
            f"if(get(_cuts, _slice + {step - 1}) {comparison} _place, {step}, 0)"
        )
        bucketed = bucketed.withColumn("_slice", expr(f"_slice + {increment}"))
    return bucketed.withColumn("_is_cut", col("_cuts").isNotNull()).drop("_cuts")


def _preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
