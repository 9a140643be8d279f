"""Range-partition documents into shards of nearly equal byte size, using sampled split points.

Documents are sorted by a hash of their text, which randomises the order but keeps identical texts
adjacent. Quantiles of a size-weighted sample split that order into ranges. The ranges are then
measured exactly, and any that would overflow a task or a shard are resampled and split again.
Shards and tasks both consist of consecutive ranges, so a large shard spans many tasks.

Samples only determine the split points, and their size depends only on the shard and task counts.
Sampling is hash-based, so it is deterministic across task retries. All row-level processing uses
built-in functions.
"""

from collections.abc import Iterator
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    get,
    greatest,
    lit,
    octet_length,
    row_number,
    struct,
    when,
    xxhash64,
)

from freshtable.llm.rows import (
    constant_array,
    constant_table,
    get_shuffle_partitions,
    text_or_empty,
    unpack_row_struct,
    row_struct,
)
from freshtable.sources.scratch import materialize

type _Position = tuple[int, int]

_RANGES_PER_TASK = 4
_SPLITS_PER_BOUNDARY = 32
_SAMPLES_PER_SPLIT = 16
_MAX_SUBDIVISIONS = 4
_MIN_TIEBREAKER = -(2**63)


class _Range(NamedTuple):
    number: int
    rows: int
    size: int
    size_before: int
    divisible: bool


def assign_shards(
    docs: DataFrame, num_shards: int, tolerance: float = 0.002, seed: int = 0
) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` (a contiguous, zero-based index within the shard).

    The size is the text's UTF-8 byte length plus one, so null or empty text has size 1. A shard
    boundary deviates from its ideal offset by at most ``tolerance`` of a shard, or about half of
    the document that spans it. Identical texts are separated only when they span a boundary.
    Rows with the same id and text, including null ids, get adjacent slots in the same shard.
    Small inputs may leave shards empty. Other columns pass through, but existing columns with
    the three output names are replaced.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    text = text_or_empty()
    key = xxhash64(lit(seed), text)
    tiebreaker = xxhash64("doc_id")
    position = struct(key.alias("key"), tiebreaker.alias("tie")).alias("position")
    size = octet_length(text).cast("bigint") + 1
    keyed_docs = docs.select(row_struct(), position, size.alias("size"))
    split_points, ranges = _find_ranges(
        materialize(keyed_docs.drop("row"), "sizes"), num_shards, tolerance
    )

    num_tasks = get_shuffle_partitions(docs.sparkSession)
    schema_ddl = "range INT, task INT, shard INT, first_slot BIGINT"
    assignments = constant_table(
        docs.sparkSession, _assign_ranges(ranges, num_shards, num_tasks), schema_ddl
    )
    row_offset = (
        row_number().over(Window.partitionBy("task", "range").orderBy("position")) - 1
    )
    sharded_docs = (
        keyed_docs.withColumn("range", _range_index(split_points))
        .join(assignments, "range")
        .repartitionById(num_tasks, "task")
        .withColumn("slot", col("first_slot") + row_offset)
    )
    return unpack_row_struct(sharded_docs, "size", "shard", "slot")


def write_shards(docs: DataFrame, location: str, num_shards: int) -> None:
    """Write Parquet files to a new location, partitioned by shard and sorted by slot."""
    sorted_docs = assign_shards(docs, num_shards).sortWithinPartitions("shard", "slot")
    sorted_docs.write.partitionBy("shard").parquet(location)


def _find_ranges(
    sizes: DataFrame, num_shards: int, tolerance: float
) -> tuple[set[_Position], list[_Range]]:
    target_range_count = _RANGES_PER_TASK * get_shuffle_partitions(sizes.sparkSession)
    split_points: set[_Position] = set()
    ranges = _measure_ranges(sizes, split_points)
    for attempt in range(_MAX_SUBDIVISIONS):
        oversized_ranges = list(
            _find_oversized_ranges(ranges, num_shards, tolerance, target_range_count)
        )
        if not oversized_ranges:
            break
        for key, tiebreaker in _sample_quantiles(
            sizes, split_points, oversized_ranges, attempt
        ):
            # Split within a group of identical texts only if splitting at its start wasn't enough.
            group_start = (key, _MIN_TIEBREAKER)
            split_points.add(
                (key, tiebreaker) if group_start in split_points else group_start
            )
        ranges = _measure_ranges(sizes, split_points)
    return split_points, ranges


def _range_index(split_points: set[_Position]) -> Column:
    """Count the split points at or before a row's position, using binary search."""
    records = (
        {"key": key, "tie": tiebreaker} for key, tiebreaker in sorted(split_points)
    )
    sorted_points = constant_array(records, "key BIGINT, tie BIGINT")
    steps = lit(
        [2**power for power in reversed(range(len(split_points).bit_length() + 1))]
    )

    def advance(index: Column, step: Column) -> Column:
        can_advance = get(sorted_points, index + step - 1) <= col("position")
        return when(can_advance, index + step).otherwise(index)

    # Never null. Coalesce marks it non-nullable so joins don't add a filter that repeats the search.
    return coalesce(aggregate(steps, lit(0), advance), lit(0))


def _measure_ranges(sizes: DataFrame, split_points: set[_Position]) -> list[_Range]:
    position_hash = xxhash64("position")
    by_range = sizes.withColumn("range", _range_index(split_points)).groupBy("range")
    range_stats = by_range.agg(
        count("*"), F.sum("size"), F.min(position_hash) < F.max(position_hash)
    )
    ranges, size_before = [], 0
    for range_index, num_rows, size, divisible in sorted(range_stats.collect()):
        ranges.append(_Range(range_index, num_rows, size, size_before, divisible))
        size_before += size
    return ranges


def _find_oversized_ranges(
    ranges: list[_Range], num_shards: int, tolerance: float, target_range_count: int
) -> Iterator[dict]:
    """Yield ranges that are too large for a task or span shards, each with a target split size."""
    total_size = sum(key_range.size for key_range in ranges)
    for key_range in ranges:
        first_shard = int(key_range.size_before * num_shards / total_size + tolerance)
        last_shard = (
            ceil(
                (key_range.size_before + key_range.size) * num_shards / total_size
                - tolerance
            )
            - 1
        )
        num_splits = max(
            (last_shard - first_shard) * _SPLITS_PER_BOUNDARY,
            key_range.size * target_range_count // total_size,
        )
        if key_range.divisible and num_splits > 1:
            yield {"range": key_range.number, "part_size": key_range.size / num_splits}


def _sample_quantiles(
    sizes: DataFrame,
    split_points: set[_Position],
    oversized_ranges: list[dict],
    attempt: int,
) -> list[_Position]:
    """Estimate split points every ``part_size`` bytes from a size-weighted sample of rows."""
    targets = constant_table(
        sizes.sparkSession, oversized_ranges, "range INT, part_size DOUBLE"
    )
    bytes_per_sample = col("part_size") / _SAMPLES_PER_SPLIT
    uniform = xxhash64(lit(attempt), "position") / 2.0**64 + 0.5
    sample = (
        sizes.withColumn("range", _range_index(split_points))
        .join(targets, "range")
        .filter(uniform * bytes_per_sample < col("size"))
        .groupBy("range", "part_size", "position")
        .agg(
            F.sum(greatest("size", bytes_per_sample) / col("part_size")).alias("parts")
        )
    )
    cumulative_parts = F.sum("parts").over(
        Window.partitionBy("range").orderBy("position")
    )
    quantiles = sample.withColumn("filled", cumulative_parts).filter(
        "floor(filled) > floor(filled - parts)"
    )
    return sorted(map(tuple, quantiles.select("position.*").collect()))


def _assign_ranges(
    ranges: list[_Range], num_shards: int, num_tasks: int
) -> Iterator[dict]:
    """Assign each range to a shard and a task by the byte offset of its midpoint."""
    total_size = sum(key_range.size for key_range in ranges)
    shard_row_counts = [0] * num_shards
    for key_range in ranges:
        midpoint = key_range.size_before + key_range.size // 2
        shard = midpoint * num_shards // total_size
        task = midpoint * num_tasks // total_size
        yield {
            "range": key_range.number,
            "task": task,
            "shard": shard,
            "first_slot": shard_row_counts[shard],
        }
        shard_row_counts[shard] += key_range.rows
