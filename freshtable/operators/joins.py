"""Joins that preserve parallelism when join keys are skewed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    collect_set,
    explode,
    floor,
    least,
    lit,
    log2,
    octet_length,
    sequence,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DatetimeType,
    NumericType,
    StructField,
    StructType,
)

# Maximum size eligible for a broadcast hint, as estimated by ``total_bytes``.
BROADCAST_BYTES = 64 * 1024 * 1024

_BYTES_PER_FIELD = 16

# Bins are 16, 16 * 1024, ... offsets wide. Each range uses the smallest width at which it spans
# at most about 64 bins, so it is also at least 1/16 of a bin long.
_MIN_BIN_BITS = 4
_BITS_PER_LEVEL = 10


def lookup_join(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table with few rows per key.

    Adaptive query execution splits a skewed partition only if both sides come directly from a
    shuffle. A lookup produced by ``groupBy(key)`` does not: Spark would reuse its partitioning and
    send all rows of the hot key to one task. Adding the key's hash to the join keys forces both
    sides to shuffle. Spark can still broadcast a lookup that is small enough.
    """
    key_types = {df.schema[key].dataType.simpleString() for df in (rows, lookup)}
    if len(key_types) > 1:
        raise TypeError(
            f"{key!r} needs one type to hash alike, not {sorted(key_types)}"
        )
    key_hash = xxhash64(key).alias("_key_hash")
    joined = rows.select("*", key_hash).join(
        lookup.select("*", key_hash), ["_key_hash", key], how
    )
    return joined.drop("_key_hash")


def total_bytes(schema: StructType) -> Column:
    """Return an aggregate that estimates in-memory size, including variable-length values."""
    lengths = [
        zeroifnull(_byte_length(field))
        for field in schema
        if not _has_fixed_width(field)
    ]
    return zeroifnull(
        F.sum(sum(lengths, lit(_BYTES_PER_FIELD * len(schema)).cast("bigint")))
    )


def fits_broadcast(size_in_bytes: int) -> bool:
    return size_in_bytes <= BROADCAST_BYTES


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Compute a lookup table's size and add a broadcast hint if it is within ``BROADCAST_BYTES``.

    Without the hint, Spark detects that an aggregate is small only after shuffling the other side.
    """
    (size,) = lookup.agg(total_bytes(lookup.schema)).first()
    return broadcast(lookup) if fits_broadcast(size) else lookup


def join_offset_ranges(messages: DataFrame, ranges: DataFrame) -> DataFrame:
    """Join each message to every range in its partition that contains its offset.

    ``start_offset`` is inclusive and ``end_offset`` is exclusive. Joining on the partition alone
    would compare every message with every range in it. Instead, offsets are binned and a message
    is compared only with the ranges that overlap its bin. Bin width scales with each range's
    length, so a few huge ranges neither cause a row explosion nor force short ranges into coarse
    bins.
    """
    start = col("start_offset")
    end = col("end_offset")
    offset = col("msg_offset")
    length = end.cast("decimal(20,0)") - start
    bits = floor(log2(length) / _BITS_PER_LEVEL) * _BITS_PER_LEVEL + _MIN_BIN_BITS
    with_bits = ranges.filter(start < end).withColumn(
        "_bits", least(bits, lit(63)).cast("int")
    )
    binned_ranges = with_bits.withColumn(
        "_bin", explode(sequence(_bin(start), _bin(end - 1)))
    )

    bin_widths = with_bits.agg(collect_set("_bits")).scalar()
    probes = messages.withColumn("_widths", bin_widths).withColumn(
        "_bits", explode("_widths")
    )
    return (
        probes.withColumn("_bin", _bin(offset))
        .join(binned_ranges, ["msg_partition", "_bits", "_bin"])
        .filter((start <= offset) & (offset < end))
        .drop("_widths", "_bits", "_bin")
    )


def _bin(offset: Column) -> Column:
    return call_function("shiftright", offset, col("_bits"))


def _has_fixed_width(field: StructField) -> bool:
    return isinstance(field.dataType, (BooleanType, DatetimeType, NumericType))


def _byte_length(field: StructField) -> Column:
    value = col(field.name)
    return octet_length(
        value if field.dataType == BinaryType() else value.cast("string")
    )
