"""Stable assignment of keys to hash buckets."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, when, xxhash64


def key_hash(key: Column) -> Column:
    return xxhash64(key.cast("string"))


def hash_bucket(key: Column, num_buckets: int) -> Column:
    """Hash the key's string value to a bucket from 0 to ``num_buckets - 1``, or null for a null key.

    Spark shuffles partition by Murmur3. Using xxHash keeps bucketing independent of shuffle
    partitioning, so the keys in one bucket are still distributed across all join tasks.
    """
    bucket = pmod(key_hash(key), lit(num_buckets))
    return when(key.isNotNull(), bucket.cast("int"))
