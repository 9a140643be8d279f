"""Helpers for identifying and filtering document rows. Everything runs in the JVM."""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    from_json,
    inline,
    isnull,
    lit,
    struct,
    xxhash64,
)

from freshtable.operators.joins import broadcast_if_small
from freshtable.sources.parquet import estimate_input_bytes
from freshtable.sources.scratch import materialize

# ASCII whitespace characters, used as word delimiters.
WHITESPACE = " \t\n\x0b\x0c\r"

# Default Parquet row group size. A row group cannot be split across tasks.
_ROW_GROUP_BYTES = 128 * 1024 * 1024


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column).cast("string"), lit(""))


def row_key(*other_columns: str) -> Column:
    """Build a compact key that distinguishes rows even when ids are null or duplicated.

    Keys sort by ``doc_id``, nulls last. Rows with the same id, text and ``other_columns`` values
    share a key.
    """
    return struct(
        isnull("doc_id").alias("no_id"),
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64(text_or_empty(), *other_columns).alias("content"),
    )


def row_struct() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return struct("*").alias("row")


def unpack_row_struct(df: DataFrame, *result_columns: str) -> DataFrame:
    """Flatten the ``row`` struct and add ``result_columns``, replacing fields of the same name."""
    row = col("row")
    for name in result_columns:
        row = row.withField(name, col(name))
    return df.select(row.alias("row")).select("row.*")


def drop_rows(docs: DataFrame, key: Column, rows_to_drop: DataFrame) -> DataFrame:
    """Drop documents whose ``key`` matches a ``row_key`` in ``rows_to_drop``."""
    keys = broadcast_if_small(rows_to_drop.select("row_key"))
    return unpack_row_struct(
        _with_row_key(docs, key).join(keys, "row_key", "left_anti")
    )


def filter_kept_rows(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Filter by ``keep_flags``, one (``row_key``, ``kept``) per row, and deduplicate by row key."""
    key_stats = keep_flags.groupBy("row_key").agg(
        F.max("kept").alias("won"), count("*").alias("rows")
    )
    affected_keys = materialize(key_stats.filter("NOT won OR rows > 1"), "losers")
    unaffected_docs = drop_rows(docs, row_key(), affected_keys)
    keys_to_deduplicate = affected_keys.filter("won").select("row_key")
    if keys_to_deduplicate.isEmpty():
        return unaffected_docs
    duplicates = _with_row_key(docs, row_key()).join(
        broadcast_if_small(keys_to_deduplicate), "row_key"
    )
    return unaffected_docs.union(
        unpack_row_struct(duplicates.dropDuplicates(["row_key"]))
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_if_few_files(df: DataFrame) -> DataFrame:
    """Repartition across all cores if the file scan would use at most a quarter of them.

    Worthwhile before work that costs several times as much as a shuffle, such as tokenising.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    input_bytes = estimate_input_bytes(df)
    max_scan_tasks = num_cores // 4
    if (
        input_bytes is None
        or input_bytes > max_scan_tasks * _ROW_GROUP_BYTES
        or len(df.inputFiles()) > max_scan_tasks
    ):
        return df
    return df.repartition(num_cores)


def constant_array(records: Iterable[Mapping], schema_ddl: str) -> Column:
    """Build a constant array of structs from records, sent to the JVM in a single call."""
    return from_json(lit(json.dumps(list(records))), f"ARRAY<STRUCT<{schema_ddl}>>")


def constant_table(
    spark: SparkSession, records: Iterable[Mapping], schema_ddl: str
) -> DataFrame:
    """Build a small broadcast table from records without using a Python worker."""
    return broadcast(
        spark.range(0, 1, 1, 1).select(inline(constant_array(records, schema_ddl)))
    )


def _with_row_key(docs: DataFrame, key: Column) -> DataFrame:
    return docs.select(row_struct(), key.alias("row_key"))
