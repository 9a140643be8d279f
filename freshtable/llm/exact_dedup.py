"""Exact deduplication that stays parallel when the corpus is heavily skewed toward one text.

Duplicates are aggregated in three stages. Each groups by the full content, so a digest collision
never merges different texts:

1. Spark's partial aggregation combines duplicates within each task before the shuffle.
2. The shuffle merges them by digest and salt. A digest's salt count is proportional to its row
   count. Duplicates within a task share a salt, so the task emits them as a single row.
3. Each digest's per-salt winners are combined. Unsalted digests already have their final winner,
   so most of the corpus is shuffled only once.

Only built-in Spark functions are used.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnotnull,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    replace,
    sha2,
    size,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from freshtable.llm.rows import (
    WHITESPACE,
    filter_kept_rows,
    row_key,
    get_shuffle_partitions,
    text_or_empty,
)
from freshtable.operators.joins import broadcast_if_small, lookup_join
from freshtable.sources.scratch import materialize

_SALTS_PER_TASK = 8
# A salt's members are collected into one row, which must stay small regardless of corpus size.
_MOST_ROWS_PER_SALT = 100_000


def find_exact_duplicates(
    docs: DataFrame, hash_fn: Callable[[Column], Column] = xxhash64
) -> DataFrame:
    """Return one row per input row, identifying which row to keep in each duplicate group.

    Texts are duplicates if they match after removing ASCII whitespace; null is treated as empty.
    The longest original text is kept, with ties broken by smallest ID (nulls last). If that row
    is repeated, only one occurrence is marked ``kept``. Returns ``doc_id``, ``keep_id``,
    ``group_size``, ``kept``, ``text_sha256`` (of the text without whitespace) and ``row_key``.
    Other columns are ignored.

    ``hash_fn`` only affects partitioning; the result is the same for any function.
    """
    text = text_or_empty()
    content = reduce(lambda acc, char: replace(acc, lit(char)), WHITESPACE, text)
    sort_key = struct((-length(text)).alias("shortness"), row_key().alias("row_key"))
    rows = docs.select(content.alias("content"), sort_key.alias("claim"))
    salted = _salt_skewed_digests(rows.withColumn("digest", hash_fn(col("content"))))
    groups = materialize(_merge_salted_groups(salted), "copies")

    combined = groups.join(
        broadcast_if_small(_combine_salt_winners(groups)), "group", "left"
    )
    winner = coalesce("overall_winner", "winner")
    winner_index = array_position("claims", winner["claim"]) - 1
    resolved = combined.select(
        winner["claim"]["row_key"]["doc_id"].alias("keep_id"),
        coalesce("overall_size", "size").alias("group_size"),
        when(winner["group"] == col("group"), winner_index).alias("winning_place"),
        "text_sha256",
        "claims",
    )
    return resolved.select("*", posexplode("claims").alias("place", "claim")).select(
        "claim.row_key.doc_id",
        "keep_id",
        "group_size",
        col("place").eqNullSafe(col("winning_place")).alias("kept"),
        "text_sha256",
        "claim.row_key",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, with all their columns."""
    return filter_kept_rows(docs, find_exact_duplicates(docs))


def _salt_skewed_digests(rows: DataFrame) -> DataFrame:
    """Salt digests above the per-salt row limit or 1/8 of a task's rows; others get a null salt."""
    rows_per_salt = (
        rows.count() // (_SALTS_PER_TASK * get_shuffle_partitions(rows.sparkSession))
        + 1
    )
    num_salts = ceil(count("*") / min(rows_per_salt, _MOST_ROWS_PER_SALT)).alias(
        "salts"
    )
    skewed_digests = materialize(
        rows.groupBy("digest").agg(num_salts).filter("salts > 1"), "crowded"
    )
    joined = lookup_join(rows, broadcast_if_small(skewed_digests), "digest", "left")
    return joined.withColumn("salt", spark_partition_id() % col("salts"))


def _merge_salted_groups(salted: DataFrame) -> DataFrame:
    by_content = salted.groupBy("digest", "salt", "content")
    merged = by_content.agg(collect_list("claim").alias("claims"))
    return merged.withColumn("group", monotonically_increasing_id()).select(
        "group",
        "digest",
        when(isnotnull("salt"), col("content")).alias("contested_content"),
        sha2("content", 256).alias("text_sha256"),
        struct(array_min("claims").alias("claim"), "group").alias("winner"),
        size("claims").cast("bigint").alias("size"),
        "claims",
    )


def _combine_salt_winners(groups: DataFrame) -> DataFrame:
    """Aggregate winners and sizes across salts, reading one row per salt and no member lists."""
    combined = (
        groups.filter(isnotnull("contested_content"))
        .groupBy("digest", "contested_content")
        .agg(
            F.min("winner").alias("overall_winner"),
            F.sum("size").alias("overall_size"),
            collect_list("group").alias("groups"),
        )
    )
    return combined.select(
        explode("groups").alias("group"), "overall_winner", "overall_size"
    )
