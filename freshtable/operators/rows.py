"""Row-level projection, filtering, preview and comparison helpers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    desc_nulls_last,
    expr,
    lit,
    row_number,
)
from pyspark.sql.types import StructType

PREVIEW_ROWS = 20

Condition = Column | str


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select exactly the schema's columns and cast them using SQL ``INSERT`` rules.

    Only hidden columns (prefixed with ``_``) may be missing; they are filled with nulls.
    """
    for name in set(schema.names) - set(df.columns):
        if not name.startswith("_"):
            raise ValueError(f"The rows lack the column {name!r}")
        df = df.withColumn(name, lit(None).cast(schema[name].dataType))
    return df.to(schema)


def as_column(condition: Condition) -> Column:
    return expr(condition) if isinstance(condition, str) else condition


def is_true(condition: Condition) -> Column:
    """Convert a Column or SQL condition to a predicate that treats null as false."""
    return coalesce(as_column(condition), lit(False))


def count_matching(df: DataFrame, condition: Condition) -> DataFrame:
    """Return a single row with the total ``row_count`` and the condition's ``match_count``."""
    return df.agg(
        count("*").alias("row_count"), count_if(is_true(condition)).alias("match_count")
    )


def preview(
    df: DataFrame, order_by: Sequence[str], limit: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the top rows by ``order_by`` (nulls last) with a ``row_no``, avoiding a full sort."""
    ordering = [asc_nulls_last(name) for name in order_by]
    top_rows = df.orderBy(*ordering).limit(limit)
    return top_rows.select(
        row_number().over(Window.orderBy(*ordering)).alias("row_no"), "*"
    )


def deduplicate_by_key(df: DataFrame, key: str, version: str) -> DataFrame:
    """Keep the row with the highest version for each key.

    Ties are broken by the remaining columns in ascending order. Nulls always sort last.
    Spark applies the rank filter in each task before the shuffle, so the rows of a hot key
    are never all sent to one task.
    """
    tiebreakers = (
        asc_nulls_last(name) for name in df.columns if name not in (key, version)
    )
    rank = row_number().over(
        Window.partitionBy(key).orderBy(desc_nulls_last(version), *tiebreakers)
    )
    return df.withColumn("_rank", rank).filter(col("_rank") == 1).drop("_rank")


def diff_row_counts(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return distinct rows whose ``old_copies`` and ``new_copies`` differ (null-safe match)."""
    combined = old_df.withColumn("_is_new", lit(False)).unionByName(
        new_df.withColumn("_is_new", lit(True)), allowMissingColumns=True
    )
    return (
        combined.groupBy(*(name for name in combined.columns if name != "_is_new"))
        .agg(
            count_if(~col("_is_new")).alias("old_copies"),
            count_if("_is_new").alias("new_copies"),
        )
        .filter(col("old_copies") != col("new_copies"))
    )
