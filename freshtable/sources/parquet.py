"""Helpers for reading and writing plain Parquet datasets."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from freshtable.session import scoped_settings
from freshtable.sources.storage import escape_glob

TIMESTAMP_SETTINGS = {
    # Spark's default, INT96, has no statistics, so time filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A producer may send a bad date before 1900, which a session can be configured to reject.
    "spark.sql.parquet.datetimeRebaseModeInWrite": "CORRECTED",
}

_PARTITION_DISCOVERY_PREFIX = "spark.sql.sources.parallelPartitionDiscovery"
# Unlike object stores, these file systems list a thousand paths faster than a Spark job starts.
_FAST_LISTING_SCHEMES = ("file:", "hdfs:")
_UNKNOWN_SIZE = 2**63 - 1


def write_and_reread(
    rows: DataFrame, location: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write rows to a location that must not exist yet, and read them back."""
    spark = rows.sparkSession
    with scoped_settings(spark, TIMESTAMP_SETTINGS):
        rows.write.partitionBy(*partition_by).parquet(location)
    written_df = spark.read.schema(rows.schema).parquet(escape_glob(location))
    return written_df.select(*rows.columns) if partition_by else written_df


def fill_folder(
    rows: DataFrame, location: str, partition_by: Sequence[str] = (), **options
) -> None:
    """Write rows to a newly created directory, without a ``_SUCCESS`` marker."""
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    with scoped_settings(rows.sparkSession, TIMESTAMP_SETTINGS):
        writer.options(**options).partitionBy(*partition_by).mode("append").parquet(
            location
        )


def read_files(
    spark: SparkSession,
    paths: Iterable[str],
    schema: StructType | str | None,
    file_format: str = "parquet",
    **options,
) -> DataFrame:
    """Read files recursively from multiple paths, without inferring partition columns."""
    sc, paths = spark.sparkContext, list(paths)
    # Spark would otherwise start one listing task per path.
    settings = {
        f"{_PARTITION_DISCOVERY_PREFIX}.parallelism": str(sc.defaultParallelism)
    }
    if all(path.startswith(_FAST_LISTING_SCHEMES) for path in paths):
        settings[f"{_PARTITION_DISCOVERY_PREFIX}.threshold"] = "1000"
    reader = spark.read.options(recursiveFileLookup=True, **options)
    with scoped_settings(spark, settings):
        return reader.load(paths, file_format, schema)


def estimate_input_bytes(rows: DataFrame) -> int | None:
    """Estimate a plan's total input size without executing it. Return None if unknown."""
    leaves = rows._jdf.queryExecution().withCachedData().collectLeaves()
    total_bytes = sum(
        int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size())
    )
    return total_bytes if total_bytes < _UNKNOWN_SIZE else None


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as an empty relation."""
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(*columns).limit(0)
