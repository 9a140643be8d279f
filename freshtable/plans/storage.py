"""Audit warehouse storage usage, file integrity and file sizes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    get,
    lit,
    max_by,
    regr_intercept,
    regr_slope,
    size,
    split,
    struct,
    try_divide,
    when,
)

from freshtable.operators.joins import lookup_join
from freshtable.plans.compaction import TARGET_FILE_BYTES
from freshtable.plans.snapshots import get_current_snapshots, mark_current

# Categories for referenced paths, in order of precedence.
_USAGE_CATEGORIES = ("live", "history", "metadata")


def find_missing_or_mismatched_files(
    snapshots: DataFrame, files: DataFrame, objects: DataFrame
) -> DataFrame:
    """Find referenced data files that are missing from storage or have a mismatched size."""
    stored_sizes = objects.select("file_path", col("file_size").alias("stored_bytes"))
    mismatched = lookup_join(files, stored_sizes, "file_path", "left").filter(
        ~col("stored_bytes").eqNullSafe(col("file_size"))
    )
    mismatch_type = when(col("stored_bytes").isNull(), "missing").otherwise(
        "size_differs"
    )
    return (
        lookup_join(mismatched, mark_current(snapshots), "snapshot_id")
        .groupBy(
            "table_name", "file_path", mismatch_type.alias("problem"), "stored_bytes"
        )
        .agg(
            count("*").alias("snapshot_count"),
            bool_or("is_current").alias("breaks_current"),
        )
    )


def compute_storage_usage(
    snapshots: DataFrame, files: DataFrame, objects: DataFrame, database: str = "db"
) -> DataFrame:
    """Total the files and bytes per table folder and category, counting each object once."""
    is_live = col("table_name").isNotNull()
    data_refs = lookup_join(
        files, get_current_snapshots(snapshots), "snapshot_id", "left"
    ).select(
        "file_path",
        when(is_live, _USAGE_CATEGORIES.index("live"))
        .otherwise(_USAGE_CATEGORIES.index("history"))
        .alias("use"),
    )
    list_refs = snapshots.select("list_path", lit(_USAGE_CATEGORIES.index("metadata")))
    usage = (
        data_refs.union(list_refs).groupBy("file_path").agg(F.min("use").alias("use"))
    )

    segments = split("file_path", "/", 3)
    folder = when(
        (size(segments) == 3) & (get(segments, 0) == database), get(segments, 1)
    )
    category = coalesce(
        get(lit(list(_USAGE_CATEGORIES)), "use"),
        when(col("file_path").startswith("checkpoints/"), "checkpoint"),
        lit("unreferenced"),
    )
    return (
        objects.join(usage, "file_path", "left")
        .groupBy(folder.alias("folder"), category.alias("category"))
        .agg(
            count("*").alias("file_count"),
            F.sum("file_size").alias("total_bytes"),
            F.min("modified_at").alias("oldest_at"),
        )
    )


def compute_bucket_skew(live_files: DataFrame, buckets: int = 16) -> DataFrame:
    """Compute each table's largest bucket and ``skew``, from 1 (uniform) to ``buckets`` (worst)."""
    records = col("records")
    return (
        live_files.dropna(subset="key_bucket")
        .groupBy("table_name", "key_bucket")
        .agg(F.sum("record_count").alias("records"))
        .groupBy("table_name")
        .agg(
            count("*").alias("buckets_used"),
            F.sum(records).alias("total_records"),
            max_by("key_bucket", struct(records, -col("key_bucket"))).alias(
                "top_bucket"
            ),
            F.max(records).alias("top_records"),
            try_divide(F.max(records) * float(buckets), F.sum(records)).alias("skew"),
        )
    )


def fit_file_size_model(
    snapshots: DataFrame, files: DataFrame, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Fit ``file_size = base_bytes + bytes_per_record * record_count`` to each table's files.

    ``target_records`` is the estimated row count at which a file reaches ``target_bytes``.
    """
    file_stats = (
        lookup_join(files, snapshots.select("snapshot_id", "table_name"), "snapshot_id")
        .groupBy("table_name", "file_path")
        .agg(F.max("file_size").alias("bytes"), F.max("record_count").alias("records"))
    )
    can_fit = F.min("records") < F.max("records")
    models = file_stats.groupBy("table_name").agg(
        count("*").alias("file_count"),
        when(can_fit, regr_intercept("bytes", "records")).alias("base_bytes"),
        when(can_fit, regr_slope("bytes", "records")).alias("bytes_per_record"),
    )
    slope = col("bytes_per_record")
    target_records = when(slope > 0, (target_bytes - col("base_bytes")) / slope)
    return models.withColumn("target_records", target_records)
