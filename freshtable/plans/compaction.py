"""Plan small-file compaction. A null day or bucket is treated as a regular partition value."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    element_at,
    expr,
    get,
    greatest,
    lit,
    struct,
    when,
)

from freshtable.operators import running
from freshtable.operators.joins import lookup_join
from freshtable.sources.scratch import materialize

TARGET_FILE_BYTES = 128 * 1024 * 1024

TABLE_PARTITION = ("ts_day", "key_bucket")
WAREHOUSE_PARTITION = ("table_name", *TABLE_PARTITION)

_SIZE_CLASSES = ("single", "paired", "pooled")


def find_fragmented_partitions(
    live_files: DataFrame,
    threshold_bytes: int = TARGET_FILE_BYTES,
    target_bytes: int = TARGET_FILE_BYTES,
    partition_cols: Sequence[str] = WAREHOUSE_PARTITION,
) -> DataFrame:
    """Find partitions with multiple small files and estimate ``target_files`` after compaction."""
    is_small = col("file_size") < threshold_bytes
    files_needed = expr(f"(small_bytes + {target_bytes - 1}) div {target_bytes}")
    return (
        live_files.groupBy(*partition_cols)
        .agg(
            count("*").alias("file_count"),
            count_if(is_small).alias("small_files"),
            F.sum(when(is_small, col("file_size"))).alias("small_bytes"),
            F.sum(when(is_small, col("record_count"))).alias("small_records"),
        )
        .filter(col("small_files") >= 2)
        .withColumn("target_files", greatest(files_needed, lit(1)))
    )


def select_files_to_compact(
    live_files: DataFrame,
    threshold_bytes: int,
    target_bytes: int,
    partition_cols: Sequence[str] = TABLE_PARTITION,
) -> DataFrame:
    """Return small files in fragmented partitions, adding ``partition`` and ``target_files``."""
    partition_key = struct(*partition_cols).alias("partition")
    fragmented = find_fragmented_partitions(
        live_files, threshold_bytes, target_bytes, partition_cols
    )
    small_files = live_files.filter(col("file_size") < threshold_bytes).select(
        "*", partition_key
    )
    return lookup_join(
        small_files, fragmented.select(partition_key, "target_files"), "partition"
    )


def plan_rewrite_groups(
    live_files: DataFrame, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Bin-pack each fragmented partition's small files into groups of at most ``target_bytes``.

    No two groups in a partition can be merged without exceeding the target. Greedy packing
    achieves this sequentially; using running sums scales to any number of files per partition.
    Nearly all bins are more than half full by construction (see ``_assign_bins``). The underfilled
    bins, at most two, are combined and then merged into the smallest remaining bin if they fit.
    """
    small_files = select_files_to_compact(
        live_files, target_bytes, target_bytes, WAREHOUSE_PARTITION
    )
    small_files = materialize(
        small_files.select("partition", "file_path", "file_size"), "small-files"
    )
    binned = materialize(_assign_bins(small_files, target_bytes), "slots")

    is_over_half_full = col("bytes") * 2 > target_bytes
    class_offsets = [
        count_if(is_over_half_full & (col("size_class") < size_class))
        for size_class in range(len(_SIZE_CLASSES) + 1)
    ]
    bin_stats = (
        binned.groupBy("partition", "size_class", "slot")
        .agg(F.sum("file_size").alias("bytes"))
        .groupBy("partition")
        .agg(
            array(*class_offsets).alias("heavy_before"),
            F.sum(when(~is_over_half_full, col("bytes"))).alias("light_bytes"),
            F.min(when(is_over_half_full, struct("bytes", "size_class", "slot"))).alias(
                "lightest"
            ),
        )
    )

    def get_group_no(size_class: Column, bin_index: Column) -> Column:
        return get("heavy_before", size_class) + bin_index + 1

    initial_group_no = get_group_no(col("size_class"), col("slot"))
    group_no = (
        when(
            initial_group_no <= get("heavy_before", col("size_class") + 1),
            initial_group_no,
        )
        .when(
            col("light_bytes") + col("lightest.bytes") <= target_bytes,
            get_group_no(col("lightest.size_class"), col("lightest.slot")),
        )
        .otherwise(element_at("heavy_before", -1) + 1)
    )
    return lookup_join(binned, bin_stats, "partition").select(
        "partition.*", "file_path", "file_size", group_no.cast("int").alias("group_no")
    )


def _assign_bins(small_files: DataFrame, target_bytes: int) -> DataFrame:
    """Assign each file a zero-based bin index (``slot``) within its partition and ``size_class``.

    Files over half the target size get their own bin, and those over a quarter are paired. The
    rest are binned by cumulative size at intervals of three quarters of the target, leaving room
    for a file that crosses the boundary. Only the last bin of a class can be half full or less.
    """
    scaled_size = col("file_size") * 4
    bin_width = 3 * target_bytes
    size_class = (
        when(scaled_size > 2 * target_bytes, _SIZE_CLASSES.index("single"))
        .when(scaled_size > target_bytes, _SIZE_CLASSES.index("paired"))
        .otherwise(_SIZE_CLASSES.index("pooled"))
    )
    weights = array(lit(bin_width * 2), lit(bin_width), scaled_size * 2)
    with_offsets = running.with_running_aggregate(
        small_files.withColumn("size_class", size_class),
        "start",
        running.SUM,
        get(weights, "size_class"),
        key=struct("partition", "size_class"),
        order=col("file_path"),
    )
    return with_offsets.withColumn("slot", expr(f"start div {bin_width * 2}")).drop(
        "start"
    )
