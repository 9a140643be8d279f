"""Topic audit reports. Rows with the same partition and offset are duplicates of one message."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lag,
    lit,
    max_by,
    min_by,
    posexplode,
    shiftright,
    struct,
    when,
)

from freshtable.functions import payloads
from freshtable.functions.timestamps import millis_between, utc_day
from freshtable.operators import running
from freshtable.sources.scratch import materialize
from freshtable.sources.topics import POSITION
from freshtable.workers import ship_library

_BLOCK_BITS = 16


def audit_offsets(messages: DataFrame) -> DataFrame:
    """Count redeliveries, offset gaps and producer clock reversals for each partition.

    Adjacent messages are compared within blocks of 65,536 offsets, then across the boundaries of
    65,536 such blocks, and so on. This caps each window at 65,536 rows for any partition size.
    """
    deduplicated_df = messages.groupBy(*POSITION).agg(
        F.min("msg_ts").alias("msg_ts"), count("*").alias("rows")
    )
    ranges_df = deduplicated_df.select(
        "msg_partition",
        lit(1).alias("message_count"),
        (col("rows") - 1).alias("redelivered"),
        *(col("msg_offset").alias(name) for name in ("first_offset", "last_offset")),
        *(col("msg_ts").alias(name) for name in ("first_ts", "last_ts")),
        *(lit(0).alias(name) for name in ("gap_count", "clock_reversals")),
    )
    for bits in range(_BLOCK_BITS, 64, _BLOCK_BITS):
        blocks_df = ranges_df.withColumn("block", shiftright("first_offset", bits))
        ranges_df = _merge_range_summaries(blocks_df, ["msg_partition", "block"])
    offset_span = col("last_offset") - col("first_offset")
    return _merge_range_summaries(ranges_df, ["msg_partition"]).select(
        "msg_partition",
        "message_count",
        "redelivered",
        "first_offset",
        "last_offset",
        "gap_count",
        (offset_span - col("message_count") + 1).alias("missing_offsets"),
        "clock_reversals",
    )


def summarize_arrival_order(
    records: DataFrame, key_col: str, version_col: str
) -> DataFrame:
    """Count decoded messages per day by how they compare with their key's highest prior version.

    A message's ``kind`` is ``undated``, ``first``, ``newer``, ``equal`` or ``stale``.
    ``max_behind_ms`` is the largest lag of any stale message.
    """
    keyed_df = (
        records.dropna(subset=key_col)
        .select(key_col, version_col, "msg_ts", *POSITION)
        .distinct()
    )
    running_max_df = running.with_running_aggregate(
        materialize(keyed_df, "arrivals"),
        "mark",
        running.MAX,
        col(version_col),
        key=col(key_col),
        order=struct("msg_ts", *POSITION),
    )
    version = col(version_col)
    prior_max = col("mark")
    kind = (
        when(version.isNull(), "undated")
        .when(prior_max.isNull(), "first")
        .when(version > prior_max, "newer")
        .when(version == prior_max, "equal")
        .otherwise("stale")
    )
    return running_max_df.groupBy(
        utc_day("msg_ts").alias("msg_day"), kind.alias("kind")
    ).agg(
        count("*").alias("message_count"),
        F.max(when(version < prior_max, millis_between(version, prior_max))).alias(
            "max_behind_ms"
        ),
    )


def detect_schema_drift(messages: DataFrame, declared: Sequence[str]) -> DataFrame:
    """Report each top-level payload field and JSON type, with its count and first/last seen time.

    Messages are first aggregated by JSON skeleton, so only the distinct skeletons are parsed.
    """
    ship_library(messages.sparkSession)
    skeleton = payloads.to_json_skeleton(payloads.decode_utf8(col("msg_value")))
    skeletons_df = (
        messages.select(*POSITION, "msg_ts", skeleton.alias("outline"))
        .distinct()
        .groupBy("outline")
        .agg(
            count("*").alias("messages"),
            F.min("msg_ts").alias("first_seen"),
            F.max("msg_ts").alias("last_seen"),
        )
    )
    fields = posexplode(payloads.parse_json_skeleton(col("outline")))
    last_value_type = max_by(payloads.json_type(col("value")), "place")
    return (
        skeletons_df.select("*", fields.alias("place", "field_name", "value"))
        .groupBy(*skeletons_df.columns, "field_name")
        .agg(last_value_type.alias("json_type"))
        .groupBy("field_name", "json_type")
        .agg(
            F.sum("messages").alias("message_count"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .withColumn("declared", col("field_name").isin(list(declared)))
    )


def _merge_range_summaries(
    ranges_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Merge consecutive offset range summaries, checking each boundary for gaps and reversals."""
    offset_window = Window.partitionBy(*group_cols).orderBy("first_offset")
    flagged_df = ranges_df.withColumns(
        {
            "is_after_gap": col("first_offset") - 1
            > lag("last_offset").over(offset_window),
            "is_reversal": col("first_ts") < lag("last_ts").over(offset_window),
        }
    )
    return flagged_df.groupBy(*group_cols).agg(
        F.sum("message_count").alias("message_count"),
        F.sum("redelivered").alias("redelivered"),
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        min_by("first_ts", "first_offset").alias("first_ts"),
        max_by("last_ts", "last_offset").alias("last_ts"),
        (F.sum("gap_count") + count_if("is_after_gap")).alias("gap_count"),
        (F.sum("clock_reversals") + count_if("is_reversal")).alias("clock_reversals"),
    )
