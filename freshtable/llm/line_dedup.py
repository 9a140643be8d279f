"""Cross-document line deduplication using a perfect-hash index.

Individual lines are never joined or shuffled. If the measured index size is small, the index is
broadcast and probed map-side. Otherwise it stays sharded and line hashes are shuffled to their
shards, with hot shards replicated across tasks to handle skew. Both paths give the same result.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    explode_outer,
    get,
    isnull,
    lit,
    octet_length,
    pmod,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from freshtable.llm.batches import (
    find_run_starts,
    split_large_batches,
    with_computed_columns,
)
from freshtable.llm.line_index import (
    LineHashes,
    LineIndex,
    Shard,
    build_line_index,
    doc_id_and_text,
    to_hash_keys,
)
from freshtable.llm.rows import text_or_empty, unpack_row_struct, row_struct
from freshtable.operators.joins import broadcast_if_small
from freshtable.workers import ship_library

BROADCAST_INDEX_BYTES = 32 * 1024 * 1024

_PROBES_PER_REPLICA = 1_000_000
_DUPLICATE_LINES_FIELD = pa.field("surplus", pa.list_(pa.int32()))
_PROBE_SCHEMA = "holder BIGINT, content BIGINT, line INT, high BIGINT, low BIGINT"


def drop_common_lines(
    docs: DataFrame,
    index: LineIndex | None = None,
    min_documents: int = 2,
    broadcast_bytes: int = BROADCAST_INDEX_BYTES,
) -> DataFrame:
    """Remove lines found in at least ``min_documents`` rows from every ``text`` but the owner's.

    A line's owner is the smallest ``doc_id`` containing it (nulls last) and keeps all its
    occurrences. Adds ``n_lines``, counted before removal, and ``n_dropped``. ``index`` is built
    from ``docs`` if not provided. Null text is treated and returned as one empty line. Duplicate
    rows get identical results and are not deduplicated against each other. Other columns pass
    through unless an output column overwrites them.
    """
    if min_documents < 2:
        raise ValueError("A line needs at least two documents to be common")
    index = index or build_line_index(docs)
    ship_library(docs.sparkSession)
    shard_bytes = sum(map(octet_length, ("words", "fingerprints", "counts", "owners")))
    (index_bytes,) = index.shards.agg(zeroifnull(F.sum(shard_bytes))).first()
    probe_index = (
        _probe_broadcast_index
        if index_bytes <= broadcast_bytes
        else _probe_sharded_index
    )
    probed_df = probe_index(docs.select(row_struct()), index, min_documents)

    text = text_or_empty("row.text")
    n_lines = size("lines")
    retained_indices = array_except(sequence(lit(0), n_lines - 1), "surplus")
    deduped_text = array_join(
        transform(retained_indices, lambda i: get("lines", i)), "\n"
    )
    output_columns = {
        "text": when(size("surplus") > 0, deduped_text).otherwise(text),
        "n_lines": n_lines.cast("bigint"),
        "n_dropped": size("surplus").cast("bigint"),
    }
    # The generator blocks pushdown of downstream filters, which would re-split the text per line.
    lines = explode_outer(array(split(text, "\n")))
    return unpack_row_struct(
        probed_df.withColumn("lines", lines).withColumns(output_columns),
        *output_columns,
    )


def _probe_broadcast_index(
    rows: DataFrame, index: LineIndex, min_documents: int
) -> DataFrame:
    """Add ``surplus``, the line numbers to drop from each row, using a broadcast index."""
    shard_count = index.shard_count
    min_chars = index.min_chars
    shards_by_id = {row["shard"]: Shard(row) for row in index.shards.collect()}
    broadcast_shards = rows.sparkSession.sparkContext.broadcast(shards_by_id)

    def find_duplicate_lines(documents: pa.StructArray) -> pa.StructArray:
        hashes = LineHashes.of(documents.field("text").to_pylist(), min_chars)
        doc_ids = documents.field("holder").to_numpy()[hashes.rows]
        shard_ids = hashes.halves()["high"] % shard_count
        shard_order = np.argsort(shard_ids)
        is_duplicate = np.zeros(len(shard_ids), dtype=bool)
        for indices in np.split(shard_order, find_run_starts(shard_ids[shard_order]))[
            1:
        ]:
            if shard := broadcast_shards.value.get(shard_ids[indices[0]]):
                is_duplicate[indices] = shard.is_surplus(
                    hashes.keys[indices], doc_ids[indices], min_documents
                )
        offsets = hashes.rows[is_duplicate].searchsorted(np.arange(len(documents) + 1))
        line_numbers = pa.ListArray.from_arrays(offsets, hashes.lines[is_duplicate])
        return pa.StructArray.from_arrays(
            [line_numbers], fields=[_DUPLICATE_LINES_FIELD]
        )

    return with_computed_columns(
        rows,
        struct(*doc_id_and_text("row.")),
        pa.struct([_DUPLICATE_LINES_FIELD]),
        find_duplicate_lines,
    )


def _probe_sharded_index(
    rows: DataFrame, index: LineIndex, min_documents: int
) -> DataFrame:
    """Add ``surplus``, the line numbers to drop from each row, by shuffling hashes to shards."""
    min_chars = index.min_chars

    def generate_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_large_batches(batches):
            hashes = LineHashes.of(batch["text"].to_pylist(), min_chars)
            key_arrays = {
                name: batch[name].take(hashes.rows) for name in ("holder", "content")
            }
            yield pa.record_batch(
                {**key_arrays, "line": hashes.lines, **hashes.halves()}
            )

    def probe_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the probes for duplicate lines. Each shard row must directly precede its probes."""
        shard = None
        for batch in batches:
            is_shard = batch["arrays"].is_valid().to_numpy(zero_copy_only=False)
            for start, end in pairwise([*find_run_starts(is_shard), len(batch)]):
                if is_shard[start]:
                    shard = Shard(batch["arrays"][end - 1].as_py())
                    continue
                probes = batch[start:end]
                is_duplicate = shard.is_surplus(
                    to_hash_keys(probes), probes["holder"].to_numpy(), min_documents
                )
                yield probes.select(["holder", "content", "line"]).filter(is_duplicate)

    doc_id, text = doc_id_and_text("row.")
    join_keys = [doc_id, xxhash64(text).alias("content")]
    shards_df = index.shards.withColumn(
        "replicas", ceil(col("holdings") / _PROBES_PER_REPLICA)
    )
    replicas_df = shards_df.select(
        "shard",
        explode(sequence(lit(0), col("replicas") - 1)).alias("replica"),
        struct("level_bits", "words", "fingerprints", "counts", "owners").alias(
            "arrays"
        ),
    )
    probes_df = (
        rows.select(*join_keys, text)
        .mapInArrow(generate_probes, _PROBE_SCHEMA)
        .withColumn("shard", pmod("high", lit(index.shard_count)))
        .join(broadcast_if_small(shards_df.select("shard", "replicas")), "shard")
        .withColumn("replica", pmod(xxhash64("holder", "content"), "replicas"))
    )
    duplicates_df = (
        replicas_df.unionByName(probes_df.drop("replicas"), allowMissingColumns=True)
        .repartition("shard", "replica")
        .sortWithinPartitions("shard", "replica", isnull("arrays"))
        .mapInArrow(probe_shards, "holder BIGINT, content BIGINT, line INT")
        .groupBy("holder", "content")
        .agg(collect_set("line").alias("surplus"))
    )
    joined_df = rows.select("row", *join_keys).join(
        duplicates_df, ["holder", "content"], "left"
    )
    return joined_df.select("row", coalesce("surplus", array()).alias("surplus"))
