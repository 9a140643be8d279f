"""An index of lines that occur in multiple documents, using about 20 bytes per distinct line.

Each line is identified by a 128-bit hash. The first half selects a shard, where a minimal perfect
hash function maps the line to a slot in three arrays. These store its fingerprint (the second
half), the number of rows containing it, and its owner (the smallest ``doc_id`` among those rows).
"""

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, pmod
from xxhash import xxh3_128_digest

from freshtable.llm.batches import split_large_batches
from freshtable.llm.perfect_hash import PerfectHash
from freshtable.llm.rows import get_shuffle_partitions, text_or_empty
from freshtable.sources.scratch import materialize
from freshtable.workers import ship_library

_LINES_PER_SHARD = 1_000_000
_SHARD_SCHEMA = (
    "shard BIGINT, level_bits ARRAY<BIGINT>, words BINARY,"
    " fingerprints BINARY, counts BINARY, owners BINARY, holdings BIGINT"
)


class LineIndex(NamedTuple):
    """``shards`` has one row per non-empty shard; ``holdings`` sums that shard's line counts."""

    shards: DataFrame
    shard_count: int
    min_chars: int


class LineHashes(NamedTuple):
    """Hashes, row indices and line numbers of a batch's lines that meet the minimum length."""

    rows: np.ndarray
    lines: np.ndarray
    keys: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes], min_chars: int) -> "LineHashes":
        row_indices, line_numbers, digests = [], [], []
        for row_index, text in enumerate(texts):
            for line_number, line in enumerate(
                map(bytes.strip, text.lower().split(b"\n"))
            ):
                if (
                    len(line) >= 4 * min_chars
                    or len(line.decode(errors="replace")) >= min_chars
                ):
                    row_indices.append(row_index)
                    line_numbers.append(line_number)
                    digests.append(xxh3_128_digest(line))
        keys = np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 2)
        return cls(
            np.array(row_indices, np.int64), np.array(line_numbers, np.int32), keys
        )

    def halves(self) -> dict[str, np.ndarray]:
        return dict(zip(("high", "low"), self.keys.view(np.int64).T))


class Shard:
    """An index shard, deserialized from its row for lookups."""

    def __init__(self, row: Mapping):
        self._function = PerfectHash(
            row["level_bits"], np.frombuffer(row["words"], "<u8")
        )
        self._fingerprints = np.frombuffer(row["fingerprints"], np.uint64)
        self._counts = np.frombuffer(row["counts"], np.uint32)
        self._owners = np.frombuffer(row["owners"], np.int64)

    def is_surplus(
        self, keys: np.ndarray, doc_ids: np.ndarray, min_documents: int
    ) -> np.ndarray:
        """Flag lines found in at least ``min_documents`` rows and owned by another document."""
        slots = self._function.slots(keys)
        is_indexed = (slots >= 0) & (self._fingerprints[slots] == keys[:, 1])
        is_common = self._counts[slots] >= min_documents
        return is_indexed & is_common & (self._owners[slots] != doc_ids)


def build_line_index(docs: DataFrame, min_chars: int = 10) -> LineIndex:
    """Index the lines of at least ``min_chars`` code points that occur in multiple rows.

    Lines are compared after stripping surrounding ASCII whitespace and lowercasing ASCII letters.
    Lines unique to one row are omitted, since a lookup for them matches no fingerprint.
    """
    ship_library(docs.sparkSession)

    def hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_large_batches(batches):
            hashes = LineHashes.of(batch["text"].to_pylist(), min_chars)
            lines = pa.table({**hashes.halves(), "row": hashes.rows})
            deduped = lines.group_by(lines.column_names, use_threads=False).aggregate(
                []
            )
            yield from deduped.set_column(
                2, "holder", batch["holder"].take(deduped["row"])
            ).to_batches()

    texts_df = docs.select(*doc_id_and_text())
    hashes_df = texts_df.mapInArrow(
        hash_lines, "high BIGINT, low BIGINT, holder BIGINT"
    )
    counts_df = hashes_df.groupBy("high", "low").agg(
        count("*").alias("count"), F.min("holder").alias("owner")
    )
    duplicates_df = materialize(counts_df.filter("count > 1"), "lines")
    shard_count = max(
        get_shuffle_partitions(docs.sparkSession),
        duplicates_df.count() // _LINES_PER_SHARD + 1,
    )
    by_shard = duplicates_df.withColumn(
        "shard", pmod("high", lit(shard_count))
    ).groupBy("shard")
    shards_df = materialize(
        by_shard.applyInArrow(_build_shard, _SHARD_SCHEMA), "line-index"
    )
    return LineIndex(shards_df, shard_count, min_chars)


def doc_id_and_text(prefix: str = "") -> tuple[Column, Column]:
    """Return ID and text columns for indexing. Null IDs sort last and null text becomes empty."""
    doc_id = coalesce(col(f"{prefix}doc_id").cast("bigint"), lit(2**63 - 1))
    return doc_id.alias("holder"), text_or_empty(f"{prefix}text").cast("binary").alias(
        "text"
    )


def to_hash_keys(lines: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.column_stack([lines["high"], lines["low"]]).view(np.uint64)


def _build_shard(lines: pa.Table) -> pa.Table:
    keys = to_hash_keys(lines)
    perfect_hash = PerfectHash.build(keys)
    slot_order = np.argsort(perfect_hash.slots(keys))
    counts = lines["count"].to_numpy()
    row = {
        "shard": lines["shard"][0].as_py(),
        "level_bits": perfect_hash.level_bits,
        "words": perfect_hash.words.tobytes(),
        "fingerprints": keys[slot_order, 1].tobytes(),
        "counts": np.minimum(counts[slot_order], 2**32 - 1).astype(np.uint32).tobytes(),
        "owners": lines["owner"].to_numpy()[slot_order].tobytes(),
        "holdings": int(counts.sum()),
    }
    return pa.Table.from_pylist([row])
