"""Build shingle (word n-gram) sets in a global order of ascending document frequency.

Distinct texts are hash-partitioned into blocks of a few megabytes. Each block pre-aggregates its
shingle counts and shuffles them to buckets as packed arrays, so even the most frequent shingle is
sent only once per block. Buckets return frequencies for shingles found in multiple texts. All
other shingles sort first and cannot match, so each set stores only their count.

Shingles are identified by a 58-bit hash but counted by a shorter fingerprint. Fingerprint
collisions can inflate a shingle's frequency, which affects its sort order but never set overlap.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest
from zstandard import ZstdCompressor, ZstdDecompressor

from freshtable.llm.batches import mix64, find_run_starts, split_large_batches
from freshtable.llm.rows import get_shuffle_partitions

_BLOCK_BYTES = 6 * 1024 * 1024
_MAX_BUCKETS = 2**24
_MAX_SEEN_KEYS = 200_000
_HASH_BITS = 58

_TEXT_SCHEMA = pa.schema({"key": pa.binary(), "text": pa.binary()})
_COUNT_SCHEMA = pa.schema(
    {
        "bucket": pa.int64(),
        "block": pa.int64(),
        "fingerprints": pa.binary(),
        "counts": pa.binary(),
    }
)
_FREQUENCY_SCHEMA = pa.schema(
    {"asker": pa.int64(), "slots": pa.binary(), "levels": pa.binary()}
)
_SET_SCHEMA = pa.schema(
    {"key": pa.binary(), "size": pa.int64(), "shared": pa.list_(pa.int64())}
)


def build_ordered_sets(
    texts: DataFrame, total_bytes: int, width: int, threshold: Fraction
) -> DataFrame:
    """Build one shingle set per distinct ``key`` in ``texts``, where ``key`` identifies ``text``.

    ``size`` is the number of distinct shingles of ``width`` words. ``shared`` lists those that also
    occur in other texts, as integers sorted in the global order. It is null if there are too few
    for the set to reach ``threshold`` similarity with any other.
    """
    num_blocks = max(
        get_shuffle_partitions(texts.sparkSession), ceil(total_bytes / _BLOCK_BYTES)
    )
    passes = _BlockPasses(width, threshold, buckets=min(num_blocks, _MAX_BUCKETS))
    by_block = (
        texts.mapInArrow(_deduplicate_and_compress, from_arrow_schema(_TEXT_SCHEMA))
        .withColumn("block", pmod(xxhash64("key"), lit(num_blocks)))
        .repartition("block")
        .dropDuplicates(["block", "key"])
        .groupBy("block")
    )
    counts = by_block.applyInArrow(
        lambda block: passes.count(block), from_arrow_schema(_COUNT_SCHEMA)
    )
    frequencies = counts.groupBy("bucket").applyInArrow(
        _compute_bucket_frequencies, from_arrow_schema(_FREQUENCY_SCHEMA)
    )
    return by_block.cogroup(frequencies.groupBy("asker")).applyInArrow(
        lambda block, block_frequencies: passes.order(block, block_frequencies),
        from_arrow_schema(_SET_SCHEMA),
    )


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingle hashes in ascending order.

    Text is split on ASCII whitespace and A to Z are lower-cased. A text with at least one word but
    fewer than ``width`` produces a single shingle.
    """
    for batch in split_large_batches([texts]):
        tokens = pc.ascii_split_whitespace(pc.ascii_lower(batch))
        is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
        words = tokens.flatten().cast(pa.binary()).dictionary_encode()
        dictionary_hashes = np.fromiter(
            map(xxh3_64_intdigest, words.dictionary.to_numpy(False)), np.uint64
        )
        word_hashes = dictionary_hashes[words.indices.to_numpy()[is_word]]
        text_offsets = np.append(0, np.cumsum(is_word))[tokens.offsets.to_numpy()]

        # Zero-pad each text to complete short shingles and stop shingles from spanning texts.
        padded = np.insert(word_hashes, np.repeat(text_offsets[1:], width), 0)
        shingle_hashes = np.zeros(len(padded) - width + 1, np.uint64)
        for shift in range(width):
            shingle_hashes = (
                shingle_hashes * 0x9E3779B97F4A7C15
                + padded[shift : shift + len(shingle_hashes)]
            )
        shingle_hashes = (mix64(shingle_hashes) >> (64 - _HASH_BITS)).view(np.int64)
        for text_index, (start, end) in enumerate(pairwise(text_offsets.tolist())):
            num_shingles = max(end - start - width + 1, 1) if end > start else 0
            sorted_hashes = np.sort(
                shingle_hashes[start + text_index * width :][:num_shingles]
            )
            yield sorted_hashes[find_run_starts(sorted_hashes)]


@dataclass(frozen=True)
class _BlockPasses:
    """Per-block count and order passes. A shingle's slot is its bucket and a 32-bit fingerprint."""

    width: int
    threshold: Fraction
    buckets: int

    def count(self, block: pa.Table) -> pa.Table:
        """Count the block's texts containing each slot, capped at 255 (enough for ordering)."""
        postings = np.sort(self._slots(np.concatenate(list(self._sets(block)))))
        starts = find_run_starts(postings)
        counts = np.minimum(np.diff(starts, append=len(postings)), 255).astype(np.uint8)
        slots = postings[starts]
        buckets, arrays = _pack_runs(slots >> 32, slots.astype(np.uint32), counts)
        block_ids = pa.repeat(block["block"][0], len(buckets))
        return pa.table([buckets, block_ids, *arrays], schema=_COUNT_SCHEMA)

    def order(self, block: pa.Table, frequencies: pa.Table) -> pa.Table:
        slots = _unpack_column(frequencies["slots"], np.int64)
        sort_order = np.argsort(slots)
        slots = np.append(slots[sort_order], np.iinfo(np.int64).max)
        log_frequencies = _unpack_column(frequencies["levels"], np.uint8)[
            sort_order
        ].astype(np.int64)

        def encode_set(shingles: np.ndarray) -> tuple[int, np.ndarray | None]:
            shingle_slots = self._slots(shingles)
            slot_indices = slots.searchsorted(shingle_slots)
            shared = np.flatnonzero(slots[slot_indices] == shingle_slots)
            if len(shared) < max(self.threshold * len(shingles), 1):
                return len(shingles), None
            return len(shingles), np.sort(
                log_frequencies[slot_indices[shared]] << _HASH_BITS | shingles[shared]
            )

        return pa.table(
            [block["key"], *zip(*map(encode_set, self._sets(block)))],
            schema=_SET_SCHEMA,
        )

    def _sets(self, block: pa.Table) -> Iterator[np.ndarray]:
        texts = map(ZstdDecompressor().decompress, block["text"].to_pylist())
        return shingle_sets(pa.array(texts, pa.string()), self.width)

    def _slots(self, shingles: np.ndarray) -> np.ndarray:
        """Map hashes to slots, preserving order so that looking up a sorted set is cheap."""
        return shingles // (2 ** (_HASH_BITS - 32) // self.buckets + 1)


def _deduplicate_and_compress(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate texts within a task (best effort) and compress them to reduce shuffle size."""
    compress = ZstdCompressor(level=1).compress
    seen_keys = set()
    for batch in split_large_batches(batches):
        rows = zip(
            batch["key"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist()
        )
        new_texts = {key: text for key, text in rows if key not in seen_keys}
        if len(seen_keys) > _MAX_SEEN_KEYS:
            seen_keys.clear()
        seen_keys.update(new_texts)
        yield pa.record_batch(
            [list(new_texts), list(map(compress, new_texts.values()))],
            schema=_TEXT_SCHEMA,
        )


def _compute_bucket_frequencies(parts: pa.Table) -> pa.Table:
    """Return each block's slots that occur in multiple texts, with log-scaled frequencies."""
    fingerprints = _unpack_column(parts["fingerprints"], np.uint32).astype(np.int64)
    sorted_keys = np.sort(fingerprints << 31 | np.arange(len(fingerprints)))
    sort_order = sorted_keys & (2**31 - 1)
    starts = find_run_starts(sorted_keys >> 31)
    sums = np.add.reduceat(
        _unpack_column(parts["counts"], np.uint8)[sort_order], starts, dtype=np.int64
    )
    frequencies = np.empty_like(sort_order)
    frequencies[sort_order] = np.repeat(sums, np.diff(starts, append=len(sort_order)))

    shared = np.flatnonzero(frequencies > 1)
    block_ids, arrays = _pack_runs(
        np.repeat(parts["block"].to_numpy(), pc.binary_length(parts["counts"]))[shared],
        parts["bucket"][0].as_py() << 32 | fingerprints[shared],
        np.minimum(np.log2(frequencies[shared] - 1), 31).astype(np.uint8),
    )
    return pa.table([block_ids, *arrays], schema=_FREQUENCY_SCHEMA)


def _pack_runs(
    keys: np.ndarray, *columns: np.ndarray
) -> tuple[np.ndarray, list[list[bytes]]]:
    """Return the key of each run of equal ``keys`` and its slice of every column as bytes."""
    starts = find_run_starts(keys)
    run_bounds = list(pairwise([*starts.tolist(), len(keys)]))
    return keys[starts], [
        [column[start:end].tobytes() for start, end in run_bounds] for column in columns
    ]


def _unpack_column(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_numpy()), dtype)
