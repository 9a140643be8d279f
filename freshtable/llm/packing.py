"""Pack tokenized documents into training sequences with little padding.

Only documents longer than a sequence are split. Spark builds a histogram of piece lengths, a
cutting-stock solver turns it into packing patterns, and each piece is assigned to a sequence by
its rank within its length bin. Token IDs are stored as little-endian unsigned 32-bit integers.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import batched, pairwise
from math import ceil
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    desc,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    raise_error,
    rpad,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from freshtable.llm.batches import (
    sanitize_utf8,
    materialize_in_small_batches,
    split_large_batches,
)
from freshtable.llm.cutting_stock import Pattern, choose_patterns
from freshtable.llm.rows import constant_table, unpack_row_struct, row_struct
from freshtable.llm.word_cache import ID_BYTES, WordCache, pack_ids
from freshtable.operators.running import SUM, with_running_aggregate
from freshtable.session import scoped_settings
from freshtable.workers import ship_library

CAPACITY = 2048

_WORDS_PER_CALL = 1000
_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "doc_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)
_PLACEMENT_SCHEMA = "width INT, first_rank BIGINT, end_rank BIGINT, per_sequence INT, first_sequence BIGINT"


def tokenize_and_split(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split into pieces of up to ``capacity`` tokens.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids`` per piece; other columns
    are ignored. ``tokenizer_file`` must define a byte-level BPE in ``tokenizers`` format. Special
    token strings in the input are encoded as ordinary text. Null or empty text yields only
    ``end_id``. Every row produces its own pieces, including duplicates and rows with a null ID.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    _require_byte_level(Tokenizer.from_str(tokenizer_json))
    ship_library(docs.sparkSession)
    eos_bytes = pack_ids([end_id])

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_cache = _get_word_cache(tokenizer_json)
        for batch in split_large_batches(batches):
            pieces = []
            encoded = word_cache.encode(batch["text"]).to_pylist()
            for doc_id, text_ids in zip(batch["doc_id"].to_pylist(), encoded):
                ids = text_ids + eos_bytes
                doc_tokens = len(ids) // ID_BYTES
                for start in range(0, doc_tokens, capacity):
                    piece = ids[start * ID_BYTES : (start + capacity) * ID_BYTES]
                    pieces.append(
                        (doc_id, start, len(piece) // ID_BYTES, doc_tokens, piece)
                    )
            yield pa.record_batch(list(zip(*pieces)), schema=_PIECE_SCHEMA)

    texts_df = docs.select(col("doc_id").cast("bigint"), sanitize_utf8().alias("text"))
    return texts_df.mapInArrow(tokenize_batches, from_arrow_schema(_PIECE_SCHEMA))


def pack_pieces(
    pieces: DataFrame, capacity: int = CAPACITY, bins: int = 512
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, both zero-based and without gaps.

    Requires ``doc_id``, ``start`` and a ``length`` between 1 and ``capacity``. Other columns pass
    through unless an output column overwrites them. Lengths are grouped into ``bins`` equal-width
    bins, so each piece over-allocates by less than ``capacity / bins`` tokens. Within a bin,
    pieces are ranked by ``doc_id`` and ``start``. Empty input produces empty output.
    """
    spark = pieces.sparkSession
    indexed_df = pieces.select(row_struct(), monotonically_increasing_id().alias("n"))
    with scoped_settings(spark, {"spark.sql.parquet.compression.codec": "zstd"}):
        materialized_df = materialize_in_small_batches(indexed_df, "pieces")

    bin_size = ceil(capacity / bins)
    length = col("row.length")
    max_width = capacity // bin_size
    width = when(
        length.between(1, capacity), least(F.ceil(length / bin_size), lit(max_width))
    )
    binned_df = materialized_df.select(
        struct("row.doc_id", "row.start", "n").alias("piece"),
        length,
        width.otherwise(raise_error(f"A piece needs 1 to {capacity} ids")).alias(
            "width"
        ),
    )
    patterns = choose_patterns(
        dict(binned_df.groupBy("width").count().collect()), max_width
    )

    ranked_df = with_running_aggregate(
        binned_df, "rank", SUM, lit(1), key=col("width"), order=col("piece")
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy(desc("length"), "piece")
    assignments_df = (
        ranked_df.join(
            constant_table(spark, _iter_placements(patterns), _PLACEMENT_SCHEMA),
            "width",
        )
        .where("first_rank <= rank AND rank < end_rank")
        .withColumn(
            "sequence_id", expr("first_sequence + (rank - first_rank) DIV per_sequence")
        )
        .withColumn("offset", F.sum("length").over(sequence_window) - col("length"))
        .select("piece.n", "sequence_id", "offset")
    )
    return unpack_row_struct(
        materialized_df.join(assignments_df, "n"), "sequence_id", "offset"
    )


def assemble_sequences(
    packed_pieces: DataFrame, pad_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Return one row per sequence, with its ``ids`` padded to ``capacity`` and its ``pieces``."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "start", "length", "ids"))
    )
    concatenated_ids = aggregate(
        "pieces", lit(b""), lambda acc, piece: concat(acc, piece["ids"])
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            rpad(concatenated_ids, capacity * ID_BYTES, lit(pack_ids([pad_id]))).alias(
                "ids"
            ),
            transform("pieces", lambda piece: piece.dropFields("ids")).alias("pieces"),
        )
    )


def _iter_placements(patterns: Iterable[Pattern]) -> Iterator[dict[str, int]]:
    """Yield the assigned rank range and first sequence ID for each width in each pattern."""
    assigned_counts, first_sequence = Counter(), 0
    for pattern in patterns:
        for width, per_sequence in pattern.pieces.items():
            first_rank = assigned_counts[width]
            assigned_counts[width] += per_sequence * pattern.bins
            yield {
                "width": width,
                "first_rank": first_rank,
                "end_rank": assigned_counts[width],
                "per_sequence": per_sequence,
                "first_sequence": first_sequence,
            }
        first_sequence += pattern.bins


@lru_cache(maxsize=1)
def _get_word_cache(tokenizer_json: str) -> WordCache:
    """Return the worker's word-caching tokenizer, which is reused across tasks."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    tokenizer.no_padding()
    tokenizer.no_truncation()
    # In a byte-level vocabulary, each character of a token string represents one byte.
    tokens = map(tokenizer.id_to_token, range(max(tokenizer.get_vocab().values()) + 1))
    token_lengths = np.array([len(token or "") for token in tokens])

    def encode_words(words: list[bytes]) -> Iterator[bytes]:
        for word_batch in batched(words, _WORDS_PER_CALL):
            (encoding,) = tokenizer.encode_batch_fast(
                [list(map(bytes.decode, word_batch))],
                is_pretokenized=True,
                add_special_tokens=False,
            )
            ids = np.array(encoding.ids, "<u4")
            word_offsets = np.cumsum([0, *map(len, word_batch)])
            id_offsets = (
                np.cumsum(token_lengths[ids]).searchsorted(word_offsets, side="right")
                * ID_BYTES
            )
            packed_ids = ids.tobytes()
            yield from [
                packed_ids[start:end] for start, end in pairwise(id_offsets.tolist())
            ]

    return WordCache(encode_words)


def _require_byte_level(tokenizer: Tokenizer) -> None:
    """Reject tokenizers that could encode a word differently in isolation than in context."""
    pre_tokenizer = tokenizer.pre_tokenizer
    if not (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
        and None not in map(tokenizer.token_to_id, ByteLevel.alphabet())
    ):
        raise ValueError("Packing needs a plain byte-level BPE tokenizer")
