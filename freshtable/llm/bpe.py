"""Byte-level BPE encoding and decoding using a ``tiktoken``-format rank file.

Both operations map over Arrow batches without a shuffle. Each row is processed independently,
regardless of its length or whether it is a duplicate. Input columns pass through unless an
output column of the same name overwrites them.
"""

from base64 import b64decode
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from freshtable.llm.batches import sanitize_utf8, with_computed_columns
from freshtable.llm.rank_queue import RankQueue, merge_pairs
from freshtable.llm.word_cache import ID_BYTES, WordCache, pack_ids

# GPT-2 pre-tokenization pattern: contractions, letters, digits, other symbols and whitespace.
_PRE_TOKEN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_IDS_FIELD = pa.field("ids", pa.list_(pa.int32()))
_DECODED_FIELD = pa.field("decoded", pa.binary())


class Vocabulary(NamedTuple):
    """Rank file contents. Each line holds a base64-encoded token and its rank (the token ID)."""

    listing: bytes

    @classmethod
    def from_file(cls, path: str) -> "Vocabulary":
        return cls(Path(path).read_bytes())

    def ranks(self) -> dict[bytes, int]:
        entries = (line.rpartition(b" ") for line in self.listing.splitlines() if line)
        return {b64decode(token): int(rank) for token, _, rank in entries}


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize ``text`` into ``ids``, without special tokens. Null or empty text has no tokens."""

    def encode_batch(texts: pa.Array) -> pa.StructArray:
        return pa.StructArray.from_arrays(
            [_get_codec(vocabulary).encode(texts)], fields=[_IDS_FIELD]
        )

    return with_computed_columns(
        docs, sanitize_utf8(), pa.struct([_IDS_FIELD]), encode_batch
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``ids`` into ``decoded`` bytes, or null if ``ids`` is null or has an unknown ID."""

    def decode_batch(ids: pa.Array) -> pa.StructArray:
        return pa.StructArray.from_arrays(
            [_get_codec(vocabulary).decode(ids)], fields=[_DECODED_FIELD]
        )

    return with_computed_columns(
        df, col("ids").cast("array<int>"), pa.struct([_DECODED_FIELD]), decode_batch
    )


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Apply ``encode`` and then ``decode`` in a single pass through the Python worker."""

    def round_trip_batch(texts: pa.Array) -> pa.StructArray:
        codec = _get_codec(vocabulary)
        ids = codec.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, codec.decode(ids)], fields=[_IDS_FIELD, _DECODED_FIELD]
        )

    return with_computed_columns(
        docs, sanitize_utf8(), pa.struct([_IDS_FIELD, _DECODED_FIELD]), round_trip_batch
    )


class _Codec:
    def __init__(self, ranks: dict[bytes, int]):
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._ranks = ranks
        self._tokens = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.binary()
        )
        self._queue = RankQueue(len(self._tokens))
        self._words = WordCache(lambda words: map(self._encode_word, words))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        encoded = self._words.encode(texts).to_pylist()
        offsets = np.cumsum([0, *map(len, encoded)]) // ID_BYTES
        return pa.ListArray.from_arrays(
            offsets, np.frombuffer(b"".join(encoded), "<i4")
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
        )
        tokens = self._tokens.take(pc.if_else(in_range, flat_ids, None))
        offsets = np.append(0, np.cumsum(ids.value_lengths().fill_null(0)))
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=ids.is_null()), b""
        )

    def _encode_word(self, word: bytes) -> bytes:
        ids, ranks = [], self._ranks
        for piece in map(str.encode, _PRE_TOKEN.findall(word.decode())):
            ids += (
                [ranks[piece]]
                if piece in ranks
                else merge_pairs(piece, ranks, self._queue)
            )
        return pack_ids(ids)


@lru_cache(maxsize=1)
def _get_codec(vocabulary: Vocabulary) -> _Codec:
    """Return the worker's codec, cached across tasks."""
    return _Codec(vocabulary.ranks())
