"""Cache token IDs by word to avoid tokenising the same word repeatedly.

The byte-level BPE pre-tokenisation pattern never joins a letter to a following symbol, or a
non-whitespace character to following whitespace. Text can therefore be split at these boundaries
into words whose token IDs do not depend on context. Splitting and reassembly are vectorised.
"""

from collections.abc import Callable, Iterable, Sequence
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ID_BYTES = 4

# Fits about 1.5 million words; Python objects would use four times as much memory.
_CACHE_BYTES = 56 * 1024 * 1024
_MAX_CHUNKS = 200
_ENTRY_SCHEMA = pa.schema({"word": pa.binary(), "ids": pa.binary()})

_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_IS_SPACE = np.array([bytes([byte]).isspace() for byte in range(256)])
# The last two UTF-8 bytes of each non-ASCII whitespace character.
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(char.encode()[-2:])
    for char in map(chr, range(0x80, 0x3001))
    if char.isspace()
]


class WordCache:
    """Text encoder that calls ``encode_words`` only on cache misses.

    Words are UTF-8, and token IDs are packed as little-endian unsigned 32-bit integers.
    """

    def __init__(self, encode_words: Callable[[list[bytes]], Iterable[bytes]]):
        self._encode_words = encode_words
        self._known = _ENTRY_SCHEMA.empty_table()

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        words = split_words(texts)
        dict_encoded = words.values.dictionary_encode()
        ids = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids), b"")

    def _look_up(self, words: pa.BinaryArray) -> pa.BinaryArray:
        entries = self._known.filter(pc.is_in(self._known["word"], words))
        if misses := words.filter(
            pc.invert(pc.is_in(words, entries["word"]))
        ).to_pylist():
            new_entries = pa.table(
                [misses, list(self._encode_words(misses))], schema=_ENTRY_SCHEMA
            )
            entries = pa.concat_tables([entries, new_entries])
            self._remember(new_entries)
        return entries["ids"].combine_chunks().take(pc.index_in(words, entries["word"]))

    def _remember(self, new_entries: pa.Table) -> None:
        self._known = pa.concat_tables([self._known, new_entries])
        if self._known["word"].num_chunks > _MAX_CHUNKS:
            self._known = self._known.combine_chunks()
        while self._known.nbytes > _CACHE_BYTES:
            # Evict the newest entries, since frequent words tend to be cached early.
            self._known = self._known[: len(self._known) * 2 // 3].combine_chunks()


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text into a list of words that concatenate back to the original bytes."""
    encoded = texts.cast(pa.binary()).to_pylist()
    joined = b"".join(encoded)
    text_offsets = np.cumsum([0, *map(len, encoded)])
    data = np.frombuffer(joined, np.uint8)

    candidates = np.flatnonzero(data[2:] < ord("A")) + 2
    prev_byte = data[candidates - 1]
    prev_pair = data[candidates - 2].astype(np.uint16) << 8 | prev_byte
    after_space = _IS_SPACE[prev_byte] | np.isin(
        prev_pair, _UNICODE_SPACE_SUFFIXES, kind="table"
    )
    is_boundary = np.zeros(len(data) + 1, dtype=bool)
    is_boundary[candidates] = (
        _IS_LETTER[prev_byte] | _IS_SPACE[data[candidates]] & ~after_space
    )
    is_boundary[text_offsets] = True

    word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(joined)]
    words = pa.Array.from_buffers(pa.binary(), len(word_offsets) - 1, buffers)
    return pa.ListArray.from_arrays(word_offsets.searchsorted(text_offsets), words)


def pack_ids(ids: Sequence[int]) -> bytes:
    return pack(f"<{len(ids)}I", *ids)
