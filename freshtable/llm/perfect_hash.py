"""A minimal perfect hash function over 128-bit keys, using under four bits per key.

Keys are hashed into a bit array with two bits per key. Keys that don't collide set their bit, and
colliding keys move to the next, smaller level. A key's slot is the number of set bits before its
own (Limasset et al., "Fast and scalable minimal perfect hashing for massive key sets", 2017).
"""

from collections.abc import Sequence

import numpy as np

from freshtable.llm.batches import mix64

_BITS_PER_KEY = 2
_MAX_LEVELS = 200


class PerfectHash:
    """Maps each of n keys to a unique slot in [0, n). Each key is a row of two uint64 values."""

    def __init__(self, level_bits: Sequence[int], words: np.ndarray):
        self.level_bits, self.words = level_bits, words
        popcounts = np.bitwise_count(words).astype(np.int64)
        self._ones_before = np.cumsum(popcounts) - popcounts

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        levels: list[np.ndarray] = []
        while len(keys):
            if len(levels) == _MAX_LEVELS:
                raise ValueError("The keys of a perfect hash must be distinct")
            n_bits = (len(keys) * _BITS_PER_KEY // 64 + 1) * 64
            positions = _bit_positions(keys, len(levels), n_bits)
            levels.append(np.bincount(positions, minlength=n_bits) == 1)
            keys = keys[~levels[-1][positions]]
        packed = b"".join(np.packbits(level, bitorder="little") for level in levels)
        return cls([len(level) for level in levels], np.frombuffer(packed, "<u8"))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot. An unknown key maps to another key's slot or to -1."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        level_start = 0
        for level, n_bits in enumerate(self.level_bits):
            word_index, bit_index = np.divmod(
                level_start + _bit_positions(keys[pending], level, n_bits), 64
            )
            prefix_bits = self.words[word_index] << (63 - bit_index).astype(np.uint64)
            is_set = prefix_bits >> 63 == 1
            ranks = self._ones_before[word_index] + np.bitwise_count(prefix_bits) - 1
            slots[pending[is_set]] = ranks[is_set]
            pending = pending[~is_set]
            level_start = level_start + n_bits
        return slots


def _bit_positions(keys: np.ndarray, level: int, n_bits: int) -> np.ndarray:
    return (mix64(keys[:, 0] ^ mix64(keys[:, 1] + level)) % n_bits).astype(np.int64)
