"""A minimal perfect hash function for 64-bit keys, based on Limasset et al., "Fast and scalable minimal
perfect hashing for massive key sets" (2017).

Each level is a bitmap of the positions that exactly one remaining key hashes to; colliding keys move on
to the next level. A key's slot is the rank of its bit, i.e. the number of set bits before it. The
structure uses about 3.3 bits per key, and a lookup probes 1.6 levels on average.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from masthead.llm.arrays import splitmix64, lengths_to_offsets

_KEYS_PER_WORD = 32


class PerfectHash:
    """Maps ``n`` distinct keys one to one onto the slots ``0 .. n - 1``."""

    def __init__(self, level_sizes: np.ndarray, words: np.ndarray):
        self._level_sizes = level_sizes
        self._words = words
        self._ranks = lengths_to_offsets(np.bitwise_count(words))

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """Build a perfect hash from distinct 64-bit ``keys``."""
        if not np.diff(np.sort(keys)).all():
            raise ValueError("a perfect hash needs distinct keys")
        levels = []
        while len(keys):
            n_bits = 64 * (len(keys) // _KEYS_PER_WORD + 1)
            positions = _hash_positions(keys, len(levels), n_bits)
            has_single_key = np.bincount(positions, minlength=n_bits) == 1
            levels.append(np.packbits(has_single_key, bitorder="little").tobytes())
            keys = keys[~has_single_key[positions]]
        return cls(
            np.array([len(level) // 8 for level in levels]),
            np.frombuffer(b"".join(levels), "<u8"),
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> PerfectHash:
        """Deserialise the output of :meth:`to_bytes`."""
        words = np.frombuffer(data, "<i8")
        return cls(words[1 : 1 + words[0]], words[1 + words[0] :].view("<u8"))

    def to_bytes(self) -> bytes:
        """Serialise as little-endian 64-bit words: the number of levels, their sizes, then their bitmaps."""
        return (
            np.array([len(self._level_sizes), *self._level_sizes], "<i8").tobytes()
            + self._words.tobytes()
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key. An unknown key maps to -1 or to another key's slot."""
        slots = np.full(len(keys), -1)
        pending_rows = np.arange(len(keys))
        for level, (start, stop) in enumerate(
            pairwise(lengths_to_offsets(self._level_sizes).tolist())
        ):
            positions = _hash_positions(keys[pending_rows], level, 64 * (stop - start))
            word_indices = start + (positions >> 6)
            masks = np.uint64(1) << (positions & 63).astype(np.uint64)
            found = self._words[word_indices] & masks != 0
            slots[pending_rows[found]] = (
                self._ranks[word_indices]
                + np.bitwise_count(self._words[word_indices] & (masks - 1))
            )[found]
            pending_rows = pending_rows[~found]
            if not len(pending_rows):
                break
        return slots


def _hash_positions(keys: np.ndarray, level: int, n_bits: int) -> np.ndarray:
    return (splitmix64(splitmix64(keys) + level) % n_bits).astype(np.int64)
