"""Word shingles (n-grams) for a block of texts, represented as sets of 64-bit hashes."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from masthead.llm.arrays import splitmix64, lengths_to_offsets, concat_ranges
from masthead.llm.words import WordRule


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with per-text offsets."""
    words = WordRule().split(texts)
    vocabulary = words.vocabulary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )[words.codes]
    # Zero-pad each text so that one with fewer than `width` words still produces a shingle.
    padded = np.insert(hashes, np.repeat(words.offsets[1:], width - 1), 0)
    window_hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for offset in range(width):
        window_hashes = splitmix64(
            window_hashes + padded[offset : offset + len(window_hashes)]
        )

    lengths = np.diff(words.offsets)
    counts = np.maximum(lengths - width + 1, lengths > 0)
    shingles = window_hashes[
        concat_ranges(
            words.offsets[:-1] + (width - 1) * np.arange(len(lengths)), counts
        )
    ]
    offsets = lengths_to_offsets(counts)
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    is_duplicate = np.concatenate([[False], shingles[1:] == shingles[:-1], [False]])
    is_duplicate[offsets] = False
    duplicate_indices = np.flatnonzero(is_duplicate)
    return np.delete(shingles, duplicate_indices).view(
        np.int64
    ), offsets - np.searchsorted(duplicate_indices, offsets)


def compute_fingerprints(shingles: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a 128-bit hash of each shingle set."""
    shingle_sets = (shingles[start:stop] for start, stop in pairwise(offsets.tolist()))
    return pa.array(map(xxhash.xxh3_128_digest, shingle_sets), pa.binary())
