"""Multiplication of two row blocks of a sparse binary matrix within a single task."""

from __future__ import annotations

import numpy as np

from masthead.llm.arrays import lengths_to_offsets, concat_ranges, chunk_by_size

# Use dense multiplication for columns that contribute to more than this fraction of the output cells.
_DENSITY_THRESHOLD = 1 / 256
_MAX_CELLS_PER_BATCH = 1 << 21


def count_row_overlaps(
    entries: np.ndarray, offsets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Multiply the ``left`` rows by the transposed ``right`` rows. ``entries`` lists each row's nonzero columns."""
    unique_entries, columns = np.unique(entries, return_inverse=True)
    a, b = (
        _CscMatrix(columns, offsets, rows, len(unique_entries))
        for rows in (left, right)
    )
    overlaps = np.zeros((len(left), len(right)), np.int64)
    pair_counts = a.counts * b.counts

    dense_cols = np.flatnonzero(pair_counts > _DENSITY_THRESHOLD * overlaps.size)
    for chunk in chunk_by_size(
        np.full(len(dense_cols), len(left) + len(right)), _MAX_CELLS_PER_BATCH
    ):
        overlaps += (a.dense(dense_cols[chunk]).T @ b.dense(dense_cols[chunk])).astype(
            np.int64
        )

    sparse_cols = np.flatnonzero(
        (pair_counts > 0) & (pair_counts <= _DENSITY_THRESHOLD * overlaps.size)
    )
    for chunk in chunk_by_size(pair_counts[sparse_cols], _MAX_CELLS_PER_BATCH):
        left_cols = np.repeat(sparse_cols[chunk], a.counts[sparse_cols[chunk]])
        flat_indices = np.repeat(a.rows(sparse_cols[chunk]), b.counts[left_cols]) * len(
            right
        ) + b.rows(left_cols)
        overlaps += np.bincount(flat_indices, minlength=overlaps.size).reshape(
            overlaps.shape
        )
    return overlaps


class _CscMatrix:
    """Selected rows of a sparse binary matrix, reindexed from 0, in compressed sparse column (CSC) format."""

    def __init__(
        self, columns: np.ndarray, offsets: np.ndarray, rows: np.ndarray, width: int
    ):
        lengths = np.diff(offsets)[rows]
        columns = columns[concat_ranges(offsets[rows], lengths)]
        self.counts = np.bincount(columns, minlength=width)
        self._height = len(rows)
        self._starts = lengths_to_offsets(self.counts)
        self._rows = np.repeat(np.arange(len(rows)), lengths)[np.argsort(columns)]

    def rows(self, columns: np.ndarray) -> np.ndarray:
        return self._rows[concat_ranges(self._starts[columns], self.counts[columns])]

    def dense(self, columns: np.ndarray) -> np.ndarray:
        matrix = np.zeros((len(columns), self._height), np.float32)
        matrix[
            np.repeat(np.arange(len(columns)), self.counts[columns]), self.rows(columns)
        ] = 1
        return matrix
