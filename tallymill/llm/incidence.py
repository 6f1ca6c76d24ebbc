"""Block storage and multiplication for the document-by-shingle incidence matrix."""

from __future__ import annotations

import numpy as np

from tallymill.llm.arrays import (
    chunk_by_weight,
    offsets_to_parent_indices,
    concat_ranges,
    run_length_encode,
)

# Use dense multiplication for columns contributing to at least this fraction of output cells, where BLAS is faster.
DENSE_THRESHOLD = 1 / 400
DENSE_COLUMN_BATCH_SIZE = 2048
SPARSE_PAIR_BATCH_SIZE = 1 << 20


class IncidenceMatrix:
    """A sparse binary matrix, built from each row's distinct column ids and stored as row indices per column."""

    def __init__(self, columns: np.ndarray, offsets: np.ndarray):
        order = np.argsort(columns)
        self.height = len(offsets) - 1
        self.rows = offsets_to_parent_indices(offsets)[order]
        self.columns, self.starts = run_length_encode(columns[order])
        self.counts = np.diff(self.starts)

    def rows_in(self, col_indices: np.ndarray) -> np.ndarray:
        return self.rows[
            concat_ranges(self.starts[col_indices], self.counts[col_indices])
        ]

    def dense(self, col_indices: np.ndarray) -> np.ndarray:
        matrix = np.zeros((self.height, len(col_indices)), np.float32)
        matrix[
            self.rows_in(col_indices),
            np.repeat(np.arange(len(col_indices)), self.counts[col_indices]),
        ] = 1
        return matrix


def count_overlaps(left: IncidenceMatrix, right: IncidenceMatrix) -> np.ndarray:
    """Count the columns shared by each pair of rows by multiplying ``left`` by the transpose of ``right``."""
    _, left_indices, right_indices = np.intersect1d(
        left.columns, right.columns, True, return_indices=True
    )
    product = np.zeros((left.height, right.height), np.int64)
    pair_counts = left.counts[left_indices] * right.counts[right_indices]
    is_dense = pair_counts >= DENSE_THRESHOLD * product.size

    dense_indices = np.flatnonzero(is_dense)
    for start in range(0, len(dense_indices), DENSE_COLUMN_BATCH_SIZE):
        batch = dense_indices[start : start + DENSE_COLUMN_BATCH_SIZE]
        product += (
            left.dense(left_indices[batch]) @ right.dense(right_indices[batch]).T
        ).astype(np.int64)

    sparse_indices = np.flatnonzero(~is_dense)
    for chunk in chunk_by_weight(pair_counts[sparse_indices], SPARSE_PAIR_BATCH_SIZE):
        left_cols = left_indices[sparse_indices[chunk]]
        right_cols = np.repeat(
            right_indices[sparse_indices[chunk]], left.counts[left_cols]
        )
        flat_indices = np.repeat(
            left.rows_in(left_cols) * right.height, right.counts[right_cols]
        ) + right.rows_in(right_cols)
        np.add.at(product.reshape(-1), flat_indices, 1)
    return product
