"""A single shard of an LSH Forest (Bawa, Condie and Ganesan, 2005).

A vector's signature in a tree records which side it lies on for each of ``HASH_BITS`` random
hyperplanes. A tree is a sorted array of signatures, so vectors that share a prefix form a contiguous
range. The tree index is stored in the high bits, so one array and one binary search cover all trees.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np

from tallymill.llm.arrays import concat_ranges

HASH_BITS = 48

_ROW_BATCH_SIZE = 512


@lru_cache(maxsize=1)
def _generate_hyperplanes(dimension: int, trees: int) -> np.ndarray:
    """Generate hyperplane normals in orthogonal blocks, giving less correlated bits than independent normals."""
    rng = np.random.default_rng(dimension)
    block_size = min(dimension, HASH_BITS)
    blocks = np.linalg.qr(
        rng.standard_normal(
            (-(-trees * HASH_BITS // block_size), dimension, block_size)
        )
    ).Q
    return np.concatenate(blocks, axis=1)[:, : trees * HASH_BITS]


def _compute_signatures(points: np.ndarray, trees: int) -> np.ndarray:
    """Return a signature matrix with one row per tree and one column per point."""
    signatures = np.zeros((len(points), trees, 8), np.uint8)
    for start in range(0, len(points), _ROW_BATCH_SIZE):
        batch = slice(start, start + _ROW_BATCH_SIZE)
        sign_bits = points[batch] @ _generate_hyperplanes(points.shape[1], trees) > 0
        signatures[batch, :, -HASH_BITS // 8 :] = np.packbits(
            sign_bits, axis=1
        ).reshape(len(sign_bits), trees, -1)
    return np.ascontiguousarray(signatures.view(">i8")[:, :, 0].T) + (
        np.arange(trees)[:, None] << HASH_BITS
    )


def _prefix_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Count the bits after the longest common prefix. The result exceeds ``HASH_BITS`` across different trees."""
    return np.frexp(a ^ b)[1].astype(np.int64)


@dataclass(frozen=True)
class LSHForest:
    """LSH index where ``strings`` holds the sorted signatures of all trees and ``rows`` their vector indices."""

    strings: np.ndarray
    rows: np.ndarray
    trees: int

    @classmethod
    def grow(cls, vectors: np.ndarray, trees: int) -> LSHForest:
        """Build a forest over ``vectors``.

        An extra coordinate gives all vectors the same norm, so a smaller angle means a larger inner product.
        """
        scaled = vectors / np.abs(vectors).max()
        sq_norms = np.square(scaled).sum(axis=1)
        signatures = _compute_signatures(
            np.column_stack([scaled, np.sqrt(sq_norms.max() - sq_norms)]), trees
        )
        rows = np.argsort(signatures, axis=1)
        return cls(
            np.take_along_axis(signatures, rows, axis=1).reshape(-1),
            rows.reshape(-1),
            trees,
        )

    @property
    def size(self) -> int:
        return len(self.rows) // self.trees

    def hash_queries(self, queries: np.ndarray) -> np.ndarray:
        scaled = queries / np.abs(queries).max(axis=1, keepdims=True)
        return _compute_signatures(
            np.column_stack([scaled, np.zeros(len(queries))]), self.trees
        )

    def _below(
        self, query_signatures: np.ndarray, suffix_bits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the range of signatures that match each query signature, ignoring the last ``suffix_bits`` bits."""
        prefix = query_signatures >> suffix_bits << suffix_bits
        return np.searchsorted(self.strings, prefix), np.searchsorted(
            self.strings, prefix + (1 << suffix_bits)
        )

    def ascend(
        self, query_signatures: np.ndarray, budget: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate range for each tree and query.

        A query first descends to its longest matching prefix in any tree. All trees then ascend
        synchronously, each time to the next level at which one of them branches, until their ranges
        contain at least ``budget`` signatures in total or the root is reached.
        """
        low, high = self._below(query_signatures, np.int64(0))
        budget = min(budget, len(self.strings))
        while len(pending := np.flatnonzero((high - low).sum(axis=0) < budget)):
            adjacent = np.stack([low[:, pending] - 1, high[:, pending]])
            distance = _prefix_distance(
                query_signatures[:, pending], self.strings.take(adjacent, mode="clip")
            )
            distance[(adjacent < 0) | (adjacent == len(self.strings))] = HASH_BITS
            low[:, pending], high[:, pending] = self._below(
                query_signatures[:, pending], distance.min(axis=(0, 1))
            )
        return low, high

    def rows_in(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Return the distinct row indices in one query's candidate ranges, in ascending order."""
        is_candidate = np.zeros(self.size, bool)
        is_candidate[self.rows[concat_ranges(low, high - low)]] = True
        return np.flatnonzero(is_candidate)

    def budgets_to_reach(
        self, query_signatures: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        """Return the minimum budget at which ``ascend`` retrieves the row, for each (query, row) pair."""
        signatures = np.empty((self.trees, self.size), np.int64)
        np.put_along_axis(
            signatures,
            self.rows.reshape(signatures.shape),
            self.strings.reshape(signatures.shape),
            axis=1,
        )
        distance = _prefix_distance(query_signatures, signatures[:, rows]).min(axis=0)
        low, high = self._below(query_signatures, np.maximum(distance - 1, 0))
        return np.where(distance > 0, (high - low).sum(axis=0), 0) + 1
