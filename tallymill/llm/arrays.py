"""Ragged NumPy arrays and their serialisation to and from Spark binary columns.

A ragged array is flat ``values`` with ``offsets``: item ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike

ArrowColumn = pa.Array | pa.ChunkedArray

# Intermediate arrays use a few dozen bytes per byte of text, so tasks process slices of this size.
SLICE_BYTES = 2 << 20
SLICE_ROW_BITS = 16


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection that distributes unsigned 64-bit values uniformly."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent item for each value in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_length_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of the runs of consecutive equal elements."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    offsets = np.flatnonzero(is_boundary)
    return values[offsets[:-1]], offsets


def chunk_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices with total weight at most ``max_weight``; an oversized item gets its own slice."""
    prefix_sums = lengths_to_offsets(weights)
    start = 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(prefix_sums, prefix_sums[start] + max_weight, "right"))
            - 1,
        )
        yield slice(start, stop)
        start = stop


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices of whole rows with about ``size`` bytes of ``column`` and up to ``2**SLICE_ROW_BITS`` rows."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for chunk in chunk_by_weight(
            np.maximum(lengths, (size >> SLICE_ROW_BITS) + 1), size
        ):
            yield batch[chunk]


def to_contiguous_array(column: ArrowColumn) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def pack_ragged(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack a ragged array into a binary column without copying its values."""
    byte_offsets = pa.array(np.asarray(offsets, np.int64) * values.itemsize).cast(
        pa.int32()
    )
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_ragged(
    column: ArrowColumn, dtype: DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary column into values and offsets, treating nulls as empty items."""
    array = to_contiguous_array(column).cast(pa.binary()).fill_null(b"")
    if not len(array):
        return np.zeros(0, dtype), np.zeros(1, np.int64)
    _, offset_buffer, data = array.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int32, len(array) + 1, 4 * array.offset
    ).astype(np.int64)
    values = np.frombuffer(data[offsets[0] : offsets[-1]], dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an array column, for values that Spark expressions need to access."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def strings(column: ArrowColumn) -> list[str]:
    """Decode a column to Python strings. Nulls become empty strings and invalid UTF-8 becomes U+FFFD."""
    return [
        (text or b"").decode(errors="replace")
        for text in column.cast(pa.binary()).to_pylist()
    ]


class SortedHashIndex:
    """Index over a sorted array of distinct, uniformly distributed 64-bit hashes.

    A directory keyed on the leading bits resolves most lookups in one probe; the rest use binary search.
    """

    def __init__(self, hashes: np.ndarray):
        self.hashes = hashes
        prefix_bits = min(len(hashes).bit_length() + 2, 22)
        self._shift = np.uint64(64 - prefix_bits)
        bucket_sizes = np.bincount(
            (hashes >> self._shift).view(np.int64), minlength=1 << prefix_bits
        )
        self._directory = np.minimum(lengths_to_offsets(bucket_sizes), len(hashes) - 1)

    def find(self, queries: np.ndarray) -> np.ndarray:
        """Return the index of each query hash, or -1 if it is not found."""
        if not len(self.hashes):
            return np.full(len(queries), -1)
        indices = self._directory[(queries >> self._shift).view(np.int64)]
        misses = np.flatnonzero(self.hashes[indices] != queries)
        candidates = np.minimum(
            np.searchsorted(self.hashes, queries[misses]), len(self.hashes) - 1
        )
        indices[misses] = np.where(
            self.hashes[candidates] == queries[misses], candidates, -1
        )
        return indices
