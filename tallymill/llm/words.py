"""Vectorised word splitting and hashing over the UTF-8 bytes of a batch of texts."""

from __future__ import annotations

import re
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallymill.llm.arrays import (
    ArrowColumn,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    unpack_ragged,
)


def byte_class(pattern: bytes) -> bytes:
    """Build a ``bytes.translate`` table that maps bytes matching ``pattern`` to 1 and all others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256))


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xFF]")

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_TO_SPACES = bytes.maketrans(b"\t\n\v\f\r", b"     ")

# Words longer than this are rare and are hashed individually.
_SHORT_WORD_BYTES = 32


class Words:
    """The words in a batch of texts, defined as contiguous runs of bytes in ``word_bytes``.

    Null texts have no words, and ``lower`` lowercases ASCII A-Z only. Word indices span the batch:
    text ``i`` has words ``offsets[i]:offsets[i + 1]``, and word ``w`` is ``data[starts[w]:ends[w]]``.
    """

    def __init__(
        self, texts: ArrowColumn, word_bytes: bytes = NOT_SPACE, lower: bool = False
    ):
        padded_texts = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b" "
        )
        data, self.byte_offsets = unpack_ragged(padded_texts, np.uint8)
        # Pad the buffer so the last word can be read eight bytes at a time.
        self.data = data.tobytes() + b" " * 8
        if lower:
            self.data = self.data.lower()
        self._inside = np.frombuffer(self.data.translate(word_bytes), bool)
        boundaries = np.flatnonzero(np.diff(self._inside, prepend=False))
        self.starts = boundaries[::2].copy()
        self.ends = boundaries[1::2].copy()
        self.offsets = np.searchsorted(self.starts, self.byte_offsets)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def _eight_bytes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        strided_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return strided_view[starts] & _LOW_BYTE_MASKS[np.minimum(ends - starts, 8)]

    @cached_property
    def heads(self) -> np.ndarray:
        """The first eight bytes of each word, as a little-endian uint64."""
        return self._eight_bytes(self.starts, self.ends)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, deterministic across batches and processes."""
        lengths = self.ends - self.starts
        hashes = mix64(self.heads + lengths.view(np.uint64) * _GOLDEN_RATIO)
        remaining = np.flatnonzero(lengths > 8)
        for byte_offset in range(8, _SHORT_WORD_BYTES, 8):
            chunks = self._eight_bytes(
                self.starts[remaining] + byte_offset, self.ends[remaining]
            )
            hashes[remaining] = mix64(hashes[remaining] ^ chunks)
            remaining = remaining[lengths[remaining] > byte_offset + 8]
        hashes[remaining] = np.array(
            [xxhash.xxh3_64_intdigest(word) for word in self.pick(remaining)], np.uint64
        )
        return hashes

    def pick(self, indices: np.ndarray) -> list[bytes]:
        return [
            self.data[start:end]
            for start, end in zip(
                self.starts[indices].tolist(), self.ends[indices].tolist()
            )
        ]

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of each text's word n-grams of length ``size``, with per-text offsets."""
        hashes, width = self.hashes, 1
        while width < size:
            step = min(width, size - width)
            hashes = mix64(hashes[:-step] * _GOLDEN_RATIO + hashes[step:])
            width += step
        counts = np.maximum(self.counts - size + 1, 0)
        return hashes[concat_ranges(self.offsets[:-1], counts)], lengths_to_offsets(
            counts
        )

    @cached_property
    def _single_spaced(self) -> tuple[bytes, np.ndarray]:
        keep_mask = self._inside.copy()
        keep_mask[self.ends] = True
        data = (
            np.frombuffer(self.data, np.uint8)[keep_mask]
            .tobytes()
            .translate(_TO_SPACES)
        )
        return data, lengths_to_offsets(self.ends - self.starts + 1)

    def joined(self, start: int, stop: int) -> bytes:
        """Join the whitespace-separated words in the non-empty range ``[start, stop)`` with single spaces."""
        data, word_starts = self._single_spaced
        return data[word_starts[start] : word_starts[stop] - 1]
