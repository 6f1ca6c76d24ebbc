"""Vectorised Simple-8b encoding and decoding (Anh and Moffat, 2010) of unsigned 32-bit ids.

Each 64-bit word stores a selector in its top four bits, which sets the count and bit width of the
codes packed from the lowest bit up. Code 0 is id 0, code 1 is an escape, and any other code is its id
plus one. An escape refers to the next id in a separate list, so an id too large for 20 bits does not
widen the slots of its neighbours. Words never span blocks, so each block can be decoded independently.
"""

from __future__ import annotations

import numpy as np

from tallymill.llm.arrays import lengths_to_offsets

# Codes per word and bits per code, indexed by selector.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])

ESCAPE = 1
FIRST_ESCAPED_ID = (1 << 20) - 1

_SELECTOR_SHIFT = np.uint64(60)
# The densest selector that packs at most n codes, indexed by the number n remaining in a block.
_DENSEST_SELECTOR_BY_COUNT = np.searchsorted(-COUNTS, -np.arange(COUNTS[0] + 1)).astype(
    np.uint8
)


def _densest_selectors(codes: np.ndarray) -> np.ndarray:
    """Return, for each position, the selector that packs the most codes into a word starting there."""
    selectors = np.full(len(codes), len(COUNTS), np.uint8)
    window_max, window_size = codes, 1
    for count, width in zip(COUNTS[::-1].tolist(), WIDTHS[::-1].tolist()):
        if step := count - window_size:
            window_max = np.maximum(window_max[:-step], window_max[step:])
            window_size = count
        fits = window_max < (1 << min(width, 31))
        if not fits.any():
            break
        selectors[: len(fits)] -= fits
    return selectors


def _choose_words(
    codes: np.ndarray, block_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's start index and selector. Each iteration advances all unfinished blocks by one word."""
    selectors = _densest_selectors(codes)
    is_word_start = np.zeros(len(codes), bool)
    positions = block_offsets[:-1]
    ends = block_offsets[1:]
    while (unfinished := positions < ends).any():
        positions = positions[unfinished]
        ends = ends[unfinished]
        word_selectors = np.maximum(
            selectors[positions],
            _DENSEST_SELECTOR_BY_COUNT[np.minimum(ends - positions, COUNTS[0])],
        )
        selectors[positions], is_word_start[positions] = word_selectors, True
        positions = positions + COUNTS[word_selectors]
    word_starts = np.flatnonzero(is_word_start)
    return word_starts, selectors[word_starts]


def encode(
    ids: np.ndarray, block_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Encode ``ids`` and return the packed words and the escaped ids, each followed by its block offsets."""
    escape_indices = np.flatnonzero(ids >= FIRST_ESCAPED_ID)
    codes = ids + (ids > 0)
    codes[escape_indices] = ESCAPE
    word_starts, selectors = _choose_words(codes, block_offsets)
    words = np.empty(len(word_starts), "<u8")
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        positions = word_starts[word_indices]
        packed = np.full(len(word_indices), np.uint64(selector) << _SELECTOR_SHIFT)
        for slot in range(COUNTS[selector]):
            packed |= codes[slot:][positions].astype(np.uint64) << np.uint64(
                slot * WIDTHS[selector]
            )
        words[word_indices] = packed
    return (
        words,
        np.searchsorted(word_starts, block_offsets),
        ids[escape_indices],
        np.searchsorted(escape_indices, block_offsets),
    )


def decode(words: np.ndarray, escaped_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decode any number of complete blocks and return the ids and each word's offset into them."""
    selectors = (words >> _SELECTOR_SHIFT).view(np.int64)
    offsets = lengths_to_offsets(COUNTS[selectors])
    codes = np.empty(offsets[-1], "<u4")
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        positions = offsets[word_indices]
        packed = words[word_indices]
        width = np.uint64(WIDTHS[selector])
        for slot in range(COUNTS[selector]):
            codes[slot:][positions] = packed & ((np.uint64(1) << width) - np.uint64(1))
            packed >>= width
    escape_indices = np.flatnonzero(codes == ESCAPE)
    if len(escape_indices) != len(escaped_ids):
        raise ValueError(
            f"damaged token data: {len(escape_indices)} escapes but {len(escaped_ids)} escaped ids"
        )
    ids = codes - (codes > 0)
    ids[escape_indices] = escaped_ids
    return ids, offsets
