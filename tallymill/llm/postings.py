"""Positional posting lists and phrase matching for a single index segment.

Positions are relative to the segment. Each document starts with a ``BOUNDARY`` term, so that term's
posting list gives the document boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tallymill.llm.arrays import (
    SortedHashIndex,
    chunk_by_weight,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    run_length_encode,
)

BOUNDARY = 0

CANDIDATE_BATCH_SIZE = 1 << 20

_POSITION_BITS = 32
_SENTINEL_POSITION = 1 << 62


def build_posting_lists(terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct terms and their delta-encoded positions as a ragged array (gaps, offsets)."""
    distinct_terms, offsets = run_length_encode(np.sort(terms))
    postings = np.sort(
        (SortedHashIndex(distinct_terms).find(terms) << _POSITION_BITS)
        | np.arange(len(terms))
    )
    positions = postings.astype("<u4")
    gaps = np.diff(positions, prepend=positions[:1])
    gaps[offsets[:-1]] = positions[offsets[:-1]]
    return distinct_terms, gaps, offsets


class Postings:
    """Posting lists for ascending ``terms``, stored as one sorted array of packed (list id, position) keys."""

    def __init__(self, terms: np.ndarray, gaps: np.ndarray, offsets: np.ndarray):
        self.terms = SortedHashIndex(terms)
        self.offsets = offsets
        # Missing terms map to list id -1, so append a size of 0 for them.
        self.sizes = np.append(np.diff(offsets), 0)
        list_ids = offsets_to_parent_indices(offsets)
        prefix_sums = lengths_to_offsets(gaps)
        self.positions = prefix_sums[1:] - prefix_sums[offsets[list_ids]]
        self._keys = np.concatenate(
            [
                [-_SENTINEL_POSITION],
                (list_ids << _POSITION_BITS) + self.positions,
                [_SENTINEL_POSITION],
            ]
        )
        boundary_list_id = self.terms.find(np.array([BOUNDARY], np.uint64))
        self.boundaries = self.positions[
            concat_ranges(offsets[boundary_list_id], self.sizes[boundary_list_id])
        ]

    def _next(self, list_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each list's first position at or after the given one, or a value far past the segment if none."""
        bases = list_ids << _POSITION_BITS
        return self._keys[np.searchsorted(self._keys, bases + positions)] - bases

    def _previous(self, list_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        bases = list_ids << _POSITION_BITS
        return (
            self._keys[np.searchsorted(self._keys, bases + positions, "right") - 1]
            - bases
        )

    def _stretch(
        self,
        list_ids: np.ndarray,
        first: np.ndarray,
        anchor: np.ndarray,
        last: np.ndarray,
        anchor_pos: np.ndarray,
        slop: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the bounds of the shortest span with ``first .. last`` in order and ``anchor`` at ``anchor_pos``."""
        starts = anchor_pos.copy()
        ends = anchor_pos.copy()
        for step in range(1, (last - first).max(initial=0) + 1):
            within_slop = ends - starts <= last - first + slop
            left = within_slop & (anchor - step >= first)
            right = within_slop & (anchor + step <= last)
            starts[left] = self._previous(
                list_ids[anchor[left] - step], starts[left] - 1
            )
            ends[right] = self._next(list_ids[anchor[right] + step], ends[right] + 1)
        return starts, ends

    def match(
        self, terms: np.ndarray, offsets: np.ndarray, slop: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Match a ragged array of phrases, yielding batches of (phrase, document, start, exclusive end).

        The candidates are the positions of each phrase's rarest term. They are intersected with the
        other posting lists, each shifted by its term's offset. Lists are processed rarest first, so
        few candidates are checked against the long ones.
        """
        list_ids = self.terms.find(terms)
        lengths = np.diff(offsets)
        frequency_order = np.lexsort(
            (self.sizes[list_ids], offsets_to_parent_indices(offsets))
        )
        anchors = frequency_order[offsets[:-1]]
        candidate_counts = self.sizes[list_ids[anchors]]
        for batch in chunk_by_weight(candidate_counts, CANDIDATE_BATCH_SIZE):
            phrase = np.repeat(
                np.arange(batch.start, batch.stop), candidate_counts[batch]
            )
            anchor_pos = self.positions[
                concat_ranges(
                    self.offsets[list_ids[anchors[batch]]], candidate_counts[batch]
                )
            ]
            step = 1
            while len(phrase) and step < lengths[phrase].max():
                term = frequency_order[
                    offsets[phrase] + np.minimum(step, lengths[phrase] - 1)
                ]
                expected_pos = anchor_pos + term - anchors[phrase]
                within_slop = (
                    self._next(list_ids[term], expected_pos - slop)
                    <= expected_pos + slop
                )
                phrase = phrase[within_slop]
                anchor_pos = anchor_pos[within_slop]
                step = step + 1

            first = offsets[phrase]
            anchor = anchors[phrase]
            last = offsets[phrase + 1] - 1
            starts = anchor_pos + first - anchor
            ends = anchor_pos + last - anchor
            if slop:
                starts, ends = self._stretch(
                    list_ids, first, anchor, last, anchor_pos, slop
                )
            document = np.searchsorted(self.boundaries, ends) - 1
            doc_start = self.boundaries[document] + 1
            is_match = (ends - starts <= last - first + slop) & (starts >= doc_start)
            yield phrase[is_match], document[is_match], (starts - doc_start)[
                is_match
            ], (ends + 1 - doc_start)[is_match]
