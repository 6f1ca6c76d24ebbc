"""Bin packing on a histogram of lengths: Martello-Toth reduction, then best fit decreasing.

Pieces of equal length are interchangeable, so each step handles all sequences with the same pattern
at once. Running time and plan size are bounded by the capacity, regardless of the number of pieces.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np


class Placement(NamedTuple):
    """Assignment of equal-length pieces to consecutive sequences: ``each`` per sequence, starting at ``offset``."""

    length: int
    each: int
    offset: int
    first_sequence: int
    sequences: int


def _max_pair_length(lengths: np.ndarray, counts: np.ndarray, free_space: int) -> int:
    """Return the largest combined length of two pieces that fits in ``free_space``, or 0 if no pair fits."""
    pair_index = np.searchsorted(lengths, free_space - lengths, "right") - 1
    pair_index = np.minimum(pair_index, np.arange(len(lengths)) - (counts[lengths] < 2))
    return int((lengths + lengths[pair_index])[pair_index >= 0].max(initial=0))


def find_dominant_completion(counts: np.ndarray, free_space: int) -> list[int] | None:
    """Return up to two lengths that are provably optimal for filling ``free_space``, or None if none are found.

    Set A dominates set B if B can be partitioned into subsets that each fit within a separate piece
    of A. Swapping them turns any optimal packing into one that contains the dominant set (Martello
    and Toth, 1990). ``counts[length]`` is the number of available pieces of that length.
    """
    lengths = np.flatnonzero(counts[: free_space + 1])
    if not len(lengths):
        return []
    largest = int(lengths[-1])
    if largest == free_space:
        return [largest]

    def can_fit(n: int, candidates: np.ndarray) -> bool:
        smallest = np.repeat(candidates[:n], np.minimum(counts[candidates[:n]], n))[:n]
        return len(smallest) == n and smallest.sum() <= free_space

    if can_fit(3, lengths):
        return None
    if _max_pair_length(lengths, counts, free_space) <= largest:
        return [largest]
    pair_candidates = lengths[
        (lengths <= free_space - largest)
        & ((lengths < largest) | (counts[largest] > 1))
    ]
    if len(pair_candidates) and not can_fit(2, lengths[lengths > pair_candidates[-1]]):
        return [largest, int(pair_candidates[-1])]
    return None


def fix_dominant_sets(counts: np.ndarray) -> Iterator[tuple[Counter[int], int]]:
    """Remove dominant sets from ``counts`` in place until none remain, yielding each with its sequence count.

    A set stays dominant as other pieces are removed, so it is repeated as often as its piece counts allow.
    """
    capacity = len(counts) - 1
    changed = True
    while changed:
        changed = False
        for length in np.flatnonzero(counts)[::-1].tolist():
            while counts[length]:
                counts[length] -= 1
                completion = find_dominant_completion(counts, capacity - length)
                counts[length] += 1
                if completion is None:
                    break
                pattern = Counter([length, *completion])
                num_sequences = min(
                    int(counts[size]) // per_sequence
                    for size, per_sequence in pattern.items()
                )
                for size, per_sequence in pattern.items():
                    counts[size] -= per_sequence * num_sequences
                changed = True
                yield pattern, num_sequences


def best_fit(counts: np.ndarray, next_sequence: int) -> Iterator[Placement]:
    """Assign each piece, longest first, to the fullest sequence it fits in (best fit decreasing)."""
    capacity = len(counts) - 1
    open_runs: list[tuple[int, int, int]] = []
    for length in np.flatnonzero(counts)[::-1].tolist():
        remaining = int(counts[length])
        while remaining:
            best_index = bisect_left(open_runs, (length,))
            if best_index < len(open_runs):
                free_space, first_sequence, num_sequences = open_runs.pop(best_index)
            else:
                free_space = capacity
                first_sequence = next_sequence
                num_sequences = -(-remaining // (capacity // length))
                next_sequence += num_sequences
            per_sequence = min(free_space // length, remaining)
            num_filled = min(num_sequences, remaining // per_sequence)
            yield Placement(
                length, per_sequence, capacity - free_space, first_sequence, num_filled
            )
            remaining -= per_sequence * num_filled
            insort(
                open_runs,
                (free_space - per_sequence * length, first_sequence, num_filled),
            )
            if num_filled < num_sequences:
                insort(
                    open_runs,
                    (
                        free_space,
                        first_sequence + num_filled,
                        num_sequences - num_filled,
                    ),
                )


def plan_packing(
    histogram: Mapping[int, int], capacity: int
) -> tuple[list[Placement], int]:
    """Return the placements for all pieces and the number of leading sequences fixed by dominance."""
    counts = np.zeros(capacity + 1, np.int64)
    counts[list(histogram)] = list(histogram.values())
    placements, num_fixed = [], 0
    for pattern, num_sequences in fix_dominant_sets(counts):
        offset = 0
        for length, per_sequence in pattern.items():
            placements.append(
                Placement(length, per_sequence, offset, num_fixed, num_sequences)
            )
            offset += length * per_sequence
        num_fixed += num_sequences
    return [*placements, *best_fit(counts, num_fixed)], num_fixed
