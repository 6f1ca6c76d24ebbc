import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tallymill.llm import jobs
from tallymill.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from tallymill.llm.packing_plan import best_fit, fix_dominant_sets, plan_packing
from tallymill.llm.tables import DOCUMENTS
from tallymill.llm.tokens import tokenize
from tallymill.operators.reshape import create_small_dataframe
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    get_reference_token_ids,
    collect_row_counts,
    read_sample_rows,
    add_clashing_columns,
)

PIECES_SCHEMA = "doc_id bigint, piece int, length bigint"


def compute_min_sequence_count(lengths, capacity):
    @cache
    def min_sequences(remaining, free_space):
        if not remaining:
            return 0
        remaining_by_size = {
            size: remaining[:i] + remaining[i + 1 :] for i, size in enumerate(remaining)
        }
        return min(
            (
                min_sequences(r, free_space - s)
                if s <= free_space
                else 1 + min_sequences(r, capacity - s)
            )
            for s, r in remaining_by_size.items()
        )

    return min_sequences(tuple(sorted(lengths)), 0)


def get_sequence_lengths(placements):
    sequence_lengths = Counter()
    for length, pieces_per_sequence, offset, first_id, num_sequences in placements:
        for sequence_id in range(first_id, first_id + num_sequences):
            assert sequence_lengths[sequence_id] == offset
            sequence_lengths[sequence_id] += length * pieces_per_sequence
    return sorted(sequence_lengths.values())


def count_gapless_sequences(pieces, capacity):
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= capacity
    )
    return len(sequence_lengths)


def compute_expected_pieces(rows):
    return Counter(
        (
            doc_id,
            start // 4096,
            start,
            len(ids[start : start + 4096]),
            zlib.crc32(ids[start : start + 4096]),
        )
        for doc_id, ids in (
            (doc_id, get_reference_token_ids(text)) for doc_id, text in rows
        )
        for start in range(0, len(ids), 4096)
    )


def test_reduction_preserves_optimal_sequence_count():
    rng, pattern_sizes = random.Random(0), Counter()
    for _ in range(600):
        lengths = [
            rng.randint(rng.choice([1, 7]), rng.choice([14, 30])) for _ in range(8)
        ]
        counts = np.bincount(lengths, minlength=31)
        fixed_patterns = list(fix_dominant_sets(counts))
        remaining = np.repeat(np.arange(31), counts).tolist()
        assert sum(n for _, n in fixed_patterns) + compute_min_sequence_count(
            remaining, 30
        ) == compute_min_sequence_count(lengths, 30)
        pattern_sizes.update(pattern.total() for pattern, _ in fixed_patterns)
    assert pattern_sizes.keys() == {1, 2, 3}


def test_histogram_best_fit_matches_per_piece_best_fit():
    rng = random.Random(1)
    for _ in range(50):
        lengths, sequence_lengths = rng.choices(rng.sample(range(1, 51), 8), k=200), []
        for length in sorted(lengths, reverse=True):
            sequence_lengths.append(0)
            sequence_lengths[
                sequence_lengths.index(
                    max(used for used in sequence_lengths if used + length <= 50)
                )
            ] += length
        assert get_sequence_lengths(
            best_fit(np.bincount(lengths, minlength=51), 0)
        ) == sorted(filter(None, sequence_lengths))


def test_plan_size_does_not_grow_with_corpus_size():
    histogram = {length: 10**12 // length for length in range(1, 4097)}
    placements, _ = plan_packing(histogram, 4096)
    placed_counts = Counter()
    for placement in placements:
        placed_counts[placement.length] += placement.each * placement.sequences
    assert placed_counts == histogram and len(placements) < 10 * 4096


def test_packing_skewed_lengths_is_independent_of_partitioning(spark, many_partitions):
    pieces_df = create_small_dataframe(
        spark, [(i, 0, 7 if i % 2 else 1 + i % 64) for i in range(9000)], PIECES_SCHEMA
    )
    pieces_df = add_clashing_columns(pieces_df).withColumns(
        {name: lit("extra") for name in ("offset", "group", "steps")}
    )
    packed_df = pack_pieces(pieces_df.repartition(7), 64)
    count_gapless_sequences(packed_df.collect(), 64)
    assert collect_row_counts(packed_df) == collect_row_counts(
        pack_pieces(pieces_df.coalesce(1), 64)
    )


def test_sequences_preserve_token_ids_of_edge_case_documents(spark):
    rows = make_edge_case_documents(long_words=30_000) + [
        (1, "a " * 4095),
        (2, "a " * 4096),
    ]
    packed_df = pack_pieces(
        split_into_pieces(
            tokenize(documents(spark, rows), jobs.load_default_vocabulary())
        )
    )
    pieces = packed_df.collect()
    assert Counter(
        (*piece[:4], zlib.crc32(piece.ids)) for piece in pieces
    ) == compute_expected_pieces(rows)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert len(sequences) == count_gapless_sequences(pieces, 4096)
    for piece in pieces:
        sequence = sequences[piece.sequence_id]
        assert (
            sequence.ids[4 * piece.offset : 4 * (piece.offset + piece.length)]
            == piece.ids
        )
        assert sequence.doc_ids[sequence.offsets.index(piece.offset)] == piece.doc_id


def test_invalid_piece_lengths_raise_value_error(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            create_small_dataframe(
                spark, [(1, 0, n) for n in (None, 0, 5, 11)], PIECES_SCHEMA
            ),
            10,
        )


def test_empty_table(spark):
    assert (
        pack_pieces(
            split_into_pieces(
                tokenize(documents(spark, []), jobs.load_default_vocabulary())
            )
        ).collect()
        == []
    )


def test_job_packing_is_near_optimal(spark, sample_dir):
    pieces = jobs.packed_sequences(spark, sample_dir).collect()
    assert Counter(piece[:5] for piece in pieces) == compute_expected_pieces(
        read_sample_rows(sample_dir, DOCUMENTS, "doc_id", "text")
    )
    assert (
        count_gapless_sequences(pieces, 4096)
        <= sum(piece.length for piece in pieces) // 4096 + 2
    )
