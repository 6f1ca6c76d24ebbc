import math

import numpy as np
import pytest

from tallymill.llm import jobs, neighbours
from tallymill.llm.neighbours import NeighbourIndex
from tallymill.llm.prefix_forest import HASH_BITS, LSHForest
from tallymill.llm.tables import EMBEDDINGS
from tests.llm.support import read_sample_rows, add_clashing_columns
from tests.support import make_df


def make_embeddings_df(spark, rows):
    return add_clashing_columns(make_df(spark, EMBEDDINGS, rows).repartition(3))


def compute_recall(results, matrix, k=20):
    """Return recall@k, and assert that each query's ranks, ordering and exact scores are correct."""
    matrix, hits = matrix.astype(float), []
    for query in range(0, len(matrix), 20):
        scores = np.cumsum(matrix * matrix[query], axis=1)[:, -1]
        true_neighbours = [i for i in np.argsort(-scores, kind="stable") if i != query][
            :k
        ]
        query_results = sorted(row for row in results if row.query_id == query)
        assert [row.rank for row in query_results] == list(range(1, k + 1))
        assert [(-row.score, row.vec_id) for row in query_results] == sorted(
            (-scores[r.vec_id], r.vec_id) for r in query_results
        )
        hits += [row.vec_id in true_neighbours for row in query_results]
    return np.mean(hits)


def generate_clustered_vectors(count, seed=0):
    rng = np.random.default_rng(seed)
    centres = rng.standard_normal((count // 50, 32))
    points = centres[
        rng.integers(len(centres), size=count)
    ] + 0.2 * rng.standard_normal((count, 32))
    return (points / np.linalg.norm(points, axis=1, keepdims=True)).astype(np.float32)


def test_all_trees_stop_at_deepest_level_that_meets_candidate_budget():
    vectors = np.random.default_rng(0).standard_normal((300, 8))
    forest = LSHForest.grow(vectors, 4)
    query_hashes = forest.hash_queries(np.vstack([vectors[:3], -vectors[:3]]))
    for budget in (1, 50, 400, 10**9):
        low, high = forest.ascend(query_hashes, budget)
        for query in range(6):
            differing_bits = forest.strings ^ np.repeat(query_hashes[:, query], 300)
            level_masks = (
                differing_bits >> ignored_bits == 0
                for ignored_bits in range(HASH_BITS + 1)
            )
            expected = np.unique(
                forest.rows[
                    next(x for x in level_masks if x.sum() >= min(budget, 1200))
                ]
            )
            assert np.array_equal(
                forest.rows_in(low[:, query], high[:, query]), expected
            )
            required_budgets = forest.budgets_to_reach(
                query_hashes[:, [query] * 300], np.arange(300)
            )
            assert np.array_equal(np.flatnonzero(required_budgets <= budget), expected)


def test_clustered_vectors_need_few_candidates(spark):
    matrix = generate_clustered_vectors(10_000)
    vectors_df = make_embeddings_df(spark, enumerate(matrix.tolist()))
    index = NeighbourIndex.build(vectors_df, trees=8)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    budget = index.tune(queries_df, 20)
    assert budget < 0.05 * len(matrix)
    assert compute_recall(index.search(queries_df, 20, budget).collect(), matrix) >= 0.9


def test_recall_with_varying_norms_and_duplicates_across_shards_and_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "QUERY_BLOCK_BYTES", 50_000)
    matrix = generate_clustered_vectors(3000) * np.random.default_rng(1).lognormal(
        0, 0.5, (3000, 1)
    ).astype(np.float32)
    matrix[::3] = matrix[0]
    vectors_df = make_embeddings_df(spark, enumerate(matrix.tolist()))
    index = NeighbourIndex.build(vectors_df, shard_bytes=1 << 20)
    assert index.shards > 1
    assert (
        compute_recall(
            index.search(vectors_df.filter("vec_id % 20 = 0"), 20).collect(), matrix
        )
        >= 0.9
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_smaller_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    valid_vector_rows = [
        (0, [1, 0]),
        (3, [2, 5]),
        (2, [2, -5]),
        (2, [2, -5]),
        (2, [9, 9]),
        (1, [-1, 0]),
        (None, [7, 7]),
    ]
    vectors_df = make_embeddings_df(
        spark,
        [
            *valid_vector_rows,
            *[(20 * i, vector) for i, vector in enumerate(invalid_vectors, 1)],
        ],
    )
    result_df = NeighbourIndex.build(vectors_df).search(
        vectors_df.filter("vec_id % 20 = 0"), 20
    )
    assert sorted(result_df.collect()) == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 1, -1.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (2, [2.0])]])
def test_search_returns_no_rows_without_queries_or_neighbours(spark, rows):
    vectors_df = make_embeddings_df(spark, rows)
    assert (
        NeighbourIndex.build(vectors_df)
        .search(vectors_df.filter("vec_id % 20 = 0"), 20)
        .collect()
        == []
    )


def test_job_meets_recall_target(spark, sample_dir):
    matrix = np.array(
        [
            vector
            for _, vector in sorted(
                read_sample_rows(sample_dir, EMBEDDINGS, "vec_id", "embedding")
            )
        ]
    )
    assert (
        compute_recall(jobs.nearest_neighbours(spark, sample_dir).collect(), matrix)
        >= 0.9
    )
