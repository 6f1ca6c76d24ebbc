import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tallymill.llm import jaccard, jobs, jobs_sql
from tallymill.llm.arrays import lengths_to_offsets
from tallymill.llm.components import connected_components, find_local_roots
from tallymill.llm.incidence import IncidenceMatrix, count_overlaps
from tallymill.llm.jaccard import (
    SimilarityRule,
    drop_near_duplicates,
    near_duplicate_groups,
    find_similar_pairs,
)
from tallymill.operators.reshape import create_small_dataframe
from tallymill.sources.scratch import pin
from tests.llm.support import (
    assert_equals_sql,
    documents,
    make_edge_case_documents,
    generate_random_words,
    collect_row_counts,
)
from tests.support import get_query_plan


def build_shingles(text, size):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return frozenset(
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    )


def find_component_roots(num_nodes, edges):
    components = [{node} for node in range(num_nodes)]
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            for node in merged:
                components[node] = merged
    return [min(component) for component in components]


def find_similar_pairs_brute_force(rows, rule):
    shingle_sets = [build_shingles(text, rule.shingle_words) for _, text in rows]
    overlaps = {
        (a, b): len(shingle_sets[a] & shingle_sets[b])
        for a, b in combinations(range(len(rows)), 2)
    }
    return shingle_sets, {
        (a, b): n
        for (a, b), n in overlaps.items()
        if n
        and 100 * n >= rule.percent * (len(shingle_sets[a]) + len(shingle_sets[b]) - n)
    }


def compute_expected_groups(rows, rule):
    shingle_sets, edges = find_similar_pairs_brute_force(rows, rule)
    roots = find_component_roots(len(rows), edges)
    degrees = Counter(node for edge in edges for node in edge)

    def get_min_doc_id(keys, key):
        return min(
            (
                row[0]
                for row, row_key in zip(rows, keys)
                if row_key == key and row[0] is not None
            ),
            default=None,
        )

    return Counter(
        (
            doc_id,
            len(shingle_sets[i]),
            get_min_doc_id(roots, roots[i]),
            (
                get_min_doc_id(shingle_sets, shingle_sets[i])
                if shingle_sets[i]
                else doc_id
            ),
            degrees[i],
        )
        for i, (doc_id, _) in enumerate(rows)
    )


def families(seed, count=30):
    """Generate chains of progressively edited near-duplicates, with a shared footer and a small vocabulary."""
    rng, texts = random.Random(seed), []
    for chain_id in range(count):
        words = generate_random_words(
            (seed, chain_id), rng.randrange(1, 90), rng.choice([3, 1000])
        )
        for _ in range(60 if chain_id == 0 else rng.randrange(1, 9)):
            texts.append(
                " ".join(words + generate_random_words("footer", 12) * (chain_id % 2))
            )
            position = rng.randrange(len(words) + 1)
            words = (
                words[:position]
                + generate_random_words(rng.random(), rng.randrange(3))
                + words[position + rng.randrange(2) :]
            )
    rng.shuffle(texts)
    return list(enumerate(texts))


def compute_actual_groups(spark, rows, rule=SimilarityRule()):
    groups_df = near_duplicate_groups(documents(spark, rows), rule)
    return collect_row_counts(
        groups_df, "doc_id", "n_shingles", "component_id", "class_id", "n_links"
    )


@pytest.mark.parametrize(
    "rule", [SimilarityRule(strip_rows=16), SimilarityRule(2, 50, strip_rows=40)]
)
def test_groups_match_brute_force_across_many_strips(spark, rule):
    rows = families(rule.percent) + make_edge_case_documents()
    assert compute_actual_groups(spark, rows, rule) == compute_expected_groups(
        rows, rule
    )


def test_skipping_connected_tiles_preserves_groups(spark):
    rule = SimilarityRule(strip_rows=3)
    rows = families(2) + make_edge_case_documents()
    groups_df = near_duplicate_groups(documents(spark, rows), rule, count_links=False)
    assert collect_row_counts(groups_df, *groups_df.columns[:4]) == Counter(
        row[:4] for row in compute_expected_groups(rows, rule).elements()
    )


def test_large_near_duplicate_group_needs_few_tiles(spark, monkeypatch):
    def forest_spy(tiles_df, rule):
        tile_row_counts.append(tiles_df.count())
        return original_forest(tiles_df, rule)

    tile_row_counts = []
    original_forest = jaccard._forest
    monkeypatch.setattr(jaccard, "_forest", forest_spy)
    rows = [
        (i, " ".join([*generate_random_words("near copy", 60), f"n{i}"]))
        for i in range(3000)
    ]
    assert collect_row_counts(
        drop_near_duplicates(documents(spark, rows), SimilarityRule(strip_rows=30)),
        "doc_id",
    ) == {(0,): 1}
    assert sum(tile_row_counts) <= 3 * len(rows)


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    rule = SimilarityRule(strip_rows=16)
    rows = families(1)
    shingle_sets, edges = find_similar_pairs_brute_force(rows, rule)
    expected = [
        (a, b, n)
        for (a, b), n in edges.items()
        if shingle_sets.index(shingle_sets[a]) == a
        and shingle_sets.index(shingle_sets[b]) == b
    ]
    assert collect_row_counts(
        find_similar_pairs(documents(spark, rows), rule),
        "doc_id",
        "other_id",
        "n_common",
    ) == Counter(expected)


def test_threshold_is_inclusive_and_only_ascii_is_lower_cased(spark):
    at_threshold = generate_random_words("tie", 104)
    below_threshold = generate_random_words("miss", 104)
    texts = [
        at_threshold,
        at_threshold[:79],
        below_threshold,
        below_threshold[:78],
        ["Short", "É"],
        ["short\t", "É"],
        ["short", "é"],
    ]
    groups = compute_actual_groups(
        spark,
        [(i, " ".join(words)) for i, words in enumerate(texts)],
        SimilarityRule(strip_rows=1),
    )
    assert [row[:3] for row in sorted(groups)] == [
        (0, 100, 0),
        (1, 75, 0),
        (2, 100, 2),
        (3, 74, 3),
        (4, 1, 4),
        (5, 1, 4),
        (6, 1, 6),
    ]


def test_large_duplicate_group_is_counted_without_enumerating_pairs(spark):
    words = generate_random_words("copy", 30)
    rows = [(i, " ".join(words + ["more"] * (i % 2))) for i in range(24_000)]
    assert {(row[2], row[3], row[4]) for row in compute_actual_groups(spark, rows)} == {
        (0, 0, 23_999),
        (0, 1, 23_999),
    }


def test_deduplication_keeps_one_row_per_group_and_preserves_schema(spark):
    text = " ".join(generate_random_words("shared id", 80))
    source_df = documents(
        spark, [*make_edge_case_documents(), (1, text), (1, text + " more"), (2, text)]
    )
    deduplicated_df = drop_near_duplicates(source_df)
    assert deduplicated_df.dtypes == source_df.dtypes
    assert collect_row_counts(deduplicated_df, "doc_id") == Counter(
        (i,) for i in [1, *range(900, 907), 920, 921, 921, None, None]
    )


def test_empty_table(spark):
    assert not compute_actual_groups(spark, [])


def test_job_matches_sql(spark, sample_dir):
    assert_equals_sql(
        jobs.near_duplicates(spark, sample_dir), jobs_sql.NEAR_DUPLICATES, sample_dir
    )


def test_block_product_matches_dense_product():
    rng = np.random.default_rng(0)
    density = rng.choice([0.005, 0.5], 5000)
    left = rng.random((150, 5000)) < density
    right = rng.random((90, 5000)) < density
    blocks = [
        IncidenceMatrix(np.nonzero(matrix)[1], lengths_to_offsets(matrix.sum(axis=1)))
        for matrix in (left, right)
    ]
    assert np.array_equal(count_overlaps(*blocks), left.astype(float) @ right.T)


def test_connected_components_of_shuffled_path_and_random_graph(spark):
    rng = np.random.default_rng(1)
    path = rng.permutation(120)
    edges = [
        *zip(path.tolist(), path[1:].tolist()),
        *rng.integers(120, 400, (200, 2)).tolist(),
    ]
    expected = find_component_roots(400, edges)
    assert find_local_roots(400, *np.array(edges).T).tolist() == expected
    directed_edges = [(max(edge), min(edge)) for edge in edges if edge[0] != edge[1]]
    components_df = connected_components(
        create_small_dataframe(spark, directed_edges, "node bigint, parent bigint")
    )
    assert collect_row_counts(components_df) == Counter(
        (node, root) for node, root in enumerate(expected) if node != root
    )


def test_deduplication_shuffles_text_once_without_broadcast(spark, no_broadcasts):
    passage = " ".join(generate_random_words("copied", 30))
    deduplicated_df = drop_near_duplicates(
        pin(documents(spark, [(1, passage), (2, passage), (3, ""), (None, None)] * 5))
    )
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", get_query_plan(deduplicated_df)
    )
    assert (
        sum(
            bool(re.search(r"\b(text|document)#", columns))
            for columns in exchange_inputs
        )
        == 1
    )
    assert collect_row_counts(deduplicated_df, "doc_id", "text") == Counter(
        [(1, passage), (3, ""), (None, None)]
    )
