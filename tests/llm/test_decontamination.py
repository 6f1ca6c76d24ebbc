import random
import re
from collections import Counter
from itertools import combinations

import pytest

from tallymill.llm import jobs, jobs_sql, phrase_index
from tallymill.llm.decontamination import (
    ContaminationRule,
    drop_contaminated,
    find_contamination,
)
from tallymill.llm.phrase_index import PhraseIndex
from tallymill.llm.tables import BENCHMARK
from tallymill.operators.reshape import create_small_dataframe
from tests.llm.support import (
    assert_equals_sql,
    documents,
    make_edge_case_documents,
    generate_random_words,
    collect_row_counts,
    add_clashing_columns,
)
from tests.support import make_df


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def compute_expected_contamination(rows, items, window):
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = split_words(text)
        for i in range(max(len(words) - window + 1, bool(words))):
            item_ids_by_ngram.setdefault(tuple(words[i : i + window]), set()).add(
                item_id
            )
    for doc_id, text in rows:
        words = split_words(text)
        matched_positions = set()
        matched_ids = set()
        for size in set(map(len, item_ids_by_ngram)):
            for i in range(len(words) - size + 1):
                if ids := item_ids_by_ngram.get(tuple(words[i : i + size])):
                    matched_positions.update(range(i, i + size))
                    matched_ids |= ids
        yield doc_id, len(words), len(matched_positions), sorted(
            map(str, matched_ids - {None})
        ), bool(matched_positions) and 20 * len(matched_positions) >= len(words)


def assert_matches_brute_force(spark, rows, items, window=13):
    result_df = find_contamination(
        documents(spark, rows),
        add_clashing_columns(make_df(spark, BENCHMARK, items)),
        ContaminationRule(window),
    )
    assert sorted(str(row[:5]) for row in result_df.collect()) == sorted(
        map(str, compute_expected_contamination(rows, items, window))
    )


def test_edge_case_documents_and_benchmark_items(spark):
    item = generate_random_words("item", 20)
    texts = [
        item[:13] + generate_random_words(1, 247),
        item[:13] + generate_random_words(2, 248),
        item[:12],
        [word.upper() + "," for word in item],
        *[item[7:14] + ["x"] + item[:7]] * 6,
    ]
    items = [
        *[(10, " ".join(item))] * 2,
        (9, " ".join(item[5:])),
        (10, "ONE!"),
        (None, "knows this"),
        (3, None),
        (4, "?!"),
        (5, " ".join(generate_random_words("long", 300_000)[-15:])),
        (6, "äöü"),
        (7, "ÄÖÜ é x"),
    ]
    assert_matches_brute_force(
        spark, [*enumerate(map(" ".join, texts)), *make_edge_case_documents()], items
    )


def test_common_words_across_multiple_phrase_blocks(spark, no_broadcasts, monkeypatch):
    monkeypatch.setattr(phrase_index, "PHRASES_PER_BLOCK", 20)
    rows = [(i, " ".join(generate_random_words(i, i, 4))) for i in range(120)]
    assert_matches_brute_force(
        spark,
        rows,
        [(i, " ".join(generate_random_words(-i, 3 + i, 4))) for i in range(1, 14)],
        window=6,
    )


@pytest.mark.parametrize(
    ("rows", "items"), [([], [(1, "some words")]), ([(1, "some words")], [])]
)
def test_empty_tables(spark, rows, items):
    assert_matches_brute_force(spark, rows, items)


def test_saved_index_supports_phrase_and_proximity_search(spark, tmp_path):
    rng = random.Random(0)
    texts = [generate_random_words(i, rng.randrange(14), 5) for i in range(60)]
    phrases = [generate_random_words(-i, rng.randrange(5), 6) for i in range(1, 25)]
    PhraseIndex.build(
        documents(spark, enumerate(map(" ".join, texts))), f"{tmp_path}/index"
    )
    index = PhraseIndex.load(spark, f"{tmp_path}/index")
    queries_df = create_small_dataframe(
        spark, enumerate(map(" ".join, phrases)), "phrase_id int, text string"
    )

    def find_all_matches(slop):
        return {
            (p, d, positions[0], positions[-1] + 1)
            for p, phrase in enumerate(phrases)
            for d, words in enumerate(texts)
            for positions in combinations(range(len(words)), len(phrase))
            if phrase
            and positions[-1] - positions[0] < len(phrase) + slop
            and [words[i] for i in positions] == phrase
        }

    assert collect_row_counts(index.search(queries_df)) == Counter(find_all_matches(0))
    proximity_matches = set(collect_row_counts(index.search(queries_df, slop=2)))
    all_matches = find_all_matches(2)
    minimal_matches = {
        (p, d, a, b)
        for p, d, a, b in all_matches
        if not any(
            (p, d, x, y) in all_matches
            for x, y in combinations(range(a, b + 1), 2)
            if y - x < b - a
        )
    }
    assert minimal_matches <= proximity_matches <= all_matches


def test_drop_contaminated_filters_by_text_not_doc_id(spark):
    source_df = documents(
        spark,
        [
            (1, "the answer"),
            (1, "other words"),
            (None, "The answer."),
            (None, None),
            (2, ""),
        ],
    )
    clean_df = drop_contaminated(
        source_df, make_df(spark, BENCHMARK, [(1, "the answer")])
    )
    assert clean_df.dtypes == source_df.dtypes
    assert collect_row_counts(clean_df, "doc_id", "text") == Counter(
        [(1, "other words"), (None, None), (2, "")]
    )


def test_job_matches_sql(spark, sample_dir):
    assert_equals_sql(
        jobs.benchmark_contamination(spark, sample_dir),
        jobs_sql.BENCHMARK_CONTAMINATION,
        sample_dir,
    )
