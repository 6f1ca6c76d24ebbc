import random
import re
from collections import Counter

import numpy as np
import pytest

from tallymill.llm import jobs, jobs_sql, substrings
from tallymill.llm.counting import map_with_counts
from tallymill.llm.substrings import remove_repeated_passages
from tests.llm.support import (
    assert_equals_sql,
    documents,
    make_edge_case_documents,
    generate_random_words,
    collect_row_counts,
)


def find_duplicates_brute_force(rows, window):
    tokenized_docs = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in rows]
    ngrams_by_doc = [
        [" ".join(words[i : i + window]) for i in range(len(words) - window + 1)]
        for words in tokenized_docs
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    result = Counter()
    for (doc_id, _), words, ngrams in zip(rows, tokenized_docs, ngrams_by_doc):
        removed = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
        result[
            doc_id,
            len(words),
            len(removed),
            " ".join(w for i, w in enumerate(words) if i not in removed),
        ] += 1
    return result


def make_overlapping_documents(window):
    """Build documents with overlapping excerpts of one source (graph branches) and periodic text (graph cycles)."""
    rng = random.Random(window)
    source_words = generate_random_words("source", 40 * window)
    texts = [
        ["a"] * window,
        ["b"] * (window + 1),
        ["c", "d", "e"] * window,
        generate_random_words("few", 400, 2),
    ]
    for seed in range(30):
        starts = [rng.randrange(len(source_words)) for _ in range(3)]
        excerpts = [
            source_words[start : start + window + rng.randrange(-1, window)]
            for start in starts
        ]
        texts.append(
            excerpts[0]
            + excerpts[1]
            + generate_random_words(seed, rng.randrange(4))
            + excerpts[2]
        )
    texts += [
        generate_random_words("case", window),
        [word.upper() for word in generate_random_words("case", window)],
    ]
    return [
        (i, rng.choice([" ", "\n", " \t "]).join(words))
        for i, words in enumerate(texts)
    ]


def cleaned(spark, rows, window):
    result_df = remove_repeated_passages(documents(spark, rows), window)
    return collect_row_counts(result_df, "doc_id", "n_words", "n_removed", "kept_text")


@pytest.mark.parametrize("window", [2, 35])
def test_matches_brute_force(spark, window):
    rows = make_overlapping_documents(window) + make_edge_case_documents()
    assert cleaned(spark, rows, window) == find_duplicates_brute_force(rows, window)


def test_verification_corrects_overestimated_counts(spark, monkeypatch):
    def map_with_inflated_counts(blocks, extract_ngrams, map_fn, schema):
        return map_with_counts(
            blocks,
            extract_ngrams,
            lambda rows, _: map_fn(rows, lambda e: np.full(len(e), 2)),
            schema,
        )

    monkeypatch.setattr(substrings, "map_with_counts", map_with_inflated_counts)
    assert cleaned(
        spark, make_overlapping_documents(7), 7
    ) == find_duplicates_brute_force(make_overlapping_documents(7), 7)


def test_removed_spans_are_merged(spark):
    rows = [(1, "x a b c d e f y a b c"), (2, "d e f")]
    result = (
        remove_repeated_passages(documents(spark, rows), 3).orderBy("doc_id").collect()
    )
    assert [(row.kept_text, row.removed_spans) for row in result] == [
        ("x y", [(1, 7), (8, 11)]),
        ("", [(0, 3)]),
    ]


def test_empty_table(spark):
    assert not cleaned(spark, [], 35)


def test_job_matches_sql(spark, small_dir):
    assert_equals_sql(
        jobs.repeated_passages(spark, small_dir), jobs_sql.REPEATED_PASSAGES, small_dir
    )
