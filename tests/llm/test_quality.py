import random

import numpy as np
import pytest

from tallymill.llm import jobs
from tallymill.llm.quality import CoTrainingConfig, score_documents
from tallymill.llm.quality_views import SparseBinaryMatrix, RidgeLogisticRegression
from tallymill.llm.tables import DOCUMENTS, LABELS
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    generate_random_words,
    collect_row_counts,
    read_sample_rows,
    add_clashing_columns,
)
from tests.support import make_df


def combined(scores_df, target):
    return dict(scores_df.select("doc_id", f"{target}.combined").collect())


def test_co_training_transfers_signal_between_views(spark):
    rng = random.Random(0)
    groups = [
        (300, "lucid", "spam", "library", "farm"),
        (300, "careful", "clicks", "library", "farm"),
        (300, "lucid", "spam", "journal", "mill"),
        (20, "careful", "clicks", "new", "new"),
        (20, "plain", "plain", "journal", "mill"),
    ]
    rows = []
    for count, good_word, bad_word, good_source, bad_source in groups:
        for word, source in [(bad_word, bad_source), (good_word, good_source)] * (
            count // 2
        ):
            rows.append(
                (
                    len(rows),
                    " ".join(
                        [
                            word.ljust(8, "z"),
                            *generate_random_words(rng.random(), 20, 50),
                        ]
                    ),
                    "en",
                    source,
                )
            )
    source, labels_df = documents(spark, rows), make_df(
        spark, LABELS, [(i, i % 2) for i in range(300)]
    )

    def compute_margins(rounds):
        scores = dict(
            score_documents(
                source, labels_df, ["quality"], CoTrainingConfig(rounds=rounds)
            ).collect()
        )
        return [
            np.mean(
                [
                    scores[i + 1][view] - scores[i][view]
                    for i in range(first_id, first_id + 20, 2)
                ]
            )
            for view, first_id in (("text", 900), ("page", 920))
        ]

    assert max(compute_margins(0)) < 0.2
    assert min(compute_margins(2)) > 0.8


def test_every_predictive_word_in_large_vocabulary_raises_score(spark):
    rows = [(i, f"w{i // 2 % 500 if i % 2 else 999:03} n{i:05}") for i in range(12_000)]
    rows = [
        (i, f"{text} w{(i // 2 + 1) % 500 if i % 2 else 998:03}") for i, text in rows
    ]
    probes = [(20_000 + word_id, f"w{word_id:03}") for word_id in range(500)] + [
        (30_000, "w777")
    ]
    labels_df = make_df(spark, LABELS, [(i, None, i % 2) for i, _ in rows])
    scores_df = score_documents(
        documents(spark, rows + probes),
        labels_df,
        ["toxic"],
        CoTrainingConfig(rounds=0),
    )
    text_scores = dict(
        scores_df.filter("doc_id >= 20000").select("doc_id", "toxic.text").collect()
    )
    unseen_word_score = text_scores.pop(30_000)
    assert sum(score > unseen_word_score for score in text_scores.values()) == 500


def test_sparse_and_dense_features_give_the_same_regression():
    rng = np.random.default_rng(0)
    dense = (rng.random((400, 30)) < 0.1).astype(np.float32)
    labels = (dense @ rng.normal(size=30) + rng.normal(size=400) > 0).astype(int)
    rows, columns = np.nonzero(dense)
    sparse = SparseBinaryMatrix(columns, np.searchsorted(rows, np.arange(401)), 30)
    expected = RidgeLogisticRegression.fit(dense, labels, 0.3).log_odds(dense)
    assert RidgeLogisticRegression.fit(sparse, labels, 0.3).log_odds(
        sparse
    ) == pytest.approx(expected, abs=0.01)


def test_held_out_accuracy_and_calibration(spark, sample_dir):
    labels_df = LABELS.read(spark, sample_dir).filter("doc_id % 4 != 0")
    scores_df = score_documents(
        DOCUMENTS.read(spark, sample_dir), labels_df, ["quality", "toxic"]
    )
    for target, min_accuracy in (("quality", 0.95), ("toxic", 0.92)):
        probabilities = combined(scores_df, target)
        held_out = [
            row
            for row in read_sample_rows(sample_dir, LABELS, "doc_id", target)
            if row[0] % 4 == 0
        ]
        errors = np.array([probabilities[doc_id] - label for doc_id, label in held_out])
        assert np.mean(np.abs(errors) < 0.5) >= min_accuracy
        assert abs(errors.mean()) < 0.06


def test_scores_edge_case_rows_with_capped_training_sample(spark):
    rows = [
        (i, f"{'good' if i % 2 else 'poor'} text {i}") for i in range(400)
    ] + make_edge_case_documents()
    labels = [(i, i % 2) for i in range(400)] + [
        (None, 1),
        (900, None),
        (901, 7),
        (902, 0),
        (902, 1),
        (5, 1),
    ]
    config = CoTrainingConfig(rounds=1, max_labelled=100)
    scores_df = score_documents(
        documents(spark, rows),
        add_clashing_columns(make_df(spark, LABELS, labels)),
        ["quality"],
        config,
    )
    actual = scores_df.select("doc_id", "quality.combined").collect()
    assert len(actual) == len(rows) and all(0 <= score <= 1 for _, score in actual)
    assert all(
        (score > 0.5) == doc_id % 2 for doc_id, score in actual if doc_id in range(400)
    )
    first, second = (score for doc_id, score in actual if doc_id == 920)
    assert first == pytest.approx(second)


@pytest.mark.parametrize("rows", [[], [(1, "text"), (2, None)]])
def test_scores_default_to_one_half_without_labels(spark, rows):
    documents_df = documents(spark, rows).drop("source")
    scores_df = score_documents(
        documents_df,
        make_df(spark, LABELS, []),
        ["quality"],
        CoTrainingConfig(rounds=1),
    )
    assert combined(scores_df, "quality") == {doc_id: 0.5 for doc_id, _ in rows}


def test_job_keeps_high_quality_non_toxic_documents(spark, sample_dir):
    keep_flags = dict(
        collect_row_counts(
            jobs.document_quality(spark, sample_dir), "doc_id", "keep"
        ).keys()
    )
    labels = read_sample_rows(sample_dir, LABELS, "doc_id", "quality", "toxic")
    assert len(keep_flags) == len(read_sample_rows(sample_dir, DOCUMENTS, "doc_id"))
    assert (
        np.mean(
            [
                keep_flags[doc_id] == (quality > toxic)
                for doc_id, quality, toxic in labels
            ]
        )
        > 0.94
    )
