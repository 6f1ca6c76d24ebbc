"""Test churn models using held-out metrics and reference computations."""

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from tallymill.operators.classifiers import linear, score
from tallymill.operators.quality import build_gains_table
from tallymill.operators.reshape import create_small_dataframe
from tallymill.plans import churn, subscribers, web_churn
from tallymill.plans.subscribers import MEASURES
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    compute_z_scores,
    write_tables,
)


def compute_auc(labels, scores):
    labels = np.asarray(labels, bool)
    scores = np.asarray(scores, float)
    return (np.sign(scores[labels, None] - scores[~labels]).mean() + 1) / 2


def compute_single_feature_aucs(labelled_pdf):
    z_scores = compute_z_scores(labelled_pdf, MEASURES)
    aucs = pd.Series(
        {name: compute_auc(labelled_pdf.churned, z_scores[name]) for name in MEASURES}
    )
    return np.maximum(aucs, 1 - aucs)


def load_labelled_subscribers(data_dir):
    return (
        connect_duckdb(data_dir).sql("FROM subscribers WHERE churned IS NOT NULL").df()
    )


@pytest.fixture(scope="module")
def held_out(sample_dir):
    labelled_pdf = load_labelled_subscribers(sample_dir)
    return labelled_pdf[labelled_pdf.subscriber_id % 10 >= 8]


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_coefficients_minimise_regularised_loss(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    labelled_pdf = load_labelled_subscribers(data_dir)
    result = (
        churn.churn_logistic_coefficients(spark, data_dir).toPandas().set_index("term")
    )
    weights = result.coefficient[["intercept", *MEASURES]].to_numpy()
    x = np.c_[np.ones(len(labelled_pdf)), compute_z_scores(labelled_pdf, MEASURES)]
    errors = 1 / (1 + np.exp(-x @ weights)) - labelled_pdf.churned.to_numpy(float)
    assert x.T @ errors / len(labelled_pdf) + 0.01 * np.r_[0, weights[1:]] == approx(
        0, abs=1e-13
    )
    assert result.odds_ratio.to_numpy() == approx(np.exp(result.coefficient))


def test_comparison_metrics_match_predictions_and_best_model_is_saved(
    spark, sample_dir, held_out, tmp_path
):
    rows = churn.churn_model_comparison(spark, sample_dir, str(tmp_path)).collect()
    predictions_by_model = pd.read_parquet(tmp_path / "test_predictions").groupby(
        "model"
    )
    assert {row.model for row in rows} == {"linear", "forest", "boosted"}
    for row in rows:
        predictions = predictions_by_model.get_group(row.model)
        predicted_churn = predictions.churn_probability >= 0.5
        assert (row.test_rows, row.test_churned) == (
            len(held_out),
            held_out.churned.sum(),
        )
        assert row.train_rows + row.test_rows == len(
            load_labelled_subscribers(sample_dir)
        )
        assert (row.tp, row.fp) == (
            (predicted_churn & predictions.churned).sum(),
            (predicted_churn & ~predictions.churned).sum(),
        )
        assert row.roc_auc == approx(
            compute_auc(predictions.churned, predictions.churn_probability)
        )
        assert row.roc_auc > compute_single_feature_aucs(held_out).max()

    scores_df = churn.score_subscribers(spark, sample_dir, str(tmp_path / "model"))
    test_pdf = scores_df.where("side = 'test'").toPandas()
    assert compute_auc(test_pdf.churned, test_pdf.churn_probability) == approx(
        max(row.roc_auc for row in rows)
    )


def test_cross_validation(spark, sample_dir):
    labelled_pdf = load_labelled_subscribers(sample_dir)
    result = churn.churn_cross_validation(spark, sample_dir).toPandas()
    assert len(result) == 15
    assert (
        result.test_rows
        == result.fold.map((labelled_pdf.subscriber_id % 5).value_counts())
    ).all()
    assert (result.train_rows + result.test_rows == len(labelled_pdf)).all()
    best_model_folds = result[result.is_best]
    assert len(best_model_folds) == 5
    assert best_model_folds.roc_auc.mean() == approx(result.mean_auc.max())
    assert (
        best_model_folds.roc_auc.mean()
        > compute_single_feature_aucs(labelled_pdf).max()
    )


def test_most_predictive_feature_ranks_in_top_three_by_importance(spark, sample_dir):
    result = (
        churn.churn_feature_importance(spark, sample_dir)
        .toPandas()
        .set_index("feature")
    )
    assert result.importance.sum() == approx(1)
    assert (
        result.place[
            compute_single_feature_aucs(load_labelled_subscribers(sample_dir)).idxmax()
        ]
        <= 3
    )


def test_constant_columns_have_no_importance(spark, awkward_dir):
    importances = dict(
        churn.churn_feature_importance(spark, awkward_dir).drop("place").collect()
    )
    assert [
        importances[name] for name in ("referred", "months_left", "extra_spend")
    ] == [0, 0, 0]


def test_scores_are_calibrated_and_outperform_any_single_feature(
    spark, sample_dir, held_out
):
    scores_pdf = churn.churn_batch_scoring(spark, sample_dir).toPandas()
    test_pdf = scores_pdf[scores_pdf.side == "test"]
    assert scores_pdf.churn_probability.between(0, 1).all()
    assert test_pdf.churn_probability.mean() == approx(
        held_out.churned.mean(), abs=0.05
    )
    assert (
        compute_auc(test_pdf.churned, test_pdf.churn_probability)
        > compute_single_feature_aucs(held_out).max()
    )


def test_gains_table_matches_hand_computed_values(spark):
    scored_rows = [
        (True, 0.9),
        (True, 0.6),
        (False, 0.6),
        (False, 0.6),
        (True, 0.2),
        (False, 0.1),
    ]
    gains_df = build_gains_table(
        create_small_dataframe(spark, scored_rows, "left boolean, p double"),
        "left",
        "p",
        bands=3,
    )
    assert_same_rows(
        gains_df.collect(), [(1, 4, 2, 0.675, 0.5, 2 / 3), (3, 2, 1, 0.15, 0.5, 1.0)]
    )


def test_top_risk_deciles_capture_most_churners(spark, sample_dir, held_out):
    deciles = churn.churn_risk_deciles(spark, sample_dir).toPandas().set_index("band")
    assert (deciles.members.sum(), deciles.positives.sum()) == (
        len(held_out),
        held_out.churned.sum(),
    )
    assert deciles.captured[3] > 0.6


def test_held_out_labels_do_not_leak_into_model(spark, awkward_dir, tmp_path):
    flipped_rows = [
        (*row[:-1], not row[-1]) if row[0] % 10 >= 8 else row
        for row in generate_edge_case_tables()["subscribers"]
    ]
    before, after = (
        {
            row.subscriber_id: row.churn_probability
            for row in churn.churn_batch_scoring(spark, data_dir).collect()
        }
        for data_dir in (awkward_dir, write_tables(tmp_path, subscribers=flipped_rows))
    )
    assert len(before) == len(flipped_rows)
    assert after == approx(before, abs=1e-12)


@pytest.mark.parametrize("outcome, probability", [(True, 1), (None, 0)])
def test_falls_back_to_base_rate_when_a_class_is_missing(
    spark, tmp_path, outcome, probability
):
    rows = [{"subscriber_id": n, "age": 20 + n, "churned": outcome} for n in range(4)]
    data_dir = write_tables(tmp_path, subscribers=rows)
    scores = churn.churn_batch_scoring(spark, data_dir).collect()
    assert [row.churn_probability for row in scores] == [probability] * 4
    terms = churn.churn_logistic_coefficients(spark, data_dir).collect()
    assert [row.coefficient for row in terms] == [None] * 8


def test_split_is_unbiased_and_independent_of_other_rows(spark, sample_dir, tmp_path):
    split_pdf = subscribers.subscriber_train_test_split(
        spark, sample_dir, str(tmp_path)
    ).toPandas()
    for key in (
        split_pdf.churned.astype(str),
        split_pdf.subscriber_id > split_pdf.subscriber_id.median(),
    ):
        for _, group in split_pdf.groupby(key):
            assert (group.side == "test").mean() == approx(
                0.2, abs=1.6 / len(group) ** 0.5
            )
    for split_name, group in split_pdf.groupby("side"):
        assert set(pd.read_parquet(tmp_path / split_name).subscriber_id) == set(
            group.subscriber_id
        )

    subset_pdf = split_pdf.iloc[::40]
    subset_dir = write_tables(
        tmp_path / "fewer", subscribers=[(int(n),) for n in subset_pdf.subscriber_id]
    )
    subset_assignments = (
        subscribers.subscriber_train_test_split(spark, subset_dir)
        .drop("churned")
        .collect()
    )
    assert dict(subset_assignments) == dict(
        zip(subset_pdf.subscriber_id, subset_pdf.side)
    )


def test_web_model_is_at_least_as_good_as_recency_baseline(spark, sample_dir, tmp_path):
    scores_pdf = web_churn.user_churn_prediction(
        spark, sample_dir, str(tmp_path)
    ).toPandas()
    test_pdf = scores_pdf.merge(pd.read_parquet(tmp_path / "features")).query(
        "side == 'test'"
    )
    auc = compute_auc(test_pdf.churned, test_pdf.churn_probability)
    assert auc >= compute_auc(test_pdf.churned, test_pdf.recency_days) - 0.01
    assert test_pdf.churn_probability.mean() == approx(
        test_pdf.churned.mean(), abs=0.05
    )
    assert pd.read_parquet(tmp_path / "quality").roc_auc.tolist() == approx([auc])

    expected_labels = connect_duckdb(sample_dir).sql(
        """SELECT user_id, max(started_at) < '2024-04-01' FROM visits WHERE user_id IS NOT NULL
           GROUP BY 1 HAVING min(greatest(started_at, loaded_at)) < '2024-04-01'"""
    )
    assert dict(zip(scores_pdf.user_id, scores_pdf.churned)) == dict(
        expected_labels.fetchall()
    )


def test_orders_loaded_after_cutoff_do_not_leak_into_web_model(
    spark, awkward_dir, tmp_path
):
    tables = generate_edge_case_tables()
    pre_cutoff_orders = [
        row
        for row in tables["web_orders"]
        if row[-1].isoformat() < web_churn.DEFAULT_CUTOFF
    ]
    before, after = (
        {
            row.user_id: row.churn_probability
            for row in web_churn.user_churn_prediction(spark, data_dir).collect()
        }
        for data_dir in (
            awkward_dir,
            write_tables(
                tmp_path, visits=tables["visits"], web_orders=pre_cutoff_orders
            ),
        )
    )
    assert after == approx(before, abs=1e-9)


def test_revision_dated_after_cutoff_does_not_affect_features(spark, tmp_path):
    days = ["2024-03-01", "2024-04-09"]
    revisions = [
        (1, n, 5, 1, None, day, "paid", 10, "2024-03-02") for n, day in enumerate(days)
    ]
    visit = {
        "visit_id": 1,
        "user_id": 5,
        "started_at": "2024-03-01",
        "loaded_at": "2024-03-01",
    }
    data_dir = write_tables(tmp_path, visits=[visit], web_orders=revisions)
    web_churn.user_churn_prediction(spark, data_dir, data_dir)
    assert spark.read.parquet(f"{data_dir}/features").first().order_count == 1
