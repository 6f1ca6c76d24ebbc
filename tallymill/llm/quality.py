"""Score documents by co-training (Blum and Mitchell, 1998) a text and a page-metadata classifier.

In each round both classifiers score all unlabelled documents in Spark. Confident predictions from one
view become pseudo-labels for the other, unless that view confidently predicts the opposite class.
A held-out set of labelled rows is used to calibrate each view and to weight the two in the final score.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    count,
    isnotnull,
    length,
    lit,
    nullif,
    struct,
    when,
    xxhash64,
)

from tallymill.llm.arrays import slice_batches
from tallymill.llm.quality_views import (
    CATEGORICAL_COLUMNS,
    RidgeLogisticRegression,
    PageView,
    ArrowRows,
    TextView,
    extract_features,
    probability,
)
from tallymill.llm.runtime import workspace
from tallymill.operators.joins import salted_join
from tallymill.operators.reshape import unpivot_cases
from tallymill.sources.scratch import pin

log = logging.getLogger(__name__)

VIEWS = {"text": TextView, "page": PageView}
OTHER_VIEW = {"text": "page", "page": "text"}

# Hold out one in this many labelled texts for calibration.
CALIBRATION_SHARE = 5
RIDGE = 0.3
CALIBRATION_RIDGE = 2.0

_FEATURES = (*CATEGORICAL_COLUMNS, "tokens", "layout")


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training settings. The classifiers are fitted on the driver, on samples within these limits.

    At most ``max_labelled`` labelled rows are used, and each view gets about ``pseudo_labels`` more
    rows in each round. ``max_sample_bytes`` caps the expected size of each sample's tokens.
    """

    rounds: int = 2
    confidence: float = 0.9
    max_labelled: int = 12_000
    pseudo_labels: int = 1_000
    max_sample_bytes: int = 64 << 20


@dataclass(frozen=True)
class Classifier:
    """An ensemble of calibrated per-view models, combined by a logistic regression."""

    views: Mapping[
        str,
        tuple[TextView | PageView, RidgeLogisticRegression, RidgeLogisticRegression],
    ]
    combination: RidgeLogisticRegression

    @classmethod
    def fit(
        cls, training_sets: Mapping[str, pa.Table], calibration_set: pa.Table
    ) -> Classifier:
        calibration_labels = calibration_set["label"].to_numpy()
        views = {}
        calibrated_log_odds = []
        for name, rows in training_sets.items():
            labels = rows["label"].to_numpy()
            view = VIEWS[name].fit(rows, labels)
            model = RidgeLogisticRegression.fit(view.features(rows), labels, RIDGE)
            raw_log_odds = model.log_odds(view.features(calibration_set))[:, None]
            calibrator = RidgeLogisticRegression.fit(
                raw_log_odds, calibration_labels, CALIBRATION_RIDGE, prior=1.0
            )
            views[name] = view, model, calibrator
            calibrated_log_odds.append(calibrator.log_odds(raw_log_odds))
        return cls(
            views,
            RidgeLogisticRegression.fit(
                np.column_stack(calibrated_log_odds),
                calibration_labels,
                CALIBRATION_RIDGE,
                prior=0.5,
            ),
        )

    def scores(self, rows: ArrowRows) -> pa.StructArray:
        """Return the per-view and ``combined`` probabilities of label 1."""
        log_odds = {
            name: calibrator.log_odds(model.log_odds(view.features(rows))[:, None])
            for name, (view, model, calibrator) in self.views.items()
        }
        log_odds["combined"] = self.combination.log_odds(
            np.column_stack(list(log_odds.values()))
        )
        return pa.record_batch(
            {name: probability(values) for name, values in log_odds.items()}
        ).to_struct_array()

    def column(self) -> Column:
        """Return a column expression that applies ``scores`` to the output of ``extract_features``."""

        def score(features: pa.Array) -> pa.Array:
            batches = slice_batches(
                [pa.RecordBatch.from_struct_array(features)], "tokens"
            )
            return pa.concat_arrays([self.scores(batch) for batch in batches])

        return arrow_udf(score, "text double, page double, combined double")(
            struct(*_FEATURES)
        )


def _deterministic_uniform(seed: int) -> Column:
    """Return a hash-based uniform value in [0, 1] that is stable across task retries."""
    return xxhash64("doc_id", "text_hash", lit(seed)) / 2.0**64 + 0.5


def _select_sampling_columns(
    features_df: DataFrame, *extra_columns: Column
) -> DataFrame:
    """Select only the columns needed for sampling, so the features are never shuffled."""
    return features_df.select(
        "row", "doc_id", "text_hash", length("tokens").alias("size"), *extra_columns
    )


def _collect_features(
    features_df: DataFrame, sample_df: DataFrame, max_rows: int
) -> pa.Table:
    limited_df = broadcast(sample_df.drop("size").limit(max_rows))
    joined_df = (
        features_df.select("row", *_FEATURES).join(limited_df, "row").drop("row")
    )
    return joined_df.toArrow().sort_by(
        [("text_hash", "ascending"), ("doc_id", "ascending")]
    )


def _sample_labelled_rows(
    features_df: DataFrame, labels: DataFrame, config: CoTrainingConfig
) -> pa.Table:
    labelled_df = pin(
        salted_join(_select_sampling_columns(features_df), labels, ["doc_id"], "inner")
    )
    row_count, total_bytes = labelled_df.agg(count("*"), F.sum("size")).first()
    # Target slightly fewer rows so that sampling variance does not push the count over the limit.
    fraction = (
        1.0
        if row_count <= config.max_labelled
        else 0.95 * config.max_labelled / row_count
    )
    fraction = min(fraction, config.max_sample_bytes / max(total_bytes or 0, 1))
    return _collect_features(
        features_df,
        labelled_df.filter(_deterministic_uniform(0) <= fraction),
        config.max_labelled,
    )


def _assign_pseudo_labels(
    features_df: DataFrame, labels: DataFrame, classifier: Classifier, confidence: float
) -> DataFrame:
    """Pseudo-label unlabelled rows where a ``teacher`` view is confident and the other does not confidently disagree."""

    def predict_confident_label(view: str) -> Column:
        score = col("scores")[view]
        return when(score >= confidence, 1).when(score <= 1 - confidence, 0)

    scored_df = pin(
        _select_sampling_columns(features_df, classifier.column().alias("scores"))
    )
    unlabelled_df = scored_df.join(labels, "doc_id", "left_anti")
    labels_by_teacher = {
        view: {
            "label": nullif(
                predict_confident_label(view), 1 - predict_confident_label(other)
            )
        }
        for view, other in OTHER_VIEW.items()
    }
    return unpivot_cases(
        unlabelled_df, scored_df.drop("scores").columns, "teacher", labels_by_teacher
    ).filter(isnotnull("label"))


def _sample_pseudo_labels(
    features_df: DataFrame,
    candidates_df: DataFrame,
    positive_rate: float,
    round_number: int,
    config: CoTrainingConfig,
) -> pa.Table:
    """Sample each teacher's pseudo-labels for one round, stratified by the labelled rows' ``positive_rate``."""
    target_rows = round_number * config.pseudo_labels
    is_sampled = lit(False)
    for teacher, label, row_count, total_bytes in (
        candidates_df.groupBy("teacher", "label")
        .agg(count("*"), F.sum("size"))
        .collect()
    ):
        class_prior = positive_rate if label else 1 - positive_rate
        fraction = class_prior * min(
            target_rows / row_count,
            config.max_sample_bytes / len(VIEWS) / max(total_bytes, 1),
        )
        is_sampled |= (
            (col("teacher") == teacher)
            & (col("label") == label)
            & (_deterministic_uniform(round_number) < fraction)
        )
        log.info(
            "round %d: the %s view is confident of label %d for %d rows",
            round_number,
            teacher,
            label,
            row_count,
        )
    return _collect_features(
        features_df, candidates_df.filter(is_sampled), 2 * len(VIEWS) * target_rows
    )


def co_train(
    features_df: DataFrame,
    labels: DataFrame,
    config: CoTrainingConfig = CoTrainingConfig(),
) -> Classifier:
    """Fit on pinned ``extract_features`` output and one ``label`` per ``doc_id``, resampling pseudo-labels each round."""
    sample = _sample_labelled_rows(features_df, labels, config)
    is_calibration = sample["text_hash"].to_numpy() % CALIBRATION_SHARE == 0
    seed_set = sample.filter(~is_calibration)
    calibration_set = sample.filter(is_calibration)
    positive_rate = (sample["label"].to_numpy().sum() + 1) / (len(sample) + 2)
    classifier = Classifier.fit(dict.fromkeys(VIEWS, seed_set), calibration_set)
    for round_number in range(1, config.rounds + 1):
        candidates_df = _assign_pseudo_labels(
            features_df, labels, classifier, config.confidence
        )
        pseudo_labelled = _sample_pseudo_labels(
            features_df, candidates_df, positive_rate, round_number, config
        )
        training_sets = {}
        for view, teacher in OTHER_VIEW.items():
            teacher_rows = pseudo_labelled.filter(
                pc.equal(pseudo_labelled["teacher"], teacher)
            ).select(seed_set.column_names)
            training_sets[view] = pa.concat_tables(
                [seed_set, teacher_rows.cast(seed_set.schema)]
            )
        classifier = Classifier.fit(training_sets, calibration_set)
    return classifier


def score_documents(
    documents: DataFrame,
    labels: DataFrame,
    targets: Sequence[str],
    config: CoTrainingConfig = CoTrainingConfig(),
) -> DataFrame:
    """Return each row's ``doc_id`` and, per target, a struct of ``text``, ``page`` and ``combined`` probabilities.

    ``labels`` has ``doc_id`` and a 0/1 column for each target. Multiple labels for an id are resolved by
    majority vote, ignoring nulls and other values; ids with a tie or no valid vote are unlabelled.
    Without labels every score is 0.5. Labelled documents are scored like all others.

    Null text is treated as empty, texts are never truncated, and a null or missing ``source`` or
    ``lang`` is its own category. Identical rows get identical scores. Other columns are ignored.
    """

    def majority_vote(target: str) -> Column:
        vote = col(target).cast("double")
        positive_rate = avg(when(vote.isin(0, 1), vote))
        return when(positive_rate != 0.5, (positive_rate > 0.5).cast("int"))

    doc_id = col("doc_id").cast("bigint").alias("doc_id")
    with workspace(documents.sparkSession) as pin_result:
        features_df = pin(extract_features(documents))
        score_columns = []
        for target in targets:
            target_labels_df = pin(
                labels.groupBy(doc_id)
                .agg(majority_vote(target).alias("label"))
                .dropna()
            )
            score_columns.append(
                co_train(features_df, target_labels_df, config).column().alias(target)
            )
        return pin_result(features_df.select("doc_id", *score_columns))
