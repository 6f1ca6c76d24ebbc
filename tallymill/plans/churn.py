"""Training, evaluation and batch scoring of subscriber churn models."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    desc_nulls_last,
    exp,
    expr,
    isnotnull,
    lit,
    max_by,
    pmod,
    struct,
)

from tallymill.functions.values import coalesce_zero
from tallymill.operators import classifiers
from tallymill.operators.classifiers import boosted, fit_classifier, forest, linear
from tallymill.operators.coefficients import logistic_coefficients
from tallymill.operators.quality import build_gains_table, evaluate_predictions, roc_auc
from tallymill.operators.reshape import create_small_dataframe
from tallymill.plans.subscribers import FEATURES, MEASURES, assign_split
from tallymill.sources.outputs import Outputs
from tallymill.sources.scratch import pin
from tallymill.sources.tables import SUBSCRIBERS

PENALTIES = (0.001, 0.03, 1.0)


def _read_labelled_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    return SUBSCRIBERS.read(spark, data_dir).filter(isnotnull("churned"))


def churn_logistic_coefficients(
    spark: SparkSession, data_dir: str, penalty: float = 0.01
) -> DataFrame:
    """Return logistic coefficients and churn odds ratios per standard deviation of each measure."""
    coefficients = logistic_coefficients(
        _read_labelled_subscribers(spark, data_dir), MEASURES, "churned", penalty
    )
    coefficients_df = create_small_dataframe(
        spark, coefficients.items(), "term string, coefficient double"
    )
    return coefficients_df.withColumn("odds_ratio", exp("coefficient"))


def churn_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by random forest feature importance."""
    labelled = _read_labelled_subscribers(spark, data_dir)
    model = fit_classifier(labelled, FEATURES, "churned", forest())
    importances = classifiers.compute_feature_importances(model, labelled, FEATURES)
    ranked_features = sorted(importances, key=lambda name: (-importances[name], name))
    rows = [
        (name, importances[name], rank) for rank, name in enumerate(ranked_features, 1)
    ]
    return create_small_dataframe(
        spark, rows, "feature string, importance double, place int"
    )


def churn_model_comparison(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare logistic regression, random forest and gradient-boosted trees on the test split.

    Writes ``test_predictions`` and ``comparison``, and returns the latter. The model with the
    highest ROC AUC is saved as ``model`` for use by ``score_subscribers``.
    """
    subscribers = assign_split(SUBSCRIBERS.read_checked(spark, data_dir))
    train, test = (
        subscribers.filter(col("side") == split) for split in ("train", "test")
    )
    candidates = {"linear": linear(), "forest": forest(), "boosted": boosted()}
    models = classifiers.fit_classifiers(train, FEATURES, "churned", candidates)

    writer = Outputs(spark, out_dir)
    scored = models.score(test, "churn_probability")
    predictions = writer.table(
        "test_predictions",
        scored.select("model", "subscriber_id", "churned", "churn_probability"),
    )
    metrics = evaluate_predictions(predictions, "churned", "churn_probability")
    comparison = writer.table(
        "comparison",
        create_small_dataframe(spark, [(name,) for name in candidates], "model string")
        .join(metrics, "model", "left")
        .fillna(0, ["tp", "fp", "fn", "tn"])
        .select(
            "model",
            lit(models.train_rows).cast("bigint").alias("train_rows"),
            expr("tp + fp + fn + tn").alias("test_rows"),
            expr("tp + fn").alias("test_churned"),
            *metrics.drop("model").columns,
        ),
    )
    best_model_name = (
        comparison.orderBy(desc_nulls_last("roc_auc"), "model").first().model
    )
    writer.model("model", models.pipeline(best_model_name))
    return comparison


def churn_cross_validation(
    spark: SparkSession, data_dir: str, folds: int = 5
) -> DataFrame:
    """Compare three regularisation strengths by mean ROC AUC using k-fold cross-validation."""
    candidates = {f"logistic regression, penalty {p}": linear(p) for p in PENALTIES}
    fold = pmod(col("subscriber_id"), lit(folds)).cast("int")
    labelled = _read_labelled_subscribers(spark, data_dir).withColumn("fold", fold)
    scores = classifiers.out_of_fold_scores(
        labelled, FEATURES, "churned", candidates, folds
    )
    trials = [
        (i, fold_no, name)
        for i, name in enumerate(candidates, 1)
        for fold_no in range(folds)
    ]

    candidate_window = Window.partitionBy("candidate_no")
    results = pin(
        create_small_dataframe(
            spark, trials, "candidate_no int, fold int, model string"
        )
        .join(
            roc_auc(scores, "churned", "score", ["model", "fold"]),
            ["model", "fold"],
            "left",
        )
        .withColumn("test_rows", coalesce_zero(col("positives") + col("negatives")))
        .select(
            "candidate_no",
            "fold",
            col("model").alias("settings"),
            (F.sum("test_rows").over(candidate_window) - col("test_rows")).alias(
                "train_rows"
            ),
            "test_rows",
            "roc_auc",
            avg("roc_auc").over(candidate_window).alias("mean_auc"),
        )
    )
    best_candidate = results.agg(
        max_by("candidate_no", struct("mean_auc", -col("candidate_no")))
    )
    return results.withColumn("is_best", col("candidate_no") == best_candidate.scalar())


def churn_risk_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cumulative gains table of churners captured by predicted risk decile.

    Evaluated on the test split. Also reports calibration (predicted versus observed churn).
    """
    subscribers = assign_split(SUBSCRIBERS.read(spark, data_dir))
    train, test = (
        subscribers.filter(col("side") == split) for split in ("train", "test")
    )
    scored = classifiers.score(
        fit_classifier(train, FEATURES, "churned", linear()), test, "risk"
    )
    return build_gains_table(scored, "churned", "risk")


def train_churn_model(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Fit a churn pipeline, including preprocessing, on the training split and save it as ``model``."""
    train = assign_split(SUBSCRIBERS.read_checked(spark, data_dir)).filter(
        col("side") == "train"
    )
    Outputs(spark, out_dir).model(
        "model", fit_classifier(train, FEATURES, "churned", linear())
    )


def score_subscribers(
    spark: SparkSession, data_dir: str, model_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict each subscriber's churn probability with a saved model and write ``scores``."""
    subscribers = assign_split(SUBSCRIBERS.read_checked(spark, data_dir))
    scored = classifiers.score(
        PipelineModel.load(model_dir), subscribers, "churn_probability"
    )
    return Outputs(spark, out_dir).table(
        "scores", scored.select("subscriber_id", "side", "churned", "churn_probability")
    )


def churn_batch_scoring(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save a churn model, then reload it and score all subscribers."""
    writer = Outputs(spark, out_dir)
    train_churn_model(spark, data_dir, writer.root)
    return score_subscribers(spark, data_dir, writer.path("model"), writer.root)
