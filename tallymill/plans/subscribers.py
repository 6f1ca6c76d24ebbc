"""Exploratory churn analysis and feature preparation for the club's subscribers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    sqrt,
    when,
)

from tallymill.functions.values import sample_variance
from tallymill.operators.features import (
    Features,
    fit_preparation,
    hashed_side,
    last_digit_side,
    prepared,
    with_category_flags,
)
from tallymill.operators.quality import compute_confusion_metrics, roc_auc
from tallymill.operators.reshape import create_small_dataframe, unpivot_cases
from tallymill.operators.summaries import compute_correlations
from tallymill.sources.outputs import Outputs
from tallymill.sources.tables import SUBSCRIBERS

MEASURES = (
    "age",
    "tenure_months",
    "contract_months",
    "months_left",
    "usual_visits",
    "recent_visits",
    "extra_spend",
)
FLAGS = ("lives_near", "referred")
FEATURES = Features(MEASURES, FLAGS, ("tariff",))


def _unpivot_features(
    subscribers: DataFrame, feature_names: tuple[str, ...]
) -> DataFrame:
    """Unpivot labelled subscribers to long format: ``churned``, ``feature``, ``value``."""
    cases = {name: {"value": col(name).cast("double")} for name in feature_names}
    return unpivot_cases(
        subscribers.filter(isnotnull("churned")), ["churned"], "feature", cases
    )


def assign_split(subscribers: DataFrame) -> DataFrame:
    """Add the split column ``side``: ``train`` or ``test`` by ID, or ``current`` for unlabelled rows."""
    split = when(isnull("churned"), "current").otherwise(
        last_digit_side("subscriber_id")
    )
    return subscribers.withColumn("side", split)


def subscriber_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the features and the churn label."""
    return compute_correlations(
        SUBSCRIBERS.read(spark, data_dir), [*MEASURES, *FLAGS, "churned"]
    )


def churn_class_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics of each feature for churned and retained subscribers."""
    return (
        _unpivot_features(SUBSCRIBERS.read(spark, data_dir), MEASURES + FLAGS)
        .groupBy("churned", "feature")
        .agg(
            count("value").alias("value_count"),
            count_if(isnull("value")).alias("null_count"),
            avg("value").alias("mean_value"),
            sqrt(sample_variance("value")).alias("stddev_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )


def churn_feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact univariate ROC AUC of each numeric feature. Below 0.5, low values predict churn."""
    feature_values = _unpivot_features(SUBSCRIBERS.read(spark, data_dir), MEASURES)
    return (
        create_small_dataframe(spark, [(name,) for name in MEASURES], "feature string")
        .join(
            roc_auc(feature_values, "churned", "value", ["feature"]), "feature", "left"
        )
        .fillna(0, ["positives", "negatives"])
    )


def churn_threshold_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a baseline that predicts churn if recent visits are at most x% of usual, for x = 0, 10, ..., 100."""
    recent = col("recent_visits")
    usual = col("usual_visits")
    eligible = SUBSCRIBERS.read(spark, data_dir).filter(
        recent.isNotNull() & (usual > 0)
    )
    rules = {percent: recent * 100 <= usual * percent for percent in range(0, 101, 10)}
    return compute_confusion_metrics(eligible, "churned", rules).withColumnRenamed(
        "rule", "threshold_percent"
    )


def subscriber_train_test_split(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    test_percent: int = 20,
) -> DataFrame:
    """Split by hashed ID and write ``train`` and ``test``. The split is stable across reruns and new rows."""
    subscribers = SUBSCRIBERS.read_checked(spark, data_dir)
    split = hashed_side("subscriber_id", test_percent)
    Outputs(spark, out_dir).tables(
        **{name: subscribers.filter(split == name) for name in ("train", "test")}
    )
    return subscribers.select("subscriber_id", "churned", split.alias("side"))


def subscriber_feature_preparation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subscriber's model features after imputation, scaling and encoding."""
    subscribers = assign_split(SUBSCRIBERS.read(spark, data_dir))
    is_training = col("side") == "train"
    train = subscribers.filter(is_training)
    scaled = (
        fit_preparation(train, Features(MEASURES, FLAGS))
        .transform(subscribers)
        .drop("features")
    )
    return with_category_flags(scaled, train, "tariff").select(
        "subscriber_id",
        is_training.alias("is_training"),
        *[col(prepared(name)).alias(name) for name in MEASURES + FLAGS],
        col(prepared("tariff")).alias("tariff_flags"),
    )
