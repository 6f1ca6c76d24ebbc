"""Point-in-time churn modelling for web users: features use data before a cutoff, labels use data after it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asinh, col, isnull

from tallymill.functions.periods import moment
from tallymill.operators.classifiers import fit_classifiers, linear
from tallymill.operators.features import Features, last_digit_side
from tallymill.operators.joins import union_all
from tallymill.operators.orders import get_paid_orders
from tallymill.operators.quality import evaluate_predictions
from tallymill.operators.user_history import (
    BEHAVIOUR_FEATURES,
    build_churn_labels,
    build_features_as_of,
    filter_as_of,
)
from tallymill.sources.outputs import Outputs
from tallymill.sources.tables import VISITS, WEB_ORDERS

DEFAULT_CUTOFF = "2024-04-01"


def user_churn_features(
    spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Build each user's browsing and purchase features as of the cutoff."""
    return build_features_as_of(
        VISITS.read(spark, data_dir), WEB_ORDERS.read(spark, data_dir), moment(cutoff)
    )


def user_churn_labels(
    spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Label users active before the cutoff as churned if they have no visits or paid orders on or after it."""
    activity = union_all(
        VISITS.read(spark, data_dir).selectExpr("user_id", "started_at AS at"),
        get_paid_orders(WEB_ORDERS.read(spark, data_dir)).selectExpr(
            "user_id", "ordered_at AS at"
        ),
    )
    return build_churn_labels(activity, moment(cutoff))


def user_churn_prediction(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: str = DEFAULT_CUTOFF,
) -> DataFrame:
    """Train a model from the raw logs and predict each user's probability of not visiting after the cutoff.

    Writes labelled ``features``, test set metrics (``quality``) and ``scores``, and returns the scores.
    """
    visits = VISITS.read_checked(spark, data_dir)
    revisions = WEB_ORDERS.read_checked(spark, data_dir)
    future_visit_counts = (
        visits.filter(col("started_at") >= moment(cutoff)).groupBy("user_id").count()
    )
    writer = Outputs(spark, out_dir)
    users = writer.table(
        "features",
        build_features_as_of(
            visits,
            filter_as_of(revisions, "ordered_at", moment(cutoff)),
            moment(cutoff),
        )
        .join(future_visit_counts, "user_id", "left")
        .withColumns({"side": last_digit_side("user_id"), "churned": isnull("count")})
        .drop("count"),
    )

    # asinh is a log-like transform that accepts zero and negative values; it keeps shared accounts from dominating.
    log_features = {f"log_{name}": asinh(name) for name in BEHAVIOUR_FEATURES}
    features = Features(
        ("tenure_days", "recency_days", *log_features), categories=("channel",)
    )
    users = users.withColumns(log_features)
    train = users.filter(col("side") == "train")
    models = fit_classifiers(train, features, "churned", {"linear": linear()})
    scored = models.score(users, "churn_probability")
    scores = writer.table(
        "scores",
        scored.select("model", "user_id", "side", "churned", "churn_probability"),
    )
    test_scores = scores.filter(col("side") == "test")
    writer.table(
        "quality", evaluate_predictions(test_scores, "churned", "churn_probability")
    )
    return scores.drop("model")
