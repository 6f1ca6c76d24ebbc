"""Point-in-time behavioural features and churn labels for web users."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    datediff,
    expr,
    isnotnull,
    isnull,
    min_by,
    size,
    struct,
    when,
)

from tallymill.functions.periods import period_start
from tallymill.functions.values import to_money, coalesce_unknown, coalesce_zero
from tallymill.operators.orders import get_paid_orders

BEHAVIOUR_FEATURES = (
    "tenure_days",
    "recency_days",
    "sessions",
    "sessions_30d",
    "active_days",
    "order_count",
    "revenue",
)


def filter_as_of(df: DataFrame, event_time_col: str, cutoff: Column) -> DataFrame:
    """Return the rows whose event time and load time are both before the cutoff."""
    return df.filter((col(event_time_col) < cutoff) & (col("loaded_at") < cutoff))


def build_features_as_of(
    visits: DataFrame, revisions: DataFrame, cutoff: Column
) -> DataFrame:
    """Compute each user's first-touch channel and ``BEHAVIOUR_FEATURES`` as of the cutoff.

    Refunds and late-arriving visits not yet loaded at the cutoff are excluded to prevent data leakage.
    """
    started_at = col("started_at")
    loaded_before_cutoff = col("loaded_at") < cutoff
    visit_features = (
        visits.filter(
            loaded_before_cutoff & (started_at < cutoff) & isnotnull("user_id")
        )
        .select("visit_id", "user_id", "started_at", "channel")
        .distinct()
        .groupBy("user_id")
        .agg(
            coalesce_unknown(min_by("channel", struct(started_at, "visit_id"))).alias(
                "channel"
            ),
            datediff(cutoff, F.min(started_at)).alias("tenure_days"),
            datediff(cutoff, F.max(started_at)).alias("recency_days"),
            count("*").alias("sessions"),
            count_if(started_at >= cutoff - expr("interval 30 days")).alias(
                "sessions_30d"
            ),
            size(collect_set(period_start(started_at, "day")))
            .cast("long")
            .alias("active_days"),
        )
    )
    order_features = (
        get_paid_orders(revisions.filter(loaded_before_cutoff))
        .filter(col("ordered_at") < cutoff)
        .groupBy("user_id")
        .agg(count("*").alias("order_count"), F.sum("revenue").alias("revenue"))
    )
    return visit_features.join(order_features, "user_id", "left").withColumns(
        {"order_count": coalesce_zero("order_count"), "revenue": to_money("revenue")}
    )


def build_churn_labels(
    activity: DataFrame,
    cutoff: Column,
    user_col: str = "user_id",
    event_time_col: str = "at",
) -> DataFrame:
    """Return the last and next activity times and a ``churned`` label for each user active before the cutoff."""
    event_time = col(event_time_col)
    return (
        activity.filter(isnotnull(user_col))
        .groupBy(user_col)
        .agg(
            F.max(when(event_time < cutoff, event_time)).alias("last_active_at"),
            F.min(when(event_time >= cutoff, event_time)).alias("next_active_at"),
        )
        .filter(isnotnull("last_active_at"))
        .withColumn("churned", isnull("next_active_at"))
    )
