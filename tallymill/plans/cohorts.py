"""Monthly cohort analysis of web users: acquisition, retention and lifetime value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallymill.functions.periods import period_start
from tallymill.functions.values import ratio
from tallymill.operators.cohorts import (
    assign_cohorts,
    is_retained,
    fill_unknown_sources,
    last_observed_month,
    retention,
)
from tallymill.operators.significance import proportion_test
from tallymill.operators.unit_economics import counted_orders, build_revenue_curve
from tallymill.sources.tables import VISITS, WEB_ORDERS


def user_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's cohort and first-visit channel and device."""
    visits = fill_unknown_sources(VISITS.read(spark, data_dir))
    return assign_cohorts(visits, ["visit_id", "channel", "device"]).select(
        "user_id",
        col("visit_id").alias("first_visit_id"),
        "first_visit_at",
        "cohort_month",
        period_start("first_visit_at", "week").alias("cohort_week"),
        "channel",
        "device",
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each monthly cohort's retention rate by months since acquisition."""
    return retention(assign_cohorts(VISITS.read(spark, data_dir))).select(
        "cohort_month", "lag_months", "cohort_size", "active_users", "retention"
    )


def cohort_churn_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the month-over-month churn rate by cohort and first-visit device."""
    users = assign_cohorts(
        fill_unknown_sources(VISITS.read(spark, data_dir)), ["device"]
    )
    return retention(users, ["device"]).drop("cohort_size", "retention")


def cohort_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each monthly cohort's LTV (cumulative revenue per user) by months since acquisition."""
    visits = VISITS.read(spark, data_dir)
    users = assign_cohorts(visits)
    orders = counted_orders(users, WEB_ORDERS.read(spark, data_dir))
    return build_revenue_curve(users, orders, last_observed_month(visits)).select(
        "cohort_month",
        "lag_months",
        col("users").alias("cohort_size"),
        "revenue",
        "cumulative_revenue",
        ratio("cumulative_revenue", "users").alias("ltv"),
    )


def device_retention_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare desktop and mobile next-month retention per cohort with a two-proportion z-test.

    The latest cohort is excluded because its next month has not been observed.
    """
    visits = VISITS.read(spark, data_dir)
    device = col("device")
    users = assign_cohorts(visits, ["device"]).filter(device.isin("desktop", "mobile"))
    return (
        proportion_test(users, device == "desktop", is_retained(), ["cohort_month"])
        .filter(col("cohort_month") < last_observed_month(visits))
        .selectExpr(
            "cohort_month",
            "n_b AS desktop_users",
            "n_a AS mobile_users",
            "hits_b AS desktop_retained",
            "hits_a AS mobile_retained",
            "z",
            "p_value",
        )
    )
