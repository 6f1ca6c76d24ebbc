"""Assign users to cohorts by the period of their first visit and measure retention."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    count,
    explode_outer,
    first,
    isnotnull,
    struct,
    transform,
)

from tallymill.functions.periods import period_start, periods_between
from tallymill.functions.values import coalesce_unknown, ratio


def fill_unknown_sources(visits_df: DataFrame) -> DataFrame:
    """Replace missing channel and device values with ``unknown``."""
    return visits_df.withColumns(
        {name: coalesce_unknown(name) for name in ("channel", "device")}
    )


def assign_cohorts(
    visits_df: DataFrame,
    first_touch_cols: Sequence[str] = (),
    grain: str = "month",
    user: str = "user_id",
    at: str = "started_at",
    session: str = "visit_id",
) -> DataFrame:
    """Return one row per user with their cohort and active periods.

    The output has ``first_visit_at``, ``cohort_<grain>``, the ``first_touch_cols`` of the first visit
    (earliest start, then lowest id) and ``active_lags``, the offsets of the user's active periods
    from the cohort period. That array is bounded by the date range and computed only if used.

    Uses a single aggregation, in which partial aggregation reduces a hot user to one row per task.
    """
    first_visit = F.min(struct(at, col(session).alias("_id"), *first_touch_cols))
    first_visit_at = first_visit[at] if first_touch_cols else F.min(at)
    return (
        visits_df.filter(isnotnull(user))
        .groupBy(user)
        .agg(
            first_visit_at.alias("first_visit_at"),
            *[first_visit[name].alias(name) for name in first_touch_cols],
            collect_set(period_start(at, grain)).alias("periods"),
        )
        .withColumns(
            {
                f"cohort_{grain}": period_start("first_visit_at", grain),
                "active_lags": transform(
                    "periods",
                    lambda period: periods_between("first_visit_at", period, grain),
                ),
            }
        )
        .drop("periods")
    )


def is_retained(lag: int = 1) -> Column:
    """Check whether a user from ``assign_cohorts`` was active ``lag`` periods after their first visit."""
    return array_contains("active_lags", lag)


def last_observed_month(visits_df: DataFrame) -> Column:
    """Return the latest visit's month, which ends the observation window, as a scalar subquery."""
    return visits_df.agg(period_start(F.max("started_at"), "month")).scalar()


def retention(
    users_df: DataFrame, group_cols: Sequence[str] = (), grain: str = "month"
) -> DataFrame:
    """Build the retention triangle from ``assign_cohorts`` output, optionally split by ``group_cols``.

    ``retention`` is relative to the cohort size, and ``churn_rate`` to the active users exactly one
    period earlier. Periods with no active users are omitted.
    """
    cohort_keys = [*group_cols, f"cohort_{grain}"]
    lag_col = f"lag_{grain}s"
    activity_df = (
        users_df.select(*cohort_keys, explode_outer("active_lags").alias(lag_col))
        .groupBy(*cohort_keys, lag_col)
        .agg(count("*").alias("active_users"))
    )
    cohort_window = Window.partitionBy(*cohort_keys).orderBy(lag_col)
    return activity_df.withColumns(
        {
            "cohort_size": first("active_users").over(cohort_window),
            "previous_users": F.sum("active_users").over(
                cohort_window.rangeBetween(-1, -1)
            ),
        }
    ).withColumns(
        {
            "retention": ratio("active_users", "cohort_size"),
            "churn_rate": 1 - ratio("active_users", "previous_users"),
        }
    )
