"""Unit economics: LTV, CAC, ROMI and per-user e-commerce metrics.

Users, revenue and spend are each reduced to the report's keys before being combined, so that join
fan-out cannot inflate monetary totals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    sequence,
    when,
)

from tallymill.functions.periods import truncate_to_month, periods_between
from tallymill.functions.values import (
    to_money,
    coalesce_unknown,
    coalesce_zero,
    ratio,
    sum_money,
)
from tallymill.operators.joins import salted_join, union_all
from tallymill.operators.orders import get_paid_orders


def attribute_orders(
    users: DataFrame, revisions: DataFrame, how: str = "left"
) -> DataFrame:
    """Join paid orders to their user's cohort columns and add ``lag_months``.

    ``reason`` is null for orders attributed to a user, and otherwise holds the exclusion reason.
    """
    paid_orders = get_paid_orders(revisions).select(
        "order_id", "user_id", "ordered_at", "revenue"
    )
    exclusion_reason = (
        when(isnull("user_id"), "no_user")
        .when(isnull("first_visit_at"), "user_without_visits")
        .when(col("ordered_at") < col("first_visit_at"), "before_first_visit")
    )
    return salted_join(
        paid_orders, users, ["user_id"], how, sized_like=revisions
    ).withColumns(
        {
            "lag_months": periods_between("cohort_month", "ordered_at"),
            "reason": exclusion_reason,
        }
    )


def counted_orders(users: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return the paid orders that users placed at or after their first visit."""
    return attribute_orders(users, revisions, "inner").filter(isnull("reason"))


def prepare_ad_spend(costs: DataFrame) -> DataFrame:
    """Deduplicate cost rows and align their keys with the user cohorts. Credits have negative spend."""
    return costs.distinct().select(
        "campaign",
        coalesce_unknown("channel").alias("channel"),
        truncate_to_month("cost_date").alias("cohort_month"),
        "spend",
    )


def unit_ratios(revenue_col: str = "revenue") -> dict[str, Column]:
    """Build CAC, LTV and ROMI expressions from ``revenue_col`` and the ``users`` and ``spend`` columns.

    LTV divides by all users, paying or not. A ROMI of 0 is break-even.
    """
    return {
        "cac": ratio("spend", "users"),
        "ltv": ratio(revenue_col, "users"),
        "romi": ratio(col(revenue_col) - col("spend"), "spend"),
    }


def build_acquisition_report(
    users: DataFrame,
    orders: DataFrame,
    group_cols: Sequence[str],
    spend: DataFrame | None = None,
) -> DataFrame:
    """Aggregate users, buyers and revenue per group.

    Given ``spend`` from ``prepare_ad_spend``, also include total spend and the ``unit_ratios``.
    A group appears if it has users or spend.
    """
    buyers = orders.groupBy("user_id", *group_cols).agg(
        F.sum("revenue").alias("revenue")
    )
    input_dfs = [
        users.select(*group_cols, "user_id"),
        buyers.select(*group_cols, "revenue"),
    ]
    agg_exprs = [
        count("user_id").alias("users"),
        count("revenue").alias("buyers"),
        sum_money("revenue").alias("revenue"),
    ]
    if spend is None:
        return union_all(*input_dfs).groupBy(*group_cols).agg(*agg_exprs)
    return (
        union_all(*input_dfs, spend.select(*group_cols, "spend"))
        .groupBy(*group_cols)
        .agg(*agg_exprs, sum_money("spend").alias("spend"))
        .withColumns(unit_ratios())
    )


def build_revenue_curve(
    users: DataFrame,
    orders: DataFrame,
    last_month: Column,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute each cohort's ``users``, ``revenue`` and ``cumulative_revenue`` at every monthly lag.

    Lags run up to ``last_month`` and include those without orders.
    """
    cohort_keys = [*group_cols, "cohort_month"]
    revenue_by_lag = orders.groupBy(*cohort_keys, "lag_months").agg(
        F.sum("revenue").alias("revenue")
    )
    cumulative_window = Window.partitionBy(*cohort_keys).orderBy("lag_months")
    return (
        users.groupBy(*cohort_keys)
        .agg(count("*").alias("users"))
        .withColumn("last_lag", periods_between("cohort_month", last_month))
        .withColumn("lag_months", explode(sequence(lit(0), "last_lag")))
        .join(revenue_by_lag, [*cohort_keys, "lag_months"], "left")
        .withColumn(
            "cumulative_revenue", to_money(F.sum("revenue").over(cumulative_window))
        )
        .withColumn("revenue", to_money("revenue"))
    )


def summarise_mature_cohorts(
    curve: DataFrame, spend: DataFrame, last_month: Column, horizon_months: int
) -> DataFrame:
    """Aggregate spend and revenue per channel and cohort month observed for at least ``horizon_months``.

    ``curve`` is the output of ``build_revenue_curve`` grouped by channel. ``revenue_<lag>`` is the
    cumulative revenue through that lag.
    """
    final_lag = horizon_months - 1
    lag = col("lag_months")
    cumulative_revenue = col("cumulative_revenue")
    return (
        union_all(
            curve.filter(col("last_lag") >= final_lag),
            spend.filter(periods_between("cohort_month", last_month) >= final_lag),
        )
        .groupBy("channel", "cohort_month")
        .agg(
            coalesce_zero(F.max("users")).alias("users"),
            sum_money("spend").alias("spend"),
            *[
                sum_money(when(lag == n, cumulative_revenue)).alias(f"revenue_{n}")
                for n in range(horizon_months)
            ],
        )
    )


def compute_unit_metrics(
    activity: DataFrame, group_cols: Sequence[str], user_col: str = "user_id"
) -> DataFrame:
    """Compute ARPU, ARPPU, average order value, orders per user and conversion rate per group.

    ``activity`` has one row per visit or order; orders are the rows with a non-null ``revenue``.
    """
    return (
        activity.filter(isnotnull(user_col))
        .groupBy(*group_cols, user_col)
        .agg(count("revenue").alias("orders"), F.sum("revenue").alias("revenue"))
        .groupBy(*group_cols)
        .agg(
            count("*").alias("active_users"),
            count_if(col("orders") > 0).alias("buyers"),
            F.sum("orders").alias("order_count"),
            sum_money("revenue").alias("revenue"),
        )
        .withColumns(
            {
                "arpu": ratio("revenue", "active_users"),
                "arppu": ratio("revenue", "buyers"),
                "mean_order": ratio("revenue", "order_count"),
                "orders_per_user": ratio("order_count", "active_users"),
                "conversion": ratio("buyers", "active_users"),
            }
        )
    )
