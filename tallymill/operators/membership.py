"""Compare loyalty member and non-member receipts.

Membership is recorded per receipt: customers enrol over time or forget their card, so one customer
can appear in both segments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, isnotnull, when

from tallymill.functions.periods import period_start
from tallymill.functions.values import ColumnOrName, ratio, sum_money
from tallymill.operators.joins import union_all
from tallymill.operators.reshape import create_small_dataframe, unpivot_cases
from tallymill.operators.significance import is_significant, paired_test, welch_test


def compare_by_membership(
    receipts_df: DataFrame, *group_cols: ColumnOrName
) -> DataFrame:
    """Return member and non-member receipt counts, revenue and mean receipt amount in one row per group."""
    segments = {"member": col("is_member"), "other": ~col("is_member")}
    totals_df = receipts_df.groupBy(*group_cols).agg(
        *[
            count_if(cond).alias(f"{segment}_receipts")
            for segment, cond in segments.items()
        ],
        *[
            sum_money(when(cond, col("amount"))).alias(f"{segment}_revenue")
            for segment, cond in segments.items()
        ],
    )
    means = {
        f"{segment}_mean": ratio(f"{segment}_revenue", f"{segment}_receipts")
        for segment in segments
    }
    return totals_df.withColumns(means).withColumns(
        {
            "difference": col("member_mean") - col("other_mean"),
            "ratio": ratio("member_mean", "other_mean"),
            "member_share": ratio(
                "member_revenue", col("member_revenue") + col("other_revenue")
            ),
        }
    )


def run_membership_tests(receipts_df: DataFrame) -> DataFrame:
    """Run Welch's t-test of members against non-members on two receipt and two customer metrics."""
    customers_df = (
        receipts_df.filter(isnotnull("customer_id"))
        .groupBy("customer_id", "is_member")
        .agg(F.sum("amount").alias("amount"), count("*").alias("receipts"))
    )
    receipt_metrics = {
        "receipt_amount": {"value": "amount"},
        "receipt_units": {"value": "units"},
    }
    customer_metrics = {
        "customer_spend": {"value": "amount"},
        "customer_receipts": {"value": "receipts"},
    }
    metric_rows = [(name,) for name in receipt_metrics | customer_metrics]
    observations_df = union_all(
        unpivot_cases(receipts_df, ["is_member"], "metric", receipt_metrics),
        unpivot_cases(customers_df, ["is_member"], "metric", customer_metrics),
        # Null placeholder rows keep metrics with no observations in the report.
        create_small_dataframe(receipts_df.sparkSession, metric_rows, "metric string"),
    )
    return welch_test(observations_df, "is_member", "value", ["metric"]).select(
        "metric",
        col("n_b").alias("n_member"),
        col("n_a").alias("n_other"),
        col("mean_b").alias("mean_member"),
        col("mean_a").alias("mean_other"),
        "difference",
        ratio("mean_b", "mean_a").alias("ratio"),
        "t",
        "dof",
        "p_value",
        is_significant().alias("significant"),
    )


def estimate_enrolment_effect(receipts_df: DataFrame) -> DataFrame:
    """Run a paired test of customers' mean receipt amount before and after their first card use.

    The within-customer comparison controls for selection bias from big spenders being more likely
    to enrol. The enrolment day is excluded from both periods, because customers often sign up for
    one large purchase.
    """
    daily_df = (
        receipts_df.filter(isnotnull("customer_id"))
        .groupBy("customer_id", period_start("sold_at", "day").alias("day"))
        .agg(
            bool_or("is_member").alias("with_card"),
            F.sum("amount").alias("amount"),
            count("*").alias("n"),
        )
    )
    day, enrolment_day = col("day"), col("joined")
    first_card_day = F.min(when(col("with_card"), day)).over(
        Window.partitionBy("customer_id")
    )
    means = [
        ratio(
            F.sum(when(in_period, col("amount"))), F.sum(when(in_period, col("n")))
        ).alias(period)
        for period, in_period in {
            "before": day < enrolment_day,
            "after": day > enrolment_day,
        }.items()
    ]
    customers_df = (
        daily_df.withColumn("joined", first_card_day).groupBy("customer_id").agg(*means)
    )
    return paired_test(customers_df, "before", "after").withColumnsRenamed(
        {"n": "customers", "mean_a": "mean_before", "mean_b": "mean_after"}
    )
