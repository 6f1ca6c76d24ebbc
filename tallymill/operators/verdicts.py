"""A/B test evaluation with and without the outlier visitors who could dominate the results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, struct, when

from tallymill.functions.values import ratio
from tallymill.operators.experiments import PURCHASE_COLUMNS, is_treated
from tallymill.operators.joins import LookupTable, union_all
from tallymill.operators.ordering import compute_percentiles
from tallymill.operators.reshape import unpivot_cases
from tallymill.operators.significance import (
    is_significant,
    mann_whitney_test,
    proportion_test,
)


def compute_outlier_thresholds(
    visitors: DataFrame,
    orders: DataFrame,
    count_percentile: int = 95,
    revenue_percentile: int = 99,
) -> LookupTable:
    """Compute exact percentiles of orders per buyer and revenue per order for each test."""
    values = union_all(
        visitors.filter("is_buyer").selectExpr(
            "test_id", "true AS is_count", "order_count AS value"
        ),
        orders.selectExpr("test_id", "false AS is_count", "revenue AS value"),
    )
    percentiles = {"of_counts": count_percentile, "of_revenues": revenue_percentile}
    thresholds = (
        compute_percentiles(values, "value", percentiles, ["test_id", "is_count"])
        .groupBy("test_id")
        .agg(
            F.max(when(col("is_count"), col("of_counts"))).alias("count_limit"),
            F.max(when(~col("is_count"), col("of_revenues"))).alias("revenue_limit"),
        )
    )
    return LookupTable(thresholds, ["test_id"])


def _outlier_reason() -> Column:
    high_count = col("order_count") > col("count_limit")
    high_revenue = col("largest_order") > col("revenue_limit")
    return (
        when(high_count & high_revenue, "both")
        .when(high_count, "count")
        .when(high_revenue, "revenue")
    )


def find_outliers(visitors: DataFrame, thresholds: LookupTable) -> DataFrame:
    """Return visitors above their test's thresholds, with a ``reason`` of ``count``, ``revenue`` or ``both``."""
    buyers = thresholds.join(
        visitors.select(*PURCHASE_COLUMNS).filter("is_buyer").drop("is_buyer")
    )
    return buyers.withColumn("reason", _outlier_reason()).filter(isnotnull("reason"))


def evaluate_ab_tests(
    visitors: DataFrame, orders: DataFrame, thresholds: LookupTable
) -> DataFrame:
    """Return four rows per test: ``conversion`` and ``order_value``, each ``raw`` and ``cleaned`` of outliers.

    Conversion uses a z-test. Order values are too skewed for a t-test, so they use a Mann-Whitney U test.
    """

    def expand_stages(df: DataFrame) -> DataFrame:
        # Null the treatment flag of outliers instead of dropping them, so a stage with only outliers still appears.
        cleaned_treatment = when(_outlier_reason().isNull(), is_treated())
        stages = {
            "raw": {"treated": is_treated()},
            "cleaned": {"treated": cleaned_treatment},
        }
        return unpivot_cases(thresholds.join(df), df.columns, "stage", stages)

    def build_result(statistic: str) -> Column:
        values = [
            col(f"{statistic}_{variant}").alias(f"value_{variant}") for variant in "ab"
        ]
        lift = ratio(f"{statistic}_b", f"{statistic}_a") - 1
        return struct("n_a", "n_b", *values, lift.alias("lift"), "z", "p_value")

    group_cols = ["test_id", "stage"]
    conversion = proportion_test(
        expand_stages(visitors), "treated", "is_buyer", group_cols
    )
    order_value = mann_whitney_test(
        expand_stages(orders), "treated", "revenue", group_cols
    )
    results = conversion.select(
        *group_cols, build_result("rate").alias("conversion")
    ).join(
        order_value.select(*group_cols, build_result("mean").alias("order_value")),
        group_cols,
        "left",
    )
    return (
        unpivot_cases(
            results,
            group_cols,
            "metric",
            {name: {"result": name} for name in ("conversion", "order_value")},
        )
        .select(*group_cols, "metric", "result.*")
        .fillna(0, ["n_a", "n_b"])
        .withColumn("significant", is_significant())
    )
