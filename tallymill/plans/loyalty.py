"""Loyalty programme effectiveness and customer segmentation reports for a retail chain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    hour,
    log1p,
    percentile_approx,
    substring,
    weekday,
    when,
)

from tallymill.functions.periods import truncate_to_month
from tallymill.functions.values import ratio, sum_money
from tallymill.operators import membership, retail
from tallymill.operators.cleaning import find_duplicate_keys
from tallymill.operators.clustering import cluster
from tallymill.operators.cohorts import assign_cohorts, retention
from tallymill.operators.points import standardise
from tallymill.operators.reshape import unpivot_cases
from tallymill.operators.significance import adjust_p_values, is_significant, welch_test
from tallymill.operators.summaries import build_crosstab, aggregate_with_subtotals
from tallymill.sources.outputs import Outputs
from tallymill.sources.scratch import pin
from tallymill.sources.tables import RECEIPT_LINES

WEEKDAYS = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")
RFM = ("recency_days", "frequency", "monetary")
AMOUNT_PERCENTS = (25, 50, 75, 95, 99)


def _receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    return retail.receipts(RECEIPT_LINES.read(spark, data_dir))


def receipt_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ``(receipt_id, line_no)`` keys, whether exact duplicates or conflicting rows."""
    return find_duplicate_keys(
        RECEIPT_LINES.read(spark, data_dir), ["receipt_id", "line_no"]
    )


def receipt_hour_weekday_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each shop's receipts by hour and weekday for a heat map."""
    return build_crosstab(
        _receipts(spark, data_dir),
        ["shop", hour("sold_at").alias("hour_of_day")],
        weekday("sold_at"),
        {name: index for index, name in enumerate(WEEKDAYS)},
    )


def approx_receipt_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate five receipt amount percentiles by shop and membership, within 0.1% rank error."""
    probabilities = [percentile / 100 for percentile in AMOUNT_PERCENTS]
    quantiles = (
        _receipts(spark, data_dir)
        .groupBy("shop", "is_member")
        .agg(
            count("*").alias("n"),
            percentile_approx("amount", probabilities, 2000).alias("amounts"),
        )
    )
    cases = {
        percentile: {"receipts": "n", "amount": col("amounts")[index]}
        for index, percentile in enumerate(AMOUNT_PERCENTS)
    }
    return unpivot_cases(quantiles, ["shop", "is_member"], "percentile_no", cases)


def loyalty_monthly_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly receipt count, revenue and mean receipt amount for members and non-members."""
    return membership.compare_by_membership(
        _receipts(spark, data_dir), truncate_to_month("sold_at").alias("sale_month")
    )


def loyalty_shop_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Welch's t-test on member vs. non-member receipt amounts per shop, with Holm correction."""
    test_results = welch_test(
        _receipts(spark, data_dir), "is_member", "amount", ["shop"]
    )
    return (
        adjust_p_values(test_results)
        .withColumnsRenamed({"n_b": "n_member", "n_a": "n_other"})
        .select("shop", "n_member", "n_other", "difference", "t", "p_value", "p_holm")
        .withColumn("significant", is_significant("p_holm"))
    )


def loyalty_joining_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether customers' mean receipt amount changed after they first used a loyalty card."""
    return membership.estimate_enrolment_effect(_receipts(spark, data_dir))


def loyalty_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly cohort retention by membership status at the customer's first purchase."""
    sales = RECEIPT_LINES.read(spark, data_dir).filter(retail.is_sale())
    customers = assign_cohorts(
        sales, ["is_member"], user="customer_id", at="sold_at", session="receipt_id"
    )
    return retention(customers, ["is_member"]).select(
        "is_member",
        "cohort_month",
        "lag_months",
        "cohort_size",
        "active_users",
        "retention",
    )


def loyalty_programme_analysis(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate raw receipt lines and test whether members buy more, per receipt and per customer.

    Writes ``unusable_lines``, ``receipts`` and the returned ``comparison``.
    """
    lines = RECEIPT_LINES.read_checked(spark, data_dir)
    writer = Outputs(spark, out_dir)
    receipts = retail.receipts(lines, one_shuffle=True)
    written_tables = writer.tables(
        unusable_lines=retail.unusable_lines(lines), receipts=receipts
    )
    return writer.table(
        "comparison", membership.run_membership_tests(written_tables["receipts"])
    )


def loyalty_dashboard_extract(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build a sales cube by month, shop and membership, and write it as CSV to ``dashboard``."""
    dimensions = {
        "sale_month": substring(truncate_to_month("sold_at").cast("string"), 1, 7),
        "shop": col("shop"),
        "segment": when(col("is_member"), "member").otherwise("other"),
    }
    extract = aggregate_with_subtotals(
        retail.receipts(RECEIPT_LINES.read_checked(spark, data_dir)).withColumns(
            dimensions
        ),
        list(dimensions),
        count("*").alias("receipts"),
        count_distinct("customer_id").alias("customers"),
        F.sum("units").alias("units"),
        sum_money("amount").alias("revenue"),
    )
    extract = pin(extract.withColumn("mean_receipt", ratio("revenue", "receipts")))
    Outputs(spark, out_dir).csv("dashboard", extract)
    return extract


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    customers = retail.compute_rfm_measures(RECEIPT_LINES.read(spark, data_dir))
    return retail.add_rfm_scores(pin(customers.drop("ever_member")))


def customer_rfm_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, clusters: int = 4
) -> DataFrame:
    """Cluster customers on RFM features and report each cluster's share of loyalty members.

    Features are log-transformed so that a few wholesale buyers don't dominate the
    clustering. Writes ``cluster_profiles`` and the returned ``customer_clusters``.
    """
    customers = pin(
        retail.compute_rfm_measures(RECEIPT_LINES.read_checked(spark, data_dir))
    )
    log_features = {f"log_{name}": log1p(name) for name in RFM}
    clustered = cluster(
        standardise(customers.withColumns(log_features), list(log_features)),
        list(log_features),
        clusters,
    )

    writer = Outputs(spark, out_dir)
    assignments = writer.table(
        "customer_clusters", clustered.select(*customers.columns, "cluster_no")
    )
    profiles = assignments.groupBy("cluster_no").agg(
        count("*").alias("customers"),
        *[avg(col(name).cast("double")).alias(f"mean_{name}") for name in RFM],
        avg(col("ever_member").cast("double")).alias("member_share"),
    )
    writer.table("cluster_profiles", profiles)
    return assignments
