"""Hypothesis prioritisation and A/B test analysis. See ``operators.experiments`` for eligibility rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import ceil, col, isnotnull, lit, nullif, sqrt

from tallymill.functions.distributions import Z_95, Z_POWER_80, normal_two_sided_p_value
from tallymill.functions.values import ratio
from tallymill.operators import experiments
from tallymill.operators.bootstrap import bootstrap_difference
from tallymill.operators.experiments import PURCHASE_COLUMNS, is_treated
from tallymill.operators.hypotheses import prioritise
from tallymill.operators.reshape import unpivot_cases
from tallymill.operators.significance import (
    adjust_p_values,
    is_significant,
    proportion_test,
    welch_test,
)
from tallymill.operators.verdicts import (
    compute_outlier_thresholds,
    find_outliers,
    evaluate_ab_tests,
)
from tallymill.sources.outputs import Outputs
from tallymill.sources.scratch import pin
from tallymill.sources.tables import AB_EVENTS, HYPOTHESES

_ARM_SIZES = ("n_a AS visitors_a", "n_b AS visitors_b")


def _read_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiments.visitors(AB_EVENTS.read(spark, data_dir))


def hypothesis_prioritisation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank hypotheses by ICE and RICE scores and write ``ranked_hypotheses``."""
    ranked = prioritise(HYPOTHESES.read_checked(spark, data_dir))
    return Outputs(spark, out_dir).table("ranked_hypotheses", ranked)


def ab_assignment_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each test for assignment errors and sample ratio mismatch, which can invalidate results."""
    return (
        experiments.assignment_counts(AB_EVENTS.read(spark, data_dir))
        .withColumn("p_value", normal_two_sided_p_value(sqrt("chi_square")))
        .withColumn("is_unbalanced", is_significant())
    )


def ab_group_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conversion rate, revenue per visitor and average order value by test and arm."""
    metrics = experiments.arm_metrics(_read_visitors(spark, data_dir)).drop(
        "last_event_at"
    )
    summaries = HYPOTHESES.read(spark, data_dir).selectExpr(
        "hypothesis_id AS test_id", "summary"
    )
    return metrics.join(summaries, "test_id", "left").select(
        "test_id", "arm", "summary", *metrics.drop("test_id", "arm").columns
    )


def ab_cumulative_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily cumulative metrics and the lift of B over A to check for convergence."""
    return experiments.cumulative_metrics(AB_EVENTS.read(spark, data_dir))


def ab_conversion_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two-proportion z-tests on cart and order conversion, with 95% confidence intervals."""
    goals = {"cart": {"converted": "has_cart"}, "order": {"converted": "is_buyer"}}
    outcomes = unpivot_cases(
        _read_visitors(spark, data_dir), ["test_id", "arm"], "goal", goals
    )
    return proportion_test(
        outcomes, is_treated(), "converted", ["test_id", "goal"]
    ).selectExpr(
        "test_id",
        "goal",
        *_ARM_SIZES,
        "hits_a AS converted_a",
        "hits_b AS converted_b",
        "difference",
        "z",
        "p_value",
        "ci_low",
        "ci_high",
    )


def ab_test_sensitivity(
    spark: SparkSession, data_dir: str, lift: float = 0.1
) -> DataFrame:
    """Run a power analysis to help decide whether an inconclusive test should continue.

    ``detectable_lift`` is the minimum detectable relative lift in order conversion at 80% power
    and a 5% significance level. ``visitors_needed`` is the total sample size required to detect
    the target ``lift`` at the current traffic allocation.
    """
    counts = proportion_test(
        _read_visitors(spark, data_dir), is_treated(), "is_buyer", ["test_id"]
    )
    sample_size = col("n_a") + col("n_b")
    rate = col("rate_a")
    std_error = sqrt(
        rate * (1 - rate) * ratio(sample_size, col("n_a").cast("double") * col("n_b"))
    )
    detectable_lift = ratio(nullif(std_error, lit(0.0)) * (Z_95 + Z_POWER_80), rate)
    return counts.select(
        "test_id",
        sample_size.alias("visitors"),
        rate.alias("control_conversion"),
        detectable_lift.alias("detectable_lift"),
        ceil(sample_size * (detectable_lift / lift) ** 2).alias("visitors_needed"),
    )


def ab_revenue_welch_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Welch's t-test on revenue per visitor, with a 95% confidence interval."""
    test_results = welch_test(
        _read_visitors(spark, data_dir), is_treated(), "revenue", ["test_id"]
    )
    return test_results.withColumnsRenamed({"n_a": "visitors_a", "n_b": "visitors_b"})


def ab_bootstrap_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a confidence interval for the difference in revenue per visitor.

    Revenue is too skewed to assume normality.
    """
    interval = bootstrap_difference(
        _read_visitors(spark, data_dir), is_treated(), "revenue", ["test_id"]
    )
    return interval.withColumnsRenamed({"n_a": "visitors_a", "n_b": "visitors_b"})


def ab_device_tests_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test conversion by each visitor's first device, adjusting p-values for multiple comparisons."""
    test_results = proportion_test(
        _read_visitors(spark, data_dir), is_treated(), "is_buyer", ["test_id", "device"]
    )
    count_exprs = [*_ARM_SIZES, "hits_a AS buyers_a", "hits_b AS buyers_b"]
    return adjust_p_values(
        test_results.selectExpr("test_id", "device", *count_exprs, "p_value"),
        ["test_id"],
    )


def ab_outlier_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlier visitors whose order count or order value could skew a test result."""
    events = AB_EVENTS.read(spark, data_dir)
    orders = pin(experiments.distinct_orders(events))
    buyers = pin(
        experiments.aggregate_visitors(events, orders)
        .filter("is_buyer AND arm IS NOT NULL")
        .select(*PURCHASE_COLUMNS)
    )
    return find_outliers(
        buyers,
        compute_outlier_thresholds(
            buyers, experiments.get_participant_orders(orders, buyers)
        ),
    )


def ab_test_analysis(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Evaluate conversion and order value for each A/B test from the raw event log.

    Both metrics are tested with outlier visitors (``raw``) and without them (``cleaned``).
    Writes ``excluded_events``, ``outlying_visitors`` and ``report``, and returns ``report``.
    """
    events = AB_EVENTS.read_checked(spark, data_dir)
    orders = pin(experiments.distinct_orders(events))
    all_visitors = pin(
        experiments.aggregate_visitors(events, orders).select(*PURCHASE_COLUMNS)
    )
    participants = all_visitors.filter(isnotnull("arm"))
    participant_orders = pin(experiments.get_participant_orders(orders, participants))
    thresholds = compute_outlier_thresholds(participants, participant_orders)
    return Outputs(spark, out_dir).tables(
        excluded_events=experiments.excluded_events(events, all_visitors),
        outlying_visitors=find_outliers(participants, thresholds),
        report=evaluate_ab_tests(participants, participant_orders, thresholds),
    )["report"]
