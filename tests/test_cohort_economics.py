"""Test cohort metrics and budget allocation on a shop dataset small enough to verify by hand."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import lit
from pytest import approx

from tallymill.operators.budget import allocate_spend, fit_response_curves
from tallymill.operators.cohorts import assign_cohorts, retention
from tallymill.operators.reshape import create_small_dataframe
from tallymill.plans import cohorts, marketing, marketing_sql
from tallymill.sources.tables import VISITS
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_query_plan,
    write_tables,
)

JAN, FEB = date(2024, 1, 1), date(2024, 2, 1)
CURVES_SCHEMA = (
    "channel string, current_spend double, current_revenue double, elasticity double"
)


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    visits = [
        (1, "01-31"),
        (1, "02-01"),
        (1, "02-09"),
        (2, "01-05"),
        (2, "03-01"),
        (3, "02-10"),
    ]
    orders = [
        (1, 1, 1, "01-31", "paid", 30),
        (2, 1, 1, "03-02", "paid", 50),
        (3, 1, 2, "01-06", "paid", 70),
        (3, 2, 2, "01-06", "refunded", 70),
        (4, 1, 3, "02-09", "paid", 90),
    ]
    return write_tables(
        tmp_path_factory.mktemp("shop"),
        visits=[
            (n, user_id, f"2024-{day}", None, "ads")
            for n, (user_id, day) in enumerate(visits)
        ],
        web_orders=[
            (*ids, 1, None, f"2024-{day}", status, amount)
            for *ids, day, status, amount in orders
        ],
        ad_costs=[("c", "2024-01-02", "ads", cost) for cost in (50, 50, -10)],
    )


def test_retention_triangle(spark, shop):
    assert_same_rows(
        cohorts.cohort_retention(spark, shop).collect(),
        [
            (JAN, 0, 2, 2, 1.0),
            (JAN, 1, 2, 1, 0.5),
            (JAN, 2, 2, 1, 0.5),
            (FEB, 0, 1, 1, 1.0),
        ],
    )


def test_weekly_cohorts(spark, shop):
    users_df = assign_cohorts(
        VISITS.read(spark, shop).where("user_id = 1"), grain="week"
    )
    retention_df = retention(users_df, grain="week").select("cohort_week", "lag_weeks")
    assert sorted(retention_df.collect()) == [
        (date(2024, 1, 29), 0),
        (date(2024, 1, 29), 1),
    ]


def test_retention_uses_single_scan_with_column_pruning(spark, shop):
    plan = get_query_plan(cohorts.cohort_retention(spark, shop))
    assert plan.count("ReadSchema") == 1
    assert "ReadSchema: struct<user_id:bigint,started_at:timestamp_ntz>" in plan


def test_romi_includes_non_payers_and_credits_but_excludes_refunds_and_duplicates(
    spark, shop
):
    romi_df = marketing.channel_romi_curve(spark, shop)
    assert_same_rows(
        romi_df.select("cohort_month", "lag_months", "cac", "ltv", "romi").collect(),
        [
            (JAN, 0, 20.0, 15.0, -0.25),
            (JAN, 1, 20.0, 15.0, -0.25),
            (JAN, 2, 20.0, 40.0, 1.0),
            (FEB, 0, 0.0, 0.0, None),
            (FEB, 1, 0.0, 0.0, None),
        ],
    )


def test_response_curve_fits_data_or_falls_back_to_prior(spark):
    history = [("varied", x, 9 * x**0.8) for x in np.geomspace(10, 1e5, 12).tolist()]
    history += [("steady", 100.0, x) for x in (0.0, 50.0, 400.0)] + [
        ("free", 0.0, 70.0)
    ]
    history += [("flat", x, 5.0) for x in (1.0, 100.0, 1e4)]
    history_df = create_small_dataframe(
        spark, history, "channel string, spend double, revenue double"
    )
    current_spend_df = (
        history_df.where("spend > 0")
        .selectExpr("channel", "400 AS current_spend")
        .distinct()
    )
    curves_pdf = (
        fit_response_curves(
            history_df.withColumn("is_matured", lit(True)), current_spend_df
        )
        .toPandas()
        .set_index("channel")
    )
    assert curves_pdf.elasticity.to_dict() == approx(
        {"varied": 0.8, "steady": 0.5, "flat": 0.1}, abs=0.01
    )
    assert curves_pdf.basis.to_dict() == {
        "varied": "fitted",
        "steady": "prior",
        "flat": "clipped",
    }
    assert curves_pdf.current_revenue["steady"] == approx(300)


@pytest.mark.parametrize("budget", [None, 500.0, 950.0])
def test_budget_allocation_maximises_revenue(spark, budget):
    curves = [
        ("a", 100.0, 300.0, 0.5),
        ("b", 200.0, 400.0, 0.7),
        ("c", 300.0, 0.0, 0.3),
    ]
    allocation = allocate_spend(
        create_small_dataframe(spark, curves, CURVES_SCHEMA), budget
    ).toPandas()
    assert allocation.recommended_spend.sum() == approx(budget or 600)

    spend_a, spend_b = np.meshgrid(
        np.linspace(50, 200, 301), np.linspace(100, 400, 601)
    )
    spend_c = (budget or 600) - spend_a - spend_b
    feasible_revenues = (300 * (spend_a / 100) ** 0.5 + 400 * (spend_b / 200) ** 0.7)[
        (spend_c >= 150) & (spend_c <= 600)
    ]
    assert allocation.expected_revenue.sum() == approx(
        feasible_revenues.max(), rel=1e-5
    )


@pytest.mark.parametrize("budget, spend", [(1.0, 50), (1e6, 200)])
def test_infeasible_budget_clamps_spend_to_bounds(spark, budget, spend):
    curves_df = create_small_dataframe(spark, [("a", 100.0, 300.0, 0.5)], CURVES_SCHEMA)
    assert allocate_spend(curves_df, budget).first().recommended_spend == approx(spend)


def test_reallocation_preserves_budget_and_increases_revenue(spark, sample_dir):
    allocation = marketing.budget_reallocation(spark, sample_dir).toPandas()
    assert allocation.recommended_spend.sum() == approx(allocation.current_spend.sum())
    assert allocation.expected_revenue.sum() > allocation.current_revenue.sum()
    assert (
        (allocation.recommended_spend / allocation.current_spend)
        .round(9)
        .between(0.5, 2)
        .all()
    )


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_young_cohorts_match_sql(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    forecast_df = marketing.young_cohort_ltv_forecast(spark, data_dir)
    assert_matches_sql(
        forecast_df.select(*forecast_df.columns[:5]),
        marketing_sql.YOUNG_COHORT_REVENUE,
        data_dir,
    )
    assert forecast_df.where("forecast_ltv IS NULL").isEmpty()


def test_forecast_outperforms_revenue_to_date_baseline(spark, large_dir):
    forecast_pdf = marketing.young_cohort_ltv_forecast(spark, large_dir).toPandas()
    known, actual, forecast = (
        forecast_pdf[f"{name}_revenue"].astype(float)
        for name in ("known", "actual", "forecast")
    )
    assert forecast.sum() == approx(actual.sum(), rel=0.1)
    assert (forecast - actual).abs().sum() <= 0.7 * (known - actual).abs().sum()
