"""Test that every report with a reference SQL query matches its columns, types and rows."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from functools import cache
from importlib import import_module
from importlib.util import find_spec
from unittest.mock import patch

import pytest

from tallymill.cli import discover_jobs
from tallymill.operators import joins
from tallymill.sources.scratch import pin
from tests.support import (
    NO_COALESCE_CONF,
    NO_BROADCAST_CONF,
    assert_matches_sql,
    assert_scalable_plan,
    configured,
)


def get_reference_sql(name, job):
    module_name = f"{job.__module__}_sql"
    return (
        getattr(import_module(module_name), name.upper(), None)
        if find_spec(module_name)
        else None
    )


REPORTS = {
    name: (job, sql)
    for name, job in discover_jobs().items()
    if (sql := get_reference_sql(name, job))
}

# Reports that return a fixed set of rows even when the input is empty.
NEVER_EMPTY_REPORTS = [
    "channel_conversion_chi_square",
    "churn_feature_auc",
    "churn_threshold_quality",
    "device_session_rank_test",
    "eatery_column_profile",
    "loyalty_joining_effect",
    "loyalty_programme_analysis",
    "subscriber_correlations",
]

SKEWED_JOIN_REPORTS = [
    "ab_outlier_visitors",
    "advice_collocations",
    "cohort_ltv",
    "eatery_fill_missing",
    "eatery_seats_box_plot",
    "monthly_sheet_refresh",
    "multi_touch_attribution",
]


# Scenario name -> (data directory fixture, Spark config, reports to check).
SCENARIOS = {
    "sample": ("sample_dir", {}, REPORTS),
    "awkward": ("awkward_dir", NO_COALESCE_CONF, REPORTS),
    "empty": ("empty_dir", {}, NEVER_EMPTY_REPORTS),
    "salted": ("awkward_dir", NO_BROADCAST_CONF, SKEWED_JOIN_REPORTS),
}
CASES = [
    (scenario, name) for scenario, (*_, names) in SCENARIOS.items() for name in names
]


def check(spark, name, data_dir):
    report, sql = REPORTS[name]
    result_df = report(spark, data_dir)
    assert_scalable_plan(result_df)
    assert_matches_sql(result_df, sql, data_dir)


@pytest.fixture(scope="module")
def outcomes(spark, request):
    """Check a scenario's selected reports concurrently, since each mostly waits on small Spark jobs."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]

    @cache
    def run_scenario(scenario):
        fixture_name, conf, _ = SCENARIOS[scenario]
        data_dir = request.getfixturevalue(fixture_name)
        names = [
            case["name"] for case in selected_cases if case["situation"] == scenario
        ]
        hot_key_patch = (
            patch.object(joins, "HOT_KEY_ROWS", 2)
            if scenario == "salted"
            else nullcontext()
        )
        with configured(spark, conf), hot_key_patch, ThreadPoolExecutor(4) as pool:
            return {name: pool.submit(check, spark, name, data_dir) for name in names}

    return run_scenario


def test_every_reference_query_has_a_report():
    modules = {
        import_module(f"{report.__module__}_sql") for report, _ in REPORTS.values()
    }
    query_names = {
        name.lower()
        for module in modules
        for name, value in vars(module).items()
        if name.isupper() and str(value).lstrip().startswith(("WITH", "SELECT"))
    }
    assert query_names == {*REPORTS, "young_cohort_revenue"}


def test_plan_check_detects_cross_join_in_pinned_dataframe(spark):
    with pytest.raises(AssertionError, match="the plan has a"):
        pin(spark.range(3).crossJoin(spark.range(3).toDF("other")))


@pytest.mark.parametrize("situation, name", CASES)
def test_report_matches_sql(outcomes, situation, name):
    outcomes(situation)[name].result()
