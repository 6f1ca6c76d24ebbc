"""Test the side outputs of the end-to-end jobs and the CLI that runs them."""

import pandas as pd
import pytest

from tallymill import cli
from tallymill.plans import advice, experiments, food_market, loyalty, marketing
from tallymill.plans.advice_sql import ADVICE_LEMMATISE
from tallymill.plans.audience_sql import MONTHLY_ACTIVE_USERS
from tallymill.plans.cohorts_sql import COHORT_LTV, COHORT_RETENTION
from tallymill.plans.experiments_sql import AB_OUTLIER_VISITORS, VISITORS_CTE
from tallymill.plans.marketing_sql import CHANNEL_CONVERSION_CHI_SQUARE
from tallymill.plans.shared_sql import ATTRIBUTED_ORDERS_CTE
from tests.support import assert_matches_sql, connect_duckdb


@pytest.fixture
def output(spark, tmp_path):
    return lambda name: spark.read.parquet(str(tmp_path / name))


@pytest.fixture
def count(awkward_dir):
    return lambda sql: len(connect_duckdb(awkward_dir).sql(sql))


def collect_reasons(df):
    return {row.reason for row in df.collect()}


def test_marketing_analysis(spark, awkward_dir, tmp_path, output, count):
    marketing.marketing_cost_analysis(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(
        output("monthly_active_users"), MONTHLY_ACTIVE_USERS, awkward_dir
    )
    assert_matches_sql(
        output("channel_test"), CHANNEL_CONVERSION_CHI_SQUARE, awkward_dir
    )
    curves_sql = f"""
        SELECT cohort_month, lag_months, cohort_size AS users, coalesce(active_users, 0) AS active_users,
               coalesce(retention, 0) AS retention, cumulative_revenue, ltv
        FROM ({COHORT_LTV}) LEFT JOIN ({COHORT_RETENTION}) USING (cohort_month, lag_months, cohort_size)"""
    assert_matches_sql(output("cohort_curves"), curves_sql, awkward_dir)
    unattributed_df = output("uncounted_orders")
    assert collect_reasons(unattributed_df) == {
        "no_user",
        "user_without_visits",
        "before_first_visit",
    }
    assert unattributed_df.count() == count(
        f"WITH {ATTRIBUTED_ORDERS_CTE} FROM paid ANTI JOIN counted USING (order_id)"
    )


def test_experiment_analysis(spark, awkward_dir, tmp_path, output, count):
    experiments.ab_test_analysis(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(output("outlying_visitors"), AB_OUTLIER_VISITORS, awkward_dir)
    excluded_df = output("excluded_events")
    assert collect_reasons(excluded_df) == {"no_valid_arm", "both_arms"}
    assert excluded_df.count() == count(
        f"WITH {VISITORS_CTE} FROM ab_events ANTI JOIN remaining USING (event_id)"
    )


def test_loyalty_analysis_overwrites_previous_outputs(
    spark, small_dir, awkward_dir, tmp_path, output, count
):
    (tmp_path / "notes.txt").write_text("not an output")
    for data_dir in (small_dir, awkward_dir):
        comparison_df = loyalty.loyalty_programme_analysis(
            spark, data_dir, str(tmp_path)
        )
    receipt_stats = comparison_df.where("metric = 'receipt_amount'").first()
    assert output("receipts").count() == receipt_stats.n_member + receipt_stats.n_other
    rejected_df = output("unusable_lines")
    assert collect_reasons(rejected_df) == {"return", "no_quantity", "no_price"}
    assert rejected_df.count() == count(
        "FROM receipt_lines WHERE (quantity > 0 AND unit_price > 0) IS NOT true"
    )
    assert (tmp_path / "notes.txt").exists()


def test_dashboard_extract_overwrites_previous_files(
    spark, small_dir, awkward_dir, tmp_path
):
    for data_dir in (small_dir, awkward_dir):
        extract_pdf = loyalty.loyalty_dashboard_extract(
            spark, data_dir, str(tmp_path)
        ).toPandas()
    csv_pdf = pd.concat(
        pd.read_csv(path, keep_default_na=False)
        for path in tmp_path.glob("dashboard/*.csv")
    )
    assert list(csv_pdf.columns) == list(extract_pdf.columns)
    assert sorted(zip(csv_pdf.shop, csv_pdf.receipts)) == sorted(
        zip(extract_pdf.shop, extract_pdf.receipts)
    )


def test_market_study(spark, awkward_dir, tmp_path, output, count):
    food_market.food_market_study(spark, awkward_dir, str(tmp_path))
    assert collect_reasons(output("unusable_pages")) == {
        "bad_status",
        "no_html",
        "no_street",
        "no_district",
    }
    assert output("outlets").toPandas().registrations.sum() == count("FROM eateries")


def test_box_plot_writes_outliers(spark, small_dir, tmp_path, output):
    stats_pdf = food_market.eatery_seats_box_plot(
        spark, small_dir, str(tmp_path)
    ).toPandas()
    assert (
        output("outlying_outlets").count()
        == (stats_pdf.low_outliers + stats_pdf.high_outliers).sum()
        > 0
    )


def test_text_analysis(spark, awkward_dir, tmp_path, output):
    advice.advice_text_analysis(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(
        output("lemmatised_posts").drop("lang"), ADVICE_LEMMATISE, awkward_dir
    )


def test_cli_prints_and_saves_report(spark, awkward_dir, tmp_path, output, capsys):
    cli.main(
        ["cohort_retention", "--data-dir", awkward_dir, "--out-dir", str(tmp_path)]
    )
    assert "cohort_size" in capsys.readouterr().out
    assert_matches_sql(output("cohort_retention"), COHORT_RETENTION, awkward_dir)


def test_cli_derives_options_from_job_signature():
    parser = cli.build_parser()
    options = parser.parse_args(
        ["budget_reallocation", "--data-dir", "tables", "--budget", "5e4"]
    )
    assert (options.budget, options.months) == (50_000.0, 6)
    with pytest.raises(SystemExit):
        parser.parse_args(["monthly_sheet_refresh", "--data-dir", "tables"])
    assert all(name in parser.format_help() for name in cli.discover_jobs())
