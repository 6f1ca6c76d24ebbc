"""Test partition overwrites and recovery from interrupted runs for stored monthly reports."""

from datetime import date
from unittest.mock import patch

import pytest

from tallymill.operators import orders
from tallymill.plans import sales_reports as reports
from tallymill.plans import sales_reports_sql as sql
from tallymill.sources.store import Store
from tallymill.sources.tables import WEB_ORDERS
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_query_plan,
    stop_at_commit,
    write_tables,
)


def order(order_id, revision, order_day, status, load_day):
    return (
        order_id,
        revision,
        1,
        1,
        "books",
        f"2024-{order_day}",
        status,
        10,
        f"2024-{load_day}",
    )


@pytest.fixture(scope="module")
def corrected(spark, tmp_path_factory):
    """Write orders where a late-arriving revision moves January's only order to February; March is unchanged."""
    revisions = [
        order(1, 1, "01-31", "paid", "01-31"),
        order(1, 2, "02-01", "paid", "05-01"),
        order(2, 1, "03-05", "paid", "03-05"),
    ]
    return write_tables(tmp_path_factory.mktemp("orders"), web_orders=revisions)


def test_month_and_id_filters_are_pushed_down_to_scans(spark, corrected):
    month = date(2024, 1, 1)
    with patch.object(orders, "pin", wraps=orders.pin) as pin_spy:
        result_plan = get_query_plan(
            orders.get_current_orders_between(
                WEB_ORDERS.read(spark, corrected), month, month
            )
        )
    month_plan = get_query_plan(pin_spy.call_args.args[0])
    assert (
        "GreaterThanOrEqual(ordered_at,2024-01-01T00:00), LessThan(ordered_at,2024-02-01"
        in month_plan
    )
    assert (
        "GreaterThan(revision,1), GreaterThanOrEqual(order_id,1), LessThanOrEqual(order_id,1)"
        in result_plan
    )
    assert "LeftSemi" in result_plan and "hashpartitioning" not in result_plan


def test_moved_order_appears_only_in_new_month_extract(spark, corrected, tmp_path):
    for month in ("2024-02", "2024-01"):
        reports.orders_month_extract(spark, corrected, str(tmp_path), month)
    assert spark.read.parquet(f"{tmp_path}/orders/2024-01").count() == 0
    assert spark.read.parquet(f"{tmp_path}/orders/2024-02").first().revision == 2


def test_invalid_month_writes_no_output(spark, corrected, tmp_path):
    with pytest.raises(ValueError, match="YYYY-MM"):
        reports.monthly_sheet_refresh(spark, corrected, str(tmp_path), month="2024-13")
    assert not any(tmp_path.iterdir())


def test_sheet_refresh_is_restartable_and_idempotent(spark, awkward_dir, tmp_path):
    out_dir = str(tmp_path)
    with stop_at_commit(1):
        reports.monthly_sheet_refresh(spark, awkward_dir, out_dir)
    reports.monthly_sheet_refresh(spark, awkward_dir, out_dir)
    snapshot = Store(spark, out_dir)
    sheet_df = reports.monthly_sheet_refresh(spark, awkward_dir, out_dir)

    assert_matches_sql(sheet_df, sql.MONTHLY_SHEET_REFRESH, awkward_dir)
    replaced_folders = set(snapshot.folders(reports.SHEET)) - set(
        Store(spark, out_dir).folders(reports.SHEET)
    )
    assert replaced_folders == set(snapshot.folders(reports.SHEET, ["2024-03-01"]))


def test_backfill_resumes_without_reprocessing_completed_months(
    spark, awkward_dir, tmp_path
):
    out_dir = str(tmp_path)
    with stop_at_commit(2):
        reports.monthly_report_backfill(spark, awkward_dir, out_dir, months_per_step=4)
    committed_folders = set(Store(spark, out_dir).folders(reports.CATEGORY_REPORT))
    report_df = reports.monthly_report_backfill(spark, awkward_dir, out_dir)

    assert_matches_sql(report_df, sql.MONTHLY_REPORT_BACKFILL, awkward_dir)
    assert len(committed_folders) == 4
    assert committed_folders < set(
        Store(spark, out_dir).folders(reports.CATEGORY_REPORT)
    )


def test_backfill_respects_month_range(spark, corrected):
    report_df = reports.monthly_report_backfill(
        spark, corrected, None, "2024-01", "2024-02"
    )
    assert [row.report_month for row in report_df.collect()] == [date(2024, 2, 1)]


def test_late_change_refresh_rewrites_only_stale_months_and_is_idempotent(
    spark, corrected, tmp_path
):
    changes_df = reports.late_change_month_refresh(spark, corrected, str(tmp_path))
    store = Store(spark, str(tmp_path))
    assert_same_rows(
        changes_df.collect(),
        [(date(2024, 1, 1), 1, 0, 10, 0), (date(2024, 2, 1), 0, 1, 0, 10)],
    )
    assert sorted(
        row.report_month.month for row in store.read(reports.MONTH_TOTALS).collect()
    ) == [2, 3]
    assert [path[-10:] for path in store.superseded_folders(reports.MONTH_TOTALS)] == [
        "2024-01-01"
    ]

    assert (
        reports.late_change_month_refresh(spark, corrected, str(tmp_path)).collect()
        == []
    )
    assert Store(spark, str(tmp_path)).version == store.version


def test_reimport_applies_manual_edits_once_and_preserves_refreshed_metrics(
    spark, corrected, tmp_path
):
    out_dir = str(tmp_path / "store")
    for month in ("2024-01", "2024-02", "2024-03"):
        reports.monthly_sheet_refresh(spark, corrected, out_dir, month)
    manual_edits = [
        (1, f"2024-0{month}-01", 99, 99, "new plan") for month in (1, 2, 4, 4)
    ]
    edits_dir = write_tables(tmp_path / "edited", report_sheet=manual_edits)
    with stop_at_commit(1):
        reports.reimport_sheet(spark, edits_dir, out_dir)
    rows = sorted(reports.reimport_sheet(spark, edits_dir, out_dir).collect())
    assert [
        (row.report_month.month, row.revenue, row.plan_text, row.is_changed)
        for row in rows
    ] == [
        (1, 0, "new plan", True),
        (2, 10, "new plan", True),
        (3, 10, None, False),
        *[(4, 99, "new plan", True)] * 2,
    ]
    folders = Store(spark, out_dir).folders(reports.SHEET)
    assert sorted(reports.reimport_sheet(spark, edits_dir, out_dir).collect()) == [
        (*r[:-1], False) for r in rows
    ]
    assert Store(spark, out_dir).folders(reports.SHEET) == folders
