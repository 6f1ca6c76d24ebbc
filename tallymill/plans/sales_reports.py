"""Monthly sales reports, stored in tables partitioned by month so each month can be overwritten independently.

Orders are read from ``data_dir``, or from a database if ``orders_url`` is set to a JDBC URL.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tallymill.functions.periods import moment, truncate_to_month, parse_month
from tallymill.functions.text import parse_amount
from tallymill.functions.values import (
    to_money,
    coalesce_unknown,
    coalesce_zero,
    ratio,
    sum_money,
)
from tallymill.operators.joins import salted_join, union_all
from tallymill.operators.orders import (
    get_current_orders_between,
    aggregate_monthly_sales,
    get_paid_orders,
)
from tallymill.operators.significance import normality_test
from tallymill.sources.database import read_database
from tallymill.sources.outputs import Outputs
from tallymill.sources.scratch import pin
from tallymill.sources.store import Store, StoredTable
from tallymill.sources.tables import REPORT_SHEET, WEB_ORDERS

SHEET = StoredTable(
    "sheet",
    "seller_id bigint, report_month date, order_count bigint, revenue decimal(22,2), "
    "plan_text string, remark string",
    partition_by="trunc(report_month, 'month')",
)
SHEET_FIGURES = StoredTable(
    "sheet_figures",
    "seller_id bigint, report_month date, order_count bigint, revenue decimal(22,2)",
    partition_by="report_month",
)
CATEGORY_REPORT = StoredTable(
    "category_report",
    "report_month date, category string, order_count bigint, buyers bigint, sellers bigint, "
    "revenue decimal(22,2), mean_order double",
    partition_by="report_month",
)
MONTH_TOTALS = StoredTable(
    "month_totals",
    "report_month date, order_count bigint, revenue decimal(22,2)",
    partition_by="report_month",
)

_REFRESH_STEP = "refresh sheet "


def _read_order_revisions(
    spark: SparkSession, data_dir: str, orders_url: str | None
) -> DataFrame:
    if orders_url:
        return read_database(spark, WEB_ORDERS, orders_url, split_by="order_id")
    return WEB_ORDERS.read_checked(spark, data_dir)


def orders_month_extract(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    month: str = "2024-02",
    orders_url: str | None = None,
) -> DataFrame:
    """Write the latest revision of each order placed in ``month`` to ``orders/<month>``."""
    month_start = parse_month(month)
    orders = get_current_orders_between(
        _read_order_revisions(spark, data_dir, orders_url), month_start, month_start
    )
    return Outputs(spark, out_dir).table(f"orders/{month}", orders)


def order_value_normality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each category's order values for normality, to choose between a t-test and a rank test."""
    paid_orders = get_paid_orders(WEB_ORDERS.read(spark, data_dir)).withColumn(
        "category", coalesce_unknown("category")
    )
    return normality_test(paid_orders, "revenue", ["category"]).selectExpr(
        "category",
        "n AS order_count",
        "mean AS mean_revenue",
        "stddev AS stddev_revenue",
        "ks_distance",
        "p_value",
    )


def sheet_plan_against_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each seller's manually entered monthly plan with their revenue from paid orders."""
    keys = ["seller_id", "report_month"]
    is_unparseable = isnotnull("plan_text") & isnull("amount")
    plans = (
        REPORT_SHEET.read(spark, data_dir)
        .dropna(subset=keys)
        .withColumns(
            {
                "report_month": truncate_to_month("report_month"),
                "amount": parse_amount("plan_text"),
            }
        )
        .groupBy(*keys)
        .agg(
            F.max("amount").alias("planned"),
            bool_or(is_unparseable).alias("has_unreadable"),
        )
    )
    sales = aggregate_monthly_sales(
        get_paid_orders(WEB_ORDERS.read(spark, data_dir)), "seller_id"
    )
    return (
        plans.join(sales, keys, "left")
        .select(*plans.columns, to_money("revenue").alias("actual"))
        .withColumn("attainment", ratio("actual", "planned"))
    )


def _refresh_sheet_rows(rows: DataFrame, sales: DataFrame) -> DataFrame:
    """Upsert order counts and revenue from ``sales`` into the sheet rows for the same months."""
    join_keys = ["seller_id", "month"]
    has_seller = isnotnull("seller_id")
    existing = rows.withColumn("month", truncate_to_month("report_month"))
    metrics = sales.select("seller_id", "report_month", "order_count", "revenue")
    updated = salted_join(
        existing, metrics.toDF(*join_keys, "new_count", "new_revenue"), join_keys
    ).withColumns(
        {
            "order_count": when(has_seller, coalesce_zero("new_count")).otherwise(
                col("order_count")
            ),
            "revenue": when(has_seller, to_money("new_revenue")).otherwise(
                col("revenue")
            ),
        }
    )
    existing_keys = (
        existing.select(*join_keys).distinct().toDF("seller_id", "report_month")
    )
    return union_all(
        updated.select(*rows.columns),
        metrics.join(existing_keys, existing_keys.columns, "left_anti"),
    )


def monthly_sheet_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    month: str = "2024-03",
    orders_url: str | None = None,
) -> DataFrame:
    """Update one month's order counts and revenue in the manually maintained sheet and return the full sheet.

    The first run imports the sheet into the stored table ``sheet``; later runs update that copy.
    Other months, plans, remarks and duplicate rows are preserved. Use ``reimport_sheet`` to merge
    later manual edits.
    """
    month_start = parse_month(month)
    paid_orders = get_paid_orders(
        _read_order_revisions(spark, data_dir, orders_url), (month_start, month_start)
    )
    store = Store(spark, out_dir)
    partitions = [month_start.isoformat()]
    with store.change("import sheet", f"{_REFRESH_STEP}{month_start}"):
        if not store.is_done("import sheet"):
            store.append(SHEET, REPORT_SHEET.read_checked(spark, data_dir))
        store.replace(
            SHEET_FIGURES, aggregate_monthly_sales(paid_orders, "seller_id"), partitions
        )
        rows = _refresh_sheet_rows(
            store.read(SHEET, partitions), store.read(SHEET_FIGURES, partitions)
        )
        store.replace(SHEET, rows, partitions)
    return store.read(SHEET)


def merge_sheet_edits(store: Store, edited: DataFrame) -> DataFrame:
    """Sync the stored sheet with ``edited``, preserving the metrics of previously refreshed months.

    Those metrics are stored separately, so they are restored even if a row was deleted. Only changed months are
    overwritten, atomically. Returns the stored sheet, with ``is_changed`` set on rows that match no previous row.
    """
    refreshed_months = [
        step.removeprefix(_REFRESH_STEP)
        for step in store.steps()
        if step.startswith(_REFRESH_STEP)
    ]
    before = store.read(SHEET)
    is_refreshed = SHEET.partition().isin(refreshed_months)
    conformed = REPORT_SHEET.conform(edited).to(before.schema)
    with_metrics = _refresh_sheet_rows(
        conformed.filter(is_refreshed), store.read(SHEET_FIGURES)
    )
    after = pin(union_all(conformed.filter(~is_refreshed), with_metrics))

    signed_counts = union_all(
        after.withColumn("copies", lit(1)), before.withColumn("copies", lit(-1))
    )
    diff = (
        signed_counts.groupBy(*before.columns)
        .agg(F.sum("copies").alias("gain"))
        .filter("gain != 0")
    )
    changed_months = SHEET.partitions_of(diff)
    with store.change("import sheet"):
        store.replace(
            SHEET, after.filter(SHEET.partition().isin(changed_months)), changed_months
        )

    # Compare rows as structs for null-safe equality.
    row_struct = struct(*before.columns).alias("cells")
    previous_rows = before.select(row_struct, lit(False).alias("is_changed")).distinct()
    joined = salted_join(store.read(SHEET).select(row_struct), previous_rows, ["cells"])
    return joined.select("cells.*", "is_changed").fillna({"is_changed": True})


def reimport_sheet(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Merge manual edits from ``report_sheet`` into the stored sheet, preserving refreshed metrics."""
    return merge_sheet_edits(
        Store(spark, out_dir), REPORT_SHEET.read_checked(spark, data_dir)
    )


def _build_category_report(paid_orders: DataFrame) -> DataFrame:
    return (
        paid_orders.groupBy(
            truncate_to_month("ordered_at").alias("report_month"),
            coalesce_unknown("category").alias("category"),
        )
        .agg(
            count("*").alias("order_count"),
            count_distinct("user_id").alias("buyers"),
            count_distinct("seller_id").alias("sellers"),
            sum_money("revenue").alias("revenue"),
        )
        .withColumn("mean_order", ratio("revenue", "order_count"))
    )


def _backfill_step_name(month: date) -> str:
    return f"backfill {month}"


def monthly_report_backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_month: str | None = None,
    last_month: str | None = None,
    months_per_step: int = 6,
    orders_url: str | None = None,
) -> DataFrame:
    """Backfill the stored ``category_report`` for a range of months, by default the full history.

    Months are committed in batches, and a restart skips those already completed.
    """
    start_month = parse_month(first_month) if first_month else date.min
    end_month = parse_month(last_month) if last_month else date.max
    revisions = _read_order_revisions(spark, data_dir, orders_url)
    store = Store(spark, out_dir)
    months = sorted(
        row[0]
        for row in revisions.select(truncate_to_month("ordered_at"))
        .distinct()
        .collect()
    )
    pending = [
        m
        for m in months
        if start_month <= m <= end_month and not store.is_done(_backfill_step_name(m))
    ]
    if pending:
        paid_orders = pin(get_paid_orders(revisions, (pending[0], pending[-1])))
        for offset in range(0, len(pending), months_per_step):
            batch = pending[offset : offset + months_per_step]
            with store.change(*map(_backfill_step_name, batch)):
                report = _build_category_report(
                    paid_orders.filter(truncate_to_month("ordered_at").isin(batch))
                )
                store.replace(CATEGORY_REPORT, report, map(date.isoformat, batch))
    return store.read(CATEGORY_REPORT)


def refresh_stale_months(store: Store, revisions: DataFrame) -> DataFrame:
    """Refresh the stored ``month_totals`` and return the months that changed.

    A late-arriving revision can move or cancel an order of any age, so staleness is detected by comparing
    totals. Only changed partitions are overwritten; a month with no remaining paid orders is removed.
    """
    old_totals = store.read(MONTH_TOTALS).withColumnsRenamed(
        {"order_count": "old_orders", "revenue": "old_revenue"}
    )
    changes = pin(
        union_all(old_totals, aggregate_monthly_sales(get_paid_orders(revisions)))
        .groupBy("report_month")
        .agg(
            coalesce_zero(F.sum("old_orders")).alias("old_orders"),
            coalesce_zero(F.sum("order_count")).alias("new_orders"),
            sum_money("old_revenue").alias("old_revenue"),
            sum_money("revenue").alias("new_revenue"),
        )
        .filter("old_orders != new_orders OR old_revenue != new_revenue")
    )
    if stale_partitions := MONTH_TOTALS.partitions_of(changes):
        new_totals = changes.filter("new_orders > 0").withColumnsRenamed(
            {"new_orders": "order_count", "new_revenue": "revenue"}
        )
        with store.change():
            store.replace(MONTH_TOTALS, new_totals, stale_partitions)
    return changes


def late_change_month_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: str = "2024-04-01",
    orders_url: str | None = None,
) -> DataFrame:
    """Refresh the report months affected by late-arriving orders, refunds and corrections.

    A new store is first initialised with the report as of ``cutoff``. Returns the months that changed.
    """
    revisions = _read_order_revisions(spark, data_dir, orders_url)
    store = Store(spark, out_dir)
    if not store.is_done("first month totals"):
        snapshot = revisions.filter(col("loaded_at") < moment(cutoff))
        with store.change("first month totals"):
            store.replace(
                MONTH_TOTALS, aggregate_monthly_sales(get_paid_orders(snapshot))
            )
    return refresh_stale_months(store, revisions)
