"""Derive the current state of each order from the revision log."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, lit, max_by, when

from tallymill.functions.periods import truncate_to_month, within_months
from tallymill.functions.values import ColumnOrName, sum_money
from tallymill.operators.joins import LookupTable
from tallymill.sources.key_ranges import build_key_range_filter
from tallymill.sources.scratch import pin

STATE = ("user_id", "seller_id", "category", "ordered_at", "order_status", "revenue")


def is_paid() -> Column:
    return (col("order_status") == "paid") & isnotnull("revenue")


def current_orders(revisions: DataFrame) -> DataFrame:
    """Deduplicate the log to the latest revision of each order.

    Rows with the same order and revision are exact duplicates, so each column can be aggregated
    independently, which lets Spark prune unused columns.
    """
    return revisions.groupBy("order_id").agg(
        F.max("revision").alias("revision"),
        *[max_by(name, "revision").alias(name) for name in STATE],
    )


def get_current_orders_between(
    revisions: DataFrame, first: date, last: date
) -> DataFrame:
    """Return the ``current_orders`` dated in the months ``first`` to ``last``.

    Filtering by date alone would keep orders that a later revision moved out of the range.
    In-range rows are therefore read in full, while out-of-range rows supply only the keys of later
    revisions of the same orders. Range filters on those order ids are pushed down to the source.
    """
    is_in_range = within_months("ordered_at", first, last)
    orders_in_range = pin(current_orders(revisions.filter(is_in_range)))
    is_later = col("revision") > lit(orders_in_range.agg(F.min("revision")).first()[0])
    candidates = revisions.filter(
        ~is_in_range & is_later & build_key_range_filter(orders_in_range, "order_id")
    )
    candidates = LookupTable(orders_in_range.select("order_id"), ["order_id"]).join(
        candidates.select("order_id", "revision"), "left_semi"
    )
    candidate_keys = candidates.selectExpr(
        "order_id AS other_id", "revision AS other_revision"
    )
    return orders_in_range.join(
        candidate_keys,
        expr("other_id = order_id AND other_revision > revision"),
        "left_anti",
    )


def get_paid_orders(
    revisions: DataFrame, months: tuple[date, date] | None = None
) -> DataFrame:
    """Return currently paid orders with non-null revenue, optionally within a range of months."""
    # Encode the status as null revenue to keep strings out of the aggregate and allow hash aggregation.
    masked_revisions = revisions.withColumn("revenue", when(is_paid(), col("revenue")))
    orders = (
        get_current_orders_between(masked_revisions, *months)
        if months
        else current_orders(masked_revisions)
    )
    return orders.filter(isnotnull("revenue")).drop("order_status", "revision")


def aggregate_monthly_sales(paid_orders: DataFrame, *by: ColumnOrName) -> DataFrame:
    """Aggregate ``order_count`` and ``revenue`` per group and ``report_month``."""
    return paid_orders.groupBy(
        *by, truncate_to_month("ordered_at").alias("report_month")
    ).agg(count("*").alias("order_count"), sum_money("revenue").alias("revenue"))
