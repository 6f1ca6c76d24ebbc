"""Current orders and the monthly seller report, updated incrementally from batches of order changes."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, struct

from tallymill.functions.periods import truncate_to_month
from tallymill.operators.orders import current_orders, is_paid
from tallymill.sources.files import stream_files
from tallymill.sources.scratch import pin
from tallymill.sources.store import Store, StoredTable
from tallymill.sources.tables import WEB_ORDERS
from tallymill.streaming.runner import add_to_totals, run_stream

ORDERS = StoredTable(
    "orders",
    "order_id bigint, revision int, user_id bigint, seller_id bigint, category string, "
    "ordered_at timestamp_ntz, order_status string, revenue decimal(12,2)",
    key="order_id",
    fold=current_orders,
)
ACCEPTED_REVISIONS = replace(ORDERS, name="accepted_revisions")
SELLER_REPORT = StoredTable(
    "seller_report",
    "seller_id bigint, report_month date, order_count bigint, revenue decimal(22,2)",
    partition_by="report_month",
)


def _compute_order_changes(store: Store, delivery: DataFrame) -> DataFrame:
    """Return a batch's changelog: new order states (``sign`` 1) and the states they supersede (-1).

    A revision no higher than the stored one is ignored, so batches may arrive out of order.
    """
    incoming_df = pin(current_orders(delivery))
    order_state = struct(*incoming_df.columns)
    stored_df = store.read_near(ACCEPTED_REVISIONS, incoming_df)
    existing_df = current_orders(stored_df.join(incoming_df, "order_id", "left_semi"))
    return pin(
        incoming_df.select("order_id", order_state.alias("new"))
        .join(
            existing_df.select("order_id", order_state.alias("old")), "order_id", "left"
        )
        .filter("old IS NULL OR new.revision > old.revision")
        .selectExpr("stack(2, 1, new, -1, old) AS (sign, state)")
        .filter(isnotnull("state"))
        .select("state.*", "sign")
    )


def merge_orders(store: Store, delivery: DataFrame) -> None:
    """Upsert a batch of order revisions into ``ORDERS``.

    The table resolves each order's highest revision on read, so no existing rows are read or rewritten.
    """
    store.append(ORDERS, current_orders(delivery))


def merge_seller_report(store: Store, delivery: DataFrame) -> None:
    """Update ``SELLER_REPORT`` by retracting each changed order's old state and adding its new one."""
    changes_df = _compute_order_changes(store, delivery)
    store.append(ACCEPTED_REVISIONS, changes_df.filter("sign > 0"))
    deltas_df = changes_df.filter(is_paid()).withColumns(
        {
            "report_month": truncate_to_month("ordered_at"),
            "order_count": col("sign"),
            "revenue": col("sign") * col("revenue"),
        }
    )
    add_to_totals(store, SELLER_REPORT, deltas_df, ["seller_id", "report_month"])


def stream_current_orders(
    spark: SparkSession, inbox: str, out_dir: str, every: str | None = None
) -> DataFrame:
    """Update the table of current orders as Parquet files of revisions arrive."""
    store = Store(spark, out_dir)
    run_stream(
        store, merge_orders, stream_files(spark, WEB_ORDERS, inbox), ORDERS.name, every
    )
    return store.read(ORDERS)


def stream_monthly_report(
    spark: SparkSession, inbox: str, out_dir: str, every: str | None = None
) -> DataFrame:
    """Update each seller's monthly paid order count and revenue as revisions arrive."""
    store = Store(spark, out_dir)
    revisions_df = stream_files(spark, WEB_ORDERS, inbox)
    run_stream(store, merge_seller_report, revisions_df, SELLER_REPORT.name, every)
    return store.read(SELLER_REPORT)
