"""Ingestion of point-of-sale CSV exports: valid lines are partitioned by month, the rest quarantined."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, struct, when

from tallymill.functions.periods import truncate_to_month
from tallymill.functions.values import MONEY
from tallymill.operators.joins import union_all
from tallymill.operators.retail import is_sale
from tallymill.sources.files import RAW_LINE, stream_files
from tallymill.sources.scratch import pin
from tallymill.sources.store import Store, StoredTable
from tallymill.sources.tables import RECEIPT_LINES
from tallymill.streaming.runner import run_stream

SALE_LINES = StoredTable(
    "sale_lines", RECEIPT_LINES.schema, "trunc(sold_at, 'month')", key="receipt_id"
)
REJECTED_LINES = StoredTable(
    "rejected_lines",
    f"{RECEIPT_LINES.schema}, {RAW_LINE} string, outcome string, copies bigint",
    partition_by="outcome",
)


def merge_lines(store: Store, delivery: DataFrame) -> None:
    """Append sale lines, deduplicated within and across batches, and quarantine all other lines.

    Identical lines are collapsed into one row, with their count in ``copies``.
    """
    rejection_reason = (
        when(col(RAW_LINE).isNotNull() | isnull("quantity"), "malformed")
        .when(isnull("unit_price"), "no_price")
        .when(~is_sale(), "not_a_sale")
    )
    incoming_df = pin(
        delivery.groupBy(*delivery.columns).agg(count("*").alias("copies"))
    )
    stored_df = store.read_near(
        SALE_LINES, incoming_df, SALE_LINES.partitions_of(incoming_df)
    )
    # Use a struct as the join key so that the comparison is null-safe.
    join_key = struct(*stored_df.columns).alias("line")
    duplicates_df = stored_df.select(join_key).join(
        incoming_df.select(join_key), "line", "left_semi"
    )
    classified_df = pin(
        incoming_df.select("*", join_key, rejection_reason.alias("fault"))
        .join(duplicates_df.withColumn("is_stored", lit(True)), "line", "left")
        .withColumn("is_new", isnull("fault") & isnull("is_stored"))
        .drop("line", "is_stored")
    )
    rejected_df = classified_df.withColumns(
        {
            "outcome": coalesce("fault", lit("repeat")),
            "copies": col("copies") - col("is_new").cast("int"),
        }
    )
    store.append(SALE_LINES, classified_df.filter("is_new"))
    store.append(REJECTED_LINES, rejected_df.filter("copies > 0"))


def summarise_receipt_load(store: Store) -> DataFrame:
    """Return line counts and amounts per month and outcome, for point-of-sale reconciliation."""
    amount = col("quantity") * col("unit_price") * col("copies")
    return (
        union_all(store.read(SALE_LINES), store.read(REJECTED_LINES))
        .fillna({"outcome": "accepted", "copies": 1})
        .groupBy(truncate_to_month("sold_at").alias("sale_month"), "outcome")
        .agg(
            F.sum("copies").alias("line_count"),
            F.sum(amount).cast(MONEY).alias("amount"),
        )
    )


def load_receipt_csv(
    spark: SparkSession, inbox: str, out_dir: str, every: str | None = None
) -> DataFrame:
    """Load new CSV files of receipt lines and return a summary of all stored lines."""
    store = Store(spark, out_dir)
    lines_df = stream_files(spark, RECEIPT_LINES, inbox, "csv")
    run_stream(store, merge_lines, lines_df, SALE_LINES.name, every)
    return summarise_receipt_load(store)
