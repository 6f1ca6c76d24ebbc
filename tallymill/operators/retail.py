"""Aggregate point-of-sale line items into receipts and customer metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    count,
    datediff,
    isnotnull,
    lit,
    pmod,
    rank,
    row_number,
    when,
    xxhash64,
)

from tallymill.functions.periods import period_start
from tallymill.functions.values import to_money, sum_money
from tallymill.operators.joins import HOT_KEY_ROWS, union_all
from tallymill.operators.ordering import compute_distribution
from tallymill.operators.reshape import unpivot_cases
from tallymill.session import get_shuffle_partitions

RECEIPT_COLUMNS = ("receipt_id", "sold_at", "shop", "customer_id", "is_member")

# Counting line items per hash bucket of receipt ids detects skew without shuffling a row for every receipt.
RECEIPT_BUCKETS = 1024


def is_sale() -> Column:
    return (col("quantity") > 0) & (col("unit_price") > 0)


def unusable_lines(line_items: DataFrame) -> DataFrame:
    """Return the line items that are not valid sales, with a rejection ``reason``."""
    quantity = col("quantity")
    price = col("unit_price")
    reason = (
        when(quantity < 0, "return")
        .when(quantity.isNull() | (quantity == 0), "no_quantity")
        .when(price.isNull() | (price <= 0), "no_price")
    )
    return line_items.withColumn("reason", reason).filter(isnotnull("reason"))


def _is_skewed_receipt(line_items: DataFrame) -> Column:
    """Flag receipts larger than an average shuffle partition, along with others in the same hash bucket."""
    bucket = pmod(xxhash64("receipt_id"), RECEIPT_BUCKETS)
    bucket_sizes = dict(line_items.groupBy(bucket).count().collect())
    total = sum(bucket_sizes.values())
    threshold = total / RECEIPT_BUCKETS + max(
        total / get_shuffle_partitions(line_items.sparkSession), HOT_KEY_ROWS
    )
    return bucket.isin(
        [bucket_id for bucket_id, size in bucket_sizes.items() if size > threshold]
    )


def _sum_with_single_shuffle(sales: DataFrame, amount: Column) -> DataFrame:
    """Deduplicate and sum line items with a single shuffle and sort by receipt.

    Duplicates tie in the sort order, so only the first has a row number equal to its rank.
    """
    receipt_window = Window.partitionBy(*RECEIPT_COLUMNS)
    dedup_window = receipt_window.orderBy(
        *[name for name in sales.columns if name not in RECEIPT_COLUMNS]
    )
    return (
        sales.withColumns(
            {
                "_place": row_number().over(dedup_window),
                "_rank": rank().over(dedup_window),
            }
        )
        .filter("_place = _rank")
        .withColumns(
            {
                "amount": to_money(F.sum(amount).over(receipt_window)),
                "units": F.sum("quantity").over(receipt_window),
            }
        )
        .filter("_place = 1")
        .select(*RECEIPT_COLUMNS, "amount", "units")
    )


def _sum_with_two_shuffles(sales: DataFrame, amount: Column) -> DataFrame:
    """Deduplicate and sum in separate shuffles, so that no task has to process a whole receipt."""
    return (
        sales.distinct()
        .groupBy(*RECEIPT_COLUMNS)
        .agg(sum_money(amount).alias("amount"), F.sum("quantity").alias("units"))
    )


def receipts(line_items: DataFrame, one_shuffle: bool = False) -> DataFrame:
    """Return one row per receipt with its ``amount`` and ``units``, after deduplicating line items.

    ``one_shuffle`` returns the same rows in a different order, which can affect estimates and fitted
    clusters. It first scans ``receipt_id`` for skew; receipts too large for one task are still shuffled twice.
    """
    sales = line_items.filter(is_sale())
    amount = col("quantity") * col("unit_price")
    if not one_shuffle:
        return _sum_with_two_shuffles(sales, amount)
    is_skewed = _is_skewed_receipt(line_items)
    return union_all(
        _sum_with_single_shuffle(sales.filter(~is_skewed), amount),
        _sum_with_two_shuffles(sales.filter(is_skewed), amount),
    )


def compute_rfm_measures(line_items: DataFrame) -> DataFrame:
    """Compute recency, frequency and monetary value per known customer, as of the latest sale overall."""
    last_sale_date = period_start(F.max("sold_at"), "day")
    as_of_date = line_items.filter(is_sale()).agg(last_sale_date).scalar()
    return (
        receipts(line_items.filter(isnotnull("customer_id")))
        .groupBy("customer_id")
        .agg(
            last_sale_date.alias("last_day"),
            count("*").alias("frequency"),
            sum_money("amount").alias("monetary"),
            bool_or("is_member").alias("ever_member"),
        )
        .withColumn("recency_days", datediff(as_of_date, "last_day"))
        .select("customer_id", "recency_days", "frequency", "monetary", "ever_member")
    )


def add_rfm_scores(customers: DataFrame, num_levels: int = 5) -> DataFrame:
    """Add RFM scores from 1 to ``num_levels``, based on the share of customers who rank strictly lower.

    Exact ranks are only needed to find the lower bound of each score. Those few thresholds are
    then applied without a join. ``customers`` is read twice and should be materialised with ``pin``.
    """
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("frequency"),
        "m_score": col("monetary"),
    }
    values = unpivot_cases(
        customers,
        [],
        "score",
        {score: {"value": metric} for score, metric in metrics.items()},
    )
    threshold_exprs = [
        F.min(
            when(col("n_before") * num_levels >= col("n_total") * level, col("value"))
        )
        for level in range(1, num_levels)
    ]
    distribution = compute_distribution(values, "value", ["score"])
    thresholds = dict(
        distribution.groupBy("score")
        .agg(array_compact(array(*threshold_exprs)))
        .collect()
    )
    return customers.withColumns(
        {
            score: sum(
                (
                    (metric >= threshold).cast("int")
                    for threshold in thresholds.get(score, ())
                ),
                lit(1),
            )
            for score, metric in metrics.items()
        }
    )
