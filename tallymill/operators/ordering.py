"""Exact ranks and percentiles without sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    lit,
    spark_partition_id,
    sqrt,
    when,
)

from tallymill.functions.values import ColumnOrName, column, group_key, ratio
from tallymill.sources.scratch import pin


def running_totals(
    rows: DataFrame,
    order: Sequence[ColumnOrName],
    weight_cols: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``<weight>_before`` (the sum over the group's preceding rows) and ``<weight>_total``.

    ``order`` must be unique within each group. Rows are range-partitioned to balance the load
    regardless of group size. Cumulative sums are computed per partition, then offset by the totals
    of the preceding partitions. The partitioned data is materialised because both steps must see
    the same partition boundaries.
    """
    repartitioned = rows.repartitionByRange(*by, *order)
    with_partition_ids = pin(
        repartitioned.withColumns(
            {"_slice": spark_partition_id(), "_keys": group_key(by)}
        )
    )
    group_window = Window.partitionBy("_keys")
    partition_sums = with_partition_ids.groupBy("_keys", "_slice").agg(
        *[F.sum(w).alias(w) for w in weight_cols]
    )
    offsets = partition_sums.select(
        "_keys",
        "_slice",
        *[
            (F.sum(w).over(group_window.orderBy("_slice")) - col(w)).alias(
                f"{w}_before"
            )
            for w in weight_cols
        ],
        *[F.sum(w).over(group_window).alias(f"{w}_total") for w in weight_cols],
    )
    cumulative_window = (
        Window.partitionBy(*by, "_slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        with_partition_ids.join(offsets, ["_keys", "_slice"])
        .withColumns(
            {
                f"{w}_before": col(f"{w}_before")
                + F.sum(w).over(cumulative_window)
                - col(w)
                for w in weight_cols
            }
        )
        .drop("_keys", "_slice")
    )


def add_row_numbers(
    rows: DataFrame, order: Sequence[ColumnOrName], by: Sequence[str] = ()
) -> DataFrame:
    """Add ``place``, the 1-based row number within each group."""
    running_counts = running_totals(
        rows.withColumn("_row", lit(1)), order, ["_row"], by
    )
    return running_counts.select(*rows.columns, (col("_row_before") + 1).alias("place"))


def top_k(
    rows: DataFrame, k: int, order: Sequence[ColumnOrName], by: Sequence[str]
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their row number in ``place``.

    Spark keeps only ``k`` rows per group in every task before it shuffles, for ``k`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000).
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return rows.withColumn("place", row_number).filter(col("place") <= k)


def compute_distribution(
    rows: DataFrame, value_col: ColumnOrName, by: Sequence[str] = ()
) -> DataFrame:
    """Return a frequency distribution with one row per group and distinct non-null numeric ``value``.

    Within each group, ``n`` counts the rows with that value, ``n_before`` the rows with a smaller
    value and ``n_total`` all non-null rows. ``mean`` is the group mean.
    """
    values = rows.select(*by, column(value_col).alias("value")).filter(
        isnotnull("value")
    )
    counts = values.groupBy(*by, "value").agg(
        count("*").alias("n"), (count("*") * col("value").cast("double")).alias("mass")
    )
    return running_totals(counts, ["value"], ["n", "mass"], by).select(
        *by,
        "value",
        "n",
        "n_before",
        "n_total",
        ratio("mass_total", "n_total").alias("mean"),
    )


def distribution_stddev() -> Column:
    """Aggregate ``compute_distribution`` output into the sample standard deviation (exactly 0 if constant)."""
    n = col("n")
    squared_deviations = when(
        n < col("n_total"), n * (col("value") - col("mean")) ** 2
    ).otherwise(0.0)
    return sqrt(ratio(F.sum(squared_deviations), F.sum(n) - 1))


def distribution_percentile(percent: int) -> Column:
    """Aggregate ``compute_distribution`` output into an exact, linearly interpolated percentile."""
    # Scale positions by 100 so that floating-point rounding cannot select the wrong value.
    position = (col("n_total") - 1) * percent
    first_position = col("n_before") * 100
    last_position = (col("n_before") + col("n") - 1) * 100
    lower = F.max(when(first_position <= position, col("value"))).cast("double")
    upper = F.min(when(last_position >= position, col("value"))).cast("double")
    return lower + (upper - lower) * (F.max(position) % 100 / 100)


def compute_percentiles(
    rows: DataFrame,
    value_col: ColumnOrName,
    percentiles: Mapping[str, int],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute exact percentiles for each group that has non-null values.

    ``percentiles`` maps output column names to integer percentages.
    """
    return (
        compute_distribution(rows, value_col, by)
        .groupBy(*by)
        .agg(
            *[
                distribution_percentile(percent).alias(name)
                for name, percent in percentiles.items()
            ]
        )
    )
