"""Exploratory summary statistics for describe tables, box plots and heat maps."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    covar_pop,
    explode,
    floor,
    getbit,
    greatest,
    grouping_id,
    isnull,
    least,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    stddev_pop,
    struct,
    try_element_at,
    when,
)

from tallymill.functions.values import (
    ColumnOrName,
    column,
    group_key,
    coalesce_zero,
    ratio,
)
from tallymill.operators.joins import LookupTable
from tallymill.operators.ordering import (
    compute_distribution,
    distribution_percentile,
    compute_percentiles,
    distribution_stddev,
)
from tallymill.operators.reshape import create_small_dataframe

QUARTILES = {"q1": 25, "median": 50, "q3": 75}
TOTAL_LABEL = "ALL"


def describe(
    df: DataFrame, value_col: ColumnOrName, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ``count``, ``mean``, ``stddev``, ``min``, exact quartiles and ``max`` of non-null values."""
    return (
        compute_distribution(df, value_col, group_cols)
        .groupBy(*group_cols)
        .agg(
            F.sum("n").alias("count"),
            F.max("mean").alias("mean"),
            distribution_stddev().alias("stddev"),
            F.min("value").cast("double").alias("min"),
            *[
                distribution_percentile(percent).alias(name)
                for name, percent in QUARTILES.items()
            ],
            F.max("value").cast("double").alias("max"),
        )
    )


def histogram(
    df: DataFrame,
    value_col: ColumnOrName,
    start: float,
    width: float,
    num_bins: int,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute the ``count`` and ``share`` of non-null values per bin, including empty bins.

    Bins 1 to ``num_bins`` begin at ``start``, are ``width`` wide and include their lower edge.
    Bin 0 is the underflow bin and bin ``num_bins + 1`` is the overflow bin.
    """
    value_col = column(value_col)
    bin_col = col("bin_no")
    bin_expr = greatest(
        lit(0), least(floor((value_col - start) / width) + 1, lit(num_bins + 1))
    )
    counts = (
        df.filter(value_col.isNotNull())
        .groupBy(*group_cols, bin_expr.cast("int").alias("bin_no"))
        .count()
    )
    groups = counts.groupBy(*group_cols).agg(
        map_from_entries(collect_list(struct("bin_no", "count"))).alias("counts"),
        F.sum("count").alias("total"),
    )
    bin_count = coalesce_zero(try_element_at("counts", bin_col))
    return groups.withColumn(
        "bin_no", explode(sequence(lit(0), lit(num_bins + 1)))
    ).select(
        *group_cols,
        bin_col,
        when(bin_col > 0, (bin_col - 1) * width + start).alias("from_value"),
        when(bin_col <= num_bins, bin_col * width + start).alias("to_value"),
        bin_count.alias("count"),
        ratio(bin_count, "total").alias("share"),
    )


def flag_outliers(
    df: DataFrame, value_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add per-group quartiles and an ``outlier`` flag, dropping rows with a null value.

    The flag is ``low`` or ``high`` for values more than 1.5 IQR below Q1 or above Q3, otherwise null.
    """
    value = col(value_col)
    non_null_df = df.filter(value.isNotNull()).withColumn(
        "_group", group_key(group_cols)
    )
    quartiles = LookupTable(
        compute_percentiles(non_null_df, value_col, QUARTILES, ["_group"]), ["_group"]
    )
    iqr_margin = (col("q3") - col("q1")) * 1.5
    outlier = when(value < col("q1") - iqr_margin, "low").when(
        value > col("q3") + iqr_margin, "high"
    )
    return quartiles.join(non_null_df).withColumn("outlier", outlier).drop("_group")


def compute_box_plot_stats(
    flagged_df: DataFrame, value_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Aggregate the output of ``flag_outliers`` into quartiles, whiskers and outlier counts."""
    inlier_value = when(isnull("outlier"), col(value_col))
    return flagged_df.groupBy(*group_cols).agg(
        count("*").alias("count"),
        *[F.max(name).alias(name) for name in QUARTILES],
        F.min(inlier_value).alias("low_whisker"),
        F.max(inlier_value).alias("high_whisker"),
        count_if(col("outlier") == "low").alias("low_outliers"),
        count_if(col("outlier") == "high").alias("high_outliers"),
    )


def shares(df: DataFrame, category_cols: Sequence[str]) -> DataFrame:
    """Compute ``count``, ``share_of_all`` and ``share_of_<category>`` per combination of categories."""
    counts = df.groupBy(*category_cols).count()
    totals = {
        name: F.sum("count").over(Window.partitionBy(name)) for name in category_cols
    }
    totals = {"all": counts.agg(F.sum("count")).scalar(), **totals}
    return counts.withColumns(
        {f"share_of_{name}": ratio("count", total) for name, total in totals.items()}
    )


def build_crosstab(
    df: DataFrame,
    group_cols: Sequence[ColumnOrName],
    pivot_col: ColumnOrName,
    pivot_values: Mapping[str, object],
) -> DataFrame:
    """Pivot row counts on ``pivot_col``; ``pivot_values`` maps output column names to the values to count."""
    return df.groupBy(*group_cols).agg(
        *[
            count_if(column(pivot_col) == value).alias(name)
            for name, value in pivot_values.items()
        ]
    )


def aggregate_with_subtotals(
    df: DataFrame, dimensions: Sequence[str], *measures: Column
) -> DataFrame:
    """Aggregate over a cube of string dimensions, labelling rolled-up dimensions ``ALL``.

    ``total_level`` is a bitmask of the rolled-up dimensions, with the last dimension as the lowest bit.
    """
    cube = df.cube(*dimensions).agg(
        grouping_id().cast("int").alias("total_level"), *measures
    )
    labels = {
        name: when(getbit("total_level", lit(bit)) == 1, TOTAL_LABEL).otherwise(
            col(name)
        )
        for bit, name in enumerate(reversed(dimensions))
    }
    other_cols = [name for name in cube.columns if name != "total_level"]
    return cube.withColumns(labels).select("total_level", *other_cols)


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each column pair over the rows where both are non-null."""
    sorted_cols = sorted(columns)
    points = (
        df.select(
            array(*[col(name).cast("double") for name in sorted_cols]).alias("values")
        )
        .select("values", posexplode("values").alias("b", "y"))
        .select("b", "y", posexplode(F.slice("values", 1, col("b"))).alias("a", "x"))
        .dropna()
    )
    both_have_variance = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    coefficient = ratio(covar_pop("x", "y"), stddev_pop("x") * stddev_pop("y"))
    correlations = points.groupBy("a", "b").agg(
        count("*").alias("pair_rows"),
        when(both_have_variance, coefficient).alias("correlation"),
    )
    column_pairs = create_small_dataframe(
        df.sparkSession,
        [
            (*first, *second)
            for first, second in combinations(enumerate(sorted_cols), 2)
        ],
        "a int, column_a string, b int, column_b string",
    )
    return (
        column_pairs.join(correlations, ["a", "b"], "left")
        .fillna({"pair_rows": 0})
        .drop("a", "b")
    )
