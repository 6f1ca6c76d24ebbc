"""Data profiling: one row of summary statistics per column."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    length,
    lit,
    struct,
    when,
    xxhash64,
)

from tallymill.functions.sketches import SKETCH_BITS, merger
from tallymill.functions.values import coalesce_zero, ratio
from tallymill.operators.joins import union_all
from tallymill.operators.reshape import create_small_dataframe, unpivot_cases


def _aggregate_per_column(
    df: DataFrame, build_metrics: Callable[[str], Mapping[str, Column]], *by: str
) -> DataFrame:
    """Aggregate all non-grouping columns in one scan, returning one row per column and group."""
    row_count = count("*")
    profiles = [
        struct(
            lit(name).alias("column_name"),
            row_count.alias("row_count"),
            (row_count - count(name)).alias("null_count"),
            *[
                metric.alias(metric_name)
                for metric_name, metric in build_metrics(name).items()
            ],
        )
        for name in df.columns
        if name not in by
    ]
    return (
        df.groupBy(*by)
        .agg(array(*profiles).alias("profiles"))
        .select(inline("profiles"))
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's row, null and exact distinct counts, and its min and max as strings."""

    def build_min_max(name: str) -> dict[str, Column]:
        return {
            "min_value": F.min(name).cast("string"),
            "max_value": F.max(name).cast("string"),
        }

    # Count distinct values separately: combined with string min/max, Spark would sort the rows once per column.
    string_values = {name: {"value": col(name).cast("string")} for name in df.columns}
    distinct_counts = (
        unpivot_cases(df, [], "column_name", string_values)
        .groupBy("column_name")
        .agg(count_distinct("value").alias("distinct_count"))
    )
    return (
        _aggregate_per_column(df, build_min_max)
        .join(distinct_counts, "column_name", "left")
        .select(
            "column_name",
            "row_count",
            "null_count",
            ratio("null_count", "row_count").alias("null_share"),
            coalesce_zero("distinct_count").alias("distinct_count"),
            "min_value",
            "max_value",
        )
    )


def approx_profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's row, null and approximate distinct counts, and its maximum string length.

    Shuffles HyperLogLog sketches instead of the values themselves.
    """

    def build_approx_metrics(name: str) -> dict[str, Column]:
        is_string = (name, "string") in df.dtypes
        return {
            # Hash first so the sketch accepts any type and counts empty strings, which it would otherwise skip.
            "sketch": hll_sketch_agg(
                when(isnotnull(name), xxhash64(name)), SKETCH_BITS
            ),
            "max_length": F.max(length(name)) if is_string else lit(None).cast("int"),
        }

    column_names_df = create_small_dataframe(
        df.sparkSession, zip(df.columns), "column_name string"
    )
    return (
        union_all(
            _aggregate_per_column(
                df.withColumn("_merger", merger()), build_approx_metrics, "_merger"
            ),
            column_names_df,
        )
        .groupBy("column_name")
        .agg(
            coalesce_zero(F.sum("row_count")).alias("row_count"),
            coalesce_zero(F.sum("null_count")).alias("null_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_estimate"),
            F.max("max_length").alias("max_length"),
        )
    )
