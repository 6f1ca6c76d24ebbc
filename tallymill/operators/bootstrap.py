"""Bootstrap confidence intervals for a difference in means, using one aggregation pass over the data."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    floor,
    log2,
    pandas_udf,
    signum,
    sort_array,
    struct,
    var_pop,
    when,
)

from tallymill.functions.values import ColumnOrName, column, ratio

BINS_PER_DOUBLING = 4


def _make_interval_function(n_resamples: int, seed: int):
    """Create a pandas UDF that computes confidence bounds from the control and treatment bins."""

    def resample_means(bins: Sequence[dict], rng: np.random.Generator) -> np.ndarray:
        n, mean, variance = (
            np.array([b[key] for b in bins]) for key in ("n", "mean", "variance")
        )
        sampled_counts = rng.multinomial(n.sum(), n / n.sum(), size=n_resamples)
        return (
            rng.normal(sampled_counts @ mean, np.sqrt(sampled_counts @ variance))
            / n.sum()
        )

    def compute_bounds(
        control: Sequence[dict], treatment: Sequence[dict]
    ) -> np.ndarray:
        rng = np.random.default_rng(seed)
        return np.percentile(
            resample_means(treatment, rng) - resample_means(control, rng), [2.5, 97.5]
        )

    @pandas_udf("array<double>")
    def compute_intervals(
        control_bins: pd.Series, treatment_bins: pd.Series
    ) -> pd.Series:
        return pd.Series(
            map(compute_bounds, control_bins, treatment_bins), dtype=object
        )

    return compute_intervals


def bootstrap_difference(
    df: DataFrame,
    treatment_col: ColumnOrName,
    value_col: ColumnOrName,
    group_cols: Sequence[str] = (),
    n_resamples: int = 10_000,
    seed: int = 0,
) -> DataFrame:
    """Compute the 95% percentile interval of treatment mean minus control mean, per group with both arms.

    Observations are first aggregated into log-scale bins about 19% wide, of which there can be only
    a few hundred. Each resample draws bin counts from a multinomial, equivalent to sampling rows
    with replacement, and adds Gaussian noise for the small within-bin variance. Outliers fall into
    their own bins, so the interval reflects the skewness of the data.
    """
    value_col = column(value_col)
    bin_index = floor(log2(F.abs(value_col)) * BINS_PER_DOUBLING)
    bins = (
        df.where(value_col.isNotNull())
        .groupBy(
            *group_cols,
            column(treatment_col).alias("treated"),
            signum(value_col),
            bin_index,
        )
        .agg(
            count("*").alias("n"),
            F.sum(value_col).alias("sum"),
            var_pop(value_col).alias("variance"),
        )
    )
    bin_stats = struct(ratio("sum", "n").alias("mean"), "n", "variance")
    agg_exprs = []
    for arm, in_arm in {"a": ~col("treated"), "b": col("treated")}.items():
        agg_exprs += [
            F.sum(when(in_arm, col("n"))).alias(f"n_{arm}"),
            F.sum(when(in_arm, col("sum"))).alias(f"sum_{arm}"),
            sort_array(collect_list(when(in_arm, bin_stats))).alias(f"bands_{arm}"),
        ]
    return (
        bins.groupBy(*group_cols)
        .agg(*agg_exprs)
        .dropna(subset=["n_a", "n_b"])
        .withColumn(
            "bounds", _make_interval_function(n_resamples, seed)("bands_a", "bands_b")
        )
        .select(
            *group_cols,
            "n_a",
            "n_b",
            (ratio("sum_b", "n_b") - ratio("sum_a", "n_a")).alias("difference"),
            col("bounds")[0].alias("ci_low"),
            col("bounds")[1].alias("ci_high"),
        )
    )
