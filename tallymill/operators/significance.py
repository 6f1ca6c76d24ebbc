"""Hypothesis tests computed from a few Spark aggregates per group.

The two-sample tests take a boolean ``treated``. Columns ending in ``_b`` describe the rows where
it is true, those ending in ``_a`` the rows where it is false, and a positive statistic favours ``b``.
Tests are two-sided and use no continuity correction. Undefined results are null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    nullif,
    rank,
    row_number,
    sqrt,
    when,
)

from tallymill.functions.distributions import (
    Z_95,
    chi_square_tail,
    kolmogorov_tail,
    normal_cdf,
    normal_two_sided_p_value,
    student_two_sided_p_value,
)
from tallymill.functions.values import (
    ColumnOrName,
    column,
    group_key,
    coalesce_zero,
    ratio,
    sample_variance,
)
from tallymill.operators.joins import LookupTable
from tallymill.operators.ordering import (
    compute_distribution,
    running_totals,
    distribution_stddev,
)

ALPHA = 0.05


def is_significant(p_value: ColumnOrName = "p_value") -> Column:
    return column(p_value) < ALPHA


def _confidence_interval(standard_error: Column) -> dict[str, Column]:
    """Return the bounds of the 95% confidence interval around the ``difference`` column."""
    margin = standard_error * Z_95
    return {"ci_low": col("difference") - margin, "ci_high": col("difference") + margin}


def proportion_test(
    df: DataFrame, treated: ColumnOrName, success: ColumnOrName, by: Sequence[str] = ()
) -> DataFrame:
    """Run a pooled two-proportion z-test, with an unpooled confidence interval for the difference."""
    treated = column(treated)
    success = column(success)
    counts = df.groupBy(*by).agg(
        count_if(~treated).alias("n_a"),
        count_if(treated).alias("n_b"),
        count_if(~treated & success).alias("hits_a"),
        count_if(treated & success).alias("hits_b"),
    )
    rate_a = col("rate_a")
    rate_b = col("rate_b")
    pooled_rate = col("pooled_rate")

    def standard_error(p_a: Column, p_b: Column) -> Column:
        return sqrt(ratio(p_a * (1 - p_a), "n_a") + ratio(p_b * (1 - p_b), "n_b"))

    return (
        counts.withColumns(
            {
                "rate_a": ratio("hits_a", "n_a"),
                "rate_b": ratio("hits_b", "n_b"),
                "pooled_rate": ratio(
                    col("hits_a") + col("hits_b"), col("n_a") + col("n_b")
                ),
            }
        )
        .withColumn("difference", rate_b - rate_a)
        .withColumn("z", ratio("difference", standard_error(pooled_rate, pooled_rate)))
        .withColumns(
            {
                "p_value": normal_two_sided_p_value("z"),
                **_confidence_interval(standard_error(rate_a, rate_b)),
            }
        )
    )


def welch_test(
    df: DataFrame,
    treated: ColumnOrName,
    value_col: ColumnOrName,
    by: Sequence[str] = (),
) -> DataFrame:
    """Run Welch's t-test of two means. Requires at least two observations per sample and non-zero variance."""
    treated = column(treated)
    value_col = column(value_col).cast("double")
    samples = {"a": when(~treated, value_col), "b": when(treated, value_col)}
    moments = df.groupBy(*by).agg(
        *[count(x).alias(f"n_{suffix}") for suffix, x in samples.items()],
        *[avg(x).alias(f"mean_{suffix}") for suffix, x in samples.items()],
        *[
            ratio(sample_variance(x), count(x)).alias(f"_noise_{suffix}")
            for suffix, x in samples.items()
        ],
    )
    squared_se_a = col("_noise_a")
    squared_se_b = col("_noise_b")
    standard_error = nullif(sqrt(squared_se_a + squared_se_b), lit(0.0))
    dof = ratio(
        (squared_se_a + squared_se_b) ** 2,
        ratio(squared_se_a**2, col("n_a") - 1) + ratio(squared_se_b**2, col("n_b") - 1),
    )
    return (
        moments.withColumn("difference", col("mean_b") - col("mean_a"))
        .withColumns({"t": ratio("difference", standard_error), "dof": dof})
        .withColumns(
            {
                "p_value": student_two_sided_p_value("t", "dof"),
                **_confidence_interval(standard_error),
            }
        )
        .drop("_noise_a", "_noise_b")
    )


def paired_test(
    df: DataFrame, a_col: str, b_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Run a paired t-test on ``b_col - a_col``, over rows where both are non-null."""
    difference = col(b_col) - col(a_col)
    return (
        df.filter(difference.isNotNull())
        .groupBy(*by)
        .agg(
            count("*").alias("n"),
            avg(a_col).alias("mean_a"),
            avg(b_col).alias("mean_b"),
            avg(difference).alias("difference"),
            ratio(
                avg(difference), sqrt(ratio(sample_variance(difference), count("*")))
            ).alias("t"),
        )
        .withColumn(
            "p_value", student_two_sided_p_value("t", nullif(col("n") - 1, lit(0)))
        )
    )


def compute_mann_whitney_u(
    df: DataFrame,
    treated: ColumnOrName,
    value_col: ColumnOrName,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the Mann-Whitney U statistic without cross-joining the two samples.

    ``u`` counts the (``a``, ``b``) pairs where ``b`` is greater, with ties counting as 0.5.
    ``superiority`` is its share of all pairs (the ROC AUC of ``value_col`` as a score for
    ``treated``) and ``z`` is its tie-corrected z-score.
    """
    treated = column(treated)
    counts = (
        df.filter(treated.isNotNull() & column(value_col).isNotNull())
        .groupBy(*by, column(value_col).alias("value"))
        .agg(count_if(~treated).alias("a"), count_if(treated).alias("b"))
    )
    count_a = col("a").cast("double")
    count_b = col("b").cast("double")
    tie_size = count_a + count_b
    total_count = col("a_total") + col("b_total")
    group_stats = (
        running_totals(counts, ["value"], ["a", "b"], by)
        .groupBy(*by)
        .agg(
            coalesce_zero(F.sum("a")).alias("n_a"),
            coalesce_zero(F.sum("b")).alias("n_b"),
            ratio(F.sum(count_a * col("value")), F.sum("a")).alias("mean_a"),
            ratio(F.sum(count_b * col("value")), F.sum("b")).alias("mean_b"),
            coalesce_zero(F.sum(count_b * (col("a_before") + count_a / 2))).alias("u"),
            # Tie correction: n^3 - sum(tie_size^3), in a form that is exactly 0 if all values tie.
            F.sum(tie_size * (total_count - tie_size) * (total_count + tie_size)).alias(
                "_untied"
            ),
        )
    )
    num_pairs = col("n_a").cast("double") * col("n_b")
    n = (col("n_a") + col("n_b")).cast("double")
    u_stddev = sqrt(ratio(num_pairs * col("_untied"), 12 * n * (n - 1)))
    return group_stats.withColumns(
        {
            "superiority": ratio("u", num_pairs),
            "z": ratio(col("u") - num_pairs / 2, u_stddev),
        }
    ).drop("_untied")


def mann_whitney_test(
    df: DataFrame,
    treated: ColumnOrName,
    value_col: ColumnOrName,
    by: Sequence[str] = (),
) -> DataFrame:
    """Run ``compute_mann_whitney_u`` and add its p-value. Unlike a t-test, this is robust to outliers."""
    return compute_mann_whitney_u(df, treated, value_col, by).withColumn(
        "p_value", normal_two_sided_p_value("z")
    )


def independence_test(
    df: DataFrame,
    first_col: str,
    second_col: str,
    weight_col: ColumnOrName | None = None,
) -> DataFrame:
    """Run Pearson's chi-square test of independence on two categorical columns.

    Returns a single row that also includes Cramer's V.
    """
    observed = count("*") if weight_col is None else F.sum(weight_col)
    contingency_table = (
        df.groupBy(first_col, second_col)
        .agg(observed.alias("observed"))
        .filter("observed > 0")
    )
    row_window = Window.partitionBy(first_col)
    column_window = Window.partitionBy(second_col)
    with_marginals = contingency_table.withColumns(
        {
            "n": contingency_table.agg(F.sum("observed")).scalar(),
            "row_total": F.sum("observed").over(row_window),
            "column_total": F.sum("observed").over(column_window),
            "opens_row": row_number().over(row_window.orderBy(second_col)) == 1,
            "opens_column": row_number().over(column_window.orderBy(first_col)) == 1,
        }
    ).withColumn("absent", col("n") - F.sum("column_total").over(row_window))
    expected = col("row_total") * ratio("column_total", "n")
    # Each empty cell contributes its expected count. Within a table row, these sum to row_total * absent / n.
    empty_cell_term = col("observed") * ratio("absent", "n")
    totals = with_marginals.agg(
        coalesce_zero(F.sum("observed")).alias("n"),
        count_if("opens_row").alias("first_levels"),
        count_if("opens_column").alias("second_levels"),
        F.sum((col("observed") - expected) ** 2 / expected + empty_cell_term).alias(
            "chi_square"
        ),
    )
    min_levels = least("first_levels", "second_levels")
    return totals.withColumns(
        {
            "chi_square": when(min_levels > 1, col("chi_square")),
            "dof": when(
                min_levels > 1, (col("first_levels") - 1) * (col("second_levels") - 1)
            ),
        }
    ).withColumns(
        {
            "p_value": chi_square_tail("chi_square", "dof"),
            "cramers_v": sqrt(ratio("chi_square", col("n") * (min_levels - 1))),
        }
    )


def normality_test(
    df: DataFrame, value_col: ColumnOrName, by: Sequence[str] = ()
) -> DataFrame:
    """Run a Kolmogorov-Smirnov test against a normal distribution fitted to the sample.

    The p-value ignores that the mean and standard deviation were estimated from the same sample,
    so it is only indicative.
    """
    distribution = compute_distribution(
        df.withColumn("group", group_key(by)), value_col, ["group"]
    )
    fitted_params = distribution.groupBy("group").agg(
        F.max("mean").alias("mean"), distribution_stddev().alias("stddev")
    )
    distribution = LookupTable(fitted_params, ["group"]).join(distribution.drop("mean"))
    distribution = distribution.withColumn(
        "normal", normal_cdf(ratio(col("value") - col("mean"), "stddev"))
    )
    cdf_distance = greatest(
        col("normal") - ratio("n_before", "n_total"),
        ratio(col("n_before") + col("n"), "n_total") - col("normal"),
    )
    return (
        distribution.groupBy(
            *[col("group")[key].alias(key) for key in by], "mean", "stddev"
        )
        .agg(F.sum("n").alias("n"), F.max(cdf_distance).alias("ks_distance"))
        .withColumn("p_value", kolmogorov_tail(col("ks_distance") * sqrt("n")))
    )


def adjust_p_values(
    test_results: DataFrame, family_cols: Sequence[str] = ()
) -> DataFrame:
    """Add the adjusted p-values ``p_bonferroni`` and ``p_holm`` to a DataFrame with one row per test.

    Tests with a null ``p_value`` don't count towards the size of their family.
    """
    p = col("p_value")
    family_window = Window.partitionBy(*family_cols, p.isNull())
    ordered_window = family_window.orderBy(p)
    family_size = count(p).over(family_window)

    def cap_at_one(value: Column) -> Column:
        return when(p.isNotNull(), least(value, lit(1.0)))

    return test_results.withColumns(
        {
            "p_bonferroni": cap_at_one(family_size * p),
            "p_holm": (family_size - rank().over(ordered_window) + 1) * p,
        }
    ).withColumn("p_holm", cap_at_one(F.max("p_holm").over(ordered_window)))
