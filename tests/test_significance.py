"""Verify the hypothesis tests against their textbook definitions."""

import math
from itertools import product
from statistics import NormalDist, mean, stdev

import numpy as np
import pytest
from pytest import approx

from tallymill.operators import significance
from tallymill.operators.bootstrap import bootstrap_difference
from tallymill.operators.reshape import create_small_dataframe


@pytest.fixture
def samples(spark):
    def make_samples_df(control, treatment):
        rows = [(False, float(x)) for x in control] + [
            (True, float(x)) for x in treatment
        ]
        return create_small_dataframe(
            spark, rows, "treated boolean, x double"
        ).repartition(5)

    return make_samples_df


def test_mann_whitney_matches_pairwise_definition(samples, many_partitions):
    control = [1, 2, 2, 3, 5, 5, 5]
    treatment = [2, 4, 5, 6, 6]
    result = significance.mann_whitney_test(
        samples(control, treatment), "treated", "x"
    ).first()
    assert (
        result.u
        == sum((y > x) + (y == x) / 2 for x, y in product(control, treatment))
        == 25.5
    )
    tie_correction = (3**3 - 3) + (4**3 - 4) + (2**3 - 2)
    assert result.z == approx(
        (25.5 - 17.5) / math.sqrt(35 / 12 * (13 - tie_correction / (12 * 11)))
    )


def test_constant_samples_return_null_statistics(samples):
    constant_df = samples([0.1] * 37, [0.1] * 53)
    assert significance.mann_whitney_test(constant_df, "treated", "x").first().z is None
    assert significance.welch_test(constant_df, "treated", "x").first().t is None
    assert significance.normality_test(constant_df, "x").first().ks_distance is None


def test_welch_test_matches_manual_calculation(samples):
    result = significance.welch_test(
        samples([1, 3], [4, 8, 12]), "treated", "x"
    ).first()
    assert result.t == approx(6 / math.sqrt(1 + 16 / 3))
    assert result.dof == approx((19 / 3) ** 2 / (1 + (16 / 3) ** 2 / 2))


def test_proportion_test_agrees_with_chi_square(samples):
    df = samples([1] * 30 + [0] * 70, [1] * 45 + [0] * 75)
    z_test = significance.proportion_test(df, "treated", df.x == 1).first()
    chi_square_test = significance.independence_test(df, "treated", "x").first()
    assert (z_test.z**2, z_test.p_value) == approx(
        (chi_square_test.chi_square, chi_square_test.p_value)
    )


def test_chi_square_includes_empty_cells(spark):
    observed = np.array([[5, 0, 2], [1, 7, 0], [0, 3, 9]])
    expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / observed.sum()
    cells = [(i, j, int(n)) for (i, j), n in np.ndenumerate(observed) if n]
    df = create_small_dataframe(spark, cells, "i int, j int, n int")
    result = significance.independence_test(df, "i", "j", "n").first()
    assert (result.chi_square, result.dof) == approx(
        (((observed - expected) ** 2 / expected).sum(), 4)
    )


def test_ks_distance_checks_both_sides_of_each_ecdf_step(samples):
    values = [1, 2, 2, 2, 3, 4, 20]
    cdf = NormalDist(mean(values), stdev(values)).cdf
    distances = [
        abs(cdf(x) - (i + side) / len(values))
        for i, x in enumerate(values)
        for side in (0, 1)
    ]
    assert significance.normality_test(
        samples(values, []), "x"
    ).first().ks_distance == approx(max(distances))


def test_adjust_p_values_skips_nulls_and_adjusts_ties_equally(spark):
    p_values = [0.01, 0.01, None, 0.012, 0.6]
    p_values_df = create_small_dataframe(
        spark, enumerate(p_values), "id int, p_value double"
    )
    adjusted = sorted(significance.adjust_p_values(p_values_df).collect())
    assert [row.p_bonferroni for row in adjusted] == approx(
        [0.04, 0.04, None, 0.048, 1]
    )
    assert [row.p_holm for row in adjusted] == approx([0.04, 0.04, None, 0.04, 0.6])


@pytest.mark.parametrize("largest_order", [500, 200_000])
def test_bootstrap_matches_numpy_resampling(samples, largest_order):
    rng = np.random.default_rng(3)
    control = np.r_[np.zeros(400), rng.lognormal(5, 1, 100), -40]
    treatment = np.r_[np.zeros(300), rng.lognormal(5.2, 1, 100), largest_order]
    resampled_means = [
        rng.choice(sample, (20_000, len(sample))).mean(axis=1)
        for sample in (control, treatment)
    ]
    low, high = np.percentile(resampled_means[1] - resampled_means[0], [2.5, 97.5])

    result = bootstrap_difference(samples(control, treatment), "treated", "x").first()
    assert result.difference == approx(treatment.mean() - control.mean())
    assert (result.ci_low, result.ci_high) == approx(
        (low, high), abs=0.04 * (high - low)
    )


def test_bootstrap_returns_no_rows_when_one_group_is_empty(samples):
    assert bootstrap_difference(samples([1, 2], []), "treated", "x").collect() == []


def test_paired_test_matches_manual_calculation(spark):
    pairs_df = create_small_dataframe(
        spark, [(1.0, 2.0), (5.0, 8.0), (9.0, None)], "a double, b double"
    )
    # The paired differences 1 and 3 give t = 2; with one degree of freedom, t follows the Cauchy distribution.
    expected = (2, 3, 5, 2, 2, 1 - 2 * math.atan(2) / math.pi)
    assert significance.paired_test(pairs_df, "a", "b").first() == approx(expected)
