"""Test tail probabilities against closed forms and published table values."""

import math

import pytest

from tallymill.functions import distributions as d
from tallymill.operators.reshape import create_small_dataframe

STATISTICS = [0.0, 1e-9, 0.01, -0.5, 1.0, 1.959964, -3.0, 6.0, 12.0, 30.0]


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression, xs, dof=1.0):
        df = create_small_dataframe(
            spark, [(x, float(dof)) for x in xs], "x double, dof double"
        )
        return [row[0] for row in df.select(expression).collect()]

    return evaluate_expression


def strict_approx(values):
    return pytest.approx(values, rel=1e-11, abs=0)


def normal_tail(z):
    return math.erfc(abs(z) / math.sqrt(2))


def test_normal_tail_retains_precision_at_extreme_values(evaluate):
    assert evaluate(d.normal_two_sided_p_value("x"), STATISTICS) == strict_approx(
        [*map(normal_tail, STATISTICS)]
    )


def test_normal_cdf(evaluate):
    xs = [*STATISTICS, -1e6, 1e6]
    expected = [math.erfc(-x / math.sqrt(2)) / 2 for x in xs]
    assert evaluate(d.normal_cdf("x"), xs) == pytest.approx(expected, abs=1e-15)


@pytest.mark.parametrize(
    "dof, tail",
    [
        (1, lambda t: 2 / math.pi * math.atan2(1, abs(t))),
        (2, lambda t: 1 - abs(t) / math.sqrt(2 + t * t)),
        (1e18, normal_tail),
    ],
)
def test_student_t_tail_matches_closed_forms(evaluate, dof, tail):
    actual = evaluate(d.student_two_sided_p_value("x", "dof"), STATISTICS, dof)
    assert actual == strict_approx([*map(tail, STATISTICS)])


@pytest.mark.parametrize(
    "dof, critical", [(5, 2.570582), (30, 2.042272), (1000, 1.962339)]
)
def test_student_t_five_percent_critical_values(evaluate, dof, critical):
    assert evaluate(d.student_two_sided_p_value("x", "dof"), [critical], dof) == [
        pytest.approx(0.05, abs=1e-7)
    ]


@pytest.mark.parametrize(
    "dof, critical", [(1, 3.841459), (2, 5.991465), (9, 16.918978), (1000, 1074.679449)]
)
def test_chi_square_five_percent_critical_values(spark, evaluate, dof, critical):
    tail = d.chi_square_tail("x", "dof")
    assert evaluate(tail, [0.0, critical, 1e7], dof) == pytest.approx(
        [1, 0.05, 0], abs=1e-7
    )


def test_kolmogorov_tail(evaluate):
    actual = evaluate(d.kolmogorov_tail("x"), [0.0, 0.11, 0.8275736, 1.3580986, 50.0])
    assert actual == pytest.approx([1, 1, 0.5, 0.05, 0], abs=1e-6)


def test_null_statistics_return_null(spark, evaluate):
    expressions = [
        d.normal_two_sided_p_value("x"),
        d.normal_cdf("x"),
        d.student_two_sided_p_value("x", "dof"),
        d.chi_square_tail("x", "dof"),
        d.kolmogorov_tail("x"),
    ]
    assert [evaluate(expression, [None], dof=4) for expression in expressions] == [
        [None]
    ] * 5
