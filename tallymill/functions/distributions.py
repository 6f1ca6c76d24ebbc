"""Tail probabilities for hypothesis tests, which Spark SQL lacks. Null inputs return null."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    cosh,
    exp,
    least,
    lit,
    log,
    log1p,
    sequence,
    sqrt,
    struct,
    when,
)

from tallymill.functions.values import ColumnOrName, column

# Standard normal quantiles for a two-sided 95% interval and for 80% power.
Z_95 = 1.959964
Z_POWER_80 = 0.841621

# Hart's rational approximation of the normal tail (Computer Approximations, 1968):
# coefficients of the numerator and the denominator, highest power first.
HART_NUMERATOR = (
    0.0352624965998911,
    0.700383064443688,
    6.37396220353165,
    33.912866078383,
    112.079291497871,
    221.213596169931,
    220.206867912376,
)
HART_DENOMINATOR = (
    0.0883883476483184,
    1.75566716318264,
    16.064177579207,
    86.7807322029461,
    296.564248779674,
    637.333633378831,
    793.826512519948,
    440.413735824752,
)


def _sum_probability_series(num_terms: int, term: Callable[[Column], Column]) -> Column:
    """Sum ``term(k)`` for k from 1 to ``num_terms``, capping the resulting probability at 1."""
    return aggregate(
        sequence(lit(1), lit(num_terms)),
        lit(0.0),
        lambda acc, k: acc + term(k),
        _cap_at_one,
    )


def _cap_at_one(p: Column) -> Column:
    return when(p > 1, 1.0).otherwise(p)


def _craig_integral(
    kernel: Callable[[Column], Column], inverse_peak_width: Column
) -> Column:
    """Evaluate ``2/pi * integral of kernel(cosh s) / cosh s`` over positive s (Craig, 1991).

    The integrand is smooth and even, so the midpoint rule reaches double precision once its step
    is smaller than the width of the peak at 0, about ``1 / inverse_peak_width``.
    """
    step = 1 / (8 + 2 * inverse_peak_width)

    def midpoint_term(k: Column) -> Column:
        cosh_s = cosh((k - 0.5) * step)
        return kernel(cosh_s) / cosh_s * step * (2 / math.pi)

    return _sum_probability_series(300, midpoint_term)


def normal_two_sided_p_value(z: ColumnOrName) -> Column:
    z = column(z)
    return _craig_integral(lambda cosh_s: exp(F.pow(z * cosh_s, 2) / -2), F.abs(z))


def student_two_sided_p_value(t: ColumnOrName, dof: ColumnOrName) -> Column:
    """Return the two-sided Student's t p-value; ``dof`` may be fractional and as large as any row count."""
    t, dof = column(t), column(dof)
    return _craig_integral(
        lambda cosh_s: exp(log1p(F.pow(t * cosh_s, 2) / dof) * dof / -2),
        least(F.abs(t), sqrt(dof)),
    )


def chi_square_tail(statistic: ColumnOrName, dof: ColumnOrName) -> Column:
    """Compute the upper tail for integer ``dof`` using its finite series (Abramowitz and Stegun, 26.4)."""
    statistic, dof = column(statistic), column(dof).cast("int")
    half_stat, is_odd = statistic / 2, dof % 2 == 1
    initial_state = struct(
        when(is_odd, normal_two_sided_p_value(sqrt(statistic)))
        .otherwise(0.0)
        .alias("tail"),
        (
            when(is_odd, log(half_stat) / 2 - math.lgamma(1.5)).otherwise(0.0)
            - half_stat
        ).alias("log_term"),
    )

    def add_series_term(state: Column, current_dof: Column) -> Column:
        return struct(
            (state["tail"] + exp(state["log_term"])).alias("tail"),
            (state["log_term"] + log(statistic / current_dof)).alias("log_term"),
        )

    dof_steps = F.filter(
        sequence(dof % 2, dof, lit(2)), lambda current_dof: current_dof > 1
    )
    tail = aggregate(
        dof_steps,
        initial_state,
        add_series_term,
        lambda state: _cap_at_one(state["tail"]),
    )
    return when(dof > 0, when(statistic <= 0, 1.0).otherwise(tail))


def kolmogorov_tail(x: ColumnOrName) -> Column:
    """Compute the upper tail of Kolmogorov's limiting distribution; below 0.1 it is 1 to machine precision."""
    x = column(x)
    tail = _sum_probability_series(
        100, lambda k: (k % 2 * 4 - 2) * exp(-2 * F.pow(k * x, 2))
    )
    return when(x < 0.1, 1.0).otherwise(tail)


def _evaluate_polynomial(coefficients: Sequence[float], x: Column) -> Column:
    return reduce(lambda acc, coefficient: acc * x + coefficient, coefficients)


def normal_cdf(z: ColumnOrName) -> Column:
    """Approximate the standard normal CDF to within 1e-15. Cheap enough to apply to every row."""
    z = column(z)
    x = F.abs(z)
    tail = (
        exp(x * x / -2)
        * _evaluate_polynomial(HART_NUMERATOR, x)
        / _evaluate_polynomial(HART_DENOMINATOR, x)
    )
    return when(z > 0, 1 - tail).otherwise(tail)
