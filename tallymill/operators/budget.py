"""Allocate an advertising budget across channels with diminishing returns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    exp,
    explode,
    greatest,
    least,
    lit,
    log,
    regr_sxx,
    regr_sxy,
    sequence,
    struct,
    when,
)

from tallymill.functions.values import coalesce_zero, ratio
from tallymill.operators.reshape import create_small_dataframe
from tallymill.sources.scratch import pin

# The prior assumes revenue grows with the square root of spend. It has the same weight as one
# month whose spend differs from the channel's typical spend by a factor of e.
PRIOR_ELASTICITY = 0.5
PRIOR_WEIGHT = 1.0
ELASTICITY_RANGE = (0.1, 0.9)
# A curve's basis is "prior" if the sum of squared deviations of log spend is below this threshold.
MIN_FIT_EVIDENCE = 0.05

# The grid covers marginal returns from e^-20 to e^20; a level is the exponent in thousandths.
MAX_LEVEL = 20_000


def _clip(value: Column, low: float, high: float) -> Column:
    return least(greatest(value, lit(low)), lit(high))


def fit_response_curves(history_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Fit ``revenue = current_revenue * (spend / current_spend) ^ elasticity`` for each current channel.

    ``current_df`` has each ``channel``'s ``current_spend``. ``history_df`` has one row per channel and
    month with its ``spend`` and resulting ``revenue``, which is a forecast unless ``is_matured`` is
    true. The curve's scale uses all months with spend; a channel with none falls back to the mean
    return of the others. Elasticity is the log-log slope over matured months, shrunk towards the
    prior when spend has little variance. Its ``basis`` is ``fitted``, ``prior``, or ``clipped`` if
    ``fitted_elasticity`` is outside ``ELASTICITY_RANGE``.
    """
    paid_months = pin(history_df.filter(col("spend") > 0))
    log_spend = when(col("is_matured"), log("spend"))
    log_revenue = log("revenue")
    mean_return = ratio(F.sum("revenue"), F.sum("spend"))
    channel_stats = paid_months.groupBy("channel").agg(
        count_if("is_matured").cast("int").alias("matured_months"),
        avg(col("spend").cast("double")).alias("usual_spend"),
        mean_return.alias("usual_return"),
        regr_sxy(log_revenue, log_spend).alias("covariation"),
        regr_sxx(log_revenue, log_spend).alias("variation"),
    )
    sxx = coalesce_zero("variation")
    current_spend = col("current_spend").cast("double")
    slope = (coalesce_zero("covariation") + PRIOR_WEIGHT * PRIOR_ELASTICITY) / (
        sxx + PRIOR_WEIGHT
    )
    elasticity = _clip(slope, *ELASTICITY_RANGE)
    baseline_spend = coalesce("usual_spend", current_spend)
    baseline_return = greatest(
        coalesce("usual_return", paid_months.agg(mean_return).scalar()), lit(0.0)
    )
    basis = (
        when(slope != elasticity, "clipped")
        .when(sxx < MIN_FIT_EVIDENCE, "prior")
        .otherwise("fitted")
    )
    return current_df.join(channel_stats, "channel", "left").select(
        "channel",
        coalesce_zero("matured_months").alias("matured_months"),
        basis.alias("basis"),
        slope.alias("fitted_elasticity"),
        elasticity.alias("elasticity"),
        current_spend.alias("current_spend"),
        (
            baseline_return
            * baseline_spend
            * (current_spend / baseline_spend) ** elasticity
        ).alias("current_revenue"),
    )


def _build_spend_grid(curves: DataFrame, max_change: float) -> DataFrame:
    """Compute each channel's ``spend`` at every marginal return ``level``; the endpoints map to the spend limits."""
    current_spend = col("current_spend")
    elasticity = col("elasticity")
    level = col("level")
    marginal_return = elasticity * col("current_revenue") / current_spend
    multiplier = (
        when(level == -MAX_LEVEL, max_change)
        .when(level == MAX_LEVEL, 1 / max_change)
        .otherwise((marginal_return / exp(level / 1000)) ** (1 / (1 - elasticity)))
    )
    grid = curves.withColumn(
        "level", explode(sequence(lit(-MAX_LEVEL), lit(MAX_LEVEL)))
    )
    return grid.withColumn(
        "spend", current_spend * _clip(multiplier, 1 / max_change, max_change)
    )


def _interpolation_weights(grid: DataFrame, budget: float | None) -> dict[int, float]:
    """Return interpolation weights for the two levels whose totals bracket the budget, or for the nearest level."""
    target = F.sum("current_spend") if budget is None else lit(budget)
    totals = grid.groupBy("level").agg((F.sum("spend") - target).alias("excess"))
    grid_point = struct("level", "excess")
    reaches_target = col("excess") >= 0
    over, under = totals.agg(
        F.max(when(reaches_target, grid_point)),
        F.min(when(~reaches_target, grid_point)),
    ).first()
    if not (over and under):
        return {bound.level: 1.0 for bound in (over, under) if bound}
    weight = under.excess / (under.excess - over.excess)
    return {over.level: weight, under.level: 1 - weight}


def allocate_spend(
    curves: DataFrame, budget: float | None = None, max_change: float = 2.0
) -> DataFrame:
    """Add the revenue-maximizing ``recommended_spend``, its ``expected_revenue`` and ``marginal_return``.

    The budget defaults to total current spend. Each channel stays within a factor of ``max_change``
    of its current spend, since extrapolating further is unreliable; a budget outside those limits
    is met as closely as they allow. At the optimum, marginal return is equal across all channels
    that are not at a limit. A grid search evaluates all levels of that return at once, then
    interpolates between the two whose totals bracket the budget to meet it exactly.
    """
    if max_change < 1:
        raise ValueError(f"max_change is a factor of at least 1, not {max_change}")
    grid = _build_spend_grid(pin(curves), max_change)
    recommended_spend = col("recommended_spend")
    current_spend = col("current_spend")
    elasticity = col("elasticity")
    weights = create_small_dataframe(
        curves.sparkSession,
        _interpolation_weights(grid, budget).items(),
        "level int, weight double",
    )
    return (
        grid.join(weights, "level")
        .groupBy(*curves.columns)
        .agg(F.sum(col("spend") * col("weight")).alias("recommended_spend"))
        .withColumn(
            "expected_revenue",
            col("current_revenue") * (recommended_spend / current_spend) ** elasticity,
        )
        .withColumn(
            "marginal_return", elasticity * col("expected_revenue") / recommended_spend
        )
    )
