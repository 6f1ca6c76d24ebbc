"""Fully converged logistic regression coefficients for interpretation and comparison."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exp, lit

from tallymill.operators.classifiers import fit_classifiers, linear
from tallymill.operators.features import Features
from tallymill.operators.points import coordinates

MAX_NEWTON_STEPS = 10

# Newton's method converges quadratically: the remaining error is about the squared step size.
STEP_TOLERANCE = 1e-7


def _newton_step(
    design_df: DataFrame, weights: np.ndarray, reg_param: float
) -> np.ndarray:
    """Compute a Newton step, averaging the gradient and Hessian in one pass over ``y, x0, x1, ...``."""
    dim = len(weights)
    upper_indices = np.triu_indices(dim)
    log_odds = sum(col(f"x{i}") * float(weight) for i, weight in enumerate(weights))
    means = (
        design_df.withColumn("p", 1 / (1 + exp(-log_odds)))
        .selectExpr(
            *[f"avg((p - y) * x{i})" for i in range(dim)],
            *[f"avg(p * (1 - p) * x{i} * x{j})" for i, j in zip(*upper_indices)],
        )
        .first()
    )
    hessian = np.empty((dim, dim))
    ridge = np.diag([0.0] + [reg_param] * (dim - 1))
    hessian[upper_indices] = hessian.T[upper_indices] = means[dim:]
    return np.linalg.solve(hessian + ridge, means[:dim] + ridge @ weights)


def logistic_coefficients(
    df: DataFrame, feature_cols: Sequence[str], label_col: str, reg_param: float
) -> dict[str, float | None]:
    """Return the ``intercept`` and standardised coefficients, all None unless both classes are present.

    Spark ML stops when the loss plateaus, so its trailing digits depend on row order. Two or
    three Newton steps refine its solution to the true minimum.
    """
    terms = ("intercept", *feature_cols)
    estimator = linear(reg_param).setStandardization(False)
    models = fit_classifiers(
        df, Features(tuple(feature_cols)), label_col, {"linear": estimator}
    )
    initial_model = models.classifiers["linear"]
    if not isinstance(initial_model, LogisticRegressionModel):
        return dict.fromkeys(terms)

    design_df = models.preparation.transform(df).select(
        col(label_col).cast("double").alias("y"),
        *[
            x.alias(f"x{i}")
            for i, x in enumerate([lit(1.0), *coordinates(feature_cols)])
        ],
    )
    weights = np.r_[initial_model.intercept, initial_model.coefficients.toArray()]
    for _ in range(MAX_NEWTON_STEPS):
        step = _newton_step(design_df, weights, reg_param)
        weights -= step
        if np.abs(step).max() < STEP_TOLERANCE:
            return dict(zip(terms, weights.tolist()))
    raise ArithmeticError("the coefficients do not converge; use a larger penalty")
