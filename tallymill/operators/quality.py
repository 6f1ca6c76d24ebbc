"""Evaluation metrics for binary classification. True is the positive class."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, expr

from tallymill.functions.values import ratio
from tallymill.operators.ordering import running_totals
from tallymill.operators.reshape import unpivot_cases
from tallymill.operators.significance import compute_mann_whitney_u


def compute_confusion_metrics(
    df: DataFrame,
    label_col: str,
    rules: Mapping[str | int, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the confusion matrix, accuracy, precision, recall and F1 per group and prediction ``rule``.

    All rules are evaluated in a single pass.
    """
    actual = col(label_col)
    count_exprs = [
        count_if(actual).alias("positives"),
        count_if(~actual).alias("negatives"),
    ]
    cases = {}
    for i, (rule, predicted) in enumerate(rules.items()):
        cases[rule] = {"tp": f"tp_{i}", "fp": f"fp_{i}"}
        count_exprs += [
            count_if(predicted & actual).alias(f"tp_{i}"),
            count_if(predicted & ~actual).alias(f"fp_{i}"),
        ]
    tp, fp = col("tp"), col("fp")
    fn = col("positives") - tp
    tn = col("negatives") - fp
    return unpivot_cases(
        df.groupBy(*by).agg(*count_exprs),
        [*by, "positives", "negatives"],
        "rule",
        cases,
    ).select(
        *by,
        "rule",
        tp,
        fp,
        fn.alias("fn"),
        tn.alias("tn"),
        ratio(tp + tn, tp + fp + fn + tn).alias("accuracy"),
        ratio(tp, tp + fp).alias("precision"),
        ratio(tp, tp + fn).alias("recall"),
        ratio(2 * tp, 2 * tp + fp + fn).alias("f1"),
    )


def roc_auc(
    df: DataFrame, label_col: str, score_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact ROC AUC, counting ties as 0.5; null unless both classes are present."""
    return compute_mann_whitney_u(df, label_col, score_col, by).select(
        *by,
        col("n_b").alias("positives"),
        col("n_a").alias("negatives"),
        col("superiority").alias("roc_auc"),
    )


def build_gains_table(
    df: DataFrame, label_col: str, probability_col: str, bands: int = 10
) -> DataFrame:
    """Build a gains and calibration table over quantile bands, with the highest probabilities in ``band`` 1.

    ``captured`` is the cumulative share of all positives. Tied probabilities fall in the same band.
    """
    counts = df.groupBy(col(probability_col).alias("p")).agg(
        count("*").alias("n"), count_if(label_col).alias("hits")
    )
    band = expr(f"int(n_before * {bands} DIV n_total) + 1")
    return (
        running_totals(counts, [desc("p")], ["n", "hits"])
        .groupBy(band.alias("band"))
        .agg(
            F.sum("n").alias("members"),
            F.sum("hits").alias("positives"),
            ratio(F.sum(col("p") * col("n")), F.sum("n")).alias("predicted_rate"),
            ratio(F.sum("hits"), F.sum("n")).alias("actual_rate"),
            F.max(ratio(col("hits_before") + col("hits"), "hits_total")).alias(
                "captured"
            ),
        )
    )


def evaluate_predictions(
    predictions: DataFrame, label_col: str, probability_col: str, threshold: float = 0.5
) -> DataFrame:
    """Compute confusion metrics at a probability threshold, plus ``roc_auc``, for each ``model``."""
    rules = {"threshold": col(probability_col) >= threshold}
    auc_scores = roc_auc(predictions, label_col, probability_col, ["model"]).select(
        "model", "roc_auc"
    )
    return (
        compute_confusion_metrics(predictions, label_col, rules, ["model"])
        .drop("rule")
        .join(auc_scores, "model")
    )
