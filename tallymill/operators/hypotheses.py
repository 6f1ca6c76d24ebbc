"""Prioritise hypotheses for testing based on expert ratings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc_nulls_last,
    forall,
    lit,
    when,
)

from tallymill.operators.ordering import add_row_numbers
from tallymill.operators.reshape import unpivot_cases

RATING_COLUMNS = ("reach", "impact", "confidence", "effort")


def prioritise(hypotheses_df: DataFrame) -> DataFrame:
    """Score and rank hypotheses by ICE (impact * confidence / effort) and RICE (ICE * reach).

    A hypothesis is scored only if all four ratings are between 1 and 10. Each score is a single
    division of integers, so equal fractions tie exactly. Ties are broken by ascending id.
    """
    ratings_in_range = forall(
        array(*RATING_COLUMNS), lambda rating: rating.between(1, 10)
    )
    benefit = when(col("is_valid"), col("impact") * col("confidence"))
    scores = {
        "ice": benefit / col("effort"),
        "rice": benefit * col("reach") / col("effort"),
    }
    scored_df = unpivot_cases(
        hypotheses_df.withColumn("is_valid", coalesce(ratings_in_range, lit(False))),
        ["hypothesis_id", "is_valid"],
        "method",
        {method: {"score": score} for method, score in scores.items()},
    )

    def get_method_value(method: str, col_name: str) -> Column:
        return F.max(when(col("is_valid") & (col("method") == method), col(col_name)))

    return (
        add_row_numbers(
            scored_df, [desc_nulls_last("score"), "hypothesis_id"], ["method"]
        )
        .groupBy("hypothesis_id", "is_valid")
        .agg(
            *[get_method_value(method, "score").alias(method) for method in scores],
            *[
                get_method_value(method, "place").cast("int").alias(f"{method}_place")
                for method in scores
            ],
        )
    )
