"""Train and apply binary classifiers, each bundled with its preprocessing pipeline."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count

from tallymill.functions.values import coalesce_zero
from tallymill.operators.features import (
    Features,
    fit_preparation,
    moments_of,
    slot_owners,
)
from tallymill.operators.joins import union_all
from tallymill.operators.reshape import unpivot_cases
from tallymill.operators.training import SEED, balanced, cached
from tallymill.session import run_concurrently


def linear(reg_param: float = 0.001) -> LogisticRegression:
    """Create a logistic regression with an L2 penalty of ``reg_param / 2 * ||w||^2`` on the mean loss."""
    return LogisticRegression(regParam=reg_param, tol=1e-5)


def forest(num_trees: int = 20, max_depth: int = 6) -> RandomForestClassifier:
    return RandomForestClassifier(
        numTrees=num_trees, maxDepth=max_depth, minInstancesPerNode=5, seed=SEED
    )


def boosted(num_trees: int = 10, max_depth: int = 3) -> GBTClassifier:
    return GBTClassifier(
        maxIter=num_trees,
        maxDepth=max_depth,
        stepSize=0.4,
        minInstancesPerNode=5,
        seed=SEED,
    )


@dataclass(frozen=True)
class ClassifierSet:
    """Named classifiers that share one preprocessing pipeline."""

    preparation: PipelineModel
    classifiers: Mapping[str, Transformer]
    train_rows: int

    def pipeline(self, model_name: str) -> PipelineModel:
        """Combine the preprocessing stages and one classifier into a pipeline that can be saved."""
        return PipelineModel([*self.preparation.stages, self.classifiers[model_name]])

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Return one row per input row and ``model`` from a single scan, with the probability in ``output_col``."""
        scored_df = self.preparation.transform(df)
        cases = {}
        for i, (model_name, classifier) in enumerate(self.classifiers.items()):
            scored_df = score(classifier, scored_df, f"{output_col}_{i}")
            cases[model_name] = {output_col: f"{output_col}_{i}"}
        return unpivot_cases(scored_df, df.columns, "model", cases)


def _constant_model(probability: float) -> PipelineModel:
    statement = (
        f"SELECT *, {1 - probability}D AS no, {probability}D AS yes FROM __THIS__"
    )
    assembler = VectorAssembler(inputCols=["no", "yes"], outputCol="probability")
    return PipelineModel([SQLTransformer(statement=statement), assembler])


def fit_classifiers(
    train_df: DataFrame,
    features: Features,
    label_col: str,
    estimators: Mapping[str, Estimator],
) -> ClassifierSet:
    """Fit the preprocessing pipeline and then all estimators to predict the boolean ``label_col``.

    If the training data does not contain both classes, every model falls back to predicting the
    base rate.
    """
    label = col(label_col).cast("double")
    summary_df = train_df.agg(
        count("*"), coalesce_zero(avg(label)), *moments_of(features.measures)
    )
    row_count, base_rate, *moments = summary_df.first()
    preprocessor = fit_preparation(train_df, features, moments)
    if not 0 < base_rate < 1:
        return ClassifierSet(
            preprocessor,
            dict.fromkeys(estimators, _constant_model(base_rate)),
            row_count,
        )

    # Declaring the two classes in the metadata saves every estimator a pass to count them.
    target = label.alias(
        "label", metadata={"ml_attr": {"type": "nominal", "num_vals": 2}}
    )
    prepared_df = preprocessor.transform(
        balanced(train_df.select(*features.columns, label_col), row_count)
    )
    with cached(prepared_df.select("features", target)) as cached_df:
        models = run_concurrently(
            train_df.sparkSession, lambda e: e.fit(cached_df), estimators.values()
        )
    return ClassifierSet(preprocessor, dict(zip(estimators, models)), row_count)


def fit_classifier(
    train_df: DataFrame, features: Features, label_col: str, estimator: Estimator
) -> PipelineModel:
    return fit_classifiers(
        train_df, features, label_col, {"model": estimator}
    ).pipeline("model")


def score(model: Transformer, df: DataFrame, output_col: str) -> DataFrame:
    """Add the probability of the positive class as ``output_col``."""
    probability = vector_to_array(col("probability"))[1]
    return model.transform(df).select(*df.columns, probability.alias(output_col))


def out_of_fold_scores(
    df: DataFrame,
    features: Features,
    label_col: str,
    estimators: Mapping[str, Estimator],
    num_folds: int,
) -> DataFrame:
    """Return a ``score`` per row and ``model``, fitting preprocessing and models on the other folds.

    The ``fold`` column must hold a zero-based fold index.
    """

    def score_fold(fold: int) -> DataFrame:
        is_held_out = col("fold") == fold
        models = fit_classifiers(
            df.filter(~is_held_out), features, label_col, estimators
        )
        return models.score(df.filter(is_held_out), "score")

    return union_all(*run_concurrently(df.sparkSession, score_fold, range(num_folds)))


def compute_feature_importances(
    model: PipelineModel, df: DataFrame, features: Features
) -> dict[str, float]:
    """Return a tree model's impurity-based importance per input column, summed over its encoded features."""
    column_importances = dict.fromkeys(features.columns, 0.0)
    importances = getattr(model.stages[-1], "featureImportances", None)
    if importances is not None:
        for source_col, importance in zip(
            slot_owners(model.transform(df), features), importances.toArray()
        ):
            column_importances[source_col] += float(importance)
    return column_importances
