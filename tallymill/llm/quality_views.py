"""Feature extraction and classifiers for the two document views used in co-training.

The *text* view uses the words and punctuation sequences in a document. The *page* view uses only
its metadata: source, language, size and layout.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id, pmod, xxhash64

from tallymill.llm.arrays import (
    slice_batches,
    offsets_to_parent_indices,
    pack_ragged,
    run_length_encode,
    unpack_ragged,
)
from tallymill.llm.words import ALPHANUMERIC, Words, byte_class

ArrowRows = pa.Table | pa.RecordBatch

CATEGORICAL_COLUMNS = ("source", "lang")
CATEGORY_SLOTS = 64
TOKEN_SLOT_BITS = 22
# Minimum G-test statistic for a token to be selected as a text feature.
MIN_TOKEN_SCORE = 8.0

_PUNCTUATION = byte_class(rb"[!-/:-@\[-`{-~]")
_COUNTED_BYTES = (
    _PUNCTUATION,
    *map(byte_class, (rb"[A-Z]", rb"[0-9]", rb"[\x80-\xFF]", rb"\s")),
)


def _hash_tokens(*tokenizations: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct token hashes as a ragged array."""
    row_token_keys = [
        (offsets_to_parent_indices(words.offsets) << 32)
        | (words.hashes >> np.uint64(64 - TOKEN_SLOT_BITS)).view(np.int64)
        for words in tokenizations
    ]
    distinct_keys, _ = run_length_encode(np.sort(np.concatenate(row_token_keys)))
    return distinct_keys.astype(np.int32), np.searchsorted(
        distinct_keys, np.arange(len(tokenizations[0].offsets)) << 32
    )


def _layout(texts: pa.Array, words: Words, punctuation: Words) -> np.ndarray:
    """Compute log text, line and word lengths, the duplicate line ratio and five character class ratios."""
    sizes = np.diff(punctuation.byte_offsets)
    class_ratios = [
        np.add.reduceat(
            class_mask[: punctuation.byte_offsets[-1]],
            punctuation.byte_offsets[:-1],
            dtype=np.int32,
        )
        / sizes
        for class_mask in (
            np.frombuffer(punctuation.data.translate(class_table), np.uint8)
            for class_table in _COUNTED_BYTES
        )
    ]
    lines_per_text = [
        (text or b"").split(b"\n") for text in texts.cast(pa.binary()).to_pylist()
    ]
    line_counts, distinct_line_counts = np.array(
        [(len(lines), len(set(lines))) for lines in lines_per_text]
    ).T
    log_lengths = np.log([sizes, sizes / line_counts, sizes / (words.counts + 1)])
    return np.column_stack(
        [*log_lengths, 1 - distinct_line_counts / line_counts, *class_ratios]
    ).astype(np.float32)


def _extract_batch_features(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words = Words(batch["text"], ALPHANUMERIC, lower=True)
        punctuation = Words(batch["text"], _PUNCTUATION)
        layout = _layout(batch["text"], words, punctuation)
        features = batch.drop_columns("text").append_column(
            "tokens", pack_ragged(*_hash_tokens(words, punctuation))
        )
        yield features.append_column(
            "layout",
            pack_ragged(layout.ravel(), layout.shape[1] * np.arange(len(batch) + 1)),
        )


def extract_features(documents: DataFrame) -> DataFrame:
    """Return a unique ``row`` id, ``doc_id``, ``text_hash`` and both views' features, which are far smaller than the text."""
    text = col("text").cast("string")
    category_values = [
        col(name) if name in documents.columns else lit(None)
        for name in CATEGORICAL_COLUMNS
    ]
    category_slots = [
        pmod(F.hash(value.cast("string")), lit(CATEGORY_SLOTS))
        for value in category_values
    ]
    input_df = documents.select(
        col("doc_id").cast("bigint"), xxhash64(text), *category_slots, text
    )
    category_schema = ", ".join(f"{name} int" for name in CATEGORICAL_COLUMNS)
    features_df = input_df.toDF(
        "doc_id", "text_hash", *CATEGORICAL_COLUMNS, "text"
    ).mapInArrow(
        _extract_batch_features,
        f"doc_id bigint, text_hash bigint, {category_schema}, tokens binary, layout binary",
    )
    return features_df.withColumn("row", monotonically_increasing_id())


def probability(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(offsets) - 1)
    is_nonempty = np.diff(offsets) > 0
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty])
    return sums


@dataclass(frozen=True)
class SparseBinaryMatrix:
    """A binary matrix with ``width`` columns in CSR form: column indices of the ones, and row offsets."""

    columns: np.ndarray
    offsets: np.ndarray
    width: int

    def __matmul__(self, weights: np.ndarray) -> np.ndarray:
        return _segment_sums(weights.take(self.columns), self.offsets)

    def column_sums(self, row_weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.columns, np.repeat(row_weights, np.diff(self.offsets)), self.width
        )


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Solve ``matvec(x) = rhs`` to a relative residual of 0.05; the next Newton step corrects the remaining error."""
    solution = np.zeros(len(rhs))
    residual = rhs
    direction = rhs
    residual_sq = residual @ residual
    tolerance_sq = residual_sq / 20**2
    while residual_sq > tolerance_sq:
        product = matvec(direction)
        step_size = residual_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        prev_residual_sq = residual_sq
        residual_sq = residual @ residual
        direction = residual + residual_sq / prev_residual_sq * direction
    return solution


def _dense_newton_step(
    features: np.ndarray,
    errors: np.ndarray,
    variances: np.ndarray,
    pull: np.ndarray,
    ridge: float,
):
    design = np.column_stack([features, np.ones(len(errors), np.float32)])
    weighted = design * np.sqrt(variances).astype(design.dtype)[:, None]
    gradient = design.T @ errors.astype(design.dtype) + pull
    return np.linalg.solve(weighted.T @ weighted + ridge * np.eye(len(pull)), gradient)


def _sparse_newton_step(
    features: SparseBinaryMatrix,
    errors: np.ndarray,
    variances: np.ndarray,
    pull: np.ndarray,
    ridge: float,
):
    """Compute a Newton step from Hessian-vector products, as the full Hessian is quadratic in the feature count."""

    def transpose_matvec(values: np.ndarray) -> np.ndarray:
        return np.append(features.column_sums(values), values.sum())

    def hessian_matvec(direction: np.ndarray) -> np.ndarray:
        return (
            transpose_matvec(
                variances * RidgeLogisticRegression(direction).log_odds(features)
            )
            + ridge * direction
        )

    return _solve_conjugate_gradient(hessian_matvec, transpose_matvec(errors) + pull)


@dataclass(frozen=True)
class RidgeLogisticRegression:
    """Ridge logistic regression; the last weight is the intercept."""

    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray | SparseBinaryMatrix,
        labels: np.ndarray,
        ridge: float,
        prior: float = 0.0,
    ) -> RidgeLogisticRegression:
        """Fit by Newton's method with step halving. Weights shrink towards ``prior``, and the intercept towards 0."""
        is_sparse = isinstance(features, SparseBinaryMatrix)
        n_features, newton_step = (
            (features.width, _sparse_newton_step)
            if is_sparse
            else (features.shape[1], _dense_newton_step)
        )
        prior_weights = np.append(np.full(n_features, prior), 0.0)

        def loss(weights: np.ndarray) -> float:
            log_odds = cls(weights).log_odds(features)
            return (
                np.logaddexp(0, log_odds) - labels * log_odds
            ).sum() + ridge * np.square(weights - prior_weights).sum() / 2

        weights, improvement = prior_weights, np.inf
        while improvement > 1e-2:
            probs = probability(cls(weights).log_odds(features))
            step = newton_step(
                features,
                probs - labels,
                probs * (1 - probs),
                ridge * (weights - prior_weights),
                ridge,
            )
            current_loss = loss(weights)
            while (improvement := current_loss - loss(weights - step)) < 0:
                step /= 2
            weights = weights - step
        return cls(weights)

    def log_odds(self, features: np.ndarray | SparseBinaryMatrix) -> np.ndarray:
        return features @ self.weights[:-1] + self.weights[-1]


@dataclass(frozen=True)
class TextView:
    """Binary bag-of-words features over the discriminative tokens selected by a G-test."""

    slots: np.ndarray

    @classmethod
    def fit(cls, rows: ArrowRows, labels: np.ndarray) -> TextView:
        tokens, offsets = unpack_ragged(rows["tokens"], np.int32)
        slots, run_offsets = run_length_encode(np.sort(tokens))
        positive_tokens = np.sort(tokens[np.repeat(labels == 1, np.diff(offsets))])
        doc_freq = np.diff(run_offsets)
        positive_freq = np.searchsorted(
            positive_tokens, slots, "right"
        ) - np.searchsorted(positive_tokens, slots)

        def log_likelihood(positives: np.ndarray, total: np.ndarray) -> np.ndarray:
            return sum(
                n * np.log(np.maximum(n, 1) / np.maximum(total, 1))
                for n in (positives, total - positives)
            )

        n, positives = len(labels), labels.sum()
        g_statistic = 2 * (
            log_likelihood(positive_freq, doc_freq)
            + log_likelihood(positives - positive_freq, n - doc_freq)
            - log_likelihood(positives, n)
        )
        return cls(slots[g_statistic >= MIN_TOKEN_SCORE])

    def features(self, rows: ArrowRows) -> SparseBinaryMatrix:
        tokens, offsets = unpack_ragged(rows["tokens"], np.int32)
        slot_to_feature = np.zeros(1 << TOKEN_SLOT_BITS, np.int32)
        slot_to_feature[self.slots] = np.arange(len(self.slots)) + 1
        selected = np.flatnonzero(slot_to_feature.take(tokens))
        return SparseBinaryMatrix(
            slot_to_feature[tokens[selected]].astype(np.intp) - 1,
            np.searchsorted(selected, offsets),
            len(self.slots),
        )


@dataclass(frozen=True)
class PageView:
    """Standardised layout features with hinge terms at +/-1 standard deviation, and one-hot encoded categories."""

    mean: np.ndarray
    deviation: np.ndarray

    @staticmethod
    def _layout(rows: ArrowRows) -> np.ndarray:
        return unpack_ragged(rows["layout"], np.float32)[0].reshape(
            len(rows), 4 + len(_COUNTED_BYTES)
        )

    @classmethod
    def fit(cls, rows: ArrowRows, labels: np.ndarray) -> PageView:
        layout, n = cls._layout(rows), max(len(labels), 1)
        mean = layout.sum(axis=0) / n
        return cls(mean, np.sqrt(np.square(layout - mean).sum(axis=0) / n) + 0.01)

    def features(self, rows: ArrowRows) -> np.ndarray:
        z_scores = np.clip((self._layout(rows) - self.mean) / self.deviation, -5, 5)
        one_hot = [
            np.eye(CATEGORY_SLOTS, dtype=np.float32)[rows[name].to_numpy()]
            for name in CATEGORICAL_COLUMNS
        ]
        return np.column_stack(
            [
                z_scores,
                np.maximum(z_scores - 1, 0),
                np.maximum(-z_scores - 1, 0),
                *one_hot,
            ]
        )
