"""Language identification by the lowest cross-entropy per character, with calibrated rejection."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    col,
    count,
    isnotnull,
    lit,
    pmod,
    sha2,
    stddev_pop,
    struct,
    xxhash64,
)

from tallymill.functions.values import ColumnOrName, column
from tallymill.llm.arrays import slice_batches, to_list_array, to_contiguous_array
from tallymill.llm.kneser_ney import (
    LETTER_PATTERN,
    SYMBOL_BITS,
    TEXT_SLICE_BYTES,
    LanguageModels,
    Scorer,
    contains_letters,
    train_models,
)
from tallymill.llm.runtime import workspace

UNDETERMINED = "und"

# Maximum number of n-grams sent to each task; the rest are looked up with a join.
MAX_NGRAMS = 2_000_000
FALSE_REJECTION_BOUND = 0.01

# One in this many labelled texts is held out from training for calibration.
CALIBRATION_SHARE = 10
# Smaller calibration samples give an unreliable estimate of the cross-entropy variance.
MIN_CALIBRATION_TEXTS = 30
# Search grid for the inverse temperature, which scales cross-entropy differences into log odds.
INVERSE_TEMPERATURES = tuple(2.0 ** (step / 2) for step in range(-8, 3))

_PREDICTION_SCHEMA = (
    "lang_pred string, score double, cross_entropy double, rejected boolean"
)


def _log_posteriors(
    entropies: np.ndarray, lengths: np.ndarray, inverse_temperature: float
) -> np.ndarray:
    """Return log posteriors per language. Logits scale with sqrt(length), as adjacent characters are correlated."""
    logits = -inverse_temperature * np.sqrt(lengths)[:, None] * entropies
    return logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)


@dataclass(frozen=True)
class LanguageIdentifier:
    """Classifier with a character model and a rejection threshold (bits per character) for each language."""

    models: LanguageModels
    limits: Mapping[str, float] = field(default_factory=dict)
    sharpness: float = 1.0

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        false_rejection_bound: float = FALSE_REJECTION_BOUND,
        max_ngrams: int = MAX_NGRAMS,
    ) -> LanguageIdentifier:
        """Fit on rows with a non-null ``lang`` and at least one letter in ``text``; other columns are ignored.

        A tenth of the texts is held out to calibrate the scores and rejection thresholds, split by
        hash so that duplicates stay together. By Cantelli's inequality, the rejection rate for texts
        from the same distribution is at most ``false_rejection_bound``, even with heavy tails. A
        language with too few calibration texts falls back to the threshold pooled over all
        languages. If the pooled sample is also too small, no thresholds are set.
        """
        labelled = documents.select(
            *[col(name).cast("string").alias(name) for name in ("lang", "text")]
        )
        labelled = labelled.filter(
            isnotnull("lang") & col("text").rlike(LETTER_PATTERN)
        )
        is_calibration = pmod(xxhash64("text"), lit(CALIBRATION_SHARE)) == 0
        with workspace(documents.sparkSession) as materialize:
            identifier = cls(
                train_models(labelled.filter(~is_calibration), max_ngrams, materialize)
            )
            summary = identifier._summarise(labelled.filter(is_calibration))
            if untrained_langs := sorted(summary.keys() - {None, *identifier.models}):
                # All texts of these rare languages landed in the calibration split, so train on those.
                is_training = ~is_calibration | col("lang").isin(untrained_langs)
                identifier = cls(
                    train_models(labelled.filter(is_training), max_ngrams, materialize)
                )

        reliable_stats = {
            lang: row
            for lang, row in summary.items()
            if row["n"] >= MIN_CALIBRATION_TEXTS
        }
        if None not in reliable_stats:
            return identifier
        num_stddevs = math.sqrt(1 / false_rejection_bound - 1)
        moments = {
            lang: reliable_stats.get(lang, reliable_stats[None])
            for lang in identifier.models
        }
        return replace(
            identifier,
            limits={
                lang: row["mean"] + num_stddevs * row["deviation"]
                for lang, row in moments.items()
            },
            sharpness=INVERSE_TEMPERATURES[np.argmin(reliable_stats[None]["losses"])],
        )

    @cached_property
    def _scorer(self) -> Scorer:
        """Build the scorer lazily in each task."""
        return Scorer(self.models.values())

    def _entropies(self, costs: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        lengths = costs["length"].to_numpy()
        bits = (
            to_contiguous_array(costs["bits"])
            .flatten()
            .to_numpy()
            .reshape(len(costs), len(self.models))
        )
        return bits / np.maximum(lengths, 1)[:, None], lengths

    def _summarise(self, labelled: DataFrame) -> dict[str | None, Mapping]:
        """Return calibration statistics by language, with the rollup over all languages under ``None``.

        Each row has the count, mean and standard deviation of the minimum cross-entropy, and the
        log loss at each inverse temperature.
        """

        def compute_metrics(costs: pa.RecordBatch) -> pa.RecordBatch:
            entropies, lengths = self._entropies(costs)
            labels = pc.index_in(costs["key"], pa.array(list(self.models), pa.string()))
            labels = labels.fill_null(-1).to_numpy()
            one_hot = labels[:, None] == np.arange(len(self.models))
            losses = np.column_stack(
                [
                    -(_log_posteriors(entropies, lengths, beta) * one_hot).sum(axis=1)
                    for beta in INVERSE_TEMPERATURES
                ]
            )
            return pa.record_batch(
                {
                    "lang": costs["key"],
                    "bits": pa.array(
                        entropies.min(axis=1, initial=np.inf), mask=labels < 0
                    ),
                    "losses": to_list_array(
                        losses.reshape(-1),
                        len(INVERSE_TEMPERATURES) * np.arange(len(costs) + 1),
                    ),
                }
            )

        texts = labelled.withColumnRenamed("lang", "key")
        metrics = self.models.map_costs(
            texts, compute_metrics, "lang string, bits double, losses array<double>"
        )
        summary = metrics.rollup("lang").agg(
            count("bits").alias("n"),
            avg("bits").alias("mean"),
            stddev_pop("bits").alias("deviation"),
            array(
                *[F.sum(col("losses")[i]) for i in range(len(INVERSE_TEMPERATURES))]
            ).alias("losses"),
        )
        return {row["lang"]: row for row in summary.collect()}

    def _judge(
        self, entropies: np.ndarray, lengths: np.ndarray, has_letter: pa.Array
    ) -> pa.StructArray:
        has_letter = has_letter.to_numpy(zero_copy_only=False)
        scorable = np.flatnonzero(has_letter & bool(self.models))
        best_lang = np.full(len(lengths), len(self.models))
        scores = np.zeros(len(lengths))
        min_entropy = np.full(len(lengths), np.nan)
        if len(scorable):
            entropies = entropies[scorable]
            best_lang[scorable], min_entropy[scorable] = entropies.argmin(
                axis=1
            ), entropies.min(axis=1)
            scores[scorable] = np.exp(
                _log_posteriors(entropies, lengths[scorable], self.sharpness).max(
                    axis=1
                )
            )
        thresholds = np.array(
            [*(self.limits.get(lang, np.inf) for lang in self.models), np.inf]
        )
        fields = {
            "lang_pred": pa.array([*self.models, UNDETERMINED]).take(best_lang),
            "score": scores,
            "cross_entropy": pa.array(min_entropy, mask=np.isnan(min_entropy)),
            # Allow for one outlier character, which would otherwise dominate the mean of a very short text.
            "rejected": ~has_letter
            | (
                min_entropy
                > thresholds[best_lang] + SYMBOL_BITS / np.maximum(lengths, 1)
            ),
        }
        return pa.record_batch(fields).to_struct_array()

    def identify(self, text: ColumnOrName) -> Column:
        """Return a struct column of ``lang_pred``, ``score``, ``cross_entropy`` and ``rejected``.

        The prediction uses the full text and no other column. ``lang_pred`` is the language with the
        fewest bits per character, with ties broken by name, and ``score`` is its calibrated
        probability among the trained languages. A text is ``rejected`` if even that language fits
        too poorly, as with gibberish or an unknown language.

        A text that is null, empty or has no letters is labelled ``und`` with score 0 and rejected.
        If no language was trained, all other texts are also ``und``, but are not rejected.

        Sharded models need a join, which a column expression cannot do; use ``identify_rows`` for them.
        """
        if self.models.is_sharded:
            raise ValueError("these models are stored in shards; use identify_rows")

        def predict_batch(texts: pa.Array) -> pa.Array:
            return self._judge(
                *self._scorer.cross_entropies(texts), contains_letters(texts)
            )

        def identify(texts: pa.Array) -> pa.Array:
            slices = slice_batches(
                [pa.record_batch({"text": texts})], size=TEXT_SLICE_BYTES
            )
            return pa.concat_arrays([predict_batch(batch["text"]) for batch in slices])

        return arrow_udf(identify, _PREDICTION_SCHEMA)(column(text).cast("string"))

    def identify_rows(self, documents: DataFrame, *columns: ColumnOrName) -> DataFrame:
        """Return ``columns`` plus the ``identify`` fields for each row's ``text``. Supports sharded models."""
        text = col("text").cast("string")
        if not self.models.is_sharded:
            predictions = documents.select(
                struct(*columns).alias("kept"), self.identify(text).alias("language")
            )
            return predictions.select("kept.*", "language.*")

        def predict_batch(costs: pa.RecordBatch) -> pa.RecordBatch:
            language = self._judge(*self._entropies(costs), costs["has_letter"])
            return pa.record_batch({"key": costs["key"], "language": language})

        texts = documents.select(struct(*columns).alias("key"), text.alias("text"))
        schema = f"{texts.select('key').schema.toDDL()}, language struct<{_PREDICTION_SCHEMA}>"
        with workspace(documents.sparkSession) as materialize:
            return materialize(
                self.models.map_costs(texts, predict_batch, schema).select(
                    "key.*", "language.*"
                )
            )


def drop_unidentified(
    documents: DataFrame, identifier: LanguageIdentifier | None = None
) -> DataFrame:
    """Drop rows whose text is rejected, leaving the rest unchanged. By default, fit on ``documents`` first."""
    identifier = identifier or LanguageIdentifier.fit(documents)
    if not identifier.models.is_sharded:
        return documents.filter(~identifier.identify("text")["rejected"])
    digest = sha2(documents["text"].cast("string"), 256)
    with workspace(documents.sparkSession) as materialize:
        predictions = identifier.identify_rows(documents, digest.alias("digest"))
        rejected = materialize(
            predictions.filter("rejected").select("digest").distinct()
        )
    return documents.join(rejected, digest.eqNullSafe(rejected["digest"]), "left_anti")
