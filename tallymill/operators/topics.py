"""Per-language topic modelling with a mixture of unigrams fitted by expectation-maximisation (EM).

Each iteration processes the full corpus across all languages. The input has one row per text, with
a ``lang`` column and a non-empty ``words`` array.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, PandasCogroupedOps, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    desc,
    explode,
    floor,
    inline,
    isnotnull,
    lit,
    log,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    transform,
    zip_with,
)

from tallymill.operators.joins import LookupTable
from tallymill.operators.ordering import add_row_numbers, top_k
from tallymill.operators.training import SEED, NotSettled, cached, summed
from tallymill.session import get_default_parallelism
from tallymill.sources.scratch import pin

# Models up to this vocabulary size are sent to every task; larger ones stay in a DataFrame and are joined.
MAX_DRIVER_VOCAB_SIZE = 100_000
SMOOTHING = 0.1

# EM stops once the log likelihood gains less than this many nats per word. Exhausting the iterations is an error.
CONVERGENCE_TOLERANCE = 0.002
MAX_ITERATIONS = 200
# Sigma of the log-normal distribution used to initialise each word's weight in each topic.
INITIAL_SPREAD = 0.5
# Number of words whose initial weights a task samples at a time.
_DRAWN_WORDS = 1 << 16
# Approximate number of words per block in the join-based fit. Texts are never split across blocks.
_BLOCK_WORDS = 1 << 21


def _count_words(texts: DataFrame, *group_cols: str) -> DataFrame:
    return (
        texts.select("lang", *group_cols, explode("words").alias("word"))
        .groupBy("lang", *group_cols, "word")
        .count()
    )


def _scorer(
    vocabulary: pa.Array, log_probs: np.ndarray
) -> Callable[[pa.Array, pa.Array], tuple[np.ndarray, ...]]:
    """Build an executor-side scoring function.

    It returns a topic-by-text log likelihood matrix, plus the text index and vocabulary index of
    each in-vocabulary token.
    """

    def score(lang: pa.Array, words: pa.Array) -> tuple[np.ndarray, ...]:
        text_idx = pc.list_parent_indices(words).to_numpy()
        terms = pc.binary_join_element_wise(lang.take(text_idx), words.flatten(), " ")
        word_idx = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
        # Sum in vocabulary order so that texts with the same words get identical scores.
        text_idx, word_idx = np.divmod(
            np.sort((text_idx * len(vocabulary) + word_idx)[word_idx >= 0]),
            len(vocabulary),
        )
        return (
            np.array(
                [
                    np.bincount(text_idx, topic[word_idx], len(words))
                    for topic in log_probs
                ],
                float,
            ),
            text_idx,
            word_idx,
        )

    return score


def _compute_expected_counts(
    texts: DataFrame, vocabulary: pa.Array, log_probs: np.ndarray
) -> tuple[np.ndarray, float]:
    """Run the E-step, returning the expected topic-word counts and the log likelihood per word."""
    score = _scorer(vocabulary, log_probs)
    vocab_size = len(vocabulary)

    def run_e_step(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            scores, text_idx, word_idx = score(batch["lang"], batch["words"])
            log_liks = np.logaddexp.reduce(scores, axis=0)
            counts = [
                np.bincount(word_idx, posterior[text_idx], vocab_size)
                for posterior in np.exp(scores - log_liks)
            ]
            yield np.append(counts, log_liks.sum())

    totals = summed(texts.select("lang", "words"), run_e_step)
    return totals[:-1].reshape(log_probs.shape), totals[-1] / totals[:-1].sum()


def _iterate_until_converged[Model](
    model: Model, step_fn: Callable[[Model], tuple[Model, float]]
) -> Model:
    prev_log_lik = -np.inf
    for _ in range(MAX_ITERATIONS):
        model, log_lik = step_fn(model)
        if log_lik - prev_log_lik < CONVERGENCE_TOLERANCE:
            return model
        prev_log_lik = log_lik
    raise NotSettled(f"the topics still improve after {MAX_ITERATIONS} steps")


def _init_topic_counts(word_counts: DataFrame, num_topics: int) -> DataFrame:
    """Initialise each word's per-topic ``counts``, using the same random numbers as a single-array draw."""
    indexed_words = pin(add_row_numbers(word_counts, [desc("count"), "lang", "word"]))
    vocab_size = indexed_words.count()
    rng = np.random.default_rng(SEED)
    rng_states = {}
    for topic in range(num_topics):
        for block_id, start in enumerate(range(0, vocab_size, _DRAWN_WORDS)):
            rng_states[topic, block_id] = rng.bit_generator.state
            rng.lognormal(0, INITIAL_SPREAD, min(_DRAWN_WORDS, vocab_size - start))

    def sample_counts(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
        offsets = (block["place"].to_numpy() - 1) % _DRAWN_WORDS
        counts = []
        for topic in range(num_topics):
            rng.bit_generator.state = rng_states[topic, key[0].as_py()]
            counts.append(
                block["count"].to_numpy()
                * rng.lognormal(0, INITIAL_SPREAD, len(block))[offsets]
            )
        return block.select(["lang", "word"]).append_column(
            "counts", pa.array(np.transpose(counts).tolist())
        )

    blocks = indexed_words.withColumn(
        "block", floor((col("place") - 1) / _DRAWN_WORDS)
    ).groupBy("block")
    return blocks.applyInArrow(
        sample_counts, "lang string, word string, counts array<double>"
    )


def _assign_blocks(texts: DataFrame) -> DataFrame:
    """Add ``_text`` and ``_block`` IDs, and ``_slots``: each word's index in the block's sorted vocabulary."""

    def dense_rank(values: pa.Array) -> np.ndarray:
        encoded = values.dictionary_encode(null_encoding="encode")
        return (
            pc.rank(encoded.dictionary)
            .take(encoded.indices)
            .to_numpy()
            .astype(np.int64)
            - 1
        )

    def build_block(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        block = pa.concat_batches(batches)
        word_ranks = dense_rank(block["words"].flatten())
        lengths = block["words"].value_lengths().to_numpy()
        slots = dense_rank(
            pa.array(
                np.repeat(dense_rank(block["lang"]), lengths) * len(word_ranks)
                + word_ranks
            )
        )
        slots = pa.ListArray.from_arrays(
            np.append(0, lengths.cumsum()).astype(np.int32), slots.astype(np.int32)
        )
        return block.append_column(
            "_block", pa.repeat(block["_text"][0], len(block))
        ).append_column("_slots", slots)

    def group_into_blocks(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, word_count = [], 0
        for batch in batches:
            buffer.append(batch)
            word_count += len(batch["words"].flatten())
            if word_count >= _BLOCK_WORDS:
                yield build_block(buffer)
                buffer, word_count = [], 0
        if buffer:
            yield build_block(buffer)

    indexed_df = texts.withColumn("_text", monotonically_increasing_id())
    return pin(
        indexed_df.mapInArrow(
            group_into_blocks,
            f"{indexed_df.schema.toDDL()}, _block bigint, _slots array<int>",
        )
    )


def _make_block_functions() -> tuple[Callable[[pa.Table, pa.Table], pa.Table], ...]:
    """Build the executor-side E-step and topic assignment functions for a block's texts and word weights."""

    def score(texts: pa.Table, weights: pa.Table) -> tuple[np.ndarray, ...]:
        log_probs = (
            pc.list_flatten(weights.sort_by("slot")["log_odds"])
            .to_numpy()
            .reshape(len(weights), -1)
            .T
        )
        text_idx = np.repeat(
            np.arange(len(texts)), pc.list_value_length(texts["_slots"]).to_numpy()
        )
        slots = pc.list_flatten(texts["_slots"]).to_numpy().astype(np.int64)
        return (
            np.array(
                [np.bincount(text_idx, topic[slots], len(texts)) for topic in log_probs]
            ),
            text_idx,
            slots,
        )

    def run_e_step(texts: pa.Table, weights: pa.Table) -> pa.Table:
        scores, text_idx, slots = score(texts, weights)
        log_liks = np.logaddexp.reduce(scores, axis=0)
        vocab_size = len(weights)
        counts = np.transpose(
            [
                np.bincount(slots, posterior[text_idx], vocab_size)
                for posterior in np.exp(scores - log_liks)
            ]
        )
        offsets = len(scores) * np.arange(vocab_size + 1, dtype=np.int32)
        counts = pa.ListArray.from_arrays(
            offsets, counts[weights["slot"].to_numpy()].ravel()
        )
        # Split the block's log likelihood evenly across its words, so one pass returns it along with the counts.
        log_lik_shares = np.full(vocab_size, log_liks.sum() / vocab_size)
        return pa.table(
            {
                "lang": weights["lang"],
                "word": weights["word"],
                "counts": counts,
                "likelihood": log_lik_shares,
            }
        )

    def predict_topics(texts: pa.Table, weights: pa.Table) -> pa.Table:
        return pa.table(
            {
                "_text": texts["_text"],
                "topic_no": score(texts, weights)[0].argmax(axis=0).astype(np.int32),
            }
        )

    return run_e_step, predict_topics


def _assign_by_joins(texts: DataFrame, num_topics: int) -> DataFrame:
    """Fit and assign topics with the model in a DataFrame, without reshuffling texts between iterations.

    Each iteration sends a block the weights of its distinct words and gets their counts back, so
    shuffle size does not depend on word frequency within a block.
    """
    blocked_texts, (run_e_step, predict_topics) = (
        _assign_blocks(texts),
        _make_block_functions(),
    )
    total_words = texts.agg(F.sum(size("words"))).first()[0]
    num_partitions = max(
        get_default_parallelism(texts.sparkSession), total_words // _BLOCK_WORDS
    )
    term = struct("lang", "word").alias("term")
    texts_with_lang = blocked_texts.where(isnotnull("lang"))
    tokens = texts_with_lang.select(
        "_block", "lang", inline(arrays_zip("words", "_slots"))
    )
    block_vocab = (
        tokens.toDF("block", "lang", "word", "slot")
        .distinct()
        .select("block", term, "slot")
    )
    block_vocab = block_vocab.repartition(num_partitions, "term").sortWithinPartitions(
        "term"
    )
    # All blocks use the same word order, so texts with the same words get identical sums in any block.
    blocks = texts_with_lang.select(
        "_block", "_text", sort_array("_slots").alias("_slots")
    )
    blocks = blocks.repartition(num_partitions, "_block").sortWithinPartitions("_block")

    def sum_per_topic(col_name: str) -> Column:
        return array(*[F.sum(col(col_name)[topic]) for topic in range(num_topics)])

    def cogroup_with_weights(counts: DataFrame) -> PandasCogroupedOps:
        smoothed = counts.withColumn(
            "counts", transform("counts", lambda count: count + SMOOTHING)
        )
        totals = LookupTable(
            smoothed.groupBy("lang").agg(sum_per_topic("counts").alias("totals")),
            ["lang"],
        )
        log_probs = zip_with(
            "counts", "totals", lambda count, total: log(count / total)
        )
        weights = block_vocab.join(
            totals.join(smoothed).select(term, log_probs.alias("log_odds")), "term"
        )
        return blocks.groupBy("_block").cogroup(
            weights.select("block", "term.*", "slot", "log_odds").groupBy("block")
        )

    def run_em_iteration(counts: DataFrame) -> tuple[DataFrame, float]:
        schema = "lang string, word string, counts array<double>, likelihood double"
        expected_counts = (
            cogroup_with_weights(counts)
            .applyInArrow(run_e_step, schema)
            .groupBy("lang", "word")
        )
        counts = pin(
            expected_counts.agg(
                sum_per_topic("counts").alias("counts"),
                F.sum("likelihood").alias("likelihood"),
            )
        )
        return counts, counts.agg(F.sum("likelihood")).first()[0] / total_words

    with cached(blocks), cached(block_vocab):
        # Spark only uses a cached DataFrame's partitioning once the cache is materialised.
        blocks.count()
        block_vocab.count()
        counts = _iterate_until_converged(
            pin(_init_topic_counts(_count_words(texts), num_topics)), run_em_iteration
        )
        assignments = pin(
            cogroup_with_weights(counts).applyInArrow(
                predict_topics, "_text bigint, topic_no int"
            )
        )
    return blocked_texts.join(assignments, "_text", "left").select(
        *texts.columns, "topic_no"
    )


def assign_topics(
    texts: DataFrame, num_topics: int, model_words: int = MAX_DRIVER_VOCAB_SIZE
) -> DataFrame:
    """Add ``topic_no``, from 0 to ``num_topics - 1``. Identical texts get the same topic.

    ``texts`` must already be materialised with ``pin``. The full vocabulary is always used;
    ``model_words`` only decides whether the model is stored on the driver or in a DataFrame.
    """
    word_counts = _count_words(texts).limit(model_words + 1).toArrow()
    if not len(word_counts):
        return texts.withColumn("topic_no", lit(0))
    if len(word_counts) > model_words:
        return _assign_by_joins(texts, num_topics)
    word_counts = word_counts.sort_by(
        [("count", "descending"), ("lang", "ascending"), ("word", "ascending")]
    )
    vocabulary = pc.binary_join_element_wise(
        word_counts["lang"], word_counts["word"], " "
    ).combine_chunks()
    lang_idx = (
        word_counts["lang"].combine_chunks().dictionary_encode().indices.to_numpy()
    )

    def to_log_probs(counts: np.ndarray) -> np.ndarray:
        return np.log(
            [
                topic / np.bincount(lang_idx, topic)[lang_idx]
                for topic in counts + SMOOTHING
            ]
        )

    def run_em_iteration(log_probs: np.ndarray) -> tuple[np.ndarray, float]:
        counts, log_lik = _compute_expected_counts(texts, vocabulary, log_probs)
        return to_log_probs(counts), log_lik

    noise = np.random.default_rng(SEED).lognormal(
        0, INITIAL_SPREAD, (num_topics, len(word_counts))
    )
    score = _scorer(
        vocabulary,
        _iterate_until_converged(
            to_log_probs(word_counts["count"].to_numpy() * noise), run_em_iteration
        ),
    )

    @arrow_udf("int")
    def predict_topics(lang: pa.Array, words: pa.Array) -> pa.Array:
        return pa.array(score(lang, words)[0].argmax(axis=0), pa.int32())

    return texts.withColumn("topic_no", predict_topics("lang", "words"))


def describe_topics(assignments: DataFrame, k: int = 10) -> DataFrame:
    """Return each topic's text count (``texts``) and ``k`` most frequent representative words (``topic_words``).

    A word is representative if its relative frequency is at least as high in the topic as in the language.
    """
    topic_keys = ["lang", "topic_no"]
    sizes = assignments.groupBy(*topic_keys).agg(
        F.count("*").alias("texts"), F.sum(size("words")).alias("in_topic")
    )
    sizes = LookupTable(
        sizes.withColumn("in_lang", F.sum("in_topic").over(Window.partitionBy("lang"))),
        topic_keys,
    )
    # Relative frequencies are compared by exact cross-multiplication, which overflows 64 bits on a large corpus.
    count = col("count").cast("decimal(18,0)")
    corpus_count = F.sum(count).over(Window.partitionBy("lang", "word"))
    counts = sizes.join(
        pin(
            _count_words(assignments, "topic_no").withColumn("everywhere", corpus_count)
        )
    )
    representative_words = counts.where(
        count * col("in_lang") >= col("everywhere") * col("in_topic")
    )
    return (
        top_k(representative_words, k, [desc("count"), "word"], topic_keys)
        .groupBy(*topic_keys, "texts")
        .agg(
            sort_array(collect_list(struct("place", "word")))["word"].alias(
                "topic_words"
            )
        )
    )
