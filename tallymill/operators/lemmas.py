"""Lemmatisation by joining tokens to a dictionary of word forms."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    isnotnull,
    lit,
    posexplode_outer,
    sort_array,
    struct,
    when,
)

from tallymill.functions.text import tokens
from tallymill.operators.joins import LookupTable
from tallymill.operators.reshape import repartition_for_parallelism
from tallymill.session import get_default_parallelism, get_shuffle_partitions

# Maps language codes to the names of Spark's built-in stop-word lists.
STOP_LISTS = {
    "de": "german",
    "en": "english",
    "es": "spanish",
    "fr": "french",
    "ru": "russian",
}

# Sentinel that replaces the lemma of any stop word when comparing dictionary entries.
STOP_WORD_MARKER = "<stop>"


def _stop_tokens(language: str) -> list[str]:
    """Tokenise a built-in stop-word list the same way as the input text, so "isn't" yields "isn" and "t"."""
    return sorted(
        set(
            re.findall(
                r"[^\W\d_]+", " ".join(StopWordsRemover.loadDefaultStopWords(language))
            )
        )
    )


def lemma_or_stop_marker() -> Column:
    """Return a dictionary entry's lemma, or ``STOP_WORD_MARKER`` if it is a stop word."""
    return when(col("is_stop"), STOP_WORD_MARKER).otherwise(col("lemma"))


def remove_stop_words(documents: DataFrame) -> DataFrame:
    """Remove stop words from ``words`` using the built-in list for each row's language; no dictionary is needed."""

    def is_not_stop_word(word: Column) -> Column:
        is_stop = lit(False)
        for lang, list_name in STOP_LISTS.items():
            is_stop = when(
                col("lang") == lang, word.isin(_stop_tokens(list_name))
            ).otherwise(is_stop)
        return ~is_stop

    return documents.withColumn("words", F.filter("words", is_not_stop_word))


def dictionary(word_forms: DataFrame) -> LookupTable:
    """Deduplicate by language and word form, keeping the minimum lemma and setting ``is_stop`` if any entry does."""
    entries = word_forms.groupBy("lang", "word_form").agg(
        F.min("lemma").alias("lemma"),
        bool_or("is_stop").alias("is_stop"),
        (F.min(lemma_or_stop_marker()) != F.max(lemma_or_stop_marker())).alias(
            "is_ambiguous"
        ),
    )
    return LookupTable(entries, ["lang", "word_form"])


def look_up_lemmas(
    posts: DataFrame, forms: LookupTable, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per token, or a single row with a null ``word_form`` for a post with no tokens.

    ``word`` is the token's lemma, the token itself if it is not in the dictionary, or null for a
    stop word. Posts are repartitioned by id before the explode, while they are still compact. With a
    broadcast dictionary, grouping the tokens by post then needs no further shuffle.
    """
    spark = posts.sparkSession
    docs = posts.select("post_id", "lang", *extra_cols, "body")
    partitions = max(
        min(docs.rdd.getNumPartitions(), get_shuffle_partitions(spark)),
        get_default_parallelism(spark),
    )
    exploded = docs.repartition(partitions, "post_id").select(
        "post_id",
        "lang",
        *extra_cols,
        posexplode_outer(tokens("body")).alias("position", "word_form"),
    )
    word = when(col("is_stop"), None).otherwise(coalesce("lemma", "word_form"))
    return forms.join(exploded).withColumn("word", word)


def collect_ordered_words() -> Column:
    """Aggregate a post's non-null ``word`` values into an array ordered by token position."""
    indexed_word = when(isnotnull("word"), struct("position", "word"))
    return sort_array(collect_list(indexed_word))["word"]


def _lemmatise_map_side(posts: DataFrame, forms: DataFrame) -> DataFrame:
    """Lemmatise posts map-side to avoid a shuffle join. The dictionary must be small enough to broadcast."""
    entries = forms.select(
        concat_ws(" ", "lang", "word_form").alias("form"), "lemma", "is_stop"
    )
    broadcast_entries = posts.sparkSession.sparkContext.broadcast(
        entries.toArrow().combine_chunks()
    )

    def lemmatise_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        lookup_keys, lemma, is_stop = (
            column.combine_chunks() for column in broadcast_entries.value.columns
        )
        for batch in batches:
            words, post_idx = batch["tokens"].flatten(), pc.list_parent_indices(
                batch["tokens"]
            )
            entry_idx = pc.index_in(
                pc.binary_join_element_wise(batch["lang"].take(post_idx), words, " "),
                lookup_keys,
            )
            keep_mask = pc.invert(is_stop.take(entry_idx).fill_null(False))
            num_tokens, num_lemmas, num_unknown = (
                np.bincount(indices.to_numpy(), minlength=len(batch)).astype(np.int32)
                for indices in (
                    post_idx,
                    post_idx.filter(keep_mask),
                    post_idx.filter(entry_idx.is_null()),
                )
            )
            offsets = pa.array(np.append(0, num_lemmas.cumsum()), pa.int32())
            lemmas = pa.ListArray.from_arrays(
                offsets, pc.coalesce(lemma.take(entry_idx), words).filter(keep_mask)
            )
            counts = {
                "token_count": num_tokens,
                "stop_count": num_tokens - num_lemmas,
                "unknown_count": num_unknown,
            }
            yield pa.record_batch(
                {
                    "post_id": batch["post_id"],
                    "lang": batch["lang"],
                    "lemmas": lemmas,
                    **counts,
                }
            )

    tokenised = repartition_for_parallelism(posts, "post_id").select(
        "post_id", "lang", tokens("body").alias("tokens")
    )
    added_fields_ddl = (
        "lemmas array<string>, token_count int, stop_count int, unknown_count int"
    )
    return tokenised.mapInArrow(
        lemmatise_batches,
        f"{tokenised.drop('tokens').schema.toDDL()}, {added_fields_ddl}",
    )


def lemmatise(posts: DataFrame, forms: LookupTable) -> DataFrame:
    """Return each post's ``lemmas`` without stop words, plus its total, stop-word and unknown token counts.

    Context is ignored and out-of-vocabulary words are left unchanged; ``morphology`` handles both.
    """
    if forms.is_small:
        return _lemmatise_map_side(posts, forms.table)
    return (
        look_up_lemmas(posts, forms)
        .groupBy("post_id", "lang")
        .agg(
            collect_ordered_words().alias("lemmas"),
            count("word_form").cast("int").alias("token_count"),
            count_if("is_stop").cast("int").alias("stop_count"),
            (count("word_form") - count("lemma")).cast("int").alias("unknown_count"),
        )
    )
