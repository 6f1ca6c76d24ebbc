"""Streaming ingestion of advice posts and incremental word frequency counts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    lit,
    when,
)

from tallymill.functions.periods import truncate_to_month
from tallymill.functions.text import has_letters
from tallymill.operators.joins import LookupTable, union_all
from tallymill.operators.lemmas import dictionary, look_up_lemmas
from tallymill.sources.files import RAW_LINE, stream_files
from tallymill.sources.scratch import pin
from tallymill.sources.store import Store, StoredTable
from tallymill.sources.tables import ADVICE_POSTS, WORD_FORMS
from tallymill.streaming.runner import add_to_totals, run_stream

POSTS = StoredTable("posts", ADVICE_POSTS.schema, partition_by="url_encode(lang)")
REJECTED_POSTS = StoredTable(
    "rejected_posts",
    f"{ADVICE_POSTS.schema}, outcome string, {RAW_LINE} string",
    partition_by="outcome",
)
WORD_COUNTS = StoredTable(
    "word_counts",
    "post_month date, lang string, word string, occurrences bigint, posts bigint",
    partition_by="post_month",
)


def merge_posts(store: Store, delivery: DataFrame, languages: LookupTable) -> None:
    """Append posts with text in one of the ``languages`` to ``POSTS``, and quarantine the rest."""
    rejection_reason = (
        when(col(RAW_LINE).isNotNull(), "malformed")
        .when(~has_letters("body"), "no_text")
        .when(isnull("is_known"), "unknown_language")
    )
    classified_df = pin(
        languages.join(delivery).withColumn("outcome", rejection_reason)
    )
    store.append(POSTS, classified_df.filter(isnull("outcome")))
    store.append(REJECTED_POSTS, classified_df.filter(isnotnull("outcome")))


def merge_word_counts(store: Store, delivery: DataFrame, forms: LookupTable) -> None:
    """Add a batch's lemma counts to ``WORD_COUNTS``. Each post arrives once, so counts are additive."""
    keys = ["post_month", "lang", "word"]
    counts_df = pin(
        look_up_lemmas(
            delivery.withColumn("post_month", truncate_to_month("posted_at")),
            forms,
            ["post_month"],
        )
        .filter(isnotnull("word"))
        .groupBy(*keys)
        .agg(count("*").alias("occurrences"), count_distinct("post_id").alias("posts"))
    )
    add_to_totals(store, WORD_COUNTS, counts_df, keys)


def load_advice_json(
    spark: SparkSession,
    inbox: str,
    out_dir: str,
    data_dir: str,
    every: str | None = None,
) -> DataFrame:
    """Load new JSON Lines files of posts, partitioned by language, and return all posts with their outcome.

    ``data_dir`` contains the lemma dictionary, which determines the accepted languages.
    """
    languages_df = WORD_FORMS.read_checked(spark, data_dir).select(
        "lang", lit(True).alias("is_known")
    )
    merge_fn = partial(
        merge_posts, languages=LookupTable(languages_df.distinct(), ["lang"])
    )
    store = Store(spark, out_dir)
    run_stream(
        store,
        merge_fn,
        stream_files(spark, ADVICE_POSTS, inbox, "json"),
        POSTS.name,
        every,
    )
    all_posts_df = union_all(store.read(POSTS), store.read(REJECTED_POSTS))
    return all_posts_df.fillna({"outcome": "accepted"}).drop(RAW_LINE)


def stream_advice_word_counts(
    spark: SparkSession,
    inbox: str,
    out_dir: str,
    data_dir: str,
    every: str | None = None,
) -> DataFrame:
    """Update monthly word frequencies as posts arrive; ``data_dir`` contains the lemma dictionary."""
    merge_fn = partial(
        merge_word_counts, forms=dictionary(WORD_FORMS.read_checked(spark, data_dir))
    )
    store = Store(spark, out_dir)
    run_stream(
        store,
        merge_fn,
        stream_files(spark, ADVICE_POSTS, inbox),
        WORD_COUNTS.name,
        every,
    )
    return store.read(WORD_COUNTS)
