"""Text analysis of burnout advice posts: cleaning, lemmatisation and frequency counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode, size

from tallymill.functions.text import (
    clean_text,
    extract_durations,
    duration_minutes,
    tokens,
)
from tallymill.functions.values import coalesce_unknown
from tallymill.operators import phrases
from tallymill.operators.joins import LookupTable
from tallymill.operators.lemmas import (
    dictionary,
    lemmatise,
    look_up_lemmas,
    remove_stop_words,
)
from tallymill.operators.morphology import lemmatise_in_context
from tallymill.operators.reshape import repartition_for_parallelism
from tallymill.operators.topics import assign_topics, describe_topics
from tallymill.operators.word_sets import find_frequent_word_sets
from tallymill.sources.outputs import Outputs
from tallymill.sources.scratch import pin
from tallymill.sources.tables import ADVICE_POSTS, DOCUMENTS, WORD_FORMS

# English and Russian stems for each theme, matched as word prefixes.
THEME_STEMS = {
    "sleep": ("sleep", "slept", "спат", "спит", "спал", "сплю"),
    "sport": ("sport", "спорт"),
    "walk": ("walk", "прогул"),
    "holiday": ("holiday", "отпуск"),
    "rest": ("relax", "отдых"),
    "hobby": ("hobb", "хобб"),
}


def _read_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_for_parallelism(ADVICE_POSTS.read(spark, data_dir), "post_id")


def _read_lemmatised_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return lemmatise(
        ADVICE_POSTS.read(spark, data_dir), dictionary(WORD_FORMS.read(spark, data_dir))
    )


def advice_clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise each post to lowercase words, returning both the cleaned text and its tokens."""
    return _read_posts(spark, data_dir).select(
        "post_id",
        clean_text("body").alias("clean_text"),
        tokens("body").alias("tokens"),
        size(tokens("body")).alias("token_count"),
    )


def advice_theme_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mentions of sleep, sport, walks, holidays, rest and hobbies per language."""
    return phrases.count_theme_mentions(
        _read_posts(spark, data_dir), "body", THEME_STEMS
    )


def advice_duration_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each duration mentioned in a post, such as hours of sleep, and convert it to minutes."""
    return (
        _read_posts(spark, data_dir)
        .select(
            "post_id", posexplode(extract_durations("body")).alias("index", "mention")
        )
        .select(
            "post_id",
            (col("index") + 1).alias("mention_no"),
            duration_minutes("mention").alias("minutes"),
        )
    )


def advice_lemmatise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's lemmas, excluding stop words, and its dictionary coverage."""
    return _read_lemmatised_posts(spark, data_dir).drop("lang")


def advice_lemmatise_in_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lemmatise each post, disambiguating by context and inferring lemmas for out-of-vocabulary words."""
    return lemmatise_in_context(
        ADVICE_POSTS.read(spark, data_dir), WORD_FORMS.read(spark, data_dir)
    )


def advice_collocations(
    spark: SparkSession, data_dir: str, min_count: int = 5
) -> DataFrame:
    """Score bigrams by how much more often they occur than their word frequencies predict."""
    texts = _read_lemmatised_posts(spark, data_dir).withColumnRenamed("lemmas", "words")
    return phrases.find_collocations(texts, min_count)


def advice_frequent_word_sets(
    spark: SparkSession,
    data_dir: str,
    min_posts: int = 5,
    min_percent: int = 2,
    largest: int = 4,
) -> DataFrame:
    """Find sets of words that frequently co-occur in a post, adjacent or not."""
    lemmas = look_up_lemmas(
        ADVICE_POSTS.read(spark, data_dir), dictionary(WORD_FORMS.read(spark, data_dir))
    )
    itemsets = find_frequent_word_sets(
        lemmas, "post_id", min_posts, min_percent, largest
    )
    return itemsets.withColumnRenamed("texts", "posts")


def approx_frequent_phrases(
    spark: SparkSession, data_dir: str, share: float = 0.001
) -> DataFrame:
    """Find the most frequent bigrams per language, for corpora with too many bigrams to count in full."""
    return phrases.find_heavy_hitter_bigrams(
        _read_posts(spark, data_dir).withColumn("words", tokens("body")), share
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    documents = repartition_for_parallelism(DOCUMENTS.read(spark, data_dir), "doc_id")
    return documents.withColumns(
        {"lang": coalesce_unknown("lang"), "words": tokens("text")}
    )


def document_top_phrases(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return the most frequent unigrams, bigrams and trigrams per language, without a lemma dictionary."""
    top_phrases = phrases.find_top_phrases(
        _read_documents(spark, data_dir), "doc_id", k
    )
    return top_phrases.withColumnRenamed("texts", "document_count")


def document_content_phrases(
    spark: SparkSession, data_dir: str, k: int = 20
) -> DataFrame:
    """Return the most frequent unigrams and bigrams per language after removing common stop words."""
    top_phrases = phrases.find_top_phrases(
        remove_stop_words(_read_documents(spark, data_dir)), "doc_id", k, longest=2
    )
    return top_phrases.withColumnRenamed("texts", "document_count")


def advice_text_analysis(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 50
) -> DataFrame:
    """Lemmatise raw posts and find the most frequent lemmas, bigrams and trigrams per language.

    Writes ``lemmatised_posts`` and ``frequencies``, and returns the latter.
    """
    posts = ADVICE_POSTS.read_checked(spark, data_dir)
    lemma_dictionary = dictionary(WORD_FORMS.read_checked(spark, data_dir))
    writer = Outputs(spark, out_dir)
    texts = writer.table("lemmatised_posts", lemmatise(posts, lemma_dictionary))
    top_phrases = phrases.find_top_phrases(
        texts.withColumnRenamed("lemmas", "words"), "post_id", k
    )
    return writer.table("frequencies", top_phrases.withColumnRenamed("texts", "posts"))


def advice_topic_discovery(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, topics: int = 6
) -> DataFrame:
    """Fit an unsupervised topic model and label each post with its topic and that topic's representative words.

    Posts containing only stop words get no topic. Writes ``topics`` and ``post_topics``, and returns the latter.
    """
    posts = ADVICE_POSTS.read_checked(spark, data_dir)
    lemmatised = lemmatise(posts, dictionary(WORD_FORMS.read_checked(spark, data_dir)))
    texts = pin(lemmatised.selectExpr("post_id", "lang", "lemmas AS words")).filter(
        size("words") > 0
    )
    assignments = pin(assign_topics(texts, topics))
    writer = Outputs(spark, out_dir)
    topic_lookup = LookupTable(
        writer.table("topics", describe_topics(assignments)), ["lang", "topic_no"]
    )
    columns = (
        "post_id",
        "lang",
        "size(words) AS word_count",
        "topic_no",
        "texts AS topic_posts",
        "topic_words",
    )
    return writer.table(
        "post_topics", topic_lookup.join(assignments).selectExpr(*columns)
    )
