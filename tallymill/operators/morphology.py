"""Extend dictionary lemmatisation with learned suffix rules and context-based disambiguation.

Out-of-vocabulary words are lemmatised like known words with the same suffix. An ambiguous form
resolves to the candidate lemma whose unambiguous forms have the most similar contexts in the
corpus. The stop-word marker is one such candidate, so a form is dropped only where it ranks first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    left,
    length,
    lit,
    log,
    log1p,
    max_by,
    min_by,
    nullif,
    right,
    sequence,
    startswith,
    struct,
    substr,
    transform,
    when,
)

from tallymill.functions.values import coalesce_zero
from tallymill.operators.joins import LookupTable
from tallymill.operators.lemmas import (
    STOP_WORD_MARKER,
    dictionary,
    look_up_lemmas,
    lemma_or_stop_marker,
    collect_ordered_words,
)
from tallymill.sources.scratch import pin

MAX_SUFFIX_LENGTH = 5
MIN_STEM_LENGTH = 3

# Thresholds for accepting a rule whose output is not a known lemma. Support is the number of
# dictionary forms that follow the rule; confidence is their share of all forms with its suffix.
MIN_RULE_SUPPORT = 5
MIN_RULE_CONFIDENCE = 0.8

# Pseudocount added to both observed and expected co-occurrence counts before comparing them.
SMOOTHING = 1.0


def _candidate_suffixes(word_col: str) -> Column:
    """Return the word's suffixes, from empty up to the longest allowed by the suffix and stem limits."""
    max_length = greatest(
        least(length(word_col) - MIN_STEM_LENGTH, lit(MAX_SUFFIX_LENGTH)), lit(0)
    )
    return transform(sequence(lit(0), max_length), lambda n: right(col(word_col), n))


def learn_suffix_rules(word_forms_df: DataFrame) -> DataFrame:
    """Learn ``ending`` to ``replacement`` rules with their support (``examples``) and confidence (``share``)."""
    entries_df = (
        word_forms_df.filter(~col("is_stop"))
        .select("lang", "word_form", "lemma")
        .distinct()
    )
    stem_length = length("word_form") - length("ending")
    preserves_stem = startswith("lemma", left("word_form", stem_length))
    rules_df = (
        entries_df.withColumn("ending", explode(_candidate_suffixes("word_form")))
        .withColumn(
            "replacement", when(preserves_stem, substr("lemma", stem_length + 1))
        )
        .groupBy("lang", "ending", "replacement")
        .agg(count("*").alias("examples"))
    )
    confidence = col("examples") / F.sum("examples").over(
        Window.partitionBy("lang", "ending")
    )
    return rules_df.withColumn("share", confidence).filter(isnotnull("replacement"))


def infer_lemmas(words_df: DataFrame, word_forms_df: DataFrame) -> DataFrame:
    """Infer a lemma (``guess``) for each distinct ``(lang, word_form)`` with a qualifying suffix rule.

    Candidates are ranked by whether the lemma is in the dictionary, then by suffix length, then by
    rule support.
    """
    rule_lookup = LookupTable(learn_suffix_rules(word_forms_df), ["lang", "ending"])
    known_lemmas_df = word_forms_df.select(
        "lang", col("lemma").alias("guess"), lit(True).alias("is_known")
    )
    stem = left("word_form", length("word_form") - length("ending"))
    matches_df = rule_lookup.join(
        words_df.withColumn("ending", explode(_candidate_suffixes("word_form"))),
        "inner",
    )
    meets_thresholds = (col("examples") >= MIN_RULE_SUPPORT) & (
        col("share") >= MIN_RULE_CONFIDENCE
    )
    rank_key = struct(isnotnull("is_known"), length("ending"), "examples", "guess")
    return (
        matches_df.withColumn("guess", concat(stem, "replacement"))
        .join(known_lemmas_df.distinct(), ["lang", "guess"], "left")
        .filter(col("is_known") | meets_thresholds)
        .groupBy("lang", "word_form")
        .agg(max_by("guess", rank_key).alias("guess"))
    )


def _explode_neighbours(tokens_df: DataFrame) -> DataFrame:
    """Explode each token into two rows, one for the ``neighbour`` on each side."""
    return tokens_df.withColumn("neighbour", explode(array("before", "after")))


def disambiguate_lemmas(tokens_df: DataFrame, word_forms_df: DataFrame) -> DataFrame:
    """Select a lemma (``choice``) by naive Bayes for each ambiguous form and pair of neighbours.

    A candidate's score is its frequency times the observed-to-expected co-occurrence ratio for each
    neighbour. Lemma and co-occurrence counts come from unambiguous tokens only. Stop words pool
    their co-occurrence counts, but their frequency is limited to that of the form itself.
    """
    context_keys = ["lang", "word_form", "before", "after"]
    pair_counts_df = pin(
        _explode_neighbours(tokens_df.filter(~col("is_ambiguous")))
        .groupBy("lang", lemma_or_stop_marker().alias("lemma"), "neighbour")
        .agg(count("*").alias("together"))
    )
    contexts_df = pin(tokens_df.filter("is_ambiguous").groupBy(*context_keys).count())
    lemmas_df = word_forms_df.select(
        *context_keys[:2], lemma_or_stop_marker().alias("lemma")
    ).distinct()
    lemmas_df = lemmas_df.join(
        contexts_df.groupBy(*context_keys[:2]).agg(F.sum("count").alias("of_form")),
        context_keys[:2],
    )
    candidates_df = _explode_neighbours(
        LookupTable(lemmas_df, context_keys[:2]).join(contexts_df, "inner")
    )
    marginal_keys = {
        "of_lemma": ["lang", "lemma"],
        "of_neighbour": ["lang", "neighbour"],
        "all": ["lang"],
    }
    for name, keys in marginal_keys.items():
        candidates_df = LookupTable(
            pair_counts_df.groupBy(*keys).agg(F.sum("together").alias(name)), keys
        ).join(candidates_df)
    candidates_df = LookupTable(pair_counts_df, ["lang", "lemma", "neighbour"]).join(
        candidates_df
    )

    expected_count = coalesce_zero(col("of_lemma") / col("all") * col("of_neighbour"))
    smoothed_pmi = log(
        (coalesce_zero("together") + SMOOTHING) / (expected_count + SMOOTHING)
    )
    frequency = when(col("lemma") == STOP_WORD_MARKER, col("of_form")).otherwise(
        coalesce_zero("of_lemma")
    )
    return (
        candidates_df.groupBy(*context_keys, "lemma")
        .agg((log1p(F.max(frequency)) + F.sum(smoothed_pmi)).alias("score"))
        .groupBy(*context_keys)
        .agg(min_by("lemma", struct(-col("score"), "lemma")).alias("choice"))
    )


def lemmatise_in_context(posts_df: DataFrame, word_forms_df: DataFrame) -> DataFrame:
    """Return each post's ``lemmas`` without stop words, plus disambiguated, inferred and unknown token counts."""
    post_window = Window.partitionBy("post_id").orderBy("position")
    # The "<" and ">" prefixes distinguish left from right neighbours. A prefix on its own marks
    # the start or end of the post.
    base_form = coalesce("lemma", "word_form")
    tokens_df = pin(
        look_up_lemmas(posts_df, dictionary(word_forms_df)).withColumns(
            {
                "before": concat_ws("", lit("<"), lag(base_form).over(post_window)),
                "after": concat_ws("", lit(">"), lead(base_form).over(post_window)),
            }
        )
    )
    is_unknown = isnotnull("word_form") & isnull("lemma")
    unknown_words_df = (
        tokens_df.filter(is_unknown).select("lang", "word_form").distinct()
    )
    inferred = LookupTable(
        infer_lemmas(unknown_words_df, word_forms_df), ["lang", "word_form"]
    )
    disambiguated = LookupTable(
        disambiguate_lemmas(tokens_df, word_forms_df),
        ["lang", "word_form", "before", "after"],
    )
    return (
        disambiguated.join(inferred.join(tokens_df))
        .withColumn(
            "word", nullif(coalesce("choice", "guess", "word"), lit(STOP_WORD_MARKER))
        )
        .groupBy("post_id")
        .agg(
            collect_ordered_words().alias("lemmas"),
            count("word_form").cast("int").alias("token_count"),
            (count("word_form") - count("word")).cast("int").alias("stop_count"),
            count("choice").cast("int").alias("chosen_count"),
            count("guess").cast("int").alias("guessed_count"),
            count_if(is_unknown & isnull("guess")).cast("int").alias("unknown_count"),
        )
    )
