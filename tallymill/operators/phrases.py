"""Word and n-gram frequencies.

The input has one row per text, with its ``lang`` and an ordered array of ``words``.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Mapping, Sequence
from itertools import chain

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    desc,
    inline,
    isnotnull,
    lit,
    log2,
    lower,
    pmod,
    rank,
    regexp_count,
    regexp_extract_all,
    when,
    xxhash64,
)

from tallymill.functions.sketches import merger
from tallymill.functions.text import LETTER_PATTERN, word_windows
from tallymill.functions.values import ColumnOrName, column, coalesce_zero, ratio
from tallymill.operators.joins import LookupTable
from tallymill.operators.ordering import top_k
from tallymill.operators.reshape import unpivot_cases
from tallymill.sources.scratch import pin

RANKING_KEYS = ["lang", "phrase_length"]
BUCKET_KEYS = [*RANKING_KEYS, "bucket"]

# Small enough for a task to aggregate in memory, large enough that collisions don't mask the top phrases.
BUCKETS = 2**18


def _build_word_windows(
    texts: DataFrame, window_size: int, *keep_cols: str
) -> DataFrame:
    """Explode texts into sliding windows: one row per word (``w1``) with the words that follow it."""
    return texts.select("lang", *keep_cols, inline(word_windows("words", window_size)))


def phrases(texts: DataFrame, longest: int, *keep_cols: str) -> DataFrame:
    """Return one row per occurrence of an n-gram of 1 to ``longest`` words, with its hash ``bucket``."""
    word_cols = [f"w{n}" for n in range(1, longest + 1)]
    cases = {
        length: {
            "bucket": when(
                isnotnull(last_col), pmod(xxhash64(*word_cols[:length]), lit(BUCKETS))
            )
        }
        for length, last_col in enumerate(word_cols, 1)
    }
    phrase_words = [
        when(col("phrase_length") >= n, col(name))
        for n, name in enumerate(word_cols, 1)
    ]
    return (
        unpivot_cases(
            _build_word_windows(texts, longest, *keep_cols),
            ["lang", *keep_cols, *word_cols],
            "phrase_length",
            cases,
        )
        .filter(isnotnull("bucket"))
        .select(*keep_cols, *BUCKET_KEYS, concat_ws(" ", *phrase_words).alias("phrase"))
    )


def find_top_phrases(
    texts: DataFrame, text_id_col: str, k: int, longest: int = 3
) -> DataFrame:
    """Return the exact top ``k`` phrases per language and length, with document frequency in ``texts``.

    Nearly all phrases are rare, and shuffling them would move more data than the corpus itself.
    The first pass therefore counts only hash buckets, and the second counts the phrases in the
    largest buckets. A bucket's count is an upper bound for each of its phrases, which usually
    proves the result exact. For the rare ranking where it doesn't, a third pass searches every
    bucket that could still contain a top-k phrase.
    """
    occurrences = phrases(texts, longest, text_id_col)
    bucket_counts = pin(
        occurrences.groupBy(*BUCKET_KEYS).agg(count("*").alias("bound"))
    )

    def find_top_in_buckets(buckets: LookupTable) -> DataFrame:
        phrase_counts = (
            buckets.join(occurrences, "left_semi")
            .groupBy(*RANKING_KEYS, "phrase")
            .agg(
                count("*").alias("occurrences"),
                count_distinct(text_id_col).alias("texts"),
            )
        )
        return top_k(phrase_counts, k, [desc("occurrences"), "phrase"], RANKING_KEYS)

    bucket_rank = rank().over(Window.partitionBy(*RANKING_KEYS).orderBy(desc("bound")))
    top_buckets = LookupTable(
        bucket_counts.withColumn("rank", bucket_rank).filter(col("rank") <= 4 * k),
        BUCKET_KEYS,
    )
    top_phrases = pin(find_top_in_buckets(top_buckets))

    phrase_cutoffs = top_phrases.groupBy(*RANKING_KEYS).agg(
        F.min("occurrences").alias("to_beat")
    )
    bucket_cutoffs = top_buckets.table.groupBy(*RANKING_KEYS).agg(
        F.min("bound").alias("searched_down_to")
    )
    unverified_rankings = phrase_cutoffs.join(bucket_cutoffs, RANKING_KEYS).filter(
        "to_beat < searched_down_to"
    )
    if unverified_rankings.isEmpty():
        return top_phrases
    unverified_lookup = LookupTable(unverified_rankings, RANKING_KEYS)
    candidate_buckets = LookupTable(
        unverified_lookup.join(bucket_counts, "inner").filter("bound >= to_beat"),
        BUCKET_KEYS,
    )
    return unverified_lookup.join(top_phrases, "left_anti").unionByName(
        find_top_in_buckets(candidate_buckets)
    )


def find_collocations(texts: DataFrame, min_count: int) -> DataFrame:
    """Compute pointwise mutual information, in bits, for bigrams occurring at least ``min_count`` times."""
    # The last word of each text is paired with null, so word counts can be derived from bigram counts.
    bigram_counts = pin(
        _build_word_windows(texts, 2).groupBy("lang", "w1", "w2").count()
    )
    word_counts = bigram_counts.groupBy("lang", col("w1").alias("word")).agg(
        F.sum("count").alias("word_count")
    )
    frequent_words = LookupTable(
        word_counts.filter(col("word_count") >= min_count), ["lang", "word"]
    )
    lang_totals = LookupTable(
        bigram_counts.groupBy("lang").agg(F.sum("count").alias("all_words")), ["lang"]
    )

    frequent_bigrams = bigram_counts.filter(
        isnotnull("w2") & (col("count") >= min_count)
    )
    for word_col, prefix in {"w1": "first", "w2": "second"}.items():
        frequent_bigrams = frequent_words.join(
            frequent_bigrams.withColumnRenamed(word_col, "word")
        ).withColumnsRenamed(
            {"word": f"{prefix}_word", "word_count": f"{prefix}_count"}
        )
    scaled_observed = col("count").cast("double") * col("all_words")
    scaled_expected = col("first_count").cast("double") * col("second_count")
    return lang_totals.join(frequent_bigrams).select(
        "lang",
        "first_word",
        "second_word",
        col("count").alias("pair_count"),
        "first_count",
        "second_count",
        log2(scaled_observed / scaled_expected).alias("pmi"),
    )


def find_heavy_hitter_bigrams(texts: DataFrame, min_share: float) -> DataFrame:
    """Find bigrams making up at least ``min_share`` of a language's bigrams, in one pass and fixed memory.

    Every such bigram is reported, none below ``min_share / 2`` is, and the count error is less
    than ``min_share / 4`` of the total. These bounds hold because a frequent-items sketch tracking
    m items has a maximum error of about 2.6 / m of the total.
    """
    max_tracked = math.ceil(12 / min_share)
    max_reported = math.ceil(2 / min_share)
    windows = _build_word_windows(texts, 2).filter(isnotnull("w2"))
    bigrams = windows.select(
        "lang", concat_ws(" ", "w1", "w2").alias("phrase"), merger().alias("merger")
    )
    partial_sketch = call_function(
        "approx_top_k_accumulate", "phrase", lit(max_tracked)
    )
    merged_sketch = call_function("approx_top_k_combine", "sketch", lit(max_tracked))
    return (
        bigrams.groupBy("lang", "merger")
        .agg(partial_sketch.alias("sketch"), count("*").alias("pairs"))
        .groupBy("lang")
        .agg(merged_sketch.alias("sketch"), F.sum("pairs").alias("total_pairs"))
        .select(
            "*",
            inline(call_function("approx_top_k_estimate", "sketch", lit(max_reported))),
        )
        .filter(col("count") >= col("total_pairs") * (0.75 * min_share))
        .withColumnsRenamed({"item": "phrase", "count": "estimated_count"})
        .select("lang", "phrase", "estimated_count", "total_pairs")
    )


def count_pattern_matches(
    posts: DataFrame, text_col: ColumnOrName, patterns: Mapping[str, str]
) -> DataFrame:
    """Count matches (``mentions``) and matching posts per language and named regular expression."""
    match_counts = {
        name: {"hits": regexp_count("text", lit(pattern))}
        for name, pattern in patterns.items()
    }
    matching_post_count = count_if(col("hits") > 0)
    return (
        unpivot_cases(
            posts.select("lang", column(text_col).alias("text")),
            ["lang"],
            "pattern",
            match_counts,
        )
        .groupBy("lang", "pattern")
        .agg(
            coalesce_zero(F.sum("hits")).alias("mentions"),
            matching_post_count.alias("posts"),
            ratio(matching_post_count, count("*")).alias("post_share"),
        )
    )


def _build_prefix_pattern(stems: Iterable[str]) -> str:
    """Build a regex that matches the longest stem at the start of a word."""
    return f"(?<!{LETTER_PATTERN})(?:{'|'.join(map(re.escape, sorted(stems, key=len, reverse=True)))})"


def count_theme_mentions(
    posts: DataFrame, text_col: str, themes: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Run ``count_pattern_matches`` per ``theme`` for words starting with one of its lower-case stems."""
    # Scan the full text once for all stems, then match each theme against only the extracted stems.
    any_stem_pattern = _build_prefix_pattern(chain.from_iterable(themes.values()))
    matched_stems = array_join(
        regexp_extract_all(lower(text_col), lit(any_stem_pattern), 0), " "
    )
    patterns = {theme: _build_prefix_pattern(stems) for theme, stems in themes.items()}
    return count_pattern_matches(posts, matched_stems, patterns).withColumnRenamed(
        "pattern", "theme"
    )
