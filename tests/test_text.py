"""Tests for contextual lemmatisation, top phrases, frequent word sets and topic modelling on synthetic posts."""

from collections import Counter
from itertools import combinations, product
from math import log2

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, collect_set, lit, pmod

from tallymill.operators.morphology import infer_lemmas, lemmatise_in_context
from tallymill.operators.reshape import create_small_dataframe
from tallymill.operators.topics import assign_topics
from tallymill.plans import advice
from tallymill.plans.advice_sql import DOCUMENT_TOP_PHRASES
from tallymill.sources.scratch import pin
from tallymill.sources.tables import ADVICE_POSTS, WORD_FORMS
from tests.support import assert_matches_sql, configured, make_df, write_tables

FORMS_BY_LEMMA = {
    "see": ["see", "sees", "saw"],
    "saw": ["saw", "saws"],
    "walk": ["walk", "walked"],
    "jump": ["jump"],
}


def make_post_rows(bodies):
    return [(post_id, "2024-01-01", "en", body) for post_id, body in enumerate(bodies)]


def test_lemmas_are_disambiguated_by_context_and_inferred_from_suffixes(spark):
    forms = [
        (form, "en", lemma, False)
        for lemma, forms in FORMS_BY_LEMMA.items()
        for form in forms
    ]
    target_bodies = ["We saw birds", "The rusty saw cuts", "jumped xyzzy", None]
    context_bodies = ["we see birds", "rusty saws cuts"] * 5
    result = lemmatise_in_context(
        make_df(spark, ADVICE_POSTS, make_post_rows(target_bodies + context_bodies)),
        make_df(spark, WORD_FORMS, [*forms, *forms, ("the", "en", "the", True)]),
    )
    assert sorted(result.collect())[: len(target_bodies)] == [
        (0, ["we", "see", "birds"], 3, 0, 1, 0, 2),
        (1, ["rusty", "saw", "cuts"], 4, 1, 1, 0, 2),
        (2, ["jump", "xyzzy"], 2, 0, 0, 1, 1),
        (3, [], 0, 0, 0, 0, 0),
    ]


def test_infers_lemmas_for_held_out_word_forms(spark, sample_dir):
    forms = WORD_FORMS.read(spark, sample_dir).filter("NOT is_stop")
    is_held_out = pmod(F.hash("word_form"), lit(10)) == 0
    expected_df = (
        forms.filter(is_held_out)
        .groupBy("lang", "word_form")
        .agg(collect_set("lemma").alias("right"))
    )
    inferred_df = infer_lemmas(expected_df.drop("right"), forms.filter(~is_held_out))
    correct_df = expected_df.join(inferred_df, ["lang", "word_form"]).filter(
        array_contains("right", col("guess"))
    )
    assert correct_df.count() / expected_df.count() > 0.95


def test_ambiguous_form_is_dropped_only_when_resolved_to_stop_word(spark):
    forms = [
        ("can", "can", True),
        ("can", "can", False),
        ("cans", "can", False),
        ("will", "will", True),
    ]
    bodies = ["rusty can leaks", "we can walk"] + [
        "rusty cans leaks",
        "we will walk",
    ] * 20
    result = lemmatise_in_context(
        make_df(spark, ADVICE_POSTS, make_post_rows(bodies)),
        make_df(spark, WORD_FORMS, [(f, "en", *r) for f, *r in forms]),
    )
    noun, verb, *_ = (row[1:4] for row in sorted(result.collect()))
    assert (noun, verb) == ((["rusty", "can", "leaks"], 3, 0), (["we", "walk"], 3, 1))


def test_context_changes_only_disambiguated_and_inferred_tokens(spark, awkward_dir):
    baseline_rows = sorted(advice.advice_lemmatise(spark, awkward_dir).collect())
    contextual_rows = sorted(
        advice.advice_lemmatise_in_context(spark, awkward_dir).collect()
    )
    for before, after in zip(baseline_rows, contextual_rows, strict=True):
        assert (
            len(after.lemmas) + after.stop_count
            == after.token_count
            == before.token_count
        )
        assert 0 <= before.stop_count - after.stop_count <= after.chosen_count
        assert (
            Counter(after.lemmas) - Counter(before.lemmas)
        ).total() <= after.chosen_count + after.guessed_count
        assert before.unknown_count == after.guessed_count + after.unknown_count


@pytest.mark.parametrize("buckets", [1, 200])
def test_top_phrases_are_exact_despite_hash_collisions(
    spark, awkward_dir, monkeypatch, buckets
):
    monkeypatch.setattr("tallymill.operators.phrases.BUCKETS", buckets)
    assert_matches_sql(
        advice.document_top_phrases(spark, awkward_dir),
        DOCUMENT_TOP_PHRASES,
        awkward_dir,
    )


def test_stop_words_are_filtered_by_document_language(spark, tmp_path):
    documents = [
        (1, "The die is cast", "en"),
        (2, "Die the", "de"),
        (3, "the", None),
        (4, None, "en"),
    ]
    documents.append((5, "It isn't, we'll, I've", "en"))
    top_phrases = advice.document_content_phrases(
        spark, write_tables(tmp_path, documents=documents)
    )
    assert sorted(top_phrases.select("lang", "phrase").collect()) == [
        ("de", "the"),
        ("en", "cast"),
        ("en", "die"),
        ("en", "die cast"),
        ("unknown", "the"),
    ]


@pytest.mark.parametrize("tile, cells", [(8, 60_000), (512, 2**24)])
def test_word_set_counts_are_exact_with_heavily_duplicated_post(
    spark, tmp_path, monkeypatch, tile, cells
):
    monkeypatch.setattr("tallymill.operators.word_sets.TILE_WORDS", tile)
    monkeypatch.setattr("tallymill.operators.word_sets.MAX_CELLS", cells)
    bodies = [" ".join("abcdefghijklmnopqrstuv")] * 20 + [
        "a b z",
        "z y a a",
        "y z",
        None,
    ] * 10
    expected_counts = Counter(
        " ".join(words)
        for body in bodies
        for size in (2, 3, 4)
        for words in combinations(sorted(set((body or "").split())), size)
    )
    word_sets = advice.advice_frequent_word_sets(
        spark, write_tables(tmp_path, advice_posts=make_post_rows(bodies))
    )
    assert dict(word_sets.select("word_set", "posts").collect()) == expected_counts


def test_finds_word_sets_among_ten_thousand_frequent_words(spark, tmp_path):
    """Posts are the rows and columns of a word grid, so only the injected word pairs co-occur in two posts."""
    words = ["".join(letters) for letters in product("abcdefghij", repeat=4)]
    grid_lines = [words[100 * n : 100 * n + 100] for n in range(100)] + [
        words[n::100] for n in range(100)
    ]
    bodies = [*map(" ".join, grid_lines), *["aaaa efgh jjjj"] * 2]
    data_dir = write_tables(tmp_path, advice_posts=make_post_rows(bodies))
    word_sets = advice.advice_frequent_word_sets(
        spark, data_dir, min_posts=2, min_percent=0
    )
    assert sorted(row.word_set for row in word_sets.collect()) == [
        "aaaa efgh",
        "aaaa efgh jjjj",
        "aaaa jjjj",
        "efgh jjjj",
    ]


@pytest.mark.parametrize("tables", ["large_dir", "awkward_dir", "empty_dir"])
def test_topics_are_informative_and_labelled_by_representative_words(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    post_words = {
        row.post_id: row.lemmas
        for row in advice.advice_lemmatise(spark, data_dir).collect()
        if row.lemmas
    }
    rows = advice.advice_topic_discovery(spark, data_dir).collect()
    assert sorted((row.post_id, row.word_count) for row in rows) == sorted(
        (i, len(w)) for i, w in post_words.items()
    )
    for lang in {row.lang for row in rows}:
        posts = [row for row in rows if row.lang == lang]
        lang_counts, mutual_info = (
            Counter(word for row in posts for word in post_words[row.post_id]),
            0,
        )
        assignments = {
            (tuple(sorted(post_words[row.post_id])), row.topic_no) for row in posts
        }
        assert len(assignments) == len(dict(assignments)) and {
            row.topic_no for row in posts
        } <= set(range(6))
        for topic in range(6):
            topic_posts = [row for row in posts if row.topic_no == topic]
            topic_counts = Counter(
                word for row in topic_posts for word in post_words[row.post_id]
            )
            topic_total, total = topic_counts.total(), lang_counts.total()
            ranked_words = sorted(
                (-n, word)
                for word, n in topic_counts.items()
                if n * total >= lang_counts[word] * topic_total
            )
            assert all(
                row[4:] == (len(topic_posts), [word for _, word in ranked_words[:10]])
                for row in topic_posts
            )
            mutual_info += sum(
                n / total * log2(n * total / (lang_counts[word] * topic_total))
                for word, n in topic_counts.items()
            )
        assert mutual_info >= 0.6 or len(posts) < 2000


def test_topics_are_independent_of_model_words_limit(spark, monkeypatch):
    monkeypatch.setattr("tallymill.operators.topics._DRAWN_WORDS", 7)
    frequent_word_posts = [
        ("en", ["sleep", "night"] * 10),
        ("en", ["run", "gym"] * 10),
    ] * 20
    rare_word_posts = [
        (lang, [f"rare{post}", f"odd{post}"] * 5)
        for lang in ("en", "ru")
        for post in range(8)
    ]
    rows = [
        (post_id, *post)
        for post_id, post in enumerate(frequent_word_posts + rare_word_posts)
    ]
    posts_df = create_small_dataframe(
        spark, rows, "post_id int, lang string, words array<string>"
    )
    assignments = sorted(assign_topics(posts_df, 3, model_words=4).collect())
    assert assignments == sorted(assign_topics(posts_df, 3).collect())
    assert len({row.topic_no for row in assignments[len(frequent_word_posts) :]}) > 1


def test_topic_model_join_avoids_per_token_shuffle(spark, monkeypatch, no_broadcasts):
    def count_shuffled_rows(plan):
        node_rows = (
            plan.metrics().apply("shuffleRecordsWritten").value()
            if plan.nodeName() == "Exchange"
            else 0
        )
        return node_rows + sum(
            count_shuffled_rows(plan.children().apply(i))
            for i in range(plan.children().size())
        )

    def check_shuffle_and_pin(df):
        df.collect()
        assert (
            count_shuffled_rows(df._jdf.queryExecution().executedPlan())
            < num_posts * words_per_post / 20
        )
        return pin(df)

    num_posts, words_per_post = 100, 500
    post_words = [
        [f"w{post % 2}{(post + i * i) % 23}" for i in range(words_per_post)]
        for post in range(num_posts)
    ]
    rows = [
        (post, "en" if post % 3 else "ru", [*words, f"rare{post}"])
        for post, words in enumerate(post_words)
    ]
    posts_df = pin(
        create_small_dataframe(
            spark, rows, "post_id int, lang string, words array<string>"
        ).repartition(2)
    )
    monkeypatch.setattr("tallymill.operators.topics.pin", check_shuffle_and_pin)
    monkeypatch.setattr(
        "tallymill.operators.topics._BLOCK_WORDS", 20 * words_per_post, raising=False
    )
    with configured(
        spark,
        {
            "spark.sql.adaptive.enabled": False,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 10,
        },
    ):
        assignments = sorted(assign_topics(posts_df, 2, model_words=4).collect())
    assert assignments == sorted(assign_topics(posts_df, 2).collect())
    assert {row.topic_no for row in assignments} == {0, 1}


def test_topic_model_join_preserves_duplicate_and_null_language_rows(spark):
    rows = [
        ("en", ["sleep", "night"]),
        ("en", ["night", "sleep"]),
        ("en", [None, "gym"]),
        (None, ["gym"]),
    ] * 2
    assignments = assign_topics(
        create_small_dataframe(spark, rows, "lang string, words array<string>"),
        2,
        model_words=1,
    ).collect()
    assert Counter((row.lang, *row.words) for row in assignments) == Counter(
        (lang, *words) for lang, words in rows
    )
    assert all((row.topic_no is None) == (row.lang is None) for row in assignments)
    assert len({row.topic_no for row in assignments if "sleep" in row.words}) == 1


def test_assigns_topics_to_underrepresented_language(spark):
    english_posts = [
        ("en", [f"word{(post + offset) % 20}" for offset in range(5)])
        for post in range(400)
    ]
    russian_posts = [("ru", ["сон", "ночь"] * 10), ("ru", ["бег", "зал"] * 10)] * 2
    posts_df = create_small_dataframe(
        spark, english_posts + russian_posts, "lang string, words array<string>"
    )
    assignments = (
        assign_topics(posts_df, 2, model_words=12).filter("lang = 'ru'").collect()
    )
    assert {row.topic_no for row in assignments} == {0, 1}
