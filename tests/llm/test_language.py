import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallymill.llm import jobs
from tallymill.llm.kneser_ney import Scorer, train_models
from tallymill.llm.language import MAX_NGRAMS, LanguageIdentifier, drop_unidentified
from tallymill.llm.tables import DOCUMENTS
from tests.llm.support import documents, collect_row_counts, read_sample_rows
from tests.support import assert_same_rows, configured

# Syllables for four synthetic languages.
SYLLABLES = {
    "aa": ["ka", "mi", "to", "ra", "nu", "shi"],
    "bb": ["er", "ung", "sch", "ein", "zü", "ka"],
    "cc": ["по", "ст", "ов", "ни", "ра", "ый"],
    "unseen": ["ξα", "λο", "πη", "θε", "ων", "ου"],
}


def generate_sentence(lang, seed, num_words=40):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


def generate_labelled_rows(languages, rows_per_language):
    return [
        (i, generate_sentence(lang, i), lang)
        for i, lang in enumerate(languages * rows_per_language)
    ]


def fit_reference_kneser_ney(texts):
    counts = {
        4: Counter(
            f"   {text} "[i : i + 4] for text in texts for i in range(len(text) + 1)
        )
    }
    for order in (3, 2, 1):
        counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])

    def probability(ngram):
        if not ngram:
            return 2.0**-16
        ngram_counts = counts[len(ngram)]
        lower_order_prob = probability(ngram[1:])
        count_of_counts = Counter(ngram_counts.values())
        discount = (count_of_counts[1] + 1) / (
            count_of_counts[1] + 1 + 2 * (count_of_counts[2] + 1)
        )
        successor_counts = [
            n for other, n in ngram_counts.items() if other[:-1] == ngram[:-1]
        ]
        if not successor_counts:
            return lower_order_prob
        return (
            max(ngram_counts[ngram] - discount, 0)
            + discount * len(successor_counts) * lower_order_prob
        ) / sum(successor_counts)

    return lambda text: np.mean(
        [-np.log2(probability(f"   {text} "[i : i + 4])) for i in range(len(text) + 1)]
    )


def predict_languages(spark, identifier, texts):
    predictions_df = documents(spark, enumerate(texts)).select(
        "doc_id", identifier.identify("text")
    )
    return [row[1] for row in sorted(predictions_df.collect())]


@pytest.fixture(scope="module")
def identifier(spark):
    invalid_rows = [
        (None, None, "aa"),
        (None, "123", "digits"),
        (7, generate_sentence("unseen", 0), None),
    ]
    return LanguageIdentifier.fit(
        documents(spark, generate_labelled_rows(["aa", "bb", "cc"], 200) + invalid_rows)
    )


@pytest.mark.parametrize("memory", [20, 1 << 21])
def test_cross_entropy_matches_reference_kneser_ney(spark, monkeypatch, memory):
    monkeypatch.setattr("tallymill.llm.kneser_ney._REMEMBERED_COSTS", memory)
    rows = generate_labelled_rows(["aa", "bb"], 5)
    models = train_models(documents(spark, rows), 10_000)
    texts = [generate_sentence("aa", 99), generate_sentence("bb", 99), "q"]
    expected = [
        list(map(fit_reference_kneser_ney([r[1] for r in rows if r[2] == lang]), texts))
        for lang in models
    ]
    unnormalized_texts = pa.array(
        f"12 {text.upper().replace(' ', ', ')}!" for text in texts
    )
    scorer = Scorer(models.values())
    for _ in ("fresh", "remembered"):
        assert scorer.cross_entropies(unnormalized_texts)[0].T == pytest.approx(
            np.array(expected)
        )


def test_pruned_model_respects_ngram_limit_and_sums_to_one(spark):
    model = train_models(documents(spark, generate_labelled_rows(["aa"], 20)), 100)[
        "aa"
    ]
    assert 50 < len(model.shares.hashes) <= 100
    context = np.frombuffer(" ka\0".encode("utf-16-le"), np.uint64)
    all_symbols = np.arange(1, 1 << 16, dtype=np.uint64) << np.uint64(48)
    assert model.probabilities(context | all_symbols).sum() == pytest.approx(
        1, abs=1e-4
    )


@pytest.mark.parametrize("max_ngrams", [0, 600])
def test_results_are_independent_of_ngram_sharding(
    spark, monkeypatch, identifier, max_ngrams
):
    monkeypatch.setattr("tallymill.llm.kneser_ney._SHARD_NGRAMS", 150)
    monkeypatch.setattr("tallymill.llm.kneser_ney._LOOKUPS_PER_TASK", 500)
    sharded = LanguageIdentifier.fit(
        documents(spark, generate_labelled_rows(["aa", "bb", "cc"], 200)),
        max_ngrams=max_ngrams,
    )
    assert sharded.limits == pytest.approx(identifier.limits, rel=1e-9)

    texts = [
        None,
        "",
        "12",
        "Kam.",
        "ka\U00010400mi 語語語",
        *[generate_sentence(lang, 1000) for lang in SYLLABLES] * 2,
    ]
    source_df = documents(
        spark, [(i % 3 or None, text) for i, text in enumerate(texts)]
    )
    expected_df = source_df.select(
        "doc_id", "text", identifier.identify("text").alias("language")
    )
    result_df = sharded.identify_rows(source_df, "doc_id", "text")
    assert_same_rows(
        result_df.collect(),
        expected_df.select("doc_id", "text", "language.*").collect(),
    )
    assert collect_row_counts(
        drop_unidentified(source_df, sharded)
    ) == collect_row_counts(drop_unidentified(source_df, identifier))


@pytest.mark.parametrize("max_ngrams", [100, MAX_NGRAMS])
def test_each_task_uses_one_python_worker(spark, monkeypatch, max_ngrams):
    source_df = documents(spark, generate_labelled_rows(["aa", "bb"], 20))
    original_map_in_arrow = type(source_df).mapInArrow
    worker_counts = []

    def count_python_operators(plan):
        if "Exchange" in plan.nodeName():
            return 0
        children = [plan.children().apply(i) for i in range(plan.children().size())]
        return bool(re.search("Arrow|Python", plan.nodeName())) + sum(
            map(count_python_operators, children)
        )

    def map_in_arrow_spy(*args):
        mapped_df = original_map_in_arrow(*args)
        worker_counts.append(
            count_python_operators(mapped_df._jdf.queryExecution().executedPlan())
        )
        return mapped_df

    monkeypatch.setattr(type(source_df), "mapInArrow", map_in_arrow_spy)
    with configured(spark, {"spark.sql.adaptive.enabled": False}):
        assert (
            LanguageIdentifier.fit(source_df, max_ngrams=max_ngrams)
            .identify_rows(source_df, "doc_id")
            .count()
            == 40
        )
    assert set(worker_counts) == {1}


def test_new_texts_of_any_length_are_identified(spark, identifier):
    cases = [
        (lang, num_words) for lang in ("aa", "bb", "cc") for num_words in (5, 50, 50)
    ] + [("bb", 300_000)]
    results = predict_languages(
        spark,
        identifier,
        [generate_sentence(lang, 1000, num_words) for lang, num_words in cases],
    )
    assert [(r.lang_pred, r.rejected) for r in results] == [
        (lang, False) for lang, _ in cases
    ]
    assert all(0.9 < r.score <= 1 for r in results)


def test_unknown_languages_and_gibberish_are_rejected(spark, identifier):
    results = predict_languages(
        spark,
        identifier,
        [generate_sentence("unseen", 1), "xqj vwpf jjqx dlgb", "\U00010400\U00010401"],
    )
    assert all(r.rejected and r.lang_pred in identifier.models for r in results)


def test_short_text_is_not_rejected_for_one_unlikely_character(spark, identifier):
    assert not predict_languages(spark, identifier, ["Kam."])[0].rejected


def test_texts_without_letters_are_undetermined(spark, identifier):
    assert list(identifier.models) == ["aa", "bb", "cc"]
    assert (
        predict_languages(spark, identifier, [None, "", " \n", "12 + 3 😀", "́"])
        == [("und", 0, None, True)] * 5
    )


def test_filter_keeps_accepted_rows_unchanged(spark, identifier):
    accepted_rows = [
        (None, generate_sentence("aa", 1)),
        (1, generate_sentence("cc", 2)),
        (1, generate_sentence("cc", 2)),
    ]
    source_df = documents(
        spark, [*accepted_rows, (2, None), (3, generate_sentence("unseen", 3))]
    )
    result_df = drop_unidentified(source_df, identifier)
    assert result_df.dtypes == source_df.dtypes
    assert collect_row_counts(result_df, "doc_id", "text") == Counter(accepted_rows)


def test_fits_every_label_and_breaks_ties_by_first_label(spark):
    rows = [(i, generate_sentence("aa", i // 2), f"l{i:02}") for i in range(60)]
    small_identifier = LanguageIdentifier.fit(documents(spark, rows))
    assert list(small_identifier.models) == [row[2] for row in rows]
    assert (
        predict_languages(spark, small_identifier, [rows[1][1]])[0].lang_pred == "l00"
    )


def test_empty_training_set_predicts_undetermined_without_rejecting(spark):
    empty_identifier = LanguageIdentifier.fit(documents(spark, []))
    assert predict_languages(spark, empty_identifier, ["some words"]) == [
        ("und", 0, None, False)
    ]
    assert predict_languages(spark, empty_identifier, []) == []


def test_job_is_accurate_on_held_out_documents(spark, sample_dir):
    true_labels = dict(read_sample_rows(sample_dir, DOCUMENTS, "doc_id", "lang"))
    rows = jobs.document_languages(spark, sample_dir).collect()
    assert {r.doc_id: r.held_out for r in rows} == {
        i: zlib.crc32(str(i).encode()) % 3 == 1 for i in true_labels
    }
    assert (
        np.mean([r.lang_pred == true_labels[r.doc_id] for r in rows if r.held_out])
        > 0.97
    )
    assert np.mean([r.rejected for r in rows]) <= 0.01
