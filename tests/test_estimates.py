"""Test that approximate reports stay within their error bounds of the exact results."""

import numpy as np
import pytest
from pytest import approx

from tallymill.operators.phrases import find_heavy_hitter_bigrams
from tallymill.operators.reshape import create_small_dataframe
from tallymill.plans import advice, audience, experiments, loyalty
from tallymill.plans.advice_sql import TOKENS_CTE
from tallymill.plans.experiments_sql import VISITORS_CTE
from tallymill.plans.loyalty_sql import RECEIPTS_CTE
from tests.support import connect_duckdb


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_exact_values(data_dir, sql):
    """Run a DuckDB query and return a dict of the last column, keyed by all other columns."""
    return {row[:-1]: row[-1] for row in connect_duckdb(data_dir).sql(sql).fetchall()}


def test_approx_active_users_within_tolerance(spark, data_dir, tmp_path):
    expected = query_exact_values(
        data_dir,
        """SELECT grain, date_trunc(grain, started_at)::DATE, coalesce(channel, 'unknown'),
                  count(DISTINCT user_id)
           FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM visits)
           WHERE user_id IS NOT NULL GROUP BY ALL""",
    )
    rows = audience.approx_active_users(spark, data_dir, str(tmp_path)).collect()
    assert {row[:-1]: row[-1] for row in rows} == approx(expected, rel=0.05, abs=2)
    sketches_df = spark.read.parquet(str(tmp_path / "daily_sketches"))
    assert sketches_df.count() == sum(grain == "day" for grain, *_ in expected)


def test_approx_visit_profile_matches_pandas(spark, data_dir):
    visits_pdf = connect_duckdb(data_dir).table("visits").df()
    rows = audience.approx_visit_profile(spark, data_dir).collect()
    assert sorted(row.column_name for row in rows) == sorted(visits_pdf.columns)
    for row in rows:
        values = visits_pdf[row.column_name]
        assert (row.row_count, row.null_count) == (len(values), values.isna().sum())
        assert row.distinct_estimate == approx(values.nunique(), rel=0.05)
        assert row.max_length == (
            values.str.len().max() if values.dtype == object else None
        )


def test_approx_visit_profile_handles_empty_table(spark, empty_dir):
    rows = audience.approx_visit_profile(spark, empty_dir).collect()
    assert [row[1:] for row in rows] == [(0, 0, 0, None)] * 8


def test_receipt_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    amounts_by_group = query_exact_values(
        data_dir,
        f"WITH {RECEIPTS_CTE} SELECT shop, is_member, list(amount ORDER BY amount) FROM sales GROUP BY ALL",
    )
    rows = loyalty.approx_receipt_quantiles(spark, data_dir).collect()
    assert len(rows) == 5 * len(amounts_by_group)
    for row in rows:
        amounts = amounts_by_group[row.shop, row.is_member]
        ranks = np.flatnonzero(np.array(amounts) == row.amount) + 1
        assert row.receipts == len(amounts)
        assert (
            abs(ranks - row.receipts * row.percentile_no / 100).min()
            <= 0.002 * row.receipts + 1
        )


def assert_heavy_hitter_pairs(rows, exact_counts, min_share):
    totals = {lang: 0 for lang, _ in exact_counts}
    for (lang, _), count in exact_counts.items():
        totals[lang] += count
    reported = {(row.lang, row.phrase) for row in rows}
    assert reported >= {
        key
        for key, count in exact_counts.items()
        if count >= min_share * totals[key[0]]
    }
    for row in rows:
        count, error_bound = (
            exact_counts[row.lang, row.phrase],
            min_share / 2 * row.total_pairs,
        )
        assert row.total_pairs == totals[row.lang]
        assert count >= error_bound >= abs(row.estimated_count - count)


def test_frequent_phrases_within_error_bound(spark, data_dir):
    exact_counts = query_exact_values(
        data_dir,
        f"""WITH {TOKENS_CTE}
            SELECT a.lang, a.word_form || ' ' || b.word_form, count(*)
            FROM occurring a JOIN occurring b ON a.post_id = b.post_id AND a.position + 1 = b.position
            GROUP BY ALL""",
    )
    assert_heavy_hitter_pairs(
        advice.approx_frequent_phrases(spark, data_dir).collect(), exact_counts, 0.001
    )


def test_frequent_phrases_within_error_bound_when_sketch_overflows(spark):
    ranks = np.random.default_rng(1).zipf(1.15, 60_000)
    exact_counts = {
        ("xx", f"the {rank}"): n
        for rank, n in zip(*np.unique(ranks, return_counts=True))
    }
    df = create_small_dataframe(
        spark,
        [("xx", ["the", str(r)]) for r in ranks],
        "lang string, words array<string>",
    )
    rows = find_heavy_hitter_bigrams(df.repartition(4), 0.02).collect()
    assert any(row.estimated_count != exact_counts["xx", row.phrase] for row in rows)
    assert_heavy_hitter_pairs(rows, exact_counts, 0.02)


def test_bootstrap_intervals_match_numpy_resampling(spark, sample_dir):
    spend_by_arm = query_exact_values(
        sample_dir,
        f"WITH {VISITORS_CTE} SELECT test_id, arm, list(spent::DOUBLE) FROM people GROUP BY ALL",
    )
    rng = np.random.default_rng(0)
    rows = experiments.ab_bootstrap_interval(spark, sample_dir).collect()
    assert 2 * len(rows) == len(spend_by_arm)
    for row in rows:
        a, b = (sorted(spend_by_arm[row.test_id, arm]) for arm in "AB")
        means = [
            rng.choice(sample, (20_000, len(sample))).mean(axis=1) for sample in (a, b)
        ]
        low, high = np.percentile(means[1] - means[0], [2.5, 97.5])
        assert (row.visitors_a, row.visitors_b) == (len(a), len(b))
        assert (row.ci_low, row.ci_high) == approx((low, high), abs=0.1 * (high - low))
