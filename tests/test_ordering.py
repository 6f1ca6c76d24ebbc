"""Test distributed ranking against local sorting, on skewed data where a third of the rows share one value."""

import numpy as np
import pytest
from pyspark.sql.functions import col, desc

from tallymill.operators.ordering import (
    compute_distribution,
    compute_percentiles,
    add_row_numbers,
    top_k,
)
from tallymill.operators.reshape import create_small_dataframe
from tests.support import configured, get_query_plan

GROUP_KEYS = ["a", "b", None]


@pytest.fixture(scope="module")
def values():
    rng = np.random.default_rng(5)
    return {g: [7] * 200 + rng.integers(-300, 300, 400).tolist() for g in GROUP_KEYS}


@pytest.fixture(params=[1, 23])
def rows(spark, values, many_partitions, request):
    pairs = [(g, x) for g in GROUP_KEYS for x in [*values[g], None]]
    with configured(spark, {"spark.sql.shuffle.partitions": request.param}):
        yield create_small_dataframe(
            spark,
            [(n, *pair) for n, pair in enumerate(pairs)],
            "id int, g string, x int",
        )


def test_distribution_counts_smaller_values(rows, values):
    distribution = compute_distribution(rows, "x", ["g"]).collect()
    assert len(distribution) == sum(
        len(set(group_values)) for group_values in values.values()
    )
    for row in distribution:
        group_values = values[row.g]
        assert (row.n, row.n_total) == (
            group_values.count(row.value),
            len(group_values),
        )
        assert row.n_before == sum(x < row.value for x in group_values)


def test_percentiles_match_numpy_interpolation(rows, values):
    percentiles = {f"p{percent}": percent for percent in (0, 1, 25, 50, 95, 100)}
    actual = {
        row.g: row[1:]
        for row in compute_percentiles(rows, "x", percentiles, ["g"]).collect()
    }
    assert actual == {
        g: pytest.approx(np.percentile(values[g], [*percentiles.values()]))
        for g in GROUP_KEYS
    }


def test_row_numbers_follow_global_sort_order(rows):
    ranked_rows = add_row_numbers(rows.dropna(), [desc("x"), "id"]).collect()
    sorted_rows = sorted(ranked_rows, key=lambda row: (-row.x, row.id))
    assert [row.place for row in sorted_rows] == list(range(1, 1201))


def test_top_k_prunes_rows_before_shuffle(spark):
    top_df = top_k(
        spark.range(100).withColumn("g", col("id") % 2), 2, [desc("id")], ["g"]
    )
    assert "Partial" in get_query_plan(top_df)
    assert sorted(top_df.collect()) == [(96, 0, 2), (97, 1, 2), (98, 0, 1), (99, 1, 1)]
