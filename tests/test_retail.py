"""Test that the loyalty analysis aggregates receipts in one shuffle without skew. All receipt lines are synthetic."""

import re
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, lit, when

from tallymill.plans.loyalty import loyalty_programme_analysis
from tallymill.sources.outputs import Outputs
from tallymill.sources.tables import RECEIPT_LINES
from tests.support import assert_same_rows, configured, make_df, get_query_plan


def make_receipt_lines_df(spark, num_rows, receipt_id):
    """Build distinct receipt lines, each with a quantity of 1 and a unit price of 2."""
    values = {
        "receipt_id": receipt_id,
        "product_id": col("id"),
        "sold_at": lit("2024-01-05"),
    }
    values["unit_price"] = lit(2)
    dtypes = make_df(spark, RECEIPT_LINES, []).dtypes
    return spark.range(num_rows).select(
        *[values.get(name, lit(1)).cast(dtype).alias(name) for name, dtype in dtypes]
    )


@pytest.fixture
def receipts(spark, tmp_path_factory):
    """Return a function that runs the loyalty analysis on receipt lines and captures its ``receipts`` DataFrame."""

    def run_analysis(lines_df):
        data_dir = str(tmp_path_factory.mktemp("till"))
        lines_df.write.parquet(RECEIPT_LINES.path(data_dir))
        with patch.object(
            Outputs, "tables", autospec=True, side_effect=Outputs.tables
        ) as tables_spy:
            loyalty_programme_analysis(spark, data_dir)
        return tables_spy.call_args.kwargs["receipts"]

    return run_analysis


def get_max_shuffle_rows_per_task(node):
    child_maxima = [
        get_max_shuffle_rows_per_task(node.children().apply(i))
        for i in range(node.children().size())
    ]
    partitions = (
        node.execute().toJavaRDD().glom().collect()
        if node.nodeName() == "Exchange"
        else []
    )
    return max([0, *child_maxima, *map(len, partitions)])


def test_receipt_lines_are_shuffled_once(spark, receipts):
    totals_df = receipts(make_receipt_lines_df(spark, 400, col("id") % 100))
    assert len(re.findall(r"\(\d+\) Exchange", get_query_plan(totals_df))) == 1
    assert totals_df.select("amount", "units").collect() == [(8, 4)] * 100


def test_large_receipt_does_not_skew_shuffle(spark, receipts):
    lines_df = make_receipt_lines_df(
        spark, 60_000, when(col("id") < 20_000, -1).otherwise(col("id") % 10_000)
    )
    with configured(spark, {"spark.sql.adaptive.enabled": False}):
        totals_df = receipts(lines_df.union(lines_df.filter("product_id % 10 = 0")))
        assert (
            get_max_shuffle_rows_per_task(
                totals_df._jdf.queryExecution().executedPlan()
            )
            < 10_000
        )
    assert sorted(totals_df.groupBy("amount", "units").count().collect()) == [
        (8, 4, 10_000),
        (40_000, 20_000, 1),
    ]


def test_receipt_totals_handle_duplicates_nulls_and_reused_ids(spark, receipts):
    line = {
        "receipt_id": 1,
        "line_no": 1,
        "sold_at": "2024-01-05",
        "shop": "main",
        "quantity": 2,
        "unit_price": 5,
    }
    rows = [
        line,
        line,
        line | {"department": ""},
        line | {"quantity": 3},
        line | {"line_no": None},
        line,
    ]
    rows += [
        line | {"quantity": None},
        line | {"quantity": -1},
        line | {"receipt_id": 2, "unit_price": 0},
    ]
    rows += [
        line | {"customer_id": 7},
        line | {"shop": None},
        line | {"receipt_id": None},
    ] * 2
    totals_df = receipts(make_df(spark, RECEIPT_LINES, rows))
    assert totals_df.dtypes[-2:] == [("amount", "decimal(22,2)"), ("units", "bigint")]
    assert_same_rows(
        totals_df.drop("sold_at", "is_member").collect(),
        [
            (1, "main", None, 45, 9),
            (1, "main", 7, 10, 2),
            (1, None, None, 10, 2),
            (None, "main", None, 10, 2),
        ],
    )
    assert receipts(make_df(spark, RECEIPT_LINES, [])).collect() == []
