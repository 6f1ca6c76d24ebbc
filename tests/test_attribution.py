"""Test that order attribution uses a pruned, evenly partitioned timeline. All visits and orders are synthetic."""

from unittest.mock import patch

import pytest
from pyspark.sql.functions import count, spark_partition_id

from tallymill.operators import attribution
from tallymill.operators.ordering import running_totals
from tallymill.sources.tables import VISITS, WEB_ORDERS
from tests.support import make_df


@pytest.fixture
def shares(spark):
    def compute_shares(orders, visits, lookback_hours=24):
        orders_df = make_df(
            spark,
            WEB_ORDERS,
            [dict(zip(("order_id", "user_id", "ordered_at"), row)) for row in orders],
        )
        visits_df = make_df(
            spark,
            VISITS,
            [
                (visit_id, user_id, started_at, None, channel)
                for visit_id, user_id, started_at, channel in visits
            ],
        )
        rows = attribution.order_shares(orders_df, visits_df, lookback_hours).collect()
        return sorted(
            (row.order_id, row.model, row.channel, row.touches, row.share)
            for row in rows
        )

    return compute_shares


@pytest.fixture
def timelines():
    """Capture the timeline DataFrames returned by ``running_totals`` during the test."""

    def capture_running_totals(*args, **kwargs):
        captured_dfs.append(running_totals(*args, **kwargs))
        return captured_dfs[-1]

    captured_dfs = []
    with patch.object(attribution, "running_totals", capture_running_totals):
        yield captured_dfs


def make_full_credit_rows(order_id, channel, touch_count):
    return [(order_id, model, channel, touch_count, 1) for model in attribution.MODELS]


def test_unattributable_visits_are_filtered_before_sorting(shares, timelines):
    orders = [(1, 7, "2024-01-10"), (2, 7, "2024-01-20")]
    touches = [(1, 7, "2024-01-09", "ads"), (2, 7, "2024-01-20", "mail")]
    too_early = (3, 7, "2024-01-08 23:59:59.999999", "ads")
    too_late = (4, 7, "2024-01-20 00:00:00.000001", "shop")
    non_buyer_visit = (5, 8, "2024-01-10", "ads")
    assert shares(
        orders, [*touches, too_early, too_late, non_buyer_visit]
    ) == make_full_credit_rows(1, "ads", 1) + make_full_credit_rows(2, "mail", 1)
    assert timelines[0].count() == len(touches) + 2 * len(orders)


def test_timeline_partitions_are_not_skewed(shares, timelines, many_partitions):
    user_ids = range(4000)
    shares(
        [(n, n, "2024-01-10") for n in user_ids],
        [(n, n, "2024-01-10", "ads") for n in user_ids],
    )
    partition_counts = (
        timelines[0].groupBy(spark_partition_id()).agg(count("visits_before")).collect()
    )
    sizes = [size for _, size in partition_counts]
    assert max(sizes) < sum(sizes) / 5


def test_handles_duplicate_rows_nulls_and_repeated_ids(shares):
    orders = [
        (1, 7, "2024-01-10"),
        (2, None, "2024-01-10"),
        (3, 7, None),
        (4, 8, None),
        (5, 9, "2024-01-10"),
    ]
    visits = [
        (1, 7, "2024-01-09", None),
        (1, 7, "2024-01-09", None),
        (1, 7, "2024-01-09", "unknown"),
    ]
    visits += [
        (1, 7, "2024-01-10", ""),
        (2, None, "2024-01-10", "ads"),
        (3, 7, None, "mail"),
    ]
    visits += [(4, 8, "2024-01-10", "ads"), (5, 9, None, "ads")]
    first_order_rows = [(1, "first", "unknown", 1, 1), (1, "last", "", 1, 1)]
    first_order_rows += [(1, "linear", "", 1, 0.5), (1, "linear", "unknown", 1, 0.5)]
    unattributed_rows = [
        row
        for order_id in (2, 4, 5)
        for row in make_full_credit_rows(order_id, "unattributed", 0)
    ]
    assert shares(orders, visits) == sorted(
        first_order_rows + make_full_credit_rows(3, "mail", 1) + unattributed_rows
    )
