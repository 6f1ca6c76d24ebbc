"""End-to-end report tests on small synthetic tables with hand-calculated expected values."""

from datetime import date
from math import erfc, sqrt

from pytest import approx

from tallymill.plans import experiments, food_market, loyalty, marketing
from tests.support import assert_same_rows, write_tables

JAN, FEB = date(2024, 1, 1), date(2024, 2, 1)


def make_experiment_log(visitors_per_arm, revenues_by_arm):
    """Build A/B events with one visit per visitor and one order per revenue, placed by each arm's first visitors."""
    events = []
    for arm_index, arm in enumerate("AB"):
        ids = range(1000 * arm_index, 1000 * arm_index + visitors_per_arm)
        events += [
            (1, visitor, arm, None, "2024-01-01", "visit", None) for visitor in ids
        ]
        events += [
            (1, visitor, arm, None, "2024-01-02", "order", x)
            for visitor, x in zip(ids, revenues_by_arm[arm])
        ]
    return [(event_id, *event) for event_id, event in enumerate(events)]


def make_receipt_lines(receipts):
    return [
        (n, 1, f"2024-{day}", "main", customer, has_card, 1, None, 1, amount)
        for n, (customer, day, has_card, amount) in enumerate(receipts)
    ]


def shop(data_dir, visits, orders, costs=()):
    return write_tables(
        data_dir,
        visits=[
            (n, user, f"2024-{ts}", None, channel, None, None, f"2024-{ts}")
            for n, (user, ts, channel) in enumerate(visits)
        ],
        web_orders=[
            (n, 1, user, 1, None, f"2024-{ts}", "paid", amount, f"2024-{ts}")
            for n, (user, ts, amount) in enumerate(orders)
        ],
        ad_costs=[
            ("c", f"2024-{day}", channel, spend) for day, channel, spend in costs
        ],
    )


def test_minimum_detectable_effect_and_required_sample_size(spark, tmp_path):
    events = make_experiment_log(100, {"A": [1] * 20, "B": [1] * 30})
    (row,) = experiments.ab_test_sensitivity(
        spark, write_tables(tmp_path, ab_events=events)
    ).collect()
    # (1.95996 + 0.84162) * sqrt(0.2 * 0.8 * 2 / 100) / 0.2, and 200 * (0.79241 / 0.1) ** 2 rounded up.
    assert row == (1, 200, 0.2, approx(0.79241, abs=1e-5), 12_559)


def test_experiment_significance_on_raw_and_cleaned_data(spark, tmp_path):
    events = make_experiment_log(10, {"A": [10, 20], "B": [30, 40, 5000]})
    events += [
        (900, 1, 77, "A", None, "2024-01-01", "order", 9),
        (901, 1, 77, "B", None, "2024-01-01", "visit"),
    ]
    report = experiments.ab_test_analysis(
        spark, write_tables(tmp_path, ab_events=events)
    )
    assert_same_rows(
        report.select(
            "stage", "metric", "n_a", "n_b", "value_a", "value_b", "z"
        ).collect(),
        [
            ("raw", "conversion", 10, 10, 0.2, 0.3, 0.1 / sqrt(0.25 * 0.75 * 0.2)),
            ("raw", "order_value", 2, 3, 15.0, 1690.0, (6 - 3) / sqrt(3)),
            (
                "cleaned",
                "conversion",
                10,
                9,
                0.2,
                2 / 9,
                (1 / 45) / sqrt(4 / 19 * 15 / 19 * 19 / 90),
            ),
            ("cleaned", "order_value", 2, 2, 15.0, 35.0, (4 - 2) / sqrt(5 / 3)),
        ],
    )
    assert all(row.p_value == approx(erfc(row.z / sqrt(2))) for row in report.collect())


def test_loyalty_joining_effect(spark, tmp_path):
    receipts = [(4, "01-01", False, 50), (5, "01-01", True, 50), (5, "01-09", True, 70)]
    for customer, uplift in enumerate([2, 4, 6]):
        receipts += [(customer, "01-01", False, 10), (customer, "01-05", True, 999)]
        receipts.append((customer, "01-09", False, 10 + uplift))
    effect = loyalty.loyalty_joining_effect(
        spark, write_tables(tmp_path, receipt_lines=make_receipt_lines(receipts))
    )
    # t = 4 / (2 / sqrt(3)); with two degrees of freedom, p = 1 - t / sqrt(2 + t * t).
    assert effect.first() == approx((3, 10, 14, 4, sqrt(12), 1 - sqrt(12 / 14)))


def test_cohort_retention_by_initial_loyalty_card_status(spark, tmp_path):
    receipts = [(1, "01-03", True, 5), (1, "03-01", False, 5), (2, "01-31", True, 5)]
    receipts += [
        (3, "02-01", False, 5),
        (3, "02-02", True, 5),
        (3, "03-31", True, 5),
        (None, "01-01", False, 5),
    ]
    retention = loyalty.loyalty_cohort_retention(
        spark, write_tables(tmp_path, receipt_lines=make_receipt_lines(receipts))
    )
    assert sorted(retention.collect()) == [
        (False, FEB, 0, 1, 1, 1.0),
        (False, FEB, 1, 1, 1, 1.0),
        (True, JAN, 0, 2, 2, 1.0),
        (True, JAN, 2, 2, 1, 0.5),
    ]


def test_rfm_scores(spark, tmp_path):
    receipts = [
        (customer, f"01-0{customer}", False, 60 - 10 * customer)
        for customer in range(1, 6)
    ]
    lines = make_receipt_lines([*receipts, (5, "01-01", False, 10)])
    scores = loyalty.customer_rfm_scores(
        spark, write_tables(tmp_path, receipt_lines=lines)
    )
    assert sorted(scores.collect()) == [
        (1, 4, 1, 50, 1, 1, 5),
        (2, 3, 1, 40, 2, 1, 4),
        (3, 2, 1, 30, 3, 1, 3),
        (4, 1, 1, 20, 4, 1, 1),
        (5, 0, 2, 20, 5, 5, 1),
    ]


def test_top_streets(spark, tmp_path):
    outlets = [("Ant", "Oak Lane, 1"), ("ANT ", "oak lane, 1"), ("Bee", "Oak  Lane, 2")]
    outlets += [
        ("Cat", "Fir Street, 1"),
        ("Dog", "Elm Street, 1"),
        ("Eel", "Market, 1"),
    ]
    page = (
        '<h1>Oak Lane</h1><li class="district">West</li><li class="district">East</li>'
    )
    data_dir = write_tables(
        tmp_path,
        eateries=[
            (n, name, None, None, f"Town, {address}")
            for n, (name, address) in enumerate(outlets)
        ],
        street_pages=[
            (1, "u", "2024-01-02", 200, page),
            (2, "u", "2024-01-01", 200, page.replace("West", "Old")),
        ],
    )
    top_streets = food_market.eatery_top_streets(spark, data_dir, k=2)
    assert sorted(top_streets.collect()) == [
        ("elm street", 1, None),
        ("oak lane", 2, ["west", "east"]),
    ]


def test_channel_payback(spark, tmp_path):
    visits = [
        (1, "01-05", "ads"),
        (2, "01-06", "ads"),
        (3, "01-07", "mail"),
        (4, "02-01", "ads"),
    ]
    orders = [(1, "01-05", 30), (2, "02-20", 90), (3, "01-08", 5), (4, "02-02", 1000)]
    costs = [("01-01", "ads", 100), ("01-01", "mail", 20), ("02-01", "ads", 7)]
    ranking = marketing.channel_payback(
        spark, shop(tmp_path, visits, orders, costs), months=2
    )
    assert sorted(ranking.collect()) == [
        ("ads", 2, 100, 120, 50, 0.2, 1, 1),
        ("mail", 1, 20, 5, 20, -0.75, None, 2),
    ]


def test_multi_touch_attribution(spark, tmp_path):
    visits = [
        (1, "01-01 11:59:59", "mail"),
        (1, "01-01 12:00", "ads"),
        (1, "01-20", "ads"),
    ]
    visits += [
        (1, "01-31 12:00", "mail"),
        (1, "01-31 12:00", None),
        (1, "01-31 12:00:01", "ads"),
    ]
    orders = [(1, "01-31 12:00", 80), (None, "01-15", 5), (2, "01-15", 6)]
    data_dir = shop(
        tmp_path, visits, orders, [("01-01", "ads", 20), ("02-01", "print", 3)]
    )
    common_rows = [(JAN, "unattributed", 2, 11, 0, None), (FEB, "print", 0, 0, 3, -1)]
    rows_by_model = {
        "first": [(JAN, "ads", 1, 80, 20, 3)],
        "last": [(JAN, "ads", 0, 0, 20, -1), (JAN, "unknown", 1, 80, 0, None)],
        "linear": [
            (JAN, "ads", 0.5, 40, 20, 1),
            (JAN, "mail", 0.25, 20, 0, None),
            (JAN, "unknown", 0.25, 20, 0, None),
        ],
    }
    expected = [
        (model, *row)
        for model, rows in rows_by_model.items()
        for row in rows + common_rows
    ]
    assert sorted(
        marketing.multi_touch_attribution(spark, data_dir).collect()
    ) == sorted(expected)


def test_ltv_forecast_does_not_leak_data_after_cutoff(spark, tmp_path):
    visits = [
        (1, "01-05", "ads"),
        (2, "01-06", "ads"),
        (3, "02-07", "ads"),
        (4, "03-01", "ads"),
    ]
    orders = [
        (1, "01-05", 500),
        (2, "02-20", 60),
        (3, "02-08", 10),
        (3, "03-01", 7000),
        (3, "04-01", 9),
    ]
    data_dir = shop(tmp_path, visits, orders)
    forecast = marketing.young_cohort_ltv_forecast(
        spark, data_dir, data_dir, cutoff="2024-03-01", months=2
    )
    assert forecast.collect() == [("ads", FEB, 1, 10, 7010, 40, 40)]
    errors = spark.read.parquet(f"{data_dir}/forecast_errors").select(
        "channel", "absolute_error"
    )
    assert dict(errors.collect()) == {"ads": 6970, None: 6970}


def test_budget_reallocation_uses_recent_spend(spark, tmp_path):
    visits = [
        (1, "01-05", "dropped"),
        (2, "01-05", "steady"),
        (3, "09-10", "young"),
        (4, "09-30", "steady"),
    ]
    orders = [
        (1, "01-05", 900),
        (2, "01-05", 100),
        (3, "09-11", 800),
        (4, "09-30", 100),
    ]
    costs = [
        ("01-01", "dropped", 50),
        ("01-01", "steady", 100),
        ("09-30", "steady", 100),
        ("09-01", "young", 40),
    ]
    allocation = marketing.budget_reallocation(
        spark, shop(tmp_path, visits, orders, costs)
    )
    assert_same_rows(
        allocation.select(
            "channel", "basis", "current_spend", "current_revenue", "recommended_spend"
        ).collect(),
        [
            ("steady", "prior", 100.0, 100.0, 60.0),
            ("young", "prior", 40.0, 800.0, 80.0),
        ],
    )
