"""Streams end where a computation over all rows does, whatever the order, copies and stops."""

import json
import re
from collections import Counter
from datetime import date, timedelta
from functools import partial
from unittest.mock import patch
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, explode, expr, lit, sha2, when

from tallymill.functions.periods import truncate_to_month
from tallymill.operators.experiments import arm_metrics, visitors
from tallymill.operators.orders import (
    current_orders,
    aggregate_monthly_sales,
    get_paid_orders,
)
from tallymill.plans.advice import advice_lemmatise
from tallymill.sources.store import Store
from tallymill.sources.tables import (
    AB_EVENTS,
    ADVICE_POSTS,
    RECEIPT_LINES,
    VISITS,
    WEB_ORDERS,
)
from tallymill.streaming import advice, experiments, orders, receipts, visits
from tallymill.streaming.runner import CheckpointMismatch, merge_batch_once
from tests.awkward import generate_edge_case_tables
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    configured,
    make_df,
    get_query_plan,
    stop_at_commit,
)


@pytest.fixture
def replay(spark, tmp_path):
    """Feed a job its awkward table in three files; the last two batches are stopped and resumed."""

    def run(job, table):
        inbox = tmp_path / "inbox"
        rows = generate_edge_case_tables()[table.name]
        inbox.mkdir()
        start = partial(job, spark, str(inbox), str(tmp_path / "store"))
        for number in range(3):
            pq.write_table(
                make_arrow_table(table, rows[number::3]), inbox / f"{number}.parquet"
            )
            if number:
                with stop_at_commit(1, published=number == 1):
                    start()
            result = start()
        return result.collect()

    return run


@pytest.fixture
def sessions(spark, awkward_dir):
    return VISITS.read(spark, awkward_dir).distinct().collect()


def count_users_and_sessions(sessions, cell_of):
    users = {}
    for visit in sessions:
        users.setdefault(cell_of(visit), []).append(visit.user_id)
    return [(*cell, len(set(ids)), len(ids)) for cell, ids in users.items()]


def test_current_orders(spark, replay, awkward_dir):
    expected = current_orders(WEB_ORDERS.read(spark, awkward_dir))
    assert_same_rows(
        replay(orders.stream_current_orders, WEB_ORDERS), expected.collect()
    )


def test_seller_report(spark, replay, awkward_dir):
    expected = aggregate_monthly_sales(
        get_paid_orders(WEB_ORDERS.read(spark, awkward_dir)), "seller_id"
    )
    assert_same_rows(
        replay(orders.stream_monthly_report, WEB_ORDERS), expected.collect()
    )


def test_arm_metrics(spark, replay, awkward_dir):
    expected = arm_metrics(visitors(AB_EVENTS.read(spark, awkward_dir))).select(
        "test_id",
        "arm",
        "visitors",
        "buyers",
        "order_count",
        "revenue",
        "conversion",
        "last_event_at",
    )
    assert_same_rows(
        replay(experiments.stream_ab_monitor, AB_EVENTS), expected.collect()
    )


def test_a_visitor_in_the_second_arm_takes_back_orders_and_the_latest_event(spark):
    def event(number, visitor, arm, day, revenue=None):
        return (
            number,
            1,
            visitor,
            arm,
            None,
            f"2024-01-0{day}",
            "order" if revenue else "visit",
            revenue,
        )

    def deliver(name, *events):
        merge_batch_once(
            store,
            experiments.merge_test_events,
            make_df(spark, AB_EVENTS, events),
            name,
        )
        rows = store.read(experiments.ARM_METRICS).collect()
        return {
            row.arm: (row.visitors, row.revenue, row.last_event_at.day) for row in rows
        }

    store = Store(spark)
    repeated_order = event(1, 10, "A", 2, 30)
    first = deliver("a", repeated_order, event(2, 11, "A", 5, 70), event(3, 12, "B", 3))
    assert first == {"A": (2, 100, 5), "B": (1, 0, 3)}
    assert deliver("b", repeated_order, event(4, 11, "B", 1), event(5, 12, "A", 9)) == {
        "A": (1, 30, 2)
    }


def test_word_counts(spark, replay, awkward_dir):
    expected = (
        advice_lemmatise(spark, awkward_dir)
        .join(ADVICE_POSTS.read(spark, awkward_dir), "post_id")
        .withColumn("word", explode("lemmas"))
        .groupBy(truncate_to_month("posted_at"), "lang", "word")
        .agg(F.count("*"), count_distinct("post_id"))
    )
    job = partial(advice.stream_advice_word_counts, data_dir=awkward_dir)
    assert_same_rows(replay(job, ADVICE_POSTS), expected.collect())


def test_visit_load(replay, sessions):
    def cell(visit):
        if visit.ended_at is None:
            return visit.started_at.date(), "no_end"
        return visit.started_at.date(), (
            "negative_length" if visit.ended_at < visit.started_at else "accepted"
        )

    late = Counter(
        cell(v) for v in sessions if v.loaded_at - v.started_at > timedelta(days=1)
    )
    expected = [
        (*key, count, late[key]) for key, count in Counter(map(cell, sessions)).items()
    ]
    assert_same_rows(replay(visits.stream_visit_load, VISITS), expected)


def test_a_large_delivery_is_scanned_once_for_each_table(spark, no_broadcasts):
    def delivery(first):
        at = expr("timestamp_ntz '2024-01-05' + make_dt_interval(int(id % 2))")
        values = {
            "visit_id": col("id"),
            "started_at": at,
            "ended_at": when(col("id") % 10 > 0, at),
        }
        values["landing_url"] = sha2(F.hex("id"), 256)
        fields = make_df(spark, VISITS, []).dtypes
        columns = [
            values.get(name, lit(None)).cast(kind).alias(name) for name, kind in fields
        ]
        return spark.range(first, first + 60_000).select(*columns)

    def recording(owner, action, rows_of):
        def recorded(self, *arguments):
            plans.append(get_query_plan(rows_of(self)))
            return run(self, *arguments)

        run = getattr(owner, action)
        return patch.object(owner, action, recorded)

    store = Store(spark)
    plans = []
    second = delivery(50_000)
    merge_batch_once(store, visits.merge_visits, delivery(0), "first")
    with recording(DataFrameWriter, "parquet", lambda w: w._df), recording(
        type(second), "collect", lambda rows: rows
    ):
        merge_batch_once(store, visits.merge_visits, second, "second")
    assert len(re.findall("Location: .*/temporary-", "".join(plans))) == 2
    assert "rangepartitioning" not in "".join(plans)
    assert (
        store.read(visits.CLEAN_VISITS).count(),
        store.read(visits.FAULTY_VISITS).count(),
    ) == (99_000, 11_000)


@pytest.mark.parametrize(
    "broadcast_limit, task_bytes",
    [("10m", 2**20), (-1, 0)],
    ids=["as small", "as large"],
)
def test_visits_with_missing_values_and_repeated_ids(
    spark, broadcast_limit, task_bytes
):
    # Made-up visits. An id counts as seen only in the table that holds it, and a missing id never does.
    day = "2024-01-31"
    next_day = "2024-02-01"
    long_ago = "1969-12-31 23:59:59"
    rows = [
        (1, None, day, day),
        (2, 5, day, None),
        (3, 5, None, day),
        (4, 5, None, None),
    ]
    rows += [(None, 5, day, day), (5, 5, long_ago, day)]
    same_ids = [
        (1, 6, day, day),
        (1, 6, next_day, next_day),
        (1, 6, day, None),
        (2, 6, next_day, day),
    ]
    store = Store(spark)
    settings = {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    with configured(spark, settings), patch.dict(
        vars(visits), MIN_TASK_BYTES=task_bytes
    ):
        for number, delivery in enumerate(
            [[], rows + rows, [], rows + same_ids, rows[1:2]]
        ):
            merge_batch_once(
                store,
                visits.merge_visits,
                make_df(spark, VISITS, delivery),
                "delivery",
                number,
            )
    assert_same_rows(
        store.read(visits.CLEAN_VISITS).select("visit_id", "user_id").collect(),
        [(1, None), (3, 5), (5, 5), (None, 5), (None, 5)],
    )
    assert_same_rows(
        store.read(visits.FAULTY_VISITS).select("visit_id", "outcome").collect(),
        [(1, "no_end"), (2, "no_end"), (4, "no_end")],
    )


def test_daily_audience(replay, sessions):
    counted = [
        v
        for v in sessions
        if v.user_id is not None and v.loaded_at - v.started_at <= timedelta(7)
    ]
    expected = count_users_and_sessions(
        counted,
        lambda v: (v.started_at.date(), "unknown" if v.channel is None else v.channel),
    )
    assert_same_rows(replay(visits.stream_daily_active_users, VISITS), expected)


def test_cohort_activity(replay, sessions):
    def month(visit):
        return visit.started_at.date().replace(day=1)

    known = [visit for visit in sessions if visit.user_id is not None]
    cohort = {
        visit.user_id: month(visit) for visit in sorted(known, key=month, reverse=True)
    }
    expected = count_users_and_sessions(
        known, lambda visit: (cohort[visit.user_id], month(visit))
    )
    assert_same_rows(replay(visits.stream_cohort_activity, VISITS), expected)


def test_a_late_visit_moves_a_user_and_repeated_deliveries_change_nothing(spark):
    store = Store(spark)
    march, january = (make_df(spark, VISITS, [(n, 5, f"2024-0{n}-15")]) for n in (3, 1))
    for name, delivery in [
        ("a", march),
        ("b", january),
        ("b", january),
        ("a again", march),
    ]:
        merge_batch_once(store, visits.merge_cohort_activity, delivery, name)
    assert store.version == 3
    assert sorted(store.read(visits.COHORT_ACTIVITY).collect()) == [
        (date(2024, 1, 1), date(2024, 1, 1), 1, 1),
        (date(2024, 1, 1), date(2024, 3, 1), 1, 1),
    ]


def test_till_files_are_loaded_once_and_bad_lines_kept(spark, tmp_path):
    def export(name, *endings):
        """Made-up till lines that differ only in department, quantity and price."""
        header = ",".join(make_arrow_table(RECEIPT_LINES, []).column_names)
        lines = [f"1,1,2024-01-05T10:00:00,main,,true,7,{ending}" for ending in endings]
        (inbox / name).write_text("\n".join([header, *lines]))

    inbox = tmp_path / "inbox"
    out_dir = str(tmp_path / "store")
    inbox.mkdir()
    load = partial(receipts.load_receipt_csv, spark, str(inbox), out_dir)
    export(
        "a.csv",
        ",2,5.00",
        ",2,5.00",
        '"",2,5.00',
        ",n/a,5.00",
        ",1.5,5.00",
        ",2,",
        ",-1,5.00",
    )
    load()
    export("b.csv", ",2,5.00", ",3,5.00")
    load()
    assert_same_rows(
        load().drop("sale_month").collect(),
        [
            ("accepted", 3, 35),
            ("malformed", 2, None),
            ("no_price", 1, None),
            ("not_a_sale", 1, -5),
            ("repeat", 2, 20),
        ],
    )
    raw = (
        Store(spark, out_dir)
        .read(receipts.REJECTED_LINES)
        .select("raw_line")
        .dropna()
        .collect()
    )
    assert sorted(line.strip()[-8:] for (line,) in raw) == ["1.5,5.00", "n/a,5.00"]


def test_posts_are_stored_by_language_or_quarantined(spark, awkward_dir, tmp_path):
    # Made-up posts; the last line is cut off on purpose.
    lines = [
        '{"post_id": 1, "posted_at": "2024-01-05T10:00:00", "lang": "ru", "body": "Спите\\nбольше"}',
        '{"post_id": 2, "posted_at": "2024-01-05T10:00:00", "lang": "xx", "body": "42"}',
        '{"post_id": 3, "posted_at": "2024-01-05T10:00:00", "lang": "EN", "body": "Rest"}',
        '{"post_id',
    ]
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "posts.json").write_text("\n".join(lines), encoding="utf-8")
    loaded = advice.load_advice_json(
        spark, f"{tmp_path}/inbox", f"{tmp_path}/store", awkward_dir
    )
    outcomes = {1: "accepted", 2: "no_text", 3: "unknown_language", None: "malformed"}
    assert dict(loaded.select("post_id", "outcome").collect()) == outcomes
    assert (
        Store(spark, f"{tmp_path}/store").read(advice.POSTS, ["ru"]).first().body
        == "Спите\nбольше"
    )


def test_a_stray_quote_spoils_only_its_own_line(spark, tmp_path):
    # Made-up till lines; the fourth has an unclosed quote on purpose.
    lines = [f"{n},1,2024-01-05T10:00:00,main,,true,7,food,1,2.00" for n in range(100)]
    lines[3] = lines[3].replace("food", '"food')
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "a.csv").write_text("\n".join(["header", *lines]))
    summary = receipts.load_receipt_csv(spark, f"{tmp_path}/inbox", f"{tmp_path}/store")
    assert dict(summary.select("outcome", "line_count").collect()) == {
        "accepted": 99,
        "malformed": 1,
    }


def test_a_backlog_is_split_and_another_checkpoint_refused(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    for n in range(2):
        pq.write_table(
            make_arrow_table(WEB_ORDERS, [(n, 1)]), tmp_path / "inbox" / f"{n}.parquet"
        )
    start = partial(
        orders.stream_current_orders, spark, f"{tmp_path}/inbox", f"{tmp_path}/store"
    )
    with configured(spark, {"spark.tallymill.maxBytesPerTrigger": 1}):
        assert start().count() == Store(spark, f"{tmp_path}/store").version == 2

    checkpoint = tmp_path / "store" / "_streams" / "orders"
    checkpoint.rename(tmp_path / "lost")
    with pytest.raises(CheckpointMismatch):
        start()
    checkpoint.mkdir()
    (checkpoint / "metadata").write_text(json.dumps({"id": str(uuid4())}))
    with pytest.raises(CheckpointMismatch):
        start()


@pytest.mark.parametrize(
    "merge, table",
    [
        (orders.merge_orders, WEB_ORDERS),
        (orders.merge_seller_report, WEB_ORDERS),
        (visits.merge_cohort_activity, VISITS),
        (experiments.merge_test_events, AB_EVENTS),
    ],
)
def test_a_small_delivery_costs_the_same_after_a_tenfold_history(spark, merge, table):
    def delivery(ids):
        at = lit("2024-01-05").cast("timestamp_ntz")
        values = {
            name: col("id")
            for name in ("order_id", "visit_id", "event_id", "user_id", "visitor_id")
        }
        values |= {"order_status": lit("paid"), "arm": lit("A"), "kind": lit("order")}
        fields = make_df(spark, table, []).dtypes
        values |= {name: at for name, _ in fields if name.endswith("_at")}
        return ids.select(
            *[values.get(name, lit(1)).cast(kind).alias(name) for name, kind in fields]
        )

    def rows_scanned(rows):
        with configured(spark, {"spark.sql.adaptive.enabled": False}):
            plan = rows.select("*")._jdf.queryExecution().executedPlan()
            plan.execute().count()
        return plan.collectLeaves().head().longMetric("numOutputRows").value()

    def counting(method, count):
        def counted(*arguments):
            costs.append(count(result := method(*arguments)))
            return result

        return patch.object(Store, method.__name__, counted)

    def cost_after(history):
        store = Store(spark)
        merge_batch_once(store, merge, delivery(spark.range(history)), "history")
        costs.clear()
        written = counting(
            Store._write,
            lambda folders: sum(len(pq.read_table(folder)) for folder in folders),
        )
        with counting(Store.read, rows_scanned), counting(
            Store.read_near, rows_scanned
        ), written:
            merge_batch_once(
                store,
                merge,
                delivery(spark.range(3).union(spark.range(history, history + 20))),
                "small",
            )
        return sum(costs)

    costs = []
    assert 0 < cost_after(100_000) <= 1.1 * cost_after(10_000) < 10_000
