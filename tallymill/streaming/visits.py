"""Clean visits, daily audience and cohort activity, updated incrementally from incoming visits.

Duplicates of a visit are identical in every column, so they always map to the same partition
regardless of when they arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    date_from_unix_date,
    isnotnull,
    isnull,
    struct,
    unix_date,
    when,
)

from tallymill.functions.periods import truncate_to_month, period_start, seconds_between
from tallymill.functions.values import coalesce_unknown
from tallymill.operators.joins import union_all
from tallymill.operators.reshape import create_small_dataframe, unpivot_cases
from tallymill.session import get_default_parallelism
from tallymill.sources.files import stream_files
from tallymill.sources.scratch import pin, materialise_with_size
from tallymill.sources.store import Store, StoredTable
from tallymill.sources.tables import VISITS
from tallymill.streaming.runner import add_to_totals, run_stream, unseen

DAY_SECONDS = 24 * 3600
MAX_DELAY_DAYS = 7

# By default, Spark coalesces shuffle partitions smaller than this.
MIN_TASK_BYTES = 2**20

CLEAN_VISITS = StoredTable("visits", VISITS.schema, partition_by="date(started_at)")
FAULTY_VISITS = StoredTable(
    "faulty_visits",
    f"{VISITS.schema}, outcome string",
    partition_by="trunc(started_at, 'month')",
)

COUNTED_SESSIONS = StoredTable(
    "counted_sessions",
    "visit_id bigint, activity_date date, channel string, user_id bigint",
    partition_by="trunc(activity_date, 'week')",
)
DAILY_AUDIENCE = StoredTable(
    "daily_audience",
    "activity_date date, channel string, active_users bigint, sessions bigint",
)

COUNTED_VISITS = StoredTable(
    "counted_visits",
    "visit_id bigint, activity_month date",
    partition_by="activity_month",
    key="visit_id",
)
USER_ACTIVITY = StoredTable(
    "user_activity",
    "user_id bigint, activity_month date, sessions bigint",
    key="user_id",
    fold=lambda df: df.groupBy("user_id", "activity_month").agg(
        F.sum("sessions").alias("sessions")
    ),
)
COHORT_ACTIVITY = StoredTable(
    "cohort_activity",
    "cohort_month date, activity_month date, active_users bigint, sessions bigint",
)


def _materialise_with_days(visits: DataFrame) -> tuple[DataFrame, int, DataFrame]:
    """Return the materialised visits, their size in bytes and their distinct (start day, outcome) pairs.

    The pairs are observed while ``materialise_with_size`` writes the data.
    """
    observation = Observation()
    day = unix_date(period_start("started_at", "day"))
    visits_df, size_bytes = materialise_with_size(
        visits.observe(observation, collect_set(struct(day, "outcome")).alias("days"))
    )
    days_df = create_small_dataframe(
        visits.sparkSession, observation.get["days"], "day int, outcome string"
    )
    return (
        visits_df,
        size_bytes,
        days_df.select(date_from_unix_date("day").alias("started_at"), "outcome"),
    )


def merge_visits(store: Store, delivery: DataFrame) -> None:
    """Deduplicate visits and append them to ``CLEAN_VISITS``, or to ``FAULTY_VISITS`` with a rejection reason."""
    ended_at = col("ended_at")
    is_valid = isnull("outcome")
    rejection_reason = when(ended_at.isNull(), "no_end").when(
        ended_at < col("started_at"), "negative_length"
    )
    visits, size_bytes, days_df = _materialise_with_days(
        delivery.distinct().withColumn("outcome", rejection_reason)
    )
    day_partitions = CLEAN_VISITS.partitions_of(days_df.filter(is_valid))
    month_partitions = FAULTY_VISITS.partitions_of(days_df.filter(~is_valid))
    valid_df = unseen(
        visits.filter(is_valid),
        store.read(CLEAN_VISITS, day_partitions),
        ["visit_id"],
        size_bytes,
    )
    invalid_df = unseen(
        visits.filter(~is_valid),
        store.read(FAULTY_VISITS, month_partitions),
        ["visit_id"],
        size_bytes,
    )
    # Even a small batch can span many days, and opening a file per day is slow in a single task.
    # Larger batches are rebalanced by size, which avoids the sampling pass of range partitioning.
    num_tasks = min(len(day_partitions), get_default_parallelism(store.spark))
    store.append(
        CLEAN_VISITS,
        valid_df,
        num_tasks if size_bytes < num_tasks * MIN_TASK_BYTES else None,
    )
    store.append(FAULTY_VISITS, invalid_df)


def summarise_visit_load(store: Store) -> DataFrame:
    """Count stored visits and late arrivals (loaded over a day after starting) per day and outcome."""
    is_late = seconds_between("started_at", "loaded_at") > DAY_SECONDS
    return (
        union_all(store.read(CLEAN_VISITS), store.read(FAULTY_VISITS))
        .fillna({"outcome": "accepted"})
        .groupBy(period_start("started_at", "day").alias("visit_date"), "outcome")
        .agg(count("*").alias("sessions"), count_if(is_late).alias("late_sessions"))
    )


def merge_daily_audience(store: Store, delivery: DataFrame) -> None:
    """Add a batch's new sessions, and users not yet counted for that day and channel, to ``DAILY_AUDIENCE``.

    Visits loaded more than ``MAX_DELAY_DAYS`` after they started are ignored, so that a day's
    published totals eventually become final.
    """
    group_keys = ["activity_date", "channel"]
    is_on_time = (
        seconds_between("started_at", "loaded_at") <= MAX_DELAY_DAYS * DAY_SECONDS
    )
    incoming_df = pin(
        delivery.filter(isnotnull("user_id") & is_on_time)
        .withColumns(
            {
                "activity_date": period_start("started_at", "day"),
                "channel": coalesce_unknown("channel"),
            }
        )
        .select("visit_id", *group_keys, "user_id")
        .distinct()
    )
    counted_df = store.read(
        COUNTED_SESSIONS, COUNTED_SESSIONS.partitions_of(incoming_df)
    )
    new_sessions_df = store.append_and_read(
        COUNTED_SESSIONS, unseen(incoming_df, counted_df, ["visit_id"])
    )
    user_keys = [*group_keys, "user_id"]
    batch_users_df, existing_users_df = (
        df.select(*user_keys).distinct() for df in (new_sessions_df, counted_df)
    )
    new_users_df = batch_users_df.join(existing_users_df, user_keys, "left_anti")
    deltas_df = union_all(
        new_users_df.selectExpr(*group_keys, "1 AS active_users", "0 AS sessions"),
        new_sessions_df.selectExpr(*group_keys, "0 AS active_users", "1 AS sessions"),
    )
    add_to_totals(store, DAILY_AUDIENCE, deltas_df, group_keys)


def merge_cohort_activity(store: Store, delivery: DataFrame) -> None:
    """Update ``COHORT_ACTIVITY`` for the users in a batch.

    Each user's previous contribution is retracted and the new one added. This also handles a
    late-arriving visit that moves a user, with all their monthly activity, to an earlier cohort.
    """
    incoming_df = pin(
        delivery.filter(isnotnull("user_id"))
        .select(
            "visit_id",
            "user_id",
            truncate_to_month("started_at").alias("activity_month"),
        )
        .distinct()
    )
    counted_df = store.read_near(
        COUNTED_VISITS, incoming_df, COUNTED_VISITS.partitions_of(incoming_df)
    )
    new_visits_df = pin(unseen(incoming_df, counted_df, ["visit_id"]))
    history_df = store.read_near(USER_ACTIVITY, new_visits_df)
    store.append(COUNTED_VISITS, new_visits_df)
    new_activity_df = store.append_and_read(
        USER_ACTIVITY,
        new_visits_df.groupBy("user_id", "activity_month").agg(
            count("*").alias("sessions")
        ),
    )

    prior_df = history_df.join(new_activity_df, "user_id", "left_semi").withColumn(
        "before", col("sessions")
    )
    month = col("activity_month")
    user_window = Window.partitionBy("user_id")
    user_months_df = (
        union_all(prior_df, new_activity_df)
        .groupBy("user_id", month)
        .agg(F.sum("before").alias("before"), F.sum("sessions").alias("after"))
        .withColumns(
            {
                "old_cohort": F.min(when(isnotnull("before"), month)).over(user_window),
                "new_cohort": F.min(month).over(user_window),
            }
        )
    )
    cases_by_sign = {
        -1: {"cohort_month": "old_cohort", "sessions": -col("before")},
        1: {"cohort_month": "new_cohort", "sessions": "after"},
    }
    deltas_df = unpivot_cases(
        user_months_df, [month], "active_users", cases_by_sign
    ).filter(isnotnull("sessions"))
    add_to_totals(store, COHORT_ACTIVITY, deltas_df, ["cohort_month", "activity_month"])


def stream_visit_load(
    spark: SparkSession, inbox: str, out_dir: str, every: str | None = None
) -> DataFrame:
    """Load incoming visits into a deduplicated table partitioned by day, quarantining invalid sessions."""
    store = Store(spark, out_dir)
    run_stream(
        store,
        merge_visits,
        stream_files(spark, VISITS, inbox),
        CLEAN_VISITS.name,
        every,
    )
    return summarise_visit_load(store)


def stream_daily_active_users(
    spark: SparkSession, inbox: str, out_dir: str, every: str | None = None
) -> DataFrame:
    """Update exact daily active user and session counts per channel as visits arrive."""
    store = Store(spark, out_dir)
    visits = stream_files(spark, VISITS, inbox)
    run_stream(store, merge_daily_audience, visits, DAILY_AUDIENCE.name, every)
    return store.read(DAILY_AUDIENCE)


def stream_cohort_activity(
    spark: SparkSession, inbox: str, out_dir: str, every: str | None = None
) -> DataFrame:
    """Update monthly active user and session counts per cohort as visits arrive."""
    store = Store(spark, out_dir)
    visits = stream_files(spark, VISITS, inbox)
    run_stream(store, merge_cohort_activity, visits, COHORT_ACTIVITY.name, every)
    return store.read(COHORT_ACTIVITY)
