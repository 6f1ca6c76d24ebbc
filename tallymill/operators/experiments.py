"""Derive A/B test visitors, orders and per-arm metrics from the raw event log.

Only arms ``A`` (control) and ``B`` are valid. A visitor exposed to both arms of a test is
excluded from that test. An order is an event of kind ``order`` with non-null revenue.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    explode,
    isnotnull,
    isnull,
    lead,
    lit,
    min_by,
    sequence,
    struct,
    when,
)

from tallymill.functions.periods import period_start
from tallymill.functions.values import (
    to_money,
    coalesce_unknown,
    coalesce_zero,
    ratio,
    sum_money,
)
from tallymill.operators.joins import LookupTable, salted_join, union_all
from tallymill.operators.reshape import unpivot_cases

ARMS = ("A", "B")
VISITOR_KEYS = ("test_id", "visitor_id")
PURCHASE_COLUMNS = (*VISITOR_KEYS, "arm", "is_buyer", "order_count", "largest_order")


def is_treated() -> Column:
    return col("arm") == "B"


def unique_arm() -> Column:
    """Aggregate a visitor's valid-arm rows to their arm, or null if they were exposed to both."""
    return when(bool_and(is_treated()), "B").when(~bool_or(is_treated()), "A")


def _is_order() -> Column:
    return (col("kind") == "order") & isnotnull("revenue")


def distinct_orders(events_df: DataFrame) -> DataFrame:
    """Return deduplicated orders with a valid arm."""
    return events_df.filter(col("arm").isin(*ARMS) & _is_order()).distinct()


def filter_valid_arm_events(
    events_df: DataFrame, orders_df: DataFrame | None = None
) -> DataFrame:
    """Return events with a valid arm, deduplicating orders and nulling revenue on other events.

    Other events are only checked for presence, so their duplicates are kept to avoid a shuffle.
    Pass ``orders_df`` to reuse a materialised ``distinct_orders`` result.
    """
    non_orders_df = events_df.filter(col("arm").isin(*ARMS) & ~_is_order()).drop(
        "revenue"
    )
    return union_all(
        distinct_orders(events_df) if orders_df is None else orders_df, non_orders_df
    )


def aggregate_visitors(
    events_df: DataFrame, orders_df: DataFrame | None = None
) -> DataFrame:
    """Aggregate valid-arm events per test and visitor; ``arm`` is null for visitors exposed to both."""
    return (
        filter_valid_arm_events(events_df, orders_df)
        .groupBy(*VISITOR_KEYS)
        .agg(
            unique_arm().alias("arm"),
            coalesce_unknown(min_by("device", struct("event_at", "event_id"))).alias(
                "device"
            ),
            bool_or(col("kind") == "cart").alias("has_cart"),
            count("revenue").alias("order_count"),
            sum_money("revenue").alias("revenue"),
            F.max("revenue").alias("largest_order"),
            F.max("event_at").alias("last_event_at"),
        )
        .withColumn("is_buyer", col("order_count") > 0)
    )


def visitors(events_df: DataFrame) -> DataFrame:
    """Return each test's participants: visitors exposed to exactly one valid arm."""
    return aggregate_visitors(events_df).filter(isnotnull("arm"))


def get_participant_orders(
    orders_df: DataFrame, participants_df: DataFrame
) -> DataFrame:
    """Inner join ``distinct_orders`` to ``visitors``, adding each buyer's order count and largest order."""
    buyers_df = participants_df.filter("is_buyer").select(*PURCHASE_COLUMNS)
    return salted_join(
        orders_df.select(*VISITOR_KEYS, "event_id", "revenue"),
        buyers_df,
        VISITOR_KEYS,
        "inner",
    )


def excluded_events(events_df: DataFrame, visitors_df: DataFrame) -> DataFrame:
    """Return events excluded from all analyses, with the ``reason``, given ``aggregate_visitors`` output."""
    both_arms_df = visitors_df.filter(isnull("arm")).select(
        *VISITOR_KEYS, lit("both_arms").alias("reason")
    )
    reason = when(col("arm").isin(*ARMS), col("reason")).otherwise("no_valid_arm")
    flagged_df = (
        LookupTable(both_arms_df, VISITOR_KEYS)
        .join(events_df)
        .select(*events_df.columns, reason.alias("reason"))
    )
    return flagged_df.filter(isnotnull("reason"))


def assignment_counts(events_df: DataFrame) -> DataFrame:
    """Count each test's visitors by arm exposure, with a sample ratio mismatch chi-square against 50/50."""
    in_a, in_b = col("A"), col("B")
    a, b = col("visitors_a"), col("visitors_b")
    return (
        events_df.groupBy(*VISITOR_KEYS)
        .agg(*[bool_or(col("arm").eqNullSafe(arm)).alias(arm) for arm in ARMS])
        .groupBy("test_id")
        .agg(
            count_if(in_a & ~in_b).alias("visitors_a"),
            count_if(in_b & ~in_a).alias("visitors_b"),
            count_if(in_a & in_b).alias("visitors_both"),
            count_if(~in_a & ~in_b).alias("visitors_neither"),
        )
        .withColumn("chi_square", ratio((a - b) ** 2, a + b))
    )


def arm_metrics(participants_df: DataFrame) -> DataFrame:
    """Compute totals, conversion rate, revenue per visitor and average order value per test and arm."""
    return (
        participants_df.groupBy("test_id", "arm")
        .agg(
            count("*").alias("visitors"),
            count_if("is_buyer").alias("buyers"),
            F.sum("order_count").alias("order_count"),
            sum_money("revenue").alias("revenue"),
            F.max("last_event_at").alias("last_event_at"),
        )
        .withColumns(
            {
                "conversion": ratio("buyers", "visitors"),
                "revenue_per_visitor": ratio("revenue", "visitors"),
                "mean_order": ratio("revenue", "order_count"),
            }
        )
    )


def cumulative_metrics(events_df: DataFrame) -> DataFrame:
    """Compute both arms' running totals for every day of each test, and the lift of B over A."""
    visitor_window = Window.partitionBy(*VISITOR_KEYS)
    day = col("event_date")
    treated = col("treated")
    visitor_days_df = (
        filter_valid_arm_events(events_df)
        .withColumns(
            {"event_date": period_start("event_at", "day"), "treated": is_treated()}
        )
        .groupBy(*VISITOR_KEYS, day, treated)
        .agg(count("revenue").alias("order_count"), F.sum("revenue").alias("revenue"))
    )
    # Count each visitor and buyer only on their first day, so running sums give distinct counts.
    first_order_day = F.min(when(col("order_count") > 0, day)).over(visitor_window)
    increments_df = visitor_days_df.withColumns(
        {
            "one_arm": F.min(treated).over(visitor_window)
            == F.max(treated).over(visitor_window),
            "visitors": (day == F.min(day).over(visitor_window)).cast("int"),
            "buyers": (day == first_order_day).cast("int"),
        }
    ).filter("one_arm")

    daily_aggs = {
        f"{name}_{arm}": F.sum(when(treated == (arm == "B"), col(name)))
        for name in ("visitors", "buyers", "order_count", "revenue")
        for arm in ARMS
    }
    cumulative_window = Window.partitionBy("test_id").orderBy(day)
    totals_df = (
        increments_df.groupBy("test_id", day)
        .agg(*[total.alias(name) for name, total in daily_aggs.items()])
        .withColumns(
            {
                name: coalesce_zero(F.sum(name).over(cumulative_window))
                for name in daily_aggs
            }
        )
        .withColumn(
            "valid_until", coalesce(date_sub(lead(day).over(cumulative_window), 1), day)
        )
        .withColumn("event_date", explode(sequence(day, "valid_until")))
    )

    def build_metrics(arm: str) -> dict[str, Column]:
        return {
            "visitors": col(f"visitors_{arm}"),
            "buyers": col(f"buyers_{arm}"),
            "order_count": col(f"order_count_{arm}"),
            "revenue": to_money(f"revenue_{arm}"),
            "conversion": ratio(f"buyers_{arm}", f"visitors_{arm}"),
            "mean_order": ratio(f"revenue_{arm}", f"order_count_{arm}"),
        }

    a, b = build_metrics("A"), build_metrics("B")
    for lift_col, metric in {
        "conversion_lift": "conversion",
        "order_lift": "mean_order",
    }.items():
        a[lift_col] = lit(None).cast("double")
        b[lift_col] = ratio(b[metric], a[metric]) - 1
    return unpivot_cases(totals_df, ["test_id", day], "arm", {"A": a, "B": b}).select(
        "test_id", "arm", day, *a
    )
