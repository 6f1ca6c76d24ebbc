"""Active user metrics for any event log with a user and a timestamp. Null users are never counted."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lead,
    least,
    lit,
    sequence,
    when,
)

from tallymill.functions.periods import (
    GRAINS,
    truncate_to_month,
    period_range,
    period_start,
)
from tallymill.functions.sketches import SKETCH_BITS
from tallymill.functions.values import coalesce_zero, ratio
from tallymill.operators.joins import union_all
from tallymill.operators.reshape import unpivot_cases


def build_calendar(
    events: DataFrame, grains: Sequence[str], time_col: str = "started_at"
) -> DataFrame:
    """Build a date spine with every ``grain`` and ``period_start`` from the first event to the last."""
    time_bounds = events.agg(
        F.min(time_col).alias("first"), F.max(time_col).alias("last")
    )
    cases = {
        grain: {"starts": period_range("first", "last", grain)} for grain in grains
    }
    return unpivot_cases(time_bounds, [], "grain", cases).select(
        "grain", explode("starts").alias("period_start")
    )


def _expand_by_grain(
    df: DataFrame, id_cols: Sequence[str], time_col: str, grains: Sequence[str]
) -> DataFrame:
    return unpivot_cases(
        df,
        id_cols,
        "grain",
        {g: {"period_start": period_start(time_col, g)} for g in grains},
    )


def active_users(
    events: DataFrame,
    grains: Sequence[str] = GRAINS,
    user_col: str = "user_id",
    time_col: str = "started_at",
) -> DataFrame:
    """Compute exact DAU, WAU or MAU as zero-filled series: ``grain``, ``period_start``, ``active_users``."""
    user_periods = _expand_by_grain(
        events.filter(isnotnull(user_col)), [user_col], time_col, grains
    ).distinct()
    return (
        union_all(user_periods, build_calendar(events, grains, time_col))
        .groupBy("grain", "period_start")
        .agg(count(user_col).alias("active_users"))
    )


def monthly_audience(
    events: DataFrame,
    user_col: str = "user_id",
    time_col: str = "started_at",
    session_col: str = "visit_id",
) -> DataFrame:
    """Compute MAU, new users and distinct sessions for each month with activity."""
    user_months = (
        events.filter(isnotnull(user_col))
        .groupBy(user_col, truncate_to_month(time_col).alias("activity_month"))
        .agg(count_distinct(session_col).alias("sessions"))
    )
    first_month = F.min("activity_month").over(Window.partitionBy(user_col))
    return (
        user_months.withColumn("is_new", col("activity_month") == first_month)
        .groupBy("activity_month")
        .agg(
            count("*").alias("mau"),
            count_if("is_new").alias("new_users"),
            F.sum("sessions").alias("sessions"),
        )
        .withColumn("sessions_per_user", ratio("sessions", "mau"))
    )


def stickiness(
    events: DataFrame, user_col: str = "user_id", time_col: str = "started_at"
) -> DataFrame:
    """Compute the monthly DAU/MAU ratio, averaging DAU over the days that the log covers."""
    # A user's active days in a month fit in one bitmask, so a single shuffle yields both DAU and MAU.
    user_months = (
        events.filter(isnotnull(user_col))
        .groupBy(truncate_to_month(time_col).alias("activity_month"), user_col)
        .agg(
            bit_count(bit_or(expr(f"shiftleft(1L, day(`{time_col}`))"))).alias(
                "active_days"
            )
        )
    )
    calendar = build_calendar(events, ["day"], time_col).withColumn(
        "activity_month", truncate_to_month("period_start")
    )
    return (
        union_all(user_months, calendar)
        .groupBy("activity_month")
        .agg(
            count("period_start").cast("int").alias("observed_days"),
            count(user_col).alias("mau"),
            ratio(coalesce_zero(F.sum("active_days")), count("period_start")).alias(
                "mean_dau"
            ),
        )
        .withColumn("stickiness", ratio("mean_dau", "mau"))
    )


def trailing_users(
    events: DataFrame,
    window_days: Sequence[int],
    user_col: str = "user_id",
    time_col: str = "started_at",
) -> DataFrame:
    """Compute exact rolling n-day distinct user counts, as ``users_<n>d``, for every day of the log.

    Each active day counts its user until their next active day or the end of the window, which
    prevents double counting. Users are aggregated by that span before it is exploded into days,
    so the per-user cost is independent of the window length.
    """
    max_window = max(window_days)
    user_days = (
        events.filter(isnotnull(user_col))
        .select(user_col, period_start(time_col, "day").alias("day"))
        .distinct()
    )
    gap_days = datediff(
        lead("day").over(Window.partitionBy(user_col).orderBy("day")), "day"
    )
    span_counts = (
        user_days.withColumn("span", least(gap_days, lit(max_window)))
        .groupBy("day", "span")
        .count()
    )
    day_offset = explode(sequence(lit(0), col("span") - 1))
    exploded_df = span_counts.withColumn("age", day_offset).withColumn(
        "period_start", date_add("day", "age")
    )
    agg_exprs = [
        coalesce_zero(F.sum(when(col("age") < n, col("count")))).alias(f"users_{n}d")
        for n in window_days
    ]
    return (
        build_calendar(events, ["day"], time_col)
        .join(exploded_df, "period_start", "left")
        .groupBy(col("period_start").alias("activity_date"))
        .agg(*agg_exprs)
    )


def daily_sketches(
    events: DataFrame,
    group_cols: Sequence[str] = (),
    user_col: str = "user_id",
    time_col: str = "started_at",
) -> DataFrame:
    """Build one HyperLogLog sketch of users per day and group, at most 16 KB each."""
    return (
        events.filter(isnotnull(user_col))
        .groupBy(period_start(time_col, "day").alias("activity_date"), *group_cols)
        .agg(hll_sketch_agg(user_col, SKETCH_BITS).alias("users"))
    )


def estimate_active_users(
    sketches: DataFrame, group_cols: Sequence[str] = (), grains: Sequence[str] = GRAINS
) -> DataFrame:
    """Merge ``daily_sketches`` into estimates for longer periods, without rereading the log."""
    return (
        _expand_by_grain(sketches, [*group_cols, "users"], "activity_date", grains)
        .groupBy("grain", "period_start", *group_cols)
        .agg(hll_sketch_estimate(hll_union_agg("users")).alias("active_users"))
    )
