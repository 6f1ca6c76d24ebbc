"""Active user and session length reports for the web shop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from tallymill.functions.periods import truncate_to_month, seconds_between
from tallymill.operators import activity
from tallymill.operators.cohorts import fill_unknown_sources
from tallymill.operators.profiling import approx_profile_columns
from tallymill.operators.significance import mann_whitney_test
from tallymill.operators.summaries import describe, histogram
from tallymill.sources.outputs import Outputs
from tallymill.sources.tables import VISITS


def monthly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAU, new users and session counts per month."""
    return activity.monthly_audience(VISITS.read(spark, data_dir))


def daily_weekly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute DAU and WAU as gap-filled time series."""
    return activity.active_users(VISITS.read(spark, data_dir), ["day", "week"])


def audience_stickiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly stickiness (mean DAU / MAU)."""
    return activity.stickiness(VISITS.read(spark, data_dir))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact rolling 7-day and 30-day active user counts for each day."""
    return activity.trailing_users(VISITS.read(spark, data_dir), [7, 30])


def approx_active_users(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write ``daily_sketches`` and merge them to estimate DAU, WAU and MAU per channel."""
    visits = fill_unknown_sources(VISITS.read_checked(spark, data_dir))
    sketches = activity.daily_sketches(visits, ["channel"])
    stored_sketches = Outputs(spark, out_dir).table("daily_sketches", sketches)
    return activity.estimate_active_users(stored_sketches, ["channel"])


def approx_visit_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each visit log column: null counts, approximate distinct counts and string lengths."""
    return approx_profile_columns(VISITS.read(spark, data_dir))


def _read_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read distinct completed visits with their duration in ``seconds`` (clock errors can make it negative)."""
    return (
        fill_unknown_sources(VISITS.read(spark, data_dir))
        .filter(isnotnull("ended_at"))
        .select(
            "visit_id",
            "device",
            truncate_to_month("started_at").alias("visit_month"),
            seconds_between("started_at", "ended_at").alias("seconds"),
        )
        .distinct()
    )


def session_length_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute session length statistics, including exact quartiles, by month and device."""
    sessions = _read_sessions(spark, data_dir).filter(col("seconds") >= 0)
    column_renames = {
        name: f"{name}_seconds" for name in ("mean", "stddev", "min", "max")
    }
    summary = describe(sessions, "seconds", ["visit_month", "device"])
    return summary.withColumnsRenamed({"count": "sessions", **column_renames})


def session_length_histogram(
    spark: SparkSession, data_dir: str, bin_seconds: int = 60, bins: int = 60
) -> DataFrame:
    """Build a session length histogram per device, by default in one-minute bins up to an hour."""
    counts = histogram(
        _read_sessions(spark, data_dir), "seconds", 0, bin_seconds, bins, ["device"]
    )
    return counts.withColumnsRenamed(
        {"from_value": "from_seconds", "to_value": "to_seconds", "count": "sessions"}
    )


def device_session_rank_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare desktop and mobile session lengths with a Mann-Whitney U test."""
    device = col("device")
    sessions = _read_sessions(spark, data_dir).filter(col("seconds") >= 0)
    test_result = mann_whitney_test(
        sessions.filter(device.isin("desktop", "mobile")),
        device == "desktop",
        "seconds",
    )
    return test_result.selectExpr(
        "n_b AS n_desktop", "n_a AS n_mobile", "u", "superiority", "z", "p_value"
    )
