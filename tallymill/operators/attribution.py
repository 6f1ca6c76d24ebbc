"""Multi-touch attribution of orders to the channels of the visits that preceded them.

Joining orders directly to visits would cause a row explosion for very active users. Instead, visits
and the boundaries of each order's lookback window form a timeline sorted by user, channel and time.
An order's touch count in a channel is the difference in the running visit count at its two boundaries.

Sorting the timeline takes the most memory, so it is pre-filtered to candidate events. Running counts
are computed per hash bucket (``section``); all rows for a user and channel fall in the same bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    make_dt_interval,
    pmod,
    struct,
)

from tallymill.functions.values import coalesce_unknown, coalesce_zero
from tallymill.operators.joins import salted_join, union_all
from tallymill.operators.ordering import running_totals
from tallymill.operators.reshape import unpivot_cases
from tallymill.session import get_shuffle_partitions
from tallymill.sources.scratch import pin

MODELS = ("first", "last", "linear")
UNATTRIBUTED = "unattributed"

# Timeline buckets are hash-partitioned across sort tasks; using many small buckets reduces skew.
SECTIONS_PER_PARTITION = 16

_LANE = ("user_id", "channel")

# Equal timestamps sort as window start, visit, window end, so both boundaries are inclusive.
_OPENS, _VISIT, _CLOSES = range(3)


def _may_overlap(start: str, end: str) -> Column:
    """Check whether an interval overlaps ``since`` to ``until``, inclusive. Null bounds are treated as unbounded."""
    return coalesce(
        (col(start) <= col("until")) & (col(end) >= col("since")), lit(True)
    )


def _find_candidate_sessions(
    visits: DataFrame, lookback_windows: DataFrame
) -> DataFrame:
    """Return each buyer's distinct visits between their earliest window start and latest window end."""
    bounds = lookback_windows.groupBy("user_id").agg(
        F.min("opens_at").alias("since"), F.max("ordered_at").alias("until")
    )
    identified_visits = visits.filter(isnotnull("user_id")).select(
        "user_id", "channel", "started_at", "visit_id"
    )
    return (
        salted_join(identified_visits, bounds, ["user_id"], "inner")
        .filter(_may_overlap("started_at", "started_at"))
        .select(
            "user_id",
            coalesce_unknown("channel").alias("channel"),
            "started_at",
            "visit_id",
        )
        .distinct()
        .toDF(*_LANE, "at", "id")
    )


def _build_timeline(orders: DataFrame, visits: DataFrame, hours: int) -> DataFrame:
    """Union candidate visits with window boundaries for each user and channel whose visit range overlaps the window."""
    window_start = col("ordered_at") - make_dt_interval(hours=lit(hours))
    windows = orders.select(
        "order_id", "user_id", window_start.alias("opens_at"), "ordered_at"
    )
    sessions = pin(_find_candidate_sessions(visits, windows))
    bounds = sessions.groupBy(*_LANE).agg(
        F.min("at").alias("since"), F.max("at").alias("until")
    )
    overlaps = salted_join(windows, bounds, ["user_id"], "inner").filter(
        _may_overlap("opens_at", "ordered_at")
    )
    endpoints = {
        _OPENS: {"at": "opens_at", "id": "order_id"},
        _CLOSES: {"at": "ordered_at", "id": "order_id"},
    }
    return union_all(
        sessions.withColumn("kind", lit(_VISIT)),
        unpivot_cases(overlaps, _LANE, "kind", endpoints),
    )


def _aggregate_touches_by_channel(
    orders: DataFrame, visits: DataFrame, hours: int
) -> DataFrame:
    """Count ``touches`` per order and touched channel, with the ``first`` and ``last`` as (timestamp, visit id)."""
    num_buckets = SECTIONS_PER_PARTITION * get_shuffle_partitions(orders.sparkSession)
    timeline = _build_timeline(orders, visits, hours).withColumns(
        {
            "section": pmod(F.hash(*_LANE), num_buckets),
            "visits": (col("kind") == _VISIT).cast("int"),
        }
    )
    indexed = running_totals(
        timeline, [*_LANE, "at", "kind", "id"], ["visits"], by=["section"]
    )
    indexed = pin(
        indexed.select("section", "channel", "at", "id", "visits", "visits_before")
    )

    start = F.min("visits_before")
    stop = F.max("visits_before")
    touch_ranges = touches = pin(
        indexed.filter("visits = 0")
        .groupBy(col("id").alias("order_id"), "channel", "section")
        .agg(
            (stop - start).alias("touches"),
            start.alias("first_no"),
            (stop - 1).alias("last_no"),
        )
        .filter("touches > 0")
    )
    visit_lookup = indexed.filter("visits = 1").select(
        "section", "visits_before", struct("at", "id")
    )
    for position in ("first", "last"):
        join_keys = ["section", f"{position}_no"]
        touches = salted_join(
            touches,
            visit_lookup.toDF(*join_keys, position),
            join_keys,
            sized_like=touch_ranges,
        )
    return touches.drop("section", "first_no", "last_no")


def order_shares(orders: DataFrame, visits: DataFrame, hours: int) -> DataFrame:
    """Return each pinned order's positive ``share`` by ``model`` and ``channel``, summing to 1 per model.

    An order's touches are its user's distinct visits in the preceding ``hours``, boundaries included.
    ``first`` and ``last`` give full credit to one touch, breaking ties by visit id, and ``linear``
    splits credit equally. Orders without touches are assigned to the ``unattributed`` channel.
    """
    order_window = Window.partitionBy("order_id")
    share_exprs = {
        "first": (col("first") == F.min("first").over(order_window)).cast("double"),
        "last": (col("last") == F.max("last").over(order_window)).cast("double"),
        "linear": col("touches") / F.sum("touches").over(order_window),
    }
    attributed = orders.join(
        _aggregate_touches_by_channel(orders, visits, hours), "order_id", "left"
    ).select(
        *orders.columns,
        coalesce("channel", lit(UNATTRIBUTED)).alias("channel"),
        coalesce_zero("touches").alias("touches"),
        *[
            coalesce(share, lit(1.0)).alias(f"{model}_share")
            for model, share in share_exprs.items()
        ],
    )
    model_cols = {model: {"share": f"{model}_share"} for model in MODELS}
    return unpivot_cases(
        attributed, [*orders.columns, "channel", "touches"], "model", model_cols
    ).filter("share > 0")
