"""Live metrics for running A/B tests. Tables are partitioned by test to avoid rewriting finished tests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

from tallymill.functions.values import ratio
from tallymill.operators.experiments import (
    VISITOR_KEYS,
    filter_valid_arm_events,
    arm_metrics,
    unique_arm,
)
from tallymill.operators.joins import union_all
from tallymill.sources.files import stream_files
from tallymill.sources.scratch import pin
from tallymill.sources.store import Store, StoredTable
from tallymill.sources.tables import AB_EVENTS
from tallymill.streaming.runner import run_stream, unseen

_BY_TEST = "pmod(test_id, 251)"
_TOTALS = ("visitors", "buyers", "order_count", "revenue")


def _aggregate_by_visitor_arm(exposures: DataFrame) -> DataFrame:
    return exposures.groupBy(*VISITOR_KEYS, "arm").agg(
        F.sum("order_count").alias("order_count"),
        F.sum("revenue").alias("revenue"),
        F.max("last_event_at").alias("last_event_at"),
    )


COUNTED_ORDERS = StoredTable(
    "counted_orders", "test_id bigint, event_id bigint", _BY_TEST, key="event_id"
)
EXPOSURES = StoredTable(
    "exposures",
    "test_id bigint, visitor_id bigint, arm string, order_count bigint, revenue decimal(22,2), "
    "last_event_at timestamp_ntz",
    _BY_TEST,
    key="visitor_id",
    fold=_aggregate_by_visitor_arm,
)
ARM_METRICS = StoredTable(
    "arm_metrics",
    "test_id bigint, arm string, visitors bigint, buyers bigint, order_count bigint, "
    "revenue decimal(22,2), conversion double, last_event_at timestamp_ntz",
    _BY_TEST,
)


def _compute_arm_metrics(exposures: DataFrame) -> DataFrame:
    """Compute per-arm metrics from ``exposures``, excluding visitors exposed to multiple arms."""
    visitors_df = exposures.groupBy(*VISITOR_KEYS).agg(
        unique_arm().alias("arm"),
        F.sum("order_count").alias("order_count"),
        (F.sum("order_count") > 0).alias("is_buyer"),
        F.sum("revenue").alias("revenue"),
        F.max("last_event_at").alias("last_event_at"),
    )
    return arm_metrics(visitors_df.filter(isnotnull("arm")))


def _apply_metric_deltas(
    stored: DataFrame, before: DataFrame, after: DataFrame
) -> DataFrame:
    """Subtract the affected visitors' metrics ``before`` a batch from ``stored`` and add those ``after`` it.

    A maximum cannot be retracted, so an arm is flagged ``is_stale`` if its latest visitor was removed.
    """
    metrics_by_source = {"stored": stored, "before": before, "after": after}
    sign = when(col("source") == "before", -1).otherwise(1)

    def max_event_time(source: str) -> Column:
        return F.max(when(col("source") == source, col("last_event_at")))

    max_decreased = coalesce(
        max_event_time("after") < max_event_time("before"),
        max_event_time("before").isNotNull(),
    )
    return (
        union_all(
            *[
                df.withColumn("source", lit(name))
                for name, df in metrics_by_source.items()
            ]
        )
        .groupBy("test_id", "arm")
        .agg(
            *[F.sum(sign * col(name)).alias(name) for name in _TOTALS],
            F.max("last_event_at").alias("last_event_at"),
            (
                max_decreased & (max_event_time("before") == max_event_time("stored"))
            ).alias("is_stale"),
        )
        .filter(col("visitors") > 0)
        .withColumn("conversion", ratio("buyers", "visitors"))
    )


def merge_test_events(store: Store, delivery: DataFrame) -> None:
    """Update ``ARM_METRICS`` for the visitors in a batch.

    Each visitor's previous contribution is retracted and the new one added. A visitor who has
    now been exposed to both arms contributes nothing.
    """
    events_df = pin(filter_valid_arm_events(delivery))
    partitions = EXPOSURES.partitions_of(events_df)
    is_order = isnotnull("revenue")
    history_df = store.read_near(EXPOSURES, events_df, partitions)
    counted_df = store.read_near(COUNTED_ORDERS, events_df.filter(is_order), partitions)
    new_orders_df = pin(unseen(events_df.filter(is_order), counted_df, ["event_id"]))
    store.append(COUNTED_ORDERS, new_orders_df)
    new_events_df = union_all(new_orders_df, events_df.filter(~is_order)).withColumns(
        {"order_count": is_order.cast("bigint"), "last_event_at": col("event_at")}
    )
    new_exposures_df = store.append_and_read(
        EXPOSURES, _aggregate_by_visitor_arm(new_events_df)
    )

    prior_df = history_df.join(new_exposures_df, list(VISITOR_KEYS), "left_semi")
    before = _compute_arm_metrics(prior_df)
    after = _compute_arm_metrics(union_all(prior_df, new_exposures_df))
    updated_metrics_df = pin(
        _apply_metric_deltas(store.read(ARM_METRICS, partitions), before, after)
    )
    store.replace(ARM_METRICS, updated_metrics_df, partitions)
    if stale_partitions := ARM_METRICS.partitions_of(
        updated_metrics_df.filter("is_stale")
    ):
        store.replace(
            ARM_METRICS,
            _compute_arm_metrics(store.read(EXPOSURES, stale_partitions)),
            stale_partitions,
        )


def stream_ab_monitor(
    spark: SparkSession, inbox: str, out_dir: str, every: str | None = None
) -> DataFrame:
    """Update visitors, buyers and revenue per test arm as events arrive."""
    store = Store(spark, out_dir)
    events_df = stream_files(spark, AB_EVENTS, inbox)
    run_stream(store, merge_test_events, events_df, ARM_METRICS.name, every)
    return store.read(ARM_METRICS)
