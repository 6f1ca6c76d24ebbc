"""Sketch sizes for approximate counting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import spark_partition_id

# 2^14 registers give distinct counts a standard error of 0.8%.
SKETCH_BITS = 14

MERGE_BUCKETS = 256


def merger() -> Column:
    """Return a bucket key for pre-aggregating per-task sketches, so that no single task receives them all."""
    return spark_partition_id() % MERGE_BUCKETS
