"""Range predicates that enable data skipping when scanning for a set of keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, isnotnull, isnull, lit, shiftright

MAX_RANGES = 64


def _build_range_predicate(key: str, ranges: Sequence[tuple[int, int]]) -> str:
    """Build a SQL predicate covering ``ranges``, nested as a binary search tree to limit comparisons per row."""
    bounds_predicate = f"`{key}` >= {ranges[0][0]}L AND `{key}` <= {ranges[-1][1]}L"
    covered_count = sum(high - low + 1 for low, high in ranges)
    if 2 * covered_count > ranges[-1][1] - ranges[0][0]:
        return bounds_predicate
    mid = len(ranges) // 2
    return f"{bounds_predicate} AND ({_build_range_predicate(key, ranges[:mid])} OR {_build_range_predicate(key, ranges[mid:])})"


def build_key_range_filter(lookup_keys: DataFrame, key: str) -> Column:
    """Build a filter that matches every value of the integer column ``key`` in ``lookup_keys``.

    The filter consists of a few range predicates that can be pushed down to Parquet scans and
    databases. It can match false positives, so follow it with a join to select the exact keys.
    """
    low, high, has_null = lookup_keys.agg(
        F.min(key), F.max(key), bool_or(isnull(key))
    ).first()
    null_predicate = isnull(key) if has_null else lit(False)
    if low is None:
        return null_predicate
    bucket = shiftright(
        col(key).cast("bigint"), ((high - low) // MAX_RANGES).bit_length()
    )
    ranges = (
        lookup_keys.filter(isnotnull(key))
        .groupBy(bucket)
        .agg(F.min(key), F.max(key))
        .collect()
    )
    return null_predicate | expr(
        _build_range_predicate(key, sorted(row[1:] for row in ranges))
    )
