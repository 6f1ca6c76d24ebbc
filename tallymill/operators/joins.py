"""Many-to-one joins that handle skewed join keys.

Spark's adaptive skew join optimisation does not apply when a join shares its shuffle with an
aggregation, as nearly every join here does, so hot keys are salted explicitly.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from tallymill.operators.reshape import create_small_dataframe
from tallymill.session import broadcast_limit, get_shuffle_partitions
from tallymill.sources.scratch import materialise_with_size

log = logging.getLogger(__name__)

# Minimum row count for a key to be worth salting.
HOT_KEY_ROWS = 10_000

# Salts hash to arbitrary partitions; using several per partition evens out collisions.
SALTS_PER_PARTITION = 16


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _compute_hot_key_salts(rows: DataFrame, key_hash: Column) -> list[tuple[int, int]]:
    """Return each hot key's hash with a salt count proportional to its row count.

    The result is capped at the number of shuffle partitions, since no more keys than that can
    exceed the average partition size.
    """
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    key_counts_df = rows.groupBy(key_hash).count().filter(col("count") >= HOT_KEY_ROWS)
    hot_keys = key_counts_df.orderBy(desc("count")).take(num_partitions)
    total = sum(count for _, count in hot_keys)
    return [
        (key, math.ceil(SALTS_PER_PARTITION * num_partitions * count / total))
        for key, count in hot_keys
    ]


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a ``lookup_df`` of any size that has few rows per key.

    Hot keys (including null) are salted across the shuffle partitions, and only their lookup rows
    are replicated, once per salt. All other keys join as usual.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Detecting hot keys requires a
    scan of ``rows``, or of ``sized_like``, a cheaper DataFrame with a similar key distribution.
    """
    key_hash = xxhash64(*join_keys)
    hot_keys = _compute_hot_key_salts(
        rows if sized_like is None else sized_like, key_hash
    )
    if not hot_keys:
        return rows.join(lookup_df, list(join_keys), how)

    salts_df = broadcast(
        create_small_dataframe(rows.sparkSession, hot_keys, "_hash bigint, _salts int")
    )
    # Equal values of different types hash differently, so cast the lookup keys to the left side's types.
    lookup_hash = xxhash64(
        *[col(key).try_cast(dict(rows.dtypes)[key]) for key in join_keys]
    )
    num_salts = coalesce("_salts", lit(1))
    # The partition id spreads out exact duplicates. Unlike rand(), it is stable across task retries.
    row_salt = pmod(F.hash(spark_partition_id(), *rows.columns), num_salts)
    exploded_salts = explode(sequence(lit(0), num_salts - 1))

    def add_salt(df: DataFrame, hash_expr: Column, salt: Column) -> DataFrame:
        return df.join(salts_df, hash_expr == col("_hash"), "left").select(
            *df.columns, salt.alias("_salt")
        )

    left_df = add_salt(rows, key_hash, row_salt)
    right_df = add_salt(lookup_df, lookup_hash, exploded_salts)
    return left_df.join(right_df, [*join_keys, "_salt"], how).drop("_salt")


class LookupTable:
    """A typically small lookup table, materialised once for reuse across joins.

    Its size is measured up front. Within the session's broadcast threshold it is broadcast, which
    avoids shuffling the other side; otherwise the join falls back to ``salted_join``.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        self.keys = list(keys)
        # Rebalance first: file footers from thousands of tasks would inflate even a few rows to megabytes.
        self.table, size_bytes = materialise_with_size(table.hint("rebalance"))
        self.is_small = size_bytes <= broadcast_limit(table.sparkSession)
        if not self.is_small:
            log.info(
                "the lookup by %s has %d bytes and will be shuffled, not broadcast",
                self.keys,
                size_bytes,
            )

    def join(self, rows: DataFrame, how: str = "left") -> DataFrame:
        if self.is_small:
            return rows.join(broadcast(self.table), self.keys, how)
        return salted_join(rows, self.table, self.keys, how)
