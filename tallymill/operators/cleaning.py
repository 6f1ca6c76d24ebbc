"""Duplicate detection, deduplication and missing value imputation."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from tallymill.functions.values import ColumnOrName, column, group_key
from tallymill.operators.joins import LookupTable
from tallymill.operators.ordering import compute_percentiles
from tallymill.operators.reshape import unpivot_cases


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys that occur more than once, distinguishing exact duplicates from conflicting rows."""
    row_counts_df = df.groupBy(*df.columns).agg(count("*").alias("_copies"))
    return (
        row_counts_df.groupBy(*keys)
        .agg(F.sum("_copies").alias("row_count"), count("*").alias("distinct_rows"))
        .filter(col("row_count") > 1)
        .withColumns(
            {
                "extra_copies": col("row_count") - col("distinct_rows"),
                "is_conflict": col("distinct_rows") > 1,
            }
        )
    )


def deduplicate(df: DataFrame, keys: Sequence[ColumnOrName], id_col: str) -> DataFrame:
    """Keep the row with the lowest ``id_col`` per key, adding the key's row count as ``copies``.

    Rows with a null in any key column are never treated as duplicates.
    """
    keys = [column(key) for key in keys]
    null_key_id = when(reduce(or_, [key.isNull() for key in keys]), col(id_col))
    return (
        df.groupBy(*keys, null_key_id)
        .agg(
            min_by(struct(*df.columns), id_col).alias("kept"),
            count("*").alias("copies"),
        )
        .select("kept.*", "copies")
    )


def fill_with_median(
    df: DataFrame, columns: Sequence[str], group_cols: Sequence[str]
) -> DataFrame:
    """Impute nulls with the exact group median, falling back to the global median.

    Imputed columns are cast to double. Null group keys form groups like any other value.
    """
    keyed_df = df.withColumn("_group", group_key(group_cols))
    # Rank each value twice: in its own group, and in a null group that represents the whole table.
    exploded_df = keyed_df.withColumn("_group", explode(array("_group", lit(None))))
    cases = {name: {"value": col(name).cast("double")} for name in columns}
    values_df = unpivot_cases(exploded_df, ["_group"], "name", cases)
    median_lookup = LookupTable(
        compute_percentiles(values_df, "value", {"median": 50}, ["_group", "name"])
        .groupBy("_group")
        .agg(
            *[
                F.max(when(col("name") == c, col("median"))).alias(f"_{c}")
                for c in columns
            ]
        ),
        ["_group"],
    )
    global_medians_df = median_lookup.table.filter(isnull("_group"))
    imputed_cols = {
        name: coalesce(
            col(name).cast("double"),
            f"_{name}",
            global_medians_df.select(f"_{name}").scalar(),
        )
        for name in columns
    }
    return median_lookup.join(keyed_df).withColumns(imputed_cols).select(*df.columns)
