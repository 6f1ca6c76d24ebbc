"""Helpers for reshaping, repartitioning and creating DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallymill.functions.values import ColumnOrName, column
from tallymill.session import get_default_parallelism


def unpivot_cases(
    df: DataFrame,
    keep_cols: Sequence[ColumnOrName],
    case_col: str,
    cases: Mapping[str | int, Mapping[str, ColumnOrName]],
) -> DataFrame:
    """Unpivot each row into one row per case, so that all cases share one scan and one shuffle.

    ``cases`` maps each value of the new column ``case_col`` to that case's output columns.
    """
    structs = [
        struct(
            lit(case).alias(case_col),
            *[column(c).alias(name) for name, c in fields.items()],
        )
        for case, fields in cases.items()
    ]
    return df.select(*keep_cols, inline(array(*structs)))


def repartition_for_parallelism(df: DataFrame, id_col: str) -> DataFrame:
    """Repartition across all cores by the unique key ``id_col`` before expensive per-row work.

    An input that already has more partitions than the default parallelism is returned unchanged.
    """
    parallelism = get_default_parallelism(df.sparkSession)
    return (
        df.repartition(parallelism, id_col)
        if df.rdd.getNumPartitions() <= parallelism
        else df
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, e.g. of labels or fitted parameters, using Arrow to avoid Python tasks."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
