"""Test helpers for building input tables, checking results and query plans, and injecting failures."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from datetime import date, datetime
from decimal import Decimal
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallymill.sources.folders import Folder
from tallymill.sources.tables import ALL_TABLES, Table

# Disable AQE partition coalescing so tiny shuffles use all partitions, as large ones would.
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": False}
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}

_DUCKDB_TO_SPARK_TYPES = {
    "integer": "int",
    "varchar": "string",
    "timestamp": "timestamp_ntz",
}


def _coerce_value(value: object, arrow_type: pa.DataType) -> object:
    """Coerce a value so tests can use ISO strings for dates and timestamps, and plain numbers for decimals."""
    if value is not None and pa.types.is_decimal(arrow_type):
        return Decimal(str(value))
    if isinstance(value, str) and pa.types.is_timestamp(arrow_type):
        return datetime.fromisoformat(value)
    if isinstance(value, str) and pa.types.is_date(arrow_type):
        return date.fromisoformat(value)
    return value


def make_arrow_table(table: Table, rows: Iterable[Sequence | Mapping]) -> pa.Table:
    """Build an Arrow table from tuples or dicts, filling omitted columns with nulls."""
    schema = to_arrow_schema(StructType.fromDDL(table.schema))
    row_dicts = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    records = [
        {f.name: _coerce_value(row.get(f.name), f.type) for f in schema}
        for row in row_dicts
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(
    spark: SparkSession, table: Table, rows: Iterable[Sequence | Mapping]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table, rows), StructType.fromDDL(table.schema)
    )


def write_tables(output_dir: Path, **rows: Iterable[Sequence | Mapping]) -> str:
    """Write every input table as Parquet; a table is empty unless rows are passed under its name."""
    output_dir.mkdir(exist_ok=True)
    for table in ALL_TABLES:
        pq.write_table(
            make_arrow_table(table, rows.get(table.name, ())),
            table.path(str(output_dir)),
        )
    return str(output_dir)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in ALL_TABLES:
        connection.read_parquet(table.path(data_dir)).create_view(table.name)
    return connection


def _to_spark_type(duckdb_type: object) -> str:
    name = str(duckdb_type).lower()
    return (
        f"array<{_to_spark_type(name[:-2])}>"
        if name.endswith("[]")
        else _DUCKDB_TO_SPARK_TYPES.get(name, name)
    )


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-11)
    return a == b


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert multiset equality, comparing floats to nine significant digits and other values exactly."""

    def sort_key(row: Sequence) -> tuple:
        exact_values = [repr(v) for v in row if not isinstance(v, float)]
        return exact_values, [v for v in row if isinstance(v, float)]

    actual = sorted(map(tuple, actual), key=sort_key)
    expected = sorted(map(tuple, expected), key=sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the column names, types and rows match the DuckDB query result."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        expected_dtypes = list(
            zip(expected.columns, map(_to_spark_type, expected.types))
        )
        assert (
            actual_df.dtypes == expected_dtypes
        ), f"{actual_df.dtypes} != {expected_dtypes}"
        assert_same_rows(actual_df.collect(), expected.fetchall())


def get_query_plan(rows: DataFrame) -> str:
    """Return the ``explain("formatted")`` output without capturing stdout, which is not thread-safe."""
    return rows.sparkSession._jvm.PythonSQLUtils.explainString(
        rows._jdf.queryExecution(), "formatted"
    )


def assert_scalable_plan(rows: DataFrame) -> None:
    """Assert that the plan has no Cartesian or nested loop joins, row-wise Python UDFs or unpartitioned windows."""
    plan = get_query_plan(rows)
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan, f"the plan has a {operator}"
    unpartitioned_window_pattern = (
        r"windowspecdefinition\((specifiedwindowframe|[\w#]+ (ASC|DESC))"
    )
    assert not re.search(
        unpartitioned_window_pattern, plan
    ), "the plan has a window without partitions"


@contextmanager
def checking_written_plans() -> Iterator[None]:
    """Apply ``assert_scalable_plan`` to every DataFrame written with ``DataFrameWriter.parquet`` in the block."""
    original_write = DataFrameWriter.parquet

    def check_and_write(
        writer: DataFrameWriter, *args: object, **kwargs: object
    ) -> None:
        assert_scalable_plan(writer._df)
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", check_and_write):
        yield


def compute_z_scores(rows: pd.DataFrame, columns: Sequence[str]) -> pd.DataFrame:
    """Return z-scores for the given columns, using 0 for nulls and constant columns."""
    values = rows[list(columns)].astype(float)
    return ((values - values.mean()) / values.std().where(values.nunique() > 1)).fillna(
        0
    )


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Override Spark session settings within the block and restore them on exit."""
    with ExitStack() as stack:
        for key, value in settings.items():
            if (previous_value := spark.conf.get(key, None)) is None:
                stack.callback(spark.conf.unset, key)
            else:
                stack.callback(spark.conf.set, key, previous_value)
            spark.conf.set(key, value)
        yield


@contextmanager
def stop_at_commit(number: int, published: bool = False) -> Iterator[None]:
    """Inject and expect a failure just before commit ``number`` (1-based), or just after it if ``published``."""
    original_create_text = Folder.create_text
    commit_counter = count(1)

    def create_text_with_failure(folder: Folder, name: str, text: str) -> None:
        should_fail = next(commit_counter) == number
        if published or not should_fail:
            original_create_text(folder, name, text)
        if should_fail:
            raise OSError("stopped by the test")

    with patch.object(Folder, "create_text", create_text_with_failure):
        with pytest.raises(
            (OSError, StreamingQueryException), match="stopped by the test"
        ):
            yield
