"""CSV and JSON Lines readers and writers that round-trip values losslessly.

Both formats store one record per physical line, so large files are splittable and an unmatched quote
corrupts only its own record. In CSV strings, line breaks and backslashes are backslash-escaped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, lit, replace, split, when
from pyspark.sql.streaming import DataStreamReader

from tallymill.sources.tables import Table

RAW_LINE = "raw_line"

# Streams process a backlog in micro-batches of about this size, each committed independently.
BATCH_BYTES_SETTING = "spark.tallymill.maxBytesPerTrigger"
DEFAULT_BATCH_BYTES = 64 * 2**30

# Escape sequences for line breaks in CSV strings.
_LINE_BREAK_ESCAPES = {"\n": r"\n", "\r": r"\r"}

_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_PERMISSIVE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": RAW_LINE}
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_READ_OPTIONS = {
    "parquet": {},
    "json": _PERMISSIVE_OPTIONS,
    # An unquoted empty field is null regardless of nullValue. Using a sentinel that cannot occur in
    # a line prevents any other field, including a quoted empty string, from being read as null.
    "csv": {**_CSV_OPTIONS, **_PERMISSIVE_OPTIONS, "nullValue": "\n"},
}


def _escape_text(text: Column) -> Column:
    for character, escape_sequence in {"\\": r"\\", **_LINE_BREAK_ESCAPES}.items():
        text = replace(text, lit(character), lit(escape_sequence))
    return text


def _unescape_text(text: Column) -> Column:
    def unescape_line_breaks(segment: Column) -> Column:
        for character, escape_sequence in _LINE_BREAK_ESCAPES.items():
            segment = replace(segment, lit(escape_sequence), lit(character))
        return segment

    segments = F.transform(split(text, r"\\\\"), unescape_line_breaks)
    return when(text.contains("\\"), array_join(segments, "\\")).otherwise(text)


def _transform_string_columns(
    rows: DataFrame, transform: Callable[[Column], Column]
) -> DataFrame:
    string_columns = [
        name for name, dtype in rows.dtypes if dtype == "string" and name != RAW_LINE
    ]
    return rows.withColumns({name: transform(col(name)) for name in string_columns})


def _load(
    reader: DataFrameReader | DataStreamReader,
    table: Table,
    path: str,
    file_format: str,
) -> DataFrame:
    schema = (
        table.schema
        if file_format == "parquet"
        else f"{table.schema}, {RAW_LINE} string"
    )
    rows = reader.load(path, file_format, schema, **_READ_OPTIONS[file_format])
    return (
        _transform_string_columns(rows, _unescape_text)
        if file_format == "csv"
        else rows
    )


def read_files(
    spark: SparkSession, table: Table, path: str, file_format: str
) -> DataFrame:
    """Read ``csv``, ``json`` or ``parquet`` files with a table's declared schema.

    CSV and JSON reads add the corrupt record column ``raw_line``, which holds the source text of
    lines that do not match the schema and is null otherwise.
    """
    return _load(spark.read, table, path, file_format)


def stream_files(
    spark: SparkSession, table: Table, input_dir: str, file_format: str = "parquet"
) -> DataFrame:
    """Stream files as they arrive in ``input_dir``, parsing them the same way as ``read_files``."""
    batch_bytes = spark.conf.get(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES))
    return _load(
        spark.readStream.option("maxBytesPerTrigger", batch_bytes),
        table,
        input_dir,
        file_format,
    )


def write_csv(
    rows: DataFrame, path: str, mode: str = "error", escape: bool = True
) -> None:
    """Write CSV files with a header. Nulls are written as empty fields and empty strings as ``""``.

    With ``escape=False``, line breaks stay inside quoted fields, which spreadsheets support but ``read_files`` does not.
    """
    (_transform_string_columns(rows, _escape_text) if escape else rows).write.save(
        path, "csv", mode, **_CSV_OPTIONS, **_TIMESTAMP_OPTIONS
    )


def write_json_lines(rows: DataFrame, path: str, mode: str = "error") -> None:
    rows.write.save(path, "json", mode, **_TIMESTAMP_OPTIONS)
