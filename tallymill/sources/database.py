"""Parallel JDBC reads of input tables from a SQL database."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tallymill.sources.tables import Table

OPTION_PREFIX = "spark.tallymill.jdbc."


def read_database(
    spark: SparkSession,
    table: Table,
    url: str,
    split_by: str,
    connections: int = 16,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read ``table`` over JDBC in ``connections`` range partitions of the numeric key ``split_by``.

    The partition bounds are computed in the database, and Spark pushes down subsequent filters and
    column projections. The JDBC driver JAR must be on Spark's classpath.

    Additional JDBC options come from ``options`` and from session settings such as
    ``spark.tallymill.jdbc.password``, which can be set in a properties file to keep it off the
    command line. The ``numPartitions`` option overrides ``connections``.
    """
    session_options = {
        name.removeprefix(OPTION_PREFIX): value
        for name, value in spark.conf.getAll.items()
        if name.startswith(OPTION_PREFIX)
    }
    jdbc_options = {
        "url": url,
        "preferTimestampNTZ": True,
        "fetchsize": 10_000,
        **session_options,
        **(options or {}),
    }
    connections = jdbc_options.pop("numPartitions", connections)
    bounds_query = (
        f"SELECT min({split_by}) AS low, max({split_by}) AS high FROM {table.name}"
    )
    lower_bound, upper_bound = spark.read.load(
        format="jdbc", query=bounds_query, **jdbc_options
    ).first()
    if lower_bound is not None:
        jdbc_options.update(
            partitionColumn=split_by,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=connections,
        )
    return table.conform(
        spark.read.load(format="jdbc", dbtable=table.name, **jdbc_options)
    )
