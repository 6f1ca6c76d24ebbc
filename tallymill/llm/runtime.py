"""Spark session setup for operators that run this package's code on executors and materialise large intermediates."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import copy_context
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallymill.sources.scratch import pin, short_lived_pins

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

WORKSPACE_SETTINGS = {
    # Each step materialises its output, so its shuffle files are never read again.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    # Text and hash columns have high cardinality, so dictionary encoding only adds overhead.
    "parquet.enable.dictionary": "false",
}


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at 8 MB to handle long texts, unless the session already sets a limit."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, "8m")


def make_importable(spark: SparkSession) -> None:
    """Extend ``PYTHONPATH`` so workers that share this file system can import the package without installing it."""
    environment = spark.sparkContext.environment
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    root = str(Path(__file__).resolve().parents[2])
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Apply ``WORKSPACE_SETTINGS`` within the context, and clean up the tables pinned in it on exit.

    Yields a variant of ``pin`` whose tables outlive the context. Contexts can be nested.
    """
    make_importable(spark)
    outer_context = copy_context()
    with ExitStack() as stack, short_lived_pins():
        for name, value in WORKSPACE_SETTINGS.items():
            previous_value = spark.conf.get(name, None)
            if previous_value is None:
                stack.callback(spark.conf.unset, name)
            else:
                stack.callback(spark.conf.set, name, previous_value)
            spark.conf.set(name, value)
        yield lambda df: outer_context.run(pin, df)
