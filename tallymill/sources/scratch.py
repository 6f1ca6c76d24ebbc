"""Intermediate results stored in the cluster's shared folder, so they survive executor loss."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from urllib.parse import urlparse
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallymill.sources.folders import TemporaryFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHARED_FOLDER_VARIABLE = "TALLYMILL_SCRATCH_DIR"

_cleanup: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Where that is unset, it is ``$TALLYMILL_SCRATCH_DIR`` or else a folder in the session's
    warehouse. On a cluster, these two must name a shared file system by its scheme.
    """
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    folder = (
        os.environ.get(SHARED_FOLDER_VARIABLE)
        or f"{spark.conf.get('spark.sql.warehouse.dir')}/scratch"
    )
    if urlparse(folder).scheme in (
        "",
        "file",
    ) and not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    return folder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid4().hex}"


def _write_temporary(rows: DataFrame) -> tuple[DataFrame, TemporaryFolder]:
    spark = rows.sparkSession
    folder = TemporaryFolder(spark, get_shared_folder(spark))
    if cleanup := _cleanup.get():
        cleanup.callback(folder.remove)
    rows.write.mode("append").parquet(folder.path)
    return spark.read.schema(rows.schema).parquet(folder.path), folder


@contextmanager
def short_lived_pins() -> Iterator[None]:
    """Delete files materialised in the block on exit, so long-running streams don't accumulate them."""
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup.reset, _cleanup.set(cleanup))
        yield


def pin(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` to shared storage and return a DataFrame that reads them back.

    Unlike a checkpoint, a Parquet table supports column pruning and gives the optimizer accurate size
    statistics. The files are kept until the application or the enclosing ``short_lived_pins`` ends.
    """
    return _write_temporary(rows)[0]


def materialise_with_size(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialise ``rows`` like ``pin`` and also return the stored size in bytes."""
    materialised_df, folder = _write_temporary(rows)
    return materialised_df, folder.size()
