"""Output writer for jobs that fully refresh their results on every run."""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from tallymill.session import run_concurrently
from tallymill.sources.files import write_csv
from tallymill.sources.scratch import new_scratch_path

log = logging.getLogger(__name__)


class Outputs:
    """Writes each result to its own subdirectory, overwriting the previous run's output.

    Other contents of ``out_dir`` are preserved. If ``out_dir`` is omitted, a new scratch directory is used.
    """

    def __init__(self, spark: SparkSession, out_dir: str | None = None):
        self.spark = spark
        self.root = out_dir or new_scratch_path(spark, "output")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _target(self, name: str) -> str:
        log.info("writing %s", self.path(name))
        return self.path(name)

    def table(self, name: str, rows: DataFrame) -> DataFrame:
        """Write a Parquet table and read it back, so downstream steps don't recompute it."""
        rows.write.mode("overwrite").parquet(self._target(name))
        return self.spark.read.schema(rows.schema).parquet(self.path(name))

    def tables(self, **rows: DataFrame) -> dict[str, DataFrame]:
        """Write independent tables concurrently and read them back, keyed by name."""
        return dict(
            zip(
                rows,
                run_concurrently(
                    self.spark, lambda name: self.table(name, rows[name]), rows
                ),
            )
        )

    def csv(self, name: str, rows: DataFrame) -> None:
        write_csv(rows, self._target(name), mode="overwrite", escape=False)

    def model(self, name: str, model: PipelineModel) -> None:
        model.write().overwrite().save(self._target(name))
