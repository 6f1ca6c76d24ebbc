"""Parquet tables with atomic, partition-level updates.

Overwriting a partition in place loses data if the job fails midway, and cannot empty a partition.
Instead, every write goes to a new folder, and a small manifest then records the current folders
and the completed steps. An interrupted job therefore leaves the previous version intact.
Only one job may write to a store at a time.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from tallymill.sources.folders import Folder
from tallymill.sources.key_ranges import build_key_range_filter
from tallymill.sources.scratch import new_scratch_path

log = logging.getLogger(__name__)

# The partition for rows with a null or empty partition value.
DEFAULT_PARTITION = "none"

# Once a partition spans this many folders, its newest folders are compacted.
MAX_FOLDERS = 32

# Small pages without dictionary encoding minimise read amplification for key lookups.
_LOOKUP_WRITE_OPTIONS = {
    "parquet.page.row.count.limit": 2000,
    "parquet.enable.dictionary": False,
}


@dataclass(frozen=True)
class StoredTable:
    """The definition of a table in a store; ``partition_by`` is a SQL expression over its columns.

    Files are sorted by the optional integer column ``key`` to support ``Store.read_near``. If ``fold``
    is set, changes are appended instead of rewriting existing rows (merge-on-read), and ``fold``
    merges them into one row per key when the table is read or compacted.
    """

    name: str
    schema: str
    partition_by: str | None = None
    key: str | None = None
    fold: Callable[[DataFrame], DataFrame] | None = None

    def partition(self) -> Column:
        return expr(
            f"coalesce(nullif(string({self.partition_by or 'NULL'}), ''), '{DEFAULT_PARTITION}')"
        )

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition names for the rows in ``df``."""
        if not self.partition_by:
            return [DEFAULT_PARTITION]
        return [row[0] for row in df.select(self.partition()).distinct().collect()]


class Store:
    """A versioned set of tables under one root folder, which defaults to a new scratch folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or new_scratch_path(spark, "store")
        self._versions = Folder(spark, f"{self.root}/_versions")
        self._load()

    def _load(self) -> None:
        manifest_names = self._versions.names()
        manifest = (
            json.loads(self._versions.read_text(manifest_names[-1]))
            if manifest_names
            else {}
        )
        self.version: int = manifest.get("version", 0)
        self._done: dict[str, int] = manifest.get("done", {})
        self._folders: dict[str, dict[str, list[str]]] = manifest.get("folders", {})

    def is_done(self, step: str, number: int = 0) -> bool:
        """Return whether ``step`` was committed with this or a later sequence number."""
        return self._done.get(step, -1) >= number

    def steps(self) -> list[str]:
        """Return the names of all committed steps."""
        return list(self._done)

    @contextmanager
    def change(self, *steps: str, number: int = 0) -> Iterator[None]:
        """Commit all writes in the block atomically and record ``steps`` as done."""
        try:
            yield
            self._done.update(dict.fromkeys(steps, number))
            manifest = {
                "version": self.version + 1,
                "done": self._done,
                "folders": self._folders,
            }
            self._versions.create_text(
                f"{self.version + 1:012d}.json", json.dumps(manifest)
            )
            self.version += 1
        except BaseException:
            self._load()
            raise
        log.info("published version %d of %s", self.version, self.root)

    def folders(
        self, table: StoredTable, partitions: Iterable[str] | None = None
    ) -> list[str]:
        """Return the current Parquet folders of the table, or of the given partitions."""
        paths_by_partition = self._folders.get(table.name, {})
        names = paths_by_partition if partitions is None else set(partitions)
        return [
            f"{self.root}/{path}"
            for name in sorted(names)
            for path in paths_by_partition.get(name, ())
        ]

    def read(
        self, table: StoredTable, partitions: Iterable[str] | None = None
    ) -> DataFrame:
        """Read a snapshot of the table; later writes don't affect the returned DataFrame."""
        return self._folded(
            table, self._read_folders(table, self.folders(table, partitions))
        )

    def read_near(
        self,
        table: StoredTable,
        keys_df: DataFrame,
        partitions: Iterable[str] | None = None,
    ) -> DataFrame:
        """Read the rows in the ``key`` ranges that cover ``keys_df``, without applying ``fold``.

        The result may include other keys within those ranges. Files and pages outside them are
        skipped, so the cost scales with ``keys_df`` rather than with the table.
        """
        folders = self.folders(table, partitions)
        df = self._read_folders(table, folders)
        return df.filter(build_key_range_filter(keys_df, table.key)) if folders else df

    @staticmethod
    def _folded(table: StoredTable, df: DataFrame) -> DataFrame:
        return table.fold(df).to(StructType.fromDDL(table.schema)) if table.fold else df

    def _read_folders(self, table: StoredTable, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], table.schema).limit(0)
        return self.spark.read.schema(table.schema).parquet(*folders)

    def _write(
        self, table: StoredTable, df: DataFrame, num_tasks: int | None = None
    ) -> list[str]:
        """Write ``df`` to one new folder per partition and register those folders with the table."""
        folder = f"{table.name}/{uuid4().hex}"
        typed_df = df.to(StructType.fromDDL(table.schema)).withColumn(
            "part", table.partition()
        )
        if table.key:
            partitioned_df = typed_df.repartitionByRange(
                "part", table.key
            ).sortWithinPartitions("part", table.key)
        elif num_tasks:
            partitioned_df = typed_df.repartitionByRange(
                num_tasks, "part", typed_df.columns[0]
            )
        else:
            partitioned_df = typed_df.hint("rebalance", "part")
        writer = (
            partitioned_df.write.options(**_LOOKUP_WRITE_OPTIONS)
            if table.key
            else partitioned_df.write
        )
        writer.partitionBy("part").parquet(f"{self.root}/{folder}")

        names = Folder(self.spark, f"{self.root}/{folder}").names()
        paths_by_partition = self._folders.setdefault(table.name, {})
        for name in names:
            paths_by_partition.setdefault(
                unquote(name.removeprefix("part=")), []
            ).append(f"{folder}/{name}")
        return [f"{self.root}/{folder}/{name}" for name in names]

    def append(
        self, table: StoredTable, df: DataFrame, num_tasks: int | None = None
    ) -> list[str]:
        """Append ``df`` and return the new folders. Must be called inside a ``change`` block.

        Spark sizes the write tasks by bytes unless ``num_tasks`` is given, in which case rows are
        range-partitioned across that many tasks by table partition and first column.
        """
        self._compact(table)
        return self._write(table, df, num_tasks)

    def _compact(self, table: StoredTable) -> None:
        """Compact the newest folders of fragmented partitions.

        Compaction stops at an older folder that is much larger than the newer ones combined, so
        each row is rewritten only a few times and a small batch does not rewrite old history.
        """
        folders_to_compact = []
        for paths in self._folders.get(table.name, {}).values():
            if len(paths) >= MAX_FOLDERS:
                sizes = [
                    Folder(self.spark, f"{self.root}/{path}").size() for path in paths
                ]
                start = len(paths) - 2
                while start and sizes[start - 1] <= 2 * sum(sizes[start:]):
                    start -= 1
                folders_to_compact += [f"{self.root}/{path}" for path in paths[start:]]
                del paths[start:]
        if folders_to_compact:
            self._write(
                table,
                self._folded(table, self._read_folders(table, folders_to_compact)),
            )

    def append_and_read(self, table: StoredTable, df: DataFrame) -> DataFrame:
        """Append ``df`` and read the written rows back, so later steps don't recompute them."""
        return self._read_folders(table, self.append(table, df))

    def replace(
        self, table: StoredTable, df: DataFrame, partitions: Iterable[str] | None = None
    ) -> None:
        """Overwrite the given partitions (by default all) with ``df``.

        Must be called inside a ``change`` block. A listed partition that gets no rows is dropped.
        """
        paths_by_partition = self._folders.get(table.name, {})
        for name in list(paths_by_partition if partitions is None else partitions):
            paths_by_partition.pop(name, None)
        self._write(table, df)

    def superseded_folders(self, table: StoredTable) -> list[str]:
        """Return the folders that the current version does not reference, for retention cleanup."""
        table_path = f"{self.root}/{table.name}"
        all_folders = {
            f"{table_path}/{write_id}/{partition}"
            for write_id in Folder(self.spark, table_path).names()
            for partition in Folder(self.spark, f"{table_path}/{write_id}").names()
        }
        return sorted(all_folders - set(self.folders(table)))
