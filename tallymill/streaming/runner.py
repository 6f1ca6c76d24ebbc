"""Exactly-once merging of batches into a store, either directly or from a stream.

Corrections can arrive months late, so no watermark could safely evict state. State is kept in the
store's partitioned tables instead of executor memory. A batch's results and its ID are committed
atomically, so a batch that Spark replays after a restart is detected and skipped.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tallymill.operators.joins import union_all
from tallymill.session import broadcast_limit
from tallymill.sources.folders import Folder
from tallymill.sources.scratch import short_lived_pins
from tallymill.sources.store import Store, StoredTable

log = logging.getLogger(__name__)

MergeFunction = Callable[[Store, DataFrame], None]


class CheckpointMismatch(RuntimeError):
    """Raised when a store was written with another checkpoint, whose batch IDs refer to different files."""


def merge_batch_once(
    store: Store,
    merge_fn: MergeFunction,
    batch_df: DataFrame,
    step: str,
    batch_id: int = 0,
) -> None:
    """Merge a batch, unless the store has already committed it under ``step``."""
    if store.is_done(step, batch_id):
        log.info("skipping %s (%d), which is already in %s", step, batch_id, store.root)
        return
    with short_lived_pins(), store.change(step, number=batch_id):
        merge_fn(store, batch_df)


def _get_stream_step_name(name: str, checkpoint: Folder) -> str | None:
    """Return the step name for a stream's batches, ``<name>@<query ID>``, or None without a checkpoint."""
    if "metadata" not in checkpoint.names():
        return None
    return f"{name}@{json.loads(checkpoint.read_text('metadata'))['id']}"


def run_stream(
    store: Store,
    merge_fn: MergeFunction,
    stream_df: DataFrame,
    name: str,
    every: str | None = None,
) -> None:
    """Merge all available data and return, or keep running if given a trigger interval such as ``1 minute``.

    Raises ``CheckpointMismatch`` if the stream's checkpoint in the store was lost or replaced.
    """
    checkpoint = Folder(store.spark, f"{store.root}/_streams/{name}")
    if {step for step in store.steps() if step.partition("@")[0] == name} - {
        _get_stream_step_name(name, checkpoint)
    }:
        raise CheckpointMismatch(
            f"{checkpoint.path} did not fill this store; restore it or start a new store"
        )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_batch_once(
            store, merge_fn, batch_df, _get_stream_step_name(name, checkpoint), batch_id
        )

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream_df.writeStream.foreachBatch(merge_batch).option(
        "checkpointLocation", checkpoint.path
    )
    writer.trigger(**trigger).start().awaitTermination()


def unseen(
    df: DataFrame, stored_df: DataFrame, keys: list[str], size_bytes: int | None = None
) -> DataFrame:
    """Return the rows of the materialised batch ``df`` whose keys are not in ``stored_df``.

    If its stored size is given as ``size_bytes``, a batch with too many keys to broadcast is read only once.
    """
    existing_keys_df = stored_df.select(*keys)
    if size_bytes is None or size_bytes * len(keys) / len(
        df.columns
    ) <= broadcast_limit(df.sparkSession):
        # Semi join first so that a small batch filters the stored rows without a shuffle.
        existing_keys_df = existing_keys_df.join(df, keys, "left_semi")
    return df.join(existing_keys_df, keys, "left_anti")


def add_to_totals(
    store: Store, table: StoredTable, deltas_df: DataFrame, keys: Sequence[str]
) -> None:
    """Add signed deltas to a table of sums, rewriting only the affected partitions.

    The first non-key column must be a count; a row is deleted when that count reaches 0.
    """
    measures = [
        name for name in StructType.fromDDL(table.schema).names if name not in keys
    ]
    partitions = table.partitions_of(deltas_df)
    totals_df = (
        union_all(store.read(table, partitions), deltas_df.select(*keys, *measures))
        .groupBy(*keys)
        .agg(*[F.sum(name).alias(name) for name in measures])
    )
    store.replace(table, totals_df.filter(col(measures[0]) != 0), partitions)
