"""Read and write a corpus as Simple-8b encoded token files, in ascending ``doc_id`` order.

The encoded bytes are stored in Parquet files, so they are committed by Spark, survive executor loss
and can be written to any storage Spark supports. Each output directory contains two tables:

``documents``
    One file per ``shard`` and one row per document: ``doc_id``, ``position`` (its token offset in
    the shard), ``n_tokens``, the little-endian 64-bit ``words``, the 32-bit ``escapes``, and
    ``block_offsets``, a pair of 32-bit end offsets into the words and the escapes for each block
    of ``BLOCK_IDS`` token ids.
``shards``
    Each shard's ``shard_start``, the total token count of all preceding shards. Written last.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, spark_partition_id, when

from tallymill.llm import simple8b
from tallymill.llm.arrays import (
    slice_batches,
    lengths_to_offsets,
    offsets_to_parent_indices,
    pack_ragged,
    concat_ranges,
    unpack_ragged,
)
from tallymill.llm.runtime import make_importable
from tallymill.llm.tables import select_texts
from tallymill.llm.tokens import ID_TYPE, Vocabulary
from tallymill.operators.joins import LookupTable
from tallymill.operators.ordering import running_totals
from tallymill.sources.scratch import short_lived_pins

BLOCK_IDS = 256

_DOCUMENTS_SCHEMA = (
    "shard int, doc_id bigint, position bigint, n_tokens bigint, "
    "words binary, escapes binary, block_offsets binary"
)
_SHARDS_SCHEMA = "shard int, shard_start bigint"


def encode_documents(ids: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
    """Encode a ragged array of token ids as ``n_tokens``, ``words``, ``escapes`` and ``block_offsets`` columns."""
    doc_block_offsets = lengths_to_offsets(-(-np.diff(offsets) // BLOCK_IDS))
    doc_indices = offsets_to_parent_indices(doc_block_offsets)
    block_starts = offsets[doc_indices] + BLOCK_IDS * (
        np.arange(len(doc_indices)) - doc_block_offsets[doc_indices]
    )
    words, word_offsets, escapes, escape_offsets = simple8b.encode(
        ids, np.append(block_starts, len(ids))
    )
    offset_pairs = np.column_stack([word_offsets, escape_offsets])
    block_ends = (
        offset_pairs[1:] - offset_pairs[doc_block_offsets[doc_indices]]
    ).astype("<u4")
    return {
        "n_tokens": pa.array(np.diff(offsets)),
        "words": pack_ragged(words, word_offsets[doc_block_offsets]),
        "escapes": pack_ragged(escapes, escape_offsets[doc_block_offsets]),
        "block_offsets": pack_ragged(block_ends.reshape(-1), 2 * doc_block_offsets),
    }


def decode_documents(
    batch: pa.RecordBatch, skip: np.ndarray, take: np.ndarray
) -> pa.Array:
    """Return ``take`` token ids per document from offset ``skip``, decoding only the blocks that contain them."""
    block_ends, doc_block_offsets = unpack_ragged(batch["block_offsets"], "<u4")
    block_ends = block_ends.reshape(-1, 2).astype(np.int64)
    start_block = skip // BLOCK_IDS
    stop_block = -(-(skip + take) // BLOCK_IDS)
    starts = np.where(
        start_block[:, None] > 0,
        block_ends[doc_block_offsets[:-1] // 2 + start_block - 1],
        0,
    )
    lengths = block_ends[doc_block_offsets[:-1] // 2 + stop_block - 1] - starts

    words, word_offsets = unpack_ragged(batch["words"], "<u8")
    escapes, escape_offsets = unpack_ragged(batch["escapes"], ID_TYPE)
    ids, offsets = simple8b.decode(
        words[concat_ranges(word_offsets[:-1] + starts[:, 0], lengths[:, 0])],
        escapes[concat_ranges(escape_offsets[:-1] + starts[:, 1], lengths[:, 1])],
    )
    offsets = offsets[lengths_to_offsets(lengths[:, 0])]
    expected_counts = (
        np.minimum(stop_block * BLOCK_IDS, batch["n_tokens"].to_numpy())
        - start_block * BLOCK_IDS
    )
    if not np.array_equal(np.diff(offsets), expected_counts):
        raise ValueError(
            "damaged token data: the words of a block do not hold its number of ids"
        )
    if len(ids) > take.sum():
        ids = ids[concat_ranges(offsets[:-1] + skip % BLOCK_IDS, take)]
    return pack_ragged(ids, lengths_to_offsets(take))


def _encode_shard(
    vocabulary: Vocabulary, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    shard = TaskContext.get().partitionId()
    position = 0
    for batch in slice_batches(batches):
        ids, offsets = vocabulary.encode(batch["text"])
        yield pa.record_batch(
            {
                "shard": np.full(len(batch), shard, np.int32),
                "doc_id": batch["doc_id"],
                "position": position + offsets[:-1],
                **encode_documents(ids, offsets),
            }
        )
        position += len(ids)


def write_token_files(documents: DataFrame, path: str, vocabulary: Vocabulary) -> None:
    """Tokenize each text in full, append the end id, and write the token ids to a new directory at ``path``.

    A null or empty text produces only the end id. Every row is written: null document ids sort
    first, and rows with the same id are ordered by text hash. Empty input produces an empty but
    readable dataset. Other columns are ignored. Existing token files are never overwritten.
    """
    spark = documents.sparkSession
    make_importable(spark)
    # Salt with the input partition id so that even identical rows can be split across shards.
    texts = select_texts(documents).withColumn("origin", spark_partition_id())
    sorted_df = texts.repartitionByRange(
        "doc_id", "text_hash", "origin"
    ).sortWithinPartitions("doc_id", "text_hash")
    encoded_df = sorted_df.select("doc_id", "text").mapInArrow(
        partial(_encode_shard, vocabulary), _DOCUMENTS_SCHEMA
    )
    encoded_df.write.option("parquet.enable.dictionary", False).parquet(
        f"{path}/documents", compression="none"
    )

    written_df = spark.read.schema(_DOCUMENTS_SCHEMA).parquet(f"{path}/documents")
    with short_lived_pins():
        sizes = running_totals(
            written_df.groupBy("shard").agg(F.sum("n_tokens").alias("ids")),
            ["shard"],
            ["ids"],
        )
        shards = sizes.select("shard", col("ids_before").alias("shard_start"))
        shards.write.parquet(f"{path}/shards")


def _decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "words"):
        skip = batch["skip"].to_numpy()
        take = batch["take"].to_numpy()
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "start": batch["start"].to_numpy() + skip,
                "n_tokens": take,
                "ids": decode_documents(batch, skip, take),
            }
        )


def _shard_range_filter(shards: DataFrame, start: int, stop: int | None) -> Column:
    """Build a predicate for shards that may overlap a token range, suitable for Parquet min/max pruning."""
    shard = col("shard")
    shard_start = col("shard_start")
    candidate_shards = shards if stop is None else shards.filter(shard_start < stop)
    first_shard, last_shard = candidate_shards.agg(
        F.max(when(shard_start <= start, shard)), F.max(shard)
    ).first()
    return (
        lit(False)
        if last_shard is None
        else shard.between(first_shard or 0, last_shard)
    )


def read_token_files(
    spark: SparkSession, path: str, start: int = 0, stop: int | None = None
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``start`` and ``stop`` select a token range of the corpus, e.g. to resume training. Documents
    at the boundaries are trimmed to the range, and shards outside it are pruned from the scan.
    """
    make_importable(spark)
    shards = spark.read.schema(_SHARDS_SCHEMA).parquet(f"{path}/shards")
    documents = spark.read.schema(_DOCUMENTS_SCHEMA).parquet(f"{path}/documents")
    joined_df = LookupTable(shards, ["shard"]).join(
        documents.filter(_shard_range_filter(shards, start, stop)), "inner"
    )
    doc_start = col("shard_start") + col("position")
    skip = greatest(start - doc_start, lit(0))
    take = least("n_tokens", lit(stop).cast("bigint") - doc_start) - skip
    in_range_df = joined_df.withColumns(
        {"start": doc_start, "skip": skip, "take": take}
    ).filter("take > 0")
    return in_range_df.mapInArrow(
        _decode, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )
