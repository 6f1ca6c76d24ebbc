"""Compute corpus-wide counts for the n-grams in each block of a corpus.

One row per n-gram would shuffle many times the size of the text. Instead, each block pre-aggregates
its n-gram counts and sends them to hash buckets, packed at five bytes each. A bucket sums the counts
and returns only those above 1. Each n-gram is shuffled once per block, regardless of its frequency.
Packing is effective while a block has many n-grams per bucket, up to a few hundred gigabytes of
text; beyond that, the shuffle approaches one short row per distinct n-gram in a block.

N-grams are keyed by bucket and 32-bit fingerprint. About one in a few thousand collides with
another, so counts can be overestimated but never underestimated, and are consistent across blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tallymill.llm.arrays import (
    SLICE_BYTES,
    SLICE_ROW_BITS,
    ArrowColumn,
    SortedHashIndex,
    slice_batches,
    mix64,
    lengths_to_offsets,
    pack_ragged,
    run_length_encode,
    unpack_ragged,
)
from tallymill.llm.tables import select_texts
from tallymill.session import get_shuffle_partitions
from tallymill.sources.scratch import pin

CountLookup = Callable[[np.ndarray], np.ndarray]

# Each bucket receives this many blocks' worth of n-grams, about a million in total.
BLOCKS_PER_BUCKET = 3
# Buckets are hash-partitioned; using several per partition reduces skew from collisions.
BUCKETS_PER_PARTITION = 3

_HALF_WORD_BITS = np.uint64(32)


def enumerate_slices(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield a task's texts in slices, each with an id that is unique within the job.

    Ids are spaced so that adding a row's index within its slice gives a unique row id.
    """
    base_id = TaskContext.get().partitionId() << 40
    for slice_index, batch in enumerate(slice_batches(batches, size=size)):
        yield base_id + (slice_index << SLICE_ROW_BITS), batch


def assign_blocks(documents: DataFrame) -> DataFrame:
    """Apply ``select_texts``, then assign each document a unique ``row`` id and a ``block`` of about 2 MB.

    Blocks follow the input layout rather than a key, which avoids skew. Callers must ``pin`` the result.
    """

    def assign_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, batch in enumerate_slices(batches):
            batch = batch.append_column(
                "block", pa.array(np.full(len(batch), block_id))
            )
            yield batch.append_column("row", pa.array(block_id + np.arange(len(batch))))

    schema = "doc_id bigint, text_hash bigint, text string, block bigint, row bigint"
    return select_texts(documents).mapInArrow(assign_ids, schema)


def _ngram_keys(ngrams: np.ndarray, num_buckets: int) -> np.ndarray:
    """Build 64-bit keys with the bucket id in the upper 32 bits and the fingerprint in the lower 32."""
    bucket_ids = (
        (ngrams >> _HALF_WORD_BITS) * np.uint64(num_buckets)
    ) >> _HALF_WORD_BITS
    return (bucket_ids << _HALF_WORD_BITS) | (ngrams & np.uint64(0xFFFFFFFF))


def _resolve_count_requests(questions: pa.Table) -> pa.Table:
    fingerprints, offsets = unpack_ragged(questions["fingerprints"], np.uint32)
    counts, _ = unpack_ragged(questions["counts"], np.uint8)
    sort_keys = np.sort(
        (fingerprints.astype(np.uint64) << _HALF_WORD_BITS)
        | np.arange(len(counts), dtype=np.uint64)
    )
    order = sort_keys.astype(np.uint32)
    _, run_offsets = run_length_encode(sort_keys >> _HALF_WORD_BITS)
    sums = np.add.reduceat(counts[order], run_offsets[:-1], dtype=np.int64)
    totals = np.empty(len(counts), np.uint32)
    totals[order] = np.repeat(np.minimum(sums, 0xFFFFFFFF), np.diff(run_offsets))
    is_repeated = totals > 1
    offsets = lengths_to_offsets(is_repeated)[offsets]
    payload = {
        "fingerprints": pack_ragged(fingerprints[is_repeated], offsets),
        "counts": pack_ragged(totals[is_repeated], offsets),
    }
    responses = pa.table(
        {"block": questions["block"], "bucket": questions["bucket"], **payload}
    )
    return responses.filter(np.diff(offsets) > 0)


def _build_count_lookup(responses: pa.Table, num_buckets: int) -> CountLookup:
    fingerprints, offsets = unpack_ragged(responses["fingerprints"], np.uint32)
    bucket_ids = np.repeat(
        responses["bucket"].to_numpy().astype(np.uint64), np.diff(offsets)
    )
    key_hashes = mix64((bucket_ids << _HALF_WORD_BITS) | fingerprints)
    order = np.argsort(key_hashes)
    repeated_index = SortedHashIndex(key_hashes[order])
    counts = np.append(unpack_ragged(responses["counts"], np.uint32)[0][order], 1)
    return lambda ngrams: counts[
        repeated_index.find(mix64(_ngram_keys(ngrams, num_buckets)))
    ]


def map_with_counts(
    blocks: DataFrame,
    hash_ngrams: Callable[[ArrowColumn], np.ndarray],
    process_block: Callable[[pa.Table, CountLookup], pa.Table],
    schema: str,
) -> DataFrame:
    """Call ``process_block`` with each pinned block's rows and a lookup of its corpus-wide n-gram counts.

    ``hash_ngrams`` returns the n-gram hashes of a text column. Each block contributes at most 255
    to a count, which is enough to distinguish repeated from unique and rare from common n-grams.
    """
    num_buckets = max(
        blocks.filter("row = block").count() // BLOCKS_PER_BUCKET,
        BUCKETS_PER_PARTITION * get_shuffle_partitions(blocks.sparkSession),
    )

    def build_count_requests(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block_ids, block_offsets = run_length_encode(batch["block"].to_numpy())
            for block_id, start, stop in zip(
                block_ids, block_offsets, block_offsets[1:]
            ):
                ngrams = hash_ngrams(batch["text"][start:stop])
                keys, run_offsets = run_length_encode(
                    np.sort(_ngram_keys(ngrams, num_buckets))
                )
                bucket_ids, offsets = run_length_encode(keys >> _HALF_WORD_BITS)
                yield pa.record_batch(
                    {
                        "block": np.full(len(bucket_ids), block_id),
                        "bucket": bucket_ids.view(np.int64),
                        "fingerprints": pack_ragged(keys.astype(np.uint32), offsets),
                        "counts": pack_ragged(
                            np.minimum(np.diff(run_offsets), 255).astype(np.uint8),
                            offsets,
                        ),
                    }
                )

    message_schema = "block bigint, bucket bigint, fingerprints binary, counts binary"
    requests = blocks.select("block", "text").mapInArrow(
        build_count_requests, message_schema
    )
    responses = pin(
        requests.groupBy("bucket").applyInArrow(_resolve_count_requests, message_schema)
    )
    return (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(
            lambda rows, counts: process_block(
                rows, _build_count_lookup(counts, num_buckets)
            ),
            schema,
        )
    )
