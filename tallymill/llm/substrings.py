"""Remove long repeated passages by compacting the corpus's de Bruijn graph.

Every window of k words is an *edge* between two *nodes*, its first and its last k - 1 words.

1. Count edges across the corpus by fingerprint, and drop the vast majority that occur only once.
2. The remaining edges of each document form a few *walks* through the graph. Deduplicate these.
3. A node is a *junction* unless every walk through it enters and leaves it the same way. Join the
   junctions to the walks to split them into *unitigs*, the graph's maximal non-branching paths. A
   unitig is fully contained in each walk that overlaps it, so this takes one join and no iteration.
4. Reconstruct each unitig's text from the source words, and mark it as repeated only if that text
   occurs at least twice. This removes false positives caused by fingerprint collisions.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    first,
    flatten,
    monotonically_increasing_id,
    sort_array,
    struct,
    transform,
)

from tallymill.llm.arrays import (
    slice_batches,
    to_list_array,
    mix64,
    lengths_to_offsets,
    offsets_to_parent_indices,
    run_length_encode,
)
from tallymill.llm.counting import CountLookup, assign_blocks, map_with_counts
from tallymill.llm.runtime import workspace
from tallymill.llm.words import Words
from tallymill.operators.joins import salted_join
from tallymill.sources.scratch import pin

WINDOW_WORDS = 35


def _digest_text(text: bytes) -> bytes:
    return blake2b(text, digest_size=16).digest()


def _find_candidate_walks(
    window: int, block: pa.Table, count_of: CountLookup
) -> pa.Table:
    """Return the position, digest and text of each maximal run of possibly repeated edges in a document."""
    words = Words(block["text"])
    edges, offsets = words.windows(window)
    repeated_indices = np.flatnonzero(count_of(edges) > 1)
    doc_indices = np.searchsorted(offsets, repeated_indices, "right") - 1
    edge_starts = words.offsets[doc_indices] + repeated_indices - offsets[doc_indices]
    _, run_offsets = run_length_encode(edge_starts - np.arange(len(repeated_indices)))
    doc_indices = doc_indices[run_offsets[:-1]]
    starts = edge_starts[run_offsets[:-1]]
    ends = edge_starts[run_offsets[1:] - 1] + window
    texts = [words.joined(start, end) for start, end in zip(starts, ends)]
    return pa.table(
        {
            "row": block["row"].take(doc_indices),
            "start": starts - words.offsets[doc_indices],
            "spelling": pa.array(map(_digest_text, texts), pa.binary()),
            "text": pa.array(texts, pa.binary()),
        }
    )


def _emit_walk_nodes(
    window: int, walks: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per ``node`` in each walk, with a hash of its predecessor and successor in ``turn``."""
    for batch in slice_batches(walks):
        nodes, offsets = Words(batch["text"]).windows(window - 1)
        prev_nodes = np.roll(nodes, 1)
        next_nodes = np.roll(nodes, -1)
        prev_nodes[offsets[:-1]] = next_nodes[offsets[1:] - 1] = 0
        walk_indices = offsets_to_parent_indices(offsets)
        yield pa.record_batch(
            {
                "walk": batch["walk"].take(walk_indices),
                "step": (np.arange(len(nodes)) - offsets[walk_indices]).astype(
                    np.int32
                ),
                "node": nodes.view(np.int64),
                "turn": (mix64(prev_nodes) + next_nodes).view(np.int64),
            }
        )


def _hash_unitigs(
    window: int, walks: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(walks):
        words = Words(batch["text"])
        walk_indices, starts, ends, digests = [], [], [], []
        batch_walks = zip(
            words.offsets.tolist(), words.counts.tolist(), batch["cuts"].to_pylist()
        )
        for walk_index, (word_offset, word_count, split_points) in enumerate(
            batch_walks
        ):
            for start, last_node in pairwise(
                sorted({0, word_count - window + 1, *(split_points or ())})
            ):
                walk_indices.append(walk_index)
                starts.append(start)
                ends.append(last_node + window - 1)
                digests.append(
                    _digest_text(
                        words.joined(word_offset + start, word_offset + ends[-1])
                    )
                )
        walk_columns = {
            name: batch[name].take(walk_indices) for name in ("walk", "copies")
        }
        yield pa.record_batch(
            {**walk_columns, "start": starts, "end": ends, "unitig": digests}
        )


def _find_unitigs(walks: DataFrame, window: int) -> DataFrame:
    """Split each ``walk`` at junctions and return each ``unitig`` digest with its word range [``start``, ``end``)."""
    walk_nodes_df = walks.select("walk", "text").mapInArrow(
        partial(_emit_walk_nodes, window),
        "walk bigint, step int, node bigint, turn bigint",
    )
    branch_flags_df = walk_nodes_df.groupBy("node").agg(
        (F.min("turn") != F.max("turn")).alias("branches")
    )
    # Materialise the junctions to isolate the join, so Spark can split partitions skewed by frequent nodes.
    junctions_df = pin(branch_flags_df.filter("branches").select("node"))
    split_points_df = (
        walk_nodes_df.join(junctions_df, "node", "left_semi")
        .groupBy("walk")
        .agg(collect_list("step").alias("cuts"))
    )
    return (
        walks.select("walk", "copies", "text")
        .join(split_points_df, "walk", "left")
        .mapInArrow(
            partial(_hash_unitigs, window),
            "walk bigint, copies bigint, start bigint, end bigint, unitig binary",
        )
    )


def _find_repeated_spans(blocks_df: DataFrame, window: int) -> DataFrame:
    """Return the ``spans`` of verified repeated unitigs, as word offsets, for each ``row`` that has any."""
    occurrences_df = pin(
        map_with_counts(
            blocks_df,
            lambda texts: Words(texts).windows(window)[0],
            partial(_find_candidate_walks, window),
            "row bigint, start bigint, spelling binary, text binary",
        )
    )
    deduplicated_df = occurrences_df.groupBy("spelling").agg(
        count("*").alias("copies"), first("text").alias("text")
    )
    walks_df = pin(deduplicated_df.withColumn("walk", monotonically_increasing_id()))
    unitigs_df = pin(_find_unitigs(walks_df, window))
    repeated_df = (
        unitigs_df.groupBy("unitig")
        .agg(F.sum("copies").alias("found"))
        .filter("found > 1")
    )
    verified_df = (
        salted_join(unitigs_df, repeated_df, ["unitig"], "left_semi")
        .groupBy("walk")
        .agg(collect_list(struct("start", "end")).alias("spans"))
        .join(walks_df.select("walk", "spelling"), "walk")
    )
    document_spans = transform(
        "spans",
        lambda span: struct(
            *[(span[field] + col("start")).alias(field) for field in ("start", "end")]
        ),
    )
    return (
        salted_join(occurrences_df.drop("text"), verified_df, ["spelling"], "inner")
        .groupBy("row")
        .agg(sort_array(flatten(collect_list(document_spans))).alias("spans"))
    )


def _remove_spans(documents: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(documents):
        words = Words(batch["text"])
        spans = batch["spans"].flatten()
        doc_indices = offsets_to_parent_indices(
            lengths_to_offsets(batch["spans"].value_lengths().fill_null(0).to_numpy())
        )
        # Pad each document by one position so spans never merge across document boundaries.
        base_offsets = words.offsets[doc_indices] + doc_indices
        starts = spans.field("start").to_numpy() + base_offsets
        max_ends = np.maximum.accumulate(spans.field("end").to_numpy() + base_offsets)
        is_boundary = np.ones(len(spans) + 1, bool)
        is_boundary[1:-1] = starts[1:] > max_ends[:-1]
        starts = (starts - base_offsets)[is_boundary[:-1]]
        ends = (max_ends - base_offsets)[is_boundary[1:]]
        offsets = np.searchsorted(
            doc_indices[is_boundary[:-1]], np.arange(len(batch) + 1)
        )

        kept_texts = []
        for word_offset, word_count, (lo, hi) in zip(
            words.offsets.tolist(), words.counts.tolist(), pairwise(offsets)
        ):
            gaps = zip([0, *ends[lo:hi]], [*starts[lo:hi], word_count])
            kept_texts.append(
                b" ".join(
                    words.joined(word_offset + start, word_offset + end)
                    for start, end in gaps
                    if start < end
                )
            )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": words.counts,
                "n_removed": np.diff(lengths_to_offsets(ends - starts)[offsets]),
                "kept_text": pa.array(kept_texts, pa.binary()).view(pa.string()),
                "removed_spans": to_list_array(
                    pa.StructArray.from_arrays([starts, ends], ["start", "end"]),
                    offsets,
                ),
            }
        )


def remove_repeated_passages(
    documents: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Remove every sequence of ``window`` words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared without normalisation. Duplicates are detected on
    the original input and all occurrences are removed, including within a document. Returns one row
    per input row: ``doc_id``, ``n_words``, ``n_removed``, ``kept_text`` (joined by single spaces) and
    ``removed_spans`` (``start`` and exclusive ``end`` word offsets).

    A null or blank text has no words and an empty ``kept_text``. Texts are never truncated.
    Ids are only passed through and may be null or non-unique; identical rows count as duplicates.
    Other columns are ignored.
    """
    if window < 2:
        raise ValueError("a window needs at least two words")
    with workspace(documents.sparkSession) as pin_result:
        blocks_df = pin_result(assign_blocks(documents).drop("text_hash"))
        spans_df = pin_result(_find_repeated_spans(blocks_df, window))
    return blocks_df.join(spans_df, "row", "left").mapInArrow(
        _remove_spans,
        "doc_id bigint, n_words bigint, n_removed bigint, kept_text string, "
        "removed_spans array<struct<start:bigint,end:bigint>>",
    )
