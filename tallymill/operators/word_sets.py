"""Frequent itemset mining for words that co-occur in a text, adjacent or not.

Spark's FP-growth cannot limit itemset size, so one widely reposted text of 30 words would make it
enumerate a billion subsets. Here itemsets grow one word at a time up to a maximum size.
Frequent itemsets that differ only in their last word form a *prefix class*: a ``prefix`` and its
extensions. Every frequent itemset of the next size is a prefix with two of its extensions. A large
class is split into *tiles*, each of which pairs two bounded groups of extensions.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql.functions import (
    array,
    collect_list,
    collect_set,
    concat_ws,
    count,
    explode,
    expr,
    floor,
    row_number,
    size,
    sort_array,
)

from tallymill.functions.values import ratio
from tallymill.operators.joins import LookupTable, union_all
from tallymill.operators.reshape import create_small_dataframe
from tallymill.sources.scratch import pin

TILE_WORDS = 512
# Per-task limit on both the number of counts and the number of cells in a term-document matrix.
MAX_CELLS = 1 << 24
# Metadata overhead per tile, in cells. Limits the broadcast size when there are many tiny tiles.
TILE_OVERHEAD = 256

_WORD_SET_SCHEMA = "lang string, all_texts bigint, needed bigint, prefix array<string>, word string, texts bigint"


def _build_tiles(itemsets: DataFrame) -> DataFrame:
    prefix_keys = ["lang", "all_texts", "needed", "prefix"]
    word_idx = row_number().over(Window.partitionBy(*prefix_keys).orderBy("word")) - 1
    chunks = (
        itemsets.withColumn("part", floor(word_idx / TILE_WORDS))
        .groupBy(*prefix_keys, "part")
        .agg(sort_array(collect_list("word")).alias("firsts"))
    )
    chunk_pairs = chunks.join(
        chunks.toDF(*prefix_keys, "later_part", "seconds"), prefix_keys
    )
    return chunk_pairs.filter(
        "part < later_part or (part = later_part and size(firsts) > 1)"
    )


def _batch_tiles(tiles: Iterable[Row]) -> Iterator[list[Row]]:
    """Yield batches of tiles small enough to count in one pass. Typical thresholds produce a single batch."""
    batch, num_cells = [], 0
    for tile in tiles:
        batch.append(tile)
        num_cells += len(tile.firsts) * len(tile.seconds) + TILE_OVERHEAD
        if num_cells >= MAX_CELLS:
            yield batch
            batch, num_cells = [], 0
    if batch:
        yield batch


def _count_frequent_sets(texts: DataFrame, tiles: Sequence[Row]) -> DataFrame:
    """Count the candidate itemsets in ``tiles`` and return those that meet the minimum support.

    Each block of texts becomes a term-document matrix, and one matrix product counts a whole tile.
    Word combinations are never enumerated per text, and a task emits just one count array per tile.
    """
    term_ids: dict[str, int] = {}

    def encode_words(lang: str, words: Sequence[str]) -> list[int]:
        return [term_ids.setdefault(f"{lang} {word}", len(term_ids)) for word in words]

    encoded = [
        [
            encode_words(tile.lang, words)
            for words in (tile.prefix, tile.firsts, tile.seconds)
        ]
        for tile in tiles
    ]
    tiles_broadcast = texts.sparkSession.sparkContext.broadcast(
        (list(term_ids), encoded, tiles)
    )
    texts_per_block = max(MAX_CELLS // max(len(term_ids), 4 * TILE_WORDS), 1)

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = pa.array(tiles_broadcast.value[0])
        encoded_tiles = tiles_broadcast.value[1]
        counts = [
            np.zeros((len(left_ids), len(right_ids)), np.int32)
            for _, left_ids, right_ids in encoded_tiles
        ]
        for block in (
            b.slice(i, texts_per_block)
            for b in batches
            for i in range(0, len(b), texts_per_block)
        ):
            text_idx = pc.list_parent_indices(block["words"]).to_numpy()
            terms = pc.binary_join_element_wise(
                block["lang"].take(text_idx), block["words"].flatten(), " "
            )
            # Out-of-vocabulary words, which no tile uses, map to the extra last row.
            term_matrix = np.zeros((len(vocabulary) + 1, len(block)), bool)
            term_matrix[
                pc.index_in(terms, vocabulary).fill_null(-1).to_numpy(), text_idx
            ] = True
            for pair_counts, (prefix_ids, left_ids, right_ids) in zip(
                counts, encoded_tiles
            ):
                texts_with_prefix = np.flatnonzero(term_matrix[prefix_ids].all(axis=0))
                left, right = (
                    term_matrix[ids].take(texts_with_prefix, axis=1).astype(np.float32)
                    for ids in (left_ids, right_ids)
                )
                pair_counts += (left @ right.T).astype(np.int32)
        yield pa.record_batch(
            {
                "tile": np.arange(len(counts)),
                "counts": [matrix.tobytes() for matrix in counts],
            }
        )

    def merge_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for tile_id, counts in zip(batch["tile"].to_pylist(), batch["counts"]):
                totals[tile_id] = totals.get(tile_id, 0) + np.frombuffer(
                    counts.as_buffer(), np.int32
                ).astype(np.int64)
        for tile_id, total in totals.items():
            tile = tiles_broadcast.value[2][tile_id]
            pairs = (
                divmod(cell, len(tile.seconds)) + (cell,)
                for cell in np.flatnonzero(total >= tile.needed)
            )
            frequent_sets = [
                (
                    tile.lang,
                    tile.all_texts,
                    tile.needed,
                    [*tile.prefix, tile.firsts[i]],
                    tile.seconds[j],
                    total[cell],
                )
                for i, j, cell in pairs
                if tile.part < tile.later_part or i < j
            ]
            if frequent_sets:
                yield pa.record_batch(
                    list(zip(*frequent_sets)),
                    ["lang", "all_texts", "needed", "prefix", "word", "texts"],
                )

    partial_counts = texts.select("lang", "words").mapInArrow(
        count_partition, "tile bigint, counts binary"
    )
    return pin(
        partial_counts.repartition("tile").mapInArrow(merge_counts, _WORD_SET_SCHEMA)
    )


def find_frequent_word_sets(
    tokens: DataFrame, text_id_col: str, min_texts: int, min_percent: int, max_size: int
) -> DataFrame:
    """Find sets of 2 to ``max_size`` words that meet the minimum support in their language.

    A set must occur in at least ``min_texts`` texts and ``min_percent`` percent of the language's texts.

    ``tokens`` has the columns ``lang`` and ``word``; an empty text has a row with a null word.
    The number of frequent words is at most ``100 / min_percent`` times the average text length,
    so the tiles do not grow with corpus size.
    """
    texts = pin(
        tokens.groupBy(text_id_col, "lang").agg(collect_set("word").alias("words"))
    )
    min_support = expr(
        f"greatest(1, {min_texts}, (count(*) * {min_percent} + 99) div 100)"
    )
    thresholds = LookupTable(
        texts.groupBy("lang").agg(
            count("*").alias("all_texts"), min_support.alias("needed")
        ),
        ["lang"],
    )
    word_counts = (
        texts.select("lang", explode("words").alias("word"))
        .groupBy("lang", "word")
        .count()
    )
    itemsets = pin(
        thresholds.join(word_counts)
        .filter("count >= needed")
        .withColumn("prefix", array().cast("array<string>"))
    )

    empty_df = create_small_dataframe(tokens.sparkSession, [], _WORD_SET_SCHEMA)
    itemsets_by_size = []
    for _ in range(2, max_size + 1):
        tile_batches = _batch_tiles(_build_tiles(itemsets).toLocalIterator())
        itemsets = union_all(
            empty_df, *[_count_frequent_sets(texts, tiles) for tiles in tile_batches]
        )
        itemsets_by_size.append(itemsets)
    return union_all(empty_df, *itemsets_by_size).select(
        "lang",
        concat_ws(" ", "prefix", "word").alias("word_set"),
        (size("prefix") + 1).alias("set_size"),
        "texts",
        ratio("texts", "all_texts").alias("support"),
    )
