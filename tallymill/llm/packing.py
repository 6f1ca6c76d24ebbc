"""Pack documents into training sequences, splitting only those longer than one sequence.

Spark aggregates the corpus into a length histogram, from which a single packing plan is computed.
Each piece is then mapped to its slot in the plan by its rank among pieces of the same length.
Packing is therefore global rather than per partition.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    col,
    collect_list,
    concat,
    element_at,
    explode,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from tallymill.llm.packing_plan import Placement, plan_packing
from tallymill.llm.runtime import workspace
from tallymill.llm.tokens import ID_TYPE
from tallymill.operators.joins import LookupTable
from tallymill.operators.ordering import running_totals
from tallymill.operators.reshape import create_small_dataframe

SEQUENCE_TOKENS = 4096

# Pieces of each length are ranked in this many hash buckets to avoid skew from common lengths.
RANKING_GROUPS = 4096


def split_into_pieces(
    tokenized: DataFrame, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Split each document's ``ids`` into pieces of ``capacity`` tokens; the last may be shorter.

    Returns ``doc_id``, ``piece`` (0-based), ``start`` (token offset in the document), ``length`` and
    ``ids``. Rows with null or empty ``ids`` produce no pieces.
    """
    id_bytes = ID_TYPE.itemsize
    piece_indices = expr(
        f"sequence(0, int((length(ids) - 1) div {id_bytes * capacity}))"
    )
    pieces = tokenized.filter(F.length("ids") > 0).select(
        "doc_id", "ids", explode(piece_indices).alias("piece")
    )
    ids = substring(
        "ids", col("piece") * (id_bytes * capacity) + 1, id_bytes * capacity
    )
    return pieces.select(
        "doc_id",
        "piece",
        (col("piece").cast("bigint") * capacity).alias("start"),
        (F.length(ids) / id_bytes).cast("bigint").alias("length"),
        ids.alias("ids"),
    )


def _build_plan_by_length(
    spark: SparkSession, placements: Sequence[Placement]
) -> DataFrame:
    """Build one row per length, with ``steps`` mapping ranges of piece ranks to sequences."""
    steps = defaultdict(list)
    next_rank = defaultdict(int)
    for length, per_sequence, offset, first_sequence, num_sequences in placements:
        steps[length].append((next_rank[length], per_sequence, offset, first_sequence))
        next_rank[length] += per_sequence * num_sequences
    step_schema = (
        "struct<first_rank:bigint,each:bigint,offset:bigint,first_sequence:bigint>"
    )
    return create_small_dataframe(
        spark, steps.items(), f"length bigint, steps array<{step_schema}>"
    )


def _place(rank: Column, step: Column) -> tuple[Column, Column]:
    rank_in_step = rank - step["first_rank"]
    sequence_id = step["first_sequence"] + call_function(
        "div", rank_in_step, step["each"]
    )
    return sequence_id, step["offset"] + rank_in_step % step["each"] * col("length")


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, aiming for the fewest sequences.

    ``is_fixed`` marks sequences that the dominance criterion proves are part of an optimal packing;
    the rest are filled by best fit. Sequences are numbered from 0 and filled contiguously from offset 0.

    ``pieces`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; any other
    length raises ``ValueError``. Extra columns pass through, but are overwritten if they share a
    name with a new column. Duplicate rows and rows with a null ``doc_id`` are packed like any other.
    Pieces of equal length are ordered by a hash of ``doc_id`` and ``piece``, so with unique ids the
    result is independent of partitioning. Empty input returns no rows.
    """
    spark = pieces.sparkSession
    piece_hash = xxhash64(
        "doc_id", "piece", when(isnull("doc_id"), monotonically_increasing_id())
    )
    with workspace(spark) as materialize:
        bucketed = materialize(
            pieces.select(
                col("length").cast("bigint").alias("length"),
                pmod(piece_hash, lit(RANKING_GROUPS)).alias("group"),
                piece_hash.alias("draw"),
                struct("*")
                .dropFields("sequence_id", "offset", "is_fixed")
                .alias("carried"),
            )
        )
        valid_length = when(col("length").between(1, capacity), col("length"))
        histogram = dict(bucketed.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    placements, num_fixed = plan_packing(histogram, capacity)

    groups = running_totals(
        bucketed.groupBy("length", "group").count(), ["group"], ["count"], ["length"]
    )
    rank_in_group = (
        row_number().over(Window.partitionBy("length", "group").orderBy("draw")) - 1
    )
    ranked = bucketed.join(groups, ["length", "group"]).withColumn(
        "rank", col("count_before") + rank_in_group
    )

    planned = LookupTable(_build_plan_by_length(spark, placements), ["length"]).join(
        ranked, "inner"
    )
    step = element_at(
        F.filter("steps", lambda step: step["first_rank"] <= col("rank")), -1
    )
    sequence_id, offset = _place(col("rank"), col("step"))
    return planned.withColumn("step", step).select(
        "carried.*",
        sequence_id.alias("sequence_id"),
        offset.alias("offset"),
        (sequence_id < num_fixed).alias("is_fixed"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate ``ids`` into one row per ``sequence_id``, with piece ``doc_ids`` and ``offsets`` for masking."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
            ids.alias("ids"),
        )
    )
