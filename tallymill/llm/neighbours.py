"""Approximate nearest neighbour search by inner product, using a sharded LSH forest.

Vectors are hash-partitioned by id into shards of bounded size, so duplicate or clustered vectors
cause no skew. Each shard builds its own forest. Queries run against the shards in blocks and score
only the candidates that the forest returns. Spark then merges the per-shard top-k results.

The number of candidates needed for a given recall depends on the data: few for clustered vectors,
much of a shard for unstructured ones. The search budget is therefore tuned against brute force.

Vectors are excluded if they are null, are all zero, contain a null or non-finite component, have a
null id, or differ from the index's most common dimension. Rows are deduplicated by id, keeping the
lexicographically smallest vector. Other columns are ignored.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from tallymill.llm.arrays import pack_ragged, unpack_ragged, to_contiguous_array
from tallymill.llm.prefix_forest import LSHForest
from tallymill.llm.runtime import workspace
from tallymill.operators.ordering import top_k
from tallymill.sources.scratch import pin

log = logging.getLogger(__name__)

TREES = 64
SHARD_BYTES = 16 << 20
QUERY_BLOCK_BYTES = 16 << 20
TARGET_RECALL = 0.95
TUNING_QUERIES = 200

# Shards are stored with this many vectors per row to keep the rows small.
_VECTORS_PER_ROW = 4
_QUERIES_AT_ONCE = 256
_FOUND = "query_id bigint, vec_id bigint, score double"


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    embedding = col("embedding").cast("array<double>")
    is_finite = forall(embedding, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    valid_vectors = vectors.filter(
        isnotnull("vec_id") & is_finite & exists(embedding, lambda x: x != 0)
    )
    return valid_vectors.select(
        col("vec_id").cast("bigint").alias("vec_id"), embedding.alias("embedding")
    )


def _deduplicate_vectors(vectors: DataFrame, dimension: int) -> DataFrame:
    valid_vectors = _filter_valid_vectors(vectors).filter(
        size("embedding") == dimension
    )
    return valid_vectors.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _to_embedding_matrix(rows: pa.Table) -> np.ndarray:
    return (
        to_contiguous_array(rows["embedding"])
        .flatten()
        .to_numpy()
        .reshape(len(rows), -1)
    )


def _build_shard(rows: pa.Table, trees: int) -> pa.Table:
    rows = rows.sort_by("vec_id")
    vectors = _to_embedding_matrix(rows)
    forest = LSHForest.grow(vectors, trees)
    offsets = np.append(np.arange(0, len(rows), _VECTORS_PER_ROW), len(rows))
    return pa.table(
        {
            "shard": rows["shard"].take(offsets[:-1]),
            "part": offsets[:-1],
            "ids": pack_ragged(rows["vec_id"].to_numpy(), offsets),
            "vectors": pack_ragged(vectors.reshape(-1), offsets * vectors.shape[1]),
            "strings": pack_ragged(forest.strings, offsets * trees),
            "rows": pack_ragged(forest.rows.astype(np.int32), offsets * trees),
        }
    )


class _Shard:
    """A shard loaded into memory, with its vectors sorted by ascending id."""

    def __init__(self, stored: pa.Table):
        stored = stored.sort_by("part")
        self.ids = unpack_ragged(stored["ids"], np.int64)[0]
        self.vectors = unpack_ragged(stored["vectors"], np.float64)[0].reshape(
            len(self.ids), -1
        )
        signatures = unpack_ragged(stored["strings"], np.int64)[0]
        rows = unpack_ragged(stored["rows"], np.int32)[0]
        self.forest = LSHForest(signatures, rows, len(rows) // len(self.ids))
        self._rounding = (
            4 * self.vectors.shape[1] * np.finfo(float).eps * np.abs(self.vectors).max()
        )

    def _best(
        self, query_id: int, query: np.ndarray, rows: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` candidate rows and their scores, excluding the query's own id.

        BLAS rounding is not reproducible, so it only prefilters; final scores are summed in component order.
        """
        rows = rows[self.ids[rows] != query_id]
        if len(rows) > k:
            estimates = self.vectors.take(rows, axis=0) @ query
            rows = rows[
                ~(
                    estimates
                    < np.partition(estimates, -k)[-k]
                    - self._rounding * np.abs(query).sum()
                )
            ]
        scores = np.cumsum(self.vectors[rows] * query, axis=1)[:, -1]
        order = np.argsort(-scores, kind="stable")[:k]
        return rows[order], scores[order]

    def _rank(
        self, queries: pa.Table, candidates: Iterable[np.ndarray], k: int
    ) -> tuple[pa.Table, np.ndarray, np.ndarray]:
        """Return each query's top ``k`` candidates, plus the query index and vector index of each result row."""
        ids = queries["vec_id"].to_numpy()
        rows, scores = zip(
            *[
                self._best(*args, k)
                for args in zip(ids, _to_embedding_matrix(queries), candidates)
            ]
        )
        query_indices, rows = np.repeat(
            np.arange(len(ids)), [len(top_rows) for top_rows in rows]
        ), np.concatenate(rows)
        results = pa.table(
            {
                "query_id": ids[query_indices],
                "vec_id": self.ids[rows],
                "score": np.concatenate(scores),
            }
        )
        return results, query_indices, rows

    def search(self, queries: pa.Table, k: int, budget: int) -> pa.Table:
        low, high = self.forest.ascend(
            self.forest.hash_queries(_to_embedding_matrix(queries)), budget
        )
        return self._rank(queries, map(self.forest.rows_in, low.T, high.T), k)[0]

    def scan(self, queries: pa.Table, k: int) -> pa.Table:
        results, query_indices, rows = self._rank(
            queries, [np.arange(len(self.ids))] * len(queries), k
        )
        query_signatures = self.forest.hash_queries(_to_embedding_matrix(queries))[
            :, query_indices
        ]
        return results.append_column(
            "budget", pa.array(self.forest.budgets_to_reach(query_signatures, rows))
        )


@dataclass(frozen=True)
class NeighbourIndex:
    """Sharded index over the valid vectors of a table with ``vec_id`` and ``embedding`` columns."""

    stored: DataFrame
    shards: int
    dimension: int
    trees: int

    @classmethod
    def build(
        cls, vectors: DataFrame, trees: int = TREES, shard_bytes: int = SHARD_BYTES
    ) -> NeighbourIndex:
        """Index all valid vectors. The hyperplanes are random, so no training or sampling is needed."""
        dimension_counts = (
            _filter_valid_vectors(vectors)
            .groupBy(size("embedding").alias("dimension"))
            .count()
        )
        dimension, count = dimension_counts.orderBy(
            desc("count"), "dimension"
        ).first() or (0, 0)
        num_shards = count * (8 * dimension + 12 * trees) // shard_bytes + 1
        shard = pmod(xxhash64("vec_id"), lit(num_shards))
        with workspace(vectors.sparkSession) as materialize:
            stored = materialize(
                _deduplicate_vectors(vectors, dimension)
                .withColumn("shard", shard)
                .groupBy("shard")
                .applyInArrow(
                    lambda rows: _build_shard(rows, trees),
                    "shard bigint, part bigint, ids binary, vectors binary, strings binary, rows binary",
                )
            )
        return cls(stored, num_shards, dimension, trees)

    def _visit(
        self,
        queries: DataFrame,
        search_fn: Callable[[_Shard, pa.Table], pa.Table],
        schema: str,
        k: int,
    ) -> DataFrame:
        """Apply ``search_fn`` to every (shard, query block) pair and keep the top ``k`` results per query."""

        def explode_range(count: int) -> Column:
            return explode(sequence(lit(0).cast("bigint"), lit(count - 1)))

        def search_shard(stored: pa.Table, query_block: pa.Table) -> pa.Table:
            if not len(stored) or not len(query_block):
                return pa.table({})
            shard = _Shard(stored)
            starts = range(0, len(query_block), _QUERIES_AT_ONCE)
            return pa.concat_tables(
                search_fn(shard, query_block.slice(start, _QUERIES_AT_ONCE))
                for start in starts
            )

        # Estimate each query's size as its embedding plus three numbers per result.
        num_blocks = (
            queries.count() * 8 * (self.dimension + 3 * k) // QUERY_BLOCK_BYTES + 1
        )
        block = pmod(xxhash64("vec_id"), lit(num_blocks))
        blocks = queries.withColumn("block", block).withColumn(
            "shard", explode_range(self.shards)
        )
        shards = self.stored.withColumn("block", explode_range(num_blocks))
        results = (
            shards.groupBy("shard", "block")
            .cogroup(blocks.groupBy("shard", "block"))
            .applyInArrow(search_shard, schema)
        )
        top_results = top_k(results, k, [desc("score"), "vec_id"], ["query_id"])
        return top_results.select(
            "query_id", col("place").alias("rank"), *results.columns[1:]
        )

    def budgets_needed(
        self, queries: DataFrame, k: int, sample: int = TUNING_QUERIES
    ) -> np.ndarray:
        """Return the minimum budget needed to retrieve each true neighbour of up to ``sample`` queries.

        The ground truth comes from a brute-force scan of all shards. The measured recall of a
        budget is the fraction of these values that do not exceed it.
        """
        sampled = (
            _deduplicate_vectors(queries, self.dimension)
            .orderBy(F.hash("vec_id"), "vec_id")
            .limit(sample)
        )
        with workspace(queries.sparkSession):
            exact = self._visit(
                pin(sampled),
                lambda shard, batch: shard.scan(batch, k),
                f"{_FOUND}, budget bigint",
                k,
            )
            return np.sort(exact.select("budget").toArrow()["budget"].to_numpy())

    def tune(self, queries: DataFrame, k: int, recall: float = TARGET_RECALL) -> int:
        """Return the smallest budget whose measured recall is at least ``recall``."""
        min_budgets = self.budgets_needed(queries, k)
        if not len(min_budgets):
            return 0
        budget = int(min_budgets[math.ceil(recall * len(min_budgets)) - 1])
        log.info(
            "a budget of %d strings per shard has a recall of %.3f",
            budget,
            np.mean(min_budgets <= budget),
        )
        return budget

    def search(
        self, queries: DataFrame, k: int, budget: int | None = None
    ) -> DataFrame:
        """Return each query's approximate top ``k`` as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

        The score is the exact inner product in double precision, and ties go to the smaller id. A
        query never matches its own id, and returns all other vectors if there are at most ``k``.
        ``budget`` is the number of signatures to probe per shard and defaults to the result of
        ``tune``. The result is empty if there are no queries or no vectors.
        """
        # Each vector has one signature per tree, so this minimum guarantees k candidates besides the query itself.
        budget = max(
            self.tune(queries, k) if budget is None else budget, self.trees * (k + 1)
        )
        valid_queries = pin(_deduplicate_vectors(queries, self.dimension))
        return self._visit(
            valid_queries,
            lambda shard, batch: shard.search(batch, k, budget),
            _FOUND,
            k,
        )
