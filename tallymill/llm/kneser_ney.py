"""Interpolated Kneser-Ney character models, estimated in Spark and stored in sorted hash arrays.

Text is normalized to lowercase letters with a single space between words. Each n-gram is packed
into a 64-bit integer, 16 bits per symbol, with the first symbol in the lowest bits. No symbol is 0,
so encodings are unique across orders and 0 represents the empty context.

A *family* groups n-grams whose contexts end in the same two symbols; each shorter context forms its
own family. The most frequent families (the *head*) are broadcast, and the rest are looked up in shards.
"""

from __future__ import annotations

import math
import sys
import unicodedata
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    length,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
    zip_with,
)

from tallymill.llm.arrays import (
    ArrowColumn,
    SortedHashIndex,
    slice_batches,
    to_list_array,
    mix64,
    lengths_to_offsets,
    pack_ragged,
    run_length_encode,
    strings,
    unpack_ragged,
)
from tallymill.operators.joins import LookupTable, union_all
from tallymill.sources.scratch import pin

ORDER = 4
SYMBOL_BITS = 16
SPACE = ord(" ")
LETTER_PATTERN = r"\p{L}"

# Scoring uses about 50 bytes per character, so slices are smaller than usual.
TEXT_SLICE_BYTES = 1 << 20
# A task flushes its buffered counts to Spark once they exceed this many entries.
_COUNTS_PER_TASK = 1 << 20
# Approximate number of costs cached per task, across all languages.
_REMEMBERED_COSTS = 1 << 21
# Target number of n-grams per shard, and of shard lookups per task.
_SHARD_NGRAMS = 1 << 18
_LOOKUPS_PER_TASK = 1 << 20


@cache
def _symbol_table() -> np.ndarray:
    """Map letters and marks to lowercase symbols. Non-BMP letters share the unused surrogate range."""
    table = np.full(sys.maxunicode + 1, SPACE, "<u2")
    for code in range(1 << SYMBOL_BITS):
        if unicodedata.category(chr(code))[0] in "LM":
            table[code] = ord(chr(code).lower()[0])
    non_bmp_codes = np.arange(1 << SYMBOL_BITS, sys.maxunicode + 1, dtype=np.uint32)
    letters = non_bmp_codes[np.strings.isalpha(non_bmp_codes.view("U1"))]
    table[letters] = 0xD800 + letters % 0x800
    return table


def contains_letters(texts: pa.Array) -> pa.Array:
    return pc.match_substring_regex(texts, LETTER_PATTERN).fill_null(False)


def extract_ngrams(texts: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each symbol as a ragged array. Texts are left-padded with spaces."""
    padded = [
        f"{' ' * (ORDER - 1)}{unicodedata.normalize('NFC', text)} "
        for text in strings(texts)
    ]
    starts = lengths_to_offsets(np.fromiter(map(len, padded), np.int64, len(padded)))[
        :-1
    ]
    symbols = _symbol_table().take(
        np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    )
    keep_mask = symbols != SPACE
    keep_mask[1:] |= keep_mask[:-1]
    padding = np.arange(ORDER - 1)
    keep_mask[starts[:, None] + padding] = True
    offsets = lengths_to_offsets(np.add.reduceat(keep_mask, starts, dtype=np.int64))
    symbols = symbols[keep_mask]

    is_predicted = np.ones(len(symbols), bool)
    is_predicted[offsets[:-1, None] + padding] = False
    ngrams = np.ndarray(
        len(symbols) - ORDER + 1, "<u8", symbols, strides=symbols.strides
    )
    return ngrams[is_predicted[ORDER - 1 :]], offsets - (ORDER - 1) * np.arange(
        len(offsets)
    )


def _extract_context(ngrams: np.ndarray, orders: np.ndarray | int) -> np.ndarray:
    return ngrams & (
        (np.uint64(1) << np.uint64(SYMBOL_BITS * (orders - 1))) - np.uint64(1)
    )


class _HashLookup:
    """Lookup table sorted by key hash, with a default value for missing keys."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, default: float):
        order = np.argsort(mix64(keys))
        self.hashes = mix64(keys)[order]
        self.values = np.append(values[order], default)
        self._index: SortedHashIndex | None = None

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        self._index = self._index or SortedHashIndex(self.hashes)
        return self.values[self._index.find(mix64(keys))]


class CharacterModel:
    """Discounted n-gram probabilities and per-context backoff weights for one language."""

    def __init__(
        self, ngrams: np.ndarray, orders: np.ndarray, discounted_probs: np.ndarray
    ):
        contexts, context_indices = np.unique(
            _extract_context(ngrams, orders), return_inverse=True
        )
        self.shares = _HashLookup(ngrams, discounted_probs, 0.0)
        self.leftovers = _HashLookup(
            contexts, 1 - np.bincount(context_indices, discounted_probs), 1.0
        )

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the probability of each n-gram's last symbol given its context."""
        probability = 2.0**-SYMBOL_BITS
        for order in range(1, ORDER + 1):
            suffix = ngrams >> np.uint64(SYMBOL_BITS * (ORDER - order))
            probability = (
                self.shares[suffix]
                + self.leftovers[_extract_context(suffix, order)] * probability
            )
        return probability


class Scorer:
    """Score texts under multiple models, caching n-gram costs (negative log2 probabilities)."""

    def __init__(self, models: Iterable[CharacterModel]):
        self.models = list(models)
        self.bits = (_REMEMBERED_COSTS // (len(self.models) + 1)).bit_length()
        self.ngrams = np.zeros(1 << self.bits, np.uint64)
        self.costs = np.empty((len(self.models), len(self.ngrams)))

    def cross_entropies(self, texts: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
        """Return a (texts, models) matrix of bits per symbol, and each text's symbol count."""
        ngrams, offsets = extract_ngrams(texts)
        lengths = np.diff(offsets)
        return (
            self.total_costs(ngrams, offsets) / np.maximum(lengths, 1)[:, None],
            lengths,
        )

    def total_costs(self, ngrams: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a (sequences, models) matrix of total costs in bits for a ragged array of n-grams."""
        slots = (mix64(ngrams) >> np.uint64(64 - self.bits)).view(np.int64)
        cache_misses = np.flatnonzero(self.ngrams.take(slots) != ngrams)
        new_ngrams, inverse = np.unique(ngrams[cache_misses], return_inverse=True)
        new_slots, first_indices = np.unique(
            mix64(new_ngrams) >> np.uint64(64 - self.bits), return_index=True
        )
        self.ngrams[new_slots] = new_ngrams[first_indices]

        lengths = np.diff(offsets)
        totals = np.zeros((len(self.models), len(lengths)))
        for model, cached_costs, total in zip(self.models, self.costs, totals):
            costs = cached_costs.take(slots)
            new_costs = -np.log2(model.probabilities(new_ngrams))
            costs[cache_misses], cached_costs[new_slots] = (
                new_costs[inverse],
                new_costs[first_indices],
            )
            total[lengths > 0] = np.add.reduceat(costs, offsets[:-1][lengths > 0])
        return totals.T


def _build_models(
    entries: pa.Table, languages: Iterable[str]
) -> dict[str, CharacterModel]:
    entries, models = entries.sort_by("ngram"), {}
    for lang in languages:
        lang_entries = entries.filter(pc.equal(entries["lang"], lang))
        ngrams, orders, discounted_probs = (
            lang_entries[name].to_numpy() for name in ("ngram", "order", "share")
        )
        models[lang] = CharacterModel(ngrams.view(np.uint64), orders, discounted_probs)
    return models


def _family_keys(ngrams: np.ndarray) -> np.ndarray:
    return _extract_context(ngrams, ORDER) >> np.uint64(SYMBOL_BITS * (ORDER - 3))


def _entry_shard_ids(grid_size: int) -> Column:
    """Return each entry's shard ids in a square grid indexed by its family's two symbols.

    Unigrams and bigrams are replicated to every shard that backs off to them.
    """
    first_bucket = col("family") % (1 << SYMBOL_BITS) % grid_size
    second_bucket = shiftright("family", SYMBOL_BITS) % grid_size
    return (
        when(col("order") == 1, sequence(lit(0), lit(grid_size * grid_size - 1)))
        .when(
            col("order") == 2,
            sequence(
                first_bucket * grid_size, first_bucket * grid_size + grid_size - 1
            ),
        )
        .otherwise(array(second_bucket * grid_size + first_bucket))
    )


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return to_list_array(matrix.ravel(), matrix.shape[1] * np.arange(len(matrix) + 1))


@dataclass(frozen=True, eq=False)
class LanguageModels(Mapping[str, CharacterModel]):
    """Head models by language. Sharded models also hold the head's ``families`` and a grid of ``shards``."""

    head: Mapping[str, CharacterModel]
    families: _HashLookup | None = None
    shards: DataFrame | None = None
    side: int = 0

    def __getitem__(self, lang: str) -> CharacterModel:
        return self.head[lang]

    def __iter__(self) -> Iterator[str]:
        return iter(self.head)

    def __len__(self) -> int:
        return len(self.head)

    def __getstate__(self) -> dict:
        """Exclude shards from pickling, since tasks only access them through a join."""
        return {**vars(self), "shards": None}

    @property
    def is_sharded(self) -> bool:
        return self.families is not None

    def map_costs(
        self,
        texts: DataFrame,
        postprocess: Callable[[pa.RecordBatch], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        """Score (``key``, ``text``) rows and apply ``postprocess``, returning a DataFrame with ``schema``.

        ``postprocess`` receives batches of ``key``, ``has_letter``, ``length`` in symbols and ``bits``
        per language. Each task runs at most one Python step: chained steps would each need their own
        worker, and the extra workers would stay on the executor and accumulate caches from later jobs.
        """
        texts = texts.select("key", "text")
        if not self.is_sharded:
            return texts.mapInArrow(
                lambda batches: map(postprocess, self._score_by_head(batches)), schema
            )
        score_schema = (
            "has_letter boolean, length bigint, bits array<double>, missed binary"
        )
        scored = texts.mapInArrow(
            self._score_by_head, f"{texts.select('key').schema.toDDL()}, {score_schema}"
        )
        scored = pin(scored.withColumn("row", monotonically_increasing_id()))
        bits = coalesce(
            zip_with(
                "bits", "rest", lambda head_bits, shard_bits: head_bits + shard_bits
            ),
            "bits",
        ).alias("bits")
        costs = scored.join(self._score_by_shards(scored), "row", "left").select(
            "key", "has_letter", "length", bits
        )
        return costs.mapInArrow(lambda batches: map(postprocess, batches), schema)

    def _is_in_head(self, ngrams: np.ndarray) -> np.ndarray:
        """Check whether the head contains each n-gram's family and all of its backoff families."""
        families = _family_keys(ngrams)
        return np.all(
            [
                self.families[families >> np.uint64(SYMBOL_BITS * n_dropped)]
                for n_dropped in range(3)
            ],
            axis=0,
        )

    def _score_by_head(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(self.values())
        for batch in slice_batches(batches, size=TEXT_SLICE_BYTES):
            ngrams, offsets = extract_ngrams(batch["text"])
            missing_ngrams, head_offsets = ngrams[:0], offsets
            if self.is_sharded:
                in_head = self._is_in_head(ngrams)
                ngrams, missing_ngrams, head_offsets = (
                    ngrams[in_head],
                    ngrams[~in_head],
                    lengths_to_offsets(in_head)[offsets],
                )
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "has_letter": contains_letters(batch["text"]),
                    "length": np.diff(offsets),
                    "bits": _matrix_to_list_array(
                        scorer.total_costs(ngrams, head_offsets)
                    ),
                    "missed": pack_ragged(missing_ngrams, offsets - head_offsets),
                }
            )

    def _score_by_shards(self, scored: DataFrame) -> DataFrame:
        """Return the cost in bits of each ``row``'s ``missed`` n-grams as ``rest``.

        Hot shards are replicated across tasks to reduce skew.
        """
        grid_size, languages = self.side, list(self)

        def route_to_shards(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches, "missed"):
                ngrams, offsets = unpack_ragged(batch["missed"], np.uint64)
                second_symbols, first_symbols = np.divmod(
                    _family_keys(ngrams).view(np.int64), 1 << SYMBOL_BITS
                )
                shard_ids = (
                    second_symbols % grid_size * grid_size + first_symbols % grid_size
                )
                order = np.argsort(shard_ids, kind="stable")
                shards, run_offsets = run_length_encode(shard_ids[order])
                rows = np.repeat(batch["row"].to_numpy(), np.diff(offsets))[order]
                yield pa.record_batch(
                    {
                        "shard": shards,
                        "rows": pack_ragged(rows, run_offsets),
                        "ngrams": pack_ragged(ngrams[order], run_offsets),
                    }
                )

        def score_requests(requests: pa.Table, entries: pa.Table) -> pa.Table:
            rows, offsets = run_length_encode(
                unpack_ragged(requests["rows"], np.int64)[0]
            )
            scorer = Scorer(_build_models(entries, languages).values())
            shard_bits = scorer.total_costs(
                unpack_ragged(requests["ngrams"], np.uint64)[0], offsets
            )
            return pa.table({"row": rows, "rest": _matrix_to_list_array(shard_bits)})

        requests = scored.select("row", "missed").mapInArrow(
            route_to_shards, "shard bigint, rows binary, ngrams binary"
        )
        n_replicas = ceil(F.sum(length("ngrams")) / (8 * _LOOKUPS_PER_TASK))
        replica_counts = LookupTable(
            pin(requests.groupBy("shard").agg(n_replicas.alias("copies"))), ["shard"]
        )

        def group_by_salted_shard(df: DataFrame, salt: Column) -> GroupedData:
            # Both sides derive from ``replica_counts``; re-alias the columns to avoid ambiguous references.
            salted = (
                replica_counts.join(df)
                .select(salt, *df.columns)
                .toDF("copy", *df.columns)
            )
            return salted.groupBy("copy", "shard")

        request_salt = pmod(xxhash64("rows"), col("copies"))
        all_salts = explode(sequence(lit(0), col("copies") - 1))
        cogrouped = group_by_salted_shard(requests, request_salt).cogroup(
            group_by_salted_shard(self.shards, all_salts)
        )
        sums = array(*[F.sum(col("rest")[i]) for i in range(len(languages))])
        return (
            cogrouped.applyInArrow(score_requests, "row bigint, rest array<double>")
            .groupBy("row")
            .agg(sums.alias("rest"))
        )


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffered_counts: dict[str, tuple[np.ndarray, np.ndarray]] = {}

    def flush_counts() -> Iterator[pa.RecordBatch]:
        while buffered_counts:
            lang, (ngrams, counts) = buffered_counts.popitem()
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, len(ngrams)),
                    "ngram": ngrams.view(np.int64),
                    "n": counts,
                }
            )

    for batch in batches:
        for lang in pc.unique(batch["lang"]).to_pylist():
            for texts in slice_batches(
                [batch.filter(pc.equal(batch["lang"], lang))], size=TEXT_SLICE_BYTES
            ):
                ngrams, run_offsets = run_length_encode(
                    np.sort(extract_ngrams(texts["text"])[0])
                )
                seen_ngrams, counts = buffered_counts.get(
                    lang, (ngrams[:0], run_offsets[:0])
                )
                merged, inverse = np.unique(
                    np.concatenate([seen_ngrams, ngrams]), return_inverse=True
                )
                buffered_counts[lang] = merged, np.bincount(
                    inverse, np.append(counts, np.diff(run_offsets))
                ).astype(np.int64)
        if (
            sum(len(ngrams) for ngrams, _ in buffered_counts.values())
            > _COUNTS_PER_TASK
        ):
            yield from flush_counts()
    yield from flush_counts()


def _count_all_ngram_orders(labelled: DataFrame) -> DataFrame:
    """Compute ``n``: raw counts at the highest order, continuation counts (distinct preceding symbols) below."""
    partial_counts = labelled.select("lang", "text").mapInArrow(
        _count_ngrams, "lang string, ngram bigint, n bigint"
    )
    counts_by_order = {
        ORDER: pin(partial_counts.groupBy("lang", "ngram").agg(F.sum("n").alias("n")))
    }
    suffix = shiftrightunsigned("ngram", SYMBOL_BITS).alias("ngram")
    for order in range(ORDER - 1, 0, -1):
        counts_by_order[order] = (
            counts_by_order[order + 1]
            .groupBy("lang", suffix)
            .agg(count("*").alias("n"))
        )
    return pin(
        union_all(
            *[
                counts.withColumn("order", lit(order))
                for order, counts in counts_by_order.items()
            ]
        )
    )


def train_models(
    labelled: DataFrame,
    max_ngrams: int,
    persist_shards: Callable[[DataFrame], DataFrame] = pin,
) -> LanguageModels:
    """Train one model per ``lang`` on all of its ``text``, without pruning any n-grams.

    ``max_ngrams`` limits the size of the head, which is collected and broadcast. It does not affect
    scores. If the total n-gram count exceeds it, ``persist_shards`` stores all n-grams as shards.
    """
    counts = _count_all_ngram_orders(labelled)
    n = col("n")
    n_singletons = count_if(n == 1)
    n_doubletons = count_if(n == 2)
    # Add-one smoothing keeps the discount between 0 and 1 when counts are sparse.
    totals = counts.groupBy("lang", "order").agg(
        ((n_singletons + 1) / (n_singletons + 1 + 2 * (n_doubletons + 1))).alias(
            "discount"
        ),
        F.sum(n).alias("total"),
    )
    context = expr(f"ngram & (shiftleft(1L, {SYMBOL_BITS} * (order - 1)) - 1)")
    discounted_prob = (n - col("discount")) / F.sum(n).over(
        Window.partitionBy("lang", context)
    )
    family = call_function(
        "shiftright", context, expr(f"{SYMBOL_BITS} * greatest(order - 3, 0)")
    )
    with_discounts = LookupTable(totals, ["lang", "order"]).join(counts)
    model_columns = ["lang", "ngram", "order", "share"]
    entries = with_discounts.withColumns(
        {"share": discounted_prob, "family": family, "part": n / col("total")}
    )
    entries = pin(entries.select(*model_columns, "family", "part"))

    model_sizes = dict(entries.groupBy("lang").count().collect())
    languages = sorted(model_sizes)
    total_ngrams = sum(model_sizes.values())
    if total_ngrams <= max_ngrams:
        return LanguageModels(
            _build_models(entries.select(*model_columns).toArrow(), languages)
        )

    head = (
        entries.join(_select_frequent_families(entries, max_ngrams), "family")
        .select(*model_columns, "family")
        .toArrow()
    )
    families = np.unique(head["family"].to_numpy()).view(np.uint64)
    grid_size = math.ceil(math.sqrt(total_ngrams / _SHARD_NGRAMS))
    shards = persist_shards(
        entries.select(
            explode(_entry_shard_ids(grid_size)).alias("shard"), *model_columns
        )
    )
    in_head = _HashLookup(families, np.ones(len(families), bool), False)
    return LanguageModels(_build_models(head, languages), in_head, shards, grid_size)


def _select_frequent_families(entries: DataFrame, max_ngrams: int) -> DataFrame:
    """Select the families with the highest summed relative frequency, up to ``max_ngrams`` entries in total."""
    rarity = floor(-4 * log2(F.sum("part")))
    families = pin(
        entries.groupBy("family").agg(count("*").alias("size"), rarity.alias("rarity"))
    )
    selected_levels, cumulative_size = [], 0
    for level, size in sorted(families.groupBy("rarity").sum("size").collect()):
        cumulative_size += size
        if cumulative_size <= max_ngrams:
            selected_levels.append(level)
    return families.filter(col("rarity").isin(selected_levels)).select("family")
