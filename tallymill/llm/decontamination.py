"""Detect benchmark items in a training corpus to prevent evaluation data from leaking into training."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tallymill.functions.values import coalesce_zero
from tallymill.llm.phrase_index import PhraseIndex, extract_terms
from tallymill.llm.runtime import workspace
from tallymill.llm.tables import match_documents
from tallymill.operators.joins import LookupTable
from tallymill.sources.scratch import pin


@dataclass(frozen=True)
class ContaminationRule:
    """A document is contaminated if ``window``-word benchmark n-grams cover at least ``percent``% of its words.

    ``slop`` is the maximum number of intervening words allowed within a match.
    """

    window: int = 13
    percent: int = 5
    slop: int = 0


def _build_benchmark_windows(benchmark: DataFrame, window_size: int) -> DataFrame:
    items = benchmark.select(
        col("item_id").cast("string").alias("item_id"),
        extract_terms("text").alias("words"),
    )
    start_positions = sequence(
        lit(1), greatest(size("words") - window_size + 1, lit(1))
    )
    terms = F.slice("words", col("first"), window_size)
    windows = items.withColumn("first", explode(start_positions)).select(
        "item_id", terms.alias("terms")
    )
    return windows.withColumn("phrase_id", xxhash64("terms"))


def _count_covered_words(sorted_spans: Column) -> Column:
    def merge_span(acc: Column, span: Column) -> Column:
        end = greatest(acc["end"], span["end"])
        word_count = acc["words"] + end - greatest(acc["end"], span["start"])
        return struct(word_count.alias("words"), end.alias("end"))

    return aggregate(
        sorted_spans, expr("named_struct('words', 0L, 'end', 0L)"), merge_span
    )["words"]


def measure_contamination(
    index: PhraseIndex,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Measure the overlap between each indexed document and the ``text`` of the benchmark items.

    Looks up every sliding window of ``rule.window`` words in an item; a shorter item is one window.
    Returns each row's ``doc_id``, ``n_words``, ``n_hit`` (words covered by any match), ``item_ids``
    (sorted as strings), ``contaminated`` and ``text_hash``.

    Documents and items with null text or no words never match. Benchmark rows sharing an ``item_id``
    form one item. Items with a null id count towards ``n_hit`` but are omitted from ``item_ids``.
    If the benchmark is empty, no document is contaminated. Other columns are ignored.
    """
    with workspace(benchmark.sparkSession) as persist_result:
        windows = pin(_build_benchmark_windows(benchmark, rule.window))
        matches = index.match_terms(windows, rule.slop)
        spans = sort_array(collect_set(struct("start", "end")))
        hit_counts = matches.groupBy("row").agg(
            _count_covered_words(spans).alias("n_hit")
        )
        matched_items = (
            LookupTable(
                windows.select("phrase_id", "item_id").distinct(), ["phrase_id"]
            )
            .join(matches.select("row", "phrase_id").distinct(), "inner")
            .groupBy("row")
            .agg(sort_array(collect_set("item_id")).alias("item_ids"))
        )
        n_hit = coalesce_zero("n_hit")
        return persist_result(
            index.documents()
            .join(hit_counts, "row", "left")
            .join(matched_items, "row", "left")
            .select(
                "doc_id",
                "n_words",
                n_hit.alias("n_hit"),
                coalesce("item_ids", array()).alias("item_ids"),
                ((n_hit > 0) & (100 * n_hit >= rule.percent * col("n_words"))).alias(
                    "contaminated"
                ),
                "text_hash",
            )
        )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Run ``measure_contamination`` with a temporary index that is deleted afterwards."""
    with workspace(documents.sparkSession) as persist_result:
        return persist_result(
            measure_contamination(PhraseIndex.build(documents), benchmark, rule)
        )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Return the uncontaminated rows unchanged. Rows that share an id are each evaluated on their own text."""
    contaminated = find_contamination(documents, benchmark, rule).filter("contaminated")
    return match_documents(documents, contaminated, "left_anti")
