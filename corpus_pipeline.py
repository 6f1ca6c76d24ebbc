"""Turn raw documents into packed training sequences: ``python corpus_pipeline.py run --sf-dir tables``.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. All but the last preserve the input schema,
including extra columns. Texts are never truncated, and empty input produces empty output.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from tallymill.cli import main
from tallymill.llm.decontamination import drop_contaminated
from tallymill.llm.jaccard import drop_near_duplicates
from tallymill.llm.jobs import load_default_vocabulary
from tallymill.llm.language import drop_unidentified
from tallymill.llm.packing import split_into_pieces, pack_pieces
from tallymill.llm.runtime import limit_arrow_batch_size
from tallymill.llm.secret_scan import redact_secrets
from tallymill.llm.tables import BENCHMARK, DOCUMENTS
from tallymill.llm.tokens import tokenize
from tallymill.operators.reshape import repartition_for_parallelism
from tallymill.sources.outputs import Outputs
from tallymill.sources.scratch import short_lived_pins


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language labelled in ``docs``.

    A null ``lang`` or id is allowed, and duplicate rows are either all kept or all dropped.
    """
    limit_arrow_batch_size(spark)
    return drop_unidentified(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster, ordering null ids last.

    Null and blank texts are not clustered and are retained. Identical rows are deduplicated.
    """
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with 5% or more of their words in passages from the ``benchmark`` table.

    Each row is evaluated on its own text, regardless of id. Null and empty texts are retained.
    """
    limit_arrow_batch_size(spark)
    return drop_contaminated(docs, BENCHMARK.read(spark, sf_dir))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and update ``n_chars``. All rows are retained, even with null text."""
    limit_arrow_batch_size(spark)
    return redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row's token ``ids`` into pieces and assign each a position in a 4,096-token sequence.

    A null or empty text yields one piece containing the end token id. Other columns are dropped.
    """
    limit_arrow_batch_size(spark)
    packed = pack_pieces(split_into_pieces(tokenize(docs, load_default_vocabulary())))
    checksum = crc32("ids").alias("ids_crc32")
    return packed.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


STAGES = [
    ("language_id", identify_languages),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("secret_scan", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``. Each output is written to its own directory in ``out_dir`` and read back."""
    writer = Outputs(spark, out_dir)
    docs = repartition_for_parallelism(DOCUMENTS.read(spark, sf_dir), "doc_id")
    for name, stage in STAGES:
        with short_lived_pins():
            docs = writer.table(name, stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    main(modules=[sys.modules[__name__]])
