"""Jobs that run each corpus operator with production settings on the tables in a data directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from tallymill.llm.decontamination import find_contamination
from tallymill.llm.jaccard import near_duplicate_groups
from tallymill.llm.language import LanguageIdentifier
from tallymill.llm.neighbours import NeighbourIndex
from tallymill.llm.packing import split_into_pieces, pack_pieces
from tallymill.llm.quality import score_documents
from tallymill.llm.runtime import limit_arrow_batch_size
from tallymill.llm.secret_scan import SECRET_PATTERNS, find_secrets
from tallymill.llm.substrings import remove_repeated_passages
from tallymill.llm.tables import BENCHMARK, DOCUMENTS, EMBEDDINGS, LABELS
from tallymill.llm.token_files import read_token_files, write_token_files
from tallymill.llm.tokens import Vocabulary, tokenize
from tallymill.operators.reshape import repartition_for_parallelism
from tallymill.sources.scratch import new_scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1


def load_default_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the default vocabulary from ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
    resolved_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not resolved_dir:
        raise ValueError(
            f"pass tokenizer_dir or set TOKENIZER_DIR to the folder of {TOKENIZER_FILE}"
        )
    return Vocabulary(f"{resolved_dir}/{TOKENIZER_FILE}", END_ID)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    limit_arrow_batch_size(spark)
    return repartition_for_parallelism(DOCUMENTS.read(spark, data_dir), "doc_id")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and Jaccard similarity of at least 0.75."""
    groups = near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.select("doc_id", "n_shingles", "component_id", "class_id", "n_links")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the locations of secrets in each document without exposing their values.

    Counts and ``base_sha256`` cover known patterns only; ``spans`` also includes random-looking strings.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return find_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in SECRET_PATTERNS
        ],
        sha2(format_spans(filter_by_kind(*SECRET_PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word passages and return each document's word counts and remaining-text hash."""
    return remove_repeated_passages(_read_documents(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality and toxicity probabilities, with a ``keep`` flag."""
    scores = score_documents(
        _read_documents(spark, data_dir),
        LABELS.read(spark, data_dir),
        ["quality", "toxic"],
    )
    quality = col("quality.combined")
    toxic = col("toxic.combined")
    return scores.select(
        "doc_id",
        quality.alias("quality_score"),
        toxic.alias("toxic_score"),
        ((quality >= 0.5) & (toxic <= 0.5)).alias("keep"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language. One third is ``held_out`` from training to measure accuracy."""
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))
    documents = _read_documents(spark, data_dir)
    identifier = LanguageIdentifier.fit(documents.filter(~held_out))
    return identifier.identify_rows(documents, "doc_id", held_out.alias("held_out"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's word 13-gram overlap with the benchmark and summarize the matched items."""
    return find_contamination(
        _read_documents(spark, data_dir), BENCHMARK.read(spark, data_dir)
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document pieces into 4,096-token sequences and return each piece's position and checksum."""
    pieces = split_into_pieces(
        tokenize(
            _read_documents(spark, data_dir), load_default_vocabulary(tokenizer_dir)
        )
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def nearest_neighbours(
    spark: SparkSession, data_dir: str, k: int = 20, every: int = 20
) -> DataFrame:
    """Find the top ``k`` vectors by inner product for each vector whose id is a multiple of ``every``."""
    vectors = EMBEDDINGS.read(spark, data_dir)
    return NeighbourIndex.build(vectors).search(
        vectors.filter(col("vec_id") % every == 0), k
    )


def token_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token files, then read them back and return their positions and checksums."""
    output_path = out_dir or new_scratch_path(spark, "tokens")
    write_token_files(
        _read_documents(spark, data_dir),
        output_path,
        load_default_vocabulary(tokenizer_dir),
    )
    stored_tokens = read_token_files(spark, output_path)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )
