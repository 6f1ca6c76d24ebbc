"""Corpus table definitions and the keys used to join results back to documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, xxhash64

from tallymill.sources.tables import Table

DOCUMENTS = Table(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
BENCHMARK = Table("benchmark", "item_id bigint, text string")
LABELS = Table("labels", "doc_id bigint, quality int, toxic int")
EMBEDDINGS = Table("embeddings", "vec_id bigint, embedding array<float>")


def identity_columns() -> list[Column]:
    """Return ``doc_id`` and ``text_hash``. The hash distinguishes rows with duplicate or null ids."""
    text_hash = xxhash64(col("text").cast("string"))
    return [col("doc_id").cast("bigint").alias("doc_id"), text_hash.alias("text_hash")]


def select_texts(documents: DataFrame) -> DataFrame:
    """Select only the ``identity_columns`` and ``text``."""
    return documents.select(
        *identity_columns(), col("text").cast("string").alias("text")
    )


def match_documents(documents: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Return the documents with (``left_semi``) or without (``left_anti``) a matching row in ``results``."""
    join_keys = results.select(
        col("doc_id").alias("id"), col("text_hash").alias("hash")
    )
    hash_matches = xxhash64(documents["text"].cast("string")) == join_keys["hash"]
    return documents.join(
        join_keys, documents["doc_id"].eqNullSafe(join_keys["id"]) & hash_matches, how
    )
