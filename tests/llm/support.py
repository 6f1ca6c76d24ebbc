"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import os
import random
from collections import Counter
from collections.abc import Iterable, Sequence
from functools import cache

import duckdb
import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tallymill.llm.tables import BENCHMARK, DOCUMENTS
from tallymill.sources.tables import Table
from tests.support import assert_same_rows, make_df

# Column names used internally by the operators.
CLASHING_COLUMNS = (
    "row",
    "block",
    "size",
    "text_hash",
    "place",
    "document",
    "id",
    "hash",
    "ids",
    "start",
    "label",
    "tokens",
    "score",
    "rejected",
    "secrets",
    "spans",
    "segment",
    "term",
    "shard",
    "origin",
    "rank",
    "_salt",
)


def add_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CLASHING_COLUMNS})


def documents(
    spark: SparkSession, rows: Iterable[Sequence], num_partitions: int = 3
) -> DataFrame:
    """Build a repartitioned DataFrame with clashing columns from rows starting with ``doc_id`` and ``text``."""
    return add_clashing_columns(
        make_df(spark, DOCUMENTS, rows).repartition(num_partitions)
    )


def generate_random_words(
    seed: object, length: int, vocab_size: int = 1_000_000
) -> list[str]:
    rng = random.Random(str(seed))
    return [f"w{rng.randrange(vocab_size)}" for _ in range(length)]


def make_edge_case_documents(
    first_id: int = 900, long_words: int = 300_000
) -> list[tuple[int | None, str | None]]:
    """Return null, empty, blank and very long texts, a very long word, duplicate rows, and null and duplicate ids."""
    passage = " ".join(generate_random_words("odd", 60))
    texts = [
        None,
        "",
        " \t\r\n",
        "one",
        "ÄÖÜ \x00 é x\vy 😀",
        "x" * 70_000,
        " ".join(generate_random_words("long", long_words)),
    ]
    return [
        *enumerate(texts, first_id),
        *[(first_id + 20, passage)] * 2,
        (None, passage),
        (None, None),
        (None, "nobody knows this text"),
        (first_id + 21, "first text under a shared id"),
        (first_id + 21, "another wording with that same number"),
    ]


@cache
def tokenizer(name: str = "word_bpe_49k.json") -> Tokenizer:
    return Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{name}")


def get_reference_token_ids(
    text: str | None, name: str = "word_bpe_49k.json"
) -> np.ndarray:
    """Encode ``text`` directly with the tokenizer and append the EOS token id."""
    return np.array(
        [*tokenizer(name).encode(text or "", add_special_tokens=False).ids, 1], "<u4"
    )


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns or df.columns).collect()))


def read_sample_rows(data_dir: str, table: Table, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(table.path(data_dir), columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def assert_equals_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    with duckdb.connect() as connection:
        for table in (DOCUMENTS, BENCHMARK):
            connection.read_parquet(table.path(data_dir)).create_view(table.name)
        expected = connection.sql(sql)
        assert result_df.columns == expected.columns
        assert_same_rows(result_df.collect(), expected.fetchall())
