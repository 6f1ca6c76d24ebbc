"""A persisted positional inverted index of a corpus, for exact phrase and proximity search.

The index is partitioned by document into segments of a few megabytes, with one row per segment and
term. Building it therefore needs no shuffle, and posting lists stay short even for the most common
words. Each phrase is routed only to the segments that contain its rarest term.

A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A term is
the 64-bit hash of a word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    arrow_udf,
    col,
    explode,
    lit,
    pmod,
    posexplode,
    size,
    struct,
    xxhash64,
)

from tallymill.functions.values import ColumnOrName, column
from tallymill.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    pack_ragged,
    unpack_ragged,
    to_contiguous_array,
)
from tallymill.llm.counting import enumerate_slices
from tallymill.llm.postings import BOUNDARY, Postings, build_posting_lists
from tallymill.llm.runtime import make_importable, workspace
from tallymill.llm.tables import select_texts
from tallymill.llm.words import ALPHANUMERIC, Words
from tallymill.operators.joins import LookupTable, salted_join
from tallymill.sources.scratch import pin

SEGMENT_BYTES = 9 << 20
# Each task holds one segment's posting lists and roughly this many phrases.
PHRASES_PER_BLOCK = 200_000

_SCHEMA = (
    "segment bigint, term bigint, n int, gaps binary, "
    "documents array<struct<doc_id:bigint,text_hash:bigint,n_words:bigint>>"
)


def extract_terms(text: ColumnOrName) -> Column:
    """Tokenize ``text`` into an ordered array of terms. Null text yields an empty array."""

    def hash_words(texts: pa.Array) -> pa.Array:
        words = Words(texts, ALPHANUMERIC, lower=True)
        return to_list_array(words.hashes.view(np.int64), words.offsets)

    return arrow_udf(hash_words, "array<bigint>")(column(text).cast("string"))


def _index_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build each segment's postings. The boundary term sorts first, and its row also stores document metadata."""
    for segment, batch in enumerate_slices(batches, SEGMENT_BYTES):
        words = Words(batch["text"], ALPHANUMERIC, lower=True)
        terms, gaps, offsets = build_posting_lists(
            np.insert(words.hashes, words.offsets[:-1], BOUNDARY)
        )
        documents = pa.StructArray.from_arrays(
            [batch["doc_id"], batch["text_hash"], words.counts],
            ["doc_id", "text_hash", "n_words"],
        )
        yield pa.record_batch(
            {
                "segment": np.full(len(terms), segment),
                "term": terms.view(np.int64),
                "n": np.diff(offsets).astype(np.int32),
                "gaps": pack_ragged(gaps, offsets),
                "documents": to_list_array(
                    documents, np.append(0, np.full(len(terms), len(batch)))
                ),
            }
        )


def _match_in_segment(stored: pa.Table, phrases: pa.Table, slop: int) -> pa.Table:
    stored = stored.take(np.argsort(stored["term"].to_numpy().view(np.uint64)))
    postings = Postings(
        stored["term"].to_numpy().view(np.uint64), *unpack_ragged(stored["gaps"], "<u4")
    )
    terms = to_contiguous_array(phrases["terms"])
    offsets = lengths_to_offsets(terms.value_lengths().to_numpy())
    match_batches = postings.match(
        terms.flatten().to_numpy().view(np.uint64), offsets, slop
    )
    matches = np.concatenate(
        [np.zeros((4, 0), np.int64), *map(np.stack, match_batches)], axis=1
    )
    phrase, document, start, end = np.unique(matches, axis=1) if slop else matches
    row = stored["segment"][0].as_py() + document
    return pa.table(
        {
            "phrase_id": phrases["phrase_id"].take(phrase),
            "row": row,
            "start": start,
            "end": end,
        }
    )


@dataclass(frozen=True)
class PhraseIndex:
    """The persisted ``postings`` of a corpus, reusable across searches."""

    postings: DataFrame

    @classmethod
    def build(cls, documents: DataFrame, folder: str | None = None) -> PhraseIndex:
        """Index every word in ``text``, writing to a new ``folder`` if given and to scratch storage otherwise.

        Each row is a separate document, including duplicate rows and rows with a null or non-unique
        ``doc_id``. Null text is treated as empty. Other columns are ignored.
        """
        with workspace(documents.sparkSession) as materialize:
            postings = select_texts(documents).mapInArrow(_index_segments, _SCHEMA)
            if folder is None:
                return cls(materialize(postings))
            postings.write.parquet(folder)
        return cls.load(documents.sparkSession, folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> PhraseIndex:
        make_importable(spark)
        return cls(spark.read.schema(_SCHEMA).parquet(folder))

    def documents(self) -> DataFrame:
        """Return the ``doc_id``, ``text_hash`` and ``n_words`` of each indexed ``row``."""
        metadata = self.postings.filter(col("term") == BOUNDARY).select(
            "segment", posexplode("documents")
        )
        return metadata.select((col("segment") + col("pos")).alias("row"), "col.*")

    def match_terms(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Match tokenized phrases (``phrase_id``, ``terms``); return ``phrase_id``, ``row``, ``start`` and ``end``."""
        if not 0 <= slop < 1 << 20:
            raise ValueError("slop must be between 0 and a million words")
        with workspace(phrases.sparkSession) as materialize:
            phrases = pin(
                phrases.select("phrase_id", "terms")
                .filter(size("terms") > 0)
                .distinct()
            )
            num_blocks = phrases.count() // PHRASES_PER_BLOCK + 1
            phrases = phrases.withColumn(
                "block", pmod(xxhash64("phrase_id", "terms"), lit(num_blocks))
            )
            query_terms = phrases.select(
                "block", explode(array_append("terms", BOUNDARY)).alias("term")
            )
            matched_postings = LookupTable(query_terms.distinct(), ["term"]).join(
                self.postings, "inner"
            )

            list_sizes = pin(matched_postings.select("block", "term", "segment", "n"))
            frequencies = LookupTable(
                list_sizes.groupBy("block", "term").agg(F.sum("n").alias("n")),
                ["block", "term"],
            )
            keyed_phrases = phrases.withColumn("wording", xxhash64("terms"))
            join_keys = ["block", "phrase_id", "wording"]
            # A term missing from the corpus has a null count and sorts first, so its phrase is routed to no segment.
            rarest_terms = (
                frequencies.join(
                    keyed_phrases.select(*join_keys, explode("terms").alias("term"))
                )
                .groupBy(*join_keys)
                .agg(F.min(struct("n", "term"))["term"].alias("term"))
            )
            routed_phrases = keyed_phrases.join(rarest_terms, join_keys).join(
                list_sizes, ["block", "term"]
            )
            return materialize(
                matched_postings.select("segment", "block", "term", "gaps")
                .groupBy("segment", "block")
                .cogroup(
                    routed_phrases.select(
                        "segment", "block", "phrase_id", "terms"
                    ).groupBy("segment", "block")
                )
                .applyInArrow(
                    lambda stored, phrase_block: _match_in_segment(
                        stored, phrase_block, slop
                    ),
                    "phrase_id bigint, row bigint, start bigint, end bigint",
                )
            )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Search for each phrase's ``text``, returning ``phrase_id``, ``doc_id``, ``start`` and ``end``.

        Offsets are in words, and ``end`` is exclusive. With ``slop`` 0, all exact matches are returned.
        Otherwise the words must appear in order with at most ``slop`` intervening words in total, and
        each occurrence of the rarest word yields the shortest such span around it. Matches never cross
        document boundaries. Phrases with no words match nothing, and repeated phrases are deduplicated.
        """
        tokenized = phrases.select(
            col("phrase_id").cast("bigint"), extract_terms("text").alias("terms")
        )
        matches = salted_join(
            self.match_terms(tokenized, slop), self.documents(), ["row"], "inner"
        )
        return matches.select("phrase_id", "doc_id", "start", "end")
