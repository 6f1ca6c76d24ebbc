import os
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from tallymill.llm import jobs, simple8b, tokens
from tallymill.llm.arrays import lengths_to_offsets
from tallymill.llm.tables import DOCUMENTS
from tallymill.llm.token_files import (
    decode_documents,
    encode_documents,
    read_token_files,
    write_token_files,
)
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    get_reference_token_ids,
    generate_random_words,
    collect_row_counts,
    read_sample_rows,
    tokenizer,
)
from tests.support import get_query_plan

FRAGMENTS = [
    " ",
    "\n",
    "\r\t",
    "\x1c",
    "\x85",
    " ",
    "́",
    "'s",
    "ΟΔΟΣ",
    "<|endoftext|>",
    "12",
    "\0",
]
FRAGMENTS += ["word", "J", "̌", ",", "!!", "`", "=", "̸"]
TEXTS = st.none() | st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=40)).map(
    "".join
)
RUNS = st.lists(
    st.tuples(st.integers(0, 32), st.integers(1, 400)), min_size=1, max_size=5
)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@settings(deadline=None, database=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=5))
def test_token_ids_match_reference_tokenizer(name, texts):
    ids, offsets = tokens.Vocabulary(f"{os.environ['TOKENIZER_DIR']}/{name}", 1).encode(
        pa.array(texts, pa.string())
    )
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        get_reference_token_ids(t, name).tolist() for t in texts
    ]


def test_undersized_word_cache_encodes_correctly(monkeypatch):
    monkeypatch.setattr(tokens, "CACHE_SLOT_BITS", 4)
    monkeypatch.setattr(tokens, "CACHE_IDS", 300)
    cache = tokens._WordCache(tokenizer())
    for seed in range(30):
        text = " ".join(generate_random_words(seed, 10 * seed, 200))
        assert (
            cache.encode(pa.array([text]))[0].tolist()
            == get_reference_token_ids(text)[:-1].tolist()
        )


def test_simple8b_encoding_matches_hand_computed_words():
    ids = np.array([4, 0, 4000, 2**32 - 1, 9, 40_000], np.uint32)
    words, word_offsets, escapes, _ = simple8b.encode(ids, np.array([0, 6]))
    assert words.tolist() == [0xB_00A_001_FA1_000_005, 0xF << 60 | 40_001]
    assert (word_offsets.tolist(), escapes.tolist()) == ([0, 2], [2**32 - 1])
    assert simple8b.encode(np.zeros(360, np.uint32), np.array([0, 360]))[
        0
    ].tolist() == [0, 1 << 60]


@settings(deadline=None, database=None)
@given(st.lists(RUNS, min_size=1, max_size=4), st.integers(0, 99))
def test_arbitrary_token_ranges_round_trip(runs_by_doc, seed):
    rng = np.random.default_rng(seed)
    docs = [
        np.concatenate([rng.integers(0, 1 << bits, n, np.uint32) for bits, n in runs])
        for runs in runs_by_doc
    ]
    lengths = np.array([len(doc) for doc in docs])
    encoded_batch = pa.record_batch(
        encode_documents(np.concatenate(docs), lengths_to_offsets(lengths))
    )
    random_starts = rng.integers(0, lengths)
    for starts, counts in (
        (0 * random_starts, lengths),
        (random_starts, rng.integers(1, lengths - random_starts + 1)),
    ):
        expected = [
            doc[start : start + n].tobytes()
            for doc, start, n in zip(docs, starts, counts)
        ]
        assert decode_documents(encoded_batch, starts, counts).to_pylist() == expected


def test_decode_rejects_corrupt_words():
    columns = encode_documents(np.arange(5, dtype=np.uint32), np.array([0, 5]))
    # Simulate corruption: the selector of an all-zero word declares 240 ids.
    corrupt_batch = pa.record_batch({**columns, "words": pa.array([bytes(8)])})
    with pytest.raises(ValueError, match="damaged"):
        decode_documents(corrupt_batch, np.array([0]), np.array([5]))


def test_edge_case_documents_round_trip_across_shards(spark, tmp_path, many_partitions):
    rows = make_edge_case_documents(long_words=30_000) + [
        (i - 50, " ".join(generate_random_words(i, i))) for i in range(100)
    ]
    write_token_files(
        documents(spark, rows), str(tmp_path), jobs.load_default_vocabulary()
    )
    stored_rows = sorted(
        read_token_files(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )
    assert len(list(tmp_path.glob("documents/*.parquet"))) > 1
    assert Counter((r.doc_id, r.ids) for r in stored_rows) == Counter(
        (i, get_reference_token_ids(t).tobytes()) for i, t in rows
    )
    assert [r.doc_id for r in stored_rows] == [None] * 3 + sorted(
        i for i, _ in rows if i is not None
    )
    assert [r.start for r in stored_rows] == lengths_to_offsets(
        [r.n_tokens for r in stored_rows]
    )[:-1].tolist()

    range_rows = sorted(
        read_token_files(spark, str(tmp_path), 700, 50_001)
        .select("start", "ids")
        .collect()
    )
    assert range_rows[0].start == 700
    assert (
        b"".join(r.ids for r in range_rows)
        == b"".join(r.ids for r in stored_rows)[4 * 700 : 4 * 50_001]
    )


def test_range_read_prunes_shards(spark, tmp_path, many_partitions):
    output_dir = str(tmp_path)
    rows = [(i, " ".join(generate_random_words(i, 5))) for i in range(80)]
    write_token_files(
        documents(spark, rows), output_dir, jobs.load_default_vocabulary()
    )
    ids = np.concatenate([get_reference_token_ids(text) for _, text in rows])
    (shard, shard_start), (_, shard_end) = sorted(
        spark.read.parquet(f"{output_dir}/shards").collect()
    )[2:4]

    plan = get_query_plan(read_token_files(spark, output_dir, shard_start, shard_end))
    assert (
        f"GreaterThanOrEqual(shard,{shard})" in plan
        and f"LessThanOrEqual(shard,{shard})" in plan
    )
    for start, stop in (
        (shard_start, shard_end),
        (shard_start - 1, shard_end + 1),
        (0, 0),
        (len(ids), None),
    ):
        range_rows = sorted(
            read_token_files(spark, output_dir, start, stop)
            .select("start", "ids")
            .collect()
        )
        assert b"".join(row.ids for row in range_rows) == ids[start:stop].tobytes()


def test_writes_empty_table_and_rejects_overwrite(spark, tmp_path):
    write_token_files(
        documents(spark, []), str(tmp_path), jobs.load_default_vocabulary()
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_token_files(
            documents(spark, []), str(tmp_path), jobs.load_default_vocabulary()
        )


def test_job_matches_reference_tokenizer(spark, small_dir):
    expected, start = Counter(), 0
    for doc_id, text in sorted(
        read_sample_rows(small_dir, DOCUMENTS, "doc_id", "text")
    ):
        ids = get_reference_token_ids(text)
        expected[doc_id, start, len(ids), zlib.crc32(ids)] += 1
        start += len(ids)
    assert collect_row_counts(jobs.token_files(spark, small_dir)) == expected
