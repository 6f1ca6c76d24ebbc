from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline
from tallymill.llm.tables import BENCHMARK, DOCUMENTS
from tallymill.sources.scratch import pin
from tests.llm.support import documents, get_reference_token_ids
from tests.llm.test_language import generate_labelled_rows, generate_sentence
from tests.support import make_arrow_table


def write_inputs(data_dir, document_rows, benchmark_rows):
    for table, rows in ((DOCUMENTS, document_rows), (BENCHMARK, benchmark_rows)):
        pq.write_table(make_arrow_table(table, rows), table.path(str(data_dir)))
    return str(data_dir)


def test_each_stage_drops_only_expected_rows(spark, tmp_path):
    benchmark_text = generate_sentence("aa", 5000)
    long_text = generate_sentence("bb", 5001, 50_000)
    clean_rows = [
        *generate_labelled_rows(["aa", "bb"], 250),
        (500, long_text),
        (None, generate_sentence("aa", 5002)),
        (7, generate_sentence("aa", 5003)),
    ]
    # The password is a dummy value for this test.
    row_with_secret = (
        600,
        f"{generate_sentence('aa', 5004, 200)} password=kamitoranushika",
        "aa",
    )
    dropped_by_stage = {
        "language_id": [
            (700, None),
            (701, ""),
            (None, "12 34"),
            (703, generate_sentence("unseen", 0)),
        ],
        "near_duplicates": [
            clean_rows[0],
            (710, clean_rows[1][1]),
            (711, f"{long_text} er"),
            (None, clean_rows[2][1]),
        ],
        "decontamination": [(720, f"{generate_sentence('aa', 5005)} {benchmark_text}")],
        "secret_scan": [],
    }
    rows = [
        *clean_rows,
        row_with_secret,
        *(row for group in dropped_by_stage.values() for row in group),
    ]
    data_dir = write_inputs(tmp_path, [], [(1, benchmark_text), (2, None)])
    docs_df = source_df = documents(spark, rows)
    expected_ids = Counter(row[0] for row in rows)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = pin(stage(spark, docs_df, data_dir))
        expected_ids -= Counter(row[0] for row in dropped_by_stage[name])
        assert docs_df.dtypes == source_df.dtypes
        assert Counter(row.doc_id for row in docs_df.collect()) == expected_ids, name

    expected_pieces = Counter()
    for doc_id, text, *_ in [
        *clean_rows,
        (600, f"{generate_sentence('aa', 5004, 200)} [REDACTED]"),
    ]:
        token_bytes = get_reference_token_ids(text).tobytes()
        expected_pieces.update(
            (doc_id, token_bytes[start : start + 4 * 4096])
            for start in range(0, len(token_bytes), 4 * 4096)
        )
    pieces = corpus_pipeline.pack_sequences(spark, docs_df, data_dir).collect()
    assert Counter((piece.doc_id, piece.ids) for piece in pieces) == expected_pieces


def test_run_writes_output_of_every_stage(spark, small_dir, tmp_path):
    pieces_df = corpus_pipeline.run(spark, small_dir, str(tmp_path))
    counts = [
        spark.read.parquet(f"{tmp_path}/{name}").count()
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert (
        counts[0]
        > counts[1]
        > counts[2]
        == counts[3]
        == pieces_df.filter("piece = 0").count()
    )


def test_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_inputs(tmp_path, [], [])).collect() == []
