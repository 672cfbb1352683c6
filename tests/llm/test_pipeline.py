"""Test that every stage of the corpus pipeline is applied. The credential used here is fake."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from quillmesh.llm.queries import piece_tokenizer
from quillmesh.scratch import store
from tests.llm.corpus import DOCUMENTS_SCHEMA, EDGE_CASE_ROWS, corpus, generate_text
from tests.support import make_arrow_table, collect_sorted_rows

BENCHMARK_ITEM = generate_text(500, 14)


def write_data_dir(path, rows):
    pq.write_table(make_arrow_table(rows, DOCUMENTS_SCHEMA), path / "documents.parquet")
    items = make_arrow_table([(1, BENCHMARK_ITEM)], "item_id bigint, text string")
    pq.write_table(items, path / "benchmark.parquet")
    return str(path)


def test_drops_bad_docs_redacts_secrets_and_preserves_clean_docs(spark, tmp_path):
    clean_docs = {i: generate_text(i, 400) for i in range(10)}
    clean_docs |= {
        i: generate_text(i, 400, "eau qui ç oux tré ieu") for i in range(10, 20)
    }
    dirty_docs = {20: "12345", 21: None, 22: clean_docs[3], 23: clean_docs[4] + " more"}
    dirty_docs |= {
        24: f"{generate_text(24, 99)} {BENCHMARK_ITEM}",
        25: generate_text(25, 300) + " password=hunter2hunter2",
    }
    texts = (clean_docs | dirty_docs).items()
    rows = [(i, text, "fr" if 10 <= i < 20 else "fi", None, 0) for i, text in texts]
    result = corpus_pipeline.run(spark, write_data_dir(tmp_path, rows))
    decoded_df = result.filter("lossless").select(
        "doc_id", piece_tokenizer(spark).decode("token_ids")
    )
    assert dict(collect_sorted_rows(decoded_df)) == clean_docs | {
        25: generate_text(25, 300) + " password=[SECRET]"
    }


@pytest.mark.parametrize(
    ("stage", "kept"),
    list(zip(corpus_pipeline.STAGES, (7, 9, 13, 13, 13))),
    ids=[name for name, _ in corpus_pipeline.STAGES],
)
def test_stage_handles_edge_cases_and_extra_columns(spark, tmp_path, stage, kept):
    name, stage_fn = stage
    rows = [
        (doc_id, text, "fi" if doc_id == 9007 else None)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    if name == "language_id":
        rows = [row for row in rows if row[0] not in (9004, 9005)]
    result = store(
        stage_fn(spark, corpus(spark, rows), write_data_dir(tmp_path, [])), name
    )
    assert result.count() == kept
    assert name == "sentencepiece" or tuple(result.columns) == corpus_pipeline.COLUMNS


def test_handles_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_data_dir(tmp_path, [])).collect() == []


def test_arrow_batch_size_is_bounded_for_long_texts(spark):
    def get_batch_sizes(batches):
        yield pa.record_batch({"size": [batch.nbytes for batch in batches]})

    session = spark.newSession()
    corpus_pipeline.tokenize(session, corpus(session, []), "")
    texts = session.range(0, 200, 1, 1).selectExpr(
        "concat(id, repeat('x', 100000)) AS text"
    )
    assert (
        max(
            row.size for row in texts.mapInArrow(get_batch_sizes, "size long").collect()
        )
        < 3 << 20
    )
