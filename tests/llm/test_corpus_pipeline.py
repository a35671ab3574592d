"""End-to-end tests for the five pipeline stages, on a synthetic corpus with one case per stage."""

import pytest

import corpus_pipeline
from ledgerlens.llm.queries import pack_documents
from tests.llm.corpora import assert_rows_equal, build_edge_case_rows, generate_text

ITEM = generate_text(50, 15)
PASSAGE = generate_text(51, 60)
CLEAN_DOCS = [(1, generate_text(1, 400)), (2, f"{generate_text(2, 200)}\n{PASSAGE}")]
DIRTY_DOCS = [
    (3, f"{generate_text(3, 30)} you 1d10t"),
    (4, generate_text(1, 400).replace("ka", "KA").replace(" ", "  ")),
    (5, f"{generate_text(5, 200)}|{PASSAGE}"),
    (6, f"{generate_text(6, 80)} {ITEM}"),
    (7, PASSAGE),
]


@pytest.fixture
def make_corpus(spark, make_documents, make_frame, tmp_path):
    def write_corpus(rows: list[tuple]) -> str:
        tables = {
            "documents": make_documents(rows),
            "labels": make_frame(spark, [(1, 0), (2, None)], "doc_id long, toxic int"),
            "benchmark": make_frame(spark, [(1, ITEM)], "item_id long, text string"),
        }
        for name, df in tables.items():
            df.write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write_corpus


def test_each_stage_consumes_previous_stage_output(spark, make_corpus, make_documents):
    packed_df = corpus_pipeline.run(
        spark, make_corpus(CLEAN_DOCS + DIRTY_DOCS + build_edge_case_rows())
    )
    retained_rows = [
        *CLEAN_DOCS,
        (5, f"{generate_text(5, 200)}|"),
        *build_edge_case_rows()[:1],
        *build_edge_case_rows()[3:],
    ]
    expected_df = pack_documents(make_documents(retained_rows), with_ids=True).select(
        "doc_id", "ids"
    )
    assert_rows_equal(
        packed_df.select("doc_id", "ids"), map(tuple, expected_df.collect())
    )


def test_stages_handle_empty_input_and_preserve_schema_until_packing(
    spark, make_corpus
):
    corpus_dir = make_corpus([])
    documents_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    stage_outputs = [
        stage(spark, documents_df, corpus_dir) for _, stage in corpus_pipeline.STAGES
    ]
    assert all(df.dtypes == documents_df.dtypes for df in stage_outputs[:-1])
    assert all(df.isEmpty() for df in stage_outputs)
