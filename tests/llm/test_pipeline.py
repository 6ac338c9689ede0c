import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from shoplake.llm.tokens import get_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)

QUESTION = generate_text("question", 20)


@pytest.fixture
def data_dir(spark, tmp_path):
    benchmark = spark.createDataFrame([(1, QUESTION)], "item_id long, text string")
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_pipeline_applies_all_stages_and_packs_clean_documents(spark, data_dir):
    clean_rows = [
        (n, generate_text(n, 80, lang), lang)
        for n, lang in enumerate(["en", "de", "ru"] * 8)
    ]
    long_row = (30, generate_text(30, 3_000), "en")
    rejected_rows = [
        (40, "12345 !!!", "en"),
        (41, None, None),
        (42, clean_rows[3][1].upper(), "en"),
        (43, long_row[1] + " Ing.", "en"),
        (44, f"{generate_text(44)} {QUESTION}", "en"),
        clean_rows[5],
    ]
    # The password is a dummy test value.
    row_with_secret = (45, f"{generate_text(45)} password=madeupvalue", None)
    docs = with_conflicting_columns(
        documents(spark, [*clean_rows, long_row, *rejected_rows, row_with_secret])
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")

    token_ids_by_doc = {}
    for segment in sorted(corpus_pipeline.run(spark, data_dir).collect()):
        token_ids_by_doc.setdefault(segment.doc_id, []).extend(
            np.frombuffer(segment.ids, "<u4").tolist()
        )
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    expected = {doc_id: text for doc_id, text, _ in [*clean_rows, long_row]}
    expected[45] = f"{generate_text(45)} password=[REDACTED]"
    assert {
        doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in token_ids_by_doc.items()
    } == expected


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_edge_case_rows_and_empty_input(spark, data_dir, no_docs, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs = with_conflicting_columns(
        documents(spark, [(*row, "en") for row in EDGE_CASE_ROWS])
    )
    result = stage(spark, docs, data_dir)
    assert {6, 10, None} <= {row.doc_id for row in result.collect()}
    assert stage is corpus_pipeline.pack or result.dtypes == docs.dtypes
    assert stage(spark, no_docs, data_dir).isEmpty()
