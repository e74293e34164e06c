"""Pipeline tests on a corpus with one injected case per stage. The toxic term is synthetic."""

import pyarrow as pa
import pytest

import corpus_pipeline
from staycourse.llm.bpe import Vocabulary
from staycourse.runtime import create_local_df, materialize
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support import assert_same_rows, make_data_dir

ITEM = generate_text(9_001, 16)
PASSAGE = generate_text(9_002, 60)
ORIGINAL = generate_text(9_003, 3_000)
CLEAN_DOCUMENTS = {doc_id: generate_text(doc_id, 90) for doc_id in range(100, 250)}
INJECTED_DOCUMENTS = {
    **{
        doc_id: f"{generate_text(doc_id, 50)} grobnik {generate_text(doc_id + 5_000, 40)}"
        for doc_id in range(300, 340)
    },
    400: ORIGINAL,
    401: ORIGINAL,
    402: f"{ORIGINAL} more",
    500: f"{generate_text(500, 90)}:{PASSAGE}.end",
    501: f"{generate_text(501, 90)};{PASSAGE},close",
    502: PASSAGE,
    600: f"{generate_text(600, 80)} {ITEM}",
}


@pytest.fixture
def folder_with(spark, tmp_path):
    def write_input_tables(docs):
        labels = docs.selectExpr("doc_id", "int(contains(text, 'grobnik')) AS toxic")
        benchmark = create_local_df(spark, [(0, ITEM)], "item_id long, text string")
        return make_data_dir(
            tmp_path, documents=docs, labels=labels, benchmark=benchmark
        )

    return write_input_tables


def test_each_stage_removes_only_its_injected_cases(spark, folder_with):
    docs = input_df = make_documents_df(
        spark, (CLEAN_DOCUMENTS | INJECTED_DOCUMENTS).items()
    )
    input_dir, expected_texts = (
        folder_with(input_df),
        CLEAN_DOCUMENTS | INJECTED_DOCUMENTS,
    )
    dropped_ids_by_stage = [range(300, 340), [401, 402], [502], [600]]
    for (name, stage), dropped_ids in zip(corpus_pipeline.STAGES, dropped_ids_by_stage):
        docs = materialize(stage(spark, docs, input_dir))
        expected_texts = {
            doc_id: text
            for doc_id, text in expected_texts.items()
            if doc_id not in dropped_ids
        }
        if name == "suffix_array_dedup":
            expected_texts |= {
                doc_id: expected_texts[doc_id].replace(PASSAGE, "")
                for doc_id in (500, 501)
            }
        assert docs.dtypes == input_df.dtypes
        assert_same_rows(
            docs.collect(), make_documents_df(spark, expected_texts.items()).collect()
        )

    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, input_dir).collect()
    decoded = (
        Vocabulary.load().decode(pa.array([row.ids for row in encoded])).to_pylist()
    )
    assert {
        row.doc_id: text.decode() for row, text in zip(encoded, decoded)
    } == expected_texts


@pytest.mark.parametrize(
    "rows, kept",
    [(EDGE_CASE_ROWS, [1, 4, 5, 6, -8, 2**62, None, None]), ([], [])],
    ids=["odd", "none"],
)
def test_full_pipeline_handles_edge_cases_and_empty_input(
    spark, folder_with, rows, kept
):
    result_df = corpus_pipeline.run(spark, folder_with(make_documents_df(spark, rows)))
    assert_same_rows(
        result_df.select("doc_id", "round_trip").collect(),
        [(doc_id, True) for doc_id in kept],
    )
