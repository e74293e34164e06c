"""Check that queries with a SQL equivalent match their reference SQL, including on edge-case documents."""

import pytest

from staycourse.llm import queries, statements
from staycourse.llm.__main__ import main
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, read_example_texts
from tests.support import (
    assert_same_rows,
    get_data_dir,
    make_data_dir,
    run_duckdb_query,
)

SQL_BY_QUERY = {
    queries.suffix_array_dedup: statements.WITHOUT_REPEATED_BYTES,
    queries.substring_dedup: statements.WITHOUT_REPEATED_WORDS,
    queries.benchmark_contamination: statements.BENCHMARK_CONTAINMENT,
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    example_dir = get_data_dir("sf0.001")
    rows = [
        *read_example_texts(example_dir).items(),
        *((-doc_id, text) for doc_id, text in EDGE_CASE_ROWS[:5]),
    ]
    return make_data_dir(
        tmp_path_factory.mktemp("corpus"),
        example_dir,
        documents=make_documents_df(spark, rows),
    )


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_cli_output_matches_reference_sql(spark, folder, tmp_path, query):
    main([query.__name__, "--data", folder, "--output", str(tmp_path / "result")])
    result_df = spark.read.parquet(str(tmp_path / "result"))
    assert_same_rows(
        result_df.collect(),
        run_duckdb_query(SQL_BY_QUERY[query], folder, result_df.columns),
    )
