import hashlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from staycourse.llm.queries import suffix_array_dedup
from staycourse.llm.suffix_array import suffix_array
from staycourse.llm.suffix_dedup import remove_repeated_bytes, find_repeated_spans
from tests.llm.brute_force import without_repeated_bytes
from tests.llm.corpora import (
    NULL_ID_TEXTS,
    EDGE_CASE_CORPUS,
    make_documents_df,
    read_example_texts,
    generate_overlapping_corpus,
)
from tests.support import assert_same_rows, get_data_dir


def figures(result_df):
    return [(*row[:4], bytes(row.kept_bytes)) for row in result_df.collect()]


@settings(database=None, deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 3), max_size=60), st.sampled_from([1, 2**29]))
def test_suffix_array_sorts_suffixes_lexicographically(symbols, scale):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert suffix_array(np.array(symbols, dtype=np.int64) * scale).tolist() == expected


@pytest.mark.parametrize(
    "length, shard_bytes", [(40, 1 << 18), (40, 300), (3, 1 << 18)]
)
def test_deduplication_matches_brute_force_for_any_shard_size(
    sliced_spark, length, shard_bytes
):
    corpus = generate_overlapping_corpus(length, 90, 40)
    result_df = remove_repeated_bytes(
        make_documents_df(sliced_spark, corpus.items()), length, shard_bytes
    )
    assert_same_rows(
        figures(result_df),
        [
            (doc_id, *fields)
            for doc_id, fields in without_repeated_bytes(corpus, length).items()
        ],
    )


def test_duplicate_spans_require_min_length_may_overlap_and_never_cross_documents(
    spark,
):
    rows = [
        (1, "abcde-wxyz"),
        (2, "+abcde+wxyz"),
        (3, "<oooooo>"),
        (4, "ppppp"),
        (5, "012"),
        (6, "34"),
        (7, "01234"),
    ]
    assert_same_rows(
        find_repeated_spans(make_documents_df(spark, rows), 5).collect(),
        [(1, 0, 5), (2, 1, 6), (3, 1, 7)],
    )


def test_splitting_multibyte_character_yields_valid_utf8_text(spark):
    actual = remove_repeated_bytes(
        make_documents_df(spark, [(1, "1shared é!"), (2, "2shared è?")]), 6
    ).collect()
    assert sorted((bytes(row.kept_bytes), row.kept_text) for row in actual) == [
        (b"1\xa9!", "1!"),
        (b"2\xa8?", "2?"),
    ]


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    result_df = remove_repeated_bytes(odd_docs)
    expected = [
        (doc_id, *fields)
        for doc_id, fields in without_repeated_bytes(EDGE_CASE_CORPUS, 200).items()
    ]
    expected += [
        (None, len(text.encode()), 0, 0, text.encode()) for text in NULL_ID_TEXTS
    ]
    assert (
        Counter(figures(result_df)) == Counter(expected)
        and result_df.first().rest.cuts == "own cuts"
    )
    assert_same_rows(
        result_df.filter("kept_text IS NULL").select("doc_id").collect(),
        [(1,), (None,)],
    )
    assert remove_repeated_bytes(no_docs).isEmpty()


def test_query_matches_brute_force_on_example_documents(spark):
    data_dir = get_data_dir("sf0.001")
    expected = without_repeated_bytes(read_example_texts(data_dir), 200)
    expected_hashed = [
        (doc_id, *counts, hashlib.sha256(kept_bytes).hexdigest())
        for doc_id, (*counts, kept_bytes) in expected.items()
    ]
    assert_same_rows(suffix_array_dedup(spark, data_dir).collect(), expected_hashed)
