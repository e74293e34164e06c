import hashlib
from collections import Counter

import pytest

from staycourse.llm.queries import substring_dedup
from staycourse.llm.skew import ROWS_PER_SALT
from staycourse.llm.substring_dedup import (
    extend_seeds,
    remove_repeated_words,
    find_repeated_passages,
)
from tests.llm.brute_force import without_repeated_words, split_words
from tests.llm.corpora import (
    NULL_ID_TEXTS,
    EDGE_CASE_CORPUS,
    make_documents_df,
    read_example_texts,
    generate_overlapping_corpus,
    generate_text,
)
from tests.support import assert_same_rows


def test_extends_seeds_in_both_directions_without_duplicate_spans():
    words = b"x a b c d y e f".split()
    other_words = b"q z a b c d z e f".split()
    assert list(extend_seeds(words, other_words, [2, 3, 7], 1)) == [(1, 5), (6, 8)]


@pytest.mark.parametrize("length, vocabulary", [(13, 500), (13, 2), (4, 6)])
def test_deduplication_matches_brute_force(sliced_spark, length, vocabulary):
    corpus = generate_overlapping_corpus(vocabulary, 120, vocabulary)
    result_df = remove_repeated_words(
        make_documents_df(sliced_spark, corpus.items()), length
    ).drop("rest")
    assert_same_rows(
        result_df.collect(),
        [
            (doc_id, *fields)
            for doc_id, fields in without_repeated_words(corpus, length).items()
        ],
    )


def test_finds_duplicate_when_earlier_document_contains_all_seeds(spark):
    passage = generate_text(5, 30).split()
    fragments = " | ".join(" ".join(passage[start : start + 12]) for start in range(19))
    rows = [
        (1, fragments),
        (2, " ".join(passage)),
        (3, "new words " + "\n".join(passage)),
    ]
    assert_same_rows(
        find_repeated_passages(make_documents_df(spark, rows)).collect(),
        [(3, 2, 32, 2)],
    )


def test_words_sharing_only_prefix_and_suffix_are_not_duplicates(spark):
    rows = [
        (doc_id, " ".join(f"beginning{middle}{n}theending" for n in range(20)))
        for doc_id, middle in enumerate("abb")
    ]
    assert_same_rows(
        find_repeated_passages(make_documents_df(spark, rows)).collect(),
        [(2, 0, 20, 1)],
    )


def test_long_repetitive_text_is_not_copied_per_seed(spark):
    repeated_text = "la " * 150_000
    result_df = remove_repeated_words(
        make_documents_df(
            spark,
            [(1, repeated_text[:60]), (2, f"own {repeated_text}{' ' * 4_000_000}end")],
        )
    )
    assert_same_rows(
        result_df.drop("rest").collect(),
        [(1, 20, 0, repeated_text[:59]), (2, 150_002, 150_000, "own end")],
    )


def test_deduplicates_passage_shared_by_thousands_of_documents(sliced_spark):
    passage = generate_text(7, 40)
    prefix = " ".join(passage.split()[:20])
    corpus = {0: prefix} | {
        doc_id: f"own{doc_id} {passage} end{doc_id}"
        for doc_id in range(1, 3 * ROWS_PER_SALT)
    }
    result_df = remove_repeated_words(
        make_documents_df(sliced_spark, corpus.items())
    ).drop("rest")
    assert_same_rows(
        result_df.collect(),
        [
            (doc_id, *fields)
            for doc_id, fields in without_repeated_words(corpus, 13).items()
        ],
    )


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    actual = remove_repeated_words(odd_docs).collect()
    expected = [
        (doc_id, *fields)
        for doc_id, fields in without_repeated_words(EDGE_CASE_CORPUS, 13).items()
    ]
    expected += [(None, len(split_words(text)), 0, text) for text in NULL_ID_TEXTS]
    assert (
        Counter(row[:4] for row in actual) == Counter(expected)
        and actual[0].rest.start == "own start"
    )
    assert remove_repeated_words(no_docs).isEmpty()


def test_query_matches_brute_force_on_example_documents(spark, data_dir):
    expected = without_repeated_words(read_example_texts(data_dir), 13).items()
    expected_hashed = [
        (doc_id, *counts, hashlib.sha256(kept_text.encode()).hexdigest())
        for doc_id, (*counts, kept_text) in expected
    ]
    assert_same_rows(substring_dedup(spark, data_dir).collect(), expected_hashed)
