import random
import re

import pytest

from staycourse.llm import corpus as shared
from staycourse.llm.decontamination import (
    contamination_report,
    drop_contaminated,
    find_leaks,
)
from staycourse.llm.queries import benchmark_contamination
from staycourse.runtime import create_local_df, materialize
from tests.llm.brute_force import find_contaminated_pairs
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    read_example_texts,
    generate_text,
)
from tests.support import assert_same_rows


def make_benchmark_df(spark, rows):
    return create_local_df(spark, rows, "item_id bigint, text string").selectExpr(
        "*", "0 AS doc_id", "0 AS words"
    )


@pytest.mark.parametrize("threshold, max_broadcast_bytes", [(0.8, 1 << 20), (0.5, 0)])
def test_find_leaks_matches_brute_force_with_and_without_broadcast(
    sliced_spark, threshold, max_broadcast_bytes
):
    rng = random.Random(4)
    items = {
        size: generate_text(size, size)
        for size in (1, 3, 5, 6, 9, 14, 21, 36, 37, 70, 300)
    }

    def generate_text_with_excerpt(doc_id):
        words = rng.choice(list(items.values())).split()
        for _ in range(rng.randrange(3)):
            words[rng.randrange(len(words))] = "changed"
        excerpt = " ".join(words[rng.randrange(1 + len(words) // 3) :])
        return f"{generate_text(-doc_id - 1_000, rng.choice([0, 5, 400]))} ({rng.choice([excerpt, excerpt.upper()])})"

    corpus = {doc_id: generate_text_with_excerpt(doc_id) for doc_id in range(200)}
    docs_df = make_documents_df(sliced_spark, corpus.items())
    benchmark_df = make_benchmark_df(sliced_spark, items.items())
    expected = find_contaminated_pairs(corpus, items, 5, threshold)
    assert len({containment for *_, containment in expected}) > 10
    assert_same_rows(
        find_leaks(docs_df, benchmark_df, 5, threshold, max_broadcast_bytes).collect(),
        expected,
    )


def test_default_containment_threshold_is_inclusive(spark):
    words = generate_text(7, 14).split()
    docs_df = make_documents_df(
        spark, [(num_words, " ".join(words[:num_words])) for num_words in (11, 12)]
    )
    assert_same_rows(
        find_leaks(docs_df, make_benchmark_df(spark, [(0, " ".join(words))])).collect(),
        [(12, 0, 0.8)],
    )


def test_shared_prefix_does_not_generate_candidate_pairs(spark, monkeypatch):
    prefix, row_counts = generate_text(8, 30), []
    items = {
        item_id: f"{prefix} {generate_text(100 + item_id, 30)}" for item_id in range(40)
    }
    corpus = {
        doc_id: f"{prefix} {generate_text(200 + doc_id, 30)}" for doc_id in range(50)
    } | {50: items[7]}
    monkeypatch.setattr(
        shared,
        "materialize",
        lambda df: row_counts.append(df.count()) or materialize(df),
    )
    leaks_df = find_leaks(
        make_documents_df(spark, corpus.items()),
        make_benchmark_df(spark, items.items()),
    )
    assert_same_rows(leaks_df.collect(), [(50, 7, 1.0)])
    assert max(row_counts) == len(items)


def test_decontamination_handles_edge_cases_and_empty_input(spark, odd_docs, no_docs):
    long_text_suffix = " ".join(LONG_TEXT.split()[-20:])
    items = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, long_text_suffix),
        (5, long_text_suffix),
        (None, generate_text(3, 15)),
    ]
    benchmark_df = make_benchmark_df(spark, items)
    leaked_ids = {2**62, 7, -8}
    expected = [
        (doc_id, *((True, 1, 1.0) if doc_id in leaked_ids else (False, 0, 0.0)))
        for doc_id, _ in EDGE_CASE_ROWS
    ]
    assert_same_rows(contamination_report(odd_docs, benchmark_df).collect(), expected)
    clean_rows = [row for row in odd_docs.collect() if row.doc_id not in leaked_ids]
    assert_same_rows(drop_contaminated(odd_docs, benchmark_df).collect(), clean_rows)
    assert (
        find_leaks(odd_docs, benchmark_df.limit(0)).isEmpty()
        and contamination_report(no_docs, benchmark_df).isEmpty()
    )


def test_query_finds_example_leaks_without_python_udfs_or_cross_joins(
    spark, data_dir, monkeypatch, capsys
):
    monkeypatch.setattr(
        shared, "materialize", lambda df: df.explain() or materialize(df)
    )
    report_df = benchmark_contamination(spark, data_dir)
    corpus = read_example_texts(data_dir)
    report_df.explain()
    leaked_ids = {
        doc_id
        for doc_id, *_ in find_contaminated_pairs(
            corpus, read_example_texts(data_dir, "benchmark")
        )
    }
    assert leaked_ids and not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", capsys.readouterr().out
    )
    assert_same_rows(
        report_df.select("doc_id", "contaminated").collect(),
        [(doc_id, doc_id in leaked_ids) for doc_id in corpus],
    )
