import numpy as np
import pytest

from staycourse.llm.isolation import IsolationForest, expected_depth
from staycourse.llm.quality import (
    DEFAULT_THRESHOLD,
    assess_quality,
    calibrate_threshold,
    rule_statistics,
)
from staycourse.llm.queries import quality_verdicts
from staycourse.runtime import create_local_df
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    read_example_table,
    generate_overlapping_corpus,
)
from tests.support import assert_same_rows

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def make_numeric_text(num_words):
    return " ".join(map(str, range(num_words)))


def test_base_rules_at_boundary_values(spark):
    texts = [
        make_numeric_text(49),
        make_numeric_text(50),
        f"{make_numeric_text(75)} {make_numeric_text(25)}",
        f"{make_numeric_text(74)} {make_numeric_text(25)}",
    ]
    texts.append("é#\n \né#\n \né# \né#\r\n<é>")
    actual = (
        rule_statistics(make_documents_df(spark, enumerate(texts)))
        .select(BASE_COLUMNS)
        .collect()
    )
    assert [row[-2:] for row in actual[:4]] == [
        (0, True),
        (0, False),
        (50, False),
        (50, True),
    ]
    assert actual[4][1:6] == (5, 11, 6, 1, 4)


def test_statistics_match_brute_force(spark):
    corpus = generate_overlapping_corpus(9, 150, 30)
    expected = [
        (doc_id, *brute_force.compute_quality_statistics(text))
        for doc_id, text in corpus.items()
    ]
    assert_same_rows(
        rule_statistics(make_documents_df(spark, corpus.items()))
        .select(BASE_COLUMNS)
        .collect(),
        expected,
    )


def test_forest_isolates_outliers_but_not_identical_points():
    samples = np.random.default_rng(0).normal(size=(1_000, 3))
    scores = IsolationForest.grow(samples, np.ones(3), 100, 256).anomaly(
        np.array([[0, 0, 0], [0, 0, 4], [4, 4, -4]])
    )
    assert scores[0] < 0.45 < 0.52 < scores[1] < 0.7 < scores[2]
    identical_points = np.ones((300, 3))
    assert IsolationForest.grow(identical_points, np.ones(3), 5, 256).anomaly(
        identical_points
    ) == pytest.approx(0.5)
    assert [expected_depth(size) for size in (1, 2, 3)] == pytest.approx([0, 1, 5 / 3])


def test_calibrated_threshold_is_midpoint_between_classes(spark):
    rows = [
        *10 * [(0.3, True), (0.4005, True), (0.8005, False)],
        (0.9, True),
        (0.1, False),
    ]
    labelled_df = create_local_df(spark, rows, "anomaly double, good boolean")
    assert (
        calibrate_threshold(labelled_df) == 0.601
        and calibrate_threshold(labelled_df.where("good")) == DEFAULT_THRESHOLD
    )


def test_handles_edge_cases_and_empty_input(spark, odd_docs, no_docs):
    labels = create_local_df(
        spark,
        [(6, 1), (6, 1), (7, None), (None, 0), (1, 0)],
        "doc_id long, quality int",
    )
    result_df = assess_quality(odd_docs, labels)
    expected = [
        (doc_id, *brute_force.compute_quality_statistics(text))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(result_df.select(BASE_COLUMNS).collect(), expected)
    assert all(
        row.kept == (not row.base_failed and row.anomaly < DEFAULT_THRESHOLD)
        for row in result_df.collect()
    )
    assert assess_quality(no_docs, labels).isEmpty()
    assert assess_quality(odd_docs, labels.limit(0)).count() == len(EDGE_CASE_ROWS)


def test_query_keeps_high_quality_and_drops_low_quality_documents(spark, data_dir):
    result_pdf = quality_verdicts(spark, data_dir).toPandas()
    retention_rates = (
        result_pdf[~result_pdf["base_failed"]]
        .merge(read_example_table(data_dir, "labels"))
        .groupby("quality")["kept"]
        .mean()
    )
    assert (
        retention_rates[1] > 0.98
        and retention_rates[0] < 0.1
        and not (result_pdf["kept"] & result_pdf["base_failed"]).any()
    )


def test_threshold_generalises_to_held_out_labels(spark, data_dir):
    docs, labels = (
        spark.read.parquet(f"{data_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    result_df = assess_quality(docs, labels.where("doc_id % 2 = 0")).where(
        "NOT base_failed"
    )
    holdout_pdf = result_df.join(labels.where("doc_id % 2 = 1"), "doc_id").toPandas()
    assert (holdout_pdf["kept"] == holdout_pdf["quality"]).mean() > 0.96
