"""Tests for the toxicity and language classifiers. The insults and languages are synthetic."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from staycourse.llm import language, toxicity
from staycourse.llm.queries import language_predictions, toxicity_scores
from staycourse.llm.texts import Texts
from staycourse.llm.training import sample_training_data
from staycourse.operators.frames import with_columns
from staycourse.runtime import create_local_df
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    read_example_table,
    generate_text,
)
from tests.support import assert_same_rows, make_data_dir, pairwise_auc

INSULTS = ("grobnik", "zlurf", "wuxxle")
SYLLABLES = {
    "aa": "ka lo mi ne ru sa te vo",
    "bb": "ak ol im en ur as et ov",
    "cc": "жа ко ли му не ро си ту",
}


def generate_toxic_text(seed, num_words=120):
    words = generate_text(seed, num_words).split()
    words.insert(seed * 7 % num_words, INSULTS[seed % 3])
    return " ".join(words)


def assert_gradients(gradients, weights, loss_fn):
    """Check gradients against central finite differences along a random direction for each weight tensor."""
    rng = np.random.default_rng(0)
    for name, value in weights.items():
        step = 1e-7 * rng.normal(size=value.shape)
        finite_diff = (
            loss_fn(weights | {name: value + step})
            - loss_fn(weights | {name: value - step})
        ) / 2
        assert (gradients[name] * step).sum() == pytest.approx(
            finite_diff, rel=1e-3, abs=1e-14
        ), name


def randomize_weights(weights):
    rng = np.random.default_rng(1)
    return {name: rng.normal(0, 0.3, value.shape) for name, value in weights.items()}


def held_out(doc_ids, modulus, remainder):
    return [
        zlib.crc32(str(doc_id).encode()) % modulus == remainder for doc_id in doc_ids
    ]


@pytest.fixture(scope="module")
def toxicity_model(spark):
    docs_df = make_documents_df(
        spark,
        [
            (n, generate_toxic_text(n) if n % 4 == 0 else generate_text(n, 120))
            for n in range(400)
        ],
    )
    labels = [(n, int(n % 4 == 0)) for n in range(400)] + [(1, None), (None, 1)]
    return toxicity.fit_toxicity(
        docs_df, create_local_df(spark, labels, "doc_id long, toxic int")
    )


@pytest.fixture(scope="module")
def language_model(spark):
    langs = [*SYLLABLES] * 40
    rows = [
        (n, generate_text(n, 60, syllables=SYLLABLES[lang]), lang)
        for n, lang in enumerate(langs)
    ]
    rows += [(500, None, "dd"), (501, "text", None)]
    return language.fit_language_model(
        create_local_df(spark, rows, "doc_id long, text string, lang string"), steps=200
    )


def test_training_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    docs_df = make_documents_df(
        spark, [(n, generate_text(min(n, 300), 20)) for n in range(400)]
    )
    labels_df = docs_df.selectExpr("doc_id", "doc_id < 30 AS label")
    texts, classes = sample_training_data(docs_df, labels_df, 40, 10**6)
    assert len(set(texts)) == 40 and 14 <= sum(classes) <= 26
    assert sample_training_data(docs_df.repartition(3), labels_df, 40, 10**6) == (
        texts,
        classes,
    )
    assert (
        800
        < sum(
            map(len, sample_training_data(docs_df, labels_df, 40, 1_000)[0].to_pylist())
        )
        <= 1_000
    )


def test_rnn_gradients_match_finite_differences(toxicity_model):
    windows = toxicity.TextWindows(
        pa.array([generate_toxic_text(1, 50).encode(), b"two words"])
    )
    is_toxic = np.array([True, False])
    weights = randomize_weights(toxicity_model.weights)
    rows = toxicity_model.rows_of(windows.spellings)

    def compute_loss(perturbed_weights):
        logits = toxicity.ToxicityModel(
            toxicity_model.vocabulary, perturbed_weights
        ).window_logits(windows)
        return np.logaddexp(
            0, np.where(is_toxic[windows.owner], -logits, logits)
        ).mean()

    assert_gradients(
        toxicity.batch_gradients(
            weights, windows, rows, np.arange(len(windows)), is_toxic
        ),
        weights,
        compute_loss,
    )


def test_detects_single_insult_at_any_position(spark, toxicity_model):
    words = generate_text(999, 70).split()
    toxic_texts = [" ".join([*words[:i], "Zlurf!", *words[i:]]) for i in range(71)] + [
        f"{LONG_TEXT} “grobnik”"
    ]
    clean_texts = [
        LONG_TEXT,
        *(generate_text(1_000 + size, size) for size in range(1, 200)),
    ]
    actual = toxicity.drop_toxic(
        make_documents_df(spark, enumerate(toxic_texts + clean_texts)), toxicity_model
    ).collect()
    assert (
        sorted(row.text for row in actual) == sorted(clean_texts)
        and actual[0].score == "own score"
    )


def test_toxic_near_duplicates_do_not_make_benign_words_toxic():
    benign_text = generate_text(7, 200, vocabulary=10**9)
    texts = [
        generate_toxic_text(n) if n % 4 == 0 else generate_text(n, 120)
        for n in range(400)
    ]
    texts += [f"{benign_text} grobnik {n}" for n in range(30)]
    model = toxicity.train(
        pa.array(map(str.encode, texts)),
        np.array([n % 4 == 0 or n >= 400 for n in range(430)]),
    )
    benign_score, toxic_score = model.score(
        Texts(pa.array([benign_text, texts[-1]]))
    ).to_pylist()
    assert benign_score < 0.5 < toxic_score


def test_toxicity_handles_edge_cases_and_empty_input(odd_docs, no_docs, toxicity_model):
    scores = toxicity.score_toxicity(odd_docs, toxicity_model).collect()
    assert [row.doc_id for row in scores] == [doc_id for doc_id, _ in EDGE_CASE_ROWS]
    assert all(0 <= row.score < 0.5 for row in scores) and [
        row.score for row in scores[:3]
    ] == [0, 0, 0]
    assert toxicity.score_toxicity(no_docs, toxicity_model).isEmpty()
    for docs_df in (odd_docs, no_docs):
        single_class_model = toxicity.fit_toxicity(
            docs_df, docs_df.selectExpr("doc_id", "0 AS toxic")
        )
        assert toxicity.drop_toxic(odd_docs, single_class_model).count() == len(
            EDGE_CASE_ROWS
        )


def test_toxicity_holdout_accuracy_and_auc_without_label_leakage(
    spark, data_dir, tmp_path
):
    scores = toxicity_scores(spark, data_dir).toPandas()
    labels = read_example_table(data_dir, "labels")
    holdout = scores[scores["held_out"]].merge(labels)
    assert scores["held_out"].tolist() == held_out(scores["doc_id"], 5, 0)
    assert (holdout["predicted"] == holdout["toxic"]).mean() > 0.9
    assert pairwise_auc(holdout["score"], holdout["toxic"]) > 0.8

    labels.loc[held_out(labels["doc_id"], 5, 0), "toxic"] ^= 1
    rerun_scores = toxicity_scores(
        spark, make_data_dir(tmp_path, data_dir, labels=spark.createDataFrame(labels))
    ).toPandas()
    assert rerun_scores.equals(scores)


def test_cnn_gradients_match_finite_differences(language_model):
    rng = np.random.default_rng(2)
    weights = randomize_weights(language_model.weights)
    classes = np.arange(3)
    windows = rng.integers(
        257, size=(3, language.WINDOW_SIZE + max(language.FILTER_WIDTHS) - 1)
    )

    def compute_loss(perturbed_weights):
        return -np.log(
            language.window_probabilities(perturbed_weights, windows)[classes, classes]
        ).mean()

    assert_gradients(
        language.batch_gradients(weights, windows, classes), weights, compute_loss
    )


def test_language_identification_uses_full_text(spark, language_model):
    texts = {
        lang: generate_text(77, 300, syllables=syllables)
        for lang, syllables in SYLLABLES.items()
    }
    cases = [
        *((text[:40], lang) for lang, text in texts.items()),
        (texts["aa"] + 3 * texts["bb"], "bb"),
    ]
    actual = language.identify_languages(
        make_documents_df(spark, [(0, text) for text, _ in cases]), language_model
    ).collect()
    assert [row.language for row in actual] == [lang for _, lang in cases]
    assert actual[-1].score == pytest.approx(0.75, abs=0.05)


def test_language_identification_handles_edge_cases_and_empty_input(
    spark, odd_docs, no_docs, language_model
):
    rows = [*EDGE_CASE_ROWS, (9, "12 + 3 🙂")]
    actual = language.identify_languages(
        make_documents_df(spark, rows), language_model
    ).collect()
    assert language_model.languages == list(SYLLABLES) and [
        row.doc_id for row in actual
    ] == [row[0] for row in rows]
    for row, (_, text) in zip(actual, rows):
        has_letters = any(map(str.isalpha, text or ""))
        assert (
            (row.language in SYLLABLES and 0 < row.score <= 1)
            if has_letters
            else row[1:] == ("und", 0)
        )
    assert language.identify_languages(no_docs, language_model).isEmpty()
    untrained_predictions_df = language.identify_languages(
        odd_docs, language.fit_language_model(no_docs)
    )
    assert_same_rows(
        untrained_predictions_df.collect(),
        [(doc_id, "und", 0.0) for doc_id, _ in EDGE_CASE_ROWS],
    )


def test_language_holdout_accuracy_without_label_leakage(spark, data_dir, tmp_path):
    docs = read_example_table(data_dir, "documents")
    masked_df = with_columns(
        spark.read.parquet(f"{data_dir}/documents.parquet"),
        lang="if(crc32(string(doc_id)) % 4 = 2, 'xx', lang)",
    )
    preds = (
        language_predictions(spark, make_data_dir(tmp_path, documents=masked_df))
        .toPandas()
        .merge(docs)
    )
    assert preds["held_out"].tolist() == held_out(
        preds["doc_id"], 4, 2
    ) and "xx" not in set(preds["lang_pred"])
    assert (
        len(preds) == len(docs)
        and (preds["lang_pred"] == preds["lang"])[preds["held_out"]].mean() > 0.98
    )
