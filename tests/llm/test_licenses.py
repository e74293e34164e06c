import random
import re
from collections import Counter
from itertools import combinations, pairwise

import pytest

from staycourse.llm.license_templates import TEMPLATES
from staycourse.llm.licenses import scan_licenses
from staycourse.llm.queries import license_scan
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    read_example_texts,
    generate_text,
)
from tests.support import assert_same_rows

LONGEST_TEMPLATES = {
    name: text
    for name, text in sorted(TEMPLATES, key=lambda template: len(template[1]))
}


def dice_coefficient(left, right):
    left, right = (
        Counter(pairwise(re.findall(r"\w+", text))) for text in (left, right)
    )
    return 2 * (left & right).total() / (left.total() + right.total())


@pytest.mark.parametrize("words, threshold", [(4, 0.8), (12, 0.6), (30, 0.8)])
def test_length_pruning_has_no_false_negatives(spark, words, threshold):
    rng = random.Random(words)
    template = generate_text(words, words, 12)

    def make_noisy_text():
        sampled_words = [word for word in template.split() if rng.random() < 0.93]
        padded_words = [
            *generate_text(rng.random(), rng.randrange(9), 12).split(),
            *sampled_words,
            *rng.choices(sampled_words, k=2),
        ]
        return "".join(
            word + rng.choice([" ", " ", " ", ". ", "\n"]) for word in padded_words
        )

    texts = [make_noisy_text() for _ in range(150)]
    actual = scan_licenses(
        make_documents_df(spark, enumerate(texts)), [("own", template)], threshold
    ).collect()
    assert 20 < sum(bool(row.matches) for row in actual) < len(texts)
    for row, text in zip(actual, texts):
        sentences = re.split(r"\. |\n", text)
        passages = (
            " ".join(sentences[start:stop])
            for start, stop in combinations(range(len(sentences) + 1), 2)
        )
        assert bool(row.matches) == (
            max(dice_coefficient(passage, template) for passage in passages)
            >= threshold
        )
        for match in row.matches:
            assert (
                threshold
                <= match.similarity
                == dice_coefficient(
                    text.encode()[match.start : match.stop].decode(), template
                )
            )


def test_distinguishes_similar_templates_embedded_in_text(spark):
    rows = [
        (n, f"{generate_text(n, 30)}.\n{text}\n{generate_text(-n, 30)}")
        for n, (_, text) in enumerate(TEMPLATES)
    ]
    actual = scan_licenses(make_documents_df(spark, rows)).collect()
    assert [(row.license, row.similarity, len(row.matches)) for row in actual] == [
        (name, 1, 1) for name, _ in TEMPLATES
    ]


def test_tolerates_case_formatting_spelling_and_minor_edits(spark):
    edited = " * " + "\n * ".join(
        LONGEST_TEMPLATES["MIT"]
        .replace("AUTHORS", "MAKERS OF THIS THING")
        .swapcase()
        .split(", ")
    )
    texts = [
        f"Copyright 2020 Nobody.\n{edited}",
        "RELEASED under the “MIT” licence. More words follow. All rights reserved!",
        "We talked about the MIT campus and all rights of the license plate.",
    ]
    actual = scan_licenses(make_documents_df(spark, enumerate(texts))).collect()
    assert [[match.license for match in row.matches] for row in actual] == [
        ["MIT"],
        ["MIT", "All-Rights-Reserved"],
        [],
    ]
    assert 0.95 < actual[0].similarity < 1


def test_handles_edge_cases_and_empty_input(spark, odd_docs, no_docs):
    docs = make_documents_df(
        spark, [*EDGE_CASE_ROWS, (9, f"{LONG_TEXT}\nLicensed under CC BY 4.0")]
    )
    unmatched_rows = [(doc_id, None, 0.0) for doc_id, _ in EDGE_CASE_ROWS]
    assert_same_rows(
        scan_licenses(docs).drop("matches").collect(),
        [*unmatched_rows, (9, "CC-BY-4.0", 1.0)],
    )
    for templates in ([], [("null", None), ("word", "one")]):
        assert_same_rows(
            scan_licenses(odd_docs, templates).drop("matches").collect(), unmatched_rows
        )
    assert scan_licenses(no_docs).isEmpty()


def test_query_detects_license_notices_in_example_documents(spark, data_dir):
    markers = {
        "MIT": "MIT License",
        "Apache-2.0": "Apache",
        "GPL-3.0": "GNU",
        "CC-BY-NC-4.0": "BY-NC",
    }
    markers["All-Rights-Reserved"] = "rights reserved"
    expected = [
        (
            doc_id,
            ",".join(
                sorted(name for name, marker in markers.items() if marker in text)
            ),
        )
        for doc_id, text in read_example_texts(data_dir).items()
    ]
    assert_same_rows(
        license_scan(spark, data_dir).select("doc_id", "licenses").collect(), expected
    )
