import hashlib
import random
import unicodedata
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from staycourse.llm.bpe import (
    MAX_RANKS,
    SPLIT_PATTERN,
    RankQueue,
    Tokenizer,
    Vocabulary,
)
from staycourse.llm.queries import bpe_round_trip
from tests.llm.corpora import EDGE_CASE_ROWS, read_example_texts, generate_text
from tests.support import assert_same_rows


def make_tiktoken_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    return make_tiktoken_encoder(vocabulary.ranks)


def test_rank_queue_orders_by_rank_then_position():
    rng, queue = random.Random(0), RankQueue()
    ranks = [0, 63, 64, 4095, 4096, MAX_RANKS - 1]
    entries = [(rng.choice(ranks), rng.randrange(50)) for _ in range(200)]
    for entry in entries:
        queue.push(*entry)
    assert list(queue.drain()) == sorted(entries) and not list(queue.drain())


@settings(database=None, deadline=None, max_examples=300)
@given(st.text() | st.text(" \n\t\x1c\x85 'sdla1é雪.<|>"))
def test_encoding_matches_tiktoken_and_round_trips(vocabulary, expected_ids, text):
    ids = vocabulary.encode([text.encode()])
    assert ids.to_pylist() == [expected_ids(text)] and vocabulary.decode(
        ids
    ).to_pylist() == [text.encode()]


def test_splitting_matches_tiktoken_for_all_assigned_code_points(
    vocabulary, expected_ids
):
    code_points = [
        cp
        for cp in range(0x110000)
        if unicodedata.category(chr(cp)) not in ("Cn", "Co", "Cs")
    ]
    texts = [
        "".join(f"{chr(cp)}'s" for cp in code_points[i : i + 256])
        for i in range(0, len(code_points), 256)
    ]
    actual = vocabulary.encode(map(str.encode, texts)).to_pylist()
    assert [
        hex(ord(text[0]))
        for text, ids in zip(texts, actual)
        if ids != expected_ids(text)
    ] == []


@pytest.mark.parametrize(
    "unit", ["a", "=", "ab", generate_text(0, 3_000).replace(" ", "")], ids=len
)
def test_encodes_very_long_pre_tokens(vocabulary, expected_ids, unit):
    text = unit * (30_001 // len(unit))
    assert vocabulary.encode([text.encode()]).to_pylist() == [expected_ids(text)]


def test_merge_can_enable_lower_rank_merge():
    rng = random.Random(3)
    tokens = sorted(
        {bytes(rng.choices(b"ab", k=rng.randrange(2, 6))) for _ in range(50)}
    )
    rng.shuffle(tokens)
    ranks = {
        token: rank
        for rank, token in enumerate([*(bytes([byte]) for byte in range(256)), *tokens])
    }
    texts = ["".join(rng.choices("ab", k=size)) for size in range(120)]
    assert Vocabulary(ranks).encode(map(str.encode, texts)).to_pylist() == list(
        map(make_tiktoken_encoder(ranks), texts)
    )


def test_unknown_ids_decode_to_null(vocabulary):
    ids = pa.array(
        [[vocabulary.ranks[b"a"]], [], None, [-1], [10**6], [None]],
        pa.list_(pa.int32()),
    )
    assert vocabulary.decode(ids).to_pylist() == [b"a", b"", None, None, None, None]


def test_tokenizer_handles_edge_cases_and_empty_input(
    spark, odd_docs, no_docs, vocabulary, expected_ids
):
    tokenizer = Tokenizer(spark, vocabulary)
    actual = (
        tokenizer.encode(odd_docs)
        .withColumn("decoded", tokenizer.decode("ids"))
        .collect()
    )
    expected = [
        (doc_id, tuple(expected_ids(text or "")), text or "")
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert Counter(
        (row.doc_id, tuple(row.ids), row.decoded.decode()) for row in actual
    ) == Counter(expected)
    assert tokenizer.encode(no_docs).isEmpty()


def test_round_trip_query_matches_tiktoken_on_example_documents(
    spark, data_dir, expected_ids
):
    def compute_expected_stats(text):
        ids = np.array(expected_ids(text), "<u4")
        return (
            len(ids),
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    expected = [
        (doc_id, *compute_expected_stats(text))
        for doc_id, text in read_example_texts(data_dir).items()
    ]
    assert_same_rows(bpe_round_trip(spark, data_dir).collect(), expected)
