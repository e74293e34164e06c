import random
from itertools import pairwise

import numpy as np
import pytest

from staycourse.llm.components import connected_components, to_star_edges
from staycourse.llm.queries import simhash_groups
from staycourse.llm.simhash import (
    bucket_masks,
    drop_near_duplicates,
    group_fingerprints,
    near_duplicate_groups,
)
from staycourse.runtime import create_local_df
from tests.llm.brute_force import components, hamming_components, simhash
from tests.llm.corpora import EDGE_CASE_ROWS, read_example_texts
from tests.support import assert_same_rows, get_data_dir


def flip_random_bits(value, num_bits, rng):
    return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))


def signed(value):
    return value - (value >> 63 << 64)


@pytest.mark.parametrize("tile_size", [2, 20, 512])
def test_groups_match_brute_force_for_any_tile_size(sliced_spark, tile_size):
    rng = random.Random(tile_size)
    values = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(60))]
    for _ in range(700):
        values.append(
            flip_random_bits(
                rng.choice([values[2], *2 * [rng.choice(values)]]),
                rng.randrange(7),
                rng,
            )
        )
    fingerprints = dict(zip(rng.sample(range(5_000), len(values)), map(signed, values)))
    result_df = group_fingerprints(
        create_local_df(
            sliced_spark, fingerprints.items(), "doc_id long, fingerprint long"
        ),
        4,
        tile_size,
    )
    assert_same_rows(
        result_df.drop("fingerprint").collect(),
        hamming_components(fingerprints, 4).items(),
    )


@pytest.mark.parametrize("count", [10, 10**6, 10**9, 10**11])
def test_near_duplicate_fingerprints_share_a_bucket_for_any_corpus_size(count):
    rng = random.Random(0)
    masks = bucket_masks(count, 4, 8192)
    differences = [flip_random_bits(0, 4, rng) for _ in range(2_000)]
    assert all(
        any(mask & difference == 0 for mask in masks) for difference in differences
    )
    assert (
        all(count / 2 ** mask.bit_count() <= 8192 for mask in masks)
        and len(masks) <= 35
    )


def test_connected_components_on_shuffled_path_and_star_graphs(sliced_spark):
    path = random.Random(1).sample(range(60), 60)
    edges = [*pairwise(path), *((200, leaf) for leaf in range(100, 200)), (300, 300)]
    root_by_node = components({node for edge in edges for node in edge}, edges)
    expected = [(node, root) for node, root in root_by_node.items() if node != root]
    assert_same_rows(
        connected_components(
            create_local_df(sliced_spark, edges, "a long, b long")
        ).collect(),
        expected,
    )
    assert_same_rows(to_star_edges(np.array(edges).T).T.tolist(), expected)


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    group_by_text = {
        None: 1,
        "": 1,
        EDGE_CASE_ROWS[2][1]: 1,
        EDGE_CASE_ROWS[5][1]: 6,
        EDGE_CASE_ROWS[7][1]: -8,
    }
    expected = [
        (doc_id, signed(simhash(text)), group_by_text.get(text, doc_id))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(near_duplicate_groups(odd_docs).collect(), expected)
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert_same_rows(
        deduplicated_df.select("doc_id").collect(),
        zip([1, 4, 5, 6, -8, 2**62, None, None]),
    )
    assert drop_near_duplicates(no_docs).isEmpty()


def test_query_matches_brute_force_on_example_documents(spark):
    data_dir = get_data_dir("sf0.001")
    fingerprints = {
        doc_id: simhash(text) for doc_id, text in read_example_texts(data_dir).items()
    }
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", group)
        for doc_id, group in hamming_components(fingerprints, 4).items()
    ]
    assert_same_rows(simhash_groups(spark, data_dir).collect(), expected)
