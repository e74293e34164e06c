import zlib

import numpy as np
import pytest

from staycourse.llm.queries import hilbert_shards
from staycourse.llm.sharding import (
    assign_shards,
    hilbert_index,
    read_shards,
    prune_shards,
    write_shards,
)
from tests.llm.corpora import EDGE_CASE_CORPUS, EDGE_CASE_ROWS, read_example_texts
from tests.support import assert_same_rows

GRID_DIMENSIONS = {"x": "x", "day": "day"}


def expected_sizes_and_checksums(rows):
    return [
        (doc_id, len(encoded) + 8, zlib.crc32(encoded))
        for doc_id, text in rows
        for encoded in [(text or "").encode()]
    ]


def assert_contiguous_in_curve_order(assignments):
    ordered = assignments.sort_values(["shard", "slot"])
    assert (ordered["slot"] == ordered.groupby("shard").cumcount()).all()
    assert ordered["curve_index"].is_monotonic_increasing


@pytest.fixture
def grid(spark):
    return spark.range(1_024).selectExpr(
        "id AS doc_id",
        "repeat('a', int(id * 7 % 50)) AS text",
        "exp(id % 32) AS x",
        "date_from_unix_date(id DIV 32) AS day",
    )


@pytest.mark.parametrize("dimensions, bits", [(1, 5), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_all_cells_in_unit_steps_and_keeps_subcubes_contiguous(
    dimensions, bits
):
    cells = np.indices(dimensions * [2**bits]).reshape(dimensions, -1)
    curve_indices = hilbert_index(cells, bits)
    path = cells.T[np.argsort(curve_indices)]
    assert (
        sorted(curve_indices) == list(range(len(path)))
        and (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()
    )
    for level in range(1, bits):
        assert not np.ptp(
            (path >> level).reshape(-1, 2 ** (level * dimensions), dimensions), axis=1
        ).any()


@pytest.mark.parametrize("balance", ["rows", "bytes"])
def test_shards_are_balanced_on_skewed_data(sliced_spark, grid, balance):
    skewed_df = sliced_spark.range(2_000, 3_000).selectExpr(
        "id", "'copy'", "1D", "date_from_unix_date(3)"
    )
    assignments = assign_shards(
        grid.union(skewed_df), 7, GRID_DIMENSIONS, balance
    ).toPandas()
    shards = assignments.groupby("shard")["size"]
    assert_contiguous_in_curve_order(assignments)
    assert len(shards) == 7 and len(assignments) == 2_024
    assert (
        np.ptp(shards.size()) <= 1
        if balance == "rows"
        else np.ptp(shards.sum()) <= 2 * assignments["size"].max()
    )
    rerun_df = assign_shards(
        skewed_df.toDF(*grid.columns).union(grid).repartition(3),
        7,
        GRID_DIMENSIONS,
        balance,
    )
    assert_same_rows(rerun_df.collect(), assignments.itertuples(index=False))


def test_range_filter_on_any_dimension_prunes_shards_without_losing_rows(
    spark, grid, tmp_path
):
    path = str(tmp_path / "corpus")
    manifest = write_shards(grid, path, 16, GRID_DIMENSIONS, "rows")
    ranges = {"x": (1.0, 1_500.0), "day": ("1970-01-09", "1970-01-16")}
    assert [
        len(prune_shards(manifest, **{name: bounds})) for name, bounds in ranges.items()
    ] == [4, 4]
    assert len(prune_shards(manifest, **ranges)) == 1
    expected_df = grid.where("doc_id % 32 < 8 AND doc_id DIV 32 BETWEEN 8 AND 15")
    assert_same_rows(
        read_shards(spark, path, **ranges).collect(), expected_df.collect()
    )


def test_handles_edge_cases_and_empty_input(spark, odd_docs, no_docs, tmp_path):
    assignments = assign_shards(odd_docs, 24)
    assert_same_rows(
        assignments.select("doc_id", "size", "text_crc32").collect(),
        expected_sizes_and_checksums(EDGE_CASE_ROWS),
    )
    assert_contiguous_in_curve_order(assignments.toPandas())
    assert assign_shards(no_docs, 24).isEmpty()
    for name, docs, expected_count in (
        ("odd", odd_docs, len(EDGE_CASE_CORPUS) + 2),
        ("none", no_docs, 0),
    ):
        write_shards(docs, str(tmp_path / name), 3)
        stored_df = read_shards(spark, str(tmp_path / name))
        assert (stored_df.columns, stored_df.count()) == (docs.columns, expected_count)


def test_query_shards_example_documents_evenly(spark, data_dir):
    assignments = hilbert_shards(spark, data_dir).toPandas()
    assert_same_rows(
        assignments.iloc[:, :3].itertuples(index=False),
        expected_sizes_and_checksums(read_example_texts(data_dir).items()),
    )
    assert_contiguous_in_curve_order(assignments)
    assert (
        sorted(set(assignments["shard"])) == list(range(24))
        and np.ptp(assignments["shard"].value_counts()) <= 1
    )
    assert (
        set(assignments["law"]) == {"rows"} and assignments["grown_shard"].isna().all()
    )
