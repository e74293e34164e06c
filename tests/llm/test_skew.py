from collections import Counter

import pytest

from staycourse.llm.components import connected_components
from staycourse.llm.skew import ROWS_PER_SALT, count_by_key, salted_join


@pytest.fixture(scope="module")
def rows(spark):
    """Return a skewed DataFrame where half of the rows have key 0 and 10% have a null key."""
    return spark.range(200 * ROWS_PER_SALT).selectExpr(
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 10 != 1 THEN id % 997 END AS key", "id"
    )


@pytest.fixture(scope="module")
def table(spark):
    return spark.range(901).selectExpr("id % 900 AS key", "id AS value")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_plain_join_regardless_of_key_counts(
    sliced_spark, rows, table, how
):
    subset_df = rows.filter(f"id < {10 * ROWS_PER_SALT}")
    expected = Counter(subset_df.join(table, "key", how).collect())
    counts = count_by_key(subset_df, ["key"])
    for estimated_counts in (
        counts,
        counts.limit(0),
        counts.selectExpr("key", "n * 1000000 AS n"),
    ):
        assert (
            Counter(
                salted_join(subset_df, table, ["key"], estimated_counts, how).collect()
            )
            == expected
        )


def test_salted_join_distributes_hot_key_across_all_partitions(
    sliced_spark, rows, table
):
    joined_df = salted_join(
        rows, table, ["key"], count_by_key(rows, ["key"]), "left_semi"
    )
    partition_sizes = [
        row.n
        for row in count_by_key(
            joined_df.selectExpr("spark_partition_id() AS task"), ["task"]
        ).collect()
    ]
    assert len(partition_sizes) == 4 and max(partition_sizes) < 0.4 * sum(
        partition_sizes
    )


def test_connected_components_with_high_degree_node_far_from_root(sliced_spark):
    star_edges = sliced_spark.range(100, 100 + 5 * ROWS_PER_SALT).selectExpr(
        "id AS a", "9L AS b"
    )
    path_edges = sliced_spark.range(9).selectExpr("id AS a", "id + 1 AS b")
    counts_by_root = count_by_key(
        connected_components(star_edges.union(path_edges)), ["root"]
    )
    assert dict(counts_by_root.collect()) == {0: 9 + 5 * ROWS_PER_SALT}
