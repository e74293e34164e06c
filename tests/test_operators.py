from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import SparkRuntimeException

from staycourse.errors import StaycourseError, SizeLimitError
from staycourse.operators import checks
from staycourse.operators.cumulative import (
    running_totals,
    compute_running_totals,
    with_row_number,
)
from staycourse.operators.fingerprint import compute_fingerprints
from staycourse.operators.keys import (
    deduplicate_by_key,
    require_unique_key,
    with_group_size,
)
from staycourse.operators.profiling import profile_columns
from staycourse.operators.quantiles import (
    compute_cumulative_counts,
    compute_quantile_grid,
)
from staycourse.runtime import collect_bounded, create_local_df, new_scratch_path
from tests.support import assert_same_rows


@pytest.fixture
def skewed():
    """Return skewed data with a hot key, rare and null keys, and one value shared by a third of the rows."""
    rng = np.random.default_rng(3)
    groups = rng.choice(
        np.array(["hot", "b", "z", None]), 600, p=[0.8, 0.1, 0.05, 0.05]
    )
    values = np.where(rng.random(600) < 0.33, 0.5, rng.normal(size=600).round(2))
    return pd.DataFrame({"g": [*groups, "lone"], "x": [*values, 7.0], "id": range(601)})


def make_df(spark, pdf):
    return create_local_df(
        spark, pdf.itertuples(index=False), "g string, x double, id bigint"
    )


@pytest.mark.parametrize("by", [["g"], []])
def test_running_totals_continue_across_partitions(sliced_spark, skewed, by):
    actual_df = running_totals(
        make_df(sliced_spark, skewed), by, ["x DESC", "id"], ["id"]
    )
    sorted_pdf = skewed.sort_values(["x", "id"], ascending=[False, True])
    groups = sorted_pdf.groupby(by or np.zeros(len(sorted_pdf)), dropna=False)["id"]
    expected = zip(sorted_pdf["id"], groups.cumsum(), groups.transform("sum"))
    assert_same_rows(actual_df.select("id", "cum_id", "total_id").collect(), expected)


def test_row_number_partitions_tied_rows_evenly_with_one_shuffle(sliced_spark, capsys):
    tied_df = sliced_spark.range(0, 60_000, 1, 30).selectExpr(
        "'hot' AS g", "0.5D AS x", "id * 7919 % 60000 AS id"
    )
    sliced_spark.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    try:
        ranked_df = with_row_number(tied_df, ["g"], ["x", "id"])
    finally:
        sliced_spark.conf.unset("spark.sql.files.maxPartitionBytes")
    ranked_df.explain()
    pdf = ranked_df.selectExpr("*", "spark_partition_id() AS task").toPandas()
    partition_sizes = pdf["task"].value_counts()
    assert len(partition_sizes) == 30 and partition_sizes.max() < 1.25 * 2_000
    assert (pdf["position"] == pdf["id"] + 1).all() and set(pdf["group_size"]) == {
        60_000
    }
    # Ignore exchanges below the broadcast: they shuffle only a few sums per partition.
    assert (
        capsys.readouterr().out.partition("BroadcastExchange")[0].count("Exchange") == 1
    )


@pytest.mark.parametrize("steps, of", [(range(11), 10), (range(200, 801, 7), 1000)])
def test_quantiles_match_numpy(sliced_spark, skewed, steps, of):
    counts_df = compute_cumulative_counts(make_df(sliced_spark, skewed), ["g"], "x")
    expected = [
        (group or None, step, float(np.quantile(rows["x"], step / of)))
        for group, rows in skewed.fillna("").groupby("g")
        for step in steps
    ]
    assert_same_rows(
        compute_quantile_grid(counts_df, ["g"], "x", steps, of).collect(), expected
    )


def test_running_totals_forward_fill_missing_groups(spark):
    rows = [("a", "F", "p1", 1), ("a", "M", "p2", 2), ("a", "F", "p3", 4)]
    counts_df = create_local_df(
        spark, rows, "attribute string, name string, period string, n int"
    )
    actual_df = compute_running_totals(
        counts_df, ["attribute"], "name", "period", ["n"]
    ).select("name", "period", "n")
    assert_same_rows(
        actual_df.collect(),
        [
            ("F", "p1", 1),
            ("F", "p2", 1),
            ("F", "p3", 5),
            ("M", "p2", 2),
            ("M", "p3", 2),
        ],
    )


def test_deduplicate_marks_key_consistent_only_for_identical_rows(spark):
    rows = [
        (1, "a", None),
        (1, "a", None),
        (2, "a", None),
        (2, None, "a"),
        (3, "ab", "c"),
        (3, "a", "bc"),
    ]
    deduplicated_df = deduplicate_by_key(
        create_local_df(spark, rows, "k int, x string, y string"), ["k"]
    )
    assert_same_rows(
        deduplicated_df.where("consistent").collect(), [(1, True, "a", None)]
    )


def test_group_sizes_are_summed_across_salt_buckets(sliced_spark):
    df = sliced_spark.range(300).selectExpr("id", "if(id < 200, -1, id) AS k")
    sizes_df = with_group_size(df, "k", "id", "size")
    assert_same_rows(
        sizes_df.select("id", "size").collect(),
        [(id_, 200 if id_ < 200 else 1) for id_ in range(300)],
    )


def test_duplicate_join_key_raises(spark):
    right_df = require_unique_key(
        spark.range(4).selectExpr("id % 3 AS id", "id AS x"), ["id"], "other"
    )
    with pytest.raises(SparkRuntimeException, match="other has a repeated key"):
        spark.range(3).join(right_df, "id", "left").collect()


def test_fingerprints_depend_only_on_content(spark):
    rows = [("a", "b"), ("c", None), ("c", None)]
    variants = {
        "original": rows,
        "cell": [("a", "B"), *rows[1:]],
        "null to empty": [*rows[:2], ("c", "")],
        "swapped": [("b", "a"), *rows[1:]],
        "swapped with null": [*rows[:2], (None, "c")],
        "two more copies": [*rows, rows[0], rows[0]],
        "empty": [],
    }
    tables = {
        name: create_local_df(spark, content, "x string, y string")
        for name, content in variants.items()
    }
    tables["reordered"] = tables["original"].repartition(3)
    fingerprints = {
        row.table_name: row.fingerprint
        for row in compute_fingerprints(tables).collect()
    }
    assert fingerprints.pop("reordered") == fingerprints["original"]
    assert len(set(fingerprints.values())) == len(variants) and {
        len(digest) for digest in fingerprints.values()
    } == {64}


def test_profile_columns_handles_empty_table(spark):
    profile = profile_columns({"t": create_local_df(spark, [], "n int, s string")})
    assert_same_rows(
        profile.collect(),
        [("t", "n", 0, 0, 0, None, None), ("t", "s", 0, 0, 0, None, None)],
    )


def test_checks_count_violations_and_respect_tolerances(spark):
    df = spark.range(100).selectExpr(
        "nullif(id, 7) AS n", "id % 99 AS k", "if(id = 3, ' ?', 'ok') AS s"
    )
    suite = [
        checks.not_null("n", allowance=0.01),
        checks.between("n", 0, 98),
        checks.no_sentinel("s"),
        checks.unique(["k"]),
        checks.row_count_at_least(0.98, 102),
        checks.column_list(df.columns, ["n", "s", "k"]),
    ]
    expected = [
        ("not_null", "n", 100, 1.0, True),
        ("between", "n", 99, 1.0, False),
        ("no_sentinel", "s", 100, 1.0, False),
        ("unique", "*", 100, 1.0, False),
        ("row_count", "*", 100, 100.0, True),
        ("column_list", "*", 100, 1.0, False),
    ]
    assert_same_rows(checks.run_checks(df, suite).collect(), expected)


def test_collect_bounded_raises_instead_of_truncating(spark):
    with pytest.raises(SizeLimitError):
        collect_bounded(spark.range(11), "a range", limit=10)
    assert len(collect_bounded(spark.range(10), "a range", limit=10)) == 10


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="yarn", applicationId="app", getCheckpointDir=lambda: None
    )
    fake_spark = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///scratch/"}
    )
    assert new_scratch_path(fake_spark, "table").startswith(
        "hdfs:///scratch/staycourse-app/table-"
    )
    with pytest.raises(StaycourseError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "table")
