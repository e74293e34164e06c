"""Test the query plan properties required to scale to large tables."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from staycourse.modelling.scoring import with_scores
from staycourse.operators.keys import profile_join_cardinality
from staycourse.preparation.lineage import LazyPreparation
from staycourse.preparation.privacy import get_salt_from_env
from staycourse.queries import common, explanations, fairness, governance, modelling
from staycourse.serving.store import get_records_by_id
from staycourse.sources.readers import read_source
from staycourse.sources.schemas import EXPLANATION_LOG


@pytest.fixture
def plan(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_click_scan_uses_predicate_pushdown_and_column_pruning(spark, data_dir, plan):
    plan_text = plan(LazyPreparation(spark, data_dir).early_window(), "formatted")
    assert "LessThan(date_click,30)" in plan_text and "loaded_at" not in plan_text
    assert "Expand" not in plan_text and "SortAggregate" not in plan_text


def test_frame_joins_add_no_extra_shuffle(sliced_spark, data_dir, plan):
    plan_text = plan(common.frame(sliced_spark, data_dir, assessments=False))
    assert plan_text.count("SortMergeJoin") == 2 and plan_text.count("Exchange") == 4


def test_salt_is_not_exposed_in_query_plan(spark, data_dir, plan):
    plan_text = plan(common.frame(spark, data_dir), "extended")
    assert get_salt_from_env() not in plan_text and not re.search(
        "0x[0-9A-F]{16}", plan_text
    )


def test_filter_on_score_evaluates_scoring_udf_once(frame, deployed, plan):
    assert (
        plan(with_scores(frame, deployed.model).filter("risk_score > 0.5")).count(
            "ArrowEvalPython"
        )
        == 1
    )


def test_fairness_metrics_use_single_scan_without_python_udfs(spark, data_dir, plan):
    plan_text = plan(fairness.fairness_attribute_summary(spark, data_dir))
    assert (
        plan_text.count("FileScan") == 1
        and "Python" not in plan_text
        and "SinglePartition" not in plan_text
    )


def test_id_lookup_is_pushed_down_to_file_scan(spark, data_dir, plan):
    records_df = get_records_by_id(
        read_source(spark, data_dir, EXPLANATION_LOG), ["0" * 32, "1" * 32]
    )
    assert "In(explanation_id" in plan(records_df, "formatted")


def test_counterfactual_search_applies_group_limit_before_shuffle(
    spark, data_dir, plan
):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        plan(explanations.counterfactual_search(spark, data_dir)),
    )


def test_modelling_frame_scans_each_learner_table_once(spark, data_dir, plan):
    plan_text = plan(modelling.modelling_frame(spark, data_dir), "formatted")
    assert [
        plan_text.count(f"/student_{name}.parquet")
        for name in ("info", "registration", "vle")
    ] == [1, 1, 1]


def test_join_cardinality_partitions_scale_with_key_count(spark, plan):
    base_df = spark.range(600).selectExpr("nullif(id, 0) AS id")
    other_df = spark.range(5000).selectExpr("if(id < 300, id + 500, NULL) AS id")
    report = profile_join_cardinality(
        base_df, {"other": other_df}, ["id"], keys_per_task=100
    )
    assert re.search(
        r"hashpartitioning\(id#\w+, 10\), REPARTITION_BY_NUM", plan(report)
    )
    assert report.collect() == [("other", 600, 5299, 499, 200, 1, False)]


def test_retention_purge_writes_all_clicks_unpartitioned_to_avoid_sort(
    spark, data_dir, tmp_path, monkeypatch
):
    original_write = DataFrameWriter.parquet
    writes = []

    def spy_write(writer, path, **options):
        original_write(writer, path, **options)
        if "/student_vle" in path:
            writes.append(
                (options.get("partitionBy"), spark.read.parquet(path).count())
            )

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    summary = (
        governance.retention_purge(spark, data_dir, str(tmp_path))
        .filter("table_name = 'student_vle'")
        .first()
    )
    assert (
        writes == [(None, summary.rows_kept), (None, summary.rows_deleted)]
        and summary.rows_deleted > 0
    )
