from fractions import Fraction

import numpy as np
import pytest

from staycourse.columns import PROTECTED_ATTRIBUTES
from staycourse.fairness.groups import (
    attribute_summary,
    gate,
    group_rates,
    evaluate_fairness_gate,
)
from staycourse.fairness.mitigation import fit_mitigations, group_curves, recall_parity
from staycourse.fairness.power import power_check
from staycourse.modelling.registry import ModelRegistry
from staycourse.policy import DEPLOYED_THRESHOLDS
from staycourse.queries.common import load_holdout_outcomes, training_scores
from staycourse.queries.fairness import mitigation_comparison, release_gate
from staycourse.runtime import create_local_df
from staycourse.sources.workspace import Workspace
from tests.support import assert_matches_sql, assert_same_rows, make_data_dir


def make_group_rates_df(spark, groups):
    rows = [
        ("rule", attribute, str(n), 2 * positives, positives, flagged, flagged)
        for n, (attribute, positives, flagged) in enumerate(groups)
    ]
    counts_schema = (
        "learners bigint, positives bigint, flagged bigint, flagged_positives bigint"
    )
    return group_rates(
        create_local_df(
            spark,
            rows,
            f"decision_rule string, attribute string, group_name string, {counts_schema}",
        )
    )


def find_best_threshold_pair(roc_points, recall):
    """Search all threshold pairs and return the lowest false-positive rate at `recall` and the widest pair achieving it."""
    candidates = []
    for strict, low_tpr, low_fpr in roc_points:
        for loose, high_tpr, high_fpr in roc_points:
            if low_tpr < recall < high_tpr or (low_tpr == recall and strict == loose):
                weight = (
                    (recall - low_tpr) / (high_tpr - low_tpr)
                    if high_tpr > low_tpr
                    else 0
                )
                candidates.append(
                    (
                        low_fpr + weight * (high_fpr - low_fpr),
                        low_tpr - high_tpr,
                        strict,
                        loose,
                        weight,
                    )
                )
    fpr, _, *rule = min(candidates)
    return fpr, *rule


@pytest.mark.parametrize("seed", [0, 1])
def test_recall_parity_matches_exhaustive_search(sliced_spark, seed):
    rng = np.random.default_rng(seed)
    groups = {
        name: [
            (score, bool(rng.random() < 0.2 + 0.6 * score))
            for score in rng.random(size).round(1).tolist()
        ]
        for name, size in (("F", 90), ("M", 60), (None, 12))
    }
    rows = [(name, *row) for name, members in groups.items() for row in members] + [
        ("one class", 0.4, True)
    ]
    scored_df = create_local_df(
        sliced_spark, rows, "gender string, risk_score double, positive boolean"
    )

    def compute_roc_points(members):
        def compute_flag_rate(threshold, outcome):
            flags = [
                score >= threshold for score, positive in members if positive == outcome
            ]
            return Fraction(sum(flags), len(flags))

        return [
            (cutoff, compute_flag_rate(cutoff, True), compute_flag_rate(cutoff, False))
            for cutoff in {2.0, *(score for score, _ in members)}
        ]

    curves = {name: compute_roc_points(members) for name, members in groups.items()}

    def compute_youden_index(recall):
        return (
            recall
            - sum(
                len(groups[name]) * find_best_threshold_pair(curve, recall)[0]
                for name, curve in curves.items()
            )
            / 162
        )

    target_recall = max(
        (Fraction(step, 1000) for step in range(1001)), key=compute_youden_index
    )
    expected = [
        (
            name or "Missing",
            *map(
                float, (target_recall, *find_best_threshold_pair(curve, target_recall))
            ),
        )
        for name, curve in curves.items()
    ]
    assert_same_rows(recall_parity(group_curves(scored_df)).collect(), expected)


def test_threshold_mitigations_match_sql_and_reduce_recall_gap(spark, odd_dir):
    comparison_df = mitigation_comparison(spark, odd_dir)
    assert_matches_sql(
        comparison_df.where("mitigation != 'recall_parity'"),
        "mitigated_flag_quality",
        odd_dir,
    )
    gaps = {row.mitigation: row.gender_recall_gap for row in comparison_df.collect()}
    assert max(gaps["equal_opportunity"], gaps["recall_parity"]) < gaps["none"] / 2


def test_randomised_decisions_reach_target_recall(spark, odd_dir):
    training_df = training_scores(spark, odd_dir)
    mitigations = fit_mitigations(training_df)
    decisions = mitigations.decide(
        training_df.where("positive"), ["score_id"]
    ).toPandas()
    recalls = decisions.groupby("group_name").mean().loc[["F", "M"]]
    assert recalls["flagged_recall_parity"].to_numpy() == pytest.approx(
        mitigations.parity[0].target_recall, abs=0.01
    )
    assert (
        np.ptp(recalls["flagged_equal_opportunity"])
        < 0.02
        < np.ptp(recalls["flagged_none"])
    )


def test_gate_selects_rule_by_gated_group_count(spark):
    groups = [
        ("two", 200, 100),
        ("two", 200, 108),
        ("two", 99, 0),
        ("wide", 100, 50),
        ("wide", 100, 57),
    ]
    groups += [
        ("many", 100, 45),
        ("many", 100, 50),
        ("many", 100, 57),
        ("lone", 500, 250),
        *3 * [("none", 100, 0)],
    ]
    result_df = gate(attribute_summary(make_group_rates_df(spark, groups))).select(
        "attribute", "gate_rule", "passed"
    )
    expected = [
        ("two", "recall_gap", True),
        ("wide", "recall_gap", False),
        ("lone", "recall_gap", False),
    ]
    assert_same_rows(
        result_df.collect(),
        [*expected, ("many", "chi_square", True), ("none", "chi_square", False)],
    )


def test_gate_fails_every_attribute_on_empty_input(spark, data_dir):
    result_df = evaluate_fairness_gate(
        load_holdout_outcomes(spark, data_dir).limit(0), DEPLOYED_THRESHOLDS
    )
    assert_same_rows(
        result_df.select("attribute", "released").collect(),
        [(name, False) for name in PROTECTED_ATTRIBUTES],
    )


def test_comparison_uses_expected_metrics_for_randomised_rule(spark, odd_dir):
    mitigations = fit_mitigations(training_scores(spark, odd_dir))
    rules = {rule.group_name: rule for rule in mitigations.parity}

    def compute_flag_probability(gender, score):
        if (rule := rules.get(gender or "Missing")) is None:
            return float(score >= mitigations.thresholds.single)
        return (
            1.0
            if score >= rule.strict_threshold
            else rule.loose_weight * (score >= rule.loose_threshold)
        )

    holdout = (
        load_holdout_outcomes(spark, odd_dir)
        .select("gender", "risk_score", "positive")
        .toPandas()
    )
    holdout["chance"] = list(
        map(compute_flag_probability, holdout["gender"], holdout["risk_score"])
    )
    positives = holdout[holdout["positive"]]
    recalls = (
        positives.groupby("gender", dropna=False)["chance"]
        .agg(["mean", "size"])
        .query("size >= 100")["mean"]
    )
    expected = (
        holdout["chance"].mean(),
        positives["chance"].mean(),
        positives["chance"].sum() / holdout["chance"].sum(),
    )
    actual = (
        mitigation_comparison(spark, odd_dir)
        .where("mitigation = 'recall_parity'")
        .first()
    )
    assert actual[1:5] == pytest.approx((*expected, np.ptp(recalls)))


@pytest.mark.parametrize(
    "flagged_men, stage, failing",
    [(100, "Production", []), (60, "Staging", ["gender"])],
)
def test_gate_records_stage_only_for_evaluated_model(
    spark, deployed, tmp_path, flagged_men, stage, failing
):
    history_df = spark.range(400).selectExpr(
        "true AS is_holdout",
        "true AS non_completion",
        "if(id < 200, 'F', 'M') AS gender",
        f"if(id % 200 < if(id < 200, 100, {flagged_men}), 0.9D, 0.1D) AS risk_score",
        *(f"string(id % 2) AS {attribute}" for attribute in PROTECTED_ATTRIBUTES[1:]),
    )
    registry = ModelRegistry(Workspace(spark, tmp_path / "out"))
    for _ in range(2):
        registry.register(deployed.model, deployed.thresholds)
    registry.archive(1, "retired")
    release_gate(
        spark, make_data_dir(tmp_path, score_history=history_df), str(tmp_path / "out")
    )
    (record,) = registry.stage_history("score_history")
    assert (record["stage"], record["failing_attributes"]) == (stage, failing)
    assert [registry.load(version).stage for version in registry.versions()] == [
        "Archived",
        "Staging",
    ]


def test_power_check_is_deterministic_and_approximates_larger_simulation(spark):
    sizes = np.array([100, 400, 900, 2_000])
    groups = [
        *(("many", int(n), int(n) * 2 // 5) for n in sizes),
        ("many", 5, 5),
        ("few", 100, 1),
        ("tiny", 3, 1),
    ]
    rates_df = make_group_rates_df(spark, groups)
    actual, repartitioned = (
        {row[1]: row[2:] for row in power_check(df).collect()}
        for df in (rates_df, rates_df.repartition(3))
    )
    gaps = np.ptp(
        np.random.default_rng(9).binomial(sizes, 0.4, (200_000, 4)) / sizes, axis=1
    )
    group_count, recall, median, p95, pass_rate = actual["many"]
    assert actual == repartitioned and (group_count, recall) == (4, 0.4)
    assert [(gaps <= median).mean(), (gaps <= 0.05).mean()] == pytest.approx(
        [0.5, pass_rate], abs=0.03
    )
    assert (gaps <= p95).mean() == pytest.approx(0.95, abs=0.012)
    assert (actual["few"], actual["tiny"]) == (
        (1, 0.01, None, None, None),
        (0, None, None, None, None),
    )
