"""End-to-end CLI tests of the model lifecycle. Each job reads the output of earlier jobs."""

import json

import pytest

from staycourse.cli import main
from staycourse.columns import LEARNER_RUN_KEYS, PROTECTED_ATTRIBUTES, TARGET
from staycourse.explain.cases import example_cases, find_illustrative_case
from staycourse.modelling.registry import ModelRegistry
from staycourse.modelling.scoring import with_contributions
from staycourse.plans.inputs import ATTRIBUTES, ModellingData
from staycourse.plans.training import run_training
from staycourse.preparation.privacy import SALT_ENV_VAR
from staycourse.queries import common
from staycourse.queries.modelling import candidate_comparison
from staycourse.queries.monitoring import worked_examples
from staycourse.runtime import materialize
from staycourse.serving.store import STORE_FOLDER, ExplanationStore
from staycourse.sources.workspace import Workspace
from tests.odd_rows import VALID_REQUEST
from tests.support import get_data_dir, pairwise_auc, predict_risk_scores, write_cohort

pytestmark = pytest.mark.slow


@pytest.fixture(scope="module")
def workspace(spark, data_dir, tmp_path_factory):
    workspace = Workspace(spark, tmp_path_factory.mktemp("workspace"))
    assert run(workspace, "prepare", "--data", data_dir) == 0
    return workspace


@pytest.fixture(scope="module")
def data(workspace):
    return ModellingData.from_release(workspace)


@pytest.fixture(scope="module")
def training(workspace, data):
    return run_training(workspace, data)


def run(workspace, *args):
    return main([*args, "--workspace", workspace.root])


def test_prepare_fails_without_salt(spark, data_dir, capsys, monkeypatch):
    monkeypatch.delenv(SALT_ENV_VAR)
    assert run(Workspace(spark), "prepare", "--data", data_dir) == 1
    assert "salt" in capsys.readouterr().err


def test_release_fingerprint_matches_source_data(spark, data_dir, data):
    assert (
        data.fingerprint
        == ModellingData.of(
            common.frame(spark, data_dir, attributes=ATTRIBUTES)
        ).fingerprint
    )


def test_training_saves_best_model_and_writes_reports(workspace, data, training):
    scored = training.scores.toPandas().merge(data.frame.toPandas())
    holdout = scored[scored["is_holdout"]]
    train = scored[~scored["is_holdout"]]
    saved_version = ModelRegistry(workspace).load(1)
    metrics = workspace.read_report("metrics")
    assert (
        len(scored) == data.rows
        and saved_version.metadata["data_fingerprint"] == data.fingerprint
    )
    assert training.version.stage == "Staging"
    assert holdout["risk_score"].to_numpy() == pytest.approx(
        predict_risk_scores(saved_version.model, holdout)
    )
    assert saved_version.thresholds.single == pytest.approx(
        train["risk_score"].quantile(0.75)
    )
    auc = pairwise_auc(holdout["risk_score"], holdout[TARGET])
    assert 0.75 < auc == pytest.approx(metrics["holdout"]["roc_auc"], abs=1e-6)

    recalls = train[train[TARGET] == 1].groupby("gender")["flagged_mitigated"].mean()
    assert recalls["F"] == pytest.approx(recalls["M"], abs=0.01)
    assert train["flagged_mitigated"].mean() == pytest.approx(0.25, abs=0.005)

    candidates = metrics["candidates"]
    assert (
        max(candidates, key=lambda candidate: candidate["cv_ap"])["algorithm"]
        == saved_version.model.algorithm
    )
    assert len(candidates) == 3 and all(
        min(candidate["cv_auc"], candidate["holdout_auc"]) > 0.72
        for candidate in candidates
    )
    assert all(
        0.15
        < candidate["flag_rate"]
        < 0.35
        < candidate["recall"]
        < candidate["flag_precision"]
        for candidate in candidates
    )
    selected = next(candidate for candidate in candidates if candidate["selected"])
    assert selected["threshold"] == pytest.approx(
        saved_version.thresholds.single, abs=1e-6
    )
    assert selected["recall"] == pytest.approx(
        holdout[holdout[TARGET] == 1]["flagged"].mean(), abs=1e-6
    )
    assert [fit["seed"] for fit in metrics["sensitivity"]["seed_stability"]] == [
        1,
        7,
        2024,
    ]
    assert (
        len(workspace.read_report("fairness")["comparison"])
        == len(metrics["baselines"])
        == 4
    )
    assert len(workspace.read_report("explanations")["example_cases"]) == 3


def test_release_promotes_model_only_if_fairness_gate_passed(workspace, training):
    passed = workspace.read_report("fairness")["gate_passed"]
    assert run(workspace, "release", "1") == (0 if passed else 1)
    assert ModelRegistry(workspace).load(1).stage == (
        "Production" if passed else "Staging"
    )


def test_monitor_job_is_idempotent(workspace, training):
    reports = []
    for _ in range(2):
        assert run(workspace, "monitor") == 0
        reports.append(workspace.read_report("monitoring") | {"generated_utc": None})
    assert reports[0] == reports[1] and "learner_key" not in json.dumps(reports[0])
    assert reports[0]["validation"]["out_of_time"]["roc_auc"] > 0.7
    assert [len(batch["input_drift"]) for batch in reports[0]["batches"]] == 4 * [20]
    for batch in reports[0]["batches"]:
        gender_groups = [
            group
            for group in batch["groups"]["single"]
            if group["attribute"] == "gender"
        ]
        assert sum(group["learners"] for group in gender_groups) == batch["learners"]
    total_learners = sum(batch["learners"] for batch in reports[0]["batches"])
    assert total_learners == reports[0]["validation"]["holdout"]["learners"]


def test_dashboard_limits_learner_level_output_to_three_examples(workspace, training):
    assert run(workspace, "segment") == 0 == run(workspace, "dashboard")
    reports = {
        name: workspace.read_report(f"dashboard/{name}")
        for name in ("summary", "drivers", "segments", "cohort")
    }
    examples = workspace.read_report("dashboard/examples")
    assert "learner_key" not in json.dumps(reports)
    assert len(examples) == 3 and not any(
        attribute in json.dumps(examples) for attribute in PROTECTED_ATTRIBUTES
    )
    assert (
        len(reports["summary"]["capacity_curve"]) == 56
        and len(reports["segments"]["summary"]) == 4
    )
    assert set(reports["segments"]["descriptions"]) == set(
        reports["segments"]["model"]["centres"]
    )
    assert list(reports["segments"]["model"]["silhouettes"]) == ["3", "4", "5"]
    fairness = workspace.read_report("dashboard/fairness")
    assert (
        fairness["report"]["after"]["gate"]
        == workspace.read_report("fairness")["after"]["gate"]
    )
    histograms = fairness["histograms"]
    histogram_total = sum(
        sum(histogram["learners_by_bin"].values()) for histogram in histograms
    )
    assert (
        histogram_total
        == len(PROTECTED_ATTRIBUTES) * reports["summary"]["headline"]["learners"]
    )


def test_cohort_can_be_scored_ranked_and_looked_up(
    spark, workspace, training, tmp_path, capsys
):
    cohort_path = write_cohort(tmp_path, [VALID_REQUEST])
    assert (
        run(workspace, "score", "--cohort", cohort_path)
        == 0
        == run(workspace, "caseload", "--cohort", cohort_path)
    )
    record = (
        ExplanationStore(spark, workspace.path(STORE_FOLDER)).records.read().first()
    )
    capsys.readouterr()
    assert run(workspace, "lookup", record.explanation_id) == 0
    assert str(record.risk_score) in capsys.readouterr().out


def test_whatif_applies_user_supplied_changes(workspace, training, tmp_path):
    cohort_path = write_cohort(
        tmp_path,
        [VALID_REQUEST | {"learner_ref": ref} for ref in ("coached", "left alone")],
    )
    (tmp_path / "changes.csv").write_text("learner_ref,mean_score_by_30\ncoached,100\n")
    assert (
        run(
            workspace,
            "whatif",
            "--cohort",
            cohort_path,
            "--changes",
            str(tmp_path / "changes.csv"),
        )
        == 0
    )
    rows = {
        row.learner_ref: row
        for row in workspace.table("results/what_if").read().collect()
    }
    assert (
        rows["coached"].new_risk
        < rows["coached"].actual_risk
        == pytest.approx(rows["left alone"].new_risk)
    )


def test_retraining_on_same_data_registers_equivalent_challenger_and_keeps_champion(
    workspace, training
):
    assert run(workspace, "retrain", "--reason", "yearly refresh") == 0
    report = workspace.read_report("retraining_decision")
    registry = ModelRegistry(workspace)
    assert report["reason"] == "yearly refresh" and report["decision"]["registered"]
    assert report["challenger"]["roc_auc"] == pytest.approx(
        report["champion"]["roc_auc"], abs=1e-3
    )
    assert (registry.load(2).stage, registry.champion().version) == ("Staging", 1)


def test_dashboard_worked_examples_match_published_tables(
    spark, data_dir, deployed, tmp_path
):
    examples = worked_examples(spark, data_dir, str(tmp_path)).toPandas()
    published = ModellingData.from_release(Workspace(spark, tmp_path))
    explained_df = materialize(with_contributions(published.frame, deployed.model))
    flagged_case = find_illustrative_case(
        explained_df, deployed.model, deployed.thresholds.single
    ).first()
    cases_by_name = {
        row.case_name: row
        for row in example_cases(explained_df, deployed.thresholds.single).collect()
    }
    assert len(examples) == 18
    for name, reasons in examples.groupby("case_name"):
        case, actual = (
            flagged_case if name == "flagged" else cases_by_name[name]
        ), reasons.iloc[0]
        source_row = explained_df.where(
            " AND ".join(f"{column} = '{case[column]}'" for column in LEARNER_RUN_KEYS)
        ).first()
        top_contributions = sorted(
            source_row.contributions.asDict().items(), key=lambda item: -abs(item[1])
        )[:6]
        assert list(zip(reasons["feature"], reasons["contribution"])) == [
            (feature, round(value, 6)) for feature, value in top_contributions
        ]
        assert (actual["learner_key"], actual["risk_score"]) == (
            case.learner_key,
            round(case.risk_score, 6),
        )
        assert actual["story"].endswith(
            "; did not complete" if source_row[TARGET] else "; completed"
        )
    with_counterfactual = examples.dropna(subset="counterfactual_risk")
    assert (
        set(with_counterfactual["story"]) == {"Flagged; did not complete"}
        and len(with_counterfactual) == 6
    )
    assert set(with_counterfactual["counterfactual_risk"]) == {
        round(flagged_case.new_risk, 6)
    }


def test_candidate_comparison_uses_per_algorithm_thresholds(spark, tmp_path):
    comparison = candidate_comparison(
        spark, get_data_dir("sf0.001"), str(tmp_path)
    ).toPandas()
    reported = {
        entry["algorithm"]: entry
        for entry in Workspace(spark, tmp_path).read_report("metrics")["comparison"]
    }
    assert set(comparison.groupby([*LEARNER_RUN_KEYS, "is_holdout"]).size()) == {3}
    for algorithm, scored in comparison.groupby("algorithm"):
        holdout = scored[scored["is_holdout"]]
        threshold = scored[~scored["is_holdout"]]["risk_score"].quantile(0.75)
        expected = {
            "threshold": threshold,
            "flag_rate": holdout["flagged"].mean(),
            "recall": holdout[holdout[TARGET] == 1]["flagged"].mean(),
            "flag_precision": holdout[holdout["flagged"]][TARGET].mean(),
            "roc_auc": pairwise_auc(holdout["risk_score"], holdout[TARGET]),
        }
        assert scored["flagged"].equals(scored["risk_score"] >= scored["threshold"])
        for metrics in (scored.iloc[0], reported[algorithm]):
            assert {name: metrics[name] for name in expected} == pytest.approx(
                expected, abs=1e-6
            )
