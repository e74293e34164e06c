"""Retraining: refit the champion's model spec on current data and evaluate the challenger without promoting it."""

from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame

from staycourse.columns import LEARNER_RUN_KEYS, TARGET
from staycourse.evaluation.curves import curve_metrics, score_curve
from staycourse.fairness.groups import evaluate_fairness_gate
from staycourse.fairness.mitigation import fit_thresholds
from staycourse.modelling.fitting import ModelSpec, Trainer, build_fold_specs
from staycourse.modelling.registry import (
    ModelRegistry,
    ModelVersion,
    failing_attributes,
)
from staycourse.modelling.scoring import with_outcome, with_scores
from staycourse.modelling.splits import HOLDOUT_FILTER, TRAINING_FILTER, with_folds
from staycourse.monitoring.challenger import MODEL_ROLES, decide
from staycourse.plans.inputs import ModellingData
from staycourse.policy import CAPACITY, SEED, Thresholds
from staycourse.runtime import run_concurrently, records_to_df, materialize
from staycourse.sources.reports import records
from staycourse.sources.workspace import Workspace

_DECISION_COLUMNS = ("gate_pass", "registered", "eligible")
_COMPARISON_SCHEMA = "champion_auc double, challenger_auc double, champion_recall double, challenger_recall double, gate_pass boolean"
_RESULT_SCHEMA = (
    "model_role string, frame_rows bigint, holdout_rows bigint, threshold double, roc_auc double, recall double,"
    " flag_rate double, gate_pass boolean, registered boolean, eligible boolean"
)


def get_model_config(champion: ModelVersion, seed: int = SEED) -> ModelSpec:
    """Return the registered model spec, falling back to boosted trees with the champion's tree count and depth."""
    if saved_spec := champion.metadata.get("recipe"):
        return ModelSpec(
            **{**saved_spec, "inputs": tuple(saved_spec["inputs"]), "seed": seed}
        )
    tree_params = {
        "maxIter": champion.model.tree_count,
        "maxDepth": champion.model.depth,
    }
    return ModelSpec(
        "boosted_trees",
        {**tree_params, "subsamplingRate": 0.8, "minInstancesPerNode": 40},
        seed=seed,
    )


def run_retraining(
    workspace: Workspace,
    data: ModellingData,
    champion: ModelVersion,
    reason: str,
    capacity: float = CAPACITY,
    seed: int = SEED,
) -> DataFrame:
    """Return one result row per model. A passing challenger is registered in Staging; the champion is never modified."""
    spark = workspace.spark
    spec = get_model_config(champion, seed)
    split_df = with_folds(data.frame, seed=seed)
    trainer = Trainer(split_df)
    fitted_models = trainer.fit_many(
        {
            **build_fold_specs({"challenger": spec}, "inner_fold"),
            "whole": (spec, TRAINING_FILTER),
        }
    )
    final_model = fitted_models.pop("whole")

    def fit_challenger_thresholds() -> Thresholds:
        out_of_fold_df = trainer.held_out_scores(
            fitted_models, "inner_fold", ["gender", TARGET]
        )
        return fit_thresholds(with_outcome(materialize(out_of_fold_df)), capacity)

    artifacts = run_concurrently(
        spark,
        {
            "thresholds": fit_challenger_thresholds,
            "model": lambda: final_model.portable(spark),
        },
    )
    challenger = ModelVersion(**artifacts)

    holdout_df = with_outcome(split_df.filter(HOLDOUT_FILTER))
    versions = dict(zip(MODEL_ROLES, (champion, challenger)))
    for role, version in versions.items():
        holdout_df = with_scores(holdout_df, version.model).withColumnRenamed(
            "risk_score", f"{role}_score"
        )
    holdout_df = materialize(holdout_df)
    scores_by_role = {
        role: holdout_df.withColumnRenamed(f"{role}_score", "risk_score")
        for role in MODEL_ROLES
    }

    def compute_metrics(role: str) -> dict:
        return records(
            curve_metrics(
                score_curve(scores_by_role[role]), versions[role].thresholds.single
            )
        )[0]

    def evaluate_challenger_fairness() -> list[dict]:
        return records(
            evaluate_fairness_gate(scores_by_role["challenger"], challenger.thresholds),
            "attribute",
        )

    with workspace.stage("retrain") as stage:
        scores_df = holdout_df.select(
            *LEARNER_RUN_KEYS, TARGET, *(f"{role}_score" for role in MODEL_ROLES)
        )
        jobs = {
            "gate": evaluate_challenger_fairness,
            "scores": partial(stage.write, "scores/retraining_holdout", scores_df),
        }
        results = run_concurrently(
            spark, jobs | {role: partial(compute_metrics, role) for role in MODEL_ROLES}
        )

    comparison = {"gate_pass": not failing_attributes(results["gate"])}
    for role in MODEL_ROLES:
        comparison |= {
            f"{role}_auc": results[role]["roc_auc"],
            f"{role}_recall": results[role]["recall"],
        }
    decision = records(decide(records_to_df(spark, [comparison], _COMPARISON_SCHEMA)))[
        0
    ]

    metadata = {
        "reason": reason,
        "capacity": capacity,
        "gate": results["gate"],
        **data.origin(),
    }
    if decision["registered"]:
        registered_version = ModelRegistry(workspace).register(
            challenger.model,
            challenger.thresholds,
            role="challenger",
            recipe=asdict(spec),
            **metadata,
        )
        decision["registered_as"] = registered_version.identity()
    model_reports = {
        role: {**results[role], "thresholds": asdict(version.thresholds)}
        for role, version in versions.items()
    }
    workspace.write_report(
        "retraining_decision", {**metadata, **model_reports, "decision": decision}
    )

    decisions_by_role = {
        "champion": dict.fromkeys(_DECISION_COLUMNS),
        "challenger": {name: decision[name] for name in _DECISION_COLUMNS},
    }
    result_rows = (
        {
            "model_role": role,
            "frame_rows": data.rows,
            "holdout_rows": results[role]["learners"],
        }
        | results[role]
        | decisions_by_role[role]
        for role in MODEL_ROLES
    )
    return records_to_df(spark, result_rows, _RESULT_SCHEMA)
