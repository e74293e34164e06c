"""Training pipeline: split, tune, fit thresholds, audit, explain, and register the best model in Staging."""

from collections.abc import Mapping
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame

from staycourse.columns import LEARNER_RUN_KEYS, TARGET
from staycourse.evaluation.curves import curve_metrics, ranking_quality, score_curve
from staycourse.explain.cases import describe_cases
from staycourse.explain.contributions import importance
from staycourse.fairness.mitigation import compare_mitigations, fit_mitigations
from staycourse.fairness.report import fairness_audit
from staycourse.functions.sql import literal
from staycourse.modelling.baselines import baseline_scores, flag_metrics
from staycourse.modelling.fair_training import reweighted_scores
from staycourse.modelling.fitting import MAX_FIT_ROWS, Trainer
from staycourse.modelling.registry import ModelRegistry, ModelVersion
from staycourse.modelling.scoring import (
    contribution_unit,
    with_contributions,
    with_outcome,
)
from staycourse.modelling.search import QUICK_TRIAL_COUNTS, search
from staycourse.modelling.sensitivity import missing_evidence, compute_noise_sensitivity
from staycourse.modelling.splits import (
    HOLDOUT_FILTER,
    TRAINING_FILTER,
    require_disjoint_learners,
    with_folds,
)
from staycourse.modelling.validation import out_of_time, seed_stability
from staycourse.plans.inputs import ModellingData
from staycourse.policy import CAPACITY, SEED
from staycourse.runtime import run_concurrently, materialize
from staycourse.sources.reports import records
from staycourse.sources.workspace import Workspace


@dataclass(frozen=True)
class TrainingResult:
    """The registered version and per-row scores: out-of-fold for training rows, from the refitted model for holdout rows."""

    version: ModelVersion
    scores: DataFrame


def _compare_reweighted_model(
    trainer: Trainer, capacity: float, seed: int
) -> list[dict]:
    holdout_df = with_outcome(
        reweighted_scores(trainer, capacity=capacity, seed=seed).filter(HOLDOUT_FILTER)
    )
    roc_auc = (
        ranking_quality(holdout_df.withColumnRenamed("fair_score", "risk_score"), [])
        .first()
        .roc_auc
    )
    comparison = records(
        compare_mitigations(holdout_df, {"reweighted_training": "double(flagged)"})
    )
    return [{**metrics, "roc_auc": roc_auc} for metrics in comparison]


def run_training(
    workspace: Workspace,
    data: ModellingData,
    trial_counts: Mapping[str, int] = QUICK_TRIAL_COUNTS,
    capacity: float = CAPACITY,
    seed: int = SEED,
    max_fit_rows: int = MAX_FIT_ROWS,
) -> TrainingResult:
    """Train, evaluate and register a model. Holdout rows never affect fitting, model selection or thresholds."""
    spark = workspace.spark
    split_df = with_folds(data.frame, seed=seed)
    trainer = Trainer.for_tuning(split_df, max_fit_rows)
    fit_results = run_concurrently(
        spark,
        {
            "search": lambda: search(workspace, trainer, trial_counts, capacity, seed),
            "disjoint": lambda: require_disjoint_learners(split_df),
            "baselines": lambda: records(
                flag_metrics(
                    baseline_scores(trainer, capacity, seed).filter(HOLDOUT_FILTER),
                    "baseline",
                ),
                "baseline",
            ),
            "reweighted": lambda: _compare_reweighted_model(trainer, capacity, seed),
        },
    )
    search_result = fit_results["search"]
    model = search_result.model
    training_df = with_outcome(search_result.training_scores)
    eval_inputs = run_concurrently(
        spark,
        {
            "rules": lambda: fit_mitigations(training_df, capacity),
            "holdout": lambda: materialize(
                with_outcome(with_contributions(split_df.filter(HOLDOUT_FILTER), model))
            ),
        },
    )
    thresholds = eval_inputs["rules"].thresholds
    holdout_df = eval_inputs["holdout"]
    threshold = thresholds.single
    window_days = data.window_days
    eval_results = run_concurrently(
        spark,
        {
            "out_of_time": lambda: out_of_time(
                data.frame, search_result.recipe, capacity
            )[1],
            "seed_stability": lambda: seed_stability(trainer, search_result.recipe),
            "input_noise": lambda: records(
                compute_noise_sensitivity(
                    holdout_df, model, threshold, window_days=window_days
                ),
                "noise_percent",
            ),
            "missing_evidence": lambda: records(
                missing_evidence(holdout_df, model, threshold), "scenario"
            ),
            "holdout": lambda: records(
                curve_metrics(score_curve(holdout_df), threshold)
            )[0],
            "fairness": lambda: fairness_audit(holdout_df, thresholds),
            "mitigations": lambda: records(
                compare_mitigations(holdout_df, eval_inputs["rules"].chances())
            ),
            "global_importance": lambda: records(importance(holdout_df, top=15)),
            "example_cases": lambda: describe_cases(
                holdout_df,
                split_df.filter(TRAINING_FILTER),
                model,
                threshold,
                window_days,
            ),
        },
    )

    version = ModelRegistry(workspace).register(
        model,
        thresholds,
        target=TARGET,
        capacity=capacity,
        recipe=asdict(search_result.recipe),
        gate=eval_results["fairness"]["after"]["gate"],
        **data.origin(),
    )

    def select_results(*names: str) -> dict:
        return {name: eval_results[name] for name in names}

    metadata = {
        "model": version.identity(),
        "thresholds": asdict(thresholds),
        **data.origin(),
    }
    metrics = {
        "frame_rows": data.rows,
        "holdout": eval_results["holdout"],
        "baselines": fit_results["baselines"],
        "candidates": search_result.families,
        "sensitivity": select_results(
            "input_noise", "missing_evidence", "out_of_time", "seed_stability"
        ),
    }
    workspace.write_report("metrics", metadata | metrics)
    comparison = eval_results["mitigations"] + fit_results["reweighted"]
    workspace.write_report(
        "fairness", metadata | eval_results["fairness"] | {"comparison": comparison}
    )
    unit = {"contribution_unit": contribution_unit(model)}
    workspace.write_report(
        "explanations",
        metadata | unit | select_results("global_importance", "example_cases"),
    )

    common_columns = [*LEARNER_RUN_KEYS, "gender", TARGET]
    scores_df = training_df.selectExpr(
        *common_columns, "false AS is_holdout", "risk_score"
    ).unionByName(holdout_df.select(*common_columns, "is_holdout", "risk_score"))
    predictions_df = scores_df.selectExpr(
        *common_columns,
        "is_holdout",
        f"{literal(model.algorithm)} AS algorithm",
        "risk_score",
        f"{thresholds.single_flag()} AS flagged",
        f"{thresholds.mitigated_flag()} AS flagged_mitigated",
    )
    return TrainingResult(version, predictions_df)
