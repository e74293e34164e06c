"""Model validation: out-of-fold and out-of-time evaluation, seed stability and target selection."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from staycourse.columns import LABELS, LEARNER_RUN_KEYS, TARGET, WITHDRAWAL_LABEL
from staycourse.evaluation.curves import (
    capacity_threshold,
    curve_metrics,
    ranking_quality,
    score_curve,
)
from staycourse.functions.sql import literal
from staycourse.modelling.fitting import ModelSpec, Trainer
from staycourse.modelling.scoring import with_outcome
from staycourse.modelling.search import compute_fold_statistics
from staycourse.modelling.splits import (
    NUM_FOLDS,
    HOLDOUT_FILTER,
    TRAINING_FILTER,
    before_last_presentation_sql,
    with_folds,
    with_temporal_split,
)
from staycourse.operators.frames import with_columns, union_all
from staycourse.policy import CAPACITY
from staycourse.runtime import run_concurrently, materialize
from staycourse.sources.reports import records

DEFAULT_LOGISTIC_REGRESSION = ModelSpec("logistic_regression", {"regParam": 0.003})
DEFAULT_RANDOM_FOREST = ModelSpec(
    "random_forest", {"numTrees": 200, "maxDepth": 6, "minInstancesPerNode": 10}
)
DEFAULT_BOOSTED_TREES = ModelSpec(
    "boosted_trees",
    {
        "maxIter": 300,
        "maxDepth": 4,
        "stepSize": 0.08,
        "subsamplingRate": 0.8,
        "minInstancesPerNode": 40,
    },
)
# Minimum AUC improvement required for non-completion to replace withdrawal as the target.
MIN_AUC_GAIN = 0.03


def compute_out_of_fold_flags(
    split_df: DataFrame,
    spec: ModelSpec = DEFAULT_LOGISTIC_REGRESSION,
    capacity: float = CAPACITY,
) -> DataFrame:
    """Score each row with a model trained without its learner, and flag rows at or above the capacity threshold."""
    predictions = Trainer(split_df).out_of_fold(
        {0: spec}, "fold", [*LEARNER_RUN_KEYS, TARGET, "fold"]
    )
    scores = materialize(predictions.drop("recipe"))
    threshold = capacity_threshold(score_curve(with_outcome(scores)), capacity)
    return with_columns(
        scores, threshold=literal(threshold), flagged="risk_score >= threshold"
    )


def out_of_time(
    df: DataFrame,
    spec: ModelSpec = DEFAULT_LOGISTIC_REGRESSION,
    capacity: float = CAPACITY,
) -> tuple[DataFrame, dict]:
    """Train on earlier presentations and flag new learners in the latest one. Return the scored rows and metrics."""
    train_filter = before_last_presentation_sql(df)
    train_rows = df.filter(train_filter).count()
    test_df = with_temporal_split(df).filter("split_role = 'test'")
    passthrough_columns = [*LEARNER_RUN_KEYS, TARGET, f"{train_rows}L AS train_rows"]
    if train_rows:
        scores = materialize(
            Trainer(df).fit(spec, train_filter).score(test_df, passthrough_columns)
        )
    else:
        scores = test_df.selectExpr(
            *passthrough_columns, "double(NULL) AS risk_score"
        ).filter("false")
    curve = score_curve(with_outcome(scores))
    threshold = capacity_threshold(curve, capacity)
    metrics = {"train_rows": train_rows, **records(curve_metrics(curve, threshold))[0]}
    return with_columns(scores, flagged=f"risk_score >= {literal(threshold)}"), metrics


def seed_stability(
    trainer: Trainer,
    spec: ModelSpec = DEFAULT_RANDOM_FOREST,
    seeds: Sequence[int] = (1, 7, 2024),
) -> list[dict]:
    """Return holdout metrics for the same model spec trained with each seed."""
    models = trainer.fit_many(
        {seed: (replace(spec, seed=seed), TRAINING_FILTER) for seed in seeds}
    )
    holdout_df = trainer.frame.filter(HOLDOUT_FILTER)
    scored_df = union_all(
        model.score(holdout_df, [f"{seed} AS seed", TARGET])
        for seed, model in models.items()
    )
    runs = records(ranking_quality(with_outcome(scored_df), ["seed"]), "seed")
    aucs = [run["roc_auc"] for run in runs if run["roc_auc"] is not None]
    return [
        {**run, "auc_spread": max(aucs) - min(aucs) if aucs else None} for run in runs
    ]


def choose_target(df: DataFrame, spec: ModelSpec = DEFAULT_BOOSTED_TREES) -> list[dict]:
    """Cross-validate an untuned model with early stopping on both labels, and mark one as ``chosen``."""

    def evaluate_label(label: str) -> dict:
        trainer = Trainer(
            with_folds(df, label, spec.seed),
            [f"fold != {fold}" for fold in range(NUM_FOLDS)],
        )
        converged_spec = trainer.stopped_early(replace(spec, label=label), "true")
        scores = trainer.out_of_fold({label: converged_spec}, "fold", ["fold", label])
        fold_metrics = records(
            ranking_quality(with_outcome(scores, label), ["fold"]), "fold"
        )
        row_count = sum(fold["learners"] for fold in fold_metrics)
        auc_mean, auc_std = compute_fold_statistics(fold_metrics, "roc_auc")
        base_rate = sum(fold["positives"] for fold in fold_metrics) / row_count
        cv_summary = {
            "auc_mean": auc_mean,
            "auc_std": auc_std,
            "settings": converged_spec.describe(),
        }
        return {
            "target": label,
            "frame_rows": row_count,
            "base_rate": base_rate,
            **cv_summary,
        }

    results = run_concurrently(
        df.sparkSession, {label: partial(evaluate_label, label) for label in LABELS}
    )
    # AUC is undefined for a label with a single class in every fold, so fall back to chance level.
    auc_gain = (results[TARGET]["auc_mean"] or 0.5) - (
        results[WITHDRAWAL_LABEL]["auc_mean"] or 0.5
    )
    chosen_label = TARGET if auc_gain >= MIN_AUC_GAIN else WITHDRAWAL_LABEL
    return [
        {**metrics, "chosen": label == chosen_label}
        for label, metrics in results.items()
    ]
