"""Random hyperparameter search over three model families, cross-validated on learner-grouped training folds."""

import random
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import product
from statistics import fmean, pstdev
from typing import NamedTuple

from pyspark.sql import DataFrame

from staycourse.columns import LEARNER_RUN_KEYS, TARGET
from staycourse.evaluation.curves import curve_metrics, ranking_quality, score_curve
from staycourse.functions.sql import literal
from staycourse.modelling.fitting import ModelSpec, Trainer
from staycourse.modelling.scoring import RiskModel, with_outcome
from staycourse.modelling.splits import HOLDOUT_FILTER, TRAINING_FILTER
from staycourse.operators.frames import with_columns, union_all
from staycourse.operators.quantiles import quantile
from staycourse.policy import CAPACITY, SEED
from staycourse.runtime import run_concurrently, materialize
from staycourse.sources.reports import group_rows_by, records
from staycourse.sources.workspace import Workspace

# Candidate values for each hyperparameter. The slowest family is listed first so that it starts first.
SEARCH_SPACE = {
    "boosted_trees": {
        "maxIter": [200, 400, 700],
        "maxDepth": [2, 3, 4],
        "stepSize": [0.06, 0.1, 0.15],
        "subsamplingRate": [0.6, 0.8],
        "featureSubsetStrategy": ["onethird", "0.7", "all"],
        "minInstancesPerNode": [15, 30, 60],
    },
    "random_forest": {
        "numTrees": [200, 400],
        "maxDepth": [6, 7, 8],
        "minInstancesPerNode": [10, 25, 40],
        "featureSubsetStrategy": ["sqrt", "onethird"],
        "balance_classes": [False, True],
    },
    "logistic_regression": {
        "regParam": [round(10 ** (-step / 2), 6) for step in range(2, 11)],
        "balance_classes": [False, True],
    },
}
# Number of hyperparameter combinations to sample per family.
QUICK_TRIAL_COUNTS = dict.fromkeys(SEARCH_SPACE, 2)
FULL_TRIAL_COUNTS = {
    "boosted_trees": 20,
    "random_forest": 12,
    "logistic_regression": 12,
}
HOLDOUT_METRICS = (
    "flag_rate",
    "recall",
    "flag_precision",
    "roc_auc",
    "average_precision",
)


@dataclass(frozen=True)
class SearchResult:
    """Search output. ``families`` has one summary per family; ``recipe`` and ``model`` come from the best one.

    ``scores`` has every row once per ``algorithm``: scored out of fold for training rows, by the refit for holdout rows.
    """

    families: list[dict]
    recipe: ModelSpec
    model: RiskModel
    scores: DataFrame

    @property
    def training_scores(self) -> DataFrame:
        return self.scores.filter(
            f"{TRAINING_FILTER} AND algorithm = {literal(self.recipe.algorithm)}"
        )


class _TuningResult(NamedTuple):
    recipe: ModelSpec
    model: RiskModel
    scores: DataFrame
    summary: dict
    trials: list[dict]


def sample_model_configs(
    trial_counts: Mapping[str, int], seed: int = SEED
) -> list[ModelSpec]:
    rng, specs = random.Random(seed), []
    for algorithm, count in trial_counts.items():
        if count < 2:
            raise ValueError(f"a search needs at least two settings of {algorithm}")
        param_grid = SEARCH_SPACE[algorithm]
        for values in rng.sample(list(product(*param_grid.values())), count):
            params = dict(zip(param_grid, values))
            balance_classes = params.pop("balance_classes", False)
            specs.append(
                ModelSpec(algorithm, params, balance_classes=balance_classes, seed=seed)
            )
    return specs


def compute_fold_statistics(
    folds: Sequence[Mapping], metric: str
) -> tuple[float | None, float | None]:
    """Return the mean and population standard deviation of a metric over the folds where it is defined."""
    values = [fold[metric] for fold in folds if fold[metric] is not None]
    return (fmean(values), pstdev(values)) if values else (None, None)


def _evaluate_at_capacity(scores_df: DataFrame, capacity: float) -> dict[str, dict]:
    """Derive each family's threshold from its training scores and compute holdout metrics at that threshold."""
    curves_df = score_curve(with_outcome(scores_df), ["is_holdout", "algorithm"])
    thresholds = quantile(
        curves_df.filter(TRAINING_FILTER),
        ["algorithm"],
        "risk_score",
        1 - capacity,
        "learners",
    ).collect()
    metrics_dfs = (
        curve_metrics(
            curves_df.filter(f"{HOLDOUT_FILTER} AND algorithm = {literal(family)}"),
            threshold,
        ).selectExpr(f"{literal(family)} AS algorithm", "threshold", *HOLDOUT_METRICS)
        for family, threshold in thresholds
    )
    return {
        metrics["algorithm"]: metrics for metrics in records(union_all(metrics_dfs))
    }


def search(
    workspace: Workspace,
    trainer: Trainer,
    trial_counts: Mapping[str, int] = QUICK_TRIAL_COUNTS,
    capacity: float = CAPACITY,
    seed: int = SEED,
) -> SearchResult:
    """Tune each family by average precision and select the best. The holdout set is used for reporting only."""
    spark = workspace.spark
    sampled_specs = sample_model_configs(trial_counts, seed)
    keep_cols = [*LEARNER_RUN_KEYS, "gender", TARGET, "is_holdout"]

    def cross_validate(trial_id: int) -> tuple[ModelSpec, DataFrame]:
        spec = trainer.stopped_early(sampled_specs[trial_id], TRAINING_FILTER)
        return spec, materialize(
            trainer.out_of_fold(
                {trial_id: spec}, "inner_fold", [*keep_cols, "inner_fold"]
            )
        )

    def tune(family: str) -> _TuningResult:
        trial_ids = [
            trial_id
            for trial_id, spec in enumerate(sampled_specs)
            if spec.algorithm == family
        ]
        cv_results = run_concurrently(
            spark,
            {trial_id: partial(cross_validate, trial_id) for trial_id in trial_ids},
        )
        specs = {trial_id: spec for trial_id, (spec, _) in cv_results.items()}
        out_of_fold_df = union_all(scores_df for _, scores_df in cv_results.values())
        fold_metrics = records(
            ranking_quality(with_outcome(out_of_fold_df), ["recipe", "inner_fold"]),
            "recipe",
            "inner_fold",
        )
        folds_by_trial = group_rows_by(fold_metrics, "recipe")
        best_id = max(
            specs,
            key=lambda trial_id: compute_fold_statistics(
                folds_by_trial[trial_id], "average_precision"
            )[0]
            or 0,
        )

        refit_model = trainer.fit(specs[best_id], TRAINING_FILTER)
        model = refit_model.portable(spark)
        path = workspace.path(
            f"models/candidates/{workspace.audit.run_id}/{family}.json"
        )
        workspace.files.write_json(path, model.parameters())
        holdout_df = materialize(
            refit_model.score(trainer.frame.filter(HOLDOUT_FILTER), keep_cols)
        )
        scores_df = holdout_df.union(
            out_of_fold_df.filter(f"recipe = {best_id}").select(holdout_df.columns)
        )
        summary = {
            "algorithm": family,
            "settings_tried": trial_counts[family],
            "best_settings": specs[best_id].describe(),
            **dict(
                zip(
                    ("cv_ap", "cv_ap_std"),
                    compute_fold_statistics(
                        folds_by_trial[best_id], "average_precision"
                    ),
                )
            ),
            **dict(
                zip(
                    ("cv_auc", "cv_auc_std"),
                    compute_fold_statistics(folds_by_trial[best_id], "roc_auc"),
                )
            ),
        }
        trials = [
            {"algorithm": family, "settings": specs[row["recipe"]].describe(), **row}
            for row in fold_metrics
        ]
        return _TuningResult(
            specs[best_id],
            model,
            with_columns(scores_df, algorithm=literal(family)),
            summary,
            trials,
        )

    results = run_concurrently(
        spark, {family: partial(tune, family) for family in trial_counts}
    )
    workspace.write_csv_report(
        "search_folds",
        [trial for result in results.values() for trial in result.trials],
    )
    best_family = max(
        sorted(results), key=lambda family: results[family].summary["cv_ap"] or 0
    )
    scores_df = union_all(result.scores for result in results.values())
    metrics = _evaluate_at_capacity(scores_df, capacity)
    summaries = [
        {
            **result.summary,
            **metrics[family],
            "holdout_auc": metrics[family]["roc_auc"],
            "selected": family == best_family,
        }
        for family, result in results.items()
    ]
    return SearchResult(
        summaries, results[best_family].recipe, results[best_family].model, scores_df
    )
