"""Queries for data splitting, model training, validation and sensitivity analysis."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from staycourse.columns import LEARNER_RUN_KEYS, MODEL_INPUTS, TARGET
from staycourse.functions.sql import lookup
from staycourse.modelling import sensitivity, splits, validation
from staycourse.modelling.baselines import baseline_scores, flag_metrics
from staycourse.modelling.fair_training import reweighted_scores
from staycourse.modelling.fitting import MAX_FIT_ROWS, Trainer
from staycourse.modelling.preprocessing import fit_preprocessing, require_safe_inputs
from staycourse.modelling.scoring import with_scores
from staycourse.modelling.search import QUICK_TRIAL_COUNTS, HOLDOUT_METRICS, search
from staycourse.plans.retraining import run_retraining
from staycourse.plans.training import run_training
from staycourse.queries.common import load_deployed_model, frame, prepare_modelling_data
from staycourse.runtime import records_to_df, materialize
from staycourse.sources.reports import records
from staycourse.sources.workspace import Workspace


def _load_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.with_folds(materialize(frame(spark, data_dir)))


def _load_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        frame(spark, data_dir, clicks=False, assessments=False).select(
            *LEARNER_RUN_KEYS, TARGET
        )
    )


def modelling_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model-ready table with the restricted audit attributes, which are for measuring fairness only."""
    require_safe_inputs(MODEL_INPUTS)
    return frame(spark, data_dir)


def score_population(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score every registration in the day-30 population with the deployed model, and store the scores."""
    deployed = load_deployed_model(spark, data_dir)
    scores = with_scores(frame(spark, data_dir), deployed.model).selectExpr(
        *LEARNER_RUN_KEYS,
        "margin",
        "risk_score",
        f"{deployed.thresholds.single_flag()} AS flagged",
    )
    with Workspace(spark, output_dir).stage("score") as stage:
        return stage.write("scores/population", scores).read(spark)


def grouped_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign registrations to five folds, stratified by outcome and grouped by learner."""
    folds_df = splits.with_folds(_load_labels(spark, data_dir))
    splits.require_disjoint_learners(folds_df)
    return folds_df.drop("inner_fold")


def time_aware_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split into train (earlier presentations) and test (the latest, excluding learners seen in training)."""
    return splits.with_temporal_split(_load_labels(spark, data_dir).drop(TARGET))


def preprocess_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute, standardise and encode features, using statistics fitted only on rows before the last presentation."""
    modelling_df = materialize(frame(spark, data_dir))
    workspace = Workspace(spark, output_dir)
    train_filter = splits.before_last_presentation_sql(modelling_df)
    preprocessor = fit_preprocessing(modelling_df, [train_filter])[train_filter]
    preprocessor.save(workspace.files, workspace.path("models/preprocessing.json"))
    return preprocessor.transform(modelling_df, LEARNER_RUN_KEYS)


def baseline_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return scores from the four baselines a candidate must beat, and write their hold-out metrics to a report."""
    scores = baseline_scores(Trainer(_load_folds(spark, data_dir)))
    metrics = records(
        flag_metrics(scores.filter(splits.HOLDOUT_FILTER), "baseline"), "baseline"
    )
    Workspace(spark, output_dir).write_report("baselines", metrics)
    return scores.select(
        *LEARNER_RUN_KEYS, "baseline", TARGET, "is_holdout", "risk_score", "flagged"
    )


def candidate_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trial_counts: Mapping[str, int] = QUICK_TRIAL_COUNTS,
    max_fit_rows: int = MAX_FIT_ROWS,
) -> DataFrame:
    """Tune three model families by random search, and select the best by average precision."""
    folds_df = _load_folds(spark, data_dir)
    search_result = search(
        Workspace(spark, output_dir),
        Trainer.for_tuning(folds_df, max_fit_rows),
        trial_counts,
    )
    row_count = folds_df.count()
    return records_to_df(
        spark,
        ({**family, "frame_rows": row_count} for family in search_result.families),
        "algorithm string, frame_rows bigint, settings_tried int, best_settings string,"
        " cv_ap double, cv_auc double, holdout_auc double, selected boolean",
    )


def candidate_comparison(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trial_counts: Mapping[str, int] = QUICK_TRIAL_COUNTS,
    max_fit_rows: int = MAX_FIT_ROWS,
) -> DataFrame:
    """Return each row's score under each tuned model family, with that family's threshold and hold-out metrics."""
    workspace = Workspace(spark, output_dir)
    search_result = search(
        workspace,
        Trainer.for_tuning(_load_folds(spark, data_dir), max_fit_rows),
        trial_counts,
    )
    workspace.write_report(
        "metrics",
        (workspace.read_report("metrics") or {})
        | {"comparison": search_result.families},
    )

    def family_metric_sql(metric: str) -> str:
        return f"double({lookup('algorithm', {family['algorithm']: family[metric] for family in search_result.families})})"

    return search_result.scores.selectExpr(
        *(*LEARNER_RUN_KEYS, "algorithm", TARGET, "is_holdout", "risk_score"),
        f"{family_metric_sql('threshold')} AS threshold",
        "risk_score >= threshold AS flagged",
        *(f"{family_metric_sql(metric)} AS {metric}" for metric in HOLDOUT_METRICS),
    )


def out_of_fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute out-of-fold scores with folds grouped by learner, so thresholds can be set without test data."""
    return validation.compute_out_of_fold_flags(_load_folds(spark, data_dir))


def out_of_time_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Simulate deployment by training on earlier presentations and flagging new learners in the latest one."""
    scores, metrics = validation.out_of_time(materialize(frame(spark, data_dir)))
    Workspace(spark, output_dir).write_report("out_of_time", metrics)
    return scores


def seed_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the same random forest with three seeds to check that its performance is stable."""
    folds_df = _load_folds(spark, data_dir)
    runs = validation.seed_stability(Trainer(folds_df))
    row_count = folds_df.count()
    return records_to_df(
        spark,
        (
            {**run, "frame_rows": row_count, "holdout_rows": run["learners"]}
            for run in runs
        ),
        "seed int, frame_rows bigint, holdout_rows bigint, roc_auc double, auc_spread double",
    )


def target_choice(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Choose between withdrawal and non-completion as the target by comparing their AUC."""
    targets = validation.choose_target(materialize(frame(spark, data_dir)))
    chosen_target = next(target["target"] for target in targets if target["chosen"])
    report = {
        "targets": targets,
        "min_auc_gain": validation.MIN_AUC_GAIN,
        "chosen": chosen_target,
    }
    Workspace(spark, output_dir).write_report("target_choice", report)
    schema = "target string, frame_rows bigint, base_rate double, auc_mean double, auc_std double, chosen boolean"
    return records_to_df(spark, targets, schema)


def reweighted_fair_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scores from an ensemble trained for recall parity between genders, without gender as a feature."""
    return reweighted_scores(Trainer(_load_folds(spark, data_dir)))


def noise_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many flags flip when 10 or 25 percent noise is added to activity counts to simulate logging errors."""
    deployed = load_deployed_model(spark, data_dir)
    return sensitivity.compute_noise_sensitivity(
        frame(spark, data_dir), deployed.model, deployed.thresholds.single
    )


def missing_evidence_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drop in the deployed model's performance when no assessment is due by day 30."""
    deployed = load_deployed_model(spark, data_dir)
    return sensitivity.missing_evidence(
        frame(spark, data_dir), deployed.model, deployed.thresholds.single
    )


def training_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trial_counts: Mapping[str, int] = QUICK_TRIAL_COUNTS,
    max_fit_rows: int = MAX_FIT_ROWS,
) -> DataFrame:
    """Run the training pipeline, save the model and its reports, and return each row's score and flags."""
    return run_training(
        *prepare_modelling_data(spark, data_dir, output_dir),
        trial_counts,
        max_fit_rows=max_fit_rows,
    ).scores


def retraining_trial(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    reason: str = "routine comparison",
) -> DataFrame:
    """Retrain with the deployed hyperparameters and compare both models on the same hold-out, without releasing."""
    return run_retraining(
        *prepare_modelling_data(spark, data_dir, output_dir),
        load_deployed_model(spark, data_dir),
        reason,
    )
