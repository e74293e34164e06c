"""Monitoring job: score each presentation, compute metrics, generate alerts and roll them up to an overall status."""

from dataclasses import asdict
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame

from staycourse.columns import PROTECTED_ATTRIBUTES
from staycourse.functions.sql import literal
from staycourse.modelling.registry import ModelVersion
from staycourse.modelling.scoring import with_outcome, with_scores
from staycourse.monitoring.alerts import (
    CUMULATIVE_SCOPE,
    AlertThresholds,
    find_consecutive_breaches,
    build_alerts,
)
from staycourse.monitoring.batches import (
    compute_batch_counts,
    batch_fairness,
    batch_group_rates,
    compute_batch_performance,
    running_fairness,
)
from staycourse.monitoring.drift import (
    BATCH_COLUMN,
    ScoreBaseline,
    input_drift,
    compute_score_psi,
)
from staycourse.plans.inputs import ModellingData, load_validation_metrics
from staycourse.policy import Thresholds
from staycourse.runtime import run_concurrently, records_to_df, materialize, snapshot
from staycourse.sources.reports import group_rows_by, records
from staycourse.sources.workspace import Workspace

STATUSES = ("ok", "warning", "alert")
_OVERVIEW_SCHEMA = (
    f"{BATCH_COLUMN} string, learners bigint, roc_auc double, flag_rate double, recall double, psi double,"
    " share_drifted double, alerts array<string>, status string, overall_status string"
)


def compute_batch_metrics(
    outcomes_df: DataFrame,
    scores_df: DataFrame,
    baseline_df: DataFrame,
    thresholds: Thresholds,
) -> dict[str, DataFrame]:
    """Compute the metrics for `build_alerts`, plus per-group rates in ``groups``. ``scores_df`` may be unlabelled."""
    spark = outcomes_df.sparkSession

    def compute_fairness_metrics() -> dict[str, DataFrame]:
        counts_df = snapshot(compute_batch_counts(outcomes_df, thresholds.rules()))
        metric_fns = {
            "fairness": batch_fairness,
            "running": running_fairness,
            "groups": batch_group_rates,
        }
        return run_concurrently(
            spark,
            {name: partial(snapshot, fn(counts_df)) for name, fn in metric_fns.items()},
        )

    metrics = run_concurrently(
        spark,
        {
            "stability": lambda: snapshot(
                compute_score_psi(scores_df, ScoreBaseline.fit(baseline_df))
            ),
            "performance": lambda: snapshot(
                compute_batch_performance(outcomes_df, thresholds.single)
            ),
            "by_group": compute_fairness_metrics,
        },
    )
    return metrics.pop("by_group") | metrics


def run_monitoring(
    workspace: Workspace,
    data: ModellingData,
    model_version: ModelVersion,
    alert_thresholds: AlertThresholds = AlertThresholds(),
) -> DataFrame:
    """Write the monitoring report and return one row per batch.

    If the model was trained on this dataset, only the holdout split is evaluated and the training split is the
    drift baseline. Otherwise all rows are evaluated and the earliest batch is the drift baseline.
    """
    spark = workspace.spark
    evaluation_df, training_df = data.as_seen_by(model_version)

    def compute_score_metrics() -> dict[str, DataFrame]:
        scored_df = with_outcome(with_scores(evaluation_df, model_version.model))
        scored_df = materialize(
            scored_df.select(
                BATCH_COLUMN, "risk_score", "positive", *PROTECTED_ATTRIBUTES
            )
        )
        if training_df is None:
            baseline_df = scored_df.filter(
                f"{BATCH_COLUMN} = {literal(scored_df.selectExpr(f'min({BATCH_COLUMN})').first()[0])}"
            )
        else:
            baseline_df = with_scores(training_df, model_version.model)
        return compute_batch_metrics(
            scored_df, scored_df, baseline_df, model_version.thresholds
        )

    jobs = {
        "scores": compute_score_metrics,
        "drift": lambda: snapshot(input_drift(evaluation_df, baseline=training_df)),
    }
    metric_results = run_concurrently(spark, jobs)
    metric_dfs = metric_results.pop("scores") | metric_results
    group_rates_by_batch = group_rows_by(
        records(metric_dfs.pop("groups"), "decision_rule", "attribute", "group_name"),
        BATCH_COLUMN,
    )
    breaches_df = find_consecutive_breaches(
        metric_dfs["performance"], metric_dfs["running"], alert_thresholds
    )
    alert_results = run_concurrently(
        spark,
        {
            "alerts": lambda: records(
                build_alerts(**metric_dfs, limits=alert_thresholds), "rule_name"
            ),
            "trends": lambda: records(breaches_df, BATCH_COLUMN, "signal_name"),
        },
    )

    alerts_by_scope = group_rows_by(alert_results["alerts"], "alert_scope")
    psi_by_batch = {
        row[BATCH_COLUMN]: row["psi"] for row in records(metric_dfs["stability"])
    }
    drift_by_batch = group_rows_by(
        records(metric_dfs["drift"], "feature"), BATCH_COLUMN
    )
    fairness_by_batch = group_rows_by(
        records(metric_dfs["fairness"], "decision_rule", "attribute"), BATCH_COLUMN
    )
    batches = []
    for performance in records(metric_dfs["performance"], BATCH_COLUMN):
        batch_name = performance[BATCH_COLUMN]
        batch_alerts = alerts_by_scope.get(batch_name, [])
        batches.append(
            {
                **performance,
                "psi": psi_by_batch[batch_name],
                "share_drifted": drift_by_batch[batch_name][0]["share_drifted"],
                "input_drift": drift_by_batch[batch_name],
                "fairness": group_rows_by(
                    fairness_by_batch[batch_name], "decision_rule"
                ),
                "groups": group_rows_by(
                    group_rates_by_batch[batch_name], "decision_rule"
                ),
                "alerts": batch_alerts,
                "status": batch_alerts[0]["scope_status"] if batch_alerts else "ok",
            }
        )
    overall_status = max(
        (alert["scope_status"] for alert in alert_results["alerts"]),
        key=STATUSES.index,
        default="ok",
    )
    report = {
        "generated_utc": datetime.now(timezone.utc).isoformat(timespec="seconds"),
        "model": model_version.identity(),
        "thresholds": asdict(model_version.thresholds),
        **data.origin(),
        "limits": asdict(alert_thresholds),
        "validation": load_validation_metrics(workspace, model_version),
        "batches": batches,
        "running_totals": group_rows_by(
            records(metric_dfs["running"], "decision_rule", BATCH_COLUMN, "attribute"),
            "decision_rule",
        ),
        "running_total_alerts": alerts_by_scope.get(CUMULATIVE_SCOPE, []),
        "trends": alert_results["trends"],
        "overall_status": overall_status,
    }
    workspace.write_report("monitoring", report)
    overview_rows = (
        {
            **batch,
            "alerts": [alert["rule_name"] for alert in batch["alerts"]],
            "overall_status": overall_status,
        }
        for batch in batches
    )
    return records_to_df(spark, overview_rows, _OVERVIEW_SCHEMA)
