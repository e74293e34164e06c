"""Monitoring queries: performance, drift, fairness and alerts per presentation."""

from pyspark.sql import DataFrame, SparkSession

from staycourse.monitoring import alerts, batches, drift
from staycourse.monitoring.challenger import evaluate_challenger
from staycourse.plans.dashboard import build_dashboard, read_examples
from staycourse.plans.monitoring import compute_batch_metrics, run_monitoring
from staycourse.policy import DEPLOYED_THRESHOLDS
from staycourse.queries.common import (
    load_deployed_model,
    frame,
    load_holdout_outcomes,
    prepare_modelling_data,
    score_history,
    training_scores,
)
from staycourse.runtime import snapshot
from staycourse.sources.reports import group_rows_by, records
from staycourse.sources.workspace import Workspace


def _compute_running_fairness(outcomes: DataFrame) -> DataFrame:
    return batches.running_fairness(
        batches.compute_batch_counts(
            outcomes, {"mitigated": DEPLOYED_THRESHOLDS.mitigated_flag()}
        )
    )


def batch_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ranking, workload, recall and calibration metrics for each presentation."""
    return batches.compute_batch_performance(
        load_holdout_outcomes(spark, data_dir), DEPLOYED_THRESHOLDS.single
    ).drop("tp", "fn")


def score_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population stability index (PSI) of each presentation's scores against the training scores."""
    baseline = drift.ScoreBaseline.fit(training_scores(spark, data_dir))
    return drift.compute_score_psi(
        score_history(spark, data_dir).filter("is_holdout"), baseline
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect feature drift in each presentation, using the earliest presentation as the baseline."""
    return drift.input_drift(frame(spark, data_dir))


def batch_fairness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate recall parity within each presentation under the single and mitigated thresholds."""
    counts = batches.compute_batch_counts(
        load_holdout_outcomes(spark, data_dir), DEPLOYED_THRESHOLDS.rules()
    )
    return batches.batch_fairness(counts).drop("learners")


def batch_group_rates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute size, recall and flag rate per protected group and presentation to identify underserved groups.

    Also writes the metrics to the ``history_groups`` section of the monitoring report.
    """
    counts = batches.compute_batch_counts(
        load_holdout_outcomes(spark, data_dir), DEPLOYED_THRESHOLDS.rules()
    )
    rates = snapshot(batches.batch_group_rates(counts))
    workspace = Workspace(spark, output_dir)
    section = group_rows_by(
        records(rates, drift.BATCH_COLUMN, "decision_rule", "attribute", "group_name"),
        drift.BATCH_COLUMN,
    )
    workspace.write_report(
        "monitoring",
        (workspace.read_report("monitoring") or {}) | {"history_groups": section},
    )
    return rates


def running_fairness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate cumulative recall parity across presentations, for when single batches have too few samples."""
    return _compute_running_fairness(load_holdout_outcomes(spark, data_dir)).selectExpr(
        f"{drift.BATCH_COLUMN} AS through_presentation",
        "attribute",
        "learners",
        "gated_groups",
        "recall_gap",
        "p_value",
    )


def monitoring_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all historical performance, capacity, drift and fairness alerts with their severity."""
    scores = score_history(spark, data_dir).filter("is_holdout")
    outcomes = load_holdout_outcomes(spark, data_dir)
    baseline = training_scores(spark, data_dir)
    metrics = compute_batch_metrics(outcomes, scores, baseline, DEPLOYED_THRESHOLDS)
    del metrics["groups"]
    return alerts.build_alerts(**metrics).drop("response")


def consecutive_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trends to escalate: AUC below the minimum in two consecutive batches, or a recall gap that keeps widening."""
    outcomes = load_holdout_outcomes(spark, data_dir)
    performance = batches.compute_batch_performance(
        outcomes, DEPLOYED_THRESHOLDS.single
    )
    return alerts.find_consecutive_breaches(
        performance, _compute_running_fairness(outcomes)
    )


def challenger_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide after each presentation whether the challenger model can be registered as a release candidate."""
    training = training_scores(spark, data_dir)
    outcomes = load_holdout_outcomes(spark, data_dir)
    return evaluate_challenger(training, outcomes, DEPLOYED_THRESHOLDS.single)


def monitoring_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the monitoring pipeline for the deployed model, write its report and return each batch's status."""
    return run_monitoring(
        *prepare_modelling_data(spark, data_dir, output_dir),
        load_deployed_model(spark, data_dir),
    )


def dashboard_data_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the aggregate files for the stakeholder dashboard and return their key metrics."""
    return build_dashboard(
        *prepare_modelling_data(spark, data_dir, output_dir),
        load_deployed_model(spark, data_dir),
    )


def worked_examples(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the dashboard and return its three worked examples, each with a narrative, six reasons and a counterfactual."""
    workspace, data = prepare_modelling_data(spark, data_dir, output_dir)
    build_dashboard(workspace, data, load_deployed_model(spark, data_dir))
    return read_examples(workspace)
