"""Queries for fairness metrics, bias mitigation and the release gate on the score history."""

from pyspark.sql import DataFrame, SparkSession

from staycourse.fairness import groups, histograms, mitigation
from staycourse.fairness.power import power_check
from staycourse.modelling.registry import ModelRegistry
from staycourse.operators.frames import with_columns
from staycourse.policy import DEPLOYED_THRESHOLDS
from staycourse.queries.common import (
    load_holdout_outcomes,
    score_history,
    training_scores,
)
from staycourse.runtime import materialize, snapshot
from staycourse.sources.workspace import Workspace


def _compute_holdout_group_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return groups.group_rates(
        groups.group_counts(
            load_holdout_outcomes(spark, data_dir), DEPLOYED_THRESHOLDS.rules()
        )
    )


def fairness_group_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute selection rate, recall, false-positive rate and precision per group, before and after mitigation."""
    return _compute_holdout_group_rates(spark, data_dir).select(
        *("decision_rule", "attribute", "group_name", "learners", "positives"),
        *("selection_rate", "recall", "false_positive_rate", "flag_precision", "gated"),
    )


def fairness_attribute_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recall gap, parity and odds differences, disparate impact and significance per protected attribute."""
    return groups.attribute_summary(_compute_holdout_group_rates(spark, data_dir)).drop(
        "learners"
    )


def fairness_power_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the recall gap that a perfectly fair model would show by chance at these group sizes."""
    return power_check(_compute_holdout_group_rates(spark, data_dir))


def release_gate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_name: str = "score_history",
) -> DataFrame:
    """Check recall parity under the mitigated rule, and record the resulting stage for the score history's model.

    That model is not one of the workspace's numbered versions, so their stages are unaffected.
    """
    gate_results = snapshot(
        groups.evaluate_fairness_gate(
            load_holdout_outcomes(spark, data_dir), DEPLOYED_THRESHOLDS
        ).select(
            "attribute",
            "gated_groups",
            "recall_gap",
            "p_value",
            "gate_rule",
            "passed",
            "released",
        )
    )
    ModelRegistry(Workspace(spark, output_dir)).record_gate(
        str(model_name), gate_results.collect()
    )
    return gate_results


def score_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 1,000-bin score histograms per protected group and outcome."""
    return histograms.score_histograms(load_holdout_outcomes(spark, data_dir))


def recall_at_any_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-group recall and the recall gap at each capacity from 10 to 50 percent."""
    return histograms.recall_by_capacity(materialize(score_histograms(spark, data_dir)))


def equal_opportunity_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one threshold per gender to equalise recall while keeping the overall flag rate at coaching capacity."""
    return mitigation.equal_opportunity(
        mitigation.group_curves(training_scores(spark, data_dir))
    )


def recall_parity_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit randomised thresholds per gender that maximise balanced accuracy subject to exact recall parity."""
    return mitigation.recall_parity(
        mitigation.group_curves(training_scores(spark, data_dir))
    )


def mitigation_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the fitted threshold rules on the hold-out by workload, recall, precision and gender gap."""
    flag_probabilities = mitigation.fit_mitigations(
        training_scores(spark, data_dir)
    ).chances()
    comparison_df = mitigation.compare_mitigations(
        load_holdout_outcomes(spark, data_dir), flag_probabilities
    )
    return with_columns(comparison_df, uses_gender="mitigation != 'none'")


def mitigated_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hold-out learner's flag under each threshold rule, to show who the choice of rule affects."""
    fitted_rules = mitigation.fit_mitigations(training_scores(spark, data_dir))
    return fitted_rules.decide(
        score_history(spark, data_dir).filter("is_holdout"), ["score_id"]
    )
