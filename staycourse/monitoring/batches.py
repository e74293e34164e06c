"""Performance and fairness metrics, per presentation and cumulative."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from staycourse.columns import MISSING
from staycourse.evaluation.curves import curve_metrics, score_curve
from staycourse.fairness.groups import (
    COUNT_COLUMNS,
    attribute_summary,
    group_counts,
    group_rates,
)
from staycourse.functions.sql import literal, over
from staycourse.monitoring.drift import BATCH_COLUMN
from staycourse.operators.cumulative import compute_running_totals
from staycourse.policy import MIN_BATCH_POSITIVES, MIN_POSITIVES

# With ten bands the largest gap is mostly noise, so this attribute is monitored by the significance test only.
SIGNIFICANCE_ONLY_ATTRIBUTE = "imd_band"


def compute_batch_performance(scored_df: DataFrame, threshold: float) -> DataFrame:
    return curve_metrics(
        score_curve(scored_df, [BATCH_COLUMN]), threshold, [BATCH_COLUMN]
    ).selectExpr(
        BATCH_COLUMN,
        "learners",
        "non_completion_rate",
        "mean_score",
        "mean_score - non_completion_rate AS calibration_gap",
        "flag_rate",
        "recall",
        "flag_precision",
        "roc_auc",
        "tp",
        "fn",
    )


def compute_batch_counts(scored_df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Compute additive counts per batch, rule and group, used for both per-batch and cumulative fairness."""
    return group_counts(scored_df, rules, [BATCH_COLUMN])


def compute_cumulative_counts(counts: DataFrame) -> DataFrame:
    return compute_running_totals(
        counts,
        ["decision_rule", "attribute"],
        "group_name",
        BATCH_COLUMN,
        COUNT_COLUMNS,
    )


def _rates(counts: DataFrame, min_positives: int) -> DataFrame:
    is_missing_band = f"attribute = {literal(SIGNIFICANCE_ONLY_ATTRIBUTE)} AND group_name = {literal(MISSING)}"
    return group_rates(counts, min_positives, eligible=f"NOT ({is_missing_band})")


def batch_group_rates(counts: DataFrame) -> DataFrame:
    """Return group sizes and rates per batch. ``least_reached`` marks the lowest-recall groups if there is a gap."""
    gated_recall = f"(if(gated, recall, NULL)) {over([BATCH_COLUMN, 'decision_rule', 'attribute'])}"
    return _rates(counts, MIN_BATCH_POSITIVES).selectExpr(
        *(
            BATCH_COLUMN,
            "decision_rule",
            "attribute",
            "group_name",
            "learners",
            "positives",
        ),
        "selection_rate AS flag_rate",
        "recall",
        "gated",
        f"gated AND recall = min{gated_recall} AND recall < max{gated_recall} AS least_reached",
    )


def _summarise_fairness(counts: DataFrame, min_positives: int) -> DataFrame:
    is_significance_only = f"attribute = {literal(SIGNIFICANCE_ONLY_ATTRIBUTE)}"
    return attribute_summary(_rates(counts, min_positives), [BATCH_COLUMN]).selectExpr(
        BATCH_COLUMN,
        "decision_rule",
        "attribute",
        "learners",
        "gated_groups",
        f"if({is_significance_only}, NULL, recall_gap) AS recall_gap",
        f"if({is_significance_only}, NULL, impact_ratio) AS flag_rate_ratio",
        "p_value",
    )


def batch_fairness(counts: DataFrame) -> DataFrame:
    """Measure recall parity within each batch, using a lower minimum of positives to include smaller groups."""
    return _summarise_fairness(counts, MIN_BATCH_POSITIVES)


def running_fairness(counts: DataFrame) -> DataFrame:
    """Measure cumulative recall parity as of each batch, using the release gate's minimum of positives per group."""
    return _summarise_fairness(compute_cumulative_counts(counts), MIN_POSITIVES)
