"""Build the score curve and derive ranking metrics from it.

A *scored* DataFrame has a ``risk_score`` and a boolean label ``positive``. Its curve has one row per distinct
score, so ties are aggregated before the shuffle, with no binning or sampling.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from staycourse.functions.sql import literal, share
from staycourse.operators.cumulative import running_totals
from staycourse.operators.frames import with_columns, summarise
from staycourse.operators.quantiles import quantile
from staycourse.policy import CAPACITY

# Aggregates over a score curve. For each negative, ROC AUC counts the higher-scored positives plus half of the tied ones.
ROC_AUC = (
    "try_divide(sum((learners - positives) * (caught - positives / 2)),"
    " double(sum(positives)) * sum(learners - positives))"
)
AVERAGE_PRECISION = "try_divide(sum(positives * (caught / reached)), sum(positives))"


def score_counts(scored_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    return summarise(
        scored_df,
        [*group_cols, "risk_score"],
        learners="count(*)",
        positives="count_if(positive)",
    )


def cumulative_score_counts(
    counts_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add cumulative counts of learners (``reached``) and positives (``caught``) at or above each score."""
    return with_columns(
        running_totals(
            counts_df, group_cols, ["risk_score"], ["learners", "positives"]
        ),
        reached="total_learners - cum_learners + learners",
        caught="total_positives - cum_positives + positives",
    )


def score_curve(scored_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    return cumulative_score_counts(score_counts(scored_df, group_cols), group_cols)


def capacity_threshold(curve: DataFrame, capacity: float = CAPACITY) -> float | None:
    """Return the threshold that flags the highest-risk ``capacity`` fraction, or None for an empty curve."""
    rows = quantile(curve, [], "risk_score", 1 - capacity, "learners").collect()
    return rows[0].quantile if rows else None


def curve_metrics(
    curve: DataFrame, threshold: float | None, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute per-group ranking and calibration metrics, plus confusion matrix metrics at the given threshold."""

    def sum_or_zero(sql: str) -> str:
        return f"coalesce(sum({sql}), 0)"

    flagged_sql = f"risk_score >= {literal(threshold)}"
    aggregated_df = summarise(
        curve,
        group_cols,
        learners=sum_or_zero("learners"),
        tp=sum_or_zero(f"if({flagged_sql}, positives, 0)"),
        fp=sum_or_zero(f"if({flagged_sql}, learners - positives, 0)"),
        fn=sum_or_zero(f"if({flagged_sql}, 0, positives)"),
        tn=sum_or_zero(f"if({flagged_sql}, 0, learners - positives)"),
        mean_score="sum(learners * risk_score) / sum(learners)",
        brier="sum(positives * pow(1 - risk_score, 2) + (learners - positives) * pow(risk_score, 2)) / sum(learners)",
        roc_auc=ROC_AUC,
        average_precision=AVERAGE_PRECISION,
    )
    return with_columns(
        aggregated_df,
        threshold=f"double({literal(threshold)})",
        non_completion_rate="try_divide(tp + fn, learners)",
        flag_rate=share("tp + fp", "learners"),
        recall=share("tp", "tp + fn"),
        flag_precision=share("tp", "tp + fp"),
        f1=share("2 * tp", "2 * tp + fp + fn"),
        accuracy=share("tp + tn", "learners"),
    )


def ranking_quality(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the row count, positive count, ROC AUC and average precision per group."""
    return summarise(
        score_curve(scored_df, group_cols),
        group_cols,
        learners="sum(learners)",
        positives="sum(positives)",
        roc_auc=ROC_AUC,
        average_precision=AVERAGE_PRECISION,
    )


def curve_points(curve: DataFrame) -> DataFrame:
    """Return all points on the ROC and precision-recall curves."""
    return curve.selectExpr(
        "risk_score AS threshold",
        "caught AS tp",
        "reached - caught AS fp",
        "try_divide(caught, total_positives) AS recall",
        "try_divide(reached - caught, total_learners - total_positives) AS false_positive_rate",
        "caught / reached AS flag_precision",
    )
