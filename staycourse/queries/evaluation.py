"""Queries for ranking, classification and calibration metrics on the score history."""

from pyspark.sql import DataFrame, SparkSession

from staycourse.columns import COURSE_RUN_KEYS
from staycourse.evaluation import bands, capacity, curves
from staycourse.policy import DEPLOYED_THRESHOLDS
from staycourse.queries.common import (
    load_holdout_outcomes,
    score_history,
    training_scores,
)
from staycourse.runtime import run_concurrently


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hold-out ranking metrics and the confusion matrix at the training set's capacity threshold."""
    jobs = {
        "threshold": lambda: curves.capacity_threshold(
            curves.score_curve(training_scores(spark, data_dir))
        ),
        "curve": lambda: curves.score_curve(load_holdout_outcomes(spark, data_dir)),
    }
    return curves.curve_metrics(**run_concurrently(spark, jobs)).select(
        *("threshold", "tp", "fp", "fn", "tn"),
        *("flag_rate", "recall", "flag_precision", "f1", "accuracy"),
        *("brier", "roc_auc", "average_precision"),
    )


def roc_pr_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all points on the hold-out ROC and precision-recall curves."""
    return curves.curve_points(
        curves.score_curve(load_holdout_outcomes(spark, data_dir))
    )


def capacity_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the non-completers reached when coaching capacity covers the top 5 to 60 percent of scores."""
    return capacity.capacity_curve(load_holdout_outcomes(spark, data_dir), ["score_id"])


def capacity_curve_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the score threshold, recall and precision at each of 23 capacity levels."""
    return capacity.threshold_curve(
        curves.score_curve(load_holdout_outcomes(spark, data_dir))
    )


def approx_capacity_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the score thresholds for the top 10, 25 and 50 percent of learners in each course run."""
    return capacity.approximate_thresholds(
        score_history(spark, data_dir), COURSE_RUN_KEYS
    )


def calibration_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted risk with the observed non-completion rate by score decile."""
    return bands.calibration(curves.score_curve(load_holdout_outcomes(spark, data_dir)))


def risk_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute learner counts and non-completion rates in five fixed bands around the operating threshold."""
    return bands.risk_bands(
        load_holdout_outcomes(spark, data_dir), DEPLOYED_THRESHOLDS.single
    )


def cohort_breakdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate risk by course run, deprivation and prior education, with small cells suppressed."""
    return bands.cohort_breakdowns(
        load_holdout_outcomes(spark, data_dir), DEPLOYED_THRESHOLDS.single
    )
