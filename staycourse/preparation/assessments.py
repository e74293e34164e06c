"""Features for assessments due and submitted by day 30."""

from pyspark.sql import DataFrame

from staycourse.columns import COURSE_RUN_KEYS, REGISTRATION_JOIN_KEYS, WINDOW_DAYS
from staycourse.operators.frames import summarise


def filter_early_assessments(
    assessments_df: DataFrame, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Return the non-exam assessments that are due by the end of the window."""
    early_df = assessments_df.filter(
        f"date_due <= {window_days} AND NOT assessment_type <=> 'Exam'"
    )
    return early_df.select("id_assessment", *COURSE_RUN_KEYS)


def with_assessment_features(
    registrations_df: DataFrame,
    assessments_df: DataFrame,
    submissions_df: DataFrame,
    window_days: int = WINDOW_DAYS,
) -> DataFrame:
    """Add the five assessment features to each registration. All three tables must be cleaned."""
    early_assessments_df = filter_early_assessments(assessments_df, window_days)
    due_counts_df = summarise(early_assessments_df, COURSE_RUN_KEYS, due="count(*)")
    # Cleaning deduplicates by assessment and learner, so count(*) equals the distinct count.
    submission_stats_df = summarise(
        submissions_df.filter(f"date_submitted <= {window_days}").join(
            early_assessments_df, "id_assessment"
        ),
        REGISTRATION_JOIN_KEYS,
        submitted="count(*)",
        banked="sum(is_banked)",
        mean_score="avg(score)",
    )
    joined_df = registrations_df.join(
        submission_stats_df, list(REGISTRATION_JOIN_KEYS), "left"
    ).join(due_counts_df, list(COURSE_RUN_KEYS), "left")
    return joined_df.selectExpr(
        *registrations_df.columns,
        "coalesce(due, 0) AS n_due_by_30",
        "coalesce(submitted, 0) AS n_submitted_by_30",
        "coalesce(banked, 0) AS n_banked_by_30",
        "coalesce(submitted, 0) / due AS submit_rate_by_30",
        "mean_score AS mean_score_by_30",
    )
