"""Build one row per registration with its features, labels and day-30 population flag.

Cleaning and both feature aggregations group by the registration key columns in the same order as the join keys here,
so the joins reuse their partitioning and avoid another shuffle.
"""

from pyspark.sql import DataFrame

from staycourse.columns import (
    ASSESSMENT_FEATURES,
    CLICK_FEATURES,
    LABELS,
    REGISTRATION_KEYS,
    REGISTRATION_JOIN_KEYS,
    WINDOW_DAYS,
    WINDOW_FEATURES,
)
from staycourse.functions.sql import indicator_sql, literal
from staycourse.operators.frames import with_columns
from staycourse.preparation.assessments import with_assessment_features
from staycourse.sources.schemas import REGISTRATIONS, STUDENT_INFO

CONFLICT_REASONS = {
    "withdrawn_without_unregistration_date": "final_result = 'Withdrawn' AND date_unregistration IS NULL",
    "unregistration_date_but_not_withdrawn": "NOT final_result <=> 'Withdrawn' AND date_unregistration IS NOT NULL",
}

INTEGRATED_COLUMNS = (
    *{**REGISTRATIONS.columns, **STUDENT_INFO.columns},
    *ASSESSMENT_FEATURES,
    *CLICK_FEATURES,
    "date_registration_missing",
    "left_by_day_30",
    *LABELS,
    "label_conflict",
    "in_population",
)


def enrolments(
    registrations_df: DataFrame,
    student_info_df: DataFrame,
    window_days: int = WINDOW_DAYS,
) -> DataFrame:
    """Join cleaned registrations to demographics and derive the labels and population flags."""
    joined_df = registrations_df.join(
        with_columns(student_info_df, has_info="true"),
        list(REGISTRATION_JOIN_KEYS),
        "left",
    )
    reason_cases = " ".join(
        f"WHEN has_info AND {condition} THEN {literal(reason)}"
        for reason, condition in CONFLICT_REASONS.items()
    )
    return with_columns(
        joined_df,
        conflict_reason=f"CASE {reason_cases} END",
        date_registration_missing=indicator_sql("date_registration IS NULL"),
        left_by_day_30=indicator_sql(f"date_unregistration <= {window_days}"),
        label_withdrew_after_30=indicator_sql(f"date_unregistration > {window_days}"),
        label_non_completion=indicator_sql("final_result IN ('Withdrawn', 'Fail')"),
        label_conflict=indicator_sql("conflict_reason IS NOT NULL"),
        in_population=indicator_sql("left_by_day_30 = 0 AND label_conflict = 0"),
    ).drop("has_info")


def label_conflicts(enrolments_df: DataFrame) -> DataFrame:
    """Return the key and reason for each `enrolments` row whose final result and unregistration date conflict."""
    return enrolments_df.filter("conflict_reason IS NOT NULL").selectExpr(
        *REGISTRATION_KEYS, "conflict_reason AS reason"
    )


def population(enrolments_df: DataFrame) -> DataFrame:
    """Filter to registrations that are still active on day 30 and have no label conflict."""
    return enrolments_df.filter("in_population = 1")


def with_click_features(
    registrations_df: DataFrame, click_features_df: DataFrame
) -> DataFrame:
    """Add the early-window click features. Only registrations with no matching feature row are flagged as inactive."""
    defaults = {**dict.fromkeys(WINDOW_FEATURES, 0), "first_active_day": -1}
    return registrations_df.join(
        click_features_df, list(REGISTRATION_JOIN_KEYS), "left"
    ).selectExpr(
        *registrations_df.columns,
        *(
            f"coalesce({name}, {default}) AS {name}"
            for name, default in defaults.items()
        ),
        f"{indicator_sql('clicks_0_29 IS NULL')} AS no_vle_activity",
    )


def integrate(
    enrolments_df: DataFrame,
    assessments_df: DataFrame,
    submissions_df: DataFrame,
    click_features_df: DataFrame,
    window_days: int = WINDOW_DAYS,
) -> DataFrame:
    """Build the integrated table, with exactly one row per row of ``enrolments_df``."""
    features_df = with_assessment_features(
        with_click_features(enrolments_df, click_features_df),
        assessments_df,
        submissions_df,
        window_days,
    )
    return features_df.selectExpr(*INTEGRATED_COLUMNS)
