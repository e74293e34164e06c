"""Data quality checks that the integrated and model-ready tables must pass before publication."""

from collections.abc import Mapping, Sequence

from staycourse.columns import (
    CLICK_SUMS,
    COURSE_RUN_KEYS,
    LABELS,
    LEARNER_RUN_KEYS,
    CATEGORY_LEVELS,
    REGISTRATION_KEYS,
    WINDOW_DAYS,
    WITHDRAWAL_LABEL,
)
from staycourse.operators import checks
from staycourse.operators.checks import Check
from staycourse.preparation.privacy import KEY_DIGITS
from staycourse.preparation.publication import MODEL_READY_COLUMNS

COUNT_COLUMNS = (
    "n_due_by_30",
    "n_submitted_by_30",
    "n_banked_by_30",
    *CLICK_SUMS,
    "distinct_sites_0_29",
)
ALLOWED_VALUES = {**CATEGORY_LEVELS, "gender": ("F", "M"), "disability": ("N", "Y")}
BINARY_VALUES = (0, 1)


def get_feature_ranges(window_days: int = WINDOW_DAYS) -> dict[str, tuple[int, int]]:
    """Return the valid (min, max) range of each bounded feature. The same ranges apply to scoring requests."""
    return {
        "num_of_prev_attempts": (0, 6),
        "studied_credits": (30, 655),
        "date_registration": (-400, 200),
        "submit_rate_by_30": (0, 1),
        "mean_score_by_30": (0, 100),
        "active_days_0_29": (0, window_days),
        "first_active_day": (-1, window_days - 1),
    }


def _build_feature_checks(window_days: int) -> list[Check]:
    return [
        *(
            checks.between(feature, *bounds)
            for feature, bounds in get_feature_ranges(window_days).items()
        ),
        *(checks.between(column, 0) for column in COUNT_COLUMNS),
        *map(checks.not_null, COUNT_COLUMNS),
        checks.not_null("date_registration", allowance=0.01),
        checks.in_set("no_vle_activity", BINARY_VALUES),
    ]


def build_integrated_suite(
    registration_count: int, window_days: int = WINDOW_DAYS
) -> list[Check]:
    return [
        checks.row_count_equals(registration_count),
        checks.unique(REGISTRATION_KEYS),
        *map(checks.not_null, (*REGISTRATION_KEYS, "final_result")),
        checks.not_null("imd_band", allowance=0.05),
        *(checks.in_set(column, levels) for column, levels in ALLOWED_VALUES.items()),
        *map(checks.no_sentinel, (*COURSE_RUN_KEYS, "gender", "region", "disability")),
        *(
            checks.in_set(flag, BINARY_VALUES)
            for flag in ("in_population", "left_by_day_30", "label_conflict", *LABELS)
        ),
        checks.sum_at_most("label_conflict", share_of_rows=0.006),
        *_build_feature_checks(window_days),
    ]


def build_model_ready_suite(
    columns: Sequence[str], enrolled_count: int, window_days: int = WINDOW_DAYS
) -> list[Check]:
    """Build the model-ready checks. The exact column check stops outcomes and demographics leaking into features."""
    return [
        checks.column_list(columns, MODEL_READY_COLUMNS),
        checks.row_count_at_least(0.98, enrolled_count),
        checks.unique(LEARNER_RUN_KEYS),
        *map(checks.not_null, ("learner_key", *LABELS)),
        checks.pattern("learner_key", f"[0-9a-f]{{{KEY_DIGITS}}}"),
        *(checks.in_set(label, BINARY_VALUES) for label in LABELS),
        checks.mean_between(WITHDRAWAL_LABEL, 0.15, 0.21),
        *_build_feature_checks(window_days),
    ]


def summarise_validation(results: Mapping[str, Sequence[Mapping]]) -> dict:
    """Count the evaluated and passed checks per suite, and list the failed checks by name."""
    summaries = {
        suite: {
            "evaluated": len(rows),
            "passed": sum(row["passed"] for row in rows),
            "failed": sorted(
                f"{row['check_kind']}({row['column_name']})"
                for row in rows
                if not row["passed"]
            ),
        }
        for suite, rows in results.items()
    }
    return {
        "success": not any(summary["failed"] for summary in summaries.values()),
        "suites": summaries,
    }
