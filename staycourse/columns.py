"""Column names, column roles and categorical levels."""

WINDOW_DAYS = 30
MISSING = "Missing"

COURSE_RUN_KEYS = ("code_module", "code_presentation")
REGISTRATION_KEYS = (*COURSE_RUN_KEYS, "id_student")
# The same key with its most selective column first, which reduces sort cost in sort-merge joins.
REGISTRATION_JOIN_KEYS = ("id_student", *COURSE_RUN_KEYS)
LEARNER_RUN_KEYS = ("learner_key", *COURSE_RUN_KEYS)

# Presentation start date: 1 February for <year>B, 1 October for <year>J, and null for any other code.
RUN_START_DATE_SQL = (
    r"if(code_presentation RLIKE '\\A[0-9]{4}[BJ]\\z',"
    " make_date(int(left(code_presentation, 4)), if(endswith(code_presentation, 'B'), 2, 10), 1), NULL)"
)

# First and last day of each weekly click count; the fourth week runs to the end of the window.
WEEK_DAY_RANGES = {
    "clicks_wk1": (0, 6),
    "clicks_wk2": (7, 13),
    "clicks_wk3": (14, 20),
    "clicks_wk4": (21, 29),
}


def week_lengths(window_days: int = WINDOW_DAYS) -> dict[str, int]:
    """Return the number of days each weekly click count covers for the given window length."""
    starts = [min(first_day, window_days) for first_day, _ in WEEK_DAY_RANGES.values()]
    return {
        week: stop - start
        for week, start, stop in zip(
            WEEK_DAY_RANGES, starts, [*starts[1:], window_days]
        )
    }


REGISTRATION_FEATURES = (
    "num_of_prev_attempts",
    "studied_credits",
    "date_registration",
    "date_registration_missing",
)
ASSESSMENT_FEATURES = (
    "n_due_by_30",
    "n_submitted_by_30",
    "n_banked_by_30",
    "submit_rate_by_30",
    "mean_score_by_30",
)
CLICK_SUMS = ("clicks_pre_start", "clicks_0_29", *WEEK_DAY_RANGES)
WINDOW_FEATURES = (
    *CLICK_SUMS,
    "active_days_0_29",
    "distinct_sites_0_29",
    "first_active_day",
)
CLICK_FEATURES = (*WINDOW_FEATURES, "no_vle_activity")
FEATURES = (*REGISTRATION_FEATURES, *ASSESSMENT_FEATURES, *CLICK_FEATURES)
MODEL_INPUTS = ("code_module", *FEATURES)

# Inputs derived from other columns, so coaches never need to supply them.
DERIVED_INPUTS = {
    "date_registration_missing": "double(date_registration IS NULL)",
    "submit_rate_by_30": "try_divide(n_submitted_by_30, n_due_by_30)",
    "no_vle_activity": "double(clicks_0_29 = 0 AND clicks_pre_start = 0)",
}
REQUEST_FIELDS = tuple(name for name in MODEL_INPUTS if name not in DERIVED_INPUTS)
FRACTIONAL_FIELDS = ("date_registration", "mean_score_by_30")

WITHDRAWAL_LABEL = "label_withdrew_after_30"
TARGET = "label_non_completion"
LABELS = (WITHDRAWAL_LABEL, TARGET)

DIRECT_IDENTIFIERS = ("id_student",)
SENSITIVE_ATTRIBUTES = (
    "gender",
    "disability",
    "imd_band",
    "age_band",
    "region",
    "highest_education",
)
PROTECTED_ATTRIBUTES = ("gender", "age_band", "disability", "imd_band")
FORBIDDEN_INPUTS = frozenset(
    (
        *LABELS,
        *DIRECT_IDENTIFIERS,
        *SENSITIVE_ATTRIBUTES,
        "final_result",
        "date_unregistration",
        "learner_key",
    )
)

MODULES = ("AAA", "BBB", "CCC", "DDD", "EEE", "FFF", "GGG")

# Ordered levels of each ordinal column.
CATEGORY_LEVELS = {
    "imd_band": tuple(f"{low}-{low + 10}%" for low in range(0, 100, 10)),
    "age_band": ("0-35", "35-55", "55<="),
    "highest_education": (
        "No Formal quals",
        "Lower Than A Level",
        "A Level or Equivalent",
        "HE Qualification",
        "Post Graduate Qualification",
    ),
    "final_result": ("Distinction", "Pass", "Fail", "Withdrawn"),
}

# Prefix of the one-hot encoded module columns passed to the model.
MODULE_PREFIX = "code_module_"
