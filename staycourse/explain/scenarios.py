"""What-if scenarios: modify the features a coach could influence and keep dependent features consistent."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from staycourse.columns import (
    DERIVED_INPUTS,
    MODEL_INPUTS,
    WEEK_DAY_RANGES,
    WINDOW_DAYS,
    week_lengths,
)
from staycourse.errors import SchemaMismatchError
from staycourse.explain.contributions import reason_codes_sql
from staycourse.functions.sql import indicator_sql
from staycourse.modelling.registry import ModelVersion
from staycourse.modelling.scoring import RiskModel, with_contributions, with_scores
from staycourse.operators.frames import with_columns, unpivot
from staycourse.operators.keys import require_unique_key
from staycourse.segments.model import SegmentModel
from staycourse.serving.requests import first_error_sql

ACTIVE_WEEKS = (
    "(" + " + ".join(indicator_sql(f"{week} > 0") for week in WEEK_DAY_RANGES) + ")"
)
EDITABLE_FEATURES = (
    "n_submitted_by_30",
    "mean_score_by_30",
    "clicks_wk3",
    "clicks_wk4",
    "active_days_0_29",
)
# Score imputed for submissions that have not been graded.
DEFAULT_ASSESSMENT_SCORE = 60

SCENARIOS = {
    "hand_in_all": {
        "n_submitted_by_30": "n_due_by_30",
        "mean_score_by_30": f"coalesce(mean_score_by_30, if(n_due_by_30 > 0, {DEFAULT_ASSESSMENT_SCORE}, NULL))",
    },
    "more_activity": {
        "clicks_wk3": "clicks_wk3 + 50",
        "clicks_wk4": "clicks_wk4 + 50",
        "active_days_0_29": "active_days_0_29 + 4",
    },
    "go_quiet": {"clicks_wk3": "0", "clicks_wk4": "0"},
}


def max_active_days_sql(window_days: int = WINDOW_DAYS) -> str:
    """Return SQL for the maximum number of active days possible given the weekly click counts."""
    return " + ".join(
        f"least({week}, {length})" for week, length in week_lengths(window_days).items()
    )


def reconcile_features(df: DataFrame, window_days: int = WINDOW_DAYS) -> DataFrame:
    """Make click totals, activity days, site counts and derived features consistent with clicks and assessments."""
    first_day_cases = " ".join(
        f"WHEN {week} > 0 THEN {start}" for week, (start, _) in WEEK_DAY_RANGES.items()
    )
    return with_columns(
        with_columns(df, clicks_0_29=" + ".join(WEEK_DAY_RANGES)),
        distinct_sites_0_29="least(distinct_sites_0_29, clicks_0_29)",
        active_days_0_29=f"least(greatest(active_days_0_29, {ACTIVE_WEEKS}), {max_active_days_sql(window_days)})",
        first_active_day=f"CASE WHEN first_active_day != -1 THEN first_active_day {first_day_cases} ELSE -1 END",
        **DERIVED_INPUTS,
    )


def what_if(
    df: DataFrame,
    model: RiskModel,
    scenarios: Mapping[str, Mapping[str, str]] = SCENARIOS,
) -> DataFrame:
    """Return one row per learner and ``scenario``, with the modified features, ``actual_risk`` and ``new_risk``.

    Each scenario maps the features it overrides to SQL expressions for their new values.
    """
    baseline = with_scores(df, model).withColumnRenamed("risk_score", "actual_risk")
    features = list(
        dict.fromkeys(name for changes in scenarios.values() for name in changes)
    )
    scenario_exprs = {
        scenario: [f"double({changes.get(name, name)})" for name in features]
        for scenario, changes in scenarios.items()
    }
    modified = unpivot(
        baseline,
        [name for name in baseline.columns if name not in features],
        "scenario",
        features,
        scenario_exprs,
    )
    return (
        with_scores(reconcile_features(modified), model)
        .withColumnRenamed("risk_score", "new_risk")
        .drop("margin")
    )


def simulate_changes(
    learners: DataFrame,
    changes: DataFrame,
    key: Sequence[str],
    deployed: ModelVersion,
    segments: SegmentModel,
) -> DataFrame:
    """Return each learner's risk and segment before and after applying ``changes``, with the new reason codes.

    ``changes`` must be unique on ``key`` and may contain any of the `EDITABLE_FEATURES`. A null or a missing row keeps
    the original value. If the modified features fail request validation, ``problem`` is set and the new results are null.
    """
    override_cols = [column for column in changes.columns if column not in key]
    if non_editable := sorted(set(override_cols) - set(EDITABLE_FEATURES)):
        raise SchemaMismatchError(
            f"only {', '.join(EDITABLE_FEATURES)} can be changed, not {', '.join(non_editable)}"
        )
    baseline = segments.assign(with_scores(learners, deployed.model)).selectExpr(
        *dict.fromkeys([*key, *MODEL_INPUTS]),
        "risk_score AS actual_risk",
        "segment AS actual_segment",
    )
    overrides = changes.selectExpr(
        *key, *(f"double({name}) AS wanted_{name}" for name in override_cols)
    )
    joined = baseline.join(
        require_unique_key(overrides, key, "the table of changes"), list(key), "left"
    )
    modified = with_columns(
        joined, **{name: f"coalesce(wanted_{name}, {name})" for name in override_cols}
    )
    mean_score_sql = f"if(n_submitted_by_30 = 0, NULL, coalesce(mean_score_by_30, {DEFAULT_ASSESSMENT_SCORE}))"
    reconciled = reconcile_features(
        with_columns(modified, mean_score_by_30=mean_score_sql), deployed.window_days
    )
    validated = with_columns(reconciled, problem=first_error_sql(deployed.window_days))
    result_exprs = {
        "new_risk": "risk_score",
        "new_flagged": deployed.thresholds.single_flag(),
        "new_segment": "segment",
        "new_reasons": reason_codes_sql(6),
    }
    return segments.assign(with_contributions(validated, deployed.model)).selectExpr(
        *key,
        "problem",
        "actual_risk",
        "actual_segment",
        *(
            f"if(problem IS NULL, {sql}, NULL) AS {name}"
            for name, sql in result_exprs.items()
        ),
    )
