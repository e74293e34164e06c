"""Feasible changes in behaviour that would bring a flagged learner below the threshold."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from staycourse.columns import (
    DERIVED_INPUTS,
    MODEL_INPUTS,
    WEEK_DAY_RANGES,
    WINDOW_DAYS,
    week_lengths,
)
from staycourse.explain.scenarios import ACTIVE_WEEKS, max_active_days_sql
from staycourse.functions.sql import literal, literals, over
from staycourse.modelling.scoring import RiskModel, with_scores
from staycourse.operators.frames import with_columns, unpivot
from staycourse.operators.quantiles import compute_cumulative_counts, quantile

# What a learner can still change, and the shares of the room for improvement that are tried for each. Those for tasks
# give every whole count, as long as no more are open than a window can have days.
EFFORT_STEPS = {
    "n_submitted_by_30": tuple(step / 64 for step in range(65)),
    "active_days_0_29": (0.0, 0.5, 1.0),
    "distinct_sites_0_29": (0.0, 0.5, 1.0),
    "clicks_wk3": (0.0, 0.25, 1.0),
    "clicks_wk4": (0.0, 0.25, 1.0),
}
ACTIONABLE = tuple(EFFORT_STEPS)
_ACTIONABLE_WEEKS = ("clicks_wk3", "clicks_wk4")

Steps = Mapping[str, Sequence[float]]


def _added_days_sql(window_days: int) -> str:
    return " + ".join(
        f"least({week} - old_{week}, {week_lengths(window_days)[week]})"
        for week in _ACTIONABLE_WEEKS
    )


def feasibility_sql(window_days: int = WINDOW_DAYS) -> str:
    """SQL that is true for changed inputs that a real learner could have produced from the ``old_`` ones."""
    return (
        f"active_days_0_29 - old_active_days_0_29 <= {_added_days_sql(window_days)}"
        f" AND active_days_0_29 BETWEEN {ACTIVE_WEEKS} AND clicks_0_29"
        " AND distinct_sites_0_29 BETWEEN 1 AND clicks_0_29"
    )


def compute_feature_caps(population: DataFrame, level: float = 0.95) -> dict[str, int]:
    """For the counts that have no natural limit, the most that a learner is asked to reach."""
    counts = {name: [name] for name in ("distinct_sites_0_29", *_ACTIONABLE_WEEKS)}
    values = compute_cumulative_counts(
        unpivot(population, [], "feature", ["value"], counts), ["feature"], "value"
    )
    levels = quantile(values, ["feature"], "value", level).collect()
    # The allowance keeps a whole number whole that interpolation has left a hair short.
    found = {row.feature: math.floor(row.quantile + 1e-9) for row in levels}
    return {**dict.fromkeys(counts, 0), **found}


def _generate_candidates(
    cases: DataFrame, ceilings: Mapping[str, int], steps: Steps, window_days: int
) -> DataFrame:
    """Each case under every combination of efforts. Clicks come first, since they limit days and sites."""

    def vary(candidates: DataFrame, name: str, limit: str) -> DataFrame:
        values = f"transform(array({literals(steps[name])}), step -> old_{name} + ceil(step * room))"
        roomy = with_columns(
            candidates, room=f"greatest({limit} - {name}, 0)"
        ).withColumnRenamed(name, f"old_{name}")
        varied = with_columns(roomy, **{name: f"explode(array_distinct({values}))"})
        return with_columns(
            varied, effort=f"effort + ({name} - old_{name}) / greatest(room, 1)"
        )

    tried = vary(with_columns(cases, effort="0D"), "n_submitted_by_30", "n_due_by_30")
    for week in _ACTIONABLE_WEEKS:
        # A week that ended before the learner's first day online can't gain clicks.
        last_day = WEEK_DAY_RANGES[week][0] + week_lengths(window_days)[week] - 1
        tried = vary(
            tried, week, f"if(first_active_day > {last_day}, 0, {ceilings[week]})"
        )
    tried = with_columns(
        tried,
        clicks_0_29=" + ".join(WEEK_DAY_RANGES),
        submit_rate_by_30=DERIVED_INPUTS["submit_rate_by_30"],
    )
    most_days = f"least({window_days}, clicks_0_29, active_days_0_29 + {_added_days_sql(window_days)})"
    tried = vary(tried, "active_days_0_29", most_days)
    return vary(
        tried,
        "distinct_sites_0_29",
        f"least(clicks_0_29, {ceilings['distinct_sites_0_29']})",
    )


def find_counterfactuals(
    cases: DataFrame,
    key: Sequence[str],
    model: RiskModel,
    threshold: float,
    ceilings: Mapping[str, int],
    options: int = 3,
    steps: Steps = EFFORT_STEPS,
    window_days: int = WINDOW_DAYS,
) -> DataFrame:
    """For each case, the options of least effort that work, numbered by rising ``new_risk``.

    Candidates are made, scored and cut down to the best in the case's own task; only those are shuffled.
    """
    inputs = cases.select(*dict.fromkeys([*key, *MODEL_INPUTS]))
    candidates = _generate_candidates(
        inputs, ceilings, {**EFFORT_STEPS, **steps}, window_days
    ).filter(feasibility_sql(window_days))
    working = with_scores(candidates, model).filter(
        f"risk_score < {literal(threshold)}"
    )
    # An option that crowds more days into the weeks than they can hold is a last resort.
    preference = [
        f"active_days_0_29 > {max_active_days_sql(window_days)}",
        "effort",
        "risk_score",
        *ACTIONABLE,
    ]
    easiest = with_columns(working, place=f"row_number() {over(key, preference)}")
    return easiest.filter(f"place <= {options}").selectExpr(
        *key,
        f"row_number() {over(key, ['risk_score', 'place'])} AS option_no",
        *(f"bigint({name}) AS {name}" for name in ACTIONABLE),
        "risk_score AS new_risk",
    )
