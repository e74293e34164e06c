"""Select representative learners with deterministic rules to prevent cherry-picking."""

from pyspark.sql import DataFrame

from staycourse.columns import LEARNER_RUN_KEYS, MODEL_INPUTS, TARGET, WINDOW_DAYS
from staycourse.explain.contributions import top_reasons
from staycourse.explain.counterfactuals import (
    ACTIONABLE,
    find_counterfactuals,
    compute_feature_caps,
)
from staycourse.explain.surrogate import Background, surrogate_rules
from staycourse.functions.sql import literal, lookup
from staycourse.modelling.scoring import RiskModel
from staycourse.operators.cumulative import with_row_number
from staycourse.operators.frames import with_columns, unpivot
from staycourse.runtime import run_concurrently, snapshot
from staycourse.sources.reports import group_rows_by, records

NEAR_THRESHOLD_MARGIN = 0.03
CLEAR_MISS_FACTOR = 0.6
MAX_TRIES = 25

_FLAG_STATUS_LABELS = {
    "flagged": "Flagged",
    "just below": "Just below the line, not flagged",
    "not flagged": "Not flagged",
}
_CASE_SUMMARY_SQL = f"concat({lookup('side', _FLAG_STATUS_LABELS)}, if({TARGET} = 1, '; did not complete', '; completed'))"


def _true_positive_sql(threshold: float) -> str:
    return f"{TARGET} = 1 AND clicks_0_29 > 0 AND risk_score >= {literal(threshold)}"


def _flag_status_sql(threshold: float) -> str:
    return (
        f"CASE WHEN risk_score >= {literal(threshold)} THEN 'flagged'"
        f" WHEN risk_score >= {literal(threshold - NEAR_THRESHOLD_MARGIN)} THEN 'just below' ELSE 'not flagged' END"
    )


def example_cases(scored_df: DataFrame, threshold: float) -> DataFrame:
    """Return the full rows for one true positive, one borderline case and one false negative."""
    selection_rules = {
        "flagged": [_true_positive_sql(threshold), "-risk_score", "0.25D"],
        "borderline": [
            f"abs(risk_score - {literal(threshold)}) < {literal(NEAR_THRESHOLD_MARGIN)}",
            "0D",
            "0D",
        ],
        "missed": [
            f"{TARGET} = 1 AND risk_score < {literal(CLEAR_MISS_FACTOR * threshold)}",
            "risk_score",
            "0.5D",
        ],
    }
    candidates_df = unpivot(
        scored_df.filter("n_due_by_30 > 0"),
        LEARNER_RUN_KEYS,
        "case_name",
        ["member", "sort_by", "depth"],
        selection_rules,
    )
    ranked_df = with_row_number(
        candidates_df.filter("member"), ["case_name"], ["sort_by", *LEARNER_RUN_KEYS]
    )
    selected_df = snapshot(ranked_df.filter("position - 1 = floor(depth * group_size)"))
    return scored_df.join(selected_df, list(LEARNER_RUN_KEYS)).selectExpr(
        "case_name",
        "group_size AS pool_size",
        *scored_df.columns,
        f"{_flag_status_sql(threshold)} AS side",
    )


def find_illustrative_case(
    scored_df: DataFrame,
    model: RiskModel,
    threshold: float,
    max_tries: int = MAX_TRIES,
    window_days: int = WINDOW_DAYS,
) -> DataFrame:
    """Return the first true positive with a feasible counterfactual and the number of candidates tried.

    The search descends from the upper quartile of risk, then tries the higher-risk learners. If no candidate
    has a counterfactual, the first one is returned with ``found`` set to false.
    """

    def select_candidates() -> DataFrame:
        eligible_df = scored_df.filter(
            f"n_due_by_30 > 0 AND {_true_positive_sql(threshold)}"
        )
        ranked_df = with_row_number(
            eligible_df.select("risk_score", *LEARNER_RUN_KEYS),
            [],
            ["risk_score DESC", *LEARNER_RUN_KEYS],
        )
        search_order_sql = "if(position > group_size DIV 4, position - group_size DIV 4, group_size - position + 1)"
        search_order_df = snapshot(
            with_columns(ranked_df, turn=search_order_sql)
            .filter(f"turn <= {max_tries}")
            .drop("risk_score")
        )
        return snapshot(eligible_df.join(search_order_df, list(LEARNER_RUN_KEYS)))

    results = run_concurrently(
        scored_df.sparkSession,
        {
            "cases": select_candidates,
            "ceilings": lambda: compute_feature_caps(scored_df),
        },
    )
    counterfactuals_df = find_counterfactuals(
        results["cases"],
        ["turn"],
        model,
        threshold,
        results["ceilings"],
        1,
        window_days=window_days,
    )
    new_values_df = counterfactuals_df.selectExpr(
        "turn", *(f"{name} AS new_{name}" for name in ACTIONABLE), "new_risk"
    )
    evaluated_df = with_columns(
        results["cases"].join(new_values_df, "turn", "left"), failed="new_risk IS NULL"
    )
    return (
        evaluated_df.orderBy("failed", "turn")
        .limit(1)
        .selectExpr(
            "group_size AS pool_size",
            f"int(if(failed, least(group_size, {max_tries}), turn)) AS cases_tried",
            "NOT failed AS found",
            *LEARNER_RUN_KEYS,
            "risk_score",
            "new_risk",
            *(
                column
                for name in ACTIONABLE
                for column in (f"bigint({name}) AS {name}", f"new_{name}")
            ),
        )
    )


def describe_cases(
    explained_df: DataFrame,
    population_df: DataFrame,
    model: RiskModel,
    threshold: float,
    window_days: int = WINDOW_DAYS,
) -> list[dict]:
    """Return three example cases with pseudonym, summary, inputs, top reasons and surrogate rules, but no protected attributes.

    The flagged case comes from `find_illustrative_case` and includes its counterfactual, if any.
    """
    key_cols = ["case_name"]
    case_cols = [*key_cols, "pool_size", *LEARNER_RUN_KEYS]
    jobs = {
        "flagged": lambda: snapshot(
            find_illustrative_case(
                explained_df, model, threshold, window_days=window_days
            )
        ),
        "others": lambda: snapshot(
            example_cases(explained_df, threshold)
            .filter("case_name != 'flagged'")
            .select(case_cols)
        ),
        "background": lambda: Background.measure(population_df),
    }
    results = run_concurrently(explained_df.sparkSession, jobs)
    new_inputs_sql = ", ".join(f"new_{name} AS {name}" for name in ACTIONABLE)
    counterfactual_sql = f"if(found, struct(new_risk, struct({new_inputs_sql}) AS inputs, cases_tried), NULL)"
    flagged_df = with_columns(
        results["flagged"], case_name="'flagged'", counterfactual=counterfactual_sql
    ).select(*case_cols, "counterfactual")
    selected_df = explained_df.join(
        flagged_df.unionByName(results["others"], allowMissingColumns=True),
        list(LEARNER_RUN_KEYS),
    )
    cases_df = snapshot(
        with_columns(
            selected_df,
            side=_flag_status_sql(threshold),
            story=_CASE_SUMMARY_SQL,
            inputs=f"struct({', '.join(MODEL_INPUTS)})",
        )
    )

    reasons = group_rows_by(
        records(top_reasons(cases_df, key_cols, 6), "reason_rank"), "case_name"
    )
    rules = group_rows_by(
        records(
            surrogate_rules(cases_df, key_cols, model, results["background"]),
            "rule_rank",
        ),
        "case_name",
    )
    output_cols = (
        "risk_score",
        "side",
        "story",
        "segment",
        TARGET,
        "inputs",
        "counterfactual",
    )
    return [
        {
            **case,
            "reasons": reasons[case["case_name"]],
            "surrogate_rules": rules[case["case_name"]],
        }
        for case in records(
            cases_df.select(
                *case_cols, *(name for name in output_cols if name in cases_df.columns)
            ),
            *key_cols,
        )
    ]
