"""Rates per protected group, disparity metrics, and the release gate.

Learner rows are scanned once to compute additive counts. All later steps operate on one row per group.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from staycourse.columns import MISSING, PROTECTED_ATTRIBUTES
from staycourse.functions.sql import literal, over, share
from staycourse.functions.statistics import chi_square_tail
from staycourse.operators.frames import with_columns, unpivot, summarise
from staycourse.policy import MAX_RECALL_GAP, MIN_POSITIVES, SIGNIFICANCE, Thresholds
from staycourse.runtime import create_local_df

COUNT_COLUMNS = ("learners", "positives", "flagged", "flagged_positives")


def unpivot_attributes(
    df: DataFrame, id_cols: Sequence[str], attributes: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per input row and attribute, with the value in ``group_name``. Nulls form their own group."""
    group_exprs = {
        attribute: [f"coalesce({attribute}, {literal(MISSING)})"]
        for attribute in attributes
    }
    return unpivot(df, id_cols, "attribute", ["group_name"], group_exprs)


def aggregate_by_attribute(
    df: DataFrame,
    by: Sequence[str],
    attributes: Sequence[str],
    agg_exprs: Mapping[str, str],
) -> DataFrame:
    """Compute additive aggregates per attribute and group, pre-aggregating so that fewer rows are unpivoted."""
    partial_aggs = unpivot_attributes(
        summarise(df, [*by, *attributes], **agg_exprs), [*by, *agg_exprs], attributes
    )
    return summarise(
        partial_aggs,
        [*by, "attribute", "group_name"],
        **{name: f"sum({name})" for name in agg_exprs},
    )


def group_counts(
    scored: DataFrame,
    rules: Mapping[str, str],
    by: Sequence[str] = (),
    attributes: Sequence[str] = PROTECTED_ATTRIBUTES,
) -> DataFrame:
    """Compute `COUNT_COLUMNS` per decision rule, attribute and group. ``rules`` maps names to SQL flag predicates."""
    agg_exprs = {"learners": "count(*)", "positives": "count_if(positive)"}
    for i, rule in enumerate(rules.values()):
        agg_exprs |= {
            f"flagged_{i}": f"count_if({rule})",
            f"caught_{i}": f"count_if(positive AND ({rule}))",
        }
    rule_cols = {name: [f"flagged_{i}", f"caught_{i}"] for i, name in enumerate(rules)}
    id_cols = [*by, "attribute", "group_name", "learners", "positives"]
    return unpivot(
        aggregate_by_attribute(scored, by, attributes, agg_exprs),
        id_cols,
        "decision_rule",
        COUNT_COLUMNS[2:],
        rule_cols,
    )


def group_rates(
    counts: DataFrame, min_positives: int = MIN_POSITIVES, eligible: str = "true"
) -> DataFrame:
    """Add each group's rates. ``gated`` marks eligible groups with enough positives to evaluate recall."""
    return with_columns(
        counts,
        selection_rate=share("flagged", "learners"),
        recall=share("flagged_positives", "positives"),
        false_positive_rate=share(
            "flagged - flagged_positives", "learners - positives"
        ),
        flag_precision=share("flagged_positives", "flagged"),
        gated=f"positives >= {min_positives} AND ({eligible})",
    )


def pooled_recall(keys: Sequence[str]) -> str:
    """Return SQL for the recall pooled across gated groups, over a window partitioned by ``keys``."""
    return f"sum(if(gated, flagged_positives, NULL)) {over(keys)} / sum(if(gated, positives, NULL)) {over(keys)}"


def attribute_summary(rates: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute disparities between each attribute's gated groups, and Pearson's chi-square test of equal recall."""
    keys = [*by, "decision_rule", "attribute"]
    pooled = with_columns(
        rates,
        n_gated=f"count_if(gated) {over(keys)}",
        pooled=pooled_recall(keys),
    )

    def null_unless_comparable(sql: str) -> str:
        return f"if(count_if(gated) >= 2, {sql}, NULL)"

    def gap_sql(rate: str) -> str:
        return f"max(if(gated, {rate}, NULL)) - min(if(gated, {rate}, NULL))"

    # A group's true positives and false negatives deviate from their expected counts by the same amount.
    # Apply Yates's continuity correction when there are exactly two groups.
    deviation = "greatest(abs(flagged_positives - positives * pooled) - if(n_gated = 2, 0.5D, 0D), 0D)"
    statistic = f"try_divide(sum(if(gated, try_divide(pow({deviation}, 2), positives), 0)), max(pooled * (1 - pooled)))"
    summary = summarise(
        pooled,
        keys,
        learners="sum(learners)",
        gated_groups="int(count_if(gated))",
        excluded_groups="sort_array(collect_list(if(gated, NULL, group_name)))",
        recall_gap=null_unless_comparable(gap_sql("recall")),
        parity_difference=null_unless_comparable(gap_sql("selection_rate")),
        odds_difference=null_unless_comparable(
            f"greatest({gap_sql('recall')}, {gap_sql('false_positive_rate')})"
        ),
        impact_ratio=null_unless_comparable(
            "try_divide(min(if(gated, selection_rate, NULL)), max(if(gated, selection_rate, NULL)))"
        ),
        chi_square=null_unless_comparable(statistic),
    )
    return with_columns(
        summary,
        p_value=f"round({chi_square_tail('chi_square', 'gated_groups - 1')}, 6)",
    )


def gate(summary: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add the release gate result. A metric that cannot be computed fails the gate.

    With more than two groups, sampling noise inflates the maximum gap, so the chi-square test is used instead.
    """
    evaluated = with_columns(
        summary,
        gate_rule="if(gated_groups > 2, 'chi_square', 'recall_gap')",
        within_gap=f"coalesce(recall_gap <= {literal(MAX_RECALL_GAP)}, false)",
        passed=f"if(gated_groups > 2, coalesce(p_value >= {literal(SIGNIFICANCE)}, false), within_gap)",
    )
    return with_columns(
        evaluated, released=f"bool_and(passed) {over([*by, 'decision_rule'])}"
    )


def evaluate_fairness_gate(scored: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Evaluate the gate under the mitigated rule. Every protected attribute gets a row, even for empty input."""
    counts = group_counts(scored, {"mitigated": thresholds.mitigated_flag()})
    attributes_df = create_local_df(
        scored.sparkSession,
        [(name,) for name in PROTECTED_ATTRIBUTES],
        "attribute string",
    )
    zero_counts = with_columns(
        attributes_df,
        decision_rule="'mitigated'",
        group_name="string(NULL)",
        **dict.fromkeys(COUNT_COLUMNS, "0L"),
    )
    return gate(attribute_summary(group_rates(counts.unionByName(zero_counts))))
