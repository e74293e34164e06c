"""Champion/challenger comparison to determine eligibility for registration and release review."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from staycourse.fairness.groups import attribute_summary, gate, group_rates
from staycourse.fairness.mitigation import fit_thresholds
from staycourse.functions.sql import literal, lookup, share
from staycourse.monitoring.batches import (
    compute_batch_counts,
    compute_cumulative_counts,
)
from staycourse.monitoring.drift import BATCH_COLUMN, list_batches
from staycourse.operators.cumulative import running_totals
from staycourse.operators.frames import with_columns, unpivot, summarise
from staycourse.policy import CAPACITY
from staycourse.runtime import run_concurrently

MAX_AUC_LOSS = 0.01
MAX_RECALL_LOSS = 0.02
MODEL_ROLES = ("champion", "challenger")


def decide(comparison: DataFrame) -> DataFrame:
    """Add registration and review decisions from both models' AUC and recall and the challenger's ``gate_pass``."""
    rejection_rules = {
        "auc": f"champion_auc - challenger_auc > {literal(MAX_AUC_LOSS)}",
        "recall": f"champion_recall - challenger_recall > {literal(MAX_RECALL_LOSS)}",
        "fairness": "NOT gate_pass",
    }
    reasons = ", ".join(
        f"if({condition}, {literal(name)}, NULL)"
        for name, condition in rejection_rules.items()
    )
    return with_columns(
        comparison,
        reasons=f"array_compact(array({reasons}))",
        registered="NOT arrays_overlap(reasons, array('auc', 'recall'))",
        eligible="size(reasons) = 0",
    )


def _compute_cumulative_curves(
    outcomes: DataFrame, batches: Sequence[str]
) -> DataFrame:
    """Compute both models' score curves in one sort. Counts with suffix ``i`` cover batches through ``batches[i]``."""
    score_columns = {"champion": ["risk_score"], "challenger": ["challenger_score"]}
    counts = {}
    for i, batch in enumerate(batches):
        counts[f"positives_{i}"] = (
            f"count_if({BATCH_COLUMN} <= {literal(batch)} AND positive)"
        )
        counts[f"negatives_{i}"] = (
            f"count_if({BATCH_COLUMN} <= {literal(batch)} AND NOT positive)"
        )
    scores = unpivot(
        outcomes, [BATCH_COLUMN, "positive"], "role", ["risk_score"], score_columns
    )
    return running_totals(
        summarise(scores, ["role", "risk_score"], **counts),
        ["role"],
        ["risk_score"],
        list(counts),
    )


def _compute_cumulative_metrics(
    curves: DataFrame, batches: Sequence[str], threshold_sql: str
) -> DataFrame:
    """Compute each model's cumulative AUC, and its recall at ``threshold_sql``, as of each batch."""
    aggregations = {}
    for i in range(len(batches)):
        positives = f"positives_{i}"
        negatives = f"negatives_{i}"
        u_statistic = f"sum({positives} * (cum_{negatives} - {negatives} / 2))"
        aggregations[f"auc_{i}"] = (
            f"try_divide({u_statistic}, double(sum({positives})) * sum({negatives}))"
        )
        aggregations[f"recall_{i}"] = share(
            f"sum(if(risk_score >= {threshold_sql}, {positives}, 0))",
            f"sum({positives})",
        )
    metric_columns = {
        batch: [f"auc_{i}", f"recall_{i}"] for i, batch in enumerate(batches)
    }
    return unpivot(
        summarise(curves, ["role"], **aggregations),
        ["role"],
        BATCH_COLUMN,
        ["auc", "recall"],
        metric_columns,
    )


def evaluate_challenger(
    train_df: DataFrame,
    outcomes: DataFrame,
    champion_threshold: float,
    capacity: float = CAPACITY,
) -> DataFrame:
    """Return the decision as of each batch, using all rows to date with an outcome and a ``challenger_score``."""

    def use_challenger_score(scored_df: DataFrame) -> DataFrame:
        return with_columns(
            scored_df.filter("challenger_score IS NOT NULL"),
            risk_score="challenger_score",
        )

    comparable_df = outcomes.filter("challenger_score IS NOT NULL")
    batches = list_batches(comparable_df) or [""]
    results = run_concurrently(
        outcomes.sparkSession,
        {
            "thresholds": lambda: fit_thresholds(
                use_challenger_score(train_df), capacity
            ),
            "curves": lambda: _compute_cumulative_curves(comparable_df, batches),
        },
    )
    thresholds = results["thresholds"]
    threshold_sql = lookup(
        "role", {"champion": champion_threshold, "challenger": thresholds.single}
    )
    metrics = _compute_cumulative_metrics(results["curves"], batches, threshold_sql)
    pivot_exprs = {
        f"{role}_{metric}": f"max(if(role = {literal(role)}, {metric}, NULL))"
        for metric in ("auc", "recall")
        for role in MODEL_ROLES
    }
    counts = compute_cumulative_counts(
        compute_batch_counts(
            use_challenger_score(outcomes), {"mitigated": thresholds.mitigated_flag()}
        )
    )
    gate_results = gate(
        attribute_summary(group_rates(counts), [BATCH_COLUMN]), [BATCH_COLUMN]
    )
    gate_status = summarise(gate_results, [BATCH_COLUMN], gate_pass="bool_and(passed)")
    return decide(
        summarise(metrics, [BATCH_COLUMN], **pivot_exprs).join(
            gate_status, BATCH_COLUMN
        )
    )
