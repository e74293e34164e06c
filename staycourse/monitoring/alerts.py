"""Alert rules for monitoring metrics, with escalation for consecutive breaches."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from staycourse.functions.sql import literal, lookup, over, share
from staycourse.monitoring.batches import SIGNIFICANCE_ONLY_ATTRIBUTE
from staycourse.monitoring.drift import BATCH_COLUMN, PSI_ALERT, PSI_WARNING
from staycourse.operators.frames import with_columns, unpivot, union_all
from staycourse.policy import MAX_RECALL_GAP, SIGNIFICANCE

CUMULATIVE_SCOPE = "running_total"

_RECOMMENDED_ACTIONS = {
    "auc_floor": "Rule out a data fault; if the next batch is also below the floor, run a retraining trial.",
    "recall_drop": "Rule out a data fault, and compare with the batch's flag rate.",
    "flag_rate_band": "Agree with the coaching leads whether to move the threshold for this cohort.",
    "score_psi": "Find the inputs that moved; a changed mix of courses is expected.",
    "input_drift": "Find the inputs that moved; a changed mix of courses is expected.",
}
_FAIRNESS_ACTION = "If high, open an incident and tell the ethics committee; if low, watch the running total."


@dataclass(frozen=True)
class AlertThresholds:
    """Metric thresholds that trigger alerts."""

    auc_floor: float = 0.70
    recall_drop: float = 0.05
    least_flag_rate: float = 0.15
    greatest_flag_rate: float = 0.35
    psi_warning: float = PSI_WARNING
    psi_alert: float = PSI_ALERT
    share_drifted: float = 0.30
    recall_gap: float = MAX_RECALL_GAP
    significance: float = SIGNIFICANCE

    def off_capacity(self) -> str:
        return f"flag_rate NOT BETWEEN {literal(self.least_flag_rate)} AND {literal(self.greatest_flag_rate)}"


def _evaluate_alert_rules(
    metrics: DataFrame, rules: dict[str, tuple[str, str]]
) -> DataFrame:
    """Evaluate ``rules``, which maps rule names to (metric, severity) SQL. Severity is null unless the rule fires."""
    return unpivot(
        metrics,
        [f"{BATCH_COLUMN} AS alert_scope"],
        "rule_name",
        ["figure", "severity"],
        rules,
    )


def _build_fairness_alerts(
    fairness: DataFrame, limits: AlertThresholds, scope: str, gap_severity: str
) -> DataFrame:
    is_significance_only = f"attribute = {literal(SIGNIFICANCE_ONLY_ATTRIBUTE)}"
    return fairness.filter("decision_rule = 'mitigated'").selectExpr(
        f"{scope} AS alert_scope",
        f"concat(attribute, if({is_significance_only}, '_test', '_gap')) AS rule_name",
        f"if({is_significance_only}, p_value, recall_gap) AS figure",
        f"CASE WHEN {is_significance_only} AND p_value < {literal(limits.significance)} THEN 'high'"
        f" WHEN recall_gap > {literal(limits.recall_gap)} THEN {gap_severity} END AS severity",
    )


def build_alerts(
    performance: DataFrame,
    stability: DataFrame,
    fairness: DataFrame,
    running: DataFrame,
    drift: DataFrame | None = None,
    limits: AlertThresholds = AlertThresholds(),
) -> DataFrame:
    """Return one row per rule triggered by a batch in ``performance`` or by the latest cumulative metrics."""
    performance_df = performance.withColumn(
        "all_recall", performance.selectExpr(share("sum(tp)", "sum(tp + fn)")).scalar()
    )
    batch_rules = {
        "auc_floor": (
            "roc_auc",
            f"if(roc_auc < {literal(limits.auc_floor)}, 'high', NULL)",
        ),
        "recall_drop": (
            "recall",
            f"if(all_recall - recall > {literal(limits.recall_drop)}, 'medium', NULL)",
        ),
        "flag_rate_band": ("flag_rate", f"if({limits.off_capacity()}, 'medium', NULL)"),
        "score_psi": (
            "psi",
            f"CASE WHEN psi >= {literal(limits.psi_alert)} THEN 'high'"
            f" WHEN psi >= {literal(limits.psi_warning)} THEN 'low' END",
        ),
    }
    latest_df = with_columns(
        running, latest=f"max({BATCH_COLUMN}) {over(['decision_rule', 'attribute'])}"
    ).filter(f"{BATCH_COLUMN} = latest")
    # A single batch is a small sample, so its recall gap is low severity unless it is statistically significant.
    gap_severity = f"if(p_value < {literal(limits.significance)}, 'high', 'low')"
    candidates = [
        _evaluate_alert_rules(
            performance_df.join(
                stability.select(BATCH_COLUMN, "psi"), BATCH_COLUMN, "left"
            ),
            batch_rules,
        ),
        _build_fairness_alerts(fairness, limits, BATCH_COLUMN, gap_severity),
        _build_fairness_alerts(latest_df, limits, literal(CUMULATIVE_SCOPE), "'high'"),
    ]
    if drift is not None:
        rule = (
            "share_drifted",
            f"if(share_drifted >= {literal(limits.share_drifted)}, 'medium', NULL)",
        )
        candidates.append(
            _evaluate_alert_rules(
                drift.select(BATCH_COLUMN, "share_drifted").distinct(),
                {"input_drift": rule},
            )
        )
    return (
        union_all(candidates)
        .filter("severity IS NOT NULL")
        .selectExpr(
            "alert_scope",
            "rule_name",
            "severity",
            "figure",
            f"if(bool_or(severity = 'high') {over(['alert_scope'])}, 'alert', 'warning') AS scope_status",
            f"{lookup('rule_name', _RECOMMENDED_ACTIONS, _FAIRNESS_ACTION)} AS response",
        )
    )


def find_consecutive_breaches(
    performance: DataFrame,
    running: DataFrame,
    limits: AlertThresholds = AlertThresholds(),
) -> DataFrame:
    """Escalate if two consecutive batches are below the AUC floor or a cumulative recall gap widens across three."""
    signals = performance.selectExpr(
        BATCH_COLUMN, "'auc' AS signal_name", "roc_auc AS figure"
    ).unionByName(
        running.filter(
            f"decision_rule = 'mitigated' AND attribute != {literal(SIGNIFICANCE_ONLY_ATTRIBUTE)}"
        ).selectExpr(BATCH_COLUMN, "attribute AS signal_name", "recall_gap AS figure")
    )
    window = over(["signal_name"], [BATCH_COLUMN])
    # ``restart`` is null when a batch continues the streak; otherwise it holds the reset value, 0 or 1.
    resets_df = with_columns(
        signals,
        batch_no=f"row_number() {window}",
        restart=(
            f"CASE WHEN signal_name = 'auc' THEN if(figure < {literal(limits.auc_floor)}, NULL, 0)"
            f" WHEN figure IS NULL THEN 0 ELSE if(figure > lag(figure) {window}, NULL, 1) END"
        ),
    )
    streak_sql = f"batch_no - coalesce(max(batch_no - restart) {window}, 0)"
    streaks = resets_df.selectExpr(*signals.columns, f"{streak_sql} AS streak")
    return with_columns(streaks, escalate="streak >= if(signal_name = 'auc', 2, 3)")
