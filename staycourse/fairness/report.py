"""Fairness audit report for a model."""

from pyspark.sql import DataFrame

from staycourse.fairness.groups import (
    attribute_summary,
    gate,
    group_counts,
    group_rates,
)
from staycourse.fairness.power import power_check
from staycourse.modelling.registry import failing_attributes
from staycourse.policy import Thresholds
from staycourse.runtime import snapshot
from staycourse.sources.reports import group_rows_by, records


def fairness_audit(holdout: DataFrame, thresholds: Thresholds) -> dict:
    """Report group rates, disparities and the gate result, before and after mitigation."""
    rates = snapshot(group_rates(group_counts(holdout, thresholds.rules())))
    tables = {
        "groups": group_rows_by(
            records(rates, "attribute", "group_name"), "decision_rule"
        ),
        "gate": group_rows_by(
            records(gate(attribute_summary(rates)), "attribute"), "decision_rule"
        ),
        "power_check": group_rows_by(
            records(power_check(rates), "attribute"), "decision_rule"
        ),
    }
    before, after = (
        {name: by_rule.get(rule, []) for name, by_rule in tables.items()}
        for rule in thresholds.rules()
    )
    failing = failing_attributes(after["gate"])
    return {
        "before": before,
        "after": after,
        "gate_passed": not failing,
        "failing_attributes": failing,
    }
