"""Threshold rules that equalise recall across groups (Hardt, Price and Srebro, 2016).

Both rules are fitted on the exact per-group score curves from `group_curves`.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from staycourse.columns import MISSING
from staycourse.evaluation.curves import capacity_threshold, score_curve
from staycourse.functions.hashing import uniform
from staycourse.functions.sql import literal, lookup, over, share
from staycourse.operators.frames import with_columns, unpivot, summarise
from staycourse.operators.quantiles import compute_quantile_grid
from staycourse.policy import CAPACITY, MIN_POSITIVES, SEED, Thresholds
from staycourse.runtime import collect_bounded, run_concurrently, snapshot

RECALL_STEPS = 1_000
# Greater than any probability, so no row is flagged.
NO_FLAG_THRESHOLD = 2.0


def _with_group_name(scored: DataFrame, group_col: str) -> DataFrame:
    return with_columns(scored, group_name=f"coalesce({group_col}, {literal(MISSING)})")


def group_curves(scored: DataFrame, group_col: str = "gender") -> DataFrame:
    """Compute each group's score curve from its labelled rows."""
    return score_curve(
        _with_group_name(scored.where("positive IS NOT NULL"), group_col),
        ["group_name"],
    )


def _filter_to_best_step(
    candidates: DataFrame, step_metrics: DataFrame, *order_by: str
) -> DataFrame:
    """Keep only the candidates for the step ranked first by ``order_by``."""
    return candidates.join(
        F.broadcast(step_metrics.orderBy(*map(F.expr, order_by)).limit(1)), "step"
    )


def equal_opportunity(
    curves: DataFrame, capacity: float = CAPACITY, targets: range = range(200, 801)
) -> DataFrame:
    """Fit one threshold per group so that recall is equal and the overall flag rate is closest to capacity.

    ``targets`` are the candidate recalls, in thousandths. Flagged counts come from joining to the curve on
    the true positive count, which avoids comparing every score with every threshold.
    """
    steps = range(
        RECALL_STEPS - targets[-1], RECALL_STEPS - targets[0] + 1, targets.step
    )
    thresholds = compute_quantile_grid(
        curves,
        ["group_name"],
        "risk_score",
        steps,
        RECALL_STEPS,
        "positives",
        ["caught"],
    )
    candidates = snapshot(
        summarise(
            curves.join(thresholds, ["group_name", "caught"]).where(
                "risk_score >= quantile"
            ),
            ["group_name", "step", "quantile"],
            flagged="max(reached)",
            learners="max(total_learners)",
            positives="max(total_positives)",
        )
    )
    step_metrics = summarise(
        candidates,
        ["step"],
        overall_flag_rate="sum(flagged) / sum(learners)",
        miss=f"abs(sum(flagged) - {Decimal(str(capacity)):f} * sum(learners))",
    )
    return _filter_to_best_step(candidates, step_metrics, "miss", "-step").selectExpr(
        "group_name",
        "positives",
        "quantile AS threshold",
        f"({RECALL_STEPS} - step) / {RECALL_STEPS} AS target_recall",
        "overall_flag_rate",
    )


def _lower_hull(points: pd.DataFrame) -> pd.DataFrame:
    """Return the lower convex hull vertices of false positives against true positives, including both endpoints."""
    points = points.sort_values("caught")
    x = points["caught"].tolist()
    y = points["false_alarms"].tolist()
    hull_indices: list[int] = []
    for c in range(len(x)):
        while len(hull_indices) > 1:
            a, b = hull_indices[-2:]
            if (y[b] - y[a]) * (x[c] - x[b]) < (y[c] - y[b]) * (x[b] - x[a]):
                break
            hull_indices.pop()
        hull_indices.append(c)
    return points.iloc[hull_indices]


def _roc_convex_hull(curves: DataFrame) -> DataFrame:
    """Compute the convex hull of each group's ROC curve.

    A point inside the hull of any subset is also inside the full hull, so each partition is reduced to a
    partial hull and only its vertices are shuffled.
    """
    points = curves.where(
        "positives > 0 AND total_learners > total_positives"
    ).selectExpr(
        "group_name",
        "risk_score",
        "caught",
        "reached - caught AS false_alarms",
        "total_learners",
        "total_positives",
    )

    def compute_partial_hulls(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        hulls: dict[str, pd.DataFrame] = {}
        for batch in batches:
            for name, group in batch.groupby("group_name"):
                hulls[name] = _lower_hull(pd.concat([hulls.get(name), group]))
        yield from hulls.values()

    def merge_hulls(vertices: pd.DataFrame) -> pd.DataFrame:
        origin = vertices.head(1).assign(
            risk_score=NO_FLAG_THRESHOLD, caught=0, false_alarms=0
        )
        return _lower_hull(pd.concat([origin, vertices]))

    return (
        points.mapInPandas(compute_partial_hulls, points.schema)
        .groupBy("group_name")
        .applyInPandas(merge_hulls, points.schema)
    )


def recall_parity(curves: DataFrame) -> DataFrame:
    """Fit randomised per-group thresholds that maximise balanced accuracy subject to exactly equal recall."""
    window = over(["group_name"], ["caught"])
    edges = snapshot(
        with_columns(
            _roc_convex_hull(curves),
            **{
                f"next_{name}": f"lead({name}) {window}"
                for name in ("risk_score", "caught", "false_alarms")
            },
        )
    )

    def first_step_sql(true_positives: str) -> str:
        return f"({true_positives} * {RECALL_STEPS} + total_positives - 1) DIV total_positives"

    step_ranges = with_columns(
        edges,
        first=first_step_sql("caught"),
        last=f"coalesce({first_step_sql('next_caught')} - 1, {RECALL_STEPS})",
    ).where("first <= last")
    candidates = with_columns(
        with_columns(step_ranges, step="explode(sequence(first, last))"),
        loose_weight=share(
            f"step * total_positives - caught * {RECALL_STEPS}",
            f"(next_caught - caught) * {RECALL_STEPS}",
        ),
        false_positive_rate=(
            "(false_alarms + loose_weight * coalesce(next_false_alarms - false_alarms, 0))"
            " / (total_learners - total_positives)"
        ),
    )
    # Round so that steps on a plateau of the objective tie, as they would in exact arithmetic.
    loss = f"round(sum(total_learners * false_positive_rate) / sum(total_learners) - step / {RECALL_STEPS}, 12)"
    return _filter_to_best_step(
        candidates, summarise(candidates, ["step"], loss=loss), "loss", "step"
    ).selectExpr(
        "group_name",
        f"step / {RECALL_STEPS} AS target_recall",
        "false_positive_rate",
        "risk_score AS strict_threshold",
        "if(loose_weight = 0, risk_score, next_risk_score) AS loose_threshold",
        "loose_weight",
    )


@dataclass(frozen=True)
class Mitigations:
    """Fitted mitigation rules: the operating ``thresholds``, and the `recall_parity` rows for comparison."""

    thresholds: Thresholds
    parity: Sequence[Row]

    def chances(self) -> dict[str, str]:
        """Return SQL for a row's flag probability per mitigation. Groups without a rule use the single threshold."""

        def lookup_parity(column: str, default: float | None) -> str:
            return lookup(
                "group_name",
                {rule.group_name: rule[column] for rule in self.parity},
                default,
            )

        return {
            "none": f"if({self.thresholds.single_flag()}, 1D, 0D)",
            "equal_opportunity": f"if({self.thresholds.mitigated_flag('group_name')}, 1D, 0D)",
            "recall_parity": (
                f"CASE WHEN risk_score >= {lookup_parity('strict_threshold', self.thresholds.single)} THEN 1D"
                f" WHEN risk_score >= {lookup_parity('loose_threshold', None)} THEN {lookup_parity('loose_weight', 0.0)} ELSE 0D END"
            ),
        }

    def decide(
        self,
        scored: DataFrame,
        key: Sequence[str],
        group_col: str = "gender",
        seed: int = SEED,
    ) -> DataFrame:
        """Return each row's flag under every mitigation. The randomised rule uses a seeded hash of the key."""
        flags = (
            f"{uniform(*key, seed=seed)} < {probability} AS flagged_{name}"
            for name, probability in self.chances().items()
        )
        return _with_group_name(scored, group_col).selectExpr(
            *key, "group_name", "risk_score", *flags
        )


def fit_mitigations(
    training: DataFrame,
    capacity: float = CAPACITY,
    group_col: str = "gender",
    parity: bool = True,
) -> Mitigations:
    """Fit the single threshold on all training scores, and the per-group rules on labelled rows only."""
    spark = training.sparkSession

    def fit_rule(
        rule: Callable[[DataFrame], DataFrame], curves: DataFrame
    ) -> list[Row]:
        return sorted(collect_bounded(rule(curves), "a fitted threshold rule"))

    def fit_group_rules() -> dict[str, list[Row]]:
        curves = group_curves(training, group_col)
        rules = {"equal": partial(equal_opportunity, capacity=capacity)}
        if parity:
            rules["parity"] = recall_parity
        return run_concurrently(
            spark,
            {name: partial(fit_rule, rule, curves) for name, rule in rules.items()},
        )

    fitted = run_concurrently(
        spark,
        {
            "groups": fit_group_rules,
            "single": lambda: capacity_threshold(score_curve(training), capacity),
        },
    )
    group_thresholds = {
        rule.group_name: rule.threshold for rule in fitted["groups"]["equal"]
    }
    return Mitigations(
        Thresholds(fitted["single"], group_thresholds),
        fitted["groups"].get("parity", ()),
    )


def fit_thresholds(
    training: DataFrame, capacity: float = CAPACITY, group_col: str = "gender"
) -> Thresholds:
    """Fit only the operating thresholds of `fit_mitigations`, skipping recall parity."""
    return fit_mitigations(training, capacity, group_col, parity=False).thresholds


def compare_mitigations(
    holdout: DataFrame, flag_probabilities: Mapping[str, str], group_col: str = "gender"
) -> DataFrame:
    """Compute the expected flag rate, recall, precision and recall gap under each mitigation."""
    agg_exprs = {"learners": "count(*)", "positives": "count_if(positive)"}
    metric_exprs = {}
    for i, (name, probability) in enumerate(flag_probabilities.items()):
        flagged = f"flagged_{i}"
        true_positives = f"caught_{i}"
        agg_exprs |= {
            flagged: f"sum({probability})",
            true_positives: f"sum(if(positive, {probability}, 0))",
        }
        recall = f"if(positives >= {MIN_POSITIVES}, {true_positives} / positives, NULL)"
        metric_exprs[name] = [
            share(f"sum({flagged})", "sum(learners)"),
            share(f"sum({true_positives})", "sum(positives)"),
            share(f"sum({true_positives})", f"sum({flagged})"),
            f"if(count({recall}) >= 2, max({recall}) - min({recall}), NULL)",
        ]
    group_totals = summarise(
        _with_group_name(holdout, group_col), ["group_name"], **agg_exprs
    )
    return unpivot(
        group_totals,
        [],
        "mitigation",
        ["flag_rate", "recall", "flag_precision", f"{group_col}_recall_gap"],
        metric_exprs,
    )
