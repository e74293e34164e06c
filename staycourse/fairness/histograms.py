"""Score histograms per group and outcome, for analysing fairness at any capacity without learner-level data."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from staycourse.columns import PROTECTED_ATTRIBUTES
from staycourse.fairness.groups import unpivot_attributes, group_rates
from staycourse.functions.sql import over
from staycourse.operators.frames import with_columns, unpivot, summarise

BINS = 1_000


def score_histograms(
    scored: DataFrame, attributes: Sequence[str] = PROTECTED_ATTRIBUTES
) -> DataFrame:
    """Count learners per attribute, group, outcome and score bin. Attributes are not cross-tabulated."""
    # Compare with the nearest edge instead of flooring, so floating-point error cannot put an edge value one bin too low.
    nearest_edge = f"rint(risk_score * {BINS})"
    binned = with_columns(
        scored,
        bin_no=f"least(int({nearest_edge}) - int(risk_score < {nearest_edge} / {BINS}), {BINS - 1})",
    )
    unpivoted = unpivot_attributes(
        binned, ["positive AS non_completion", "bin_no"], attributes
    )
    return summarise(
        unpivoted,
        ["attribute", "group_name", "non_completion", "bin_no"],
        learners="count(*)",
    )


def _threshold_bins(histograms: DataFrame, percents: range) -> dict[int, int]:
    """Map each capacity percentage to the lowest threshold bin whose flag rate is closest to it."""
    bin_counts = np.zeros(BINS, dtype=np.int64)
    # Each attribute covers every learner, so summing across attributes preserves the proportions.
    for bin_no, learners in summarise(
        histograms, ["bin_no"], learners="sum(learners)"
    ).collect():
        bin_counts[bin_no] = learners
    tail_counts = bin_counts[::-1].cumsum()[::-1]
    return {
        percent: int(np.abs(100 * tail_counts - percent * tail_counts[0]).argmin())
        for percent in percents
    }


def recall_by_capacity(
    histograms: DataFrame, percents: range = range(10, 51)
) -> DataFrame:
    """Compute each group's recall and flag rate at each capacity, with their disparities across gated groups."""
    threshold_exprs = {
        percent: [str(bin_no)]
        for percent, bin_no in _threshold_bins(histograms, percents).items()
    }
    counts = summarise(
        unpivot(
            histograms,
            histograms.columns,
            "capacity_percent",
            ["cut_bin"],
            threshold_exprs,
        ),
        ["capacity_percent", "attribute", "group_name", "cut_bin"],
        learners="sum(learners)",
        positives="sum(if(non_completion, learners, 0))",
        flagged="sum(if(bin_no >= cut_bin, learners, 0))",
        flagged_positives="sum(if(non_completion AND bin_no >= cut_bin, learners, 0))",
    )
    window = over(["capacity_percent", "attribute"])

    def gated_agg_sql(agg_func: str, rate: str) -> str:
        return f"if(count_if(gated) {window} >= 2, {agg_func}(if(gated, {rate}, NULL)) {window}, NULL)"

    return group_rates(counts).selectExpr(
        "capacity_percent",
        "attribute",
        "group_name",
        "cut_bin",
        "recall",
        "selection_rate AS flag_rate",
        "gated",
        f"{gated_agg_sql('max', 'recall')} - {gated_agg_sql('min', 'recall')} AS recall_gap",
        f"try_divide({gated_agg_sql('min', 'selection_rate')}, {gated_agg_sql('max', 'selection_rate')}) AS flag_rate_ratio",
    )
