"""Caseloads, thresholds and metrics by coaching capacity (the fraction of learners that coaches can see)."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame

from staycourse.evaluation.curves import score_curve
from staycourse.functions.sql import literals, is_in_sql, share
from staycourse.operators.cumulative import running_totals, with_row_number
from staycourse.operators.frames import with_columns, summarise
from staycourse.operators.quantiles import compute_quantile_grid
from staycourse.runtime import collect_bounded, create_local_df

_SKETCH_ACCURACY = 10_000


def with_caseload(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[str], capacity: float
) -> DataFrame:
    """Add each row's ``position`` in its group and an ``in_caseload`` flag for the top ``capacity`` fraction, rounded up."""
    if not 0 < capacity <= 1:
        raise ValueError(
            f"capacity must be a share above 0 and at most 1, not {capacity}"
        )
    limit_sql = f"ceil({Decimal(str(capacity)):f} * group_size)"
    return with_columns(
        with_row_number(df, group_cols, order_by),
        in_caseload=f"position <= {limit_sql}",
    ).drop("group_size")


def _capacity_cutoff_rows(scored_df: DataFrame, percents: range) -> DataFrame:
    """Return the score curve row at the cutoff for each capacity with a non-empty caseload."""
    # A cutoff must be within half a row of a score's rank range, which rules out most scores.
    candidates_df = with_columns(
        score_curve(scored_df),
        first="(100 * (reached - learners) + 49) DIV total_learners + 1",
        last="(100 * reached + 50) DIV total_learners",
    ).filter("first <= last")
    capacities_df = with_columns(
        candidates_df, capacity_percent="explode(sequence(int(first), int(last)))"
    )
    caseload_sizes_df = with_columns(
        capacities_df,
        n_flagged="bigint(bround(0.01 * capacity_percent * total_learners))",
    )
    cutoffs_df = caseload_sizes_df.filter(
        is_in_sql("capacity_percent", percents)
    ).selectExpr(
        "capacity_percent",
        "risk_score",
        "n_flagged",
        "learners AS tied",
        "n_flagged - (reached - learners) AS taken",
        "caught - if(taken < tied, positives, 0) AS tp",
        "total_positives",
    )
    return cutoffs_df.filter("taken BETWEEN 1 AND tied")


def capacity_curve(
    scored_df: DataFrame, tie_break_cols: Sequence[str], percents: range = range(5, 61)
) -> DataFrame:
    """Compute top-k recall and precision for each capacity percentage.

    Metrics come from per-score counts. Individual rows are ranked only when a cutoff splits a group of tied scores.
    """
    cutoffs = {
        row.capacity_percent: row
        for row in collect_bounded(
            _capacity_cutoff_rows(scored_df, percents), "the capacity curve"
        )
    }
    split_ties = {
        (row.risk_score, row.taken) for row in cutoffs.values() if row.taken < row.tied
    }
    tied_tp_counts = {}
    if split_ties:
        scores, ranks = map(set, zip(*split_ties))
        tied_df = scored_df.filter(is_in_sql("risk_score", scores)).selectExpr(
            "risk_score", *tie_break_cols, "1 AS n", "positive"
        )
        ranked_df = running_totals(
            with_columns(tied_df, tp="int(positive)"),
            ["risk_score"],
            tie_break_cols,
            ["n", "tp"],
        )
        boundary_rows = collect_bounded(
            ranked_df.filter(is_in_sql("cum_n", ranks)), "the capacity curve"
        )
        tied_tp_counts = {
            (row.risk_score, row.cum_n): row.cum_tp
            for row in boundary_rows
            if (row.risk_score, row.cum_n) in split_ties
        }

    counts_by_percent = {
        p: (row.n_flagged, row.tp + tied_tp_counts.get((row.risk_score, row.taken), 0))
        for p, row in cutoffs.items()
    }
    total_positives = (
        next(iter(cutoffs.values())).total_positives
        if cutoffs
        else scored_df.filter("positive").count()
    )
    points = [
        (percent, *counts_by_percent.get(percent, (0, 0))) for percent in percents
    ]
    return with_columns(
        create_local_df(
            scored_df.sparkSession,
            points,
            "capacity_percent int, n_flagged bigint, tp bigint",
        ),
        recall=f"try_divide(tp, {total_positives}L)",
        flag_precision="try_divide(tp, n_flagged)",
    )


def threshold_curve(
    curve: DataFrame, permilles: range = range(50, 601, 25)
) -> DataFrame:
    """Compute the threshold, flagged count, recall and precision for each capacity in per mille. All ties are flagged."""
    steps = range(1000 - permilles[-1], 1001 - permilles[0], permilles.step)
    thresholds_df = compute_quantile_grid(
        curve,
        [],
        "risk_score",
        steps,
        1000,
        "learners",
        ["reached", "caught", "total_positives"],
    )
    grid_df = create_local_df(
        curve.sparkSession, [(step,) for step in steps], "step int"
    )
    return grid_df.join(thresholds_df, "step", "left").selectExpr(
        "1000 - step AS capacity_permille",
        "quantile AS threshold",
        "coalesce(reached, 0) AS n_flagged",
        f"{share('caught', 'total_positives')} AS recall",
        f"{share('caught', 'reached')} AS flag_precision",
    )


def approximate_thresholds(
    scored_df: DataFrame,
    group_cols: Sequence[str],
    percents: Sequence[int] = (10, 25, 50),
) -> DataFrame:
    """Estimate capacity thresholds from one mergeable quantile sketch per group, with at most 0.01% rank error."""
    levels_sql = literals(1 - percent / 100 for percent in percents)
    quantiles_df = summarise(
        scored_df,
        group_cols,
        learners="count(*)",
        cuts=f"percentile_approx(risk_score, array({levels_sql}), {_SKETCH_ACCURACY})",
    )
    thresholds_sql = f"inline(arrays_zip(array({literals(percents)}), cuts)) AS (capacity_percent, threshold)"
    return quantiles_df.selectExpr(*group_cols, "learners", thresholds_sql).select(
        *group_cols, "capacity_percent", "learners", "threshold"
    )
