"""Aggregate scores and outcomes by risk band and cohort."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from staycourse.fairness.groups import aggregate_by_attribute
from staycourse.functions.sql import bin_index_sql, literal, share
from staycourse.operators.frames import with_columns, unpivot, summarise
from staycourse.operators.quantiles import compute_quantile_grid
from staycourse.policy import MIN_CELL_SIZE

BREAKDOWNS = ("course_run", "imd_band", "highest_education", "overall")


def calibration(curve: DataFrame, bands: int = 10) -> DataFrame:
    """Compare predicted and observed risk in equal-frequency bands. Tied scores always fall in the same band."""
    quantile_rows = compute_quantile_grid(
        curve, [], "risk_score", range(bands + 1), bands, "learners"
    ).collect()
    edges = sorted({row.quantile for row in quantile_rows})[1:]
    band_stats_df = summarise(
        with_columns(
            curve, band=bin_index_sql("risk_score", edges, cut_belongs_below=True)
        ),
        ["band"],
        learners="sum(learners)",
        predicted="sum(learners * risk_score) / sum(learners)",
        observed="sum(positives) / sum(learners)",
    )
    ordered_df = band_stats_df.selectExpr(
        "posexplode(sort_array(collect_list(struct(*)))) AS (place, band)"
    )
    return ordered_df.selectExpr(
        "place + 1 AS band_no", "band.learners", "band.predicted", "band.observed"
    )


def risk_bands(
    scored_df: DataFrame,
    threshold: float,
    fixed_edges: Sequence[float] = (0.0, 0.2, 0.4, 0.8),
) -> DataFrame:
    """Aggregate learners and outcomes by fixed risk band, adding the threshold as a lower edge. Empty bands are kept."""
    edges = sorted({*fixed_edges, threshold})
    band_exprs = {
        index
        + 1: [
            literal(edge),
            f"count_if(band = {index})",
            f"avg(if(band = {index}, int(positive), NULL))",
            share(f"count_if(band = {index})", "count(*)"),
            literal(edge >= threshold),
        ]
        for index, edge in enumerate(edges)
    }
    value_cols = [
        "lower_edge",
        "learners",
        "non_completion_rate",
        "learner_share",
        "flagged",
    ]
    return unpivot(
        with_columns(scored_df, band=bin_index_sql("risk_score", edges[1:])),
        [],
        "band_no",
        value_cols,
        band_exprs,
    )


def cohort_breakdowns(
    scored_df: DataFrame, threshold: float, min_cell_size: int = MIN_CELL_SIZE
) -> DataFrame:
    """Aggregate risk metrics by each breakdown attribute. Small cells are suppressed except for their count."""
    agg_exprs = {
        "learners": "count(*)",
        "positives": "count_if(positive)",
        "withdrawn": "count_if(withdrew)",
        "known": "count(withdrew)",
        "risk": "sum(risk_score)",
        "flagged": f"count_if(risk_score >= {literal(threshold)})",
    }
    labelled_df = with_columns(
        scored_df,
        course_run="concat(code_module, ' ', code_presentation)",
        overall="'all'",
    )
    metric_exprs = {
        "non_completion_rate": "positives / learners",
        "withdrawal_rate": "try_divide(withdrawn, known)",
        "mean_risk": "risk / learners",
        "flag_rate": "flagged / learners",
    }
    return aggregate_by_attribute(labelled_df, [], BREAKDOWNS, agg_exprs).selectExpr(
        "attribute AS breakdown",
        "group_name",
        "learners",
        *(
            f"if(learners < {min_cell_size}, NULL, {sql}) AS {name}"
            for name, sql in metric_exprs.items()
        ),
        f"learners < {min_cell_size} AS suppressed",
    )
