"""Reason codes and feature importance from *explained* rows: model input columns plus a ``contributions`` struct."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from staycourse.columns import FEATURES, MODEL_INPUTS
from staycourse.functions.sql import bin_index_sql, literal, lookup, is_in_sql, over
from staycourse.operators.cumulative import running_totals
from staycourse.operators.frames import with_columns, unpivot, summarise
from staycourse.operators.quantiles import compute_quantile_grid
from staycourse.policy import MIN_CELL_SIZE
from staycourse.runtime import materialize

# Human-readable feature names shown to coaches.
FEATURE_DISPLAY_NAMES = {
    "code_module": "The module being studied",
    "num_of_prev_attempts": "Earlier attempts at this module",
    "studied_credits": "Study load in credits",
    "date_registration": "How early the learner registered",
    "date_registration_missing": "Whether a registration date is on record",
    "n_due_by_30": "Tasks set for the first month",
    "n_submitted_by_30": "Tasks handed in during the first month",
    "n_banked_by_30": "Marks carried over from an earlier attempt",
    "submit_rate_by_30": "Share of first-month tasks handed in",
    "mean_score_by_30": "Average mark so far",
    "clicks_pre_start": "Online activity before the course began",
    "clicks_0_29": "Online activity over the first month",
    **{f"clicks_wk{week}": f"Online activity in week {week}" for week in range(1, 5)},
    "active_days_0_29": "Days spent online in the first month",
    "distinct_sites_0_29": "Range of course pages visited",
    "first_active_day": "How soon the learner first came online",
    "no_vle_activity": "Whether the learner has been online at all",
}

# Nearly all submit rates are 0 or 1, so use fixed bins for none, some and all submitted.
_FIXED_BIN_EDGES = {"submit_rate_by_30": (0.0, 0.001, 0.999, 1.0)}


def top_contributions_sql(count: int) -> str:
    """Build SQL for an array of the top ``feature``/``effect`` structs by absolute contribution, with nulls last."""
    structs_sql = ", ".join(
        f"named_struct('weakness', coalesce(-abs(contributions.{name}), 1D),"
        f" 'feature', {literal(name)}, 'effect', contributions.{name})"
        for name in MODEL_INPUTS
    )
    return f"slice(sort_array(array({structs_sql})), 1, {count})"


def reason_codes_sql(count: int) -> str:
    """Build SQL for the feature names from `top_contributions_sql`, each suffixed with ':raises' or ':lowers'."""
    return f"transform({top_contributions_sql(count)}, it -> concat(it.feature, if(it.effect > 0, ':raises', ':lowers')))"


def unpivot_contributions(
    explained_df: DataFrame, keep_cols: Sequence[str]
) -> DataFrame:
    """Unpivot contributions to one row per input row and feature."""
    contribution_exprs = {name: [f"contributions.{name}"] for name in MODEL_INPUTS}
    return unpivot(
        explained_df, keep_cols, "feature", ["contribution"], contribution_exprs
    )


def top_reasons(
    explained_df: DataFrame, keep_cols: Sequence[str], count: int = 5
) -> DataFrame:
    """Return the top contributions to each row's score, with human-readable descriptions."""
    reasons_df = explained_df.selectExpr(
        *keep_cols, f"posexplode({top_contributions_sql(count)}) AS (place, entry)"
    )
    return reasons_df.filter("entry.effect IS NOT NULL").selectExpr(
        *keep_cols,
        "place + 1 AS reason_rank",
        "entry.feature",
        "entry.effect",
        "if(entry.effect > 0, 'raises risk', 'lowers risk') AS direction",
        f"{lookup('entry.feature', FEATURE_DISPLAY_NAMES)} AS reason",
    )


def importance(
    explained_df: DataFrame, group_cols: Sequence[str] = (), top: int = 10
) -> DataFrame:
    """Return the top features by mean absolute contribution for each group."""
    structs_sql = ", ".join(
        f"named_struct('weakness', coalesce(-avg(abs(contributions.{name})), 1D),"
        f" 'feature', {literal(name)}, 'n_records', count(contributions.{name}))"
        for name in MODEL_INPUTS
    )
    ranked_df = summarise(
        explained_df,
        group_cols,
        ranking=f"slice(sort_array(array({structs_sql})), 1, {top})",
    )
    return (
        ranked_df.selectExpr(*group_cols, "posexplode(ranking) AS (place, entry)")
        .filter("entry.n_records > 0")
        .selectExpr(
            *group_cols,
            "entry.feature",
            "entry.n_records",
            "-entry.weakness AS mean_abs_effect",
            "place + 1 AS importance_rank",
        )
    )


def course_effects(
    explained_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute each module's mean contribution to risk."""
    non_null_df = explained_df.filter("contributions.code_module IS NOT NULL")
    return summarise(
        non_null_df,
        [*group_cols, "code_module"],
        n_records="count(*)",
        mean_effect="avg(contributions.code_module)",
    )


def _value_band_sql(values_df: DataFrame, bands: int) -> str:
    """Build SQL that bins each value by its feature's edges. Nulls map to -1; values outside fixed edges map to null."""
    non_null_df = values_df.filter("value IS NOT NULL").select("feature", "value", "n")
    cumulative_df = running_totals(non_null_df, ["feature"], ["value"], ["n"])
    edges_by_feature: dict[str, set[float]] = {}
    for row in compute_quantile_grid(
        cumulative_df, ["feature"], "value", range(bands + 1), bands
    ).collect():
        edges_by_feature.setdefault(row.feature, set()).add(row.quantile)
    when_clauses = ["WHEN value IS NULL THEN -1"]
    for feature, quantile_edges in edges_by_feature.items():
        edges = sorted(_FIXED_BIN_EDGES.get(feature, quantile_edges))
        in_range_sql = f"feature = {literal(feature)} AND value BETWEEN {literal(edges[0])} AND {literal(edges[-1])}"
        when_clauses.append(
            f"WHEN {in_range_sql} THEN {bin_index_sql('value', edges[1:], cut_belongs_below=True)}"
        )
    return f"CASE {' '.join(when_clauses)} END"


def effect_curves(
    explained_df: DataFrame,
    top: int = 4,
    bands: int = 8,
    min_cell_size: int = MIN_CELL_SIZE,
) -> DataFrame:
    """Compute the mean contribution per value band for the top numeric features. Null values go in band 0.

    The input is scanned once and aggregated by feature and value. All later steps use only that aggregate.
    """
    feature_exprs = {
        name: [f"double({name})", f"contributions.{name}"] for name in FEATURES
    }
    effects_df = unpivot(
        explained_df, [], "feature", ["value", "effect"], feature_exprs
    ).filter("effect IS NOT NULL")
    agg_exprs = {"n": "count(*)", "effect": "sum(effect)", "size": "sum(abs(effect))"}
    aggregated_df = materialize(
        summarise(effects_df, ["feature", "value"], **agg_exprs)
    )
    ranked_df = summarise(
        aggregated_df, ["feature"], weakness="-sum(size) / sum(n)"
    ).orderBy("weakness", "feature")
    top_features_df = aggregated_df.filter(
        is_in_sql("feature", [row.feature for row in ranked_df.take(top)])
    )

    band_stats_df = summarise(
        with_columns(
            top_features_df, band=_value_band_sql(top_features_df, bands)
        ).filter("band IS NOT NULL"),
        ["feature", "band"],
        low_value="min(value)",
        high_value="max(value)",
        n_records="sum(n)",
        effect="sum(effect) / sum(n)",
    )
    return band_stats_df.filter(f"n_records >= {min_cell_size}").selectExpr(
        "feature",
        f"int(count_if(band >= 0) {over(['feature'], ['band'])}) AS band_no",
        "low_value",
        "high_value",
        "n_records",
        "effect",
    )
