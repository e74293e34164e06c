"""Data exports for the stakeholder dashboard. They contain only aggregates, apart from three example cases."""

from dataclasses import asdict

from pyspark.sql import DataFrame

from staycourse.columns import LEARNER_RUN_KEYS, WITHDRAWAL_LABEL
from staycourse.evaluation.bands import calibration, cohort_breakdowns, risk_bands
from staycourse.evaluation.capacity import capacity_curve
from staycourse.evaluation.curves import curve_metrics, score_curve
from staycourse.explain.cases import describe_cases
from staycourse.explain.contributions import (
    FEATURE_DISPLAY_NAMES,
    course_effects,
    effect_curves,
    importance,
)
from staycourse.fairness.histograms import BINS, score_histograms
from staycourse.fairness.report import fairness_audit
from staycourse.modelling.registry import ModelVersion
from staycourse.modelling.scoring import (
    contribution_unit,
    with_contributions,
    with_outcome,
)
from staycourse.operators.frames import with_columns, summarise
from staycourse.plans.inputs import ModellingData, load_validation_metrics
from staycourse.policy import MIN_CELL_SIZE
from staycourse.runtime import (
    run_concurrently,
    records_to_df,
    create_local_df,
    materialize,
)
from staycourse.segments.model import (
    SEGMENT_DESCRIPTIONS,
    SEGMENTS,
    SegmentModel,
    summarise_segments,
)
from staycourse.sources.reports import group_rows_by, records
from staycourse.sources.workspace import Workspace

# Maps each headline item to its source metric.
_HEADLINE_METRICS = {
    "learners": "learners",
    "non_completion": "non_completion_rate",
    "mean_risk": "mean_score",
    **{name: name for name in ("roc_auc", "flag_rate", "recall", "flag_precision")},
}


def _collect_histograms(scored_df: DataFrame) -> list[dict]:
    group_by = ["attribute", "group_name", "non_completion"]
    bins_sql = "map_from_entries(sort_array(collect_list(struct(bin_no, learners))))"
    return records(
        summarise(score_histograms(scored_df), group_by, learners_by_bin=bins_sql),
        *group_by,
    )


def build_dashboard(
    workspace: Workspace,
    data: ModellingData,
    model_version: ModelVersion,
    segment_model: SegmentModel | None = None,
) -> DataFrame:
    """Write the six dashboard files from out-of-sample rows and return their key metrics."""
    spark = workspace.spark
    model = model_version.model
    threshold = model_version.thresholds.single
    evaluation_df, _ = data.as_seen_by(model_version)
    segment_model = segment_model or SegmentModel.from_history(data.frame)
    explained_df = with_outcome(
        with_contributions(segment_model.assign(evaluation_df), model)
    )
    scored_df = materialize(
        with_columns(explained_df, withdrew=f"{WITHDRAWAL_LABEL} = 1")
    )

    def collect_curve_metrics() -> tuple[dict, list[dict]]:
        curve = score_curve(scored_df)
        return records(curve_metrics(curve, threshold))[0], records(calibration(curve))

    results = run_concurrently(
        spark,
        {
            "examples": lambda: describe_cases(
                scored_df, data.frame, model, threshold, data.window_days
            ),
            "effect_curves": lambda: group_rows_by(
                records(effect_curves(scored_df), "feature", "band_no"), "feature"
            ),
            "curve": collect_curve_metrics,
            "segments": lambda: records(
                summarise_segments(scored_df, threshold), "segment_order"
            ),
            "capacity_curve": lambda: records(
                capacity_curve(scored_df, LEARNER_RUN_KEYS)
            ),
            "risk_bands": lambda: records(risk_bands(scored_df, threshold)),
            "importance": lambda: records(importance(scored_df)),
            "course_effects": lambda: records(course_effects(scored_df), "code_module"),
            "fairness": lambda: fairness_audit(scored_df, model_version.thresholds),
            "histograms": lambda: _collect_histograms(scored_df),
            "breakdowns": lambda: group_rows_by(
                records(
                    cohort_breakdowns(scored_df, threshold), "breakdown", "group_name"
                ),
                "breakdown",
            ),
        },
    )
    metrics, calibration_bands = results["curve"]
    key_metrics = {
        "headline": {
            item: metrics[metric] for item, metric in _HEADLINE_METRICS.items()
        },
        "importance": {
            row["feature"]: row["mean_abs_effect"] for row in results["importance"]
        },
        "course_effect": {
            row["code_module"]: row["mean_effect"] for row in results["course_effects"]
        },
        "segment_share": dict.fromkeys(SEGMENTS, 0.0)
        | {row["segment"]: row["learner_share"] for row in results["segments"]},
    }
    reports = {
        "summary": {
            "model": model_version.identity(),
            **data.origin(),
            "headline": key_metrics["headline"],
            "confusion": {
                name: metrics[name] for name in ("threshold", "tp", "fp", "fn", "tn")
            },
            "validation": load_validation_metrics(workspace, model_version),
            "capacity_curve": results["capacity_curve"],
            "calibration": calibration_bands,
            "risk_bands": results["risk_bands"],
        },
        "drivers": {
            "base_value": model.base_value,
            "contribution_unit": contribution_unit(model),
            "labels": FEATURE_DISPLAY_NAMES,
            **{
                name: results[name]
                for name in ("importance", "effect_curves", "course_effects")
            },
        },
        "segments": {
            "model": asdict(segment_model),
            "descriptions": SEGMENT_DESCRIPTIONS,
            "summary": results["segments"],
        },
        "fairness": {
            "thresholds": asdict(model_version.thresholds),
            "report": results["fairness"],
            "bins": BINS,
            "histograms": results["histograms"],
        },
        "cohort": {"min_cell": MIN_CELL_SIZE, "breakdowns": results["breakdowns"]},
        "examples": results["examples"],
    }
    for name, content in reports.items():
        workspace.write_report(f"dashboard/{name}", content)
    rows = (
        (section, item, value)
        for section, items in key_metrics.items()
        for item, value in items.items()
    )
    return create_local_df(spark, rows, "section string, item string, figure double")


def read_examples(workspace: Workspace) -> DataFrame:
    """Read the dashboard's example cases, flattened to one row per case and reason."""
    rows = (
        {
            **case,
            **reason,
            "feature_value": (
                None
                if reason["feature"] == "code_module"
                else case["inputs"][reason["feature"]]
            ),
            "contribution": reason["effect"],
            "counterfactual_risk": case["counterfactual"]
            and case["counterfactual"]["new_risk"],
        }
        for case in workspace.read_report("dashboard/examples")
        for reason in case["reasons"]
    )
    return records_to_df(
        workspace.spark,
        rows,
        "case_name string, reason_rank int, learner_key string, code_module string, code_presentation string,"
        " risk_score double, segment string, story string, feature string, feature_value double, contribution double,"
        " counterfactual_risk double",
    )
