"""Sensitivity analysis of scores and flags under noisy or missing inputs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from staycourse.columns import CLICK_SUMS, LEARNER_RUN_KEYS, TARGET, WINDOW_DAYS
from staycourse.evaluation.curves import curve_metrics, ranking_quality, score_curve
from staycourse.functions.hashing import uniform
from staycourse.functions.sql import literal
from staycourse.modelling.scoring import RiskModel, with_outcome, with_scores
from staycourse.operators.frames import with_columns, unpivot, summarise
from staycourse.runtime import materialize, snapshot

ACTIVITY_COUNT_COLUMNS = (*CLICK_SUMS, "active_days_0_29", "distinct_sites_0_29")
# Assessment feature values for a course run with no assessments due by day 30.
NO_ASSESSMENT_OVERRIDES = {
    "n_due_by_30": "0D",
    "n_submitted_by_30": "0D",
    "n_banked_by_30": "0D",
    "submit_rate_by_30": "double(NULL)",
    "mean_score_by_30": "double(NULL)",
}


def compute_noise_sensitivity(
    df: DataFrame,
    model: RiskModel,
    threshold: float,
    noise_percents: Sequence[int] = (10, 25),
    seed: int = 7,
    window_days: int = WINDOW_DAYS,
) -> DataFrame:
    """Apply independent multiplicative noise to each activity count and measure changes in AUC, flags and scores."""

    def add_noise(column: str, percent: int) -> str:
        random_sql = uniform(literal(f"{column}/{percent}"), "row_hash", seed=seed)
        noisy_sql = f"rint({column} * (1 + {percent} / 100 * (2 * {random_sql} - 1)))"
        return (
            f"least({noisy_sql}, {window_days}D)"
            if column == "active_days_0_29"
            else noisy_sql
        )

    scenarios = {
        percent: [add_noise(column, percent) for column in ACTIVITY_COUNT_COLUMNS]
        for percent in noise_percents
    }
    base_df = with_columns(
        with_scores(df, model),
        base_risk="risk_score",
        row_hash=f"xxhash64({', '.join(LEARNER_RUN_KEYS)})",
    )
    keep_cols = [
        column for column in base_df.columns if column not in ACTIVITY_COUNT_COLUMNS
    ]
    rescored_df = with_scores(
        unpivot(base_df, keep_cols, "noise_percent", ACTIVITY_COUNT_COLUMNS, scenarios),
        model,
    )
    noisy_df = materialize(
        with_outcome(rescored_df).select(
            "noise_percent", "positive", "base_risk", "risk_score"
        )
    )
    zero_noise_df = with_columns(
        noisy_df.filter(f"noise_percent = {noise_percents[0]}"),
        noise_percent="0",
        risk_score="base_risk",
    )
    scores_df = noisy_df.union(zero_noise_df)

    changes_df = summarise(
        scores_df,
        ["noise_percent"],
        flag_flip_rate=f"avg(int((risk_score >= {literal(threshold)}) != (base_risk >= {literal(threshold)})))",
        mean_abs_score_change="avg(abs(risk_score - base_risk))",
    )
    metrics_df = snapshot(
        ranking_quality(scores_df, ["noise_percent"]).join(changes_df, "noise_percent")
    )
    base_auc = metrics_df.filter("noise_percent = 0").select("roc_auc").scalar()
    return (
        metrics_df.filter("noise_percent > 0")
        .withColumn("base_auc", base_auc)
        .selectExpr(
            "noise_percent",
            "learners",
            "base_auc",
            "roc_auc AS noisy_auc",
            "flag_flip_rate",
            "mean_abs_score_change",
        )
    )


def missing_evidence(df: DataFrame, model: RiskModel, threshold: float) -> DataFrame:
    """Compare model metrics on the original features with a scenario in which no assessments were due."""
    scenarios = {
        "as_is": list(NO_ASSESSMENT_OVERRIDES),
        "no_assessments": list(NO_ASSESSMENT_OVERRIDES.values()),
    }
    keep_cols = [
        TARGET,
        *(name for name in model.inputs if name not in NO_ASSESSMENT_OVERRIDES),
    ]
    scored_df = with_outcome(
        with_scores(
            unpivot(
                df, keep_cols, "scenario", list(NO_ASSESSMENT_OVERRIDES), scenarios
            ),
            model,
        )
    )
    metrics_df = curve_metrics(
        score_curve(scored_df, ["scenario"]), threshold, ["scenario"]
    )
    return metrics_df.select(
        "scenario", "learners", "flag_rate", "recall", "flag_precision", "roc_auc"
    )
