"""Model explainability queries: feature contributions, local surrogates, what-if scenarios and counterfactuals."""

from pyspark.sql import DataFrame, SparkSession

from staycourse.columns import LEARNER_RUN_KEYS, MODEL_INPUTS, TARGET
from staycourse.explain import cases, contributions
from staycourse.explain.counterfactuals import (
    find_counterfactuals,
    compute_feature_caps,
)
from staycourse.explain.scenarios import what_if
from staycourse.explain.surrogate import (
    Background,
    compute_surrogate_agreement,
    surrogate_rules,
)
from staycourse.functions.sql import literal
from staycourse.modelling.scoring import with_contributions, with_scores
from staycourse.operators.frames import with_columns
from staycourse.queries.common import load_deployed_model, frame
from staycourse.runtime import materialize, ensure_parallelism
from staycourse.segments.model import SegmentModel
from staycourse.serving.requests import validate_requests, get_valid_requests
from staycourse.serving.store import to_explained_rows
from staycourse.sources.readers import read_source
from staycourse.sources.schemas import EXPLANATION_LOG, UPLOADS


def _load_stored_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_explained_rows(read_source(spark, data_dir, EXPLANATION_LOG))


def feature_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each learner's margin into exact Shapley values for the 20 features, in log-odds."""
    model = load_deployed_model(spark, data_dir).model
    contributions_df = contributions.unpivot_contributions(
        with_contributions(frame(spark, data_dir), model), LEARNER_RUN_KEYS
    )
    return with_columns(contributions_df, base_value=literal(model.base_value))


def top_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five plain-language reasons for each stored prediction."""
    return contributions.top_reasons(
        _load_stored_predictions(spark, data_dir), ["explanation_id"]
    )


def global_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most important features for each model version."""
    return contributions.importance(
        _load_stored_predictions(spark, data_dir), ["model_version"]
    )


def effect_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute contribution by feature value for the four most important numeric features."""
    return contributions.effect_curves(_load_stored_predictions(spark, data_dir))


def course_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each course module's contribution to risk, per model version."""
    return contributions.course_effects(
        _load_stored_predictions(spark, data_dir), ["model_version"]
    )


def example_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select three representative cases: a true positive, a case near the threshold and a false negative."""
    deployed = load_deployed_model(spark, data_dir)
    output_columns = [*LEARNER_RUN_KEYS, "risk_score", TARGET]
    scored_df = with_scores(frame(spark, data_dir), deployed.model).select(
        *output_columns, "n_due_by_30", "clicks_0_29"
    )
    examples_df = cases.example_cases(
        materialize(scored_df), deployed.thresholds.single
    )
    return examples_df.select("case_name", "pool_size", *output_columns, "side")


def what_if_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each learner's risk and segment under full-submission, higher-activity and inactivity scenarios."""
    deployed = load_deployed_model(spark, data_dir)
    modelling_df = materialize(frame(spark, data_dir))
    return (
        SegmentModel.from_history(modelling_df)
        .assign(what_if(modelling_df, deployed.model))
        .selectExpr(
            *LEARNER_RUN_KEYS,
            "scenario",
            "actual_risk",
            "new_risk",
            f"new_risk >= {literal(deployed.thresholds.single)} AS new_flagged",
            "segment AS new_segment",
        )
    )


def counterfactual_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feasible changes that bring risk below the threshold for each flagged request with click activity."""
    deployed = load_deployed_model(spark, data_dir)
    requests = get_valid_requests(
        validate_requests(read_source(spark, data_dir, UPLOADS))
    ).select("request_id", *MODEL_INPUTS)
    scored_df = materialize(with_scores(requests, deployed.model))
    flagged_df = ensure_parallelism(
        scored_df.filter(f"clicks_0_29 > 0 AND {deployed.thresholds.single_flag()}")
    )
    feature_caps = compute_feature_caps(scored_df)
    return find_counterfactuals(
        flagged_df,
        ["request_id"],
        deployed.model,
        deployed.thresholds.single,
        feature_caps,
    )


def local_surrogate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a local surrogate model for each flagged learner and return six human-readable rules."""
    deployed = load_deployed_model(spark, data_dir)
    scored_df = materialize(with_scores(frame(spark, data_dir), deployed.model))
    flagged_df = ensure_parallelism(scored_df.filter(deployed.thresholds.single_flag()))
    return surrogate_rules(
        flagged_df, LEARNER_RUN_KEYS, deployed.model, Background.measure(scored_df)
    )


def explanation_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between the Shapley and local surrogate explanations for each flagged learner."""
    deployed = load_deployed_model(spark, data_dir)
    contributions_df = materialize(
        with_contributions(frame(spark, data_dir), deployed.model)
    )
    flagged_df = ensure_parallelism(
        contributions_df.filter(deployed.thresholds.single_flag())
    )
    return compute_surrogate_agreement(
        flagged_df,
        LEARNER_RUN_KEYS,
        deployed.model,
        Background.measure(contributions_df),
    )


def illustrative_case_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find a representative true positive with a feasible counterfactual, and report how many candidates were tried."""
    deployed = load_deployed_model(spark, data_dir)
    scored_df = materialize(with_scores(frame(spark, data_dir), deployed.model))
    return cases.find_illustrative_case(
        scored_df, deployed.model, deployed.thresholds.single
    )
