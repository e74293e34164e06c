"""Input loaders shared by the query modules."""

import warnings

from pyspark.sql import DataFrame, SparkSession

from staycourse.columns import LEARNER_RUN_KEYS, WEEK_DAY_RANGES
from staycourse.modelling.registry import ModelVersion
from staycourse.operators.frames import with_columns
from staycourse.plans.inputs import ModellingData
from staycourse.plans.preparation import PreparationRun
from staycourse.preparation.lineage import LazyPreparation
from staycourse.preparation.privacy import get_salt_from_env
from staycourse.runtime import materialize
from staycourse.sources.readers import read_source
from staycourse.sources.schemas import MODEL_NODES, SCORE_HISTORY
from staycourse.sources.workspace import Workspace


def frame(spark: SparkSession, data_dir: str, **feature_groups: bool) -> DataFrame:
    """Build the modelling frame from the sources; see `LazyPreparation.modelling_frame` for ``feature_groups``."""
    return LazyPreparation(spark, data_dir).modelling_frame(
        get_salt_from_env(), **feature_groups
    )


def prepare_modelling_data(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> tuple[Workspace, ModellingData]:
    """Run the preparation pipeline with all its checks, and load the modelling data from the published tables.

    If a check blocks publication, warn and fall back to the staged tables. The failures are included in downstream
    reports, and a model trained on this data can't be released.
    """
    workspace = Workspace(spark, output_dir)
    publication = PreparationRun(workspace, data_dir, get_salt_from_env()).run()
    if publication.promoted:
        return workspace, ModellingData.from_release(workspace)
    warnings.warn(
        f"working from tables that were refused: {', '.join(publication.objections)}",
        stacklevel=2,
    )
    return workspace, ModellingData.from_tables(
        workspace, publication.tables, objections=publication.objections
    )


def load_weekly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the population's four weekly click counts, materialized for reuse."""
    return materialize(
        frame(spark, data_dir, assessments=False).select(
            *LEARNER_RUN_KEYS, *WEEK_DAY_RANGES
        )
    )


def load_deployed_model(spark: SparkSession, data_dir: str) -> ModelVersion:
    return ModelVersion.from_nodes(read_source(spark, data_dir, MODEL_NODES))


def score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_columns(
        read_source(spark, data_dir, SCORE_HISTORY), positive="non_completion"
    )


def training_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the out-of-fold scores for the training set, including unlabelled rows."""
    return score_history(spark, data_dir).filter("NOT is_holdout")


def load_holdout_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the scores for hold-out rows with a known outcome."""
    return score_history(spark, data_dir).filter("is_holdout AND positive IS NOT NULL")
