"""Queries that segment learners by engagement."""

from pyspark.sql import DataFrame, SparkSession

from staycourse.columns import LEARNER_RUN_KEYS, WEEK_DAY_RANGES
from staycourse.functions.sql import literal, literals
from staycourse.modelling.scoring import with_scores
from staycourse.modelling.splits import before_last_presentation_sql
from staycourse.queries.common import (
    load_deployed_model,
    frame,
    prepare_modelling_data,
    load_weekly_activity,
)
from staycourse.runtime import records_to_df, create_local_df, materialize
from staycourse.segments import clustering, model
from staycourse.segments.model import Z_COLUMNS, SegmentModel
from staycourse.sources.workspace import Workspace

_CENTROID_SCHEMA = "cluster_no int, n_points bigint, " + ", ".join(
    f"{column} double" for column in Z_COLUMNS
)


def _load_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    activity = load_weekly_activity(spark, data_dir)
    return activity.filter(before_last_presentation_sql(activity))


def segment_reference_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly activity statistics used to standardise learner activity within each module."""
    return model.compute_module_stats(_load_training_rows(spark, data_dir))


def segment_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster learners into four engagement segments. The model is saved only if each cluster gets a distinct label."""
    clusters = clustering.fit_segments(
        Workspace(spark, output_dir), _load_training_rows(spark, data_dir)
    ).clusters
    schema = f"{_CENTROID_SCHEMA}, learners bigint, inertia double, segment string, accepted boolean"
    return records_to_df(spark, clusters, schema)


def segment_silhouettes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute silhouette scores for three, four and five clusters to justify the number of segments."""
    training = _load_training_rows(spark, data_dir)
    points = clustering.build_activity_points(
        training, SegmentModel.from_training(training)
    )
    centroids_by_k = clustering.fit_centroids(
        points, clustering.CANDIDATE_CLUSTER_COUNTS, restarts=3
    )
    silhouettes = clustering.silhouettes(points, centroids_by_k)
    learner_count = points.selectExpr("sum(learners)").first()[0]
    rows = (
        (k, cluster_no, learner_count, *centroid, silhouettes[k])
        for k, centroids in centroids_by_k.items()
        for cluster_no, centroid in enumerate(centroids, start=1)
    )
    return create_local_df(
        spark, rows, f"n_clusters int, {_CENTROID_SCHEMA}, silhouette double"
    )


def segment_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise each learner's activity within their module and assign the nearest engagement segment."""
    activity = load_weekly_activity(spark, data_dir)
    return SegmentModel.from_history(activity).assign(activity).drop(*WEEK_DAY_RANGES)


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each segment's size, outcomes, risk, median activity and recall of non-completers."""
    deployed = load_deployed_model(spark, data_dir)
    scored_df = materialize(with_scores(frame(spark, data_dir), deployed.model))
    return model.summarise_segments(
        SegmentModel.from_history(scored_df).assign(scored_df),
        deployed.thresholds.single,
    )


def segmentation_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the segmentation pipeline: fit on the published training rows, save if accepted, and assign every learner."""
    workspace, data = prepare_modelling_data(spark, data_dir, output_dir)
    is_training = before_last_presentation_sql(data.frame)
    result = clustering.fit_segments(workspace, data.frame.filter(is_training))
    return result.assign(data.frame).selectExpr(
        *LEARNER_RUN_KEYS,
        f"{is_training} AS is_training",
        *Z_COLUMNS,
        "cluster_no",
        "segment",
        "centre",
        f"array({literals(result.model.silhouettes.values())}) AS silhouettes",
        f"{literal(result.accepted)} AS accepted",
    )
