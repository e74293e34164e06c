import numpy as np
import pytest

from staycourse.columns import WEEK_DAY_RANGES
from staycourse.errors import BadData
from staycourse.queries.segments import segmentation_run
from staycourse.runtime import create_local_df
from staycourse.segments.clustering import (
    build_activity_points,
    fit_centroids,
    fit_segments,
    silhouettes,
)
from staycourse.segments.model import SEGMENT_MODEL_PATH, Z_COLUMNS, SegmentModel
from staycourse.sources.workspace import Workspace

WEEKLY_CLICKS_BY_SEGMENT = {
    "Steady": (80, 80, 90, 90),
    "Slipping": (70, 25, 4, 1),
    "Late starter": (0, 8, 50, 60),
    "Disengaged": (0, 0, 0, 0),
}


def learners(spark, click_patterns):
    rng = np.random.default_rng(6)
    rows = [
        (
            name,
            module,
            *(np.array(weekly_clicks) * scale * rng.uniform(0.8, 1.2, 4))
            .round()
            .tolist(),
        )
        for name, weekly_clicks in click_patterns.items()
        for module, scale in (("AAA", 1), ("BBB", 3))
        for _ in range(20)
    ]
    rows += [
        (None, "LONE", 1.0, 2.0, 3.0, 4.0),
        *7 * [(None, "FLAT", 2.0, 2.0, -5.0, 2.0)],
    ]
    return create_local_df(
        spark,
        rows,
        "shape string, code_module string, "
        + ", ".join(f"{w} double" for w in WEEK_DAY_RANGES),
    )


def pairwise_distances(points, other_points):
    return np.linalg.norm(points[:, None] - np.asarray(other_points), axis=2)


def test_four_segments_are_labelled_and_reproduced_by_saved_model(spark):
    workspace = Workspace(spark)
    learners_df = learners(spark, WEEKLY_CLICKS_BY_SEGMENT)
    clusters = fit_segments(workspace, learners_df).clusters
    assert [(cluster["learners"], cluster["accepted"]) for cluster in clusters] == 4 * [
        (40, True)
    ]
    saved_model = SegmentModel.load(workspace.files, workspace.path(SEGMENT_MODEL_PATH))
    assert all(
        row.segment == row.shape for row in saved_model.assign(learners_df).collect()
    )
    assert max(saved_model.silhouettes, key=saved_model.silhouettes.get) == "4"


def test_model_is_not_saved_for_unexpected_click_patterns(spark):
    rising_patterns = {
        str(scale): (scale, 2 * scale, 4 * scale, 8 * scale) for scale in (1, 30, 1_000)
    }
    workspace = Workspace(spark)
    learners_df = learners(
        spark, rising_patterns | {"falling": (10**9, 10**7, 10**5, 10**5)}
    )
    assert not fit_segments(
        workspace, learners_df
    ).accepted and not workspace.files.exists(workspace.path(SEGMENT_MODEL_PATH))


def test_fit_raises_on_too_few_distinct_points(spark):
    learners_df = learners(spark, {"low": (0, 0, 0, 0), "high": (1, 1, 1, 1)}).where(
        "code_module = 'AAA'"
    )
    with pytest.raises(BadData, match="among 2 distinct"):
        fit_segments(Workspace(spark), learners_df)


@pytest.mark.slow
def test_segmentation_run_assignments_match_saved_model(
    spark, odd_dir, frame, tmp_path
):
    result_pdf = segmentation_run(spark, odd_dir, str(tmp_path)).toPandas()
    workspace = Workspace(spark, tmp_path)
    assigned_pdf = result_pdf.dropna()
    saved_model = SegmentModel.load(workspace.files, workspace.path(SEGMENT_MODEL_PATH))
    assert (
        len(result_pdf) == frame.count()
        and result_pdf["accepted"].all()
        and result_pdf["segment"].isna().equals(result_pdf["z_wk1"].isna())
    )
    assert result_pdf["is_training"].equals(result_pdf["code_presentation"] < "2025J")
    assert list(result_pdf["silhouettes"][0]) == list(saved_model.silhouettes.values())
    nearest = pairwise_distances(
        assigned_pdf[list(Z_COLUMNS)].to_numpy(), list(saved_model.centres.values())
    ).argmin(axis=1)
    assert (assigned_pdf["cluster_no"] == nearest + 1).all()
    assert np.array_equal(
        np.stack(assigned_pdf["centre"]),
        np.array(list(saved_model.centres.values()))[nearest],
    )
    reassigned_pdf = (
        saved_model.assign(frame).select(*result_pdf.columns[:3], "segment").toPandas()
    )
    assert len(result_pdf.merge(reassigned_pdf)) == len(result_pdf)


def test_centroids_are_near_optimal_and_silhouettes_are_within_tolerance(
    sliced_spark, frame
):
    weighted_df = build_activity_points(frame, SegmentModel.from_training(frame))
    assert weighted_df.rdd.getNumPartitions() > 1
    weighted_pdf = weighted_df.toPandas()
    points = (
        weighted_pdf[list(Z_COLUMNS)]
        .to_numpy()
        .repeat(weighted_pdf["learners"], axis=0)
    )
    centroids_by_k = fit_centroids(weighted_df, (3, 4), restarts=3)
    silhouette_by_k = silhouettes(weighted_df, centroids_by_k)
    distances = pairwise_distances(points, points)

    for k, centroids in centroids_by_k.items():
        membership = pairwise_distances(points, centroids).argmin(axis=1)[
            :, None
        ] == np.arange(k)
        assert (
            np.abs(
                membership.T @ points / membership.sum(axis=0)[:, None] - centroids
            ).max()
            < 0.02
        )
        mean_distances = distances @ membership / (membership.sum(axis=0) - membership)
        intra_dist = mean_distances[membership]
        inter_dist = np.where(membership, np.inf, mean_distances).min(axis=1)
        assert silhouette_by_k[k] == pytest.approx(
            ((inter_dist - intra_dist) / np.maximum(intra_dist, inter_dist)).mean(),
            abs=0.005,
        )

    def compute_kmeans_inertia(centroids, iterations):
        for _ in range(iterations):
            nearest = pairwise_distances(points, centroids).argmin(axis=1)
            centroids = [
                points[nearest == cluster].mean(axis=0) for cluster in set(nearest)
            ]
        return (pairwise_distances(points, centroids).min(axis=1) ** 2).sum()

    rng = np.random.default_rng(7)
    assert compute_kmeans_inertia(centroids_by_k[4], 0) < 1.01 * min(
        compute_kmeans_inertia(rng.choice(points, 4), 40) for _ in range(20)
    )
