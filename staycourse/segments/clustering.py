"""K-means clustering of engagement patterns, with cluster labelling and silhouette evaluation."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from statistics import fmean

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycourse.errors import BadData
from staycourse.functions.sql import literals
from staycourse.operators.frames import with_columns, summarise, union_all
from staycourse.policy import SEED
from staycourse.runtime import collect_bounded, run_concurrently, materialize
from staycourse.segments.model import (
    SEGMENT_MODEL_PATH,
    SEGMENTS,
    Z_COLUMNS,
    SegmentModel,
    with_nearest_centroid,
)
from staycourse.sources.workspace import Workspace

Centroids = list[list[float]]

# Values of k to compare by silhouette score.
CANDIDATE_CLUSTER_COUNTS = (3, 4, 5)

# Grid extent in standard deviations on either side of the mean, and resolution in cells per standard deviation.
_GRID_EXTENT = 4
_COARSE_CELLS_PER_UNIT = 2
_FINE_CELLS_PER_UNIT = 4


def build_activity_points(training: DataFrame, model: SegmentModel) -> DataFrame:
    """Return the distinct z-score vectors of the training rows, each with a ``learners`` count."""
    standardised_df = model.with_z_values(training).where("z_wk1 IS NOT NULL")
    return materialize(summarise(standardised_df, Z_COLUMNS, learners="count(*)"))


def fit_centroids(
    points: DataFrame, k_values: Sequence[int], restarts: int = 6, seed: int = SEED
) -> dict[int, Centroids]:
    """Return the centroids of the lowest-cost k-means restart for each k, sorted by their mean."""
    if (point_count := points.count()) < max(k_values):
        raise BadData(
            f"{max(k_values)} clusters can't be found among {point_count} distinct patterns of activity"
        )
    vector = array_to_vector(F.array(*Z_COLUMNS)).alias(
        "features", metadata={"ml_attr": {"num_attrs": len(Z_COLUMNS)}}
    )
    features_df = points.select(vector, "learners")

    def fit_kmeans(k: int, restart: int) -> tuple[float, Centroids]:
        model = KMeans(
            k=k, weightCol="learners", seed=seed + restart, maxIter=200, tol=0.005
        ).fit(features_df)
        return model.summary.trainingCost, sorted(
            (centroid.tolist() for centroid in model.clusterCenters()), key=fmean
        )

    jobs = {
        (k, restart): partial(fit_kmeans, k, restart)
        for k in k_values
        for restart in range(restarts)
    }
    runs = run_concurrently(points.sparkSession, jobs)
    centroids_by_k = {
        k: min(runs[k, restart] for restart in range(restarts))[1] for k in k_values
    }
    if any(len(centroids) < k for k, centroids in centroids_by_k.items()):
        raise BadData("k-means found fewer clusters than were asked for")
    return centroids_by_k


def label_centroids(centres: Centroids) -> list[str]:
    """Label centroids that are sorted by their mean: the first and last by activity level, the rest by trend."""
    steady, slipping, late_starter, disengaged = SEGMENTS
    labels = [
        slipping if centroid[0] > fmean(centroid[2:]) else late_starter
        for centroid in centres
    ]
    labels[-1], labels[0] = steady, disengaged
    return labels


def describe_clusters(points: DataFrame, centres: Centroids) -> list[dict]:
    """Return each cluster's centroid, size and label. The fit is ``accepted`` only if all four segments were found."""
    totals = summarise(
        with_nearest_centroid(points, centres),
        ["nearest"],
        n="sum(learners)",
        cost="sum(learners * distance)",
    )
    cluster_stats = {row.nearest: row for row in totals.collect()}
    labels = label_centroids(centres)
    return [
        {
            "cluster_no": cluster_no,
            "n_points": sum(row.n for row in cluster_stats.values()),
            **dict(zip(Z_COLUMNS, centroid)),
            "learners": (
                cluster_stats[cluster_no].n if cluster_no in cluster_stats else 0
            ),
            "inertia": sum(row.cost for row in cluster_stats.values()),
            "segment": label,
            "accepted": sorted(labels) == sorted(SEGMENTS),
        }
        for cluster_no, (centroid, label) in enumerate(zip(centres, labels), start=1)
    ]


@dataclass(frozen=True)
class SegmentationResult:
    """The result of a segmentation fit, whether or not it was accepted.

    ``model`` holds the module statistics and silhouette scores, ``centres`` the centroids, and ``clusters`` the
    output of `describe_clusters`.
    """

    model: SegmentModel
    centres: Centroids
    clusters: list[dict]

    @property
    def accepted(self) -> bool:
        return self.clusters[0]["accepted"]

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the z-scores and the nearest centroid's ``cluster_no``, ``segment`` and coordinates (``centre``)."""
        centroids_sql = ", ".join(
            f"array({literals(centroid)})" for centroid in self.centres
        )
        return with_columns(
            with_nearest_centroid(self.model.with_z_values(df), self.centres),
            cluster_no="nearest",
            segment=f"get(array({literals(label_centroids(self.centres))}), nearest - 1)",
            centre=f"get(array({centroids_sql}), nearest - 1)",
        ).drop("nearest", "distance")


def fit_segments(workspace: Workspace, training: DataFrame) -> SegmentationResult:
    """Cluster the training rows. If the fit is accepted, save it with the silhouette scores for `CANDIDATE_CLUSTER_COUNTS`."""
    base_model = SegmentModel.from_training(training)
    points = build_activity_points(training, base_model)
    centroids_by_k = fit_centroids(points, CANDIDATE_CLUSTER_COUNTS)
    centroids = centroids_by_k[len(SEGMENTS)]
    jobs = {
        "clusters": partial(describe_clusters, points, centroids),
        "separation": partial(silhouettes, points, centroids_by_k),
    }
    clusters, silhouette_scores = run_concurrently(workspace.spark, jobs).values()
    model = replace(
        base_model,
        silhouettes={str(k): silhouette_scores[k] for k in CANDIDATE_CLUSTER_COUNTS},
    )
    result = SegmentationResult(model, centroids, clusters)
    if result.accepted:
        labelled_model = replace(
            model, centres=dict(zip(label_centroids(centroids), centroids))
        )
        labelled_model.save(workspace.files, workspace.path(SEGMENT_MODEL_PATH))
    return result


def _aggregate_to_grid(assignments: DataFrame, cells_per_unit: int) -> DataFrame:
    """Bin each cluster's points into a fixed grid and compute the weight, mean and variance of each cell."""
    half_width = _GRID_EXTENT * cells_per_unit
    grid = {
        f"cell_{z}": f"greatest(-{half_width}, least({half_width - 1}, floor({z} * {cells_per_unit})))"
        for z in Z_COLUMNS
    }
    means = {z: f"sum(learners * {z}) / sum(learners)" for z in Z_COLUMNS}
    variance = " + ".join(
        f"sum(learners * {z} * {z}) / sum(learners) - pow({mean}, 2)"
        for z, mean in means.items()
    )
    return summarise(
        with_columns(assignments, **grid),
        ["n_clusters", "nearest", *grid],
        weight="sum(learners)",
        variance=variance,
        **means,
    ).drop(*grid)


def _compute_cell_silhouettes(
    cells: pd.DataFrame, ref_cells: pd.DataFrame
) -> np.ndarray:
    weights = pd.get_dummies(ref_cells["nearest"], dtype=float).mul(
        ref_cells["weight"], axis=0
    )
    cluster_sizes = weights.sum().to_numpy()
    cluster_indices = weights.columns.get_indexer(cells["nearest"])
    if len(cluster_sizes) < 2:
        return np.zeros(len(cells))
    coords, ref_coords = (pdf[list(Z_COLUMNS)].to_numpy() for pdf in (cells, ref_cells))
    # Variance along the axis between two cells cancels to first order; the orthogonal three quarters add to the distance.
    sq_norms = (coords**2).sum(axis=1) + 0.75 * cells["variance"].to_numpy()
    ref_sq_norms = (ref_coords**2).sum(axis=1) + 0.75 * ref_cells["variance"].to_numpy()
    row_indices = np.arange(len(cells))
    distance_sums = np.concatenate(
        [
            np.sqrt(
                np.abs(
                    sq_norms[chunk, None]
                    - 2 * coords[chunk] @ ref_coords.T
                    + ref_sq_norms
                )
            )
            @ weights.to_numpy()
            for chunk in np.array_split(
                row_indices, 1 + len(cells) * len(ref_cells) // 500_000
            )
        ]
    )
    intra_dist = distance_sums[row_indices, cluster_indices] / np.maximum(
        cluster_sizes[cluster_indices] - 1, 1
    )
    distance_sums[row_indices, cluster_indices] = np.inf
    inter_dist = (distance_sums / cluster_sizes).min(axis=1)
    return np.where(
        cluster_sizes[cluster_indices] > 1,
        (inter_dist - intra_dist) / np.maximum(inter_dist, intra_dist),
        0.0,
    )


def silhouettes(
    points: DataFrame, clusterings: Mapping[int, Centroids]
) -> dict[int, float]:
    """Approximate the mean silhouette score of each clustering, using Euclidean (not squared) distance.

    All points are binned into a fine grid, and distances are computed from its cells to those of a coarse
    grid. Both grids have a fixed size, so the cost is bounded after one pass over the points.
    """
    assignments = union_all(
        with_columns(with_nearest_centroid(points, centroids), n_clusters=str(k))
        for k, centroids in clusterings.items()
    )
    coarse_df = _aggregate_to_grid(assignments, _COARSE_CELLS_PER_UNIT)
    max_cells = sum(clusterings) * (2 * _GRID_EXTENT * _COARSE_CELLS_PER_UNIT) ** len(
        Z_COLUMNS
    )
    ref_cells = pd.DataFrame(
        collect_bounded(coarse_df, "the grid of cluster cells", max_cells),
        columns=coarse_df.columns,
    )

    def score_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for k, cells in batch.groupby("n_clusters"):
                cell_scores = _compute_cell_silhouettes(
                    cells, ref_cells[ref_cells["n_clusters"] == k]
                )
                yield cells[["n_clusters", "weight"]].assign(value=cell_scores)

    scores = _aggregate_to_grid(assignments, _FINE_CELLS_PER_UNIT).mapInPandas(
        score_cells, "n_clusters int, weight bigint, value double"
    )
    return dict(
        summarise(
            scores, ["n_clusters"], silhouette="sum(weight * value) / sum(weight)"
        ).collect()
    )
