"""Distance-based clustering quality metrics."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from outskirts.functions.geometry import Centers, Points
from outskirts.model import ClusterModel
from outskirts.operators.blocks import GroupedBatches, cached_blocks
from outskirts.operators.passes import assign_batches, compute_model_totals
from outskirts.operators.scoring import compute_model_scores
from outskirts.session import create_small_dataframe


def compare_cluster_counts(
    train_df: DataFrame, test_df: DataFrame, models: Sequence[ClusterModel]
) -> DataFrame:
    """Return each model's training metrics and ``test_score``.

    ``is_best`` marks the lowest training score, with ties broken by the smaller k.
    """
    test_scores_df = compute_model_scores(test_df, models).select(
        "model_name", F.col("score").alias("test_score")
    )
    model_scores_df = compute_model_scores(train_df, models).join(
        F.broadcast(test_scores_df), "model_name"
    )
    return model_scores_df.withColumn(
        "is_best", F.row_number().over(Window.orderBy("score", "k", "model_name")) == 1
    )


def compute_silhouettes(df: DataFrame, model: ClusterModel) -> DataFrame:
    """Compute the mean silhouette per non-empty cluster and overall, using squared Euclidean distance.

    A row's mean squared distance to a cluster is its squared distance to the cluster's centroid plus the
    cluster's variance. Two linear passes therefore give the exact result without computing pairwise distances.
    """
    with cached_blocks(df, model.spec) as data:
        totals = compute_model_totals(data, model)
        sizes = totals.rows
        centroid_model = model.moved_to(totals.means(model.centers))
        squared_shifts = np.square(centroid_model.centers - model.centers).sum(axis=1)
        variances = np.where(
            sizes > 0,
            np.maximum(totals.cost / np.maximum(sizes, 1) - squared_shifts, 0),
            np.inf,
        )

        def sum_silhouettes(batches: GroupedBatches) -> Iterator[pa.RecordBatch]:
            centroids = Centers(centroid_model)
            nonempty_ids = np.flatnonzero(sizes)
            for assigned in assign_batches(batches, {model.name: model}, grouped=False):
                silhouettes = _compute_row_silhouettes(
                    assigned.points, assigned.clusters, centroids, variances, sizes
                )
                cluster_sums = np.bincount(
                    assigned.clusters, silhouettes, model.k
                ).astype(float)
                yield pa.RecordBatch.from_pydict(
                    {
                        "prediction": nonempty_ids,
                        "silhouette": cluster_sums[nonempty_ids],
                    }
                )

        partial_sums_df = data.map(
            sum_silhouettes, "prediction long, silhouette double"
        )
        sums = dict(partial_sums_df.groupBy("prediction").sum("silhouette").collect())
    overall_mean = sum(sums.values()) / max(sizes.sum(), 1)
    return create_small_dataframe(
        df.sparkSession,
        [
            (cluster, sizes[cluster], total / sizes[cluster], overall_mean)
            for cluster, total in sorted(sums.items())
        ],
        "prediction int, row_count long, silhouette double, overall_silhouette double",
    )


def _compute_row_silhouettes(
    points: Points,
    labels: np.ndarray,
    centroids: Centers,
    variances: np.ndarray,
    sizes: np.ndarray,
) -> np.ndarray:
    relative_dists = centroids.ranks(points) + variances
    relative_dists[np.arange(len(labels)), labels] = np.inf
    neighbor_labels = relative_dists.argmin(axis=1)
    intra_dist = (
        (centroids.squared_distances(points, labels) + variances[labels])
        * sizes[labels]
        / np.maximum(sizes[labels] - 1, 1)
    )
    inter_dist = (
        centroids.squared_distances(points, neighbor_labels)
        + variances[neighbor_labels]
    )
    max_dist = np.maximum(intra_dist, inter_dist)
    is_defined = (
        (sizes[labels] > 1)
        & (neighbor_labels != labels)
        & (max_dist > 0)
        & np.isfinite(max_dist)
    )
    return np.divide(
        inter_dist - intra_dist, max_dist, out=np.zeros(len(labels)), where=is_defined
    )
