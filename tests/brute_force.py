"""Brute-force reference implementation for small tables: dense vectors, every row compared with every center."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow.parquet as pq

from outskirts.model import FeatureSpec
from outskirts.schema import CONNECTION_FEATURES


def read(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def complete(
    rows: Sequence[dict], spec: FeatureSpec = CONNECTION_FEATURES
) -> list[dict]:
    non_null_rows = (
        row for row in rows if all(row[name] is not None for name in spec.columns)
    )
    return [
        row
        for row in non_null_rows
        if all(math.isfinite(row[name]) for name in spec.numeric)
    ]


@dataclass(frozen=True)
class FeatureSpace:
    spec: FeatureSpec
    lists: dict[str, list]
    stds: np.ndarray | None = None

    @classmethod
    def fitted(
        cls,
        rows: Sequence[dict],
        spec: FeatureSpec = CONNECTION_FEATURES,
        scaled: bool = True,
    ) -> FeatureSpace:
        rows = complete(rows, spec)
        counts = {name: Counter(row[name] for row in rows) for name in spec.categorical}
        categories = {
            name: sorted(freqs, key=lambda value: (-freqs[value], value))
            for name, freqs in counts.items()
        }
        space = cls(spec, categories)
        raw = space.vectors(rows)
        return (
            replace(
                space,
                stds=np.where(np.ptp(raw, axis=0) > 0, raw.std(axis=0, ddof=1), 0),
            )
            if scaled
            else space
        )

    def scorable(self, rows: Sequence[dict]) -> list[dict]:
        rows = complete(rows, self.spec)
        return [
            row
            for row in rows
            if all(row[name] in categories for name, categories in self.lists.items())
        ]

    def vectors(self, rows: Sequence[dict]) -> np.ndarray:
        one_hot_features = [
            (name, value)
            for name, categories in self.lists.items()
            for value in categories
        ]
        raw = np.array(
            [
                [row[name] for name in self.spec.numeric]
                + [row[name] == value for name, value in one_hot_features]
                for row in self.scorable(rows)
            ],
            dtype=float,
        ).reshape(-1, len(self.spec.numeric) + len(one_hot_features))
        return (
            raw
            if self.stds is None
            else np.divide(raw, self.stds, out=np.zeros_like(raw), where=self.stds > 0)
        )


def load_saved_model(
    data_dir: str, model_name: str = "k40"
) -> tuple[FeatureSpace, np.ndarray]:
    (row,) = (
        row for row in read(data_dir, "saved_models") if row["model_name"] == model_name
    )
    categories = {
        column: row[f"{column}s"] for column in CONNECTION_FEATURES.categorical
    }
    return FeatureSpace(
        CONNECTION_FEATURES, categories, np.array(row["stds"])
    ), np.array(row["centers"])


def nearest(vectors: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distances = np.column_stack(
        [np.sqrt(np.square(vectors - center).sum(axis=1)) for center in centers]
    )
    return distances.argmin(axis=1), distances.min(axis=1)


def moved(centers: np.ndarray, vectors: np.ndarray, clusters: np.ndarray) -> np.ndarray:
    return np.array(
        [
            vectors[clusters == c].mean(axis=0) if c in clusters else centers[c]
            for c in range(len(centers))
        ]
    )


def run_lloyd(vectors: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, int]:
    for iteration in range(1, 21):
        previous_centers = centers
        centers = moved(centers, vectors, nearest(vectors, centers)[0])
        if np.linalg.norm(centers - previous_centers, axis=1).max() <= 1e-4:
            break
    return centers, iteration


def fit_best_kmeans(vectors: np.ndarray, k: int, n_init: int = 3) -> np.ndarray:
    """Return the lowest-cost centers from ``n_init`` runs with k-means++ initialization."""
    rng, fits = np.random.default_rng(0), []
    for _ in range(n_init):
        centers = [rng.choice(vectors)]
        while len(centers) < k:
            costs = nearest(vectors, np.array(centers))[1] ** 2
            centers.append(rng.choice(vectors, p=costs / costs.sum()))
        fits.append(run_lloyd(vectors, np.array(centers))[0])
    return min(fits, key=lambda centers: np.square(nearest(vectors, centers)[1]).sum())


def compute_cluster_metrics(
    centers: np.ndarray, train: np.ndarray, test: np.ndarray | None = None
) -> dict[str, list]:
    """Compute every per-cluster metric a training query may report, keyed by column name."""
    k = len(centers)
    clusters, dist = nearest(train, centers)
    distances_by_cluster = [dist[clusters == cluster] for cluster in range(k)]
    metrics = {
        "prediction": list(range(k)),
        "train_rows": [len(distances) for distances in distances_by_cluster],
        "mean_dist": [
            distances.sum() / max(len(distances), 1)
            for distances in distances_by_cluster
        ],
        "threshold": [distances.max(initial=0) for distances in distances_by_cluster],
        "cost": [np.square(distances).sum() for distances in distances_by_cluster],
        "used_rows": [len(train)] * k,
        "slots": [train.shape[1]] * k,
    }
    metrics["score"] = [np.mean(metrics["mean_dist"])] * k
    if test is not None:
        clusters, dist = nearest(test, centers)
        metrics["test_rows"] = np.bincount(clusters, minlength=k)
        metrics["anomalies"] = np.bincount(
            clusters[dist > np.array(metrics["threshold"])[clusters]], minlength=k
        )
        metrics["scored_rows"] = [len(test)] * k
    return metrics


def assert_cluster_metrics_match(
    clusters: Sequence[dict], train: np.ndarray, test: np.ndarray | None = None
) -> np.ndarray:
    """Assert that the reported metrics match those recomputed from the reported centers, and return the centers."""
    clusters = sorted(clusters, key=lambda cluster: cluster["prediction"])
    centers = np.array([cluster["center"] for cluster in clusters])
    for column, expected in compute_cluster_metrics(centers, train, test).items():
        if column in clusters[0]:
            np.testing.assert_allclose(
                [cluster[column] for cluster in clusters],
                expected,
                1e-9,
                1e-9,
                err_msg=column,
            )
    return centers


def assert_converged(centers: np.ndarray, train: np.ndarray, k: int) -> None:
    """Assert that at least 90% of the k clusters are non-empty and another update would cut the cost by at most 1%."""
    clusters, dist = nearest(train, centers)
    assert len(centers) == k
    assert len(set(clusters)) >= 0.9 * k
    assert (
        np.square(train - moved(centers, train, clusters)[clusters]).sum()
        >= 0.99 * np.square(dist).sum() - 1e-9
    )
