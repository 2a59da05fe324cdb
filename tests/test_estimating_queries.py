"""Test sampling and approximate queries against exact results and their stated error bounds."""

from collections import Counter
from datetime import datetime

import numpy as np
import pytest

from outskirts.queries import clusters, features
from outskirts.schema import CONNECTION_FEATURES
from tests import brute_force as slow


def compute_exact_distances(data_dir):
    """Return the sorted training distances per cluster for each saved model."""
    train = slow.read(data_dir, "train_connections")
    vector_cache = {}
    distances_by_model = {}
    for name in [model["model_name"] for model in slow.read(data_dir, "saved_models")]:
        space, centers = slow.load_saved_model(data_dir, name)
        if space.stds.tobytes() not in vector_cache:
            vector_cache[space.stds.tobytes()] = space.vectors(train)
        assignments, distances = slow.nearest(
            vector_cache[space.stds.tobytes()], centers
        )
        distances_by_model[name] = [
            np.sort(distances[assignments == cluster])
            for cluster in range(len(centers))
        ]
    return distances_by_model


def compute_exact_score(distances_by_cluster):
    return np.mean(
        [
            distances.mean() if len(distances) else 0
            for distances in distances_by_cluster
        ]
    )


def test_run_report(spark, odd_dir):
    start_time = datetime.now()
    exact_distances = compute_exact_distances(odd_dir)
    reports = clusters.score_run_report(spark, odd_dir).collect()
    assert sorted(report.model_name for report in reports) == sorted(exact_distances)
    for report in reports:
        distances = exact_distances[report.model_name]
        assert (report.k, report.scored_rows) == (
            len(distances),
            sum(map(len, distances)),
        )
        assert report.score == pytest.approx(compute_exact_score(distances))
        assert start_time <= report.run_ts <= datetime.now() and report.duration_s >= 0


def test_rerun_appends_to_history_and_returns_only_new_reports(
    spark, odd_dir, tmp_path
):
    first_reports, second_reports = (
        clusters.score_run_report(spark, odd_dir, str(tmp_path)).collect()
        for _ in range(2)
    )
    assert len(first_reports) == len(second_reports) == 10
    assert sorted(spark.read.parquet(str(tmp_path)).collect()) == sorted(
        first_reports + second_reports
    )


def test_approx_scores_are_within_error_bounds(spark, larger_dir):
    exact_distances = compute_exact_distances(larger_dir)
    estimates = clusters.approx_clustering_score(spark, larger_dir).collect()
    assert len(estimates) == len(exact_distances)
    for estimate in estimates:
        exact_score = compute_exact_score(exact_distances[estimate.model_name])
        row_count = sum(map(len, exact_distances[estimate.model_name]))
        assert estimate.sampled_rows < 0.3 * row_count
        assert estimate.estimated_rows == pytest.approx(row_count, rel=0.1)
        assert abs(estimate.score - exact_score) < min(
            0.15 * exact_score, 5 * estimate.standard_error + 0.02 * exact_score
        )


def test_full_sample_returns_exact_scores(spark, odd_dir):
    exact_distances = compute_exact_distances(odd_dir)
    for estimate in clusters.approx_clustering_score(
        spark, odd_dir, fraction=1.0
    ).collect():
        assert (estimate.score, estimate.standard_error) == pytest.approx(
            (compute_exact_score(exact_distances[estimate.model_name]), 0)
        )


@pytest.mark.parametrize("folder", ["larger_dir", "odd_dir"])
def test_approx_quantiles_are_within_rank_error_bounds(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact_distances = compute_exact_distances(data_dir)
    estimates = clusters.approx_distance_quantiles(spark, data_dir).collect()
    assert len(estimates) == sum(
        len(cluster) > 0 for model in exact_distances.values() for cluster in model
    )
    for estimate in estimates:
        distances = exact_distances[estimate.model_name][estimate.prediction]
        assert (estimate.train_rows, estimate.max_dist) == pytest.approx(
            (len(distances), distances[-1])
        )
        assert estimate.p50 <= estimate.p90 <= estimate.p99 <= estimate.max_dist
        for value, quantile in (
            (estimate.p50, 0.5),
            (estimate.p90, 0.9),
            (estimate.p99, 0.99),
        ):
            ranks = np.flatnonzero(np.isclose(distances, value, rtol=1e-12, atol=0)) + 1
            assert (
                np.abs(ranks - quantile * len(distances)).min()
                <= 0.001 * len(distances) + 1
            )


@pytest.mark.parametrize("folder", ["larger_dir", "odd_dir"])
def test_approx_distinct_counts(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    space, centers = slow.load_saved_model(data_dir)
    rows = space.scorable(slow.read(data_dir, "train_connections"))
    assignments, _ = slow.nearest(space.vectors(rows), centers)
    estimates = clusters.approx_distinct_records(spark, data_dir).collect()
    assert {
        estimate.prediction: estimate.train_rows for estimate in estimates
    } == Counter(assignments)
    for estimate in estimates:
        cluster_rows = [
            row
            for row, cluster in zip(rows, assignments)
            if cluster == estimate.prediction
        ]
        distinct_records = {
            tuple(row[name] for name in CONNECTION_FEATURES.columns)
            for row in cluster_rows
        }
        distinct_hosts = {row["host_id"] for row in cluster_rows} - {None}
        assert estimate.distinct_records == pytest.approx(
            len(distinct_records), rel=0.05, abs=2
        )
        assert estimate.distinct_hosts == pytest.approx(
            len(distinct_hosts), rel=0.05, abs=2
        )


def test_sample_is_deterministic_and_keeps_ten_percent_of_large_groups(
    spark, larger_dir
):
    rows_by_id = {
        row["conn_id"]: row for row in slow.read(larger_dir, "train_connections")
    }
    sample = features.sample_training_rows(spark, larger_dir).toArrow().to_pylist()
    assert (
        sample == features.sample_training_rows(spark, larger_dir).toArrow().to_pylist()
    )
    assert len({row["conn_id"] for row in sample}) == len(sample)
    assert all(row.items() <= rows_by_id[row["conn_id"]].items() for row in sample)

    def get_group_keys(row):
        return [
            None,
            ("service", row["service"]),
            ("label", row["label"]),
            row["received_at"].date(),
        ]

    sample_counts = Counter(
        group for row in sample for group in get_group_keys(rows_by_id[row["conn_id"]])
    )
    for group, size in Counter(
        group for row in rows_by_id.values() for group in get_group_keys(row)
    ).items():
        assert size < 1000 or abs(sample_counts[group] - size / 10) <= 1.5 * size**0.5
