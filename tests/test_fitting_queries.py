"""Test model-fitting queries by recomputing their metrics from the returned cluster centers."""

from datetime import date

import numpy as np
import pytest

from outskirts import FeatureSpec
from outskirts.queries import end_to_end, sql, training
from outskirts.schema import CONNECTION_FEATURES
from tests import brute_force as slow
from tests.brute_force import (
    FeatureSpace,
    assert_cluster_metrics_match,
    assert_converged,
)
from tests.comparing import run_sql

NUMERIC_SPEC = FeatureSpec(CONNECTION_FEATURES.numeric)


def result(query, spark, data_dir):
    rows = query(spark, data_dir).toArrow().to_pylist()
    return sorted(rows, key=lambda row: row.get("prediction", 0))


def column(rows, name):
    return [row[name] for row in rows]


def records(data_dir, table):
    return run_sql(
        f"SELECT * EXCLUDE (cells) FROM {sql.records(table)}", data_dir
    ).to_pylist()


def assert_valid_fit(
    clusters, k, train, test=None, spec=CONNECTION_FEATURES, scaled=True
):
    space = FeatureSpace.fitted(train, spec, scaled)
    centers = assert_cluster_metrics_match(
        clusters, space.vectors(train), None if test is None else space.vectors(test)
    )
    assert_converged(centers, space.vectors(train), k)
    return space, centers


def compute_single_cluster_cost(vectors):
    return np.square(vectors - vectors.mean(axis=0)).sum()


def test_sweep_from_csv(spark, odd_dir):
    clusters = result(training.train_sweep_from_csv, spark, odd_dir)
    train = records(odd_dir, "train_lines")
    assert set(column(clusters, "total_rows")) == {len(train)}
    for k in range(20, 101, 10):
        assert_valid_fit(
            [cluster for cluster in clusters if cluster["k"] == k], k, train
        )


def test_sweep_to_spark_ml_pipelines(spark, odd_dir):
    clusters = result(training.sweep_to_spark_models, spark, odd_dir)
    train = slow.read(odd_dir, "train_connections")
    for k in range(20, 101, 10):
        assert_valid_fit(
            [cluster for cluster in clusters if cluster["k"] == k], k, train
        )


def test_csv_detection_with_custom_schema(spark, odd_dir):
    rows = [
        row | {"event_type": row["event_type"] or None}
        for row in slow.read(odd_dir, "events")
    ]
    train = [row for row in rows if row["ts"] and row["ts"].day < 16]
    test = [row for row in rows if not row["ts"] or row["ts"].day >= 16]
    clusters = result(end_to_end.own_schema_csv_detection, spark, odd_dir)
    for k in (10, 20, 30):
        model_clusters = [cluster for cluster in clusters if cluster["k"] == k]
        space, _ = assert_valid_fit(
            model_clusters, k, train, test, FeatureSpec(("value",), ("event_type",))
        )
        assert column(model_clusters, "value_std") == pytest.approx([space.stds[0]] * k)


def test_single_model(spark, data_dir):
    assert_valid_fit(
        result(training.train_model, spark, data_dir),
        40,
        slow.read(data_dir, "train_connections"),
    )


def test_resumed_sweep(spark, odd_dir):
    train = slow.read(odd_dir, "train_connections")
    vectors = FeatureSpace.fitted(train).vectors(train)
    models = result(training.resume_training_sweep, spark, odd_dir)
    assert [(model["k"], model["fitted_in_run"]) for model in models] == [
        (k, 1 + (k > 40)) for k in range(20, 101, 10)
    ]
    for model in models:
        centers = np.array(model["centers"])
        assert_converged(centers, vectors, model["k"])
        assert model["used_rows"] == len(vectors)
        assert model["score"] == pytest.approx(
            slow.compute_cluster_metrics(centers, vectors)["score"][0]
        )


def test_retraining_reads_only_recent_date_partitions(spark, odd_dir):
    train = records(odd_dir, "train_lines")
    recent_rows = [
        row
        for row in train
        if date(2023, 12, 26) <= row["folder_date"] < date(2024, 1, 25)
    ]
    clusters = result(training.retrain_on_recent_days, spark, odd_dir)
    assert_valid_fit(clusters, 20, recent_rows)
    assert set(column(clusters, "folders")) == {
        len(set(column(recent_rows, "folder_date")))
    }


def test_sampled_fit_cost_is_close_to_full_fit_cost(spark, sample_dir):
    train = slow.read(sample_dir, "train_connections")
    vectors = FeatureSpace.fitted(train).vectors(train)
    clusters = result(training.train_on_sample, spark, sample_dir)
    centers = assert_cluster_metrics_match(clusters, vectors)
    full_fit = slow.fit_best_kmeans(vectors, len(centers))
    assert (
        abs(clusters[0]["sampled_rows"] - len(vectors) / 10) < 1.5 * len(vectors) ** 0.5
    )
    full_cost = sum(slow.compute_cluster_metrics(full_fit, vectors)["cost"])
    assert sum(column(clusters, "cost")) < min(
        compute_single_cluster_cost(vectors), 1.3 * full_cost
    )


def test_fits_model_per_preprocessing_technique(spark, data_dir):
    clusters = result(training.compare_preparations, spark, data_dir)
    train = slow.complete(slow.read(data_dir, "train_connections"))
    for technique in ("numeric", "one_hot", "one_hot_scaled"):
        model_clusters = [
            cluster for cluster in clusters if cluster["technique"] == technique
        ]
        spec = NUMERIC_SPEC if technique == "numeric" else CONNECTION_FEATURES
        assert_valid_fit(
            model_clusters, 20, train, spec=spec, scaled=technique == "one_hot_scaled"
        )


def test_warm_start(spark, data_dir):
    space, initial_centers = slow.load_saved_model(data_dir)
    vectors = space.vectors(slow.read(data_dir, "train_connections"))
    centers, iterations = slow.run_lloyd(vectors, initial_centers)
    expected = slow.compute_cluster_metrics(centers, vectors)
    clusters = result(training.warm_start_kmeans, spark, data_dir)
    np.testing.assert_allclose(column(clusters, "center"), centers, atol=1e-9)
    np.testing.assert_allclose(
        column(clusters, "moved"),
        np.linalg.norm(centers - initial_centers, axis=1),
        atol=1e-9,
    )
    np.testing.assert_allclose(column(clusters, "cost"), sum(expected["cost"]))
    assert column(clusters, "train_rows") == expected["train_rows"]
    assert set(column(clusters, "rounds")) == {iterations}


def test_trimmed_kmeans(spark, odd_dir):
    space, next_centers = slow.load_saved_model(odd_dir)
    vectors = space.vectors(slow.read(odd_dir, "train_connections"))
    for _ in range(6):
        centers = next_centers
        assignments, distances = slow.nearest(vectors, centers)
        inlier_mask = (
            distances <= np.sort(distances)[-(-99 * len(distances) // 100) - 1]
        )
        next_centers = slow.moved(
            centers, vectors[inlier_mask], assignments[inlier_mask]
        )
    clusters = result(training.trimmed_kmeans, spark, odd_dir)
    np.testing.assert_allclose(
        assert_cluster_metrics_match(clusters, vectors[inlier_mask]), centers, atol=1e-9
    )
    assert column(clusters, "kept_rows") == list(
        np.bincount(assignments[inlier_mask], minlength=40)
    )
    assert column(clusters, "trimmed_rows") == list(
        np.bincount(assignments[~inlier_mask], minlength=40)
    )


def test_initializes_centers_from_most_frequent_services(spark, data_dir):
    train = slow.complete(slow.read(data_dir, "train_connections"))
    test = slow.read(data_dir, "test_connections")
    space = FeatureSpace.fitted(train)
    vectors = space.vectors(train)
    services = np.array(column(train, "service"), dtype=object)
    initial_centers = np.array(
        [vectors[services == name].mean(axis=0) for name in space.lists["service"][:20]]
    )
    centers, _ = slow.run_lloyd(vectors, initial_centers)
    clusters = result(end_to_end.seeded_kmeans_detection, spark, data_dir)
    np.testing.assert_allclose(
        assert_cluster_metrics_match(clusters, vectors, space.vectors(test)),
        centers,
        atol=1e-9,
    )


def test_train_then_detect(spark, odd_dir):
    clusters = result(end_to_end.train_then_detect, spark, odd_dir)
    assert_valid_fit(
        clusters, 20, records(odd_dir, "train_lines"), records(odd_dir, "test_lines")
    )
    assert sum(column(clusters, "anomalies")) > 0


def test_configured_detection_with_custom_schema(spark, odd_dir):
    spec = FeatureSpec(
        ("l_quantity", "l_extendedprice", "l_discount", "l_tax"),
        ("l_returnflag", "l_linestatus"),
    )
    rows = slow.read(odd_dir, "lineitem")
    train, test = (
        [row for row in rows if (row["l_orderkey"] % 5 == 0) == is_train]
        for is_train in (True, False)
    )
    assert_valid_fit(
        result(end_to_end.configured_detection, spark, odd_dir), 20, train, test, spec
    )


def test_detection_on_precomputed_embeddings(spark, odd_dir):
    spec = FeatureSpec(tuple(map(str, range(64))))
    full_length_rows = [
        row
        for row in slow.read(odd_dir, "embeddings")
        if len(row["embedding"] or ()) == 64
    ]
    rows = [row | dict(zip(spec.numeric, row["embedding"])) for row in full_length_rows]
    train, test = (
        [row for row in rows if (row["vec_id"] % 5 == 0) == is_train]
        for is_train in (True, False)
    )
    assert_valid_fit(
        result(end_to_end.embedding_anomalies, spark, odd_dir),
        10,
        train,
        test,
        spec,
        scaled=False,
    )


def test_trains_on_benign_rows_only(spark, odd_dir):
    benign_rows = [
        row
        for row in slow.read(odd_dir, "train_connections")
        if row["label"] == "benign"
    ]
    test = slow.read(odd_dir, "test_connections")
    clusters = result(end_to_end.benign_only_detection, spark, odd_dir)
    space, centers = assert_valid_fit(clusters, 20, benign_rows, test)
    attack_vectors = space.vectors(
        [row for row in test if row["label"] not in (None, "benign")]
    )
    true_positives = slow.compute_cluster_metrics(
        centers, space.vectors(benign_rows), attack_vectors
    )["anomalies"]
    assert column(clusters, "caught_attacks") == list(true_positives)


def test_distinct_record_detection_deduplicates_training_rows(spark, odd_dir):
    train = slow.complete(slow.read(odd_dir, "train_connections"))
    test = slow.read(odd_dir, "test_connections")
    distinct_rows = {
        tuple(row[name] for name in CONNECTION_FEATURES.columns): row for row in train
    }
    assert len(distinct_rows) < 0.7 * len(train)
    assert_valid_fit(
        result(end_to_end.distinct_record_detection, spark, odd_dir),
        20,
        list(distinct_rows.values()),
        test,
    )


def test_spark_ml_preprocessing_and_clustering_match_reference(spark, odd_dir):
    train = slow.read(odd_dir, "train_connections")
    test = slow.read(odd_dir, "test_connections")
    assert_valid_fit(
        result(end_to_end.spark_ml_detection, spark, odd_dir), 20, train, test
    )


def test_bisecting_kmeans(spark, odd_dir):
    train = slow.read(odd_dir, "train_connections")
    test = slow.read(odd_dir, "test_connections")
    space = FeatureSpace.fitted(train)
    clusters = result(end_to_end.bisecting_kmeans_detection, spark, odd_dir)
    assert (
        len(
            assert_cluster_metrics_match(
                clusters, space.vectors(train), space.vectors(test)
            )
        )
        == 20
    )
    assert sum(column(clusters, "cost")) < 0.9 * compute_single_cluster_cost(
        space.vectors(train)
    )


def test_one_model_per_service(spark, data_dir):
    train, test = (
        slow.complete(slow.read(data_dir, f"{split}_connections"))
        for split in ("train", "test")
    )
    clusters = result(end_to_end.per_service_models, spark, data_dir)
    assert clusters
    for service in set(column(train, "service")):
        service_clusters, service_train, service_test = (
            [row for row in rows if row["service"] == service]
            for rows in (clusters, train, test)
        )
        if (
            len(
                {
                    tuple(row[name] for name in NUMERIC_SPEC.numeric)
                    for row in service_train
                }
            )
            >= 50
        ):
            assert_valid_fit(
                service_clusters, 5, service_train, service_test, NUMERIC_SPEC
            )
        else:
            assert not service_clusters


def test_alarm_stability_across_seeds(spark, odd_dir):
    flagged_by_id = {
        row["conn_id"]: row
        for row in result(end_to_end.alarm_stability_across_seeds, spark, odd_dir)
    }
    train = slow.read(odd_dir, "train_connections")
    test = slow.read(odd_dir, "test_connections")
    train_features = {
        tuple(row[name] for name in CONNECTION_FEATURES.columns) for row in train
    }
    for row in FeatureSpace.fitted(train).scorable(test):
        if row["hot"] == 900:
            assert flagged_by_id[row["conn_id"]]["firm"]
        elif tuple(row[name] for name in CONNECTION_FEATURES.columns) in train_features:
            assert row["conn_id"] not in flagged_by_id
    for row in flagged_by_id.values():
        assert (
            row["flagged_fits"]
            == len(set(row["flagged_seeds"]))
            == round(row["flagged_share"] * row["fits"])
        )
        assert row["firm"] == (row["flagged_seeds"] == [1, 2, 3, 4, 5])
