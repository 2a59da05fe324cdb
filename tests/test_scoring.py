"""Tests for cluster assignment, thresholds, invalid-row policies and quality metrics on hand-checkable data."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from outskirts import ClusterModel, Encoding, FeatureSpec
from outskirts.errors import ConfigurationError, InvalidInputError, UnscorableInputError
from outskirts.operators import drift, evaluation, inspection, quality, thresholds
from outskirts.operators.scoring import (
    anomalies,
    assign,
    aggregate_cluster_distances_by,
    fit_detector,
    flag_anomalies,
    compute_model_scores,
    with_anomaly_flag,
)
from outskirts.plans.detection import assign_strictly, detect
from outskirts.queries.inputs import Inputs
from outskirts.sources.models import load_model, save_model
from tests.comparing import assert_same_rows
from tests.toy import (
    DETECTOR,
    MODEL,
    at,
    make_connection,
    connections,
    collect_sorted_tuples,
    make_connections_with_durations,
)


def test_ties_resolve_to_lowest_cluster_id(spark):
    assert collect_sorted_tuples(
        assign(make_connections_with_durations(spark, 50, 51, 550), MODEL),
        "duration",
        "prediction",
        "dist",
    ) == [
        (50, 0, 50.0),
        (51, 1, 49.0),
        (550, 1, 450.0),
    ]


def test_empty_cluster_has_zero_threshold_and_contributes_zero_to_score(spark):
    train_df = make_connections_with_durations(spark, 1, 3, 104, None)
    assert fit_detector(train_df, MODEL).thresholds == (3.0, 4.0, 0.0)
    assert collect_sorted_tuples(
        compute_model_scores(train_df, [MODEL]),
        "score",
        "empty_clusters",
        "scored_rows",
    ) == [(2.0, 1, 3)]


def test_aggregates_distances_by_column_across_arrow_batches(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    data = [(1, 7), (3, 7), (2, None), (None, 8), (None, 7), (104, 7), (2, 7)]
    df = connections(
        spark,
        *(
            make_connection(n, duration, host_id=host)
            for n, (duration, host) in enumerate(data)
        )
    )
    assert collect_sorted_tuples(
        aggregate_cluster_distances_by(df.coalesce(1), [MODEL], "host_id")
    ) == [
        ("toy", 0, None, 1, 2.0),
        ("toy", 0, 7, 3, 3.0),
        ("toy", 1, 7, 1, 4.0),
    ]


def test_only_rows_strictly_above_threshold_are_anomalies(spark):
    df = make_connections_with_durations(spark, 5, 6, 90, 89, 1000, 1001)
    assert collect_sorted_tuples(anomalies(df, DETECTOR), "duration") == [
        (6,),
        (89,),
        (1001,),
    ]


def test_nan_and_null_distances_are_not_flagged(spark):
    df = spark.sql("SELECT explode(array(double('nan'), NULL, 2)) AS dist")
    assert [row.anomaly for row in with_anomaly_flag(df, F.lit(1.0)).collect()] == [
        0,
        0,
        1,
    ]


def test_training_rows_are_not_anomalies_after_repartitioning(spark, data_dir):
    inputs = Inputs(spark, data_dir)
    assert anomalies(inputs.train.repartition(7), inputs.deployed_detector()).isEmpty()


def test_invalid_row_policies(spark):
    df = connections(
        spark,
        make_connection(1, 7),
        make_connection(2, None),
        make_connection(3, 7, service="new"),
        make_connection(4, 7, service=None),
    )
    assert collect_sorted_tuples(
        flag_anomalies(df, DETECTOR, "skip"), "conn_id", "status", "anomaly"
    ) == [
        (1, "scored", 1),
        (2, "incomplete", 0),
        (3, "unlisted", 0),
        (4, "incomplete", 0),
    ]
    assert collect_sorted_tuples(anomalies(df, DETECTOR, "keep"), "conn_id") == [
        (1,),
        (3,),
        (4,),
    ]
    assert anomalies(df.filter("conn_id = 1"), DETECTOR, "error").count() == 1
    with pytest.raises(ConfigurationError, match="policy"):
        flag_anomalies(df, DETECTOR, "ignore")


@pytest.mark.parametrize(
    "fault", [{"duration": None}, {"service": None}, {"service": "Web"}]
)
def test_error_policy_reports_invalid_field_and_writes_no_output(
    spark, tmp_path, fault
):
    with pytest.raises(InvalidInputError, match=next(iter(fault))):
        detect(
            connections(spark, make_connection(1, 7), make_connection(2) | fault),
            DETECTOR,
            str(tmp_path / "out"),
            "error",
        )
    assert not (tmp_path / "out").exists()


def test_strict_assignment_provides_report_on_failure_and_success(spark, tmp_path):
    output_path = str(tmp_path / "out")
    with pytest.raises(UnscorableInputError, match="duration") as exc_info:
        assign_strictly(
            make_connections_with_durations(spark, 1, None),
            MODEL,
            output_path,
            key="conn_id",
        )
    assert collect_sorted_tuples(exc_info.value.report, "field", "first_conn_id") == [
        ("duration", 1),
        ("service", None),
    ]
    assert not (tmp_path / "out").exists()

    report_df = assign_strictly(
        make_connections_with_durations(spark, 1, 98), MODEL, output_path, key="conn_id"
    )
    assert collect_sorted_tuples(report_df, "field", "passed") == [
        ("duration", True),
        ("service", True),
    ]
    assert collect_sorted_tuples(spark.read.parquet(output_path)) == [
        (0, 0, 1.0),
        (1, 1, 2.0),
    ]


def test_cluster_transitions_include_rows_scored_by_only_one_model(spark):
    new_model = ClusterModel(
        Encoding(MODEL.spec, (("web", "mail"),), (1.0, 0.0, 0.0)),
        [[30, 0, 0], [0, 0, 0]],
    )
    df = connections(
        spark,
        make_connection(1, 0),
        make_connection(2, 20),
        make_connection(3, 40),
        make_connection(4, service="mail"),
    )
    assert collect_sorted_tuples(drift.cluster_transitions(df, MODEL, new_model)) == [
        (None, 1, 1, 1.0, False),
        (0, 0, 2, 2 / 3, True),
        (0, 1, 1, 1 / 3, False),
    ]


def test_detection_delay_is_time_from_episode_start_to_first_alarm(spark):
    df = connections(
        spark,
        make_connection(1, None, label="scan", started_at=at(minute=1)),
        make_connection(2, 7, label="scan", started_at=at(minute=3)),
        make_connection(3, 9, label="scan", started_at=at(minute=9)),
        make_connection(4, 0, label="scan", started_at=at(day=2)),
        make_connection(5, 7, label="benign"),
    )
    assert collect_sorted_tuples(evaluation.detection_delays(df, DETECTOR)) == [
        ("scan", 2, 1, 120.0, 120.0)
    ]


def test_lower_thresholds_increase_true_and_false_positives(spark):
    df = connections(
        spark,
        make_connection(1, 3),
        make_connection(2, 5, label="scan"),
        make_connection(3, 9, label="scan"),
    )
    metrics_df = evaluation.alarm_quality_by_factor(df, DETECTOR, [0.5, 1.0, 2.0])
    assert collect_sorted_tuples(
        metrics_df, "factor", "true_alarms", "false_alarms"
    ) == [(0.5, 2, 1), (1.0, 1, 0), (2.0, 0, 0)]


def test_days_without_traffic_count_toward_training_window(spark):
    train_df = connections(
        spark,
        make_connection(1, 9, received_at=at(1)),
        make_connection(2, 2, received_at=at(3)),
    )
    metrics_df = evaluation.alarm_quality_by_window(
        train_df, make_connections_with_durations(spark, 5, 101), MODEL, [1, 2, 3]
    )
    assert collect_sorted_tuples(metrics_df, "training_days", "false_alarms") == [
        (1, 2),
        (2, 2),
        (3, 1),
    ]


def test_alarms_by_novelty_separates_seen_and_unseen_records(spark):
    attacks = [
        make_connection(n, duration, label="scan")
        for n, duration in enumerate([3, 3, 4, 9, 9, None])
    ]
    df = connections(
        spark, *attacks, make_connection(7, 3), make_connection(8, 4, label=None)
    )
    assert collect_sorted_tuples(
        evaluation.alarms_by_novelty(
            make_connections_with_durations(spark, 3, 3, 5), df, DETECTOR
        )
    ) == [
        ("attack", False, 2, 3, 2, 2 / 3),
        ("attack", True, 1, 2, 0, 0.0),
        ("benign", True, 1, 1, 0, 0.0),
    ]


def test_scoring_rejects_missing_and_conflicting_columns(spark):
    df = make_connections_with_durations(spark, 1)
    with pytest.raises(ConfigurationError, match="no column service"):
        assign(df.drop("service"), MODEL)
    with pytest.raises(ConfigurationError, match="dist, prediction"):
        assign(assign(df, MODEL), MODEL)


def test_scoring_plan_has_single_udf_pushdown_and_no_shuffle(spark, sample_dir):
    anomalies_df = (
        anomalies(Inputs(spark, sample_dir).test, DETECTOR)
        .filter("conn_id > 5")
        .select("conn_id", "dist")
    )
    plan = anomalies_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
    assert "Exchange" not in plan
    assert "GreaterThan(conn_id,5)" in plan
    assert "ReadSchema: struct<conn_id:bigint,duration:int,service:string>" in plan


def test_members_returns_rows_of_requested_cluster(spark):
    df = make_connections_with_durations(spark, 1, 2, 99, 103)
    assert collect_sorted_tuples(inspection.members(df, MODEL), "features") == [
        ([1.0, 0.0],),
        ([2.0, 0.0],),
    ]
    assert collect_sorted_tuples(inspection.members(df, MODEL, 1), "dist") == [
        (1.0,),
        (3.0,),
    ]
    with pytest.raises(ConfigurationError):
        inspection.members(df, MODEL, 3)


@pytest.mark.parametrize(
    "durations", [(1, 2, 2, 40, 70, 99, 130, 990), (1, 2, 3), (7, 7, 101, 101)]
)
def test_silhouette_matches_pairwise_reference(spark, durations):
    values = np.array(durations, dtype=float)
    labels = np.abs(values[:, None] - MODEL.centers[:, 0]).argmin(axis=1)
    scores = []
    for value, cluster in zip(values, labels):
        squared_dists = np.square(values - value)
        inter = [
            squared_dists[labels == other].mean() for other in set(labels) - {cluster}
        ]
        peer_count = (labels == cluster).sum() - 1
        intra = squared_dists[labels == cluster].sum() / max(peer_count, 1)
        scores.append(
            (min(inter) - intra) / max(min(inter), intra) if peer_count and inter else 0
        )
    expected = [
        (c, (labels == c).sum(), np.array(scores)[labels == c].mean(), np.mean(scores))
        for c in sorted(set(labels))
    ]
    np.testing.assert_allclose(
        collect_sorted_tuples(
            quality.compute_silhouettes(
                make_connections_with_durations(spark, *durations), MODEL
            )
        ),
        expected,
    )


def test_roc_auc_counts_ties_as_half(spark):
    data = [(1, "benign"), (2, "benign"), (2, "scan"), (103, "scan"), (9, None)]
    df = connections(
        spark,
        *(
            make_connection(n, duration, label=label)
            for n, (duration, label) in enumerate(data)
        )
    )
    assert collect_sorted_tuples(evaluation.roc_areas(df, DETECTOR)) == [
        ("dist", 2, 2, 3.5 / 4),
        ("excess", 2, 2, 1.5 / 4),
    ]


def test_metrics_are_null_without_labelled_rows(spark):
    df = connections(spark, make_connection(1, label=None))
    assert collect_sorted_tuples(evaluation.roc_areas(df, DETECTOR)) == [
        ("dist", 0, 0, None),
        ("excess", 0, 0, None),
    ]
    assert collect_sorted_tuples(evaluation.label_entropy(df, [MODEL])) == [
        ("toy", 0, None, None)
    ]
    assert collect_sorted_tuples(evaluation.alarm_quality(df, [DETECTOR])) == [
        ("toy", 0, 0, 0, 0, None, None, None)
    ]


def test_rolling_thresholds_match_with_and_without_broadcast(spark, odd_dir):
    inputs = Inputs(spark, odd_dir)
    args = (inputs.train, inputs.test.repartition(5), inputs.deployed_model(), 7)
    assert_same_rows(
        thresholds.detect_with_rolling_thresholds(*args, max_broadcast_rows=0),
        thresholds.detect_with_rolling_thresholds(*args),
    )


def test_supports_special_characters_in_column_names_and_non_string_categories(spark):
    df = spark.createDataFrame([(1.0, 7), (9.0, 8)], ["a.b `c`", "it's"])
    model = ClusterModel(
        Encoding.unscaled(FeatureSpec(("a.b `c`",), ("it's",)), (("7", "8"),)),
        [[1, 1, 0], [9, 0, 1]],
    )
    assert collect_sorted_tuples(assign(df, model, "error"), "prediction", "dist") == [
        (0, 0.0),
        (1, 0.0),
    ]


def test_wrong_length_vectors_are_marked_incomplete_not_truncated(spark, tmp_path):
    model = ClusterModel(
        Encoding.unscaled(FeatureSpec.of_vector("v", 2)), [[0, 0], [9, 9]]
    )
    vectors = [
        [3.0, 4.0],
        [3.0],
        [3.0, 4.0, 5.0],
        [3.0, None],
        [3.0, float("inf")],
        [],
        None,
    ]
    df = spark.createDataFrame(enumerate(vectors), "id int, v array<float>")
    save_model(spark, model, str(tmp_path))
    flagged_df = flag_anomalies(df, fit_detector(df, load_model(spark, str(tmp_path))))
    assert collect_sorted_tuples(flagged_df, "status", "dist") == [
        *[("incomplete", None)] * 6,
        ("scored", 5.0),
    ]
    with pytest.raises(
        UnscorableInputError, match=r"v\[1\] \(null_rows=5, not_finite_rows=1\)"
    ):
        assign(df, model, "error")
    with pytest.raises(ConfigurationError, match="not an array of numbers"):
        assign(df.selectExpr("id AS v"), model)
