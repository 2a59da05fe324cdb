"""The batch jobs, with stops and restarts. The damage done here is made up for the tests."""

import time
from datetime import date

import numpy as np
import pytest

from outskirts import ClusterModel, Detector, Encoding, FeatureSpec
from outskirts.errors import ConfigurationError, InvalidInputError
from outskirts.plans import training
from outskirts.plans.configured import JobConfig, train_and_detect
from outskirts.plans.daily_export import DailyExport
from outskirts.plans.detection import detect
from outskirts.plans.ingest import compact_days, validate_lines
from outskirts.plans.threshold_table import ThresholdTable
from outskirts.queries.inputs import Inputs
from outskirts.sources.lines import read_lines
from outskirts.sources.metrics import run_history
from outskirts.sources.models import load_model, save_model
from tests.toy import (
    DETECTOR,
    MODEL,
    at,
    make_connection,
    connections,
    get_file_mtimes,
    raw_line,
    collect_sorted_tuples,
    make_connections_with_durations,
    write_lines,
)


@pytest.mark.parametrize("checkpoint", [False, True])
def test_detection_stores_and_counts_anomalies_and_unscorable_rows(
    spark, tmp_path, checkpoint
):
    result = detect(
        make_connections_with_durations(spark, 1, 7, 7, 105, None),
        DETECTOR,
        str(tmp_path),
        checkpoint=checkpoint,
    )
    assert collect_sorted_tuples(result.anomalies, "conn_id", "prediction", "dist") == [
        (1, 0, 7.0),
        (2, 0, 7.0),
    ]
    assert collect_sorted_tuples(result.set_aside, "conn_id", "status") == [
        (4, "incomplete")
    ]
    assert (result.anomaly_rows, result.set_aside_rows) == (2, 1)
    assert collect_sorted_tuples(result.per_cluster()) == [
        (0, 3, 2),
        (1, 1, 0),
        (2, 0, 0),
    ]


def test_detection_row_counts_are_exact_for_many_skewed_clusters(spark, tmp_path):
    model = ClusterModel(
        Encoding.unscaled(FeatureSpec(("x",))), [[center] for center in range(300)]
    )
    df = spark.range(-5, 300**2, numPartitions=7).selectExpr(
        "if(id < 0, NULL, floor(sqrt(id))) AS x"
    )
    result = detect(df, Detector(model, (0.0,) * 300), str(tmp_path))
    assert (result.cluster_rows, result.set_aside_rows) == (list(range(1, 600, 2)), 5)


def test_detection_handles_empty_input(spark, tmp_path):
    result = detect(make_connections_with_durations(spark), DETECTOR, str(tmp_path))
    assert result.anomalies.isEmpty() and result.cluster_rows == [0, 0, 0]


def test_validation_counts_accepted_rejected_and_blank_lines(spark, tmp_path):
    write_lines(
        tmp_path / "in" / "tap.csv",
        raw_line(1),
        raw_line(2, label=""),
        "",
        "  ",
        raw_line("x"),
        "1,tcp",
    )
    result = validate_lines(
        read_lines(spark, str(tmp_path / "in")), str(tmp_path / "out")
    )
    assert (result.accepted_lines, result.refused_lines, result.blank_lines) == (
        2,
        2,
        2,
    )
    assert collect_sorted_tuples(result.accepted, "duration", "label") == [
        (1, "benign"),
        (2, None),
    ]
    assert collect_sorted_tuples(result.quarantine) == [
        ("1,tcp", "service", "missing"),
        (raw_line("x"), "duration", "unreadable"),
    ]


def test_malformed_quoting_does_not_affect_other_fields(spark, tmp_path):
    services = ['"', '"http', '"http" ']
    durations = ['"', '"10', '"10" ']
    lines = [
        *(raw_line(1, service=text) for text in services),
        *map(raw_line, durations),
    ]
    write_lines(
        tmp_path / "in" / "tap.csv", *lines, raw_line(1, service='"http', src_bytes="")
    )
    result = validate_lines(
        read_lines(spark, str(tmp_path / "in")), str(tmp_path / "out")
    )
    assert collect_sorted_tuples(result.accepted, "service", "flag") == [
        (text, "done") for text in services
    ]
    expected_errors = [("duration", "unreadable")] * 3 + [("src_bytes", "empty")]
    assert (
        collect_sorted_tuples(result.quarantine, "field", "reason") == expected_errors
    )


def test_compaction_is_idempotent(spark, tmp_path):
    write_lines(tmp_path / "in/2024/02/29/tap.csv", raw_line(1), raw_line(1))
    for _ in range(2):
        compacted_df = compact_days(
            spark, str(tmp_path / "in"), date(2024, 3, 1), 7, str(tmp_path / "out")
        )
        assert (
            collect_sorted_tuples(compacted_df, "folder_date", "duration")
            == [(date(2024, 2, 29), 1)] * 2
        )


def test_daily_export_resumes_after_interruption(spark, tmp_path):
    days = [date(2024, 3, day) for day in (1, 2, 3)]
    write_lines(
        tmp_path / "in/2024/03/01/tap.csv", raw_line(1), raw_line(7), raw_line(7)
    )
    write_lines(
        tmp_path / "in/2024/03/02/tap.csv", raw_line(120), raw_line(1, service="new")
    )
    write_lines(tmp_path / "in/2024/03/03/tap.csv", "")
    export = DailyExport(
        spark, *(str(tmp_path / name) for name in ("in", "out", "quarantine"))
    )
    expected = [
        (days[0], 3, 3, 2, 7.0),
        (days[1], 2, 1, 1, 20.0),
        (days[2], 0, 0, 0, None),
    ]

    export.run(DETECTOR, days[:1])
    first_day_mtimes = get_file_mtimes(tmp_path / "out/2024/03/01")
    write_lines(tmp_path / "out/2024/03/02/part-half-written.csv", "120|tcp")
    assert export.run(DETECTOR) == days[1:]
    assert collect_sorted_tuples(export.summary()) == expected
    assert export.run(DETECTOR) == []

    export.run(DETECTOR, days[1:2])
    assert collect_sorted_tuples(export.summary()) == expected
    assert get_file_mtimes(tmp_path / "out/2024/03/01") == first_day_mtimes
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine/2024/03/02"))
    assert collect_sorted_tuples(quarantine_df) == [
        (raw_line(1, service="new"), "unlisted")
    ]
    (line,) = "".join(
        part.read_text() for part in tmp_path.glob("out/2024/03/02/part-*")
    ).splitlines()
    assert (
        line.startswith("120|tcp|web|done|")
        and line.endswith("|1|20.0")
        and line.count("|") == 42
    )


def test_sweep_resumes_after_interruption_between_model_save_and_metrics_write(
    spark, tmp_path
):
    df = make_connections_with_durations(spark, *range(0, 300, 10))
    spec = FeatureSpec(("duration",))
    models_path = str(tmp_path / "models")
    metrics_path = str(tmp_path / "metrics")
    training.sweep(df, models_path, [2], spec)
    original_mtimes = get_file_mtimes(tmp_path / "models/k=2")
    write_lines(tmp_path / "models/k=3/model-00000001.json", '{"name": "k3", "cen')

    for _ in range(2):
        resumed_models = training.resume_sweep(
            df, models_path, metrics_path, [2, 3, 4], spec
        )
        assert [(model.k, model.facts.get("run", 1)) for model in resumed_models] == [
            (2, 1),
            (3, 2),
            (4, 2),
        ]
        reported_scores = collect_sorted_tuples(
            run_history(spark, metrics_path), "k", "score"
        )
        assert reported_scores == [
            (model.k, model.facts["score"]) for model in resumed_models
        ]
    assert get_file_mtimes(tmp_path / "models/k=2") == original_mtimes


def test_resumed_sweep_matches_uninterrupted_sweep(
    spark, sample_dir, tmp_path, monkeypatch
):
    def save_then_interrupt(spark, model, *args):
        save_model(spark, model, *args)
        if model.k == 40:
            raise KeyboardInterrupt

    df = Inputs(spark, sample_dir).train
    models_path = tmp_path / "models"
    metrics_path = str(tmp_path / "metrics")
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(training, "save_model", save_then_interrupt)
        training.resume_sweep(df, str(models_path), metrics_path)
    assert sorted(path.name for path in models_path.iterdir()) == [
        "k=20",
        "k=30",
        "k=40",
    ]

    resumed_models = training.resume_sweep(df, str(models_path), metrics_path)
    baseline_fits = training.sweep(df, str(tmp_path / "whole"))
    for model, fit in zip(resumed_models, baseline_fits, strict=True):
        np.testing.assert_allclose(model.centers, fit.model.centers, atol=1e-9)
    assert run_history(spark, metrics_path).count() == 9


def test_each_preprocessing_technique_is_timed_separately(spark, tmp_path):
    start_time = time.monotonic()
    training.compare_techniques(
        make_connections_with_durations(spark, *range(30)), 2, str(tmp_path)
    )
    elapsed = time.monotonic() - start_time
    runs = collect_sorted_tuples(
        run_history(spark, str(tmp_path)), "run_ts", "duration_s"
    )
    assert len(runs) == 3 and sum(seconds for _, seconds in runs) < elapsed
    assert all(
        (next_start - start).total_seconds() > seconds - 0.01
        for (start, seconds), (next_start, _) in zip(runs, runs[1:])
    )


def test_failed_retraining_preserves_existing_model(spark, tmp_path):
    write_lines(tmp_path / "in/2024/03/01/tap.csv", raw_line(1), raw_line(2))
    model_path = str(tmp_path / "model")
    window_args = (str(tmp_path / "in"), date(2024, 3, 2), 30)
    save_model(spark, MODEL, model_path)
    with pytest.raises(InvalidInputError):
        training.retrain_recent(spark, *window_args, model_path, k=3)
    assert load_model(spark, model_path).name == "toy"


def test_threshold_table_merges_each_day_once_in_any_order(spark, tmp_path):
    def make_daily_batch(day, *rows):
        return connections(
            spark, *(make_connection(*row, received_at=at(day)) for row in rows)
        )

    day1_df = make_daily_batch(1, (1, 9), (1, 9), (2, 101))
    day2_df = make_daily_batch(2, (3, 9))
    day3_df = make_daily_batch(3, (4, 4), (5, 130))
    with pytest.raises(ConfigurationError, match="not been started"):
        ThresholdTable(spark, str(tmp_path)).merge(day1_df, MODEL)
    for batch_df, new_days in (
        (day1_df, [1]),
        (day1_df.union(day3_df), [3]),
        (day2_df.union(day3_df), [2]),
        (day2_df, []),
    ):
        table = ThresholdTable(spark, str(tmp_path))
        table.start(make_connections_with_durations(spark, 3, 105), MODEL)
        assert [
            merged_date.day for merged_date in table.merge(batch_df, MODEL)
        ] == new_days
    assert collect_sorted_tuples(
        table.read(MODEL),
        "prediction",
        "row_count",
        "first_threshold",
        "threshold",
        "raised_on",
    ) == [
        (0, 4, 3.0, 9.0, date(2024, 3, 1)),
        (1, 3, 5.0, 30.0, date(2024, 3, 3)),
        (2, 0, 0.0, 0.0, None),
    ]


@pytest.mark.parametrize(
    ("change", "message"),
    [
        ({"numeric": ["duration", "weight"]}, "no column weight"),
        ({"numeric": ["service"]}, "service is not numeric"),
        ({"numeric": "duration"}, "must be lists"),
        ({"numeric": []}, "at least one feature"),
        ({"clusters": 3}, "unknown settings"),
        ({"policy": "lenient"}, "policy"),
    ],
)
def test_invalid_config_is_rejected(spark, tmp_path, change, message):
    settings = {
        "numeric": ["duration"],
        "k": 2,
        "model_destination": f"{tmp_path}/m",
        "output": f"{tmp_path}/o",
    }
    df = make_connections_with_durations(spark, 1, 2)
    with pytest.raises(ConfigurationError, match=message):
        train_and_detect(df, df, JobConfig.from_settings(settings | change))
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize("fraction", [1.0, 0.5])
def test_sweep_files_counts_incomplete_records_and_skips_blank_lines(
    spark, tmp_path, fraction
):
    write_lines(
        tmp_path / "raw/mixed.csv",
        *map(raw_line, range(200)),
        "",
        "  ",
        raw_line("n/a"),
    )
    write_lines(tmp_path / "raw/incomplete.csv", *[raw_line("")] * 199)
    result = training.sweep_files(
        spark, str(tmp_path / "raw"), str(tmp_path / "models"), fraction, ks=[1]
    )
    assert result.total_rows == 400
    assert abs(result.sampled_rows - 400 * fraction) <= 80 * (1 - fraction)
    assert abs(result.fits[0].used_rows - 200 * fraction) <= 60 * (1 - fraction)
