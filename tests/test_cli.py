"""End-to-end CLI tests, from argument parsing to persisted output. The malformed lines are synthetic."""

import logging

import pytest

from outskirts.cli import main
from outskirts.plans.threshold_table import ThresholdTable
from outskirts.sources.metrics import run_history
from outskirts.sources.models import load_model, save_detector
from tests.toy import (
    DETECTOR,
    MODEL,
    make_connection,
    raw_line,
    collect_sorted_tuples,
    write_connections,
    write_lines,
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ~ to a temp directory containing raw files, tables and the toy model."""
    write_lines(
        tmp_path / "train/2024/03/01/tap.csv",
        *map(raw_line, (0, 2, 100, 102, 1000, 1002)),
        "",
        "noise",
    )
    write_lines(
        tmp_path / "test/2024/03/02/tap.csv", raw_line(1), raw_line(140), "noise"
    )
    write_connections(
        tmp_path / "history/a.parquet",
        *(make_connection(n, n) for n in (0, 2, 100, 102)),
    )
    write_connections(
        tmp_path / "new/a.parquet", make_connection(1, 1), make_connection(2, 140)
    )
    save_detector(spark, DETECTOR, str(tmp_path / "toy"))
    return lambda command: main(command.replace("~", str(tmp_path)).split(), spark)


@pytest.fixture
def stored(spark, tmp_path):
    return lambda name, *columns: collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / name)), *columns
    )


def test_train_score_resume_and_detect(spark, tmp_path, run, stored, caplog):
    caplog.set_level(logging.INFO, "outskirts")
    assert (
        run("train --input ~/train --destination ~/models --k 2 3 --metrics ~/metrics")
        == 0
    )
    assert "sampled 7 of 7 rows" in caplog.text
    assert (
        run(
            "score --model ~/models/k=2 ~/models/k=3 --train ~/train --metrics ~/metrics"
        )
        == 0
    )
    assert (
        run(
            "resume --train ~/train --destination ~/models --k 2 3 4 --metrics ~/metrics"
        )
        == 0
    )
    history_df = run_history(spark, str(tmp_path / "metrics"))
    assert collect_sorted_tuples(history_df, "k", "scored_rows") == [
        (2, 6),
        (2, 6),
        (3, 6),
        (3, 6),
        (4, 6),
    ]

    assert run("detect --model ~/models/k=3 --input ~/test --output ~/found") == 0
    assert stored("found", "outcome", "duration") == [
        ("anomaly", 140),
        ("set_aside", None),
    ]


@pytest.mark.parametrize(
    "command",
    [
        "detect --model ~/toy --input ~/test --output ~/found --policy error",
        "detect --model ~/nowhere --input ~/test --output ~/found",
        "compact --base ~/test --base-date 2024-03-03 --days 0 --output ~/found",
        "stream alerts --inbox ~/new --output ~/found",
        "stream centers --model ~/toy --inbox ~/new --output ~/found",
        "query no.such_query --data ~ --output ~/found",
    ],
)
def test_invalid_job_exits_nonzero_and_writes_no_output(tmp_path, run, command):
    assert run(command) == 1
    assert not (tmp_path / "found").exists()


def test_screen_quarantines_malformed_lines(run, stored):
    assert run("screen --input ~/test --output ~/screened") == 0
    assert stored("screened", "outcome", "reason") == [
        *[("accepted", None)] * 2,
        ("quarantine", "unreadable"),
    ]


def test_merge_thresholds(spark, tmp_path, run):
    assert (
        run(
            "merge-thresholds --model ~/toy --table ~/limits --cleared ~/new --train ~/train"
        )
        == 0
    )
    thresholds_df = ThresholdTable(spark, str(tmp_path / "limits")).read(MODEL)
    assert collect_sorted_tuples(thresholds_df, "prediction", "threshold") == [
        (0, 2.0),
        (1, 40.0),
        (2, 2.0),
    ]


def test_imports_spark_ml_model(spark, tmp_path, run):
    assert run("train-spark-ml --train ~/train --k 3 --destination ~/stages") == 0
    assert run("import-model --source ~/stages --destination ~/model") == 0
    model = load_model(spark, str(tmp_path / "model"))
    assert model.encoding.listed["service"] == ("web",)
    assert sorted(model.centers[:, 0] * model.encoding.stds[0]) == pytest.approx(
        [1, 101, 1001]
    )


def test_spark_ml_pipeline_with_custom_csv_schema(spark, tmp_path, stored):
    write_lines(
        tmp_path / "old/sizes.csv", *(f"{n},small,{n}" for n in (0, 2, 100, 102))
    )
    write_lines(tmp_path / "new/sizes.csv", "7,small,1", "8,small,140")
    schema_args = [
        "--schema",
        "id long, kind string, size double",
        "--not-features",
        "id",
    ]
    for command in (
        "train --input ~/old --destination ~/models --k 2 --model-format spark-ml",
        "detect --model ~/models/k=2 --input ~/new --output ~/found",
    ):
        assert (
            main([*command.replace("~", str(tmp_path)).split(), *schema_args], spark)
            == 0
        )
    assert stored("found", "id", "outcome") == [(8, "anomaly")]


def test_detect_recent_on_date_partitioned_archive(tmp_path, run, stored):
    write_connections(tmp_path / "days/2024/03/01/a.parquet", make_connection(1, 20))
    write_connections(
        tmp_path / "days/2024/03/03/a.parquet",
        make_connection(2, 19),
        make_connection(3, 21),
    )
    assert (
        run(
            "detect-recent --model ~/toy --base ~/days --base-date 2024-03-04 --train-days 5 --output ~/found"
        )
        == 0
    )
    assert stored("found", "conn_id") == [(3,)]


def test_configured_job(tmp_path, run, stored):
    path_settings = [
        f'model_destination = "{tmp_path}/model"',
        f'output = "{tmp_path}/found"',
    ]
    write_lines(
        tmp_path / "job.toml", 'numeric = ["duration"]', "k = 2", *path_settings
    )
    assert run("configured --config ~/job.toml --train ~/history --test ~/new") == 0
    assert stored("found", "conn_id") == [(2,)]


@pytest.mark.parametrize(
    ("schema", "status"), [("size int, kind string", 0), ("size, int", 1)]
)
def test_configured_job_with_custom_csv_schema(tmp_path, run, stored, schema, status):
    path_settings = [
        f'model_destination = "{tmp_path}/model"',
        f'output = "{tmp_path}/found"',
    ]
    write_lines(
        tmp_path / "job.toml",
        f'schema = "{schema}"',
        'numeric = ["size"]',
        "k = 3",
        *path_settings,
    )
    assert run("configured --config ~/job.toml --train ~/train --test ~/test") == status
    assert status or stored("found", "outcome", "size") == [
        ("anomaly", 140),
        ("set_aside", None),
    ]
