"""Tests for readers, writers and stores. The malformed lines and corrupt files are synthetic."""

import math
from datetime import UTC, date, datetime
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.types import StructType

from outskirts import session
from outskirts.errors import ConfigurationError, InvalidModelError, ModelNotFoundError
from outskirts.operators.scoring import assign
from outskirts.queries.inputs import Inputs
from outskirts.sources import upserts
from outskirts.sources.files import load, load_delimited, save, save_delimited
from outskirts.sources.folders import (
    list_all_days,
    build_dated_globs,
    load_recent,
    read_days,
    list_recent_days,
    restore_folders,
    save_by_day,
)
from outskirts.sources.lines import RecordLayout, read_records, write_records
from outskirts.sources.metrics import RunReport, record_runs, run_history
from outskirts.sources.models import (
    find_model,
    load_detector,
    load_model,
    save_detector,
    save_model,
)
from outskirts.sources.upserts import UpsertTable
from tests.comparing import assert_same_rows
from tests.odd_tables import EDGE_CASE_STRINGS
from tests.toy import (
    DETECTOR,
    MODEL,
    get_file_mtimes,
    collect_sorted_tuples,
    write_lines,
)


def test_malformed_lines_retain_parsable_fields(spark, tmp_path):
    expected = {
        "1,tcp,2.5": (1, "tcp", 2.5),
        "bad,udp,1.0": (None, "udp", 1.0),
        "3,icmp": (3, "icmp", None),
        "4,tcp,1.5,extra": (4, "tcp", 1.5),
        '"+5","a,""b""",-2.5E-1': (5, 'a,"b"', -0.25),
        " 6, c\\ , 0.5": (None, " c\\ ", None),
        '2147483648,"",1d': (None, None, None),
        "3.5,#,-Inf": (None, "#", -math.inf),
        "\t": (None, None, None),
        '"10,http,1': (None, "http", 1.0),
        '10,"http,1': (10, '"http', 1.0),
        '",http,1': (None, "http", 1.0),
        '"10" ,"http" ,"1"': (None, '"http" ', 1.0),
        '1,"""",2': (1, '"', 2.0),
    }
    write_lines(tmp_path / "lines.csv", "", *expected, "   ")
    df = read_records(
        spark, str(tmp_path), StructType.fromDDL("a int, b string, c double")
    )
    assert [tuple(row) for row in df.collect()] == list(expected.values())


@pytest.mark.parametrize(
    ("base_date", "days", "expected"),
    [
        (
            date(2024, 3, 2),
            3,
            ["/d/2024/03/01/*", "/d/2024/02/29/*", "/d/2024/02/28/*"],
        ),
        (date(2024, 1, 1), 1, ["/d/2023/12/31/*"]),
        (date(2024, 1, 1), 0, []),
    ],
)
def test_dated_globs(base_date, days, expected):
    assert build_dated_globs("/d", base_date, days) == expected


def test_reads_only_requested_date_partitions(spark, tmp_path):
    for day in ("2024/02/27", "2024/02/29", "2024/03/01", "2024/03/02"):
        write_lines(tmp_path / day / "tap.csv", day)
    base_dir = str(tmp_path)
    days = list_recent_days(spark, base_dir, date(2024, 3, 2), 3)
    assert collect_sorted_tuples(read_days(spark, base_dir, days)) == [
        (date(2024, 2, 29), "2024/02/29"),
        (date(2024, 3, 1), "2024/03/01"),
    ]
    assert len(read_days(spark, base_dir, days).inputFiles()) == 2
    assert (
        load(spark, build_dated_globs(base_dir, date(2024, 3, 2), 2), "text").count()
        == 2
    )
    assert len(list_all_days(spark, base_dir)) == 4
    assert read_days(spark, base_dir, []).isEmpty()
    with pytest.raises(ConfigurationError, match="at least 1"):
        list_recent_days(spark, base_dir, date(2024, 3, 2), 0)


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_load_recent_prunes_partitions_outside_window(spark, tmp_path, file_format):
    data = [
        (date(2024, 2, 27), 1),
        (date(2024, 2, 29), 2),
        (date(2024, 3, 1), 3),
        (date(2024, 3, 2), 4),
    ]
    save_by_day(
        session.create_small_dataframe(spark, data, "folder_date date, n int"),
        str(tmp_path),
        file_format,
    )
    recent_df = load_recent(spark, str(tmp_path), date(2024, 3, 2), 3, file_format)
    assert (collect_sorted_tuples(recent_df), len(recent_df.inputFiles())) == (
        data[1:3],
        2,
    )
    assert load_recent(
        spark,
        str(tmp_path),
        date(2020, 1, 1),
        3,
        file_format,
        StructType.fromDDL("n int"),
    ).isEmpty()


@pytest.mark.parametrize("line_breaks", [False, True])
def test_records_with_custom_schema_round_trip(spark, tmp_path, line_breaks):
    texts = [
        text
        for text in EDGE_CASE_STRINGS[1:]
        if line_breaks or not {"\r", "\n"} & set(text)
    ]
    numbers = [1 / 3, 1e-300, -math.inf, math.nan, None]
    times = [datetime(2024, 3, 10, 2, 30, 0, 1), None]
    data = [(text, numbers[n % 5], times[n % 2]) for n, text in enumerate(texts)]
    df = session.create_small_dataframe(
        spark, [*data, (None,) * 3], "kind string, size double, seen timestamp_ntz"
    )
    assert write_records(df, str(tmp_path / "raw")) == line_breaks
    assert_same_rows(
        RecordLayout(df.schema, ("seen",), line_breaks).read(
            spark, str(tmp_path / "raw")
        ),
        df,
    )


def test_nested_files_get_partition_date_regardless_of_base_path(spark, tmp_path):
    base_dir = tmp_path / "1999/01/01"
    day = date(2024, 3, 1)
    for name in ("tap.csv", "07/tap.csv", "north/23/tap.csv"):
        write_lines(base_dir / "2024/03/01" / name, name)
    assert (
        collect_sorted_tuples(read_days(spark, str(base_dir), [day]), "folder_date")
        == [(day,)] * 3
    )


def test_restore_splits_skewed_date_partition_across_tasks(spark, configure):
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "2000")
    date_expr = "if(id < 4000, date'2024-01-05', date'2024-02-29') AS folder_date"
    archive_df = spark.range(4010, numPartitions=4).selectExpr(
        date_expr, "string(id) AS line"
    )
    base_dir = restore_folders(archive_df)
    assert list_all_days(spark, base_dir) == [date(2024, 1, 5), date(2024, 2, 29)]
    assert len(read_days(spark, base_dir, [date(2024, 1, 5)]).inputFiles()) > 1
    assert_same_rows(
        read_days(spark, base_dir, list_all_days(spark, base_dir)), archive_df
    )


def test_load_rejects_empty_path_list(spark):
    with pytest.raises(ConfigurationError, match="list of paths is empty"):
        load(spark, [])


def test_save_overwrites_and_limits_file_count(spark, tmp_path):
    save(spark.range(5), str(tmp_path))
    save(spark.range(1000, numPartitions=250), str(tmp_path))
    assert 190 < len(list(tmp_path.glob("*.parquet"))) <= 200
    assert load(spark, str(tmp_path)).count() == 1000


@pytest.mark.parametrize("layout", [{}, {"delimiter": ";", "header": True}])
def test_delimited_text_round_trips(spark, tmp_path, layout):
    times = [
        datetime(2024, 3, 10, 2, 30, 0, 1),
        datetime(1, 1, 1),
        datetime(9999, 12, 31),
        None,
    ]
    data = [
        (text, times[n % 4], 1 / (n + 3), text)
        for n, text in enumerate([*EDGE_CASE_STRINGS[1:], "\r\n", ";", None])
    ]
    df = session.create_small_dataframe(
        spark, data, "a string, b timestamp_ntz, c double, d string"
    )
    save_delimited(df, str(tmp_path), **layout)
    assert_same_rows(load_delimited(spark, str(tmp_path), df.schema, **layout), df)


def test_model_round_trips_exactly_and_overwrites_previous_save(
    spark, odd_dir, tmp_path
):
    model = Inputs(spark, odd_dir).deployed_model()
    save_detector(spark, DETECTOR, str(tmp_path))
    assert load_detector(spark, str(tmp_path)).thresholds == DETECTOR.thresholds
    save_model(spark, model, str(tmp_path))
    loaded = load_model(spark, str(tmp_path))
    assert (loaded.name, loaded.technique, loaded.encoding) == (
        model.name,
        model.technique,
        model.encoding,
    )
    assert np.array_equal(loaded.centers, model.centers)
    with pytest.raises(InvalidModelError, match="without thresholds"):
        load_detector(spark, str(tmp_path))


def test_spark_ml_export_round_trips_exactly_and_loads_as_pipeline_model(
    spark, odd_dir, tmp_path
):
    inputs = Inputs(spark, odd_dir)
    path = tmp_path / "pipeline"
    model = inputs.deployed_model().with_facts(score=1.5)
    save_model(spark, model, str(path), "spark-ml")
    mtimes_before = get_file_mtimes(path)
    loaded = load_model(spark, str(path))
    assert (loaded.name, loaded.facts, loaded.encoding) == (
        model.name,
        model.facts,
        model.encoding,
    )
    assert np.array_equal(loaded.centers, model.centers)

    assigned_df = assign(inputs.train, model).selectExpr(
        "prediction AS ours", *model.spec.columns
    )
    assert (
        PipelineModel.load(str(path))
        .transform(assigned_df)
        .filter("prediction != ours")
        .isEmpty()
    )
    with pytest.raises(ConfigurationError, match="exists already"):
        save_model(spark, model, str(path), "spark-ml")
    assert get_file_mtimes(path) == mtimes_before


def test_missing_or_partially_written_model_raises(spark, tmp_path):
    with pytest.raises(ModelNotFoundError, match="no completely written model"):
        load_model(spark, str(tmp_path / "nowhere"))
    (tmp_path / "_pending-1").write_text("{")
    assert find_model(spark, str(tmp_path)) is None

    save_model(spark, MODEL, str(tmp_path))
    (model_file,) = tmp_path.glob("model-*.json")
    model_file.write_text(model_file.read_text()[:40])
    with pytest.raises(ModelNotFoundError, match="half-written"):
        load_model(spark, str(tmp_path))


def test_unknown_model_name_raises(spark, odd_dir):
    with pytest.raises(ModelNotFoundError, match="k41"):
        Inputs(spark, odd_dir).models("k41")


def test_record_runs_appends_idempotently(spark, tmp_path):
    first, second = (
        RunReport("k2", "K-means", 2, 10, 1.5, datetime(2024, 1, day, tzinfo=UTC), 0.1)
        for day in (1, 2)
    )
    path = tmp_path / "history"
    record_runs(spark, [first], str(path))
    mtimes_before = {
        file: mtime
        for file, mtime in get_file_mtimes(path).items()
        if file.suffix == ".parquet"
    }
    record_runs(spark, [first, second], str(path))
    assert run_history(spark, str(path)).count() == 2
    assert mtimes_before.items() <= get_file_mtimes(path).items()


def test_upsert_applies_updates_and_deletes_and_ignores_replays(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(upserts, "COMPACT_AFTER", 3)
    table = UpsertTable(spark, str(tmp_path), "id int, note string", key=["id"])

    def upsert(version, *rows):
        table.upsert(
            session.create_small_dataframe(
                spark, rows, "id int, note string, retired boolean"
            ),
            version,
        )
        return collect_sorted_tuples(table.read())

    assert collect_sorted_tuples(table.read()) == []
    assert upsert(0, (1, "a", False), (2, "b", False)) == [(1, "a"), (2, "b")]
    assert upsert(1, (2, None, False), (3, "c", False)) == [
        (1, "a"),
        (2, None),
        (3, "c"),
    ]
    assert (
        upsert(1, (1, "replayed", False))
        == upsert(2)
        == [(1, "a"), (2, None), (3, "c")]
    )
    assert upsert(3, (1, "a", True)) == [(2, None), (3, "c")]
    assert len({file.rpartition("/")[0] for file in table.read().inputFiles()}) == 1
    assert upsert(4, (1, "back", False)) == [(1, "back"), (2, None), (3, "c")]


def test_work_folders_are_unique_and_under_shared_dir(spark):
    assert session.work_folder(spark, "job").startswith(session.get_shared_dir(spark))
    assert session.work_folder(spark, "job") != session.work_folder(spark, "job")


@pytest.mark.parametrize("setting", ["spark.checkpoint.dir", "spark.sql.warehouse.dir"])
def test_sessions_with_same_config_share_run_history(spark, tmp_path, setting):
    for day in (1, 2):
        context = SimpleNamespace(
            master="local", getCheckpointDir=lambda: f"{tmp_path}/session-{day}"
        )
        path = session.get_persistent_dir(
            SimpleNamespace(conf={setting: str(tmp_path)}, sparkContext=context),
            "history",
        )
        record_runs(
            spark,
            [
                RunReport(
                    "k2", "K-means", 2, 10, 1.5, datetime(2024, 1, day, tzinfo=UTC), 0.1
                )
            ],
            path,
        )
        assert run_history(spark, path).count() == day


@pytest.mark.parametrize(
    "master", ["yarn", "spark://somewhere:7077", "local-cluster[2,1,1024]"]
)
def test_shared_dir_must_be_configured_on_cluster(master):
    def make_fake_session(conf):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        session.get_shared_dir(
            make_fake_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        session.get_shared_dir(make_fake_session({}))
