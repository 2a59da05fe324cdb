"""Tests for daily totals per file format and the shuffle partitioning of connection IDs."""

import re
from datetime import date

import pytest

from outskirts.queries import files
from outskirts.session import checkpointed, split_shuffles
from tests.toy import at, make_connection, collect_sorted_tuples, write_connections

FORMATS = ("json", "orc", "parquet")


@pytest.mark.parametrize("file_count", [2, 6])
def test_shuffle_partitions_scale_with_input_size_for_each_format(
    spark, tmp_path, configure, monkeypatch, file_count
):
    configure("spark.sql.shuffle.partitions", "2")
    # Make each file count as a full input split.
    configure(
        "spark.sql.files.openCostInBytes",
        spark.conf.get("spark.sql.files.maxPartitionBytes"),
    )
    for name in ("train_connections", "test_connections"):
        for i in range(file_count):
            write_connections(
                tmp_path / f"{name}.parquet/{i}.parquet", make_connection(i)
            )
    plans = []

    def capture_plan_and_checkpoint(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return checkpointed(df)

    monkeypatch.setattr(
        files, "checkpointed", capture_plan_and_checkpoint, raising=False
    )
    totals_df = capture_plan_and_checkpoint(
        files.load_several_paths(spark, str(tmp_path))
    )
    assert collect_sorted_tuples(totals_df, "row_count", "conn_ids") == [
        (2 * file_count, file_count)
    ] * len(FORMATS)
    assert re.findall(r"hashpartitioning\(.*conn_id.*, (\d+)\)", plans[0]) == [
        str(2 * file_count)
    ] * len(FORMATS)
    assert plans[0].count("FileScan") == len(FORMATS)


def test_totals_include_nulls_duplicate_ids_and_empty_strings(spark, tmp_path):
    train = [
        make_connection(1, src_bytes=5),
        make_connection(2, service=""),
        make_connection(None, service=None),
    ]
    test = [
        make_connection(1, src_bytes=5),
        make_connection(1, service="Web", received_at=at(1, 23, 59, 1)),
        make_connection(1, src_bytes=None, received_at=at(2)),
        make_connection(3, received_at=None),
    ]
    write_connections(tmp_path / "train_connections.parquet", *train)
    write_connections(tmp_path / "test_connections.parquet", *test)
    expected_daily_totals = [
        (None, 1, 1, 1, 0, 1, None),
        (date(2024, 3, 1), 5, 2, 3, 10, 4, at(1, 23, 59, 1)),
        (date(2024, 3, 2), 1, 1, 1, 0, 0, at(2)),
    ]
    assert collect_sorted_tuples(files.load_several_paths(spark, str(tmp_path))) == [
        (file_format, *row) for file_format in FORMATS for row in expected_daily_totals
    ]


def test_empty_tables_have_no_totals(spark, tmp_path):
    for name in ("train_connections", "test_connections"):
        write_connections(tmp_path / f"{name}.parquet")
    assert files.load_several_paths(spark, str(tmp_path)).isEmpty()


def test_split_shuffles_never_reduces_partitions_and_restores_config_on_failure(spark):
    conf_keys = (
        "spark.sql.shuffle.partitions",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    )
    original_values = [spark.conf.get(key) for key in conf_keys]
    with pytest.raises(RuntimeError, match="stopped"), split_shuffles(spark, 1):
        assert [spark.conf.get(key) for key in conf_keys] == [original_values[0], "1m"]
        raise RuntimeError("stopped")
    assert [spark.conf.get(key) for key in conf_keys] == original_values
