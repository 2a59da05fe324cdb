"""Tests for delimited exports: source scan counts and round-trip results."""

import pytest
from pyspark.sql import functions as F

from outskirts.queries.files import export_pipe_delimited
from outskirts.sources.files import save_delimited
from tests.comparing import assert_same_rows
from tests.toy import make_connection, connections, write_connections


@pytest.mark.parametrize(("max_files", "written"), [(200, 4), (2, 2)])
def test_export_scans_repartitioned_input_once_and_respects_max_files(
    spark, tmp_path, max_files, written
):
    read_counter = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def count_read(_):
        read_counter.add(1)
        return True

    df = spark.range(100, numPartitions=1).filter(count_read("id")).repartition(4)
    save_delimited(df, str(tmp_path), max_files=max_files)
    assert (read_counter.value, len(list(tmp_path.glob("part-*")))) == (100, written)


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [
            make_connection(1),
            make_connection(1),
            make_connection(None, service=' a|"b"\n'),
            make_connection(2, label=""),
            {},
        ],
    ],
)
def test_export_handles_nulls_duplicate_ids_and_empty_input(spark, tmp_path, rows):
    write_connections(tmp_path / "train_connections.parquet", *rows)
    assert_same_rows(
        export_pipe_delimited(spark, str(tmp_path)),
        connections(spark, *rows).replace("", None),
    )
