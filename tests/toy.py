"""A minimal model and test data helpers for results that can be verified by hand."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from outskirts import ClusterModel, Detector, Encoding, FeatureSpec
from outskirts.schema import CONNECTION_FEATURES, CONNECTION_SCHEMA, RECORD_SCHEMA

# Only duration affects the distance. Cluster centers are at 0, 100 and 1000; "web" is the only known service.
MODEL = ClusterModel(
    Encoding(FeatureSpec(("duration",), ("service",)), (("web",),), (1.0, 0.0)),
    [[0, 0], [100, 0], [1000, 0]],
    "toy",
)
DETECTOR = Detector(MODEL, (5.0, 10.0, 0.0))


def at(day: int = 1, hour: int = 0, minute: int = 0, microsecond: int = 0) -> datetime:
    return datetime(2024, 3, day, hour, minute, 0, microsecond)


def make_connection(conn_id: int, duration: int | None = 0, **other: object) -> dict:
    defaults = {
        "host_id": 1,
        "started_at": at(),
        "received_at": at(),
        "label": "benign",
    }
    categorical_defaults = {"protocol_type": "tcp", "service": "web", "flag": "done"}
    numeric_defaults = dict.fromkeys(CONNECTION_FEATURES.numeric, 0)
    return (
        defaults
        | categorical_defaults
        | numeric_defaults
        | {"conn_id": conn_id, "duration": duration}
        | other
    )


def connections(spark: SparkSession, *rows: dict) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(CONNECTION_SCHEMA)),
        CONNECTION_SCHEMA,
    )


def make_connections_with_durations(
    spark: SparkSession, *durations: int | None
) -> DataFrame:
    return connections(
        spark,
        *(
            make_connection(conn_id, duration)
            for conn_id, duration in enumerate(durations)
        ),
    )


def write_connections(path: Path, *rows: dict) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(CONNECTION_SCHEMA)), path)


def raw_line(duration: object = 0, **other: object) -> str:
    row = make_connection(0, **other) | {"duration": duration}
    return ",".join(str(row[name]) for name in RECORD_SCHEMA.names)


def write_lines(path: Path, *lines: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines))


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    selected_df = df.select(*columns) if columns else df
    return [
        tuple(row)
        for row in selected_df.orderBy(
            *range(1, len(selected_df.columns) + 1)
        ).collect()
    ]


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }
