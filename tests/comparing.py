"""Compare Spark and DuckDB results, ignoring row order and allowing for floating-point error."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    tables = [
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    ]
    assert tables[0].column_names == tables[1].column_names
    assert tables[0].num_rows == tables[1].num_rows
    actual_rows, expected_rows = (
        sorted(zip(*table.to_pydict().values()), key=_sort_key) for table in tables
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"


def _sort_key(row: tuple) -> tuple[str, str]:
    """Build a sort key with exact values first, so that rounded floats only break ties."""
    exact_values = [value for value in row if not isinstance(value, float | list)]
    return repr(exact_values), repr(
        [f"{value + 0.0:.6g}" for value in row if isinstance(value, float)]
    )


def _is_close(found: object, wanted: object) -> bool:
    if found == wanted:
        return True
    if isinstance(found, list | tuple) and isinstance(wanted, list | tuple):
        return len(found) == len(wanted) and all(map(_is_close, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-11) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return False
