"""Tests for the on-disk size of a table written in different file formats."""

from outskirts.queries import files
from tests.toy import make_connection, collect_sorted_tuples, write_connections


def test_json_output_avoids_per_row_column_name_overhead(spark, tmp_path, monkeypatch):
    for name in ("train_connections", "test_connections"):
        write_connections(
            tmp_path / f"{name}.parquet", *(make_connection(i, i) for i in range(1000))
        )
    monkeypatch.setattr(files, "work_folder", lambda *_: str(tmp_path / "copies"))
    totals = collect_sorted_tuples(
        files.load_several_paths(spark, str(tmp_path)),
        "file_format",
        "row_count",
        "complete_rows",
    )
    assert totals == [
        (file_format, 2000, 2000) for file_format in ("json", "orc", "parquet")
    ]
    assert (
        0
        < sum(path.stat().st_size for path in tmp_path.glob("copies/json/*/part-*"))
        < 2000 * 200
    )
