"""Queries that read, validate and write files."""

from __future__ import annotations

from datetime import date
from functools import reduce
from itertools import product

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from outskirts.functions.columns import received_date
from outskirts.functions.validity import is_complete
from outskirts.plans.ingest import compact_days, validate_lines
from outskirts.queries import sql
from outskirts.queries.inputs import Inputs
from outskirts.schema import CONNECTION_FEATURES, CONNECTION_SCHEMA, RECORD_SCHEMA
from outskirts.session import (
    checkpointed,
    partition_count,
    run_concurrently,
    create_small_dataframe,
    split_shuffles,
    ensure_min_partitions,
    work_folder,
)
from outskirts.sources.files import load, load_delimited, save, save_delimited
from outskirts.sources.folders import compute_folder_windows
from outskirts.sources.lines import read_records

# Compress JSON because it repeats column names in every row. Cap rows per file as compressed files are not splittable.
_JSON_WRITE_OPTIONS = {"compression": "lz4", "maxRecordsPerFile": 100_000}


def read_connections_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw training files with the declared schema, keeping the parseable fields of malformed lines."""
    return read_records(spark, Inputs(spark, data_dir).raw_folders("train_lines"))


READ_CONNECTIONS_CSV_SQL = (
    f"SELECT {sql.RECORD_COLUMNS} FROM {sql.records('train_lines')}"
)


def quarantine_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the raw test lines and return the quarantined lines with their rejection reasons."""
    return validate_lines(
        ensure_min_partitions(Inputs(spark, data_dir).table("test_lines")),
        work_folder(spark, "screened"),
    ).quarantine


_PARSE_ERROR_CASES_SQL = " ".join(
    f"""WHEN len(cells) < {position} THEN ['{name}', 'missing']
        WHEN cells[{position}] = '' THEN ['{name}', 'empty']
        WHEN "{name}" IS NULL THEN ['{name}', 'unreadable']"""
    + (
        f""" WHEN NOT isfinite("{name}"::DOUBLE) THEN ['{name}', 'not_finite']"""
        if name in sql.NUMERIC_FEATURES
        else ""
    )
    for position, name in enumerate(RECORD_SCHEMA.names[:-1], start=1)
)
QUARANTINE_MALFORMED_LINES_SQL = f"""
    SELECT line_id, folder_date, file_name, line, fault[1] AS field, fault[2] AS reason
    FROM (SELECT *, CASE {_PARSE_ERROR_CASES_SQL} END AS fault FROM {sql.records("test_lines")})
    WHERE fault IS NOT NULL
"""


def compact_dated_folders(
    spark: SparkSession,
    data_dir: str,
    base_date: date = date(2024, 3, 2),
    days: int = 7,
) -> DataFrame:
    """Compact the raw test folders for the ``days`` days before ``base_date`` into Parquet and return the table."""
    base_path = Inputs(spark, data_dir).raw_folders("test_lines")
    return compact_days(
        spark, base_path, base_date, days, work_folder(spark, "compacted")
    )


COMPACT_DATED_FOLDERS_SQL = f"""
    SELECT folder_date, {sql.RECORD_COLUMNS} FROM {sql.records("test_lines")}
    WHERE folder_date BETWEEN DATE '2024-02-24' AND DATE '2024-03-01'
"""


def dated_folder_windows(
    spark: SparkSession, data_dir: str, days: int = 3
) -> DataFrame:
    """List the date partitions each daily run would load, with file and line counts to reveal missing days."""
    inputs = Inputs(spark, data_dir)
    train_df = inputs.table("train_lines").withColumn("base_path", F.lit("/train"))
    test_df = inputs.table("test_lines").withColumn("base_path", F.lit("/test"))
    return compute_folder_windows(train_df.union(test_df), days)


DATED_FOLDER_WINDOWS_SQL = """
    WITH lines AS (SELECT '/train' AS base_path, * FROM train_lines UNION ALL SELECT '/test', * FROM test_lines),
    runs AS (SELECT DISTINCT base_path, folder_date AS base_date, unnest([1, 2, 3]) AS days_back FROM lines)
    SELECT runs.base_path, base_date, days_back,
           runs.base_path || strftime(base_date - days_back, '/%Y/%m/%d/*') AS folder_glob,
           count(DISTINCT file_name) AS file_count, count(line) AS line_count
    FROM runs LEFT JOIN lines ON lines.base_path = runs.base_path AND folder_date = base_date - days_back
    GROUP BY ALL
"""


def load_several_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both connection tables as Parquet, ORC and JSON, read each pair as one table, and compute daily totals."""
    inputs = Inputs(spark, data_dir)
    output_dir = work_folder(spark, "formats")
    formats = ("json", "orc", "parquet")
    table_names = ("train_connections", "test_connections")

    def write_table(target: tuple[str, str]) -> None:
        file_format, name = target
        options = _JSON_WRITE_OPTIONS if file_format == "json" else {}
        save(
            inputs.table(name),
            f"{output_dir}/{file_format}/{name}",
            max_files=None,
            file_format=file_format,
            **options,
        )

    def read_tables(file_format: str) -> DataFrame:
        df = load(
            spark,
            [f"{output_dir}/{file_format}/{name}" for name in table_names],
            file_format,
            CONNECTION_SCHEMA,
        )
        return df.withColumns(
            {
                "file_format": F.lit(file_format),
                "complete": is_complete(CONNECTION_FEATURES),
            }
        )

    run_concurrently(spark, write_table, product(formats, table_names))
    tables = [read_tables(file_format) for file_format in formats]
    # Distinct counts hold every ID in memory, so match shuffle partitions to the most compact format's input partitions.
    with split_shuffles(spark, min(map(partition_count, tables))):
        return checkpointed(
            reduce(DataFrame.union, map(_aggregate_daily_totals, tables))
        )


LOAD_SEVERAL_PATHS_SQL = f"""
    SELECT unnest(['parquet', 'orc', 'json']) AS file_format, received_at::DATE AS received_date, count(*) AS row_count,
           count(DISTINCT conn_id) AS conn_ids, count(DISTINCT service) AS services,
           coalesce(sum(src_bytes), 0)::BIGINT AS src_bytes_sum, count(*) FILTER ({sql.IS_COMPLETE}) AS complete_rows,
           max(received_at) AS last_received_at
    FROM (FROM train_connections UNION ALL FROM test_connections) GROUP BY received_date
"""


def save_with_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write to the same path with each save mode in turn, and summarize the stored data after each write."""
    inputs = Inputs(spark, data_dir)
    output_dir = work_folder(spark, "write-modes")
    train_df, test_df = inputs.train, inputs.test
    writes = [
        ("overwrite", train_df),
        ("append", test_df),
        ("ignore", train_df),
        ("error", train_df),
        ("overwrite", test_df),
    ]
    results = []
    for step, (mode, df) in enumerate(writes, start=1):
        write_rejected = False
        try:
            save(df, output_dir, mode)
        except AnalysisException as error:
            if error.getCondition() != "PATH_ALREADY_EXISTS":
                raise
            write_rejected = True
        stored_df = load(spark, output_dir, schema=CONNECTION_SCHEMA)
        metrics = stored_df.agg(
            F.count("*"), F.countDistinct("conn_id"), _sum_src_bytes()
        ).first()
        results.append((step, mode, write_rejected, *metrics))
    schema = "step int, write_mode string, refused boolean, row_count long, conn_ids long, src_bytes_sum long"
    return create_small_dataframe(spark, results, schema)


SAVE_WITH_MODES_SQL = """
    SELECT step, ['overwrite', 'append', 'ignore', 'error', 'overwrite'][step] AS write_mode, step = 4 AS refused,
           count(conn_id) AS row_count, count(DISTINCT conn_id) AS conn_ids,
           coalesce(sum(src_bytes), 0)::BIGINT AS src_bytes_sum
    FROM (SELECT unnest([1, 2, 3, 4]) AS step, conn_id, src_bytes FROM train_connections
          UNION ALL SELECT unnest([2, 3, 4, 5]), conn_id, src_bytes FROM test_connections)
    RIGHT JOIN (SELECT unnest([1, 2, 3, 4, 5]) AS step) USING (step) GROUP BY step
"""


def export_pipe_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the training connections as pipe-delimited text without a header, then read them back."""
    train_df = Inputs(spark, data_dir).train
    output_dir = work_folder(spark, "delimited")
    line_breaks = save_delimited(ensure_min_partitions(train_df), output_dir)
    return load_delimited(spark, output_dir, CONNECTION_SCHEMA, line_breaks=line_breaks)


EXPORT_PIPE_DELIMITED_SQL = f"""
    SELECT * REPLACE ({", ".join(f"nullif({name}, '') AS {name}" for name in (*sql.CATEGORICAL_FEATURES, "label"))})
    FROM train_connections
"""


def _aggregate_daily_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("file_format", received_date()).agg(
        F.count("*").alias("row_count"),
        F.countDistinct("conn_id").alias("conn_ids"),
        F.countDistinct("service").alias("services"),
        _sum_src_bytes(),
        F.count_if("complete").alias("complete_rows"),
        F.max("received_at").alias("last_received_at"),
    )


def _sum_src_bytes() -> Column:
    return F.coalesce(F.sum("src_bytes"), F.lit(0)).alias("src_bytes_sum")
