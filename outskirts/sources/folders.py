"""Read and write raw files and tables partitioned by date as ``BASE/YYYY/MM/DD/<file>``."""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from outskirts.errors import ConfigurationError, InvalidInputError
from outskirts.schema import RECORD_SCHEMA
from outskirts.session import create_small_dataframe, work_folder
from outskirts.sources.files import load
from outskirts.sources.lines import parse_lines, read_lines
from outskirts.sources.storage import StorageFolder


def format_day_folder(day: date) -> str:
    return f"{day.year:04d}/{day.month:02d}/{day.day:02d}"


def list_previous_days(base_date: date, days: int) -> list[date]:
    """Return the ``days`` calendar days before ``base_date``, newest first."""
    return [base_date - timedelta(offset) for offset in range(1, days + 1)]


def build_dated_globs(base_path: str, base_date: date, days: int) -> list[str]:
    """Build a file glob for each day in the lookback window, newest first, whether or not its partition exists."""
    return [
        f"{base_path.rstrip('/')}/{format_day_folder(day)}/*"
        for day in list_previous_days(base_date, days)
    ]


def list_recent_days(
    spark: SparkSession, base_path: str, base_date: date, days: int
) -> list[date]:
    """Return the dates in the lookback window that have a partition."""
    if days < 1:
        raise ConfigurationError(f"the day count must be at least 1, not {days}")
    folder = StorageFolder(spark, base_path)
    return [
        day
        for day in list_previous_days(base_date, days)
        if folder.has(format_day_folder(day))
    ]


def list_all_days(spark: SparkSession, base_path: str) -> list[date]:
    """Return all partition dates, oldest first."""
    folder = StorageFolder(spark, base_path)
    paths = [""]
    for digits in (4, 2, 2):
        pattern = re.compile(f"[0-9]{{{digits}}}")
        paths = [
            f"{path}{name}/"
            for path in paths
            for name in folder.names(path)
            if pattern.fullmatch(name)
        ]
    return [date.fromisoformat(path.replace("/", "")) for path in paths]


def folder_date() -> Column:
    """Extract the partition date from ``YYYY/MM/DD`` or ``folder_date=<day>`` at any depth in the row's file path."""
    date_segment = F.regexp_extract(
        "_metadata.file_path",
        "^.*/([0-9]{4}/[0-9]{2}/[0-9]{2}|folder_date=[0-9-]{10})/",
        1,
    )
    return (
        F.replace(F.right(date_segment, F.lit(10)), F.lit("/"), F.lit("-"))
        .cast("date")
        .alias("folder_date")
    )


def read_days(spark: SparkSession, base_path: str, dates: Sequence[date]) -> DataFrame:
    """Read ``folder_date`` and ``line`` for the given dates. No other partitions are listed or scanned."""
    if not dates:
        return create_small_dataframe(spark, [], "folder_date date, line string")
    return read_lines(
        spark, [f"{base_path}/{format_day_folder(day)}" for day in dates]
    ).select(folder_date(), "line")


def load_recent(
    spark: SparkSession,
    base_path: str,
    base_date: date,
    days: int,
    file_format: str = "parquet",
    schema: StructType | None = None,
) -> DataFrame:
    """Load the partitions for the ``days`` days before ``base_date``, adding a ``folder_date`` column.

    No other partitions are listed or scanned, and missing ones are skipped. The 'csv' format reads raw record files.
    """
    available_dates = list_recent_days(spark, base_path, base_date, days)
    if file_format == "csv":
        return parse_lines(
            read_days(spark, base_path, available_dates), schema or RECORD_SCHEMA
        ).drop("line")
    if available_dates:
        paths = [f"{base_path}/{format_day_folder(day)}" for day in available_dates]
        return load(spark, paths, file_format, schema, recursiveFileLookup=True).select(
            folder_date(), "*"
        )
    if schema is None:
        raise InvalidInputError(
            f"none of the {days} days before {base_date} has a folder to take the columns from"
        )
    return create_small_dataframe(spark, [], f"folder_date date, {schema.toDDL()}")


def compute_folder_windows(archive_df: DataFrame, days: int) -> DataFrame:
    """Return the partitions in the lookback window of each ``base_path`` and date in an archive of raw lines.

    Missing partitions are included with a ``file_count`` and ``line_count`` of 0.
    """
    counts_df = archive_df.groupBy("base_path", "folder_date").agg(
        F.countDistinct("file_name").alias("file_count"),
        F.count("*").alias("line_count"),
    )
    days_back = F.explode(F.lit(list(range(1, days + 1))).cast("array<int>")).alias(
        "days_back"
    )
    windows_df = counts_df.select(
        "base_path", F.col("folder_date").alias("base_date"), days_back
    )
    glob = F.concat(
        "base_path", F.date_format("folder_date", "/yyyy/MM/dd/"), F.lit("*")
    ).alias("folder_glob")
    return (
        windows_df.withColumn("folder_date", F.date_sub("base_date", "days_back"))
        .join(counts_df, ["base_path", "folder_date"], "left")
        .select("base_path", "base_date", "days_back", glob, "file_count", "line_count")
        .fillna(0)
    )


def save_by_day(df: DataFrame, base_path: str, file_format: str = "parquet") -> None:
    """Write one partition per ``folder_date`` containing the remaining columns. Fails if a partition already exists.

    There is no shuffle: each task writes its own file for each date in its data.
    """
    folder = StorageFolder(df.sparkSession, base_path)
    staging_dir = f"_staging-{uuid.uuid4().hex}"
    df.write.partitionBy("folder_date").save(f"{base_path}/{staging_dir}", file_format)
    for name in folder.names(staging_dir):
        if name.startswith("folder_date="):
            folder.move_in(
                f"{base_path}/{staging_dir}/{name}",
                format_day_folder(date.fromisoformat(name.partition("=")[2])),
            )


def restore_folders(archive_df: DataFrame) -> str:
    """Write an archive of ``folder_date`` and ``line`` as date-partitioned raw files, and return the base path."""
    base_path = work_folder(archive_df.sparkSession, "dated-folders")
    save_by_day(archive_df.select("folder_date", "line"), base_path, "text")
    return base_path
