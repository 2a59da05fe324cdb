"""Load and save DataFrames in any format that Spark supports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from outskirts.errors import ConfigurationError
from outskirts.functions.columns import quoted
from outskirts.session import partition_count

MAX_FILES = 200
DELIMITER = "|"

# Text formats truncate timestamps to milliseconds by default.
_LOSSLESS_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
# Escape quotes by doubling them so backslashes stay literal, and preserve leading and trailing whitespace.
_LOSSLESS_CSV_OPTIONS = {
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Columns allowed per line beyond the schema. A higher limit slows parsing of every line.
_EXTRA_COLUMNS = 256


def to_path_list(paths: str | Sequence[str]) -> list[str]:
    if not paths:
        raise ConfigurationError("there is nothing to load: the list of paths is empty")
    return [paths] if isinstance(paths, str) else list(paths)


def load(
    spark: SparkSession,
    paths: str | Sequence[str],
    file_format: str = "parquet",
    schema: StructType | None = None,
    **options: str | int | bool,
) -> DataFrame:
    """Read one or more paths or globs into a single DataFrame."""
    return spark.read.load(to_path_list(paths), file_format, schema, **options)


def save(
    rows: DataFrame,
    path: str,
    mode: str = "overwrite",
    max_files: int | None = MAX_FILES,
    file_format: str = "parquet",
    **options: str | int | bool,
) -> None:
    """Write at most ``max_files`` files, or one per partition if it is None.

    The limit never reduces upstream parallelism: if ``rows`` has more partitions, it is repartitioned with a shuffle.
    """
    _limit_output_partitions(rows, max_files).write.save(
        path, file_format, mode, **{**_LOSSLESS_TIMESTAMP_OPTIONS, **options}
    )


def save_delimited(
    rows: DataFrame,
    path: str,
    mode: str = "overwrite",
    max_files: int | None = MAX_FILES,
    delimiter: str = DELIMITER,
    header: bool = False,
) -> bool:
    """Write delimited text that round-trips through ``load_delimited``, except that empty strings become null.

    Returns whether any value contains a line break, as observed during the write.
    """
    observation = Observation()
    observed_df = _limit_output_partitions(rows, max_files).observe(
        observation, F.count_if(_has_line_break(rows)).alias("rows")
    )
    save(
        observed_df,
        path,
        mode,
        None,
        "csv",
        sep=delimiter,
        header=header,
        **_LOSSLESS_CSV_OPTIONS,
    )
    return observation.get["rows"] > 0


def load_delimited(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: StructType,
    delimiter: str = DELIMITER,
    header: bool = False,
    line_breaks: bool = True,
) -> DataFrame:
    """Read files written by ``save_delimited``. Files are splittable across tasks only if ``line_breaks`` is False."""
    options = {
        "sep": delimiter,
        "header": header,
        "multiLine": line_breaks,
        "maxColumns": len(schema) + _EXTRA_COLUMNS,
    }
    return load(spark, paths, "csv", schema, **options, **_LOSSLESS_CSV_OPTIONS)


def _limit_output_partitions(rows: DataFrame, max_files: int | None) -> DataFrame:
    if max_files is None:
        return rows
    if max_files < 1:
        raise ConfigurationError(f"max_files must be at least 1, not {max_files}")
    return (
        rows.repartition(max_files)
        if _count_output_partitions(rows) > max_files
        else rows.coalesce(max_files)
    )


def _count_output_partitions(rows: DataFrame) -> int:
    """Count output partitions. For a final ``repartition``, read the count from the plan to avoid shuffling twice."""
    plan = rows._jdf.queryExecution().analyzed()
    if plan.nodeName() == "Repartition" and plan.shuffle():
        return plan.numPartitions()
    return partition_count(rows)


def _has_line_break(rows: DataFrame) -> Column:
    concatenated = F.concat_ws(
        "",
        *(
            quoted(field.name)
            for field in rows.schema
            if isinstance(field.dataType, StringType)
        ),
    )
    return concatenated.contains("\n") | concatenated.contains("\r")
