"""Ingestion jobs that parse raw lines into typed tables."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from outskirts.functions.cells import rejection_reason, first_invalid_feature, is_blank
from outskirts.schema import CONNECTION_FEATURES, RECORD_SCHEMA
from outskirts.sources.files import MAX_FILES, load, save
from outskirts.sources.folders import load_recent
from outskirts.sources.lines import parse_lines

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ValidationResult:
    """Output tables and line counts of a validation run. The three counts sum to the number of input lines."""

    accepted: DataFrame
    quarantine: DataFrame
    accepted_lines: int
    refused_lines: int
    blank_lines: int


def screen(lines_df: DataFrame) -> DataFrame:
    """Parse and validate non-blank lines, setting ``outcome`` to 'accepted' or 'quarantine'.

    A line is accepted if all its features are present and finite. Rejected rows keep the raw ``line`` and
    record the first invalid ``field`` and the rejection ``reason``.
    """
    is_rejected = F.isnotnull("field")
    return (
        parse_lines(lines_df)
        .withColumn("field", first_invalid_feature(RECORD_SCHEMA, CONNECTION_FEATURES))
        .withColumns(
            {
                "reason": rejection_reason(
                    RECORD_SCHEMA, CONNECTION_FEATURES, F.col("field")
                ),
                "line": F.when(is_rejected, F.col("line")),
                "outcome": F.when(is_rejected, "quarantine").otherwise("accepted"),
            }
        )
    )


def validate_lines(lines_df: DataFrame, output_path: str) -> ValidationResult:
    """Write valid records to ``output_path/outcome=accepted`` and rejected lines to ``output_path/outcome=quarantine``."""
    input_metrics = Observation()
    validation_metrics = Observation()
    validated_df = screen(
        lines_df.observe(input_metrics, F.count_if(is_blank()).alias("blank_lines"))
    ).observe(
        validation_metrics,
        F.count_if(F.isnull("field")).alias("accepted_lines"),
        F.count("field").alias("refused_lines"),
    )
    validated_df.write.mode("overwrite").partitionBy("outcome").parquet(output_path)
    counts = {**input_metrics.get, **validation_metrics.get}
    log.info(
        "%(accepted_lines)d lines accepted, %(refused_lines)d refused, %(blank_lines)d blank",
        counts,
    )
    saved_df = load(lines_df.sparkSession, output_path, schema=validated_df.schema)
    return ValidationResult(
        saved_df.filter("outcome = 'accepted'").drop(
            "line", "field", "reason", "outcome"
        ),
        saved_df.filter("outcome = 'quarantine'").select(
            *lines_df.columns, "field", "reason"
        ),
        **counts,
    )


def compact_days(
    spark: SparkSession,
    base_path: str,
    base_date: date,
    days: int,
    output_path: str,
    max_files: int = MAX_FILES,
) -> DataFrame:
    """Compact the daily partitions before ``base_date`` into a typed table, overwriting ``output_path``, and return it."""
    records_df = load_recent(spark, base_path, base_date, days, "csv")
    save(records_df, output_path, max_files=max_files)
    return load(spark, output_path, schema=records_df.schema)
