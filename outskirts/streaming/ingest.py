"""Streaming ingestion: validate raw files as they arrive and append typed records, partitioned by day."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from outskirts.plans.ingest import screen
from outskirts.schema import RECORD_SCHEMA
from outskirts.streaming.base import append_sink


@dataclass(frozen=True)
class StreamingIngest:
    """Writes valid rows to ``path/table/outcome=accepted/folder_date=<day>``, the rest under ``outcome=quarantine``.

    The job is stateless and needs no shuffle. A late file is partitioned by the date of its source folder.
    """

    spark: SparkSession
    path: str

    def job(self, lines: DataFrame) -> DataStreamWriter:
        return append_sink(
            screen(lines),
            f"{self.path}/table",
            f"{self.path}/progress",
            "outcome",
            "folder_date",
        )

    def accepted(self) -> DataFrame:
        return (
            self._stored()
            .filter("outcome = 'accepted'")
            .select("folder_date", *RECORD_SCHEMA.names)
        )

    def quarantine(self) -> DataFrame:
        return (
            self._stored()
            .filter("outcome = 'quarantine'")
            .select("folder_date", "line", "field", "reason")
        )

    def daily_totals(self) -> DataFrame:
        """Return daily accepted and rejected counts, plus the labelled count and bytes sent for accepted rows."""
        is_accepted = F.col("outcome") == "accepted"
        return (
            self._stored()
            .groupBy("folder_date")
            .agg(
                F.count_if(is_accepted).alias("accepted_rows"),
                F.count_if(~is_accepted).alias("refused_rows"),
                F.count_if(is_accepted & F.isnotnull("label")).alias("labelled_rows"),
                F.sum(F.when(is_accepted, F.col("src_bytes")).otherwise(0)).alias(
                    "src_bytes_sum"
                ),
            )
        )

    def _stored(self) -> DataFrame:
        schema = f"line string, {RECORD_SCHEMA.toDDL()}, field string, reason string, outcome string, folder_date date"
        return self.spark.read.schema(schema).parquet(f"{self.path}/table")
