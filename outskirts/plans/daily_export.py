"""Resumable detection job that reads date-partitioned folders and exports each day's anomalies."""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from outskirts.model import Detector
from outskirts.operators.scoring import flag_anomalies
from outskirts.schema import RECORD_SCHEMA
from outskirts.session import run_concurrently, create_small_dataframe, work_folder
from outskirts.sources.files import load_delimited, save, save_delimited
from outskirts.sources.folders import (
    list_all_days,
    format_day_folder,
    folder_date,
    read_days,
)
from outskirts.sources.lines import parse_lines
from outskirts.sources.storage import StorageFolder

EXPORT_SCHEMA = (
    StructType([field for field in RECORD_SCHEMA if field.name != "label"])
    .add("prediction", "integer")
    .add("dist", "double")
)
# Number of days scored per job, which bounds the work lost if a run is interrupted.
DAYS_PER_SCAN = 31
# Completion marker, written last to each day's export folder. It also stores the day's row counts.
RECEIPT_FILE = "_receipt.json"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DailyExport:
    """Export job that reads ``base/YYYY/MM/DD`` and writes matching partitions under ``output`` and ``quarantine``.

    Anomalies are exported as pipe-delimited text; unscorable lines are quarantined as Parquet with their status.
    """

    spark: SparkSession
    base: str
    output: str
    quarantine: str

    def finished_days(self) -> list[date]:
        output_folder = StorageFolder(self.spark, self.output)
        return [
            day
            for day in list_all_days(self.spark, self.output)
            if output_folder.has(_receipt(day))
        ]

    def run(self, detector: Detector, days: Sequence[date] | None = None) -> list[date]:
        """Export every unfinished day, or reprocess only the given ``days``. Return the days processed."""
        if days is None:
            days = sorted(
                set(list_all_days(self.spark, self.base)) - set(self.finished_days())
            )
        for day_batch in batched(days, DAYS_PER_SCAN):
            self._export(detector, day_batch)
        return list(days)

    def summary(self) -> DataFrame:
        """Return each finished day's record and scored row counts, with anomaly statistics from its exported files."""
        days = self.finished_days()
        output_folder = StorageFolder(self.spark, self.output)
        daily_counts = [
            (day, json.loads(output_folder.read_text(_receipt(day)))) for day in days
        ]
        counts_df = create_small_dataframe(
            self.spark,
            [
                (day, counts["records"], counts["scored_rows"])
                for day, counts in daily_counts
            ],
            "folder_date date, records long, scored_rows long",
        )
        distances_df = create_small_dataframe(
            self.spark, [], "folder_date date, dist double"
        )
        if days:
            folders = [f"{self.output}/{format_day_folder(day)}" for day in days]
            anomalies_df = load_delimited(
                self.spark, folders, EXPORT_SCHEMA, line_breaks=False
            )
            distances_df = anomalies_df.select(folder_date(), "dist")
        anomaly_stats_df = distances_df.groupBy("folder_date").agg(
            F.count("*").alias("anomalies"), F.max("dist").alias("max_dist")
        )
        return counts_df.join(anomaly_stats_df, "folder_date", "left").fillna(
            0, ["anomalies"]
        )

    def _export(self, detector: Detector, days: Sequence[date]) -> None:
        """Score ``days`` in one scan, stage the results, then publish each day.

        Normal rows only need to be counted, so they are staged with just their date.
        """
        is_unscored = F.isnull("prediction")
        scored_df = flag_anomalies(
            parse_lines(read_days(self.spark, self.base, days)), detector
        ).select(
            "folder_date",
            F.when(F.col("anomaly") == 1, F.struct(*EXPORT_SCHEMA.names)).alias(
                "anomaly"
            ),
            F.when(is_unscored, F.struct("line", "status")).alias("unscored"),
        )
        staging_path = work_folder(self.spark, "daily-verdicts")
        scored_df.write.partitionBy("folder_date").parquet(staging_path)
        staged_df = self.spark.read.schema(scored_df.schema).parquet(staging_path)
        totals = (
            staged_df.groupBy("folder_date")
            .agg(F.count("*"), F.count("unscored.status"))
            .collect()
        )
        counts_by_day = {
            day: {"records": total, "scored_rows": total - unscored}
            for day, total, unscored in totals
        }

        def publish_day(day: date) -> None:
            day_df = staged_df.filter(F.col("folder_date") == day)
            folder = format_day_folder(day)
            # Overwriting the export deletes any completion marker, so the day is unfinished while its quarantine is rewritten.
            save_delimited(
                day_df.filter("anomaly IS NOT NULL").select("anomaly.*"),
                f"{self.output}/{folder}",
            )
            save(
                day_df.filter("unscored IS NOT NULL").select("unscored.*"),
                f"{self.quarantine}/{folder}",
            )
            counts = counts_by_day.get(day, {"records": 0, "scored_rows": 0})
            StorageFolder(self.spark, self.output).add_text(
                _receipt(day), json.dumps(counts)
            )
            log.info("exported %s: %s", day, counts)

        run_concurrently(self.spark, publish_day, days)


def _receipt(day: date) -> str:
    return f"{format_day_folder(day)}/{RECEIPT_FILE}"
