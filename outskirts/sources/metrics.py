"""Run history: an append-only Parquet table with one row per fitted or scored model."""

from __future__ import annotations

import time
from collections.abc import Sequence
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from outskirts.session import create_small_dataframe
from outskirts.sources.files import save
from outskirts.sources.storage import StorageFolder

_SCHEMA = """
    model_name string, technique string, k int, scored_rows long, score double, run_ts timestamp, duration_s double
"""


class RunReport(NamedTuple):
    model_name: str
    technique: str
    k: int
    scored_rows: int
    score: float
    run_ts: datetime
    duration_s: float


class Stopwatch:
    """Tracks a run's start time and elapsed time."""

    def __init__(self) -> None:
        self.began = datetime.now(UTC)
        self._start = time.monotonic()

    @property
    def seconds(self) -> float:
        return time.monotonic() - self._start

    def reading(self) -> tuple[datetime, float]:
        """Return the start time and elapsed seconds, for a report's ``run_ts`` and ``duration_s``."""
        return self.began, self.seconds


def record_runs(spark: SparkSession, reports: Sequence[RunReport], path: str) -> None:
    """Append reports as a single file, skipping any whose ``(model_name, run_ts)`` key is already in the history."""
    history_df = run_history(spark, path)
    new_runs_df = create_small_dataframe(spark, reports, _SCHEMA).join(
        history_df, ["model_name", "run_ts"], "left_anti"
    )
    save(
        new_runs_df.select(*RunReport._fields).coalesce(1),
        path,
        mode="append",
        max_files=None,
    )


def run_history(spark: SparkSession, path: str) -> DataFrame:
    if not StorageFolder(spark, path).has(""):
        return create_small_dataframe(spark, [], _SCHEMA)
    return spark.read.schema(_SCHEMA).parquet(path)
