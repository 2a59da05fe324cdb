"""Merge-on-read upserts on plain Parquet: write only changed rows, and select the latest row per key on read."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from outskirts.session import create_small_dataframe
from outskirts.sources.storage import StorageFolder

# Compact the table into a full snapshot once it exceeds this many commits, to keep reads fast.
COMPACT_AFTER = 30
# Upserting a row with this column set to true deletes its key from the table.
TOMBSTONE_COLUMN = "retired"


class _Commit(NamedTuple):
    version: int
    whole: bool
    folder: str


class UpsertTable:
    """A single-writer table with one row per key.

    Each version is a directory of changed rows and is committed once its marker file exists. A job that
    fails midway therefore has no effect, and rewriting a committed version is a no-op.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, key: Sequence[str]):
        self._spark = spark
        self._folder = StorageFolder(spark, path)
        self._schema, self._key = schema, list(key)
        self._fields = StructType.fromDDL(schema)

    def last_version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        return max((commit.version for commit in self._commits()), default=-1)

    def read(self) -> DataFrame:
        paths = [
            f"{self._folder.path}/rows/{c.folder}/part={c.version}"
            for c in self._commits()
            if c.folder
        ]
        if not paths:
            return create_small_dataframe(self._spark, [], self._schema)
        changes = self._spark.read.schema(
            f"{self._schema}, {TOMBSTONE_COLUMN} boolean, version long"
        ).parquet(*paths)
        return _get_latest_records(changes, self._fields, self._key)

    def upsert(self, rows: DataFrame, version: int) -> None:
        """Upsert ``rows`` as ``version``. Do nothing if the table has already reached that version."""
        self.upsert_each(rows, F.lit(version), [version])

    def upsert_each(
        self, rows: DataFrame, version_col: Column, versions: Iterable[int]
    ) -> None:
        """Write the changes for several versions in one job, then commit them one at a time."""
        last_version = self.last_version()
        pending = sorted(version for version in versions if version > last_version)
        if pending:
            self._write(rows, version_col, pending, kind="changes")
            if len(self._commits()) > COMPACT_AFTER:
                self._write(self.read(), F.lit(pending[-1]), pending[-1:], kind="whole")

    def _write(
        self, rows: DataFrame, version_col: Column, versions: Sequence[int], kind: str
    ) -> None:
        folder = uuid.uuid4().hex
        changes = rows.select(
            *_build_storage_columns(rows, self._fields),
            version_col.cast("long").alias("version"),
        )
        changes.withColumn("part", F.col("version")).write.partitionBy("part").parquet(
            f"{self._folder.path}/rows/{folder}"
        )
        written = self._folder.names(f"rows/{folder}")
        for version in versions:
            self._folder.add_text(
                f"commits/{version:012d}-{kind}-{folder if f'part={version}' in written else ''}",
                "",
            )

    def _commits(self) -> list[_Commit]:
        """Return the commits from the latest full snapshot onward."""
        markers = [
            name.split("-")
            for name in self._folder.names("commits")
            if name[0].isdigit()
        ]
        commits = [
            _Commit(int(version), kind == "whole", folder)
            for version, kind, folder in markers
        ]
        return commits[
            max((i for i, commit in enumerate(commits) if commit.whole), default=0) :
        ]


class DailyUpsertTable:
    """An upsert table partitioned by ``day``, for data that grows with traffic. Reads scan only the requested days.

    An uncommitted version must be retried with the same rows, as happens when a micro-batch is replayed.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, key: Sequence[str]):
        self._spark = spark
        self._folder = StorageFolder(spark, path)
        self._schema = f"{schema}, day date"
        self._key = [*key, "day"]
        self._fields = StructType.fromDDL(self._schema)

    def last_version(self) -> int:
        return max(
            (int(name) for name in self._folder.names("commits") if name.isdigit()),
            default=-1,
        )

    def read(
        self, days: Iterable[date] | None = None, as_of_version: int | None = None
    ) -> DataFrame:
        """Read the given ``days`` (default: all) at ``as_of_version`` (default: latest)."""
        subdirs = ["rows"] if days is None else [f"rows/day={day}" for day in days]
        if not (
            paths := [
                f"{self._folder.path}/{subdir}"
                for subdir in subdirs
                if self._folder.has(subdir)
            ]
        ):
            return create_small_dataframe(self._spark, [], self._schema)
        reader = self._spark.read.schema(
            f"{self._schema}, {TOMBSTONE_COLUMN} boolean, version long"
        )
        changes = reader.option("basePath", f"{self._folder.path}/rows").parquet(*paths)
        max_version = self.last_version() if as_of_version is None else as_of_version
        return _get_latest_records(
            changes.filter(F.col("version") <= max_version), self._fields, self._key
        )

    def upsert(self, rows: DataFrame, version: int) -> None:
        if version > self.last_version():
            changes = rows.select(
                *_build_storage_columns(rows, self._fields),
                F.lit(version).alias("version"),
            )
            changes.write.partitionBy("day", "version").parquet(
                f"{self._folder.path}/rows", mode="append"
            )
            self._folder.add_text(f"commits/{version:012d}", "")


def _build_storage_columns(rows: DataFrame, schema: StructType) -> list[Column]:
    is_deleted = (
        F.col(TOMBSTONE_COLUMN) if TOMBSTONE_COLUMN in rows.columns else F.lit(False)
    )
    return [
        *(F.col(field.name).cast(field.dataType) for field in schema),
        is_deleted.alias(TOMBSTONE_COLUMN),
    ]


def _get_latest_records(
    changes: DataFrame, schema: StructType, key: list[str]
) -> DataFrame:
    value_columns = [
        name for name in [*schema.names, TOMBSTONE_COLUMN] if name not in key
    ]
    latest = changes.groupBy(key).agg(
        *(F.max_by(name, "version").alias(name) for name in value_columns)
    )
    return latest.filter(~F.col(TOMBSTONE_COLUMN)).select(schema.names)
