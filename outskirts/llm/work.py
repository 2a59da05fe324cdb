"""Materialize intermediate tables in the cluster's shared work directory."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from outskirts.session import work_folder

MAX_BROADCAST_IDS = 2_000_000

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Paths of the tables written during the current ``materialize_step`` call, or None outside of one.
_step_tables: ContextVar[list[str] | None] = ContextVar("step_tables", default=None)


@contextmanager
def releasing_shuffles(
    spark: SparkSession, settings: Mapping[str, str] | None = None
) -> Iterator[None]:
    """Make Spark delete shuffle files after each write instead of waiting for garbage collection.

    Any additional ``settings`` also apply for the duration of the context.
    """
    overrides = {**_SHUFFLE_CLEANUP_CONF, **(settings or {})}
    original_conf = {key: spark.conf.get(key) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to Parquet in the shared work directory and read it back.

    The table survives executor loss. It also gives Spark accurate size statistics for join planning and lets it
    split skewed keys on the other side of a join, which it cannot do when joining directly on an aggregate.
    """
    spark = df.sparkSession
    path = work_folder(spark, purpose)
    with releasing_shuffles(spark):
        df.write.parquet(path)
    if (table_paths := _step_tables.get()) is not None:
        table_paths.append(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_step(step: Callable[[], DataFrame], purpose: str) -> DataFrame:
    """Materialize the result of ``step``, then delete the intermediate tables it wrote.

    A pipeline therefore only needs storage for one step's intermediate tables at a time. Existing tables are
    never deleted, and a failed step leaves its tables in place for debugging.
    """
    table_paths: list[str] = []
    token = _step_tables.set(table_paths)
    try:
        df = step()
    finally:
        _step_tables.reset(token)
    result_df = materialize(df, purpose)
    spark = df.sparkSession
    for path in map(getattr(spark._jvm, "org.apache.hadoop.fs.Path"), table_paths):
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
    return result_df


def build_id_lookup(ids_df: DataFrame, purpose: str) -> DataFrame:
    """Materialize IDs for filtering a large table, hinting a broadcast join if small enough, otherwise sort-merge."""
    ids_df = materialize(ids_df, purpose)
    return ids_df.hint("broadcast" if ids_df.count() <= MAX_BROADCAST_IDS else "merge")
