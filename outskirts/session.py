"""Helpers for Spark session setup, the shared working directory and concurrent job submission."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from outskirts.errors import ConfigurationError

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 8

_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Codegen over dozens of features produces long methods, and the JVM does not JIT-compile those above 8000 bytes.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    name: str = "outskirts", settings: Mapping[str, Any] | None = None
) -> SparkSession:
    """Build a UTC session with a RocksDB state store. Master and resources come from spark-submit or ``settings``."""
    return (
        SparkSession.builder.appName(name)
        .config(map={**_DEFAULT_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless running in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise ConfigurationError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="outskirts-"))
    return sc.getCheckpointDir()


def get_persistent_dir(spark: SparkSession, name: str) -> str:
    """Return a path under the checkpoint directory (warehouse if unset), stable across sessions with the same config."""
    base_path = spark.conf.get(CHECKPOINT_SETTING, None) or spark.conf.get(
        "spark.sql.warehouse.dir"
    )
    return f"{base_path.rstrip('/')}/outskirts/{name}"


def work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique working path under the shared directory."""
    return f"{get_shared_dir(spark)}/outskirts/{prefix}-{uuid.uuid4().hex}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, so the data survives executor loss."""
    spark = rows.sparkSession
    shared_dir = get_shared_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir)
    return rows.checkpoint()


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within a ``with`` block. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def split_shuffles(spark: SparkSession, partitions: int) -> Iterator[None]:
    """Raise the session's shuffle partition count to at least ``partitions`` within a ``with`` block.

    Unlike ``repartition``, this allows partial aggregation before the shuffle. AQE coalesces partitions only
    up to 1 MB, because highly compressible keys take many times their shuffle size in task memory.
    """
    overrides = {
        "spark.sql.shuffle.partitions": max(
            partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1m",
    }
    original_settings = {key: spark.conf.get(key) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from small driver-side data. Arrow avoids running a Python task on every use."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def partition_count(rows: DataFrame) -> int:
    """Return the number of partitions in ``rows``. Selecting no columns avoids compiling the full plan."""
    return rows.select().rdd.getNumPartitions()


def ensure_min_partitions(rows: DataFrame) -> DataFrame:
    """Repartition across all cores before expensive per-row work, but only if at least half would be idle."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism)
        if 2 * partition_count(rows) <= parallelism
        else rows
    )


def run_concurrently[T, R](
    spark: SparkSession, job: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Run ``job`` for each item in a thread pool, so that small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
