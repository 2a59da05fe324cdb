"""Read tables stored as ``<name>.parquet`` in a data directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outskirts.errors import InvalidModelError, ModelNotFoundError
from outskirts.model import ClusterModel, Encoding
from outskirts.schema import CONNECTION_FEATURES, CONNECTION_SCHEMA

MAX_MODELS_PER_BATCH = 1000

_LINE_SCHEMA = "line_id long, folder_date date, file_name string, line string"
_DECLARED_SCHEMAS = {
    "train_connections": CONNECTION_SCHEMA,
    "test_connections": CONNECTION_SCHEMA,
    "train_lines": _LINE_SCHEMA,
    "test_lines": _LINE_SCHEMA,
    "saved_models": """
        model_name string, technique string, protocol_types array<string>, services array<string>,
        flags array<string>, stds array<double>, centers array<array<double>>
    """,
}


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table by name, using its declared schema, if any, to avoid a schema inference job."""
    return spark.read.load(
        f"{data_dir}/{name}.parquet", "parquet", _DECLARED_SCHEMAS.get(name)
    )


def saved_models(
    spark: SparkSession, data_dir: str, names: Sequence[str] | None = None
) -> list[ClusterModel]:
    """Load the named models from the ``saved_models`` table in the given order, or all models sorted by name."""
    models_df = table(spark, data_dir, "saved_models")
    if names is not None:
        models_df = models_df.filter(F.col("model_name").isin(*names))
    rows_by_name = {
        row.model_name: row for row in models_df.take(MAX_MODELS_PER_BATCH + 1)
    }
    if len(rows_by_name) > MAX_MODELS_PER_BATCH:
        raise InvalidModelError(
            f"more than {MAX_MODELS_PER_BATCH} saved models; name the ones to load"
        )
    models = []
    for name in sorted(rows_by_name) if names is None else names:
        if name not in rows_by_name:
            raise ModelNotFoundError(f"no saved model is named {name}")
        row = rows_by_name[name]
        categories = (tuple(row.protocol_types), tuple(row.services), tuple(row.flags))
        encoding = Encoding(CONNECTION_FEATURES, categories, tuple(row.stds))
        models.append(ClusterModel(encoding, row.centers, name, row.technique))
    return models
