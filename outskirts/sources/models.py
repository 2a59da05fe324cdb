"""Save and load models.

A model path is a directory of versioned JSON documents, where the highest version is the current model.
Each save adds the next version atomically, so a failed job leaves the previous model in use. A path
may instead hold a pipeline in Spark ML's native format, which is loaded through the same API.
"""

from __future__ import annotations

import json
import re
from dataclasses import replace
from typing import Literal, get_args

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from outskirts.errors import ConfigurationError, InvalidModelError, ModelNotFoundError
from outskirts.model import ClusterModel, Detector, Encoding, FeatureSpec
from outskirts.sources.spark_ml import load_spark_ml, to_spark_ml
from outskirts.sources.storage import StorageFolder

ModelFormat = Literal["json", "spark-ml"]
MODEL_FORMATS = get_args(ModelFormat)

_MODEL_FILE_PATTERN = re.compile(r"model-([0-9]{8})\.json")
# Sidecar file for metadata that a Spark ML pipeline cannot store, such as thresholds. Spark ignores it.
_DESCRIPTION_FILE = "_description.json"
_CORRUPTION_EXCEPTIONS = {
    "org.apache.hadoop.fs.ChecksumException",
    "java.io.EOFException",
}


def save_model(
    spark: SparkSession,
    model: ClusterModel,
    path: str,
    model_format: ModelFormat = "json",
) -> None:
    """Save categories, standard deviations and centers together, superseding any model at ``path``.

    Spark ML's format cannot be replaced atomically, so it requires a path that does not exist yet.
    """
    if model_format not in MODEL_FORMATS:
        raise ConfigurationError(
            f"the model format must be one of {MODEL_FORMATS}, not {model_format!r}"
        )
    folder = StorageFolder(spark, path)
    metadata = {
        "name": model.name,
        "technique": model.technique,
        "facts": dict(model.facts),
    }
    if model_format == "spark-ml":
        if folder.has(""):
            raise ConfigurationError(
                f"{path} exists already; a Spark ML pipeline needs a new path"
            )
        to_spark_ml(spark, model).save(path)
        folder.add_text(_DESCRIPTION_FILE, json.dumps(metadata))
        return
    document = metadata | {
        "numeric": model.spec.numeric,
        "vector": model.spec.vector,
        "categories": model.encoding.listed,
        "stds": model.encoding.stds,
        "centers": model.centers.tolist(),
    }
    folder.add_text(
        _format_model_filename(_get_latest_version(folder) + 1), json.dumps(document)
    )


def load_model(spark: SparkSession, path: str) -> ClusterModel:
    """Load the latest model saved at ``path`` by this library or Spark ML, bit-for-bit identical to the original."""
    folder = StorageFolder(spark, path)
    version = _get_latest_version(folder)
    if not version and folder.has("stages"):
        metadata = (
            json.loads(folder.read_text(_DESCRIPTION_FILE))
            if folder.has(_DESCRIPTION_FILE)
            else {}
        )
        return replace(load_spark_ml(path, folder.path.rpartition("/")[2]), **metadata)
    if not version:
        raise ModelNotFoundError(f"no completely written model at {path}")
    try:
        document = json.loads(folder.read_text(_format_model_filename(version)))
    except (ValueError, Py4JJavaError) as error:
        if (
            isinstance(error, Py4JJavaError)
            and error.java_exception.getClass().getName() not in _CORRUPTION_EXCEPTIONS
        ):
            raise
        raise ModelNotFoundError(
            f"the model at {path} is half-written or damaged"
        ) from error
    try:
        spec = FeatureSpec(
            tuple(document["numeric"]),
            tuple(document["categories"]),
            document["vector"],
        )
        encoding = Encoding(
            spec,
            tuple(map(tuple, document["categories"].values())),
            tuple(document["stds"]),
        )
        return ClusterModel(
            encoding,
            document["centers"],
            document["name"],
            document["technique"],
            document["facts"],
        )
    except KeyError as error:
        raise InvalidModelError(
            f"the model at {path} lacks the entry {error}"
        ) from error


def find_model(spark: SparkSession, path: str) -> ClusterModel | None:
    """Like ``load_model``, but a missing or half-written model is None."""
    try:
        return load_model(spark, path)
    except ModelNotFoundError:
        return None


def save_detector(spark: SparkSession, detector: Detector, path: str) -> None:
    """Save a model with its thresholds, so that detection needs no training data."""
    save_model(spark, detector.model.with_facts(thresholds=detector.thresholds), path)


def load_detector(spark: SparkSession, path: str) -> Detector:
    model = load_model(spark, path)
    if "thresholds" not in model.facts:
        raise InvalidModelError(
            f"the model at {path} was saved without thresholds; give training data for them"
        )
    return Detector(model, tuple(model.facts["thresholds"]))


def _get_latest_version(folder: StorageFolder) -> int:
    return max(
        (
            int(match[1])
            for match in map(_MODEL_FILE_PATTERN.fullmatch, folder.names())
            if match
        ),
        default=0,
    )


def _format_model_filename(version: int) -> str:
    return f"model-{version:08d}.json"
