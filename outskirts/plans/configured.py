"""Config-driven training and detection on any table, with configurable feature columns and paths."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping
from dataclasses import MISSING, dataclass, fields
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from outskirts.errors import ConfigurationError
from outskirts.model import Encoding, FeatureSpec
from outskirts.operators.blocks import cached_blocks
from outskirts.operators.kmeans import FitResult, fit_models
from outskirts.operators.scoring import INVALID_ROW_POLICIES, InvalidRowPolicy
from outskirts.operators.seeding import DEFAULT_SEED, FitRequest
from outskirts.plans import training
from outskirts.plans.detection import DetectionResult, detect, load_or_fit_detector
from outskirts.sources.files import load
from outskirts.sources.lines import parse_schema, read_records
from outskirts.sources.metrics import Stopwatch


@dataclass(frozen=True)
class JobConfig:
    """Configuration for a training and detection job.

    The model is saved to ``model_destination``. Detection loads ``model_source``, which defaults to the same path.
    If ``schema`` is set, inputs are read as headerless CSV files with that schema.
    """

    k: int
    model_destination: str
    output: str
    numeric: tuple[str, ...] = ()
    categorical: tuple[str, ...] = ()
    model_source: str | None = None
    seed: int = DEFAULT_SEED
    policy: InvalidRowPolicy = "skip"
    schema: str | None = None

    def __post_init__(self) -> None:
        if isinstance(self.numeric, str) or isinstance(self.categorical, str):
            raise ConfigurationError(
                "numeric and categorical must be lists of column names"
            )
        if self.policy not in INVALID_ROW_POLICIES:
            raise ConfigurationError(
                f"the policy must be one of {INVALID_ROW_POLICIES}, not {self.policy!r}"
            )

    @classmethod
    def from_settings(cls, settings: Mapping[str, Any]) -> JobConfig:
        unknown = sorted(settings.keys() - {field.name for field in fields(cls)})
        missing = [
            field.name
            for field in fields(cls)
            if field.default is MISSING and field.name not in settings
        ]
        if unknown or missing:
            raise ConfigurationError(
                f"unknown settings: {unknown}; missing settings: {missing}"
            )
        return cls(**settings)

    @classmethod
    def from_toml(cls, text: str) -> JobConfig:
        try:
            return cls.from_settings(tomllib.loads(text))
        except tomllib.TOMLDecodeError as error:
            raise ConfigurationError(
                f"the configuration is not valid TOML: {error}"
            ) from error

    @property
    def spec(self) -> FeatureSpec:
        return FeatureSpec(tuple(self.numeric), tuple(self.categorical))

    def read(
        self, spark: SparkSession, path: str, table_format: str = "parquet"
    ) -> DataFrame:
        return (
            read_records(spark, path, parse_schema(self.schema))
            if self.schema
            else load(spark, path, table_format)
        )


def train_and_detect(
    train_df: DataFrame, test_df: DataFrame, config: JobConfig
) -> tuple[FitResult, DetectionResult]:
    """Fit and save a model, then load the configured model and write the anomalies it detects in ``test_df``."""
    for df in (train_df, test_df):
        config.spec.require_in(df.schema)
    fit = training.train(
        train_df, config.k, config.model_destination, config.spec, config.seed
    )
    model_path = config.model_source or config.model_destination
    use_saved_thresholds = (
        model_path == config.model_destination and config.policy == "skip"
    )
    detector = load_or_fit_detector(
        train_df.sparkSession,
        model_path,
        None if use_saved_thresholds else train_df,
        config.policy,
    )
    return fit, detect(test_df, detector, config.output, config.policy)


def train_and_detect_vectors(
    train_df: DataFrame,
    test_df: DataFrame,
    vector_col: str,
    vector_size: int,
    k: int,
    model_destination: str,
    output_path: str,
) -> tuple[FitResult, DetectionResult]:
    """Train and detect on precomputed feature vectors in an array column, without scaling.

    Vectors whose length differs from ``vector_size`` are quarantined.
    """
    spec = FeatureSpec.of_vector(vector_col, vector_size)
    stopwatch = Stopwatch()
    with cached_blocks(train_df, spec) as blocks:
        (fit,) = fit_models(
            blocks,
            [
                FitRequest(
                    f"k{k}", Encoding.unscaled(spec), k, technique="K-means unscaled"
                )
            ],
        )
    fit = training.publish_model(
        train_df.sparkSession, fit, model_destination, stopwatch
    )
    return fit, detect(test_df, fit.detector, output_path)
