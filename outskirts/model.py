"""Value objects shared between jobs: feature specs, encodings, cluster models and detectors.

These objects are sent to every task, so their sizes are validated on construction.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace
from itertools import accumulate
from typing import Any

import numpy as np
from pyspark.sql.types import ArrayType, NumericType, StructType

from outskirts.errors import ConfigurationError, InvalidModelError

MAX_SLOTS = 200_000
MAX_CENTER_ENTRIES = 20_000_000
DEFAULT_TECHNIQUE = "K-means one-hot scaled"


@dataclass(frozen=True)
class FeatureSpec:
    """The layout of a feature vector: numeric features followed by categorical features.

    Each feature is read from the column of the same name, unless ``vector`` names an array column that holds all
    numeric features.
    """

    numeric: tuple[str, ...]
    categorical: tuple[str, ...] = ()
    vector: str | None = None

    def __post_init__(self) -> None:
        if not self.names:
            raise ConfigurationError("at least one feature is needed")
        if len(set(self.names)) < len(self.names):
            raise ConfigurationError(f"a feature is named twice in {self.names}")

    @classmethod
    def from_schema(
        cls, schema: StructType, categorical: Iterable[str], drop: Iterable[str] = ()
    ) -> FeatureSpec:
        """Build a spec that treats all columns not in ``categorical`` or ``drop`` as numeric, in schema order."""
        dropped_cols = set(drop)
        categorical_cols = tuple(
            name for name in categorical if name not in dropped_cols
        )
        numeric_cols = tuple(
            name
            for name in schema.names
            if name not in dropped_cols and name not in categorical_cols
        )
        spec = cls(numeric_cols, categorical_cols)
        spec.require_in(schema)
        return spec

    @classmethod
    def of_vector(cls, column: str, length: int) -> FeatureSpec:
        """Build a spec for an array column of preassembled vectors. Arrays of any other length count as incomplete."""
        return cls(
            tuple(f"{column}[{index}]" for index in range(length)), vector=column
        )

    @property
    def names(self) -> tuple[str, ...]:
        return self.numeric + self.categorical

    @property
    def columns(self) -> tuple[str, ...]:
        """The input columns that the features are read from."""
        return (self.vector, *self.categorical) if self.vector else self.names

    def require_in(self, schema: StructType) -> None:
        """Raise ``ConfigurationError`` if a feature column is missing or a numeric feature has the wrong type."""
        missing_cols = [name for name in self.columns if name not in schema.names]
        if missing_cols:
            raise ConfigurationError(
                f"the table has no column {', '.join(missing_cols)}"
            )
        if self.vector:
            data_type = schema[self.vector].dataType
            if not (
                isinstance(data_type, ArrayType)
                and isinstance(data_type.elementType, NumericType)
            ):
                raise ConfigurationError(
                    f"column {self.vector} is not an array of numbers"
                )
        elif non_numeric_cols := [
            name
            for name in self.numeric
            if not isinstance(schema[name].dataType, NumericType)
        ]:
            raise ConfigurationError(
                f"column {', '.join(non_numeric_cols)} is not numeric"
            )


@dataclass(frozen=True)
class Encoding:
    """The one-hot encoding and scaling parameters that convert a row to a feature vector.

    The vector has one slot per numeric feature, then one 0/1 slot per known value of each categorical
    column. Each slot is divided by its entry in ``stds``, or set to 0 if that entry is zero.
    """

    spec: FeatureSpec
    categories: tuple[tuple[str, ...], ...]
    stds: tuple[float, ...]

    def __post_init__(self) -> None:
        if len(self.categories) != len(self.spec.categorical):
            raise InvalidModelError(
                "each categorical column needs its own list of values"
            )
        if any(len(set(values)) < len(values) for values in self.categories):
            raise InvalidModelError("a list of categories repeats a value")
        if len(self.stds) != self.slots:
            raise InvalidModelError(
                f"{len(self.stds)} deviations were given for {self.slots} slots"
            )
        if self.slots > MAX_SLOTS:
            raise InvalidModelError(
                f"{self.slots} slots exceed the limit of {MAX_SLOTS}"
            )
        if not all(0 <= std < np.inf for std in self.stds):
            raise InvalidModelError("deviations must be finite and not negative")

    @classmethod
    def unscaled(
        cls, spec: FeatureSpec, categories: tuple[tuple[str, ...], ...] = ()
    ) -> Encoding:
        """Build an encoding that applies no scaling."""
        return cls(
            spec, categories, (1.0,) * (len(spec.numeric) + sum(map(len, categories)))
        )

    @property
    def slots(self) -> int:
        return len(self.spec.numeric) + sum(map(len, self.categories))

    @property
    def listed(self) -> dict[str, tuple[str, ...]]:
        """The vocabulary of each categorical column, ordered by category index."""
        return dict(zip(self.spec.categorical, self.categories))

    @property
    def category_slots(self) -> list[slice]:
        """The slice of the feature vector occupied by each categorical column."""
        offsets = list(
            accumulate(map(len, self.categories), initial=len(self.spec.numeric))
        )
        return [slice(start, stop) for start, stop in zip(offsets, offsets[1:])]

    @property
    def slot_names(self) -> list[str]:
        return [
            *self.spec.numeric,
            *(
                f"{name}={value}"
                for name, values in self.listed.items()
                for value in values
            ),
        ]

    @property
    def divisors(self) -> np.ndarray:
        """The standard deviations with zeros replaced by infinity, so scaling never divides by zero."""
        stds = np.array(self.stds)
        return np.where(stds > 0, stds, np.inf)


@dataclass(frozen=True, eq=False)
class ClusterModel:
    """An encoding and the cluster centers in its scaled feature space, indexed by cluster ID.

    ``facts`` holds JSON metadata that is saved with the model, such as its score or thresholds.
    """

    encoding: Encoding
    centers: np.ndarray
    name: str = "model"
    technique: str = DEFAULT_TECHNIQUE
    facts: Mapping[str, Any] = field(default_factory=dict)

    def __post_init__(self) -> None:
        num_slots = self.encoding.slots
        lengths = {len(center) for center in self.centers}
        if lengths != {num_slots}:
            raise InvalidModelError(
                f"model {self.name} has {num_slots} slots but centers of length {sorted(lengths)}"
            )
        if len(self.centers) * num_slots > MAX_CENTER_ENTRIES:
            raise InvalidModelError(
                f"the centers of model {self.name} exceed {MAX_CENTER_ENTRIES} entries"
            )
        object.__setattr__(self, "centers", np.array(self.centers, dtype=np.float64))
        if not np.isfinite(self.centers).all():
            raise InvalidModelError(
                f"model {self.name} has a center that is not finite"
            )

    @property
    def k(self) -> int:
        return len(self.centers)

    @property
    def spec(self) -> FeatureSpec:
        return self.encoding.spec

    def moved_to(self, centers: np.ndarray) -> ClusterModel:
        """Return a copy with new centers, clearing ``facts`` because they describe the old centers."""
        return replace(self, centers=centers, facts={})

    def with_facts(self, **facts: Any) -> ClusterModel:
        return replace(self, facts={**self.facts, **facts})


@dataclass(frozen=True, eq=False)
class Detector:
    """A model with per-cluster thresholds. A row is an anomaly if its distance strictly exceeds its threshold."""

    model: ClusterModel
    thresholds: tuple[float, ...]

    def __post_init__(self) -> None:
        if len(self.thresholds) != self.model.k:
            raise InvalidModelError(
                f"{len(self.thresholds)} thresholds were given for {self.model.k} clusters"
            )


def validate_total_model_size(models: Iterable[ClusterModel]) -> None:
    """Raise ``InvalidModelError`` if the combined models are too large to send to every task."""
    num_entries = sum(model.centers.size for model in models)
    if num_entries > MAX_CENTER_ENTRIES:
        raise InvalidModelError(
            f"{num_entries} center entries exceed {MAX_CENTER_ENTRIES}; use fewer models at a time"
        )
