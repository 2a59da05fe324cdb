"""Feature vectors as array expressions, evaluated in generated code inside the JVM."""

from __future__ import annotations

import sys
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from outskirts.functions.columns import project_once, constant_array, quoted
from outskirts.model import Encoding, FeatureSpec

FEATURE_ARRAYS = NUMBERS, CATEGORIES = "_numbers", "_categories"


def raw_numbers(spec: FeatureSpec) -> Column:
    """Return the unscaled numeric features as an array of doubles. A vector of the wrong length yields all nulls."""
    if spec.vector is None:
        return _array_of([f"double({quoted(name)})" for name in spec.numeric], "double")
    vector = F.col(quoted(spec.vector))
    length = len(spec.numeric)
    return F.when(F.size(vector) == length, vector.cast("array<double>")).otherwise(
        F.array_repeat(F.lit(None), length)
    )


def raw_categories(spec: FeatureSpec) -> Column:
    """Return the categorical features as an array of strings."""
    return _array_of([f"string({quoted(name)})" for name in spec.categorical], "string")


def feature_arrays(spec: FeatureSpec) -> Column:
    """Project the unscaled numeric features and the categorical features as the two ``FEATURE_ARRAYS`` columns.

    Two arrays built during the scan transfer to Python much faster than one column per feature.
    """
    return project_once({NUMBERS: raw_numbers(spec), CATEGORIES: raw_categories(spec)})


def scaled_numbers(spec: FeatureSpec, stds: Sequence[float]) -> Column:
    """Divide each numeric feature by its standard deviation. Zero-variance features become 0."""
    if spec.vector is None:
        quotients = [
            f"try_divide({quoted(name)}, {std}D)" if std else "0D"
            for name, std in zip(spec.numeric, stds)
        ]
        return _array_of(quotients, "double")
    divisors = constant_array(stds[: len(spec.numeric)], "double")
    return F.zip_with(
        raw_numbers(spec),
        divisors,
        lambda value, std: F.when(std > 0, value / std).otherwise(0.0),
    )


def nonzero_positions(array_col: str) -> Column:
    """Return the indices of an array column's nonzero elements in ascending order."""
    return F.array_remove(
        F.transform(
            array_col, lambda value, index: F.when(value != 0, index).otherwise(-1)
        ),
        -1,
    )


def squared_norm(encoding: Encoding) -> Column:
    """Return the squared L2 norm of the scaled feature vector."""
    spec = encoding.spec
    squared_weights = (encoding.divisors**-2).clip(max=sys.float_info.max).tolist()
    if spec.vector is None:
        squares = [
            f"{weight}D * {name} * {name}"
            for name, weight in zip(map(quoted, spec.numeric), squared_weights)
        ]
        numeric_sum = F.expr(" + ".join(squares) or "0D")
    else:
        numeric_sum = F.aggregate(
            scaled_numbers(spec, encoding.stds), F.lit(0.0), lambda acc, x: acc + x * x
        )
    categorical_terms = [
        constant_array([*squared_weights[slots], 0.0], "double")[
            category_index(encoding, name)
        ]
        for name, slots in zip(spec.categorical, encoding.category_slots)
    ]
    return sum(categorical_terms, numeric_sum)


def category_index(encoding: Encoding, name: str) -> Column:
    """Return a value's index in its column's vocabulary. Null and unknown values map to the vocabulary size."""
    vocabulary = encoding.listed[name]
    position = F.array_position(
        constant_array(vocabulary, "string"), F.col(quoted(name)).cast("string")
    )
    return F.pmod(F.coalesce(position, F.lit(0)) - 1, len(vocabulary) + 1).cast("int")


def one_hot(index: Column, weights: Sequence[float]) -> Column:
    """Build a one-hot vector with ``weights[index]`` at ``index``, or all zeros if ``index`` is ``len(weights)``."""
    zero = F.lit(0.0)
    active_slot = F.slice(constant_array(weights, "double"), index + 1, 1)
    return F.concat(
        F.array_repeat(zero, index),
        active_slot,
        F.array_repeat(zero, len(weights) - 1 - index),
    )


def _array_of(exprs: Sequence[str], element_type: str) -> Column:
    return F.expr(
        f"array({', '.join(exprs)})"
        if exprs
        else f"cast(array() AS array<{element_type}>)"
    )
