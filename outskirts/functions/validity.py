"""Row validation predicates. A predicate that evaluates to null is treated as false."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from outskirts.functions.columns import quoted
from outskirts.functions.vectors import raw_numbers
from outskirts.model import Encoding, FeatureSpec


def is_finite(number: Column) -> Column:
    """Check that a value is finite. Spark orders NaN above infinity, so one comparison excludes both."""
    return F.abs(number) < math.inf


def is_valid_sql(spec: FeatureSpec, name: str) -> str:
    """Return a SQL predicate checking that feature column ``name`` is not null, NaN or infinite.

    For integer columns, the optimizer simplifies the two bounds to a null check.
    """
    if name in spec.categorical:
        return f"{quoted(name)} IS NOT NULL"
    return f"{quoted(name)} > double('-inf') AND {quoted(name)} < double('inf')"


def has_finite_numbers(spec: FeatureSpec) -> Column:
    if spec.vector:
        return F.forall(raw_numbers(spec), is_finite)
    return _all_features_valid(spec, spec.numeric)


def is_complete(spec: FeatureSpec) -> Column:
    return has_finite_numbers(spec) & _all_features_valid(spec, spec.categorical)


def is_known_category(encoding: Encoding, name: str) -> Column:
    """Check whether the value of a categorical column is in the encoding's vocabulary."""
    return F.col(quoted(name)).cast("string").isin(*encoding.listed[name])


def unknown_category_count(encoding: Encoding) -> Column:
    """Count the categorical values in a row that are null or out of vocabulary."""
    return sum(
        (
            F.when(is_known_category(encoding, name), 0).otherwise(1)
            for name in encoding.listed
        ),
        F.lit(0),
    )


def _all_features_valid(spec: FeatureSpec, names: Sequence[str]) -> Column:
    return F.expr(" AND ".join(is_valid_sql(spec, name) for name in names) or "true")
