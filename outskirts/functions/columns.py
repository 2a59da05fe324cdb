"""Helpers for building column expressions.

Expressions that span dozens of columns are written as SQL strings: Spark parses them in one JVM call,
whereas every ``Column`` operation requires a separate call.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def constant_array(values: Sequence[Any], element_type: str) -> Column:
    """Build an array of any length that the optimizer constant-folds into a single literal."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def project_once(columns: Mapping[str, Column]) -> Column:
    """Project the named columns through a single-row generator, which acts as an optimization barrier.

    This prevents a wide expression from being duplicated in a filter, moved into a Python evaluation step, or
    inlined into a generated method that is too large for the JVM to compile.
    """
    return F.stack(F.lit(1), *columns.values()).alias(*columns)


def received_date() -> Column:
    return F.col("received_at").cast("date").alias("received_date")
