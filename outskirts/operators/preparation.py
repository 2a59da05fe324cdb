"""Feature preparation: category indexing, one-hot encoding, vector assembly and scaling."""

from __future__ import annotations

import math
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from outskirts.errors import InvalidInputError
from outskirts.functions.columns import project_once, constant_array, quoted
from outskirts.functions.validity import is_complete
from outskirts.functions.vectors import (
    category_index,
    one_hot,
    raw_categories,
    scaled_numbers,
)
from outskirts.model import MAX_SLOTS, Encoding, FeatureSpec
from outskirts.operators.blocks import Blocks, uncached_blocks
from outskirts.operators.ranking import with_preceding_total
from outskirts.operators.summaries import summarize_slots
from outskirts.session import create_small_dataframe


@dataclass(frozen=True)
class SlotStatistics:
    """A fitted encoding with the mean of every slot."""

    encoding: Encoding
    means: tuple[float, ...]

    def table(self, spark: SparkSession) -> DataFrame:
        slots = zip(self.encoding.slot_names, self.means, self.encoding.stds)
        return create_small_dataframe(
            spark,
            [
                (slot, name, mean, std, std == 0)
                for slot, (name, mean, std) in enumerate(slots)
            ],
            "slot int, slot_name string, mean double, std double, is_constant boolean",
        )


def fit_statistics(data: Blocks) -> SlotStatistics:
    """Fit each column's category vocabulary and compute the mean and standard deviation of every slot.

    Categories are ordered by descending frequency, with ties broken by code point.
    """
    spec = data.spec
    slots = _collect_sorted_slots(summarize_slots(data))
    num_numeric = len(spec.numeric)
    total = sum(slot.row_count for slot in slots if slot.position == 0)
    means = [0.0] * num_numeric
    stds = [0.0] * num_numeric
    for slot in slots:
        if slot.position < num_numeric:
            means[slot.position], stds[slot.position] = slot.mean, slot.std
        else:
            means.append(slot.row_count / total)
            stds.append(
                math.sqrt(
                    slot.row_count
                    * (total - slot.row_count)
                    / (total * max(total - 1, 1))
                )
            )
    return SlotStatistics(
        Encoding(spec, _extract_categories(slots, spec), tuple(stds)), tuple(means)
    )


def fit_encoding(rows: DataFrame, spec: FeatureSpec) -> Encoding:
    """Fit category vocabularies and standard deviations on the complete rows."""
    return fit_statistics(uncached_blocks(rows, spec)).encoding


def count_categories(rows: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Count complete rows per category, in slot summary format: ``position``, ``category`` and ``row_count``."""
    return (
        rows.filter(is_complete(spec))
        .groupBy(*map(quoted, spec.categorical))
        .agg(F.count("*").alias("_rows"))
        .select("_rows", F.posexplode(raw_categories(spec)).alias("column", "category"))
        .groupBy((F.col("column") + len(spec.numeric)).alias("position"), "category")
        .agg(F.sum("_rows").alias("row_count"))
    )


def rank_categories(
    summary_df: DataFrame, spec: FeatureSpec, numeric_sort_cols: Collection[str] = ()
) -> DataFrame:
    """Assign ``field`` and a frequency-ranked ``category_index`` to each category in a slot summary.

    Supports any cardinality. Ties are broken by code point, or numerically for ``numeric_sort_cols``.
    """
    counts_df = summary_df.filter(F.col("position") >= len(spec.numeric)).select(
        constant_array(spec.names, "string")[F.col("position")].alias("field"),
        "category",
        "row_count",
    )
    numeric_sort_key = F.when(
        F.col("field").isin(*numeric_sort_cols), F.col("category").try_cast("long")
    )
    order_by = [
        F.desc("row_count"),
        *([numeric_sort_key] if numeric_sort_cols else []),
        F.col("category"),
    ]
    ranked_df = with_preceding_total(
        counts_df, "field", order_by, F.lit(1), "category_index"
    )
    return ranked_df.select(
        "field", "category", F.col("category_index").cast("int"), "row_count"
    )


def fit_categories(rows: DataFrame, spec: FeatureSpec) -> Encoding:
    """Fit only the category vocabularies on the complete rows and return an unscaled encoding."""
    return Encoding.unscaled(
        spec,
        _extract_categories(_collect_sorted_slots(count_categories(rows, spec)), spec),
    )


def index_categories(rows: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Index the values of each categorical column by descending frequency in the complete rows."""
    return rank_categories(count_categories(rows, spec), spec)


def get_index_columns(spec: FeatureSpec) -> list[str]:
    return [f"{name}_index" for name in spec.categorical]


def with_indexes(rows: DataFrame, encoding: Encoding) -> DataFrame:
    """Add ``<column>_index`` for each categorical column."""
    columns = zip(get_index_columns(encoding.spec), encoding.spec.categorical)
    return rows.withColumns(
        {index_col: category_index(encoding, name) for index_col, name in columns}
    )


def with_one_hot(rows: DataFrame, encoding: Encoding) -> DataFrame:
    """Add ``<column>_index`` and the one-hot array ``<column>_vec``, without dropping the last category."""
    columns = zip(get_index_columns(encoding.spec), encoding.listed.items())
    return with_indexes(rows, encoding).withColumns(
        {
            f"{name}_vec": one_hot(F.col(quoted(index_col)), [1.0] * len(values))
            for index_col, (name, values) in columns
        }
    )


def with_features(
    rows: DataFrame,
    encoding: Encoding,
    name: str = "features",
    unseen_slot: bool = False,
) -> DataFrame:
    """Add the category indexes and the assembled, scaled feature vector.

    With ``unseen_slot``, each categorical column gets a trailing slot for null and unseen values. No
    training row maps to it, so like any constant slot it scales to 0.
    """
    scale_factors = (1 / encoding.divisors).tolist()
    unseen_padding = [0.0] if unseen_slot else []
    one_hot_cols = [
        one_hot(F.col(quoted(index_col)), scale_factors[slot_slice] + unseen_padding)
        for index_col, slot_slice in zip(
            get_index_columns(encoding.spec), encoding.category_slots
        )
    ]
    scaled_df = rows.select(
        "*", project_once({"_scaled": scaled_numbers(encoding.spec, encoding.stds)})
    )
    return (
        with_indexes(scaled_df, encoding)
        .withColumn(name, F.concat("_scaled", *one_hot_cols))
        .drop("_scaled")
    )


def _collect_sorted_slots(summary_df: DataFrame) -> list[Row]:
    """Collect a slot summary in slot order, raising if it exceeds ``MAX_SLOTS`` rows."""
    slots = (
        summary_df.orderBy("position", F.desc("row_count"), "category")
        .limit(MAX_SLOTS + 1)
        .collect()
    )
    if len(slots) > MAX_SLOTS:
        raise InvalidInputError(
            f"more than {MAX_SLOTS} slots; sparse_features prepares columns with so many values"
        )
    return slots


def _extract_categories(
    slots: list[Row], spec: FeatureSpec
) -> tuple[tuple[str, ...], ...]:
    positions = range(len(spec.numeric), len(spec.names))
    return tuple(
        tuple(slot.category for slot in slots if slot.position == position)
        for position in positions
    )
