"""Sparse feature preparation for high-cardinality categorical columns whose vocabularies do not fit in a model."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from outskirts.functions.columns import project_once, quoted
from outskirts.functions.validity import is_complete
from outskirts.functions.vectors import (
    nonzero_positions,
    raw_categories,
    scaled_numbers,
)
from outskirts.model import FeatureSpec
from outskirts.operators.blocks import uncached_blocks
from outskirts.operators.preparation import rank_categories
from outskirts.operators.summaries import summarize_slots
from outskirts.session import checkpointed

MAX_BROADCAST_BYTES = 64 * 2**20
_BYTES_PER_ENTRY = 64
# With divisor N, a join key is hot if it occurs in more than 1/N of the rows, so there are fewer than N hot keys.
_HOT_KEY_DIVISOR = 10_000


def sparse_features(
    df: DataFrame,
    spec: FeatureSpec,
    key: str,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return the scaled sparse vector of every complete row as ``slots``, ``slot_indexes`` and ``slot_values``.

    The slot layout matches ``with_features``, but category vocabularies are joined in as lookup tables.
    ``key`` identifies a row and is passed through to the output.
    """
    summary_df = checkpointed(summarize_slots(uncached_blocks(df, spec)))
    column_stats = _collect_column_stats(summary_df)
    num_numeric = len(spec.numeric)
    stds = (
        [stats.std for stats in column_stats[:num_numeric]]
        if column_stats
        else [0.0] * num_numeric
    )
    numeric_sort_cols = [
        name
        for name in spec.categorical
        if isinstance(df.schema[name].dataType, IntegralType)
    ]
    ranked_df = checkpointed(rank_categories(summary_df, spec, numeric_sort_cols))

    projection = {
        "key": F.col(quoted(key)),
        "categories": raw_categories(spec),
        "numbers": scaled_numbers(spec, stds),
    }
    vectors_df = df.filter(is_complete(spec)).select(project_once(projection))
    num_slots = num_numeric
    index_cols = []
    value_cols = []
    for position, (name, stats) in enumerate(
        zip(spec.categorical, column_stats[num_numeric:])
    ):
        # A column with a single value is constant, so its slot stays 0.
        if stats.slots > 1:
            lookup_df = _build_category_lookup(
                ranked_df.filter(F.col("field") == name),
                first_slot=num_slots,
                total=stats.total,
            )
            keyed_df = vectors_df.withColumn("category", F.col("categories")[position])
            if stats.bytes <= max_broadcast_bytes:
                joined_df = keyed_df.join(F.broadcast(lookup_df), "category")
            else:
                joined_df = _salted_join(keyed_df, lookup_df, stats.total)
            index_cols.append(f"slot{position}")
            value_cols.append(f"height{position}")
            vectors_df = joined_df.selectExpr(
                *vectors_df.columns,
                f"slot AS {index_cols[-1]}",
                f"height AS {value_cols[-1]}",
            )
        num_slots += stats.slots
    return vectors_df.select(
        F.col("key").alias(key),
        F.lit(num_slots).alias("slots"),
        F.concat(nonzero_positions("numbers"), F.array(*index_cols)).alias(
            "slot_indexes"
        ),
        F.concat(F.array_remove("numbers", 0.0), F.array(*value_cols)).alias(
            "slot_values"
        ),
    )


def _collect_column_stats(summary_df: DataFrame) -> list[Row]:
    """Collect the number of ``slots``, estimated ``bytes``, ``total`` rows and ``std`` per feature column, in order."""
    stats_df = summary_df.groupBy("position").agg(
        F.count("*").alias("slots"),
        F.sum(F.octet_length("category") + _BYTES_PER_ENTRY).alias("bytes"),
        F.sum("row_count").alias("total"),
        F.max("std").alias("std"),
    )
    return sorted(stats_df.collect())


def _build_category_lookup(
    ranked_df: DataFrame, first_slot: int, total: int
) -> DataFrame:
    """Map each category to its slot and its scaled one-hot value, which is derived from its frequency."""
    frequency = F.col("row_count") / total
    std = F.sqrt(frequency * (total - F.col("row_count")) / (total - 1))
    slot = (F.col("category_index") + first_slot).alias("slot")
    return ranked_df.select("category", "row_count", slot, (1 / std).alias("height"))


def _salted_join(vectors_df: DataFrame, lookup_df: DataFrame, total: int) -> DataFrame:
    """Shuffle join on category, salting each hot key in proportion to its frequency to avoid skew."""
    lookup_df = lookup_df.withColumn(
        "pieces",
        F.least(F.ceil(F.col("row_count") / total * _HOT_KEY_DIVISOR), "row_count"),
    )
    hot_keys_df = lookup_df.filter("pieces > 1").select("category", "pieces")
    salt = F.pmod(F.xxhash64("key"), F.coalesce("pieces", F.lit(1)))
    replicated_df = lookup_df.withColumn(
        "piece", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))
    ).drop("pieces")
    salted_df = vectors_df.join(
        F.broadcast(hot_keys_df), "category", "left"
    ).withColumn("piece", salt)
    return salted_df.join(replicated_df, ["category", "piece"])
