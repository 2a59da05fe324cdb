"""Running totals and order statistics over groups of any size, without sending a whole group to one task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from outskirts.errors import ConfigurationError
from outskirts.session import checkpointed, create_small_dataframe

_BUCKETS_PER_LOG_UNIT = 512
_BUCKETS_PER_RANGE = 4096
_SEARCH_SCHEMA = (
    "group int, permille int, group_rows long, rank long, low double, high double"
)


def with_preceding_total(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[Column],
    weight: Column,
    output_col: str,
) -> DataFrame:
    """Add the running total of the integer ``weight`` within each group, excluding the current row.

    Intended for a few very large groups. One shuffle range-partitions the rows, the sorted partitions are summed
    in parallel, and each is then offset by the total of the preceding partitions. Spark picks range boundaries
    by sampling, so the partitioned data is checkpointed to ensure both steps see the same boundaries.
    """
    partitioned_df = (
        df.repartitionByRange(F.col(group_col), *order_by)
        .sortWithinPartitions(F.col(group_col), *order_by)
        .withColumns({"_range": F.spark_partition_id(), "_weight": weight.cast("long")})
    )
    prefix_sums_df = checkpointed(
        partitioned_df.mapInArrow(
            _with_preceding_weight,
            partitioned_df.schema.toNullable().add("_before", "long"),
        )
    )
    preceding_total = F.sum("_total").over(
        Window.partitionBy(group_col).orderBy("_range")
    ) - F.col("_total")
    partition_offsets_df = (
        prefix_sums_df.groupBy(group_col, "_range")
        .agg(F.sum("_weight").alias("_total"), F.min("_before").alias("_other_groups"))
        .select(
            group_col,
            "_range",
            (preceding_total - F.col("_other_groups")).alias("_offset"),
        )
    )
    joined_df = prefix_sums_df.join(
        F.broadcast(partition_offsets_df), [group_col, "_range"]
    )
    return joined_df.select(
        *df.columns, (F.col("_before") + F.col("_offset")).alias(output_col)
    )


def compute_exact_quantiles(
    df: DataFrame, group_col: Column, value_col: Column, permilles: Sequence[int]
) -> list[Row]:
    """Compute nearest-rank quantiles: the r-th smallest of each group's n values, where r = ceil(n * permille / 1000).

    Values must be non-negative, and group keys must be a few small integers such as cluster IDs. No
    large sort or shuffle is needed: each pass builds a histogram of the range containing the target
    rank and narrows to one of its buckets, until that bucket holds a single distinct value. ``df`` is
    scanned two to five times, so persist it if it is expensive to recompute.

    Returns rows of ``group``, ``permille``, ``group_rows`` and ``value``.
    """
    if not all(0 < permille <= 1000 for permille in permilles):
        raise ConfigurationError(
            f"permilles must lie between 1 and 1000, not {permilles}"
        )
    values_df = df.select(group_col.alias("group"), value_col.alias("value"))
    log_bucket = F.floor(
        F.least(F.log1p("value"), F.lit(1000.0)) * _BUCKETS_PER_LOG_UNIT
    )
    searches = _find_bucket_at_rank(
        _build_histogram(values_df, ["group"], log_bucket)
        .withColumn("group_rows", F.max("through").over(Window.partitionBy("group")))
        .withColumn("permille", F.explode(F.lit(list(permilles))))
        .withColumn("rank", F.expr("(group_rows * permille + 999) div 1000"))
    )
    while unresolved := [search for search in searches if search.low < search.high]:
        ranges_df = F.broadcast(
            create_small_dataframe(df.sparkSession, unresolved, _SEARCH_SCHEMA)
        )
        in_range_df = values_df.join(ranges_df, "group").filter(
            "value BETWEEN low AND high"
        )
        linear_bucket = F.floor(
            F.expr("(value - low) / (high - low)") * _BUCKETS_PER_RANGE
        )
        narrowed = _find_bucket_at_rank(
            _build_histogram(
                in_range_df, ["group", "permille", "group_rows", "rank"], linear_bucket
            )
        )
        searches = [
            search for search in searches if search.low == search.high
        ] + narrowed
    return [
        Row(group=s.group, permille=s.permille, group_rows=s.group_rows, value=s.low)
        for s in searches
    ]


def _with_preceding_weight(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    running_total = 0
    for batch in batches:
        weights = batch["_weight"].to_numpy()
        yield batch.append_column(
            "_before", pa.array(running_total + np.cumsum(weights) - weights)
        )
        running_total += weights.sum()


def _build_histogram(
    values_df: DataFrame, group_cols: list[str], bucket: Column
) -> DataFrame:
    return (
        values_df.groupBy(*group_cols, bucket.alias("bucket"))
        .agg(
            F.count("*").alias("size"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
        .withColumn(
            "through",
            F.sum("size").over(Window.partitionBy(*group_cols).orderBy("bucket")),
        )
    )


def _find_bucket_at_rank(histogram_df: DataFrame) -> list[Row]:
    return (
        histogram_df.filter("through - size < rank AND rank <= through")
        .selectExpr(
            "group",
            "permille",
            "group_rows",
            "rank - (through - size) AS rank",
            "low",
            "high",
        )
        .collect()
    )
