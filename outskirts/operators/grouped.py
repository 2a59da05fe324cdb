"""Fit one model per group (e.g. per service), sharing passes over the data across groups.

A group is never collected into a single task, so groups may be arbitrarily skewed. Models are stored in a
DataFrame and fitted in batches of bounded size, so there may be any number of groups.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from outskirts.functions.columns import quoted
from outskirts.functions.nearest import nearest_center_in_group
from outskirts.functions.vectors import FEATURE_ARRAYS, feature_arrays
from outskirts.model import Encoding, FeatureSpec
from outskirts.operators.blocks import Blocks, GroupedBatches, cached_blocks
from outskirts.operators.kmeans import fit_models
from outskirts.operators.ranking import with_preceding_total
from outskirts.operators.scoring import with_anomaly_flag
from outskirts.operators.seeding import DEFAULT_SEED, FitRequest
from outskirts.operators.summaries import summarize_slots
from outskirts.session import checkpointed, create_small_dataframe

GROUPS_PER_BATCH = 2000
_SALT_BUCKETS = 64
_MODEL_COLUMNS = ("_group", "_stds", "_centers", "_limits")
_MODEL_SCHEMA = """
    group string, stds array<double>, centers array<array<double>>, thresholds array<double>, train_rows array<long>
"""


def fit_group_models(
    train_df: DataFrame,
    group_col: str,
    numeric_cols: tuple[str, ...],
    k: int,
    min_distinct: int,
    seed: int = DEFAULT_SEED,
    wave_size: int = GROUPS_PER_BATCH,
) -> DataFrame:
    """Scale and cluster each group that has at least ``min_distinct`` distinct feature vectors.

    Returns one row per eligible ``group`` with its ``stds``, ``centers``, ``thresholds`` and ``train_rows``.
    """
    spark = train_df.sparkSession
    spec = FeatureSpec(numeric_cols)
    model_dfs = [create_small_dataframe(spark, [], _MODEL_SCHEMA)]
    with cached_blocks(train_df, spec, _group_key(group_col)) as all_blocks:
        for group_batch in _iter_group_batches(
            _compute_group_stds(all_blocks).filter(F.col("row_count") >= min_distinct),
            wave_size,
        ):
            encodings = {
                row.group: Encoding(spec, (), tuple(row.stds)) for row in group_batch
            }
            data = all_blocks.only(encodings)
            requests = [
                FitRequest(name, encodings[name], k, seed)
                for name in _find_eligible_groups(data, min_distinct)
            ]
            model_rows = [
                (
                    fit.model.name,
                    fit.model.encoding.stds,
                    list(fit.model.centers),
                    fit.totals.max_dist,
                    fit.totals.rows,
                )
                for fit in fit_models(data, requests)
            ]
            model_dfs.append(
                checkpointed(
                    create_small_dataframe(spark, model_rows, _MODEL_SCHEMA).coalesce(1)
                )
            )
    return reduce(DataFrame.union, model_dfs)


def score_by_group(
    df: DataFrame,
    models_df: DataFrame,
    group_col: str,
    numeric_cols: tuple[str, ...],
    wave_size: int = GROUPS_PER_BATCH,
) -> DataFrame:
    """Add ``prediction``, ``dist``, ``threshold`` and ``anomaly`` per group model, dropping groups without one.

    ``df`` is read once. Uses a broadcast join for up to ``wave_size`` models and a salted sort-merge join otherwise.
    """
    spec = FeatureSpec(numeric_cols)
    keyed_df = df.withColumn("_group", _group_key(group_col))
    lookup_df = models_df.select(
        "group", "stds", F.flatten("centers"), "thresholds"
    ).toDF(*_MODEL_COLUMNS)
    if models_df.count() <= wave_size:
        joined_df = keyed_df.join(F.broadcast(lookup_df), "_group")
    else:
        salted_df = keyed_df.withColumn(
            "_salt", F.pmod(F.hash(*map(quoted, df.columns)), _SALT_BUCKETS)
        )
        salted_lookup_df = lookup_df.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), F.lit(_SALT_BUCKETS - 1)))
        )
        joined_df = salted_df.join(salted_lookup_df.hint("merge"), ["_group", "_salt"])
    nearest = nearest_center_in_group(spec, "_group", "_stds", "_centers")
    assigned_df = joined_df.select("*", feature_arrays(spec)).select(
        "*", F.inline(nearest)
    )
    scored_df = with_anomaly_flag(assigned_df, F.col("_limits")[F.col("prediction")])
    return scored_df.drop(*_MODEL_COLUMNS, "_salt", "model_position", *FEATURE_ARRAYS)


def summarize_group_clusters(
    models_df: DataFrame, scored_df: DataFrame, group_col: str
) -> DataFrame:
    """Return one row per group and cluster, with training and test row counts at both levels."""
    test_counts_df = scored_df.groupBy(
        _group_key(group_col).alias("group"), "prediction"
    ).agg(F.count("*").alias("test_rows"), F.sum("anomaly").alias("anomalies"))
    clusters = F.arrays_zip("centers", "train_rows", "thresholds")
    group_window = Window.partitionBy("group")
    return (
        models_df.select("group", F.posexplode(clusters).alias("prediction", "cluster"))
        .join(test_counts_df, ["group", "prediction"], "left")
        .fillna(0)
        .select(
            F.col("group").alias(group_col),
            "prediction",
            F.col("cluster.centers").alias("center"),
            "cluster.train_rows",
            "test_rows",
            F.col("cluster.thresholds").alias("threshold"),
            "anomalies",
            F.sum("cluster.train_rows").over(group_window).alias("used_rows"),
            F.sum("test_rows").over(group_window).alias("scored_rows"),
        )
    )


def _group_key(group_col: str) -> Column:
    return F.col(quoted(group_col)).cast("string")


def _compute_group_stds(data: Blocks) -> DataFrame:
    """Compute each group's ``row_count`` and the standard deviations (``stds``) of its numeric features."""
    ordered_stds = F.sort_array(F.collect_list(F.struct("position", "std")))[
        "std"
    ].alias("stds")
    return (
        summarize_slots(data)
        .groupBy("group")
        .agg(F.max("row_count").alias("row_count"), ordered_stds)
    )


def _find_eligible_groups(data: Blocks, min_distinct: int) -> list[str]:
    """Return the groups in ``data`` that have at least ``min_distinct`` distinct vectors.

    Each task skips a group once it has found that many. Either some task reaches the minimum, so the group
    qualifies, or every task emits all its distinct vectors. The result is exact and only a few rows are shuffled.
    """

    def emit_distinct_vectors(batches: GroupedBatches) -> Iterator[pa.RecordBatch]:
        vectors_by_group: dict[str, set[bytes]] = defaultdict(set)
        for group, batch in batches:
            if len(vectors_by_group[group]) < min_distinct:
                # Adding zero normalizes -0.0 to 0.0.
                distinct_vectors = np.unique(batch.numbers + 0.0, axis=0)
                vectors_by_group[group].update(
                    vector.tobytes() for vector in distinct_vectors[:min_distinct]
                )
        for group, vectors in vectors_by_group.items():
            yield pa.RecordBatch.from_pydict(
                {"group": [group] * len(vectors), "vector": list(vectors)}
            )

    counts_df = (
        data.map(emit_distinct_vectors, "group string, vector binary")
        .distinct()
        .groupBy("group")
        .count()
    )
    return sorted(
        row.group for row in counts_df.filter(F.col("count") >= min_distinct).collect()
    )


def _iter_group_batches(groups_df: DataFrame, batch_size: int) -> Iterator[list[Row]]:
    """Collect ``groups_df`` (one row per group) to the driver in batches of at most ``batch_size`` rows."""
    groups_df = checkpointed(groups_df)
    first_rows = groups_df.take(batch_size + 1)
    if len(first_rows) <= batch_size:
        yield from [first_rows] if first_rows else []
        return
    numbered_df = with_preceding_total(
        groups_df.withColumn("_all", F.lit(0)),
        "_all",
        [F.col("group")],
        F.lit(1),
        "_number",
    )
    for start in range(0, groups_df.count(), batch_size):
        yield numbered_df.filter(
            F.col("_number").between(start, start + batch_size - 1)
        ).collect()
