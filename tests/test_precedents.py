"""Tests that nearest-neighbor search is exact and compares each query row with only a few reference rows."""

import numpy as np
import pyarrow as pa
import pytest

from outskirts import ClusterModel, Encoding, FeatureSpec
from outskirts.operators.precedents import find_nearest_neighbors
from tests.toy import collect_sorted_tuples

SITES = ("a", "b", "c")
MODEL = ClusterModel(
    Encoding(FeatureSpec(("x", "y"), ("site",)), (SITES,), (1.0, 2.0, 0.5, 0.25, 0.0)),
    [[0] * 5],
)


def make_random_grid_data(spark, num_rows, half_width, seed):
    """Return rows on a grid around the only center, plus their feature vectors. Duplicates and ties are common."""
    rng = np.random.default_rng(seed)
    (x, y), site = rng.integers(-half_width, half_width, (2, num_rows)), rng.integers(
        0, len(SITES), num_rows
    )
    df = spark.createDataFrame(
        pa.table(
            {"key": np.arange(num_rows), "x": x, "y": y, "site": np.take(SITES, site)}
        )
    )
    vectors = (
        np.column_stack([x, y, np.eye(len(SITES))[site]]) / MODEL.encoding.divisors
    )
    return (
        df.repartition(3).selectExpr(
            "*", "string(key % 2) AS kind", "string(key) AS label"
        ),
        vectors,
    )


@pytest.mark.parametrize("block_rows", [100, 20_000])
def test_returns_nearest_neighbor_and_breaks_ties_by_lowest_key(spark, block_rows):
    (reference_df, reference_vectors), (query_df, query_vectors) = (
        make_random_grid_data(spark, 4000, 25, seed=1),
        make_random_grid_data(spark, 300, 60, seed=2),
    )
    expected = []
    for key, vector in enumerate(query_vectors):
        dist = np.sqrt(np.square(reference_vectors - vector).sum(axis=1))
        for kind in (0, 1):
            nearest_key = kind + 2 * dist[kind::2].argmin()
            expected.append(
                (key, str(kind), nearest_key, str(nearest_key), dist[nearest_key])
            )
    assert (
        collect_sorted_tuples(
            find_nearest_neighbors(query_df, reference_df, MODEL, "key", block_rows)
        )
        == expected
    )


def test_search_prunes_most_blocks_of_large_cluster(spark):
    (reference_df, _), (query_df, _) = make_random_grid_data(
        spark, 60_000, 1000, seed=1
    ), make_random_grid_data(spark, 100, 1000, seed=2)
    neighbors_df = find_nearest_neighbors(
        query_df, reference_df, MODEL, "key", block_rows=500
    )
    assert len(neighbors_df.collect()) == 200
    node = neighbors_df._jdf.queryExecution().executedPlan().executedPlan()
    while "CoGroups" not in node.nodeName():
        node = (
            node.plan()
            if node.nodeName().endswith("QueryStage")
            else node.children().head()
        )
    assert 200 <= node.metrics().apply("pythonNumRowsReceived").value() < 600
