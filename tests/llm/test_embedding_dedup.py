import math

import numpy as np
import pytest

from outskirts.llm.embedding_dedup import (
    assign_voronoi_cells,
    find_embedding_duplicates,
)
from outskirts.llm.queries import near_duplicate_embeddings
from outskirts.session import create_small_dataframe
from tests.brute_force import read
from tests.llm.made_up import make_adversarial_df, find_connected_components
from tests.toy import collect_sorted_tuples


def table(spark, rows):
    return make_adversarial_df(
        create_small_dataframe(spark, rows, "vec_id long, embedding array<double>")
    )


def brute_force(rows, min_cosine):
    vectors = {
        vec_id: np.array(vector or [], float)
        for vec_id, vector in rows
        if vec_id is not None
    }
    unit_vectors = {
        vec_id: vector / np.linalg.norm(vector)
        for vec_id, vector in vectors.items()
        if np.isfinite(vector).all() and vector.any()
    }
    neighbors = {vec_id: [] for vec_id in vectors}
    for vec_id, left in unit_vectors.items():
        similar_ids = (
            other_id
            for other_id, right in unit_vectors.items()
            if len(left) == len(right) and left @ right >= min_cosine
        )
        neighbors[vec_id] = [other_id for other_id in similar_ids if other_id != vec_id]
    roots = find_connected_components(
        vectors,
        [(vec_id, other_id) for vec_id in neighbors for other_id in neighbors[vec_id]],
    )
    return sorted(
        (vec_id, len(neighbors[vec_id]), root, root == vec_id)
        for vec_id, root in roots.items()
    )


@pytest.mark.parametrize(("dimensions", "block_rows"), [(4, 16), (64, 8192)])
def test_duplicates_match_brute_force(spark, dimensions, block_rows):
    rng = np.random.default_rng(1)
    random_vectors = rng.normal(size=(250, dimensions))
    dense_cluster = random_vectors[0] + 0.22 * rng.normal(size=(100, dimensions))
    center = random_vectors[0].tolist()
    vectors = [*random_vectors.tolist(), *dense_cluster.tolist(), *[center] * 150]
    vectors += [[3 * x for x in center], [*center, 0], [*center, 0.01]]
    vectors += [
        None,
        [],
        [0.0] * dimensions,
        *([invalid_value, *center[1:]] for invalid_value in (None, math.nan, math.inf)),
    ] * 2
    rows = list(zip(rng.permutation(len(vectors)).tolist(), vectors))
    rows += [rows[0], rows[-1], (None, center)]
    assert collect_sorted_tuples(
        find_embedding_duplicates(table(spark, rows), 0.95, block_rows)
    ) == brute_force(rows, 0.95)


def test_cosine_threshold_is_inclusive_at_any_magnitude(spark):
    rows = [
        (1, [2.0**900, 0, 0, 0, 0]),
        (2, [19, 5, 3, 2, 1]),
        (3, [19, -5, -3, -2, -1.000001]),
    ]
    rows += [(4, [0, 1e-300, 0, 0, 0])]
    assert collect_sorted_tuples(
        find_embedding_duplicates(table(spark, rows)), "vec_id", "n_links"
    ) == [(1, 1), (2, 1), (3, 0), (4, 0)]


def test_only_points_near_cell_boundary_are_replicated():
    points = np.array([[0.0], [4.7], [4.9], [5.1], [5.3], [9.0]])
    primary_cells, replica_mask = assign_voronoi_cells(
        points, pivots=np.array([[0.0], [10.0]]), radius=0.5
    )
    assert primary_cells.tolist() == [0, 0, 0, 1, 1, 1]
    assert np.argwhere(replica_mask).tolist() == [[2, 1], [3, 0]]


def normalize_rows(values):
    return values / np.linalg.norm(values, axis=1, keepdims=True)


@pytest.mark.parametrize("dimensions", [3, 8, 64])
def test_pairs_one_radius_apart_share_a_cell_with_low_replication(dimensions):
    rng = np.random.default_rng(2)
    radius = math.sqrt(0.1)
    points, directions, pivots = (
        normalize_rows(rng.normal(size=(count, dimensions)))
        for count in (4000, 4000, 1000)
    )
    (left_cells, left_replicas), (right_cells, right_replicas) = (
        assign_voronoi_cells(points + distance * directions, pivots, radius)
        for distance in (0, radius)
    )
    pair_indices = np.arange(len(points))
    assert (
        (left_cells == right_cells)
        | left_replicas[pair_indices, right_cells]
        | right_replicas[pair_indices, left_cells]
    ).all()
    assert left_replicas.mean() < 0.1


def test_handles_duplicate_and_invalid_vectors(spark, odd_dir):
    rows = [(row["vec_id"], row["embedding"]) for row in read(odd_dir, "embeddings")]
    assert collect_sorted_tuples(
        near_duplicate_embeddings(spark, odd_dir)
    ) == brute_force(rows, 0.95)


def test_empty_input(spark):
    assert find_embedding_duplicates(table(spark, [])).isEmpty()
