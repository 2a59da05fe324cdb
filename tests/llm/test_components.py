"""Tests for connected components, including computing them from candidate buckets of any size."""

from itertools import combinations, pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from outskirts.llm import components
from outskirts.llm.batches import slice_text_batches, rebatch_by_group
from outskirts.llm.buckets import BlockLimit, find_bucket_components
from outskirts.llm.components import LINK_SCHEMA, UnionFind, connected_components
from outskirts.session import create_small_dataframe
from tests.llm.made_up import find_connected_components


@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29)), min_size=1))
def test_union_find_returns_smallest_reachable_id(pairs):
    union_find = UnionFind(np.arange(30))
    union_find.join(*np.array(pairs).T)
    assert dict(enumerate(union_find.components())) == find_connected_components(
        range(30), pairs
    )


@given(st.lists(st.integers(0, 5)), st.integers(1, 4))
def test_rebatching_keeps_each_group_in_one_batch(keys, batch_size):
    batches = pa.table({"key": pa.array(sorted(keys), pa.int64())}).to_batches(
        batch_size
    )
    regrouped = [batch["key"].to_pylist() for batch in rebatch_by_group(batches, "key")]
    assert sum(regrouped, []) == sorted(keys)
    assert sum(len(set(batch)) for batch in regrouped) == len(set(keys))


def test_slicing_preserves_rows_and_order():
    texts = [None, "", "x" * 50_000, *["y" * 3000] * 20]
    slices = list(slice_text_batches([pa.record_batch({"text": texts})], size=10_000))
    assert sum((batch["text"].to_pylist() for batch in slices), []) == texts
    assert max(map(len, slices)) <= 4


@pytest.mark.parametrize("max_links_per_task", [1000, 20])
def test_finds_components_of_long_path_and_star_graphs(spark, max_links_per_task):
    path = Random(1).sample(range(-50, 50), 100)
    pairs = [
        *pairwise(path),
        *((999, leaf) for leaf in range(100, 150)),
        (200, 201),
        (200, 201),
    ]
    edges = create_small_dataframe(
        spark, [(max(pair), min(pair)) for pair in pairs], LINK_SCHEMA
    )
    expected = find_connected_components(
        {node for pair in pairs for node in pair}, pairs
    )
    actual = connected_components(edges, max_links_per_task).collect()
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_no_single_task_receives_all_edges(spark, monkeypatch):
    original_solve = components._solve

    def solve_with_size_check(edges):
        assert len(edges) < 400
        return original_solve(edges)

    monkeypatch.setattr(components, "_solve", solve_with_size_check)
    edges = spark.range(10, 410, numPartitions=4).selectExpr(
        "id", "id % 10 AS component"
    )
    assert sorted(connected_components(edges).collect()) == [
        (node, node % 10) for node in range(10, 410)
    ]


@pytest.mark.parametrize(("strangers", "most_seats_each"), [(0, 2), (30, 6), (1500, 4)])
def test_hot_bucket_uses_bounded_tiles_without_losing_edges(
    spark, strangers, most_seats_each
):
    """Items match if their values differ by at most one. Duplicates and non-matches must not cause quadratic work."""
    values = [0] * 300 + Random(2).sample(range(10, 10 + 2 * strangers), strangers)
    items = create_small_dataframe(
        spark, enumerate(map(str, values)), "id long, payload string"
    )
    rows_compared = spark.sparkContext.accumulator(0)

    def match(payloads, tile_offsets, union_find):
        for start, end in pairwise(tile_offsets):
            tile_values = payloads[start:end].cast(pa.int64()).to_numpy()
            assert len(tile_values) < 100
            rows_compared.add(len(tile_values))
            union_find.join(
                *(
                    start + indices
                    for indices in np.nonzero(
                        abs(tile_values[:, None] - tile_values) <= 1
                    )
                )
            )

    def tokenize(payload):
        return np.array([-3, -2, -1, int(payload), int(payload) + 1]), 1

    postings = items.selectExpr("7L AS key", "id", "1 AS size", "true AS indexed")
    actual = find_bucket_components(
        postings,
        lambda ids: ids.join(items, "id"),
        match,
        tokenize,
        BlockLimit(rows=25),
    )
    pairs = [
        (a, b)
        for a, b in combinations(range(len(values)), 2)
        if abs(values[a] - values[b]) <= 1
    ]
    expected = find_connected_components(range(len(values)), pairs)
    assert dict(actual.collect()) == {
        node: root for node, root in expected.items() if node != root
    }
    assert rows_compared.value <= most_seats_each * len(values)
