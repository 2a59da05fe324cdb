"""Connected components over an edge list (``links``), with a union-find that reduces the edges within each task."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outskirts.llm.batches import Batches
from outskirts.llm.work import materialize

MAX_LINKS_PER_TASK = 1_000_000
LINK_SCHEMA = "id long, component long"


class UnionFind:
    """Union-find over the rows of a batch. Rows with the same id start in the same set."""

    def __init__(self, ids: np.ndarray):
        self._ids, self._nodes = np.unique(ids, return_inverse=True)
        self._roots = np.arange(len(self._ids))

    def apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the row pairs that are not yet connected."""
        return self._roots[self._nodes[left]] != self._roots[self._nodes[right]]

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        """Union the sets of each pair of rows."""
        while (disjoint := self.apart(left, right)).any():
            left, right = left[disjoint], right[disjoint]
            left_roots = self._roots[self._nodes[left]]
            right_roots = self._roots[self._nodes[right]]
            np.minimum.at(
                self._roots,
                np.maximum(left_roots, right_roots),
                np.minimum(left_roots, right_roots),
            )
            while not np.array_equal(
                grandparents := self._roots[self._roots], self._roots
            ):
                self._roots = grandparents

    def components(self) -> np.ndarray:
        """Return the minimum id in each row's component."""
        return self._ids[self._roots[self._nodes]]

    def links(self) -> pa.RecordBatch:
        """Return one edge from each non-root id to its root, preserving the connectivity of all joined pairs."""
        has_parent = self._roots != np.arange(len(self._roots))
        return pa.record_batch(
            {
                "id": self._ids[has_parent],
                "component": self._ids[self._roots[has_parent]],
            }
        )


def connected_components(
    links: DataFrame, max_links_per_task: int = MAX_LINKS_PER_TASK
) -> DataFrame:
    """Map each ``id`` to its ``component``, the minimum reachable id. Ids that would map to themselves are omitted.

    ``links`` has the same two columns, where ``component`` is any smaller id linked to ``id``. Each task reduces its
    own edges, ``max_links_per_task`` at a time. Every id is then contracted into its smallest neighbour, which at
    least halves the graph every two rounds regardless of path length, until no edges remain between components.
    """
    # Materialize first so the Python task that generates the edges does not run alongside the one that reduces them.
    links = materialize(links, "links")
    if links.isEmpty():
        return links
    links = materialize(
        links.mapInArrow(partial(_reduce_links, max_links_per_task), LINK_SCHEMA),
        "thinned-links",
    )
    labels = _compress_paths(
        links.groupBy("id").agg(F.min("component").alias("component"))
    )
    cross_links = _relabel_links(
        _relabel_links(links, "id", labels), "component", labels
    ).filter("id != component")
    larger_id = F.greatest("id", "component").alias("id")
    smaller_id = F.least("id", "component").alias("component")
    root_labels = connected_components(
        cross_links.select(larger_id, smaller_id).distinct(), max_links_per_task
    )
    if root_labels.isEmpty():
        return labels
    return materialize(
        _relabel_links(labels, "component", root_labels).unionByName(root_labels),
        "components",
    )


def _reduce_links(at_once: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        for start in range(0, len(batch), at_once):
            chunk = batch.slice(start, at_once)
            if sum(map(len, buffered)) + len(chunk) > at_once:
                yield _solve(pa.concat_batches(buffered))
                buffered = []
            buffered.append(chunk)
    if buffered:
        yield _solve(pa.concat_batches(buffered))


def _solve(links: pa.RecordBatch) -> pa.RecordBatch:
    union_find = UnionFind(
        np.concatenate([links["id"].to_numpy(), links["component"].to_numpy()])
    )
    union_find.join(np.arange(len(links)), np.arange(len(links)) + len(links))
    return union_find.links()


def _compress_paths(parents: DataFrame) -> DataFrame:
    """Map every id to its root by pointer jumping. Each iteration halves the path lengths."""
    while True:
        parents = materialize(parents, "parents")
        if parents.join(
            parents.select(F.col("id").alias("component")), "component", "semi"
        ).isEmpty():
            return parents
        parents = _relabel_links(parents, "component", parents)


def _relabel_links(links: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    lookup = labels.select(F.col("id").alias(column), F.col("component").alias("label"))
    return (
        links.join(lookup, column, "left")
        .withColumn(column, F.coalesce("label", column))
        .select("id", "component")
    )
