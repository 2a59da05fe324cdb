"""Bisecting K-means: repeatedly split the highest-cost leaves until there are k clusters."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np

from outskirts.errors import InvalidInputError
from outskirts.functions.bundles import Bundles, BundleAssigner
from outskirts.model import ClusterModel
from outskirts.operators.blocks import Blocks
from outskirts.operators.bundled import BundledBlocks, bundled_blocks
from outskirts.operators.kmeans import (
    FitResult,
    halves,
    run_lloyd_iterations,
    refine_models,
)
from outskirts.operators.passes import ClusterTotals, compute_model_totals
from outskirts.operators.seeding import FitRequest


class _Leaf(NamedTuple):
    mean: np.ndarray
    rows: int
    cost: float

    def halves(self, rng: np.random.Generator) -> np.ndarray:
        return halves(self.mean, np.sqrt(self.cost / self.rows), rng)


def fit_bisecting(blocks: Blocks, request: FitRequest) -> FitResult:
    """Fit a tree of 2-means splits with ``request.k`` leaves, stopping early if no leaf can be split.

    Each leaf is identified by its binary path from the root. All splits at one level share the same data passes,
    which route similar rows through the tree in bundles. The final totals assign each row to its nearest leaf
    center, regardless of the branch it was routed to.
    """
    rng = np.random.default_rng(request.seed)
    base_model = ClusterModel(
        request.encoding,
        np.zeros((1, request.encoding.slots)),
        request.name,
        request.technique,
    )
    (root_fit,) = refine_models(blocks, [base_model], max_iterations=1)
    if not root_fit.used_rows:
        raise InvalidInputError("there are no complete rows to cluster")
    leaves = {"": _build_leaf(root_fit, 0)}
    splits: dict[str, ClusterModel] = {}
    indivisible: set[str] = set()
    num_levels = 0
    with bundled_blocks(blocks, request.encoding) as bundles:
        while paths := _select_leaves_to_split(leaves, indivisible, request.k):
            initial_models = [
                ClusterModel(request.encoding, leaves[path].halves(rng), path)
                for path in paths
            ]
            for fit in run_lloyd_iterations(
                partial(_totals_by_leaf, bundles, splits), initial_models
            ):
                path = fit.model.name
                if fit.totals.rows.all():
                    splits[path] = fit.model
                    del leaves[path]
                    leaves.update(
                        {f"{path}{child}": _build_leaf(fit, child) for child in (0, 1)}
                    )
                else:
                    indivisible.add(path)
            num_levels += 1
    model = base_model.moved_to(
        np.array([leaves[path].mean for path in sorted(leaves)])
    )
    return FitResult(model, compute_model_totals(blocks, model), num_levels)


def _build_leaf(fit: FitResult, cluster_id: int) -> _Leaf:
    totals = fit.totals
    return _Leaf(
        totals.means(fit.model.centers)[cluster_id],
        totals.rows[cluster_id],
        totals.cost[cluster_id],
    )


def _select_leaves_to_split(
    leaves: Mapping[str, _Leaf], indivisible: set[str], k: int
) -> list[str]:
    """Select leaves with at least 1/k of the total divisible cost, highest first, capping the tree at k leaves."""
    costs = {
        path: leaf.cost
        for path, leaf in leaves.items()
        if leaf.rows > 1 and path not in indivisible
    }
    min_cost = sum(costs.values()) / k
    candidates = [
        path
        for path in sorted(costs, key=costs.get, reverse=True)
        if costs[path] >= min_cost > 0
    ]
    return candidates[: k - len(leaves)]


def _totals_by_leaf(
    bundles: BundledBlocks,
    splits: Mapping[str, ClusterModel],
    models: Mapping[str, ClusterModel],
    _: Collection[str],
) -> dict[str, ClusterTotals]:
    """Compute each model's cluster totals over the leaf matching its name, skipping branches without a model."""

    def route_to_leaves(block: Bundles) -> Iterator[tuple[str, Bundles]]:
        stack = [("", block)]
        while stack:
            path, node_bundles = stack.pop()
            if path in models:
                yield path, node_bundles
                continue
            assignment = BundleAssigner(splits[path]).divide(node_bundles)
            for child in (0, 1):
                if any(leaf_path.startswith(f"{path}{child}") for leaf_path in models):
                    stack.append((f"{path}{child}", assignment.members(child)))

    return bundles.totals(models, route_to_leaves)
