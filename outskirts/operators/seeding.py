"""Center initialization with k-means|| (Bahmani et al., "Scalable K-Means++", 2012), for many models at once.

A few passes sample candidate centers, favoring rows far from the existing candidates, and weight each by the number
of rows nearest to it, including duplicates. The candidate set, a small multiple of k, is then reduced to k centers.
Sampling uses a hash of the seed and the row's values, so initialization depends neither on how the rows are
partitioned nor on the other models sharing the same passes.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Window
from pyspark.sql import functions as F

from outskirts.errors import ConfigurationError, InvalidInputError
from outskirts.functions.geometry import Points, VectorAccumulator
from outskirts.model import DEFAULT_TECHNIQUE, ClusterModel, Encoding
from outskirts.operators.blocks import Blocks, GroupedBatches
from outskirts.operators.passes import (
    MAX_COLLECTED_PARTIALS,
    assign_batches,
    compute_cluster_totals,
)

DEFAULT_SEED = 1
# Reducing the candidates uses a distance matrix of about 4k x 4k; this limit keeps it near 128 MB.
MAX_CLUSTERS = 1000
_INIT_STEPS = 2
_CANDIDATES_PER_CENTER = 2
_REDUCTION_ATTEMPTS = 3
_REDUCTION_ITERATIONS = 30
_TASKS_PER_RANKING = 256


@dataclass(frozen=True)
class FitRequest:
    """Parameters for fitting one model. On grouped blocks, ``name`` identifies the group to fit it on."""

    name: str
    encoding: Encoding
    k: int
    seed: int = DEFAULT_SEED
    technique: str = DEFAULT_TECHNIQUE

    def __post_init__(self) -> None:
        if not 1 <= self.k <= MAX_CLUSTERS:
            raise ConfigurationError(
                f"k must lie between 1 and {MAX_CLUSTERS}, not {self.k}"
            )
        if self.seed < 0:
            raise ConfigurationError(f"the seed must not be negative, not {self.seed}")

    @property
    def rows_per_draw(self) -> int:
        """Sample size per round. Rounds k up to a power of two so that similar values of k can share candidates."""
        return _CANDIDATES_PER_CENTER << (self.k - 1).bit_length()


def initialize_models(
    data: Blocks, requests: Sequence[FitRequest]
) -> list[ClusterModel]:
    """Initialize the centers for each request, raising if k exceeds the number of distinct vectors."""
    request_groups: dict[tuple, list[FitRequest]] = defaultdict(list)
    for request in requests:
        data_group = request.name if data.grouped else None
        request_groups[
            data_group, request.encoding, request.seed, request.rows_per_draw
        ].append(request)
    totals_by_name = compute_cluster_totals(
        data,
        _sample_candidates(
            data, {group[0].name: group[0] for group in request_groups.values()}
        ),
    )

    models = []
    for group in request_groups.values():
        totals = totals_by_name[group[0].name]
        if not np.isfinite(totals.cost.sum()):
            raise InvalidInputError(
                f"{group[0].name}: squared distances overflow; scale the features"
            )
        weights = totals.rows[totals.rows > 0]
        candidates = totals.vector_sums[totals.rows > 0] / weights[:, None]
        sq_dists = np.array(
            [np.square(candidates - candidate).sum(axis=1) for candidate in candidates]
        )
        for request in group:
            if len(weights) < request.k:
                raise InvalidInputError(
                    f"{request.name}: k = {request.k} exceeds the {len(weights)} distinct vectors"
                )
            centers = (
                _cluster_candidates(
                    sq_dists, weights, request.k, np.random.default_rng(request.seed)
                )
                @ candidates
            )
            models.append(
                ClusterModel(request.encoding, centers, request.name, request.technique)
            )
    return models


def _sample_candidates(
    data: Blocks, requests: Mapping[str, FitRequest]
) -> dict[str, ClusterModel]:
    """Return one model per request whose centers are the origin and the sampled candidates."""
    models = {}
    for name, request in requests.items():
        # Round the standard deviations: their low-order bits depend on summation order and must not affect sampling.
        encoding = replace(
            request.encoding,
            stds=tuple(float(f"{std:.8g}") for std in request.encoding.stds),
        )
        models[name] = ClusterModel(encoding, np.zeros((1, encoding.slots)), name)
    for step in range(_INIT_STEPS):
        sampled = _sample_round(data, models, requests, step)
        vectors = {name: list(model.centers) for name, model in models.items()}
        for name, vector in zip(
            sampled["name"].to_pylist(), sampled["vector"].to_numpy()
        ):
            vectors[name].append(vector)
        models = {
            name: model.moved_to(np.array(vectors[name]))
            for name, model in models.items()
        }
    return models


def _sample_round(
    data: Blocks,
    models: Mapping[str, ClusterModel],
    requests: Mapping[str, FitRequest],
    step: int,
) -> pa.Table:
    """Select each model's top distinct rows by priority: squared distance divided by a uniform pseudorandom value."""
    sample_sizes = {name: request.rows_per_draw for name, request in requests.items()}
    grouped = data.grouped
    seeds = {name: [request.seed, step] for name, request in requests.items()}

    def sample_partition(batches: GroupedBatches) -> Iterator[pa.RecordBatch]:
        reservoirs: dict[str, tuple[np.ndarray, ...]] = {}
        for name, points, _, sq_dists in assign_batches(batches, models, grouped):
            candidates = (sq_dists / _hash_to_uniform(points, seeds[name]), *points)
            if name in reservoirs:
                candidates = tuple(
                    map(np.concatenate, zip(reservoirs[name], candidates))
                )
            priorities, indexes = np.unique(candidates[0], return_index=True)
            reservoirs[name] = tuple(
                column[indexes[priorities > 0][-sample_sizes[name] :]]
                for column in candidates
            )
        for name, (priorities, *points) in reservoirs.items():
            if size := len(priorities):
                vectors = (
                    VectorAccumulator(models[name].encoding, size)
                    .add(Points(*points), np.arange(size))
                    .totals()
                )
                metadata = {
                    "name": [name] * size,
                    "wanted": [sample_sizes[name]] * size,
                }
                yield pa.RecordBatch.from_pydict(
                    {**metadata, "priority": priorities, "vector": list(vectors)}
                )

    candidates_df = data.map(
        sample_partition,
        "name string, wanted long, priority double, vector array<double>",
    )
    if (
        data.partitions
        * sum(sample_sizes[name] * models[name].encoding.slots for name in models)
        > MAX_COLLECTED_PARTIALS
    ):
        # Too many candidates to collect. Deduplicate, then keep each model's top N per salt and finally overall.
        candidates_df = candidates_df.dropDuplicates(["name", "priority"])
        for num_salts in (data.partitions // _TASKS_PER_RANKING + 1, 1):
            window = Window.partitionBy(
                "name", F.pmod(F.hash("priority"), num_salts)
            ).orderBy(F.desc("priority"))
            candidates_df = candidates_df.withColumn(
                "place", F.row_number().over(window)
            ).where("place <= wanted")
    return _select_top_candidates(candidates_df.toArrow())


def _select_top_candidates(candidates: pa.Table) -> pa.Table:
    ranking = (
        candidates.select(["name", "wanted", "priority"])
        .to_pandas()
        .drop_duplicates(["name", "priority"])
    )
    if np.isinf(ranking["priority"]).any():
        raise InvalidInputError("squared distances overflow; scale the features")
    ranking = ranking.sort_values("priority", ascending=False)
    return candidates.take(
        ranking.index[ranking.groupby("name").cumcount() < ranking["wanted"]].to_numpy()
    )


def _hash_to_uniform(points: Points, seed: list[int]) -> np.ndarray:
    """Hash each point to a uniform value in (0, 1] that depends only on its values and the seed."""
    words = np.hstack(
        [(points.numbers + 0.0).view(np.uint32), points.indexes.astype(np.uint32)]
    )
    *factors, offset, mix_multiplier = np.random.PCG64(seed).random_raw(
        words.shape[1] + 2
    ) | np.uint64(1)
    hashes = words @ np.array(factors) + offset
    return (
        ((hashes ^ hashes >> np.uint64(32)) * mix_multiplier >> np.uint64(11)) + 1
    ) / 2.0**53


def _cluster_candidates(
    sq_dists: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Group weighted candidates into k clusters, given their pairwise squared distances.

    Returns each candidate's coefficient in each center, from the lowest-cost of several restarts.
    """
    runs = [
        _run_weighted_kmeans(
            sq_dists, weights, _init_kmeans_plus_plus(sq_dists, weights, k, rng)
        )
        for _ in range(_REDUCTION_ATTEMPTS)
    ]
    _, coefficients = min(runs, key=lambda run: run[0])
    # Sort the clusters: runs may find the same ones in different orders, with costs that differ only by rounding.
    return coefficients[np.argsort((coefficients > 0).argmax(axis=1))]


def _init_kmeans_plus_plus(
    sq_dists: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> list[int]:
    """Run greedy k-means++: at each step, sample a few candidates by cost and keep the one that reduces it most."""
    chosen = [rng.choice(len(weights), p=weights / weights.sum())]
    min_sq_dists = sq_dists[chosen[0]]
    while len(chosen) < k:
        costs = weights * min_sq_dists + np.finfo(float).tiny
        trials = rng.choice(len(weights), 2 + int(np.log(k)), p=costs / costs.sum())
        chosen.append(
            trials[(np.minimum(sq_dists[trials], min_sq_dists) @ weights).argmin()]
        )
        min_sq_dists = np.minimum(min_sq_dists, sq_dists[chosen[-1]])
    return chosen


def _run_weighted_kmeans(
    sq_dists: np.ndarray, weights: np.ndarray, chosen: list[int]
) -> tuple[float, np.ndarray]:
    """Run weighted k-means on the candidates, stopping early if an update would leave a cluster empty."""
    coefficients = np.eye(len(weights))[chosen]
    for _ in range(_REDUCTION_ITERATIONS):
        mean_sq_dists = coefficients @ sq_dists
        center_sq_dists = (
            mean_sq_dists
            - (mean_sq_dists * coefficients).sum(axis=1, keepdims=True) / 2
        )
        cost = center_sq_dists.min(axis=0) @ weights
        member_weights = (
            center_sq_dists.argmin(axis=0) == np.arange(len(chosen))[:, None]
        ) * weights
        if not member_weights.any(axis=1).all() or np.array_equal(
            member_weights > 0, coefficients > 0
        ):
            break
        coefficients = member_weights / member_weights.sum(axis=1, keepdims=True)
    return cost, coefficients
