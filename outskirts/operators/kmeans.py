"""K-means over cached blocks. Any number of models are fitted together, sharing one pass per iteration."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outskirts.errors import ConfigurationError, InvalidInputError
from outskirts.functions.geometry import Batch
from outskirts.model import ClusterModel, Detector, Encoding, FeatureSpec
from outskirts.operators.blocks import Blocks, GroupedBatches, cached_blocks
from outskirts.operators.bundled import bundled_blocks
from outskirts.operators.passes import (
    ClusterTotals,
    compute_cluster_totals,
    compute_model_totals,
    compute_row_distances,
)
from outskirts.operators.preparation import fit_statistics
from outskirts.operators.ranking import compute_exact_quantiles
from outskirts.operators.seeding import (
    DEFAULT_SEED,
    MAX_CLUSTERS,
    FitRequest,
    initialize_models,
)
from outskirts.session import persisted, create_small_dataframe

MAX_ITERATIONS = 20
# A fit has converged once no center moves farther than this.
TOLERANCE = 1e-4
# A split offsets two new centers from the cluster mean by this fraction of its radius, in opposite directions.
_CENTER_PERTURBATION = 1e-2
# Pre-aggregating the rows into bundles costs about as much as this many full passes.
_COALESCE_MIN_PASSES = 4

_FIT_SCHEMA = """
    model_name string, technique string, k int, prediction int, center array<double>, train_rows long,
    mean_dist double, threshold double, cost double, used_rows long, slots int, score double
"""


@dataclass(frozen=True, eq=False)
class FitResult:
    """A fitted model and the per-cluster totals of the training rows assigned to its final centers."""

    model: ClusterModel
    totals: ClusterTotals
    iterations: int

    @property
    def used_rows(self) -> int:
        return int(self.totals.rows.sum())

    @property
    def score(self) -> float:
        """The unweighted mean of the per-cluster mean distances. Empty clusters count as 0."""
        return float(self.totals.mean_dist.mean())

    @property
    def detector(self) -> Detector:
        return Detector(self.model, tuple(self.totals.max_dist.tolist()))


def build_fit_table(spark: SparkSession, fits: Iterable[FitResult]) -> DataFrame:
    """Return one row per fit and cluster. ``used_rows``, ``slots`` and ``score`` describe the whole fit."""
    rows = []
    for fit in fits:
        model, totals = fit.model, fit.totals
        fit_summary = (fit.used_rows, model.encoding.slots, fit.score)
        clusters = zip(
            range(model.k),
            model.centers,
            totals.rows,
            totals.mean_dist,
            totals.max_dist,
            totals.cost,
        )
        rows += [
            (model.name, model.technique, model.k, *cluster, *fit_summary)
            for cluster in clusters
        ]
    return create_small_dataframe(spark, rows, _FIT_SCHEMA)


def fit_block_encoding(data: Blocks) -> Encoding:
    """Fit categories and standard deviations from the cached blocks, without rereading the source."""
    return fit_statistics(data).encoding


def refine_models(
    data: Blocks,
    initial_models: Sequence[ClusterModel],
    max_iterations: int = MAX_ITERATIONS,
    reuse_idle: bool = False,
) -> Iterator[FitResult]:
    """Run Lloyd's algorithm, yielding each fit as soon as it converges or reaches ``max_iterations``.

    An empty cluster keeps its center, so that cluster IDs stay stable. With ``reuse_idle``
    it is reseeded by splitting a high-cost cluster instead.

    Models that share one encoding iterate over pre-aggregated bundles of similar rows. Per-row distances are
    only needed for a fit's final pass and for passes that find an empty cluster to reseed.
    """
    encodings = {model.encoding for model in initial_models}
    exceeds_max_clusters = any(model.k > MAX_CLUSTERS for model in initial_models)
    if (
        data.grouped
        or len(encodings) != 1
        or exceeds_max_clusters
        or max_iterations <= _COALESCE_MIN_PASSES
    ):
        yield from run_lloyd_iterations(
            lambda models, _: compute_cluster_totals(data, models),
            initial_models,
            max_iterations,
            reuse_idle,
        )
        return

    def compute_totals(
        models: Mapping[str, ClusterModel], final_pass_names: Collection[str]
    ) -> dict[str, ClusterTotals]:
        totals_by_model = {}
        if active_models := {
            name: model
            for name, model in models.items()
            if name not in final_pass_names
        }:
            totals_by_model = {
                name: totals
                for name, totals in bundles.totals(active_models).items()
                if totals.rows.all() or not reuse_idle
            }
        if full_pass_models := {
            name: model for name, model in models.items() if name not in totals_by_model
        }:
            totals_by_model |= compute_cluster_totals(data, full_pass_models)
        return {name: totals_by_model[name] for name in models}

    with bundled_blocks(data, *encodings) as bundles:
        yield from run_lloyd_iterations(
            compute_totals, initial_models, max_iterations, reuse_idle
        )


def run_lloyd_iterations(
    compute_totals: Callable[
        [Mapping[str, ClusterModel], Collection[str]], Mapping[str, ClusterTotals]
    ],
    initial_models: Sequence[ClusterModel],
    max_iterations: int = MAX_ITERATIONS,
    reuse_idle: bool = False,
) -> Iterator[FitResult]:
    """Run the iteration loop of ``refine_models``.

    ``compute_totals`` receives the active models and the names of those that may finish with this pass.
    """
    active_models = {model.name: model for model in initial_models}
    if len(active_models) < len(initial_models):
        raise ConfigurationError("models that are fitted together need different names")
    converged: set[str] = set()
    iterations = 0
    while active_models:
        for name, totals in compute_totals(
            active_models, active_models if iterations == max_iterations else converged
        ).items():
            model = active_models.pop(name)
            means = totals.means(model.centers)
            needs_reseed = reuse_idle and not totals.rows.all()
            if iterations == max_iterations or (name in converged and not needs_reseed):
                yield FitResult(model, totals, iterations)
                continue
            centers = (
                _reseed_empty_clusters(means, totals, np.random.default_rng(iterations))
                if needs_reseed
                else means
            )
            active_models[name] = model.moved_to(centers)
            if np.linalg.norm(centers - model.centers, axis=1).max() <= TOLERANCE:
                converged.add(name)
        iterations += 1


def halves(mean: np.ndarray, radius: float, rng: np.random.Generator) -> np.ndarray:
    """Return two centers that split a cluster, slightly offset from its mean in opposite directions."""
    direction = rng.standard_normal(len(mean))
    offset = direction * (_CENTER_PERTURBATION * radius / np.linalg.norm(direction))
    return np.array([mean - offset, mean + offset])


def fit_models(data: Blocks, requests: Sequence[FitRequest]) -> Iterator[FitResult]:
    """Fit all requests from random initial centers in shared passes, yielding each fit as it finishes."""
    if requests:
        yield from refine_models(
            data, initialize_models(data, requests), reuse_idle=True
        )


def fit_kmeans(
    df: DataFrame,
    spec: FeatureSpec,
    k: int,
    seed: int = DEFAULT_SEED,
    name: str | None = None,
) -> FitResult:
    """Index, encode, scale and cluster the complete rows. The source is read once."""
    with cached_blocks(df, spec) as data:
        (fit,) = fit_models(
            data, [FitRequest(name or f"k{k}", fit_block_encoding(data), k, seed)]
        )
    return fit


def init_from_categories(
    data: Blocks, encoding: Encoding, column: str, k: int
) -> ClusterModel:
    """Initialize centers deterministically from the mean vectors of up to k most frequent categories of a column."""
    top_categories = encoding.listed[column][:k]
    if not top_categories:
        raise InvalidInputError("there are no complete rows to start from")
    column_index = encoding.spec.categorical.index(column)

    def split_by_category(batch: Batch) -> GroupedBatches:
        for code, category in enumerate(batch.values):
            if category in top_categories:
                yield category, batch.take(batch.codes[:, column_index] == code)

    base_model = ClusterModel(
        encoding, np.zeros((1, encoding.slots)), f"k{len(top_categories)}"
    )
    totals = compute_cluster_totals(
        data.routed(split_by_category), dict.fromkeys(top_categories, base_model)
    )
    return base_model.moved_to(
        np.vstack(
            [totals[category].means(base_model.centers) for category in top_categories]
        )
    )


def refine_trimmed(
    data: Blocks, model: ClusterModel, quantile_permille: int = 990, iterations: int = 5
) -> FitResult:
    """Run trimmed k-means, excluding rows beyond an exact distance quantile that is recomputed on each pass.

    The returned totals cover only the rows within the cutoff for the final centers.
    """
    totals = _compute_trimmed_totals(data, model, quantile_permille)
    for _ in range(iterations):
        model = model.moved_to(totals.means(model.centers))
        totals = _compute_trimmed_totals(data, model, quantile_permille)
    return FitResult(model, totals, iterations)


def _reseed_empty_clusters(
    means: np.ndarray, totals: ClusterTotals, rng: np.random.Generator
) -> np.ndarray:
    centers = means.copy()
    for empty_cluster, split_cluster in zip(
        np.flatnonzero(totals.rows == 0), np.argsort(-totals.cost)
    ):
        centers[[split_cluster, empty_cluster]] = halves(
            means[split_cluster], totals.mean_dist[split_cluster], rng
        )
    return centers


def _compute_trimmed_totals(
    data: Blocks, model: ClusterModel, quantile_permille: int
) -> ClusterTotals:
    with persisted(compute_row_distances(data, model)) as distances_df:
        cutoffs = compute_exact_quantiles(
            distances_df, F.lit(0), F.col("dist"), [quantile_permille]
        )
    return compute_model_totals(
        data, model, within=cutoffs[0].value if cutoffs else None
    )
