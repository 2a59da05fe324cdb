"""Arrow functions that find each row's nearest center for any number of models.

They read the two columns added by ``feature_arrays``.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from outskirts.functions.geometry import Batch, Centers, Encoder
from outskirts.functions.vectors import CATEGORIES, FEATURE_ARRAYS, NUMBERS
from outskirts.model import (
    ClusterModel,
    Encoding,
    FeatureSpec,
    validate_total_model_size,
)

DISTANCE_TOTALS_SCHEMA = """
    model_position long, prediction int, group string, row_count long, dist_sum double, cost double, max_dist double
"""
_MATCHES_SCHEMA = "array<struct<model_position: int, prediction: int, dist: double>>"
_UNSCORED = -1


class _Scorer:
    """Scores batches against multiple models, encoding each batch once per distinct encoding."""

    def __init__(self, models: Sequence[ClusterModel], keep_unknown: bool = False):
        encodings = list(dict.fromkeys(model.encoding for model in models))
        self._encoders = list(map(Encoder, encodings))
        self._models = [
            (encodings.index(model.encoding), Centers(model)) for model in models
        ]
        self._keep_unknown = keep_unknown

    def score(self, batch: Batch) -> tuple[np.ndarray, np.ndarray]:
        """Return cluster ids and distances as models-by-rows matrices."""
        encoded = [
            encoder.scorable(batch, self._keep_unknown) for encoder in self._encoders
        ]
        clusters = np.full(
            (len(self._models), len(batch.numbers)), _UNSCORED, dtype=np.int32
        )
        sq_dist = np.zeros(clusters.shape)
        for position, (encoding_index, centers) in enumerate(self._models):
            is_valid, points = encoded[encoding_index]
            clusters[position, is_valid], sq_dist[position, is_valid] = centers.nearest(
                points
            )
        return clusters, np.sqrt(sq_dist)


def nearest_centers(
    models: Sequence[ClusterModel], keep_unknown: bool = False
) -> Column:
    """Return an array column with one ``(model_position, prediction, dist)`` per model that can score the row."""
    validate_total_model_size(models)

    @F.arrow_udf(_MATCHES_SCHEMA)
    def nearest_center(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        scorer = _Scorer(models, keep_unknown)
        for numbers, categories in batches:
            yield _to_match_lists(*scorer.score(Batch.from_arrow(numbers, categories)))

    return nearest_center(*FEATURE_ARRAYS)


def nearest_center_in_group(
    spec: FeatureSpec, group: str, stds: str, centers: str
) -> Column:
    """Like ``nearest_centers``, but each row contains its group's numeric model, with the centers flattened."""

    @F.arrow_udf(_MATCHES_SCHEMA)
    def nearest_center(
        groups: pa.Array,
        stds: pa.Array,
        centers: pa.Array,
        numbers: pa.Array,
        categories: pa.Array,
    ) -> pa.Array:
        batch = Batch.from_arrow(numbers, categories)
        codes = groups.dictionary_encode().indices.to_numpy()
        clusters = np.full((1, len(groups)), _UNSCORED, dtype=np.int32)
        dist = np.zeros((1, len(groups)))
        for group_rows in np.split(np.argsort(codes), np.cumsum(np.bincount(codes)))[
            :-1
        ]:
            encoding = Encoding(spec, (), tuple(stds[group_rows[0]].as_py()))
            model = ClusterModel(
                encoding,
                centers[group_rows[0]].values.to_numpy().reshape(-1, encoding.slots),
            )
            clusters[:, group_rows], dist[:, group_rows] = _Scorer([model]).score(
                batch.take(group_rows)
            )
        return _to_match_lists(clusters, dist)

    return nearest_center(group, stds, centers, *FEATURE_ARRAYS)


def distance_totals(
    models: Sequence[ClusterModel],
    keep_unknown: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Aggregate each batch into one ``DISTANCE_TOTALS_SCHEMA`` row per model, cluster and ``group`` present in it."""
    scorer = _Scorer(models, keep_unknown)
    for record_batch in batches:
        groups = record_batch["group"].dictionary_encode(null_encoding="encode")
        scores_by_model = zip(
            *scorer.score(
                Batch.from_arrow(record_batch[NUMBERS], record_batch[CATEGORIES])
            )
        )
        for position, (clusters, dist) in enumerate(scores_by_model):
            if (is_scored := clusters != _UNSCORED).any():
                yield _aggregate_distances(
                    position,
                    groups.filter(is_scored),
                    clusters[is_scored],
                    dist[is_scored],
                )


def _aggregate_distances(
    model_position: int,
    groups: pa.DictionaryArray,
    clusters: np.ndarray,
    dist: np.ndarray,
) -> pa.RecordBatch:
    keys = clusters.astype(np.intp) * len(groups.dictionary) + groups.indices.to_numpy()
    row_counts = np.bincount(keys)
    distinct_keys = np.flatnonzero(row_counts)
    max_dist = np.zeros(len(row_counts))
    np.maximum.at(max_dist, keys, dist)
    cluster_ids, group_codes = np.divmod(distinct_keys, len(groups.dictionary))
    return pa.RecordBatch.from_pydict(
        {
            "model_position": np.full(len(distinct_keys), model_position),
            "prediction": cluster_ids.astype(np.int32),
            "group": groups.dictionary.take(group_codes),
            "row_count": row_counts[distinct_keys],
            "dist_sum": np.bincount(keys, dist)[distinct_keys],
            "cost": np.bincount(keys, dist * dist)[distinct_keys],
            "max_dist": max_dist[distinct_keys],
        }
    )


def _to_match_lists(clusters: np.ndarray, dist: np.ndarray) -> pa.Array:
    """Convert models-by-rows matrices into one list per row, omitting models that did not score the row."""
    is_scored = clusters.T != _UNSCORED
    entries = pa.StructArray.from_arrays(
        [
            np.nonzero(is_scored)[1].astype(np.int32),
            clusters.T[is_scored],
            dist.T[is_scored],
        ],
        ["model_position", "prediction", "dist"],
    )
    offsets = np.concatenate([[0], is_scored.sum(axis=1).cumsum()]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, entries)
