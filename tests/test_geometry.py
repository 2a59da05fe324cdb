"""Unit tests for distance computation and model validation that run without Spark."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from outskirts import ClusterModel, Detector, Encoding, FeatureSpec
from outskirts.errors import ConfigurationError, InvalidModelError
from outskirts.functions.geometry import Batch, Centers, Encoder
from outskirts.schema import CONNECTION_FEATURES, RECORD_SCHEMA
from tests import brute_force as slow
from tests.toy import MODEL


def nearest(model, numeric_values, categorical_values):
    batch = Batch.from_arrow(
        pa.array(list(numeric_values), pa.list_(pa.float64())),
        pa.array(categorical_values, pa.list_(pa.string())),
    )
    return Centers(model).nearest(Encoder(model.encoding).points(batch))


@settings(deadline=None, database=None, derandomize=True)
@given(st.integers(0, 2**32), st.integers(1, 40), st.sampled_from([0.0, 1e9]))
def test_nearest_center_matches_brute_force_on_dense_vectors(seed, k, offset):
    """Integer values make exact ties common, and a large offset causes precision loss in the matrix product."""
    rng = np.random.default_rng(seed)
    spec = FeatureSpec(("x", "y"), ("c",))
    categories = {"c": ["a", "b", ""]}
    stds = rng.choice([0.0, 0.5, 1.0], 5)
    rows = [
        {
            "x": offset + rng.integers(4),
            "y": rng.integers(4),
            "c": str(rng.choice(categories["c"])),
        }
        for _ in range(99)
    ]
    vectors = slow.FeatureSpace(spec, categories, stds).vectors(rows)
    centers = vectors[rng.integers(99, size=k)] + rng.integers(-1, 2, (k, 5))
    model = ClusterModel(
        Encoding(spec, (tuple(categories["c"]),), tuple(stds)), centers
    )

    clusters, squared_dist = nearest(
        model, [[row["x"], row["y"]] for row in rows], [[row["c"]] for row in rows]
    )
    expected_clusters, expected_dist = slow.nearest(vectors, centers)
    assert list(clusters) == list(expected_clusters)
    assert list(np.sqrt(squared_dist)) == list(expected_dist)


def test_distances_are_identical_across_batch_sizes_and_row_orders():
    rng = np.random.default_rng(0)
    model = ClusterModel(
        Encoding.unscaled(FeatureSpec(CONNECTION_FEATURES.numeric)),
        rng.normal(size=(40, 38)),
    )
    values = rng.lognormal(size=(5000, 38))
    _, expected_squared_dist = nearest(model, values, [[]] * 5000)
    for size in (1, 7, 1700):
        indices = rng.permutation(5000)[:size]
        assert list(nearest(model, values[indices], [[]] * size)[1]) == list(
            expected_squared_dist[indices]
        )


def test_distance_is_zero_at_center_even_for_very_rare_category():
    encoding = Encoding(FeatureSpec((), ("c",)), (("rare", "common"),), (3e-7, 0.3))
    model = ClusterModel(encoding, [[0, 1 / 0.3], [1 / 3e-7, 0]])
    clusters, squared_dist = nearest(model, [[], []], [["rare"], ["common"]])
    assert (list(clusters), list(squared_dist)) == ([1, 0], [0, 0])


def test_distance_overflow_returns_infinity():
    clusters, squared_dist = nearest(MODEL, [[1.7e308]], [["web"]])
    assert (list(clusters), list(squared_dist)) == ([0], [np.inf])


@pytest.mark.parametrize(
    "centers", [[], [[1.0]], [[1.0, 2.0, 3.0]], [[1.0, 2.0], [1.0]], [[np.nan, 0.0]]]
)
def test_model_rejects_invalid_centers(centers):
    with pytest.raises(InvalidModelError):
        ClusterModel(MODEL.encoding, centers)


@pytest.mark.parametrize(
    ("categories", "stds"),
    [
        ((("a",),), (1.0,)),
        ((("a", "a"),), (1.0,) * 3),
        ((), (1.0,)),
        ((("a",),), (1.0, -1.0)),
    ],
)
def test_encoding_rejects_invalid_categories_or_stds(categories, stds):
    with pytest.raises(InvalidModelError):
        Encoding(MODEL.spec, categories, stds)


def test_detector_requires_one_threshold_per_cluster():
    with pytest.raises(InvalidModelError):
        Detector(MODEL, (1.0,))


def test_feature_spec_preserves_schema_order_and_excludes_dropped_columns():
    spec = FeatureSpec.from_schema(
        RECORD_SCHEMA, ["label", "protocol_type", "service", "flag"], drop=["label"]
    )
    assert spec == CONNECTION_FEATURES
    assert (len(RECORD_SCHEMA), len(spec.numeric), spec.numeric[:2]) == (
        42,
        38,
        ("duration", "src_bytes"),
    )
    with pytest.raises(ConfigurationError, match="label is not numeric"):
        FeatureSpec.from_schema(RECORD_SCHEMA, spec.categorical)
