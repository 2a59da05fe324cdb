"""Tests that pre-aggregated row bundles give the same totals as row-level passes with far fewer reads."""

import numpy as np
import pytest

from outskirts import ClusterModel
from outskirts.operators.blocks import cached_blocks
from outskirts.operators.bundled import bundled_blocks
from outskirts.operators.kmeans import fit_models, run_lloyd_iterations
from outskirts.operators.passes import compute_cluster_totals, compute_model_totals
from outskirts.operators.seeding import FitRequest, initialize_models
from tests.grids import ENCODING, with_read_counter, make_grid_data


def test_bundled_totals_match_row_level_totals_including_ties(spark):
    centers = [
        [10, 10, 0, 0, 0],
        [30, 10, 0, 0, 0],
        [10, 10, 0, 0, 0],
        [10, 40, 4, 0, 0],
        [70, 70, 0, 8, 0],
    ]
    model = ClusterModel(ENCODING, centers)
    with cached_blocks(make_grid_data(spark), ENCODING.spec) as blocks, bundled_blocks(
        blocks, ENCODING
    ) as bundles:
        expected = compute_model_totals(blocks, model)
        actual = bundles.totals({"model": model})["model"]
    assert list(actual.rows) == list(expected.rows) and actual.rows[2] == 0
    np.testing.assert_allclose(actual.vector_sums, expected.vector_sums, rtol=1e-12)
    np.testing.assert_allclose(actual.cost, expected.cost, rtol=1e-12)


def test_sweep_does_not_rescan_rows_in_every_iteration(spark):
    requests = [FitRequest(f"k{k}", ENCODING, k) for k in (12, 16)]
    with cached_blocks(make_grid_data(spark), ENCODING.spec) as blocks:
        instrumented_blocks, read_counter = with_read_counter(blocks)
        fits = list(fit_models(instrumented_blocks, requests))
        baseline_fits = list(
            run_lloyd_iterations(
                lambda models, _: compute_cluster_totals(blocks, models),
                initialize_models(blocks, requests),
            )
        )
    assert read_counter.value <= 6 * 39_999 and fits[-1].iterations > 6
    for fit, expected in zip(fits, baseline_fits, strict=True):
        np.testing.assert_allclose(fit.model.centers, expected.model.centers, atol=1e-9)
        assert (fit.iterations, list(fit.totals.rows)) == (
            expected.iterations,
            list(expected.totals.rows),
        )
        assert (fit.score, *fit.detector.thresholds) == pytest.approx(
            (expected.score, *expected.detector.thresholds)
        )
