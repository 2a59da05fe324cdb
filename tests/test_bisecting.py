"""Tests for the number of rows scanned when fitting bisecting k-means."""

from outskirts.operators.bisecting import fit_bisecting
from outskirts.operators.blocks import cached_blocks
from outskirts.operators.seeding import FitRequest
from tests.grids import ENCODING, with_read_counter, make_grid_data


def test_fit_does_not_rescan_rows_at_every_tree_level(spark):
    with cached_blocks(make_grid_data(spark), ENCODING.spec) as blocks:
        instrumented_blocks, read_counter = with_read_counter(blocks)
        fit = fit_bisecting(instrumented_blocks, FitRequest("tree", ENCODING, 4))
    assert (fit.model.k, fit.used_rows) == (4, 39_998) and fit.totals.rows.min() > 5000
    assert read_counter.value <= 4 * 39_999
