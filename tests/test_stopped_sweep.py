"""Tests for row reads and cache cleanup when a hyperparameter sweep is stopped and resumed."""

from contextlib import contextmanager

from outskirts.operators.blocks import cached_blocks
from outskirts.plans import training
from tests.grids import ENCODING, with_read_counter, make_grid_data


def test_each_run_has_bounded_row_reads_and_unpersists_caches(
    spark, tmp_path, monkeypatch
):
    @contextmanager
    def cached_blocks_with_counter(df, spec):
        with cached_blocks(df, spec) as blocks:
            counted_blocks, read_counter = with_read_counter(blocks)
            read_counters.append(read_counter)
            yield counted_blocks

    read_counters = []
    paths = (str(tmp_path / "models"), str(tmp_path / "metrics"))
    monkeypatch.setattr(training, "cached_blocks", cached_blocks_with_counter)
    spark.catalog.clearCache()
    for stop_after in (2, None):
        models = training.resume_sweep(
            make_grid_data(spark), *paths, (2, 16), ENCODING.spec, stop_after
        )
        assert spark._jsparkSession.sharedState().cacheManager().isEmpty()
    assert [
        (model.k, model.facts["run"], model.facts["used_rows"]) for model in models
    ] == [
        (2, 1, 39_999),
        (16, 2, 39_999),
    ]
    assert [read_counter.value <= 7 * 39_999 for read_counter in read_counters] == [
        True,
        True,
    ]
