"""Synthetic grid data, and a helper that counts the rows read during fitting."""

from dataclasses import replace

from outskirts import Encoding, FeatureSpec

ENCODING = Encoding(
    FeatureSpec(("x", "y"), ("site",)),
    (("a", "b", "rare"),),
    (1.0, 1.0, 0.25, 0.125, 0.5),
)


def make_grid_data(spark):
    """Generate grid points with one heavily duplicated point, a rare site, an unknown site and a null feature."""
    return spark.range(40_000, numPartitions=4).selectExpr(
        "CASE WHEN id = 0 THEN NULL WHEN id < 1000 THEN 20 ELSE pmod(hash(id), 100) END AS x",
        "if(id < 1000, 10, pmod(hash(id, 1), 80)) AS y",
        "CASE WHEN id = 1 THEN 'rare' WHEN id = 2 THEN 'unlisted' WHEN id % 3 = 0 THEN 'b' ELSE 'a' END AS site",
    )


def with_read_counter(blocks):
    """Return an instrumented copy of ``blocks`` and an accumulator that counts the individual rows read."""
    original_read = blocks.read
    rows_read = blocks.frame.sparkSession.sparkContext.accumulator(0)

    def read_and_count(stored):
        for group, batch in original_read(stored):
            rows_read.add(len(batch.numbers))
            yield group, batch

    return replace(blocks, read=read_and_count), rows_read
