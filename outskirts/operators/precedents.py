"""Exact nearest-neighbor search: find the nearest reference row of each kind for every query row.

Reference rows are partitioned into cells by kind and feature-space region. A bounded sample determines only the
region boundaries; every row is indexed, and each cell's bounding box covers all its rows. A query first searches
the cell with the nearest representative, then every cell whose bounding box is no farther than that first match.
Cells are searched in tiles of bounded size, regardless of how many query or reference rows they hold.

Rows are shuffled in compressed chunks. A row's coordinates (``place``) are its scaled numeric features followed
by its category indices.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outskirts.functions.geometry import Batch, Encoder
from outskirts.functions.regions import RegionSplitter
from outskirts.functions.vectors import FEATURE_ARRAYS, feature_arrays
from outskirts.model import ClusterModel, Encoding
from outskirts.session import checkpointed

BLOCK_ROWS = 20_000

_CELL_KEYS = ["kind", "region"]
_CELL_SUMMARY_COLUMNS = ["low", "high", "typical"]
_SAMPLE_ROWS_PER_REGION = 64
_MAX_SAMPLE_ENTRIES = 2_500_000
_INDEX_BATCH_ENTRIES = 5_000_000
_PAIRS_PER_BATCH = 32_768
_QUERIES_PER_BATCH = 2048
_CHUNKS_PER_BATCH = 64
_CHUNKS_PER_BLOCK = 8
# Within a tile, reference rows are split into parts of this size, unless there are too few queries to justify it.
_PART_ROWS = 256
_SMALL_QUERY_COUNT = 64
_ROUNDING_TOLERANCE = 1e-12
_CHUNK_SCHEMA = "kind string, region long, size long, places binary, keys array<long>"
_REFERENCE_CHUNK_SCHEMA = f"""
    {_CHUNK_SCHEMA}, labels array<string>, low array<double>, high array<double>, typical array<double>
"""
_QUERY_CHUNK_SCHEMA = f"{_CHUNK_SCHEMA}, reaches array<double>"
_QUERY_SCHEMA = "id long, kind string, place array<double>, reach double"
_MATCH_SCHEMA = "id long, kind string, precedent long, label string, dist double"


def find_nearest_neighbors(
    df: DataFrame,
    reference_df: DataFrame,
    model: ClusterModel,
    key_col: str,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Find the nearest row of each ``kind`` in ``reference_df`` for every scorable row in ``df``.

    Returns the neighbor's key (``precedent``), ``label`` and ``dist`` per ``key_col`` and ``kind``.
    Distances are in the model's scaled units. Ties are broken by the lowest key.
    """
    model.spec.require_in(reference_df.schema)
    space = _MetricSpace(model.encoding)
    features = feature_arrays(model.spec)
    ids = F.col(key_col).cast("long").alias("id")
    reference_df = reference_df.dropna(subset="kind")
    index_partition = partial(
        _index_reference_rows,
        space,
        _build_regions_from_sample(reference_df, space, block_rows),
        block_rows,
    )
    ref_chunks_df = checkpointed(
        reference_df.select(ids, "kind", "label", features).mapInArrow(
            index_partition, _REFERENCE_CHUNK_SCHEMA
        )
    )
    cells = _collect_cell_summaries(ref_chunks_df)

    def search_cells(
        queries_df: DataFrame, choose: Callable, format_result: Callable, schema: str
    ) -> DataFrame:
        def process_tile(query_chunks: pa.Table, ref_chunks: pa.Table) -> pa.Table:
            return format_result(*_search_tile(space, query_chunks, ref_chunks))

        query_chunks_df = checkpointed(
            queries_df.mapInArrow(
                partial(_route_queries, space, cells, choose, block_rows),
                _QUERY_CHUNK_SCHEMA,
            )
        )
        return _block_nested_loop_join(
            query_chunks_df, ref_chunks_df, cells, block_rows, process_tile, schema
        )

    kinds = cells["kind"].unique().to_pylist()
    queries_df = df.select(ids, features).mapInArrow(
        partial(_init_queries, space, kinds), _QUERY_SCHEMA
    )
    bounded_df = search_cells(
        queries_df, _select_by_nearest_representative, _to_query_table, _QUERY_SCHEMA
    )
    bounded_df = bounded_df.groupBy("id", "kind", "place").agg(
        F.min("reach").alias("reach")
    )
    matches_df = search_cells(
        bounded_df, _select_within_radius, lambda found, _: found, _MATCH_SCHEMA
    )
    nearest_df = matches_df.groupBy("id", "kind").agg(
        F.min(F.struct("dist", "precedent", "label")).alias("best")
    )
    return nearest_df.select(
        F.col("id").alias(key_col), "kind", "best.precedent", "best.label", "best.dist"
    )


class _MetricSpace:
    """Computes distances between points, and from points to bounding boxes.

    A point is a row's coordinates followed by its category weights (``heights``, the squared scaled one-hot
    values). A bounding box is the column-wise minimum and maximum of a set of points.
    """

    def __init__(self, encoding: Encoding):
        self.spec = encoding.spec
        self.width = len(encoding.spec.names)
        self.heights = [
            encoding.divisors[slot_range] ** -2
            for slot_range in encoding.category_slots
        ]
        self._encoder = Encoder(encoding)
        self._numbers = len(encoding.spec.numeric)

    def places(self, table: pa.Table) -> tuple[pa.Table, np.ndarray]:
        """Return the scorable rows without their feature columns, and their coordinates."""
        metadata = table.drop_columns(list(FEATURE_ARRAYS))
        if not len(table):
            return metadata, np.zeros((0, self.width))
        is_scorable, points = self._encoder.scorable(
            Batch.from_arrow(*(table[name].combine_chunks() for name in FEATURE_ARRAYS))
        )
        return metadata.filter(is_scorable), np.hstack(points)

    def unpacked(self, chunks: pa.Table) -> np.ndarray:
        compressed = zip(chunks["places"].to_pylist(), chunks["size"].to_pylist())
        raw = b"".join(
            pa.decompress(data, size * self.width * 8, "zstd")
            for data, size in compressed
        )
        return np.frombuffer(raw).reshape(-1, self.width)

    def with_heights(self, places: np.ndarray) -> np.ndarray:
        category_indices = places[:, self._numbers :].T.astype(np.intp)
        return np.column_stack(
            [
                places,
                *(
                    weights[indices]
                    for weights, indices in zip(self.heights, category_indices)
                ),
            ]
        )

    def to_box(
        self, points: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Return a lower bound on the distance from each point to any row in the bounding box."""
        deltas = points.clip(low, high)
        deltas -= points
        numeric_deltas = deltas[:, : self._numbers]
        category_mismatch = deltas[:, self._numbers : self.width] != 0
        category_sq_dist = np.where(
            category_mismatch, points[:, self.width :] + low[self.width :], 0
        ).sum(axis=1)
        return np.sqrt(
            np.einsum("ij,ij->i", numeric_deltas, numeric_deltas) + category_sq_dist
        ) * (1 - _ROUNDING_TOLERANCE)

    def nearest(
        self, points: np.ndarray, ref_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and distance of each point's nearest reference point, taking the first on ties.

        Candidates are ranked with a matrix product; those within rounding error of the best are recomputed directly.
        """
        ref_numeric = ref_points[:, : self._numbers]
        ref_categories = np.ascontiguousarray(ref_points[:, self._numbers :].T)
        ref_sq_norms = np.square(ref_numeric).sum(axis=1)
        batch_size = max(1, _PAIRS_PER_BATCH // len(ref_points))
        nearest = np.empty(len(points), np.intp)
        dist = np.empty(len(points))
        for start in range(0, len(points), batch_size):
            batch = points[start : start + batch_size]
            query_numeric = batch[:, : self._numbers]
            category_sq_dist = np.zeros((len(batch), len(ref_points)))
            for column in range(len(self.heights)):
                mismatch = (
                    batch[:, self._numbers + column, None] != ref_categories[column]
                )
                category_sq_dist += mismatch * (
                    batch[:, self.width + column, None]
                    + ref_categories[len(self.heights) + column]
                )
            scale = (
                np.square(query_numeric).sum(axis=1, keepdims=True)
                + ref_sq_norms
                + category_sq_dist
            )
            approx_sq_dist = scale - 2 * query_numeric @ ref_numeric.T
            error = _ROUNDING_TOLERANCE * scale
            query_indices, ref_indices = np.nonzero(
                ~(
                    approx_sq_dist - error
                    > (approx_sq_dist + error).min(axis=1, keepdims=True)
                )
            )
            exact_dist = np.sqrt(
                np.square(ref_numeric[ref_indices] - query_numeric[query_indices]).sum(
                    axis=1
                )
                + category_sq_dist[query_indices, ref_indices]
            )
            best = np.lexsort((exact_dist, query_indices))[
                np.searchsorted(query_indices, np.arange(len(batch)))
            ]
            nearest[start : start + batch_size], dist[start : start + batch_size] = (
                ref_indices[best],
                exact_dist[best],
            )
        return nearest, dist


def _build_regions_from_sample(
    reference_df: DataFrame, space: _MetricSpace, block_rows: int
) -> RegionSplitter:
    fraction = min(
        1.0,
        _SAMPLE_ROWS_PER_REGION / block_rows,
        _MAX_SAMPLE_ENTRIES / space.width / max(reference_df.count(), 1),
    )
    _, places = space.places(
        reference_df.sample(fraction, seed=0)
        .select("kind", feature_arrays(space.spec))
        .toArrow()
    )
    return RegionSplitter(places, _SAMPLE_ROWS_PER_REGION, space.heights)


def _index_reference_rows(
    space: _MetricSpace,
    regions: RegionSplitter,
    block_rows: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Chunk reference rows by cell, deduplicating coordinates per cell and buffered batch (keeping the lowest key)."""

    def iter_chunks(
        table: pa.Table, places: np.ndarray
    ) -> Iterator[tuple[dict, np.ndarray]]:
        order = _argsort_by_key(table)
        kinds = table["kind"].combine_chunks().dictionary_encode()
        for code, kind in enumerate(kinds.dictionary.to_pylist()):
            kind_indices = order[kinds.indices.to_numpy()[order] == code]
            for region, row_indices in regions.divide(places[kind_indices]):
                row_indices = kind_indices[row_indices]
                _, unique_indices = np.unique(
                    places[row_indices].view(f"V{space.width * 8}"), return_index=True
                )
                for chunk, chunk_indices in _build_chunks(
                    kind, region, places, row_indices[unique_indices], block_rows
                ):
                    yield chunk | _summarize_points(
                        space.with_heights(places[chunk_indices])
                    ), chunk_indices

    for table, places in map(
        space.places, _buffer_batches(batches, _INDEX_BATCH_ENTRIES // space.width)
    ):
        yield from _chunks_to_batches(
            iter_chunks(table, places), keys=table["id"], labels=table["label"]
        )


def _summarize_points(points: np.ndarray) -> dict[str, np.ndarray]:
    """Return the bounding box of the points and their representative, the point nearest their mean."""
    representative = points[np.abs(points - points.mean(axis=0)).sum(axis=1).argmin()]
    return dict(
        zip(
            _CELL_SUMMARY_COLUMNS,
            (points.min(axis=0), points.max(axis=0), representative),
        )
    )


def _collect_cell_summaries(ref_chunks_df: DataFrame) -> pa.Table:
    """Collect each cell's ``size``, bounding box and representative. The sample bounds the cell count per kind."""
    representative = F.max(F.struct("size", "parcel", "col.typical"))["typical"].alias(
        "typical"
    )
    dimensions = F.sort_array(F.collect_list(F.struct("pos", *_CELL_SUMMARY_COLUMNS)))
    return (
        ref_chunks_df.select(
            *_CELL_KEYS,
            "size",
            *_CELL_SUMMARY_COLUMNS,
            F.xxhash64("typical").alias("parcel"),
        )
        .select(
            *_CELL_KEYS,
            "size",
            "parcel",
            F.posexplode(F.arrays_zip(*_CELL_SUMMARY_COLUMNS)),
        )
        .groupBy(*_CELL_KEYS, "pos")
        .agg(
            F.sum("size").alias("size"),
            F.min("col.low").alias("low"),
            F.max("col.high").alias("high"),
            representative,
        )
        .groupBy(_CELL_KEYS)
        .agg(
            F.max("size").alias("size"),
            *(dimensions[name].alias(name) for name in _CELL_SUMMARY_COLUMNS),
        )
        .toArrow()
    )


def _init_queries(
    space: _MetricSpace, kinds: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for table, places in map(space.places, map(pa.table, batches)):
        for kind in kinds:
            initial_matches = {
                "id": table["id"],
                "kind": pa.repeat(kind, len(table)),
                "dist": np.full(len(table), np.inf),
            }
            yield from _to_query_table(pa.table(initial_matches), places).to_batches()


def _to_query_table(found: pa.Table, places: np.ndarray) -> pa.Table:
    coordinates = pa.ListArray.from_arrays(
        np.arange(len(places) + 1, dtype=np.int32) * places.shape[1], places.ravel()
    )
    return pa.table(
        {
            "id": found["id"],
            "kind": found["kind"],
            "place": coordinates,
            "reach": found["dist"],
        }
    )


def _route_queries(
    space: _MetricSpace,
    cells: pa.Table,
    choose: Callable,
    block_rows: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Route queries in chunks to the cells of the same kind that ``choose`` selects."""
    kinds = cells["kind"].to_numpy()
    regions = cells["region"].to_numpy()
    cell_summaries = np.array(
        list(zip(*(cells[name].to_numpy() for name in _CELL_SUMMARY_COLUMNS)))
    )

    def iter_chunks(queries: pa.Table) -> Iterator[tuple[dict, np.ndarray]]:
        places = pc.list_flatten(queries["place"]).to_numpy().reshape(-1, space.width)
        for kind in queries["kind"].unique().to_pylist():
            query_indices = np.flatnonzero(queries["kind"].to_numpy() == kind)
            cell_mask = kinds == kind
            points = space.with_heights(places[query_indices])
            radii = queries["reach"].to_numpy()[query_indices]
            for region, query_mask in zip(
                regions[cell_mask],
                choose(space, points, radii, cell_summaries[cell_mask]),
            ):
                yield from _build_chunks(
                    kind, region, places, query_indices[query_mask], block_rows
                )

    for queries in _buffer_batches(batches, _QUERIES_PER_BATCH):
        yield from _chunks_to_batches(
            iter_chunks(queries), keys=queries["id"], reaches=queries["reach"]
        )


def _select_by_nearest_representative(
    space: _MetricSpace, points: np.ndarray, _: np.ndarray, outlines: np.ndarray
) -> Iterator[np.ndarray]:
    """Return one mask per cell, selecting the points whose nearest representative belongs to that cell."""
    nearest_cells, _ = space.nearest(
        points, outlines[:, _CELL_SUMMARY_COLUMNS.index("typical")]
    )
    return (nearest_cells == cell_index for cell_index in range(len(outlines)))


def _select_within_radius(
    space: _MetricSpace, points: np.ndarray, reaches: np.ndarray, outlines: np.ndarray
) -> Iterator[np.ndarray]:
    """Return one mask per cell, selecting the points whose search radius (``reaches``) overlaps its bounding box."""
    return (~(space.to_box(points, low, high) > reaches) for low, high, _ in outlines)


def _block_nested_loop_join(
    query_chunks_df: DataFrame,
    ref_chunks_df: DataFrame,
    cells: pa.Table,
    block_rows: int,
    process_tile: Callable,
    schema: str,
) -> DataFrame:
    """Apply ``process_tile`` to every pair of query block and reference block within each cell."""
    query_counts = (
        query_chunks_df.groupBy(_CELL_KEYS)
        .agg(F.sum("size").alias("visitors"))
        .toArrow()
    )
    cell_sizes = query_counts.join(
        cells.select([*_CELL_KEYS, "size"]), _CELL_KEYS, join_type="inner"
    ).combine_chunks()
    block_counts = F.ceil(F.col("visitors") / block_rows).alias("rows"), F.ceil(
        F.col("size") / block_rows
    ).alias("columns")

    def with_block_counts(df: DataFrame) -> DataFrame:
        block_counts_df = df.sparkSession.createDataFrame(cell_sizes).select(
            *_CELL_KEYS, *block_counts
        )
        return df.join(F.broadcast(block_counts_df), _CELL_KEYS)

    query_blocks_df = with_block_counts(query_chunks_df).select(
        "*", _hash_to_block("rows"), _explode_blocks("columns")
    )
    ref_blocks_df = with_block_counts(
        ref_chunks_df.drop(*_CELL_SUMMARY_COLUMNS)
    ).select("*", _explode_blocks("rows"), _hash_to_block("columns"))
    tile_keys = [*_CELL_KEYS, "block_of_rows", "block_of_columns"]
    return (
        query_blocks_df.groupBy(tile_keys)
        .cogroup(ref_blocks_df.groupBy(tile_keys))
        .applyInArrow(process_tile, schema)
    )


def _hash_to_block(block_count_col: str) -> Column:
    return F.pmod(F.xxhash64("keys", "places"), F.col(block_count_col)).alias(
        f"block_of_{block_count_col}"
    )


def _explode_blocks(block_count_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(block_count_col) - 1)).alias(
        f"block_of_{block_count_col}"
    )


def _search_tile(
    space: _MetricSpace, query_chunks: pa.Table, ref_chunks: pa.Table
) -> tuple[pa.Table, np.ndarray]:
    """Return each query's nearest neighbor within its search radius, if any, and the matched queries' coordinates."""
    ref_rows = pa.table(
        {
            "id": pc.list_flatten(ref_chunks["keys"]),
            "label": pc.list_flatten(ref_chunks["labels"]),
        }
    )
    order = _argsort_by_key(ref_rows)
    query_coords = space.unpacked(query_chunks)
    dist = pc.list_flatten(query_chunks["reaches"]).to_numpy().copy()
    nearest = np.full(len(query_coords), len(ref_rows))
    if len(query_coords) and len(ref_rows):
        points = space.with_heights(query_coords)
        ref_coords = space.unpacked(ref_chunks)[order]
        part_rows = (
            _PART_ROWS if len(query_coords) > _SMALL_QUERY_COUNT else len(ref_rows)
        )
        for part_indices in RegionSplitter(
            ref_coords, part_rows, space.heights
        ).members:
            part = space.with_heights(ref_coords[part_indices])
            in_range = np.flatnonzero(
                ~(space.to_box(points, part.min(axis=0), part.max(axis=0)) > dist)
            )
            part_nearest, part_dist = space.nearest(points[in_range], part)
            is_better = (part_dist < dist[in_range]) | (
                (part_dist == dist[in_range])
                & (part_indices[part_nearest] < nearest[in_range])
            )
            nearest[in_range[is_better]], dist[in_range[is_better]] = (
                part_indices[part_nearest[is_better]],
                part_dist[is_better],
            )
    matched = np.flatnonzero(nearest < len(ref_rows))
    neighbors = ref_rows.take(order[nearest[matched]])
    ids = pc.list_flatten(query_chunks["keys"]).take(matched)
    kinds = query_chunks["kind"].take(np.zeros_like(matched))
    matches = {
        "id": ids,
        "kind": kinds,
        "precedent": neighbors["id"],
        "label": neighbors["label"],
        "dist": dist[matched],
    }
    return pa.table(matches), query_coords[matched]


def _argsort_by_key(table: pa.Table) -> np.ndarray:
    order = pc.sort_indices(
        table, [("id", "ascending"), ("label", "ascending")], null_placement="at_start"
    )
    return order.to_numpy().astype(np.intp)


def _buffer_batches(
    batches: Iterator[pa.RecordBatch], min_rows: int
) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= min_rows:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _build_chunks(
    kind: str, region: int, places: np.ndarray, row_indices: np.ndarray, block_rows: int
) -> Iterator[tuple[dict, np.ndarray]]:
    """Split the rows routed to one cell into compressed chunks, yielding each with its row indices."""
    chunk_size = max(1, block_rows // _CHUNKS_PER_BLOCK)
    for start in range(0, len(row_indices), chunk_size):
        chunk_indices = row_indices[start : start + chunk_size]
        compressed = pa.compress(places[chunk_indices].tobytes(), "zstd", asbytes=True)
        yield {
            "kind": kind,
            "region": region,
            "size": len(chunk_indices),
            "places": compressed,
        }, chunk_indices


def _chunks_to_batches(
    chunks: Iterable[tuple[dict, np.ndarray]], **columns: pa.ChunkedArray
) -> Iterator[pa.RecordBatch]:
    """Convert each chunk to an Arrow row, inserting its values from each of ``columns`` as a list after ``places``."""
    values = {name: column.combine_chunks() for name, column in columns.items()}
    for chunk_batch in batched(chunks, _CHUNKS_PER_BATCH):
        records, row_indices = zip(*chunk_batch)
        batch = pa.RecordBatch.from_pylist(records)
        offsets = np.cumsum([0, *map(len, row_indices)], dtype=np.int32)
        for position, name in enumerate(
            values, start=batch.column_names.index("places") + 1
        ):
            list_array = pa.ListArray.from_arrays(
                offsets, values[name].take(np.concatenate(row_indices))
            )
            batch = batch.add_column(position, name, list_array)
        yield batch
