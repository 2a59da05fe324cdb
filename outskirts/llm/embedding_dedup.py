"""Near-duplicate embedding detection with an exact, pivot-partitioned range join (Das Sarma, He and Chaudhuri, 2014).

For unit vectors, a cosine similarity threshold is equivalent to a Euclidean radius. Each vector is assigned to the
Voronoi cell of its nearest pivot and replicated to every other cell where the triangle inequality cannot rule out a
match. Cells are then joined independently, and every pair within the radius is found exactly once. Pruning depends
on the data: for high-dimensional vectors with no cluster structure, any exact method has to compare most pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outskirts.errors import ConfigurationError
from outskirts.llm.batches import Batches, sizes_to_offsets, offsets_to_row_indices
from outskirts.llm.components import UnionFind, connected_components
from outskirts.llm.ids import deduplicate_by_id
from outskirts.llm.work import materialize

MIN_PIVOTS, MAX_PIVOTS = 8, 4096

# Join roles: 0 (resident) is the left side in the home cell, 1 is the right side in the home cell,
# and 2 (guest) is a right-side replica in another cell.
_RESIDENT, _GUEST = 0, 2
_ROUNDING_TOLERANCE = 1e-7
_ROWS_PER_BATCH = 256


def find_embedding_duplicates(
    vectors_df: DataFrame, min_cosine: float = 0.95, block_rows: int = 8192
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    Returns one row per ``vec_id`` with ``n_links``, ``component_id`` (the smallest id in the component) and ``kept``.

    Two rows are linked if the double-precision cosine similarity of their ``embedding`` is at least ``min_cosine``.
    Vectors that are null, empty or all zero, or contain a null or non-finite value, are never linked, nor are
    vectors of different dimensions. Identical vectors are deduplicated before the join. Cells larger than
    ``block_rows`` are split into blocks. For duplicate ids, the row whose vector sorts last is used. Rows with a
    null id are dropped, other columns are ignored, and empty input returns no rows.
    """
    if not -1 <= min_cosine <= 1:
        raise ConfigurationError("a cosine lies between -1 and 1")
    is_valid = F.forall("embedding", lambda x: F.abs(x) < math.inf) & F.exists(
        "embedding", lambda x: x != 0
    )
    digest = F.struct(
        F.xxhash64("embedding").alias("high"),
        F.xxhash64(F.lit(0), "embedding").alias("low"),
    )
    df = deduplicate_by_id(
        vectors_df.select(F.col("vec_id").cast("long"), "embedding"),
        "vec_id",
        "embedding",
    )
    df = df.withColumn("digest", F.when(is_valid, digest))
    distinct_df = materialize(
        df.dropna(subset="digest")
        .groupBy("digest")
        .agg(
            F.min("vec_id").alias("id"),
            F.count("*").alias("copies"),
            F.first("embedding").alias("embedding"),
        ),
        "distinct-vectors",
    )
    matches_df = materialize(
        _range_join(distinct_df.drop("digest"), min_cosine, block_rows), "vector-links"
    )
    components_df = connected_components(
        matches_df.filter("component < id").select("id", "component").distinct()
    )
    linked_df = materialize(
        distinct_df.join(
            matches_df.groupBy("id").agg(F.sum("partners").alias("partners")),
            "id",
            "left",
        )
        .join(components_df, "id", "left")
        .select(
            "digest",
            (F.coalesce("partners", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
        .filter("n_links > 0"),
        "linked-vectors",
    )
    component_id = F.coalesce("component_id", "vec_id")
    return df.join(linked_df, "digest", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == F.col("vec_id")).alias("kept"),
    )


def assign_voronoi_cells(
    points: np.ndarray, pivots: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's home cell and a boolean mask of the other cells it must be replicated to.

    The segment from x, with pivot p, to a match with pivot q crosses the hyperplane bisecting p and q, so one of
    the two points is within half the radius of that hyperplane. Only that point needs to be replicated. If it is x,
    the triangle inequality gives d(x, q) <= d(x, p) + radius, and the distance to the hyperplane tightens that bound.
    """
    sq_dists = _squared_distances(points, pivots)
    home = sq_dists.argmin(axis=1)[:, None]
    home_sq_dist = np.take_along_axis(sq_dists, home, axis=1)
    near_pivot = (
        np.sqrt(sq_dists) <= np.sqrt(home_sq_dist) + radius + _ROUNDING_TOLERANCE
    )
    near_plane = (
        sq_dists - home_sq_dist
        <= radius * np.sqrt(_squared_distances(pivots[home[:, 0]], pivots))
        + _ROUNDING_TOLERANCE
    )
    return home[:, 0], near_pivot & near_plane & (home != np.arange(len(pivots)))


def _range_join(
    distinct_df: DataFrame, min_cosine: float, block_rows: int
) -> DataFrame:
    """Return each tile's matched vectors with their match count (``partners``) and tile-local component id."""
    radius = math.sqrt(2 - 2 * min_cosine) + _ROUNDING_TOLERANCE
    pivots = distinct_df.sparkSession.sparkContext.broadcast(
        _choose_pivots(distinct_df, radius, block_rows)
    )

    def assign_cells(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_BATCH):
                chunk = batch.slice(start, _ROWS_PER_BATCH)
                home, replica_mask = assign_voronoi_cells(
                    _to_unit_vectors(chunk["embedding"], pivots.value.shape[1]),
                    pivots.value,
                    radius,
                )
                replicas = pa.ListArray.from_arrays(
                    sizes_to_offsets(replica_mask.sum(axis=1)),
                    replica_mask.nonzero()[1],
                )
                yield chunk.append_column("home", pa.array(home)).append_column(
                    "visited", replicas
                )

    def join_tile(tile: pa.Table) -> pa.Table:
        return _join_tile(tile, min_cosine)

    embedding_type = distinct_df.schema["embedding"].dataType.simpleString()
    schema = f"id long, copies long, embedding {embedding_type}, home long, visited array<long>"
    assigned_df = materialize(
        distinct_df.mapInArrow(assign_cells, schema), "placed-vectors"
    )
    roles_df = assigned_df.select(
        "*",
        F.posexplode(F.concat(F.array("home", "home"), "visited")).alias(
            "role", "cell"
        ),
    )
    is_left = F.col("role") == _RESIDENT
    block_counts_df = roles_df.groupBy("cell").agg(
        F.ceil(F.count_if(is_left) / block_rows).alias("rows"),
        F.ceil(F.count_if(~is_left) / block_rows).alias("columns"),
    )
    return (
        roles_df.join(F.broadcast(block_counts_df.filter("rows > 0")), "cell")
        .withColumn("row", _explode_block_ids(is_left, "rows"))
        .withColumn("column", _explode_block_ids(~is_left, "columns"))
        .withColumns(
            {
                "role": F.least("role", F.lit(_GUEST)),
                "visited": F.when(is_left, F.col("visited")),
            }
        )
        .select(
            "cell",
            "row",
            "column",
            "id",
            "copies",
            "role",
            "home",
            "visited",
            "embedding",
        )
        .groupBy("cell", "row", "column", F.size("embedding"))
        .applyInArrow(join_tile, "id long, partners long, component long")
    )


def _explode_block_ids(use_single_block: Column, num_blocks_col: str) -> Column:
    hashed_block = F.array(F.pmod(F.xxhash64("id"), F.col(num_blocks_col)))
    return F.explode(
        F.when(use_single_block, hashed_block).otherwise(
            F.sequence(F.lit(0), F.col(num_blocks_col) - 1)
        )
    )


def _choose_pivots(
    distinct_df: DataFrame, radius: float, block_rows: int
) -> np.ndarray:
    """Sample pivots deterministically, about one per ``block_rows / 2`` vectors.

    Pivots within twice the radius of an earlier one are dropped because they would not improve pruning.
    """
    num_rows = distinct_df.count()
    num_pivots = min(max(2 * num_rows // block_rows, MIN_PIVOTS), MAX_PIVOTS)
    bucket = F.pmod(F.xxhash64("id"), F.lit(max(num_rows, 1)))
    sample = (
        distinct_df.filter(bucket < 4 * num_pivots)
        .orderBy(bucket, "id")
        .limit(num_pivots)
        .select("embedding")
        .toArrow()
    )
    if not len(sample):
        return np.zeros((1, 1))
    points = _to_unit_vectors(sample["embedding"].combine_chunks())
    too_close = np.tril(_squared_distances(points, points) < 4 * radius**2, -1).any(
        axis=1
    )
    return points[~too_close]


def _join_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    ids, copies, roles = (tile[name].to_numpy() for name in ("id", "copies", "role"))
    values = _to_scaled_matrix(tile["embedding"].combine_chunks())
    norms = np.linalg.norm(values, axis=1)
    left_rows = np.flatnonzero(roles == _RESIDENT)
    right_rows = np.flatnonzero(roles != _RESIDENT)
    right_unit_vectors = values[right_rows] / norms[right_rows, None]
    union_find = UnionFind(ids)
    match_counts = np.zeros(len(ids), np.int64)
    is_duplicate_pair = _build_duplicate_pair_check(tile)
    for start in range(0, len(left_rows), _ROWS_PER_BATCH):
        left_batch = left_rows[start : start + _ROWS_PER_BATCH]
        cosines = (
            values[left_batch] / norms[left_batch, None] @ right_unit_vectors.T
        ).ravel()
        candidates = np.flatnonzero(cosines >= min_cosine - _ROUNDING_TOLERANCE)
        left = left_batch[candidates // len(right_rows)]
        right = right_rows[candidates % len(right_rows)]
        is_match = np.where(
            roles[right] == _GUEST,
            ~is_duplicate_pair(left, right),
            ids[left] < ids[right],
        )
        # Matrix product rounding varies between tiles, so recompute the cosine directly near the threshold.
        for pair in np.flatnonzero(
            is_match & (cosines[candidates] < min_cosine + _ROUNDING_TOLERANCE)
        ):
            i, j = left[pair], right[pair]
            is_match[pair] = (
                math.fsum(values[i] * values[j]) / (norms[i] * norms[j]) >= min_cosine
            )
        left, right = left[is_match], right[is_match]
        np.add.at(match_counts, left, copies[right])
        np.add.at(match_counts, right, copies[left])
        union_find.join(left, right)
    return pa.table(
        {"id": ids, "partners": match_counts, "component": union_find.components()}
    ).filter(match_counts > 0)


def _build_duplicate_pair_check(
    tile: pa.Table,
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Build a predicate that flags pairs already counted in the right vector's lower-numbered home cell."""
    home_cells = tile["home"].to_numpy()
    replicas = tile["visited"].combine_chunks()
    replica_keys = (
        replicas.value_parent_indices().to_numpy() * MAX_PIVOTS
        + replicas.flatten().to_numpy()
    )

    def is_duplicate_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        mask = home_cells[right] < home_cells[left]
        mask[mask] = np.isin(
            left[mask] * MAX_PIVOTS + home_cells[right[mask]], replica_keys
        )
        return mask

    return is_duplicate_pair


def _to_scaled_matrix(embeddings: pa.Array) -> np.ndarray:
    """Convert embeddings to a zero-padded matrix with each row scaled by a power of two.

    The scaling is exact and prevents overflow or underflow when the values are squared.
    """
    sizes = embeddings.value_lengths().to_numpy()
    offsets = sizes_to_offsets(sizes)
    values = np.zeros((len(sizes), sizes.max()))
    row_indices = offsets_to_row_indices(offsets)
    values[row_indices, np.arange(len(row_indices)) - offsets[row_indices]] = (
        embeddings.flatten().to_numpy()
    )
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def _to_unit_vectors(embeddings: pa.Array, width: int | None = None) -> np.ndarray:
    """L2-normalize embeddings, then pad or truncate them to ``width``.

    Truncation never increases a distance, so the pruning bounds still hold.
    """
    values = _to_scaled_matrix(embeddings)
    values /= np.linalg.norm(values, axis=1, keepdims=True)
    return (
        values
        if width is None
        else np.pad(values[:, :width], [(0, 0), (0, max(width - values.shape[1], 0))])
    )


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T
    ).clip(min=0)
