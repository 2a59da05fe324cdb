"""Detect benchmark passages in training documents using spaced seeds, allowing for word substitutions.

A seed is the hash of a window of words under a mask that ignores some positions. For any placement of the allowed
substitutions, at least one mask ignores them all, so there are no false negatives. Document seeds are joined with
benchmark seeds, and each candidate window is then verified word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from outskirts.errors import ConfigurationError
from outskirts.llm.batches import (
    Batches,
    map_text_batches,
    sizes_to_offsets,
    offsets_to_row_indices,
    slice_text_batches,
)
from outskirts.llm.words import odd_multipliers, split_normalized_words
from outskirts.llm.work import build_id_lookup, materialize

# Cap the Bloom filter of benchmark seeds at 2^28 bits (32 MB).
MAX_FILTER_BITS_LOG2 = 28
_FILTER_BITS_PER_SEED = 128
_FILTER_SHIFTS = (36, 24, 12, 0)
_SLICE_BYTES = 1 << 20
_WINDOW_SCHEMA = "id long, start long, words array<long>, seeds array<long>"


@dataclass(frozen=True)
class OverlapRule:
    """A document overlaps an item if ``window`` consecutive words match with at most ``substitutions`` mismatches.

    Shorter items must match over their full length, with proportionally fewer substitutions. Items with fewer than
    ``min_words`` words never match, as they are too likely to occur by chance.
    """

    window: int = 13
    substitutions: int = 2
    min_words: int = 8

    def __post_init__(self) -> None:
        if not (
            0 <= 2 * self.substitutions < self.window
            and 2 <= self.min_words <= self.window
        ):
            raise ConfigurationError(
                "most words of a window must agree, and min_words must be from 2 to window"
            )

    def masks(self, width: int) -> np.ndarray:
        """Return a boolean matrix with one row per mask, true at the positions included in the seed.

        For k substitutions, positions are assigned round-robin to k + 2 classes and each mask selects two of them.
        The substitutions affect at most k classes, so at least one mask is unaffected.
        """
        n_classes = width * self.substitutions // self.window + 2
        return np.array(
            [
                np.isin(np.arange(width) % n_classes, pair)
                for pair in combinations(range(n_classes), 2)
            ]
        )


class _SeedBloomFilter(NamedTuple):
    """A Bloom filter that accepts every benchmark seed and drops nearly all other seeds before the shuffle."""

    bits: np.ndarray

    def passing(self, seeds: np.ndarray) -> np.ndarray:
        """Return the indices of the seeds that may be in the benchmark."""
        indices = None
        for shift in _FILTER_SHIFTS:
            bit_index = (seeds >> shift) & (8 * len(self.bits) - 1)
            hits = np.flatnonzero(
                (self.bits.take(bit_index >> 3) >> (bit_index.astype(np.uint8) & 7)) & 1
                == 1
            )
            seeds = seeds[hits]
            indices = hits if indices is None else indices[hits]
        return indices


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Find the passages in ``docs`` (``doc_id``, ``text``) that overlap ``benchmark`` (``item_id``, ``text``).

    Returns ``doc_id``, ``item_id``, the zero-based word range [``start``, ``stop``), and whether the match is
    ``exact`` (no substitutions). Words are case-insensitive alphanumeric runs. A window shared by several items is
    reported for each of them. Rows with a null id or text never match, duplicate rows count once, and other columns
    are ignored. The benchmark can be any size, since only its size-capped Bloom filter is broadcast.
    """
    windows = _build_benchmark_windows(benchmark, rule)
    window_items = materialize(
        windows.select("item_words", "item_id").distinct(), "window-items"
    )
    return _merge_windows(
        materialize(
            _find_verified_matches(docs, windows, rule).distinct(), "verified-hits"
        )
        .join(window_items, "item_words")
        .groupBy(
            "doc_id",
            "item_id",
            "start",
            (F.col("start") + F.size("item_words")).alias("stop"),
        )
        .agg(F.bool_or("exact").alias("exact"))
    )


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return one row per ``doc_id`` with a ``contaminated`` flag, the matched ``item_ids`` and the ``overlaps``.

    Null and empty texts are never flagged, and an empty benchmark flags nothing. Rows with a null id are dropped.
    Texts are never truncated, duplicate rows count once, and empty input returns no rows.
    """
    overlap = F.struct("start", "stop", "item_id", "exact")
    matches = find_overlaps(docs, benchmark, rule).select(
        "doc_id", "item_id", overlap.alias("overlap")
    )
    all_doc_ids = docs.select(F.col("doc_id").cast("long")).dropna()
    return (
        all_doc_ids.unionByName(matches, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            (F.count("item_id") > 0).alias("contaminated"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            F.sort_array(F.collect_list("overlap")).alias("overlaps"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return the rows of ``docs`` with no overlap, unchanged. Rows with a null id cannot be checked and are dropped."""
    matches = _find_verified_matches(
        docs, _build_benchmark_windows(benchmark, rule), rule
    )
    contaminated_ids = build_id_lookup(
        matches.select("doc_id").distinct(), "contaminated"
    )
    return docs.filter(F.col("doc_id").isNotNull()).join(
        contaminated_ids, "doc_id", "anti"
    )


def _build_benchmark_windows(benchmark: DataFrame, rule: OverlapRule) -> DataFrame:
    """Return one row per sliding window of each item: ``item_id``, ``item_words`` (word hashes) and ``seeds``."""
    items = benchmark.select(F.col("item_id").cast("long").alias("id"), "text").dropna()
    windows = map_text_batches(
        items, lambda batches: _generate_item_windows(batches, rule), _WINDOW_SCHEMA
    )
    return windows.select(
        F.col("id").alias("item_id"), F.col("words").alias("item_words"), "seeds"
    )


def _find_verified_matches(
    docs: DataFrame, windows: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Find the document positions matching any of ``windows``. Cost is independent of how many items share a window."""
    benchmark_seeds = materialize(
        windows.select("item_words", F.explode("seeds").alias("seed")).distinct(),
        "benchmark-seeds",
    )
    n_seeds, widths = benchmark_seeds.agg(
        F.count("*"), F.collect_set(F.size("item_words"))
    ).first()
    bloom_bits = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter_bits(benchmark_seeds, n_seeds)
    )

    def find_candidates(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, size=_SLICE_BYTES):
            words = split_normalized_words(batch["text"])
            hashes = words.hashes()
            for width in widths:
                seeds = _compute_seeds(hashes, rule.masks(width))
                starts = np.unique(
                    np.concatenate(
                        [
                            _SeedBloomFilter(bloom_bits.value).passing(row)
                            for row in seeds
                        ]
                    )
                )
                yield _windows(batch["id"], hashes, words.offsets, seeds, starts, width)

    candidates = (
        map_text_batches(
            docs.select(F.col("doc_id").cast("long").alias("id"), "text").dropna(),
            find_candidates,
            _WINDOW_SCHEMA,
        )
        .select(
            F.col("id").alias("doc_id"),
            "start",
            "words",
            F.explode("seeds").alias("seed"),
        )
        .join(benchmark_seeds, "seed")
    )
    hamming_distance = F.size(
        F.array_remove(F.zip_with("words", "item_words", lambda x, y: x == y), True)
    )
    return (
        candidates.withColumn("differing", hamming_distance)
        .filter(
            F.col("differing") * rule.window <= F.size("words") * rule.substitutions
        )
        .select(
            "doc_id", "start", "item_words", (F.col("differing") == 0).alias("exact")
        )
    )


def _compute_seeds(hashes: np.ndarray, masks: np.ndarray) -> np.ndarray:
    """Compute the seed for each mask and window start position."""
    width = masks.shape[1]
    n_windows = max(len(hashes) - width + 1, 0)
    seeds = np.zeros((len(masks), n_windows), np.uint64)
    for position, multiplier in enumerate(odd_multipliers(width, seed=width)):
        term = hashes[position : position + n_windows] * multiplier
        for mask_index in np.flatnonzero(masks[:, position]):
            seeds[mask_index] += term
    return seeds.view(np.int64)


def _windows(
    ids: pa.Array,
    hashes: np.ndarray,
    offsets: np.ndarray,
    seeds: np.ndarray,
    starts: np.ndarray,
    width: int,
) -> pa.RecordBatch:
    """Return the windows at ``starts`` that do not cross a text boundary."""
    row_indices = np.searchsorted(offsets, starts, side="right") - 1
    in_bounds = starts + width <= offsets[row_indices + 1]
    starts = starts[in_bounds]
    row_indices = row_indices[in_bounds]
    return pa.record_batch(
        {
            "id": ids.take(row_indices),
            "start": starts - offsets[row_indices],
            "words": _matrix_to_list_array(
                hashes.view(np.int64)[starts[:, None] + np.arange(width)]
            ),
            "seeds": _matrix_to_list_array(seeds[:, starts].T),
        }
    )


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        sizes_to_offsets(np.full(len(matrix), matrix.shape[1])), matrix.ravel()
    )


def _generate_item_windows(
    batches: Batches, rule: OverlapRule
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, size=_SLICE_BYTES):
        words = split_normalized_words(batch["text"])
        hashes = words.hashes()
        widths = np.minimum(np.diff(words.offsets), rule.window)
        for width in np.unique(widths[widths >= rule.min_words]).tolist():
            starts = np.flatnonzero(
                widths[offsets_to_row_indices(words.offsets)] == width
            )
            yield _windows(
                batch["id"],
                hashes,
                words.offsets,
                _compute_seeds(hashes, rule.masks(width)),
                starts,
                width,
            )


def _build_bloom_filter_bits(benchmark_seeds: DataFrame, n_seeds: int) -> np.ndarray:
    n_bits = 1 << min(
        (_FILTER_BITS_PER_SEED * max(n_seeds, 1)).bit_length(), MAX_FILTER_BITS_LOG2
    )
    bit_index = F.explode(
        F.array(
            *(
                F.shiftright("seed", shift).bitwiseAND(n_bits - 1)
                for shift in _FILTER_SHIFTS
            )
        )
    )
    cells = (
        benchmark_seeds.select(bit_index.alias("bit"))
        .groupBy(F.shiftright("bit", 6).alias("cell"))
        .agg(F.bit_or(F.expr("shiftleft(1L, int(bit % 64))")).alias("value"))
        .toArrow()
    )
    bitset = np.zeros(n_bits // 64, "<i8")
    bitset[cells["cell"].to_numpy()] = cells["value"].to_numpy()
    return bitset.view(np.uint8)


def _merge_windows(windows: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent windows per document and item. Group size is bounded by the document length."""
    window_spec = Window.partitionBy("doc_id", "item_id").orderBy("start")
    is_passage_start = F.coalesce(
        F.col("start") > F.lag("stop").over(window_spec), F.lit(True)
    )
    return (
        windows.withColumn("begins", is_passage_start.cast("int"))
        .withColumn("passage", F.sum("begins").over(window_spec))
        .groupBy("doc_id", "item_id", "passage")
        .agg(
            F.min("start").alias("start"),
            F.max("stop").alias("stop"),
            F.bool_and("exact").alias("exact"),
        )
        .drop("passage")
    )
