"""Near-duplicate document detection using min-max hashing (Ji, Li, Yan, Tian and Zhang, 2013).

Under a random permutation, the probability that two sets share a minimum equals their Jaccard similarity, and the
same holds for the maximum. Keeping both gives two unbiased signature values per permutation. Because they come from
different elements, their mean has lower variance than that of two minima. LSH banding generates candidate pairs,
and every match is then verified against the full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outskirts.errors import ConfigurationError
from outskirts.llm.batches import (
    Batches,
    from_binary,
    map_text_batches,
    sizes_to_offsets,
    offsets_to_row_indices,
    slice_text_batches,
    to_binary,
)
from outskirts.llm.buckets import BlockLimit, find_bucket_components
from outskirts.llm.components import UnionFind
from outskirts.llm.ids import deduplicate_by_id
from outskirts.llm.words import odd_multipliers, split_words
from outskirts.llm.work import build_id_lookup, materialize

_SIGNATURE_SCHEMA = "doc_id long, n_shingles long, digest binary, bands array<long>"
_SHINGLE_BYTES = 8
_SHINGLES_PER_BATCH = 4096


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    Documents match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least
    ``percent`` / 100. The band count is chosen so the false negative rate at the threshold is at most ``miss_rate``.
    """

    shingle_words: int = 5
    percent: int = 80
    band_rows: int = 6
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.band_rows) < 1 or not (
            0 < self.percent <= 100 and 0 < self.miss_rate < 1
        ):
            raise ConfigurationError(
                "sizes must be positive, percent at most 100, and miss_rate between 0 and 1"
            )

    @property
    def permutations(self) -> int:
        """Number of permutations required. Every ``band_rows`` of them yield one band of minima and one of maxima."""
        band_miss = 1 - (self.percent / 100) ** self.band_rows
        return self.band_rows * (
            math.ceil(math.log(self.miss_rate, band_miss) / 2) if band_miss else 1
        )


def near_duplicates(
    docs: DataFrame,
    similarity: MinHashConfig = MinHashConfig(),
    limit: BlockLimit = BlockLimit(),
) -> DataFrame:
    """Cluster near-duplicate documents and return one row per ``doc_id``.

    Each row also has ``n_shingles``, ``component_id`` (the smallest id in its connected component) and ``kept``.

    Text is ASCII-lowercased and split on ASCII whitespace. A text with fewer words than the shingle size forms a
    single shingle; one that is null or has no words matches nothing. Identical shingle sets are deduplicated before
    the search, so exact duplicates add no comparisons. Among rows with the same id, the one whose text sorts last
    is used. Rows with a null id are dropped, other columns are ignored, and empty input returns no rows. Texts are
    compared without truncation, and the similarity threshold is inclusive.
    """
    return _find_near_duplicates(
        deduplicate_by_id(docs.select("doc_id", "text")), similarity, limit
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return the row with the smallest id, unchanged, from each cluster found by ``near_duplicates``."""
    docs = deduplicate_by_id(docs)
    duplicate_ids = (
        _find_near_duplicates(docs, similarity, BlockLimit())
        .filter(~F.col("kept"))
        .select("doc_id")
    )
    return docs.join(
        build_id_lookup(duplicate_ids, "near-duplicates"), "doc_id", "anti"
    )


def _find_near_duplicates(
    docs: DataFrame, similarity: MinHashConfig, limit: BlockLimit
) -> DataFrame:
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    signatures = materialize(
        map_text_batches(
            texts, partial(_compute_signature_batches, similarity), _SIGNATURE_SCHEMA
        ),
        "signatures",
    )
    distinct_sets = materialize(
        signatures.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("id"),
            F.count("*").alias("copies"),
            F.first(F.col("n_shingles") * _SHINGLE_BYTES).alias("size"),
            F.first("bands").alias("bands"),
        ),
        "distinct-sets",
    )

    def load_shingle_payloads(ids: DataFrame) -> DataFrame:
        candidates = texts.join(build_id_lookup(ids, "candidates"), "id", "semi")
        return map_text_batches(
            candidates,
            partial(_build_shingle_payloads, similarity),
            "id long, payload binary",
        )

    postings = distinct_sets.select(
        F.explode("bands").alias("key"), "id", "size", F.lit(True).alias("indexed")
    )
    match = partial(_match_sets, similarity.percent)
    get_tokens = partial(_get_prefix_filter_tokens, similarity.percent)
    components = find_bucket_components(
        postings, load_shingle_payloads, match, get_tokens, limit
    )
    grouped_sets = materialize(
        distinct_sets.join(components, "id", "left")
        .filter((F.col("copies") > 1) | F.col("component").isNotNull())
        .select("digest", F.coalesce("component", "id").alias("component")),
        "grouped-sets",
    )
    return (
        signatures.join(grouped_sets, "digest", "left")
        .select(
            "doc_id",
            "n_shingles",
            F.coalesce("component", "doc_id").alias("component_id"),
        )
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )


def compute_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes as a flat array with per-text offsets."""
    words = split_words(pc.ascii_lower(texts))
    n_words = np.diff(words.offsets)
    n_padding = shingle_words - 1
    # Zero-pad each text so that one shorter than the shingle size is represented by a single shingle.
    padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], n_padding), 0)
    offsets = sizes_to_offsets(np.maximum(n_words - n_padding, n_words > 0))
    row_indices = offsets_to_row_indices(offsets)
    starts = (
        np.arange(len(row_indices))
        + (words.offsets + n_padding * np.arange(len(offsets)) - offsets)[row_indices]
    )
    hashes = sum(
        padded[starts + i] * factor
        for i, factor in enumerate(odd_multipliers(shingle_words, seed=1))
    )
    for start, stop in pairwise(offsets):
        hashes[start:stop].sort()
    duplicate_indices = (
        np.flatnonzero(
            (hashes[1:] == hashes[:-1]) & (row_indices[1:] == row_indices[:-1])
        )
        + 1
    )
    return np.delete(hashes, duplicate_indices), offsets - np.searchsorted(
        duplicate_indices, offsets
    )


def compute_min_max_signatures(
    hashes: np.ndarray, offsets: np.ndarray, permutations: int
) -> np.ndarray:
    """Return one signature per set: its minimum under each permutation, then its maxima. Empty sets get zeros."""
    non_empty = np.flatnonzero(np.diff(offsets))
    mixed = (
        (hashes ^ (hashes >> np.uint64(29))) * odd_multipliers(1, seed=2)
        >> np.uint64(32)
    ).astype(np.uint32)
    signatures = np.zeros((2, permutations, len(offsets) - 1), np.uint32)
    for i, random_bits in enumerate(odd_multipliers(permutations, seed=3).tolist()):
        # The multiplier is odd, so this is a permutation of the 32-bit integers.
        permuted = mixed * np.uint32(random_bits % (1 << 32)) + np.uint32(
            random_bits >> 32
        )
        signatures[0, i, non_empty] = np.minimum.reduceat(permuted, offsets[non_empty])
        signatures[1, i, non_empty] = np.maximum.reduceat(permuted, offsets[non_empty])
    return signatures.reshape(2 * permutations, -1).T


def _compute_signature_batches(
    similarity: MinHashConfig, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        hashes, offsets = compute_shingle_sets(batch["text"], similarity.shingle_words)
        signatures = compute_min_max_signatures(
            hashes, offsets, similarity.permutations
        )
        terms = signatures * odd_multipliers(signatures.shape[1], seed=4)
        bands = (
            terms.reshape(len(batch), -1, similarity.band_rows)
            .sum(axis=2)
            .view(np.int64)
        )
        digests = [
            xxhash.xxh3_128_digest(hashes[start:stop])
            for start, stop in pairwise(offsets)
        ]
        columns = {
            "doc_id": batch["id"],
            "n_shingles": np.diff(offsets),
            "digest": digests,
            "bands": list(bands),
        }
        yield pa.record_batch(columns)


def _build_shingle_payloads(
    similarity: MinHashConfig, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        payloads = to_binary(
            *compute_shingle_sets(batch["text"], similarity.shingle_words)
        )
        yield pa.record_batch({"id": batch["id"], "payload": payloads})


def _get_prefix_filter_tokens(percent: int, payload: bytes) -> tuple[np.ndarray, int]:
    shingles = np.frombuffer(payload, np.int64)
    return shingles, len(shingles) * (100 - percent) // 100


def _match_sets(
    percent: int, payloads: pa.Array, tiles: np.ndarray, forest: UnionFind
) -> None:
    hashes, offsets = from_binary(payloads, np.uint64)
    for start, stop in pairwise(tiles):
        if forest.apart(np.arange(start, stop), np.array([start])).any():
            tile_offsets = offsets[start : stop + 1]
            left, right = _find_similar_pairs(
                hashes[tile_offsets[0] : tile_offsets[-1]], tile_offsets, percent
            )
            forest.join(start + left, start + right)


def _find_similar_pairs(
    hashes: np.ndarray, offsets: np.ndarray, percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs of the sets in a tile that meet the Jaccard threshold.

    Intersection sizes are dot products of indicator vectors over the shingles that occur more than once.
    """
    sizes = np.diff(offsets)
    set_indices = offsets_to_row_indices(offsets)
    codes = pa.array(hashes).dictionary_encode().indices.to_numpy()
    is_shared = np.bincount(codes) > 1
    shared_mask = is_shared[codes]
    # Prune sets with too few shared shingles to reach the threshold.
    is_candidate = (
        100 * np.bincount(set_indices[shared_mask], minlength=len(sizes))
        >= percent * sizes
    )
    shared_mask &= is_candidate[set_indices]
    rows = (np.cumsum(is_candidate) - 1)[set_indices[shared_mask]]
    columns = (np.cumsum(is_shared) - 1)[codes[shared_mask]]
    candidates = np.flatnonzero(is_candidate)
    n_columns = columns.max(initial=-1) + 1
    overlaps = np.zeros((len(candidates), len(candidates)))
    for start in range(0, n_columns, _SHINGLES_PER_BATCH):
        in_batch = (columns >= start) & (columns < start + _SHINGLES_PER_BATCH)
        indicators = np.zeros(
            (len(candidates), min(_SHINGLES_PER_BATCH, n_columns - start)), np.float32
        )
        indicators[rows[in_batch], columns[in_batch] - start] = 1
        overlaps += indicators @ indicators.T
    left, right = np.nonzero(
        100 * overlaps
        >= percent * (sizes[candidates, None] + sizes[candidates] - overlaps)
    )
    return candidates[left], candidates[right]
