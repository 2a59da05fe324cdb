"""The two feature views used for co-training: text content, and source and layout metadata."""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outskirts.llm.batches import (
    Batches,
    from_binary,
    map_text_batches,
    sizes_to_offsets,
    offsets_to_row_indices,
    run_bounds,
    slice_text_batches,
    to_binary,
)
from outskirts.llm.html_text import STOP_WORDS
from outskirts.llm.words import split_normalized_words
from outskirts.llm.work import materialize

VIEWS = ("text_view", "metadata_view")

_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    string.whitespace,
    ".,;:",
    "!?",
    "#$%&*+<=>@\\^_`{|}~",
)
_CATEGORY_HASH_BUCKETS = 96
_SIZE_BUCKETS = 24
# Chi-square threshold for a word's association with a label to be significant when testing a million words.
_MIN_CHI_SQUARE = 25
_MIN_MARKER_DOCS = 4
# A marker feature nears saturation at this term frequency, so a single occurrence in a long text has little weight.
_INFORMATIVE_FRACTION = 1 / 1000


class MarkerWords(NamedTuple):
    """Words that predict a label. Words in ``single`` are counted individually; counts within a pool are summed."""

    single: list[str]
    pools: list[pa.Array]


def select_marker_words(
    labelled: DataFrame, label_cols: Sequence[str], top_k: int = 128
) -> MarkerWords:
    """Select the words in ``text`` that are significantly associated with any of the 0/1 columns ``label_cols``.

    The ``top_k`` words per label by chi-square become individual features. The rest are pooled by label and by the
    sign and approximate size of their log-odds shift, so that common weak words do not outweigh rare strong ones.
    """

    def explode_distinct_words(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            words = split_normalized_words(batch["text"])
            row_indices, codes, _ = _count_pairs(
                offsets_to_row_indices(words.offsets), words.codes
            )
            yield batch.drop_columns("text").take(row_indices).append_column(
                "word", words.vocabulary.take(codes)
            )

    aliases = [f"label_{i}" for i in range(len(label_cols))]
    examples = labelled.select(
        *(
            F.col(label).cast("int").alias(name)
            for label, name in zip(label_cols, aliases)
        ),
        "text",
    )
    label_aggs = [
        F.struct(F.count(name).alias("docs"), F.avg(name).alias("share")).alias(name)
        for name in aliases
    ]
    label_stats = examples.agg(*label_aggs).first()
    word_stats = map_text_batches(
        examples,
        explode_distinct_words,
        ", ".join([*(f"{name} int" for name in aliases), "word string"]),
    )
    word_stats = word_stats.groupBy("word").agg(*label_aggs, F.count("*").alias("n"))
    word_stats = materialize(word_stats.filter(F.col("n") >= _MIN_MARKER_DOCS), "words")
    top_words: set[str] = set()
    pools: list[pa.Array] = []
    for name in aliases:
        n_docs, base_rate = label_stats[name]
        if n_docs and 0 < base_rate < 1:
            doc_freq = F.col(f"{name}.docs")
            deviation = (
                doc_freq
                * (F.col(f"{name}.share") - base_rate) ** 2
                / (base_rate * (1 - base_rate))
            )
            # Smooth with one pseudo-document at the base rate to keep the odds finite.
            smoothed = (doc_freq * F.col(f"{name}.share") + base_rate) / (doc_freq + 1)
            shift = F.floor(
                F.log(smoothed / (1 - smoothed) * (1 - base_rate) / base_rate)
            ).alias("shift")
            scored = word_stats.select(
                "word",
                shift,
                F.try_divide(deviation, 1 - doc_freq / n_docs).alias("chi_square"),
            )
            significant = scored.filter(
                F.col("chi_square") >= _MIN_CHI_SQUARE
            ).toArrow()
            ranked = significant.sort_by(
                [("chi_square", "descending"), ("word", "ascending")]
            )
            top_words.update(ranked["word"][:top_k].to_pylist())
            remaining_words, shifts = (
                ranked["word"][top_k:],
                ranked["shift"][top_k:].to_numpy(),
            )
            pools += [
                remaining_words.filter(shifts == bucket).combine_chunks()
                for bucket in np.unique(shifts)
            ]
    return MarkerWords(sorted(top_words), pools)


def extract_feature_views(
    docs: DataFrame, markers: MarkerWords, category_cols: Sequence[str]
) -> DataFrame:
    """Return ``doc_id``, a ``has_words`` flag, and both views as binary columns that ``view_matrix`` decodes."""
    broadcast_markers = docs.sparkSession.sparkContext.broadcast(tuple(markers))

    def build_views(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            texts = batch["text"].fill_null("")
            text_view, n_words = _build_text_view(
                texts, MarkerWords(*broadcast_markers.value)
            )
            matrices = (text_view, _build_metadata_view(texts, batch["slots"]))
            columns = {
                name: _matrix_to_binary(matrix) for name, matrix in zip(VIEWS, matrices)
            }
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "has_words": n_words > 0, **columns}
            )

    hash_buckets = F.array(
        *(
            F.pmod(F.xxhash64(F.lit(name), name), _CATEGORY_HASH_BUCKETS)
            for name in category_cols
        )
    )
    inputs = docs.select(
        F.col("doc_id").cast("long"),
        "text",
        hash_buckets.cast("array<long>").alias("slots"),
    )
    return map_text_batches(
        inputs,
        build_views,
        "doc_id long, has_words boolean, text_view binary, metadata_view binary",
    )


def view_matrix(column: pa.Array) -> np.ndarray:
    """Decode a non-empty binary column into a feature matrix with one row per document."""
    return from_binary(column, np.float32)[0].reshape(len(column), -1)


def _matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    return to_binary(
        matrix.astype(np.float32).ravel(),
        sizes_to_offsets(np.full(len(matrix), matrix.shape[1])),
    )


def _build_text_view(
    texts: pa.Array, markers: MarkerWords
) -> tuple[np.ndarray, np.ndarray]:
    """Return character class, stop word, repetition and marker frequency features, plus each text's word count."""
    words = split_normalized_words(texts)
    n_rows = len(texts)
    row_indices = offsets_to_row_indices(words.offsets)
    n_words = np.diff(words.offsets)
    term_rows, codes, counts = _count_pairs(row_indices, words.codes)

    def find_indices(word_list: Sequence[str]) -> np.ndarray:
        return (
            pc.index_in(words.vocabulary, pa.array(word_list, words.vocabulary.type))
            .fill_null(-1)
            .to_numpy()[codes]
        )

    def count_pool_words(pool: pa.Array) -> np.ndarray:
        matches = np.flatnonzero(
            pc.is_in(words.vocabulary, pool).to_numpy(zero_copy_only=False)[codes]
        )
        return np.bincount(term_rows[matches], counts[matches], n_rows)

    max_term_counts = np.zeros(n_rows, np.int64)
    marker_indices = find_indices(markers.single)
    np.maximum.at(max_term_counts, term_rows, counts)
    single_counts = np.zeros((n_rows, len(markers.single)))
    pool_counts = [*map(count_pool_words, markers.pools)]
    single_counts[
        term_rows[marker_indices >= 0], marker_indices[marker_indices >= 0]
    ] = counts[marker_indices >= 0]
    marker_counts = np.column_stack([single_counts, *pool_counts])
    bigram_starts = np.flatnonzero(row_indices[1:] == row_indices[:-1])
    first = words.codes[bigram_starts].astype(np.int64)
    second = words.codes[bigram_starts + 1]
    bigram_rows, _, bigram_counts = _count_pairs(
        row_indices[bigram_starts], first * len(words.vocabulary) + second
    )
    word_counts = [
        np.bincount(
            term_rows, counts * (find_indices(sorted(STOP_WORDS)) >= 0), n_rows
        ),
        np.bincount(term_rows, counts - 1, n_rows),
        np.bincount(bigram_rows, bigram_counts - 1, n_rows),
        np.bincount(row_indices[bigram_starts[first == second]], minlength=n_rows),
        np.bincount(
            term_rows,
            counts * pc.utf8_length(words.vocabulary).to_numpy().clip(max=30)[codes],
            n_rows,
        ),
        max_term_counts,
        # Nearly every text contains some word from a large pool, so include its frequency as well as its presence.
        *pool_counts,
    ]
    length_norm = 1 / np.maximum(n_words, 1)[:, None]
    ratios = np.column_stack(
        [_character_class_ratios(texts), np.column_stack(word_counts) * length_norm]
    )
    return (
        np.column_stack(
            [
                np.sqrt(ratios),
                np.tanh(marker_counts * length_norm / _INFORMATIVE_FRACTION),
            ]
        ),
        n_words,
    )


def _character_class_ratios(texts: pa.Array) -> np.ndarray:
    data, offsets = from_binary(texts, np.uint8)
    byte_counts = np.array(
        [np.bincount(text, minlength=256) for text in np.split(data, offsets[1:-1])]
    )
    class_counts = [
        byte_counts[:, list(characters.encode())].sum(axis=1)
        for characters in _CHARACTER_CLASSES
    ]
    return np.column_stack(class_counts) / np.maximum(np.diff(offsets), 1)[:, None]


def _build_metadata_view(texts: pa.Array, hash_buckets: pa.Array) -> np.ndarray:
    """Build features from hashed categories, page size bucket, line count and mean line length."""
    n_bytes = pc.binary_length(texts).to_numpy()
    n_lines = pc.count_substring(texts, "\n").to_numpy() + 1
    category_features = np.zeros((len(texts), _CATEGORY_HASH_BUCKETS))
    category_features[
        offsets_to_row_indices(hash_buckets.offsets.to_numpy()),
        hash_buckets.flatten().to_numpy(),
    ] = 1
    size_one_hot = np.eye(_SIZE_BUCKETS)[
        np.frexp(n_bytes)[1].clip(max=_SIZE_BUCKETS - 1)
    ]
    return np.column_stack(
        [category_features, size_one_hot, np.log(n_lines), np.log1p(n_bytes / n_lines)]
    )


def _count_pairs(
    row_indices: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (row index, value) pairs and their counts as three parallel arrays."""
    stride = int(values.max(initial=0)) + 1
    pairs = np.sort(row_indices * stride + values)
    bounds = run_bounds(pairs)
    return *np.divmod(pairs[bounds[:-1]], stride), np.diff(bounds)
