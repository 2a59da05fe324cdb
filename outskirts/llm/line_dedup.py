"""Exact and fuzzy line deduplication using a partition-based edit-distance join (Li, Deng, Wang and Feng, 2011).

By the pigeonhole principle, k edits cannot affect all k + 1 disjoint segments of a line, so any line within k edits
contains one of them unchanged at nearly the same position. Each distinct line is indexed by its segments and probes
the index with the few substrings that could be segments of another line. Candidate pairs are verified by edit
distance. No pair within the threshold is missed.

Long lines may differ by whole words, so they are segmented at word boundaries. A character or word edit then shifts
a segment by at most one position, which keeps the number of probes small regardless of word length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outskirts.errors import ConfigurationError
from outskirts.llm.batches import (
    Batches,
    map_text_batches,
    offsets_to_row_indices,
    slice_text_batches,
)
from outskirts.llm.buckets import BlockLimit, find_bucket_components
from outskirts.llm.components import UnionFind
from outskirts.llm.edit_distance import is_within_edit_distance
from outskirts.llm.ids import deduplicate_by_id
from outskirts.llm.work import materialize

_TRIM_CHARS = " \t\r"
_HISTOGRAM_BINS = 64
_NGRAM_SIZE = 8
_LENGTH_CACHE_SIZE = 4096
_SPACED_WORD = re.compile(r"\s*\S+\s*")
_LINE_SCHEMA = "doc_id long, line_no long, size long, digest binary, segments long, keys array<long>"


@dataclass(frozen=True)
class LineRule:
    """Thresholds for treating two lines as duplicates.

    Lines of at least ``min_length`` characters are duplicates if they differ by at most ``max_edits`` edits.
    Shorter lines must match exactly, because a few edits can change their meaning. If both lines have at least
    ``min_words`` words, one whole word may be substituted, inserted or deleted instead, plus one more each time
    the word count doubles. Word edits may average at most ``word_length`` character edits each, so a long string
    without whitespace does not count as a single word edit. If ``max_edits`` is 0, all lines must match exactly.
    """

    max_edits: int = 3
    min_length: int = 40
    min_words: int = 20
    word_length: int = 24

    def __post_init__(self) -> None:
        if self.max_edits < 0 or self.min_length < 8 * max(self.max_edits, 1):
            raise ConfigurationError(
                "max_edits must not be negative, and min_length must allow 8 characters for each"
            )
        if self.min_words <= 2 * max(self.max_edits, 5) or self.word_length < 1:
            raise ConfigurationError(
                "min_words must exceed 10 and twice max_edits, and word_length must be positive"
            )

    def word_edits(self, n_words: int) -> int:
        """Return the word edits allowed between two lines, where ``n_words`` is the smaller word count."""
        return (n_words // self.min_words).bit_length() if self.max_edits else 0

    def word_segments(self, n_words: int) -> int:
        """Return the segment count for ``n_words`` words: the larger of the character and word edit limits, plus 1."""
        return max(self.max_edits, self.word_edits(n_words)) + 1

    def word_runs(self, n_words: int) -> list[tuple[slice, int]]:
        """Return the word-level equivalent of ``substrings`` for a line with at least ``min_words`` words.

        One word is skipped between segments, so an edit that merges two words invalidates only one segment.
        """
        min_count = max(n_words - self.word_segments(n_words) + 1, self.min_words)
        slices = []
        layouts = [
            (n, self.word_segments(n)) for n in range(n_words, min_count - 1, -1)
        ]
        for n_segments, width in dict.fromkeys(
            (parts, _length_bucket((n + 1) // parts - 1, 2)) for n, parts in layouts
        ):
            for segment, shift in _segment_shifts(n_segments):
                n_after = n_segments - 1 - segment
                start = (
                    (width + 1) * segment
                    if segment <= n_after
                    else n_words - (width + 1) * n_after - width
                )
                slices.append(
                    (
                        slice(start + shift, start + shift + width),
                        (n_segments << 48) + (width << 16) + segment,
                    )
                )
        return slices

    def substrings(self, length: int) -> list[tuple[slice, int]]:
        """Return (slice, index id) pairs for a line's segments, followed by its probes. Short lines have none.

        There is one index per segment and length bucket. A line probes the indexes of its own bucket, and those of
        the next lower bucket if it can contain lines within the threshold. Some unchanged segment i has at most i
        edits before it and at most ``max_edits`` - i after it. Early segments are therefore anchored to the start
        of the line and later ones to the end, which minimizes their shift.
        """
        if length < self.min_length:
            return []
        n_segments, slices = self.max_edits + 1, []
        for length_bucket in dict.fromkeys(
            map(_length_bucket, (length, max(length - self.max_edits, self.min_length)))
        ):
            width = length_bucket // n_segments
            for segment, shift in _segment_shifts(n_segments):
                start = (
                    width * segment
                    if 2 * segment < n_segments
                    else length - width * (n_segments - segment)
                )
                slices.append(
                    (
                        slice(start + shift, start + shift + width),
                        length_bucket * n_segments + segment,
                    )
                )
        return slices


def find_duplicate_lines(
    docs: DataFrame, rule: LineRule = LineRule(), limit: BlockLimit = BlockLimit()
) -> DataFrame:
    """Return all duplicate lines except the first occurrence in each group.

    The output columns are ``doc_id``, ``line_no`` and ``first``, the position of the first occurrence. Grouping is
    transitive, and occurrences are ordered by ``doc_id``, then by zero-based ``line_no``. Lines are split on line
    feeds and trimmed of spaces, tabs and carriage returns before comparison. Blank lines are never duplicates.
    Rows with a null id or text are ignored. Among rows with the same id, only the one whose text sorts last is used.
    """
    return _find_duplicate_lines(
        deduplicate_by_id(docs.select("doc_id", "text")), rule, limit
    )


def _find_duplicate_lines(
    docs: DataFrame, rule: LineRule, limit: BlockLimit
) -> DataFrame:
    texts = docs.select(F.col("doc_id").cast("long"), "text").dropna()
    lines = materialize(
        map_text_batches(texts, partial(_index_lines, rule), _LINE_SCHEMA), "lines"
    )
    line_position = F.struct("doc_id", "line_no")
    distinct_lines = materialize(
        lines.groupBy("digest")
        .agg(
            F.min(line_position).alias("first"),
            F.count("*").alias("copies"),
            F.first("size").alias("size"),
            F.first("segments").alias("segments"),
            F.first("keys").alias("keys"),
        )
        .withColumn("id", F.monotonically_increasing_id()),
        "distinct-lines",
    )

    def load_line_payloads(ids: DataFrame) -> DataFrame:
        positions = distinct_lines.join(ids, "id", "semi").select("id", "first.*")
        positions = positions.groupBy("doc_id").agg(
            F.collect_list(F.struct("id", "line_no")).alias("wanted")
        )
        candidates = texts.join(positions, "doc_id").select(
            _lines().alias("lines"), "wanted"
        )
        candidates = candidates.select("lines", F.inline("wanted"))
        return candidates.select(
            "id", _trim_line(F.get("lines", "line_no")).alias("payload")
        ).dropna()

    postings = distinct_lines.select(
        "id", "size", "segments", F.posexplode("keys").alias("position", "key")
    )
    postings = postings.withColumn("indexed", F.col("position") < F.col("segments"))
    components = find_bucket_components(
        postings,
        load_line_payloads,
        partial(_match_lines, rule),
        partial(_hash_ngrams, rule),
        limit,
    )
    return (
        lines.join(_find_first_occurrences(distinct_lines, components), "digest")
        .filter(line_position != F.col("first"))
        .select("doc_id", "line_no", "first")
        .distinct()
    )


def drop_duplicate_lines(
    docs: DataFrame, rule: LineRule = LineRule(), count_as: str | None = None
) -> DataFrame:
    """Remove duplicate lines from ``text``, optionally storing the number removed in a column named ``count_as``.

    Texts without duplicates are unchanged, including null and empty ones. A text left with only blank lines
    becomes empty. Other columns are unchanged. Rows with a null id are dropped, and among rows with the same id, the
    one whose text sorts last is kept. Texts and lines are compared without truncation. Empty input returns no rows.
    """
    docs = deduplicate_by_id(docs)
    # Make the temporary column name longer than any existing name to avoid collisions.
    removals_col = "cut_" + "_" * max(map(len, docs.columns))
    removals = (
        _find_duplicate_lines(docs, rule, BlockLimit())
        .groupBy("doc_id")
        .agg(F.collect_list("line_no").alias(removals_col))
    )
    # The removals table grows with the corpus, so use a sort-merge join instead of broadcasting it.
    result = docs.join(materialize(removals, "cuts").hint("merge"), "doc_id", "left")

    def join_remaining_lines(lines: Column) -> Column:
        remaining_line_nos = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), F.col(removals_col)
        )
        return F.array_join(
            F.transform(remaining_line_nos, lambda line_no: lines[line_no]), "\n"
        )

    def empty_if_blank(text: Column) -> Column:
        return F.when(F.btrim(text, F.lit(_TRIM_CHARS + "\n")) == "", "").otherwise(
            text
        )

    # Transforming a single-element array evaluates the value once, however often the function references it.
    deduplicated_text = F.transform(
        F.transform(F.array(_lines()), join_remaining_lines), empty_if_blank
    )[0]
    result = result.withColumn(
        "text",
        F.when(F.col(removals_col).isNull(), F.col("text")).otherwise(
            deduplicated_text
        ),
    )
    if count_as:
        result = result.withColumn(
            count_as, F.coalesce(F.array_size(removals_col), F.lit(0)).cast("long")
        )
    return result.drop(removals_col)


def _lines() -> Column:
    return F.split("text", "\n")


def _trim_line(line: Column) -> Column:
    return F.btrim(line, F.lit(_TRIM_CHARS))


def _length_bucket(length: int, bits: int = 3) -> int:
    """Round ``length`` down to its ``bits`` most significant bits."""
    dropped_bits = max(length.bit_length() - bits, 0)
    return length >> dropped_bits << dropped_bits


def _segment_shifts(n_segments: int) -> list[tuple[int, int]]:
    """Return all (segment, shift) pairs to probe, with the unshifted segments first."""
    max_shifts = [
        min(segment, n_segments - 1 - segment) for segment in range(n_segments)
    ]
    shifts = [
        (segment, shift)
        for segment, bound in enumerate(max_shifts)
        for shift in range(-bound, bound + 1)
    ]
    return sorted(shifts, key=lambda probe: abs(probe[1]))


def _index_lines(rule: LineRule, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield the digest and blocking keys of each non-blank line, omitting the text so it is not shuffled."""
    substrings, word_runs = map(
        lru_cache(_LENGTH_CACHE_SIZE), (rule.substrings, rule.word_runs)
    )
    hash_key = xxhash.xxh3_64_intdigest
    column_names = ["doc_id", "line_no", "size", "digest", "segments", "keys"]

    def compute_keys(line: str) -> tuple[int, list[int]]:
        """Return the line's segment count, and its segment keys followed by its probe keys."""
        if len(line) < rule.min_length:
            return 0, []
        words, n_segments, line_keys = line.split(), 0, []
        if len(words) >= rule.min_words:
            n_segments = rule.word_segments(len(words))
            line_keys = [
                hash_key(" ".join(words[span]).encode(), index)
                for span, index in word_runs(len(words))
            ]
        # A line just above min_words needs both word and character keys, as its duplicates can be on either side.
        if len(words) < rule.min_words + rule.max_edits:
            line_keys[n_segments:n_segments] = [
                hash_key(line[span].encode(), index)
                for span, index in substrings(len(line))
            ]
            n_segments += rule.max_edits + 1
        return n_segments, line_keys

    for batch in slice_text_batches(batches):
        rows, keys, offsets = [], [], [0]
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
            for line_no, raw_line in enumerate(text.split("\n")):
                if line := raw_line.strip(_TRIM_CHARS):
                    n_segments, line_keys = compute_keys(line)
                    rows.append(
                        (
                            doc_id,
                            line_no,
                            len(line),
                            xxhash.xxh3_128_digest(line.encode()),
                            n_segments,
                        )
                    )
                    keys += line_keys
                    offsets.append(len(keys))
        if rows:
            key_lists = pa.ListArray.from_arrays(
                offsets, np.array(keys, np.uint64).view(np.int64)
            )
            yield pa.record_batch([*map(list, zip(*rows)), key_lists], column_names)


def _split_spaced_words(line: str) -> list[str]:
    return _SPACED_WORD.findall(line + " ")


def _hash_ngrams(rule: LineRule, line: str) -> tuple[np.ndarray, int]:
    """Return the line's distinct character n-gram hashes and how many of them a matching line can be missing.

    A character edit invalidates up to n of them, and a word edit up to n plus the length of the word.
    """
    ngram_size = min(_NGRAM_SIZE, rule.min_length // (rule.max_edits + 1))
    hashes = {
        xxhash.xxh3_64_intdigest(line[i : i + ngram_size].encode())
        for i in range(len(line) - ngram_size + 1)
    }
    max_missing = ngram_size * rule.max_edits
    if word_edits := rule.word_edits(len(line.split())):
        max_missing = max(
            max_missing,
            sum(sorted(map(len, _split_spaced_words(line)))[-word_edits:])
            + ngram_size * word_edits,
        )
    return np.fromiter(hashes, np.uint64).view(np.int64), max_missing


def _match_lines(
    rule: LineRule, payloads: pa.Array, tiles: np.ndarray, forest: UnionFind
) -> None:
    """Union matching lines within each tile, scanning by length. Character and word histograms prune most pairs."""
    lines = payloads.to_pylist()
    tile_ids = offsets_to_row_indices(tiles)
    max_edits = rule.max_edits
    char_counts = np.array(
        [_histogram(np.frombuffer(line.encode("utf-32-le"), "<u4")) for line in lines],
        np.int32,
    )
    word_counts = np.zeros_like(char_counts)
    word_edits = np.zeros(len(lines), np.int64)
    for row, words in enumerate(map(str.split, lines)):
        if allowed_edits := rule.word_edits(len(words)):
            word_edits[row], word_counts[row] = allowed_edits, _histogram(
                np.fromiter(map(hash, words), np.int64)
            )
    lengths = char_counts.sum(axis=1)
    n_words = word_counts.sum(axis=1)

    def union_char_matches(left: np.ndarray, right: np.ndarray) -> None:
        eligible = np.flatnonzero(
            (lengths[right] - lengths[left] <= max_edits) & forest.apart(left, right)
        )
        candidates = eligible[
            np.abs(char_counts[left[eligible]] - char_counts[right[eligible]]).sum(
                axis=1
            )
            <= 2 * max_edits
        ]
        matches = [
            i
            for i in candidates
            if is_within_edit_distance(lines[left[i]], lines[right[i]], max_edits)
        ]
        forest.join(left[matches], right[matches])

    def union_word_matches(left: np.ndarray, right: np.ndarray) -> None:
        limits = np.minimum(word_edits[left], word_edits[right])
        eligible = np.flatnonzero(
            (limits > 0)
            & (abs(n_words[right] - n_words[left]) <= limits)
            & forest.apart(left, right)
        )
        candidates = eligible[
            np.abs(word_counts[left[eligible]] - word_counts[right[eligible]]).sum(
                axis=1
            )
            <= 2 * limits[eligible]
        ]
        matches = [
            i
            for i in candidates
            if _is_within_word_edit_distance(rule, lines[left[i]], lines[right[i]])
        ]
        forest.join(left[matches], right[matches])

    max_length_diff = np.maximum(word_edits * rule.word_length, max_edits)
    order = np.lexsort((lengths, tile_ids))
    positions = np.arange(len(lines))
    for step in count(1):
        positions = positions[positions + step < len(lines)]
        left, right = order[positions], order[positions + step]
        in_range = (tile_ids[left] == tile_ids[right]) & (
            lengths[right] - lengths[left] <= max_length_diff[left]
        )
        if not in_range.any():
            return
        positions, left, right = positions[in_range], left[in_range], right[in_range]
        union_char_matches(left, right)
        union_word_matches(left, right)


def _is_within_word_edit_distance(rule: LineRule, left: str, right: str) -> bool:
    left_words = _split_spaced_words(left)
    right_words = _split_spaced_words(right)
    limit = rule.word_edits(min(len(left_words), len(right_words)))
    return is_within_edit_distance(
        left_words, right_words, limit
    ) and is_within_edit_distance(left, right, limit * rule.word_length)


def _histogram(codes: np.ndarray) -> np.ndarray:
    return np.bincount(codes % _HISTOGRAM_BINS, minlength=_HISTOGRAM_BINS)


def _find_first_occurrences(
    distinct_lines: DataFrame, components: DataFrame
) -> DataFrame:
    """Map the digest of each line that has duplicates to the position of its group's first occurrence."""
    members = components.union(components.select("component", "component").distinct())
    duplicates = distinct_lines.join(members, "id", "left").filter(
        (F.col("copies") > 1) | F.col("component").isNotNull()
    )
    duplicates = materialize(
        duplicates.select(
            "digest", "first", F.coalesce("component", "id").alias("group")
        ),
        "repeats",
    )
    first_occurrences = materialize(
        duplicates.groupBy("group").agg(F.min("first").alias("first")), "firsts"
    )
    return materialize(
        duplicates.drop("first").join(first_occurrences, "group").drop("group"),
        "first-lines",
    )
