"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter is assigned a random vector of ±1. Trigrams are encoded by binding: their letter vectors are rotated by
position and multiplied. Texts and languages are encoded by bundling: their trigram vectors are summed. Unrelated
trigrams are nearly orthogonal, so the cosine similarity of two bundles measures their trigram overlap, and the model
size is independent of the scripts and the corpus. Counts are square-root weighted so that repeated words or
duplicate documents cannot dominate a profile.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outskirts.errors import ConfigurationError
from outskirts.llm.batches import (
    Batches,
    map_text_batches,
    sizes_to_offsets,
    offsets_to_row_indices,
    run_bounds,
    slice_text_batches,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

_NGRAM_SIZE = 3
_LETTER_BITS = 21
_CODE_POINTS = 0x110000
_SPACE_CODE_POINT = ord(" ")
# Limits on the trigram vectors materialized at once and the letter vectors cached per task.
_NGRAMS_PER_BATCH = 512
_LETTER_CACHE_SIZE = 8192
# Use dense matrix multiplication when the text-by-trigram weight matrix reaches this density.
_DENSITY_THRESHOLD = 1 / 40


@dataclass(frozen=True, eq=False)
class LanguageProfiles:
    """One L2-normalized prototype vector per language, in alphabetical order."""

    languages: tuple[str, ...]
    prototypes: np.ndarray
    seed: int


class Trigrams(NamedTuple):
    """Sparse trigram counts in coordinate (COO) format.

    Trigram ``grams[i]``, three code points packed into one integer, occurs ``counts[i]`` times in row ``owners[i]``.
    """

    owners: np.ndarray
    grams: np.ndarray
    counts: np.ndarray


class HypervectorEncoder:
    """Encode texts as hypervectors of their letter trigrams.

    Letter vectors are derived from the seed and code point, so they match across tasks without coordination.
    """

    def __init__(self, dimensions: int, seed: int):
        self._dimensions, self._seed = dimensions, seed
        self._vectors: dict[int, np.ndarray] = {}
        code_points = np.arange(_CODE_POINTS, dtype=np.uint32)
        self._letter_or_blank = np.where(
            np.char.isalpha(code_points.view("U1")), code_points, _SPACE_CODE_POINT
        ).astype(np.int64)

    def letter(self, code_point: int) -> np.ndarray:
        if code_point not in self._vectors:
            if len(self._vectors) >= _LETTER_CACHE_SIZE:
                self._vectors.clear()
            bits = np.random.PCG64([self._seed, code_point]).random_raw(
                self._dimensions
            ) & np.uint64(1)
            self._vectors[code_point] = 1 - 2 * bits.astype(np.int8)
        return self._vectors[code_point]

    def trigrams(self, texts: pa.Array) -> Trigrams:
        """Count trigrams in each lowercased, space-padded text, collapsing runs of non-letters to a single space."""
        grams, counts = zip(
            *(self._trigrams_of(text or "") for text in texts.to_pylist())
        )
        row_indices = offsets_to_row_indices(
            sizes_to_offsets([len(row_grams) for row_grams in grams])
        )
        return Trigrams(row_indices, np.concatenate(grams), np.concatenate(counts))

    def bind(self, grams: np.ndarray) -> np.ndarray:
        """Return the hypervector for each trigram."""
        vectors = np.ones((len(grams), self._dimensions), np.int8)
        for shift in range(_NGRAM_SIZE):
            code_points, inverse = np.unique(
                (grams >> shift * _LETTER_BITS) % (1 << _LETTER_BITS),
                return_inverse=True,
            )
            vectors *= np.roll(
                [self.letter(code_point) for code_point in code_points.tolist()],
                shift,
                axis=1,
            )[inverse]
        return vectors

    def bundle(self, trigrams: Trigrams, num_rows: int) -> np.ndarray:
        """Return the weighted sum of each row's trigram vectors, or a zero vector for rows without trigrams.

        Trigrams are processed in descending order of frequency.
        """
        encoded = pa.array(trigrams.grams).dictionary_encode()
        freq_order = np.argsort(-np.bincount(encoded.indices.to_numpy()))
        vocab = encoded.dictionary.to_numpy()[freq_order]
        ranks = np.argsort(freq_order)[encoded.indices.to_numpy()]
        batch_ids, columns = np.divmod(ranks, _NGRAMS_PER_BATCH)
        order = np.argsort(batch_ids, kind="stable")
        bundles = np.zeros((num_rows, self._dimensions), np.float32)
        for i, indices in enumerate(
            np.split(order, run_bounds(batch_ids[order])[1:])[:-1]
        ):
            vectors = self.bind(
                vocab[i * _NGRAMS_PER_BATCH : (i + 1) * _NGRAMS_PER_BATCH]
            ).astype(np.float32)
            weights = np.zeros((num_rows, len(vectors)), np.float32)
            # Integer weights keep the sums exact, so a row's vector does not depend on the other rows in the batch.
            weights[trigrams.owners[indices], columns[indices]] = np.rint(
                2 * np.sqrt(trigrams.counts[indices])
            )
            if len(indices) >= _DENSITY_THRESHOLD * weights.size:
                bundles += weights @ vectors
            else:
                for row in np.unique(trigrams.owners[indices]):
                    nonzero_cols = weights[row].nonzero()[0]
                    bundles[row] += weights[row, nonzero_cols] @ vectors[nonzero_cols]
        return bundles.astype(np.float64)

    def _trigrams_of(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        letters = self._letter_or_blank.take(
            np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
        )
        is_space = letters == _SPACE_CODE_POINT
        letters = letters[np.append(True, ~(is_space[1:] & is_space[:-1]))]
        grams = (
            letters[:-2] << 2 * _LETTER_BITS
            | letters[1:-1] << _LETTER_BITS
            | letters[2:]
        )
        return np.unique(grams, return_counts=True)


def fit_profiles(
    docs_df: DataFrame, dimensions: int = 2048, seed: int = 1
) -> LanguageProfiles:
    """Fit a prototype vector for each ``lang`` from the full ``text`` of all rows.

    Each trigram is counted once per document. Rows with a null language or no letters are ignored, duplicate rows
    are counted separately, and empty input produces no prototypes. Counts are pre-aggregated within each task and
    then grouped by language and trigram, so a dominant language does not become a hot key.
    """

    def count_trigrams(batches: Batches) -> Iterator[pa.RecordBatch]:
        encoder = HypervectorEncoder(dimensions, seed)
        for batch in slice_text_batches(batches):
            trigrams = encoder.trigrams(batch["text"])
            langs = batch["lang"].dictionary_encode()
            pairs = pa.table(
                {"lang": langs.indices.take(trigrams.owners), "gram": trigrams.grams}
            )
            counts = pairs.group_by(["lang", "gram"], use_threads=False).aggregate(
                [([], "count_all")]
            )
            columns = {
                "lang": langs.dictionary.take(counts["lang"]),
                "gram": counts["gram"],
                "n": counts["count_all"],
            }
            yield from pa.table(columns).to_batches()

    def build_partial_prototypes(batches: Batches) -> Iterator[pa.RecordBatch]:
        encoder = HypervectorEncoder(dimensions, seed)
        for batch in batches:
            langs = batch["lang"].dictionary_encode()
            trigrams = Trigrams(
                langs.indices.to_numpy(),
                batch["gram"].to_numpy(),
                batch["n"].to_numpy(),
            )
            yield pa.record_batch(
                {
                    "lang": langs.dictionary,
                    "part": list(encoder.bundle(trigrams, len(langs.dictionary))),
                }
            )

    rows = (
        map_text_batches(
            docs_df.select("lang", "text").dropna(),
            count_trigrams,
            "lang string, gram long, n long",
        )
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .mapInArrow(build_partial_prototypes, "lang string, part array<double>")
        .select("lang", F.posexplode("part").alias("dimension", "value"))
        .groupBy("lang", "dimension")
        .agg(F.sum("value").alias("value"))
        .groupBy("lang")
        .agg(
            F.sort_array(F.collect_list(F.struct("dimension", "value")))["value"].alias(
                "prototype"
            )
        )
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(rows) > MAX_LANGUAGES:
        raise ConfigurationError(
            f"the column lang holds more than {MAX_LANGUAGES} languages"
        )
    prototypes = np.array([row.prototype for row in rows]).reshape(
        len(rows), dimensions
    )
    return LanguageProfiles(
        tuple(row.lang for row in rows), _normalize_rows(prototypes), seed
    )


def identify_languages(docs_df: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Predict each document's language from its full ``text``, without a shuffle.

    Returns ``doc_id``, the nearest language as ``lang_pred``, and its cosine similarity as ``score`` (0 to 1).

    Null texts and texts without letters get ``und`` with score 0, as do all texts if ``profiles`` has no languages.
    Ties are broken alphabetically. Each input row produces one output row, including duplicates and rows with a
    null id. Other columns are ignored, and empty input returns no rows.
    """

    def predict_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        encoder = HypervectorEncoder(profiles.prototypes.shape[1], profiles.seed)
        labels = pa.array([*profiles.languages, UNDETERMINED])
        for batch in slice_text_batches(batches):
            vectors = encoder.bundle(encoder.trigrams(batch["text"]), len(batch))
            undetermined_scores = np.where(vectors.any(axis=1), -np.inf, np.inf)
            cosines = _normalize_rows(vectors) @ profiles.prototypes.T
            best_indices = np.column_stack(
                [cosines.round(12), undetermined_scores]
            ).argmax(axis=1)
            scores = cosines.max(axis=1, initial=0).round(12).clip(max=1)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "lang_pred": labels.take(best_indices),
                    "score": scores,
                }
            )

    input_df = docs_df.select(F.col("doc_id").cast("long"), "text")
    return map_text_batches(
        input_df, predict_batches, "doc_id long, lang_pred string, score double"
    )


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)
