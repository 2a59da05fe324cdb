"""Split batches of texts into dictionary-encoded words, so that each distinct word is processed once."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Matches runs of anything but letters, marks, digits and spaces. Behaves the same in Java and RE2.
NON_WORD_PATTERN = r"[^\p{L}\p{M}\p{N} ]+"


class Words(NamedTuple):
    """Dictionary-encoded words. Text ``i`` consists of ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each word of each text. Hashes are stable across batches."""
        distinct_words = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct_words),
            np.uint64,
            len(distinct_words),
        )[self.codes]


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace. A null text has no words."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    encoded = word_lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    offsets = word_lists.offsets.to_numpy()
    empty_indices = np.flatnonzero(codes == encoded.dictionary.index("").as_py())
    return Words(
        encoded.dictionary,
        np.delete(codes, empty_indices),
        offsets - np.searchsorted(empty_indices, offsets),
    )


def split_normalized_words(texts: pa.Array) -> Words:
    """Split texts into lowercase alphanumeric words, ignoring differences in case, punctuation and whitespace."""
    return split_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), NON_WORD_PATTERN, " ")
    )


def odd_multipliers(count: int, seed: int) -> np.ndarray:
    """Generate seeded random odd 64-bit multipliers for combining a sequence of hashes by weighted sum."""
    return np.random.PCG64(seed).random_raw(count) | np.uint64(1)
