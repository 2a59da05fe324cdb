"""Tokenize texts without truncation, using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import hashlib
import os
from itertools import batched, chain
from pathlib import Path
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import AddedToken, Tokenizer

from outskirts.errors import ConfigurationError
from outskirts.llm.batches import from_binary, sizes_to_offsets, to_binary

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
MAX_VOCABULARY_BYTES = 1 << 26
MAX_CACHED_WORDS = 1_000_000

# Texts are split between these two characters, so the sequence never occurs inside a word.
_SEPARATOR = "~\v"
_WORDS_PER_CALL = 256
_PROBE_TEXT = "It's the end of the day.\n\nWe owe  1,234.50, e.g. to\tCafé Ωmega... \r\n  (really!)\nYes,no. "


class Vocabulary(NamedTuple):
    """A broadcast tokenizer definition. ``version`` changes whenever the content of its file does."""

    version: str
    shipped: Broadcast[dict[str, Any]]

    def encoder(self) -> Encoder:
        """Return this process's encoder. Python workers reuse broadcasts across tasks, so its word cache persists."""
        worker_state = self.shipped.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = Encoder(worker_state["definition"])
        return worker_state["encoder"]


def load_vocabulary(
    spark: SparkSession, name: str, folder: str | None = None
) -> Vocabulary:
    """Read a tokenizer's JSON file on the driver and broadcast it. ``folder`` defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise ConfigurationError(
            f"name the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    path = Path(folder, name)
    if path.stat().st_size > MAX_VOCABULARY_BYTES:
        raise ConfigurationError(f"{path} is larger than {MAX_VOCABULARY_BYTES} bytes")
    content = path.read_bytes()
    version = f"{path.stem}@{hashlib.sha256(content).hexdigest()[:12]}"
    return Vocabulary(
        version, spark.sparkContext.broadcast({"definition": content.decode()})
    )


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, several times faster.

    Most tokenizers never emit tokens that cross word boundaries, so each distinct word is encoded once and cached.
    If word-level encoding changes the result on a probe text, the encoder falls back to encoding whole texts.
    """

    def __init__(self, definition: str, max_words: int = MAX_CACHED_WORDS):
        self._max_words = max_words
        self._words = pa.array([], pa.binary())
        self._word_ids = pa.array([], pa.large_list(pa.uint32()))
        self._tokenizer = _load_untruncated_tokenizer(definition)
        expected = self._ids([_PROBE_TEXT])[0]
        self._tokenizer.add_tokens([AddedToken(_SEPARATOR, normalized=False)])
        self.by_words = np.array_equal(
            self._encode_by_words(pa.array([_PROBE_TEXT]))[0], expected
        )
        if not self.by_words:
            self._tokenizer = _load_untruncated_tokenizer(definition)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offset into them. A null text has no tokens."""
        texts = texts.fill_null("")
        return (
            self._encode_by_words(texts)
            if self.by_words
            else self._ids(texts.to_pylist())
        )

    def _encode_by_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_starts = from_binary(texts, np.uint8)
        word_starts = _find_word_starts(data, text_starts)
        words = to_binary(data, word_starts).dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(word_starts, text_starts)],
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids for each of the distinct ``words``, encoding and storing any cache misses."""
        if len(self._words) > self._max_words:
            # Evict the newest entries, since the words seen first tend to be the most frequent.
            n_retained = self._max_words * 3 // 4
            self._words, self._word_ids = (
                self._words[:n_retained],
                self._word_ids[:n_retained],
            )
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        new_ids = self._ids_of_words(new_words)
        self._words, self._word_ids = pa.concat_arrays(
            [self._words, new_words]
        ), pa.concat_arrays([self._word_ids, new_ids])
        return self._word_ids.take(cache_indices)

    def _ids_of_words(self, words: pa.Array) -> pa.Array:
        groups = batched(
            words.cast(pa.string()).to_numpy(zero_copy_only=False), _WORDS_PER_CALL
        )
        ids, _ = self._ids([_SEPARATOR.join(group) + _SEPARATOR for group in groups])
        word_ends = np.flatnonzero(ids == self._tokenizer.token_to_id(_SEPARATOR))
        return pa.LargeListArray.from_arrays(
            np.append(0, word_ends - np.arange(len(word_ends))),
            np.delete(ids, word_ends),
        )

    def _ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        id_lists = [
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        ]
        return np.fromiter(chain.from_iterable(id_lists), np.uint32), sizes_to_offsets(
            [len(ids) for ids in id_lists]
        )


def _load_untruncated_tokenizer(definition: str) -> Tokenizer:
    # Spark gives a task one core, so the tokenizer must not start threads of its own.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _find_word_starts(data: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Find UTF-8 word offsets, splitting before whitespace runs and between a lowercase letter and a period or comma."""
    padded = np.concatenate([np.zeros(3, np.uint8), data])
    lag1 = padded[2:-1]
    lag2 = padded[1:-2]
    lag3 = padded[:-3]
    # Non-ASCII whitespace is two bytes starting with C2, or three bytes starting with E1 to E3.
    maybe_after_space = (
        (lag1 <= 0x20) | (lag2 == 0xC2) | ((lag3 >= 0xE1) & (lag3 <= 0xE3))
    )
    is_space_boundary = (
        (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    ) & ~maybe_after_space
    is_punctuation_boundary = (
        ((data == ord(".")) | (data == ord(",")))
        & (lag1 >= ord("a"))
        & (lag1 <= ord("z"))
    )
    is_word_start = np.append(is_space_boundary | is_punctuation_boundary, True)
    is_word_start[text_starts] = True
    return np.flatnonzero(is_word_start)
