"""Pack documents into training sequences using sum-of-squares bin packing (Csirik et al., JACM 2006)."""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outskirts.errors import ConfigurationError
from outskirts.llm.batches import (
    BATCH_BYTES,
    Batches,
    map_text_batches,
    sizes_to_offsets,
    slice_text_batches,
    to_binary,
)
from outskirts.llm.tokenizing import Encoder, Vocabulary

PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
_SEQUENCES_PER_PARTITION = 1 << 33
# How far each task looks ahead when counting upcoming tokens, in full sequences.
_LOOKAHEAD_SEQUENCES = 256


class SumOfSquaresPacker:
    """Online bin packer that places each piece to minimize the sum of squared open-bin counts over all fill levels.

    Keeping a few bins open at many different levels leaves a gap of the right size for most future pieces.
    Ties go to the fullest bin. Documents are never split to fill a gap smaller than ``min_gap`` tokens.
    """

    def __init__(self, capacity: int, min_gap: int = 1):
        self.capacity, self.min_gap = capacity, min_gap
        self.open_at = np.zeros(capacity + 1, np.int64)
        self._windows: dict[int, list[int]] = defaultdict(list)
        self._opened = self._room = 0

    def pieces(
        self, size: int, tokens_after: int
    ) -> Iterator[tuple[int, int, int, int]]:
        """Pack a document of ``size`` tokens and yield (start, length, bin id, offset) for each piece.

        ``tokens_after`` is the number of tokens following the document. No new bin is opened while the existing
        gaps can hold all tokens in the lookahead. A document that then fits no bin is split to fill the largest gap.
        """
        start = 0
        while start < size:
            allow_new_bin = self._room < min(
                size - start + tokens_after, _LOOKAHEAD_SEQUENCES * self.capacity
            )
            length = min(
                size - start,
                self.capacity
                - (0 if allow_new_bin else int((self.open_at > 0).argmax())),
            )
            yield start, length, *self.place(length, allow_new_bin)
            start += length

    def place(self, size: int, allow_new_bin: bool = True) -> tuple[int, int]:
        """Assign a piece of ``size`` tokens to a bin and return the bin id and the piece's offset within it."""
        level = self._best_level(size, allow_new_bin)
        if level:
            bin_id = self._windows[level].pop()
            self._count(level, -1)
        else:
            bin_id, self._opened = self._opened, self._opened + 1
        if level + size < self.capacity:
            self._windows[level + size].append(bin_id)
            self._count(level + size, 1)
        return bin_id, level

    def _count(self, level: int, delta: int) -> None:
        self.open_at[level] += delta
        if (gap := self.capacity - level) >= self.min_gap:
            self._room += delta * gap

    def _best_level(self, size: int, allow_new_bin: bool) -> int:
        levels = np.append(
            np.flatnonzero(self.open_at[: self.capacity - size + 1] > 0)[::-1], 0
        )
        # Going from n to n + 1 bins increases the square by 2n + 1. Empty and full bins are not counted.
        cost_delta = 2 * self.open_at[levels + size] + (levels + size < self.capacity)
        cost_delta -= 2 * self.open_at[levels] - (levels > 0)
        return int(levels[(cost_delta if allow_new_bin else cost_delta[:-1]).argmin()])


class _TokenizedBatch(NamedTuple):
    """Document rows without the text column, their concatenated token ids, and per-document token counts."""

    docs: pa.RecordBatch
    ids: np.ndarray
    sizes: np.ndarray


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    capacity: int = 4096,
    min_gap: int = 32,
) -> DataFrame:
    """Tokenize ``text``, append ``end_id``, and pack all tokens into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` within the document, ``length``, ``doc_tokens``,
    ``sequence_id``, ``offset`` within the sequence, and ``ids`` as little-endian 32-bit integers. Each partition
    is packed independently in ``doc_id`` order without a shuffle, so task retries produce the same sequences.
    Sequence ids are not consecutive.

    A document is split if it exceeds ``capacity``, or if gaps of at least ``min_gap`` tokens would otherwise stay
    empty, either at the end of a partition or where document lengths pack poorly. For any length distribution,
    a partition's padding is less than ``min_gap`` per sequence plus one full sequence. If ``min_gap`` equals
    ``capacity``, documents that fit in a sequence are never split.

    A null or empty text produces only ``end_id``. Every row is packed, including duplicates and rows with a null
    id. Other columns are ignored, and empty input returns no rows.
    """
    if capacity < 1:
        raise ConfigurationError("a sequence must hold at least one token")

    def pack_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        packer = SumOfSquaresPacker(capacity, min_gap)
        tokenized = _tokenize(batches, vocabulary.encoder(), end_id)
        for (batch, ids, doc_tokens), n_lookahead in _with_token_lookahead(
            tokenized, _LOOKAHEAD_SEQUENCES * capacity
        ):
            tokens_after = n_lookahead + len(ids) - doc_tokens.cumsum()
            placed = enumerate(
                map(packer.pieces, doc_tokens.tolist(), tokens_after.tolist())
            )
            doc_index, start, length, bin_id, offset = np.array(
                [(i, *piece) for i, pieces in placed for piece in pieces]
            ).T
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_index),
                    "start": start,
                    "length": length,
                    "doc_tokens": doc_tokens[doc_index],
                    "sequence_id": batch["first_sequence"].to_numpy()[doc_index]
                    + bin_id,
                    "offset": offset,
                    "ids": to_binary(ids, sizes_to_offsets(length)),
                }
            )

    first_sequence = F.spark_partition_id().cast("long") * _SEQUENCES_PER_PARTITION
    texts = docs.select(
        F.col("doc_id").cast("long"), "text", first_sequence.alias("first_sequence")
    )
    return map_text_batches(
        texts.sortWithinPartitions("doc_id", "text"), pack_partition, PIECE_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 4096
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``n_tokens``, ``n_padding``, piece ``offsets``, and ``ids``.

    Sequences are padded to ``capacity`` unless their length is a power of two, since those can be batched as is.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
    )
    n_padding = F.when(F.bit_count("n_tokens") == 1, 0).otherwise(
        capacity - F.col("n_tokens")
    )
    padding = F.unhex(
        F.repeat(F.lit(pad_id.to_bytes(4, "little").hex()), n_padding.cast("int"))
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        n_padding.alias("n_padding"),
        F.col("pieces.offset").alias("offsets"),
        F.concat(
            F.aggregate("pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)),
            padding,
        ).alias("ids"),
    )


def _tokenize(
    batches: Batches, encoder: Encoder, end_id: int
) -> Iterator[_TokenizedBatch]:
    for batch in slice_text_batches(batches, size=BATCH_BYTES):
        ids, offsets = encoder.encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False)
        # Copy the rows, since a zero-copy slice would keep the whole batch in memory, including the text.
        yield _TokenizedBatch(
            batch.drop_columns("text").take(np.arange(len(batch))),
            ids,
            np.diff(offsets) + 1,
        )


def _with_token_lookahead(
    batches: Iterable[_TokenizedBatch], lookahead: int
) -> Iterator[tuple[_TokenizedBatch, int]]:
    """Yield each batch with the number of tokens buffered after it: at least ``lookahead`` until the input ends."""
    buffer: deque[_TokenizedBatch] = deque()
    buffered_tokens = 0
    for batch in chain(batches, [None]):
        if batch:
            buffer.append(batch)
            buffered_tokens += len(batch.ids)
        while buffer and (
            not batch or buffered_tokens - len(buffer[0].ids) >= lookahead
        ):
            buffered_tokens -= len(buffer[0].ids)
            yield buffer.popleft(), buffered_tokens
