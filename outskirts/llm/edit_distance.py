"""Banded bit-parallel edit distance (Myers, 1999, with the diagonal band of Hyyrö, 2003)."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def is_within_edit_distance(
    left: Sequence[str], right: Sequence[str], max_edits: int
) -> bool:
    """Check whether the Levenshtein distance between two strings or word lists is at most ``max_edits``.

    Such an alignment must lie within the 2 * max_edits + 1 diagonals around the main diagonal. Each column of that
    band is stored as two bit vectors marking the positive and negative vertical deltas from the row above.
    """
    distance = abs(len(left) - len(right))
    if distance > max_edits:
        return False
    pattern, text = _strip_common_affixes(left, right)
    band_mask = (1 << 2 * max_edits + 1) - 1
    bottom_row_bit = 1 << 2 * max_edits
    final_diagonal_bit = 1 << max_edits + len(pattern) - len(text)
    vert_neg = (1 << max_edits) - 1
    vert_pos = band_mask ^ vert_neg
    # Maps each symbol to its bitmask of matching band rows and the column where that mask was last updated.
    match_masks: dict[int, tuple[int, int]] = {}
    for column in range(-max_edits, len(text)):
        if column + max_edits < len(pattern):
            mask, last_column = match_masks.get(
                pattern[column + max_edits], (0, column)
            )
            match_masks[pattern[column + max_edits]] = (
                mask >> column - last_column | bottom_row_bit,
                column,
            )
        if column < 0:
            continue
        mask, last_column = match_masks.get(text[column], (0, column))
        matches = mask >> column - last_column
        diag_zero = (
            (((matches & vert_pos) + vert_pos) ^ vert_pos) | matches | vert_neg
        ) & band_mask
        # Distances never decrease along a diagonal, so tracking the one that ends in the last cell allows early exit.
        distance += not diag_zero & final_diagonal_bit
        if distance > max_edits:
            return False
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = diag_zero & vert_pos
        vert_pos = (horiz_neg | ~(diag_zero >> 1 | horiz_pos)) & band_mask
        vert_neg = diag_zero >> 1 & horiz_pos
    return True


def _strip_common_affixes(
    left: Sequence[str], right: Sequence[str]
) -> tuple[list[int], list[int]]:
    if isinstance(left, str):
        left_codes, right_codes = (
            np.frombuffer(text.encode("utf-32-le"), "<u4") for text in (left, right)
        )
    else:
        vocabulary = {word: code for code, word in enumerate([*left, *right])}
        left_codes, right_codes = (
            np.fromiter(map(vocabulary.get, words), np.int64) for words in (left, right)
        )
    for _ in range(2):
        min_length = min(len(left_codes), len(right_codes))
        prefix_length = np.append(
            left_codes[:min_length] != right_codes[:min_length], True
        ).argmax()
        left_codes = left_codes[prefix_length:][::-1]
        right_codes = right_codes[prefix_length:][::-1]
    return left_codes.tolist(), right_codes.tolist()
