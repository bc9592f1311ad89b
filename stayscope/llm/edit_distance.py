"""Banded Levenshtein distance for strings that are expected to be similar."""

from __future__ import annotations

from bisect import bisect_left


def _common_prefix_length(a: str, b: str) -> int:
    return bisect_left(
        range(min(len(a), len(b))), True, key=lambda i: a[: i + 1] != b[: i + 1]
    )


def banded_edit_distance(a: str, b: str, limit: int) -> int:
    """Return the edit distance in code points, or ``limit + 1`` if it exceeds ``limit``.

    Only diagonals within ``limit`` of the main diagonal are computed, one column per step, using
    bit vectors of deltas (Myers 1999, with the diagonal band of Hyyrö 2003).
    """
    length_diff = len(a) - len(b)
    if abs(length_diff) > limit:
        return limit + 1
    for _ in ("prefix", "suffix"):
        common_length = _common_prefix_length(a, b)
        a = a[common_length:][::-1]
        b = b[common_length:][::-1]

    band_mask = (1 << 2 * limit + 1) - 1
    high_bit = 1 << 2 * limit
    vert_neg = (1 << limit) - 1
    vert_pos = band_mask ^ vert_neg
    # Per character: a bitmask of its positions in the band and the column of the last update.
    char_masks: dict[str, tuple[int, int]] = {}
    distance = abs(length_diff)
    for column in range(-limit, len(b)):
        if column + limit < len(a):
            bits, last_column = char_masks.get(a[column + limit], (0, column))
            char_masks[a[column + limit]] = (
                bits >> column - last_column | high_bit,
                column,
            )
        if column < 0:
            continue
        bits, last_column = char_masks.get(b[column], (0, column))
        matches = bits >> column - last_column
        diag_zero = (
            (((matches & vert_pos) + vert_pos) ^ vert_pos) | matches | vert_neg
        ) & band_mask
        distance += not diag_zero >> limit + length_diff & 1
        if distance > limit:
            break
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = diag_zero & vert_pos
        vert_pos = (horiz_neg | ~(diag_zero >> 1 | horiz_pos)) & band_mask
        vert_neg = diag_zero >> 1 & horiz_pos
    return distance
