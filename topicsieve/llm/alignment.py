"""Banded edit distance using a bit-parallel algorithm (Hyyrö, "A Bit-Vector Algorithm
for Computing Levenshtein and Damerau Edit Distances", 2003)."""

import numpy as np

# Most near-duplicates differ by only a few edits, so try narrow bands first.
_INITIAL_BAND_WIDTH = 64


def within_edit_distance(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> bool:
    """Return whether the Levenshtein distance between two sequences is at most `max_distance`."""
    length_diff = abs(len(left) - len(right))
    if length_diff > max_distance:
        return False
    for _ in range(2):
        min_length = min(len(left), len(right))
        prefix_length = np.append(
            left[:min_length] != right[:min_length], True
        ).argmax()
        left = left[prefix_length:][::-1]
        right = right[prefix_length:][::-1]
    if max(len(left), len(right)) <= max_distance:
        return True

    rows = left.tolist()
    columns = right.tolist()
    band_width = length_diff + _INITIAL_BAND_WIDTH
    while band_width < max_distance / 2:
        if _within_banded_distance(rows, columns, band_width):
            return True
        band_width *= 4
    return _within_banded_distance(rows, columns, max_distance)


def _within_banded_distance(
    rows: list[int], columns: list[int], max_distance: int
) -> bool:
    """Check the distance using only diagonals that a path of up to `max_distance` edits can visit.

    In each column, bit t represents row `column + min_diag + t`. The bit vectors `vp` and `vn`
    mark positive and negative vertical deltas, i.e. changes in distance from one row to the next.
    """
    target_diag = len(rows) - len(columns)
    slack = (max_distance - abs(target_diag)) // 2
    min_diag = min(0, target_diag) - slack
    max_diag = max(0, target_diag) + slack
    band_mask = (2 << max_diag - min_diag) - 1
    target_bit = 1 << target_diag - min_diag
    vn = (1 << -min_diag) - 1
    vp, distance = band_mask ^ vn, abs(target_diag)

    # Map each symbol to a base row and a bitmask of its occurrences in the band from that row on.
    symbol_masks: dict[int, tuple[int, int]] = {}
    for column in range(-max_diag, len(columns)):
        top, bottom = column + min_diag, column + max_diag
        if bottom < len(rows):
            base_row, mask = symbol_masks.get(rows[bottom]) or (bottom, 0)
            if base_row < top:
                base_row, mask = top, mask >> top - base_row
            symbol_masks[rows[bottom]] = base_row, mask | 1 << bottom - base_row
        if column < 0:
            continue

        base_row, mask = symbol_masks.get(columns[column]) or (top, 0)
        match_mask = (
            mask << base_row - top if base_row >= top else mask >> top - base_row
        )
        d0 = ((((match_mask & vp) + vp) ^ vp) | match_mask | vn) & band_mask
        hp = vn | band_mask ^ (d0 | vp)
        vp = d0 & vp | band_mask ^ (d0 >> 1 | hp)
        vn = d0 >> 1 & hp
        distance += not d0 & target_bit
        if distance > max_distance:
            return False
    return True
