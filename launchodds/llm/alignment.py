"""Banded edit distance between two token sequences."""

from collections.abc import Sequence

_STRIP_SIZE = 2048
EPSILON = 1e-9


def is_within_edit_distance(
    left: Sequence[int],
    right: Sequence[int],
    max_distance: int,
    strip_size: int = _STRIP_SIZE,
) -> bool:
    """Return whether the Levenshtein distance between two sequences is at most ``max_distance``.

    Such an alignment stays within a band of ``max_distance`` diagonals (Ukkonen 1985). The band is processed in
    strips of rows, column by column, with the deltas between adjacent cells stored as bit vectors (Myers 1999).
    """
    shorter, longer = sorted((left, right), key=len)
    length_diff = len(longer) - len(shorter)
    if (
        length_diff > max_distance
        or len(longer) - sum(map(set(shorter).__contains__, longer)) > max_distance
    ):
        return False
    band_margin = (max_distance - length_diff) // 2
    h_deltas = [1] * len(longer)
    for start_row in range(0, len(shorter), strip_size):
        height = min(strip_size, len(shorter) - start_row)
        match_masks = {}
        for row, token in enumerate(shorter[start_row : start_row + height]):
            match_masks[token] = match_masks.get(token, 0) | 1 << row
        strip_mask = (1 << height) - 1
        last_row = height - 1
        v_pos, v_neg = strip_mask, 0
        for column in range(
            max(0, start_row - band_margin),
            min(len(longer), start_row + height + length_diff + band_margin),
        ):
            match_mask = match_masks.get(longer[column], 0)
            h_in = h_deltas[column]
            x_vertical = match_mask | v_neg
            match_mask |= h_in < 0
            x_horizontal = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask
            h_pos = v_neg | (strip_mask & ~(x_horizontal | v_pos))
            h_neg = v_pos & x_horizontal
            h_deltas[column] = (h_pos >> last_row) - (h_neg >> last_row)
            h_pos = h_pos << 1 | (h_in > 0)
            h_neg = h_neg << 1 | (h_in < 0)
            v_pos = (h_neg | ~(x_vertical | h_pos)) & strip_mask
            v_neg = h_pos & x_vertical
    return len(shorter) + sum(h_deltas) <= max_distance


def are_similar(left: Sequence[int], right: Sequence[int], threshold: float) -> bool:
    """Return whether the edit similarity, ``1 - distance / longer length``, is at least ``threshold``.

    Most long near-duplicates differ by only a few edits, so narrower bands are tried before the full width.
    """
    band_widths = [int((1 - threshold) * max(len(left), len(right)) + EPSILON)]
    while band_widths[-1] > _STRIP_SIZE:
        band_widths.append(band_widths[-1] // 4)
    return any(
        is_within_edit_distance(left, right, max_distance)
        for max_distance in reversed(band_widths)
    )
