"""Check the edit similarity of two lines without computing the full edit distance matrix."""

from __future__ import annotations

_STRIPS, _MIN_STRIP = 64, 64


def is_edit_similar(first: str, second: str, similarity: float) -> bool:
    """Check whether the edit distance of two normalized lines is at most ``1 - similarity`` of the longer length."""
    limit = int((1 - similarity) * max(len(first), len(second)) + 1e-9)
    if abs(len(first) - len(second)) > limit:
        return False
    left, right = first.split(" "), second.split(" ")
    for _ in ("end", "start"):
        while len(left) > 1 and len(right) > 1 and left[-1] == right[-1]:
            del left[-1], right[-1]
        left, right = left[::-1], right[::-1]
    # A word diff is an upper bound that accepts most near-duplicates in linear time; the exact distance is quadratic.
    return (
        _is_word_diff_within_limit(left, right, limit)
        or edit_distance(" ".join(left), " ".join(right), limit) <= limit
    )


def edit_distance(first: str, second: str, limit: int | None = None) -> int:
    """Return the Levenshtein distance, or some value above ``limit`` if the distance exceeds it.

    Uses Myers's bit-parallel algorithm, with matrix columns encoded as integer bit vectors. Each strip of columns
    covers only the band of rows that a path within the limit can cross. The computation stops early once the diagonal
    leading to the last cell exceeds the limit.
    """
    limit = len(first) + len(second) if limit is None else limit
    length_diff = len(first) - len(second)
    if abs(length_diff) > limit:
        return abs(length_diff)
    strip_width, char_masks = max(_MIN_STRIP, len(second) // _STRIPS), {}
    # Rows low to high are encoded as the score above the band, plus bitmasks of the +1 (rises) and -1 (falls) deltas.
    low = high = top_score = rises = falls = 0
    distance = abs(length_diff)
    for start in range(0, len(second), strip_width):
        chars = second[start : start + strip_width]
        end = min(start + strip_width, len(second))
        shift = max(0, start - (limit - length_diff) // 2) - low
        top_score += _net_rise(rises, falls, shift)
        low, overlap, high = (
            low + shift,
            high - low - shift,
            min(len(first), end + (limit + length_diff) // 2),
        )
        band_mask = (1 << high - low) - 1
        rises = rises >> shift | band_mask >> overlap << overlap
        falls = falls >> shift
        char_masks = {char: mask >> shift for char, mask in char_masks.items()}
        for row, char in enumerate(first[low + overlap : high], overlap):
            char_masks[char] = char_masks.get(char, 0) | 1 << row
        for char in chars:
            matches = char_masks.get(char, 0) | falls
            diag_zero = (((matches & rises) + rises ^ rises) | matches) & band_mask
            horiz_rises = (falls | (diag_zero | rises) ^ band_mask) << 1 | 1
            rises = (
                (rises & diag_zero) << 1 | (diag_zero | horiz_rises) ^ band_mask
            ) & band_mask
            falls = horiz_rises & diag_zero
        top_score += len(chars)
        if (
            end + length_diff >= 0
            and (
                distance := top_score + _net_rise(rises, falls, end + length_diff - low)
            )
            > limit
        ):
            break
    return distance


def _net_rise(rises: int, falls: int, rows: int) -> int:
    return (rises & (1 << rows) - 1).bit_count() - (falls & (1 << rows) - 1).bit_count()


def _is_word_diff_within_limit(left: list[str], right: list[str], limit: int) -> bool:
    """Check whether the word spans that differ between two lines total at most ``limit`` characters."""
    i = 0
    j = 0
    n_left = len(left)
    n_right = len(right)
    while limit >= 0 and (i < n_left or j < n_right):
        if i < n_left and j < n_right and left[i] == right[j]:
            i, j = i + 1, j + 1
            continue
        left_end, right_end = _find_next_common_bigram(left, right, i, j)
        limit -= 1 + max(
            len(" ".join(left[i:left_end])), len(" ".join(right[j:right_end]))
        )
        i, j = left_end, right_end
    return limit >= 0


def _find_next_common_bigram(
    left: list[str], right: list[str], i: int, j: int
) -> tuple[int, int]:
    """Return the positions of the nearest common bigram at or after ``i`` and ``j``, or the line ends if none."""
    left_positions, right_positions = {}, {}
    while i < len(left) or j < len(right):
        left_bigram = tuple(left[i : i + 2])
        right_bigram = tuple(right[j : j + 2])
        left_positions.setdefault(left_bigram, i)
        right_positions.setdefault(right_bigram, j)
        for bigram in (left_bigram, right_bigram):
            if bigram in left_positions and bigram in right_positions:
                return left_positions[bigram], right_positions[bigram]
        i, j = i + 1, j + 1
    return len(left), len(right)
