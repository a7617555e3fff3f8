"""Banded edit distance between two sequences of word ids."""

import numpy as np

_STRIPE_COLUMNS = 128


def within_edits(first: np.ndarray, second: np.ndarray, limit: int) -> bool:
    """Check whether the Levenshtein distance between `first` and `second` is at most `limit`.

    Uses Myers' bit-parallel algorithm, where the bit vectors `vp` and `vn` hold the positive and
    negative vertical deltas of a distance matrix column. Only the band of rows reachable within
    `limit` edits is stored, and the band shifts down once per stripe of columns.
    """
    longer, shorter = sorted((first, second), key=len, reverse=True)
    length_diff = len(longer) - len(shorter)
    if length_diff > limit:
        return False
    if length_diff + np.count_nonzero(longer[: len(shorter)] != shorter) <= limit:
        return True

    margin = (limit - length_diff) // 2
    top = bottom = vp = vn = distance_at_top = 0
    for start in range(0, len(shorter), _STRIPE_COLUMNS):
        stripe = shorter[start : start + _STRIPE_COLUMNS]
        end = start + len(stripe)
        new_top = max(0, start - margin)
        new_bottom = min(len(longer), end + length_diff + margin)
        vp |= _low_bits_mask(new_bottom - bottom) << bottom - top
        distance_at_top += _column_delta(vp, vn, new_top - top) + len(stripe)
        vp, vn = vp >> new_top - top, vn >> new_top - top
        top = new_top
        bottom = new_bottom
        band_mask = _low_bits_mask(new_bottom - new_top)

        for match_bytes in np.packbits(
            stripe[:, None] == longer[top:bottom], axis=1, bitorder="little"
        ):
            eq = int.from_bytes(match_bytes, "little")
            d0 = ((eq & vp) + vp ^ vp) | eq | vn
            hp = (vn | band_mask ^ (d0 | vp)) << 1 | 1
            hn = (d0 & vp) << 1
            vp = (hn | band_mask ^ (d0 | hp)) & band_mask
            vn = d0 & hp & band_mask

        # Distances never decrease along a diagonal, so this cell is a lower bound on the result.
        if distance_at_top + _column_delta(vp, vn, end + length_diff - top) > limit:
            return False
    return True


def _low_bits_mask(num_bits: int) -> int:
    return (1 << num_bits) - 1


def _column_delta(vp: int, vn: int, num_rows: int) -> int:
    """Sum a column's vertical deltas over its first `num_rows` rows."""
    return (vp & _low_bits_mask(num_rows)).bit_count() - (
        vn & _low_bits_mask(num_rows)
    ).bit_count()
