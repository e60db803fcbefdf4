"""Hilbert curve indexing, based on Skilling, "Programming the Hilbert curve" (2004)."""

import numpy as np


def hilbert_keys(coords: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of grid coordinates.

    Coordinates must be below ``2**bits``, and ``bits`` times the number of dimensions must not exceed 63.
    """
    axes = coords.T.astype(np.int64)
    bit_masks = [1 << bit for bit in range(bits - 1, 0, -1)]
    for mask in bit_masks:
        for axis in axes:
            is_bit_set = axis & mask != 0
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & (mask - 1))
            axes[0] ^= np.where(is_bit_set, mask - 1, swap_mask)
            axis ^= swap_mask

    axes = np.bitwise_xor.accumulate(axes, axis=0)
    flip_mask = np.zeros(len(coords), np.int64)
    for mask in bit_masks:
        flip_mask ^= np.where(axes[-1] & mask, mask - 1, 0)

    keys = np.zeros(len(coords), np.int64)
    for bit in reversed(range(bits)):
        for axis in axes ^ flip_mask:
            keys = keys << 1 | axis >> bit & 1
    return keys
