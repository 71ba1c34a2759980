"""Vectorised computation of Hilbert curve indices.

Uses the algorithm from Skilling, "Programming the Hilbert curve" (2004).
"""

import numpy as np

# A key must fit in a signed 64-bit integer.
KEY_BITS = 63


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of ``cells``, given ``bits`` bits per coordinate."""
    if bits * cells.shape[1] > KEY_BITS:
        raise ValueError(f"a key has at most {KEY_BITS} bits")
    axes = np.array(cells.T, np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = (axis >> level & 1).astype(bool)
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_bit_set, low_mask, swap_mask)
            axis ^= swap_mask

    gray = np.zeros(len(cells), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            gray = gray << 1 | axis >> level & 1
    for shift in (1, 2, 4, 8, 16, 32):
        gray ^= gray >> shift
    return gray
