"""Order points along a Hilbert curve, so that rows near each other in a table are near each other in space."""

from __future__ import annotations

import numpy as np

BITS = 4
MAX_DIMENSIONS = 15


def curve_places(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place on the Hilbert curve of each row of ``cells``, whose values have ``bits`` bits.

    Skilling's method: rotate and reflect the axes from the coarsest bit down, turn
    the result into Gray code, and read the bits across the axes.
    """
    axes = [column.copy() for column in cells.T.astype(np.int64)]
    for bit in reversed(range(1, bits)):
        below = (1 << bit) - 1
        for axis in axes:
            upper = axis >> bit & 1 == 1
            swapped = np.where(upper, 0, (axes[0] ^ axis) & below)
            axes[0] ^= np.where(upper, below, swapped)
            axis ^= swapped
    for before, axis in zip(axes, axes[1:], strict=False):
        axis ^= before
    flips = np.zeros_like(axes[0])
    for bit in range(1, bits):
        flips ^= np.where(axes[-1] >> bit & 1 == 1, (1 << bit) - 1, 0)
    place = np.zeros_like(axes[0])
    for bit in reversed(range(bits)):
        for axis in axes:
            place = place << 1 | (axis ^ flips) >> bit & 1
    return place


def cells(points: np.ndarray, centres: np.ndarray, spreads: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Cut each dimension into equal steps over two standard deviations around its mean."""
    steps = (points - centres) / np.where(spreads > 0, 4 * spreads, 1) + 0.5
    return np.clip(steps * (1 << bits), 0, (1 << bits) - 1).astype(np.int64)
