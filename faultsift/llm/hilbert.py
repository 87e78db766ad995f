"""Hilbert curve keys over random projections of a vector space, with a shifted grid per curve."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_AXES, _BITS = 12, 10
# Grid width in standard deviations. Values outside the grid are clipped to its edge cells.
_GRID_SPAN = 8.0


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of cell coordinates, as big-endian bytes.

    See Skilling, "Programming the Hilbert Curve", 2004.
    """
    axes = cells.T.astype(np.uint16, order="C")
    levels = range(bits - 1, 0, -1)
    for level in levels:
        low_mask = np.uint16((1 << level) - 1)
        for axis in axes:
            invert_mask = (axis >> level & 1) * low_mask
            swap_mask = (axes[0] ^ axis) & (low_mask ^ invert_mask)
            axes[0] ^= invert_mask | swap_mask
            axis ^= swap_mask
    axes = np.bitwise_xor.accumulate(axes)
    flip_mask = np.zeros(len(cells), np.uint16)
    for level in levels:
        flip_mask ^= (axes[-1] >> level & 1) * np.uint16((1 << level) - 1)
    axes ^= flip_mask
    bit_planes = [
        (axes >> level & 1).astype(np.uint8) for level in reversed(range(bits))
    ]
    return np.packbits(np.concatenate(bit_planes).T, axis=1)


@dataclass(frozen=True)
class CurveProjections:
    """Per-curve affine transforms that map vectors onto a unit-width grid."""

    projections: np.ndarray
    shifts: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_curves: int, seed: int) -> CurveProjections:
        """Generate a random orthogonal projection per curve and fit its grid to the sample."""
        rng = np.random.default_rng(seed)
        n_axes = min(_AXES, sample.shape[1])
        projections, shifts = [], []
        for _ in range(n_curves):
            directions = np.linalg.qr(rng.standard_normal((sample.shape[1], n_axes)))[0]
            projected = sample @ directions
            centre = np.median(projected, axis=0)
            # The median absolute deviation is robust to outliers and is about 0.67 standard
            # deviations for normally distributed data.
            width = _GRID_SPAN * (np.median(np.abs(projected - centre)) / 0.67 or 1.0)
            projections.append(directions / width)
            shifts.append(
                0.5 - centre / width + rng.uniform(-0.5, 0.5, n_axes) / _GRID_SPAN
            )
        return cls(np.hstack(projections), np.array(shifts))

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return one row of key bytes per (vector, curve) pair, ordered by vector, then curve."""
        coordinates = vectors @ self.projections + self.shifts.ravel()
        cells = np.clip(coordinates * (1 << _BITS), 0, (1 << _BITS) - 1)
        return hilbert_keys(cells.reshape(-1, self.shifts.shape[1]), _BITS)
