"""Naive reference implementation of empirical mode decomposition (EMD) for tests, using loops and a dense solver."""

from __future__ import annotations

import numpy as np


def find_extrema(
    signal: np.ndarray, tolerance: float = 0.0
) -> tuple[list[int], list[int]]:
    """Return the indices of the local maxima and minima, ignoring steps no larger than ``tolerance``."""
    maxima, minima, direction = [], [], 0
    for index, step in enumerate(np.diff(signal)):
        if abs(step) > tolerance:
            if direction * step < 0:
                (maxima if direction > 0 else minima).append(index)
            direction = np.sign(step)
    return maxima, minima


def natural_spline(knots: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Evaluate the natural cubic spline through the knots at every integer position from the first knot to the last."""
    widths = np.diff(knots)
    matrix = np.eye(len(knots))
    rhs = np.zeros(len(knots))
    for i in range(1, len(knots) - 1):
        matrix[i, i - 1 : i + 2] = (
            widths[i - 1],
            2 * (widths[i - 1] + widths[i]),
            widths[i],
        )
    rhs[1:-1] = 6 * np.diff(np.diff(values) / widths)
    curvature = np.linalg.solve(matrix, rhs)
    positions = np.arange(knots[0], knots[-1] + 1)
    left = np.minimum(
        np.searchsorted(knots, positions, side="right") - 1, len(widths) - 1
    )
    right_weight = (positions - knots[left]) / widths[left]
    left_weight = 1 - right_weight
    cubic_term = (
        (
            (left_weight**3 - left_weight) * curvature[left]
            + (right_weight**3 - right_weight) * curvature[left + 1]
        )
        * widths[left] ** 2
        / 6
    )
    return left_weight * values[left] + right_weight * values[left + 1] + cubic_term


def upper_envelope(signal: np.ndarray, peaks: list[int]) -> np.ndarray:
    """Interpolate a spline through the peaks and both endpoints, raising each endpoint to its nearest peak if lower."""
    knot_values = [
        max(signal[0], signal[peaks[0]]),
        *signal[peaks],
        max(signal[-1], signal[peaks[-1]]),
    ]
    return natural_spline(np.array([0, *peaks, len(signal) - 1]), np.array(knot_values))


def reference_modes(signal: np.ndarray, max_modes: int = 16) -> list[np.ndarray]:
    """Decompose a signal into its modes, highest frequency first."""
    noise_floor = 1e-13 * np.abs(signal).max()
    modes, residual = [], signal
    while len(modes) < max_modes:
        if min(map(len, find_extrema(residual, noise_floor))) < 2:
            return [*modes, residual]
        mode = residual
        while min(map(len, extrema := find_extrema(mode, noise_floor))) >= 2:
            mean = (
                upper_envelope(mode, extrema[0]) - upper_envelope(-mode, extrema[1])
            ) / 2
            converged = mean @ mean < 0.1 * (mode @ mode)
            mode = mode - mean
            if converged:
                break
        modes.append(mode)
        residual = residual - mode
    return modes
