"""NumPy routines for decomposition tasks: envelopes, sifting and the normalised Hilbert transform.

Each signal is a matrix row, scaled to a magnitude below one. The rows are processed as one flattened array, so
thousands of short signals need the same few vectorised operations as a single long one.

See Huang et al. 1998 for empirical mode decomposition and Huang et al. 2009 for the normalised transform.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa

# Sifting stops when the mean envelope's share of the energy falls below the tolerance, or at the iteration limit.
SIFT_TOLERANCE = 0.1
MAX_SIFT_ITERATIONS = 1_000
# Number of times a mode is divided by its envelope to normalise its peaks to one.
NORMALISATION_ITERATIONS = 3
# Differences this small are floating-point noise from earlier subtractions and are treated as flat.
FLAT_STEP_TOLERANCE = 2.0**-44
# A knot's influence on a spline decays by a factor of about 3.7 per knot, dropping below float precision after 32.
SOLVER_STRIDES = (1, 2, 4, 8, 16)
KNOT_MARGIN = 34
# Return results to Spark in batches of this many rows, so that the JVM never holds a whole series in memory.
BATCH_ROWS = 16_384

SlopeFunction = Callable[[np.ndarray, np.ndarray], np.ndarray]


def power_of_two_scale(magnitude: np.ndarray | float) -> np.ndarray:
    """Return the next power of two above ``magnitude``. Dividing by it loses no precision."""
    return np.ldexp(1.0, np.minimum(np.frexp(magnitude)[1], 1023))


def find_nonflat_steps(signals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat indices of samples that differ from the next in their row, and whether each step rises."""
    steps = np.diff(signals, append=signals[..., -1:]).ravel()
    step_indices = np.flatnonzero(np.abs(steps) > FLAT_STEP_TOLERANCE)
    return step_indices, steps[step_indices] > 0


def find_local_extrema(signals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat indices of the local maxima and minima. A plateau's extremum is its last sample."""
    step_indices, is_rising = find_nonflat_steps(signals)
    reversals = np.flatnonzero(is_rising[1:] != is_rising[:-1]) + 1
    reversals = reversals[
        step_indices[reversals] // signals.shape[1]
        == step_indices[reversals - 1] // signals.shape[1]
    ]
    extrema = step_indices[reversals]
    is_minimum = is_rising[reversals]
    return extrema[~is_minimum], extrema[is_minimum]


def spline_slopes(links: np.ndarray, secants: np.ndarray) -> np.ndarray:
    """Compute the knot slopes of a natural cubic spline by cyclic reduction of its tridiagonal system.

    Entry ``i`` of both arguments describes the interval before knot ``i``. ``links`` holds the reciprocal of the
    interval width, or zero where a new signal begins.
    """
    diagonal = 2 * (links[:-1] + links[1:])
    rhs_terms = links * secants
    lower = links[:-1] / diagonal
    upper = links[1:] / diagonal
    slopes = 3 * (rhs_terms[:-1] + rhs_terms[1:]) / diagonal
    for stride in SOLVER_STRIDES:
        pivot = np.ones_like(slopes)
        reduced = slopes.copy()
        coupling = lower[stride:] * upper[:-stride]
        pivot[stride:] -= coupling
        pivot[:-stride] -= coupling
        reduced[stride:] -= lower[stride:] * slopes[:-stride]
        reduced[:-stride] -= upper[:-stride] * slopes[stride:]
        lower[stride:] = -lower[stride:] * lower[:-stride]
        upper[:-stride] = -upper[:-stride] * upper[stride:]
        lower = lower / pivot
        upper = upper / pivot
        slopes = reduced / pivot
    return slopes


def monotone_slopes(links: np.ndarray, secants: np.ndarray) -> np.ndarray:
    """Compute the knot slopes of a monotone cubic, which never overshoots its knots (Fritsch and Butland, 1984)."""
    secants = secants * (links > 0)
    product = secants[:-1] * secants[1:]
    secant_sum = secants[:-1] + secants[1:]
    return np.divide(
        2 * product, secant_sum, out=np.zeros_like(product), where=product > 0
    )


def interpolate_envelope(
    knots: np.ndarray,
    knot_values: np.ndarray,
    length: int,
    start: int,
    stop: int,
    slope_fn: SlopeFunction,
) -> np.ndarray:
    """Interpolate the upper envelope at samples ``start`` to ``stop``, for signals of ``length`` samples each.

    The knots include each signal's endpoints. An endpoint below its adjacent peak is raised to that peak's value,
    which prevents large swings at the boundaries, where no peak constrains the envelope.
    """
    knot_values = knot_values.copy()
    positions = knots % length
    first_knots = np.flatnonzero(positions == 0)
    last_knots = np.flatnonzero(positions == length - 1)
    knot_values[first_knots] = np.maximum(
        knot_values[first_knots], knot_values[first_knots + 1]
    )
    knot_values[last_knots] = np.maximum(
        knot_values[last_knots], knot_values[last_knots - 1]
    )

    inverse_widths = np.zeros(len(knots) + 1)
    secants = np.zeros(len(knots) + 1)
    inverse_widths[1:-1] = 1 / np.diff(knots)
    inverse_widths[first_knots] = 0
    secants[1:-1] = np.diff(knot_values) * inverse_widths[1:-1]
    slopes = slope_fn(inverse_widths, secants)

    inverse_width = inverse_widths[1:]
    secant = secants[1:]
    cubic_term = (slopes + np.append(slopes[1:], 0) - 2 * secant) * inverse_width
    counts = np.diff(np.clip(knots, start, stop), append=stop)
    offset = np.arange(start, stop, dtype=np.float64)
    offset -= np.repeat(knots.astype(np.float64), counts)
    envelope = np.repeat(cubic_term * inverse_width, counts)
    for coefficient in (
        (secant - slopes) * inverse_width - cubic_term,
        slopes,
        knot_values,
    ):
        envelope *= offset
        envelope += np.repeat(coefficient, counts)
    return envelope


def upper_envelope(
    signals: np.ndarray, peaks: np.ndarray, slope_fn: SlopeFunction
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's envelope through its peaks, and a mask of the rows that have the required two peaks."""
    num_rows, length = signals.shape
    is_knot = np.zeros(signals.shape, dtype=bool)
    is_knot[:, [0, -1]] = True
    is_knot.ravel()[peaks] = True
    knots = np.flatnonzero(is_knot)
    envelope = interpolate_envelope(
        knots, signals.ravel()[knots], length, 0, signals.size, slope_fn
    )
    return (
        envelope.reshape(signals.shape),
        np.bincount(peaks // length, minlength=num_rows) >= 2,
    )


def sift(
    signals: np.ndarray, max_modes: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(row_indices, mode)`` for each mode, highest frequency first, covering the rows that have that mode.

    A residual with fewer than two maxima or two minima is its row's last mode.
    """
    row_indices = np.arange(len(signals))
    residual = signals
    for _ in range(max_modes):
        mode = residual.copy()
        unconverged = np.arange(len(row_indices))
        oscillates = np.zeros(len(row_indices), dtype=bool)
        for _ in range(MAX_SIFT_ITERATIONS):
            candidate = mode[unconverged]
            mean, has_envelopes = _mean_envelope(candidate)
            oscillates[unconverged] |= has_envelopes
            mode[unconverged] = candidate - mean
            unconverged = unconverged[
                has_envelopes
                & (signal_energy(mean) >= SIFT_TOLERANCE * signal_energy(candidate))
            ]
            if not len(unconverged):
                break
        yield row_indices, mode
        row_indices = row_indices[oscillates]
        residual = (residual - mode)[oscillates]
        if not len(row_indices):
            return


def signal_energy(signals: np.ndarray) -> np.ndarray:
    """Return the sum of squares of each signal."""
    return np.square(signals).sum(axis=-1)


def _mean_envelope(signals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    maxima, minima = find_local_extrema(signals)
    upper, has_upper = upper_envelope(signals, maxima, spline_slopes)
    negated_lower, has_lower = upper_envelope(-signals, minima, spline_slopes)
    has_envelopes = has_upper & has_lower
    return (upper - negated_lower) * (has_envelopes[:, None] / 2), has_envelopes


def split_amplitude_and_carrier(modes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each mode's amplitude (NaN with fewer than two peaks) and carrier (the mode normalised to unit peaks)."""
    carrier, amplitude = modes, None
    for _ in range(NORMALISATION_ITERATIONS):
        magnitude = np.abs(carrier)
        envelope, has_envelope = upper_envelope(
            magnitude, find_local_extrema(magnitude)[0], monotone_slopes
        )
        if amplitude is None:
            amplitude = np.where(has_envelope[:, None], envelope, np.nan)
        envelope[~has_envelope] = 1
        carrier = carrier / envelope
    return amplitude, carrier


def final_amplitude_and_phase(modes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each mode's amplitude and phase at its last sample, or NaN if it has fewer than two peaks.

    The Hilbert transform is least accurate there because it depends on future samples. The phase is instead computed
    by direct quadrature, from the ratio of the sample to the amplitude and the direction of the last step.
    """
    magnitude = np.abs(modes)
    peaks = find_local_extrema(magnitude)[0]
    peak_counts = np.bincount(peaks // modes.shape[1], minlength=len(modes))
    last_peak = np.append(np.nan, magnitude.ravel()[peaks])[
        np.cumsum(peak_counts) * (peak_counts >= 2)
    ]
    amplitude = np.maximum(last_peak, magnitude[:, -1])
    carrier = modes[:, -1] / amplitude
    return amplitude, instantaneous_phase(
        carrier,
        np.copysign(np.sqrt(1 - np.square(carrier)), modes[:, -2] - modes[:, -1]),
    )


def next_fast_fft_length(length: int) -> int:
    """Round ``length`` up to an even length with only small prime factors. Other FFT lengths are many times slower."""
    unit = 1 << max(int(length).bit_length() - 4, 1)
    return min(
        unit * factor for factor in (8, 9, 10, 12, 15, 16) if unit * factor >= length
    )


def hilbert_transform(signal: np.ndarray) -> np.ndarray:
    """Compute the circular Hilbert transform of a signal zero-padded to ``next_fast_fft_length``."""
    fft_length = next_fast_fft_length(len(signal))
    return np.fft.irfft(-1j * np.fft.rfft(signal, fft_length), fft_length)[
        : len(signal)
    ]


def instantaneous_phase(carrier: np.ndarray, quadrature: np.ndarray) -> np.ndarray:
    """Return the phase from 0 to 2 pi, with 0 at the mode's upward zero crossing."""
    return np.arctan2(carrier, -quadrature) % (2 * np.pi)


def instantaneous_frequency(phase: np.ndarray) -> np.ndarray:
    """Return one signal's frequency in cycles per sample, averaging the phase steps on either side of each sample."""
    steps = (np.diff(phase) + np.pi) % (2 * np.pi) - np.pi
    return (np.append(steps[:1], steps) + np.append(steps, steps[-1:])) / (4 * np.pi)


def append_measure_columns(
    input_table: pa.Table, names: Iterable[str], measures: Mapping[str, np.ndarray]
) -> pa.Table:
    """Append one double column per name to ``input_table``, with nulls for missing modes and non-finite values."""
    columns = dict(zip(input_table.column_names, input_table.columns))
    nulls = pa.nulls(len(input_table), pa.float64())
    for name in names:
        columns[name] = (
            pa.array(measures[name], mask=~np.isfinite(measures[name]))
            if name in measures
            else nulls
        )
    table = pa.table(columns)
    return pa.Table.from_batches(table.to_batches(BATCH_ROWS), table.schema)
