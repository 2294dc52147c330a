"""Supported resolutions, data sources and run parameters."""

from __future__ import annotations

from dataclasses import dataclass

# Supported bar intervals in seconds. Each one evenly divides all longer ones.
RESOLUTIONS = {
    "1Min": 60,
    "5Min": 300,
    "15Min": 900,
    "30Min": 1800,
    "1H": 3600,
    "4H": 14400,
    "1D": 86400,
}

# Identifiers used in requests for the two sources of one-minute bars.
FEED_SOURCE = "market_store"
HISTORY_SOURCE = "postgres"

# Default run parameters. The lookback is one week of one-minute bars.
DEFAULT_THRESH = 1e-4
DEFAULT_FDIM = 0.3
DEFAULT_LOOKBACK = 10_080
MAX_MODES = 16

# Valid ranges, inclusive. They keep a differencing filter below 40,000 weights.
THRESH_RANGE = (1e-6, 1.0)
FDIM_RANGE = (0.0, 2.0)
LOOKBACK_RANGE = (1, 1_000_000_000)


def resolution_seconds(name: str) -> int:
    """Return the length of a resolution in seconds. Raise ``ValueError`` for an unknown name."""
    if name not in RESOLUTIONS:
        raise ValueError(
            f"unknown resolution {name!r}; expected one of {', '.join(RESOLUTIONS)}"
        )
    return RESOLUTIONS[name]


def require_within(name: str, value: float, bounds: tuple[float, float]) -> None:
    """Raise ``ValueError`` if a parameter is NaN or outside its inclusive bounds."""
    low, high = bounds
    if not low <= value <= high:
        raise ValueError(f"{name} must be from {low} to {high}, not {value}")


@dataclass(frozen=True)
class Parameters:
    """Configuration for one run of the instrument pipeline.

    ``lookback`` is a number of bars at the chosen resolution. It defaults to ``DEFAULT_LOOKBACK`` for the feed and is
    unlimited by default for the stored history. ``fdim`` is the differencing order and ``thresh`` the weight cutoff.
    """

    resolution: str = "1Min"
    source: str = FEED_SOURCE
    lookback: int | None = None
    fdim: float = DEFAULT_FDIM
    thresh: float = DEFAULT_THRESH
    max_modes: int = MAX_MODES

    def __post_init__(self) -> None:
        resolution_seconds(self.resolution)
        if self.source not in (FEED_SOURCE, HISTORY_SOURCE):
            raise ValueError(
                f"unknown source {self.source!r}; expected {FEED_SOURCE} or {HISTORY_SOURCE}"
            )
        if self.lookback is not None:
            require_within("lookback", self.lookback, LOOKBACK_RANGE)
        require_within("fdim", self.fdim, FDIM_RANGE)
        require_within("thresh", self.thresh, THRESH_RANGE)
        if self.max_modes < 1:
            raise ValueError(f"max_modes must be at least 1, not {self.max_modes}")

    @property
    def seconds(self) -> int:
        """The bar interval in seconds."""
        return resolution_seconds(self.resolution)

    @property
    def lookback_minutes(self) -> int | None:
        """The number of one-minute bars to read per instrument, or None to read all of them."""
        if self.lookback is None and self.source == HISTORY_SOURCE:
            return None
        return (self.lookback or DEFAULT_LOOKBACK) * self.seconds // 60
