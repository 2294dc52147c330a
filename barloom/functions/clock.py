"""Wall-clock arithmetic on ``timestamp_ntz`` columns.

Spark's ``date_trunc``, ``date_format`` and ``unix_timestamp`` convert these values through the session time zone,
which shifts timestamps that fall in a daylight-saving gap. The expressions here are independent of the session time
zone. So is ``F.window``, which is faster; use these when the bin index is needed or the bin width varies by row.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import concat, floor, lit, map_from_arrays, substring

from barloom.parameters import RESOLUTIONS, resolution_seconds

MINUTE, HOUR, DAY = 60, 3_600, 86_400

# A midnight earlier than all data, so that truncating fractional seconds always rounds down.
ORIGIN = "0001-01-01 00:00:00"


def bin_number(timestamp: Column, seconds: Column | int) -> Column:
    """Return the index of the midnight-aligned bin containing ``timestamp``. Adjacent bins have consecutive indices."""
    elapsed_seconds = (timestamp - lit(ORIGIN).cast("timestamp_ntz")).cast("bigint")
    return floor(elapsed_seconds / seconds)


def bin_start(bin_index: Column, seconds: Column | int) -> Column:
    """Return the start timestamp of the bin with the given index."""
    return lit(ORIGIN).cast("timestamp_ntz") + (bin_index * seconds).cast(
        "interval second"
    )


def floor_time(timestamp: Column, seconds: Column | int) -> Column:
    """Round ``timestamp`` down to the start of its midnight-aligned bin."""
    return bin_start(bin_number(timestamp, seconds), seconds)


def format_iso_timestamp(timestamp: Column) -> Column:
    """Format ``timestamp`` as ``yyyy-MM-ddTHH:mm:ssZ``, truncating fractional seconds."""
    text = timestamp.cast("string")
    return concat(substring(text, 1, 10), lit("T"), substring(text, 12, 8), lit("Z"))


def resolution_seconds_map(resolutions: Iterable[str] = RESOLUTIONS) -> Column:
    """Build a map column from resolution name to duration in seconds. An unknown name raises an error."""
    durations = {name: resolution_seconds(name) for name in resolutions}
    return map_from_arrays(lit(list(durations)), lit(list(durations.values())))
