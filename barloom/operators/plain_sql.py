"""SQL subqueries for the inputs and shared operators, used to build each package's reference queries.

The SQL uses the DuckDB dialect and favors simplicity: whole-series windows, dense calendars and self-joins.
It shares no code with the Spark operators, so the two implementations can be tested against each other.
"""

from __future__ import annotations

from collections.abc import Sequence

PRICE_COLUMNS = ("open", "high", "low", "close")
VALUE_COLUMNS = (*PRICE_COLUMNS, "volume", "trades")
VALUES = ", ".join(VALUE_COLUMNS)
HAS_PRICES = " AND ".join(f"{name} IS NOT NULL" for name in PRICE_COLUMNS)
HAS_VALUES = " AND ".join(f"{name} IS NOT NULL" for name in VALUE_COLUMNS)
PAIR_KEY_SQL = "spot_instrument, futures_instrument"


def _finite_values_sql(table: str, *double_columns: str) -> str:
    replacements = ", ".join(
        f"CASE WHEN isfinite({name}) THEN {name} END AS {name}"
        for name in double_columns
    )
    return f"(SELECT * REPLACE ({replacements}) FROM {table})"


HISTORY_SQL = _finite_values_sql("ohlcvt", *PRICE_COLUMNS, "volume")
FEED_SQL = _finite_values_sql("feed_bars", *PRICE_COLUMNS, "volume")
BUCKETS = _finite_values_sql("vpin_ohlcv", *VALUE_COLUMNS, "buy_volume", "sell_volume")
EDITS_SQL = f"(SELECT DISTINCT * FROM {_finite_values_sql('bar_edits', *PRICE_COLUMNS, 'volume')})"
TRADES_SQL = (
    "(SELECT DISTINCT * FROM ticks WHERE isfinite(price) AND isfinite(qty) AND qty > 0)"
)
BUCKET_SIZES_SQL = """(
    SELECT id AS vpin, CAST(CAST(threshold AS DECIMAL(30, 6)) * 1000000 AS HUGEINT) AS micros
    FROM vpin_sizes WHERE isfinite(threshold) AND threshold > 0)"""
RESOLUTIONS_SQL = """(
    SELECT * FROM (VALUES ('1Min', 60), ('5Min', 300), ('15Min', 900), ('30Min', 1800), ('1H', 3600),
                          ('4H', 14400), ('1D', 86400)) AS named(resolution, bin_seconds))"""
PAIRS_SQL = """(
    SELECT spot.id AS spot_instrument, futures.id AS futures_instrument
    FROM instruments spot
    JOIN instruments futures ON futures.exchange_id = spot.exchange_id AND futures.name = spot.name || '.P')"""


def volume_micros_sql(volume: str) -> str:
    """Return SQL that converts a volume to an exact integer number of millionths."""
    return f"CAST(CAST({volume} AS DECIMAL(30, 6)) * 1000000 AS HUGEINT)"


def iso_timestamp_sql(timestamp: str) -> str:
    """Return SQL that formats a timestamp as ISO 8601, as used in messages."""
    return f"strftime({timestamp}, '%Y-%m-%dT%H:%M:%SZ')"


def latest_bars_sql(feed: str = FEED_SQL) -> str:
    """Return SQL that deduplicates a feed, keeping the latest version of each bar."""
    return f"(SELECT * FROM {feed} QUALIFY row_number() OVER (PARTITION BY symbol, epoch ORDER BY msg_id DESC) = 1)"


def listed(feed: str) -> str:
    """Return SQL that inner-joins feed rows to the instrument catalog to add the instrument id."""
    return f"(SELECT i.id AS instrument, f.* FROM {feed} f JOIN instruments i ON i.name = f.symbol)"


def newest(bars: str, key: str, limit: int) -> str:
    """Return SQL that selects the latest ``limit`` bars of each series."""
    return f"""(
        SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY epoch DESC) AS recency
        FROM {bars} QUALIFY recency <= {limit})"""


LATEST_BARS_SQL = latest_bars_sql()
LISTED_BARS_SQL = listed(LATEST_BARS_SQL)


def resampled(bars: str, seconds: int | str, keys: str = "instrument") -> str:
    """Return SQL that resamples bars to a longer interval and counts the input rows in each bin."""
    bin_start = f"time_bucket(to_seconds({seconds}), b.epoch)"
    return f"""(
        SELECT {keys}, {bin_start} AS epoch,
               first(open ORDER BY b.epoch) FILTER (open IS NOT NULL) AS open, max(high) AS high, min(low) AS low,
               last(close ORDER BY b.epoch) FILTER (close IS NOT NULL) AS close,
               coalesce(sum(volume), 0) AS volume, CAST(coalesce(sum(trades), 0) AS BIGINT) AS trades,
               count(*) AS bar_count
        FROM {bars} b GROUP BY {keys}, {bin_start})"""


def resample_all_resolutions_sql(bars: str, key: str = "instrument") -> str:
    """Return SQL that resamples bars to all seven resolutions."""
    return resampled(
        f"(SELECT * FROM {bars}, {RESOLUTIONS_SQL})",
        "bin_seconds",
        f"{key}, resolution, bin_seconds",
    )


def fill_calendar_gaps_sql(
    bars: str, seconds: int | str, keys: str = "instrument"
) -> str:
    """Return SQL that adds a row of nulls for each empty bin within a resampled series."""
    return f"""(
        SELECT * FROM (
            SELECT {keys}, unnest(generate_series(min(epoch), max(epoch), to_seconds({seconds}))) AS epoch
            FROM {bars} GROUP BY {keys})
        LEFT JOIN {bars} USING ({keys}, epoch))"""


def weights(settings: str) -> str:
    """Return SQL for the fractional differencing weights of each ``fdim`` and ``thresh`` in a subquery."""
    return f"""(
        WITH RECURSIVE taps AS (
            SELECT DISTINCT fdim, thresh, 0 AS k, CAST(1 AS DOUBLE) AS weight FROM {settings}
            UNION ALL
            SELECT fdim, thresh, k + 1, weight * (k - fdim) / (k + 1) FROM taps
            WHERE abs(weight * (k - fdim) / (k + 1)) >= thresh)
        SELECT *, CAST(count(*) OVER (PARTITION BY fdim, thresh) AS INTEGER) AS weight_count FROM taps)"""


def differenced(
    bars: str,
    seconds: int,
    columns: Sequence[str] = VALUE_COLUMNS,
    orders: Sequence[float] = (0.3,),
    thresh: float = 1e-4,
    key: str = "instrument",
) -> str:
    """Return SQL that resamples one-minute bars and fractionally differences them at each order.

    Only rows with a result for all ``columns`` are kept.
    """
    settings = f"(SELECT CAST(unnest({list(orders)}) AS DOUBLE) AS fdim, CAST({thresh} AS DOUBLE) AS thresh)"
    price_columns = [name for name in columns if name in PRICE_COLUMNS]
    fill_exprs = ", ".join(
        (
            f"last_value({name} IGNORE NULLS) OVER series AS {name}"
            if name in price_columns
            else f"coalesce({name}, 0) AS {name}"
        )
        for name in columns
    )
    return f"""(
        WITH dense AS MATERIALIZED (
            SELECT {key}, epoch, row_number() OVER series AS place, {fill_exprs},
                   {" AND ".join(f"c.{name} IS NOT NULL" for name in price_columns)} AS is_priced
            FROM {fill_calendar_gaps_sql(resampled(bars, seconds, key), seconds, key)} c
            WINDOW series AS (PARTITION BY {key} ORDER BY epoch)),
        terms AS (
            SELECT {key}, epoch, fdim, weight, weight_count, place - k AS place
            FROM dense, {weights(settings)} WHERE is_priced AND place >= weight_count)
        SELECT {key}, CAST(fdim AS DECIMAL(6, 4)) AS fdim, terms.epoch,
               {", ".join(f"fsum(weight * past.{name}) AS {name}" for name in columns)}
        FROM terms JOIN dense past USING ({key}, place)
        GROUP BY {key}, terms.fdim, terms.epoch, weight_count
        HAVING {" AND ".join(f"count(past.{name}) = weight_count" for name in columns)})"""


def pair_premium_sql(bars: str, join_keys: str = "epoch") -> str:
    """Return SQL for both legs' closes and their premium, for the resampled bins where it is defined."""
    join_condition = " AND ".join(
        f"f.{name} = s.{name}" for name in join_keys.split(", ")
    )
    return f"""(
        SELECT {PAIR_KEY_SQL}, {", ".join(f"s.{name}" for name in join_keys.split(", "))},
               s.close AS spot_close, f.close AS futures_close, (f.close - s.close) / s.close * 100 AS premium_index
        FROM {PAIRS_SQL} p
        JOIN {bars} s ON s.instrument = spot_instrument
        JOIN {bars} f ON f.instrument = futures_instrument AND {join_condition}
        WHERE s.close <> 0 AND f.close IS NOT NULL)"""


def upsert_loads_sql(key: str, *loads: str, name: str = "load_no") -> str:
    """Return SQL that upserts the loads in order, keeping the row from the latest load for each key."""
    union_sql = " UNION ALL ".join(
        f"SELECT *, {load_no} AS {name} FROM {load}"
        for load_no, load in enumerate(loads, 1)
    )
    return f"(SELECT * FROM ({union_sql}) QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {name} DESC) = 1)"


# All edits that take effect, found by replaying each key's edits in order.
APPLIED_EDITS_SQL = f"""(
    WITH RECURSIVE sound AS MATERIALIZED (
        SELECT *, instrument IN (SELECT id FROM instruments) AS is_listed,
               row_number() OVER (PARTITION BY instrument, epoch ORDER BY edit_id) AS step
        FROM {EDITS_SQL}
        WHERE instrument IS NOT NULL AND epoch IS NOT NULL
          AND (op = 'delete' OR op IN ('insert', 'update') AND {HAS_VALUES})),
    states AS (
        SELECT instrument, epoch, CAST(0 AS BIGINT) AS step, h.trades IS NOT NULL AS present, h.close AS held_close,
               false AS applied, CAST(NULL AS DOUBLE) AS old_close
        FROM (SELECT DISTINCT instrument, epoch FROM sound) LEFT JOIN {HISTORY_SQL} h USING (instrument, epoch)
        UNION ALL
        SELECT instrument, epoch, step, if(acts, op <> 'delete', present),
               if(acts, if(op = 'delete', NULL, close), held_close), acts, held_close
        FROM (
            SELECT e.*, s.present, s.held_close, if(op = 'insert', is_listed AND NOT s.present, s.present) AS acts
            FROM states s JOIN sound e ON e.instrument = s.instrument AND e.epoch = s.epoch AND e.step = s.step + 1))
    SELECT sound.*, old_close FROM states JOIN sound USING (instrument, epoch, step) WHERE applied)"""
