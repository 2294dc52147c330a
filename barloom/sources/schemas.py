"""Schemas and keys of the input tables, and of the output tables that several jobs write.

Timestamps are timezone-naive UTC. Within a job, missing numeric values are always null: in Spark a single NaN
propagates through a sum or maximum, so jobs replace the ``NON_FINITE`` values on read.
"""

import math

from barloom.parameters import MAX_MODES

NON_FINITE = [math.nan, math.inf, -math.inf]

PRICE_COLUMNS = ["open", "high", "low", "close"]
BAR_DOUBLE_COLUMNS = [*PRICE_COLUMNS, "volume"]
VALUES = [*PRICE_COLUMNS, "volume", "trades"]
BUCKET_VALUE_COLUMNS = [*PRICE_COLUMNS, "volume", "buy_volume", "sell_volume", "trades"]
TICK_DOUBLE_COLUMNS = ["price", "qty", "bid", "ask"]

PRICE_FIELDS = "open double, high double, low double, close double"
VALUE_FIELDS = f"{PRICE_FIELDS}, volume double, trades bigint"

# Input tables. The three logs (feed, ticks and edits) may contain duplicate rows.
EXCHANGES_SCHEMA = "id bigint, name string"
INSTRUMENTS_SCHEMA = "id bigint, name string, exchange_id bigint"
BUCKET_SIZES_SCHEMA = "id bigint, threshold double"
HISTORY_SCHEMA = f"instrument bigint, epoch timestamp_ntz, {VALUE_FIELDS}"
HISTORY_KEY = ["instrument", "epoch"]
BUCKETS = (
    f"instrument bigint, vpin bigint, epoch timestamp_ntz, {PRICE_FIELDS}, "
    "volume double, buy_volume double, sell_volume double, trades double"
)
BUCKETS_KEY = ["instrument", "vpin", "epoch"]
FEED_SCHEMA = f"msg_id bigint, symbol string, epoch timestamp_ntz, {VALUE_FIELDS}, received_at timestamp_ntz"
TICKS_SCHEMA = "tick_id bigint, instrument bigint, ts timestamp_ntz, price double, qty double, bid double, ask double"
EDITS_SCHEMA = f"edit_id bigint, op string, {HISTORY_SCHEMA}, made_at timestamp_ntz"
LINES_SCHEMA = "file_name string, line_no bigint, line string"
REQUESTS_SCHEMA = (
    "request_id bigint, received_at timestamp_ntz, resolution string, inst array<struct<id: bigint, name: string>>, "
    "source string, thresh double, fdim double, max_imfs bigint, backoff_ticks bigint"
)

# The differencing order is a key column, so it is never stored as a double.
FDIM_TYPE = "decimal(6,4)"

# Measures stored per mode: value, instantaneous frequency (Hz), amplitude and phase (radians).
MODE_MEASURES = ["imf", "if", "ia", "ip"]
MODE_COLUMNS = [
    f"{measure}_{mode_index}"
    for measure in MODE_MEASURES
    for mode_index in range(MAX_MODES)
]
IMF_COLUMNS = MODE_COLUMNS[:MAX_MODES]

# Output tables.
BARS_SCHEMA = (
    f"instrument bigint, resolution string, epoch timestamp_ntz, {VALUE_FIELDS}"
)
BARS_KEY = ["instrument", "resolution", "epoch"]
FFD_KEY_FIELDS = (
    f"instrument bigint, resolution string, fdim {FDIM_TYPE}, epoch timestamp_ntz"
)
FFD_SERIES_KEY = ["instrument", "resolution", "fdim"]
FFD_KEY = [*FFD_SERIES_KEY, "epoch"]
FFD_SCHEMA = ", ".join([FFD_KEY_FIELDS, *(f"{name} double" for name in VALUES)])
EMD_SCHEMA = ", ".join([FFD_KEY_FIELDS, *(f"{name} double" for name in MODE_COLUMNS)])
PAIR_KEY = ["spot_instrument", "futures_instrument"]
PAIR_FIELDS = "spot_instrument bigint, futures_instrument bigint"
PREMIUM_SCHEMA = (
    f"{PAIR_FIELDS}, resolution string, epoch timestamp_ntz, premium_index double"
)
PREMIUM_KEY = [*PAIR_KEY, "resolution", "epoch"]

# Schema and key of each month-partitioned keyed table in an output directory.
STORED_TABLES = {
    "ohlcvt": (HISTORY_SCHEMA, HISTORY_KEY),
    "vpin_ohlcv": (BUCKETS, BUCKETS_KEY),
    "bars": (BARS_SCHEMA, BARS_KEY),
    "ffd": (FFD_SCHEMA, FFD_KEY),
    "emd": (EMD_SCHEMA, FFD_KEY),
    "premium_index": (PREMIUM_SCHEMA, PREMIUM_KEY),
}

# Schema and key of each input table that jobs also write to.
WRITABLE_INPUTS = {
    "instruments": (INSTRUMENTS_SCHEMA, ["id"]),
    "ohlcvt": (HISTORY_SCHEMA, HISTORY_KEY),
    "vpin_ohlcv": (BUCKETS, BUCKETS_KEY),
}
