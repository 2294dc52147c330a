"""DuckDB reference queries that compute each streaming job's final result in one pass over the full log."""

from barloom.operators.plain_sql import (
    APPLIED_EDITS_SQL,
    LATEST_BARS_SQL,
    FEED_SQL,
    HAS_VALUES,
    LISTED_BARS_SQL,
    PAIR_KEY_SQL,
    BUCKET_SIZES_SQL,
    TRADES_SQL,
    VALUES,
    resample_all_resolutions_sql,
    latest_bars_sql,
    differenced,
    listed,
    volume_micros_sql,
    pair_premium_sql,
    resampled,
)
from barloom.plans.plain_sql import TICK_BARS

# feed.py

STREAM_BAR_UPSERT = f"SELECT instrument, epoch, msg_id, {VALUES} FROM {LISTED_BARS_SQL}"

STREAM_RESAMPLE = f"SELECT symbol, resolution, epoch, {VALUES} FROM {resample_all_resolutions_sql(LATEST_BARS_SQL, 'symbol')}"

_IS_LATE = "received_at > time_bucket(INTERVAL 5 MINUTE, epoch) + INTERVAL 15 MINUTE"

_PUNCTUAL = latest_bars_sql(f"(SELECT * FROM {FEED_SQL} WHERE NOT {_IS_LATE})")

STREAM_LATE_REPAIR = f"""
SELECT symbol, epoch, live.close AS live_close, coalesce(live.volume, 0) AS live_volume, whole.close, whole.volume,
       late_messages
FROM {resampled(LATEST_BARS_SQL, 300, "symbol")} whole
LEFT JOIN {resampled(_PUNCTUAL, 300, "symbol")} live USING (symbol, epoch)
JOIN (
    SELECT symbol, time_bucket(INTERVAL 5 MINUTE, epoch), count(DISTINCT msg_id) FILTER ({_IS_LATE})
    FROM feed_bars GROUP BY ALL) AS counted(symbol, epoch, late_messages) USING (symbol, epoch)"""

STREAM_FFD = f"SELECT symbol, epoch, close AS ffd_close FROM {differenced(LATEST_BARS_SQL, 60, ['close'], key='symbol')}"

STREAM_PREMIUM = f"SELECT {PAIR_KEY_SQL}, epoch, premium_index FROM {pair_premium_sql(resampled(LISTED_BARS_SQL, 60))}"


# ticks.py

STREAM_TICK_BARS = TICK_BARS

STREAM_WATERMARKED_TICK_BARS = TICK_BARS

STREAM_VOLUME_BARS = f"""
WITH laid AS (
    SELECT *, sum(amount) OVER (PARTITION BY instrument ORDER BY tick_id) - amount AS earlier,
           sum(amount) OVER (PARTITION BY instrument) AS traded
    FROM (SELECT *, {volume_micros_sql("qty")} AS amount FROM {TRADES_SQL}))
SELECT instrument, vpin, CAST(earlier // micros AS BIGINT) AS bucket_no, max(ts) AS epoch,
       first(price ORDER BY tick_id) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY tick_id) AS close, sum(amount) / 1e6 AS volume, count(*) AS trades
FROM laid, {BUCKET_SIZES_SQL} WHERE traded >= (earlier // micros + 1) * micros GROUP BY ALL"""


# subscriptions.py

STREAM_EDIT_SUBSCRIPTION = f"""
SELECT edit_id, op, instrument, epoch, old_close, if(op = 'delete', NULL, close) AS new_close FROM {APPLIED_EDITS_SQL}"""

STREAM_CHANNEL_BOARD = f"""
SELECT instrument, symbol AS channel, count(*) OVER own AS message_count,
       count(*) FILTER (NOT ({HAS_VALUES})) OVER own AS incomplete_count, epoch, msg_id, {VALUES}
FROM (SELECT DISTINCT * REPLACE (time_bucket(INTERVAL 1 SECOND, epoch) AS epoch) FROM {listed(FEED_SQL)})
WINDOW own AS (PARTITION BY instrument)
QUALIFY row_number() OVER (PARTITION BY instrument ORDER BY epoch DESC, msg_id DESC) = 1"""
