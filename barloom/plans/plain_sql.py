"""Reference DuckDB SQL queries that give the expected output of this package's jobs in tests.

Each constant is named after its job. Where SQL cannot express the full result, as for modes, models and estimates, the
query covers only the exactly computable part or the input.
"""

from barloom.operators.plain_sql import (
    APPLIED_EDITS_SQL,
    BUCKETS,
    LATEST_BARS_SQL,
    EDITS_SQL,
    FEED_SQL,
    HAS_PRICES,
    HAS_VALUES,
    HISTORY_SQL,
    LISTED_BARS_SQL,
    PAIR_KEY_SQL,
    PRICE_COLUMNS,
    RESOLUTIONS_SQL,
    BUCKET_SIZES_SQL,
    TRADES_SQL,
    VALUE_COLUMNS,
    VALUES,
    resample_all_resolutions_sql,
    latest_bars_sql,
    differenced,
    iso_timestamp_sql,
    upsert_loads_sql,
    listed,
    volume_micros_sql,
    newest,
    fill_calendar_gaps_sql,
    pair_premium_sql,
    resampled,
    weights,
)

# flows.py

_LAST_FIVE_WEEKS = newest(LISTED_BARS_SQL, "instrument", 50_400)

PAIR_FLOW = f"""
WITH legs AS MATERIALIZED {differenced(_LAST_FIVE_WEEKS, 300, PRICE_COLUMNS)}
SELECT {PAIR_KEY_SQL}, '5Min' AS resolution, p.epoch, premium_index, s.close AS spot_ffd_close, f.close AS futures_ffd_close
FROM {pair_premium_sql(resampled(_LAST_FIVE_WEEKS, 300))} p
LEFT JOIN legs s ON s.instrument = spot_instrument AND s.epoch = p.epoch
LEFT JOIN legs f ON f.instrument = futures_instrument AND f.epoch = p.epoch"""


def _with_priced_since(bars: str, partition_by: str) -> str:
    first_epochs = ", ".join(
        f"min(epoch) FILTER ({column} IS NOT NULL) OVER (PARTITION BY {partition_by})"
        for column in PRICE_COLUMNS
    )
    return f"(SELECT *, greatest({first_epochs}) AS priced_since FROM {bars})"


UNIVERSE_BACKFILL = f"""
WITH bins AS MATERIALIZED (
    SELECT *, CASE WHEN {HAS_PRICES} AND epoch >= priced_since + to_seconds(387 * bin_seconds) THEN epoch END AS kept
    FROM {_with_priced_since(resample_all_resolutions_sql(HISTORY_SQL), "instrument, resolution")}),
counted AS (
    SELECT instrument, resolution, count(*) FILTER ({HAS_PRICES}) AS bar_rows, count(kept) AS ffd_rows,
           if(count(kept) >= 2, count(kept), 0) AS emd_rows,
           count(kept) / nullif(date_diff('second', min(kept), max(kept)), 0) AS sample_rate
    FROM bins GROUP BY ALL),
premiums AS (
    SELECT futures_instrument AS instrument, resolution, count(*) AS premium_rows
    FROM {pair_premium_sql("bins", "resolution, epoch")} GROUP BY ALL)
SELECT counted.*, coalesce(premiums.premium_rows, 0) AS premium_rows
FROM counted LEFT JOIN premiums USING (instrument, resolution)"""


def _refresh_sql(feed: str) -> str:
    return differenced(
        newest(listed(latest_bars_sql(feed)), "instrument", 1_440), 60, PRICE_COLUMNS
    )


_EARLY_FEED = f"(SELECT * FROM {FEED_SQL} WHERE received_at <= (SELECT max(received_at) - INTERVAL 12 HOUR FROM feed_bars))"

SCHEDULED_REFRESH_RESTART = f"""
SELECT instrument, epoch, close AS ffd_close, run_no
FROM {upsert_loads_sql("instrument, epoch", _refresh_sql(_EARLY_FEED), _refresh_sql(FEED_SQL), name="run_no")}"""

_LAST_WEEK = newest(LISTED_BARS_SQL, "instrument", 10_080)

FEED_FLOW_BARS = f"""
SELECT instrument, epoch, b.open, b.high, b.low, b.close, d.close AS ffd_close
FROM (SELECT * FROM {resampled(_LAST_WEEK, 60)} WHERE {HAS_PRICES}) b
LEFT JOIN {differenced(_LAST_WEEK, 60, PRICE_COLUMNS)} d USING (instrument, epoch)"""

HISTORY_FLOW_DIFFERENCES = f"""
SELECT instrument, '5Min' AS resolution, fdim, epoch, {VALUES} FROM {differenced(HISTORY_SQL, 300)}"""


# requests.py

REQUEST_INTAKE = f"""
WITH filled AS (
    SELECT request_id, inst, bin_seconds, coalesce(source, 'market_store') AS source,
           coalesce(thresh, 0.0001) AS thresh, coalesce(fdim, 0.3) AS fdim, coalesce(max_imfs, 16) AS max_imfs,
           coalesce(backoff_ticks, 10080) AS backoff_ticks
    FROM run_requests LEFT JOIN {RESOLUTIONS_SQL} USING (resolution)),
judged AS (
    SELECT *, CASE
        WHEN bin_seconds IS NULL THEN 'bad_resolution'
        WHEN coalesce(len(inst), 0) = 0 THEN 'no_instruments'
        WHEN len(inst) > 2 THEN 'too_many'
        WHEN inst[1].id IS NULL OR inst[1].name IS NULL OR inst[-1].id IS NULL OR inst[-1].name IS NULL
            THEN 'bad_instrument'
        WHEN source NOT IN ('market_store', 'postgres') THEN 'bad_source'
        WHEN thresh NOT BETWEEN 1e-6 AND 1 OR fdim NOT BETWEEN 0 AND 2 OR max_imfs < 1
            OR backoff_ticks NOT BETWEEN 1 AND 1000000000 THEN 'bad_parameter'
        ELSE 'ok' END AS status
    FROM filled),
accepted AS (
    SELECT request_id, inst[1].id AS primary_id, inst[2].id AS secondary_id, bin_seconds, source, thresh, fdim,
           CAST(least(max_imfs, 16) AS INTEGER) AS max_imfs, backoff_ticks,
           backoff_ticks * bin_seconds // 60 AS lookback_bars
    FROM judged WHERE status = 'ok')
SELECT * FROM (SELECT request_id, status FROM judged) LEFT JOIN accepted USING (request_id)"""

PAIR_VALIDATION = """
SELECT spot_name, futures_name,
       CASE WHEN NOT starts_with(futures_name, spot_name) THEN 'wrong_prefix'
            WHEN NOT ends_with(futures_name, '.P') THEN 'wrong_suffix' ELSE 'valid' END AS verdict,
       count(*) AS request_count
FROM (SELECT inst[1].name AS spot_name, inst[2].name AS futures_name FROM run_requests WHERE len(inst) = 2)
WHERE spot_name IS NOT NULL AND futures_name IS NOT NULL GROUP BY ALL"""

_REQUESTED = """(
    SELECT * FROM (SELECT coalesce(fdim, 0.3) AS fdim, coalesce(thresh, 0.0001) AS thresh FROM run_requests)
    WHERE fdim BETWEEN 0 AND 2 AND thresh BETWEEN 1e-6 AND 1)"""

FFD_WEIGHTS = f"SELECT * FROM {weights(_REQUESTED)}"

_REQUEST_LEG_COLUMNS = "id, name, source, bin_seconds, lookback_bars"

STORED_RANGE_READS = f"""
WITH legs AS (
    SELECT request_id, leg, inst[leg].id AS instrument, received_at, lookback_bars
    FROM ({REQUEST_INTAKE}) JOIN run_requests USING (request_id)
    JOIN (VALUES (1), (2)) AS places(leg) ON leg <= len(inst) WHERE status = 'ok')
SELECT request_id, leg, legs.instrument, count(epoch) AS bar_count, min(epoch) AS first_epoch, max(epoch) AS last_epoch,
       first(open ORDER BY epoch) FILTER (open IS NOT NULL) AS open, max(high) AS high, min(low) AS low,
       last(close ORDER BY epoch) FILTER (close IS NOT NULL) AS close,
       coalesce(sum(volume), 0) AS volume, CAST(coalesce(sum(trades), 0) AS BIGINT) AS trades
FROM legs LEFT JOIN {HISTORY_SQL} h ON h.instrument = legs.instrument AND epoch < received_at
    AND epoch_us(received_at) - epoch_us(epoch) <= CAST(lookback_bars AS HUGEINT) * 60000000
GROUP BY request_id, leg, legs.instrument"""

REQUEST_BATCH_RUN = f"""
WITH accepted AS MATERIALIZED (
    SELECT i.*, r.inst FROM ({REQUEST_INTAKE}) i JOIN run_requests r USING (request_id) WHERE status = 'ok'),
legs AS MATERIALIZED (
    SELECT a.*, leg, inst[leg].id AS id, inst[leg].name AS name, weight_count
    FROM accepted a JOIN (VALUES (1), (2)) AS places(leg) ON leg <= len(inst)
    JOIN (SELECT DISTINCT fdim, thresh, weight_count FROM {weights("accepted")}) USING (fdim, thresh)),
wanted AS (SELECT DISTINCT {_REQUEST_LEG_COLUMNS} FROM legs WHERE id IN (SELECT id FROM instruments)),
minute_bars AS (
    SELECT w.*, epoch, {VALUES} FROM wanted w JOIN {HISTORY_SQL} h ON h.instrument = w.id WHERE source = 'postgres'
    UNION ALL
    SELECT w.*, epoch, {VALUES} FROM wanted w JOIN {LATEST_BARS_SQL} f ON f.symbol = w.name WHERE source = 'market_store'
    QUALIFY row_number() OVER (PARTITION BY {_REQUEST_LEG_COLUMNS} ORDER BY epoch DESC) <= lookback_bars),
bins AS MATERIALIZED {_with_priced_since(resampled("minute_bars", "bin_seconds", _REQUEST_LEG_COLUMNS), _REQUEST_LEG_COLUMNS)},
counted AS (
    SELECT {_REQUEST_LEG_COLUMNS}, weight_count, count(*) FILTER ({HAS_PRICES}) AS bar_rows,
           count(*) FILTER ({HAS_PRICES} AND epoch >= priced_since + to_seconds((weight_count - 1) * bin_seconds))
               AS ffd_rows
    FROM bins JOIN (SELECT DISTINCT {_REQUEST_LEG_COLUMNS}, weight_count FROM legs) USING ({_REQUEST_LEG_COLUMNS}) GROUP BY ALL),
premiums AS (
    SELECT a.inst, a.source, a.bin_seconds, a.lookback_bars, 2 AS leg, count(*) AS premium_rows
    FROM (SELECT DISTINCT inst, source, bin_seconds, lookback_bars FROM accepted) a
    JOIN bins s ON (s.id, s.name, s.source, s.bin_seconds, s.lookback_bars)
        = (inst[1].id, inst[1].name, a.source, a.bin_seconds, a.lookback_bars)
    JOIN bins f ON (f.id, f.name, f.source, f.bin_seconds, f.lookback_bars, f.epoch)
        = (inst[2].id, inst[2].name, a.source, a.bin_seconds, a.lookback_bars, s.epoch)
    WHERE starts_with(f.name, s.name) AND ends_with(f.name, '.P') AND s.close <> 0 AND f.close IS NOT NULL
    GROUP BY ALL)
SELECT request_id, leg,
       CASE WHEN id NOT IN (SELECT id FROM instruments) THEN 'unknown_instrument'
            WHEN counted.bar_rows IS NULL THEN 'no_data' ELSE 'done' END AS status,
       coalesce(counted.bar_rows, 0) AS bar_rows, coalesce(counted.ffd_rows, 0) AS ffd_rows,
       if(counted.ffd_rows >= 2, counted.ffd_rows, 0) AS emd_rows, coalesce(premiums.premium_rows, 0) AS premium_rows
FROM legs LEFT JOIN counted USING ({_REQUEST_LEG_COLUMNS}, weight_count)
LEFT JOIN premiums USING (inst, source, bin_seconds, lookback_bars, leg)"""


# bars.py

RESAMPLE_FEED = f"SELECT * FROM {resampled(LATEST_BARS_SQL, 3600, 'symbol')}"

BARS_ALL_RESOLUTIONS = f"SELECT instrument, resolution, epoch, {VALUES} FROM {resample_all_resolutions_sql(HISTORY_SQL)}"

RESAMPLE_WITH_GAPS = f"""
SELECT instrument, epoch, open, high, low, close, coalesce(volume, 0) AS volume, coalesce(trades, 0) AS trades,
       bar_count IS NULL AS is_gap
FROM {fill_calendar_gaps_sql(resampled(HISTORY_SQL, 900), 900)}"""

FORWARD_FILL_BARS = f"""
SELECT instrument, epoch, {", ".join(f"last_value({column} IGNORE NULLS) OVER series AS {column}" for column in PRICE_COLUMNS)},
       coalesce(volume, 0) AS volume, coalesce(trades, 0) AS trades,
       date_diff('minute', max(epoch) FILTER (c.close IS NOT NULL) OVER series, epoch) AS close_age
FROM {fill_calendar_gaps_sql(resampled(HISTORY_SQL, 60), 60)} c WINDOW series AS (PARTITION BY instrument ORDER BY epoch)"""

_TRADE_PRICES = """first(price ORDER BY ts, tick_id) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY ts, tick_id) AS close"""

TICK_BARS = f"""
SELECT instrument, date_trunc('minute', ts) AS epoch, {_TRADE_PRICES}, sum(qty) AS volume, count(*) AS trades
FROM {TRADES_SQL} GROUP BY ALL"""


# buckets.py


def _with_cumulative_volume(
    relation: str, order_by: str, price_col: str, volume_col: str
) -> str:
    window_clause = f"WINDOW series AS (PARTITION BY instrument ORDER BY {order_by})"
    return f"""(
        SELECT *, sum(amount) OVER series - amount AS earlier,
               coalesce(last_value(nullif(move, 0) IGNORE NULLS) OVER series, 1) > 0 AS buys
        FROM (SELECT *, {volume_micros_sql(volume_col)} AS amount, {price_col} - lag({price_col}) OVER series AS move FROM {relation} {window_clause})
        {window_clause})"""


_TRADED_BARS = f"(SELECT * FROM {HISTORY_SQL} WHERE {HAS_PRICES} AND volume > 0)"

VOLUME_BAR_LOAD = f"""
WITH built AS (
    SELECT instrument, vpin, max(epoch) AS epoch, first(open ORDER BY epoch) AS open, max(high) AS high,
           min(low) AS low, last(close ORDER BY epoch) AS close, sum(amount) / 1e6 AS volume,
           sum(if(buys, amount, 0)) / 1e6 AS buy_volume, sum(if(buys, 0, amount)) / 1e6 AS sell_volume,
           CAST(sum(trades) AS DOUBLE) AS trades
    FROM {_with_cumulative_volume(_TRADED_BARS, "epoch", "close", "volume")}, {BUCKET_SIZES_SQL}
    GROUP BY instrument, vpin, earlier // micros)
SELECT *, false AS inserted FROM {BUCKETS}
UNION ALL
SELECT *, true FROM built ANTI JOIN vpin_ohlcv USING (instrument, vpin, epoch)"""

TICK_VOLUME_BARS = f"""
WITH spread AS (
    SELECT *, unnest(generate_series(CAST(earlier // micros AS BIGINT), CAST((earlier + amount) // micros AS BIGINT)))
        AS bucket_no
    FROM {_with_cumulative_volume(TRADES_SQL, "ts, tick_id", "price", "qty")}, {BUCKET_SIZES_SQL}),
pieces AS (
    SELECT *, least(earlier + amount, (bucket_no + 1) * micros) - greatest(earlier, bucket_no * micros) AS piece
    FROM spread)
SELECT instrument, vpin, bucket_no, max(ts) AS epoch, {_TRADE_PRICES},
       sum(if(buys, piece, 0)) / 1e6 AS buy_volume, sum(if(buys, 0, piece)) / 1e6 AS sell_volume,
       sum(piece / amount) AS trades
FROM pieces WHERE piece > 0 GROUP BY instrument, vpin, bucket_no, micros HAVING sum(piece) = micros"""

BUCKET_SERIES = f"""
SELECT b.*, threshold, row_number() OVER series AS seq,
       (epoch_us(epoch) - epoch_us(lag(epoch) OVER series)) // 1000000 AS fill_seconds
FROM {BUCKETS} b LEFT JOIN vpin_sizes s ON s.id = b.vpin
WINDOW series AS (PARTITION BY instrument, vpin ORDER BY epoch)"""

ORDER_FLOW_TOXICITY = f"""
SELECT instrument, vpin, epoch, buy_volume - sell_volume AS imbalance,
       CASE WHEN count(*) OVER recent = 50
            THEN sum(abs(buy_volume - sell_volume)) OVER recent / nullif(sum(buy_volume + sell_volume) OVER recent, 0)
       END AS toxicity
FROM {BUCKETS} WHERE buy_volume >= 0 AND sell_volume >= 0
WINDOW recent AS (PARTITION BY instrument, vpin ORDER BY epoch ROWS 49 PRECEDING)"""


def _latest_ticks(predicate: str) -> str:
    return f"""(
        SELECT * FROM ticks WHERE {predicate}
        QUALIFY row_number() OVER (PARTITION BY instrument, ts ORDER BY tick_id DESC) = 1)"""


BUCKET_QUOTES = f"""
SELECT b.instrument, vpin, epoch, t.price AS last_price, t.ts AS last_ts, q.bid, q.ask, q.ts AS quote_ts
FROM vpin_ohlcv b
ASOF LEFT JOIN {_latest_ticks("isfinite(price)")} t ON t.instrument = b.instrument AND t.ts <= epoch
ASOF LEFT JOIN {_latest_ticks("isfinite(bid) AND isfinite(ask)")} q ON q.instrument = b.instrument AND q.ts <= epoch"""


# differencing.py

FFD_BARS = f"SELECT instrument, '1Min' AS resolution, fdim, epoch, {VALUES} FROM {differenced(HISTORY_SQL, 60)}"

DIFFERENCED_CLOSES = differenced(HISTORY_SQL, 60, ["close"])

FFD_LONG_MEMORY = f"""
SELECT instrument, epoch, b.close, wide.close AS ffd_long, usual.close AS ffd_default
FROM {differenced(HISTORY_SQL, 60, ["close"], thresh=1e-5)} wide
JOIN {DIFFERENCED_CLOSES} usual USING (instrument, epoch) JOIN {resampled(HISTORY_SQL, 60)} b USING (instrument, epoch)"""


def _correlation(x: str, y: str) -> str:
    """Build a correlation expression that is null if either column is constant, up to summation-order rounding error."""
    both_vary = " AND ".join(
        f"max({column}) - min({column}) > 1e-13 * max(abs({column}))"
        for column in (x, y)
    )
    return f"CASE WHEN {both_vary} THEN corr({x}, {y}) END"


FFD_ORDER_SWEEP = f"""
SELECT instrument, fdim, count(*) AS row_count, avg(d.close) AS mean_value, stddev_samp(d.close) AS std_value,
       {_correlation("d.close", "b.close")} AS memory
FROM {differenced(HISTORY_SQL, 300, ["close"], [step / 10 for step in range(11)], 0.01)} d
JOIN {resampled(HISTORY_SQL, 300)} b USING (instrument, epoch) GROUP BY instrument, fdim HAVING count(*) >= 3"""


def _with_bin_end(bin_seconds: int) -> str:
    ffd_closes = differenced(HISTORY_SQL, bin_seconds, ["close"], thresh=0.01)
    return f"(SELECT *, epoch + to_seconds({bin_seconds}) AS bin_end FROM {ffd_closes})"


MULTI_RESOLUTION_ALIGNMENT = f"""
SELECT m.instrument, m.epoch, m.close AS ffd_5min, h.close AS ffd_1h, q.close AS ffd_4h
FROM {_with_bin_end(300)} m
ASOF LEFT JOIN {_with_bin_end(3600)} h ON h.instrument = m.instrument AND h.bin_end <= m.bin_end
ASOF LEFT JOIN {_with_bin_end(14400)} q ON q.instrument = m.instrument AND q.bin_end <= m.bin_end"""

FFD_CORRELATIONS = f"""
WITH hourly AS MATERIALIZED (
    SELECT d.*, exchange_id
    FROM {differenced(LISTED_BARS_SQL, 3600, ["close"], thresh=0.01)} d JOIN instruments i ON i.id = d.instrument)
SELECT a.instrument AS instrument_a, b.instrument AS instrument_b, exchange_id, count(*) AS hour_count,
       {_correlation("a.close", "b.close")} AS correlation
FROM hourly a JOIN hourly b USING (exchange_id, epoch) WHERE a.instrument < b.instrument
GROUP BY ALL HAVING count(*) >= 3"""

CLOSES_BY_ORDER = differenced(
    HISTORY_SQL, 300, ["close"], [step / 20 for step in range(21)], 0.01
)


# premiums.py

PAIR_DISCOVERY = """
WITH accepted AS MATERIALIZED (
    SELECT s.id AS spot_instrument, f.id AS futures_instrument, f.name = s.name || '.P' AS exact_name,
           f.exchange_id = s.exchange_id AS same_exchange
    FROM instruments s JOIN instruments f ON starts_with(f.name, s.name) AND ends_with(f.name, '.P') AND f.id <> s.id)
SELECT a.*, count(f.epoch) AS shared_epochs
FROM accepted a LEFT JOIN ohlcvt s ON s.instrument = spot_instrument
LEFT JOIN ohlcvt f ON f.instrument = futures_instrument AND f.epoch = s.epoch GROUP BY ALL"""

PREMIUM_INDEX = f"""
SELECT {PAIR_KEY_SQL}, resolution, epoch, premium_index FROM {pair_premium_sql(resample_all_resolutions_sql(HISTORY_SQL), "resolution, epoch")}"""

MINUTE_PREMIUMS = f"(SELECT * FROM {pair_premium_sql(resampled(HISTORY_SQL, 60))} WHERE spot_close > 0 AND futures_close > 0)"

PREMIUM_DAILY_SUMMARY = f"""
WITH dated AS (SELECT *, CAST(epoch AS DATE) AS bar_date FROM {MINUTE_PREMIUMS}),
discounts AS (
    SELECT *, epoch - to_minutes(row_number() OVER (PARTITION BY {PAIR_KEY_SQL}, bar_date ORDER BY epoch)) AS run
    FROM dated WHERE premium_index < 0),
runs AS (SELECT {PAIR_KEY_SQL}, bar_date, count(*) AS run_length FROM discounts GROUP BY {PAIR_KEY_SQL}, bar_date, run)
SELECT {PAIR_KEY_SQL}, bar_date, count(*) AS minute_count, first(premium_index ORDER BY epoch) AS first_premium,
       last(premium_index ORDER BY epoch) AS last_premium, min(premium_index) AS min_premium,
       max(premium_index) AS max_premium, avg(premium_index) AS mean_premium,
       count(*) FILTER (premium_index < 0) AS discount_minutes, coalesce(max(longest), 0) AS longest_discount
FROM dated LEFT JOIN (SELECT {PAIR_KEY_SQL}, bar_date, max(run_length) AS longest FROM runs GROUP BY ALL)
USING ({PAIR_KEY_SQL}, bar_date) GROUP BY ALL"""

PREMIUM_ZSCORE = f"""
SELECT {PAIR_KEY_SQL}, epoch, premium_index, count(*) OVER past AS window_count,
       CASE WHEN count(*) OVER past >= 30 AND min(premium_index) OVER past < max(premium_index) OVER past
            THEN (premium_index - avg(premium_index) OVER past) / stddev_samp(premium_index) OVER past END AS zscore
FROM {MINUTE_PREMIUMS}
WINDOW past AS (
    PARTITION BY {PAIR_KEY_SQL} ORDER BY epoch RANGE BETWEEN INTERVAL 1440 MINUTE PRECEDING AND INTERVAL 1 MINUTE PRECEDING)"""


def _shifted_premiums(minutes: int) -> str:
    return f"(SELECT * REPLACE (epoch + to_minutes({minutes}) AS epoch) FROM {MINUTE_PREMIUMS})"


PREMIUM_REVERSION_FIT = f"""
WITH examples AS (
    SELECT {PAIR_KEY_SQL}, own.premium_index AS y, earlier.premium_index AS x
    FROM {MINUTE_PREMIUMS} own JOIN {_shifted_premiums(1)} earlier USING ({PAIR_KEY_SQL}, epoch))
SELECT {PAIR_KEY_SQL}, count(*) AS example_count, CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
       CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN slope > 0 AND slope < 1 THEN ln(0.5) / ln(slope) END AS half_life_minutes
FROM examples GROUP BY {PAIR_KEY_SQL} HAVING count(*) >= 20"""

DIRECTION_EXAMPLES = f"""
SELECT {PAIR_KEY_SQL}, epoch, later.futures_close > own.futures_close AS rises,
       row_number() OVER (PARTITION BY {PAIR_KEY_SQL} ORDER BY epoch) > count(*) OVER (PARTITION BY {PAIR_KEY_SQL}) * 4 // 5 AS is_test,
       own.premium_index, (own.spot_close / earlier.spot_close - 1) * 100 AS spot_return,
       (own.futures_close / earlier.futures_close - 1) * 100 AS futures_return
FROM {MINUTE_PREMIUMS} own
JOIN {_shifted_premiums(1)} earlier USING ({PAIR_KEY_SQL}, epoch) JOIN {_shifted_premiums(-1)} later USING ({PAIR_KEY_SQL}, epoch)"""


# upserts.py

_COMPLETE_FEED_BARS = f"""(
    SELECT instrument, epoch, {VALUES},
           EXISTS (SELECT 1 FROM ohlcvt h WHERE h.instrument = f.instrument AND h.epoch = f.epoch) AS replaced
    FROM {LISTED_BARS_SQL} f WHERE {HAS_VALUES})"""

UPSERT_BARS = f"""
SELECT instrument, epoch, {VALUES}, if(replaced, 'updated', 'inserted') AS outcome FROM {_COMPLETE_FEED_BARS}
UNION ALL
SELECT *, 'kept' FROM {HISTORY_SQL} ANTI JOIN {_COMPLETE_FEED_BARS} USING (instrument, epoch)"""

DAILY_BAR_COLLECT = f"""
SELECT instrument, epoch, open, high, low, close, volume, trades AS number, replaced
FROM {_COMPLETE_FEED_BARS} WHERE epoch > (SELECT max(epoch) - INTERVAL 24 HOUR FROM feed_bars)"""

FEED_HISTORY_FLOW = f"""
WITH fed AS MATERIALIZED (SELECT instrument, epoch, {VALUES} FROM {resampled(_LAST_WEEK, 60)} WHERE {HAS_PRICES}),
merged AS MATERIALIZED (
    SELECT *, 'updated' AS outcome FROM fed SEMI JOIN ohlcvt USING (instrument, epoch)
    UNION ALL SELECT *, 'inserted' FROM fed ANTI JOIN ohlcvt USING (instrument, epoch)
    UNION ALL SELECT *, 'kept' FROM {HISTORY_SQL} ANTI JOIN fed USING (instrument, epoch))
SELECT merged.*, coalesce(from_history.close, from_feed.close) AS ffd_close
FROM merged
LEFT JOIN {differenced("merged", 60, PRICE_COLUMNS)} from_history USING (instrument, epoch)
LEFT JOIN {differenced(_LAST_WEEK, 60, PRICE_COLUMNS)} from_feed USING (instrument, epoch)"""

CONTINUED_BUCKETS = f"""
WITH collected AS (SELECT * EXCLUDE (replaced) FROM ({DAILY_BAR_COLLECT})),
pending AS (
    SELECT b.* REPLACE ({{'id': instrument, 'vpin': vpin}} AS instrument), micros
    FROM {upsert_loads_sql("instrument, epoch", HISTORY_SQL, "collected")} b
    JOIN (SELECT instrument, vpin, max(epoch) AS resume_epoch FROM vpin_ohlcv GROUP BY ALL) USING (instrument)
    JOIN {BUCKET_SIZES_SQL} USING (vpin)
    WHERE epoch > resume_epoch AND {HAS_PRICES} AND volume > 0),
all_buckets AS (
    SELECT *, false AS inserted FROM {BUCKETS}
    UNION ALL
    SELECT instrument.id, instrument.vpin, max(epoch), first(open ORDER BY epoch), max(high), min(low),
           last(close ORDER BY epoch), sum(amount) / 1e6, sum(if(buys, amount, 0)) / 1e6,
           sum(if(buys, 0, amount)) / 1e6, CAST(sum(trades) AS DOUBLE), true
    FROM {_with_cumulative_volume("pending", "epoch", "close", "volume")} GROUP BY instrument, earlier // micros)
SELECT * EXCLUDE (inserted), row_number() OVER series AS seq,
       (epoch_us(epoch) - epoch_us(lag(epoch) OVER series)) // 1000000 AS fill_seconds, inserted
FROM all_buckets WINDOW series AS (PARTITION BY instrument, vpin ORDER BY epoch)"""

ROLLUP_REPAIR = f"""
SELECT instrument, epoch, {VALUES}, old_close
FROM {resampled(f"({UPSERT_BARS})", 3600)}
SEMI JOIN {resampled(_COMPLETE_FEED_BARS, 3600)} USING (instrument, epoch)
LEFT JOIN (SELECT instrument, epoch, close AS old_close FROM {resampled(HISTORY_SQL, 3600)}) USING (instrument, epoch)"""

_DIFFERENCED_LOADS = differenced(
    HISTORY_SQL, 300, PRICE_COLUMNS, (0.3, 0.5)
), differenced(LISTED_BARS_SQL, 300, PRICE_COLUMNS)

UPSERT_FFD = f"""
SELECT instrument, '5Min' AS resolution, fdim, epoch, close, load_no
FROM {upsert_loads_sql("instrument, fdim, epoch", *_DIFFERENCED_LOADS)}"""

UPSERT_PREMIUM = f"""
SELECT {PAIR_KEY_SQL}, '1Min' AS resolution, epoch, premium_index, load_no
FROM {upsert_loads_sql(f"{PAIR_KEY_SQL}, epoch", pair_premium_sql(resampled(HISTORY_SQL, 60)), pair_premium_sql(resampled(LISTED_BARS_SQL, 60)))}"""


# edits.py

INSERT_BARS = f"""
WITH checked AS (
    SELECT edit_id, instrument, epoch, {VALUES}, CASE
        WHEN NOT (instrument IS NOT NULL AND epoch IS NOT NULL AND {HAS_VALUES}) THEN 'missing_value'
        WHEN instrument NOT IN (SELECT id FROM instruments) THEN 'unknown_instrument'
        WHEN EXISTS (SELECT 1 FROM ohlcvt h WHERE h.instrument = e.instrument AND h.epoch = e.epoch) THEN 'key_clash'
        END AS fault
    FROM {EDITS_SQL} e WHERE op = 'insert')
SELECT * EXCLUDE (fault), coalesce(fault, if(row_number() OVER rivals = 1, 'inserted', 'key_clash')) AS outcome
FROM checked WINDOW rivals AS (PARTITION BY instrument, epoch, fault ORDER BY edit_id)"""

UPDATE_BARS = f"""
SELECT instrument, epoch, {VALUES}, edit_id, old_close
FROM {EDITS_SQL} JOIN (SELECT instrument, epoch, close AS old_close FROM {HISTORY_SQL}) USING (instrument, epoch)
WHERE op = 'update' AND {HAS_VALUES}
QUALIFY row_number() OVER (PARTITION BY instrument, epoch ORDER BY edit_id DESC) = 1"""

DELETE_BARS = f"""
SELECT * FROM {HISTORY_SQL}
JOIN (SELECT instrument, epoch, min(edit_id) AS edit_id FROM bar_edits WHERE op = 'delete' GROUP BY ALL)
USING (instrument, epoch)"""

REPLAY_BAR_EDITS = f"""
WITH last_edits AS MATERIALIZED (
    SELECT * FROM {APPLIED_EDITS_SQL} QUALIFY row_number() OVER (PARTITION BY instrument, epoch ORDER BY edit_id DESC) = 1)
SELECT instrument, epoch, {VALUES}, edit_id AS last_edit_id FROM last_edits WHERE op <> 'delete'
UNION ALL
SELECT *, NULL FROM {HISTORY_SQL} ANTI JOIN last_edits USING (instrument, epoch)"""


# messages.py

APPEND_BAR_DOCUMENTS = f"SELECT instrument, {iso_timestamp_sql('epoch')} AS epoch_text, {VALUES} FROM {listed(FEED_SQL)}"


# quality.py

KEY_REPEATS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{key}' AS key_columns, CAST(coalesce(sum(n), 0) AS BIGINT) AS row_count,
           count(*) AS key_count, count(*) FILTER (n > 1) AS repeated_keys, coalesce(max(n), 0) AS most_rows
    FROM (SELECT count(*) AS n FROM {table} GROUP BY {key})"""
    for table, key in (
        ("exchanges", "id"),
        ("instruments", "id"),
        ("instruments", "exchange_id,name"),
        ("ohlcvt", "instrument,epoch"),
        ("vpin_ohlcv", "instrument,vpin,epoch"),
        ("feed_bars", "symbol,epoch"),
        ("ticks", "tick_id"),
    )
)

ORPHAN_REFERENCES = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{foreign_key}' AS column_name, CAST({foreign_key} AS VARCHAR) AS missing_value,
           count(*) AS row_count
    FROM {table} WHERE {foreign_key} IS NOT NULL AND {foreign_key} NOT IN (SELECT {parent_keys}) GROUP BY {foreign_key}"""
    for table, foreign_key, parent_keys in (
        ("instruments", "exchange_id", "id FROM exchanges"),
        ("vpin_ohlcv", "vpin", "id FROM vpin_sizes"),
        ("ohlcvt", "instrument", "id FROM instruments"),
        ("vpin_ohlcv", "instrument", "id FROM instruments"),
        ("ticks", "instrument", "id FROM instruments"),
        ("bar_edits", "instrument", "id FROM instruments"),
        ("feed_bars", "symbol", "name FROM instruments"),
    )
)

MISSING_VALUES = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
           count(*) FILTER ({column} IS NULL) AS null_count, count(*) FILTER (NOT isfinite({column})) AS non_finite_count,
           count(*) FILTER ({column} = 0) AS zero_count
    FROM {table}"""
    for table in ("feed_bars", "ohlcvt", "vpin_ohlcv")
    for column in VALUE_COLUMNS
)

BAR_QUARANTINE = f"""
SELECT symbol, epoch, msg_id, symbol NOT IN (SELECT name FROM instruments) AS unlisted,
       epoch <> date_trunc('minute', epoch) AS off_minute, NOT ({HAS_VALUES}) AS incomplete,
       coalesce(high < low OR high < open OR high < close OR low > open OR low > close, false) AS bad_range,
       coalesce(volume < 0 OR trades < 0, false) AS negative_size
FROM {LATEST_BARS_SQL} WHERE unlisted OR off_minute OR incomplete OR bad_range OR negative_size"""


def _priced_minutes(bars: str) -> str:
    return f"(SELECT DISTINCT instrument, date_trunc('minute', epoch) AS slot FROM {bars} WHERE close IS NOT NULL)"


GAP_REPORT = f"""
WITH holes AS (
    SELECT instrument, lag(slot) OVER (PARTITION BY instrument ORDER BY slot) + INTERVAL 1 MINUTE AS gap_start,
           slot - INTERVAL 1 MINUTE AS gap_end
    FROM {_priced_minutes(HISTORY_SQL)} QUALIFY gap_start <= gap_end)
SELECT h.*, date_diff('minute', gap_start, gap_end) + 1 AS missing_minutes, count(f.slot) AS fillable_minutes
FROM holes h
LEFT JOIN {_priced_minutes(LISTED_BARS_SQL)} f ON f.instrument = h.instrument AND f.slot BETWEEN gap_start AND gap_end
GROUP BY ALL"""

_VALUES_MATCH = " AND ".join(
    f"h.{column} IS NOT DISTINCT FROM f.{column}" for column in VALUE_COLUMNS
)

FEED_HISTORY_RECONCILE = f"""
SELECT instrument, CAST(epoch AS DATE) AS bar_date, count(*) FILTER (f.epoch IS NULL) AS stored_only,
       count(*) FILTER (h.epoch IS NULL) AS feed_only, count(*) FILTER (h.epoch = f.epoch AND {_VALUES_MATCH}) AS equal_bars,
       count(*) FILTER (h.epoch = f.epoch AND NOT ({_VALUES_MATCH})) AS differing_bars
FROM {HISTORY_SQL} h FULL JOIN {LISTED_BARS_SQL} f USING (instrument, epoch) GROUP BY ALL"""


# reports.py

_POSITIVE_PRICE_BARS = f"(SELECT * FROM {HISTORY_SQL} WHERE open > 0 AND high > 0 AND low > 0 AND close > 0)"

DAILY_MARKET_REPORT = f"""
WITH moves AS (
    SELECT instrument, CAST(epoch AS DATE) AS bar_date,
           ln(close / lag(close) OVER (PARTITION BY instrument, CAST(epoch AS DATE) ORDER BY epoch)) AS move
    FROM {_POSITIVE_PRICE_BARS}),
unrest AS (SELECT instrument, bar_date, sqrt(coalesce(sum(move * move), 0)) AS volatility FROM moves GROUP BY ALL)
SELECT instrument, bar_date, e.name AS exchange_name, {VALUES},
       close / lag(close) OVER (PARTITION BY instrument ORDER BY bar_date) - 1 AS day_return, volatility,
       CAST(rank() OVER (PARTITION BY exchange_id, bar_date ORDER BY trades DESC) AS INTEGER) AS activity_rank
FROM (SELECT *, CAST(epoch AS DATE) AS bar_date FROM {resampled(_POSITIVE_PRICE_BARS, 86400)})
JOIN unrest USING (instrument, bar_date)
JOIN instruments i ON i.id = instrument LEFT JOIN exchanges e ON e.id = i.exchange_id"""

CROSS_EXCHANGE_SPREAD = f"""
SELECT substr(name, strpos(name, '_') + 1) AS market, epoch, count(DISTINCT exchange_id) AS exchange_count,
       first(instrument ORDER BY close, instrument) AS low_instrument,
       first(instrument ORDER BY close DESC, instrument) AS high_instrument,
       (max(close) - min(close)) / min(close) * 100 AS spread_pct
FROM {resampled(f"(SELECT * FROM {LISTED_BARS_SQL} WHERE close > 0)", 300)} JOIN instruments i ON i.id = instrument
WHERE contains(name, '_') GROUP BY ALL HAVING count(DISTINCT exchange_id) >= 2"""

HOURLY_RETURNS_AND_RANGES = f"""
SELECT instrument, epoch, ln(close / open) AS log_return, ln(high / low) AS log_range
FROM {resampled(f"(SELECT * FROM {_POSITIVE_PRICE_BARS} WHERE volume > 0)", 3600)}"""
