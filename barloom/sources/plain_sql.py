"""DuckDB reference queries that the tests use to compute the expected output of this package's jobs."""

from barloom.operators.plain_sql import (
    BUCKETS,
    LATEST_BARS_SQL,
    HISTORY_SQL,
    LISTED_BARS_SQL,
    PRICE_COLUMNS,
    VALUE_COLUMNS,
    VALUES,
    newest,
)

# feed.py

FEED_CURRENT_BARS = f"""
SELECT symbol, epoch, msg_id, {VALUES}, versions
FROM {LATEST_BARS_SQL} JOIN (SELECT symbol, epoch, count(DISTINCT msg_id) AS versions FROM feed_bars GROUP BY ALL)
USING (symbol, epoch)"""

LOOKBACK_BARS = f"SELECT symbol, epoch, recency, {VALUES} FROM {newest(LATEST_BARS_SQL, 'symbol', 10_080)}"

INDEXED_LOOKBACK_BARS = LOOKBACK_BARS

FEED_LATENESS = """
WITH sent AS (
    SELECT *, (epoch_us(received_at) - epoch_us(epoch) - 60000000) / 1e6 AS delay,
           epoch < max(epoch) OVER (PARTITION BY symbol ORDER BY msg_id) AS overtaken,
           count(*) OVER (PARTITION BY symbol, epoch) AS versions
    FROM (SELECT symbol, msg_id, epoch, received_at, count(*) AS copies FROM feed_bars GROUP BY ALL))
SELECT symbol, count(*) AS messages, CAST(sum(copies - 1) AS BIGINT) AS redelivered,
       count(DISTINCT epoch) FILTER (versions > 1) AS revised_bars, count(*) FILTER (overtaken) AS out_of_order,
       count(*) FILTER (delay > 3600) AS over_hour, max(delay) AS max_delay_seconds
FROM sent GROUP BY symbol"""

BUSIEST_SYMBOLS = """
SELECT symbol, count(*) AS estimated_rows, (SELECT count(*) FROM feed_bars) AS total_rows
FROM feed_bars GROUP BY symbol HAVING count(*) * 50 >= (SELECT count(*) FROM feed_bars)"""

EXACT_FEED_COVERAGE = """
WITH dated AS (
    SELECT *, CAST(received_at AS DATE) AS received_date,
           row_number() OVER (PARTITION BY symbol, epoch ORDER BY received_at) = 1 AS is_first
    FROM feed_bars)
SELECT received_date, count(*) AS row_count, count(DISTINCT (symbol, epoch)) AS day_bars,
       CAST(sum(count(*) FILTER (is_first)) OVER (ORDER BY received_date) AS BIGINT) AS total_bars
FROM dated GROUP BY received_date"""


# history.py

INSTRUMENT_HISTORY = f"""
SELECT instrument, i.name AS instrument_name, e.name AS exchange_name,
       row_number() OVER (PARTITION BY instrument ORDER BY epoch) AS seq, epoch, {VALUES}
FROM {HISTORY_SQL} h LEFT JOIN instruments i ON i.id = h.instrument LEFT JOIN exchanges e ON e.id = i.exchange_id"""

HISTORY_TIME_ORDER = f"""
SELECT row_number() OVER (ORDER BY epoch, instrument) AS seq, instrument, epoch, {VALUES} FROM {HISTORY_SQL}"""

OLDEST_BARS = f"{HISTORY_TIME_ORDER} QUALIFY seq <= 10000"

NEWEST_BARS = f"""
SELECT instrument, CAST(recency AS INTEGER) AS recency, epoch, {VALUES} FROM {newest(HISTORY_SQL, "instrument", 100)}"""

INCREMENTAL_READ = f"""
SELECT instrument, vpin, resume_epoch, epoch, {VALUES}
FROM (SELECT instrument, vpin, max(epoch) AS resume_epoch FROM vpin_ohlcv GROUP BY ALL)
JOIN {HISTORY_SQL} USING (instrument) WHERE epoch > resume_epoch"""

LATEST_EPOCHS = f"""
WITH stored_ends AS (SELECT instrument, max(epoch) AS stored_epoch FROM ohlcvt GROUP BY ALL),
feed_ends AS (
    SELECT instrument, max(epoch) AS feed_epoch, count(*) FILTER (coalesce(epoch > stored_epoch, true)) AS pending
    FROM {LISTED_BARS_SQL} LEFT JOIN stored_ends USING (instrument) GROUP BY ALL),
bucket_ends AS (SELECT instrument, max(epoch) AS bucket_epoch FROM vpin_ohlcv GROUP BY ALL)
SELECT instrument, stored_epoch, feed_epoch, bucket_epoch, coalesce(pending, 0) AS pending_bars,
       (SELECT max(epoch) FROM ohlcvt) AS table_epoch
FROM (SELECT id AS instrument FROM instruments)
LEFT JOIN stored_ends USING (instrument) LEFT JOIN feed_ends USING (instrument) LEFT JOIN bucket_ends USING (instrument)
WHERE coalesce(stored_epoch, feed_epoch, bucket_epoch) IS NOT NULL"""

EXCHANGE_OVERVIEW = """
SELECT e.id AS exchange_id, e.name, count(DISTINCT i.id) AS listed, count(DISTINCT h.instrument) AS with_bars,
       count(h.epoch) AS bar_count, CAST(coalesce(sum(h.trades), 0) AS BIGINT) AS trades,
       min(h.epoch) AS first_epoch, max(h.epoch) AS last_epoch
FROM exchanges e LEFT JOIN instruments i ON i.exchange_id = e.id LEFT JOIN ohlcvt h ON h.instrument = i.id
GROUP BY e.id, e.name"""


# csv_files.py

_DATE_PATTERN = "([1-9][0-9]{3}|0[1-9][0-9]{2}|00[1-9][0-9]|000[1-9])-[0-9]{2}-[0-9]{2}"

_TIME_PATTERN = "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"

_DUMP_ROWS = """(
    SELECT file_name, line_no, line, string_split(line, ',') AS fields, header
    FROM dump_lines JOIN (
        SELECT file_name, [if(name = 'number', 'trades', name) FOR name IN string_split(lower(line), ',')] AS header
        FROM dump_lines WHERE line_no = 1) USING (file_name)
    WHERE line_no <> 1 AND len(string_split(line, ',')) = len(header))"""

_COLUMNS = ("instrument", "epoch", *VALUE_COLUMNS)

_ALL_NOT_NULL = " AND ".join(f"{name} IS NOT NULL" for name in _COLUMNS)


def _parse_integer(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN TRY_CAST({expr} AS BIGINT) END"


def _field(name: str) -> str:
    return f"fields[list_position(header, '{name}')]"


def _parse_decimal(expr: str) -> str:
    pattern = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"
    value = f"TRY_CAST({expr} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') AND isfinite({value}) THEN {value} END"


def _field_or_zero(name: str) -> str:
    return f"if({_field(name)} IN ('', 'NaN'), '0', {_field(name)})"


CSV_CONVERT = f"""
WITH parsed AS (
    SELECT file_name, line_no, {_parse_integer(_field_or_zero("instrument"))} AS instrument,
           CASE WHEN regexp_full_match({_field("epoch")}, '{_DATE_PATTERN}[ T]{_TIME_PATTERN}(Z|[+-][0-9][0-9]:[0-9][0-9])?')
                THEN TRY_CAST(left({_field("epoch")}, 19) AS TIMESTAMP) END AS epoch,
           {", ".join(f"{_parse_decimal(_field_or_zero(name))} AS {name}" for name in (*PRICE_COLUMNS, "volume"))},
           CASE WHEN {_parse_decimal(_field_or_zero("trades"))} IS NOT NULL
                THEN TRY_CAST(trunc(TRY_CAST({_field_or_zero("trades")} AS DECIMAL(38, 18))) AS BIGINT) END AS trades
    FROM {_DUMP_ROWS})
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY epoch, line_no) AS seq, instrument, epoch, {VALUES}
FROM parsed WHERE {_ALL_NOT_NULL}"""

CSV_MISSING_COUNTS = f"""
SELECT file_name, line_no, line, count(*) OVER (PARTITION BY file_name) AS missing_in_file
FROM {_DUMP_ROWS} WHERE {_field("trades")} IN ('', 'NaN')"""

CSV_BULK_LOAD = f"""
WITH parsed AS (
    SELECT file_name, len(fields) AS field_count, {_parse_integer("fields[1]")} AS instrument,
           CASE WHEN regexp_full_match(fields[2], '{_DATE_PATTERN} {_TIME_PATTERN}')
                THEN TRY_CAST(fields[2] AS TIMESTAMP) END AS epoch,
           {", ".join(f"{_parse_decimal(f'fields[{index}]')} AS {name}" for index, name in enumerate(VALUE_COLUMNS[:5], 3))},
           {_parse_integer("fields[8]")} AS trades
    FROM (SELECT file_name, string_split(line, ',') AS fields FROM load_lines)),
formed AS (SELECT *, field_count = 8 AND {_ALL_NOT_NULL} AS sound FROM parsed),
judged AS (
    SELECT *, count(*) FILTER (sound) OVER (PARTITION BY instrument, epoch) > 1
           OR EXISTS (SELECT 1 FROM ohlcvt h WHERE h.instrument = l.instrument AND h.epoch = l.epoch) AS clashes
    FROM formed l),
files AS (
    SELECT file_name, count(*) AS line_count, count(*) FILTER (NOT sound) AS malformed,
           count(*) FILTER (sound AND instrument NOT IN (SELECT id FROM instruments)) AS unknown_instruments,
           count(*) FILTER (sound AND clashes) AS key_clashes, sum(volume) AS all_volume
    FROM judged GROUP BY file_name)
SELECT * EXCLUDE (all_volume), malformed + unknown_instruments + key_clashes = 0 AS loaded,
       if(loaded, line_count, 0) AS rows_added, if(loaded, all_volume, 0) AS volume_added
FROM files"""


def _zero_filled(*names: str) -> str:
    return ", ".join(f"coalesce({name}, 0) AS {name}" for name in names)


BAR_DUMP_EXPORT = f"""
SELECT instrument, row_number() OVER (PARTITION BY instrument ORDER BY epoch) - 1 AS seq, epoch,
       {_zero_filled(*VALUE_COLUMNS)}
FROM {LISTED_BARS_SQL} QUALIFY seq > 0"""

BUCKET_DUMP_EXPORT = f"""
SELECT instrument, vpin, epoch, {_zero_filled(*PRICE_COLUMNS, "volume", "buy_volume", "sell_volume", "trades")},
       row_number() OVER (PARTITION BY instrument, vpin ORDER BY epoch) AS seq
FROM {BUCKETS}"""
