"""A small market dataset of edge cases. All names, prices and corrupted lines are synthetic test data.

It covers non-finite and null values, epochs that are not minute-aligned or precede 1970, multi-week gaps, constant
and single-bar series, duplicate rows, negative and sparse ids, and heavily skewed keys.
"""

from __future__ import annotations

import random
from datetime import timedelta
from math import inf, nan

from tests.support import minute

EXCHANGES = [(1, "ALPHA"), (2, "BETA"), (3, "BETA"), (4, "東京")]
INSTRUMENTS = [
    (1, "A_COIN", 1),
    (2, "A_COIN.P", 1),
    (3, "B_COIN", 2),
    (4, "B_COIN.P", 2),
    (5, "A_COIN", 2),
    (6, "A_COIN2.P", 1),
    (7, "A_FLAT", 1),
    (8, "A_FLAT.P", 1),
    (9, "A_RATE", 1),
    (10, "A_RATE.P", 1),
    (11, "LONELY", 99),
    (12, "A_COIN.p", 1),
    (13, "A_C%", 1),
    (14, "A_COIN.P.P", 1),
    (15, "東京_COIN", 4),
    (16, "", 3),
    (17, "OLD_BOND", 3),
]
UNLISTED_ID = 2**40 + 7
PRE_1970_MINUTE = -28_500_300


def tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Return the shuffled rows of every input table, keyed by table name."""
    rng = random.Random(seed)
    history = _generate_history(rng)
    rows_by_table = {
        "exchanges": EXCHANGES,
        "instruments": INSTRUMENTS,
        "vpin_sizes": [
            (1, 1000.0),
            (2, 200.0),
            (3, 12.5),
            (4, 0.0),
            (5, nan),
            (6, inf),
        ],
        "ohlcvt": history,
        "feed_bars": _feed(rng, history),
        "ticks": _generate_ticks(rng),
        "vpin_ohlcv": _generate_buckets(rng),
        "bar_edits": _generate_edits(rng, history),
        "dump_lines": _number_lines(DUMP_FILES)
        + [("headless.csv", 2, "1,2024-01-01 00:00:00,1,1,1,1,1,")],
        "load_lines": _number_lines(BULK_LOAD_FILES),
        "run_requests": _generate_requests(rng),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in rows_by_table.items()}


def _maybe_corrupt(rng, value, nullable=True, chance=0.02):
    return (
        rng.choice([nan, inf, -inf, None if nullable else nan])
        if rng.random() < chance
        else value
    )


def _generate_ids(rng, count):
    """Yield increasing ids that start below zero and have occasional large gaps."""
    current_id = -50
    for _ in range(count):
        current_id += rng.choices([1, 70_000, 2**41], [200, 4, 1])[0]
        yield current_id


def _generate_series(rng, minutes, price, volatility, nullable):
    for bar_minute in minutes:
        if rng.random() < 0.04:
            continue
        for offset in [0, 0.505] if rng.random() < 0.03 else [0]:
            open_price = price
            price = float(f"{price + rng.gauss(0, volatility):.3f}")
            prices = [
                open_price,
                max(open_price, price) + volatility,
                min(open_price, price) - volatility,
                price,
            ]
            if volatility and rng.random() < 0.01:
                prices = rng.choice([[0.0] * 4, [nan] * 4, prices[::-1]])
            values = [
                _maybe_corrupt(rng, value, nullable)
                for value in (*prices, rng.randint(-5, 400) / 8)
            ]
            trades = None if nullable and rng.random() < 0.02 else rng.randint(-1, 50)
            yield minute(bar_minute + offset), *values, trades


def _generate_history(rng):
    session_minutes = [
        *range(-60, 560),
        *range(1_380, 1_520),
        *range(2_400, 2_520),
        *range(40_000, 40_100),
    ]
    series_specs = {
        1: (session_minutes, 100.0, 0.2),
        2: (session_minutes, 100.3, 0.2),
        3: (range(0, 60_000, 170), 101.0, 0.5),
        4: (range(0, 60_000, 85), 101.0, 0.5),
        7: ([*range(0, 60), *range(2_500, 2_640)], 5.0, 0),
        8: ([*range(0, 60), *range(2_500, 2_640)], 4.5, 0),
        9: (range(0, 450), 0.0, 0.002),
        10: (range(0, 450), 0.0, 0.002),
        17: (range(PRE_1970_MINUTE - 400, PRE_1970_MINUTE + 100), 90.0, 0.1),
        UNLISTED_ID: (range(0, 900, 9), 3.0, 0.01),
    }
    rows = [
        (instrument, *bar)
        for instrument, spec in series_specs.items()
        for bar in _generate_series(rng, *spec, nullable=False)
    ]
    single_bars = [
        (11, minute(5), 1.0, 2.0, 0.5, 1.5, 10.0, 1),
        (12, minute(5), nan, nan, nan, nan, 0.0, 0),
    ]
    return (
        rows
        + single_bars
        + [(13, minute(offset), 1.0, 2.0, 0.5, 1.5, 10.0, 1) for offset in (0, 387)]
    )


def _feed(rng, history):
    session_minutes = [
        *range(480, 2_000),
        *range(2_450, 2_700),
        *range(40_050, 40_150),
        *range(40_900, 40_930),
    ]
    series_specs = {
        "A_COIN": (session_minutes, 100.0, 0.2),
        "A_COIN.P": (session_minutes[::2], 100.3, 0.2),
        "B_COIN": (range(0, 40_900, 60), 101.0, 0.5),
        "A_FLAT": (range(0, 3_000, 30), 5.0, 0),
        "A_RATE": (range(0, 1_500, 12), 0.0, 0.002),
        "A_RATE.P": (range(0, 1_500, 6), 0.0, 0.002),
        "東京_COIN": (range(500, 560), 99.0, 0.1),
        "a_coin": (range(0, 900, 30), 100.0, 0.2),
        "A_COIN ": (range(3), 100.0, 0.2),
    }
    bars = [
        (symbol, *bar)
        for symbol, spec in series_specs.items()
        for bar in _generate_series(rng, *spec, nullable=True)
    ]
    bars += [
        ("LONELY", minute(6), 1.0, 1.0, 1.0, 1.0, 1.0, 1),
        *(("A_COIN", *row[1:]) for row in history[:40]),
    ]
    messages = [
        (bar[1] + timedelta(seconds=rng.choice([20.25, 61, 62, 900])), bar)
        for bar in bars
    ]
    for symbol, epoch, *_ in rng.sample(bars, 200) + [bars[700]] * 900:
        corrected = [
            _maybe_corrupt(rng, value, chance=0.2) for value in rng.choice(bars)[2:7]
        ]
        if symbol != "A_FLAT" and epoch < minute(30_000):
            messages.append(
                (
                    epoch + timedelta(seconds=rng.uniform(0, 400_000)),
                    (symbol, epoch, *corrected, 3),
                )
            )
    messages.sort(key=lambda message: message[0])
    rows = [
        (msg_id, *bar, received_at)
        for msg_id, (received_at, bar) in zip(
            _generate_ids(rng, len(messages)), messages
        )
    ]
    return rows + rng.sample(rows, 60) + [rows[100]] * 200


def _generate_ticks(rng):
    ticks = []
    for index, tick_id in enumerate(_generate_ids(rng, 900)):
        delay_minutes = rng.choice([0] * 20 + [3, 2_000])
        ts = minute(index // 4 * rng.choice([0.25, 0.25, 9.001]) - delay_minutes)
        price = _maybe_corrupt(
            rng, rng.choice([0.0, 10.0, 10.0, 10.0, 10.5, 11.0]), chance=0.05
        )
        qty = _maybe_corrupt(
            rng,
            rng.choice([0.1, 0.2, 0.7, 12.5, 25.0, 1e-8, 0.0, -3.0, 33.3333334, 450.0]),
            chance=0.05,
        )
        quote = [
            _maybe_corrupt(rng, base_price + rng.random(), chance=0.2)
            for base_price in (9, 11)
        ]
        ticks.append(
            (tick_id, rng.choice([1, 1, 1, 2, UNLISTED_ID]), ts, price, qty, *quote)
        )
    return ticks + rng.sample(ticks, 30) + [ticks[5]] * 300


def _generate_buckets(rng):
    rows = []
    for instrument, vpin, count, scale in [
        (1, 1, 90, 1),
        (1, 2, 620, 1),
        (2, 1, 70, 0),
        (3, 77, 60, 1),
        (50, 1, 1, 1),
    ]:
        offset, price = -30.0, 50.0
        for _ in range(count):
            offset = offset + rng.choice([0.0125, 1, 7.7, 90])
            price = price + scale * rng.choice([-1, 0, 0.5, 1])
            buy_volume = scale * rng.uniform(-5, 200)
            values = (
                price,
                price + 1,
                price - 1,
                price,
                200.0,
                buy_volume,
                scale * (200 - buy_volume),
                rng.random() * 9,
            )
            rows.append(
                (
                    instrument,
                    vpin,
                    minute(offset),
                    *(_maybe_corrupt(rng, float(value)) for value in values),
                )
            )
    return rows


def _generate_edits(rng, history):
    keys = [row[:2] for row in rng.sample(history, 40)] + [(12, minute(5))]
    keys += [
        (instrument, minute(-1_000 - offset))
        for instrument in (1, 3, 404)
        for offset in range(6)
    ]
    keys += [(None, minute(1)), (1, None), *[keys[0]] * 30]
    edits = []
    for edit_id in _generate_ids(rng, 600):
        op = rng.choices(
            ["insert", "update", "delete", "INSERT", "merge", None],
            [10, 10, 7, 1, 1, 1],
        )[0]
        values = [_maybe_corrupt(rng, rng.randint(1, 999) / 4) for _ in range(5)] + [
            rng.choice([None, *range(30)])
        ]
        values = [None] * 6 if op == "delete" and rng.random() < 0.8 else values
        edits.append((edit_id, op, *rng.choice(keys), *values, minute(50_000)))
    return edits + rng.sample(edits, 40)


def _generate_requests(rng):
    instruments_by_id = {
        instrument: {"id": instrument, "name": name}
        for instrument, name, _ in INSTRUMENTS
    }
    requested_ids = [
        (1,),
        (3,),
        (6,),
        (13,),
        (1, 2),
        (5, 2),
        (2, 1),
        (2, 2),
        (9, 10),
        (1, 12),
        (1, 6),
    ]
    leg_lists = [[instruments_by_id[leg] for leg in legs] for legs in requested_ids]
    leg_lists += [
        [{"id": 404, "name": "A_COIN"}, instruments_by_id[2]],
        [{"id": 7, "name": "a_coin"}],
    ]
    malformed_leg_lists = [
        None,
        [],
        [None],
        [{"id": None, "name": "A_COIN"}],
        [instruments_by_id[1], {"id": 2, "name": None}],
        leg_lists[0] * 3,
    ]

    def choose(typical_values, edge_cases):
        return rng.choice(edge_cases if rng.random() < 0.06 else typical_values)

    return [
        (
            request_id,
            minute(request_id),
            choose(["1Min", "1Min", "5Min", "1H"], [None, "1min", "1D", "2H"]),
            choose(leg_lists, malformed_leg_lists),
            choose([None, "market_store", "postgres"], ["Postgres", ""]),
            choose([None, 0.01], [0.0, nan, 1.0, 2.0, inf]),
            choose([None, 0.3, 1.0], [-0.1, nan, 0.0, 2.0, 2.5]),
            choose([None, 3, 99], [0, -1]),
            choose([None, 450], [0, 1, 10**9, 2**62]),
        )
        for request_id in range(160)
    ]


def _number_lines(files):
    return [
        (name, line_number, line)
        for name, lines in files.items()
        for line_number, line in enumerate(lines, start=1)
    ]


# Synthetic file contents; many lines are intentionally malformed.
DUMP_FILES = {
    "usual.csv": [
        "instrument,epoch,open,high,low,close,volume,number",
        "1,2024-03-10 02:30:00,1.5,2,1,1.75,10,3",
        "2,2024-03-10T02:30:00Z,1e2,1E+2,.5,5.,-0.0,3.99",
        "+3,2024-03-09 23:00:00+09:00,NaN,,1,1,1,",
        "NaN,2024-02-29 00:00:00-05:00,1,1,1,1,1,NaN",
        "1,2024-03-10 02:30:00,1.5,2,1,1.75,10,3",
        "1,1969-12-31 23:59:59,0.1,0.30000000000000004,1e-300,1.7976931348623157e308,1,-2.5",
        "1,2024-01-01 00:00:00,1,1,1,1,1,9223372036854775807",
        "1,2024-01-01 00:00:01,1,1,1,1,1,1.5e3",
        "1,2024-01-01 00:00:02,1,1,1,1,1,-.5",
        "1,2024-01-01 00:00:00,1,1,1,1,1,9223372036854775808",
        "1,2024-01-01 00:00:00,1,1,1,1,1,1e30",
        "99999999999999999999,2024-01-01 00:00:00,1,1,1,1,1,1",
        "1.0,2024-01-01 00:00:00,1,1,1,1,1,1",
        "1,2023-02-29 00:00:00,1,1,1,1,1,1",
        "1,0000-01-01 00:00:00,1,1,1,1,1,1",
        "1,0001-01-01 00:00:00,1,1,1,1,1,1",
        "1,9999-12-31 23:59:59,1,1,1,1,1,1",
        "1,2024-01-01 24:00:00,1,1,1,1,1,1",
        "1,2024-01-01 23:59:60,1,1,1,1,1,1",
        "1,2024-01-01 00:00:00.5,1,1,1,1,1,1",
        "1,,1,1,1,1,1,",
        "1,2024-01-01 00:00:00, 1,1,1,1,1,1",
        "1,2024-01-01 00:00:00,1d,1,1,1,1,1",
        "1,2024-01-01 00:00:00,Infinity,1,1,1,1,nan",
        "1,2024-01-01 00:00:00,1e999,1,1,1,1,1",
        "1,2024-01-01 00:00:00,1,1,1,1,1,1\n",
        "instrument,epoch,open,high,low,close,volume,number",
        "1,2024-01-01 00:00:00,1,1",
        "",
    ],
    "Späte Lieferung/a=b %20*.csv": [
        ",EPOCH,Trades,Close,Low,High,Open,Volume,Instrument,number,note",
        '0,2024-01-02 00:00:00,7,4,3,2,1,5,1,,"quoted',
        "1,2024-01-01 00:00:00,,4,3,2,1,5,1,8,",
    ],
    "": [
        "instrument,epoch,open,high,low,close,volume,trades",
        "1,2024-01-01 00:00:00,1,1,1,1,1,1",
    ],
    "no_volume.csv": [
        "instrument,epoch,open,high,low,close,number",
        "1,2024-01-01 00:00:00,1,1,1,1,NaN",
    ],
    "no_count.csv": [
        "instrument,epoch,open,high,low,close,volume",
        "1,2024-01-01 00:00:00,1,1,1,1,",
    ],
    "header_only.csv": ["instrument,epoch,open,high,low,close,volume,number"],
}

# Also synthetic, with intentionally malformed lines.
BULK_LOAD_FILES = {
    "good.csv": [
        "1,2020-01-01 00:00:00,1,2,0.5,1.5,1e1,3",
        "2,2020-03-08 02:30:00,1,2,0.5,1.5,2.5,-3",
    ],
    "stored_key.csv": [
        "11,2024-03-10 00:05:00,1,1,1,1,1,1",
        "11,2020-01-01 00:00:00,1,1,1,1,1,1",
    ],
    "twin_a.csv": ["3,2020-01-01 00:00:00,1,1,1,1,1,1"],
    "twin_b.csv": [
        "3,2020-01-01 00:00:00,1,1,1,1,1,1",
        *["404,2020-01-01 00:00:00,1,1,1,1,1,1"] * 2,
    ],
    "malformed.csv": [
        "instrument,epoch,open,high,low,close,volume,trades",
        "1,2020-01-01 00:00:00,1,2,0.5,1.5,10,3.0",
        "4,2020-01-01T00:00:00,1,1,1,1,1,1",
        "4,2020-01-01 00:01:00,NaN,1,1,1,1,1",
        "4,2020-01-01 00:02:00,,1,1,1,1,1",
        "4,2020-01-01 00:03:00,1,1,1,1,1,1,",
        "4,2020-04-31 00:00:00,1,1,1,1,1,1",
        "4,2020-01-01 00:04:00,1,1,1,1,1,1",
    ],
}
