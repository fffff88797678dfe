"""Synthetic edge-case market data with frequent ties, nulls, duplicates and boundary values.

Timestamps are sampled from a few values around midnight, DST transitions, year end and the polling
window boundaries, so that keys collide often. The malformed payloads and pages are also synthetic.
"""

from __future__ import annotations

import math
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

from tests.builders import (
    WATCHLIST_COLUMNS,
    clock,
    write_landed_file,
    make_listing_page,
    make_payload,
    utc,
    parse_warsaw_time,
)

MINUTE = timedelta(minutes=1)
SECOND = timedelta(seconds=1)
MICROSECOND = timedelta(microseconds=1)

SYMBOLS = ["QOVX.WA", "ZULQ.WA", "FLAT.WA", "1BB.WA", 'Ż"Ó.WA']
SYMBOL_CHOICES = [*SYMBOLS, "QOVX.WA", "QOVX.WA", "qovx.wa", "QOVX.WA ", "", None]
INVALID_NUMBERS = [None, math.nan, math.inf, -math.inf, 0.0, -1.5]
PAYLOAD_CORRUPTIONS = [
    {"Date": "abc"},
    {"Date": -1},
    {"Date": 1.5},
    {"Low": "1"},
    {"Symbol": 7},
    {"x": [{}]},
]
TIME_BOUNDARIES = [
    clock("2024-03-10 02:00"),
    clock("2024-03-31 01:00"),
    clock("2024-10-27 01:00"),
    clock("2024-12-30 09:00"),
    clock("2024-12-30 17:00"),
    clock("2024-12-31 23:00"),
    clock("2025-01-01 00:00"),
]
# Start and end of the default lookback window, in UTC.
LOOKBACK_BOUNDARIES = [clock("2025-01-14 23:00"), clock("2025-01-15 15:00")]
POLLED_MINUTES = [
    clock(f"{day} {time}")
    for day in ("2024-10-27", "2024-12-30", "2025-01-04")
    for time in ("08:58", "08:59", "09:00", "16:59", "17:00")
]


def _random_number(random: Random) -> float | None:
    return random.choice(
        INVALID_NUMBERS if random.random() < 0.1 else [10.0, 10.125, 10.5, 1 / 3]
    )


def _random_time_near_boundary(
    random: Random, boundaries: list[datetime] = TIME_BOUNDARIES
) -> datetime:
    offset = random.choice([0 * SECOND] * 9 + [MICROSECOND, 30 * SECOND])
    return random.choice(boundaries) + random.randint(-35, 35) * MINUTE + offset


def _with_duplicates(random: Random, rows: list[tuple]) -> list[tuple]:
    all_rows = (
        rows + random.choices(rows, k=len(rows) // 5) + rows[:1] * (len(rows) // 3)
    )
    return random.sample(all_rows, len(all_rows))


def trade_ticks(random: Random) -> list[tuple]:
    lag = 16 * MINUTE
    delays = [0 * SECOND, SECOND, 9 * MINUTE, lag - MICROSECOND, lag, -9000 * MINUTE]
    rows = []
    for tick_id in random.sample(range(-(2**62), 2**62 - 1), 1600):
        ts = utc(
            _random_time_near_boundary(
                random, TIME_BOUNDARIES + LOOKBACK_BOUNDARIES
            ).isoformat()
        )
        shares = random.choice([1, 1, 5, 70, 3_000_000_000, 0, -4, None])
        event_time = None if random.random() < 0.02 else ts
        symbol = random.choice(SYMBOL_CHOICES)
        rows.append(
            (
                tick_id,
                symbol,
                event_time,
                _random_number(random),
                shares,
                ts + random.choice(delays),
            )
        )
    return _with_duplicates(random, rows)


def stored_bars(random: Random) -> list[tuple]:
    bar_specs = [
        (_random_time_near_boundary(random), random.choice(SYMBOL_CHOICES), 1.0)
        for _ in range(2500)
    ]
    bar_specs += [(TIME_BOUNDARIES[3], "QOVX.WA", 1.0)] * 300
    bar_specs += [
        (date, "1BB.WA", 1.0) for date in (None, clock("1969-12-31 23:59:59.9995"))
    ]
    for day in range(60):
        price_factor = random.uniform(1, 3)
        noon = clock("2024-10-28 12:00") + timedelta(days=day)
        bar_specs += [
            (noon, symbol, price_factor) for symbol in SYMBOLS if random.random() < 0.95
        ]
    rally_factors = [1 + minute / 10 for minute in range(90)]
    bar_specs += [
        (clock("2024-12-04 23:00") + n * MINUTE, "1BB.WA", factor)
        for n, factor in enumerate(rally_factors)
    ]
    rows = []
    for load_seq, (date, symbol, price_factor) in zip(
        random.sample(range(2**25), len(bar_specs)), bar_specs
    ):
        close = (
            7.1
            if symbol == "FLAT.WA"
            else price_factor * random.choice([10.0, 10.5, 11.0])
        )
        volume = random.choice([0.0, 1.0, 1.0, 2.0, 5.0, 50.0])
        ohlcv = [close, close + 1, close - 1, close, volume]
        if random.random() < 0.1:
            ohlcv[random.randrange(5)] = random.choice(INVALID_NUMBERS)
        rows.append((load_seq, date, symbol, *ohlcv))
    return _with_duplicates(random, rows)


def bar_messages(random: Random) -> list[tuple]:
    delays = [
        6 * MINUTE - MICROSECOND,
        6 * MINUTE,
        16 * MINUTE,
        26 * MINUTE,
        26.5 * MINUTE,
    ]
    rows = []
    for seq in random.sample(range(2**25), 1500):
        bar_time = (
            random.choice(POLLED_MINUTES[5:8])
            if random.random() < 0.4
            else _random_time_near_boundary(random)
        )
        close = random.choice([10.0, 10.0, 10.2, 9.8, 11.0, 0.0, None])
        overrides = random.choice(PAYLOAD_CORRUPTIONS) if random.random() < 0.1 else {}
        payload = make_payload(
            bar_time, random.choice(SYMBOL_CHOICES), close, **overrides
        )
        if random.random() < 0.05:
            payload = random.choice(
                [None, b"", b"{}", b"\xff", payload[:-1], payload + b"x", b"[1]"]
            )
        rows.append(
            (
                seq,
                parse_warsaw_time(bar_time.isoformat()) + random.choice(delays),
                payload,
            )
        )
    return rows


def _random_cell(random: Random) -> tuple:
    corporate_actions = [
        random.choice([0.0] * 6 + [0.5, 2.0, *INVALID_NUMBERS]) for _ in range(2)
    ]
    populated_cell = (*(_random_number(random) for _ in range(5)), *corporate_actions)
    return random.choice(
        [populated_cell] * 4 + [(math.nan,) * 7, (None,) * 7, (*[None] * 5, 0.5, None)]
    )


def _random_poll_rows(random: Random) -> list[tuple]:
    rows = []
    for poll_id in random.sample(range(1000), 60):
        target = parse_warsaw_time(random.choice(POLLED_MINUTES).isoformat())
        polled_at = target + random.choice(
            [16 * MINUTE, 16.5 * MINUTE, 17 * MINUTE - MICROSECOND]
        )
        timestamps = random.sample(
            [target - MINUTE, target, target + SECOND, target + MINUTE], 3
        )
        rows += [(poll_id, polled_at, ts) for ts in timestamps]
    return rows


def universe_polls(random: Random) -> list[tuple]:
    def random_cells() -> list | None:
        cells = [
            (random.choice(SYMBOL_CHOICES), *_random_cell(random)) for _ in range(12)
        ]
        return random.choice([cells] * 8 + [None, [], [None, *cells]])

    return _with_duplicates(
        random, [(*row, random_cells()) for row in _random_poll_rows(random)]
    )


def watchlist_polls(random: Random) -> list[tuple]:
    def random_cells() -> list:
        return [
            None if random.random() < 0.1 else _random_cell(random)
            for _ in WATCHLIST_COLUMNS
        ]

    return _with_duplicates(
        random, [(*row, *random_cells()) for row in _random_poll_rows(random)]
    )


def listing_pages(random: Random) -> list[tuple]:
    names = [
        "",
        " ",
        "Alfa &amp; Syn",
        "<b>Alfa</b> &amp; Syn",
        *(f"Żółw {n}" for n in range(150)),
    ]
    tickers = [
        "",
        "&nbsp;",
        " QOVX\n",
        "1BB",
        "Ż&quot;Ó",
        *(f"T{n}" for n in range(60)),
    ]
    weights = [8] * 5 + [1] * 60
    rows = []
    for page_id in random.sample(range(1000), 40):
        companies = zip(
            random.sample(names, 5), random.choices(tickers, weights, k=5), strict=True
        )
        page = make_listing_page(list(companies))
        html = random.choice([page] * 8 + [None, "", make_listing_page([])])
        fetched_at = utc(random.choice(TIME_BOUNDARIES).isoformat())
        rows.append(
            (
                page_id,
                f"https://listings.example/{random.randrange(3)}",
                fetched_at,
                html,
            )
        )
    return rows


def _random_company_fields(random: Random) -> tuple:
    sector = random.choice(["Energy", " ENERGY", "Tech", None])
    return "Alfa", sector, "Oil", random.choice(["X1", "X9", None])


def stock_info(random: Random) -> list[tuple]:
    return [
        (symbol, *_random_company_fields(random))
        for symbol in [*SYMBOLS[:4], "T1.WA", "IDLE.WA"]
    ]


def stock_info_updates(random: Random) -> list[tuple]:
    def random_update_time() -> datetime:
        return (
            utc(random.choice(TIME_BOUNDARIES[2:]).isoformat())
            + random.randint(-2, 2) * MINUTE
        )

    rows = [
        (
            n,
            random.choice(SYMBOL_CHOICES),
            *_random_company_fields(random),
            random_update_time(),
        )
        for n in range(150)
    ]
    return _with_duplicates(random, rows)


def tables() -> dict[str, list[tuple]]:
    """Generate deterministic rows for every landed table, keyed by table name."""
    generators = (
        trade_ticks,
        stored_bars,
        bar_messages,
        universe_polls,
        watchlist_polls,
        listing_pages,
        stock_info,
        stock_info_updates,
    )
    return {
        **{
            generator.__name__: generator(Random(generator.__name__))
            for generator in generators
        },
        "tracked_symbols": [
            (symbol,) for symbol in (*SYMBOLS[2:], "QOVX.WA", "QOVX.WA", "IDLE.WA")
        ],
        "watchlist": [("QOVX.WA",), ("FLAT.WA",), ("IDLE.WA",)],
        "exchange_info": [("X1", "Poland", "PLN"), ("X2", None, None)],
    }


def write_landed_tables(data_dir: Path) -> None:
    """Write every table into ``data_dir``."""
    for name, rows in tables().items():
        write_landed_file(data_dir, name, rows)
