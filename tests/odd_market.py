"""Generate a small, dense market dataset covering edge cases.

All symbols, deals and texts, including the corrupted ones, are synthetic test data.
"""

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

NAN, INF = math.nan, math.inf

# "HOT" has over a third of the ticks. The last two symbols sort differently in UTF-8 and UTF-16.
LISTED_SYMBOLS = {
    "HOT": 8,
    "HOT2": 2,
    "hot": 2,
    "FLAT": 1,
    "ZERO": 2,
    "Ａx": 1,
    "\U0001d400x": 1,
}
UNLISTED_SYMBOLS = [
    "",
    " pad ",
    "a/b=c%41",
    "_x",
    "#1",
    'q"t',
    "back\\",
    "null",
    "nul\0",
    "..",
    "L" * 300,
]
CSV_UNSAFE_SYMBOLS = ["com,ma", "line\nfeed"]

DAYS = [date(2019, 11, 29), date(2019, 12, 2), date(2019, 12, 13), date(2019, 12, 16)]

# Valid timestamps at calendar, daylight saving and trading-hour boundaries.
EDGE_MOMENTS = [
    *(
        "00010101120000000",
        "09991231120000000",
        "15821010120000000",
        "18991231120000000",
    ),
    *(
        "19691231235959999",
        "20000229120000000",
        "20190331023000000",
        "20191027023000000",
    ),
    *(
        "20191202095959999",
        "20191202100000000",
        "20191202175959999",
        "20191202180000000",
    ),
    *("20191202235959999", "20191203000000000", "20200101100000000"),
]
INVALID_MOMENTS = [
    *(None, "", "2019120210000000", "201912021000000000", " 2019120210000000"),
    *(
        "+2019120210000000",
        "2019120210000000 ",
        "00001202100000000",
        "20191302100000000",
    ),
    *(
        "20191131100000000",
        "20190229100000000",
        "19000229100000000",
        "20191202240000000",
    ),
    *(
        "20191202106000000",
        "20191202100060000",
        "2019120210000000x",
        "2019120210000000٣",
    ),
]
EDGE_CASE_LINES = [
    *(
        "",
        ",",
        ",,,,",
        "#SYMBOL,SYSTEM,MOMENT,ID_DEAL,PRICE_DEAL",
        "HOT;F;20191202100000000;1;2",
    ),
    *(
        f"HOT,F,20191202100000000,{n},100"
        for n in ("+7", "-7", " 7", "7.0", "7L", "9" * 19, "")
    ),
    *(
        f"HOT,,20191202100001000,8,{p}"
        for p in ("1e2", "+1.01E+2", "100d", " 100", "NaN", "1e999")
    ),
    *(
        f"HOT,F,20191202100002000,9,100,{rest}"
        for rest in ("x,,", "+3,-4,b,extra", "1.5,2")
    ),
]


def write_edge_case_market(output_dir: Path, sample_dir: Path) -> None:
    """Append synthetic rows to each sample table and write the rows in random order."""
    rng = random.Random(7)
    ticks = _generate_ticks(rng)
    synthetic_tables = {
        "ticks": ticks,
        "tick_lines": _generate_lines(rng, ticks),
        "tick_corrections": _generate_corrections(rng, ticks),
        "candle_archive": _generate_archive(rng),
        "instruments": _generate_instruments(),
        "trading_sessions": [
            (901, DAYS[0], "overlapping", 1005, 1130),
            (902, DAYS[1], "whole day", 0, 2400),
            (903, DAYS[2], "reversed", 1100, 1000),
        ],
        "candle_settings": [
            ("a run/with=odd name", "(?i)hot", None, 20191214, 1003, 1075, 7),
            ("wider than a day", "HOT.?", 0, 99999999, -5, 9999, 10**12),
            ("negative width", None, None, None, None, None, -1),
        ],
        "correlation_settings": [
            (
                "a run/with=odd name",
                "HOT|Z",
                None,
                None,
                1001,
                1075,
                [7, 100000],
                [-2, 90000],
            ),
            ("null shift", None, None, None, None, None, [60], [0, None]),
            ("broken", "(", None, None, None, None, None, None),
        ],
        "documents": [
            (-i, text, None, None, None)
            for i, text in enumerate(
                [None, "", " ", "a  b\r\nc\rd\n\ne\r", "tab\there: 1\n", "é é x"], 1
            )
        ],
    }
    for name, rows in synthetic_tables.items():
        table = pq.read_table(sample_dir / f"{name}.parquet")
        records = table.to_pylist() + [
            dict(zip(table.column_names, row)) for row in rows
        ]
        rng.shuffle(records)
        pq.write_table(
            pa.Table.from_pylist(records, table.schema), output_dir / f"{name}.parquet"
        )


def _format_moment(timestamp: datetime) -> str:
    return f"{timestamp:%Y%m%d%H%M%S%f}"[:17]


def _generate_ticks(rng: random.Random) -> list[tuple]:
    rows, base_price = [], 100.0

    def add_tick(symbol, moment, deal_id, price, received_at):
        volume = rng.choice([1, 5, 9, 10, 99, 100, 1200, 0, -3, None])
        direction = rng.choice(["B", "B", "S", "S", "b", "", None])
        open_pos = rng.choice([None, 10, 11])
        rows.append(
            (
                symbol,
                "F",
                moment,
                deal_id,
                price,
                volume,
                open_pos,
                direction,
                received_at,
            )
        )

    start_times = [datetime(day.year, day.month, day.day, 9, 58) for day in DAYS]
    for event_time in (*start_times, datetime(2019, 11, 30, 23, 30)):
        for _ in range(700):
            event_time += timedelta(
                milliseconds=rng.choice([0, 0, 1, 400, 1000, 2000, 2001, 60_000])
            )
            base_price *= math.exp(rng.gauss(0, 0.001))
            symbol = rng.choices(list(LISTED_SYMBOLS), list(LISTED_SYMBOLS.values()))[0]
            price = round(base_price * math.exp(rng.gauss(0, 0.001)), 4)
            price = {
                "FLAT": 0.15,
                "ZERO": rng.choice([0.0, round(rng.gauss(0, 1), 3)]),
            }.get(symbol, price * (10 if rng.random() < 0.002 else 1))
            delay_s = rng.choices(
                [0.0105, 60, 60.000001, -60, -61, 119, 1e5], [40, *[1] * 6]
            )[0]
            deal = (symbol, _format_moment(event_time), len(rows) + rng.randrange(4))
            add_tick(*deal, price, event_time + timedelta(seconds=delay_s))
            if rng.random() < 0.03:
                resent_at = event_time + timedelta(hours=rng.choice([0, 9]))
                add_tick(*deal, price + rng.choice([0, 0.013]), resent_at)

    noon = datetime(2019, 12, 2, 12)
    for symbol in UNLISTED_SYMBOLS + CSV_UNSAFE_SYMBOLS:
        for second in range(4):
            add_tick(
                symbol, f"2019120210300{second}000", len(rows), rng.uniform(1, 2), noon
            )
    for moment in EDGE_MOMENTS + INVALID_MOMENTS:
        add_tick("HOT", moment, len(rows), rng.uniform(99, 101), noon)
        add_tick("HOT2", moment, len(rows), rng.uniform(99, 101), noon)
    for deal_id in (None, -(2**63), 2**63 - 1):
        for price in (None, NAN, INF, -INF, 100.25):
            add_tick("HOT", _format_moment(noon), deal_id, price, noon)
    for ms in range(6):
        add_tick(
            "OLD", f"0001010100000000{ms}", len(rows), 100.0 + 3 * ms, datetime.min
        )
    add_tick(None, _format_moment(noon), 5, 1.0, noon)
    return rows + rng.sample(rows, 80) + [rows[10]] * 200


def _generate_lines(rng: random.Random, ticks: list[tuple]) -> list[tuple]:
    lines = list(EDGE_CASE_LINES)
    for symbol, system, moment, deal_id, *rest, _ in ticks:
        if symbol not in CSV_UNSAFE_SYMBOLS:
            new_deal_id = deal_id and rng.choice([deal_id, deal_id + 50_000])
            fields = (symbol, system, moment, new_deal_id, *rest)
            lines.append(
                ",".join("" if field is None else str(field) for field in fields)
            )
    file_names = ["a.csv", "a.csv", "a.csv.1", "ä b.csv"]
    return [
        (rng.choice(file_names), line_no, line)
        for line_no, line in enumerate(lines, start=1)
    ]


def _generate_corrections(rng: random.Random, ticks: list[tuple]) -> list[tuple]:
    deals = [
        (tick[3], tick[8]) for tick in rng.sample(ticks, 150) if tick[3] is not None
    ]
    offsets = [
        timedelta(hours=h, microseconds=us) for h in (24, -1, 2) for us in (-1, 0, 1)
    ]
    rows = [
        (
            -i,
            deal_id if i % 20 else -99,
            rng.choice(["cancel", "amend", "amend", "Cancel", "review", None]),
            rng.choice([None, NAN, INF, 0.0, 123.5]),
            rng.choice([None, 7]),
            received_at + rng.choice(offsets),
            None,
        )
        for i, (deal_id, received_at) in enumerate(rng.choices(deals, k=300), start=1)
    ]
    return rows + rows[:10]


def _generate_archive(rng: random.Random) -> list[tuple]:
    rows = []
    for symbol, density, volatility in (
        ("LONG", 0.7, 0.004),
        ("THIN", 0.03, 0.01),
        ("PEG", 0.1, 0),
    ):
        close = 500.0
        for day in range(0, 100, 3):
            for bar in range(96):
                open_price = close
                close = round(close * math.exp(rng.gauss(0, volatility)), 1)
                if rng.random() < density:
                    bar_start = datetime(2019, 8, 20, 10) + timedelta(
                        days=day, minutes=5 * bar
                    )
                    prices = (
                        open_price,
                        max(open_price, close),
                        min(open_price, close),
                        close,
                    )
                    rows.append((symbol, int(_format_moment(bar_start)), *prices, 1))
    rows += [
        ("TWIN", *row[1:]) for row in rows if row[0] == "LONG" and rng.random() < 0.3
    ]
    for run_id, (symbol, moment, *prices, _) in enumerate(
        rng.choices(rows, k=120), start=2
    ):
        prices[rng.randrange(4)] = rng.choice([prices[0], None, NAN, INF, 0.0, -1.0])
        rows.append((symbol, moment, *prices, run_id))
    for moment in (20191001100000, 20191001100000001, 20190931100000000, -1, 2**63 - 1):
        rows.append(("LONG", moment, 500.0, 500.0, 500.0, 500.0, 1))
    return [
        *rows,
        *rng.sample(rows, 50),
        ("ONE", 20191001100000000, 1.0, 1.0, 1.0, 1.0, 1),
    ]


def _generate_instruments() -> list[tuple]:
    return [
        ("HOT", "H", "odd", date(2019, 12, 13), 0.0005, 10),
        ("HOT2", "H", "odd", date(2020, 3, 13), 0.0, None),
        ("hot", "H", "odd", None, NAN, 1),
        ("FLAT", "F", "odd", date(2020, 3, 13), -1.0, 1),
        ("ZERO", "Z", None, date(2020, 3, 13), INF, 0),
        ("Ａx", "U", "odd", date(2020, 3, 13), 0.01, 1),
        ("\U0001d400x", "U", "odd", date(2020, 3, 13), 0.01, 1),
    ]
