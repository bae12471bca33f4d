"""Small synthetic tables that exercise query edge cases.

Values come from low-cardinality pools, so ties, duplicates and conflicts are common. One hot client
and one hot asset each account for about a third of the rows. The malformed lines are also synthetic.
"""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from tests.support import arrow_table
from worthbook.sources.tables import TABLE_SCHEMAS

HOT_CLIENT, HOT_ASSET = 7, 2**40

NAMES = [
    None,
    "",
    " ",
    "Ada",
    "ada ",
    "Zoë",
    "Zoe\u0308",
    'a "b", c',
    "b\\",
    "two\nlines",
    "c\rr",
]
SURNAMES = [None, "", "Lind", "Linds", "Lund", "LUNDE ", "Und", "Oak", "𠮷田", "吉田"]
SURNAMES += ["x" * 90, "x" * 91]
CLASSES = 5 * ["Savings", "Cars", "Stocks", "Property"] + [
    None,
    "",
    " cars",
    "STOCKS",
    "Art, old",
]
AMOUNTS = [
    None,
    0.0,
    -250.0,
    0.01,
    100.0,
    100.0,
    125.0,
    125.01,
    500.0,
    1.005,
    7.125,
    12_977_686.5,
]
AMOUNTS += [0.00004, 1.23456, 125.00004, 25e9]
PRICES = [
    None,
    0.0,
    -1300.0,
    0.0039,
    10.125,
    19.99,
    100.0,
    100.0,
    125.0,
    250.0,
    49_000.0,
    50_000.0,
]
NEWS = [None, "", "Good", "good", "Bad ", "Awful", 'say "é"']
INTEREST = [None, 0.0, -0.00004, -0.00125, 0.02, 0.03335]

CSV_IDS = 4 * ["1", "2", "3", '"4"', "5000000000"] + [
    "",
    "-1",
    " 2",
    "1.0",
    "n/a",
    "9" * 20,
    "٣",
]
CSV_TEXTS = [
    "Ada",
    '"Ada"',
    "",
    '""',
    " Ada ",
    '"a, ""b"""',
    "c:\\",
    '"d\\"',
    "mid\rline",
    "Zoë",
]
CSV_CLASSES = 4 * ["Savings", "Cars", "Stocks", '"Property"'] + [
    "",
    "cars",
    '"Art, ""old"""',
]
CSV_AMOUNTS = 4 * ["100", "-2.5", '"7.125"', ""] + [
    "1e3",
    "NaN",
    '"1,200.00"',
    "$9",
    " 4",
    "5.",
]
CSV_DATES = 5 * ["2024-12-01", '"2024-02-29"'] + [
    "",
    "2023-02-29",
    "2024-12-1",
    "2024-12-01T00",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate edge-case rows for every table, keyed by table name."""
    rng = Random(seed)
    days = [
        date(2024, 12, 31) - timedelta(offset)
        for offset in (-170, -3, 0, 1, 2, 90, 91, 180, 181)
    ]
    days += [
        date(2024, 12, 31) - timedelta(offset)
        for offset in (250, 251, 365, 366, 380, 700)
    ]
    days += [date(2024, 1, 1) + timedelta(rng.randrange(366)) for _ in range(25)]
    return {
        "investors": _with_duplicates(rng, _investors(rng)),
        "assets": _with_duplicates(rng, _assets(rng, days)),
        "stocks": _with_duplicates(rng, _quotes(rng, days)),
        "asset_updates": _with_duplicates(rng, _generate_updates(rng, days)),
        "rate_configs": [
            ("defaults", None, None, None),
            ("frozen", 0.0, 0.0, 0.0),
            ("reversed", -0.00002, None, -0.000913),
        ],
        "investor_lines": _generate_csv_lines(rng, [CSV_IDS, CSV_TEXTS, CSV_TEXTS], 12),
        "asset_lines": _generate_csv_lines(
            rng, [CSV_IDS, CSV_IDS, CSV_CLASSES, CSV_AMOUNTS, CSV_DATES], 80
        ),
        "stock_files": _quote_files(),
    }


def write_tables(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every table as Parquet; any table missing from ``tables`` is written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def _with_duplicates(rng: Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.choices(rows, k=len(rows) // 6)
    rng.shuffle(rows)
    return rows


def _random_owner_id(rng: Random) -> int | None:
    return (
        HOT_CLIENT
        if rng.random() < 1 / 3
        else rng.choice([None, -1, 2**35, *range(45)])
    )


def _investors(rng: Random) -> list[tuple]:
    ids = [None, None, -1, 2**35, HOT_CLIENT, 3, 3, *range(40), *range(50, 70)]
    return [(client_id, rng.choice(NAMES), rng.choice(SURNAMES)) for client_id in ids]


def _assets(rng: Random, days: list[date]) -> list[tuple]:
    return [
        (
            rng.choice([None, HOT_ASSET, *rng.sample(range(300), 12)]),
            _random_owner_id(rng),
            rng.choice(CLASSES),
            rng.choice(AMOUNTS),
            rng.choice([None, date(2022, 1, 1), date(2025, 9, 9), *days]),
        )
        for _ in range(420)
    ]


def _quotes(rng: Random, days: list[date]) -> list[tuple]:
    return [
        (day, rng.choice(PRICES), rng.choice(NEWS), rng.choice(INTEREST))
        for day in [None, None, *rng.choices(days, k=2 * len(days))]
    ]


def _generate_updates(rng: Random, days: list[date]) -> list[tuple]:
    start_times = [
        datetime(2025, month, 1) - timedelta(hours=1) for month in range(2, 8)
    ]
    offsets = [
        timedelta(seconds=seconds) for seconds in (0, 1, 1800, 3600, 3601, 5401, 9000)
    ]
    delays = [
        timedelta(0),
        timedelta(hours=1),
        timedelta(1),
        timedelta(1, 1),
        timedelta(45),
    ]
    rows = []
    for update_id in rng.sample(range(10_000), 400):
        asset_id = HOT_ASSET if rng.random() < 1 / 3 else rng.randrange(260, 330)
        default_class = CLASSES[asset_id % 4]
        default_owner = asset_id % 45
        changed_at = rng.choice(start_times) + rng.choice(offsets)
        fields = (
            default_owner if rng.random() < 0.85 else _random_owner_id(rng),
            default_class if rng.random() < 0.9 else rng.choice(CLASSES),
            100.0 if rng.random() < 0.3 else rng.choice(AMOUNTS),
            rng.choice([None, *days[:6]]),
        )
        removed = rng.random() < 0.12
        received_at = changed_at + rng.choice(delays)
        rows.append((update_id, asset_id, *fields, removed, changed_at, received_at))
    return rows


def _generate_csv_lines(
    rng: Random, pools: list[list[str]], rows_per_file: int
) -> list[tuple]:
    rows = [("only a header.csv", 1, "Id")]
    for file_name, header in (
        ("a.csv", "\ufeffId,Name"),
        ("b/ü %2F+.csv", "1,2,3"),
        ("_c", ""),
    ):
        lines = [
            "",
            " \t",
            "\r",
            "Id,Client_Id,Asset,Market_Value,Date_Market_Value",
            ",,,,",
        ]
        for _ in range(rows_per_file):
            fields = [*map(rng.choice, pools), '"extra, text"']
            num_fields = rng.choice([*8 * [len(pools)], 2, len(pools) + 1])
            lines.append(",".join(fields[:num_fields]) + rng.choice(["", "\r"]))
        rng.shuffle(lines)
        rows += [
            (file_name, line_no, line)
            for line_no, line in enumerate([header, *lines], start=1)
        ]
    return rows


def _quote_files() -> list[tuple]:
    records = [
        {
            "Date": "2024-12-01",
            "Stock_Price": 50000,
            "News": "Good",
            "Interest_Rate": "0.0200",
        },
        {
            "Date": "2024-12-01",
            "Stock_Price": "49000.5",
            "News": "",
            "Interest_Rate": 1e-05,
        },
        {
            "Date": "2024-02-29",
            "Stock_Price": "halted",
            "News": ' "é" ',
            "Interest_Rate": "2,5%",
        },
        {"Date": "2023-02-29", "Stock_Price": None, "Remark": {"by": ["hand"]}},
        {"date": "2024-03-01", "Stock_Price": "NaN", "Interest_Rate": ""},
        {},
    ]
    pretty_json = json.dumps(records, indent=4)
    mixed_json = json.dumps([1, None, *records[:2]])
    bodies = [
        pretty_json,
        mixed_json,
        pretty_json[:200],
        "[]",
        "",
        json.dumps(records[0]),
    ]
    return [(f"quotes_{index}.json", body) for index, body in enumerate(bodies)]
