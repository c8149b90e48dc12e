"""Small synthetic datasets with a high rate of nulls, ties, duplicates, extreme values and malformed lines."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, datetime, time, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from tests.building import make_arrow_table
from tillbook.functions.dates import days_between
from tillbook.functions.fields import NULL_TOKENS
from tillbook.operators.dimensions import DIMENSIONS
from tillbook.schemas import (
    ACTIVITY,
    FEED_FILES,
    FEED_LINES,
    FEEDS,
    ORDERS,
    RESEARCH,
    Table,
)
from tillbook.sources.dataset import (
    FIRST_EXPORT_DAY,
    FIRST_STAGED_DAY,
    LAST_EXPORT_DAY,
    LAST_STAGED_DAY,
    STORED_SALES,
    get_legacy_table,
)

_STORED_DIMENSION_TABLES = [
    get_legacy_table(dimension.table) for dimension in DIMENSIONS
]

# The last two names sort in opposite orders by code point and by UTF-16 code unit.
_NAMES = [
    "Ann",
    "Ann",
    "ann",
    " Ann",
    "Zo\u00eb",
    "Zoe\u0308",
    'A "B", C',
    "back\\slash",
    "",
    "\uff21",
    "\U0001d400",
]
_AMOUNTS = [
    "10.00",
    "10.00",
    "10.01",
    "4.50",
    "0.01",
    "0.00",
    "-10.00",
    "1000.00",
    "999999999999.99",
]
_COLUMN_VALUES = {
    "city_id": [1, 1, 2, 3, 0, -7],
    "item_id": [1, 1, 1, 2, 2, 3, 4, 9, 10, -3, 2**63 - 1],
    "quantity": [1, 1, 2, 3, 7, 0, -1, 10**12],
    "market_quantity": [0, 5, -1],
    "payment_amount": _AMOUNTS,
    "market_amount": _AMOUNTS,
    "status": [
        *["shipped"] * 12,
        *["refunded"] * 4,
        "Shipped",
        "shipped ",
        "REFUNDED",
        "cancelled",
    ],
    "action_name": ["visit", "view", "view", "View", "cart", "cart", "search"],
    **dict.fromkeys(["city_name", "item_name", "first_name", "last_name"], _NAMES),
}

# Calendar cutovers, nonexistent local times, ISO year boundaries and dates from misconfigured clocks.
_EDGE_CASE_DATES = "0001-06-01 1582-10-10 1969-12-31 2010-09-26 2011-12-30 2021-01-01 2024-01-02 9999-06-01".split()
_MINUTES = [0, 0, 0, 29, 30, 31, 60, 61, 90, 120, 1409, 1439]
_BAD_QUOTING = ['say "hi"', '"open', '"shut"x', "1,2"]
_BAD_VALUES = [" 7", "1.5", "1e3", "2025-02-30", "2025-01-01 24:00:00", "٣"]


def write_edge_case_dataset(output_dir: Path, seed: int) -> str:
    rng = Random(seed)
    days = days_between(FIRST_STAGED_DAY, LAST_STAGED_DAY)
    row_counts = {
        ORDERS: 900,
        ACTIVITY: 600,
        RESEARCH: 150,
        **dict.fromkeys(_STORED_DIMENSION_TABLES, 6),
    }
    tables = {}
    for table, row_count in row_counts.items():
        rows = [random_row(rng, table, rng.choice(days)) for _ in range(row_count)]
        tables[table] = rows + rng.choices(rows, k=row_count // 6)
    files, lines = [], []
    for file in _files():
        feed = next(feed for feed in FEEDS if feed.name == file["feed"])
        header = random_header(rng, feed)
        files.append({**file, "header": ",".join(header)})
        line_count = 60 if file["kind"] == "snapshot" else rng.choice([0, 30, 30, 30])
        lines += [
            (file["file_id"], random_line(rng, feed, header, file["load_date"]))
            for _ in range(line_count)
        ]
    line_ids = rng.sample(range(-1000, 100_000), len(lines))
    line_rows = [
        dict(zip(FEED_LINES.columns, (line_id, *line)))
        for line_id, line in zip(line_ids, lines)
    ]
    date_ids = [20250101, 20250102, None, 2**40]
    sales = [
        {**random_row(rng, STORED_SALES, days[0]), "date_id": rng.choice(date_ids)}
        for _ in range(80)
    ]
    return _write_tables(
        output_dir,
        {**tables, STORED_SALES: sales, FEED_FILES: files, FEED_LINES: line_rows},
    )


def write_empty_dataset(output_dir: Path) -> str:
    """Write a dataset with empty data tables and header-only export files."""
    return _write_tables(
        output_dir,
        {
            **dict.fromkeys(
                [*FEEDS, *_STORED_DIMENSION_TABLES, STORED_SALES, FEED_LINES], []
            ),
            FEED_FILES: _files(),
        },
    )


def random_row(rng: Random, table: Table, load_date: date) -> dict:
    """Generate a row where any column but `load_date` may be null. About a third of rows share one customer ID."""
    day = rng.choice(
        [
            load_date,
            load_date + timedelta(days=rng.randint(-3, 2)),
            load_date - timedelta(days=rng.randint(0, 200)),
            date.fromisoformat(rng.choice(_EDGE_CASE_DATES)),
        ]
    )
    candidates = {
        **_COLUMN_VALUES,
        "uniq_id": [f"r{rng.randrange(1500)}"] * 6 + ["r1", "R1", "r1 ", ""],
        "customer_id": [
            7,
            7,
            rng.randrange(20),
            rng.randrange(400),
            rng.randrange(400),
            -(2**63),
        ],
        "date_time": [
            datetime.combine(day, time()) + timedelta(minutes=rng.choice(_MINUTES))
        ],
        "date_id": [day],
    }
    row = {
        name: rng.choice(candidates[name]) if rng.random() > 0.07 else None
        for name in table.data_columns
    }
    return {**row, "load_date": load_date}


def random_header(rng: Random, feed: Table) -> list[str]:
    """Return the feed's columns and the exporter's `id` column in random order, omitting up to two."""
    columns = ["id", *feed.data_columns]
    return rng.sample(columns, len(columns) - rng.randrange(3))


def random_line(rng: Random, feed: Table, header: list[str], load_date: date) -> str:
    """Generate a CSV line for the given header. About one in four is deliberately corrupted."""
    row = {**random_row(rng, feed, load_date), "id": rng.choice([1, "not a number"])}
    fields = [_format_csv_field(rng, row[name]) for name in header]
    if rng.random() < 0.25:
        fields[rng.randrange(len(fields))] = rng.choice(_BAD_QUOTING + _BAD_VALUES)
    return rng.choices(
        [",".join(fields), ",".join(fields[1:]), ",".join(header), ""], [30, 1, 1, 1]
    )[0]


def _format_csv_field(rng: Random, value: object) -> str:
    if value is None:
        text = rng.choice(NULL_TOKENS)
    elif isinstance(value, int):
        text = rng.choice([f"{value}", f"{value}.0"])
    elif isinstance(value, date):
        text = rng.choice([str(value), str(value)[:10], f"{str(value)[:10]} 23:59:59"])
    else:
        text = value
    if "," in text or '"' in text or rng.random() < 0.1:
        return '"' + text.replace('"', '""') + '"'
    return text


def _files() -> list[dict]:
    deliveries = [
        (day, feed)
        for day in days_between(FIRST_EXPORT_DAY, LAST_EXPORT_DAY)
        for feed in FEEDS
    ]
    return [
        {
            "file_id": 20 - index,
            "feed": feed.name,
            "kind": "snapshot" if day == FIRST_EXPORT_DAY else "increment",
            "load_date": day,
            "file_name": (
                f"{feed.name}.csv"
                if day == FIRST_EXPORT_DAY
                else f"{feed.name}_inc.csv"
            ),
            "header": ",".join(feed.data_columns),
        }
        for index, (day, feed) in enumerate(deliveries)
    ]


def _write_tables(output_dir: Path, tables: Mapping[Table, list]) -> str:
    for table, rows in tables.items():
        pq.write_table(
            make_arrow_table(table, rows), output_dir / f"{table.name}.parquet"
        )
    return str(output_dir)
