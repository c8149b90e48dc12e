"""Helpers for building small test tables and files. All names and figures in the tests are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillbook.schemas import AMOUNT_TYPE, ORDERS, TOTAL_TYPE, Table
from tillbook.sources.landing import INCREMENT, SNAPSHOT, LandingFolder

# Maps each column type to its Arrow type and a parser for test values given as strings.
_TYPES = {
    "string": (pa.string(), str),
    "int": (pa.int32(), int),
    "bigint": (pa.int64(), int),
    "date": (pa.date32(), date.fromisoformat),
    "timestamp_ntz": (pa.timestamp("us"), datetime.fromisoformat),
    AMOUNT_TYPE: (pa.decimal128(14, 2), Decimal),
    TOTAL_TYPE: (pa.decimal128(24, 2), Decimal),
}

_DEFAULT_ORDER = {
    "date_time": "2025-01-02 12:00",
    "city_id": 1,
    "customer_id": 1,
    "item_id": 1,
    "quantity": 1,
    "payment_amount": "10.00",
    "status": "shipped",
    "load_date": "2025-01-02",
}


def make_arrow_table(table: Table, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the given table's schema, filling missing columns with nulls."""
    rows = list(rows)

    def build_column(name: str) -> pa.Array:
        arrow_type, parse = _TYPES[table.types[name]]
        values = (row.get(name) for row in rows)
        return pa.array(
            [parse(value) if isinstance(value, str) else value for value in values],
            arrow_type,
        )

    return pa.table({name: build_column(name) for name in table.columns})


def make_dataframe(
    spark: SparkSession, table: Table, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), table.ddl)


def orders(spark: SparkSession, *overrides: Mapping) -> DataFrame:
    """Build an orders DataFrame by applying each set of column overrides to a default shipped order."""
    return make_dataframe(
        spark, ORDERS, ({**_DEFAULT_ORDER, **override} for override in overrides)
    )


def deliver(
    landing: LandingFolder,
    feed: Table,
    day: date | None,
    *lines: str,
    part: str | None = None,
) -> Path:
    """Write a daily increment, or the snapshot if `day` is None. If `part` is set, write only that part file."""
    path = Path(
        landing.path(feed.name, INCREMENT if day else SNAPSHOT, day), part or ""
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return path


def list_data_files(directory: str) -> set[str]:
    """List Parquet files recursively. Each write generates new file names, so equal sets mean nothing was rewritten."""
    return {
        str(path.relative_to(directory)) for path in Path(directory).rglob("*.parquet")
    }
