"""Schemas of the feeds, the staging tables and the star schema.

The library never infers a schema. Tables used by a single job are declared alongside that job.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

AMOUNT_TYPE = "decimal(14,2)"
TOTAL_TYPE = "decimal(24,2)"


@dataclass(frozen=True)
class Table:
    """A table definition: name, ordered column types and partition column.

    An `annex` is a companion table of additional rows, which another job writes to separate partitions.
    """

    name: str
    types: dict[str, str] = field(compare=False, repr=False)
    partition: str | None = None
    annex: Table | None = field(default=None, compare=False, repr=False)

    @property
    def parts(self) -> list[Table]:
        """The physical tables: the base table and its `annex`, if any."""
        return [replace(self, annex=None), self.annex] if self.annex else [self]

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def data_columns(self) -> list[str]:
        """All columns except the partition column."""
        return [name for name in self.types if name != self.partition]

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.types.items()
        )

    def with_columns(self, column_types: Mapping[str, str]) -> Table:
        """Return a copy with the given columns added. Existing columns keep their types."""
        return replace(self, types={**self.types, **column_types, **self.types})

    def only(self, *columns: str) -> Table:
        """Return an unpartitioned table with only the given columns."""
        return Table(self.name, {name: self.types[name] for name in columns})


# Staging: one table per feed, partitioned by the business date of the run that loaded the rows.

ORDERS = Table(
    "user_order_log",
    {
        "uniq_id": "string",
        "date_time": "timestamp_ntz",
        "city_id": "bigint",
        "city_name": "string",
        "customer_id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "item_id": "bigint",
        "item_name": "string",
        "quantity": "bigint",
        "payment_amount": AMOUNT_TYPE,
        "status": "string",
        "load_date": "date",
    },
    partition="load_date",
)

ACTIVITY = Table(
    "user_activity_log",
    {
        "uniq_id": "string",
        "date_time": "timestamp_ntz",
        "customer_id": "bigint",
        "action_name": "string",
        "status": "string",
        "load_date": "date",
    },
    partition="load_date",
)

RESEARCH = Table(
    "customer_research",
    {
        "date_id": "date",
        "city_id": "bigint",
        "item_id": "bigint",
        "market_quantity": "bigint",
        "market_amount": AMOUNT_TYPE,
        "status": "string",
        "load_date": "date",
    },
    partition="load_date",
)

FEEDS = (ORDERS, ACTIVITY, RESEARCH)

# The event time column of each feed.
EVENT_TIME_COLUMNS = {ORDERS: "date_time", ACTIVITY: "date_time", RESEARCH: "date_id"}

# The loader also stores `due_on`, the later of a row's event date and load date. It enables Parquet predicate pushdown,
# which is not available for `timestamp_ntz` columns. It is null for rows that were not staged by the loader.
ORDERS_WITH_DUE_DATE = Table(
    ORDERS.name, {**ORDERS.types, "due_on": "date"}, ORDERS.partition
)

# Quarantine tables for each feed's malformed lines.
MALFORMED_LINE_TABLES = {
    feed: Table(
        f"{feed.name}_damaged",
        {
            "reason": "string",
            "bad_column": "string",
            "line_text": "string",
            "load_date": "date",
        },
        partition="load_date",
    )
    for feed in FEEDS
}

# An export: delivered CSV files archived as two tables, one row per file and one per line.

FEED_FILES = Table(
    "feed_files",
    {
        "file_id": "bigint",
        "feed": "string",
        "kind": "string",
        "load_date": "date",
        "file_name": "string",
        "header": "string",
    },
)

FEED_LINES = Table(
    "feed_lines", {"line_id": "bigint", "file_id": "bigint", "line_text": "string"}
)

# Dimensions are insert-only. They are partitioned by `added_on`, the business date that inserted the row,
# which is null for rows migrated from a legacy warehouse.

D_CALENDAR = Table(
    "d_calendar",
    {
        "date_id": "int",
        "date_actual": "date",
        "epoch": "bigint",
        "day_suffix": "string",
        "day_name": "string",
        "day_of_week": "int",
        "day_of_month": "int",
        "day_of_quarter": "int",
        "day_of_year": "int",
        "week_of_month": "int",
        "week_of_year": "int",
        "week_of_year_iso": "string",
        "month_actual": "int",
        "month_name": "string",
        "month_name_abbreviated": "string",
        "quarter_actual": "int",
        "quarter_name": "string",
        "year_actual": "int",
        "first_day_of_week": "date",
        "last_day_of_week": "date",
        "first_day_of_month": "date",
        "last_day_of_month": "date",
        "first_day_of_quarter": "date",
        "last_day_of_quarter": "date",
        "first_day_of_year": "date",
        "last_day_of_year": "date",
        "mmyyyy": "string",
        "mmddyyyy": "string",
        "weekend_indr": "boolean",
        "added_on": "date",
    },
    partition="added_on",
)

D_ITEM = Table(
    "d_item",
    {"item_id": "bigint", "item_name": "string", "added_on": "date"},
    partition="added_on",
)

D_CITY = Table(
    "d_city",
    {"city_id": "bigint", "city_name": "string", "added_on": "date"},
    partition="added_on",
)

D_CUSTOMER = Table(
    "d_customer",
    {
        "customer_id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "city_id": "bigint",
        "added_on": "date",
    },
    partition="added_on",
)

# Fact tables.

_SALES_COLUMN_TYPES = {
    "date_id": "int",
    "item_id": "bigint",
    "customer_id": "bigint",
    "city_id": "bigint",
    "quantity": "bigint",
    "payment_amount": AMOUNT_TYPE,
}

# Daily runs overwrite sales by sale date and merges overwrite late-arriving sales by load date, so neither overwrites
# the other's output. Reading `f_sales` returns the union of both.
LATE_SALES = Table(
    "f_sales_late", {**_SALES_COLUMN_TYPES, "load_date": "date"}, partition="load_date"
)
F_SALES = Table("f_sales", _SALES_COLUMN_TYPES, partition="date_id", annex=LATE_SALES)

F_CUSTOMER_RETENTION = Table(
    "f_customer_retention",
    {
        "period_name": "string",
        "period_id": "int",
        "item_id": "bigint",
        "new_customers_count": "bigint",
        "returning_customers_count": "bigint",
        "refunded_customer_count": "bigint",
        "new_customers_revenue": TOTAL_TYPE,
        "returning_customers_revenue": TOTAL_TYPE,
        "customers_refunded": "bigint",
    },
)

DIMENSION_TABLES = (D_CALENDAR, D_ITEM, D_CUSTOMER, D_CITY)
MARTS = (*DIMENSION_TABLES, F_SALES, F_CUSTOMER_RETENTION)
