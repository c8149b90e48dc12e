"""Refresh the four dimension tables and two fact tables from staging."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import days_between, key_of
from tillbook.operators.calendar import d_calendar
from tillbook.operators.dimensions import (
    DIMENSIONS,
    Dimension,
    find_new_members,
    find_new_members_by_day,
)
from tillbook.operators.orders import loaded_after, loaded_by
from tillbook.operators.retention import f_customer_retention
from tillbook.operators.sales import f_sales
from tillbook.schemas import (
    D_CALENDAR,
    F_CUSTOMER_RETENTION,
    F_SALES,
    FEEDS,
    ORDERS,
    ORDERS_WITH_DUE_DATE,
    Table,
)
from tillbook.session import run_concurrently
from tillbook.sources.warehouse import Warehouse, rebalance_for_write


def refresh_marts(warehouse: Warehouse, day: date) -> None:
    """Refresh all six marts for one business day, from the rows staged up to that day."""
    backfill_marts(warehouse, day, day)


def backfill_marts(
    warehouse: Warehouse,
    first_day: date,
    last_day: date,
    retention_through: date = date.min,
) -> None:
    """Backfill the marts for a date range in a single pass, with the same result as refreshing each day in order.

    Dimensions read only the loads that no finished day has processed. Sales run after the calendar; the other marts
    run concurrently. Every step is idempotent, and the days are marked finished last. Retention covers loads through
    the latest of `last_day`, the last finished day and `retention_through`, so reprocessing earlier days does not
    roll it back.
    """
    days = days_between(first_day, last_day)
    watermark = warehouse.journal.settled_before(first_day)
    retention_cutoff = max(
        last_day, warehouse.journal.latest_finished() or last_day, retention_through
    )
    staging = {feed: warehouse.read(feed) for feed in FEEDS}
    unprocessed = {
        feed: loaded_after(loaded_by(df, last_day), watermark)
        for feed, df in staging.items()
    }

    def refresh_calendar_and_sales() -> None:
        extend_calendar(warehouse, unprocessed, first_day)
        due_orders = read_due_orders(warehouse, first_day, last_day)
        write_sales(
            warehouse, due_orders, warehouse.read(D_CALENDAR), first_day, last_day
        )

    run_concurrently(
        warehouse.spark,
        [
            refresh_calendar_and_sales,
            partial(
                rebuild_retention,
                warehouse,
                loaded_by(staging[ORDERS], retention_cutoff),
            ),
            *(
                partial(
                    extend_dimension,
                    warehouse,
                    dimension,
                    unprocessed[ORDERS],
                    first_day,
                    last_day,
                )
                for dimension in DIMENSIONS
            ),
        ],
    )
    warehouse.journal.record_retention(retention_cutoff)
    for day in days:
        warehouse.journal.finish_day(day)


def extend_calendar(
    warehouse: Warehouse, staging: Mapping[Table, DataFrame], first_day: date
) -> None:
    """Insert the dates that appear in staging but are missing from the calendar."""
    new_dates = d_calendar(staging, warehouse.read(D_CALENDAR))
    warehouse.append(D_CALENDAR, _with_added_on(new_dates, first_day).drop("load_date"))


def extend_dimension(
    warehouse: Warehouse,
    dimension: Dimension,
    orders: DataFrame,
    first_day: date,
    last_day: date,
) -> None:
    """Insert the dimension members that daily runs over the range would add. Existing rows are never updated."""
    existing_members = warehouse.read(dimension.table)
    if first_day == last_day:
        new_members = find_new_members(orders, existing_members, dimension).withColumn(
            "added_on", F.lit(first_day)
        )
    else:
        new_members = find_new_members_by_day(
            _with_added_on(orders, first_day), existing_members, dimension
        )
    warehouse.append(dimension.table, new_members)


def read_due_orders(warehouse: Warehouse, first_day: date, last_day: date) -> DataFrame:
    """Read the staged orders that may be sales in the range, including future-dated rows from earlier loads."""
    is_due = f"due_on IS NULL OR (due_on >= DATE '{first_day}' AND due_on <= DATE '{last_day}')"
    return warehouse.read(ORDERS_WITH_DUE_DATE).where(is_due).drop("due_on")


def write_sales(
    warehouse: Warehouse,
    orders: DataFrame,
    calendar: DataFrame,
    first_day: date,
    last_day: date,
) -> None:
    """Overwrite the sales partitions in the range, including days with no rows. Other partitions are unchanged."""
    sales = rebalance_for_write(f_sales(orders, calendar, first_day, last_day), F_SALES)
    warehouse.replace_partitions(
        F_SALES, sales, map(key_of, days_between(first_day, last_day))
    )


def rebuild_retention(warehouse: Warehouse, orders: DataFrame) -> None:
    """Fully rebuild the retention mart, since any order can restate an earlier week. On failure, the old mart is kept."""
    warehouse.replace(F_CUSTOMER_RETENTION, f_customer_retention(orders))


def _with_added_on(df: DataFrame, first_day: date) -> DataFrame:
    """Add `added_on`: the date of the first run that processes the row, given that runs start on `first_day`."""
    return df.withColumn("added_on", F.expr(f"greatest(load_date, DATE '{first_day}')"))
