"""Order log filters shared by most jobs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from tillbook.functions.dates import within_days

SHIPPED = "shipped"
REFUNDED = "refunded"

IS_SHIPPED = f"status = '{SHIPPED}'"
IS_REFUNDED = f"status = '{REFUNDED}'"


def filter_not_null(rows: DataFrame, *columns: str) -> DataFrame:
    """Return the rows where all the given columns are non-null."""
    return (
        rows.where(" AND ".join(f"{column} IS NOT NULL" for column in columns))
        if columns
        else rows
    )


def filter_status(orders: DataFrame, *statuses: str) -> DataFrame:
    """Return the orders whose status is in `statuses`. Matching is case- and whitespace-sensitive."""
    return orders.where(orders["status"].isin(*statuses))


def shipped(orders: DataFrame, *required_columns: str) -> DataFrame:
    """Return shipped orders with no nulls in the required columns."""
    return filter_not_null(filter_status(orders, SHIPPED), *required_columns)


def refunded(orders: DataFrame, *required_columns: str) -> DataFrame:
    """Return refunds with no nulls in the required columns."""
    return filter_not_null(filter_status(orders, REFUNDED), *required_columns)


def filter_shipped_or_refunded(orders: DataFrame, *required_columns: str) -> DataFrame:
    """Return shipped orders and refunds with no nulls in the required columns."""
    return filter_not_null(filter_status(orders, SHIPPED, REFUNDED), *required_columns)


def filter_business_date(
    orders: DataFrame, start_date: date, end_date: date | None = None
) -> DataFrame:
    """Return the rows whose `date_time` is in the inclusive date range. `end_date` defaults to `start_date`."""
    return orders.where(within_days("date_time", start_date, end_date or start_date))


def filter_before_date(orders: DataFrame, day: date) -> DataFrame:
    """Return the rows whose `date_time` is before the start of `day`."""
    return orders.where(f"date_time < TIMESTAMP_NTZ '{day}'")


def loaded_by(rows: DataFrame, day: date) -> DataFrame:
    """Return the staged rows loaded on or before `day`, which are those visible to that day's run."""
    return rows.where(f"load_date <= DATE '{day}'")


def filter_load_date(rows: DataFrame, day: date) -> DataFrame:
    """Return the staged rows loaded on `day`."""
    return rows.where(f"load_date = DATE '{day}'")


def loaded_after(rows: DataFrame, day: date | None) -> DataFrame:
    """Return the staged rows loaded after `day`, or all rows if `day` is None."""
    return rows.where(f"load_date > DATE '{day}'") if day else rows
