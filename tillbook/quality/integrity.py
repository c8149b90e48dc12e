"""Integrity checks that the marts are consistent with staging and with each other.

Parquet tables have no foreign keys or cross-table transactions, so these checks must pass before publishing.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import date_key, key_of
from tillbook.operators.calendar import describe_dates, observed_dates
from tillbook.operators.dimensions import DIMENSIONS, Dimension
from tillbook.operators.joins import union_all
from tillbook.operators.orders import (
    filter_business_date,
    filter_not_null,
    loaded_by,
    shipped,
)
from tillbook.operators.retention import (
    CELL_KEYS,
    attach_lifetime_orders,
    attach_weekly_refunds,
    classify_customers,
    customer_lifetime_orders,
    weekly_customer_item_sales,
    weekly_refunding_customers,
)
from tillbook.schemas import D_CALENDAR, F_CUSTOMER_RETENTION, F_SALES, FEEDS, ORDERS
from tillbook.sources.warehouse import Warehouse


def verify_marts(warehouse: Warehouse, first_day: date, last_day: date) -> DataFrame:
    """Validate the marts for the date range and return one row per check with its `checked` and `failed` key counts.

    - `d_calendar`: every staged date appears exactly once, with the correct attributes.
    - `d_item`, `d_customer`, `d_city`: every id in the orders or the range's sales exists in its dimension, and each
      row inserted by a run matches the names and city of at least one order.
    - `f_sales`: each day contains its on-time orders, plus those from any late loads merged since.
    - `f_customer_retention`: each week and item appears exactly once, with counts and revenues matching its orders.
    """
    staging = {feed: warehouse.read(feed) for feed in FEEDS}
    orders = staging[ORDERS]
    sales = warehouse.read(F_SALES).where(
        F.col("date_id").between(key_of(first_day), key_of(last_day))
    )
    expected_calendar = describe_dates(
        observed_dates({feed: loaded_by(df, last_day) for feed, df in staging.items()})
    )
    calendar = warehouse.read(D_CALENDAR).select(*D_CALENDAR.data_columns)
    expected_retention = _compute_expected_retention(
        loaded_by(orders, max(last_day, warehouse.journal.retention_covers()))
    )
    checks = {
        D_CALENDAR: _check_rows_match(
            calendar, expected_calendar, ["date_actual"]
        ).where("is_expected"),
        **{
            dim.table: _check_dimension_integrity(
                warehouse.read(dim.table), dim, orders, sales, last_day
            )
            for dim in DIMENSIONS
        },
        F_SALES: _check_sales_completeness(sales, orders, first_day, last_day),
        F_CUSTOMER_RETENTION: _check_rows_match(
            warehouse.read(F_CUSTOMER_RETENTION),
            expected_retention,
            ["period_id", "item_id"],
        ),
    }
    return union_all(
        results.selectExpr(
            f"'{table.name}' AS table_name",
            "count(*) AS checked",
            "count_if(NOT passed) AS failed",
        )
        for table, results in checks.items()
    )


def _check_rows_match(
    stored: DataFrame, expected: DataFrame, keys: list[str]
) -> DataFrame:
    """Check that each key has exactly one row per side and that they match on every stored column (null-safe)."""
    row_expr = f"struct({', '.join(stored.columns)}) AS row"
    sides = [
        stored.selectExpr(*keys, row_expr, "true AS is_stored"),
        expected.selectExpr(*keys, row_expr, "false AS is_stored"),
    ]
    passed_expr = (
        "count(*) = 2 AND count_if(is_stored) = 1 AND min(row) = max(row) AS passed"
    )
    return (
        union_all(sides)
        .groupBy(*keys)
        .agg(F.expr(passed_expr), F.expr("bool_or(NOT is_stored) AS is_expected"))
    )


def _check_dimension_integrity(
    stored: DataFrame,
    dimension: Dimension,
    orders: DataFrame,
    sales: DataFrame,
    last_day: date,
) -> DataFrame:
    dimension_columns = dimension.table.data_columns
    flagged_dfs = [
        orders.selectExpr(
            *dimension_columns,
            "true AS is_ordered",
            f"load_date <= DATE '{last_day}' AS is_used",
        ),
        sales.selectExpr(dimension.key, "true AS is_used"),
        stored.selectExpr(*dimension_columns, "true AS is_stored", "added_on"),
    ]
    return (
        filter_not_null(union_all(flagged_dfs), dimension.key)
        .groupBy(*dimension_columns)
        .agg(
            F.expr("bool_or(is_used) AS is_used"),
            F.expr("count(is_stored) > 0 AS is_stored"),
            F.expr("count(added_on) > 0 AND count(is_ordered) = 0 AS is_invented"),
        )
        .groupBy(dimension.key)
        .agg(
            F.expr("bool_or(is_used OR is_invented) AS is_checked"),
            F.expr("bool_or(is_stored) AND NOT bool_or(is_invented) AS passed"),
        )
        .where("is_checked")
    )


def _check_sales_completeness(
    sales: DataFrame, orders: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Check that each day's row count and checksum match its staged orders as of some load on or after that day."""
    checksum = f"cast(xxhash64({', '.join(f'xxhash64({name})' for name in F_SALES.data_columns)}) AS decimal(28, 0))"
    staged = shipped(filter_business_date(orders, first_day, last_day)).select(
        date_key("date_time").alias("date_id"),
        F.expr("greatest(datediff(load_date, date_time), 0) AS days_late"),
        F.expr("1 AS order_rows"),
        F.expr(f"{checksum} AS checksum"),
    )
    stored = sales.selectExpr(
        "date_id", "0 AS days_late", "-1 AS order_rows", f"-{checksum} AS checksum"
    )
    window = Window.partitionBy("date_id").orderBy("days_late")
    return (
        union_all([staged, stored])
        .groupBy("date_id", "days_late")
        .agg(
            F.expr("sum(order_rows) AS order_rows"), F.expr("sum(checksum) AS checksum")
        )
        .withColumn(
            "balances",
            (F.sum("order_rows").over(window) == 0)
            & (F.sum("checksum").over(window) == 0),
        )
        .groupBy("date_id")
        .agg(F.expr("bool_or(balances) AS passed"))
    )


def _compute_expected_retention(orders: DataFrame) -> DataFrame:
    """Recompute the retention mart by joining customer types to weekly sales, a different method from its build."""
    weekly_sales = attach_lifetime_orders(
        weekly_customer_item_sales(orders), customer_lifetime_orders(orders)
    )
    customer_types = ("new", "returning")
    weekly_item_totals = (
        classify_customers(weekly_sales)
        .groupBy(*CELL_KEYS)
        .agg(
            *(
                F.expr(f"count_if(customer_type = '{kind}') AS {kind}_customers_count")
                for kind in customer_types
            ),
            *(
                F.expr(
                    f"sum(if(customer_type = '{kind}', weekly_revenue, 0)) AS {kind}_customers_revenue"
                )
                for kind in customer_types
            ),
        )
    )
    return attach_weekly_refunds(
        weekly_item_totals, weekly_refunding_customers(orders)
    ).selectExpr(
        "*",
        "'weekly' AS period_name",
        "week_number AS period_id",
        "refunded_count AS refunded_customer_count",
        "refunded_count AS customers_refunded",
    )
