"""Control totals computed from the stored tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import date_from_key, days_between
from tillbook.functions.money import sum_or_zero
from tillbook.operators.joins import union_all
from tillbook.operators.orders import IS_SHIPPED
from tillbook.schemas import (
    DIMENSION_TABLES,
    EVENT_TIME_COLUMNS,
    F_CUSTOMER_RETENTION,
    F_SALES,
    FEEDS,
    ORDERS,
    TOTAL_TYPE,
    Table,
)
from tillbook.sources.warehouse import Warehouse

# SQL expression for the per-row amount in each table that has monetary columns.
_AMOUNT_EXPRESSIONS = {
    ORDERS: "payment_amount",
    F_SALES: "payment_amount",
    F_CUSTOMER_RETENTION: "coalesce(new_customers_revenue, 0) + coalesce(returning_customers_revenue, 0)",
}


def table_totals(warehouse: Warehouse, tables: Sequence[Table]) -> DataFrame:
    """Return each table's `row_count` and total `amount`, which is null for tables without a monetary amount."""
    amounts = union_all(
        warehouse.read(table).selectExpr(
            f"'{table.name}' AS table_name",
            f"{_AMOUNT_EXPRESSIONS.get(table, 'NULL')} AS amount",
        )
        for table in tables
    )
    return _aggregate_totals(
        amounts, _build_zero_totals(warehouse, tables), ["table_name"]
    )


def daily_additions(warehouse: Warehouse, first_day: date, last_day: date) -> DataFrame:
    """Return the `rows_added` to each dimension and to `f_sales`, and the sales `amount`, for each day in the range."""
    dimension_dfs = (
        warehouse.read(table).selectExpr(
            "added_on AS business_date", f"'{table.name}' AS table_name"
        )
        for table in DIMENSION_TABLES
    )
    sales = warehouse.read(F_SALES).select(
        date_from_key("date_id").alias("business_date"),
        F.lit(F_SALES.name).alias("table_name"),
        F.col("payment_amount").alias("amount"),
    )
    added = union_all([*dimension_dfs, sales]).where(
        F.col("business_date").between(first_day, last_day)
    )
    date_spine = F.explode(F.sequence(F.lit(first_day), F.lit(last_day)))
    zero_totals = _build_zero_totals(
        warehouse, [*DIMENSION_TABLES, F_SALES]
    ).withColumn("business_date", date_spine)
    return _aggregate_totals(
        added, zero_totals, ["business_date", "table_name"]
    ).withColumnRenamed("row_count", "rows_added")


def staged_loads(warehouse: Warehouse) -> DataFrame:
    """Return the row count, shipped row count and event date range for each feed and load."""
    staged = union_all(
        warehouse.read(feed).selectExpr(
            f"'{feed.name}' AS feed",
            "load_date",
            "status",
            f"to_date({EVENT_TIME_COLUMNS[feed]}) AS event_date",
        )
        for feed in FEEDS
    )
    return staged.groupBy("feed", "load_date").agg(
        F.expr("count(*) AS row_count"),
        F.expr(f"count_if({IS_SHIPPED}) AS shipped_rows"),
        F.expr("min(event_date) AS first_date"),
        F.expr("max(event_date) AS last_date"),
    )


def run_outcomes(warehouse: Warehouse, first_day: date, last_day: date) -> DataFrame:
    """Return the `finished` flag, any `failed_feed` and the written row counts for each day in the range."""
    journal = warehouse.journal
    values_sql = ", ".join(
        f"(DATE '{day}', {journal.is_finished(day)}, '{journal.refused_feed(day) or ''}')"
        for day in days_between(first_day, last_day)
    )
    run_statuses = warehouse.spark.sql(
        f"VALUES {values_sql} AS days(business_date, finished, failed_feed)"
    )
    tables_by_metric = dict(
        zip(
            ("order_rows", "activity_rows", "research_rows", "sales_rows"),
            (*FEEDS, F_SALES),
        )
    )
    flagged_dfs = (
        warehouse.read(table).select(
            (
                date_from_key("date_id") if table == F_SALES else F.col("load_date")
            ).alias("business_date"),
            F.lit(True).alias(metric),
        )
        for metric, table in tables_by_metric.items()
    )
    return (
        union_all([run_statuses, *flagged_dfs])
        .where(F.col("business_date").between(first_day, last_day))
        .groupBy("business_date")
        .agg(
            F.expr("bool_or(finished) AS finished"),
            F.expr("nullif(max(failed_feed), '') AS failed_feed"),
            *(F.count(metric).alias(metric) for metric in tables_by_metric),
        )
    )


def sales_after_merge(warehouse: Warehouse) -> DataFrame:
    """Return the row counts written by daily runs and by merges, and the current revenue, for each `f_sales` date."""
    on_time_sales, late_sales = map(warehouse.read, F_SALES.parts)
    return (
        union_all([on_time_sales, late_sales])
        .groupBy("date_id")
        .agg(
            F.expr("count_if(load_date IS NULL) AS rows_before"),
            F.expr("count(load_date) AS rows_added"),
            F.expr("count(*) AS rows_after"),
            sum_or_zero("payment_amount").alias("revenue_after"),
        )
    )


def _build_zero_totals(warehouse: Warehouse, tables: Sequence[Table]) -> DataFrame:
    """Build one placeholder row per table, so that empty tables are reported too."""
    values_sql = ", ".join(
        f"('{table.name}', {0 if table in _AMOUNT_EXPRESSIONS else 'NULL'})"
        for table in tables
    )
    return warehouse.spark.sql(f"VALUES {values_sql} AS zeros(table_name, amount)")


def _aggregate_totals(
    df: DataFrame, zero_totals: DataFrame, keys: list[str]
) -> DataFrame:
    return (
        union_all([df.withColumn("is_row", F.lit(True)), zero_totals])
        .groupBy(*keys)
        .agg(
            F.expr("count(is_row) AS row_count"),
            F.expr(f"cast(sum(amount) AS {TOTAL_TYPE}) AS amount"),
        )
    )
