"""Tests of mart-to-staging reconciliation and load volume anomaly detection."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from tests.building import orders
from tillbook import backfill_marts
from tillbook.plans.merges import merge_late_sales
from tillbook.quality.integrity import verify_marts
from tillbook.quality.staging import profile_load_volumes
from tillbook.schemas import (
    D_CALENDAR,
    D_CITY,
    D_CUSTOMER,
    D_ITEM,
    F_CUSTOMER_RETENTION,
    F_SALES,
    MARTS,
    ORDERS,
)
from tillbook.sources.dataset import SALES_DAY


def get_failures_by_table(warehouse):
    return {
        check.table_name: check.failed
        for check in verify_marts(warehouse, SALES_DAY, SALES_DAY).collect()
    }


def test_valid_marts_pass_and_each_corruption_type_is_detected(spark, warehouse):
    orders_df = orders(
        spark,
        {},
        {"item_id": 2, "customer_id": None, "payment_amount": None},
        {"load_date": "2025-01-04"},
    )
    warehouse.append(ORDERS, orders_df)
    backfill_marts(warehouse, SALES_DAY, SALES_DAY)
    no_failures = {table.name: 0 for table in MARTS}
    assert get_failures_by_table(warehouse) == no_failures

    merge_late_sales(warehouse, orders_df, SALES_DAY)
    assert get_failures_by_table(warehouse) == no_failures

    for table in (D_CALENDAR, D_ITEM, D_CUSTOMER, D_CITY):
        warehouse.replace_partitions(table, warehouse.read(table).limit(0), [SALES_DAY])
    warehouse.append(F_SALES, warehouse.read(F_SALES).where("item_id = 2"))
    retention_df = warehouse.read(F_CUSTOMER_RETENTION)
    warehouse.replace(
        F_CUSTOMER_RETENTION,
        retention_df.withColumn("new_customers_revenue", retention_df.period_id),
    )
    assert get_failures_by_table(warehouse) == {
        table.name: 2 if table == D_ITEM else 1 for table in MARTS
    }


def test_mismatch_in_any_column_counts_as_failed_key(spark, warehouse):
    measure_columns = [
        name for name in F_CUSTOMER_RETENTION.columns if "customer" in name
    ]
    warehouse.append(
        ORDERS,
        orders(spark, *({"item_id": n, "customer_id": min(n, 5)} for n in range(9))),
    )
    backfill_marts(warehouse, SALES_DAY, SALES_DAY)

    off_by_one = {
        name: F.expr(f"{name} + int(item_id = {item_id})")
        for item_id, name in enumerate(measure_columns)
    }
    revenue_columns = ("new_customers_revenue", "returning_customers_revenue")
    swapped = {
        target: F.expr(f"if(item_id = 6, {source}, {target})")
        for target, source in (revenue_columns, revenue_columns[::-1])
    }
    retention_df = warehouse.read(F_CUSTOMER_RETENTION)
    warehouse.replace(
        F_CUSTOMER_RETENTION, retention_df.withColumns(off_by_one).withColumns(swapped)
    )
    for table, column, value in [
        (D_CALENDAR, "day_name", None),
        (D_CITY, "city_name", "Oz"),
        (F_SALES, "quantity", 2),
    ]:
        warehouse.replace_partitions(
            table, warehouse.read(table).withColumn(column, F.lit(value))
        )

    expected_failures = {F_CUSTOMER_RETENTION: 7, D_CALENDAR: 1, D_CITY: 1, F_SALES: 1}
    assert get_failures_by_table(warehouse) == {
        table.name: expected_failures.get(table, 0) for table in MARTS
    }


def test_flags_doubled_halved_and_missing_loads(spark):
    row_counts = {1: 90, 2: 10, 3: 10, 4: 20, 5: 11, 6: 5, 8: 9}
    orders_df = orders(
        spark,
        *(
            {"load_date": date(2025, 1, day)}
            for day, count in row_counts.items()
            for _ in range(count)
        ),
    )

    volumes = profile_load_volumes({ORDERS: orders_df}, date(2025, 1, 9)).collect()

    assert sorted(row.load_date.day for row in volumes) == [2, 3, 4, 5, 6, 7, 8, 9]
    assert {row.load_date.day: row.row_count for row in volumes if row.is_unusual} == {
        4: 20,
        6: 5,
        7: 0,
        9: 0,
    }
