"""Tests of PII erasure for inactive customers. All customer names are fictional."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.building import list_data_files, make_dataframe, orders
from tests.comparing import to_multiset
from tillbook import Warehouse
from tillbook.plans.erasure import erase_inactive_customers
from tillbook.plans.merges import merge_late_sales
from tillbook.schemas import ACTIVITY, D_CUSTOMER, F_SALES, ORDERS

CUTOFF = date(2024, 1, 6)
ORDERS_WITH_NOTE = ORDERS.with_columns({"note": "string"})


def test_erases_ids_and_names_and_preserves_other_data(spark, warehouse):
    order_times = {
        1: "2024-01-06",
        2: "2024-01-05 23:59:59",
        3: None,
        4: "2020-01-01",
        None: "2020-01-01",
    }
    orders_df = orders(
        spark,
        *(
            {"customer_id": customer_id, "date_time": time, "first_name": "Ann"}
            for customer_id, time in order_times.items()
        ),
    )
    warehouse.append(ORDERS_WITH_NOTE, orders_df.withColumn("note", F.lit("kept")))
    recent_activity = {"customer_id": 4, "date_time": "2024-06-01", "load_date": CUTOFF}
    warehouse.append(ACTIVITY, make_dataframe(spark, ACTIVITY, [recent_activity]))
    customer_rows = [
        {"customer_id": 1, "last_name": "Lee", "added_on": CUTOFF},
        {"customer_id": 2},
        {"customer_id": 5},
    ]
    warehouse.append(D_CUSTOMER, make_dataframe(spark, D_CUSTOMER, customer_rows))
    warehouse.append(F_SALES, make_dataframe(spark, F_SALES, [{"customer_id": 6}]))
    merge_late_sales(warehouse, orders_df)

    report = to_multiset(erase_inactive_customers(warehouse, CUTOFF))

    assert report == to_multiset(
        [
            (ORDERS.name, 5, 2, 5, 2, 3),
            (ACTIVITY.name, 1, 0, 1, 1, 0),
            (D_CUSTOMER.name, 3, 2, 1, 1, 1),
            (F_SALES.name, 5, 2, 5, 2, 0),
        ]
    )
    assert to_multiset(
        warehouse.read(ORDERS_WITH_NOTE).select("payment_amount", "note")
    ) == {(10, "kept"): 5}
    files = list_data_files(warehouse.root)
    customer_ids_df = spark.read.schema("customer_id bigint").parquet(
        *(f"{warehouse.root}/{file}" for file in files)
    )
    assert set(to_multiset(customer_ids_df)) == {(1,), (4,), (None,)}

    assert {
        row.rows_erased for row in erase_inactive_customers(warehouse, CUTOFF).collect()
    } == {0}
    assert list_data_files(warehouse.root) == files


def test_erasure_rejects_warehouse_with_external_history(spark):
    with pytest.raises(ValueError, match="outside the warehouse"):
        erase_inactive_customers(
            Warehouse.in_scratch(spark, history={ORDERS: orders(spark, {})}), CUTOFF
        )
