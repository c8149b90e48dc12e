"""Test that merges are idempotent and independent of load order."""

from __future__ import annotations

from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.building import list_data_files, orders
from tests.comparing import assert_matches_definition, to_multiset
from tillbook.operators.orders import loaded_after, loaded_by
from tillbook.plans import merges
from tillbook.schemas import D_CUSTOMER, ORDERS
from tillbook.sources.dataset import SALES_DAY, Dataset


@pytest.fixture
def data(spark, awkward_dataset):
    return Dataset(spark, awkward_dataset)


def merge_out_of_order(merge_fn, warehouse, dataset):
    for load_filter in (loaded_after, loaded_by, loaded_by):
        merge_fn(warehouse, load_filter(dataset.orders, SALES_DAY))


def test_upsert_orders_handles_out_of_order_and_replayed_loads(warehouse, data):
    merge_out_of_order(merges.upsert_orders, warehouse, data)

    assert_matches_definition(
        merges.current_orders(warehouse), "upsert_current_orders", data.folder
    )
    assert to_multiset(warehouse.read(merges.ORDERS_WITHOUT_ID)) == to_multiset(
        data.orders.where("uniq_id IS NULL")
    )


def test_merge_item_names_handles_out_of_order_and_replayed_loads(warehouse, data):
    merge_out_of_order(merges.merge_item_names, warehouse, data)

    assert_matches_definition(
        warehouse.read(merges.ITEM_NAME_HISTORY), "item_name_history", data.folder
    )


def test_upsert_customers_handles_out_of_order_and_replayed_loads(warehouse, data):
    warehouse.append(merges.CURRENT_CUSTOMERS, data.stored(D_CUSTOMER))
    merge_out_of_order(merges.upsert_customers, warehouse, data)

    merged_df = merges.current_customers(warehouse).drop("load_date", "date_time")
    assert_matches_definition(merged_df, "upsert_d_customer", data.folder)


def test_correction_writes_only_changed_rows_until_compaction(spark, warehouse):
    snapshot = (
        {"uniq_id": f"r{n}", "customer_id": n, "load_date": "2025-01-01"}
        for n in range(300)
    )
    correction = {
        "uniq_id": "r7",
        "customer_id": 7,
        "first_name": "Ann",
        "quantity": None,
        "load_date": "2025-01-03",
    }
    warehouse.append(ORDERS, orders(spark, *snapshot, correction))
    merges.merge_day(warehouse, date(2025, 1, 1))
    existing_files = list_data_files(warehouse.root)

    merges.merge_day(warehouse, date(2025, 1, 3))

    new_files = list_data_files(warehouse.root) - existing_files
    assert (
        sum(pq.read_metadata(f"{warehouse.root}/{file}").num_rows for file in new_files)
        == 3
    )
    for expected_change_count in (1, 0):
        assert warehouse.read(merges.ORDER_CHANGES).count() == expected_change_count
        assert to_multiset(
            merges.current_orders(warehouse).select("quantity", "first_load_date")
        ) == {
            (1, date(2025, 1, 1)): 299,
            (None, date(2025, 1, 1)): 1,
        }
        assert to_multiset(
            merges.current_customers(warehouse).select("first_name")
        ) == {(None,): 299, ("Ann",): 1}
        merges.compact(warehouse)
