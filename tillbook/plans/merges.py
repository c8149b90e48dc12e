"""Incremental merges for the changes that the insert-only marts ignore: corrections, renames and late-arriving sales.

Each merge takes one or more complete loads of staged orders, in any order. Changes are partitioned by load date,
so the cost scales with the load rather than the full history, and merging a load is idempotent.

Current orders and customers are each stored as a compacted table plus a change table, which `current_orders` and
`current_customers` merge on read. Run `compact` periodically, such as weekly, to keep the change tables small.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from tillbook.operators.joins import lookup, union_all
from tillbook.operators.orders import filter_load_date
from tillbook.operators.sales import all_sales, is_timely
from tillbook.operators.versions import (
    get_customer_versions,
    item_name_counts,
    build_item_name_versions,
    get_latest_customers,
    get_latest_orders,
    get_order_versions,
)
from tillbook.schemas import AMOUNT_TYPE, LATE_SALES, ORDERS, Table
from tillbook.session import run_concurrently
from tillbook.sources.warehouse import (
    Warehouse,
    rebalance_for_write,
    collect_partition_values,
)

CURRENT_ORDERS = Table(
    "current_orders",
    {
        "uniq_id": "string",
        "date_time": "timestamp_ntz",
        "customer_id": "bigint",
        "item_id": "bigint",
        "city_id": "bigint",
        "quantity": "bigint",
        "payment_amount": AMOUNT_TYPE,
        "status": "string",
        "load_date": "date",
        "first_load_date": "date",
    },
)
ORDER_CHANGES = Table(
    "current_orders_changes", CURRENT_ORDERS.types, partition="load_date"
)
ORDERS_WITHOUT_ID = Table("orders_without_id", ORDERS.types, partition="load_date")

# `load_date` and `date_time` come from the name's source order, so that an older load cannot overwrite a newer one.
CURRENT_CUSTOMERS = Table(
    "current_customers",
    {
        "customer_id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "city_id": "bigint",
        "change_kind": "string",
        "load_date": "date",
        "date_time": "timestamp_ntz",
    },
)
CUSTOMER_CHANGES = Table(
    "current_customers_changes", CURRENT_CUSTOMERS.types, partition="load_date"
)

ITEM_NAME_COUNTS = Table(
    "item_name_counts",
    {
        "item_id": "bigint",
        "order_date": "date",
        "item_name": "string",
        "order_rows": "bigint",
        "load_date": "date",
    },
    partition="load_date",
)
ITEM_NAME_HISTORY = Table(
    "item_name_history",
    {
        "item_id": "bigint",
        "version_no": "int",
        "item_name": "string",
        "valid_from": "date",
        "valid_to": "date",
    },
)


def merge_day(warehouse: Warehouse, day: date) -> None:
    """Run all four merges concurrently for the orders staged on one business day."""
    daily_orders = filter_load_date(warehouse.read(ORDERS), day)
    first_run_day = min([day, *warehouse.journal.noted_days()])
    jobs = [
        partial(merge, warehouse, daily_orders)
        for merge in (upsert_orders, upsert_customers, merge_item_names)
    ]
    run_concurrently(
        warehouse.spark,
        [*jobs, partial(merge_late_sales, warehouse, daily_orders, first_run_day)],
    )


def upsert_orders(warehouse: Warehouse, orders: DataFrame) -> None:
    """Upsert loads into the current orders, and write rows with a null `uniq_id` to a separate table.

    The first merge writes the base table. Later merges never read it, and write each load's latest versions as changes.
    """

    def write_latest_orders() -> None:
        if warehouse.holds(CURRENT_ORDERS):
            warehouse.replace_partitions(
                ORDER_CHANGES,
                get_latest_orders(get_order_versions(orders), "load_date"),
            )
        else:
            warehouse.replace(
                CURRENT_ORDERS, get_latest_orders(get_order_versions(orders))
            )

    def write_orders_without_id() -> None:
        warehouse.replace_partitions(
            ORDERS_WITHOUT_ID,
            rebalance_for_write(orders.where("uniq_id IS NULL"), ORDERS_WITHOUT_ID),
        )

    run_concurrently(warehouse.spark, [write_latest_orders, write_orders_without_id])


def current_orders(warehouse: Warehouse) -> DataFrame:
    """Return the latest version of each order record. Only records changed since compaction are compared."""
    compacted = warehouse.read(CURRENT_ORDERS)
    changes = warehouse.read(ORDER_CHANGES)
    changed_ids = changes.select("uniq_id").distinct()
    changed, unchanged = (
        lookup(compacted, changed_ids, ["uniq_id"], how)
        for how in ("left_semi", "left_anti")
    )
    return union_all([unchanged, get_latest_orders(union_all([changed, changes]))])


def upsert_customers(warehouse: Warehouse, orders: DataFrame) -> None:
    """Upsert loads into the current customers by recording each customer's latest name and city per load."""
    warehouse.replace_partitions(CUSTOMER_CHANGES, get_customer_versions(orders))


def current_customers(warehouse: Warehouse) -> DataFrame:
    """Return each customer's latest name and city, with the `change_kind` relative to the compacted table."""
    return get_latest_customers(
        warehouse.read(CURRENT_CUSTOMERS), warehouse.read(CUSTOMER_CHANGES)
    )


def compact(warehouse: Warehouse) -> None:
    """Compact the change tables into the current orders and current customers tables.

    Each change table is cleared only after its base table is replaced, and applying the changes is idempotent.
    """

    def compact_table(
        base_table: Table, change_table: Table, merged_df: DataFrame
    ) -> None:
        if load_dates := collect_partition_values(
            warehouse.read(change_table), change_table
        ):
            warehouse.replace(base_table, merged_df)
            warehouse.replace_partitions(
                change_table, warehouse.read(change_table).limit(0), load_dates
            )

    run_concurrently(
        warehouse.spark,
        [
            partial(
                compact_table, CURRENT_ORDERS, ORDER_CHANGES, current_orders(warehouse)
            ),
            partial(
                compact_table,
                CURRENT_CUSTOMERS,
                CUSTOMER_CHANGES,
                current_customers(warehouse),
            ),
        ],
    )


def merge_item_names(warehouse: Warehouse, orders: DataFrame) -> None:
    """Merge complete loads into `item_name_history`.

    A late row can change the most frequent name on a past date, so each load's counts per item, date and name are
    stored. History for the items in `orders` is recomputed from those counts, without rereading earlier orders.
    """
    warehouse.replace_partitions(ITEM_NAME_COUNTS, item_name_counts(orders))
    affected_ids = orders.select("item_id").distinct()
    recomputed = build_item_name_versions(
        warehouse.read(ITEM_NAME_COUNTS).join(affected_ids, "item_id", "left_semi")
    )
    unchanged = warehouse.read(ITEM_NAME_HISTORY).join(
        affected_ids, "item_id", "left_anti"
    )
    warehouse.replace(ITEM_NAME_HISTORY, union_all([unchanged, recomputed]))


def merge_late_sales(
    warehouse: Warehouse,
    orders: DataFrame,
    first_day: date = date.min,
    last_day: date = date.max,
) -> None:
    """Merge into `f_sales` the late-arriving and historical sales that the daily runs in the date range skip.

    Set `last_day` only if no later day will be run, since early orders dated after it are merged too. No existing data
    is read, and no date's rows are rewritten. To repair the whole table, pass the full order log.
    """
    late_sales = all_sales(orders.where(~is_timely(first_day, last_day)), "load_date")
    # Sort by date so that Parquet readers can skip the late sales of other dates.
    sorted_sales = rebalance_for_write(late_sales, LATE_SALES).sortWithinPartitions(
        "load_date", "date_id"
    )
    warehouse.replace_partitions(
        LATE_SALES, sorted_sales, collect_partition_values(orders, LATE_SALES)
    )
