"""Named queries that replay a dataset folder through a streaming job and return its output table.

Input is limited to the columns the job reads and split into two deliveries of complete loads. The stream stops after
the first and resumes from its checkpoint for the second, simulating two scheduled runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.dimensions import CUSTOMER
from tillbook.operators.orders import loaded_after, loaded_by
from tillbook.schemas import (
    ACTIVITY,
    D_CUSTOMER,
    F_CUSTOMER_RETENTION,
    F_SALES,
    ORDERS,
    Table,
)
from tillbook.session import run_concurrently
from tillbook.sources.dataset import FIRST_STAGED_DAY, LAST_STAGED_DAY, Dataset
from tillbook.sources.export import unpack_export
from tillbook.sources.inbox import Inbox
from tillbook.sources.landing import INCREMENT
from tillbook.sources.scratch import new_scratch_path
from tillbook.sources.warehouse import Warehouse
from tillbook.streaming import carts, ingest, retention, sales
from tillbook.streaming.runner import await_streams

# The last load date included in the first delivery.
PAUSE_DAY = date(2025, 1, 1)


def stream_order_increments(
    spark: SparkSession, data_dir: str, pause_day: date = date(2025, 1, 8)
) -> DataFrame:
    """Stage the export's order increments as their CSV files arrive and return the order table."""
    dataset = Dataset(spark, data_dir)
    files = dataset.feed_files.where(f"feed = '{ORDERS.name}' AND kind = '{INCREMENT}'")
    landing_path = new_scratch_path(spark, "landing")
    warehouse = Warehouse.in_scratch(spark)
    for load_filter in (loaded_by, loaded_after):
        landing = unpack_export(
            load_filter(files, pause_day), dataset.feed_lines, landing_path
        )
        await_streams(ingest.stream_increments(warehouse, landing, ORDERS))
    return warehouse.read(ORDERS)


def stream_d_customer(
    spark: SparkSession, data_dir: str, pause_day: date = PAUSE_DAY
) -> DataFrame:
    """Incrementally load the existing customer dimension and return the inserted rows with their load dates."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark)
    warehouse.append(D_CUSTOMER, dataset.stored(D_CUSTOMER))
    for (orders,) in _replay_feeds(
        dataset, pause_day, ORDERS.only(*D_CUSTOMER.data_columns, "load_date")
    ):
        await_streams(ingest.stream_dimension(warehouse, orders, CUSTOMER))
    return (
        warehouse.read(D_CUSTOMER)
        .where("added_on IS NOT NULL")
        .withColumnRenamed("added_on", "load_date")
    )


def stream_first_deliveries(
    spark: SparkSession, data_dir: str, pause_day: date = PAUSE_DAY
) -> DataFrame:
    """Deduplicate order records across loads and return the first delivery of each."""
    warehouse = Warehouse.in_scratch(spark)
    for (orders,) in _replay_feeds(Dataset(spark, data_dir), pause_day, ORDERS):
        await_streams(ingest.stream_first_deliveries(warehouse, orders))
    return warehouse.read(ingest.FIRST_DELIVERIES).drop("batch_id")


def stream_f_sales(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_STAGED_DAY,
    last_day: date = LAST_STAGED_DAY,
    pause_day: date = PAUSE_DAY,
) -> DataFrame:
    """Stream on-time shipped orders into the sales fact table and return it. Excluded sales are stored separately."""
    warehouse = Warehouse.in_scratch(spark)
    for (orders,) in _replay_feeds(Dataset(spark, data_dir), pause_day, ORDERS):
        await_streams(*sales.stream_sales(warehouse, orders, first_day, last_day))
    return warehouse.read(F_SALES)


def stream_hourly_city_sales(
    spark: SparkSession, data_dir: str, pause_day: date = PAUSE_DAY
) -> DataFrame:
    """Aggregate sales by hour and city, including late-arriving orders, and return the totals."""
    warehouse = Warehouse.in_scratch(spark)
    feed = ORDERS.only("date_time", "city_id", "payment_amount", "status", "load_date")
    for (orders,) in _replay_feeds(Dataset(spark, data_dir), pause_day, feed):
        await_streams(sales.stream_hourly_city_sales(warehouse, orders))
    return warehouse.read(sales.HOURLY_CITY_SALES).drop("month_id")


def stream_customer_retention(
    spark: SparkSession, data_dir: str, pause_day: date = PAUSE_DAY
) -> DataFrame:
    """Incrementally build and return the retention mart, restating earlier weeks when customers order again."""
    warehouse = Warehouse.in_scratch(spark)
    for (orders,) in _replay_feeds(
        Dataset(spark, data_dir),
        pause_day,
        ORDERS.only(*retention.ORDER_COLUMNS, "load_date"),
    ):
        await_streams(retention.stream_retention(warehouse, orders))
    return warehouse.read(F_CUSTOMER_RETENTION)


def stream_abandoned_carts(
    spark: SparkSession, data_dir: str, pause_day: date = PAUSE_DAY
) -> DataFrame:
    """Track and return the carts that were not followed by an order within an hour."""
    warehouse = Warehouse.in_scratch(spark)
    common_columns = ("customer_id", "date_time", "load_date")
    feeds = ACTIVITY.only(*common_columns, "action_name"), ORDERS.only(
        *common_columns, "status"
    )
    for activity, orders in _replay_feeds(Dataset(spark, data_dir), pause_day, *feeds):
        await_streams(carts.stream_abandoned_carts(warehouse, activity, orders))
    return warehouse.read(carts.ABANDONED_CARTS).drop("date_id")


def _replay_feeds(
    dataset: Dataset, pause_day: date, *feeds: Table
) -> Iterator[list[DataFrame]]:
    """Deliver the loads through `pause_day`, then the rest, yielding the feeds' streams after each delivery."""
    root = new_scratch_path(dataset.spark, "inbox")
    inboxes = [Inbox(dataset.spark, feed, root) for feed in feeds]
    for name, load_filter in {"earlier": loaded_by, "later": loaded_after}.items():
        tasks = [
            partial(
                inbox.deliver, name, load_filter(dataset.read(inbox.feed), pause_day)
            )
            for inbox in inboxes
        ]
        run_concurrently(dataset.spark, tasks)
        yield [inbox.stream() for inbox in inboxes]
