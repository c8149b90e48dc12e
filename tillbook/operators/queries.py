"""Named, read-only queries that demonstrate the warehouse operators on a dataset directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators import dimensions, retention, staging
from tillbook.operators.joins import filter_new_keys, union_all
from tillbook.operators.orders import loaded_by
from tillbook.sources.dataset import Dataset


def f_customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the weekly retention mart directly from the order log."""
    return retention.f_customer_retention(Dataset(spark, data_dir).orders)


def weekly_customer_item_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate shipped orders and revenue by customer, item and week number."""
    return retention.weekly_customer_item_sales(Dataset(spark, data_dir).orders)


def customer_lifetime_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each customer's lifetime shipped orders and classify the customer as new or returning."""
    return retention.classify_customers(
        retention.customer_lifetime_orders(Dataset(spark, data_dir).orders)
    )


def attach_lifetime_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer-level detail of the retention mart, with each customer classified as new or returning."""
    orders = Dataset(spark, data_dir).orders
    lifetime_orders = retention.classify_customers(
        retention.customer_lifetime_orders(orders)
    )
    return retention.attach_lifetime_orders(
        retention.weekly_customer_item_sales(orders), lifetime_orders
    )


def weekly_refunding_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers with refunds per week number, including weeks without sales."""
    return retention.weekly_refunding_customers(Dataset(spark, data_dir).orders)


def staging_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each staging table and whether the next load is a full snapshot or incremental."""
    return staging.staging_state(Dataset(spark, data_dir).staging)


def customer_max_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum city id for each customer id and name variant in the orders."""
    return dimensions.get_distinct_members(
        Dataset(spark, data_dir).orders, dimensions.CUSTOMER
    )


def new_keys_null_aware(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each dimension's new keys in the orders using SQL `NOT IN` semantics: a stored null excludes every key."""
    dataset = Dataset(spark, data_dir)
    orders = dataset.orders

    def find_new_keys(dimension: dimensions.Dimension) -> DataFrame:
        key_counts = orders.groupBy(dimension.key).agg(F.expr("count(*) AS order_rows"))
        return filter_new_keys(
            key_counts, dataset.stored(dimension.table), dimension.key, null_aware=True
        ).selectExpr(
            f"'{dimension.name}' AS dimension_name",
            f"{dimension.key} AS key_id",
            "order_rows",
        )

    return union_all(map(find_new_keys, dimensions.DIMENSIONS))
