"""Resolve versions of order records, customers and item names.

The latest version is the maximum of a struct whose fields are in precedence order. Nulls sort lowest and strings sort
by code point. The maximum is partially aggregated within each task, and partial results can be merged in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.operators.joins import lookup, union_all
from tillbook.operators.orders import filter_not_null

_ORDER_PRECEDENCE = (
    "load_date",
    "date_time",
    "status",
    "payment_amount",
    "quantity",
    "customer_id",
    "item_id",
    "city_id",
)
_CUSTOMER_PRECEDENCE = ("load_date", "date_time", "city_id", "last_name", "first_name")
_CUSTOMER_COLUMNS = ("customer_id", "first_name", "last_name", "city_id")


def get_order_versions(orders: DataFrame) -> DataFrame:
    """Project staged orders to record versions, dropping rows with a null `uniq_id`."""
    return filter_not_null(orders, "uniq_id").selectExpr(
        "uniq_id", *_ORDER_PRECEDENCE, "load_date AS first_load_date"
    )


def get_latest_orders(versions: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the latest version and the `first_load_date` per `uniq_id` and any `extra_keys`."""
    return (
        versions.groupBy("uniq_id", *extra_keys)
        .agg(
            F.max(F.struct(*_ORDER_PRECEDENCE)).alias("latest"),
            F.expr("min(first_load_date) AS first_load_date"),
        )
        .select("uniq_id", "latest.*", "first_load_date")
    )


def get_customer_versions(orders: DataFrame) -> DataFrame:
    """Return one row per customer and load, with the name and city from their latest order in that load."""
    return (
        filter_not_null(orders, "customer_id")
        .groupBy("customer_id", "load_date")
        .agg(F.max(F.struct(*_CUSTOMER_PRECEDENCE)).alias("latest"))
        .select("customer_id", "latest.*")
    )


def get_latest_customers(current_customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return each customer's latest name and city across their current rows and their orders.

    `change_kind` compares the result with the current rows: `inserted`, `updated` or `unchanged`.
    """
    versions = union_all(
        [
            current_customers.withColumn("is_current", F.lit(True)),
            orders.withColumn("is_current", F.lit(False)),
        ]
    )
    latest = (
        filter_not_null(versions, "customer_id")
        .groupBy("customer_id")
        .agg(
            F.max(F.struct(*_CUSTOMER_PRECEDENCE)).alias("latest"),
            F.expr("bool_or(is_current) AS is_known"),
        )
        .select("customer_id", "latest.*", "is_known")
    )
    current_values = current_customers.selectExpr(
        *_CUSTOMER_COLUMNS, "true AS is_same"
    ).distinct()
    return lookup(latest, current_values, _CUSTOMER_COLUMNS, "left").selectExpr(
        *_CUSTOMER_COLUMNS,
        "load_date",
        "date_time",
        "CASE WHEN is_same THEN 'unchanged' WHEN is_known THEN 'updated' ELSE 'inserted' END AS change_kind",
    )


def item_name_counts(orders: DataFrame) -> DataFrame:
    """Count order rows per item, order date, item name and load."""
    return (
        filter_not_null(orders, "item_id", "item_name", "date_time")
        .groupBy(
            "item_id",
            F.to_date("date_time").alias("order_date"),
            "item_name",
            "load_date",
        )
        .agg(F.expr("count(*) AS order_rows"))
    )


def build_item_name_versions(name_counts: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each item's most frequent daily name; ties go to the name that sorts first.

    The window functions process one row per item and date, regardless of sales volume.
    """
    daily_names = (
        name_counts.groupBy("item_id", "order_date", "item_name")
        .agg(F.expr("sum(order_rows) AS order_rows"))
        .groupBy("item_id", "order_date")
        .agg(F.expr("min_by(item_name, struct(-order_rows, item_name)) AS item_name"))
    )
    item_window = Window.partitionBy("item_id").orderBy("order_date")
    return (
        daily_names.withColumn("previous_name", F.lag("item_name").over(item_window))
        .where("item_name IS DISTINCT FROM previous_name")
        .select(
            "item_id",
            F.row_number().over(item_window).alias("version_no"),
            "item_name",
            F.col("order_date").alias("valid_from"),
            F.lead("order_date").over(item_window).alias("valid_to"),
        )
    )
