"""Audits and reconciliations that explain the marts' metrics."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import period_start, within_days
from tillbook.functions.money import sum_or_zero
from tillbook.operators.dimensions import Dimension
from tillbook.operators.joins import union_all
from tillbook.operators.orders import shipped
from tillbook.operators.retention import (
    CELL_KEYS,
    cells_before_and_after,
    add_customer_counts_by_type,
)
from tillbook.operators.sales import is_timely
from tillbook.operators.versions import get_latest_orders, get_order_versions


def audit_dimension_keys(
    orders: DataFrame, dimension_dfs: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Return the orders' foreign keys that are missing or duplicated in a dimension, or have a name it does not store.

    Uses a union and aggregation instead of a join, so duplicate or skewed keys add no cost.
    """

    def select_key_and_names(
        df: DataFrame, dimension: Dimension, is_order: bool
    ) -> DataFrame:
        return df.selectExpr(
            f"'{dimension.name}' AS dimension_name",
            f"{dimension.key} AS key_id",
            *(f"{name} AS name_{index}" for index, name in enumerate(dimension.names)),
            f"{is_order} AS is_order",
        )

    key_occurrences = union_all(
        [
            *(
                select_key_and_names(orders, dimension, True)
                for dimension in dimension_dfs
            ),
            *(
                select_key_and_names(df, dimension, False)
                for dimension, df in dimension_dfs.items()
            ),
        ]
    ).where("key_id IS NOT NULL")
    return (
        key_occurrences.groupBy(
            *(name for name in key_occurrences.columns if name != "is_order")
        )
        .agg(
            F.expr("count_if(is_order) AS in_orders"),
            F.expr("count_if(NOT is_order) AS in_store"),
        )
        .groupBy("dimension_name", "key_id")
        .agg(
            F.expr("sum(in_orders) AS order_rows"),
            F.expr("sum(in_store) AS stored_rows"),
            F.expr("count_if(in_store = 0) AS unstored_names"),
        )
        .where("order_rows > 0 AND (stored_rows != 1 OR unstored_names > 0)")
    )


def reconcile_revenue(orders: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Reconcile revenue from the range's daily sales runs with the retention mart, per week number.

    Retention equals sales, minus anonymous sales, plus late orders, plus orders dated outside the range.
    """
    timing = (
        F.when(is_timely(first_day, last_day), "timely")
        .when(within_days("date_time", first_day, last_day), "late")
        .otherwise("outside")
    )
    revenue_filters = {
        "sales_revenue": "timing = 'timely'",
        "anonymous_revenue": "timing = 'timely' AND customer_id IS NULL",
        "late_revenue": "timing = 'late' AND customer_id IS NOT NULL",
        "outside_revenue": "timing = 'outside' AND customer_id IS NOT NULL",
        "retention_revenue": "customer_id IS NOT NULL",
    }
    return (
        shipped(orders)
        .withColumn("timing", timing)
        .groupBy(F.weekofyear("date_time").alias("period_id"))
        .agg(
            *(
                sum_or_zero("payment_amount", condition).alias(name)
                for name, condition in revenue_filters.items()
            )
        )
    )


def audit_resent_revenue(orders: DataFrame) -> DataFrame:
    """Return the monthly shipped rows and revenue that the marts count, and the surplus caused by resent records.

    Loading deduplicates only within a file. The surplus is every duplicate or superseded version of a record,
    such as a shipment that was later cancelled. Rows without a `uniq_id` never count as surplus.
    """
    current = union_all(
        [get_latest_orders(get_order_versions(orders)), orders.where("uniq_id IS NULL")]
    )
    signed = union_all(
        [orders.withColumn("sign", F.lit(1)), current.withColumn("sign", F.lit(-1))]
    )
    return (
        shipped(signed)
        .groupBy(period_start("date_time", "month").alias("month_start"))
        .agg(
            F.expr("count_if(sign > 0) AS shipped_rows"),
            sum_or_zero("payment_amount", "sign > 0").alias("revenue"),
            F.expr("sum(sign) AS surplus_rows"),
            sum_or_zero("payment_amount * sign").alias("surplus_revenue"),
        )
    )


def find_restatements(orders: DataFrame, published_on: date) -> DataFrame:
    """Return the retention rows as of `published_on` whose new or returning customer count changed in later loads."""
    sales = shipped(orders, "customer_id").selectExpr(
        "customer_id",
        "item_id",
        "weekofyear(date_time) AS week_number",
        "1 AS orders_in_week",
        "0 AS weekly_revenue",
        f"load_date > DATE '{published_on}' AS is_later",
    )
    return (
        add_customer_counts_by_type(cells_before_and_after(sales))
        .groupBy(*CELL_KEYS)
        .agg(
            F.expr("max(if(is_after, NULL, new_customers_count)) AS new_before"),
            F.expr("max(if(is_after, new_customers_count, NULL)) AS new_after"),
            F.expr(
                "max(if(is_after, NULL, returning_customers_count)) AS returning_before"
            ),
            F.expr(
                "max(if(is_after, returning_customers_count, NULL)) AS returning_after"
            ),
        )
        .where("new_before != new_after OR returning_before != returning_after")
        .withColumnRenamed("week_number", "period_id")
    )
