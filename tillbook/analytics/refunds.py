"""Refund analytics. Each refund is a separate row with no reference to the original purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import safe_ratio
from tillbook.operators.joins import as_of_join
from tillbook.operators.orders import (
    IS_REFUNDED,
    IS_SHIPPED,
    refunded,
    shipped,
    filter_shipped_or_refunded,
)


def match_refunds(orders: DataFrame) -> DataFrame:
    """Match each refund to the customer's latest shipment of that item at or before the refund time.

    Unmatched refunds have null shipment columns. Timestamp ties are broken by ascending `uniq_id`, nulls last.
    """
    join_keys = ["customer_id", "item_id"]
    refunds = refunded(orders).selectExpr(
        "uniq_id AS refund_uniq_id", *join_keys, "date_time"
    )
    shipments = shipped(orders).selectExpr(
        *join_keys, "date_time", "uniq_id IS NULL AS lacks_id", "uniq_id"
    )
    return as_of_join(
        refunds, shipments, join_keys, "date_time", ["lacks_id", "uniq_id"], "shipment"
    ).selectExpr(
        "refund_uniq_id",
        *join_keys,
        "date_time AS refund_time",
        "shipment.uniq_id AS shipment_uniq_id",
        "shipment.date_time AS shipment_time",
        "datediff(date_time, shipment.date_time) AS days_between",
    )


def compute_refund_rates(orders: DataFrame) -> DataFrame:
    """Compute the fraction of each item's buyers with a refund for it, and its ratio to the overall refund rate."""
    item_counts = (
        filter_shipped_or_refunded(orders, "customer_id", "item_id")
        .groupBy("item_id", "customer_id")
        .agg(
            F.expr(f"bool_or({IS_SHIPPED}) AS bought"),
            F.expr(f"bool_or({IS_REFUNDED}) AS returned"),
        )
        .where("bought")
        .groupBy("item_id")
        .agg(
            F.expr("count(*) AS buyers"),
            F.expr("count_if(returned) AS refunding_buyers"),
        )
    )
    overall_rate = item_counts.select(
        safe_ratio("sum(refunding_buyers)", "sum(buyers)")
    ).scalar()
    return item_counts.withColumn(
        "refund_rate", safe_ratio("refunding_buyers", "buyers")
    ).withColumn("relative_rate", F.try_divide("refund_rate", overall_rate))
