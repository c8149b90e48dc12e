"""Track abandoned carts (no order within an hour) from the activity and order streams.

A stream-stream join is unsuitable: it emits a cart only after the watermark has passed and cannot retract it, but
orders may arrive months late. Instead, carts are inserted immediately and deleted once settled by a matching order.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.analytics.activity import IS_CART, build_customer_events
from tillbook.functions.dates import date_key, hour_start
from tillbook.operators.joins import union_all
from tillbook.operators.orders import filter_not_null
from tillbook.schemas import Table
from tillbook.sources.scratch import cached
from tillbook.sources.warehouse import (
    Warehouse,
    build_partition_filter,
    collect_partition_values,
)
from tillbook.streaming.runner import start
from tillbook.streaming.state import with_running_totals

ABANDONED_CARTS = Table(
    "abandoned_carts",
    {"customer_id": "bigint", "cart_time": "timestamp_ntz", "date_id": "int"},
    partition="date_id",
)


def stream_abandoned_carts(
    warehouse: Warehouse,
    activity: DataFrame,
    orders: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Update `abandoned_carts` on every micro-batch. Rows in both streams may arrive out of order.

    Keyed state stores two bounds per customer and clock hour, regardless of the number of orders. The hour's last
    order settles carts up to `settled_until`, and the next hour's first order settles carts from `settled_from` on.
    """
    cart_and_bounds_expr = """stack(2,
        if(is_order, NULL, date_time), if(is_order, date_time, NULL), NULL,
        NULL, NULL, if(is_order, date_time - INTERVAL 1 HOUR, NULL)
    ) AS (cart_time, settled_until, settled_from)"""
    cart_actions = activity.where(IS_CART)
    events = (
        build_customer_events(cart_actions, orders)
        .selectExpr("customer_id", cart_and_bounds_expr)
        .withColumn(
            "cart_hour", hour_start("coalesce(cart_time, settled_until, settled_from)")
        )
        .where("cart_hour IS NOT NULL")
    )
    # Orders affect the result only through the state, so only cart rows need to be passed through.
    carts = filter_not_null(cart_actions, "customer_id", "date_time").selectExpr(
        "customer_id", "date_time AS cart_time"
    )
    aggregations = {"settled_until": "max", "settled_from": "min"}
    updates = with_running_totals(
        events, ["customer_id", "cart_hour"], aggregations, passed=carts
    )
    writer = updates.writeStream.outputMode("update").foreachBatch(
        partial(_apply_cart_updates, warehouse)
    )
    return start(writer, warehouse, ABANDONED_CARTS.name, every)


def _apply_cart_updates(
    warehouse: Warehouse, updates: DataFrame, _batch_id: int
) -> None:
    """Rewrite the date partitions with inserted or deleted carts. Idempotent if a micro-batch is retried."""
    warehouse.finish_rewrite(ABANDONED_CARTS)
    with cached(updates) as batch:
        bounds = batch.where("is_total").select(
            "customer_id", "cart_hour", "settled_until", "settled_from"
        )
        incoming = batch.where("NOT is_total").select(
            "customer_id", "cart_time", date_key("cart_time").alias("date_id")
        )

        # Every incoming cart emits a state row for its hour, so these dates also cover the incoming carts.
        affected_dates = collect_partition_values(
            bounds.select(date_key("cart_hour").alias("date_id")), ABANDONED_CARTS
        )
        existing = warehouse.read(ABANDONED_CARTS).where(
            build_partition_filter(ABANDONED_CARTS, affected_dates)
        )
        carts = union_all(
            [
                existing.withColumn("is_listed", F.lit(True)),
                incoming.withColumn("is_listed", F.lit(False)),
            ]
        )

        with cached(_flag_settled_carts(carts, bounds)) as flagged:
            dates = collect_partition_values(
                flagged.where("if(is_listed, is_settled, NOT is_settled)"),
                ABANDONED_CARTS,
            )
            abandoned = flagged.where("NOT is_settled").where(
                build_partition_filter(ABANDONED_CARTS, dates)
            )
            warehouse.rewrite_partitions(
                ABANDONED_CARTS,
                abandoned.select(*ABANDONED_CARTS.columns).distinct(),
                dates,
            )


def _flag_settled_carts(carts: DataFrame, bounds: DataFrame) -> DataFrame:
    """Add `is_settled`. `bounds` has one row per customer and hour, so high-volume accounts cause no join fan-out."""
    within_bounds = F.expr(
        "customer_id = buyer_id AND (cart_time <= settled_until OR cart_time >= settled_from)"
    )
    same_hour = hour_start("cart_time") == F.col("cart_hour")
    joined = carts.join(
        bounds.withColumnRenamed("customer_id", "buyer_id"),
        within_bounds & same_hour,
        "left",
    )
    return joined.selectExpr(*carts.columns, "buyer_id IS NOT NULL AS is_settled")
