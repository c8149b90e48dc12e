"""Sessionization and conversion funnels over site activity and orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import time_slot
from tillbook.operators.joins import lookup, union_all
from tillbook.operators.orders import filter_not_null, shipped

IS_VIEW = "action_name = 'view'"
IS_CART = "action_name = 'cart'"


def build_customer_events(activity: DataFrame, orders: DataFrame) -> DataFrame:
    """Union the actions and shipped orders that have a customer and a timestamp, flagging orders with `is_order`."""
    required_cols = ("customer_id", "date_time")
    return union_all(
        [
            filter_not_null(activity, *required_cols).selectExpr(
                *required_cols, "false AS is_order", "action_name"
            ),
            shipped(orders, *required_cols).selectExpr(
                *required_cols, "true AS is_order"
            ),
        ]
    )


def sessionize(
    activity: DataFrame, orders: DataFrame, timeout_minutes: int = 30
) -> DataFrame:
    """Split each customer's actions into sessions at gaps longer than the inactivity timeout.

    A session is converted if an order occurs during it or within one timeout of its end.

    Events are pre-aggregated into timeout-length slots, since a session cannot time out within one. Window functions
    then process one row per slot, even for hot customers. The interval from a slot's first action to one timeout after
    its last is at least a slot long, so if it contains any order, it contains the first or last order of this slot or
    the next.
    """
    timeout = f"INTERVAL {timeout_minutes} MINUTES"
    slots = (
        build_customer_events(activity, orders)
        .groupBy("customer_id", time_slot("date_time", timeout_minutes).alias("slot"))
        .agg(
            F.expr("min(if(is_order, NULL, date_time)) AS first_action"),
            F.expr("max(if(is_order, NULL, date_time)) AS last_action"),
            F.expr("count_if(NOT is_order) AS actions"),
            F.expr(f"count_if({IS_CART}) AS carts"),
            F.expr("min(if(is_order, date_time, NULL)) AS first_order"),
            F.expr("max(if(is_order, date_time, NULL)) AS last_order"),
        )
    )
    window = Window.partitionBy("customer_id").orderBy("slot")
    new_session_start = F.expr(
        f"if(first_action <= previous_action + {timeout}, NULL, first_action)"
    )
    return (
        slots.withColumns(
            {
                "previous_action": F.lag("last_action").over(window),
                "next_order": F.lead("first_order").over(window),
            }
        )
        .where("actions > 0")
        .withColumn(
            "session_start",
            F.max(new_session_start).over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy("customer_id", "session_start")
        .agg(
            F.expr("max(last_action) AS session_end"),
            F.expr("sum(actions) AS action_count"),
            F.expr("sum(carts) AS cart_count"),
            F.expr(
                f"count_if(last_order >= first_action OR next_order <= last_action + {timeout}) > 0 AS converted"
            ),
        )
    )


def build_funnel(activity: DataFrame, orders: DataFrame) -> DataFrame:
    """Count customers per date at each successive funnel stage: visit, view, cart and order.

    A customer completes the funnel if a cart action falls between their first view and their last order of the day,
    which avoids sorting events.
    """
    visit_keys = ["customer_id", "activity_date"]
    events = build_customer_events(activity, orders).withColumn(
        "activity_date", F.to_date("date_time")
    )
    visits = events.groupBy(*visit_keys).agg(
        F.expr("bool_or(NOT is_order) AS was_active"),
        F.expr(f"min(if({IS_VIEW}, date_time, NULL)) AS first_view"),
        F.expr(f"max(if({IS_CART}, date_time, NULL)) AS last_cart"),
        F.expr("max(if(is_order, date_time, NULL)) AS last_order"),
    )
    candidates = visits.where("first_view <= last_cart AND first_view <= last_order")
    buyers = (
        lookup(events.where(IS_CART), candidates, visit_keys)
        .where("date_time BETWEEN first_view AND last_order")
        .selectExpr(*visit_keys, "true AS bought")
        .distinct()
    )
    return (
        union_all([visits.where("was_active"), buyers])
        .groupBy("activity_date")
        .agg(
            F.expr("count(was_active) AS visitors"),
            F.expr("count(first_view) AS viewers"),
            F.expr("count_if(first_view <= last_cart) AS cart_users"),
            F.expr("count(bought) AS buyers"),
        )
    )
