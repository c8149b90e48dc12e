"""Sales reports by date, city and item."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import date_key, period_start
from tillbook.functions.money import safe_ratio, sum_or_zero
from tillbook.operators.dimensions import CITY, ITEM, Dimension, with_stored_names
from tillbook.operators.joins import union_all
from tillbook.operators.orders import (
    IS_REFUNDED,
    IS_SHIPPED,
    filter_not_null,
    shipped,
    filter_shipped_or_refunded,
)
from tillbook.operators.ranking import running_total
from tillbook.schemas import TOTAL_TYPE


def denormalize_sales(
    sales: DataFrame, dimension_dfs: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Join dimension names onto the sales fact table without fan-out, for tools that need a flat table."""
    for dimension, dimension_df in dimension_dfs.items():
        sales = with_stored_names(sales, dimension_df, dimension)
    dimension_cols = (
        name
        for dimension in dimension_dfs
        for name in (dimension.key, *dimension.names)
    )
    return sales.select("date_id", *dimension_cols, "quantity", "payment_amount")


def compute_net_sales(orders: DataFrame) -> DataFrame:
    """Compute shipped, refunded and net quantities and amounts per date and item.

    Refunds can be recorded with either sign, so their absolute values are used.
    """
    return (
        filter_shipped_or_refunded(orders, "date_time")
        .groupBy(F.to_date("date_time").alias("sale_date"), "item_id")
        .agg(
            F.expr(
                f"coalesce(sum(if({IS_SHIPPED}, quantity, NULL)), 0) AS shipped_quantity"
            ),
            sum_or_zero("payment_amount", IS_SHIPPED).alias("shipped_amount"),
            F.expr(
                f"coalesce(sum(if({IS_REFUNDED}, abs(quantity), NULL)), 0) AS refunded_quantity"
            ),
            sum_or_zero("abs(payment_amount)", IS_REFUNDED).alias("refunded_amount"),
        )
        .select(date_key("sale_date").alias("date_id"), "*")
        .drop("sale_date")
        .selectExpr(
            "*",
            "shipped_quantity - refunded_quantity AS net_quantity",
            f"cast(shipped_amount - refunded_amount AS {TOTAL_TYPE}) AS net_amount",
        )
    )


def rollup(orders: DataFrame, cities: DataFrame) -> DataFrame:
    """Roll up row counts, units, revenue and exact distinct buyers by year, month and city, with a grand total.

    Counting only a buyer's first row in each group turns the distinct counts into additive measures.
    The window that finds those rows runs on data pre-aggregated to one row per buyer, month and city, regardless of
    order volume.
    """
    rollup_cols = ("year_actual", "month_actual", "city_id")
    sum_exprs = [
        F.expr(f"sum({name}) AS {name}") for name in ("order_rows", "units", "revenue")
    ]
    customer_window = Window.partitionBy("customer_id").orderBy("month_start")
    city_totals = (
        shipped(orders, "date_time")
        .selectExpr(
            "*", "1 AS order_rows", "quantity AS units", "payment_amount AS revenue"
        )
        .groupBy(
            period_start("date_time", "month").alias("month_start"),
            "city_id",
            "customer_id",
        )
        .agg(*sum_exprs)
        .withColumn("previous", F.lag("month_start").over(customer_window))
        .groupBy(
            F.year("month_start").alias("year_actual"),
            F.month("month_start").alias("month_actual"),
            "city_id",
        )
        .agg(
            *sum_exprs,
            F.expr("count(customer_id) AS in_city"),
            F.expr("count(if(previous = month_start, NULL, customer_id)) AS in_month"),
            F.expr(
                "count(if(year(previous) = year(month_start), NULL, customer_id)) AS in_year"
            ),
            F.expr("count(if(previous IS NULL, customer_id, NULL)) AS in_total"),
        )
    )
    level = "bit_count(grouping_id()) + 1"
    rollup_df = city_totals.rollup(*rollup_cols).agg(
        F.expr(f"elt({level}, 'city', 'month', 'year', 'total') AS rollup_level"),
        F.expr("sum(order_rows) AS order_rows"),
        F.expr("coalesce(sum(units), 0) AS units"),
        sum_or_zero("revenue").alias("revenue"),
        F.expr(
            f"element_at(array(sum(in_city), sum(in_month), sum(in_year), sum(in_total)), {level}) AS buyers"
        ),
    )
    return with_stored_names(rollup_df, cities, CITY).select(
        "rollup_level",
        *rollup_cols,
        "city_name",
        "order_rows",
        "units",
        "revenue",
        "buyers",
    )


def get_top_items(orders: DataFrame, items: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the top N items by revenue per month and city, breaking ties by ascending item id."""
    rank_window = Window.partitionBy("month_start", "city_id").orderBy(
        F.desc("revenue"), "item_id"
    )
    top_items = (
        shipped(orders, "date_time", "city_id", "item_id")
        .groupBy(
            period_start("date_time", "month").alias("month_start"),
            "city_id",
            "item_id",
        )
        .agg(sum_or_zero("payment_amount").alias("revenue"))
        .withColumn("item_rank", F.row_number().over(rank_window))
        .where(f"item_rank <= {top_n}")
    )
    return with_stored_names(top_items, items, ITEM).select(
        "month_start", "city_id", "item_rank", "item_id", "item_name", "revenue"
    )


def compute_revenue_trend(orders: DataFrame) -> DataFrame:
    """Compute each item's daily revenue, current and previous rolling 7-day revenue, and week-over-week growth."""
    item_window = Window.partitionBy("item_id").orderBy("day_number")
    return (
        shipped(orders, "date_time", "item_id")
        .groupBy("item_id", F.to_date("date_time").alias("sale_date"))
        .agg(sum_or_zero("payment_amount").alias("revenue"))
        .withColumn("day_number", F.unix_date("sale_date"))
        .withColumns(
            {
                "revenue_7d": F.sum("revenue")
                .over(item_window.rangeBetween(-6, 0))
                .cast(TOTAL_TYPE),
                "previous_7d": F.zeroifnull(
                    F.sum("revenue").over(item_window.rangeBetween(-13, -7))
                ).cast(TOTAL_TYPE),
            }
        )
        .withColumn("growth", safe_ratio("revenue_7d - previous_7d", "previous_7d"))
        .drop("day_number")
    )


def assign_abc_classes(orders: DataFrame) -> DataFrame:
    """Classify items by cumulative share of quarterly revenue: A up to 80%, B up to 95%, then C.

    Only items with positive revenue are included, in descending revenue order. An item that crosses a threshold
    stays in the higher class.
    """
    quarterly_revenue = (
        shipped(orders, "date_time", "item_id")
        .groupBy(period_start("date_time", "quarter").alias("quarter_start"), "item_id")
        .agg(sum_or_zero("payment_amount").alias("revenue"))
        .where("revenue > 0")
        .selectExpr("*", "-revenue AS best_first")
    )
    return running_total(
        quarterly_revenue, ["quarter_start"], ["best_first", "item_id"], "revenue"
    ).select(
        "quarter_start",
        "item_id",
        "revenue",
        safe_ratio("running_total", "group_total").alias("cumulative_share"),
        F.expr("""CASE
                WHEN (running_total - revenue) * 100 < group_total * 80 THEN 'A'
                WHEN (running_total - revenue) * 100 < group_total * 95 THEN 'B'
                ELSE 'C'
            END AS abc_class"""),
    )


def compare_with_research(orders: DataFrame, research: DataFrame) -> DataFrame:
    """Compute the shop's revenue, other outlets' revenue and the shop's market share per month and item.

    Revenue is null for a source with no rows for that month and item.
    """
    own_sales = shipped(orders, "date_time", "item_id").selectExpr(
        "to_date(date_time) AS sale_date",
        "item_id",
        "coalesce(payment_amount, 0) AS own",
    )
    market_sales = filter_not_null(research, "date_id", "item_id").selectExpr(
        "date_id AS sale_date", "item_id", "coalesce(market_amount, 0) AS market"
    )
    return (
        union_all([own_sales, market_sales])
        .groupBy(period_start("sale_date", "month").alias("month_start"), "item_id")
        .agg(
            F.expr(f"cast(sum(own) AS {TOTAL_TYPE}) AS own_revenue"),
            F.expr(f"cast(sum(market) AS {TOTAL_TYPE}) AS market_revenue"),
        )
        .withColumn(
            "own_share", safe_ratio("own_revenue", "own_revenue + market_revenue")
        )
    )
