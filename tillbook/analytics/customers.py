"""Customer acquisition, retention, churn and RFM analysis.

Orders are pre-aggregated to one row per customer and date or week before any window function runs. This bounds window
partitions by the number of dates, even for a hot key such as a shared account with a third of the log.
"""

from __future__ import annotations

from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import period_start
from tillbook.functions.money import sum_or_zero
from tillbook.operators.joins import union_all
from tillbook.operators.orders import (
    IS_REFUNDED,
    IS_SHIPPED,
    shipped,
    filter_shipped_or_refunded,
)
from tillbook.operators.ranking import exact_quantiles
from tillbook.schemas import TOTAL_TYPE
from tillbook.sources.scratch import materialize

_FLOWS = ("first_time", "retained", "resumed", "lapsed")

# The measure behind each score, signed so that higher is better.
_RFM_MEASURES = {
    "recency_score": "-recency_days",
    "frequency_score": "purchase_days",
    "revenue_score": "revenue",
}


def get_purchases(orders: DataFrame) -> DataFrame:
    """Return shipped orders with a non-null customer and timestamp, adding `sale_date`."""
    return shipped(orders, "customer_id", "date_time").withColumn(
        "sale_date", F.to_date("date_time")
    )


def retention_by_period(orders: DataFrame) -> DataFrame:
    """Build the retention mart by ISO week and calendar month.

    Customers are classified as new or returning within each period, and refunds are counted per item.
    """
    periods_expr = """stack(2,
        'weekly', date_part('yearofweek', date_time) * 100 + weekofyear(date_time),
        'monthly', year(date_time) * 100 + month(date_time)
    ) AS (period_name, period_id)"""
    period_keys = ["period_name", "period_id"]
    period_orders = filter_shipped_or_refunded(
        orders, "customer_id", "date_time"
    ).selectExpr("customer_id", "item_id", "status", "payment_amount", periods_expr)
    customer_item_totals = period_orders.groupBy(
        *period_keys, "item_id", "customer_id"
    ).agg(
        F.expr(f"bool_or({IS_SHIPPED}) AS bought"),
        F.expr(f"sum(if({IS_SHIPPED}, payment_amount, NULL)) AS revenue"),
        F.expr(f"count_if({IS_REFUNDED}) AS refunds"),
    )
    # A new customer has exactly one row, so any_value recovers it without a join back to the orders.
    new_customers = (
        shipped(period_orders)
        .groupBy(*period_keys, "customer_id")
        .agg(
            F.expr("count(*) = 1 AS is_new"),
            F.expr("any_value(item_id) AS item_id"),
            F.expr("any_value(payment_amount) AS new_revenue"),
        )
        .where("is_new")
    )
    return (
        union_all([customer_item_totals, new_customers])
        .groupBy(*period_keys, "item_id")
        .agg(
            F.expr("count_if(is_new) AS new_customers_count"),
            F.expr("count_if(bought) - count_if(is_new) AS returning_customers_count"),
            F.expr("count_if(refunds > 0) AS refunded_customer_count"),
            sum_or_zero("new_revenue").alias("new_customers_revenue"),
            sum_or_zero("coalesce(revenue, -new_revenue)").alias(
                "returning_customers_revenue"
            ),
            F.expr("sum(refunds) AS customers_refunded"),
        )
    )


def compute_cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute weekly active customers, retention rate and revenue for cohorts defined by first purchase week."""
    return (
        get_purchases(orders)
        .groupBy("customer_id", period_start("sale_date", "week").alias("week_start"))
        .agg(F.expr("sum(payment_amount) AS revenue"))
        .withColumn(
            "cohort_week", F.min("week_start").over(Window.partitionBy("customer_id"))
        )
        .groupBy(
            "cohort_week",
            F.expr("int(datediff(week_start, cohort_week) div 7) AS weeks_since"),
        )
        .agg(
            F.expr("count(*) AS active_customers"),
            sum_or_zero("revenue").alias("revenue"),
        )
        .withColumn(
            "cohort_size",
            F.max("active_customers").over(Window.partitionBy("cohort_week")),
        )
        .selectExpr(
            "cohort_week",
            "weeks_since",
            "cohort_size",
            "active_customers",
            "active_customers / cohort_size AS retention_rate",
            "revenue",
        )
    )


def compute_weekly_flows(orders: DataFrame) -> DataFrame:
    """Count each week's first-time, retained and resumed buyers, and the previous week's buyers who lapsed."""
    window = Window.partitionBy("customer_id").orderBy("active_week")
    flows_expr = """stack(2,
        active_week,
        CASE
            WHEN previous_week IS NULL THEN 'first_time'
            WHEN previous_week = active_week - 7 THEN 'retained'
            ELSE 'resumed'
        END,
        active_week + 7,
        if(next_week = active_week + 7, 'staying', 'lapsed')
    ) AS (week_start, flow)"""
    return (
        get_purchases(orders)
        .select("customer_id", period_start("sale_date", "week").alias("active_week"))
        .distinct()
        .withColumns(
            {
                "previous_week": F.lag("active_week").over(window),
                "next_week": F.lead("active_week").over(window),
            }
        )
        .selectExpr(flows_expr)
        .groupBy("week_start")
        .agg(
            F.expr(
                "count_if(flow IN ('first_time', 'retained', 'resumed')) AS active_customers"
            ),
            *(F.expr(f"count_if(flow = '{flow}') AS {flow}") for flow in _FLOWS),
        )
    )


def compute_purchase_gaps(orders: DataFrame) -> DataFrame:
    """Return each customer's distinct purchase dates with `gap_days` since the previous one (null for the first)."""
    previous_date = F.lag("sale_date").over(
        Window.partitionBy("customer_id").orderBy("sale_date")
    )
    purchase_dates = get_purchases(orders).select("customer_id", "sale_date").distinct()
    return purchase_dates.withColumn("gap_days", F.datediff("sale_date", previous_date))


def compute_monthly_gap_statistics(orders: DataFrame) -> DataFrame:
    """Compute the count, mean, exact median and 90th percentile of the purchase gaps ending in each month."""
    month_window = Window.partitionBy("month_start")
    return (
        compute_purchase_gaps(orders)
        .where("gap_days IS NOT NULL")
        .groupBy(period_start("sale_date", "month").alias("month_start"), "gap_days")
        .agg(F.expr("count(*) AS gaps"))
        .withColumn("no_longer", F.sum("gaps").over(month_window.orderBy("gap_days")))
        .withColumn("all_gaps", F.sum("gaps").over(month_window))
        .groupBy("month_start")
        .agg(
            F.expr("sum(gaps) AS gap_count"),
            F.expr("sum(gaps * gap_days) / sum(gaps) AS mean_days"),
            F.expr("min(if(no_longer * 2 >= all_gaps, gap_days, NULL)) AS median_days"),
            F.expr(
                "min(if(no_longer * 10 >= all_gaps * 9, gap_days, NULL)) AS p90_days"
            ),
        )
    )


def count_rolling_buyers(
    orders: DataFrame, window_days: tuple[int, ...] = (1, 7, 28)
) -> DataFrame:
    """For each date with a sale, compute the exact distinct buyer count over each trailing window.

    A customer is counted at their first purchase in the window, the one whose previous purchase falls outside it.
    This turns distinct counts into sums over a small table of purchases by date and gap, and only that table is
    exploded across the following days.
    """
    max_days = max(window_days)
    return (
        compute_purchase_gaps(orders)
        .groupBy("sale_date", F.expr(f"least(gap_days, {max_days}) AS gap_days"))
        .agg(F.expr("count(*) AS customers"))
        .selectExpr("*", f"explode(sequence(0, {max_days - 1})) AS age")
        .groupBy(F.expr("sale_date + age AS sale_date"))
        .agg(
            *(
                F.expr(
                    f"sum(if(age < {days} AND age + gap_days >= {days}, customers, 0)) AS buyers_{days}d"
                )
                for days in window_days
            ),
            F.expr("min(age) = 0 AS has_sale"),
        )
        .where("has_sale")
        .drop("has_sale")
    )


def rfm_profiles(orders: DataFrame, as_of: date) -> DataFrame:
    """Compute each customer's recency in days, distinct purchase days and revenue, up to and including `as_of`."""
    return (
        get_purchases(orders)
        .where(f"sale_date <= DATE '{as_of}'")
        .groupBy("customer_id")
        .agg(
            F.expr(f"datediff(DATE '{as_of}', max(sale_date)) AS recency_days"),
            F.expr("count(DISTINCT sale_date) AS purchase_days"),
            sum_or_zero("payment_amount").alias("revenue"),
        )
    )


def compute_rfm_scores(orders: DataFrame, as_of: date) -> DataFrame:
    """Return `rfm_profiles` with a score per measure: 1, plus 1 for every full 20% of customers who rank lower.

    A customer outranks at least k/5 of customers exactly when they exceed the k-th quintile boundary, so twelve exact
    quantiles replace three global rankings.
    """
    profiles = materialize(rfm_profiles(orders, as_of))
    quintiles = {f"fifth_{k}": Fraction(k, 5) for k in range(1, 5)}
    stack_args = ", ".join(
        f"'{score}', cast({measure} AS {TOTAL_TYPE})"
        for score, measure in _RFM_MEASURES.items()
    )
    unpivoted = profiles.selectExpr(
        f"stack({len(_RFM_MEASURES)}, {stack_args}) AS (score, value)"
    )
    boundaries = exact_quantiles(unpivoted, ["score"], "value", quintiles).selectExpr(
        f"map_from_entries(collect_list(struct(score, array({', '.join(quintiles)}))))"
    )
    return profiles.withColumn("limits", boundaries.scalar()).selectExpr(
        *profiles.columns,
        *(
            f"1 + size(filter(limits['{score}'], quintile -> quintile < {measure})) AS {score}"
            for score, measure in _RFM_MEASURES.items()
        ),
    )
