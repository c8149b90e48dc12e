"""Build the weekly retention mart.

Three rules are easy to miss. A customer is new while they have exactly one shipped row in all history, so a second
purchase restates an earlier week. Weeks are ISO week numbers without a year. Refunding customers are counted per
week, not per item, so that count repeats on every row of its week and must not be summed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import lookup
from tillbook.operators.orders import filter_not_null, refunded, shipped
from tillbook.schemas import F_CUSTOMER_RETENTION, TOTAL_TYPE

CELL_KEYS = ("week_number", "item_id")


def f_customer_retention(orders: DataFrame) -> DataFrame:
    """Compute new, returning and refunding customer counts, and new and returning revenue, per week number and item."""
    weekly_sales = weekly_customer_item_sales(filter_not_null(orders, "customer_id"))
    return build_retention_mart(
        retention_cells(weekly_sales), weekly_refunding_customers(orders)
    )


def weekly_customer_item_sales(orders: DataFrame) -> DataFrame:
    """Count shipped rows and sum revenue per customer, item and week number.

    Null keys form their own group. Revenue is null if all of a group's amounts are null.
    """
    return (
        shipped(orders)
        .groupBy(
            "customer_id", "item_id", F.weekofyear("date_time").alias("week_number")
        )
        .agg(
            F.expr("count(*) AS orders_in_week"),
            F.expr("sum(payment_amount) AS weekly_revenue"),
        )
    )


def customer_lifetime_orders(orders: DataFrame) -> DataFrame:
    """Count each customer's shipped rows across all dates and items as `total_orders`."""
    return (
        shipped(orders, "customer_id")
        .groupBy("customer_id")
        .agg(F.expr("count(*) AS total_orders"))
    )


def classify_customers(df: DataFrame) -> DataFrame:
    """Add `customer_type`: `new` if `total_orders` is 1, else `returning`."""
    return df.withColumn(
        "customer_type", F.expr("if(total_orders = 1, 'new', 'returning')")
    )


def attach_lifetime_orders(
    weekly_sales: DataFrame, lifetime_orders: DataFrame
) -> DataFrame:
    """Join each customer's lifetime totals to their weekly rows. Rows with a null `customer_id` are dropped."""
    return lookup(
        filter_not_null(weekly_sales, "customer_id"), lifetime_orders, ["customer_id"]
    )


def weekly_refunding_customers(orders: DataFrame) -> DataFrame:
    """Count the distinct customers with a refund per week number."""
    return (
        refunded(orders)
        .groupBy(F.weekofyear("date_time").alias("week_number"))
        .agg(F.expr("count(DISTINCT customer_id) AS refunded_count"))
    )


def retention_cells(weekly_sales: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute customer counts and revenue per cell (week and item), for all customers and for new customers.

    Every input row must have a `customer_id`. No join back to customers is needed: a new customer has a single row,
    which aggregating by customer preserves, and the returning figures are the totals minus the new ones. One pass
    therefore aggregates both by cell and by customer. Every step partially aggregates before its shuffle, so
    high-volume customers cause no skew.
    """
    totals = weekly_sales.groupingSets(
        [[*extra_keys, *CELL_KEYS], [*extra_keys, "customer_id"]],
        *extra_keys,
        *CELL_KEYS,
        "customer_id",
    ).agg(
        F.expr("count(*) AS weekly_rows"),
        F.expr("sum(orders_in_week) AS total_orders"),
        F.expr("sum(weekly_revenue) AS total_revenue"),
        *(F.expr(f"min({name}) AS own_{name}") for name in CELL_KEYS),
    )
    cells = totals.where("customer_id IS NULL OR total_orders = 1").selectExpr(
        *extra_keys,
        *(f"own_{name} AS {name}" for name in CELL_KEYS),
        "if(customer_id IS NULL, weekly_rows, 0) AS customers",
        "if(customer_id IS NULL, total_revenue, NULL) AS revenue",
        "if(customer_id IS NULL, 0, 1) AS new_customers",
        "if(customer_id IS NULL, NULL, total_revenue) AS new_revenue",
    )
    return aggregate_cells(cells, *extra_keys)


def aggregate_cells(
    cells: DataFrame, *extra_keys: str, counts: Sequence[str] = ()
) -> DataFrame:
    """Sum the cell metrics and any extra `counts` columns per week and item. `revenue` is null if all inputs are null."""
    return cells.groupBy(*extra_keys, *CELL_KEYS).agg(
        F.expr("sum(customers) AS customers"),
        F.expr(f"cast(sum(revenue) AS {TOTAL_TYPE}) AS revenue"),
        F.expr("coalesce(sum(new_customers), 0) AS new_customers"),
        F.expr(f"cast(coalesce(sum(new_revenue), 0) AS {TOTAL_TYPE}) AS new_revenue"),
        *(F.sum(name).alias(name) for name in counts),
    )


def cells_before_and_after(sales: DataFrame) -> DataFrame:
    """Compute `retention_cells` without and with the `is_later` rows in one pass, labeling each result by `is_after`.

    `sales` has the columns of `weekly_customer_item_sales`, but may contain several rows per customer, item and week.
    """
    weekly_sales = sales.groupBy("customer_id", *CELL_KEYS).agg(
        F.expr("sum(if(is_later, 0, orders_in_week)) AS orders_before"),
        F.expr("sum(if(is_later, NULL, weekly_revenue)) AS revenue_before"),
        F.expr("sum(orders_in_week) AS orders_after"),
        F.expr("sum(weekly_revenue) AS revenue_after"),
    )
    unpivoted = weekly_sales.selectExpr(
        "customer_id",
        *CELL_KEYS,
        """stack(2, false, orders_before, revenue_before, true, orders_after, revenue_after)
            AS (is_after, orders_in_week, weekly_revenue)""",
    )
    return retention_cells(unpivoted.where("orders_in_week > 0"), "is_after")


def add_customer_counts_by_type(cells: DataFrame) -> DataFrame:
    """Add each cell's new and returning customer counts."""
    return cells.selectExpr(
        "*",
        "new_customers AS new_customers_count",
        "customers - new_customers AS returning_customers_count",
    )


def add_revenue_by_type(cells: DataFrame) -> DataFrame:
    """Add each cell's new and returning revenue.

    Customers of the other type contribute 0, so a type's revenue is null only if every customer in the cell is of
    that type and all amounts are null.
    """
    return cells.selectExpr(
        "*",
        "if(new_customers = customers, revenue, new_revenue) AS new_customers_revenue",
        f"""cast(if(new_customers = 0, revenue, coalesce(revenue, 0) - new_revenue) AS {TOTAL_TYPE})
            AS returning_customers_revenue""",
    )


def attach_weekly_refunds(cells: DataFrame, refunds: DataFrame) -> DataFrame:
    """Add the week's `refunded_count`; it is 0 for a week without refunds and for a null week number."""
    # Safe to broadcast: there are at most 53 week numbers.
    joined = cells.join(F.broadcast(refunds), "week_number", "left")
    return joined.withColumn("refunded_count", F.expr("coalesce(refunded_count, 0)"))


def build_retention_mart(cells: DataFrame, refunds: DataFrame) -> DataFrame:
    """Combine cells with weekly refund counts and project them to the mart schema."""
    return (
        attach_weekly_refunds(
            add_revenue_by_type(add_customer_counts_by_type(cells)), refunds
        )
        .selectExpr(
            "*",
            "'weekly' AS period_name",
            "week_number AS period_id",
            "refunded_count AS refunded_customer_count",
            "refunded_count AS customers_refunded",
        )
        .selectExpr(*F_CUSTOMER_RETENTION.columns)
    )
