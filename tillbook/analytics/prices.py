"""Unit price outlier detection and price elasticity of demand."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import from_cents, unit_price_cents
from tillbook.operators.orders import shipped
from tillbook.operators.ranking import exact_quantiles
from tillbook.sources.scratch import materialize


def get_priced_orders(orders: DataFrame) -> DataFrame:
    """Return shipped orders with an item and a positive quantity and amount, adding the unit price as `price_cents`."""
    return (
        shipped(orders, "item_id")
        .where("quantity > 0 AND payment_amount > 0")
        .withColumn("price_cents", unit_price_cents("payment_amount", "quantity"))
    )


def find_price_outliers(orders: DataFrame, factor: int = 5) -> DataFrame:
    """Return orders whose unit price is more than `factor` times above or below the item's exact (lower) median."""
    priced_orders = get_priced_orders(orders)
    medians = materialize(
        exact_quantiles(
            priced_orders, ["item_id"], "price_cents", {"median_cents": Fraction(1, 2)}
        )
    )
    return (
        priced_orders.join(medians, "item_id")
        .where(
            f"price_cents > median_cents * {factor} OR price_cents * {factor} < median_cents"
        )
        .select(
            "uniq_id",
            "date_time",
            "item_id",
            from_cents("price_cents").alias("unit_price"),
            from_cents("median_cents").alias("median_price"),
        )
    )


def estimate_price_elasticity(orders: DataFrame) -> DataFrame:
    """Fit a least-squares regression of ln(quantity) on ln(unit price) per item whose price and quantity both vary."""
    return (
        get_priced_orders(orders)
        .where("price_cents > 0")
        .selectExpr(
            "*", "ln(quantity) AS log_quantity", "ln(price_cents / 100) AS log_price"
        )
        .groupBy("item_id")
        .agg(
            F.expr("count(*) AS order_rows"),
            F.expr("regr_slope(log_quantity, log_price) AS elasticity"),
            F.expr("regr_intercept(log_quantity, log_price) AS intercept"),
            F.expr(
                "min(price_cents) < max(price_cents) AND min(quantity) < max(quantity) AS varies"
            ),
        )
        .where("varies")
        .drop("varies")
    )
